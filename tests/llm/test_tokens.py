"""Token ids, their files and their counts against the tokenizers and sentencepiece libraries."""

import os
import random
import zlib
from array import array

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tripleloom.llm.counts import count_tokens, tokenizer_version
from tripleloom.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from tripleloom.llm.token_files import MIN_PAIRS, compress_ids, expand_ids, read_documents, read_token_files, write_token_files
from tripleloom.llm.tokens import WordCachedTokenizer, vocabulary
from tripleloom.session import fresh_path, local_path

#: Parts that texts are made up from: words, every kind of white space, special strings, other scripts.
PARTS = ["a", "B", "é", "é", "Σ", "ΑΣ", " ", "  ", "   ", "\n", "\n\n", "\t", "\r\n", "\xa0", "　", "\x1c", "\x1f", "'s", "'LL",
         "12", "½", "ª", "word", "Wörter", "ß", "İ", "日本", "!", "?!", "<|endoftext|>", "<|", "\U0001f600", "\x00", "_", "-",
         "​", "▁", "<s>", "</s>", "<0x41>", "ing", " the", "."]
ROWS = [(5, "one two  three", 1), (1, None, 2), (None, "no id", 3), (3, "", 4), (3, "twice the id", 5), (2, "x" * 30_000, 6),
        (4, "one two  three", 7), (9, " lead\n\n\nand trail \n", 8)]


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows(spark):
    # ``digest``, ``ids`` and the like clash with names that the operators use themselves.
    return spark.createDataFrame(ROWS, "doc_id long, text string, digest int").withColumns(
        {c: F.lit(0) for c in ("ids", "n_tokens", "id", "row")})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_equals_the_library(name):
    with open(vocabulary(None, name), "rb") as f:
        own = WordCachedTokenizer(f.read())
    for text in made_up_texts(5000):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == own.library.encode(text, add_special_tokens=False).ids, text


def test_backtracking_equals_sentencepiece():
    path = vocabulary(None, "piece_bpe_32k.model")
    with open(path, "rb") as f:
        own = PieceEncoder(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    runs = [" " * k + "x" for k in range(40)] + ["ab" * k for k in range(40)]
    for text in made_up_texts(5000) + runs:
        ids = library.encode(text)
        assert np.frombuffer(own.encode(text), "<i4").tolist() == ids, text
        assert own.decode(ids + [2]) == library.decode(ids + [2]), text


def test_only_two_pieces_are_ever_merged():
    path = vocabulary(None, "piece_bpe_32k.model")
    with open(path, "rb") as f:
        own = PieceEncoder(f.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    merged, merge = [], own.merge
    own.merge = lambda text: merged.append(len(text)) or merge(text)
    for text in ("    " + "return" * 50, "a\n" + " " * 300 + "b", " " * 301):
        assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text)
    assert max(merged) <= 2 * max(map(len, own.ids))


def test_pieces_of_odd_rows(rows):
    path = vocabulary(None, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = encode_pieces(rows, path, end_id=2, with_decoded=True)
    got = sorted((r.ids, r.decoded) for r in encoded.collect())
    assert got == sorted((library.encode(t or "") + [2], library.decode(library.encode(t or ""))) for _, t, _ in ROWS)
    again = decode_pieces(encoded.drop("decoded"), path).collect()
    assert sorted(r.text for r in again) == sorted(decoded for _, decoded in got)
    assert encode_pieces(rows.limit(0), path, end_id=2).count() == 0


def test_repeated_pairs_round_trip():
    rng = np.random.default_rng(1)
    for high, n in ((3, 5000), (50, 20_000), (2, 0), (1, 1), (1, 4000)):
        ids = rng.integers(0, high, n)
        marked = np.where(rng.random(n) < 0.01, 60, ids)  # 60 ends a document, and expands to 7
        rules, sizes, symbols = compress_ids(marked, 60)
        assert expand_ids(rules, sizes, symbols, 60, 7).tolist() == np.where(marked == 60, 7, marked).tolist()
        assert len(symbols) <= n and not (rules == 60).any()
        # Any slice of the sequence can be expanded on its own.
        half = len(symbols) // 2
        parts = [expand_ids(rules, sizes, s, 60, 7) for s in (symbols[:half], symbols[half:])]
        assert np.concatenate(parts).tolist() == np.where(marked == 60, 7, marked).tolist()


def test_token_files_of_odd_rows(spark, rows):
    path, out = vocabulary(None, "byte_bpe_50k.json"), fresh_path(spark, "test-token-files")
    write_token_files(rows, path, out, end_id=2)
    found = sorted(read_token_files(spark, out, with_ids=True).collect(), key=lambda r: r.start)
    with open(path, "rb") as f:
        library = WordCachedTokenizer(f.read()).library
    expected = [(i, library.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in ROWS]
    assert sorted((r.doc_id or -1, r.ids) for r in found) == sorted((i or -1, ids) for i, ids in expected)
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 3, 4, 5, 9]
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    assert all(r.ids_crc32 == zlib.crc32(array("I", r.ids).tobytes()) and len(r.ids) == r.n_tokens for r in found)
    wanted = spark.createDataFrame([(3, 0), (2, 0), (2, 1), (9, 0), (77, 0), (None, 0)], "doc_id long, ids int")
    assert sorted((r.doc_id, r.ids) for r in read_documents(spark, out, wanted).collect()) == sorted(
        (i, ids) for i, ids in expected if i in (2, 3, 9))
    empty = fresh_path(spark, "test-token-files")
    write_token_files(rows.limit(0), path, empty, end_id=2)
    assert read_token_files(spark, empty).count() == 0
    assert read_documents(spark, empty, wanted).count() == 0


def test_compression_goes_on_until_no_pair_is_frequent():
    # Many different pairs, each just frequent enough: no round shortens the sequence by much.
    rng = np.random.default_rng(3)
    ids = np.concatenate([rng.integers(0, 30_000, 400_000), np.tile(np.arange(40), 30)]).astype("<u4")
    rules, sizes, symbols = compress_ids(ids, 40_000)
    pairs, counts = np.unique(symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:], return_counts=True)
    assert len(rules) >= 39 and counts.max() < 2 * MIN_PAIRS
    assert np.array_equal(expand_ids(rules, sizes, symbols, 40_000, 40_000), ids)


def test_counts_come_from_the_cache_the_second_time(spark, rows):
    path, cache = vocabulary(None, "byte_bpe_50k.json"), fresh_path(spark, "test-counts")
    with open(path, "rb") as f:
        library = WordCachedTokenizer(f.read()).library
    expected = sorted((i or -1, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in ROWS)
    # A first run that stopped while it wrote left a folder without counts.
    os.makedirs(local_path(f"{cache}/tokenizer={tokenizer_version(path)}/_temporary"))
    for _ in range(2):
        assert sorted((r.doc_id or -1, r.n_bytes, r.n_tokens) for r in count_tokens(rows, path, cache).collect()) == expected
        assert spark.read.parquet(cache).count() == len({t or "" for _, t, _ in ROWS})
    assert count_tokens(rows.limit(0), path, cache).count() == 0
