"""The corpus pipeline on a small corpus."""

import uuid
from array import array

from tokenizers import Tokenizer

import corpus_pipeline
from tripleloom.llm.tokens import vocabulary
from tripleloom.session import fresh_path


def test_stages_keep_columns_and_take_effect(spark):
    clean = [" ".join(f"word{(i * 37 + k * k) % 997}" for k in range(90)) for i in range(5)]
    # An invented address, a near copy, a text of one repeated line, and an empty one.
    texts = [*clean, clean[0] + " .", "mail ann@x.example " + clean[3][::-1], "again and again and again\n" * 40, None]
    folder = fresh_path(spark, "test-corpus")
    rows = [(i, t, "en", "src", len(t or ""), i) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id int").write.parquet(
        f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert sorted(docs.columns) == sorted(columns), name
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) in ({0, 1, 2, 3, 4, 6}, {0, 1, 2, 3, 4, 5, 6})
    assert kept[6].text.startswith("mail <email> ") and kept[6].n_chars == len(kept[6].text) and kept[1].text == clean[1]
    packed = corpus_pipeline.run(spark, folder)
    library = Tokenizer.from_file(vocabulary(None, "word_bpe_49k.json"))
    ids = {i: b"" for i in kept}
    for r in sorted(packed.collect(), key=lambda r: r.start):
        ids[r.doc_id] += r.ids
    assert {i: array("I", b).tolist() for i, b in ids.items()} == {
        i: library.encode(r.text, add_special_tokens=False).ids + [1] for i, r in kept.items()}


def test_runs_leave_only_their_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "fresh_path", lambda _, name: f"file:{tmp_path}/{name}-{uuid.uuid4()}")
    monkeypatch.setattr("tripleloom.llm.tables.fresh_path", lambda _, name: f"file:{tmp_path}/{name}-{uuid.uuid4()}")
    docs = spark.createDataFrame([(1, "some words", "en", "x", 10)], "doc_id long, text string, lang string, source string, n_chars long")
    for n, rows in ((1, docs), (2, docs.limit(0))):
        folder = fresh_path(spark, "test-corpus")
        rows.write.parquet(f"{folder}/documents.parquet")
        assert corpus_pipeline.run(spark, folder).count() == rows.count() and len(list(tmp_path.iterdir())) == n
