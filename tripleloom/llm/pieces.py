"""Exact SentencePiece byte-pair encoding by backtracking, and decoding.

The library merges the neighbouring pair with the best score again and again.  The same pieces follow
without that: a sequence of pieces is the encoding exactly if merging any two neighbours' text again
gives those two pieces.  So a word is read from the left, taking the longest piece that an
Aho-Corasick automaton finds and that agrees with the piece before it; a position from which nothing
fits is marked as failed, and the piece before it is shortened.

No piece spans the end of a word, so words are encoded one by one, and workers remember them.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tripleloom.llm.tokens import RememberedWords
from tripleloom.llm.workers import per_worker

SPACE = "▁"
#: Words, and pairs of pieces, remembered by a worker before it starts afresh.
MAX_WORDS = 700_000
MAX_PAIRS = 500_000
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

_RUNS = re.compile(f"{SPACE}+[^{SPACE}]*").findall


class PieceEncoder:
    """Encodes and decodes as the sentencepiece library does with a byte-pair model.

    The model must normalise nothing but spaces, as models with byte fallback do.
    """

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto()
        spec.ParseFromString(model)
        if spec.trainer_spec.model_type != proto.TrainerSpec.BPE or spec.normalizer_spec.precompiled_charsmap \
                or spec.normalizer_spec.remove_extra_whitespaces or not spec.normalizer_spec.add_dummy_prefix \
                or not spec.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback, a space before the text and no other "
                             "normalisation are supported")
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        #: Characters of the longest piece.
        self.most = max(map(len, self.ids))
        #: The next shorter piece that a piece starts with.
        self.shorter = {p: next((p[:k] for k in range(len(p) - 1, 0, -1) if p[:k] in self.ids), "") for p in self.ids}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces that go on after a space are not supported")
        self.texts = [self._text(p, spec.trainer_spec.unk_surface) for p in spec.pieces]
        self.pairs: dict[tuple[str, str], bool] = {}
        #: Ids of a word after one space; further spaces before it belong to the word.
        self.words = RememberedWords(lambda word: self._ids(self.backtrack(SPACE + word)), MAX_WORDS)

    @staticmethod
    def _text(piece, unknown: str) -> str:
        """What a piece decodes to; bytes from 128 on as surrogates, to be joined later."""
        if piece.type == BYTE:
            return bytes([int(piece.piece[1:-1], 16)]).decode("utf-8", "surrogateescape")
        return {UNKNOWN: unknown, CONTROL: ""}.get(piece.type, piece.piece.replace(SPACE, " "))

    def merge(self, text: str) -> list[str]:
        """Pieces by the definition: merge the best neighbours, the leftmost of equals, until none is a piece."""
        parts: list[str] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (both := parts[i] + parts[after[i]]) in self.scores:
                heapq.heappush(queue, (-self.scores[both], i, both))

        for i in range(len(parts) - 1):
            offer(i)
        while queue:
            _, i, both = heapq.heappop(queue)
            j = after[i]
            if parts[i] and j < len(parts) and parts[i] + parts[j] == both:
                parts[i], parts[j], after[i] = both, "", after[j]
                if after[i] < len(parts):
                    before[after[i]] = i
                offer(before[i])
                offer(i)
        return [p for p in parts if p]

    def agree(self, left: str, right: str) -> bool:
        """Whether merging the text of both again gives the two."""
        pair = left, right
        if pair not in self.pairs:
            if len(self.pairs) >= MAX_PAIRS:
                self.pairs.clear()
            self.pairs[pair] = self.merge(left + right) == [p for p in pair if p]
        return self.pairs[pair]

    def longest(self, word: str, at: int) -> str:
        """The longest piece that starts at ``at``, or the single character there."""
        text = word[at:at + self.most]
        for end, size in self.automaton.iter_long(text):
            return text[:size] if end + 1 == size else text[0]
        return text[0]

    def backtrack(self, word: str) -> list[str]:
        """Pieces of a word by longest matches that agree with their neighbours."""
        failed = bytearray(len(word) + 1)
        taken: list[str] = []
        at, last, piece = 0, "", self.longest(word, 0)
        while True:
            while piece and (failed[at + len(piece)] or not self.agree(last, piece)):
                piece = self.shorter.get(piece, "")
            if piece:
                taken.append(piece)
                at, last = at + len(piece), piece
                if at == len(word):
                    return taken
                piece = self.longest(word, at)
            else:
                failed[at] = 1
                piece = taken.pop()
                at, last = at - len(piece), taken[-1] if taken else ""

    def _ids(self, pieces: list[str]) -> bytes:
        ids = [i for p in pieces for i in ((self.ids[p],) if p in self.ids else map(self.bytes.__getitem__, p.encode()))]
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers, without begin or end id."""
        words = text.split(" ")
        if "" in words or SPACE in text:
            return b"".join(self.words[run[1:]] for run in _RUNS(SPACE + text.replace(" ", SPACE))) if text else b""
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for; begin and end ids are empty."""
        text = "".join(map(self.texts.__getitem__, ids))
        text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text.removeprefix(" ")


def _encoder(spark: SparkSession, path: str) -> Callable[[], PieceEncoder]:
    """A function for executors that gives the model in ``path``, read here and sent once (0.5 MB)."""
    with open(path, "rb") as f:
        model = f.read()
    key, sent = f"pieces-{hashlib.sha256(model).hexdigest()}", spark.sparkContext.broadcast(model)
    return lambda: per_worker(key, lambda: PieceEncoder(sent.value))


def encode_pieces(docs: DataFrame, model_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                  with_decoded: bool = False) -> DataFrame:
    """``(id_col, ids)`` of every text, ``end_id`` last; with ``decoded``, the text read back from them, on request.

    A null text counts as empty and has only the end id.  Every row keeps its own; further columns are ignored.
    """
    encoder = _encoder(docs.sparkSession, model_path)
    end = np.array([end_id], "<i4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder()
        for b in batches:
            ids = [own.encode(t.as_py()) + end for t in b["text"]]
            starts = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            values = np.frombuffer(b"".join(ids), "<i4")
            columns = {"id": b["id"], "ids": pa.ListArray.from_arrays(pa.array(starts), pa.array(values))}
            if with_decoded:
                columns["decoded"] = pa.array([own.decode(np.frombuffer(i, "<i4").tolist()) for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = f"id {texts.schema['id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * with_decoded
    return texts.mapInArrow(encode, kind).withColumnRenamed("id", id_col)


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its ids in ``text_col``; null ids give null."""
    encoder = _encoder(encoded.sparkSession, model_path)

    def decode(ids: pa.Array) -> pa.Array:
        own = encoder()
        return pa.array([None if i is None else own.decode(i) for i in ids.to_pylist()], pa.string())

    return encoded.withColumn(text_col, F.arrow_udf(decode, "string")(F.col(ids_col)))
