"""Exact token ids of ``tokenizers`` vocabularies, with the ids of each word remembered.

Byte-pair vocabularies never merge across white space, so a text's ids are those of its words in
order.  Corpora repeat words far more often than texts, and a dictionary look-up is much cheaper
than a merge, so every Python worker keeps the ids of the words it has met.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable

from pyspark.sql import SparkSession

from tripleloom.llm.workers import per_worker

#: Letters whose class and lower case every Unicode version agrees on; other words go to the library.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: The split of byte-level vocabularies that state none of their own.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words remembered by a worker before it starts afresh (about 200 bytes each).
MAX_WORDS = 700_000

_PLAIN = re.compile(rf"[ \n]?[!-~{LETTERS}]+").fullmatch
_RUNS = re.compile(r"\s*\S+|\s+").findall
#: White space other than the space and the line feed.
_OTHER_SPACE = ("\t\v\f\r\x85\xa0"
                "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
                "\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
#: Python takes these for white space, vocabularies for symbols.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class RememberedWords(dict):
    """Ids by word; ``read`` makes those of a new one, and the memory starts afresh beyond ``most`` words."""

    def __init__(self, read: Callable[[str], bytes], most: int = MAX_WORDS):
        super().__init__()
        self.read, self.most = read, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = self.read(word)
        return found


class WordCachedTokenizer:
    """A byte-level ``tokenizers`` vocabulary; ids come as little-endian unsigned 32-bit integers.

    ``encode(text)`` gives what the library's ``encode(text, add_special_tokens=False)`` gives.  A key
    of ``words`` stands for the word after one space, unless it starts with its own white space.
    """

    def __init__(self, spec: bytes):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(spec.decode())
        config = json.loads(spec)
        normalizer = config["normalizer"] or {}
        steps = {s["type"] for s in normalizer.get("normalizers", [normalizer]) if s}
        splitter = config["pre_tokenizer"]
        own = [s["pattern"]["Regex"] for s in splitter.get("pretokenizers", []) if s["type"] == "Split"]
        self.special = [t["content"] for t in config["added_tokens"]]
        self.lower = "Lowercase" in steps
        self.spaced = not own
        pattern = (own[0] if own else BYTE_LEVEL_SPLIT).replace(r"\p{L}", LETTERS).replace(r"\p{N}", "0-9")
        self.split = re.compile(pattern).findall
        self.letters = str.maketrans({chr(b): c for b, c in _byte_letters().items()})
        self.words = RememberedWords(self._word)
        self.parts = RememberedWords(self._part)
        self.runs = RememberedWords(self._library)

    def _library(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        written = part.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.library.model.tokenize(written)]).tobytes()

    def _word(self, word: str) -> bytes:
        text = word if not self.spaced or word[0] == "\n" else " " + word
        if not _PLAIN(text):
            return self._library(text)
        parts = self.split(text.lower() if self.lower else text)
        return self._part(parts[0]) if len(parts) == 1 else b"".join(map(self.parts.__getitem__, parts))

    def _run(self, run: str) -> bytes:
        """The ids of one word with all white space before it."""
        if run[0] in " \n" and len(run) > 1 and not run[1].isspace():
            return self.words[run[1:] if run[0] == " " else run]
        return self.runs[run]

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special) or any(c in text for c in _SEPARATORS):
            return self._library(text)
        if not self.spaced:
            return b"".join(map(self.words.__getitem__, text.split()))
        words = text.replace("\n", " \n").split(" ")
        if "" in words or "\n" in words or any(c in text for c in _OTHER_SPACE):
            return b"".join(map(self._run, _RUNS(text)))
        return self.runs[words[0]] + b"".join(map(self.words.__getitem__, words[1:]))


def vocabulary(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenizer_on_workers(spark: SparkSession, path: str) -> Callable[[], WordCachedTokenizer]:
    """A function for executors that gives the vocabulary in ``path``, read here and sent once (1 to 2 MB)."""
    with open(path, "rb") as f:
        spec = f.read()
    key, sent = f"tokenizer-{hashlib.sha256(spec).hexdigest()}", spark.sparkContext.broadcast(spec)
    return lambda: per_worker(key, lambda: WordCachedTokenizer(sent.value))
