"""Training text of conversations that reads back as exactly the turns it was made from.

The text marks where a turn begins and ends with two control strings; the role stands on the turn's first
line.  Turns may hold control strings themselves, by accident or to forge a turn.  So every turn is
written as it stands, read again by the grammar's parser, and compared: what does not read back the same
is written again with its control strings escaped.

    chat = turn*
    turn = "<|im_start|>" role "\\n" text "<|im_end|>" "\\n"

A control string is escaped by a backslash behind its first character, one more if it has some already;
line ends and backslashes in a role are escaped besides.  Only assistants' texts count for the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: The role whose texts a model learns to write.
LEARNT_ROLE = "assistant"
_CONTROL = re.compile(r"<(\\*\|im_(?:start|end)\|>)")
_ESCAPED_CONTROL = re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")
_ROLE_ESCAPE = re.compile(r"\\(.)")


def _escaped(text: str) -> str:
    return _CONTROL.sub(r"<\\\1", text)


def unescaped(text: str) -> str:
    """A turn's text as it was before control strings were escaped."""
    return _ESCAPED_CONTROL.sub(r"<\1", text)


def _escaped_role(role: str) -> str:
    return _escaped(role).replace("\\", "\\\\").replace("\n", "\\n")


def _unescaped_role(role: str) -> str:
    return unescaped(_ROLE_ESCAPE.sub(lambda m: "\n" if m[1] == "n" else m[1], role))


def parse_turns(chat: str) -> Iterator[tuple[str, str, int, int]]:
    """``(role, text, start, end)`` of each turn; the text, still escaped, is ``chat[start:end]``.

    Raises ``ValueError`` where ``chat`` leaves the grammar.
    """
    at = 0
    while at < len(chat):
        line = chat.find("\n", at)
        start, end = line + 1, chat.find(END, line + 1)
        role = chat[at + len(BEGIN):line]
        if not (chat.startswith(BEGIN, at) and line > 0 and end > 0 and chat.startswith("\n", end + len(END))) or (
                BEGIN in role or END in role or chat.find(BEGIN, start, end) > 0):
            raise ValueError(f"no turn at character {at}")
        yield _unescaped_role(role), unescaped(chat[start:end]), start, end
        at = end + len(END) + 1


def _reads_back(written: str, role: str, text: str) -> bool:
    try:
        return [t[:2] for t in parse_turns(written)] == [(role, text)]
    except ValueError:
        return False


def format_turn(role: str, text: str) -> str:
    """The turn as training text, with no more escaped than reading it back requires."""
    for write_role, write_text in ((str, str), (str, _escaped), (_escaped_role, str), (_escaped_role, _escaped)):
        written = f"{BEGIN}{write_role(role)}\n{write_text(text)}{END}\n"
        if _reads_back(written, role, text):
            return written
    raise AssertionError("escaped turns read back")


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, formatted, loss_start, loss_end)``: each row of ``turns`` as training text.

    A conversation's text is that of its rows, ordered by ``turn``, null first, then by ``formatted``; a
    turn's text has no bearing on how others are written.  The loss covers the characters from
    ``loss_start`` to before ``loss_end``; both are null for turns that are not learnt.  Null roles and texts
    count as empty, repeated rows each keep theirs, and other columns are ignored.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            written = [format_turn(r.as_py(), t.as_py()) for r, t in zip(b["role"], b["text"])]
            spans = [next(parse_turns(w)) for w in written]
            learnt = [s[2:] if s[0] == LEARNT_ROLE else (None, None) for s in spans]
            yield pa.RecordBatch.from_arrays(
                [b["conv_id"], b["turn"], pa.array(written, pa.string()), pa.array([s[0] for s in learnt], pa.int64()),
                 pa.array([s[1] for s in learnt], pa.int64())], ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")}
    return rows.mapInArrow(write, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, loss_start long, loss_end long")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``, read back from training text.

    ``formatted`` is what ``format_conversations`` gives.  ``turns_sha256`` is the SHA-256 of all roles and texts,
    each with a line end behind it, ``loss_sha256`` that of the text under the loss.  A hash runs over its
    input in order, so one task reads a conversation; it holds one turn at a time, however many there are.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            found = [conv, turns, all_text.hexdigest(), learnt, learnt_text.hexdigest(), chars]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(found, kinds)], names)

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        turns = 0
        for b in batches:
            kinds = [b["conv_id"].type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            for own, chat, start, end in zip(*(b[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if not turns or own != conv:
                    if turns:
                        yield closed()
                    conv, turns, learnt, chars, all_text, learnt_text = own, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for role, text, *_ in parse_turns(chat):
                    turns += 1
                    all_text.update(f"{role}\n{text}\n".encode())
                if start is not None:
                    text = unescaped(chat[start:end])
                    learnt += len(text)
                    learnt_text.update(text.encode())
                chars += len(chat)
        if turns:
            yield closed()

    rows = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
