"""Chat formatting of conversations with typed content parts.

A turn's content is a list of parts: text, image, audio or document.  A
visitor writes them in order, text as it is and every other part as a
placeholder, and records which attachment each placeholder stands for and how
many tokens it expands to.  Turns are marked by control strings; the same
strings inside texts are escaped, so the output can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.session import ship_library

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that a placeholder expands to: one attachment counts ``base`` and ``each`` for every unit of its size.
EXPANSION = {"image": (1, 256), "audio": (2, 25), "document": (2, 1)}
_OPEN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_PLACEHOLDER = re.compile(r"<\|(?:image|audio|document)\|>")
PART = "struct<type:string,text:string,ref:string,size:long>"
_ATTACHMENTS = "array<struct<place:long,type:string,ref:string,tokens:long>>"


def escape(text: str) -> str:
    """Put a backslash into every ``<|``, and one more where some stand already."""
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _role(name: str) -> str:
    return escape(name.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(written: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(written))


def text_parts(text: Column) -> Column:
    """A plain text column as a content of one text part."""
    empty = F.lit(None)
    part = F.struct(F.lit("text").alias("type"), text.alias("text"), empty.cast("string").alias("ref"), empty.cast("long").alias("size"))
    return F.array(part)


class _Visitor:
    """Writes the parts of one turn and keeps its attachments.

    Neighbouring texts are escaped as one, since a control string can begin in
    one part and end in the next.
    """

    def __init__(self, start: int):
        self.written: list[str] = []
        self.texts: list[str] = []
        self.length = start
        self.attachments: list[dict] = []

    def visit(self, part: dict | None) -> None:
        kind = (part or {}).get("type") or "text"
        if kind in EXPANSION:
            self.end_text()
            base, each = EXPANSION[kind]
            self.attachments.append({"place": self.length, "type": kind, "ref": part["ref"], "tokens": base + each * max(1, part["size"] or 1)})
            self._write(f"<|{kind}|>")
        else:
            self.texts.append((part or {}).get("text") or "")

    def end_text(self) -> None:
        self._write(escape("".join(self.texts)))
        self.texts = []

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)


def format_turns(turns: DataFrame, content: Column | None = None, conv_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per turn, in order inside each partition, whose ``formatted`` texts joined make the conversation.

    Columns: conversation id, ``position`` (from 0), ``formatted``,
    ``loss_start`` and ``loss_end`` (the part of ``formatted`` that training
    learns: an assistant's content, else null) and ``attachments``.
    ``content`` is an array of parts; without it the text column is one text
    part.  A null role or text counts as empty and an unknown kind of part as
    text.  Null turn numbers come first, turns of equal number are ordered by
    role and text, and repeated
    rows are turns of their own.  A null conversation id is a conversation.

    Turns pass through as a stream, so a conversation of any length needs no
    more memory than its longest turn.
    """
    ship_library(turns.sparkSession)
    rows = turns.select(
        F.col(conv_column).cast("long").alias("conv_id"),
        F.col(turn_column).alias("turn"),
        F.coalesce(role_column, F.lit("")).alias("role"),
        (text_parts(F.col(text_column)) if content is None else content).cast(f"array<{PART}>").alias("parts"),
    )
    partitions = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(partitions, "conv_id").sortWithinPartitions("conv_id", "turn", "role", "parts")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, position = object(), 0
        for batch in batches:
            out = []
            for conv, role, parts in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "parts"))):
                position = position + 1 if conv == last else 0
                last = conv
                head = f"{START}{_role(role)}\n"
                visitor = _Visitor(len(head))
                for part in parts or []:
                    visitor.visit(part)
                visitor.end_text()
                learnt = (len(head), visitor.length) if role == "assistant" else (None, None)
                out.append((conv, position, head + "".join(visitor.written) + END, *learnt, visitor.attachments))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in out], schema)

    attachment = pa.struct([("place", pa.int64()), ("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64()), ("attachments", pa.list_(attachment))])
    return rows.mapInArrow(write, f"conv_id long, position long, formatted string, loss_start long, loss_end long, attachments {_ATTACHMENTS}")


def read_text(written: str) -> str:
    """The text of a turn's content, without the placeholders of attachments."""
    return "".join(map(unescape, _PLACEHOLDER.split(written)))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn; placeholders of attachments are left out of the text."""
    role, text = _TURN.fullmatch(formatted).groups()
    return _read_role(role), read_text(text)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read the output of :func:`format_turns` back and digest every conversation.

    ``turns_sha256`` covers role, newline, text and newline of each turn, and
    ``loss_chars`` and ``loss_sha256`` the text that training learns.  The
    digests grow turn by turn, over rows in the order they were written.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None

        def row() -> pa.RecordBatch:
            conv, n, turns, chars, loss, length = state
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, (conv, n, turns.hexdigest(), chars, loss.hexdigest(), length)))], schema)

        for batch in batches:
            done = []
            for conv, position, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if state:
                        done.append(row())
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = read_turn(text)
                state[1] += 1
                state[2].update(f"{role}\n{said}\n".encode())
                if start is not None:
                    learnt = read_text(text[start:end])
                    state[3] += len(learnt)
                    state[4].update(learnt.encode())
                state[5] += len(text)
            if done:
                yield from pa.Table.from_batches(done).combine_chunks().to_batches()
        if state:
            yield row()

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.select("conv_id", "position", "formatted", "loss_start", "loss_end").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
