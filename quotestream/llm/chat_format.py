"""Chat formatting with loss masks that need no knowledge of the template.

The template is a function from a list of turns to text.  Rendering one turn more each
time and comparing the outputs shows where every turn lies, and whether the template
changes what it has already written.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]

#: Control strings start with these characters, which texts therefore hold in escaped form.
_ESCAPES = {"\\": "\\\\", "<": "\\l", "[": "\\b", "]": "\\e"}
_PLAIN = {escaped: plain for plain, escaped in _ESCAPES.items()}

#: Stands for a turn's text; plain letters, which templates neither trim nor escape.
_MARKER = "TurnTextGoesHere"

_FORMATTED = ("conv_id long, formatted string, n_turns long, turns array<struct<role:string,start:int,end:int>>, "
              "loss array<struct<start:int,end:int>>, rewrites boolean")


def escape(text: str) -> str:
    return re.sub(r"[\\<\[\]]", lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\.", lambda m: _PLAIN[m[0]], text)


def tagged_turns(turns: list[Turn]) -> str:
    """The default template: every turn between ``<s>`` and ``</s>``, with its role."""
    return "".join(f"<s>[{escape(role)}]{escape(text)}</s>" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``tagged_turns`` rendered."""
    return [(unescape(role), unescape(text)) for role, text in re.findall(r"<s>\[([^\]]*)\]([^<]*)</s>", formatted)]


def locate_turns(render: Callable[[list[Turn]], str], turns: list[Turn]) -> tuple[str, list[tuple[int, int]],
                                                                                   list[tuple[int, int]], bool]:
    """Render ``turns`` and find, for each, its span and the span of its text.

    The text's span is where a marker appears when the turn is rendered with that instead of
    its text.  It is empty when the template leaves the text out, or renders the rest of the
    turn differently.  The last result tells whether some turn changed the output before it;
    the spans then fit the prefix that ended with that turn, not the whole.
    """
    before, spans, texts, rewrites = "", [], [], False
    for count, (role, _) in enumerate(turns, 1):
        output = render(turns[:count])
        start = len(before) if output.startswith(before) else len(os.path.commonprefix((before, output)))
        rewrites |= start < len(before)
        spans.append((start, len(output)))
        texts.append(_text_span(output, start, lambda text: render([*turns[:count - 1], (role, text)])))
        before = output
    return before, spans, texts, rewrites


def _text_span(output: str, start: int, render_with: Callable[[str], str]) -> tuple[int, int]:
    """The span of the last turn's text in ``output``, whose last turn begins at ``start``."""
    marked = render_with(_MARKER)
    at = marked.find(_MARKER, start)
    if at >= 0:
        ahead, after = marked[start:at], marked[at + len(_MARKER):]
        end = len(output) - len(after)
        if at <= end and output.startswith(ahead, start) and output.endswith(after):
            return at, end
    return len(output), len(output)


def format_conversations(messages: DataFrame, render: Callable[[list[Turn]], str] = tagged_turns,
                         learn_role: str = "assistant") -> DataFrame:
    """Format the conversations in ``messages`` (conv_id, turn, role, text).

    Returns per conversation ``formatted``, ``n_turns``, the span of each turn, the spans of
    the texts of ``learn_role`` (the loss mask) and ``rewrites``, true when the template
    changed earlier turns, in which case the mask is empty.  Turns are ordered by number,
    then role and text; null roles and texts are empty, and rows without a conversation id
    form one conversation.  One conversation at a time is in memory.
    """
    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"),
               *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))]
    ordered = messages.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(lambda batches: _format(batches, render, learn_role), _FORMATTED)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: digests of all turns and of the text under the
    loss mask, with their sizes in characters."""
    return formatted.select("conv_id", "formatted", "loss").mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")


def _format(batches: Iterator[pa.RecordBatch], render: Callable, learn_role: str) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    schema = pa.schema([
        ("conv_id", pa.int64()), ("formatted", pa.string()), ("n_turns", pa.int64()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("rewrites", pa.bool_())])
    for conversation, group in groupby(rows, key=lambda row: row[0]):
        turns = [(role, text) for _, _, role, text in group]
        output, spans, texts, rewrites = locate_turns(render, turns)
        yield pa.RecordBatch.from_pylist([{
            "conv_id": conversation, "formatted": output, "n_turns": len(turns), "rewrites": rewrites,
            "turns": [{"role": role, "start": a, "end": b} for (role, _), (a, b) in zip(turns, spans, strict=True)],
            "loss": [] if rewrites else [{"start": a, "end": b} for (role, _), (a, b) in zip(turns, texts, strict=True)
                                         if role == learn_role],
        }], schema)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            turns = read_turns(row["formatted"])
            learned = "".join(unescape(row["formatted"][x["start"]:x["end"]]) for x in row["loss"])
            rows.append((row["conv_id"], len(turns), sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
                         len(learned), sha256(learned), len(row["formatted"])))
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types, strict=True)],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
