"""Conversations of many layouts as training texts with a loss mask.

A record's nested field paths are hashed to a fingerprint of its schema. The
fingerprint selects a mapping, which says where turns, roles and texts stand; no
code depends on a layout. Turns are then written as

    ### role: text</turn>

one after another. Backslashes in roles and texts are doubled, and a backslash
breaks up whatever could be read as a mark, so the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ListedTurns:
    """Turns in a list, each with a field for its role and one for its text."""

    turns: str
    role: str
    text: str

    def paths(self) -> list[str]:
        return [f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"]

    def read(self, record: dict) -> list[tuple[str, str]]:
        return [(_string(t.get(self.role)), _string(t.get(self.text))) for t in record[self.turns] or []]


@dataclass(frozen=True)
class NamedFields:
    """One field for each role; several fields of one role are joined by blank lines."""

    roles: tuple[tuple[str, str], ...]

    def paths(self) -> list[str]:
        return [field for field, _ in self.roles]

    def read(self, record: dict) -> list[tuple[str, str]]:
        turns: list[tuple[str, str]] = []
        for field, role in self.roles:
            text = _string(record[field])
            if turns and turns[-1][0] == role:
                turns[-1] = role, "\n\n".join(filter(None, (turns[-1][1], text)))
            else:
                turns.append((role, text))
        return turns


#: Layouts that public instruction and chat data sets use.
MAPPINGS = (
    ListedTurns("messages", "role", "content"),
    ListedTurns("turns", "role", "text"),
    ListedTurns("conversations", "from", "value"),
    NamedFields((("prompt", "user"), ("completion", "assistant"))),
    NamedFields((("prompt", "user"), ("response", "assistant"))),
    NamedFields((("question", "user"), ("answer", "assistant"))),
    NamedFields((("instruction", "user"), ("output", "assistant"))),
    NamedFields((("instruction", "user"), ("input", "user"), ("output", "assistant"))),
    NamedFields((("system", "system"), ("prompt", "user"), ("response", "assistant"))),
)

TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_MARKS = regex.compile(r"\\|###|</turn>")
_FORMATTED = regex.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", regex.DOTALL)
_ESCAPED = regex.compile(r"\\(.)", regex.DOTALL)


def _string(value: object) -> str:
    return value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields that hold no further fields, with [] for the items of a list."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and any(isinstance(v, (dict, list)) for v in value):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str] | list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def escape(text: str) -> str:
    return _MARKS.sub(lambda m: {"\\": "\\\\", "###": "#\\#\\#", "</turn>": "<\\/turn>"}[m[0]], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The training text of some turns, and the spans of the texts that a model learns to write."""
    out, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"### {escape(role).replace(':', chr(92) + ':')}: ", escape(text)
        if role == learned:
            spans.append((length + len(head), length + len(head) + len(body)))
        out += [head, body, "</turn>\n"]
        length += len(head) + len(body) + 8
    return "".join(out), spans


def canonical_turns(records: DataFrame, id_col: str = "conv_id", record_col: str = "record") -> DataFrame:
    """Rows (id, fingerprint, turns) from JSON records of any known layout.

    An unknown layout, a null record or one that isn't a JSON object keeps its row
    with null turns; its fingerprint tells which layouts to add. Other columns are
    ignored.
    """
    known = {fingerprint(m.paths()): m for m in MAPPINGS}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, turns = [], []
            for text in batch.column(1).to_pylist():
                try:
                    record = json.loads(text) if text else None
                except ValueError:
                    record = None
                prints.append(fingerprint(field_paths(record)) if isinstance(record, dict) else None)
                mapping = known.get(prints[-1])
                turns.append(None if mapping is None else [{"role": r, "text": t} for r, t in mapping.read(record)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.string()), pa.array(turns, pa.list_(TURN))],
                                             [id_col, "fingerprint", "turns"])

    source = records.select(F.col(id_col), F.col(record_col).cast("string"))
    return source.mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, fingerprint string, "
                                  "turns array<struct<role string, text string>>")


def formatted(canonical: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Rows (id, formatted, loss_spans) from canonical turns; spans count code points. Null turns give nulls."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [(None, None) if turns is None else format_turns([(_string(t["role"]), _string(t["text"])) for t in turns])
                    for turns in batch.column(1).to_pylist()]
            spans = [s and [{"start": a, "end": b} for a, b in s] if s else s for _, s in done]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t for t, _ in done], pa.string()), pa.array(spans, pa.list_(SPAN))],
                                             [id_col, "formatted", "loss_spans"])

    source = canonical.select(id_col, "turns")
    return source.mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, formatted string, "
                                  "loss_spans array<struct<start bigint, end bigint>>")


def read_back(texts: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Rows (id, formatted_chars, turns, loss_text) read from formatted texts and their spans alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned = [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns.append(None if text is None else [{"role": unescape(r), "text": unescape(t)} for r, t in _FORMATTED.findall(text)])
                learned.append(None if text is None else "".join(unescape(text[s["start"]:s["end"]]) for s in spans))
            chars = [None if t is None else len(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chars, pa.int64()), pa.array(turns, pa.list_(TURN)), pa.array(learned, pa.string())],
                                             [id_col, "formatted_chars", "turns", "loss_text"])

    source = texts.select(id_col, "formatted", "loss_spans")
    return source.mapInArrow(run, f"`{id_col}` {source.schema[0].dataType.simpleString()}, formatted_chars long, "
                                  "turns array<struct<role string, text string>>, loss_text string")


def turn_records(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One JSON record (id, record) for each conversation that is stored as rows (id, turn, role, text).

    Turns stand in their order, equal numbers by role and text; null roles and
    texts are empty. Rows without id form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    turns = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return ordered.select(id_col, F.to_json(F.struct(turns.alias("turns"))).alias("record"))
