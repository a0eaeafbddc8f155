"""Conversations as training text with a loss mask.

A template declares which role may follow which, the marks around a turn and
the roles that a model learns to produce. A finite-state machine reads each
conversation's turns in order and emits text segments, each flagged as
learnt or not. Texts are escaped, so no text can imitate a mark, and
``read_back`` recovers every turn exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SEGMENTS = "conv_id long, position long, text string, loss boolean, in_order boolean"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, in_order boolean")


@dataclass(frozen=True)
class ChatTemplate:
    """``follows`` names the roles that may come next; the empty role is the start."""

    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    learnt: tuple[str, ...] = ("assistant",)
    opening: str = "<turn {role}>\n"
    closing: str = "</turn>\n"

    def escape(self, text: str) -> str:
        """The text without ``<`` and ``>``, which only marks have."""
        return text.replace("\\", "\\\\").replace("<", "\\l").replace(">", "\\g")

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", lambda m: {"l": "<", "g": ">"}.get(m[1], m[1]), text)


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """``conv_id, position, text, loss, in_order``: each conversation's segments.

    Joining ``text`` by ``position`` gives the conversation's training text.
    A turn has three segments: opening mark, escaped text, closing mark; only
    texts of learnt roles are under the loss mask. ``in_order`` turns false at
    the first turn whose role may not follow the one before, and stays false;
    such conversations are formatted all the same. Turns are ordered by
    ``turn`` (null first), ties by role and text; a null role or text is
    empty, and repeated rows are repeated turns. Rows without ``conv_id`` form
    one conversation. Rows stream through a task, so a conversation may be of
    any length. Other columns aren't read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, role, position, in_order = object(), "", 0, True
        for batch in batches:
            rows = []
            for conv_id, now, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv_id != conversation:
                    conversation, role, position, in_order = conv_id, "", 0, True
                now = now or ""
                in_order = in_order and now in template.follows.get(role, ())
                role = now
                for part, loss in ((template.opening.format(role=template.escape(role)), False),
                                   (template.escape(text or ""), role in template.learnt), (template.closing, False)):
                    rows.append((conv_id, position, part, loss, in_order))
                    position += 1
            yield _batch(rows, SEGMENTS)

    return (turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(run, SEGMENTS))


def read_back(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of the turns and the learnt text as recovered from segments.

    ``segments`` must come as ``format_conversations`` returns them: each
    conversation in one partition, by position. ``turns_sha256`` covers role,
    line feed, text and line feed of each turn; ``loss_sha256`` and
    ``loss_chars`` the texts under the loss mask with nothing between them.
    """
    before, after = map(re.escape, template.opening.split("{role}"))
    mark = re.compile(f"{before}(.*){after}", re.DOTALL)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            done = []
            for conv_id, position, text, loss, in_order in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if state:
                        done.append(state.row())
                    state = _Digest(conv_id)
                state.add(text, loss, in_order, mark, template)
            yield _batch(done, DIGESTS)
        if state:
            yield _batch([state.row()], DIGESTS)

    return segments.mapInArrow(run, DIGESTS)


class _Digest:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.learnt = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n = self.loss_chars = self.chars = 0
        self.in_order, self.inside = True, False

    def add(self, text: str, loss: bool, in_order: bool, mark: re.Pattern, template: ChatTemplate) -> None:
        self.chars += len(text)
        self.in_order = in_order
        if not self.inside:
            self.turns.update(f"{template.unescape(mark.fullmatch(text)[1])}\n".encode())
            self.n, self.inside = self.n + 1, True
        elif text == template.closing:
            self.inside = False
        else:
            plain = template.unescape(text)
            self.turns.update(f"{plain}\n".encode())
            if loss:
                self.learnt.update(plain.encode())
                self.loss_chars += len(plain)

    def row(self) -> tuple:
        return (self.conv_id, self.n, self.turns.hexdigest(), self.loss_chars, self.learnt.hexdigest(),
                self.chars, self.in_order)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    columns = [c.split() for c in schema.split(", ")]
    return pa.record_batch({name: pa.array([r[i] for r in rows], types[kind]) for i, (name, kind) in enumerate(columns)})


def format_conversations_job(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the whole conversation table, read back from its training text."""
    return read_back(format_conversations(spark.read.parquet(f"{root}/conversations.parquet")))
