"""Passages that stand in the corpus more than once, word for word.

A window of words counts as repeated if the same words start anywhere else. To
keep most windows out of the shuffle, each is filed under its anchor: of the
short runs of words in it, the one with the least hash. Neighbouring windows with
one anchor form a stretch. Equal windows have equal anchors, so

* a stretch that occurs twice has repeated windows only;
* a stretch whose anchor stands in no other stretch has none;
* only the rest is compared window by window, one copy of each stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.exchange import store
from kedai.llm.key_flags import flag_keys, flagged
from kedai.llm.words import mix, slabs, word_spans

WINDOW = 35
RUN = 8
KEPT = "doc_id long, n_words long, n_removed long, kept string"
_BASE = 0x9E3779B97F4A7C15


@dataclass
class Stretches:
    """Stretches of about 1 MB of text: first window, number of windows, anchor and content of each, and the row it is in."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    row: np.ndarray
    rows: np.ndarray
    sums: np.ndarray
    down: np.ndarray

    def hashes(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of runs of words, given where they start."""
        return mix((self.sums[first + length] - self.sums[first]) * self.down[first] + np.uint64(length))


def _word_keys(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word as written."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(data + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _stretches(data: np.ndarray, offsets: np.ndarray) -> Stretches:
    begin, end, rows = word_spans(data, offsets)
    words = _word_keys(data, begin, end)
    up, down = _powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    found = Stretches(*[np.zeros(0, np.int64)] * 2, *[np.zeros(0, np.uint64)] * 2, np.zeros(0, np.int64), rows, sums, down)
    if len(words) < WINDOW:
        return found
    runs = found.hashes(np.arange(len(words) - RUN + 1), RUN)
    # The first least run from each place on, over 2, 4, 8 ... and finally all runs of a window.
    least, width, every = np.arange(len(runs)), 1, WINDOW - RUN + 1
    while width < every:
        step = min(width, every - width)
        ahead = least[step:]
        least = np.where(runs[ahead] < runs[least[:len(ahead)]], ahead, least[:len(ahead)])
        width += step
    owner = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    starts = np.flatnonzero(np.arange(len(least)) + WINDOW <= rows[owner[:len(least)] + 1])
    if not len(starts):
        return found
    at, row = least[starts], owner[starts]
    new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (row[1:] != row[:-1])])
    found.first, found.row, found.windows = starts[new], row[new], np.diff(np.r_[new, len(starts)])
    found.anchor = runs[at[new]]
    found.content = found.hashes(found.first, found.windows + WINDOW - 1)
    return found


def _find(docs: DataFrame) -> DataFrame:
    """``row, first, windows, anchor, content`` of every stretch whose anchor may stand in another place too."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slabs(batch):
                keys, n = np.unique(_stretches(data, offsets).anchor, return_counts=True)
                yield pa.record_batch({"key": keys.view(np.int64), "n": n.astype(np.int64)})

    flags = flag_keys(docs.select("text").mapInArrow(anchors, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slabs(batch):
                s = _stretches(data, offsets)
                may = flagged(flags, s.anchor)
                yield pa.record_batch({"row": part.column("row").take(pa.array(s.row[may])), "first": (s.first - s.rows[s.row])[may].astype(np.int32),
                                       "windows": s.windows[may].astype(np.int32), "anchor": s.anchor[may].view(np.int64),
                                       "content": s.content[may].view(np.int64)})

    return docs.select("row", "text").mapInArrow(run, "row long, first int, windows int, anchor long, content long")


def _compare(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """``content, repeated``: which windows of a stretch occur in a different stretch, as bits."""
    flags = flag_keys(stretches.groupBy("anchor").count().where("count > 1").select(F.col("anchor").alias("key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in slabs(batch):
                s = _stretches(data, offsets)
                content, at = np.unique(s.content, return_index=True)
                shared = flagged(flags, s.anchor[at])
                content, at = content[shared], at[shared]
                n = s.windows[at]
                place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                yield pa.record_batch({"window": s.hashes(np.repeat(s.first[at], n) + place, WINDOW).view(np.int64),
                                       "content": np.repeat(content, n).view(np.int64), "bit": np.int64(1) << place})

    windows = store(docs.select("text").mapInArrow(run, "window long, content long, bit long"), "windows")
    repeated = windows.groupBy("window").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a <> b").select("window")
    return windows.join(repeated, "window").groupBy("content").agg(F.bit_or("bit").alias("repeated"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``row, windows`` for each row of ``docs`` (``row``, ``text``) that has any:
    stretches as ``first`` window and ``repeated`` ones from there on, as bits."""
    found = store(_find(docs), "stretches")
    stretches = store(found.groupBy("content").agg(F.min("anchor").alias("anchor"), F.count("*").alias("n"), F.min("windows").alias("windows")), "contents")
    every = F.expr("shiftleft(1L, windows) - 1")
    marks = store(stretches.join(_compare(docs, stretches), "content", "left")
             .select("content", F.when(F.col("n") > 1, every).otherwise(F.col("repeated")).alias("repeated")).where("repeated <> 0"), "marks")
    return (found.select("row", "first", "content").join(marks, "content")
            .groupBy("row").agg(F.collect_set(F.struct("first", "repeated")).alias("windows")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs``.

    Each word goes that a run of ``WINDOW`` words covers whose words also start
    anywhere else, in the same text or another; so no copy stays. ``kept`` has the
    other words, one space apart. Case and punctuation count. A null text has no
    words. A repeated row repeats its text. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in slabs(batch):
                n_words, n_removed, kept = [], [], []
                for text, stretches in zip(part.column("text").to_pylist(), part.column("windows").to_pylist()):
                    words = (text or "").encode().split()
                    n_words.append(len(words))
                    n_removed.append(0)
                    if stretches:
                        first, bits = (np.array([s[k] for s in stretches], np.int64) for k in ("first", "repeated"))
                        starts = (first[:, None] + np.arange(WINDOW))[(bits[:, None] >> np.arange(WINDOW) & 1) == 1]
                        edges = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, starts + WINDOW, -1)
                        stays = np.cumsum(edges)[:-1] == 0
                        n_removed[-1] = int((~stays).sum())
                        words = compress(words, stays.tolist())
                    kept.append(b" ".join(words))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                                       "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return docs.join(repeated_windows(docs), "row", "left").select("doc_id", "text", "windows").mapInArrow(remove, KEPT)


def remove_repeats_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each text of the whole document table, as a digest."""
    return (remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
