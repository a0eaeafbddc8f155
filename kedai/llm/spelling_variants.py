"""Spelling variants: words one edit apart, grouped under the form used most.

Words one edit apart share the half that the edit doesn't touch, so they are
compared only in blocks of equal or adjacent length that share a half. Within a
block, a product of letter-count matrices gives all squared distances at once.
One inserted or deleted letter makes the distance 1, one replaced letter 2; pairs
at most that far apart are checked letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kedai.llm.exchange import store

LEAST_LENGTH = 7
LEAST_TIMES = 2
#: A form is used at least so many times as often as its variant.
FORM_RATIO = 10
#: Blocks with more words are split, and every two parts compared in a task of their own.
BLOCK_WORDS = 2_048
BUCKETS = 32
HELD_WORDS = 1 << 18
NEAR = "word string, near string, near_n long"


def letter_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, least_times: int = LEAST_TIMES) -> DataFrame:
    """``word, n``: runs of Latin letters in all texts, with A-Z in lower case.

    Runs shorter or rarer than asked for are left out. A null text has none.
    Repeated rows count again. Only ``text`` is read.
    """
    runs = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                if value := text.as_py():
                    found.update(runs.findall(value.encode().lower().decode()))
                if len(found) > HELD_WORDS:
                    yield pa.record_batch({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.record_batch({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    return (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_times))


def _blocks(words: DataFrame) -> DataFrame:
    """Each word under the halves it may share: ``short`` is the length of a pair's shorter word."""
    length = F.length("word")
    halves = [F.struct(F.lit(tail).alias("tail"), short.alias("short"), (F.right if tail else F.left)(
        F.col("word"), short - F.floor(short / 2) if tail else F.floor(short / 2)).alias("half"))
        for short in (length, length - 1) for tail in (False, True)]
    keys = (words.select("word", "n", length.alias("length"), F.explode(F.array(*halves)).alias("b"))
            .select("word", "n", "length", "b.tail", "b.short", F.xxhash64("b.tail", "b.short", "b.half").alias("block")))
    large = keys.groupBy("block").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK_WORDS)
    parts = F.ceil(F.coalesce("size", F.lit(1)) / BLOCK_WORDS).cast("int")
    own = F.pmod(F.hash("word"), F.col("parts"))
    return (keys.join(large, "block", "left").withColumn("parts", parts).withColumn("part", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("word", "n", "length", "tail", "short", "block", "part",
                    F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")))


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows as tables that end where a block ends, with the blocks' offsets; lengths in a table are alike."""
    held: pa.Table | None = None
    for batch in chain(batches, [None]):
        if batch is not None:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if held is None or not held.num_rows:
            continue
        keys = np.stack([held.column(c).to_numpy() for c in ("block", "first", "second")])
        cuts = np.r_[0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1, held.num_rows]
        ready = cuts if batch is None else cuts[:-1]
        if len(ready) > 1:
            scale = np.log2(held.column("short").to_numpy()[ready[:-1]] + 1).astype(int)
            edges = np.r_[0, np.flatnonzero(np.diff(scale)) + 1, len(ready) - 1]
            for a, b in zip(edges[:-1], edges[1:]):
                yield held.slice(ready[a], ready[b] - ready[a]), ready[a:b + 1] - ready[a]
            held = held.slice(ready[-1])


def one_edit(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether rows of code points are one edit apart. Rows of ``a`` have ``lengths``
    letters, those of ``b`` as many or, where ``longer``, one more; zeros follow."""
    differ = a != b
    replaced = ~longer & (differ.sum(1) == 1)
    first = np.where(differ.any(1), differ.argmax(1), lengths)
    shifted = (a[:, :-1] != b[:, 1:]) & (np.arange(a.shape[1] - 1) >= first[:, None])
    return replaced | longer & ~shifted.any(1)


def _near(table: pa.Table, cuts: np.ndarray) -> pa.RecordBatch:
    """All pairs of words one edit apart within each block, in both directions."""
    length, short, part, first, second, tail = (table.column(c).to_numpy().astype(np.int64) for c in (
        "length", "short", "part", "first", "second", "tail"))
    words = table.column("word").to_numpy()
    width = int(length.max()) + 1
    codes = words.astype(f"U{width}").view(np.uint32).reshape(len(words), width)
    counts = np.bincount((np.arange(len(words))[:, None] * BUCKETS + codes % BUCKETS)[codes > 0],
                         minlength=len(words) * BUCKETS).reshape(-1, BUCKETS).astype(np.float32)
    norms = (counts ** 2).sum(1)
    left, right = [], []
    for at in np.flatnonzero(np.diff(cuts) > 1):
        start, end = cuts[at], cuts[at + 1]
        own = np.arange(start, end)
        low = own[length[own] == short[start]]
        if first[start] == second[start]:
            sides = [(low, own)]
        else:
            here, there = own[part[own] == first[start]], own[part[own] == second[start]]
            sides = [(low[part[low] == first[start]], there), (low[part[low] == second[start]], here[length[here] > short[start]])]
        for a, b in sides:
            if len(a) and len(b):
                squares = norms[a, None] + norms[b] - 2 * (counts[a] @ counts[b].T)
                i, j = np.nonzero(squares <= 2)
                left.append(a[i])
                right.append(b[j])
    if not left:
        return pa.record_batch({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})
    a, b = np.concatenate(left), np.concatenate(right)
    longer = length[b] > length[a]
    new = longer | (part[a] != part[b]) | (a < b)
    a, b, longer = a[new], b[new], longer[new]
    near = np.zeros(len(a), bool)
    for i in range(0, len(a), HELD_WORDS):
        x, y, some = codes[a[i:i + HELD_WORDS]], codes[b[i:i + HELD_WORDS]], slice(i, i + HELD_WORDS)
        same_start = ((x == y) | (np.arange(width) >= (short[a[some]] // 2)[:, None])).all(1)
        near[some] = one_edit(x, y, length[a[some]], longer[some]) & ~((tail[a[some]] == 1) & same_start)
    a, b = a[near], b[near]
    n = table.column("n").to_numpy()
    return pa.record_batch({"word": pa.array(np.r_[words[a], words[b]], pa.string()),
                            "near": pa.array(np.r_[words[b], words[a]], pa.string()), "near_n": np.r_[n[b], n[a]]})


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two words exactly one inserted, deleted or replaced code point apart, in both directions."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, cuts in _whole_blocks(batches):
            yield _near(table, cuts)

    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (_blocks(words).repartition(tasks, "block", "first", "second")
            .sortWithinPartitions("short", "block", "first", "second").mapInArrow(compare, NEAR))


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word``, ``n``; no word twice).

    ``form`` is the most used word one edit away (the least among equals), if it
    is used ``FORM_RATIO`` times as often; ``root`` is where following forms ends,
    the word itself if it has none. A null word isn't near any.
    """
    words = store(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words.where("word <> ''")).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = store(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        steps = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = store(roots.join(steps, "root", "left"), "roots")
        roots = ahead.select("word", F.coalesce("next", "root").alias("root"))
        if not ahead.where("next is not null").take(1):
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
