"""Phrases: runs of words that occur together more often than apart, in each language.

Phrases are counted shortest first. A phrase is at least as rare as its parts, so
a bitmap of fixed size, which tells what may be frequent among shorter phrases,
keeps most rare ones out of the shuffle. Only frequent phrases get a text.

Their counts form two streams: in order of their words, where each phrase
follows its own beginnings, and in order of their words read backwards, where it
follows its own endings. One pass over each stream hands every phrase the counts
of its parts and tells which phrases hardly occur outside a longer one; a merge of
both streams brings the two together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.llm.exchange import store
from kedai.llm.key_flags import flag_keys, flagged
from kedai.llm.words import mix, slabs, word_hashes, word_spans

MOST_WORDS = 4
LEAST_TIMES = 30
#: A phrase goes if a longer one accounts for so many of each hundred of its occurrences.
ABSORBED = 80
SCALE = 2_000_000
BEST = 2_000
NO_LANGUAGE = "und"
HELD_KEYS = 1 << 20
#: Texts up to 1/64, 8/64 and 64/64, by hash.
SHARES = (0, 1, 8, 64)
_BREAKS = b".,;:!?\n\x0b\x0c\r"


@dataclass
class Slab:
    """Words of about 1 MB of text: bytes in lower case, spans, hashes, language, and whether the next word belongs to the same piece."""

    text: bytes
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    language: np.ndarray
    rows: np.ndarray
    names: list[str]
    seeds: np.ndarray
    joined: np.ndarray

    def keys(self, size: int, places: np.ndarray) -> np.ndarray:
        """The 64-bit keys of the phrases of ``size`` words that start at ``places``."""
        total = self.seeds[self.language[places]] + np.uint64(size)
        for i, factor in enumerate(mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)):
            total += self.hashes[places + i] * factor
        return mix(total)


def _slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[Slab]:
    is_break = np.isin(np.arange(256), list(_BREAKS))
    plain = np.arange(256, dtype=np.uint8)
    plain[65:91] += 32
    plain[is_break] = 32
    for batch in batches:
        for part, data, offsets in slabs(batch):
            text = plain[data]
            begin, end, rows = word_spans(text, offsets)
            languages = part.column("lang").dictionary_encode()
            names = languages.dictionary.to_pylist()
            seeds = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names], np.uint64)
            owner = np.repeat(np.arange(part.num_rows), np.diff(rows))
            piece = np.cumsum(is_break[data])[begin]
            joined = np.zeros(len(begin), bool)
            joined[:-1] = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
            yield Slab(text.tobytes(), begin, end, word_hashes(text, offsets)[0], languages.indices.to_numpy()[owner],
                       rows, names, seeds, joined)


def _counted(docs: DataFrame, keys_of: Callable[[Slab], Iterator[np.ndarray]], least: int) -> DataFrame:
    """``key, n`` of all keys found ``least`` times or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def summed() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            return pa.record_batch({"key": keys.view(np.int64), "n": n.astype(np.int64)})

        for slab in _slabs(batches):
            held += keys_of(slab)
            if sum(map(len, held)) > HELD_KEYS:
                yield summed()
        yield summed()

    return store(docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
                 .where(F.col("n") >= least), "phrase_counts")


def _texts(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``lang, phrase, n`` for the keys of ``counts``.

    Every text is read once, in growing shares: few texts name the common
    phrases, and the others are only asked for those still without a name.
    """
    share, named = F.pmod(F.xxhash64("text"), F.lit(SHARES[-1])), []
    for first, end in zip(SHARES[:-1], SHARES[1:]):
        found = _named(docs.where((share >= first) & (share < end)), flag_keys(counts))
        named.append(store(counts.join(found, "key"), "phrases"))
        counts = store(counts.join(named[-1], "key", "left_anti"), "phrase_counts")
    return reduce(DataFrame.unionByName, named).select("lang", "phrase", "n")


def _named(docs: DataFrame, flags: np.ndarray) -> DataFrame:
    """``key, lang, phrase`` of every flagged phrase of the texts."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for slab in _slabs(batches):
            places = np.arange(len(slab.hashes))
            totals = mix(slab.seeds)
            keys, first, sizes = [totals], [np.arange(len(totals))], [np.zeros(len(totals), np.int64)]
            for size in range(1, MOST_WORDS + 1):
                if size > 1:
                    places = places[slab.joined[places + size - 2]]
                own = slab.keys(size, places)
                hit = np.flatnonzero(flagged(flags, own))
                own, at = np.unique(own[hit], return_index=True)
                keys.append(own)
                first.append(places[hit[at]])
                sizes.append(np.full(len(own), size))
            own, at = np.unique(np.concatenate(keys), return_index=True)
            new = at[~np.isin(own, seen, assume_unique=True)]
            seen = np.union1d(seen, own) if len(seen) < HELD_KEYS else own
            keys, first, sizes = (np.concatenate(x)[new] for x in (keys, first, sizes))
            spans = list(zip(slab.begin.tolist(), slab.end.tolist()))
            yield pa.record_batch({
                "key": keys.view(np.int64),
                "lang": pa.array([slab.names[slab.language[i] if n else i] for i, n in zip(first.tolist(), sizes.tolist())], pa.string()),
                "phrase": pa.array([b" ".join([slab.text[a:b] for a, b in spans[i:i + n]]) if n else b""
                                    for i, n in zip(first.tolist(), sizes.tolist())], pa.binary()).cast(pa.string())})

    return docs.mapInArrow(find, "key long, lang string, phrase string").groupBy("key").agg(F.min("lang").alias("lang"), F.min("phrase").alias("phrase"))


def phrase_counts(docs: DataFrame, least: int = LEAST_TIMES) -> DataFrame:
    """``lang, phrase, n`` of every run of up to four words that occurs ``least`` times or more in a language.

    The empty phrase counts all words of its language.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))

    def short(slab: Slab) -> Iterator[np.ndarray]:
        yield mix(slab.seeds)[slab.language]
        yield slab.keys(1, np.arange(len(slab.hashes)))
        yield slab.keys(2, np.flatnonzero(slab.joined))

    few = _counted(docs, short, least)
    flags = flag_keys(few)

    def long(slab: Slab) -> Iterator[np.ndarray]:
        pairs = np.zeros(len(slab.hashes) + MOST_WORDS, bool)
        places = np.flatnonzero(slab.joined)
        pairs[places] = flagged(flags, slab.keys(2, places))
        inside = pairs[:len(slab.hashes)].copy()
        for size in range(3, MOST_WORDS + 1):
            inside &= pairs[size - 2:][:len(inside)]
            yield slab.keys(size, np.flatnonzero(inside))

    counts = few.unionByName(_counted(docs, long, least))
    return _texts(docs, counts)


def _parts(words: Column) -> Sequence[Column]:
    """In a stream ordered by ``words``: the counts of each phrase's first 1, 2 and 3 of these words."""
    stream = Window.partitionBy("lang", F.get(words, F.lit(0))).orderBy(words).rowsBetween(Window.unboundedPreceding, 0)
    return [F.last(F.when(F.col("size") == k, F.col("n")), ignorenulls=True).over(stream) for k in range(1, MOST_WORDS)]


def best_phrases(docs: DataFrame, least: int = LEAST_TIMES, best: int = BEST) -> DataFrame:
    """Each language's ``best`` phrases of two to four words: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times is cut where its parts, found ``l`` and ``r``
    times, speak least for it; ``score`` is ``SCALE * a / (l + r)`` there, rounded
    down. ``n`` counts the language's words. A phrase of which a longer one makes up
    ``ABSORBED`` percent is left out. Case matters only beyond A-Z; punctuation and
    line ends part phrases. A null text is empty, a null language ``und``. Repeated
    rows count again. Only ``text`` and ``lang`` are read.
    """
    every = phrase_counts(docs, least)
    totals = every.where("phrase = ''").select("lang", F.col("n").alias("total"))
    counts = every.where("phrase <> ''").withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    forward = store(counts.select("*", *[c.alias(f"l{k}") for k, c in enumerate(_parts(F.col("words")), 1)]), "phrases_forward")
    backward = store(counts.select("*", *[c.alias(f"r{k}") for k, c in enumerate(_parts(F.reverse("words")), 1)]), "phrases_backward")

    def absorbed(stream: DataFrame, side: str, start: int) -> DataFrame:
        """Phrases that one more word at the stream's far end makes up."""
        part = F.get(F.array(*[f"{side}{k}" for k in range(1, MOST_WORDS)]), F.col("size") - 2)
        return (stream.where((F.col("size") > 2) & (100 * F.col("n") >= ABSORBED * part))
                .select("lang", F.array_join(F.slice("words", F.lit(start), F.col("size") - 1), " ").alias("phrase")))

    gone = absorbed(forward, "l", 1).union(absorbed(backward, "r", 2)).distinct()
    cuts = F.array_compact(F.array(*[
        F.when(F.col("size") > k, F.struct(
            F.expr(f"(cast(n as decimal(20)) * {SCALE}) div (cast(l{k} as decimal(20)) + rest[size - {k} - 1])").alias("score"),
            F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.expr(f"rest[size - {k} - 1]").alias("r")))
        for k in range(1, MOST_WORDS)]))
    candidates = (forward.where("size > 1").hint("merge").join(
        backward.select("lang", "phrase", F.array("r1", "r2", "r3").alias("rest")), ["lang", "phrase"])
        .join(gone.hint("merge"), ["lang", "phrase"], "left_anti")
        .select("lang", "phrase", F.col("n").alias("a"), F.array_min(cuts).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def best_phrases_job(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language in the whole document table."""
    return best_phrases(spark.read.parquet(f"{root}/documents.parquet"))
