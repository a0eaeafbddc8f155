"""Toxic spans and document scores by a linear-chain conditional random field.

Words are runs of letters. Labels say which documents are toxic, not which
words, so words that occur almost only in toxic documents form a lexicon, and
its words inside toxic documents are the labelled tokens. The field learns a
weight for each lexicon word and for each pair of neighbouring tags;
forward-backward marginals give every word its probability of being toxic.
A document's score is a logistic function of its expected number of toxic
words and of its most toxic word.

Beyond ``REACH`` words from any lexicon word the marginals no longer depend on
it, so only stretches around lexicon words are walked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.exchange import added, store
from kedai.llm.key_flags import flag_keys, flagged
from kedai.llm.words import slabs, word_hashes, word_spans
from kedai.session import hand_over_few_texts

FOLDS = 5
#: Weights are fitted on parts of about so many labelled documents, side by side, and then averaged.
PART_DOCUMENTS = 12_000
LEAST_DOCUMENTS = 4
LEAST_SHARE = 0.8
CHANCE = 0.05
REACH = 16
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
SCORES = "doc_id long, held_out boolean, score double, predicted int, spans array<struct<start:int,end:int>>"


def held_out(doc_id, folds: int = FOLDS):
    """Whether a row belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


@dataclass
class ToxicityModel:
    """``lexicon`` is sorted; ``words`` has a weight for each of its entries and, last, for any other word."""

    lexicon: np.ndarray
    words: np.ndarray
    tags: np.ndarray
    document: np.ndarray

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place in the lexicon; its length for other words."""
        if not len(self.lexicon):
            return np.zeros(len(hashes), np.int64)
        at = np.searchsorted(self.lexicon, hashes)
        return np.where(self.lexicon[np.minimum(at, len(self.lexicon) - 1)] == hashes, at, len(self.lexicon))

    def marginals(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sequences as rows (-1 pads them): each tag's marginal, and each pair's summed over positions."""
        present = codes >= 0
        own = np.ones((*codes.shape, 2))
        own[..., 1] = np.exp(np.clip(self.words[codes], -30, 30))
        step = np.exp(self.tags)
        n, length = codes.shape
        forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
        forward[0] = own[:, 0] / own[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            now = (forward[t - 1] @ step) * own[:, t]
            forward[t] = np.where(present[:, t, None], now / now.sum(1, keepdims=True), forward[t - 1])
        for t in range(length - 2, -1, -1):
            now = (own[:, t + 1] * backward[t + 1]) @ step.T
            backward[t] = np.where(present[:, t + 1, None], now / now.sum(1, keepdims=True), 1.0)
        both = forward * backward
        both /= both.sum(2, keepdims=True)
        ahead = own.transpose(1, 0, 2)[1:] * backward[1:]
        pairs = forward[:-1, :, :, None] * step * ahead[:, :, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        return both[..., 1].T * present, (pairs * present.T[1:, :, None, None]).sum((0, 1))

    def tag(self, codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each document's expected toxic words and highest marginal; words over one half with their documents."""
        n = len(rows) - 1
        hits = np.flatnonzero(codes < len(self.lexicon))
        if not len(hits):
            return np.zeros(n), np.zeros(n), hits, hits
        doc = np.searchsorted(rows, hits, "right") - 1
        first, end = np.maximum(hits - REACH, rows[doc]), np.minimum(hits + REACH + 1, rows[doc + 1])
        new = np.r_[True, first[1:] > end[:-1]] | np.r_[True, doc[1:] != doc[:-1]]
        first, doc, end = first[new], doc[new], end[np.r_[np.flatnonzero(new)[1:] - 1, len(new) - 1]]
        order = np.argsort(end - first)
        expected, highest, toxic, owner = np.zeros(n), np.zeros(n), [], []
        for some in np.array_split(order, max(1, len(order) // 256)):
            place = first[some, None] + np.arange((end - first)[some].max())
            inside = place < end[some, None]
            p, _ = self.marginals(np.where(inside, codes[np.minimum(place, len(codes) - 1)], -1))
            np.add.at(expected, doc[some], p.sum(1))
            np.maximum.at(highest, doc[some], p.max(1))
            toxic.append(place[p >= 0.5])
            owner.append(np.broadcast_to(doc[some, None], p.shape)[p >= 0.5])
        return expected, highest, np.concatenate(toxic), np.concatenate(owner)

    def score(self, expected: np.ndarray, highest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(_document_features(expected, highest) @ self.document)))


def _document_features(expected: np.ndarray, highest: np.ndarray) -> np.ndarray:
    return np.stack([np.ones_like(expected), np.log1p(expected), highest], 1)


def _fit_field(lexicon: np.ndarray, codes: np.ndarray, gold: np.ndarray) -> ToxicityModel:
    """Weights that make the labelled tags likely, by gradient steps with a small penalty."""
    model = ToxicityModel(lexicon, np.zeros(len(lexicon) + 1), np.zeros((2, 2)), np.zeros(3))
    present = codes >= 0
    seen = np.bincount(codes[present], minlength=len(lexicon) + 1) + 1.0
    pairs_seen = np.zeros((2, 2))
    np.add.at(pairs_seen, (gold[:, :-1][present[:, 1:]], gold[:, 1:][present[:, 1:]]), 1)
    for _ in range(60):
        p, pairs = model.marginals(codes)
        model.words += 4 * (np.bincount(codes[present], (gold - p)[present], len(lexicon) + 1) / seen - 0.001 * model.words)
        model.tags += 2 * ((pairs_seen - pairs) / max(1.0, pairs_seen.sum()) - 0.001 * model.tags)
    return model


def _fit_documents(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(features.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (weights * (labels - p)) - 0.1 * w
        w += np.linalg.solve((features * (weights * p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(len(w)), slope)
    return w


def _toxic_words(parts: DataFrame, totals: dict[int, int]) -> list:
    """Words that stand almost only in toxic documents, and more often than chance explains.

    A word passes if the chance to meet as many toxic documents among its own (by
    Chernoff's bound), times the number of words tried, is at most ``CHANCE``.
    """
    words = store(parts.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS), "word_labels")
    bad, good = F.col("bad"), F.col("n") - F.col("bad")
    usual = totals[1] / (totals[0] + totals[1])
    surprise = bad * F.log(bad / F.col("n") / usual) + F.when(good > 0, good * F.log(good / F.col("n") / (1 - usual))).otherwise(0.0)
    return words.where((bad > 0) & (bad >= LEAST_SHARE * F.col("n"))
                       & (surprise >= float(np.log(max(1, words.count()) / CHANCE)))).select("word").collect()


class Guesses:
    """Documents with the label that ``rows`` (``doc_id, toxic``) may give them, told by bitmaps in every task.

    Every labelled document is among them, once for each of its labels, with few
    others. So texts stay where they are, and only what is made of them is joined.
    """

    def __init__(self, docs: DataFrame, rows: DataFrame):
        key = F.xxhash64(F.col("doc_id").cast("string")).alias("key")
        self.docs = docs.where("doc_id is not null").select("doc_id", "text", key)
        self.rows = rows
        self.flags = docs.sparkSession.sparkContext.broadcast([flag_keys(rows.where(F.col("toxic") == k).select(key)) for k in (0, 1)])

    def map(self, run: Batches, schema: str, columns: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
        """What ``run`` makes of batches of these columns and ``toxic``."""
        flags = self.flags

        def guessed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column("key").to_numpy().view(np.uint64)
                for k in (0, 1):
                    some = batch.filter(pa.array(flagged(flags.value[k], keys)))
                    if some.num_rows:
                        yield pa.record_batch({**{c: some.column(c) for c in columns}, "toxic": np.full(some.num_rows, k, np.int32)})

        return self.docs.select(*columns, "key").mapInArrow(lambda batches: run(guessed(batches)), schema)

    def labelled(self, run: Batches, schema: str) -> DataFrame:
        """``map`` without wrong guesses; the result has ``doc_id`` and ``toxic``."""
        return self.map(run, schema).join(self.rows, ["doc_id", "toxic"], "left_semi")

    def wrong(self) -> DataFrame:
        """``doc_id, toxic`` of documents that don't have the label."""
        kind = self.docs.schema["doc_id"].dataType.simpleString()
        return self.map(lambda batches: batches, f"doc_id {kind}, toxic int", ("doc_id",)).join(self.rows, ["doc_id", "toxic"], "left_anti").distinct()


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the field on all labelled documents outside the held-out fold.

    Words are counted in all of them. The weights are fitted on parts that depend on
    ``doc_id`` alone, and averaged: a word's by how often each part has it. Without
    labels of both kinds the lexicon is empty and every document scores low.
    """
    rows = (labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
            .select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct())
    rows = store(rows, "labels")
    totals, found = ({r.toxic: r["count"] for r in frame.groupBy("toxic").count().collect()}
                     for frame in (rows, docs.select("doc_id").join(rows, "doc_id")))
    parts, kind = 1 + sum(found.values()) // PART_DOCUMENTS, docs.schema["doc_id"].dataType.simpleString()
    # Repeated or missing documents don't change how much the labels of either kind weigh.
    weight = np.array([totals.get(k, 0) / max(1, found.get(k, 0)) for k in (0, 1)]) * sum(found.values()) / max(1, sum(totals.values()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slabs(batch):
                hashes, ends = word_hashes(data, offsets, letters=True)
                toxic = part.column("toxic").to_numpy()
                own = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                words, at = np.unique(np.concatenate(own), return_inverse=True)
                bad = np.bincount(at, np.repeat(toxic, [len(o) for o in own]), len(words)).astype(np.int64)
                yield pa.record_batch({"word": words.view(np.int64), "bad": bad,
                                       "n": np.bincount(at, minlength=len(words)).astype(np.int64)})

    lexicon = []
    if len(totals) == 2:
        guesses, counts = Guesses(docs, rows), "word long, bad long, n long"
        words, wrong = guesses.map(count, counts), store(guesses.wrong(), "wrong_labels")
        if not wrong.isEmpty():
            # Counts are sums, so those of wrong guesses can be taken off again. Only these few texts are moved.
            texts = Guesses(docs, wrong).labelled(lambda batches: batches, f"doc_id {kind}, text string, toxic int")
            words = words.union(texts.mapInArrow(count, counts).select("word", -F.col("bad"), -F.col("n")))
        lexicon = _toxic_words(words, totals)
    model = ToxicityModel(np.sort(np.array([r.word for r in lexicon], np.int64).view(np.uint64)),
                          np.zeros(len(lexicon) + 1), np.zeros((2, 2)), np.array([-5.0, 0.0, 0.0]))
    if not lexicon:
        return model
    length = 2 * REACH + 1

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slabs(batch):
                hashes, ends = word_hashes(data, offsets, letters=True)
                codes, found = model.codes(hashes), []
                for a, b in zip(ends[:-1], ends[1:]):
                    hit = np.flatnonzero(codes[a:b] < len(model.lexicon))
                    start = a + max(0, int(hit[0]) - REACH if len(hit) else 0)
                    own = codes[start:min(b, start + length)]
                    found.append(np.r_[own, np.full(length - len(own), -1)].astype(np.int32).tobytes())
                yield pa.record_batch({"doc_id": part.column("doc_id"), "toxic": part.column("toxic"), "codes": pa.array(found, pa.binary())})

    def fit_field(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = pa.Table.from_batches(list(batches) or [pa.record_batch({"toxic": pa.array([], pa.int32()), "codes": pa.array([], pa.binary())})])
        codes = np.frombuffer(b"".join(drawn.column("codes").to_pylist()), np.int32).reshape(-1, length).astype(np.int64)
        some = codes[:, 0] >= 0
        if some.any():
            codes, toxic = codes[some], drawn.column("toxic").to_numpy()[some]
            own = _fit_field(model.lexicon, codes, ((codes >= 0) & (codes < len(model.lexicon)) & (toxic[:, None] == 1)).astype(np.int64))
            seen = np.bincount(codes[codes >= 0], minlength=len(own.words)).astype(float)
            yield pa.record_batch({"n": [len(codes)], "counts": pa.array(
                [np.concatenate([own.words * seen, seen, own.tags.ravel() * len(codes)]).tobytes()], pa.binary())})

    def dealt(rows: DataFrame) -> DataFrame:
        return rows.repartition(parts, F.pmod(F.xxhash64("doc_id"), F.lit(parts))).sortWithinPartitions("doc_id")

    n, total = added(dealt(guesses.labelled(stretches, f"doc_id {kind}, toxic int, codes binary")).select("toxic", "codes")
                     .mapInArrow(fit_field, "n long, counts binary"), np.float64)
    words, seen, tags = np.split(total, [len(model.words), 2 * len(model.words)])
    model.words, model.tags = words / np.maximum(seen, 1), tags.reshape(2, 2) / n

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slabs(batch):
                hashes, ends = word_hashes(data, offsets, letters=True)
                expected, highest, _, _ = model.tag(model.codes(hashes), ends)
                yield pa.record_batch({"doc_id": part.column("doc_id"), "toxic": part.column("toxic"), "expected": expected, "highest": highest})

    def fit_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [np.stack([batch.column(c).to_numpy().astype(float) for c in ("toxic", "expected", "highest")]) for batch in batches if batch.num_rows]
        if read:
            toxic, expected, highest = np.concatenate(read, 1)
            own = _fit_documents(_document_features(expected, highest), toxic, weight[toxic.astype(int)])
            yield pa.record_batch({"n": [len(toxic)], "counts": pa.array([(own * len(toxic)).tobytes()], pa.binary())})

    n, total = added(dealt(guesses.labelled(weigh, f"doc_id {kind}, toxic int, expected double, highest double"))
                     .select("toxic", "expected", "highest").mapInArrow(fit_documents, "n long, counts binary"), np.float64)
    model.document = total / n
    return model


def _characters(data: np.ndarray, first: int, at: np.ndarray) -> np.ndarray:
    """Code points between byte ``first`` and each byte of ``at``."""
    return np.cumsum(np.r_[0, (data[first:at.max()] & 0xC0) != 0x80])[at - first]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted, spans`` for every row of ``docs``.

    ``spans`` are the toxic words' offsets in code points. A null or empty text
    has no words and the score of a text without toxic ones. Only ``doc_id``
    and ``text`` are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slabs(batch):
                begin, end, rows = word_spans(data, offsets, letters=True)
                expected, highest, toxic, owner = model.tag(model.codes(word_hashes(data, offsets, letters=True)[0]), rows)
                spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for doc in np.unique(owner):
                    own = np.sort(toxic[owner == doc])
                    a, b = _characters(data, offsets[doc], np.stack([begin[own], end[own]]))
                    spans[doc] = [{"start": int(x), "end": int(y)} for x, y in zip(a, b)]
                score = model.score(expected, highest)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "score": score,
                    "predicted": (score >= 0.5).astype(np.int32),
                    "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out(F.col("doc_id")).alias("held_out"))
    return rows.mapInArrow(run, SCORES)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the rows whose text scores one half or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slabs(batch):
                hashes, rows = word_hashes(data, offsets, letters=True)
                expected, highest, _, _ = model.tag(model.codes(hashes), rows)
                yield part.filter(pa.array(model.score(expected, highest) < 0.5))
    return docs.mapInArrow(run, docs.schema)


def score_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the whole document table, learnt from its labelled part."""
    hand_over_few_texts(spark)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_toxicity(docs, learn_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet")))
