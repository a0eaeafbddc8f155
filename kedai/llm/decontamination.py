"""Benchmark decontamination by latent semantic retrieval.

Passages are compared as TF-IDF vectors over the benchmark's vocabulary,
reduced by a truncated singular value decomposition. The decomposition is
randomised and distributed: tasks multiply the passages of all documents with a
thin matrix and only the products' sum travels. Document passages close to an item are
then compared with it word by word: the longest common subsequence must hold
most of the item, and most of its last part, where the answer stands. That
finds paraphrases and copies with insertions, and lets go of passages that
share no more than the topic. Passages that share a run of ``RUN`` words with
an item, or hold all of a shorter one, are compared with it in any case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.exchange import added
from kedai.llm.words import mix, slabs, word_hashes

RANK = 64
STRIDE = 32
PASSAGE = 2 * STRIDE
#: Words in more than one of so many documents don't tell passages apart.
COMMON = 20
#: Least cosine of a passage and an item, and least part of the item's vector that the passage makes up.
CLOSE = 0.4
HELD = 0.35
RUN = 5
LEAST_SHARED = 0.6
ANSWER = 1 / 4
#: All documents together weigh as much as the average one in the decomposition; fewer than so many weigh less.
FEW_DOCUMENTS = 2_000
#: Items are compared in blocks of so many, each small enough for every task.
BLOCK_ITEMS = 20_000
FOUND = "doc_id long, item_id long, shared double, first_word long, end_word long"


@dataclass
class LatentIndex:
    """Items of the benchmark: their words, and their places in the latent space."""

    ids: np.ndarray
    words: list[np.ndarray]
    terms: np.ndarray
    weights: np.ndarray
    space: np.ndarray
    places: np.ndarray
    lengths: np.ndarray

    def codes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are terms with a weight, and which terms they are."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = np.flatnonzero((self.terms[at] == hashes) & (self.weights[at] > 0))
        return known, at[known]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _passages(index: LatentIndex, hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Passages of ``PASSAGE`` words at every ``STRIDE`` words: the document and
    first word of each that has a term, and its terms as passage and code pairs."""
    at, codes = index.codes(hashes)
    doc = np.searchsorted(rows, at, "right") - 1
    steps = np.maximum(1, -(-(np.diff(rows) - STRIDE) // STRIDE))
    first = np.r_[0, np.cumsum(steps)]
    step = (at - rows[doc]) // STRIDE
    here = np.where(step < steps[doc], first[doc] + step, -1)
    before = np.where(step > 0, first[doc] + step - 1, -1)
    both = np.r_[here, before]
    passages, own = np.unique(both[both >= 0], return_inverse=True)
    doc = np.searchsorted(first, passages, "right") - 1
    return doc, rows[doc] + (passages - first[doc]) * STRIDE, own, np.r_[codes, codes][both >= 0]


def _sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Rows of ``values`` summed by owner."""
    total = np.zeros((n, values.shape[1]))
    if len(owner):
        order = np.argsort(owner, kind="stable")
        found, starts = np.unique(owner[order], return_index=True)
        total[found] = np.add.reduceat(values[order], starts)
    return total


def build_index(docs: DataFrame, items: list[tuple[int, str]]) -> LatentIndex:
    """Count the items' words in all documents and fit the latent space."""
    batch = pa.record_batch({"text": pa.array([t for _, t in items], pa.string())})
    words: list[np.ndarray] = []
    for _, data, offsets in slabs(batch):
        hashes, rows = word_hashes(data, offsets)
        words += [hashes[a:b] for a, b in zip(rows[:-1], rows[1:])]
    terms = np.unique(np.concatenate(words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(terms), np.int64), 0
        for part in batches:
            for part, data, offsets in slabs(part):
                hashes, rows = word_hashes(data, offsets)
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = np.flatnonzero(terms[at] == hashes)
                owner = np.searchsorted(rows, known, "right") - 1
                total += np.bincount(np.unique(owner * len(terms) + at[known]) % len(terms), minlength=len(terms))
                n += part.num_rows
        yield pa.record_batch({"n": [n], "counts": pa.array([total.tobytes()], pa.binary())})

    n, total = added(docs.select("text").mapInArrow(count, "n long, counts binary"), np.int64)
    weights = np.log((n + 1) / (total + 1)) + 1
    own = [np.searchsorted(terms, w) for w in words]
    often = total * COMMON > n
    if all((~often[o]).sum() >= 3 for o in own if len(o) >= 8):
        weights[often] = 0
    index = LatentIndex(np.array([i for i, _ in items]), words, terms, weights, np.zeros((len(terms), 0)), np.zeros(0), np.zeros(0))
    index.space = _decompose(docs, index, own, n)
    places = np.stack([(index.space[o] * weights[o, None]).sum(0) for o in own])
    index.places = _unit(places)
    index.lengths = np.linalg.norm(places, axis=1) * [min(1.0, PASSAGE / len(o)) for o in own]
    return index


def _decompose(docs: DataFrame, index: LatentIndex, own: list[np.ndarray], n_docs: int) -> np.ndarray:
    """Orthonormal term vectors that span the leading part of all documents' and items' passages."""
    rank = min(RANK, len(index.terms))
    basis = np.linalg.qr(np.random.default_rng(5).normal(size=(len(index.terms), rank)))[0]

    def product(codes: np.ndarray, owner: np.ndarray, n: int, basis: np.ndarray) -> np.ndarray:
        weight = index.weights[codes, None]
        thin = _sums(basis[codes] * weight, owner, n)
        norms = np.sqrt(_sums(weight ** 2, owner, n)) + 1e-12
        return _sums(weight * (thin / norms ** 2)[owner], codes, len(basis))

    items = np.repeat(np.arange(len(own)), [len(o) for o in own])
    for _ in range(2):
        def multiply(batches: Iterator[pa.RecordBatch], basis: np.ndarray = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for _, data, offsets in slabs(batch):
                    doc, _, owner, codes = _passages(index, *word_hashes(data, offsets))
                    total += product(codes, owner, len(doc), basis)
            yield pa.record_batch({"n": [0], "counts": pa.array([total.tobytes()], pa.binary())})
        _, total = added(docs.select("text").mapInArrow(multiply, "n long, counts binary"), np.float64)
        total = np.reshape(total, basis.shape) / max(n_docs, FEW_DOCUMENTS) + product(np.concatenate(own), items, len(own), basis)
        basis = np.linalg.qr(total)[0]
    return basis


def common_subsequence(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Which words of ``item`` lie on a longest common subsequence with ``passage``."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    every = (1 << len(item)) - 1
    row = every
    for w in passage.tolist():
        if hit := places.get(w):
            met = row & hit
            row = ((row + met) | (row - met)) & every
    return np.array([not row >> i & 1 for i in range(len(item))])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, shared, first_word, end_word`` of documents that hold benchmark items.

    ``shared`` is the part of the item's words found in order between the
    two words. A document without items has no row; one with several has a
    row for each. Null and empty texts hold nothing, empty items aren't looked
    for, and repeated rows are reported once. Upper and lower case are equal in
    all scripts. Only ids and texts are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    if docs.isEmpty():
        return docs.sparkSession.createDataFrame([], FOUND)
    items = [(r.item_id, r.text) for r in benchmark.where(r"text rlike '[^\\x20\\x09-\\x0D]'")
             .select("item_id", F.lower("text").alias("text")).distinct().orderBy("item_id").toLocalIterator()]
    blocks = [items[i:i + BLOCK_ITEMS] for i in range(0, len(items), BLOCK_ITEMS)]
    found = [docs.mapInArrow(_search(build_index(docs, b)), FOUND) for b in blocks]
    return (reduce(DataFrame.union, found, docs.sparkSession.createDataFrame([], FOUND)).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("shared", "first_word", "end_word")).alias("best")).select("doc_id", "item_id", "best.*"))


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the run of words that starts at each word."""
    runs = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i, factor in enumerate(mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)):
        runs += words[i:len(runs) + i] * factor
    return runs


def _item_runs(items: list[np.ndarray]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of run: the items' runs in ascending order, and the item of each."""
    tables = []
    for length in sorted({min(RUN, len(w)) for w in items}):
        own = [(i, np.unique(_runs(w, length))) for i, w in enumerate(items) if min(RUN, len(w)) == length]
        runs, owner = np.concatenate([r for _, r in own]), np.repeat([i for i, _ in own], [len(r) for _, r in own])
        order = np.argsort(runs, kind="stable")
        tables.append((length, runs[order], owner[order]))
    return tables


def _shared_runs(tables: list[tuple[int, np.ndarray, np.ndarray]], hashes: np.ndarray, rows: np.ndarray) -> set[tuple[int, int, int]]:
    """Document, first word and item of every passage that shares a run with an item."""
    found = set()
    for length, runs, owner in tables:
        own = _runs(hashes, length)
        low = np.searchsorted(runs, own)
        at = np.flatnonzero(runs[np.minimum(low, len(runs) - 1)] == own)
        doc = np.searchsorted(rows, at, "right") - 1
        inside = at + length <= rows[doc + 1]
        at, doc = at[inside], doc[inside]
        first = rows[doc] + (at - rows[doc]) // STRIDE * STRIDE
        high = np.searchsorted(runs, own[at], "right")
        for d, f, a, b in set(zip(doc.tolist(), first.tolist(), low[at].tolist(), high.tolist())):
            found.update((d, f, i) for i in owner[a:b].tolist())
    return found


def _search(index: LatentIndex):
    tables = _item_runs(index.words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slabs(batch):
                hashes, rows = word_hashes(data, offsets)
                doc, first, owner, codes = _passages(index, hashes, rows)
                rows_found = []
                ids = part.column("doc_id").to_pylist()
                vectors = _sums(index.space[codes] * index.weights[codes, None], owner, len(doc))
                possible = _shared_runs(tables, hashes, rows)
                for a in range(0, len(doc), 4096):
                    along = vectors[a:a + 4096] @ index.places.T
                    close = along >= np.maximum(CLOSE * np.linalg.norm(vectors[a:a + 4096], axis=1)[:, None], HELD * index.lengths)
                    possible.update((int(doc[p + a]), int(first[p + a]), i) for p, i in np.argwhere(close & (along > 0)).tolist())
                for d, at, i in possible:
                    item = index.words[i]
                    start, end = max(rows[d], at - len(item)), min(rows[d + 1], at + PASSAGE + len(item))
                    if np.isin(item, hashes[start:end]).mean() >= LEAST_SHARED:
                        met = common_subsequence(item, hashes[start:end])
                        answer = met[-max(1, int(len(item) * ANSWER)):]
                        if met.mean() >= LEAST_SHARED and answer.mean() >= LEAST_SHARED:
                            rows_found.append((ids[d], int(index.ids[i]), float(met.mean()), int(start - rows[d]), int(end - rows[d])))
                columns = list(zip(*rows_found)) or [()] * 5
                yield pa.record_batch({name: pa.array(c, pa.float64() if name == "shared" else pa.int64()) for name, c in zip(
                    ("doc_id", "item_id", "shared", "first_word", "end_word"), columns)})
    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without ``doc_id`` stay."""
    return docs.join(find_contamination(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def find_contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items in the whole document table."""
    return find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
