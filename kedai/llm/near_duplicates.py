"""Near-duplicate documents by an n-gram Jaccard join.

Two documents are linked when their sets of five-word runs share at least
three quarters of their union; a class holds everything that links reach.

1. Every document's runs are hashed. Half of the hash space is dealt out by
   range, which tells how many of a document's runs occur in no other one.
   A document with more than a quarter of such runs can't be linked with
   any, since its overlap with all the others together is too small.
2. Documents with equal sets are represented by the one with the least id.
3. Two linked sets share a run among the first quarter of their runs, in any
   order common to all. Ordering by rising frequency keeps passages that many
   documents quote out of it. Sets that share such a run form a group.
4. Each group's sets go through a dual walk of signature trees
   (``signature_tree``), which finds links and checks them exactly. A group
   over ``BLOCK_RUNS`` is first walked in blocks, each with the same few
   pivots, which connects most of it. Then the sets outside its largest part
   are walked against all blocks, so that no pair is left out.

The links found connect each class, but not every similar pair in it has one:
a pair that others already connect is skipped, and copies aren't expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kedai.llm.components import components
from kedai.llm.exchange import PACKED, ROW_BITS, grouped, pack, slices, store, unpack, width
from kedai.llm.signature_tree import links
from kedai.llm.words import SLAB_ROWS, mix, shingle_sets, slabs

BLOCK_RUNS = 1 << 21
PIVOTS = 64
NO_ID = -(1 << 63)
STATS = ("doc_id", "n", "low", "high", "sampled")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the least id in the document's class. A document
    without words has no runs and is a class of its own. Rows that share a
    ``doc_id`` count as one document; a row without one links with nothing
    and has no class. Columns besides ``doc_id`` and ``text`` aren't read.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    n = width(docs)
    rows = store(
        docs.mapInArrow(_fingerprints(n), f"{PACKED}, stats binary").repartitionById(n, "slice")
        .mapInArrow(_census(n), "slice int, stats binary, repeated binary").repartitionById(n, "slice")
        .mapInArrow(_figures, "doc_id long, n long, low long, high long, alone long"), "figures")
    classes = store(rows.where(f"n > 0 and doc_id <> {NO_ID}").groupBy("n", "low", "high")
                    .agg(F.min("doc_id").alias("doc_id"), F.min("alone").alias("alone")), "classes")
    linkable = classes.where("4 * alone <= n").select("doc_id", "low", "high")
    found = components(_links(_linkable_sets(docs, linkable), n))
    named = store(classes.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .select("n", "low", "high", F.coalesce("component", "doc_id").alias("component_id")), "named")
    return (rows.join(named, ["n", "low", "high"], "left")
            .select(F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id") != NO_ID, F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of least id of each near-duplicate class.

    Rows without a ``doc_id`` stay; of rows that share one, one stays.
    """
    first = near_duplicate_classes(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def _signature(runs: np.ndarray) -> tuple[int, int]:
    """128 bits that tell one set from another."""
    if not len(runs):
        return 0, 0
    return (int(runs.sum(dtype=np.uint64).astype(np.int64)), int(np.bitwise_xor.reduce(mix(runs)).astype(np.int64)))


def _fingerprints(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slabs(batch):
                sets = shingle_sets(data, offsets)
                ids = part.column("doc_id").to_numpy()
                halves = [s[(s & np.uint64(1 << 16)) == 0] if i != NO_ID else s[:0] for s, i in zip(sets, ids)]
                sampled = np.array([len(h) for h in halves])
                stats = np.array([(i, len(s), *_signature(s), m) for i, s, m in zip(ids, sets, sampled)], np.int64)
                dealt = slices(pack(np.concatenate(halves), np.repeat(np.arange(len(ids)), sampled)), ids, n)
                yield dealt.append_column("stats", pa.nulls(dealt.num_rows, pa.binary()))
                yield pa.record_batch({
                    "slice": pa.array([int(stats[0, 0]) % n], pa.int32()), "ids": pa.nulls(1, pa.binary()),
                    "packed": pa.nulls(1, pa.binary()), "stats": pa.array([stats.tobytes()], pa.binary())})
    return run


def _parts(batches: Iterator[pa.RecordBatch]) -> list[tuple[bytes, bytes]]:
    return [(i, p) for b in batches for i, p in zip(b.column("ids").to_pylist(), b.column("packed").to_pylist())]


def _buckets(values: np.ndarray, n: int) -> list[bytes]:
    """Rows of ``values`` by the document in their first column, for n tasks."""
    bucket = values[:, 0] % n
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(n + 1))
    return [values[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]


def _census(n: int):
    """Count each document's runs of this range that others have too; pass the documents' figures on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, figures = [], [b""]
        for batch in batches:
            for ids, packed, stats in zip(*(batch.column(c).to_pylist() for c in ("ids", "packed", "stats"))):
                if stats is None:
                    parts.append((ids, packed))
                else:
                    figures.append(stats)
        keys, ids = unpack(parts)
        same = keys[1:] == keys[:-1]
        again = np.zeros(len(keys), bool)
        again[1:] |= same
        again[:-1] |= same
        counts = np.stack(np.unique(ids[again], return_counts=True), 1).astype(np.int64)
        stats = np.frombuffer(b"".join(figures), np.int64).reshape(-1, len(STATS))
        yield pa.record_batch({"slice": pa.array(range(n), pa.int32()), "stats": pa.array(_buckets(stats, n), pa.binary()),
                               "repeated": pa.array(_buckets(counts, n), pa.binary())})
    return run


def _figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's figures, with how many of its sampled runs no other document has."""
    stats, counts = [b""], [b""]
    for batch in batches:
        stats += batch.column("stats").to_pylist()
        counts += batch.column("repeated").to_pylist()
    values = np.frombuffer(b"".join(stats), np.int64).reshape(-1, len(STATS))
    repeated = np.frombuffer(b"".join(counts), np.int64).reshape(-1, 2)
    docs, at = np.unique(np.r_[values[:, 0], repeated[:, 0]], return_inverse=True)
    total = np.bincount(at[len(values):], repeated[:, 1], len(docs)).astype(np.int64)
    yield pa.record_batch({**{c: values[:, i] for i, c in enumerate(STATS[:-1])},
                           "alone": values[:, -1] - total[at[:len(values)]]})


def _linkable_sets(docs: DataFrame, linkable: DataFrame) -> DataFrame:
    """``doc_id, n, runs`` of the documents that may have links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slabs(batch):
                own = [(i, s) for i, low, high, s in zip(
                    *(part.column(c).to_pylist() for c in ("doc_id", "low", "high")), shingle_sets(data, offsets))
                    if _signature(s) == (low, high)]
                yield pa.record_batch({
                    "doc_id": pa.array([i for i, _ in own], pa.int64()),
                    "n": pa.array([len(s) for _, s in own], pa.int64()),
                    "runs": pa.array([s.tobytes() for _, s in own], pa.binary())})
    return store(docs.join(linkable, "doc_id").mapInArrow(run, "doc_id long, n long, runs binary"), "sets")


def _first_runs(sets: DataFrame, n: int) -> DataFrame:
    """The first quarter of each set's runs by rising frequency, dealt out by range.

    Runs that no other set has come first and can't link anything, so they
    count but aren't returned. Frequencies count as powers of two.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                runs = [np.frombuffer(r, np.uint64) for r in part.column("runs").to_pylist()]
                rows = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
                yield slices(pack(np.concatenate(runs), rows), part.column("doc_id").to_numpy(), n)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = unpack(_parts(batches))
        if not len(keys):
            return
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        times = np.diff(np.r_[starts, len(keys)])
        often = np.repeat(np.ceil(np.log2(times)).astype(np.uint64), times)
        order = np.lexsort((ids, ids % n))
        ids, often, keys = ids[order], often[order], keys[order]
        shared = often > 0
        heads = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        figures = np.stack([ids[heads], np.diff(np.r_[heads, len(ids)]), np.add.reduceat(shared.astype(np.int64), heads)], 1)
        runs = (keys << np.uint64(16) | often)[shared]
        cuts = np.searchsorted(ids[shared] % n, np.arange(n + 1))
        yield pa.record_batch({
            "slice": pa.array(range(n), pa.int32()), "figures": pa.array(_buckets(figures, n), pa.binary()),
            "runs": pa.array([runs[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(f, r) for b in batches for f, r in zip(b.column("figures").to_pylist(), b.column("runs").to_pylist())]
        figures = np.frombuffer(b"".join(f for f, _ in parts), np.int64).reshape(-1, 3)
        runs = np.frombuffer(b"".join(r for _, r in parts), np.uint64)
        ids, at = np.unique(figures[:, 0], return_inverse=True)
        size, shared = (np.bincount(at, figures[:, i], len(ids)).astype(np.int64) for i in (1, 2))
        row = np.repeat(at, figures[:, 2])
        order = np.lexsort((runs, runs & ROW_BITS, row))
        rank = np.arange(len(runs)) - np.repeat(np.cumsum(shared) - shared, shared)
        first = rank < np.repeat(size // 4 + 1 - (size - shared), shared)
        runs, row = runs[order][first], row[order][first]
        for start in range(0, len(ids), SLAB_ROWS):
            a, b = np.searchsorted(row, (start, start + SLAB_ROWS))
            yield slices(pack(runs[a:b], row[a:b] - start), ids[start:start + SLAB_ROWS], n)

    return (sets.mapInArrow(deal, PACKED).repartitionById(n, "slice")
            .mapInArrow(count, "slice int, figures binary, runs binary").repartitionById(n, "slice")
            .mapInArrow(choose, PACKED))


def _links(sets: DataFrame, n: int) -> DataFrame:
    """``a, b``: links that connect every class of near duplicates."""
    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids = unpack(_parts(batches))
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        heads = np.repeat(ids[starts], np.diff(np.r_[starts, len(keys)]))
        pairs = np.unique(np.stack([ids, heads], 1)[ids != heads], axis=0)
        yield pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})

    groups = components(_first_runs(sets, n).repartitionById(n, "slice").mapInArrow(share, "a long, b long"))
    groups = store(sets.select("doc_id", "n").join(groups.withColumnRenamed("node", "doc_id"), "doc_id"), "groups")
    sizes = store(groups.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_RUNS).cast("int").alias("blocks"),
                                                  F.count("*").alias("docs")), "sizes")
    placed = groups.join(sizes, "component").withColumn("block", F.pmod(F.hash("doc_id"), "blocks"))
    everywhere = F.pmod(F.xxhash64("doc_id"), "docs") < PIVOTS
    blocks = placed.withColumn("q", F.explode(F.when(
        everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))))
    found = store(_walk(sets, blocks.select("doc_id", "component", F.lit(0).alias("p"), "q", F.lit(0).alias("side"),
                                            F.col("doc_id").alias("part")), n), "links")
    large = placed.where("blocks > 1")
    if not large.take(1):
        return found
    parts = components(found).withColumnsRenamed({"node": "doc_id", "component": "part"})
    large = large.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))
    main = store(large.groupBy("component", "part").agg(F.sum("n").alias("n")).groupBy("component").agg(
        F.max_by("part", "n").alias("main"), F.ceil((F.sum("n") - F.max("n")) / BLOCK_RUNS).cast("int").alias("others")), "main")
    # Blocks of other parts are numbered first, then those of the main part; two of the latter need no walk.
    rest = (large.join(main, "component").where("others > 0").withColumn("in_main", F.expr("part = main"))
            .withColumn("side", F.when(F.col("in_main"), F.col("others") + F.col("block"))
                        .otherwise(F.pmod(F.hash("doc_id"), "others")))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("others") - 1 + F.when(
                F.col("in_main"), 0).otherwise(F.col("blocks"))))))
    return found.union(_walk(sets, rest.select(
        "doc_id", "component", F.least("side", "with").alias("p"), F.greatest("side", "with").alias("q"), "side", "part"), n))


def _walk(sets: DataFrame, places: DataFrame, n: int) -> DataFrame:
    """``a, b``: links among the sets placed together by ``component, p, q``.

    Sets with one ``part`` are connected already. If a place has two sides,
    links are looked for between them only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, ("component", "p", "q")):
            ids = group.column("doc_id").to_numpy()
            found = links([np.frombuffer(r, np.uint64) for r in group.column("runs").to_pylist()],
                          group.column("side").to_numpy(), group.column("part").to_numpy())
            pairs = np.array(found, np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return (sets.select("doc_id", "runs").join(places, "doc_id").repartition(n, "component", "p", "q")
            .sortWithinPartitions("component", "p", "q").mapInArrow(run, "a long, b long"))


def near_duplicate_classes_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of the whole document table."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet"))
