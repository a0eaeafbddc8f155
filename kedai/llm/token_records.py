"""Documents as token ids in length-delimited binary records.

A record file is a sequence of records in ascending ``doc_id`` order; files
follow one another by name. All numbers are little-endian:

====================  =====================================================
4 bytes               length of the payload
4 bytes               masked CRC-32 of these four bytes
payload               8 bytes doc_id, 1 byte width of an id (2 or 4), ids
4 bytes               masked CRC-32 of the payload
1 byte                line feed
====================  =====================================================

A checksum is masked, as ``rotate right by 15, plus 0xA282EAD8``, so that a
checksum stored inside data that is checksummed again keeps its strength.
The ``index`` table beside the files has every record's file, byte offset and
length, so a training job can read records in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kedai.llm.subwords import encoder, vocabulary_path
from kedai.session import new_location

END_ID = 1
NO_ID = -(1 << 63)
INDEX = ("file string, doc_id long, offset long, length long, start_in_file long, n_tokens long, ids_crc32 long")


def masked_crc32(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray) -> bytes:
    """One record without its line feed, which the writer adds."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = struct.pack("<qB", doc_id, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<I", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc32(length)), payload,
                     struct.pack("<I", masked_crc32(payload))))


def records(data: bytes) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Offset, length, doc_id and ids of every record; raises ``ValueError`` on damage."""
    at = 0
    while at < len(data):
        head = data[at:at + 4]
        if len(data) < at + 8 or struct.unpack_from("<I", data, at + 4)[0] != masked_crc32(head):
            raise ValueError(f"damaged record length at byte {at}")
        size = struct.unpack("<I", head)[0]
        payload = data[at + 8:at + 8 + size]
        if len(data) < at + size + 13 or struct.unpack_from("<I", data, at + 8 + size)[0] != masked_crc32(payload):
            raise ValueError(f"damaged record at byte {at}")
        doc_id, width = struct.unpack_from("<qB", payload)
        yield at, size + 13, doc_id, np.frombuffer(payload, f"<u{width}", offset=9)
        at += size + 13


def write_token_records(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Write ``doc_id`` and ``text`` as record files under ``path``; returns the index.

    Each text's ids are followed by ``end_id``, so a null or empty text has
    that one id. Rows that share a ``doc_id`` each get a record; rows without
    one come first. Other columns aren't written. Spark's own writer commits
    the files, on any file system, so a lost executor leaves no partial file.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids, ends = encoder(vocabulary).encode(part.column("text").to_pylist())
                yield pa.record_batch({"record": pa.array(
                    [frame(NO_ID if d is None else d, np.r_[ids[a:b], end_id])
                     for d, a, b in zip(part.column("doc_id").to_pylist(), ends[:-1], ends[1:])], pa.binary())})
        encoder.cache_clear()  # Workers are used again; they needn't hold the vocabulary and its words any more.

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\n").option("compression", "none").text(f"{path}/records"))
    _read_files(docs.sparkSession, path).mapInArrow(_index, INDEX).write.parquet(f"{path}/index")
    return read_index(docs.sparkSession, path)


def _read_files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{path}/records")
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, file in enumerate(batch.column("file").to_pylist()):
            rows, start = [], 0
            for offset, length, doc_id, ids in records(batch.column("content")[i].as_py()):
                rows.append((file, None if doc_id == NO_ID else doc_id, offset, length, start, len(ids),
                             zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
            yield pa.record_batch([pa.array(c, pa.string() if n == "file" else pa.int64()) for c, n in zip(
                zip(*rows), INDEX.split()[::2])], [c.split()[0] for c in INDEX.split(", ")]) if rows else _nothing()


def _nothing() -> pa.RecordBatch:
    names = [c.split() for c in INDEX.split(", ")]
    return pa.record_batch({n: pa.array([], pa.string() if t == "string" else pa.int64()) for n, t in names})


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, file, offset, length`` of every record.

    ``start`` counts the ids of all records before it, over all files.
    """
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
             .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return index.join(files, "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32",
        "file", "offset", "length")


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, ids`` of every record, checked against its checksums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                for _, _, doc_id, ids in records(content.as_py()):
                    yield pa.record_batch({"doc_id": pa.array([None if doc_id == NO_ID else doc_id], pa.int64()),
                                           "ids": pa.array([ids.astype(np.int64)], pa.list_(pa.int64()))})
    return _read_files(spark, path).mapInArrow(run, "doc_id long, ids array<long>")


def token_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole document table as token records and report what they hold."""
    return write_token_records(spark.read.parquet(f"{root}/documents.parquet"),
                               new_location(spark, "token_records"), vocabulary_path())
