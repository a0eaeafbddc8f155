"""A data sink that sends messages and records each one as it is sent.

Writing an outbox to the sink sends its rows from the tasks that hold them.
Every finished message is on record at once, not when its task ends, so a task
or a run that stops half-way leaves behind what it did. A task that Spark starts
again reads what its earlier attempts recorded and leaves those messages out. A
message is sent twice only if its task dies between the service's answer and the
record; the service gets the message's key to notice that.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator

from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

# A transport sends one body and returns (delivered, response text); it may raise.
Transport = Callable[[str, str], tuple[bool, str]]

FORMAT = "recorded_messages"
RECORD = "message_key string, attempts int, sent boolean, response string"


def attempt(transport: Transport, key: str, body: str, max_attempts: int, delay: float, sleep) -> tuple[int, bool, str | None]:
    """Send one message, up to ``max_attempts`` times: the attempts made, whether it was accepted, and the last response."""
    response = None
    for n in range(1, max_attempts + 1):
        if n > 1:
            sleep(delay)
        try:
            accepted, response = transport(key, body)
        except Exception as exc:
            accepted, response = False, f"error: {exc}"
        if accepted:
            return n, True, response
    return max_attempts, False, response


class _Record:
    """The files in which one partition's attempts record what they sent."""

    def __init__(self, folder: str, partition: int):
        from pyarrow import fs

        self._store, self._folder = fs.FileSystem.from_uri(folder)
        self._store.create_dir(self._folder, recursive=True)
        self._prefix = f"{self._folder}/part-{partition:05d}-"
        self._appends = self._store.type_name in ("local", "hdfs")
        self._out = None

    def sent(self) -> set[str]:
        """Keys that earlier attempts recorded as sent; a line cut off by a crash doesn't count."""
        from pyarrow import fs

        keys = set()
        for file in self._store.get_file_info(fs.FileSelector(self._folder)):
            if file.path.startswith(self._prefix):
                with self._store.open_input_stream(file.path) as lines:
                    for line in lines.read().split(b"\n")[:-1]:
                        entry = json.loads(line)
                        if entry["sent"]:
                            keys.add(entry["message_key"])
        return keys

    def add(self, **entry) -> None:
        """Write an entry where it outlasts this process: at the end of a file, or as an object of its own where files can't grow."""
        if not self._out:
            self._out = self._store.open_output_stream(f"{self._prefix}{uuid.uuid4().hex}.json")
        self._out.write(json.dumps(entry).encode() + b"\n")
        self._out.flush()
        if not self._appends:
            self.close()

    def close(self) -> None:
        if self._out:
            self._out.close()
        self._out = None


def send_recorded(messages: DataFrame, transport: Transport, folder: str, max_attempts: int = 5, delay: float = 5.0,
                  sleep=time.sleep) -> None:
    """Send the rows of ``messages`` (``message_key``, ``body``), recording each in ``folder``.

    ``folder`` belongs to this call. ``messages`` must be a written table, so that
    a task started again gets the same rows.
    """
    class Writer(DataSourceWriter):
        def write(self, rows: Iterator) -> WriterCommitMessage:
            record = _Record(folder, TaskContext.get().partitionId())
            done = record.sent()
            try:
                for row in rows:
                    if row.message_key not in done:
                        attempts, sent, response = attempt(transport, row.message_key, row.body, max_attempts, delay, sleep)
                        record.add(message_key=row.message_key, attempts=attempts, sent=bool(sent), response=response)
            finally:
                record.close()
            return WriterCommitMessage()

    class Messages(DataSource):
        @classmethod
        def name(cls) -> str:
            return FORMAT

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return Writer()

    messages.sparkSession.dataSource.register(Messages)
    messages.select("message_key", "body").write.format(FORMAT).mode("append").save()


def read_record(spark: SparkSession, record: str) -> DataFrame:
    """Every message recorded in ``record`` and the folders below it, also by runs that stopped; none if there is no such folder."""
    try:
        return _read(spark, record)
    except AnalysisException:
        return spark.createDataFrame([], RECORD)


def _read(spark: SparkSession, record: str) -> DataFrame:
    return spark.read.schema(RECORD).option("mode", "DROPMALFORMED").option("recursiveFileLookup", "true").json(record)
