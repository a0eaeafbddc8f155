"""Messages are recorded one by one, also by tasks and runs that die. Recipients are made up for the tests."""

import pytest

from kedai.sources.send_record import read_record, send_recorded


@pytest.fixture
def outbox(spark, tmp_path):
    path = str(tmp_path / "outbox")
    spark.createDataFrame([(f"k{i}", "{}") for i in range(20)], "message_key string, body string").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def test_a_run_that_dies_leaves_its_finished_sends_on_record(spark, tmp_path, outbox):
    calls, record = tmp_path / "calls", str(tmp_path / "record")

    def dies_at_the_eighth(key, body):
        with open(calls, "a+") as f:
            f.seek(0)
            if len(f.read().split()) == 7:
                raise SystemExit("killed")
            f.write(key + "\n")
        return True, None

    with pytest.raises(Exception):
        send_recorded(outbox, dies_at_the_eighth, record + "/run=1", sleep=lambda s: None)
    first = {r.message_key for r in read_record(spark, record).where("sent").collect()}
    assert first == set(calls.read_text().split()) and len(first) == 7
    # Started again in the same place, a task leaves out what its earlier attempt sent.
    send_recorded(outbox, lambda key, body: (True, "again"), record + "/run=1", sleep=lambda s: None)
    rows = read_record(spark, record).collect()
    assert len(rows) == 20 and {r.message_key for r in rows if r.response == "again"} == {f"k{i}" for i in range(20)} - first


def test_a_torn_line_and_a_missing_record_hold_nothing(spark, tmp_path, outbox):
    record = tmp_path / "record"
    assert read_record(spark, str(record)).count() == 0
    record.mkdir()
    (record / "part-00000-x.json").write_text('{"message_key": "k3", "attempts": 1, "sent": true}\n{"message_key": "k4", "att')
    assert [r.message_key for r in read_record(spark, str(record)).where("sent").collect()] == ["k3"]
    send_recorded(outbox, lambda key, body: (key != "k5", None), str(record), max_attempts=2, sleep=lambda s: None)
    found = {r.message_key: (r.attempts, r.sent) for r in read_record(spark, str(record)).where("sent is not null").collect()}
    assert len(found) == 20 and found["k5"] == (2, False) and found["k4"] == (1, True)
