"""Monitoring, alert and ingest jobs against their DuckDB statements and hand-worked timelines."""

from __future__ import annotations

import datetime as dt
import struct
import time

import pytest

from meterflow.functions.decode import decode_float
from meterflow.functions.timefns import whole_minutes
from meterflow.operators import alerts as A
from meterflow.plans import monitoring as M
from meterflow.schemas import GATEWAY_STATUS, POLL_ROUNDS
from meterflow.streaming import jobs


def _utc(h, m=0, s=0):
    return dt.datetime(2024, 1, 1, h, m, s, tzinfo=dt.timezone.utc)


def test_heartbeat_alert_timeline(spark):
    rounds = spark.createDataFrame([(1, "C1", _utc(0, 0), _utc(0, 0), False)],
                                   "round_id long, collector_id string, started_at timestamp, ended_at timestamp, "
                                   "skipped boolean")
    states = {r.tick.minute: r.state for r in A.heartbeat_alert(rounds, _utc(0, 0), _utc(0, 9)).collect()}
    assert states[5] == "Normal" and states[6] == "Pending" and states[7] == "Pending" and states[8] == "Alerting"


def test_alert_ticks_are_whole_minutes(spark):
    status = spark.createDataFrame([(_utc(0, 2, 10), "G1", "modbus", False, "timeout")],
                                   "time timestamp, gateway_name string, connection_type string, is_connected boolean, "
                                   "error_message string")
    odd, even = (sorted((r.tick, r.state) for r in A.gateway_alert(status, start, end).collect())
                 for start, end in ((_utc(0, 0, 30), _utc(0, 9, 30)), (_utc(0, 1), _utc(0, 9))))
    assert odd == even and "Alerting" in {state for _, state in odd}
    assert whole_minutes(_utc(0, 0, 30), _utc(0, 9, 30)) == whole_minutes(_utc(0, 1), _utc(0, 9))


def test_gateway_alert_timeline(spark):
    status = spark.createDataFrame([(_utc(0, 0, 30), "G1", "modbus", False, "timeout"),
                                    (_utc(0, 3), "G1", "modbus", True, None)],
                                   "time timestamp, gateway_name string, connection_type string, is_connected boolean, "
                                   "error_message string")
    states = {r.tick.minute: r.state for r in A.gateway_alert(status, _utc(0, 0), _utc(0, 7)).collect()}
    assert states == {0: "Normal", 1: "Pending", 2: "Alerting", 3: "Alerting", 4: "Alerting", 5: "Alerting",
                      6: "Normal", 7: "Normal"}


@pytest.mark.parametrize("hi,lo,expected", [
    (17342, 0, 380.0), (17224, 32768, 200.5), (48960, 0, -0.75), (18420, 9216, 125000.0),
    (16704, 0, 12.0), (16448, 0, 3.0), (32640, 0, float("inf")),
])
def test_decode_known_words(spark, hi, lo, expected):
    df = spark.createDataFrame([([hi, lo],)], "words array<int>")
    (row,) = df.select(decode_float(df.words, 0, "ABCD").alias("v"), decode_float(df.words, 0, "CDAB").alias("c")) \
        .collect()
    assert row.v == expected
    assert row.c == struct.unpack(">f", struct.pack(">HH", lo, hi))[0] or row.c != row.c


def test_decode_matches_struct_unpack_on_every_high_word(spark):
    """Property: decoding equals big-endian bytes for every high word and varied low words."""
    import random
    rng = random.Random(7)
    pairs = [(hi, rng.randrange(65536)) for hi in range(65536)] + [(hi, 0) for hi in range(0, 65536, 97)]
    df = spark.createDataFrame([([h, l],) for h, l in pairs], "words array<int>")
    got = [r.v for r in df.select(decode_float(df.words, 0, "ABCD").alias("v")).collect()]
    for (h, l), v in zip(pairs, got):
        want = struct.unpack(">f", struct.pack(">HH", h, l))[0]
        assert (v != v and want != want) or v == want, (h, l, v, want)


def test_short_frame_decodes_to_null(spark):
    df = spark.createDataFrame([([17342],)], "words array<int>")
    assert df.select(decode_float(df.words, 0, "ABCD").alias("v")).first().v is None


def test_live_alert_reports_a_collector_that_falls_silent(spark, tmp_path):
    # The newest heartbeat is ten minutes old, no more rows arrive, and the queries have no end.
    now = dt.datetime.now(dt.timezone.utc)
    ago = [now - dt.timedelta(minutes=m) for m in (11, 10)]
    spark.createDataFrame([(1, "silent", *ago, False), (2, "well", now, now, False)], POLL_ROUNDS).write.parquet(str(tmp_path / "rounds"))
    spark.createDataFrame([(now, "G1", "modbus", True, None)], GATEWAY_STATUS).write.parquet(str(tmp_path / "status"))

    def watch(until):
        tables = [jobs.file_stream(spark, str(tmp_path / n), s) for n, s in (("rounds", POLL_ROUNDS), ("status", GATEWAY_STATUS))]
        queries = jobs.start_live_alerts(*tables, str(tmp_path / "sink"), str(tmp_path / "checkpoint"), ago[1], "1 second", interval="1 second")
        try:
            deadline = time.monotonic() + 90
            while not until(queries) and time.monotonic() < deadline:
                time.sleep(1)
            assert all(q.isActive for q in queries)
        finally:
            for query in queries:
                query.stop()
        return jobs.read_notifications(spark, str(tmp_path / "sink")).collect()

    def written(_):
        return any((tmp_path / "sink" / "collector_heartbeat").glob("*.parquet")) and jobs.read_notifications(
            spark, str(tmp_path / "sink")).count() > 0

    (first,) = watch(written)
    assert (first.alert, first.fired, first.resolved) == ("collector_heartbeat", ["silent"], []) and first.tick < now.replace(tzinfo=None)
    assert watch(lambda queries: all((q.lastProgress or {}).get("batchId", 0) > 3 for q in queries)) == [first]  # nothing twice after a restart


def _uptime_inputs(spark):
    rounds = spark.createDataFrame(
        [(1, "C1", _utc(0, 0, 0), _utc(0, 0, 1), False), (2, "C1", _utc(0, 0, 10), _utc(0, 0, 11), False),
         (3, "C1", _utc(0, 0, 20), None, True),
         (4, "C1", dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), None, False)],
        "round_id long, collector_id string, started_at timestamp, ended_at timestamp, skipped boolean")
    wiring = spark.createDataFrame(
        [("G1", "water", [(1, "W-A", "a"), (2, "W-B", "b")]), ("G2", "water", [(1, "W-C", "c")])],
        "gateway string, meter_type string, meters array<struct<slave_id:int, meter_id:string, description:string>>")
    ok = [0] * 10
    frames = spark.createDataFrame(
        [(_utc(0, 0, 0), 1, "G1", 1, ok, None, _utc(0, 0, 1)),
         (_utc(0, 0, 0), 1, "G1", 2, None, "timeout", _utc(0, 0, 1)),
         (_utc(0, 0, 10), 2, "G1", 1, ok, None, _utc(0, 0, 11)),
         (_utc(0, 0, 10), 2, "G1", 1, ok, None, _utc(0, 0, 11)),
         (_utc(0, 0, 10), 2, "G1", 9, ok, None, _utc(0, 0, 11)),
         (dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), 4, "G1", 2, ok, None,
          dt.datetime(2024, 1, 2, 0, 0, 1, tzinfo=dt.timezone.utc))],
        "time timestamp, round_id long, gateway string, slave_id int, words array<int>, error string, "
        "received_at timestamp")
    return rounds, frames, wiring
