"""Registry, quality, retention and transfer jobs against their DuckDB statements and hand-made cases."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest

from meterflow.operators import history as HI
from meterflow.plans import maintenance as MT
from meterflow.schemas import METER_REGISTRY
from meterflow.sources import copytext as CT
from meterflow.sources.tables import Tables
from tests.conftest import assert_same_rows, duck, rows_of_spark, rows_of_sql, tables_dir

CASES = [
    (MT.register_meters, MT.REGISTER_METERS_SQL),
    (MT.check_constraints, MT.CHECK_CONSTRAINTS_SQL),
    (MT.orphan_readings, MT.ORPHAN_READINGS_SQL),
    (MT.dedupe_readings, MT.DEDUPE_READINGS_SQL),
    (MT.registry_audit, MT.REGISTRY_AUDIT_SQL),
    (MT.table_coverage, MT.TABLE_COVERAGE_SQL),
    (MT.apply_retention, MT.APPLY_RETENTION_SQL),
    (MT.bulk_text_transfer, MT.BULK_TEXT_TRANSFER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, job, sql, which):
    path = tables_dir(which)
    assert_same_rows(job(spark, path), duck(path), sql, min_rows=1)


def test_retention_with_short_window_drops_whole_days(spark):
    path = tables_dir("sf0.01")
    got = {r.table_name: r for r in MT.apply_retention(spark, path, days=3).collect()}
    want = {r[0]: r for r in duck(path).execute(MT._retention_sql(MT.REGISTRY_AS_OF, 3)).fetchall()}
    for name, r in got.items():
        assert r.rows_dropped == want[name][2] > 0
        assert r.rows_kept == want[name][3] and r.rows_before == r.rows_dropped + r.rows_kept
        assert r.oldest_kept.date() >= dt.date(2025, 3, 7)


def test_retention_withdraws_dates_and_keeps_files(spark):
    store = MT.stored_history(spark, tables_dir("sf0.001"))
    files = sorted(str(p) for p in pathlib.Path(store).rglob("date=*/**/*.parquet"))
    first = {r.table_name: r for r in MT.apply_retention(spark, store, days=3).collect()}
    assert first["power_readings"].rows_dropped > 0
    for name, r in first.items():
        kept = Tables(spark, store)[name]
        assert kept.count() == r.rows_kept and kept.agg({"time": "min"}).first()[0] == r.oldest_kept
        assert not any("date=2025-03-06" in f for f in kept.inputFiles())
    for r in MT.apply_retention(spark, store, days=3).collect():
        assert (r.rows_dropped, r.rows_before) == (0, first[r.table_name].rows_kept)
    assert sorted(str(p) for p in pathlib.Path(store).rglob("date=*/**/*.parquet")) == files


def test_archived_use_outlives_its_readings(spark, odd):
    want = {days: rows_of_sql(duck(odd), MT.daily_use_sql(MT.REGISTRY_AS_OF, days)) for days in (5, 2)}
    store = MT.stored_history(spark, odd)
    for days in (5, 5, 2, 2):  # more expires each time, and nothing that was archived changes
        got = rows_of_spark(MT.archive_daily_use(spark, store, days=days))
        assert [r[:3] + r[4:] for r in got] == [r[:3] + r[4:] for r in want[days]]
        assert [r[3] for r in got] == pytest.approx([r[3] for r in want[days]])
        assert Tables(spark, store).energy_counters.agg({"time": "min"}).first()[0].date() == dt.date(2025, 3, 10 - days)


def test_copy_text_round_trip_of_odd_text(spark, tmp_path):
    # Made-up registry rows with tabs, newlines, backslashes and a literal \N in text.
    rows = [("E-1", "electricity", None, "G\t1", " zone ", True, "a\\tb\nc\r\\N", "{}",
             dt.datetime(2025, 3, 1, 1, 2, 3, 4567, tzinfo=dt.timezone.utc)),
            ("\\N", "water", "b\\\\\\t", "G2", "織造", False, "", None, None)]
    df = spark.createDataFrame(rows, METER_REGISTRY)
    CT.write_copy_text(df, str(tmp_path / "reg"))
    back = CT.read_copy_text(spark, str(tmp_path / "reg"), METER_REGISTRY)
    assert sorted(df.collect()) == sorted(back.collect())
    lines = [r.value for r in CT.to_copy_lines(df).collect()]
    assert any("2025-03-01 01:02:03.004567+00" in line for line in lines)
    assert any(line.split("\t")[2] == "\\N" for line in lines)


def test_backfill_before_earliest(spark, tmp_path):
    schema = "time timestamp, meter_id string, total_kwh double"
    ts = [dt.datetime(2025, 3, 1, h, tzinfo=dt.timezone.utc) for h in (1, 2, 3, 4)]
    source = spark.createDataFrame([(t, "E", float(i)) for i, t in enumerate(ts)], schema)
    target_path = str(tmp_path / "target")
    source.where("hour(time) >= 3").write.parquet(target_path)
    after, first = MT.backfill_history(spark, source, target_path)
    assert after.count() == 4 and first.hour == 1
    again, _ = MT.backfill_history(spark, source, target_path)
    assert again.count() == 4
    empty_path = str(tmp_path / "empty")
    source.where("false").write.parquet(empty_path)
    assert HI.backfill_before_earliest(source, spark.read.parquet(empty_path)).count() == 0
