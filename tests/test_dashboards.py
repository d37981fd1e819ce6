"""Dashboard, report and rollup jobs against their DuckDB statements, plus hand-computed cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterflow.operators import series as S
from meterflow.operators.rollups import hourly_rollup
from meterflow.plans import dashboards as D
from meterflow.plans import rollups as RP
from meterflow.schemas import TABLES
from meterflow.sources.tables import Tables
from meterflow.streaming import jobs
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (D.range_scan, D.RANGE_SCAN_SQL),
    (D.meter_detail, D.METER_DETAIL_SQL),
    (D.power_factor_series, D.POWER_FACTOR_SERIES_SQL),
    (D.last_non_null, D.LAST_NON_NULL_SQL),
    (D.series_summary, D.SERIES_SUMMARY_SQL),
    (D.ordered_series, D.ORDERED_SERIES_SQL),
    (D.threshold_bands, D.THRESHOLD_BANDS_SQL),
    (D.latest_reading, D.LATEST_READING_SQL),
    (D.water_snapshot, D.WATER_SNAPSHOT_SQL),
    (D.stale_meters, D.STALE_METERS_SQL),
    (D.enrich_readings, D.ENRICH_READINGS_SQL),
    (D.submeters_only, D.SUBMETERS_ONLY_SQL),
    (D.meter_list, D.METER_LIST_SQL),
    (D.distinct_values, D.DISTINCT_VALUES_SQL),
    (D.reading_gaps, D.READING_GAPS_SQL),
    (D.pair_gauge_counter, D.PAIR_GAUGE_COUNTER_SQL),
    (D.restrict_to_period, D.RESTRICT_TO_PERIOD_SQL),
    (D.period_report, D.PERIOD_REPORT_SQL),
    (D.report_matrix, D.REPORT_MATRIX_SQL),
    (RP.hourly_electricity, RP.HOURLY_ELECTRICITY_SQL),
    (RP.hourly_water, RP.HOURLY_WATER_SQL),
    (RP.hourly_steam, RP.HOURLY_STEAM_SQL),
    (RP.hourly_consumption_electricity, RP.HOURLY_CONSUMPTION_ELECTRICITY_SQL),
    (RP.hourly_consumption_water, RP.HOURLY_CONSUMPTION_WATER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, job, sql, which):
    path = tables_dir(which)
    assert_same_rows(job(spark, path), duck(path), sql, min_rows=0)


def test_ordered_series_is_in_seq_order(spark):
    seqs = [r.seq for r in D.ordered_series(spark, tables_dir("sf0.001")).select("seq").collect()]
    assert seqs == list(range(1, len(seqs) + 1))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_power_quantiles_within_rank_bound(spark, which):
    """Brute force: each quantile is a group value whose rank is within the allowed error."""
    path = tables_dir(which)
    con = duck(path)
    values = {}
    for day, meter, v in con.execute(
            "SELECT CAST(make_timestamp(epoch_us(time) - epoch_us(time) % 86400000000) AS DATE), meter_id, power_kw "
            "FROM power_readings WHERE NOT isnan(power_kw)").fetchall():
        values.setdefault((day, meter), []).append(v)
    got = D.power_quantiles_daily(spark, path).collect()
    assert len(got) == len(values)
    for r in got:
        vs = sorted(values[(r.day, r.meter_id)])
        n = len(vs)
        assert r.rows == n and r.max_kw == vs[-1]
        for q, est in ((0.5, r.p50_kw), (0.95, r.p95_kw)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks, "quantile is not a value of the group"
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_water_snapshot_is_one_row_without_readings(spark):
    empty = spark.createDataFrame([], "time timestamp, meter_id string, flow_rate_m3h double")
    rows = S.water_snapshot(empty, ["a", "b", "c", "d"]).collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_threshold_band_edges(spark):
    df = spark.createDataFrame([(-0.0001,), (0.0,), (0.001,), (float("nan"),), (5.0,)], "flow_rate_m3h double")
    bands = [r.band for r in S.threshold_bands(df, "flow_rate_m3h", D.FLOW_BANDS).collect()]
    assert bands == ["below_zero", "idle", "flowing", None, "flowing"]


def test_split_series_has_a_column_per_meter(spark):
    out = D.split_series(spark, tables_dir("sf0.001"))
    readings = {r[0] for r in Tables(spark, tables_dir("sf0.001")).power_readings.select("meter_id").distinct().collect()}
    assert out.columns[0] == "time" and set(out.columns[1:]) == readings
    assert out.count() > 0


def test_split_series_takes_many_meters_and_gateways(spark, tmp_path):
    rows = spark.range(1001).selectExpr("timestamp '2025-03-09 10:00:00' AS time", "concat('E-', id) AS meter_id",
                                        "double(id) AS power_kw", "1d AS voltage", "1d AS current_a", "1d AS power_factor")
    rows.write.parquet(str(tmp_path / "power_readings.parquet"))
    (row,) = D.split_series(spark, str(tmp_path)).collect()
    assert len(row) == 1002 and row["E-1000"] == 1000.0
    # Minutes in which no chosen meter has a reading have no row, however many meters are chosen.
    spark.range(102).selectExpr("timestamp_micros(id * 60000000) AS time", "'E-' || id AS meter_id", "double(id) AS power_kw", "1d AS voltage",
                                "1d AS current_a", "1d AS power_factor").write.parquet(str(tmp_path / "more" / "power_readings.parquet"))
    for n in (100, 101):
        assert D.split_series(spark, str(tmp_path / "more"), keys=[f"E-{i}" for i in range(n)]).count() == n
    gateways = D.split_series(spark, tables_dir("sf0.001"), by="gateway")
    assert len(gateways.columns) > 1 and gateways.count() > 0


def test_refresh_replaces_only_window_buckets(spark, tmp_path):
    # Two hourly buckets per row set; the 09:00 and 10:00 buckets are refreshed at 12:00.
    def ts(h, m=0):
        return dt.datetime(2025, 3, 9, h, m, tzinfo=dt.timezone.utc)
    schema = "time timestamp, meter_id string, power_kw double, voltage double, current_a double, power_factor double"
    early = [(ts(h, 5), "E-1", 1.0, 380.0, 1.0, 0.9) for h in (8, 9, 10, 11)]
    late = [(ts(h, 30), "E-1", 3.0, 380.0, 1.0, 0.9) for h in (8, 9, 10, 11)]
    raw_early = spark.createDataFrame(early, schema)
    raw_all = spark.createDataFrame(early + late, schema)
    path = str(tmp_path / "rollup")
    RP.write_rollup(hourly_rollup(raw_early, "hourly_electricity"), path)
    raw_all.withColumn("date", F.to_date("time")).write.partitionBy("date").parquet(str(tmp_path / "power_readings.parquet"))
    after = RP.refresh_stored_rollup(spark, str(tmp_path), path, "2025-03-09T12:00:00Z")
    got = {r.bucket.hour: r.avg_kw for r in after.collect()}
    assert got == {8: 1.0, 9: 2.0, 10: 2.0, 11: 1.0}
    again = RP.refresh_stored_rollup(spark, str(tmp_path), path, "2025-03-09T12:30:00Z")
    assert {r.bucket.hour: r.avg_kw for r in again.collect()} == {8: 1.0, 9: 2.0, 10: 2.0, 11: 1.0}


def test_refresh_reads_only_the_dates_of_its_window(spark, tmp_path):
    row = "'E-1' AS meter_id, 1d AS power_kw, 1d AS voltage, 1d AS current_a, 1d AS power_factor"
    days = spark.range(10).selectExpr("timestamp_micros(id * 86400000000 + 32400000000) AS time", *row.split(", "), "date_from_unix_date(int(id)) AS date")
    days.write.partitionBy("date").parquet(str(tmp_path / "power_readings.parquet"))
    # A file that is no Parquet, made for this test: whoever reads its date fails.
    (tmp_path / "power_readings.parquet" / "date=1970-01-02" / "part-broken.parquet").write_text("broken")
    empty = hourly_rollup(Tables(spark, str(tmp_path)).power_readings.limit(0), "hourly_electricity")
    path = str(tmp_path / "rollup")
    empty.withColumn("date", F.to_date("bucket")).write.parquet(path)
    assert [r.bucket.day for r in RP.refresh_stored_rollup(spark, str(tmp_path), path, "1970-01-05T12:00:00Z").collect()] == [5]


def test_streamed_rollup_stores_few_files(spark, tmp_path):
    # Every landed file has rows of all three hours.
    time = "timestamp_micros(id % 3 * 3600000000 + id * 1000) AS time"
    spark.range(0, 600, 1, 6).selectExpr(time, "'W' AS meter_id", "double(id) AS flow_rate_m3h").write.parquet(str(tmp_path / "landing" / "a"))
    raw = jobs.file_stream(spark, str(tmp_path / "landing" / "*"), TABLES["water_readings"])
    jobs.start_rollup(raw, "hourly_water", str(tmp_path), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    assert sorted(r.max_flow for r in jobs.read_rollup(spark, str(tmp_path), "hourly_water").collect()) == [597, 598, 599]
    assert len(list((tmp_path / "raw" / "hourly_water").glob("hour=*/batch=*/*.parquet"))) == 3


def test_streamed_rollup_reads_only_touched_hours(spark, tmp_path):
    def deliver(name, *hours):
        rows = [(dt.datetime(2025, 3, 9, h, m, tzinfo=dt.timezone.utc), "W", float(m)) for h, m in hours]
        spark.createDataFrame(rows, TABLES["water_readings"]).write.parquet(str(tmp_path / "landing" / name))

    def rollup(checkpoint):
        raw = jobs.file_stream(spark, str(tmp_path / "landing" / "*"), TABLES["water_readings"])
        jobs.start_rollup(raw, "hourly_water", str(tmp_path), str(tmp_path / checkpoint), available_now=True).awaitTermination()
        return {r.bucket.hour: r.max_flow for r in jobs.read_rollup(spark, str(tmp_path), "hourly_water").collect()}

    deliver("a", (1, 5), (2, 5))
    assert rollup("first") == {1: 5.0, 2: 5.0}
    deliver("b", (2, 9), (3, 1))
    assert rollup("first") == {1: 5.0, 2: 9.0, 3: 1.0}
    assert rollup("lost checkpoint") == {1: 5.0, 2: 9.0, 3: 1.0}
    # A file that is no Parquet, made for this test, in the hour that nothing reaches any more.
    first = min((tmp_path / "raw" / "hourly_water").glob("hour=*"))
    (first / "batch=x").mkdir()
    (first / "batch=x" / "part-broken.parquet").write_text("broken")
    deliver("c", (3, 7))
    assert rollup("first") == {1: 5.0, 2: 9.0, 3: 7.0}


def test_stale_meters_on_larger_set(spark):
    path = tables_dir("sf0.1")
    assert_same_rows(D.stale_meters(spark, path), duck(path), D.STALE_METERS_SQL, min_rows=1)
