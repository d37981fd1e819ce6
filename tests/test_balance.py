"""Balance, peak, counter check, steam and forecast jobs against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from meterflow.functions.tags import parse_tags
from meterflow.operators import balance as B
from meterflow.operators import consumption as C
from meterflow.operators.forecast import load_forecast
from meterflow.plans import balance
from meterflow.sources.tables import Tables
from tests.conftest import assert_same_rows, duck, rows_of_spark, tables_dir

CASES = [
    (balance.feed_balance, balance.FEED_BALANCE_SQL),
    (balance.peak_demand, balance.PEAK_DEMAND_SQL),
    (balance.counter_power_check, balance.COUNTER_POWER_CHECK_SQL),
    (balance.steam_consumption, balance.STEAM_CONSUMPTION_SQL),
    (balance.peak_contributors, balance.PEAK_CONTRIBUTORS_SQL),
    (balance.unusual_load, balance.UNUSUAL_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_matches_duckdb_statement(spark, job, sql, which):
    path = tables_dir(which)
    assert_same_rows(job(spark, path), duck(path), sql)


def _t(hour: float, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def test_balance_of_a_site(spark):
    # Made-up readings: a feed that delivers 10, a submeter that restarts, and a feed of another site.
    counters = spark.createDataFrame(
        [(_t(0), "E-A-IN", 100.0), (_t(5), "E-A-IN", 110.0), (_t(0), "E-A-1", 50.0), (_t(1), "E-A-1", 54.0),
         (_t(2), "E-A-1", 1.0), (_t(3), "E-A-1", 3.0), (_t(1), "E-B-IN", 7.0), (_t(1), "unknown", 7.0)],
        "time timestamp, meter_id string, total_kwh double")
    registry = spark.createDataFrame(
        [("E-A-IN", "electricity", True), ("E-A-1", "electricity", False), ("E-B-IN", "electricity", True)],
        "meter_id string, meter_type string, is_main boolean")
    rows = {r.site: r for r in B.feed_balance({"electricity": (counters, "total_kwh")}, registry).collect()}
    assert set(rows) == {"A", "B"}
    assert (rows["A"].main_use, rows["A"].sub_use, rows["A"].unmetered) == (10.0, 6.0, 4.0)
    assert (rows["B"].main_use, rows["B"].sub_use, rows["B"].unmetered) == (0.0, None, None)


def test_steps_do_not_depend_on_the_chunk(spark):
    counters = Tables(spark, tables_dir("odd")).energy_counters
    found = [rows_of_spark(C.counter_steps(counters, "total_kwh", chunk=width)) for width in ("5 minutes", "1 hour", "30 days")]
    assert len(found[0]) > 0 and found[0] == found[1] == found[2]


def test_forecast_knows_only_the_past_and_beats_the_day_before(spark):
    path, as_of = tables_dir("sf0.1"), "2025-03-08T00:00:00Z"
    readings = Tables(spark, path).power_readings
    forecast = load_forecast(readings, as_of)
    assert rows_of_spark(forecast) == rows_of_spark(load_forecast(readings.where(f"time < '{as_of}'"), as_of))
    con = duck(path)
    con.register("forecast", forecast.toPandas())
    errors = con.execute("""
        WITH loads AS (SELECT time_bucket(INTERVAL 1 HOUR, make_timestamp(epoch_us(time))) AS hour, meter_id, avg(power_kw) AS kw
                       FROM (SELECT DISTINCT * FROM power_readings WHERE isfinite(power_kw)) GROUP BY 1, 2)
        SELECT count(*), sum(abs(f.forecast_kw - a.kw)), sum(abs(b.kw - a.kw))
        FROM forecast f JOIN loads a ON a.hour = f.hour AND a.meter_id = f.meter_id
        JOIN loads b ON b.hour = f.hour - INTERVAL 1 DAY AND b.meter_id = f.meter_id""").fetchone()
    assert errors[0] > 500 and errors[1] < errors[2]


def test_forecast_covers_hours_without_history(spark):
    readings = spark.createDataFrame([(_t(3), "A", 5.0), (_t(4), "A", 7.0), (_t(4), "B", float("nan"))],
                                     "time timestamp, meter_id string, power_kw double")
    rows = {r.hour.hour: r.forecast_kw for r in load_forecast(readings, _t(0, day=2)).collect()}
    assert len(rows) == 24 and (rows[3], rows[4], rows[5]) == pytest.approx((5.0, 7.0, 6.0))


@pytest.mark.parametrize("text,tags", [
    ('{"vendor": "Acme", "ratio": 1.50, "big": 1e3, "on": true, "no": null, "list": [1], "more": {"a": 1}}',
     {"vendor": "Acme", "ratio": "1.50", "big": "1e3", "on": "true"}),
    ('{"a": "1", "a": "{}"}', {"a": "{}"}), ("{}", {}), (None, {}), ("", {}), ("[1]", {}), ("not JSON", {}), ('{"a": NaN}', {}), ("[" * 100_000, {}),
])
def test_tags_are_read_as_written(text, tags):
    assert parse_tags(text) == tags


def test_consumption_by_tag(spark):
    counters = spark.createDataFrame(
        [(_t(0), "A", 1.0), (_t(1), "A", 4.0), (_t(1), "A", 4.0), (_t(0), "B", 9.0), (_t(2), "B", 1.0), (_t(3), "B", 3.0), (_t(0), "M", 0.0), (_t(1), "M", 50.0)],
        "time timestamp, meter_id string, total_kwh double")
    tags = [("A", False, '{"vendor": "x", "site": 1}'), ("B", False, '{"vendor": "x"}'), ("M", True, '{"vendor": "x"}')]
    registry = spark.createDataFrame([(m, "electricity", main, t) for m, main, t in tags], "meter_id string, meter_type string, is_main boolean, tags string")

    def used(**having):
        rows = B.consumption_by_tag({"electricity": (counters, "total_kwh")}, registry, having).collect()
        return {(r.tag, r.value): (r.consumed, r.meters) for r in rows}

    assert used() == {("vendor", "x"): (5.0, 2), ("site", "1"): (3.0, 1)}
    assert used(site="1") == {("vendor", "x"): (3.0, 1), ("site", "1"): (3.0, 1)} and used(site="2") == {}
