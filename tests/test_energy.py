"""Energy jobs against their DuckDB statements, plus hand-computed consumption cases."""

from __future__ import annotations

import datetime as dt

import pytest

from meterflow.operators import consumption as C
from meterflow.plans import energy as E
from tests.conftest import assert_same_rows, duck, tables_dir

CASES = [
    (E.zone_consumption, E.ZONE_CONSUMPTION_SQL),
    (E.zone_trend, E.ZONE_TREND_SQL),
    (E.zone_meter_consumption, E.ZONE_METER_CONSUMPTION_SQL),
    (E.zone_counter_values, E.ZONE_COUNTER_VALUES_SQL),
    (E.meter_delta, E.METER_DELTA_SQL),
    (E.water_counter_by_minute, E.WATER_COUNTER_BY_MINUTE_SQL),
    (E.water_consumption, E.WATER_CONSUMPTION_SQL),
    (E.consumption_share, E.CONSUMPTION_SHARE_SQL),
    (E.reset_aware_consumption, E.RESET_AWARE_CONSUMPTION_SQL),
    (E.counter_resets, E.COUNTER_RESETS_SQL),
    (E.daily_zone_energy, E.DAILY_ZONE_ENERGY_SQL),
    (E.ranked_zones, E.RANKED_ZONES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb_statement(spark, job, sql, which):
    path = tables_dir(which)
    assert_same_rows(job(spark, path), duck(path), sql, min_rows=0)


def _t(minute: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 0, minute, tzinfo=dt.timezone.utc)


@pytest.fixture()
def three_meters(spark):
    # Meter A steady, B with a counter restart, C a lone reading (minute: value).
    rows = [("A", m, v) for m, v in [(0, 100.0), (5, 104.0), (10, 110.0), (15, 113.0), (25, 120.0)]]
    rows += [("B", m, v) for m, v in [(0, 500.0), (5, 506.0), (10, 2.0), (14, 5.0)]]
    rows += [("C", 7, 42.0)]
    return spark.createDataFrame([(_t(m), i, v) for i, m, v in rows], "time timestamp, meter_id string, total_kwh double")


def test_four_definitions_in_first_bucket(three_meters):
    spread = {r.meter_id: r.use for r in C.bucket_use(three_meters, "total_kwh", "15 minutes", "spread")
              .where("time = timestamp'2024-01-01 00:00:00'").collect()}
    net = {r.meter_id: r.use for r in C.bucket_use(three_meters, "total_kwh", "15 minutes", "net")
           .where("time = timestamp'2024-01-01 00:00:00'").collect()}
    clamped = {r.meter_id: r.use for r in C.bucket_use(three_meters, "total_kwh", "15 minutes", "clamped")
               .where("time = timestamp'2024-01-01 00:00:00'").collect()}
    assert spread == {"A": 10.0, "B": 504.0, "C": 0.0}
    assert net == {"A": 10.0, "B": -495.0, "C": 0.0}
    assert clamped == {"A": 10.0, "B": 0.0, "C": 0.0}


def test_reset_aware_is_additive(three_meters):
    total = {}
    for width in ("15 minutes", "1 hour", "1 minute"):
        got = {}
        for r in C.reset_aware_consumption(three_meters, "total_kwh", width).collect():
            got[r.meter_id] = got.get(r.meter_id, 0.0) + r.consumed
        total[width] = got
    assert total["15 minutes"] == total["1 hour"] == total["1 minute"] == {"A": 20.0, "B": 9.0, "C": 0.0}


def test_ties_take_greatest_value(spark):
    t0 = _t(0)
    df = spark.createDataFrame([(t0, "A", 5.0), (t0, "A", 7.0), (_t(3), "A", 9.0), (_t(3), "A", 8.0)],
                               "time timestamp, meter_id string, total_kwh double")
    (row,) = C.bucket_use(df, "total_kwh", "15 minutes", "net").collect()
    assert row.use == 9.0 - 7.0


# Jobs whose result is empty on the small sets (no water submeter there) run on the larger set.
LARGE = [(E.water_counter_by_minute, E.WATER_COUNTER_BY_MINUTE_SQL), (E.water_consumption, E.WATER_CONSUMPTION_SQL),
         (E.daily_zone_energy, E.DAILY_ZONE_ENERGY_SQL)]


@pytest.mark.parametrize("job,sql", LARGE, ids=[c[0].__name__ for c in LARGE])
def test_larger_set_gives_rows(spark, job, sql):
    path = tables_dir("sf0.1")
    assert_same_rows(job(spark, path), duck(path), sql, min_rows=1)
