"""Calendar reports by local time: period bounds, buckets around clock changes, the published sheet."""

from __future__ import annotations

import csv
import datetime as dt
import glob

from pyspark.sql import functions as F

from meterflow.functions.timefns import bucket_start, period_bounds, ts_lit
from meterflow.plans import dashboards as D
from meterflow.session import fresh_dir
from tests.conftest import assert_same_rows, duck, rows_of_spark, tables_dir


def _utc(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def test_periods_follow_the_local_calendar():
    as_of = "2025-03-09T22:00:00Z"  # Monday morning in Taipei
    assert period_bounds("last_week", as_of, "Asia/Taipei") == (_utc(2025, 3, 2, 16), _utc(2025, 3, 9, 16), "1 day")
    assert period_bounds("last_week", as_of) == (_utc(2025, 2, 24), _utc(2025, 3, 3), "1 day")
    # The day on which clocks in Berlin go forward has 23 hours.
    assert period_bounds("today", "2025-03-30T12:00:00Z", "Europe/Berlin") == (_utc(2025, 3, 29, 23), _utc(2025, 3, 30, 22), "1 hour")


def test_buckets_around_a_clock_change(spark):
    times = ["2025-03-30T00:30:00Z", "2025-03-30T01:30:00Z", "2025-03-30T21:59:00Z", "2025-03-30T22:00:00Z"]
    rows = spark.range(1).select(F.explode(F.array(*map(ts_lit, times))).alias("time"))
    found = rows.select(F.unix_seconds(bucket_start("time", "1 day", "Europe/Berlin")),
                        F.unix_seconds(bucket_start("time", "1 hour", "Europe/Berlin"))).collect()
    days = [_utc(2025, 3, 29, 23)] * 3 + [_utc(2025, 3, 30, 22)]
    hours = [_utc(2025, 3, 30, h) for h in (0, 1, 21, 22)]
    assert [tuple(r) for r in found] == [(int(d.timestamp()), int(h.timestamp())) for d, h in zip(days, hours)]


def test_sheet_has_a_line_per_day_and_totals_last(spark):
    path, out = tables_dir("sf0.1"), fresh_dir(spark, "sheet")
    cells = D.electricity_report_sheet(spark, path, out_dir=out)
    assert_same_rows(cells, duck(path), D.ELECTRICITY_REPORT_SHEET_SQL)
    (file,) = glob.glob(f"{out}/sheet/*.csv")
    with open(file, encoding="utf-8") as lines:
        header, *body = csv.reader(lines)
    totals = {r.series: r.value for r in cells.where("time IS NULL").collect()}
    assert header == ["time", *sorted(totals)] and [line[0] for line in body] == [f"2025-03-0{d} 00:00" for d in range(3, 10)] + ["total"]
    assert {name: float(x) for name, x in zip(header[1:], body[-1][1:])} == totals


def test_sheet_in_utc_equals_the_period_report(spark):
    path = tables_dir("odd")
    sheet = D.electricity_report_sheet(spark, path, period="this_week", tz="UTC").where("time IS NOT NULL")
    report = D.period_report(spark, path).where("period = 'this_week'")
    columns = ["time", "meter_id", "value"]
    found = rows_of_spark(sheet.select(*columns))
    assert found and found == rows_of_spark(report.select(*columns))
