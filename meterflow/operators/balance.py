"""Figures that hold meters against each other: feeds and submeters, counters and power, demand peaks, steam, other days.

Use is summed from the steps between consecutive readings of a meter, each credited
to the UTC date of its later reading, so days add up and nothing is lost at midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.tags import tags_of
from meterflow.functions.timefns import DAY_US, HOUR_US, bucket_start, utc_date
from meterflow.operators.consumption import counter_steps, finite_rows, submeters


def site_of(meter_id: str = "meter_id") -> Column:
    """The part of a meter id between its first two hyphens; null, one common site, if it has fewer."""
    parts = F.split(F.col(meter_id), "-")
    return F.when(F.size(parts) > 2, parts[1])


def daily_counter_use(counters: DataFrame, value: str, last: bool = False) -> DataFrame:
    """Per (day, meter_id): ``used``, the sum of a counter's upward steps; 0 if there are none.

    On request also ``last``, the day's last reading as time and value.
    """
    rise = F.greatest(F.col(value) - F.col(f"prev_{value}"), F.lit(0.0))
    steps = counter_steps(counters, value)
    return steps.groupBy(utc_date("time").alias("day"), "meter_id").agg(
        F.sum(rise).alias("used"), *[F.max(F.struct("time", F.col(value).alias("value"))).alias("last")] * last)


def daily_integral(readings: DataFrame, rate: str) -> DataFrame:
    """Per (day, meter_id): ``used``, an hourly rate summed over time by the mean of each two readings.

    Gaps count like any other step. A meter's first reading adds nothing.
    """
    steps = counter_steps(readings, rate)
    hours = (F.unix_micros("time") - F.unix_micros("prev_time")) / F.lit(float(HOUR_US))
    area = (F.col(rate) + F.col(f"prev_{rate}")) / 2 * hours
    return (steps.groupBy(utc_date("time").alias("day"), "meter_id")
            .agg(F.sum(F.coalesce(area, F.lit(0.0))).alias("used")))


def feed_balance(counters_by_utility: dict[str, tuple[DataFrame, str]], registry: DataFrame) -> DataFrame:
    """Per day, utility and site: what main feeds delivered, what submeters measured, and the difference.

    ``counters_by_utility`` maps a meter type to its counter table and value column.
    A side without any reading that day is null, and so is the difference.
    """
    used = None
    for utility, (counters, value) in counters_by_utility.items():
        part = daily_counter_use(counters, value).withColumn("meter_type", F.lit(utility))
        used = part if used is None else used.unionByName(part)
    rows = used.join(registry.select("meter_id", "meter_type", "is_main"), ["meter_id", "meter_type"])
    return (rows.groupBy("day", F.col("meter_type").alias("utility"), site_of().alias("site"))
            .agg(F.sum(F.when(F.col("is_main"), F.col("used"))).alias("main_use"),
                 F.sum(F.when(~F.col("is_main"), F.col("used"))).alias("sub_use"))
            .withColumn("unmetered", F.col("main_use") - F.col("sub_use")))


def peak_demand(readings: DataFrame, registry: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Per day and site: the interval in which its main feeds drew most power, that power and the day's mean.

    Reversed transformers read negative, so magnitudes count. A feed's demand is its
    mean in the interval, a site's the sum over its feeds.
    """
    feeds = registry.where((F.col("meter_type") == "electricity") & F.col("is_main")).select("meter_id")
    per_feed = _interval_means(readings.join(feeds, "meter_id", "left_semi"), width)
    per_site = per_feed.groupBy("start", site_of().alias("site")).agg(F.sum("kw").alias("kw"))
    # The earliest start wins a tie.
    peak = F.max(F.struct("kw", (-F.unix_micros("start")).alias("before")))
    daily = per_site.groupBy(utc_date("start").alias("day"), "site").agg(peak.alias("peak"), F.avg("kw").alias("mean"))
    # Rounding can lift the mean of equal values above them.
    return daily.select("day", "site", F.timestamp_micros(-F.col("peak.before")).alias("peak_start"),
                        F.col("peak.kw").alias("peak_kw"), F.least("mean", "peak.kw").alias("mean_kw"))


def _interval_means(readings: DataFrame, width: str) -> DataFrame:
    """Per interval and meter: the mean magnitude of its power, ``kw``."""
    rows = finite_rows(readings, "power_kw").distinct()
    return rows.groupBy(bucket_start("time", width).alias("start"), "meter_id").agg(F.avg(F.abs("power_kw")).alias("kw"))


def peak_contributors(readings: DataFrame, registry: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Which submeters made up each site's daily peak: their power in that interval, their mean of the day, and their percentage.

    The submeters of a site need not add up to its main feeds.
    """
    peaks = peak_demand(readings, registry, width).select("day", F.col("site").alias("_site"), "peak_start", "peak_kw")
    meters = registry.where((F.col("meter_type") == "electricity") & ~F.col("is_main")).select("meter_id")
    means = _interval_means(readings.join(meters, "meter_id", "left_semi"), width).select("*", utc_date("start").alias("day"), site_of().alias("site"))
    # Both figures from one aggregation: the day's peak interval travels with every interval of the site.
    placed = means.join(peaks, (means["day"] == peaks["day"]) & F.col("site").eqNullSafe(F.col("_site"))).drop(peaks["day"])
    daily = placed.groupBy("day", "site", "meter_id", "peak_start", "peak_kw").agg(
        F.max(F.when(F.col("start") == F.col("peak_start"), F.col("kw"))).alias("kw"), F.avg("kw").alias("mean_kw"))
    return daily.where("kw IS NOT NULL").select("day", "site", "meter_id", "peak_start", "kw", "mean_kw",
                                                F.try_divide(100 * F.col("kw"), "peak_kw").alias("percent"))


def unusual_load(readings_by_utility: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Every meter's mean load per hour beside the median and range of its loads at that hour on other days.

    ``readings_by_utility`` maps a name to a table of gauges and its value column. The own
    day never counts, so a fault does not hide itself. Without another day the range is null.
    """
    loads = None
    for utility, (readings, value) in readings_by_utility.items():
        rows = finite_rows(readings, value).distinct()
        part = rows.groupBy(bucket_start("time", "1 hour").alias("hour"), "meter_id").agg(F.avg(value).alias("load"))
        part = part.select("hour", F.lit(utility).alias("utility"), "meter_id", "load")
        loads = part if loads is None else loads.unionByName(part)
    # One load for each day: as many as the history has days, however many readings a meter sent.
    of_day = F.pmod(F.unix_micros("hour"), F.lit(DAY_US))
    days = loads.groupBy("utility", "meter_id", of_day.alias("_of_day")).agg(
        F.sort_array(F.collect_list(F.struct("load", "hour"))).alias("_all"))
    placed = days.select("utility", "meter_id", "_all", F.posexplode("_all").alias("_at", "_own"))

    def other(index: Column) -> Column:
        """The load at a place in the order of all other days."""
        return F.get("_all", index.cast("int") + (index >= F.col("_at")).cast("int"))["load"]

    n = F.size("_all") - 1
    middle = (other(F.floor((n - 1) / 2)) + other(F.floor(n / 2))) / 2
    return placed.select(F.col("_own.hour").alias("hour"), "utility", "meter_id", F.col("_own.load").alias("load"),
                         n.cast("int").alias("other_days"), *[F.when(n > 0, value).alias(name) for name, value in (
                             ("usual", middle), ("low", other(F.lit(0))), ("high", other(n - 1)))])


def consumption_by_tag(counters_by_utility: dict[str, tuple[DataFrame, str]], registry: DataFrame,
                       having: dict[str, str] | None = None) -> DataFrame:
    """Daily use of submeters by each of their tags; ``having`` names tags that a meter must all have."""
    tags = registry.where(~F.col("is_main")).select("meter_id", F.col("meter_type").alias("utility"), tags_of(F.col("tags")).alias("_tags"))
    for tag, value in (having or {}).items():
        tags = tags.where(F.col("_tags")[tag] == value)
    tags = tags.select("meter_id", "utility", F.explode("_tags").alias("tag", "value"))
    used = None
    for utility, (counters, value) in counters_by_utility.items():
        part = daily_counter_use(counters, value).withColumn("utility", F.lit(utility))
        used = part if used is None else used.unionByName(part)
    return (used.join(tags, ["meter_id", "utility"]).groupBy("day", "utility", "tag", "value")
            .agg(F.sum("used").alias("consumed"), F.count("*").alias("meters")))


def counter_power_check(counters: DataFrame, readings: DataFrame) -> DataFrame:
    """Per day and meter: energy by its counter, energy by its power readings, and their ratio.

    A healthy meter has a ratio near 1; wrong scaling, word order or transformer
    ratios show as other factors. A side without readings that day is null.
    """
    by_counter = daily_counter_use(counters, "total_kwh").select(
        "day", "meter_id", F.col("used").alias("counter_kwh"), F.lit(None).cast("double").alias("power_kwh"))
    magnitudes = readings.select("time", "meter_id", F.abs("power_kw").alias("power_kw"))
    by_power = daily_integral(magnitudes, "power_kw").select(
        "day", "meter_id", F.lit(None).cast("double").alias("counter_kwh"), F.col("used").alias("power_kwh"))
    both = by_counter.unionByName(by_power).groupBy("day", "meter_id").agg(
        F.max("counter_kwh").alias("counter_kwh"), F.max("power_kwh").alias("power_kwh"))
    return both.withColumn("ratio", F.try_divide("power_kwh", "counter_kwh"))


def steam_consumption(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Steam used per day and zone in kg, from the flow of its submeters, and how many of them reported."""
    zones = submeters(registry, "steam").select("meter_id", "zone")
    used = daily_integral(readings.join(zones, "meter_id", "left_semi"), "flow_rate_kgh")
    return (used.join(zones, "meter_id").groupBy("day", "zone")
            .agg(F.sum("used").alias("steam_kg"), F.count("*").alias("meters")))
