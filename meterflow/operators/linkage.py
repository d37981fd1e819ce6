"""Linking the value boxes of floor-plan layouts to the text labels that name their meters.

Labels are typed by hand, so a label may differ from the meter's description by a
character. Every text therefore stands for itself and for each string that results
from leaving one character out; two texts meet if any of these are equal. That is an
equality join, however many elements a layout has. Where a text repeats in a layout,
its n-th label belongs to the n-th meter of that description, in reading order.

Labels with repeated texts that name no meter, such as a caption for spare circuits, go
to the nearest meter without a label, found through a grid over the layout.

A link is made only if each side is the other's best choice, so no label is used twice.
Captions and meters that are left choose again among each other, further away if none is
near, until a layout has no free caption or no free meter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.text import trimmed

UNIT_CAPTIONS = ("Power", "PF")
MIN_SCORE = 0.5
REACH = 10.0  # percent of the layout: how far around a caption the search for its box begins
CELL_BOXES = 16  # boxes in the densest cell of the first search, about
LINK_TEMPLATE = "/d/meter-detail?var-meter={meter_id}"


def _centre(low: str, high: str) -> Column:
    """Middle of an element between its insets from two opposite edges."""
    placement = F.col("placement")
    return (F.coalesce(placement[low], F.lit(0.0)) + 100.0 - F.coalesce(placement[high], F.lit(0.0))) / 2


def boxed_meters(elements: DataFrame, registry: DataFrame) -> DataFrame:
    """Registered meters that a layout shows: description and the mean centre of their boxes."""
    meter = F.regexp_extract("field", r"^(.+)_(kW|PF)$", 1)
    boxes = (elements.where((F.col("type") == "metric-value") & (meter != "")).groupBy("layout_id", meter.alias("meter_id"))
             .agg(F.avg(_centre("left", "right")).alias("x"), F.avg(_centre("top", "bottom")).alias("y")))
    return boxes.join(registry.select("meter_id", trimmed("description").alias("text")), "meter_id")


def text_labels(elements: DataFrame) -> DataFrame:
    """Labels that may name a meter, unit captions left out; ``linked`` tells those that lead somewhere already."""
    text = trimmed("text")
    return elements.where((F.col("type") == "text") & (text != "") & ~text.isin(*UNIT_CAPTIONS)).select(
        "layout_id", F.col("name").alias("element"), text.alias("text"), _centre("left", "right").alias("x"),
        _centre("top", "bottom").alias("y"), (F.coalesce(F.size("links"), F.lit(0)) > 0).alias("linked"))


def _near_texts(rows: DataFrame, key: str) -> DataFrame:
    """One row per text and string with one character left out, with the text's number among equal ones."""
    order = Window.partitionBy("layout_id", "text").orderBy("y", "x", key)
    shorter = F.transform(F.sequence(F.lit(0), F.length("text")), lambda i: F.xxhash64(
        F.concat(F.substr("text", F.lit(1), i), F.substr("text", i + 2))))
    forms = F.array_distinct(F.array_append(shorter, F.xxhash64("text")))
    return rows.withColumn("nth", F.row_number().over(order)).select(
        "layout_id", key, "text", "nth", F.explode(forms).alias("form"))


def _best_for_both(pairs: DataFrame, cost: str) -> DataFrame:
    """Pairs in which the label is the meter's cheapest and the meter the label's; each has only a few to choose from."""
    label, meter = F.struct(cost, "element"), F.struct(cost, "meter_id")
    return (pairs.withColumn("_label", F.min(label).over(Window.partitionBy("layout_id", "meter_id")))
            .withColumn("_meter", F.min(meter).over(Window.partitionBy("layout_id", "element")))
            .where((F.col("_label.element") == F.col("element")) & (F.col("_meter.meter_id") == F.col("meter_id"))))


def match_by_text(meters: DataFrame, labels: DataFrame) -> DataFrame:
    """Links (layout_id, meter_id, element, text, score) between equal or nearly equal texts."""
    left = _near_texts(meters, "meter_id").withColumnRenamed("text", "description")
    pairs = left.join(_near_texts(labels, "element"), ["layout_id", "form", "nth"]).select(
        "layout_id", "meter_id", "element", "text", "description").distinct()
    longest = F.greatest(F.length("text"), F.length("description"))
    scored = pairs.withColumn("score", 1 - F.levenshtein("text", "description") / longest).where(F.col("score") >= MIN_SCORE)
    return _best_for_both(scored.withColumn("cost", 1 - F.col("score")), "cost").select(
        "layout_id", "meter_id", "element", "text", "score")


def _near_places(captions: DataFrame, free: DataFrame, reach: float) -> DataFrame:
    """Pairs of a caption and a meter at most ``reach`` apart, which lie in the same or adjoining cells of a grid."""
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    cells = captions.withColumn("near", F.explode(around)).select(
        "*", (F.floor(F.col("lx") / reach) + F.col("near.i")).alias("column"),
        (F.floor(F.col("ly") / reach) + F.col("near.j")).alias("row"))
    boxes = free.select("*", F.floor(F.col("x") / reach).alias("column"), F.floor(F.col("y") / reach).alias("row"))
    return cells.join(boxes, ["layout_id", "column", "row"]).withColumn(
        "distance", F.hypot(F.col("x") - F.col("lx"), F.col("y") - F.col("ly"))).where(F.col("distance") <= reach)


def first_reach(free: DataFrame) -> float:
    """How far the search looks at first: less where boxes are dense, so that pairs grow with the boxes, not with their square."""
    cell = [F.floor(F.col(c) / REACH) for c in ("x", "y")]
    densest = free.groupBy("layout_id", *cell).count().agg(F.max("count")).first()[0] or 0
    return REACH / max(1.0, (densest / CELL_BOXES) ** 0.5)


def match_by_distance(meters: DataFrame, labels: DataFrame, matched: DataFrame) -> DataFrame:
    """Links (layout_id, meter_id, element, text, distance) from repeated labels left over to the nearest meter left over.

    The closest pairs are linked first. Elements without a name or a finite place cannot be linked.
    """
    def placed(x: str, y: str) -> Column:
        return (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))

    repeated = labels.groupBy("layout_id", "text").agg(F.count("*").alias("n")).where("n > 1").select("layout_id", "text")
    captions = (labels.where(F.col("element").isNotNull() & placed("x", "y")).join(repeated, ["layout_id", "text"])
                .join(matched, ["layout_id", "element"], "left_anti")
                .select("layout_id", "element", "text", F.col("x").alias("lx"), F.col("y").alias("ly")).checkpoint())
    free = (meters.where(placed("x", "y")).join(matched, ["layout_id", "meter_id"], "left_anti")
            .select("layout_id", "meter_id", "x", "y").checkpoint())
    links, reach = None, first_reach(free)
    while not captions.join(free, "layout_id", "left_semi").isEmpty():
        # Whatever lies beyond the reach is further away, so the best choices within it are final.
        found = _best_for_both(_near_places(captions, free, reach), "distance").select(
            "layout_id", "meter_id", "element", "text", "distance").checkpoint()
        links = links.union(found) if links else found
        if found.isEmpty():
            reach *= 2
        else:
            captions = captions.join(found, ["layout_id", "element"], "left_anti").checkpoint()
            free = free.join(found, ["layout_id", "meter_id"], "left_anti").checkpoint()
    return links or captions.join(free, "layout_id").select(
        "layout_id", "meter_id", "element", "text", F.lit(0.0).alias("distance"))


def label_mapping(elements: DataFrame, registry: DataFrame) -> DataFrame:
    """For every meter on a layout the label that names it, linked already or not; ``element`` is null without one."""
    meters, labels = boxed_meters(elements, registry), text_labels(elements)
    by_text = match_by_text(meters, labels).select("layout_id", "meter_id", "element")
    found = by_text.union(match_by_distance(meters, labels, by_text).select("layout_id", "meter_id", "element"))
    return meters.select("layout_id", "meter_id", "text").join(found, ["layout_id", "meter_id"], "left")


def apply_label_mapping(elements: DataFrame, mapping: DataFrame, template: str = LINK_TEMPLATE) -> DataFrame:
    """What to do for each mapping row (layout_id, meter_id, element, text).

    'missing' if the layout lacks the element, 'skipped' if it has links already,
    otherwise 'linked', with the canonical text and a link to the meter.
    """
    present = elements.select("layout_id", F.col("name").alias("element"), F.col("text").alias("old_text"),
                              F.coalesce("links", F.array().cast("array<string>")).alias("old_links"))
    rows = mapping.join(present, ["layout_id", "element"], "left")
    action = (F.when(F.col("old_links").isNull(), "missing").when(F.size("old_links") > 0, "skipped").otherwise("linked"))
    linked = F.col("action") == "linked"
    link = F.replace(F.lit(template), F.lit("{meter_id}"), F.col("meter_id"))
    return rows.withColumn("action", action).select(
        "layout_id", "meter_id", "element", "action", "old_text", F.when(linked, F.col("text")).otherwise(F.col("old_text")).alias("new_text"),
        (linked & ~F.col("old_text").eqNullSafe(F.col("text"))).alias("text_changed"),
        F.when(linked, F.array(link)).otherwise(F.col("old_links")).alias("links"))


def changed_layouts(elements: DataFrame, audit: DataFrame) -> DataFrame:
    """All layout elements, with the text and links of those that the audit lists as linked."""
    new = audit.where("action = 'linked'").select("layout_id", F.col("element").alias("name"), "new_text",
                                                  F.col("links").alias("new_links"))
    return elements.join(new, ["layout_id", "name"], "left").select(*[
        F.coalesce(f"new_{c}", c).alias(c) if c in ("text", "links") else F.col(c) for c in elements.columns])
