"""Label linkage on small hand-built layouts with known answers."""

from __future__ import annotations

import math
import random

import pytest

from meterflow.operators import linkage as LK
from meterflow.schemas import LAYOUT_ELEMENTS, METER_REGISTRY

# A made-up layout: one label with a typing error, two captions that repeat, one label linked before, a unit caption.
ELEMENTS = [
    ("L1", 0, "oven kW", "metric-value", None, "E-OVEN_kW", (10.0, 80.0, 10.0, 80.0), None),
    ("L1", 1, "oven PF", "metric-value", None, "E-OVEN_PF", (10.0, 80.0, 14.0, 76.0), None),
    ("L1", 2, "oven label", "text", " Bread ovem", None, (10.0, 80.0, 5.0, 90.0), None),
    ("L1", 3, "free kW", "metric-value", None, "E-FREE_kW", (70.0, 20.0, 70.0, 20.0), None),
    ("L1", 4, "near", "text", "unused", None, (70.0, 20.0, 65.0, 27.0), None),
    ("L1", 5, "far", "text", "unused", None, (40.0, 50.0, 40.0, 50.0), None),
    ("L1", 6, "unit", "text", "PF", None, (0.0, 0.0, 0.0, 0.0), None),
    ("L1", 7, "done", "text", "Lift", None, (0.0, 90.0, 0.0, 90.0), ["/d/x"]),
    ("L1", 8, "lift kW", "metric-value", None, "E-LIFT_kW", (1.0, 90.0, 1.0, 90.0), None),
    ("L1", 9, "lone kW", "metric-value", None, "E-LONE_kW", (90.0, 1.0, 1.0, 90.0), None),
]
REGISTRY = [(m, "electricity", None, "G", "z", False, text, "{}", None) for m, text in
            (("E-OVEN", "Bread oven"), ("E-FREE", "Reserve 1"), ("E-LIFT", "Lift"), ("E-LONE", "Paint shop"))]


@pytest.fixture
def frames(spark):
    return spark.createDataFrame(ELEMENTS, LAYOUT_ELEMENTS), spark.createDataFrame(REGISTRY, METER_REGISTRY)


def test_text_then_distance(frames):
    meters, labels = LK.boxed_meters(*frames), LK.text_labels(frames[0]).where("NOT linked")
    by_text = LK.match_by_text(meters, labels)
    assert [(r.meter_id, r.element, round(r.score, 2)) for r in by_text.collect()] == [("E-OVEN", "oven label", 0.9)]
    by_distance = LK.match_by_distance(meters, labels, by_text.select("layout_id", "meter_id", "element"))
    assert {(r.meter_id, r.element) for r in by_distance.collect()} == {("E-FREE", "near"), ("E-LIFT", "far")}


def test_audit_covers_every_meter_and_layouts_change(frames):
    elements, registry = frames
    audit = LK.apply_label_mapping(elements, LK.label_mapping(elements, registry), "/m/{meter_id}?scale=100%")
    rows = {r.meter_id: r for r in audit.collect()}
    assert {m: r.action for m, r in rows.items()} == {
        "E-OVEN": "linked", "E-FREE": "linked", "E-LIFT": "skipped", "E-LONE": "linked"}
    assert rows["E-OVEN"].new_text == "Bread oven" and rows["E-OVEN"].links == ["/m/E-OVEN?scale=100%"]
    changed = {r.name: (r.text, r.links) for r in LK.changed_layouts(elements, audit).collect()}
    assert len(changed) == len(ELEMENTS)
    assert changed["oven label"] == ("Bread oven", ["/m/E-OVEN?scale=100%"])
    assert changed["done"] == ("Lift", ["/d/x"]) and changed["far"] == ("Paint shop", ["/m/E-LONE?scale=100%"])


def test_a_meter_without_any_label_is_missing(frames):
    elements = frames[0].where("name NOT IN ('near', 'far')")
    audit = LK.apply_label_mapping(elements, LK.label_mapping(elements, frames[1]))
    assert {r.meter_id: r.action for r in audit.collect()} == {
        "E-OVEN": "linked", "E-FREE": "missing", "E-LIFT": "skipped", "E-LONE": "missing"}


def test_captions_reach_the_nearest_free_meter_however_far(spark):
    rng = random.Random(5)
    # Made-up places: captions mostly on the left, boxes mostly on the right; one layout has more captions, one more boxes.
    captions = [(k, f"c{i}", "spare", rng.uniform(0, 45), rng.uniform(0, 100)) for k, n in (("L", 9), ("M", 4)) for i in range(n)]
    boxes = [(k, f"m{i}", "box", rng.uniform(35, 100), rng.uniform(0, 100)) for k, n in (("L", 6), ("M", 7)) for i in range(n)]
    want, used = set(), set()
    for _, c, m in sorted((math.dist(c[3:], m[3:]), c[:2], m[:2]) for c in captions for m in boxes if c[0] == m[0]):
        if not used & {c, m}:
            used |= {c, m}
            want.add((*c, m[1]))
    found = LK.match_by_distance(spark.createDataFrame(boxes, "layout_id string, meter_id string, text string, x double, y double"),
                                 spark.createDataFrame(captions, "layout_id string, element string, text string, x double, y double"),
                                 spark.createDataFrame([], "layout_id string, meter_id string, element string")).collect()
    assert len(found) == 10 and {(r.layout_id, r.element, r.meter_id) for r in found} == want
    assert max(r.distance for r in found) > 2 * LK.REACH


def test_repeated_texts_pair_in_reading_order(spark):
    place = lambda y: (10.0, 80.0, y, 90.0 - y)
    elements = spark.createDataFrame(
        [("L", i, f"box {m}", "metric-value", None, f"{m}_kW", place(10.0 * i), None) for i, m in enumerate(("B", "A"))]
        + [("L", 5 + i, f"label {i}", "text", "Pump", None, place(10.0 * i), None) for i in (0, 1)], LAYOUT_ELEMENTS)
    registry = spark.createDataFrame([(m, "electricity", None, "G", "z", False, "Pump", "{}", None) for m in "AB"], METER_REGISTRY)
    found = LK.match_by_text(LK.boxed_meters(elements, registry), LK.text_labels(elements))
    assert {(r.meter_id, r.element) for r in found.collect()} == {("B", "label 0"), ("A", "label 1")}


def test_pairs_grow_with_the_elements(spark):
    rng, pairs = random.Random(8), []
    for n in (1_000, 10_000):
        places = [[("L", f"{i}", rng.uniform(0, 100), rng.uniform(0, 100)) for i in range(n)] for _ in range(2)]
        free = spark.createDataFrame(places[0], "layout_id string, meter_id string, x double, y double")
        captions = spark.createDataFrame(places[1], "layout_id string, element string, lx double, ly double")
        pairs.append(LK._near_places(captions, free, LK.first_reach(free)).count())
    assert 5 < pairs[1] / pairs[0] < 20
