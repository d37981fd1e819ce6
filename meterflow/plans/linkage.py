"""Floor-plan linkage jobs: link meter value boxes to their labels and apply the links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import linkage as LK
from meterflow.sources.tables import Tables


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Meters on the layouts, and labels that lead nowhere yet."""
    t = Tables(spark, tables_dir)
    return LK.boxed_meters(t.layout_elements, t.meter_registry), LK.text_labels(t.layout_elements).where("NOT linked")


def match_labels_by_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter on a layout with the free label whose text is nearest to its description."""
    return LK.match_by_text(*_sides(spark, tables_dir))


def match_labels_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated generic labels, each with the nearest meter that no text names."""
    meters, labels = _sides(spark, tables_dir)
    return LK.match_by_distance(meters, labels, LK.match_by_text(meters, labels).select("layout_id", "meter_id", "element"))


def apply_label_mapping(spark: SparkSession, tables_dir: str, template: str = LK.LINK_TEMPLATE,
                        output: str | None = None) -> DataFrame:
    """Set canonical texts and detail links on the layouts: one audit row per meter; ``output`` gets the changed layouts."""
    t = Tables(spark, tables_dir)
    audit = LK.apply_label_mapping(t.layout_elements, LK.label_mapping(t.layout_elements, t.meter_registry), template)
    if output:
        LK.changed_layouts(t.layout_elements, audit).write.parquet(output)
    return audit
