"""Intermediate tables in the shared work folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterflow.session import fresh_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table once to shared storage and read it back, so that a lost executor costs no recomputation."""
    spark = frame.sparkSession
    path = fresh_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
