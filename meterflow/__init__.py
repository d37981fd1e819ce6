"""Spark-native analytics for industrial electricity, water and steam metering.

The package turns raw meter data into the figures an energy team reads:

* ``sources``   - typed readers for the metering tables, copy-text export/import.
* ``functions`` - column expressions: UTC bucketing, IEEE-754 word decoding,
  first/last with deterministic tie-breaks.
* ``operators`` - DataFrame-to-DataFrame building blocks (consumption, rollups,
  reports, health, alerts, ingest, history maintenance, label linkage).
* ``plans``     - runnable jobs ``job(spark, tables_dir, ...)`` that read the
  tables from a folder and return one result DataFrame.
* ``streaming`` - Structured Streaming versions of ingest, rollups and alerts.

Every operator is lazy; only sinks and explicitly documented steps act.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
