"""A Spark-native daily device-telemetry warehouse.

Landing CSV lines flow into a bronze layer (typed, with lineage), through a
quality gate and an orphan check into a deduplicated silver layer, and into
daily per-device metrics (gold) enriched with the device master. Every step is
a DataFrame transformation; a run log records each task's outcome.
"""

__version__ = "0.1.0"
