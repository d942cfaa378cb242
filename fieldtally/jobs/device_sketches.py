"""Daily HyperLogLog sketches for estimating distinct device counts over any period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, hll_union, struct

from fieldtally.operators.device_activity import (
    build_daily_sketches,
    estimate_rolling_device_counts,
)
from fieldtally.sinks.keyed_table import KeyedTable

_SCHEMA = "segment STRUCT<country: STRING, day: DATE>, sketch BINARY"


class DeviceSketches:
    """One HLL sketch of at most 8 KB per country and day, stored in ``STORE/device_sketches``."""

    def __init__(self, spark: SparkSession, store: str):
        self.table = KeyedTable(spark, f"{store}/device_sketches", _SCHEMA, "segment")

    def apply(self, records: DataFrame) -> None:
        """Merge a batch of sightings. HLL union is idempotent, so duplicates are safe."""
        sketches = build_daily_sketches(records).withColumn(
            "segment", struct("country", "day")
        )
        self.table.merge(sketches, {"sketch": _union_sketches})

    def estimates(self, days: int) -> DataFrame:
        """Estimate daily and rolling ``days``-day device counts using only the stored sketches."""
        return estimate_rolling_device_counts(
            self.table.read().select("segment.*", "sketch"), days
        )


def _union_sketches(stored: Column, incoming: Column) -> Column:
    return coalesce(hll_union(stored, incoming), incoming)
