"""Size thresholds for choosing between equivalent execution strategies.

These are Spark session settings. They affect performance only, never results.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """An integer session setting with a default value."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the configured value, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum estimated table size for a broadcast join instead of a salted join.
BROADCAST_BYTES = Limit("spark.fieldtally.join.broadcastBytes", 64 * 2**20)
# Target number of rows per task for a single join key.
ROWS_PER_SLICE = Limit("spark.fieldtally.join.sliceRows", 250_000)
# Maximum number of file ids to match with an IN filter instead of a join.
MAX_FILTER_IDS = Limit("spark.fieldtally.join.filterIds", 1000)
# A shuffle that supports multiple passes is split if it would write more than this.
SHUFFLE_BYTES_PER_PASS = Limit("spark.fieldtally.shuffle.passBytes", 160 * 2**20)
# Number of hash buckets for new tables; 0 means one per core.
TABLE_BUCKETS = Limit("spark.fieldtally.table.buckets", 0)
