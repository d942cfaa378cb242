"""An append-only table that stores each row once, even if it arrives late or is redelivered."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fieldtally.sinks.commits import COMMIT, Commit, CommitFolder

DAY = "day"


class DayPartitionedTable:
    """A table partitioned by the date of ``time``, which must match across duplicates of a row.

    A batch is deduplicated only against the days it touches, so its cost does not grow with the
    history. Existing data is never rewritten. Reads include the ``day`` and ``commit`` columns.
    ``partition_by`` names an additional low-cardinality partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        time: str,
        partition_by: str | None = None,
    ):
        self.folder = CommitFolder(spark, path)
        self.columns = StructType.fromDDL(schema).names
        self._schema = f"{schema}, {DAY} DATE"
        self._key, self._time = key, time
        self._subfolders = [partition_by, DAY] if partition_by else [DAY]

    def add(self, df: DataFrame) -> None:
        """Append the distinct rows of ``df`` whose keys are not already stored."""
        if not (days := self.days_of(df)):
            return
        new_rows = (
            df.select(*self.columns)
            .distinct()
            .join(self.read(days), self._key, "left_anti")
        )
        rebalanced = new_rows.withColumn(DAY, col(self._time).cast("date")).hint(
            "rebalance", DAY
        )
        writer = rebalanced.write.format("parquet").partitionBy(*self._subfolders)
        self.folder.publish(
            writer, False, scope=(min(days).toordinal(), max(days).toordinal())
        )

    def days_of(self, df: DataFrame) -> set[date]:
        """Return the distinct dates in ``df``. Their low cardinality makes them safe to collect."""
        return {
            day
            for (day,) in df.select(col(self._time).cast("date")).distinct().collect()
        }

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only ``days``, pruning commits by date range before listing files."""
        if days is None:
            return self._scan(self.folder.history())
        commits = [
            commit
            for commit in self.folder.history()
            if any(
                commit.scope[0] <= day.toordinal() <= commit.scope[1] for day in days
            )
        ]
        return self._scan(commits).where(col(DAY).isin(sorted(days)))

    def version(self) -> int:
        """Return the latest commit number."""
        return self.folder.version()

    def written_since(self, version: int | None) -> DataFrame:
        """Return the rows appended after ``version``, for incrementally updating another table."""
        return self._scan(self.folder.history(after=version))

    def _scan(self, commits: list[Commit]) -> DataFrame:
        return self.folder.scan(commits, self._schema).select(
            *self.columns, DAY, COMMIT
        )
