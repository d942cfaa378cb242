"""A merge-on-read table that supports replacing, upserting and deleting rows by key."""

from collections.abc import Callable, Mapping
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when
from pyspark.sql.types import IntegralType, StringType, StructType

from fieldtally.scaling.joins import Lookup
from fieldtally.scaling.limits import BROADCAST_BYTES, MAX_FILTER_IDS, TABLE_BUCKETS
from fieldtally.session import default_settings
from fieldtally.sinks.commits import COMMIT, Commit, CommitFolder
from fieldtally.sinks.folders import create_marker, list_names, size_bytes
from fieldtally.sinks.scratch import materialize

Combine = Callable[[Column, Column], Column]

_DELETED = "_deleted"
_BUCKET = "key_bucket"
# Buckets are grouped into this many splits for compaction. Each write compacts at most one.
_COMPACTION_SPLITS = 8
# With a concurrent writer per output partition, a task need not sort by the partition column.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


class KeyedTable:
    """Upserts on plain files, for clusters without a table format that supports ``MERGE``.

    A write stores only the changed keys, so its cost scales with the batch rather than the table.
    A read returns each key's rows from the latest commit that contains the key. The table does not
    need to be created explicitly: it reads as empty until the first write.

    Args:
        schema: The table schema as a DDL string.
        key: The column by which rows are replaced. Must not be null.
        bucketed: Whether to partition rows by hash bucket and sort them by key, so that a batch
            reads only the buckets it needs. Use for tables that are looked up or merged by key.
        row_id: For tables with multiple rows per key, a column that distinguishes them. Reads use
            it to salt hot keys across tasks.
        partition_by: A low-cardinality partition column, which lets one atomic write store both
            valid and quarantined rows.
        compact_after: The number of commits that triggers compaction. ``None`` leaves compaction
            to the caller, which suits bulk tables whose keys are rarely rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        *,
        bucketed: bool = False,
        row_id: str | None = None,
        partition_by: str | None = None,
        file_format: str = "parquet",
        compact_after: int | None = 32,
    ):
        self.spark = spark
        self.folder = CommitFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = key
        self._bucketed = bucketed
        self._row_id = row_id
        self._partition_by = [partition_by] if partition_by else []
        self._format = file_format
        self._compact_after = compact_after
        self._stored_schema = f"{schema}, {_DELETED} BOOLEAN, {_BUCKET} INT"

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(lambda df: df)

    def read_for(self, batch: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``batch``, or a superset, for use in a join.

        The scan is pruned to the batch's buckets. A small key set is also pushed down as a filter,
        which skips most of each sorted file. A larger one is semi-joined if it can be broadcast.
        """
        if not self.version():
            return self.read()
        keys = batch.select(self.key, self._bucket().alias(_BUCKET)).distinct()
        limit = MAX_FILTER_IDS.get(self.spark)
        supports_pushdown = isinstance(
            self.schema[self.key].dataType, StringType | IntegralType
        )
        if supports_pushdown and len(key_rows := keys.take(limit + 1)) <= limit:
            predicate = self._in_buckets({row[1] for row in key_rows})
            predicate &= col(self.key).isin([row[0] for row in key_rows])
            return self._current(lambda df: df.where(predicate))

        key_lookup = Lookup(keys.select(self.key), self.key)
        buckets = key_lookup.rows.select(self._bucket()).distinct().collect()
        predicate = self._in_buckets({bucket for (bucket,) in buckets})
        if key_lookup.is_small:
            return self._current(
                lambda df: key_lookup.attach(df.where(predicate), how="left_semi")
            )
        return self._current(lambda df: df.where(predicate))

    def replace(
        self, df: DataFrame, keys: DataFrame | None = None, batch: int | None = None
    ) -> str:
        """Replace all rows for the keys in ``df``, and return the new commit's path.

        Any ``keys`` that do not appear in ``df`` are deleted.
        """
        changes = self._conform(df)
        if keys is not None and self.version():
            tombstones = keys.select(self.key, lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        return self._commit(changes, batch)

    def merge(
        self,
        changes: DataFrame,
        merge_funcs: Mapping[str, Combine],
        delete_when: Column | None = None,
        batch: int | None = None,
    ) -> None:
        """Upsert one row per key: insert new keys, and merge existing ones with the stored row.

        ``merge_funcs`` maps each column to a function of its stored value (null for a new key)
        and its incoming value. Keys whose merged row satisfies ``delete_when`` are deleted.
        """
        if self._is_large():
            changes = materialize(changes)
            existing = self.read_for(changes)
        else:
            existing = self.read()
        existing = existing.select(self.key, struct(*merge_funcs).alias("_stored"))
        merged = changes.join(existing, self.key, "left").withColumns(
            {
                name: func(col("_stored")[name], col(name))
                for name, func in merge_funcs.items()
            }
        )
        self._commit(self._conform(merged, delete_when), batch)

    def compact(self) -> None:
        """Compact the whole table, so that reads no longer need to merge commits."""
        for split in range(self._shares):
            self._compact(split)

    def last_batch(self) -> int | None:
        """Return the latest batch id written. It is committed atomically with the data."""
        return self.folder.last_batch()

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self.folder.version()

    def written_since(self, version: int | None) -> DataFrame:
        """Return the rows written after ``version``, for incrementally updating another table."""
        commits = [
            commit for commit in self.folder.history(after=version) if not commit.full
        ]
        return self._visible(self._scan(commits))

    @cached_property
    def _buckets(self) -> int:
        """The number of buckets that the table was first written with, or 0 if unbucketed."""
        if not self._bucketed:
            return 0
        if markers := list_names(self.spark, f"{self.folder.path}/_buckets"):
            return int(markers[0])
        num_buckets = (
            TABLE_BUCKETS.get(self.spark) or self.spark.sparkContext.defaultParallelism
        )
        create_marker(self.spark, f"{self.folder.path}/_buckets/{num_buckets}")
        return num_buckets

    @property
    def _shares(self) -> int:
        return min(self._buckets, _COMPACTION_SPLITS) or 1

    def _bucket(self) -> Column:
        key = col(self.key).cast(self.schema[self.key].dataType)
        return pmod(F.hash(key), lit(self._buckets or 1))

    def _in_buckets(self, buckets: set[int]) -> Column:
        return col(_BUCKET).isin(sorted(buckets)) if self._buckets else lit(True)

    def _share(self) -> Column:
        return col(_BUCKET) % self._shares if self._buckets else lit(0)

    def _bases(self, live_commits: list[Commit]) -> list[int]:
        """Return each compaction split's base version: the oldest commit it still needs."""
        compacted_versions = {
            commit.share: commit.number for commit in live_commits if commit.full
        }
        return [
            compacted_versions.get(split, live_commits[0].number)
            for split in range(self._shares)
        ]

    def _is_large(self) -> bool:
        limit = max(0, BROADCAST_BYTES.get(self.spark))
        sizes = (
            size_bytes(self.spark, commit.path)
            for commit in reversed(self.folder.live())
        )
        return any(total > limit for total in accumulate(sizes))

    def _current(self, scan_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        commits = self.folder.live()
        df = scan_filter(self._scan(commits))
        if len(commits) > 1:
            base_version = lit(self._bases(commits))[self._share()]
            df = df.where(col(COMMIT) >= base_version)
        if not all(commit.full for commit in commits[1:]):
            deltas = df.where(col(COMMIT) > base_version)
            latest_versions = deltas.groupBy(self.key).agg(
                F.max(COMMIT).alias("_newest")
            )
            if self._row_id:
                df = Lookup(latest_versions, self.key).attach(df, self._row_id, "left")
            else:
                df = df.join(latest_versions, self.key, "left")
            df = df.where(col("_newest").isNull() | (col(COMMIT) == col("_newest")))
        return self._visible(df)

    def _commit(self, changes: DataFrame, batch: int | None) -> str:
        if (
            self._compact_after
            and len(live_commits := self.folder.live()) >= self._compact_after
        ):
            oldest_base = min(base_versions := self._bases(live_commits))
            if (
                sum(not c.full and c.number > oldest_base for c in live_commits) + 1
                >= self._compact_after
            ):
                self._compact(base_versions.index(oldest_base))
        return self._publish(changes, False, batch)

    def _compact(self, split: int) -> None:
        snapshot = self._current(lambda df: df.where(self._share() == split))
        self._publish(
            self._conform(snapshot), True, self.last_batch(), (split, self._shares)
        )

    def _publish(
        self, df: DataFrame, full: bool, batch: int | None, scope: tuple = ()
    ) -> str:
        partition_cols = self._partition_by
        if self._buckets:
            # Spark repartitions with the same hash function, so each task writes one bucket.
            partition_cols = [*partition_cols, _BUCKET]
            df = df.repartition(self._buckets, self.key).withColumn(
                _BUCKET, self._bucket()
            )
            df = df.sortWithinPartitions(*partition_cols, self.key)
        writer = df.write.format(self._format).partitionBy(*partition_cols)
        with default_settings(self.spark, _CONCURRENT_WRITER_SETTINGS):
            return self.folder.publish(writer, full, batch, scope)

    def _conform(self, df: DataFrame, delete_when: Column | None = None) -> DataFrame:
        is_deleted = when(lit(False) if delete_when is None else delete_when, True)
        typed_cols = [col(field.name).cast(field.dataType) for field in self.schema]
        return df.select(*typed_cols, is_deleted.alias(_DELETED))

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.where(col(_DELETED).isNull()).select(*self.schema.names)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        return self.folder.scan(commits, self._stored_schema, self._format)
