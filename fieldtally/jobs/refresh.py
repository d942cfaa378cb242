"""Incrementally refreshed summaries of the latest upload for each file name.

Uploads may arrive out of order or more than once. Each batch reads only the files it adds or
replaces.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from fieldtally.functions.aggregates import plus
from fieldtally.operators.file_profile import profile_files
from fieldtally.operators.lines import filter_lines_by_files
from fieldtally.operators.uploads import get_newer_uploads
from fieldtally.operators.words import word_count
from fieldtally.sinks.keyed_table import KeyedTable
from fieldtally.sinks.scratch import materialize

_FILE_VERSION_SCHEMA = "file_name STRING, file_id BIGINT, uploaded_at TIMESTAMP_NTZ"


class ProfileStore:
    """Column profiles for the latest version of each file, stored in ``STORE/profiles``.

    An empty file is stored as a placeholder row with a null position. Reads filter it out, but it
    prevents a late-arriving older upload from becoming the current version.
    """

    def __init__(self, spark: SparkSession, store: str):
        profile_schema = (
            "position INT, column_name STRING, n_distinct BIGINT, total_records BIGINT"
        )
        schema = f"{_FILE_VERSION_SCHEMA}, {profile_schema}"
        self.table = KeyedTable(
            spark, f"{store}/profiles", schema, "file_name", bucketed=True
        )

    def apply(self, uploads: DataFrame, lines: DataFrame) -> None:
        """Profile newer uploads and replace all rows of the versions they supersede."""
        current = self.table.read_for(uploads).where(coalesce("position", lit(0)) == 0)
        newer_uploads = materialize(get_newer_uploads(uploads, current))
        profiles = profile_files(filter_lines_by_files(lines, newer_uploads))
        self.table.replace(newer_uploads.join(profiles, "file_id", "left"))

    def read(self) -> DataFrame:
        """Return one row per file name and header position."""
        profiles = self.table.read().where(col("position").isNotNull())
        return profiles.select(
            "file_name",
            "position",
            "file_id",
            "column_name",
            "n_distinct",
            "total_records",
        )


class WordTotals:
    """Word totals over all current text files, kept in ``STORE/word_totals``.

    The list of current files is written first, noting which file each one replaced. The totals
    then take in the changes to that list since their own last write, so a stop between the two
    writes neither loses nor doubles a file.
    """

    def __init__(self, spark: SparkSession, store: str):
        files_schema = f"{_FILE_VERSION_SCHEMA}, replaced_file_id BIGINT"
        totals_schema = "word STRING, n BIGINT, n_files BIGINT"
        self.files = KeyedTable(
            spark, f"{store}/counted_files", files_schema, "file_name", bucketed=True
        )
        self.totals = KeyedTable(
            spark, f"{store}/word_totals", totals_schema, "word", bucketed=True
        )

    def apply(self, uploads: DataFrame, lines: DataFrame) -> None:
        """Add the word counts of newer uploads and subtract those of the files they replace.

        ``lines`` must still contain the replaced files, unchanged since they were counted.
        """
        self.files.replace(get_newer_uploads(uploads, self.files.read_for(uploads)))

        added_files = self.files.written_since(self.totals.last_batch())
        replaced_files = added_files.select(col("replaced_file_id").alias("file_id"))
        deltas = (
            _signed_counts(lines, added_files, 1)
            .unionByName(_signed_counts(lines, replaced_files, -1))
            .groupBy("word")
            .agg(F.sum("n").alias("n"), F.sum("n_files").alias("n_files"))
        )
        self.totals.merge(
            deltas,
            {"n": plus, "n_files": plus},
            delete_when=col("n") == 0,
            batch=self.files.version(),
        )

    def read(self) -> DataFrame:
        """Return each word's total count ``n`` and the number of current files containing it."""
        return self.totals.read()


def _signed_counts(lines: DataFrame, files: DataFrame, sign: int) -> DataFrame:
    counts = word_count(filter_lines_by_files(lines, files), by=["file_id"])
    return counts.select(
        "word", (sign * col("n")).alias("n"), lit(sign).alias("n_files")
    )
