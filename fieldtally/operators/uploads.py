"""File versioning: re-uploading a file name creates a new id that supersedes the earlier file.

Uploads with the same name are ordered by ``uploaded_at``, with ``file_id`` as the tiebreaker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    struct,
    when,
)

from fieldtally.operators.lines import COLUMN_KEY, cells, header_columns, split_headers
from fieldtally.scaling.joins import Lookup
from fieldtally.scaling.ordering import with_previous

UPLOAD_ORDER = ("uploaded_at", "file_id")


def get_newer_uploads(uploads: DataFrame, current: DataFrame) -> DataFrame:
    """Return the latest upload for each file name, if it is newer than the ``current`` version.

    ``replaced_file_id`` identifies the superseded file. Uploads that were already processed, or
    that arrive after a newer version, are ignored.
    """
    version = struct(*UPLOAD_ORDER)
    latest = uploads.groupBy("file_name").agg(F.max(version).alias("new"))
    return (
        latest.join(
            current.select("file_name", version.alias("old")), "file_name", "left"
        )
        .where(col("old").isNull() | (col("new") > col("old")))
        .select("file_name", "new.*", col("old.file_id").alias("replaced_file_id"))
    )


def detect_profile_drift(
    uploads: DataFrame, lines: DataFrame, sep: str = ","
) -> DataFrame:
    """Report how each column changed between consecutive versions of a file.

    ``change`` is ``added``, ``dropped``, ``moved`` or ``kept``. ``prev_distinct`` and
    ``n_distinct`` count the column's distinct data values before and after.
    """
    pair_lookup = _build_version_pair_lookup(uploads, lines)
    headers, data_lines = split_headers(lines)
    distinct_counts = (
        cells(pair_lookup.attach(data_lines, "line_no", "left_semi"), sep)
        .groupBy(*COLUMN_KEY)
        .agg(count_distinct("cell").alias("n"))
    )
    column_profiles = (
        header_columns(headers.join(pair_lookup.rows, "file_id"), sep, keep=["pairs"])
        .where(~col("shadowed"))
        .join(distinct_counts, COLUMN_KEY, "left")
        .fillna(0, ["n"])
    )
    old_pos, new_pos = (
        F.max(when(side, col("position"))) for side in _side_conditions()
    )
    change = (
        when(old_pos.isNull(), "added")
        .when(new_pos.isNull(), "dropped")
        .when(old_pos != new_pos, "moved")
        .otherwise("kept")
    )
    n_before, n_after = (F.max(when(side, col("n"))) for side in _side_conditions())
    return (
        _explode_version_pairs(column_profiles, "column_name", "position", "n")
        .groupBy("file_id", "prev_file_id", "column_name")
        .agg(
            change.alias("change"),
            n_before.alias("prev_distinct"),
            n_after.alias("n_distinct"),
        )
    )


def diff_version_lines(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the lines kept, added and removed in each file version, ignoring line order."""
    paired_lines = _build_version_pair_lookup(uploads, lines).attach(lines, "line_no")
    is_old, is_new = _side_conditions()
    line_counts = (
        _explode_version_pairs(paired_lines, "line")
        .groupBy("file_id", "prev_file_id", "line")
        .agg(count_if(is_old).alias("before"), count_if(is_new).alias("after"))
    )
    n_kept = F.sum(least("before", "after"))
    return (
        line_counts.groupBy("file_id", "prev_file_id")
        .agg(
            n_kept.alias("n_kept"),
            (F.sum("after") - n_kept).alias("n_added"),
            (F.sum("before") - n_kept).alias("n_removed"),
        )
        .withColumn("unchanged", (col("n_added") == 0) & (col("n_removed") == 0))
    )


def pair_consecutive_versions(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Pair each ``file_id`` with its ``prev_file_id`` by file name, skipping empty uploads."""
    nonempty = uploads.join(lines.select("file_id").distinct(), "file_id", "left_semi")
    versions = with_previous(
        nonempty.select("file_name", *UPLOAD_ORDER),
        ["file_name"],
        UPLOAD_ORDER,
        "prev_file_id",
    )
    return versions.select("file_id", "prev_file_id").dropna()


def _build_version_pair_lookup(uploads: DataFrame, lines: DataFrame) -> Lookup:
    """Map each non-empty file to the one or two consecutive-version ``pairs`` it belongs to."""
    members = pair_consecutive_versions(uploads, lines).select(
        struct("file_id", "prev_file_id").alias("pair"),
        explode(array("file_id", "prev_file_id")).alias("member"),
    )
    per_file = members.groupBy(col("member").alias("file_id"))
    return Lookup(per_file.agg(collect_list("pair").alias("pairs")), "file_id")


def _explode_version_pairs(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each row over its file's version pairs, keeping the source file id as ``side``."""
    return df.select(col("file_id").alias("side"), "pairs", *columns).select(
        "side", inline("pairs"), *columns
    )


def _side_conditions() -> tuple[Column, Column]:
    return col("side") == col("prev_file_id"), col("side") == col("file_id")
