"""Validate each upload against the previous version of the file and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    inline,
    isnull,
    sort_array,
    struct,
)

from fieldtally.operators.quality_gate import UploadChecks
from fieldtally.sinks.keyed_table import KeyedTable

_SCHEMA = """
    file_id BIGINT, line_no BIGINT, line STRING,
    broken ARRAY<STRUCT<column_name: STRING, rule: STRING>>, passed BOOLEAN
"""


class QualityGate:
    """Uploaded data lines and their validation results, stored in ``STORE/checked_lines``.

    Passing and failing lines go to separate partitions in one atomic write.
    Revalidating an upload replaces its lines in both partitions.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.table = KeyedTable(
            spark,
            f"{store}/checked_lines",
            _SCHEMA,
            "file_id",
            row_id="line_no",
            partition_by="passed",
            compact_after=None,
        )

    def apply(
        self, uploads: DataFrame, lines: DataFrame, only: DataFrame | None = None
    ) -> DataFrame:
        """Validate uploads and return each rule's ``n_broken`` and ``first_line``.

        Pass ``only`` to restrict validation to a subset of the uploads.
        """
        checks = UploadChecks(uploads, lines, only)
        violations = sort_array(collect_list(struct("column_name", "rule"))).alias(
            "broken"
        )
        violations_by_line = (
            checks.breaches().groupBy("file_id", "line_no").agg(violations)
        )
        validated = checks.lines.join(
            violations_by_line, ["file_id", "line_no"], "left"
        )
        previous_version = self.table.version()
        self.table.replace(
            validated.withColumn("passed", isnull("broken")), keys=checks.pairs
        )

        rule_key = ["file_id", "column_name", "rule"]
        violation_counts = (
            self.table.written_since(previous_version)
            .where("NOT passed")
            .select("file_id", "line_no", inline("broken"))
            .groupBy(rule_key)
            .agg(count("*").alias("n_broken"), F.min("line_no").alias("first_line"))
        )
        rules = checks.rules()
        report = rules.join(violation_counts, rule_key, "left").fillna(0, ["n_broken"])
        return report.select(*rules.columns, "n_broken", "first_line")

    def passed(self) -> DataFrame:
        """Return the lines that pass every rule."""
        return self.table.read().where("passed").select("file_id", "line_no", "line")

    def quarantine(self) -> DataFrame:
        """Return the failing lines, with each violation's column and rule listed in ``broken``."""
        return self.table.read().where("NOT passed").drop("passed")
