"""Infer data quality rules from one version of a file and validate the next version against them.

Columns are matched by name, using the last occurrence of a duplicate name. A value is a non-empty
field below the header. A column with enough values yields each of these rules that it satisfies:

- ``filled``: every line has a value. A missing value violates no other rule.
- ``unique``: no value duplicates one on an earlier line.
- ``numeric``: every value is a plain decimal number.
- ``listed``: every value is in the previous version's small set of distinct values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    bool_and,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    struct,
    when,
)

from fieldtally.functions.delimited import split_fields
from fieldtally.functions.missing import null_if_empty
from fieldtally.functions.typed_text import is_decimal
from fieldtally.operators.lines import (
    COLUMN_KEY,
    cells,
    header_columns,
    filter_lines_by_files,
    split_headers,
    repartition_lines,
)
from fieldtally.operators.uploads import pair_consecutive_versions
from fieldtally.scaling.joins import Lookup
from fieldtally.sinks.scratch import materialize


class UploadChecks:
    """Data quality checks for non-empty uploads with an earlier non-empty upload of the same name.

    ``only`` restricts the checks to the given files, so only they and their predecessors are read.
    """

    def __init__(
        self,
        uploads: DataFrame,
        lines: DataFrame,
        only: DataFrame | None = None,
        min_values: int = 20,
        max_cardinality: int = 10,
    ):
        pairs = pair_consecutive_versions(uploads, lines)
        if only is not None:
            pairs = pairs.join(only.select("file_id").distinct(), "file_id")
        self.pairs = materialize(pairs)
        file_ids = self.pairs.select(
            explode(array(*self.pairs.columns)).alias("file_id")
        )
        headers, data = split_headers(filter_lines_by_files(lines, file_ids))
        self.lines = filter_lines_by_files(data, self.pairs)
        self._values = materialize(
            cells(data, keep=["file_id", "line_no"])
            .where(col("cell") != "")
            .groupBy(*COLUMN_KEY, "cell")
            .agg(count("*").alias("n"), F.min("line_no").alias("first_line"))
        )
        names = header_columns(headers).where("NOT shadowed").drop("shadowed")
        rules = _infer_rules(self._values, data, min_values, max_cardinality).join(
            names, COLUMN_KEY
        )
        self._columns = materialize(
            rules.drop("position")
            .withColumnRenamed("file_id", "prev_file_id")
            .join(self.pairs, "prev_file_id")
            .join(names, ["file_id", "column_name"], "left")
        )

    def rules(self) -> DataFrame:
        """Return each ``rule`` inferred from ``prev_file_id``, per file and column name."""
        rule = explode("rules").alias("rule")
        return self._columns.select("file_id", "prev_file_id", "column_name", rule)

    def breaches(self) -> DataFrame:
        """Return one row per violation: ``file_id``, ``line_no``, ``column_name`` and ``rule``."""
        check = struct("column_name", "position", "rules", "allowed")
        checks = self._columns.groupBy("file_id").agg(
            collect_list(check).alias("checks")
        )
        key = struct(*COLUMN_KEY, "cell").alias("value")
        cell = col("cell")
        cells_to_check = (
            Lookup(checks, "file_id")
            .attach(repartition_lines(self.lines), "line_no")
            .withColumn("fields", split_fields(col("line")))
            .select("file_id", "line_no", "fields", inline("checks"))
            .withColumn("cell", null_if_empty(get("fields", "position")))
            .select("*", key)
            .drop("fields")
        )
        unique_cols = self._columns.where(array_contains("rules", "unique")).dropna(
            subset="position"
        )
        duplicates = _filter_to_columns(
            self._values.where("n > 1"), unique_cols
        ).select(key, "first_line")
        violations = {
            "unique": col("line_no") > col("first_line"),
            "numeric": ~is_decimal(cell),
            "listed": ~array_contains("allowed", cell),
        }
        failed_rules = array_intersect(
            "rules", _matching_condition_names({"filled": cell.isNull(), **violations})
        )
        with_first_line = Lookup(duplicates, "value").attach(
            cells_to_check, "line_no", "left"
        )
        rule = explode(failed_rules).alias("rule")
        return with_first_line.select("file_id", "line_no", "column_name", rule)


def _infer_rules(
    values: DataFrame, data: DataFrame, min_values: int, max_cardinality: int
) -> DataFrame:
    """Infer ``rules`` per file and position, with the ``allowed`` values for ``listed``."""
    n_values = col("n_values")
    n_distinct = col("n_distinct")
    profiles = materialize(
        values.groupBy(*COLUMN_KEY)
        .agg(
            F.sum("n").alias("n_values"),
            count("*").alias("n_distinct"),
            bool_and(is_decimal(col("cell"))).alias("numeric"),
        )
        .where(n_values >= min_values)
        .join(data.groupBy("file_id").agg(count("*").alias("n_lines")), "file_id")
    )
    rule_conditions = {
        "filled": n_values == col("n_lines"),
        "unique": n_distinct == n_values,
        "numeric": col("numeric"),
        "listed": n_distinct <= max_cardinality,
    }
    categories = _filter_to_columns(values, profiles.where(rule_conditions["listed"]))
    allowed_values = categories.groupBy(*COLUMN_KEY).agg(
        collect_list("cell").alias("allowed")
    )
    rules = profiles.select(
        *COLUMN_KEY, _matching_condition_names(rule_conditions).alias("rules")
    )
    return rules.join(allowed_values, COLUMN_KEY, "left")


def _filter_to_columns(values: DataFrame, columns: DataFrame) -> DataFrame:
    join_key = struct(*COLUMN_KEY).alias("column")
    column_lookup = Lookup(columns.select(join_key), "column")
    return column_lookup.attach(values.select("*", join_key), "cell", "left_semi")


def _matching_condition_names(conditions: dict[str, Column]) -> Column:
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )
