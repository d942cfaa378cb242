"""Column profiling queries for uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.models.column_kinds import cluster_columns
from fieldtally.operators import (
    column_formats,
    column_stats,
    file_profile,
    named_columns,
    numeric_columns,
)
from fieldtally.plans import sql_fragments as sql
from fieldtally.sinks.scratch import new_scratch_path
from fieldtally.sources.batches import split_into_batches
from fieldtally.sources.tables import read_table
from fieldtally.streaming.files import ColumnProfileStream


def profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's line count and exact distinct counts, treating the header as data."""
    return file_profile.profile_files(_read_csv_lines(spark, data_dir)).drop("n_values")


def column_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each file's exact profile incrementally by streaming its lines in three batches."""
    store_path = new_scratch_path(spark, "profile-stream")
    stream = ColumnProfileStream(spark, f"{store_path}/inbox", store_path)
    return stream.backfill(
        csv_lines=split_into_batches(_read_csv_lines(spark, data_dir), "line_no")
    )


FILE_PROFILES_SQL = (
    f"WITH {sql.CSV_CELLS} SELECT * EXCLUDE (n_values) FROM file_profiles"
)


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file line counts and approximate distinct counts, cheaper than exact ones."""
    estimates = file_profile.estimate_file_profiles(_read_csv_lines(spark, data_dir))
    return estimates.select(
        "file_id", "position", "column_name", "total_records", "approx_distinct"
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, empty, sentinel and padded values per column, with min and max lengths."""
    return column_stats.profile_completeness(_read_csv_lines(spark, data_dir))


COLUMN_COMPLETENESS_SQL = f"""
WITH {sql.CSV_CELLS}
SELECT file_id, position, column_name, total_records - 1 AS n_rows,
       total_records - 1 - count(cell) AS n_absent,
       count(*) FILTER (cell = '') AS n_empty,
       count(*) FILTER (cell = '-1') AS n_sentinel,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS n_padded,
       min(nullif(length(cell), 0))::INT AS min_length,
       max(nullif(length(cell), 0))::INT AS max_length
FROM header_columns JOIN file_sizes USING (file_id) LEFT JOIN data_cells USING (file_id, position)
GROUP BY file_id, position, column_name, total_records
"""


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type, for use as an extraction schema."""
    return column_stats.infer_types(_read_csv_lines(spark, data_dir))


_TYPE_CHECK_CTES = rf"""{sql.CSV_CELLS},
trials AS (
    SELECT file_id, position, preference, count(*) AS n_values,
           ['boolean', 'integer', 'decimal', 'date', 'timestamp'][preference] AS likely_type,
           count(*) FILTER (NOT fits) AS n_violations,
           min(line_no) FILTER (NOT fits) AS first_violation_line
    FROM (
        SELECT *, unnest(range(1, 6)) AS preference, unnest([
            regexp_full_match(cell, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]'),
            regexp_full_match(cell, '[+-]?[0-9]{{1,18}}'),
            regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?'),
            {sql.parse_date_sql("cell")} IS NOT NULL,
            {sql.parse_date_sql("cell[:10]")} IS NOT NULL
                AND regexp_full_match(cell[11:], ' ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        ]) AS fits
        FROM data_cells WHERE cell <> ''
    )
    GROUP BY file_id, position, preference
    QUALIFY row_number() OVER (PARTITION BY file_id, position ORDER BY n_violations, preference) = 1
)"""

COLUMN_TYPE_INFERENCE_SQL = f"""
WITH {_TYPE_CHECK_CTES}
SELECT file_id, position, column_name, coalesce(n_values, 0) AS n_values,
       CASE WHEN n_violations IS NULL THEN 'empty' WHEN n_violations = 0 THEN likely_type
            ELSE 'string' END AS inferred_type
FROM header_columns LEFT JOIN trials USING (file_id, position)
"""


def column_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns where a few values violate the likely type, with the first offending line."""
    return column_formats.find_type_violations(_read_csv_lines(spark, data_dir))


COLUMN_TYPE_VIOLATIONS_SQL = f"""
WITH {_TYPE_CHECK_CTES}
SELECT file_id, position, column_name, likely_type, n_values, n_violations, first_violation_line
FROM header_columns JOIN trials USING (file_id, position)
WHERE n_violations BETWEEN 1 AND n_values // 10
"""


def column_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent value patterns per column, to reveal inconsistent formats."""
    return column_formats.top_value_patterns(_read_csv_lines(spark, data_dir))


COLUMN_VALUE_PATTERNS_SQL = rf"""
WITH {sql.CSV_CELLS},
counts AS (
    SELECT file_id, position, count(*) AS n,
           regexp_replace(regexp_replace(cell, '[\pL\pM]+', 'a', 'g'), '\d+', '9', 'g') AS pattern
    FROM data_cells GROUP BY ALL
)
SELECT file_id, position, column_name,
       row_number() OVER (PARTITION BY file_id, position ORDER BY n DESC, pattern)::INT AS place,
       pattern, n, n / sum(n) OVER (PARTITION BY file_id, position) AS share
FROM counts JOIN header_columns USING (file_id, position) QUALIFY place <= 3
"""


def column_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of each column's numeric values."""
    return column_stats.summarize_numeric_columns(_read_csv_lines(spark, data_dir))


COLUMN_NUMERIC_SUMMARY_SQL = rf"""
WITH {sql.CSV_CELLS},
numbers AS (
    SELECT file_id, position, column_name, try_cast(cell AS DECIMAL(24, 6)) AS x,
           x - min(x) OVER (PARTITION BY file_id, position) AS above_least
    FROM header_columns JOIN data_cells USING (file_id, position)
    WHERE regexp_full_match(cell, '[+-]?[0-9]{{1,12}}(\.[0-9]{{1,6}})?')
)
SELECT file_id, position, column_name, count(*) AS n_numeric, min(x)::DOUBLE AS min_value,
       max(x)::DOUBLE AS max_value, sum(x)::DOUBLE / count(*) AS mean_value,
       stddev_samp(above_least::DOUBLE) AS stddev_value
FROM numbers GROUP BY ALL
"""


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of each column's numeric values, to reveal gaps and outliers."""
    return column_formats.compute_histograms(_read_csv_lines(spark, data_dir))


COLUMN_HISTOGRAMS_SQL = rf"""
WITH {sql.CSV_CELLS},
numbers AS (
    SELECT file_id, position, column_name, try_cast(cell AS DECIMAL(24, 6)) AS x,
           ((x - min(x) OVER same_column) * 1000000)::HUGEINT AS above_least,
           ((max(x) OVER same_column - min(x) OVER same_column) * 1000000)::HUGEINT AS span
    FROM header_columns JOIN data_cells USING (file_id, position)
    WHERE regexp_full_match(cell, '[+-]?[0-9]{{1,12}}(\.[0-9]{{1,6}})?')
    WINDOW same_column AS (PARTITION BY file_id, position)
)
SELECT file_id, position, column_name, least(10 * above_least // greatest(span, 1), 9)::INT AS bin,
       min(x)::DOUBLE AS low, max(x)::DOUBLE AS high, count(*) AS n
FROM numbers GROUP BY ALL
"""


def column_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each column's numeric outliers by the 1.5 IQR rule, with their line numbers."""
    return numeric_columns.find_outliers(_read_csv_lines(spark, data_dir))


_NUMBERS_CTES = rf"""{sql.CSV_CELLS},
numbers AS (
    SELECT *, try_cast(cell AS DECIMAL(24, 6)) AS x
    FROM header_columns JOIN data_cells USING (file_id, position)
    WHERE regexp_full_match(cell, '[+-]?[0-9]{{1,12}}(\.[0-9]{{1,6}})?')
)"""

COLUMN_OUTLIERS_SQL = f"""
WITH {_NUMBERS_CTES},
quartiles AS (
    SELECT file_id, position, list(x ORDER BY x)[(count(*) + 3) // 4] AS low,
           list(x ORDER BY x)[(3 * count(*) + 3) // 4] AS high
    FROM numbers GROUP BY file_id, position
)
SELECT file_id, line_no, position, column_name, cell, low::DOUBLE AS q1, high::DOUBLE AS q3,
       if(x < low, 'low', 'high') AS side
FROM numbers JOIN quartiles USING (file_id, position)
WHERE low < high AND x NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
"""


def column_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of numeric columns in a file."""
    return numeric_columns.compute_correlations(_read_csv_lines(spark, data_dir))


COLUMN_CORRELATIONS_SQL = f"""
WITH {_NUMBERS_CTES},
offsets AS (
    SELECT file_id, a.position AS position_a, b.position AS position_b,
           a.column_name AS name_a, b.column_name AS name_b,
           (a.x - min(a.x) OVER pair)::DOUBLE AS x, (b.x - min(b.x) OVER pair)::DOUBLE AS y
    FROM numbers a JOIN numbers b USING (file_id, line_no) WHERE a.position < b.position
    WINDOW pair AS (PARTITION BY file_id, a.position, b.position)
)
SELECT file_id, position_a, position_b, name_a, name_b, count(*) AS n_pairs,
       if(max(x) > 0 AND max(y) > 0, corr(x, y), NULL) AS correlation
FROM offsets GROUP BY ALL HAVING n_pairs >= 2
"""


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values in each column."""
    return column_stats.top_values(_read_csv_lines(spark, data_dir))


COLUMN_TOP_VALUES_SQL = f"""
WITH {sql.CSV_CELLS},
counts AS (SELECT file_id, position, cell, count(*) AS n FROM data_cells GROUP BY ALL)
SELECT file_id, position,
       row_number() OVER (PARTITION BY file_id, position ORDER BY n DESC, cell)::INT AS place,
       column_name, cell, n, n / sum(n) OVER (PARTITION BY file_id, position) AS share
FROM counts JOIN header_columns USING (file_id, position) QUALIFY place <= 5
"""


def column_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct counts and entropy, to distinguish key columns from constant ones."""
    return column_stats.profile_uniqueness(_read_csv_lines(spark, data_dir))


COLUMN_UNIQUENESS_SQL = f"""
WITH {sql.CSV_CELLS},
counts AS (
    SELECT file_id, position, cell, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY file_id, position) AS p
    FROM data_cells GROUP BY file_id, position, cell
)
SELECT file_id, position, column_name, sum(n)::BIGINT AS n_values, count(*) AS n_distinct,
       count(*) FILTER (n = 1) AS n_once, sum(p * log2(1 / p)) AS entropy_bits,
       sum(n) = total_records - 1 AND bool_and(n = 1 AND cell <> '') AS is_key
FROM counts JOIN header_columns USING (file_id, position) JOIN file_sizes USING (file_id)
GROUP BY file_id, position, column_name, total_records
"""


def dataset_profile_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all files as one dataset, matching columns by name."""
    return named_columns.profile_by_name(_read_csv_lines(spark, data_dir))


DATASET_PROFILE_BY_NAME_SQL = f"""
WITH {sql.CSV_CELLS}
SELECT column_name, count(DISTINCT file_id) AS n_files, count(cell) AS n_values,
       count(DISTINCT cell) AS n_distinct
FROM named_columns LEFT JOIN data_cells USING (file_id, position) GROUP BY column_name
"""


def column_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate join keys: differently named columns with overlapping values."""
    return named_columns.find_overlapping_columns(_read_csv_lines(spark, data_dir))


COLUMN_OVERLAP_SQL = f"""
WITH {sql.CSV_CELLS},
members AS (
    SELECT column_name, cell, count(*) OVER (PARTITION BY column_name) AS size
    FROM named_columns JOIN data_cells USING (file_id, position)
    WHERE cell NOT IN ('', '-1') GROUP BY column_name, cell
)
SELECT a.column_name AS name_a, b.column_name AS name_b, a.size AS n_a, b.size AS n_b,
       count(*) AS n_shared, count(*) / least(a.size, b.size) AS containment,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.cell = b.cell AND a.column_name < b.column_name
GROUP BY a.column_name, b.column_name, a.size, b.size
"""


def column_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of numeric values per column name, across all files."""
    return named_columns.quantiles_by_name(_read_csv_lines(spark, data_dir))


def column_kind_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster columns by the format of their values, such as ids, dates, codes and free text."""
    return cluster_columns(_read_csv_lines(spark, data_dir))


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")
