"""Queries that parse uploaded files into lines, fields and typed records."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.jobs.extraction import extract_exports
from fieldtally.operators import column_formats, file_profile, lines
from fieldtally.plans import sql_fragments as sql
from fieldtally.sinks.scratch import new_scratch_path
from fieldtally.sources.tables import read_table

EXPORT_SCHEMA = """
    handle STRING, device_id STRING, device_type STRING, device_os STRING, country STRING,
    visits BIGINT, added_on DATE, note STRING
"""


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the exported files into numbered lines, handling CRLF, CR and LF line endings."""
    return lines.number_lines(read_table(spark, data_dir, "export_files"))


TEXT_LINES_SQL = r"""
WITH pieces AS (SELECT file_id, regexp_split_to_array(body, '\r\n|\r|\n') AS p FROM export_files),
numbered AS (
    SELECT file_id, unnest(range(1, len(p) + 1)) AS line_no, unnest(p) AS line, len(p) AS n
    FROM pieces
)
SELECT file_id, line_no, line FROM numbered WHERE line_no < n OR line <> ''
"""


def header_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's header columns, flagging those shadowed by a later duplicate name."""
    return lines.header_columns(
        lines.header_lines(read_table(spark, data_dir, "csv_lines"))
    )


HEADER_COLUMNS_SQL = f"""
WITH {sql.CSV_CELLS}
SELECT h.*, h.position < n.position AS shadowed
FROM header_columns h JOIN named_columns n USING (file_id, column_name)
"""


def delimited_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every line, including headers, into raw fields with their positions."""
    return lines.cells(
        read_table(spark, data_dir, "csv_lines"), keep=["file_id", "line_no"]
    )


DELIMITED_FIELDS_SQL = """
SELECT file_id, line_no, unnest(range(len(f)))::INT AS position, unnest(f) AS cell
FROM (SELECT *, string_split(line, ',') AS f FROM csv_lines)
"""


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's field count and fields 0, 3 and 6 (null if the line is too short)."""
    fields_df = lines.with_fields(read_table(spark, data_dir, "csv_lines"))
    return lines.select_fields(
        fields_df, {pos: f"field_{pos}" for pos in (0, 3, 6)}, strict=False
    )


SELECT_FIELDS_SQL = """
SELECT file_id, line_no, len(f)::INT AS n_fields, f[1] AS field_0, f[4] AS field_3, f[7] AS field_6
FROM (SELECT *, string_split(line, ',') AS f FROM csv_lines)
"""


def csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract four typed columns from the exported files, quarantining malformed files."""
    return extract_exports(
        read_table(spark, data_dir, "export_files"),
        new_scratch_path(spark, "export-extract"),
        EXPORT_SCHEMA,
        ["device_id", "visits", "added_on", "note"],
    )


CSV_EXTRACT_SQL = rf"""
WITH files AS (
    SELECT file_id, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS records FROM export_files
    WHERE regexp_full_match(body, '{sql.CSV_FIELD_PATTERN}(?:(?:,|\r\n|\r|\n){sql.CSV_FIELD_PATTERN})*')
),
parsed AS (
    SELECT file_id, list_reverse({sql.csv_fields_sql("header")}) AS names,
           list_reverse(list_resize({sql.csv_fields_sql("record")}, len(names))) AS fields
    FROM (SELECT file_id, records[1] AS header, unnest(records[2:]) AS record FROM files)
),
picked AS (
    SELECT file_id, fields[list_position(names, 'device_id')] AS device_id,
           fields[list_position(names, 'visits')] AS visits,
           fields[list_position(names, 'added_on')] AS added_on,
           fields[list_position(names, 'note')] AS note
    FROM parsed
)
SELECT file_id, nullif(device_id, '') AS device_id,
       if(regexp_full_match(visits, '-?[0-9]{{1,18}}'), try_cast(visits AS BIGINT), NULL) AS visits,
       {sql.parse_date_sql("added_on")} AS added_on, nullif(note, '') AS note
FROM picked
"""


def csv_shape_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's ragged, blank, quoted and duplicate lines, which would distort a profile."""
    return file_profile.check_shapes(read_table(spark, data_dir, "csv_lines"))


CSV_SHAPE_CHECK_SQL = """
WITH widths AS (SELECT *, len(string_split(line, ','))::INT AS width FROM csv_lines)
SELECT file_id, header_width, count(*) AS n_lines,
       count(*) FILTER (width < header_width) AS n_short,
       count(*) FILTER (width > header_width) AS n_long,
       count(*) FILTER (line = '') AS n_blank,
       count(*) FILTER (contains(line, '"')) AS n_quoted,
       count(*) - count(DISTINCT line) AS n_repeated,
       min(line_no) FILTER (width < header_width) AS first_short_line
FROM (SELECT *, arg_min(width, line_no) OVER (PARTITION BY file_id) AS header_width FROM widths)
GROUP BY file_id, header_width
"""


def separator_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's delimiter. Profiling assumes commas, so other files appear as one column."""
    return column_formats.detect_separators(read_table(spark, data_dir, "csv_lines"))


SEPARATOR_DETECTION_SQL = """
WITH widths AS (
    SELECT file_id, candidate, preference, len(string_split(line, candidate))::INT AS width,
           arg_min(width, line_no) OVER (PARTITION BY file_id, candidate) AS n_columns
    FROM (SELECT *, unnest([',', ';', chr(9), '|']) AS candidate, unnest(range(4)) AS preference
          FROM csv_lines)
)
SELECT file_id, if(n_columns > 1, candidate, NULL) AS separator, n_columns, count(*) AS n_lines,
       count(*) FILTER (width = n_columns) AS n_matching
FROM widths GROUP BY file_id, candidate, preference, n_columns
QUALIFY row_number() OVER (
    PARTITION BY file_id ORDER BY n_columns = 1, n_matching DESC, n_columns DESC, preference) = 1
"""


def file_preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 data lines per file."""
    return file_profile.sample_file_lines(read_table(spark, data_dir, "csv_lines"))
