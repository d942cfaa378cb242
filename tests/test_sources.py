import gzip

import pytest
from pyspark.errors import PySparkException

from fieldtally.operators.lines import select_fields
from fieldtally.sources.batches import split_into_batches
from fieldtally.sources.csv_files import read_csv
from fieldtally.sources.text_files import (
    hadoop_location,
    list_files,
    read_delimited,
    read_header,
    read_lines,
    read_numbered_lines,
    read_whole_files,
)
from tests.awkward_tables import timestamp_at
from tests.compare import assert_rows, collect_rows
from tests.frames import make_df
from tests.settings import changed_settings

TINY_SPLITS = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "10",
}


def test_reads_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\ntwo\rthree")
    assert_rows(read_lines(spark, tmp_path.as_uri()), zip(["one", "", "two", "three"]))
    assert read_whole_files(spark, str(tmp_path)).first().body == "one\r\n\ntwo\rthree"


def test_lines_are_numbered_across_splits_and_files(spark, at_scale, tmp_path):
    files = {
        "long.txt": [f"line {n}" * (n % 7) for n in range(120)] + ["x" * 700, "end"],
        "short 100%.txt": ["only"],
        "packed.txt.gz": ["a", "", "a"],
    }
    for name, lines in files.items():
        data = "\r\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    with changed_settings(spark, TINY_SPLITS):
        rows = read_numbered_lines(spark, str(tmp_path)).collect()
    file_ids = [file.file_id for file in list_files(spark, str(tmp_path)).collect()]
    lines_by_file = [
        sorted((r.line_no, r.line) for r in rows if r.file_id == f) for f in file_ids
    ]
    assert sorted(lines_by_file) == sorted(
        list(enumerate(lines, 1)) for lines in files.values()
    )


def test_read_header_uses_first_non_empty_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    (tmp_path / "b é%.csv").write_text("id,,id\n" + "1,2,3\n" * 100)
    (tmp_path / "c.csv").write_text("larger\n" * 500)
    with changed_settings(spark, TINY_SPLITS):
        assert_rows(read_header(spark, str(tmp_path)), enumerate(["id", "", "id"]))


def test_read_header_raises_on_empty_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("")
    with pytest.raises(ValueError, match="empty"):
        read_header(spark, str(tmp_path))


def test_strict_selection_fails_even_if_missing_field_is_pruned(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n"x,y",\nshort\n')
    fields = read_delimited(spark, str(tmp_path))
    assert_rows(select_fields(fields, {1: "b"}, strict=False), zip(["b", 'y"', None]))
    with pytest.raises(PySparkException, match="1 fields, but 2 are needed"):
        select_fields(fields, {0: "a", 1: "b"}).select("a").count()


def test_read_csv_applies_quoting_schema_and_column_selection(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,skipped,note\n1,x,"a ""b"",\nc"\n')
    schema = "n INT, skipped STRING, note STRING"
    df = read_csv(spark, str(tmp_path), schema, ["note", "n"], multiLine=True)
    assert_rows(df, [('a "b",\nc', 1)])


def test_hadoop_location_normalizes_s3_scheme_and_rejects_empty_path():
    assert hadoop_location("s3n://example/a.csv") == "s3a://example/a.csv"
    assert hadoop_location("/data/s3n://a.csv") == "/data/s3n://a.csv"
    with pytest.raises(ValueError):
        hadoop_location("")


@pytest.mark.parametrize("count", [1, 4])
def test_batches_contain_each_row_once_in_order(spark, at_scale, count):
    timestamps = [
        None,
        *(timestamp_at(10 * step) for step in range(20) for _ in range(2)),
    ]
    df = make_df(spark, "t TIMESTAMP_NTZ", zip(timestamps))
    batches = [collect_rows(batch) for batch in split_into_batches(df, "t", count)]
    assert len(batches) == count and all(batches)
    assert [timestamp for batch in batches for (timestamp,) in batch] == timestamps
