"""Tests for how typed extraction and the quality gate write, quarantine and overwrite data."""

from datetime import date, datetime

import pyarrow.parquet as pq

from fieldtally.cli import main
from fieldtally.jobs.quality_gate import QualityGate
from fieldtally.jobs.typed_extraction import TypedExtracts
from fieldtally.sinks.typed_tables import make_unique_names
from fieldtally.sources.tables import read_table
from tests.awkward_tables import timestamp_at
from tests.compare import assert_rows
from tests.frames import make_df, make_lines_df


def test_renames_only_empty_or_duplicate_column_names():
    assert make_unique_names(["a", "", "A", "a_2", "a.b"]) == [
        "a",
        "column_1",
        "A_3",
        "a_2",
        "a.b",
    ]


def test_extraction_writes_typed_table_and_quarantines_invalid_data(
    spark, at_scale, tmp_path, store
):
    valid_line = '+7;"x;""y""";TRUE;+1.50;2024-02-29;2024-03-10 02:30:00'
    # The unescaped quote and the invalid date are deliberate.
    lines = [
        "n;;n;price;day;at",
        *[valid_line] * 9,
        "n/a;;;;2023-02-29",
        'bad"line',
        f'{valid_line};"a;b";c',
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    assert main(["extract-typed", str(tmp_path / "a.csv"), "--store", store]) == 0

    extracts = TypedExtracts(spark, store)
    typed_df = spark.read.parquet(extracts.tables().first().table)
    names = ["n", "column_1", "n_2", "price", "day", "at", "source_line"]
    types = ["bigint", "string", "boolean", "double", "date", "timestamp_ntz", "bigint"]
    assert typed_df.dtypes == list(zip(names, types))
    values = 7, 'x;"y"', True, 1.5, date(2024, 2, 29), datetime(2024, 3, 10, 2, 30)
    assert_rows(
        typed_df, [*((*values, n) for n in [*range(2, 11), 13]), (*[None] * 6, 11)]
    )
    expected = [(11, 0, "n/a", "misfit"), (11, 4, "2023-02-29", "misfit")]
    expected += [(12, None, 'bad"line', "rejected"), (13, None, '"a;b";c', "surplus")]
    assert_rows(extracts.quarantine().drop("file_id"), expected)


def test_reextraction_overwrites_only_selected_files(spark, store):
    extracts = TypedExtracts(spark, store)
    for files in {1: ["a", "1"], 2: ["b", "2,3"], 3: ["c"]}, {
        2: ["only,header"],
        3: ['"'],
    }:
        extracts.load(
            make_lines_df(spark, files), make_df(spark, "file_id BIGINT", zip(files))
        )
    tables = {
        file_id: pq.read_table(path).to_pydict()
        for file_id, path in extracts.tables().collect()
    }
    assert tables == {
        1: {"a": [1], "source_line": [2]},
        2: {"only": [], "header": [], "source_line": []},
    }
    assert_rows(extracts.quarantine(), [(3, 1, None, '"', "rejected")])


def test_stored_tables_match_returned_cells(spark, sample_dir, store):
    extracts = TypedExtracts(spark, store)
    lines = read_table(spark, sample_dir, "csv_lines")
    cells = extracts.load(lines, lines).collect()
    stored = {
        (file_id, line_no, position): value
        for file_id, path in extracts.tables().collect()
        for *values, line_no in map(dict.values, pq.read_table(path).to_pylist())
        for position, value in enumerate(values)
    }
    assert stored == {cell[:3]: cell[f"{cell.inferred_type}_value"] for cell in cells}


def test_quality_gate_routes_lines_and_revalidation_overwrites_only_selected_upload(
    spark, store
):
    uploads = make_df(
        spark, "uploads", [(n, f"{n % 2}.csv", None, timestamp_at(n)) for n in range(4)]
    )
    baseline = ["id,kind", *(f"{n},{'ab'[n % 2]}" for n in range(20))]
    files = {
        0: baseline,
        1: baseline,
        2: ["kind,id", "a,1", "c,1", ",x"],
        3: ["id", "5"],
    }
    gate = QualityGate(spark, store)
    violations = gate.apply(uploads, make_lines_df(spark, files)).where("n_broken > 0")
    expected = [(2, 0, "id", "unique", 1, 3), (2, 0, "kind", "listed", 1, 3)]
    expected += [(2, 0, "id", "numeric", 1, 4), (2, 0, "kind", "filled", 1, 4)]
    assert_rows(violations, [*expected, (3, 1, "kind", "filled", 1, 2)])
    assert_rows(gate.passed(), [(2, 2, "a,1")])

    corrected_df = make_lines_df(spark, files | {2: ["kind,id", "b,9"]})
    gate.apply(uploads, corrected_df, only=uploads.where("file_id = 2"))
    assert_rows(gate.passed(), [(2, 2, "b,9")])
    assert_rows(gate.quarantine(), [(3, 2, "5", [("kind", "filled")])])
