"""Tests that evaluate models on held-out records against simple baselines."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from fieldtally.models.column_kinds import cluster_columns
from fieldtally.models.device_types import DeviceTypeModel, impute_types
from fieldtally.models.missing_handles import score_held_out
from fieldtally.plans.columns import column_kind_clusters
from fieldtally.plans.devices import device_type_imputation
from fieldtally.plans.files import HEADER_COLUMNS_SQL
from fieldtally.plans.handles import missing_handle_model
from fieldtally.plans.sql_fragments import MISSING_HANDLE
from tests.awkward_tables import timestamp_at
from tests.compare import assert_rows, collect_rows, fetch_sql_rows
from tests.frames import make_df, make_lines_df

RECORDS_SQL = f"""
SELECT DISTINCT record_id, {MISSING_HANDLE}, device_type, device_os, country FROM device_records
"""


def log_loss(outcomes):
    return fmean(-math.log(p if is_missing else 1 - p) for is_missing, p in outcomes)


def test_missing_handle_model_meets_device_type_baseline(spark, larger_dir):
    records = {row[0]: row[1:] for row in fetch_sql_rows(larger_dir, RECORDS_SQL)}
    labels_by_type = defaultdict(list)
    for record_id, (is_missing, device_type, *_) in records.items():
        if record_id % 5:
            labels_by_type[device_type].append(is_missing)
    missing_rates = defaultdict(
        lambda: 0.5,
        {
            t: (sum(labels) + 1) / (len(labels) + 2)
            for t, labels in labels_by_type.items()
        },
    )

    scored = collect_rows(missing_handle_model(spark, larger_dir))
    held_out = sorted((i, record[0]) for i, record in records.items() if i % 5 == 0)
    assert sorted(row[:2] for row in scored) == held_out
    baseline_loss = log_loss(
        (is_missing, missing_rates[records[i][1]]) for i, is_missing, _ in scored
    )
    assert log_loss(row[1:] for row in scored) <= 1.01 * baseline_loss
    scores_by_features = {records[i][1:]: p for i, _, p in scored}
    assert all(p == scores_by_features[records[i][1:]] for i, _, p in scored)


def test_device_type_model_meets_os_baseline(spark, larger_dir):
    records = {row[0]: row[2:] for row in fetch_sql_rows(larger_dir, RECORDS_SQL)}
    training_records = {i: r for i, r in records.items() if r[0] and i % 5}
    type_counts_by_os = defaultdict(Counter)
    for device_type, device_os, _ in training_records.values():
        type_counts_by_os[device_os][device_type] += 1
    overall_counts = sum(type_counts_by_os.values(), Counter())

    predictions = collect_rows(device_type_imputation(spark, larger_dir))
    assert sorted(row[0] for row in predictions) == sorted(
        records.keys() - training_records.keys()
    )
    assert {row[2] for row in predictions} <= overall_counts.keys()
    held_out = [row for row in predictions if row[1]]
    majority_types = {
        i: (type_counts_by_os[records[i][1]] or overall_counts).most_common(1)[0][0]
        for i, _, _ in held_out
    }
    baseline_accuracy = fmean(majority_types[i] == actual for i, actual, _ in held_out)
    assert (
        fmean(actual == predicted for _, actual, predicted in held_out)
        >= baseline_accuracy - 0.01
    )


def test_held_out_records_do_not_leak_into_training(spark):
    def make_records_df(held_out_handle, held_out_type):
        rows = [
            (i, "h", "d", "phone", "os", "US", None, timestamp_at())
            for i in range(50)
            if i % 5
        ]
        held_out = (
            held_out_handle,
            "d",
            held_out_type,
            "os",
            "US",
            None,
            timestamp_at(),
        )
        rows += [(5 * i, *held_out) for i in range(99)]
        return make_df(spark, "device_records", rows)

    assert score_held_out(make_records_df("-1", "phone")).first().p_missing < 0.05
    assert impute_types(make_records_df("h", "tv")).first().predicted_type == "phone"


def test_type_prediction_backs_off_from_country_to_os_to_os_family(spark):
    counts = {
        ("box 1", "US", "tv"): 100,
        ("box 1", "JP", "console"): 40,
        ("box 1", "DE", "console"): 2,
        ("pocket 1", "US", "phone"): 500,
    }
    schema = "device_os STRING, country STRING, device_type STRING"
    model = DeviceTypeModel.fit(make_df(spark, schema, Counter(counts).elements()))
    feature_rows = [
        ("box 1", "JP"),
        ("box 1", "DE"),
        ("box 1", None),
        (" BOX 2", "US"),
        (None, None),
    ]
    schema = "record_id INT, device_os STRING, country STRING"
    records_df = make_df(
        spark, schema, [(i, *features) for i, features in enumerate(feature_rows)]
    )
    predictions_df = model.predict(records_df).select("record_id", "predicted_type")
    assert_rows(predictions_df, enumerate(["console", "tv", "tv", "tv", "phone"]))


def test_null_and_unseen_values_are_scored(spark, at_scale, awkward_dir):
    scored = missing_handle_model(spark, awkward_dir).collect()
    assert sorted(row.record_id for row in scored) == [-15, 5, 10]
    assert all(0 < row.p_missing < 1 for row in scored)
    predictions = device_type_imputation(spark, awkward_dir).collect()
    assert sorted(row.record_id for row in predictions) == [-15, 3, 5, 6, 9, 10]
    assert {row.predicted_type for row in predictions} <= {"phone", "Phone", "tv"}


@pytest.mark.parametrize(
    "query", [missing_handle_model, device_type_imputation, column_kind_clusters]
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_columns_cluster_by_values_not_names(spark):
    value_generators = {
        "flag": lambda n: ["true", "FALSE", "n/a"][n % 3],
        "count": lambda n: str(n % 9),
        "numeric_id": lambda n: str(40_000_000_000 + n),
        "measure": lambda n: f"{n * 1.37:.2f}",
        "date": lambda n: f'"2024-01-{n % 28 + 1:02}"',
        "timestamp": lambda n: f"2024-01-01 10:{n:02}:00",
        "text_id": lambda n: f"d{n * 7919:010x}",
        "code": lambda n: ["US", "DE", " FR"][n % 3],
        "free_text": lambda n: f"note {n} says hardly anything",
        "empty": lambda n: ["", "NULL"][n % 2],
    }
    layouts = {1: list(value_generators), 2: list(value_generators)[::-1]}
    header = ",".join("x" * len(value_generators))
    files = {
        file_id: [
            header,
            *(",".join(value_generators[kind](n) for kind in kinds) for n in range(50)),
        ]
        for file_id, kinds in layouts.items()
    }
    clustered_df = cluster_columns(make_lines_df(spark, files)).select(
        "file_id", "position", "kind"
    )
    expected = [
        (f, *column) for f, kinds in layouts.items() for column in enumerate(kinds)
    ]
    assert_rows(clustered_df, expected)


def test_known_sample_columns_are_assigned_expected_clusters(spark, larger_dir):
    expected = {"device_id": "text_id", "payment_id": "numeric_id", "paid_on": "date"}
    expected |= {"opened_at": "timestamp", "crashed": "flag"}
    expected |= {"country": "code", "memo": "free_text"}
    columns = column_kind_clusters(spark, larger_dir).where("n_values >= 5").collect()
    matches = [
        c.kind == expected[c.column_name] for c in columns if c.column_name in expected
    ]
    assert len(matches) > 50 and fmean(matches) > 0.95


def test_clustering_raises_if_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_columns(
            make_lines_df(spark, {1: ["mixed", "1", "two words", "x"]}),
            max_iterations=1,
        )


def test_every_edge_case_column_is_assigned_a_cluster(spark, at_scale, awkward_dir):
    clustered_df = column_kind_clusters(spark, awkward_dir).where("kind IS NOT NULL")
    expected = [row[:3] for row in fetch_sql_rows(awkward_dir, HEADER_COLUMNS_SQL)]
    assert_rows(clustered_df.select("file_id", "position", "column_name"), expected)
