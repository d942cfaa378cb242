"""Check candidate key discovery and device owner groups against brute-force implementations."""

import random
from itertools import combinations

import pytest

from fieldtally.operators import unique_keys
from fieldtally.plans.devices import device_owner_groups
from fieldtally.plans.sql_fragments import KNOWN_HANDLE
from fieldtally.plans.tables import minimal_unique_keys
from tests.compare import assert_rows, connect, fetch_sql_rows
from tests.frames import make_df
from tests.graphs import components_of

DATASETS = ["sample_dir", "awkward_dir", "empty_dir"]


def brute_force_candidate_keys(column_names, rows):
    rows = {tuple("NaN" if value != value else value for value in row) for row in rows}
    keys = []
    for size in range(1, len(column_names) + 1):
        for subset in combinations(range(len(column_names)), size):
            is_unique = len({tuple(row[i] for i in subset) for row in rows}) == len(
                rows
            )
            if is_unique and not any(set(key) <= set(subset) for key in keys):
                keys.append(subset)
    return [(",".join(column_names[i] for i in key), len(key)) for key in keys]


@pytest.mark.parametrize("dataset", DATASETS)
def test_minimal_unique_keys_match_brute_force(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = []
    with connect(data_dir) as connection:
        for table_name in ("device_records", "orders"):
            table = connection.sql(f"FROM {table_name}")
            keys = brute_force_candidate_keys(table.columns, table.fetchall())
            expected += [(table_name, *key) for key in keys]
    assert_rows(minimal_unique_keys(spark, data_dir), expected)


@pytest.mark.parametrize(
    "handicap",
    [
        {"_CANDIDATES_PER_PASS": 3, "_LARGEST_CLASH_EXAMINED": 2},
        {"_fingerprint": lambda candidate: "0L, 0"},
    ],
    ids=["small passes", "colliding hashes"],
)
def test_key_discovery_is_exact_with_small_passes_or_hash_collisions(
    spark, monkeypatch, handicap
):
    for name, value in handicap.items():
        monkeypatch.setattr(unique_keys, name, value)
    rng = random.Random(3)
    rows = [[rng.choice([None, 1, 2, 3]) for _ in "abcde"] for _ in range(12)]
    df = make_df(spark, ", ".join(f"{name} INT" for name in "abcde"), rows + rows[:4])
    assert_rows(
        unique_keys.find_minimal_keys(df), brute_force_candidate_keys("abcde", rows)
    )


@pytest.mark.parametrize("dataset", DATASETS)
def test_owner_groups_match_connected_components(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    if dataset == "awkward_dir":
        request.getfixturevalue("at_scale")
    edges_sql = f"SELECT handle, device_id FROM device_records WHERE device_id <> '' AND {KNOWN_HANDLE}"
    expected = []
    for group in components_of(
        (("h", h), ("d", d)) for h, d in fetch_sql_rows(data_dir, edges_sql)
    ):
        handles = [name for vertex_type, name in group if vertex_type == "h"]
        expected += [
            (h, min(handles), len(handles), len(group) - len(handles)) for h in handles
        ]
    assert_rows(device_owner_groups(spark, data_dir), expected)
