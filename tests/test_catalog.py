"""Tests that the query catalog and its documentation stay in sync."""

import inspect
from pathlib import Path

from fieldtally.plans.catalog import all_queries


def test_every_query_is_documented_with_its_summary():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in all_queries().items():
        summary = inspect.getdoc(query).splitlines()[0].replace("``", "`")
        assert f"| `{name}` | {summary} |" in documentation
        assert list(inspect.signature(query).parameters) == ["spark", "data_dir"]
