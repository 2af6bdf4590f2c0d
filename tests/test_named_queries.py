"""Check that reporting queries reject empty tables and that every named query is documented."""

from pathlib import Path

import pytest

from tests.building import write_tables
from weatherlake.catalog import named_queries, get_query_summary
from weatherlake.plain_sql import has_plain_sql
from weatherlake.plans.reporting import NoObservationsError

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_plain_sql(name)]
QUERIES_REQUIRING_OBSERVATIONS = ["ingest_and_report", "build_all_reports"]


@pytest.fixture(scope="module")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", QUERIES_REQUIRING_OBSERVATIONS)
def test_reporting_jobs_raise_on_empty_tables(spark, empty_tables, name):
    with pytest.raises(NoObservationsError):
        QUERIES[name](spark, empty_tables)


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in QUERIES.items()
        if f"`{name}`" not in guide or get_query_summary(query) not in guide
    ] == []
