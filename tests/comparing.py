"""Helpers for comparing query results (order-insensitive, with float tolerance) and inspecting physical plans."""

import math
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from weatherlake.plain_sql import build_plain_sql
from weatherlake.schemas import INPUT_TABLES


def records(result: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return result.toArrow().to_pylist()


def collect_tuples(result: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in records(result.select(*columns or result.columns))
    ]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, query_name: str, tables_dir: str) -> None:
    assert_matches_statement(result, build_plain_sql(query_name), tables_dir)


def assert_matches_statement(
    result: DataFrame, statement: str, tables_dir: str
) -> None:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{tables_dir}/{table.name}.parquet").create_view(
                table.name
            )
        expected = connection.sql(statement)
        assert result.columns == expected.columns
        assert_same_rows(collect_tuples(result), expected.fetchall())


def physical_plan(result: DataFrame) -> str:
    # Read the plan directly, since explain() prints to stdout, which is shared across threads.
    return result._jdf.queryExecution().executedPlan().toString()


def count_operator_output_rows(
    result: DataFrame, operator: str, metric: str = "numOutputRows"
) -> int:
    """Execute ``result`` and sum ``metric`` (output rows by default) over plan nodes whose name contains ``operator``."""
    execution = result.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    stack, row_count = [execution.executedPlan()], 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif operator in node.nodeName():
            row_count += node.metrics().apply(metric).value()
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return row_count


def assert_plan_scales(result: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop joins, unpartitioned windows or row-at-a-time Python UDFs."""
    plan = physical_plan(result)
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row: Sequence) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
