"""Plain SQL statements of what the named queries return.

Where a query's result is fixed, ``sql/<name>.sql`` beside its code says it in DuckDB's dialect, with
no regard for scale. The statements are the shortest way to read a query's exact rules, and the tests
compare the two.
"""

from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

# A statement that reads the results of others names them on a first line that starts like this.
USES_DIRECTIVE = "-- uses:"


def has_plain_sql(name: str) -> bool:
    return name in _load_statements()


def build_plain_sql(name: str) -> str:
    """The statement ``name`` as one query, with all that it uses as common table expressions."""
    needs, pending = {}, [name]
    while pending:
        step = pending.pop()
        first_line = _load_statements()[step].partition("\n")[0]
        needs[step] = (
            first_line.removeprefix(USES_DIRECTIVE).split()
            if first_line.startswith(USES_DIRECTIVE)
            else []
        )
        pending.extend(needs[step])
    steps = [
        f"{step} AS (\n{_load_statements()[step]})"
        for step in TopologicalSorter(needs).static_order()
    ]
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
