"""Reference SQL definitions of the job results, in DuckDB's dialect.

The queries favour clarity over scalability, and the tests validate the Spark jobs against
them. ``plans/sql/NAME.sql`` and ``streaming/sql/NAME.sql`` define the result ``NAME`` over the
input tables, and may reference one another by name. The jobs themselves depend on neither this
module nor DuckDB.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from weekbook.sources.layouts import TABLE_SCHEMAS


@cache
def defined_results() -> dict[str, str]:
    """Return the SQL text of every definition, keyed by result name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def resolve_dependencies(name: str) -> list[str]:
    """Return a result's transitive dependencies in topological order, followed by the result."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", defined_results()[current])
        dependencies[current] = [
            source for source in sources if source in defined_results()
        ]
        pending.extend(
            source for source in dependencies[current] if source not in dependencies
        )
    return list(TopologicalSorter(dependencies).static_order())


@cache
def standalone_sql(name: str) -> str:
    """Build a single query over the input tables, casting decimals to doubles to match the jobs."""
    definitions = defined_results()
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{definitions[cte]})"
        for cte in resolve_dependencies(name)
    )
    select_list = ", ".join(
        (
            f'"{column}"::DOUBLE AS "{column}"'
            if data_type.startswith("DECIMAL")
            else f'"{column}"'
        )
        for column, data_type in _infer_result_types(
            f"WITH {ctes} SELECT * FROM {name}"
        ).items()
    )
    return f"WITH {ctes}\nSELECT {select_list} FROM {name}"


def _infer_result_types(query: str) -> dict[str, str]:
    import duckdb

    with duckdb.connect() as connection:
        for table_schema in TABLE_SCHEMAS:
            columns_ddl = table_schema.schema.replace("array<string>", "string[]")
            connection.execute(f"CREATE TABLE {table_schema.name} ({columns_ddl})")
        result = connection.sql(query)
        return dict(zip(result.columns, map(str, result.types)))
