"""Independent reference SQL for cross-checking query results with DuckDB.

Each package stores one statement per query in its ``sql`` folder. The statements favor obvious
correctness over speed, and read the input tables through views of the same name.
"""

from importlib.resources import files

_SHARED_RELATIONS = "shared_relations"


def list_checked_queries(package: str) -> list[str]:
    """Return the sorted names of the queries that have reference SQL in a package."""
    names = (
        file.name.removesuffix(".sql")
        for file in files(package).joinpath("sql").iterdir()
    )
    return sorted(name for name in names if name != _SHARED_RELATIONS)


def statement(package: str, query_name: str) -> str:
    """Return the complete reference SQL for a package's query, prefixed with the shared relations."""
    shared_sql = (
        files("tripmart.plans")
        .joinpath("sql", f"{_SHARED_RELATIONS}.sql")
        .read_text(encoding="utf-8")
    )
    query_sql = (
        files(package).joinpath("sql", f"{query_name}.sql").read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
