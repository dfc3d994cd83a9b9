"""Reference SQL for the named queries, in DuckDB's dialect, over the archive tables.

Each `NAME.sql` defines the expected result of the query with that name and is not designed to scale. Tests
validate the Spark code against it. The common table expressions in `shared_views.sql` are available to all.
"""

from importlib.resources import files

_SHARED_VIEWS = "shared_views.sql"


def with_shared_views(query: str) -> str:
    """Prepend the shared view definitions to a SELECT query."""
    views = files(__package__).joinpath(_SHARED_VIEWS).read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{query})"


def load_definitions() -> dict[str, str]:
    """Return the complete statement for each query that has a SQL definition, keyed by query name."""
    return {
        entry.name.removesuffix(".sql"): with_shared_views(
            entry.read_text(encoding="utf-8")
        )
        for entry in sorted(files(__package__).iterdir(), key=lambda entry: entry.name)
        if entry.name.endswith(".sql") and entry.name != _SHARED_VIEWS
    }
