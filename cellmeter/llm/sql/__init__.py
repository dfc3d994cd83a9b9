"""Reference implementations of corpus queries in DuckDB SQL, used by the tests to validate the Spark code."""

from importlib.resources import files

ARCHIVED_PAGES = (
    files(__package__).joinpath("archived_pages.sql").read_text(encoding="utf-8")
)
BENCHMARK_CONTAMINATION = (
    files(__package__)
    .joinpath("benchmark_contamination.sql")
    .read_text(encoding="utf-8")
)
