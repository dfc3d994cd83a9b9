"""Run one corpus operator over a directory of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cellmeter import storage
from cellmeter.llm import queries

QUERIES = {
    query.__name__: query
    for query in (
        queries.personal_data,
        queries.near_duplicates,
        queries.token_round_trip,
        queries.repeated_passages,
        queries.paragraph_fingerprints,
        queries.url_verdicts,
        queries.archived_pages,
        queries.quality_scores,
        queries.benchmark_contamination,
        queries.language_model_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and publish the named query's result."""
    parser = argparse.ArgumentParser(prog="cellmeter.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, dest="name", metavar="NAME")
    for name, query in QUERIES.items():
        command = commands.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        command.add_argument("data_dir", metavar="IN")
        command.add_argument("out", metavar="OUT")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    storage.require_absent(spark, args.out)
    storage.publish_table(QUERIES[args.name](spark, args.data_dir), args.out)


if __name__ == "__main__":
    main()
