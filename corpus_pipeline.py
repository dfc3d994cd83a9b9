"""Turn raw documents into training tokens: filter by quality, deduplicate, decontaminate, redact, tokenise.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT

`DATA_DIR` contains the `documents`, `labels` and `benchmark` Parquet tables. Each stage publishes a table to
`OUT` that the next stage reads, so an interrupted run resumes after the last completed stage.

Every stage takes `(spark, docs, data_dir)`. All but the last preserve the input columns, regardless of their
names. IDs may be null or duplicated, null text is treated as empty, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.llm import tables
from cellmeter.llm.bpe import Tokenizer, read_ranks
from cellmeter.llm.decontamination import drop_contaminated
from cellmeter.llm.pii.model import fit_default_model
from cellmeter.llm.pii.redaction import redact
from cellmeter.llm.quality import fit_quality_model
from cellmeter.llm.queries import is_held_out
from cellmeter.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labels. Keep all documents if there are no labels."""
    return fit_quality_model(
        docs, tables.read_labels(spark, data_dir).filter(~is_held_out())
    ).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with benchmark items."""
    return drop_contaminated(docs, tables.read_benchmark(spark, data_dir))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]` and recompute `n_chars`, which is null for null text."""
    return redact(docs, fit_default_model(spark)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and a `round_trips` flag indicating whether the IDs decode back to the text."""
    return Tokenizer(spark, read_ranks()).with_tokens(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Stage tables are written to `out` (a scratch directory by default). Stages already published there are skipped.
    """
    out = out or storage.scratch_path(spark, "corpus")
    docs = tables.read_documents(spark, sf_dir)
    for stage_number, (stage_name, stage_fn) in enumerate(STAGES, 1):
        table_path = f"{out}/{stage_number}_{stage_name}"
        if not storage.is_published(spark, table_path):
            storage.publish_table(stage_fn(spark, docs, sf_dir), table_path)
        docs = spark.read.parquet(table_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("out")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(),
        arguments.data_dir,
        arguments.out,
    )
