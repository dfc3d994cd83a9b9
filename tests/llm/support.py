"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = (
    "ba",
    "co",
    "di",
    "fu",
    "ge",
    "ha",
    "ki",
    "lo",
    "mü",
    "na",
    "pé",
    "ri",
    "so",
    "ta",
    "vu",
    "ze",
)
# Column names that the operators use internally.
_INTERNAL_COLUMNS = (
    "key row place salt group node words start end count digest fingerprint component block tokens in_target "
    "shingle slot value label input domain suffix bad judged original payload marks _salt"
).split()


def generate_text(seed, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def _to_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema: str = TEXT_SCHEMA) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema)).repartition(3)


def write_table(folder, name: str, rows, schema: str) -> None:
    pq.write_table(_to_arrow_table(rows, schema), f"{folder}/{name}.parquet")


def read_table(folder, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null and duplicate IDs, null, empty, blank and very long text, and duplicate rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c "),
        (4, "One"),
        (
            5,
            "İstanbul ΟΔΟΣ \N{GRINNING FACE} a\x00b \N{BYTE ORDER MARK} non\N{NO-BREAK SPACE}breaking",
        ),
        (None, generate_text("no id", 70)),
        (None, None),
        (6, generate_text("twin", 70)),
        (6, generate_text("twin", 70)),
        (6, generate_text("same id", 70)),
        (-7, "\n".join(generate_text(f"long {line}", 100) for line in range(1000))),
    ]


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with an operator's internal and output columns, plus one whose name needs quoting."""
    return df.withColumns(
        {
            name: F.lit("kept")
            for name in (*_INTERNAL_COLUMNS, *output_columns, "odd.name")
        }
    )


def assert_extra_columns_preserved(result_df: DataFrame, *output_columns: str) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    extra_columns = [
        f"`{name}`"
        for name in (*_INTERNAL_COLUMNS, "odd.name")
        if name not in output_columns
    ]
    assert {
        value for row in result_df.select(*extra_columns).collect() for value in row
    } == {"kept"}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python(df: DataFrame) -> None:
    assert not [
        node
        for node in ("Python", "InArrow", "InPandas", "ExistingRDD")
        if node in get_executed_plan(df)
    ]
