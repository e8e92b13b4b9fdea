"""Small test corpora. All texts, addresses and numbers in this directory are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staylake.operators.small_tables import create_local_table

# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "key",
    "row",
    "words",
    "size",
    "count",
    "block",
    "fingerprint",
    "score",
    "label",
    "data",
    "epoch",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from a synthetic 2,000-word vocabulary, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join("bacedifogu"[int(d)] for d in str(rng.randrange(1000, 3000)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return make_documents_with_ids(spark, list(enumerate(texts)))


def make_documents_with_ids(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_table(spark, rows, "doc_id long, text string").repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return rows with null and blank texts, null and boundary IDs, duplicate rows and IDs, and a very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, generate_text(4, 60)),
        (None, None),
        (5, generate_text(5, 60)),
        (5, generate_text(5, 60)),
        (5, generate_text(6, 60)),
        (-(2**63), "İ ß 😀 \x00"),
        (2**63 - 1, generate_text(7, 40_000)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(make_documents_with_ids(spark, edge_case_rows()))


def assert_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == name for row in result_df.collect() for name in CLASHING_COLUMNS
    )
