"""Helpers for creating, size-checking and broadcasting small tables, such as those with one row per city."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylake.storage import materialise

MAX_BROADCAST_ROWS = 50_000
MAX_BROADCAST_BYTES = 16 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly evaluate a narrow table and add a broadcast hint if it is within `max_rows` and `MAX_BROADCAST_BYTES`.

    Spark cannot tell at planning time that an aggregate of a large table is small, and would shuffle the large side
    of a join on a low-cardinality key. A table over either limit is materialised to shared storage for a regular join.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return materialise(df)
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def create_local_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, such as settings or file names.

    Spark knows its size and reads it without a Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
