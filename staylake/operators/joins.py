"""A lookup join that handles skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one or a few rows per key, using null-safe key equality.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a shuffle and
    no downstream step relies on its partitioning. An aggregate on the same keys would reuse that partitioning
    and pin each key to one task. Wrapping the keys in a struct gives the join its own shuffle.
    """
    join_key = struct(*keys)
    keyed_lookup = lookup_df.withColumn("packed_keys", join_key).drop(*keys)
    return (
        df.withColumn("packed_keys", join_key)
        .join(keyed_lookup, "packed_keys", how)
        .drop("packed_keys")
    )
