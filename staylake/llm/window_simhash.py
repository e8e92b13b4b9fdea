"""SimHash fingerprints of sliding word windows, using only Spark's built-in bitwise operations.

A fingerprint is the bitwise majority of the window's hashes, one per word. Full adders count all 64 bit positions
at once, in five operations per word. Each layer of adders is a projection, and Spark compiles them into one loop.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    sequence,
    struct,
    when,
)

# The generated code for a larger window would exceed the JVM's 8,000-byte method limit for JIT compilation.
MAX_WINDOW = 47


def window_fingerprints(docs: DataFrame, strides: Mapping[int, int]) -> DataFrame:
    """Return one row per sliding window over the hashes in `features`, adding `size`, `start` and `fingerprint`.

    `strides` maps each window size, which must be odd, to its stride.
    """
    if any(size % 2 == 0 or not 0 < size <= MAX_WINDOW for size in strides):
        raise ValueError(f"Window sizes must be odd numbers from 1 to {MAX_WINDOW}.")
    configs = [
        struct(lit(size).alias("size"), lit(stride).alias("stride"))
        for size, stride in strides.items()
    ]
    last_start = F.size("features") - col("size")
    windows = (
        docs.select("*", inline(array(*configs)))
        .withColumn(
            "start",
            explode(when(last_start >= 0, sequence(lit(0), last_start, "stride"))),
        )
        .withColumn("window", F.slice("features", col("start") + 1, "size"))
    )
    # Pad smaller windows with pairs of opposite votes, which cancel out. Votes must be non-nullable, or Spark
    # would push the fingerprint's null check down through all adders, doubling the expression size at each layer.
    votes = {
        f"vote_{i}": coalesce(get("window", i), lit(-(i % 2)))
        for i in range(max(strides))
    }
    with_adders, majority = _bitwise_majority(windows.withColumns(votes), list(votes))
    return with_adders.select(
        *docs.columns, "size", "start", majority.alias("fingerprint")
    )


def _bitwise_majority(df: DataFrame, vote_cols: list[str]) -> tuple[DataFrame, Column]:
    """Compute the bitwise majority of an odd number of columns with full adders.

    Each round reduces the columns to one sum bit and a set of carries. The result is the majority of the
    carries, with the sum bit breaking ties.
    """
    num_adders = 0
    while len(vote_cols) > 1:
        carry_cols = []
        while len(vote_cols) > 1:
            layer, sum_cols = {}, []
            while len(vote_cols) > 2:
                a, b, c = (col(vote_cols.pop()) for _ in range(3))
                num_adders += 1
                sum_cols.append(f"sum_{num_adders}")
                carry_cols.append(f"carry_{num_adders}")
                layer[sum_cols[-1]] = a.bitwiseXOR(b).bitwiseXOR(c)
                layer[carry_cols[-1]] = a.bitwiseAND(b).bitwiseOR(
                    a.bitwiseXOR(b).bitwiseAND(c)
                )
            df, vote_cols = df.withColumns(layer), vote_cols + sum_cols
        vote_cols = carry_cols if len(carry_cols) % 2 else carry_cols + vote_cols
    return df, col(vote_cols[0])
