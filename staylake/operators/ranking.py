"""Exact ranks and quantiles within groups of any size.

A window over a whole city would sort that city in a single task. Instead, rows are first counted per distinct
value, and the cumulative count is computed in two steps: within narrow value buckets, and across bucket totals.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log2, struct, when

_BUCKETS_PER_DOUBLING = 32
# Large enough that log2(x) plus this offset is positive for every positive double.
_LOGARITHM_OFFSET = 1_100


def _log_bucket(value: Column) -> Column:
    """Map a value to a monotonically non-decreasing bucket index. A bucket spans about 2% of its values' magnitude."""
    bucket = floor((log2(F.abs(value)) + _LOGARITHM_OFFSET) * _BUCKETS_PER_DOUBLING)
    return when(value > 0, bucket).when(value < 0, -bucket).otherwise(0)


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its cumulative count in the group.

    `at_most` counts the group's rows with that value or a lower one, and `total` those with any non-null value.
    Null keys are grouped like any other key.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .count()
        .select(
            struct(*keys).alias("group"),
            _log_bucket(col(value_col)).alias("band"),
            value_col,
            "count",
        )
    )
    group_window = Window.partitionBy("group")
    buckets = (
        counts.groupBy("group", "band")
        .agg(F.sum("count").alias("size"))
        .select(
            "group",
            "band",
            (F.sum("size").over(group_window.orderBy("band")) - col("size")).alias(
                "below_band"
            ),
            F.sum("size").over(group_window).alias("total"),
        )
    )
    bucket_running_count = F.sum("count").over(
        Window.partitionBy("group", "band").orderBy(value_col)
    )
    return (
        counts.withColumn("within_band", bucket_running_count)
        .join(buckets, ["group", "band"])
        .select(
            "group.*",
            value_col,
            (col("below_band") + col("within_band")).alias("at_most"),
            "total",
        )
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **rank_fns: Callable[[Column], Column],
) -> DataFrame:
    """Return each group's values at the given ranks in ascending order.

    Each keyword argument names an output column and maps the group size to a 1-based rank.
    """
    aggregations = [
        F.min(when(col("at_most") >= rank_fn(col("total")), col(value_col))).alias(name)
        for name, rank_fn in rank_fns.items()
    ]
    return (
        compute_cumulative_counts(df, keys, value_col).groupBy(*keys).agg(*aggregations)
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of each group with non-null values in `output_col`.

    For an even number of values, this is the mean of the two middle ones.
    """
    middle_values = order_statistics(
        df,
        keys,
        value_col,
        lower=lambda size: ceil(size / 2),
        upper=lambda size: floor(size / 2) + 1,
    )
    return middle_values.select(
        *keys, (col("lower") / 2 + col("upper") / 2).alias(output_col)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies limits of up to 1,000 within each task before the shuffle, so a large group does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
