"""Filter expressions that support partition pruning and predicate pushdown."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit


def is_one_of(
    columns: Sequence[str], combinations: Collection[Sequence[str]]
) -> Column:
    """Build a multi-column IN predicate over string columns. Only the first column's values may contain a slash.

    Each column also gets its own IN filter, which can be pushed down to the metastore and Parquet statistics.
    """
    condition = lit(True)
    for index, name in enumerate(columns):
        condition &= col(name).isin(sorted({values[index] for values in combinations}))
    if len(columns) > 1:
        condition &= concat_ws("/", *columns).isin(
            sorted("/".join(values) for values in combinations)
        )
    return condition
