"""Sample the sources of a corpus with temperature-scaled weights, within a token budget.

A source's weight is proportional to its token share raised to an exponent: 1 preserves the original shares and
0 gives uniform weights. The exponent is found by bisection. Each source's documents are then hashed into blocks,
and each epoch is a seeded permutation of those blocks. A source contributes its full epochs plus the prefix of
the last epoch that fits its budget. This reduces to one cutoff per source, so texts are filtered in place and
never sorted.

Only built-in Spark functions run on the executors.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    log,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from staylake.llm.corpus import read_table, row_key, text_or_empty
from staylake.llm.staging import prepare_lookup_table
from staylake.llm.words import split_on_whitespace
from staylake.storage import materialise

# Each aggregation evaluates every possible midpoint of five bisection steps. Four rounds give about 1e-6 precision.
_MIDPOINTS = 31
_BISECTION_ROUNDS = 4
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for temperature sampling.

    Weights are flattened until their entropy reaches `target_entropy`, as a fraction of the entropy of uniform
    weights, or until a source would exceed `max_epochs`. The token budget is `budget_share` of all tokens.
    It defaults to the whole corpus, so a source is downsampled only if its weight is below its token share.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_share: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= self.max_epochs:
            raise ValueError(
                "The budget must be positive, and no more than max_epochs passes over the corpus."
            )


DEFAULT_MIXTURE_CONFIG = MixtureConfig()


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sampled document and epoch, with its ordering columns and source weight."""
    sampled = sample_mixture(read_table(spark, data_dir, "documents"))
    return sampled.select("row.doc_id", "row.source", *sampled.drop("row").columns)


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = DEFAULT_MIXTURE_CONFIG,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the sampled rows with the input schema, repeating each row as many times as it was sampled."""
    return sample_mixture(docs, config, tokens).select("row.*")


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig = DEFAULT_MIXTURE_CONFIG,
    tokens: Column | None = None,
) -> DataFrame:
    """Return each sample as a `row` struct with `n_tokens`, `epoch`, `block`, `block_order`, `weight` and `exponent`.

    `docs` must have a `source` column, where null counts as its own source. `tokens` is the token count expression
    and defaults to the word count. Rows without tokens, such as null or empty texts, are never sampled. Rows with
    the same id and text are sampled together. Each source is within half a document of its budget, and the result
    is independent of partitioning. Order a source by `epoch` and `block_order` to read it in permuted order.
    """
    token_count = (
        size(split_on_whitespace(text_or_empty()))
        if tokens is None
        else greatest(tokens, lit(0))
    )
    # Keep both the number of blocks per source and the block size within the square root of the row count.
    num_blocks = math.isqrt(docs.count()) + 1
    rows = docs.select(
        struct("*").alias("row"),
        xxhash64("source").alias("origin"),
        xxhash64(lit(config.seed), row_key()).alias("ticket"),
        token_count.cast("long").alias("n_tokens"),
    ).withColumn("block", pmod("ticket", num_blocks))

    block_sizes = materialise(_sum_tokens_by(rows, "origin", "block"))
    sources = materialise(
        _sum_tokens_by(block_sizes, "origin").filter(col("n_tokens") > 0)
    )
    budgets = materialise(compute_source_budgets(sources, config))

    def block_order(epoch_col: str) -> Column:
        return xxhash64(lit(config.seed), "origin", epoch_col, "block").alias(
            "block_order"
        )

    cutoffs = _find_last_epoch_cutoffs(
        rows, block_sizes, budgets, block_order("epochs")
    )
    sampling_plan = prepare_lookup_table(
        budgets.select("origin", "weight", "exponent", "epochs").join(
            cutoffs, "origin", "left"
        )
    )
    sort_key = struct(block_order("epochs"), "ticket", lit(False).alias("after"))
    num_samples = col("epochs") + coalesce(sort_key < col("cut"), lit(False)).cast(
        "long"
    )
    epochs = when(
        (num_samples > 0) & (col("n_tokens") > 0), sequence(lit(0), num_samples - 1)
    )
    sampled = rows.join(sampling_plan, "origin").withColumn("epoch", explode(epochs))
    return sampled.select(
        "row", "n_tokens", "epoch", "block", block_order("epoch"), "weight", "exponent"
    )


def compute_source_budgets(
    sources: DataFrame, config: MixtureConfig = DEFAULT_MIXTURE_CONFIG
) -> DataFrame:
    """Add `exponent`, `weight` and `budget` to `sources`, which has one row per source with positive `n_tokens`.

    The budget is also split into a number of full `epochs` and a `remainder` of tokens.
    """
    exponent = _bisect_exponent(sources, config)
    raw_weight = F.pow("n_tokens", exponent)
    total_tokens, weight_sum = (
        sources.agg(F.sum("n_tokens"), F.sum(raw_weight)).fillna(1).first()
    )
    return (
        sources.withColumns(
            {"exponent": lit(exponent), "weight": F.round(raw_weight / weight_sum, 12)}
        )
        .withColumn(
            "budget",
            F.round(
                raw_weight / weight_sum * (config.budget_share * total_tokens)
            ).cast("long"),
        )
        .withColumns(
            {
                "epochs": expr("budget div n_tokens"),
                "remainder": col("budget") % col("n_tokens"),
            }
        )
    )


def _bisect_exponent(sources: DataFrame, config: MixtureConfig) -> float:
    """Find the smallest exponent in (0, 1] that keeps entropy and epochs within limits. Both decrease as it grows."""
    n_tokens = col("n_tokens")
    exponent = col("exponent")
    weight_sum = F.sum(F.pow(n_tokens, exponent))
    entropy = (
        log(weight_sum)
        - F.sum(F.pow(n_tokens, exponent) * exponent * log(n_tokens)) / weight_sum
    )
    peak_epochs = (
        config.budget_share
        * F.sum(n_tokens)
        * F.max(F.pow(n_tokens, exponent - 1))
        / weight_sum
    )
    excess = greatest(
        entropy - config.target_entropy * log(count("*")),
        peak_epochs - config.max_epochs,
    )

    low, width = 0.0, 1.0
    for _ in range(_BISECTION_ROUNDS):
        width /= _MIDPOINTS + 1
        midpoints = lit([low + width * (step + 1) for step in range(_MIDPOINTS)])
        candidates = (
            sources.withColumn("exponent", explode(midpoints))
            .groupBy("exponent")
            .agg(excess.alias("excess"))
        )
        low = max(
            (row.exponent for row in candidates.collect() if row.excess > _TOLERANCE),
            default=low,
        )
    return low + width


def _find_last_epoch_cutoffs(
    rows: DataFrame, block_sizes: DataFrame, budgets: DataFrame, block_order: Column
) -> DataFrame:
    """Return each source's last-epoch cutoff as `cut`, just before or after the document that exhausts its budget."""
    permuted = block_sizes.join(
        budgets.select("origin", "epochs", "remainder"), "origin"
    ).select("*", block_order)
    boundary_blocks = prepare_lookup_table(
        _find_budget_boundary(permuted, "block_order").drop("n_tokens", "epochs")
    )
    doc_sizes = _sum_tokens_by(
        rows.join(boundary_blocks, ["origin", "block"]),
        "origin",
        "block_order",
        "remainder",
        "ticket",
    )
    covers_half = (2 * col("remainder") >= col("n_tokens")).alias("after")
    return _find_budget_boundary(doc_sizes, "ticket").select(
        "origin", struct("block_order", "ticket", covers_half).alias("cut")
    )


def _find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
    """Return the row per source where the running token total reaches `remainder`, with earlier tokens deducted from it."""
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("origin").orderBy(order_col)
    ) - col("n_tokens")
    with_remainder = df.withColumn("remainder", col("remainder") - preceding_tokens)
    return with_remainder.filter(col("remainder").between(1, col("n_tokens")))


def _sum_tokens_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("n_tokens").alias("n_tokens"))
