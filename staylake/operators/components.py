"""Connected components of a large graph, using randomised contraction.

Each iteration ranks the nodes by hash, assigns every node the lowest-ranked node it is known to be connected to
as its leader, and rewrites the edges to connect the leaders. The graph shrinks by a constant factor per iteration
regardless of its diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Before
the shuffle, each task runs union-find on its local edges, which eliminates most iterations. A component never
has to be collected into a single task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, min_by, xxhash64

from staylake.storage import materialise, release

_ENDPOINT_COLUMNS = ("source", "target")


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each `node` that has an edge to another node with a representative node id in `component`.

    `edges` has the integer node columns `source` and `target` and is treated as undirected. Each combination
    of `group_cols` values, which must be non-null, is a separate graph.
    """
    remaining = materialise(_normalise_edges(edges, group_cols))
    leader_mappings = []
    while not remaining.isEmpty():
        leaders = materialise(
            _choose_leaders(remaining, list(group_cols), seed=len(leader_mappings))
        )
        contracted = materialise(
            _normalise_edges(
                _contract_edges(remaining, leaders, group_cols), group_cols
            )
        )
        release(remaining)
        remaining = contracted
        leader_mappings.append(leaders)

    labels = remaining.limit(0).toDF(*group_cols, "node", "component")
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labels = leaders.join(leader_labels, [*group_cols, "leader"], "left").select(
            *group_cols, "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _normalise_edges(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    return (
        edges.where(F.col("source") != F.col("target"))
        .select(*group_cols, *endpoints)
        .distinct()
    )


def _choose_leaders(edges: DataFrame, group_cols: list[str], seed: int) -> DataFrame:
    def find_roots(
        source: np.ndarray, target: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        """Run vectorised union-find: link each edge's larger root to its smaller one, then compress all paths."""
        root = np.arange(num_nodes)
        while (root[source] != root[target]).any():
            np.minimum.at(
                root,
                np.maximum(root[source], root[target]),
                np.minimum(root[source], root[target]),
            )
            while (root[root] != root).any():
                root = root[root]
        return root

    def find_local_leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield each node's candidate leader: the lowest-ranked node connected to it within its batch."""
        columns = ["rank", *group_cols, "node"]
        for batch in batches:
            endpoints = pd.concat(
                batch[[f"{col}_rank", *group_cols, col]].set_axis(columns, axis=1)
                for col in _ENDPOINT_COLUMNS
            )
            nodes = endpoints.drop_duplicates().sort_values(columns)
            source, target = (
                endpoints.groupby(columns).ngroup().to_numpy().reshape(2, -1)
            )
            roots = find_roots(source, target, len(nodes))
            yield nodes.assign(
                offer=nodes["node"].to_numpy()[roots],
                rank=nodes["rank"].to_numpy()[roots],
            )

    ranked = edges.withColumns(
        {f"{col}_rank": xxhash64(lit(seed), col) for col in _ENDPOINT_COLUMNS}
    )
    candidates = ranked.select("source_rank", *group_cols, "source", "target").toDF(
        "rank", *group_cols, "node", "offer"
    )
    return (
        ranked.mapInPandas(find_local_leaders, candidates.schema)
        .groupBy(*group_cols, "node")
        .agg(min_by("offer", "rank").alias("leader"))
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    for col in _ENDPOINT_COLUMNS:
        joined = edges.join(leaders.withColumnRenamed("node", col), [*group_cols, col])
        edges = joined.drop(col).withColumnRenamed("leader", col)
    return edges
