"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from crowdgauge.operators.joins import lookup_join, measure_table_bytes
from crowdgauge.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own. The number of iterations is logarithmic in the length of the longest chain.
    No step collects a node's neighbours, so a single component can span any fraction of the graph.
    """
    current_edges = materialize(_contract_chunks(edges.toDF("node", "other")))
    while True:
        parents = materialize(
            current_edges.groupBy("node").agg(F.min("other").alias("root"))
        )
        updated_edges = materialize(_shortcut_edges(current_edges, parents))
        if updated_edges.where("moved").isEmpty():
            return parents
        current_edges = updated_edges.where("node != other").drop("moved")


def _contract_chunks(edges: DataFrame) -> DataFrame:
    """Replace each chunk of edges with star graphs that connect the same nodes, which saves most iterations."""

    def contract(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            nodes, endpoints = np.unique(chunk.to_numpy(), return_inverse=True)
            endpoints = endpoints.reshape(-1, 2)
            parents = np.arange(len(nodes))
            while (parents[endpoints[:, 0]] != parents[endpoints[:, 1]]).any():
                np.minimum.at(
                    parents,
                    parents[endpoints].max(axis=1),
                    parents[endpoints].min(axis=1),
                )
                while (parents != parents[parents]).any():
                    parents = parents[parents]
            yield pd.DataFrame({"node": nodes, "other": nodes[parents]})

    return edges.mapInPandas(contract, edges.schema).where("node != other")


def _shortcut_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Redirect each node's parent edge to its grandparent, and all other edges to their endpoints' parents.

    Edges point from the larger node to the smaller, and a node's parent is its smallest neighbour.
    """
    size_bytes = measure_table_bytes(parents)
    joined = lookup_join(edges, parents.toDF("node", "parent"), ["node"], size_bytes)
    joined = lookup_join(joined, parents.toDF("other", "above"), ["other"], size_bytes)
    src = expr("if(other = parent, node, parent)")
    dst = coalesce("above", "other")
    return joined.select(
        greatest(src, dst).alias("node"),
        least(src, dst).alias("other"),
        expr("other != parent OR above IS NOT NULL").alias("moved"),
    )
