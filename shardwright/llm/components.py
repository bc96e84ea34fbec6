"""Connected components of an edge list, computed without collecting edges to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from shardwright.llm.skew import skew_join
from shardwright.scratch import materialize, materialize_measured

# Broadcast the parent table up to this many nodes, saving two of the four shuffles per iteration.
BROADCAST_NODES = 100_000


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``.

    A component is identified by its smallest node, which is itself omitted from the output. Edges
    with a null endpoint are ignored.

    A node's parent is its smallest neighbour, provided that neighbour is smaller than the node. In
    each iteration, the edge to the parent is redirected to the grandparent, and every other edge is
    redirected to the parents of its endpoints (Liu and Tarjan, 2019). Path lengths halve until
    every component is a star graph.
    """
    edges_df = materialize(_canonicalize_edges(raw_edges_df.toDF("a", "b")))
    while True:
        endpoints = array(
            struct(col("high").alias("node"), col("low").alias("below")),
            struct(col("low").alias("node"), lit(None).alias("below")),
        )
        internal_nodes_df, n_internal_nodes = materialize_measured(
            edges_df.select(inline(endpoints))
            .groupBy("node")
            .agg(F.min("below").alias("parent"), count("*").alias("degree"))
            .where("parent is not null and degree > 1"),
            count("*"),
        )
        if not n_internal_nodes:
            return edges_df.toDF("node", "component")

        for endpoint in ("high", "low"):
            parents_df = internal_nodes_df.select(
                col("node").alias(endpoint), col("parent").alias(f"{endpoint}_parent")
            )
            if n_internal_nodes <= BROADCAST_NODES:
                edges_df = edges_df.join(broadcast(parents_df), endpoint, "left")
            else:
                edges_df = skew_join(
                    edges_df,
                    parents_df,
                    endpoint,
                    internal_nodes_df.select("node", "degree"),
                    "left",
                )
        low_parent = coalesce("low_parent", "low")
        high_parent = coalesce("high_parent", "low")
        new_endpoint = when(high_parent == col("low"), col("high")).otherwise(
            high_parent
        )
        edges_df = materialize(
            _canonicalize_edges(
                edges_df.select(new_endpoint.alias("a"), low_parent.alias("b"))
            )
        )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    return edges_df.where("a != b").select(*endpoints).distinct()
