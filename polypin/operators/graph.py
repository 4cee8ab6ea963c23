"""Connected components and hop counts on graphs of any size and diameter.

Both algorithms partition the edges into blocks of bounded size. Each task solves its block locally,
and Spark shuffles the results between blocks. This takes far fewer iterations than propagating one
hop at a time. Every iteration ends in a reliable checkpoint.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from polypin import settings
from polypin.kernels.graphs import UNREACHED, relax_edges, smallest_connected
from polypin.operators.joins import lookup_join
from polypin.operators.sizing import Measured, checkpoint_with_stats


def _block_count(edges: Measured) -> int:
    return math.ceil(edges.rows / settings.task_rows(edges.frame.sparkSession))


def _concat_batch_columns(
    batches: Iterator[pa.RecordBatch], *column_names: str
) -> list[np.ndarray]:
    batch_list = list(batches)
    return [
        np.concatenate(
            [np.empty(0, np.int64), *(batch[name].to_numpy() for batch in batch_list)]
        )
        for name in column_names
    ]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID in that component.

    ``edges`` has two integer columns. Nodes with only self-loops are omitted.
    """
    edges = edges.toDF("a", "b").selectExpr("bigint(a) AS a", "bigint(b) AS b")
    remaining = checkpoint_with_stats(edges.where("a != b"))
    root_mappings = []
    while (num_blocks := _block_count(remaining)) > 1:
        root_mapping = checkpoint_with_stats(
            _merge_within_blocks(remaining.frame, num_blocks, seed=len(root_mappings))
        )
        remaining = checkpoint_with_stats(_contract(remaining.frame, root_mapping))
        root_mappings.append(root_mapping.frame)

    last_block = remaining.frame.selectExpr("*", "a AS a_rank", "b AS b_rank").coalesce(
        1
    )
    labels = _block_roots(last_block).selectExpr("node", "root AS component")
    if not root_mappings:
        return checkpoint_with_stats(labels).frame
    # Propagate the labels back to the nodes contracted in each iteration.
    for root_mapping in reversed(root_mappings):
        labelled = lookup_join(
            root_mapping, labels.toDF("root", "component"), ["root"], "left"
        )
        labels = labelled.selectExpr("node", "coalesce(component, root) AS component")
    labels = checkpoint_with_stats(labels).frame
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup_join(labels, min_nodes, ["component"]).selectExpr(
        "node", "smallest AS component"
    )


def _merge_within_blocks(edges: DataFrame, num_blocks: int, seed: int) -> DataFrame:
    """Map each ``node`` to the minimum-rank ``root`` it is connected to in any of its blocks.

    Ranks are randomized in each iteration, which shrinks any graph by a constant factor on average
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    ranks = [f"xxhash64({endpoint}, {seed}) AS {endpoint}_rank" for endpoint in "ab"]
    roots = _block_roots(
        edges.repartitionByRange(num_blocks, "a", "b").selectExpr("*", *ranks)
    )
    return roots.groupBy("node").agg(min_by("root", "rank").alias("root"))


def _block_roots(ranked_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum-rank ``root`` of its component within each partition."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, a_rank, b_rank = _concat_batch_columns(
            batches, "a", "b", "a_rank", "b_rank"
        )
        nodes, first_idx, endpoint_idx = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        ranks = np.r_[a_rank, b_rank][first_idx]
        rank_order = np.argsort(ranks, kind="stable")
        ranked_idx = np.argsort(rank_order)[endpoint_idx]
        root_idx = rank_order[
            smallest_connected(ranked_idx[: len(a)], ranked_idx[len(a) :], len(nodes))
        ]
        yield pa.record_batch(
            {
                "node": nodes[rank_order],
                "root": nodes[root_idx],
                "rank": ranks[root_idx],
            }
        )

    return ranked_edges.mapInArrow(find_roots, "node bigint, root bigint, rank bigint")


def _contract(edges: DataFrame, root_mapping: Measured) -> DataFrame:
    """Replace each node with its root, then drop self-loops and duplicate edges."""
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        roots = root_mapping.narrowed(root_mapping.frame.toDF(endpoint, "root"))
        edges = lookup_join(edges, roots, [endpoint]).selectExpr(
            f"root AS {endpoint}", other_endpoint
        )
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def shortest_hops_from(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``seed`` and the distance in ``hops``.

    Ties go to the smallest seed. ``edges`` has the directed ``source`` and ``target``, and a
    ``place`` sort key that colocates nearby edges. ``seeds`` has one column of nodes.
    """
    graph = checkpoint_with_stats(edges.select("source", "target", "place"))
    num_blocks = _block_count(graph)
    totals = {
        name: F.sum(col(name).cast("decimal(38, 0)")) for name in ("hops", "seed")
    }
    distances = (
        seeds.toDF("node").distinct().selectExpr("node", "0L AS hops", "node AS seed")
    )
    distances = checkpoint_with_stats(distances, **totals)
    while True:
        sources = distances.narrowed(
            distances.frame.withColumnRenamed("node", "source")
        )
        edges_with_hops = lookup_join(graph.frame, sources, ["source"], "left")
        edges_with_hops = edges_with_hops.fillna({"hops": -1, "seed": 0})
        if num_blocks > 1:
            edges_with_hops = edges_with_hops.repartitionByRange(
                num_blocks, "place", "source", "target"
            )
        else:
            edges_with_hops = edges_with_hops.coalesce(1)
        min_distances = (
            edges_with_hops.mapInArrow(
                _propagate_hops_in_block, "node bigint, hops bigint, seed bigint"
            )
            .union(distances.frame)
            .groupBy("node")
            .agg(expr("min(struct(hops, seed)) AS best"))
        )
        previous = distances
        distances = checkpoint_with_stats(
            min_distances.select("node", "best.*"), **totals
        )
        # A node's (hops, seed) never increases, so unchanged totals imply convergence.
        if num_blocks <= 1 or (distances.rows, distances.figures) == (
            previous.rows,
            previous.figures,
        ):
            return distances.frame


def _propagate_hops_in_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propagate hop counts along a block's edges, encoding (hops, seed) as one sortable cost."""
    source, target, hops, seed = _concat_batch_columns(
        batches, "source", "target", "hops", "seed"
    )
    is_reached = hops >= 0
    if not is_reached.any():
        return
    nodes, endpoint_idx = np.unique(np.r_[source, target], return_inverse=True)
    source, target = endpoint_idx[: len(source)], endpoint_idx[len(source) :]
    seeds, seed_idx = np.unique(seed[is_reached], return_inverse=True)
    cost = np.full(len(nodes), UNREACHED)
    cost[source[is_reached]] = hops[is_reached] * len(seeds) + seed_idx
    cost = relax_edges(source, target, cost, step=len(seeds))
    hops, seed_idx = np.divmod(cost[cost != UNREACHED], len(seeds))
    yield pa.record_batch(
        {"node": nodes[cost != UNREACHED], "hops": hops, "seed": seeds[seed_idx]}
    )
