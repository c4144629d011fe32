"""Connected components by randomised contraction.

In each iteration, every task merges the nodes connected within its partition of the edges, giving
a contracted graph for the next iteration. Representatives are chosen at random each time, so even
a long chain shrinks by a constant factor per iteration (after Boegeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Fully contracted components are excluded
from later iterations.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from hoplake.operators.joins import join_materialized
from hoplake.schema import columns
from hoplake.scratch import materialize


def connected_components(
    edges: DataFrame, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` in the ``(node, neighbour)`` edge list with its ``component``.

    Node ids are numbers or strings, and a component's id is an arbitrary member. A task holds about
    ``edges_per_chunk`` edges at a time, so no hub or giant component has to fit in memory.
    """
    node_type = edges.schema["node"].dataType
    membership_schema = columns(
        node=node_type, root=node_type, is_visitor=BooleanType()
    )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_chunk, _iter_chunks(batches, edges_per_chunk))

    parent_levels = []
    for seed in count():
        members = materialize(
            _partition_by_node(edges, seed).mapInArrow(
                contract_partition, membership_schema
            )
        )
        # A node in several chunks takes its parent from a chunk holding its outgoing edges, and
        # links that parent to its roots in the other chunks.
        parent = F.min(F.struct("is_visitor", "root"))["root"].alias("parent")
        is_link = (F.min("root") != F.max("root")).alias("is_link")
        parents = materialize(members.groupBy("node").agg(parent, is_link))
        parent_levels.append(parents.drop("is_link"))
        boundary_nodes = parents.filter("is_link")
        if boundary_nodes.isEmpty():
            break
        edges = (
            members.join(boundary_nodes, "node")
            .filter(F.col("root") != F.col("parent"))
            .select(F.least("root", "parent"), F.greatest("root", "parent"))
            .toDF("node", "neighbour")
            .distinct()
        )

    labels = parent_levels.pop()
    for parents in reversed(parent_levels):
        joined = join_materialized(
            parents, labels.toDF("parent", "ancestor"), ["parent"], "left"
        )
        root = F.coalesce("ancestor", "parent").alias("parent")
        labels = materialize(joined.select("node", root))
    return labels.withColumnRenamed("parent", "component")


def _partition_by_node(edges: DataFrame, seed: int) -> DataFrame:
    """Emit each edge in both directions and partition by node, allowing skewed keys to be split."""
    reverse_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    directed = edges.select(
        F.inline(F.array(F.struct("node", "neighbour"), reverse_edge))
    )
    hash_cols = {
        f"{endpoint}_draw": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "neighbour")
    }
    return (
        directed.hint("rebalance", "node")
        .sortWithinPartitions("node")
        .withColumns(hash_cols)
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        for offset in range(0, batch.num_rows, chunk_size):
            buffer.append(batch.slice(offset, chunk_size))
            row_count += buffer[-1].num_rows
            if row_count >= chunk_size:
                yield pa.Table.from_batches(buffer)
                buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _contract_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in the chunk to its ``root``, the connected node with the lowest hash."""
    endpoints = pa.concat_arrays(
        edges["node"].chunks + edges["neighbour"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[codes] = np.concatenate([edges["node_draw"], edges["neighbour_draw"]])

    hash_order = np.argsort(hashes, kind="stable")
    src, dst = np.split(np.argsort(hash_order)[codes], 2)
    nodes = endpoints.dictionary.take(hash_order)
    is_dst_only = np.ones(len(nodes), bool)
    is_dst_only[src] = False
    roots = nodes.take(_find_component_roots(src, dst, len(nodes)))
    return pa.record_batch({"node": nodes, "root": roots, "is_visitor": is_dst_only})


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    root = np.arange(node_count)
    while not np.array_equal(root[src], root[dst]):
        pairs = root[src], root[dst]
        np.minimum.at(root, np.maximum(*pairs), np.minimum(*pairs))
        while not np.array_equal(root[root], root):
            root = root[root]
    return root
