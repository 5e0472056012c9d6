"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration labels every node with the lowest-hash node it is known to be connected to, then
drops edges whose endpoints share a label. The graph shrinks geometrically, so the iteration count
grows with the logarithm of a component's size rather than with its diameter. No task has to hold
an entire component in memory.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.operators.skew import find_hot_keys, salted_join
from tillwind.workspace import checkpoint

# Number of edges a task processes at a time, which bounds its memory usage.
EDGES_PER_CHUNK = 2_000_000


def star_edges(members: DataFrame, node: str, group: Sequence[str]) -> DataFrame:
    """Build a star graph for each group, with an edge from every node to the group's minimum node."""
    hubs = members.groupBy(*group).agg(
        F.expr(f"min({node}) AS b"), F.expr(f"max({node}) AS _last")
    )
    return salted_join(members, hubs.filter("b < _last"), group).selectExpr(
        f"{node} AS a", "b"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node with its `component` (identified by its minimum node) and that component's `size`.

    `nodes` has a single column, `node`, of distinct values. `edges` references them in columns `a` and `b`.
    """
    label_mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        mapping = checkpoint(_contract(edges, seed=len(label_mappings)))
        label_mappings.append(mapping)
        relabelled = edges
        for endpoint in ("a", "b"):
            labels = mapping.selectExpr(
                f"node AS {endpoint}", f"name AS new_{endpoint}"
            )
            relabelled = salted_join(
                relabelled, labels, [endpoint], hot=find_hot_keys(edges, [endpoint])
            )
        edges = _normalize_edges(relabelled.selectExpr("new_a AS a", "new_b AS b"))

    # Compose the mappings in reverse, starting from the smallest graph, so each is read only once.
    labelled_nodes = nodes.selectExpr("node", "node AS name")
    if label_mappings:
        final_labels = label_mappings.pop()
        while label_mappings:
            final_labels = checkpoint(
                _compose_labels(label_mappings.pop(), final_labels)
            )
        labelled_nodes = checkpoint(
            nodes.join(final_labels, "node", "left").selectExpr(
                "node", "coalesce(name, node) AS name"
            )
        )
    components = labelled_nodes.groupBy("name").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS size")
    )
    return salted_join(labelled_nodes, components, ["name"]).drop("name")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _compose_labels(earlier_labels: DataFrame, later_labels: DataFrame) -> DataFrame:
    lookup = later_labels.selectExpr("node AS name", "name AS later_name")
    return salted_join(earlier_labels, lookup, ["name"], "left").selectExpr(
        "node", "coalesce(later_name, name) AS name"
    )


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-hash node reachable from it within any single chunk of edges."""
    chunk_size = EDGES_PER_CHUNK

    # Nested functions are serialised with the task, so executors don't need this package installed.
    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = (
            pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = np.concatenate(
            [chunk["hash_a"].to_numpy(), chunk["hash_b"].to_numpy()]
        )
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[codes].reshape(2, -1)
        root = np.arange(len(hash_order))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        nodes = endpoints.dictionary.take(hash_order)
        return pa.record_batch(
            {"node": nodes, "name": nodes.take(root), "hash": hashes[hash_order[root]]}
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows >= chunk_size:
                yield contract_chunk(pa.Table.from_batches(buffer))
                buffer, num_rows = [], 0
        if num_rows:
            yield contract_chunk(pa.Table.from_batches(buffer))

    node_type = dict(edges.dtypes)["a"]
    return (
        edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS hash_a", f"xxhash64({seed}, b) AS hash_b"
        )
        .mapInArrow(
            contract_partition, f"node {node_type}, name {node_type}, hash bigint"
        )
        .groupBy("node")
        .agg(F.expr("min_by(name, hash) AS name"))
    )
