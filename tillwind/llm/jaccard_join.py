"""Exact Jaccard self-join on word shingles with set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

The index (`prefix_index`) uses positional skipping to generate candidate pairs of families, which are groups of highly
similar sets. Only the *leaders* of two families are compared in full. Every other set is stored as a `delta`, its small
symmetric difference from its leader, and its results are derived by applying that delta to the leader's results.

Sets that match their leader form the family's *core*. Clustering skips pairs within a core and between the cores of
matching leaders, so such a group of near-duplicates costs one comparison per member. The remaining pairs are verified
in tiles of bounded size, each of which returns only a spanning forest. Shingles are compared by 64-bit hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from tillwind.llm.arrays import Batches, split_batches, sizes_to_offsets, to_lists
from tillwind.llm.corpus import document_key, extract_doc_id, keep_representatives
from tillwind.llm.prefix_index import find_candidate_family_pairs, profile_sets
from tillwind.llm.shingles import JaccardSimilarity, shingle_sets
from tillwind.operators.components import connected_components
from tillwind.operators.skew import find_hot_keys, lookup_join, salted_join
from tillwind.operators.stack import union_by_name
from tillwind.workspace import run_concurrently, materialize_to_parquet

# Upper bounds on the average size of a cell (one side of a tile).
SETS_PER_CELL = 512
DELTA_SHINGLES_PER_CELL = 2**14

# Log2 of the number of frequency counters. More counters give a finer ordering and shorter posting lists.
COUNTER_BITS = 22

_LINK_SCHEMA = "a binary, b binary, differences bigint, size_sum bigint"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Null texts and texts without words match nothing. A component's id is null only if it contains no non-null id.
    Duplicate rows get the same result. Other columns are ignored, and empty input returns no rows.
    """
    return _compute_clusters(docs, similarity, counter_bits).select(
        extract_doc_id("document").alias("doc_id"),
        F.col("size").cast("long").alias("n_shingles"),
        extract_doc_id("representative").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each cluster found by `cluster_near_duplicates`."""
    return keep_representatives(docs, _compute_clusters(docs, similarity, counter_bits))


def find_similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    counter_bits: int = COUNTER_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (`set_a`, `set_b`, `jaccard`), and each row's `doc_id` and `set_id`.

    A set is identified by the smallest id among its documents. Unlike clustering output, the number of pairs is
    quadratic in the size of a near-duplicate group.
    """
    profiles, sets, edges = _similarity_join(
        docs, similarity, counter_bits, all_links=True
    )
    pairs = edges.withColumns(
        {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    ).select(
        extract_doc_id("a").alias("set_a"),
        extract_doc_id("b").alias("set_b"),
        F.expr("(size_sum - differences) / (size_sum + differences) AS jaccard"),
    )
    members = _assign_representatives(
        profiles, sets.selectExpr("digest", "node AS representative")
    )
    return pairs, members.select(
        extract_doc_id("document").alias("doc_id"),
        extract_doc_id("representative").alias("set_id"),
    )


def _compute_clusters(
    docs: DataFrame, similarity: JaccardSimilarity, counter_bits: int
) -> DataFrame:
    profiles, sets, edges = _similarity_join(
        docs, similarity, counter_bits, all_links=False
    )
    components = connected_components(sets.select("node"), edges.select("a", "b"))
    return _assign_representatives(
        profiles,
        sets.join(components, "node").selectExpr(
            "digest", "component AS representative"
        ),
    )


def _assign_representatives(
    profiles: DataFrame, representatives: DataFrame
) -> DataFrame:
    members = salted_join(
        profiles.select("document", "digest", "size"),
        representatives,
        ["digest"],
        "left",
    )
    return members.withColumn(
        "representative", F.coalesce("representative", "document")
    )


def _similarity_join(
    docs: DataFrame, similarity: JaccardSimilarity, counter_bits: int, all_links: bool
) -> tuple[DataFrame, ...]:
    """Return the row profiles, the distinct sets (with their smallest document key as `node`) and similarity edges."""
    profiles = profile_sets(docs, similarity, counter_bits)
    grouped_by_set = profiles.filter("size > 0").groupBy(
        "digest", "size", "family", "strangeness"
    )
    sets, candidate_pairs = run_concurrently(
        docs.sparkSession,
        lambda: materialize_to_parquet(
            grouped_by_set.agg(F.min("document").alias("node")), "sets"
        ),
        lambda: materialize_to_parquet(
            find_candidate_family_pairs(profiles, similarity), "family-pairs"
        ),
    )
    texts = _fetch_texts(docs, sets, candidate_pairs)
    leaders = materialize_to_parquet(
        texts.filter("node = leader").dropDuplicates(["family"]).drop("node"), "leaders"
    )
    members = _compute_leader_deltas(texts, leaders, similarity)
    groups = materialize_to_parquet(_summarize_groups(members), "family-groups")
    families = groups.groupBy("family").agg(F.expr("collect_list(struct(*)) AS groups"))
    leader_results, cells = run_concurrently(
        docs.sparkSession,
        lambda: materialize_to_parquet(
            _compare_leaders(
                candidate_pairs, families.join(leaders, "family"), similarity
            ),
            "leader-answers",
        ),
        lambda: materialize_to_parquet(_build_cells(members, groups), "cells"),
    )
    tiles_with_sets = tiles = materialize_to_parquet(
        _build_tiles(leader_results, families, similarity, all_links), "tiles"
    )
    for side in "ab":
        side_cells = cells.selectExpr(f"cell AS cell_{side}", f"sets AS sets_{side}")
        tiles_with_sets = salted_join(
            tiles_with_sets,
            side_cells,
            [f"cell_{side}"],
            hot=find_hot_keys(tiles, [f"cell_{side}"]),
        )
    edges = tiles_with_sets.selectExpr(
        "delta", "sets_a", "sets_b", "cell_a = cell_b AS diagonal"
    ).mapInArrow(partial(_derive_links, similarity, all_links), _LINK_SCHEMA)
    if not all_links:
        edges = union_by_name(
            [
                members.filter("core").selectExpr("node AS a", "leader AS b"),
                leader_results.filter("linked").selectExpr(
                    "leader_a AS a", "leader_b AS b"
                ),
                edges.select("a", "b"),
            ]
        )
    return profiles, sets, edges


def _fetch_texts(
    docs: DataFrame, sets: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Fetch texts for families with multiple sets or a candidate pair; `leader` is the family's most typical set."""
    families = sets.groupBy("family").agg(
        F.expr("min(struct(strangeness, -size, node)).node AS leader"),
        F.expr("count(*) AS sets"),
    )
    paired_families = candidate_pairs.selectExpr(
        "explode(array(family_a, family_b)) AS family", "true AS paired"
    ).distinct()
    required_families = (
        families.join(paired_families, "family", "left")
        .filter("sets > 1 OR paired")
        .select("family", "leader")
    )
    required_sets = materialize_to_parquet(
        salted_join(
            sets.select("node", "family", "size"), required_families, ["family"]
        ),
        "wanted-sets",
    )
    return materialize_to_parquet(
        lookup_join(
            docs.select(document_key().alias("node"), "text"), required_sets, ["node"]
        ),
        "set-texts",
    )


def _compute_leader_deltas(
    texts: DataFrame, leaders: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compute each set's `delta` from its leader and flag whether it belongs to the `core`."""
    leader_texts = leaders.selectExpr("family", "size AS leader_size", "text AS text_b")
    non_leaders = _with_delta(
        salted_join(
            texts.filter("node != leader").withColumnRenamed("text", "text_a"),
            leader_texts,
            ["family"],
        ),
        similarity,
    )
    is_core = similarity.allows(
        F.size("delta").cast("long"), F.col("size").cast("long") + F.col("leader_size")
    )
    leader_rows = (
        texts.filter("node = leader")
        .drop("text")
        .selectExpr("*", "array() AS delta", "true AS core")
    )
    members = (
        non_leaders.withColumn("core", is_core)
        .drop("leader_size")
        .unionByName(leader_rows)
    )
    return materialize_to_parquet(members.dropDuplicates(["node"]), "family-members")


def _with_delta(pairs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Replace `text_a` and `text_b` with `delta`, the symmetric difference of their shingle sets."""

    def compute_deltas(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text_a", "text_b"):
            shingles_by_side = [
                shingle_sets(batch[name], similarity.words)
                for name in ("text_a", "text_b")
            ]
            deltas = [
                np.setxor1d(a, b, assume_unique=True).view(np.int64)
                for a, b in zip(*shingles_by_side, strict=True)
            ]
            delta_column = to_lists(
                np.concatenate(deltas),
                sizes_to_offsets([len(delta) for delta in deltas]),
            )
            yield batch.drop_columns(["text_a", "text_b"]).append_column(
                "delta", delta_column
            )

    passthrough_schema = StructType(list(pairs.drop("text_a", "text_b").schema))
    return pairs.mapInArrow(
        compute_deltas, passthrough_schema.add("delta", ArrayType(LongType()))
    )


def _summarize_groups(members: DataFrame) -> DataFrame:
    """Aggregate each family's core and non-core sets, including max distance from the leader and number of `cells`."""
    num_cells_sql = f"greatest(count(*) / {SETS_PER_CELL}, sum(array_size(delta)) / {DELTA_SHINGLES_PER_CELL})"
    return members.groupBy("family", "core").agg(
        F.expr("count(*) AS sets"),
        F.expr(f"least(ceil({num_cells_sql}), count(*)) AS cells"),
        F.expr("CAST(max(array_size(delta)) AS bigint) AS radius"),
        F.expr("CAST(max(size) AS bigint) AS largest"),
    )


def _build_cells(members: DataFrame, groups: DataFrame) -> DataFrame:
    with_cell_counts = salted_join(
        members, groups.select("family", "core", "cells"), ["family", "core"]
    )
    cell_key = F.expr(
        "struct(family, core, pmod(xxhash64(node), cells) AS part) AS cell"
    )
    return with_cell_counts.groupBy(cell_key).agg(
        F.expr("collect_list(struct(node, size, delta)) AS sets")
    )


def _compare_leaders(
    candidate_pairs: DataFrame, families: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return each family pair with its leaders and groups, the leaders' `delta`, and whether they match (`linked`)."""
    joined = candidate_pairs
    for side in "ab":
        side_families = families.selectExpr(
            *[f"{name} AS {name}_{side}" for name in families.columns]
        )
        joined = salted_join(
            joined,
            side_families,
            [f"family_{side}"],
            hot=find_hot_keys(candidate_pairs, [f"family_{side}"]),
        )
    is_match = similarity.allows(
        F.size("delta").cast("long"), F.col("size_a").cast("long") + F.col("size_b")
    )
    return _with_delta(joined, similarity).withColumn("linked", is_match)


def _build_tiles(
    leader_results: DataFrame,
    families: DataFrame,
    similarity: JaccardSimilarity,
    all_links: bool,
) -> DataFrame:
    """Return the cell pairs that still need verification after the leader comparison, with their leaders' `delta`."""
    leader_distance = F.size("delta").cast("long")
    self_pairs = families.selectExpr(
        "groups AS groups_a", "groups AS groups_b", "array() AS delta", "true AS linked"
    )
    unresolved_pairs = (
        leader_results.select(*self_pairs.columns)
        .unionByName(self_pairs)
        .selectExpr("*", "explode(groups_a) AS a")
        .selectExpr("*", "explode(groups_b) AS b")
        .filter(
            "a.family != b.family OR a.core < b.core OR a.core = b.core AND a.sets > 1"
        )
        .filter(
            similarity.allows(
                leader_distance - F.expr("a.radius + b.radius"),
                F.expr("a.largest + b.largest"),
            )
        )
        .filter(F.lit(all_links) | F.expr("NOT (linked AND a.core AND b.core)"))
    )
    for side in "ab":
        cell_keys_sql = f"transform(sequence(0, {side}.cells - 1), part -> struct({side}.family, {side}.core, part))"
        unresolved_pairs = unresolved_pairs.selectExpr(
            "*", f"explode({cell_keys_sql}) AS cell_{side}"
        )
    return unresolved_pairs.filter("cell_a <= cell_b").select(
        "cell_a", "cell_b", "delta"
    )


def _derive_links(
    similarity: JaccardSimilarity, all_links: bool, tiles: Batches
) -> Batches:
    for batch in tiles:
        for leader_delta, sets_a, sets_b, is_diagonal in zip(
            *batch.columns, strict=True
        ):
            a, b = sets_a.values, sets_b.values
            differences = _count_differences(
                a.field("delta"), leader_delta.values.to_numpy(), b.field("delta")
            )
            size_sum = np.add.outer(
                a.field("size").to_numpy(), b.field("size").to_numpy(), dtype=np.int64
            )
            adjacency = similarity.allows(differences, size_sum)
            if is_diagonal.as_py():
                adjacency = np.triu(adjacency, 1)
            edge_indices = (
                np.nonzero(adjacency) if all_links else _spanning_forest(adjacency)
            )
            if len(edge_indices[0]):
                yield pa.record_batch(
                    {
                        "a": a.field("node").take(edge_indices[0]),
                        "b": b.field("node").take(edge_indices[1]),
                        "differences": differences[edge_indices],
                        "size_sum": size_sum[edge_indices],
                    }
                )


def _count_differences(
    deltas_a: pa.ListArray, leader_delta: np.ndarray, deltas_b: pa.ListArray
) -> np.ndarray:
    """Return pairwise symmetric difference sizes for the sets of two cells whose leaders differ by `leader_delta`.

    A shingle in one set's delta adds 1 to the count, or subtracts 1 if it is also in `leader_delta`. A shingle in both
    sets' deltas cancels out.
    """
    (rows, shingles_a), (columns, shingles_b) = (
        (pc.list_parent_indices(deltas).to_numpy(), deltas.flatten().to_numpy())
        for deltas in (deltas_a, deltas_b)
    )

    def compute_signs(shingles: np.ndarray) -> np.ndarray:
        return np.where(np.isin(shingles, leader_delta), np.float32(-1), np.float32(1))

    def build_incidence_matrix(
        num_sets: int, set_indices: np.ndarray, shingles: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((num_sets, len(common)), np.float32)
        is_common = np.isin(shingles, common)
        matrix[set_indices[is_common], np.searchsorted(common, shingles[is_common])] = 1
        return matrix

    common = np.intersect1d(shingles_a, shingles_b)
    signed_counts = np.add.outer(
        np.bincount(rows, compute_signs(shingles_a), len(deltas_a)),
        np.bincount(columns, compute_signs(shingles_b), len(deltas_b)),
    )
    signed_overlap = (
        build_incidence_matrix(len(deltas_a), rows, shingles_a) * compute_signs(common)
    ) @ build_incidence_matrix(len(deltas_b), columns, shingles_b).T
    return (len(leader_delta) + signed_counts - 2 * signed_overlap).astype(np.int64)


def _spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the edges of a spanning forest of the bipartite graph `adjacency`, as row and column indices."""
    component_ids = np.arange(adjacency.shape[1])
    rows, columns = [], []
    for row in np.flatnonzero(adjacency.any(axis=1)):
        neighbors = np.flatnonzero(adjacency[row])
        neighbor_components, first_indices = np.unique(
            component_ids[neighbors], return_index=True
        )
        if len(neighbor_components) > 1:
            component_ids[np.isin(component_ids, neighbor_components)] = (
                neighbor_components[0]
            )
        rows += [row] * len(neighbor_components)
        columns += neighbors[first_indices].tolist()
    return np.array(rows, np.int64), np.array(columns, np.int64)
