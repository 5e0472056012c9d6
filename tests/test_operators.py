"""Tests comparing the operators with brute-force results, using the execution plans for large tables."""

import math
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows
from tests.odd_tables import create_df
from tillwind.functions.geo import point
from tillwind.operators import components, proximity, skew
from tillwind.operators.itemsets import frequent_itemsets
from tillwind.operators.quality import collapse_duplicates, expand_duplicates
from tillwind.operators.ranking import global_rank
from tillwind.operators.running import preceding_max, running_sum
from tillwind.operators.series import fill_gaps, smooth_exponentially
from tillwind.operators.skew import find_hot_keys, many_to_many_join, salted_join

pytestmark = pytest.mark.usefixtures("at_scale")


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and a fifth have a null key."""
    return spark.range(0, 3000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 < 3 THEN NULL ELSE id % 500 END AS key",
        "IF(id % 7 = 0 OR id BETWEEN 900 AND 2100, NULL, id % 11 - 5) AS value",
    )


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    assert len(find_hot_keys(skewed, ["key"]).ways) == 2
    assert not find_hot_keys(skewed, ["id"])
    assert not find_hot_keys(skewed.limit(0), ["key"])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(spark, skewed, how):
    lookup_df = spark.range(1, 400, 2).selectExpr(
        "CAST(id AS INT) AS key", "-id AS found"
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert_same_rows(rows(salted_df), rows(unsalted_df))
    assert (
        max_partition_fraction(salted_df.checkpoint())
        < 0.3
        < max_partition_fraction(unsalted_df.checkpoint())
    )


@pytest.mark.parametrize(("limit", "broadcast"), [(10_000, True), (100, False)])
def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, skewed, monkeypatch, capsys, limit, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS found")
    joined_df = skew.lookup_join(skewed, lookup_df, ["key"], "left")
    joined_df.explain()
    assert ("SortMergeJoin" not in capsys.readouterr().out) == broadcast
    assert_same_rows(rows(joined_df), rows(skewed.join(lookup_df, "key", "left")))


def test_salted_join_rejects_join_types_that_would_duplicate_rows(skewed):
    with pytest.raises(ValueError, match="can't be salted"):
        salted_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_handles_hot_keys_on_either_or_both_sides(spark, skewed, how):
    right_df = spark.range(120).selectExpr(
        "array(7, 9, NULL, id)[int(id % 4)] AS key", "id % 3 AS other"
    )
    assert_same_rows(
        rows(many_to_many_join(skewed, right_df, ["key"], how)),
        rows(skewed.join(right_df, "key", how)),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_window_functions(skewed, keys):
    window_args = {"partition_by": keys, "order_by": [F.desc("id")]}
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    summed_df = running_sum(skewed, "result", "value", **window_args)
    assert_same_rows(
        rows(summed_df), rows(skewed.withColumn("result", F.sum("value").over(window)))
    )
    assert max_partition_fraction(summed_df.checkpoint()) < 0.3

    value_expr = "IF(value IS NULL, NULL, -id)"
    expected_max = F.expr(f"max({value_expr})").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_same_rows(
        rows(preceding_max(skewed, "result", value_expr, **window_args)),
        rows(skewed.withColumn("result", expected_max)),
    )


def test_running_sum_numbers_duplicate_rows_consecutively(spark):
    duplicates_df = spark.range(0, 500, numPartitions=10).selectExpr("'same' AS key")
    numbered_df = running_sum(
        duplicates_df, "number", "1", partition_by=["key"], order_by=["key"]
    )
    assert sorted(row_number for _, row_number in rows(numbered_df)) == list(
        range(1, 501)
    )


def test_global_rank_leaves_gaps_after_ties(skewed):
    non_null_df = skewed.dropna(subset="key")
    expected_df = non_null_df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("key")))
    )
    assert_same_rows(rows(global_rank(non_null_df, "key", "rank")), rows(expected_df))


def test_expand_duplicates_distributes_large_counts_across_partitions(spark):
    counts_df = create_df(
        spark, [("many", 400_001), (None, 2), ("none", 0)], "name string, copies bigint"
    )
    assert rows(collapse_duplicates(expand_duplicates(counts_df))) == rows(
        counts_df.where("copies > 0")
    )
    assert max_partition_fraction(expand_duplicates(counts_df)) < 0.3


def test_gaps_are_filled_up_to_the_last_step(spark):
    series_df = create_df(
        spark, [("a", 1), ("a", 3), (None, 4)], "key string, step int"
    )
    assert rows(fill_gaps(series_df, ["key"], "step")) == [
        ("a", 1, 0),
        ("a", 2, 1),
        ("a", 3, 0),
        (None, 4, 0),
    ]
    assert rows(fill_gaps(series_df, ["key"], "step", last=4).where("step = 4")) == [
        ("a", 4, 1),
        (None, 4, 0),
    ]


@pytest.mark.parametrize("weight", [0.2, 0.99])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, weight):
    values = [(day * 37) % 101 if day % 1500 < 1400 else 0 for day in range(1, 5000)]
    series_df = create_df(
        spark,
        [("a", *day_value) for day_value in enumerate(values)],
        "key string, day int, value int",
    )
    actual = (
        smooth_exponentially(series_df, ["key"], "day", "value", weight)
        .sort("day")
        .toPandas()
        .level
    )
    expected = accumulate(
        values, lambda level, value: weight * value + (1 - weight) * level
    )
    assert list(actual) == pytest.approx(list(expected), rel=1e-9, abs=0)


@pytest.mark.parametrize(
    ("max_size", "min_count", "min_share"),
    [(2, 1, 0), (4, 3, 0), (5, 2, Fraction(1, 20))],
)
def test_frequent_itemsets_match_brute_force_counts(
    spark, max_size, min_count, min_share
):
    rng = random.Random(3)
    baskets = [rng.sample(range(14), rng.choice([1, 2, 3, 6])) for _ in range(100)]
    baskets += [list(range(16))] * 2 + [[1, 2, 3, 4, 5, 6, 7]] * 50
    basket_items = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    df = create_df(
        spark,
        basket_items + basket_items[:9] + [(None, 1), (999, None)],
        "basket int, item int",
    )
    result = frequent_itemsets(
        df,
        "basket",
        "item",
        max_size=max_size,
        min_count=min_count,
        min_share=min_share,
    )

    counts = Counter(
        s
        for items in baskets
        for size in range(max_size)
        for s in combinations(sorted(items), size + 1)
    )
    min_support = max(min_count, min_share * len(baskets))
    assert result.baskets == len(baskets)
    assert_same_rows(
        rows(result.sets),
        [
            (list(items), count)
            for items, count in counts.items()
            if count >= min_support
        ],
    )


def test_frequent_itemsets_count_large_basket_without_enumerating_its_pairs(spark):
    items_df = spark.range(60_000).selectExpr("id AS item")
    basket_items_df = items_df.selectExpr(
        "item", "explode(array(-1, item DIV 2, 100000 + item DIV 2)) AS basket"
    )
    _, pairs_df = frequent_itemsets(
        basket_items_df, "basket", "item", max_size=2, min_count=3
    ).levels
    assert rows(pairs_df.selectExpr("count(*)", "min(count)", "max(count)")) == [
        (30_000, 3, 3)
    ]


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 50)
    chain = random.Random(5).sample(range(600), 600)
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, 900) for leaf in range(600, 1000)],
        (1001, 1000),
        (1000, 1001),
    ]
    result_df = components.connected_components(
        spark.range(1004).toDF("node"), create_df(spark, edges, "a bigint, b bigint")
    )
    groups = [range(600), range(600, 1000), range(1000, 1002), [1002], [1003]]
    assert_same_rows(
        rows(result_df),
        [(node, group[0], len(group)) for group in groups for node in group],
    )


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (
        map(math.radians, position) for position in (a, b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


@pytest.fixture
def places(spark, monkeypatch):
    """Return test coordinates and a DataFrame of the corresponding points.

    Covers clusters just inside and just outside the linking distance, sparse points, and pairs that span the
    antimeridian and the pole.
    """
    monkeypatch.setattr(proximity, "LEAF_POINTS", 8)
    rng = random.Random(11)
    clusters = [(46, 0.001), (46.0197, 0.001), (46.0399, 0.001), (46.3, 0.3)]
    positions = [
        (lat + rng.uniform(-spread, spread), -71 + rng.uniform(-spread, spread))
        for lat, spread in clusters
        for _ in range(90)
    ]
    positions += [(10, 179.999), (10, -179.999), (89.999, 0), (89.999, 180), (-40, 20)]
    positions = [
        tuple(Decimal(f"{degrees:.7f}") for degrees in position)
        for position in positions
    ]
    schema = "id int, latitude decimal(10,7), longitude decimal(10,7)"
    df = create_df(
        spark,
        [(point_id, *position) for point_id, position in enumerate(positions)],
        schema,
    )
    return positions, df.select("id", point().alias("point"))


def test_nearest_within_matches_brute_force_search(places):
    positions, points_df = places
    is_origin = "id % 5 = 0 OR id BETWEEN 180 AND 269 OR id = 362"
    origins_df = points_df.where(is_origin).selectExpr(
        "id AS origin_id", "point AS origin"
    )
    targets_df = points_df.where(f"NOT ({is_origin})").selectExpr(
        "point AS target", "id"
    )
    result_df = proximity.nearest_within(
        origins_df.select("origin"), targets_df, [], 5.0
    ).join(origins_df, "origin")

    target_ids = [point_id for (point_id,) in rows(targets_df.select("id"))]
    nearest = [
        (
            origin,
            *min(
                (haversine_km(positions[origin], positions[target]), target)
                for target in target_ids
            ),
        )
        for (origin,) in rows(origins_df.select("origin_id"))
    ]
    assert_same_rows(
        rows(result_df.select("origin_id", "distance_km", "id")),
        [row for row in nearest if row[1] <= 5],
    )


def test_proximity_edges_are_sparse_and_preserve_connected_components(places):
    positions, points_df = places

    def find_components(edges):
        component_of = {node: frozenset([node]) for node in range(len(positions))}
        for a, b in edges:
            if b not in component_of[a]:
                component_of.update(
                    dict.fromkeys(merged := component_of[a] | component_of[b], merged)
                )
        return set(component_of.values())

    edges = rows(proximity.proximity_edges(points_df, 2.0))
    nearby_pairs = [
        (a, b)
        for a, b in combinations(range(len(positions)), 2)
        if haversine_km(positions[a], positions[b]) <= 2
    ]
    assert find_components(edges) == find_components(nearby_pairs)
    assert len(edges) < 2 * len(positions) < len(nearby_pairs) / 10
