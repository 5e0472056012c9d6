"""Exact frequent itemset mining by level-wise pattern growth (Han, Pei and Yin, SIGMOD 2000).

The state is a table of conditional baskets: a frequent `prefix`, the remaining items that may
extend it (`rest`), and the number of baskets sharing both (`weight`). Each shuffle merges identical
conditional baskets, like shared paths in a prefix tree, but no task holds an entire tree, and only
frequent itemsets are extended. Unlike MLlib's FPGrowth, growth stops at a maximum itemset size, so
a long basket that occurs many times doesn't cause all its subsets to be enumerated.

The longest baskets are never expanded. Fewer than `min_count` baskets can't make an itemset frequent
alone, so each is stored as one bit in a per-item bitmask and only adds support to existing candidates.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwind.operators.skew import lookup_join, salted_join
from tillwind.operators.stack import union_by_name
from tillwind.workspace import checkpoint, run_concurrently

_MASK_BITS = 63


@dataclass(frozen=True)
class FrequentItemsets:
    """Frequent itemsets as sorted `items` with their support `count`. `baskets` is the total number of baskets."""

    levels: list[DataFrame]
    baskets: int

    @property
    def sets(self) -> DataFrame:
        """Return the itemsets of all sizes. `levels` holds one DataFrame per size, starting at 1."""
        return union_by_name(self.levels)


def frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    *,
    max_size: int,
    min_count: int,
    min_share: Fraction = Fraction(0),
) -> FrequentItemsets:
    """Find itemsets of up to `max_size` items that occur in at least `min_count` baskets and `min_share` of all baskets."""
    basket_items = checkpoint(
        df.selectExpr(f"{basket_col} AS basket", f"{item_col} AS item")
        .dropna()
        .distinct()
    )
    num_baskets, longest_baskets = _count_baskets(basket_items)
    min_count = max(min_count, math.ceil(min_share * num_baskets))
    longest_baskets = longest_baskets[: min_count - 1]

    mask_slot = (
        F.array_position(F.lit(longest_baskets), F.col("basket"))
        if longest_baskets
        else F.lit(0)
    )
    basket_items = basket_items.withColumn("slot", mask_slot.cast("int"))
    frequent_items = _with_ids(
        basket_items.groupBy("item")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("bit_or(IF(slot > 0, shiftleft(1L, slot - 1), 0L)) AS mask"),
        )
        .filter(f"count >= {min_count}")
        .withColumn("items", F.array("item"))
    )
    encoded_baskets = (
        lookup_join(
            basket_items.filter("slot = 0"),
            frequent_items.select("item", "id"),
            ["item"],
        )
        .groupBy("basket")
        .agg(F.expr("sort_array(collect_list(id)) AS rest"), F.expr("1L AS weight"))
    )
    levels = [frequent_items]
    conditional_baskets = _extend_prefixes(encoded_baskets, new_prefix="head")
    for size in range(2, max_size + 1):
        if size == max_size:
            levels.append(_frequent_extensions(conditional_baskets, levels, min_count))
            break
        conditional_baskets = checkpoint(conditional_baskets)
        levels.append(
            _with_ids(_frequent_extensions(conditional_baskets, levels, min_count))
        )
        children_by_prefix = (
            levels[-1]
            .groupBy("prefix")
            .agg(
                F.expr(
                    "map_from_entries(collect_list(struct(extension, id))) AS children"
                )
            )
            .filter("size(children) > 1")
        )
        if children_by_prefix.isEmpty():
            break
        pruned_rest = F.expr("array_intersect(rest, map_keys(children))")
        conditional_baskets = _extend_prefixes(
            salted_join(conditional_baskets, children_by_prefix, ["prefix"]).withColumn(
                "rest", pruned_rest
            ),
            "children[head]",
        )
    return FrequentItemsets(
        [level.selectExpr("sort_array(items) AS items", "count") for level in levels],
        num_baskets,
    )


def _count_baskets(basket_items: DataFrame) -> tuple[int, list]:
    """Return the number of baskets and the IDs of the `_MASK_BITS` longest ones."""
    sizes = basket_items.groupBy("basket").count()
    longest_baskets = sizes.orderBy(F.desc("count"), "basket").limit(_MASK_BITS)
    num_baskets, longest_baskets = run_concurrently(
        basket_items.sparkSession, sizes.count, longest_baskets.collect
    )
    return num_baskets, [row.basket for row in longest_baskets]


def _with_ids(itemsets: DataFrame) -> DataFrame:
    """Add an `id` to each itemset so conditional baskets hold only integers. Checkpointing keeps the IDs stable."""
    return checkpoint(itemsets.withColumn("id", F.monotonically_increasing_id()))


def _extend_prefixes(conditional_baskets: DataFrame, new_prefix: str) -> DataFrame:
    """Extend the prefix with each item (`head`) of `rest`, keep the items after it, and sum the weights of duplicates."""
    return (
        conditional_baskets.filter("size(rest) > 1")
        .selectExpr("*", "posexplode(slice(rest, 1, size(rest) - 1)) AS (index, head)")
        .selectExpr(
            f"{new_prefix} AS prefix",
            "slice(rest, index + 2, size(rest)) AS rest",
            "weight",
        )
        .groupBy("prefix", "rest")
        .agg(F.expr("sum(weight) AS weight"))
    )


def _frequent_extensions(
    conditional_baskets: DataFrame, levels: list[DataFrame], min_count: int
) -> DataFrame:
    prefixes = levels[-1].selectExpr(
        "id AS prefix", "items AS prefix_items", "mask AS prefix_mask"
    )
    return (
        conditional_baskets.selectExpr("prefix", "explode(rest) AS extension", "weight")
        .groupBy("prefix", "extension")
        .agg(F.expr("sum(weight) AS weight"))
        .join(prefixes, "prefix")
        .join(
            levels[0].selectExpr("id AS extension", "item", "mask AS item_mask"),
            "extension",
        )
        .selectExpr(
            "prefix",
            "extension",
            "array_append(prefix_items, item) AS items",
            "prefix_mask & item_mask AS mask",
            "weight + bit_count(prefix_mask & item_mask) AS count",
        )
        .filter(f"count >= {min_count}")
    )
