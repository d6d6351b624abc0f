"""Exact co-occurrence counts for item pairs that appear in at least two baskets.

Pair generation is quadratic in basket size, so a single huge basket would make it infeasible.
However, a pair that occurs in two baskets can always be generated from the smaller one. Each item
is therefore excluded from the largest oversized basket that contains it (the ``home_*`` columns),
and the excluded occurrences are added back to the counts of pairs found elsewhere. A single huge
basket then generates no pairs, and a second one generates only the pairs it shares with the first,
all of which belong in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallymart.operators.joins import join_summary
from tallymart.session import materialize

ITEMS_PER_BLOCK = 256


def find_frequent_pairs(
    basket_items: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the frequent item pairs ``a`` < ``b``, with their co-occurrence count in ``baskets``.

    ``basket_items`` must contain distinct ``(basket, item)`` rows. It is read several times, so
    materialize it first.
    """
    # An item that appears in only one basket cannot be part of a frequent pair.
    frequent_items = basket_items.groupBy("item").count().filter("count > 1")
    basket_items = materialize(
        join_summary(basket_items, frequent_items, ["item"], "left_semi")
    )
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > items_per_block))
    if large_baskets.isEmpty():
        return _count_pairs(basket_items.withColumn("blocks", lit(1))).filter(
            "baskets > 1"
        )

    large_basket_items = materialize(basket_items.join(large_baskets, "basket"))
    largest_basket = max_by("basket", struct("size", "basket"))
    excluded = materialize(
        large_basket_items.groupBy("item").agg(largest_basket.alias("basket"))
    )
    num_blocks = coalesce(ceil(col("size") / items_per_block), lit(1))
    remaining = basket_items.join(excluded, ["basket", "item"], "left_anti").join(
        large_baskets, "basket", "left"
    )
    pairs = _count_pairs(remaining.withColumn("blocks", num_blocks))

    for side, other in ("ab", "ba"):
        membership = large_basket_items.selectExpr(
            f"basket AS home_{side}", f"item AS {other}", f"1 AS at_{side}"
        )
        pairs = pairs.join(excluded.toDF(side, f"home_{side}"), side, "left")
        pairs = pairs.join(membership, [f"home_{side}", other], "left")
    excluded_count = "if(home_a = home_b, 1, coalesce(at_a, 0) + coalesce(at_b, 0))"
    return pairs.selectExpr("a", "b", f"baskets + {excluded_count} AS baskets").filter(
        "baskets > 1"
    )


def _count_pairs(basket_items: DataFrame) -> DataFrame:
    """Count pairs by hashing each basket's items into ``blocks``, processed two at a time."""
    replicated = basket_items.select(
        "basket",
        "item",
        pmod(xxhash64("item"), col("blocks")).alias("own"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("partner"),
    )
    low = least("own", "partner")
    high = greatest("own", "partner")
    block_pairs = replicated.groupBy(
        "basket", low.alias("low"), high.alias("high")
    ).agg(
        collect_list(when(col("own") == low, col("item"))).alias("low_items"),
        collect_list(when(col("own") == high, col("item"))).alias("high_items"),
    )
    return (
        block_pairs.withColumn("x", explode("low_items"))
        .withColumn("y", explode("high_items"))
        .filter("low != high OR x < y")
        .groupBy(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .agg(count("*").alias("baskets"))
    )
