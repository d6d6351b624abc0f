"""Proportional allocation of an amount across a group's items, exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, row_number

from tallymart.operators.ranking import add_exclusive_prefix_sums
from tallymart.session import materialize

ROWS_PER_WINDOW = 100_000


def allocate_exactly(
    df: DataFrame, rows_per_window: int = ROWS_PER_WINDOW
) -> DataFrame:
    """Allocate each group's ``amount`` by ``weight`` using the largest remainder method.

    ``df`` has ``group`` and three integer columns: ``item``, the group's ``amount`` in cents, and a
    non-negative ``weight``; all-zero weights are treated as equal. Shares are rounded down, and
    leftover cents go to the largest remainders, with ties broken by lowest ``item``.

    Returns ``group``, ``item`` and ``share`` in cents. Groups larger than ``rows_per_window`` are
    distributed across tasks and produce the same result.
    """
    group_sizes = df.groupBy("group").count()
    large_groups = materialize(group_sizes.filter(col("count") > rows_per_window))
    shares = _allocate_with_windows(df.join(large_groups, "group", "left_anti"))
    if large_groups.isEmpty():
        return shares
    return shares.union(
        _allocate_distributed(
            df.join(large_groups, "group", "left_semi"), rows_per_window
        )
    )


def _allocate_with_windows(df: DataFrame) -> DataFrame:
    group_window = Window.partitionBy("group")
    rounded_df = _round_down(
        df.withColumns({k: v.over(group_window) for k, v in _totals().items()})
    )
    rank_window = group_window.orderBy("shortfall", "item")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = row_number().over(rank_window) - 1
    allocated_cents = F.sum("cents").over(unbounded_window)
    return _distribute_remainder(
        rounded_df.withColumns({"place": rank, "given": allocated_cents})
    )


def _allocate_distributed(df: DataFrame, rows_per_window: int) -> DataFrame:
    def add_group_totals(
        input_df: DataFrame, agg_exprs: dict[str, Column]
    ) -> DataFrame:
        totals_df = input_df.groupBy("group").agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()]
        )
        return input_df.join(materialize(totals_df), "group")

    rounded_df = _round_down(add_group_totals(materialize(df), _totals()))
    bucketed_df = add_group_totals(rounded_df, {"given": F.sum("cents")}).withColumns(
        {
            "band": floor(col("shortfall") / col("parts") * rows_per_window),
            "block": floor(col("item") / rows_per_window),
        }
    )
    bucket_cols = ["band", "shortfall", "block"]
    return _distribute_remainder(
        add_exclusive_prefix_sums(
            bucketed_df, {"place": lit(1)}, bucket_cols, ["item"], within=["group"]
        )
    )


def _totals() -> dict[str, Column]:
    return {"weight_sum": F.sum("weight"), "items": count("*")}


def _round_down(df: DataFrame) -> DataFrame:
    """Round shares down to whole ``cents``; ``shortfall / parts`` is the gap to the next cent."""
    return df.selectExpr(
        "group",
        "item",
        "amount",
        "if(weight_sum = 0, items, weight_sum) AS parts",
        "cast(abs(amount) AS decimal(19,0)) * if(weight_sum = 0, 1, weight) AS claim",
        "claim div parts AS cents",
        "parts - bigint(claim % parts) AS shortfall",
    ).drop("claim")


def _distribute_remainder(ranked_df: DataFrame) -> DataFrame:
    share_expr = "(cents + int(place < abs(amount) - given)) * if(amount < 0, -1, 1)"
    return ranked_df.selectExpr("group", "item", f"{share_expr} AS share")
