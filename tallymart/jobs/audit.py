"""Reconcile every source item against the stored fact table and the business views."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from tallymart.functions.money import TOTAL, total_or_zero
from tallymart.jobs.load import loaded_star
from tallymart.jobs.views import LAYER, publish_views
from tallymart.operators.constraints import require_empty
from tallymart.operators.joins import join_summary, union_all
from tallymart.plans import views
from tallymart.plans.marketplace import ExtractMarketplace
from tallymart.plans.transactions import ORDER_KEY, dates_in_calendar_range
from tallymart.schema.tables import CUSTOMER, FACT, PRODUCT, SELLER, Dimension
from tallymart.sources.landing import Landing
from tallymart.sources.readiness import require_star_schema
from tallymart.sources.warehouse import Warehouse

INCLUDED = "included"


class AuditTarget(NamedTuple):
    """The item count and revenue measures of a table or view, and the filters it applies."""

    items: str
    revenue: str | None = None
    needs_member: Dimension | None = None
    needs_delivery: bool = False
    needs_score: bool = False


TARGETS = {
    FACT.name: AuditTarget("1L", "preco"),
    views.CATEGORY_REVENUE.name: AuditTarget(
        "itens_vendidos", "receita_total", PRODUCT
    ),
    views.STATE_ORDERS.name: AuditTarget("qtd_itens", "receita_total", CUSTOMER),
    views.MONTHLY_SALES.name: AuditTarget("qtd_itens", "receita_total"),
    views.SELLER_LATENESS.name: AuditTarget(
        "itens_entregues", None, SELLER, needs_delivery=True
    ),
    views.SCORE_DELIVERY.name: AuditTarget(
        "qtd_avaliacoes", needs_delivery=True, needs_score=True
    ),
}


def audit_totals(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Aggregate source item counts and revenue by target and inclusion or exclusion reason.

    The ``included`` rows also carry the totals from the stored fact table or published view, which
    should match the source totals. No table is modified.
    """
    require_star_schema(warehouse)
    first_view = f"{warehouse.prefix}{LAYER}.{views.ALL[0].name}"
    if not (
        warehouse.is_registered(FACT)
        and warehouse.spark.catalog.tableExists(first_view)
    ):
        publish_views(warehouse)
    stored_df = union_all(_stored_totals(warehouse, name) for name in TARGETS)
    combined_df = _source_totals(landing).unionByName(
        stored_df, allowMissingColumns=True
    )
    return combined_df.groupBy("target", "outcome").agg(
        zeroifnull(F.sum("source_items")).alias("source_items"),
        total_or_zero("source_revenue").alias("source_revenue"),
        F.max("stored_items").alias("stored_items"),
        F.max("stored_revenue").alias("stored_revenue"),
    )


def assert_totals_match(audit_df: DataFrame) -> None:
    """Raise if any stored total from :func:`audit_totals` differs from its source total."""
    mismatched_df = audit_df.filter(
        "stored_items != source_items OR stored_revenue != source_revenue"
    )
    require_empty(mismatched_df, "the warehouse does not add up to its extracts")


def audit_warehouse_totals(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Reconcile source item counts and revenue with the warehouse, reporting exclusion reasons."""
    return audit_totals(Landing(spark, folder), loaded_star(spark, folder, target))


def _source_totals(landing: Landing) -> DataFrame:
    marketplace = ExtractMarketplace(landing)

    def flag_matches(df: DataFrame, dimension: Dimension) -> DataFrame:
        join_key = dimension.natural_key
        lookup_df = marketplace.members(dimension).selectExpr(
            join_key, f"true AS {dimension.name}"
        )
        return df.join(lookup_df, join_key, "left")

    orders = flag_matches(
        marketplace.with_scores(marketplace.orders()), CUSTOMER
    ).select(
        ORDER_KEY,
        CUSTOMER.name,
        isnotnull("purchased_at").alias("purchased"),
        dates_in_calendar_range().alias("in_calendar"),
        isnotnull("delivered_at").alias("delivered"),
        isnotnull("review_score").alias("scored"),
    )
    items = join_summary(
        flag_matches(flag_matches(marketplace.items(), PRODUCT), SELLER),
        orders,
        [ORDER_KEY],
        "left",
    )
    # Pre-aggregate by flag combination so each target's outcome is evaluated on only a few rows.
    grouped_df = items.groupBy(*orders.columns[1:], PRODUCT.name, SELLER.name).agg(
        count("*").alias("source_items"), F.sum("preco").alias("source_revenue")
    )
    outcomes = [_outcome(target).alias(name) for name, target in TARGETS.items()]
    return grouped_df.unpivot(
        ["source_items", "source_revenue"], outcomes, "target", "outcome"
    )


def _outcome(target: AuditTarget) -> Column:
    outcome = (
        when(isnull("purchased"), "no_order")
        .when(~col("purchased"), "no_purchase")
        .when(~col("in_calendar"), "outside_calendar")
    )
    if target.needs_member:
        outcome = outcome.when(isnull(target.needs_member.name), "unknown_member")
    if target.needs_delivery:
        outcome = outcome.when(~col("delivered"), "undelivered")
    if target.needs_score:
        outcome = outcome.when(~col("scored"), "unscored")
    return outcome.otherwise(INCLUDED)


def _stored_totals(warehouse: Warehouse, name: str) -> DataFrame:
    target = TARGETS[name]
    view_name = f"{warehouse.prefix}{LAYER}.{name}"
    df = warehouse.read(FACT) if name == FACT.name else warehouse.spark.table(view_name)
    revenue = total_or_zero(target.revenue) if target.revenue else lit(None).cast(TOTAL)
    return df.select(
        lit(name).alias("target"),
        lit(INCLUDED).alias("outcome"),
        zeroifnull(F.sum(expr(target.items))).alias("stored_items"),
        revenue.alias("stored_revenue"),
    )
