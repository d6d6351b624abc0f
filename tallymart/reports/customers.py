"""Customer reports: purchase summaries, cohort retention, RFM scores and identity resolution.

The source assigns a new customer ID (account) to nearly every order. A *unique customer* is
identified by ``customer_unique_id``, which is stable across orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    months_between,
    trunc,
    unix_date,
    when,
)

from tallymart.functions.dates import days_between
from tallymart.functions.money import TOTAL, percent, total, total_or_zero
from tallymart.operators.components import component_roots
from tallymart.operators.joins import join_summary
from tallymart.operators.ranking import count_rows_below
from tallymart.plans.dimensions import (
    validate_changes,
    validate_members,
    select_valid_members,
)
from tallymart.plans.lookups import InnerLookup, get_join_key
from tallymart.plans.marketplace import open_marketplace
from tallymart.plans.transactions import ORDER_KEY
from tallymart.schema.tables import CUSTOMER, NOT_APPLICABLE
from tallymart.session import materialize
from tallymart.sources.landing import Landing

PERSON_KEY = "customer_unique_id"


def unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and revenue for each unique customer with at least one purchase."""
    return (
        _purchases_per_account(spark, folder)
        .groupBy(PERSON_KEY)
        .agg(
            count("*").alias("customer_ids"),
            F.sum("order_count").alias("order_count"),
            total("revenue").alias("revenue"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )
        .withColumn("is_repeat", col("order_count") > 1)
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly retention of unique customers, with cohorts based on first purchase month."""
    marketplace = open_marketplace(spark, folder)
    orders = marketplace.attach(
        marketplace.sold_orders(), InnerLookup(CUSTOMER)
    ).filter(isnotnull(PERSON_KEY))
    # The set size is bounded by the number of months in the calendar, regardless of order count.
    purchase_months = collect_set(trunc("purchase_date", "month"))
    customers = orders.groupBy(PERSON_KEY).agg(purchase_months.alias("months"))
    activity = customers.selectExpr(
        "array_min(months) AS cohort_month", "explode(months) AS month"
    )
    months_since = months_between("month", "cohort_month").cast("int")
    return (
        activity.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_persons"))
        .withColumn(
            "cohort_size",
            F.max("active_persons").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("pct_active", percent("active_persons", "cohort_size"))
    )


def customer_rfm_scores(
    spark: SparkSession, folder: str, num_buckets: int = 5
) -> DataFrame:
    """Score each unique customer on recency, frequency and monetary value by percentile rank.

    The exact lower bound of each bucket is computed first. Customers are then compared against
    these few thresholds, which avoids sorting the customer rows.
    """
    customers = materialize(
        _purchases_per_account(spark, folder)
        .groupBy(PERSON_KEY)
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("order_count").alias("order_count"),
            total_or_zero("revenue").alias("revenue"),
        )
    )
    customer_count, latest_purchase = customers.agg(
        count("*"), F.max("last_purchase")
    ).first()
    measures = {
        "recency_score": unix_date("last_purchase").cast(TOTAL),
        "frequency_score": col("order_count").cast(TOTAL),
        "monetary_score": col("revenue"),
    }
    measure_map = map_from_arrays(lit(list(measures)), array(*measures.values()))
    unpivoted_df = customers.select(explode(measure_map).alias("measure", "value"))
    thresholds = (
        count_rows_below(unpivoted_df, "value", "worse", within=["measure"])
        .groupBy(
            "measure",
            expr(f"{num_buckets} * worse div {max(customer_count, 1)}").alias("grade"),
        )
        .agg(F.min("value").alias("start"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        matched_buckets = [
            when(measures[name] >= t.start, t.grade)
            for t in thresholds
            if t.measure == name
        ]
        return array_max(array(lit(0), *matched_buckets)) + 1

    return customers.select(
        PERSON_KEY,
        days_between("last_purchase", lit(latest_purchase)).alias("recency_days"),
        "order_count",
        "revenue",
        *[compute_score(name).alias(name) for name in measures],
    )


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve transitively merged accounts to one ``master_id`` per real customer.

    Two ``customer_unique_id`` values are linked if they have ever shared a customer ID, in either
    the extract or the profile change feed.
    """
    landing = Landing(spark, folder)
    account_key = CUSTOMER.natural_key
    extract_df = validate_members(landing.read(CUSTOMER.source.extract), CUSTOMER)
    feed_df = validate_changes(landing.read(CUSTOMER.feed.extract), CUSTOMER)
    profiles = select_valid_members(extract_df, CUSTOMER.source).unionByName(
        select_valid_members(feed_df, CUSTOMER.feed)
    )
    id_pairs = (
        profiles.select(account_key, PERSON_KEY)
        .filter(col(PERSON_KEY) != NOT_APPLICABLE)
        .distinct()
    )
    # Link each account's unique IDs to their minimum to connect them without generating all pairs.
    min_ids = id_pairs.groupBy(account_key).agg(F.min(PERSON_KEY).alias("anchor"))
    edges = materialize(
        join_summary(id_pairs, min_ids, [account_key]).select(PERSON_KEY, "anchor")
    )
    roots = component_roots(edges).toDF(PERSON_KEY, "root")
    customers = (
        edges.groupBy(PERSON_KEY)
        .agg(count_if(col(PERSON_KEY) == col("anchor")).alias("accounts"))
        .join(roots, PERSON_KEY, "left")
        .withColumn("master_id", coalesce("root", PERSON_KEY))
    )
    groups = customers.groupBy("master_id").agg(
        count("*").alias("group_size"), F.sum("accounts").alias("customer_ids")
    )
    return join_summary(
        customers.select(PERSON_KEY, "master_id"), groups, ["master_id"]
    )


def _purchases_per_account(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate purchases per known customer ID with a non-null ``customer_unique_id``."""
    marketplace = open_marketplace(spark, folder)
    sales = marketplace.sales()
    accounts = sales.groupBy(get_join_key(sales, CUSTOMER)).agg(
        count_distinct(ORDER_KEY).alias("order_count"),
        total("preco").alias("revenue"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )
    return marketplace.attach(accounts, InnerLookup(CUSTOMER)).filter(
        isnotnull(PERSON_KEY)
    )
