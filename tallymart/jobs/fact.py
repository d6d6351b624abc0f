"""Full and incremental builds of the sales fact from the stored staging tables and dimensions."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, isnotnull, isnull, lit

from tallymart.operators.changes import differences
from tallymart.operators.constraints import (
    ConstraintViolation,
    filter_valid_rows,
    explode_violations,
    has_orphans,
    count_orphans,
    flag_duplicate_keys,
    rejected,
    require_empty,
    require_types,
    flag_violations,
)
from tallymart.operators.joins import MAX_BROADCAST_ROWS, join_summary, union_all
from tallymart.operators.keys import get_max_key, number_rows
from tallymart.plans.dimensions import with_unknown_member
from tallymart.plans.fact import (
    DimensionReader,
    dimension_keys,
    build_fact_candidates,
    fact_rules,
)
from tallymart.plans.marketplace import StoredMarketplace
from tallymart.plans.transactions import (
    ORDER_KEY,
    typed_items,
    typed_orders,
    typed_payments,
    typed_reviews,
)
from tallymart.quality.values import count_malformed_values
from tallymart.schema import tables
from tallymart.schema.tables import (
    CUSTOMER,
    FACT,
    STAGED_ORDERS,
    STALE_ORDERS,
    Table,
    quarantine_table,
)
from tallymart.session import cached, materialized, run_concurrently
from tallymart.sources.warehouse import Warehouse

SALE_KEY = "sk_venda"

# An order's rejected items are always replaced together.
REJECTED_SALES = quarantine_table(
    FACT.name,
    {name: dtype for name, dtype in FACT.columns.items() if name != SALE_KEY},
    (ORDER_KEY,),
)
MALFORMED_VALUES = Table(
    "quarantine",
    "malformed_values",
    {
        "table_name": "string",
        "column_name": "string",
        "bad_value": "string",
        "row_count": "bigint",
    },
)

# Staged string columns that are cast to measures or date keys. Malformed values are loaded as null.
CONVERTED_COLUMNS = {
    tables.STAGED_ITEMS: ("price", "freight_value"),
    tables.STAGED_ORDERS: (
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    tables.STAGED_PAYMENTS: ("payment_installments", "payment_value"),
    tables.STAGED_REVIEWS: ("review_score",),
}


class RebuildValidationError(ConstraintViolation):
    """Raised when a strict rebuild finds invalid input. ``counts`` holds the violations per rule."""

    def __init__(self, counts: Mapping[str, int]):
        super().__init__(f"the fact was not rebuilt: {dict(counts)}")
        self.counts = counts


def rebuild_fact(
    warehouse: Warehouse, strict: bool = False, cluster_by: str | None = None
) -> None:
    """Overwrite the fact table, assigning surrogate keys from 1 and partitioning by purchase month.

    Invalid items are quarantined along with a report of malformed values. If ``strict``, either
    one aborts the rebuild and leaves the stored table unchanged. ``cluster_by`` names a dimension
    key to sort the files by, so that lookups on it can skip most data pages.
    """
    spark = warehouse.spark
    market = StoredMarketplace(warehouse)
    with warehouse.draft() as draft, ExitStack() as stack:

        def materialize_candidates() -> DataFrame:
            """Materialize the candidate rows so each check reads only the columns it needs."""
            sources = (
                market.items(),
                market.orders(),
                market.payments(),
                market.reviews(),
            )
            candidates = build_fact_candidates(
                *sources, market.dimension, small_dimensions(warehouse)
            )
            return stack.enter_context(
                materialized(flag_violations(candidates, fact_rules()))
            )

        def report_malformed() -> None:
            malformed = (
                count_malformed_values(market.staged(table), table.extract, columns)
                for table, columns in CONVERTED_COLUMNS.items()
            )
            draft.replace(MALFORMED_VALUES, union_all(malformed))

        flagged, _ = run_concurrently(spark, materialize_candidates, report_malformed)

        def write_tables() -> None:
            checked = flag_duplicate_keys(flagged, FACT.key)
            if strict and (
                counts := _violation_counts(checked, draft.read(MALFORMED_VALUES))
            ):
                raise RebuildValidationError(counts)
            count = filter_valid_rows(checked).count()
            month = FACT.partition.value()
            facts = number_rows(
                filter_valid_rows(checked), SALE_KEY, FACT.key, lead=month, count=count
            )
            orders_generation = _orders_generation(draft)
            metadata = {
                "cluster_by": cluster_by,
                "highest_key": count,
                "orders": orders_generation,
            }
            run_concurrently(
                spark,
                lambda: draft.replace(REJECTED_SALES, rejected(checked)),
                lambda: draft.replace(FACT, facts, arranged=True, notes=metadata),
            )

        run_concurrently(
            spark,
            write_tables,
            lambda: validate_facts(filter_valid_rows(flagged), market.dimension),
        )
        if draft.has_data(STALE_ORDERS):
            draft.clear(STALE_ORDERS)


def refresh_orders(
    warehouse: Warehouse, order_ids: DataFrame, months: Collection[int] | None = None
) -> None:
    """Rebuild the given orders' facts from staging and write only the changed rows.

    If given, ``months`` must cover every staging and fact partition containing these orders.
    Existing rows keep their ``sk_venda``. New rows get keys above the highest ever assigned.
    """
    metadata = warehouse.notes(FACT)
    # After a reload of the staged orders, their facts may be in any partition, so skip pruning.
    if metadata.get("orders") != _orders_generation(warehouse):
        months = None
    with cached(order_ids.toDF(ORDER_KEY).dropna().distinct()) as affected_ids:
        # Counting populates the cache, which tells the planner whether the ids can be broadcast.
        if affected_ids.count() == 0:
            return
        # These four reads may include other orders, which the join on the exact ids drops later.
        read_staged = partial(warehouse.read, near=affected_ids.toDF("order_id"))
        items = typed_items(read_staged(tables.STAGED_ITEMS))
        payments = typed_payments(read_staged(tables.STAGED_PAYMENTS))
        reviews = typed_reviews(read_staged(tables.STAGED_REVIEWS))
        orders = typed_orders(read_staged(STAGED_ORDERS, months))
        required_columns = {
            *FACT.columns,
            CUSTOMER.natural_key,
            tables.ORDER_STATUS.natural_key,
        }
        orders = orders.select(
            *[name for name in orders.columns if name in required_columns]
        )
        existing = warehouse.read(FACT, months, near=affected_ids)
        existing = join_summary(existing, affected_ids, [ORDER_KEY], "left_semi")
        max_key = metadata.get("highest_key") or get_max_key(
            warehouse.read(FACT), SALE_KEY
        )
        with cached(orders), cached(existing):
            _, existing_count, small_dims = run_concurrently(
                warehouse.spark,
                orders.count,
                existing.count,
                partial(small_dimensions, warehouse),
            )
            reader = _prune_customers(warehouse, orders)
            candidates = build_fact_candidates(
                items, orders, payments, reviews, reader, small_dims, affected_ids
            )
            if existing_count:
                existing_keys = existing.select(*FACT.key, SALE_KEY)
                candidates = candidates.join(existing_keys, list(FACT.key), "left")
            else:
                candidates = candidates.withColumn(SALE_KEY, lit(None).cast("bigint"))
            with materialized(
                flag_violations(candidates, fact_rules())
            ) as df, warehouse.draft() as draft:
                flagged = flag_duplicate_keys(df, FACT.key)
                run_concurrently(
                    draft.spark,
                    lambda: validate_facts(filter_valid_rows(flagged), reader),
                    lambda: _update_facts(
                        draft, existing, filter_valid_rows(flagged), max_key
                    ),
                    lambda: _update_rejected(
                        draft, affected_ids, rejected(flagged).drop(SALE_KEY)
                    ),
                )


def refresh_stale_orders(warehouse: Warehouse) -> None:
    """Rebuild the orders that changed in staging. They stay marked as stale until this succeeds."""
    if warehouse.has_data(STALE_ORDERS):
        order_ids = warehouse.read(STALE_ORDERS).select("order_id")
        refresh_orders(warehouse, order_ids, _stale_months(warehouse))
        warehouse.clear(STALE_ORDERS)


def get_order_months(warehouse: Warehouse, order_ids: DataFrame) -> set[int]:
    """Return ``months`` for :func:`refresh_orders`, reading only the staged orders' ids."""
    orders = warehouse.read(STAGED_ORDERS, hidden=True, near=order_ids.toDF("order_id"))
    return _collect_distinct_months(
        orders, STAGED_ORDERS.partition.name
    ) | _stale_months(warehouse)


def reload_month(warehouse: Warehouse, month: int) -> None:
    """Rebuild and rewrite the partition for one purchase month, given as ``yyyyMM``.

    Other partitions change only if a corrected purchase time moves an order into or out of them.
    """
    staged_ids = warehouse.read(STAGED_ORDERS, [month]).select("order_id")
    order_ids = staged_ids.union(warehouse.read(FACT, [month]).select(ORDER_KEY))
    with warehouse.draft() as draft:
        refresh_orders(draft, order_ids, {month} | _stale_months(draft))
        draft.compact(FACT, [month])


def create_empty_fact(warehouse: Warehouse) -> None:
    """Create an empty fact table to be populated by incremental refreshes."""
    warehouse.clear(REJECTED_SALES)
    warehouse.clear(FACT, {"orders": _orders_generation(warehouse)})


def small_dimensions(warehouse: Warehouse) -> set[tables.Dimension]:
    """Return the dimensions that are shared by many sales and have few enough rows to broadcast.

    Spark considers only the size of the dimension, and would otherwise shuffle all the sales.
    """
    shared_dims = tables.SELLER, tables.PRODUCT, tables.GEOGRAPHY
    counts = run_concurrently(
        warehouse.spark, *[partial(warehouse.stored_rows, d) for d in shared_dims]
    )
    return {
        dimension
        for dimension, count in zip(shared_dims, counts)
        if count <= MAX_BROADCAST_ROWS
    }


def _orders_generation(warehouse: Warehouse) -> str | None:
    return warehouse.notes(STAGED_ORDERS).get("generation")


def _stale_months(warehouse: Warehouse) -> set[int]:
    if not warehouse.has_data(STALE_ORDERS):
        return set()
    return _collect_distinct_months(warehouse.read(STALE_ORDERS), "month")


def _collect_distinct_months(df: DataFrame, month: str) -> set[int]:
    return set(df.agg(collect_set(month)).first()[0])


def _update_facts(
    warehouse: Warehouse, existing: DataFrame, rebuilt: DataFrame, max_key: int
) -> None:
    """Upsert the rebuilt facts. Rows without a surrogate key are new, so only the rest are diffed."""
    new = rebuilt.filter(isnull(SALE_KEY))
    matched = rebuilt.filter(isnotnull(SALE_KEY))
    new_count = new.count()
    assign_keys = partial(
        number_rows, new, SALE_KEY, FACT.key, max_key, count=new_count
    )
    metadata = {"highest_key": max_key + new_count}
    if (
        new_count
        and not warehouse.has_data(FACT)
        and "highest_key" not in warehouse.notes(FACT)
    ):
        # The initial load assigns keys like a full load, which also groups the rows by month.
        facts = assign_keys(lead=FACT.partition.value())
        warehouse.replace(FACT, facts, partitions=(), arranged=True, notes=metadata)
        return
    with cached(differences(existing, matched)) as changed:
        if changed.count() or new_count:
            upserts, deletes = changed.filter("is_new"), changed.filter("NOT is_new")
            if new_count:
                upserts = upserts.drop("is_new").unionByName(assign_keys())
            warehouse.upsert(FACT, upserts, deletes, notes=metadata)


def _update_rejected(
    warehouse: Warehouse, affected_ids: DataFrame, rebuilt: DataFrame
) -> None:
    if not warehouse.has_data(REJECTED_SALES):
        warehouse.append(REJECTED_SALES, rebuilt)
        return
    existing = join_summary(
        warehouse.read(REJECTED_SALES), affected_ids, [ORDER_KEY], "left_semi"
    )
    with cached(
        differences(existing, rebuilt).select(ORDER_KEY).distinct()
    ) as changed_ids:
        if changed_ids.count():
            upserts = join_summary(rebuilt, changed_ids, [ORDER_KEY], "left_semi")
            warehouse.upsert(REJECTED_SALES, upserts, changed_ids)


def _prune_customers(warehouse: Warehouse, orders: DataFrame) -> DimensionReader:
    """Return a reader with customers pruned to ``orders``, as there is one customer per order."""
    customers = warehouse.read(CUSTOMER, near=orders.select(CUSTOMER.natural_key))
    known = customers.filter(col(CUSTOMER.surrogate_key) != tables.UNKNOWN_KEY)
    pruned = with_unknown_member(known, CUSTOMER)
    market = StoredMarketplace(warehouse)
    return lambda dimension: (
        pruned if dimension is CUSTOMER else market.dimension(dimension)
    )


def validate_facts(facts: DataFrame, reader: DimensionReader) -> DataFrame:
    """Check the invariants that must hold for any input: decimal precision and foreign keys."""
    require_types(facts, FACT.columns)
    parent_keys = dimension_keys(reader)
    if has_orphans(facts, parent_keys):
        orphans = count_orphans(facts, parent_keys).filter("orphan_rows > 0")
        require_empty(orphans, "facts point at members that do not exist")
    return facts


def _violation_counts(flagged: DataFrame, malformed: DataFrame) -> dict[str, int]:
    rule_violations = rejected(flagged).select(explode_violations(), lit(1))
    violations = rule_violations.union(
        malformed.select(lit("malformed_value"), "row_count")
    )
    return dict(violations.toDF("rule", "rows").groupBy("rule").sum("rows").collect())
