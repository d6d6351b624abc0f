"""Incremental updates to the staged orders and the fact table between full loads."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tallymart.functions.dates import month_key
from tallymart.jobs.dimensions import (
    load_dimension,
    load_fixed_dimensions,
    replace_dimension,
)
from tallymart.jobs.exports import FLAT_SALES, with_flat_attributes
from tallymart.jobs.fact import (
    SALE_KEY,
    rebuild_fact,
    refresh_stale_orders,
    small_dimensions,
    validate_facts,
)
from tallymart.jobs.intake import report_parse_errors, drop_ragged_rows
from tallymart.jobs.load import loaded_star
from tallymart.jobs.merges import add_postal_areas, is_measured_since, merge_changes
from tallymart.jobs.staging import stage
from tallymart.operators.changes import latest_changes, newer_changes
from tallymart.operators.constraints import filter_valid_rows, rejected, flag_violations
from tallymart.operators.joins import (
    MAX_BROADCAST_ROWS,
    join_summary,
    prefilter_by_keys,
    union_all,
)
from tallymart.plans.fact import DimensionReader, build_key_map
from tallymart.plans.marketplace import StoredMarketplace
from tallymart.plans.transactions import ORDER_KEY, typed_items, typed_orders
from tallymart.schema.extracts import GEOLOCATION, ORDER_UPDATES, Extract
from tallymart.schema.tables import (
    CUSTOMER,
    FACT,
    GEOGRAPHY,
    GEOGRAPHY_KEY,
    PRODUCT,
    SELLER,
    STAGED_ITEMS,
    STAGED_ORDERS,
    STAGING,
    STALE_ORDERS,
    UNKNOWN_KEY,
    Dimension,
    quarantine_table,
)
from tallymart.session import cached, materialized, run_concurrently
from tallymart.sources.landing import Landing
from tallymart.sources.readiness import require_star_schema
from tallymart.sources.warehouse import Warehouse

REJECTED_ORDER_CHANGES = quarantine_table(
    "order_updates", ORDER_UPDATES.columns, ORDER_UPDATES.key
)

# Dimensions with a change feed, whose members can therefore arrive after their sales were loaded.
CHANGE_FEED_DIMENSIONS = (CUSTOMER, SELLER, PRODUCT)

# A move (geography key update) is two integers, a third of the size of a dimension row.
MAX_BROADCAST_MOVES = 3 * MAX_BROADCAST_ROWS
# Repairs up to this many rows are always repartitioned by month to avoid many small files.
SMALL_REPAIR_THRESHOLD = 100_000


def apply_order_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert a batch of the order change feed into the staged orders.

    Only changes newer than the stored row are applied, so batches can be replayed or arrive out of
    order. Changes without an order id are quarantined. Changed orders are marked as stale for
    :func:`refresh_stale_orders` to rebuild.
    """
    flagged = flag_violations(changes, {"order_id_missing": isnull("order_id")})
    latest = latest_changes(filter_valid_rows(flagged).drop("received_at"), "order_id")
    existing = warehouse.read(STAGED_ORDERS, hidden=True)
    existing = existing.withColumn(
        "before", struct("order_id", "order_purchase_timestamp")
    )

    def upsert(draft: Warehouse) -> None:
        with cached(newer_changes(latest, existing, "order_id", ["before"])) as updates:
            if not updates.count():
                return
            replaced = updates.filter(isnotnull("before")).select("before.*")
            # Mark orders as stale first: after the upsert, a retry would not see the changes as newer.
            if draft.holds(FACT):
                versions = updates.select(replaced.columns).union(replaced)
                stale = versions.select(
                    "order_id", STAGED_ORDERS.partition.value().alias("month")
                )
                draft.append(STALE_ORDERS, stale.distinct())
            draft.upsert(STAGED_ORDERS, updates, replaced)

    def quarantine(draft: Warehouse) -> None:
        draft.append_new(REJECTED_ORDER_CHANGES, rejected(flagged).distinct())

    with warehouse.draft() as draft:
        run_concurrently(
            draft.spark, partial(upsert, draft), partial(quarantine, draft)
        )


def rekey_facts(warehouse: Warehouse) -> None:
    """Replace unknown keys in the fact table with the keys of late-arriving dimension members.

    Resolving a customer or seller also updates its geography key. Other columns are unchanged.
    """
    has_unknown_key = (
        least(*[dimension.surrogate_key for dimension in CHANGE_FEED_DIMENSIONS])
        == UNKNOWN_KEY
    )
    with materialized(warehouse.read_where(FACT, has_unknown_key)) as unresolved:
        read_staged = partial(
            warehouse.read, near=unresolved.select(col(ORDER_KEY).alias("order_id"))
        )
        items = prefilter_by_keys(
            typed_items(read_staged(STAGED_ITEMS)), unresolved.select(*FACT.key)
        )
        item_ids = items.select(*FACT.key, PRODUCT.natural_key, SELLER.natural_key)
        customer_ids = typed_orders(read_staged(STAGED_ORDERS)).select(
            ORDER_KEY, CUSTOMER.natural_key
        )
        with materialized(
            unresolved.join(item_ids, list(FACT.key)).join(customer_ids, ORDER_KEY)
        ) as joined:
            facts = joined.withColumn("repaired", lit(False))
            for dimension in CHANGE_FEED_DIMENSIONS:
                key_map = build_key_map(
                    dimension, _pruned_dimension_reader(warehouse, joined)
                )
                facts = _resolve_late_keys(facts, key_map)
            _store_repairs(warehouse, facts.filter("repaired"))


def _pruned_dimension_reader(warehouse: Warehouse, facts: DataFrame) -> DimensionReader:
    def read_dimension(dimension: Dimension) -> DataFrame:
        ids = (
            facts.select(dimension.natural_key)
            if dimension in CHANGE_FEED_DIMENSIONS
            else None
        )
        return warehouse.read(dimension, near=ids)

    return read_dimension


def _resolve_late_keys(facts: DataFrame, key_map: DataFrame) -> DataFrame:
    natural_key, *key_columns = key_map.columns
    is_resolved = (col(key_columns[0]) == UNKNOWN_KEY) & (
        col("found")[key_columns[0]] != UNKNOWN_KEY
    )
    repairs = {
        c: when(is_resolved, col("found")[c]).otherwise(col(c)) for c in key_columns
    }
    return (
        facts.join(
            key_map.select(natural_key, struct(*key_columns).alias("found")),
            natural_key,
            "left",
        )
        .withColumns({**repairs, "repaired": col("repaired") | is_resolved})
        .drop("found")
    )


def update_fact_geography(warehouse: Warehouse) -> None:
    """Update the facts' geography keys for members that moved or whose postal prefix arrived late."""
    market = StoredMarketplace(warehouse)
    small_dims = small_dimensions(warehouse)

    def find_moves(dimension: Dimension) -> DataFrame:
        key = dimension.surrogate_key
        geo_key = GEOGRAPHY_KEY[dimension]
        changed = warehouse.read(dimension, hidden=True).filter(
            isnotnull("last_update_id")
        )
        fact_keys = market.keyed_sales().select(key, col(geo_key).alias("stored"))
        candidates = _filter_by_keys(fact_keys, changed, key).union(
            fact_keys.filter(col("stored") == UNKNOWN_KEY)
        )
        compared = build_key_map(dimension, market.dimension, small_dims).join(
            candidates.distinct(), key
        )
        moves = compared.filter(col(geo_key) != col("stored")).select(
            lit(geo_key), key, geo_key
        )
        return moves.toDF("column", "member", "current").distinct()

    with materialized(union_all(map(find_moves, GEOGRAPHY_KEY))) as moves:
        if not (count := moves.count()):
            return
        # A broadcast join avoids a shuffle, so the facts stay grouped by month as they were read.
        use_broadcast = count <= MAX_BROADCAST_MOVES
        moves_by_dimension, affected_dfs, remaining = {}, [], market.keyed_sales()
        for dimension, geo_key in GEOGRAPHY_KEY.items():
            dim_moves = moves.filter(col("column") == geo_key).drop("column")
            dim_moves = dim_moves.toDF(dimension.surrogate_key, "current")
            moves_by_dimension[dimension] = (
                broadcast(dim_moves) if use_broadcast else dim_moves
            )
            moved_keys = dim_moves.drop("current")
            affected_dfs.append(prefilter_by_keys(remaining, moved_keys))
            remaining = prefilter_by_keys(remaining, moved_keys, passing=False)
        facts = market.keyed_sales() if use_broadcast else union_all(affected_dfs)
        facts = facts.withColumn("moved", lit(False))
        for dimension, geo_key in GEOGRAPHY_KEY.items():
            facts = (
                facts.join(
                    moves_by_dimension[dimension], dimension.surrogate_key, "left"
                )
                .withColumn("moved", col("moved") | isnotnull("current"))
                .withColumn(geo_key, coalesce("current", geo_key))
                .drop("current")
            )
        _store_repairs(warehouse, facts.filter("moved"), arranged=use_broadcast)


def _store_repairs(
    warehouse: Warehouse, facts: DataFrame, arranged: bool = False
) -> None:
    with materialized(facts.select(*FACT.columns)) as repaired:

        def read_referenced_members(dimension: Dimension) -> DataFrame:
            keys = (
                repaired.select(dimension.surrogate_key)
                if dimension in CHANGE_FEED_DIMENSIONS
                else None
            )
            return warehouse.read(dimension, near=keys)

        if count := repaired.count():
            validated = validate_facts(repaired, read_referenced_members)
            warehouse.upsert(
                FACT, validated, arranged=arranged and count > SMALL_REPAIR_THRESHOLD
            )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` to a small set of keys, prefiltering to avoid shuffling the whole table."""
    return prefilter_by_keys(df, keys_df.select(key)).join(
        keys_df.select(key), key, "left_semi"
    )


def merge_member_feeds(landing: Landing, warehouse: Warehouse) -> None:
    """Merge the customer, seller and product change feeds concurrently."""
    feeds = {dimension.feed.extract for dimension in CHANGE_FEED_DIMENSIONS}
    changes = {feed: _read_well_formed_rows(landing, warehouse, feed) for feed in feeds}
    merges = [
        partial(merge_changes, warehouse, d, changes[d.feed.extract])
        for d in CHANGE_FEED_DIMENSIONS
    ]
    run_concurrently(warehouse.spark, *merges)


def refresh_warehouse(landing: Landing, warehouse: Warehouse) -> None:
    """Apply all change feeds and new postal prefixes to the star schema, preserving existing keys.

    The resulting fact table matches a full rebuild except for ``sk_venda``. Only changed rows are
    written. A failed run leaves every table readable, and the next run completes the refresh.
    """
    require_star_schema(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: add_postal_areas(
            warehouse, _read_well_formed_rows(landing, warehouse, GEOLOCATION)
        ),
        lambda: merge_member_feeds(landing, warehouse),
        lambda: apply_order_changes(
            warehouse, _read_well_formed_rows(landing, warehouse, ORDER_UPDATES)
        ),
    )
    # Step order does not affect the result. Run the largest scan before the others patch the table.
    update_fact_geography(warehouse)
    rekey_facts(warehouse)
    refresh_stale_orders(warehouse)


def _read_well_formed_rows(
    landing: Landing, warehouse: Warehouse, extract: Extract
) -> DataFrame:
    df = landing.read(extract, flaws=True)
    report_parse_errors(warehouse, extract, df, strict=False)
    return drop_ragged_rows(df)


def refreshed_sales(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    since: date = date(2018, 1, 1),
) -> DataFrame:
    """Refresh the star schema and return each fact row with its attributes and change type.

    If an initial load is needed, it uses only the geolocation points measured before ``since``.
    """
    landing = Landing(spark, folder)
    warehouse = Warehouse.at(spark, target)
    if not warehouse.holds(FACT):
        initial_points = landing.read(GEOLOCATION).filter(~is_measured_since(since))
        with warehouse.draft() as draft:
            run_concurrently(
                spark,
                *[
                    partial(load_dimension, landing, draft, d)
                    for d in CHANGE_FEED_DIMENSIONS
                ],
                *[partial(stage, landing, draft, table) for table in STAGING],
                partial(replace_dimension, draft, GEOGRAPHY, initial_points),
                partial(load_fixed_dimensions, draft),
            )
            rebuild_fact(draft)
    previous_version = warehouse.version(FACT)
    refresh_warehouse(landing, warehouse)

    change_type = (
        when(isnull("before"), "inserted")
        .when(col("after").eqNullSafe(col("before")), "unchanged")
        .otherwise("updated")
    )
    attributes = [name for name in FLAT_SALES.columns if name not in FACT.columns]
    measures = [
        c for c in FACT.columns if not c.startswith("sk_") and c not in FACT.key
    ]
    compared = warehouse.compare(
        FACT, previous_version, [c for c in FACT.columns if c not in FACT.key]
    )
    facts = compared.filter(isnotnull("after")).select(
        *FACT.key,
        "after.*",
        change_type.alias("change_type"),
        col("before")[SALE_KEY].alias("previous_sk"),
    )
    return with_flat_attributes(warehouse, facts).select(
        *FACT.key, "change_type", *attributes, *measures, SALE_KEY, "previous_sk"
    )


def upsert_staged_orders(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply the order change feed in batches by month received, and return the staged orders."""
    landing = Landing(spark, folder)
    warehouse = Warehouse.at(spark, target)
    if not warehouse.holds(STAGED_ORDERS):
        stage(landing, warehouse, STAGED_ORDERS)
    changes = landing.read(ORDER_UPDATES)
    received_month = month_key("received_at")
    for month in changes.agg(sort_array(collect_set(received_month))).first()[0]:
        apply_order_changes(warehouse, changes.filter(received_month == month))
    orders = warehouse.read(STAGED_ORDERS, hidden=True)
    return orders.select(*STAGED_ORDERS.columns, "last_update_id")


def refresh_fact_incremental(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Apply the order change feed to the fact table and return each item with its change type."""
    warehouse = loaded_star(spark, folder, target)
    changes = Landing(spark, folder).read(ORDER_UPDATES)
    previous_version = warehouse.version(FACT)
    apply_order_changes(warehouse, changes)
    refresh_stale_orders(warehouse)

    changed_orders = changes.selectExpr(
        f"order_id AS {ORDER_KEY}", "true AS changed"
    ).distinct()
    output_columns = (
        "sk_data_compra",
        "sk_data_entrega",
        "sk_status_pedido",
        "dias_entrega_real",
        "flag_entrega_atrasada",
        SALE_KEY,
    )
    items = warehouse.compare(FACT, previous_version, output_columns).select(
        *FACT.key, "after.*", col("before")[SALE_KEY].alias("previous_sk")
    )
    ids = changes.select(col("order_id").alias(ORDER_KEY))
    flagged = join_summary(
        prefilter_by_keys(items, ids), changed_orders, [ORDER_KEY], "left"
    ).unionByName(
        prefilter_by_keys(items, ids, passing=False), allowMissingColumns=True
    )
    change_type = (
        when(isnull("previous_sk"), "inserted")
        .when(isnull(SALE_KEY), "deleted")
        .when(col("changed"), "refreshed")
        .otherwise("untouched")
    )
    return flagged.select(
        *FACT.key, change_type.alias("change_type"), *output_columns, "previous_sk"
    )


def rekey_late_members(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge the dimension change feeds, rekey the facts, and return the newly resolved keys."""
    landing = Landing(spark, folder)
    warehouse = loaded_star(spark, folder, target)
    before = warehouse.read(FACT)
    merge_member_feeds(landing, warehouse)
    rekey_facts(warehouse)

    market = StoredMarketplace(warehouse)
    return union_all(
        before.filter(col(dimension.surrogate_key) == UNKNOWN_KEY)
        .select(*FACT.key)
        .join(market.keyed_sales(), list(FACT.key))
        .join(market.members(dimension), dimension.surrogate_key)
        .selectExpr(
            *FACT.key,
            f"'{dimension.surrogate_key}' AS key_column",
            f"{dimension.natural_key} AS natural_key",
            f"{dimension.surrogate_key} AS new_key",
        )
        for dimension in CHANGE_FEED_DIMENSIONS
    )
