"""Load the dimension tables from their extracts.

Each load overwrites the dimension. Existing members keep their surrogate keys and new members get
the next keys in sequence, so the fact table stays valid. Keys must be contiguous: if members are
removed, all keys are reassigned, and the fact table is rebuilt and published with the dimension.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallymart.jobs.fact import rebuild_fact
from tallymart.jobs.intake import report_parse_errors, drop_ragged_rows
from tallymart.operators.constraints import flag_duplicate_keys, rejected, require_empty
from tallymart.operators.joins import union_all
from tallymart.operators.keys import assign_surrogate_keys, get_max_key
from tallymart.plans.dimensions import (
    build_static_dimension,
    finalize_dimension,
    members,
    validate_members,
    translate_categories,
    with_unknown_member,
)
from tallymart.schema.extracts import CATEGORY_TRANSLATION
from tallymart.schema.tables import (
    FACT,
    STATIC_DIMENSIONS,
    GEOGRAPHY,
    PRODUCT,
    SOURCED_DIMENSIONS,
    UNKNOWN_KEY,
    Dimension,
    Table,
    quarantine_table,
)
from tallymart.session import cached, materialize, run_concurrently
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import Warehouse


def dimension_quarantine_table(dimension: Dimension) -> Table:
    """Return the quarantine table for rows rejected from a dimension's extract."""
    extract = dimension.source.extract
    # Synthetic line numbers change when files are added, so rows are keyed by their content.
    key_columns = tuple(field.name for field in extract.fields if not field.optional)
    return quarantine_table(dimension.name, extract.columns, key_columns)


def load_fixed_dimensions(warehouse: Warehouse) -> None:
    """Write the static date, order status and payment type dimensions."""
    spark = warehouse.spark
    writes = [
        partial(warehouse.replace, d, build_static_dimension(spark, d))
        for d in STATIC_DIMENSIONS
    ]
    run_concurrently(spark, *writes)


def replace_dimension(
    warehouse: Warehouse, dimension: Dimension, rows: DataFrame, strict: bool = False
) -> None:
    """Rebuild a dimension from the rows of its extract.

    Rows with oversized values or a missing, reserved or duplicate id are quarantined. If
    ``strict``, any such row or any CSV parse error fails the load without modifying any table.
    """
    extract = dimension.source.extract
    with cached(
        validate_members(rows, dimension)
    ) as validated_df, warehouse.draft() as draft:
        metadata = {"source_rows": validated_df.count()}
        report_parse_errors(draft, extract, validated_df, strict)
        flagged_df = drop_ragged_rows(validated_df)
        if dimension is not GEOGRAPHY:
            flagged_df = flag_duplicate_keys(flagged_df, extract.key)
        if strict:
            require_empty(
                rejected(flagged_df), f"{dimension.name} cannot take some rows"
            )
        incoming_df = members(flagged_df, dimension)
        keyed_df = _with_stored_keys(draft, dimension, incoming_df)
        dimension_df = (
            finalize_dimension(incoming_df, dimension) if keyed_df is None else keyed_df
        )
        run_concurrently(
            draft.spark,
            lambda: draft.replace(
                dimension_quarantine_table(dimension), rejected(flagged_df)
            ),
            lambda: draft.replace(
                dimension, dimension_df, arranged=keyed_df is None, notes=metadata
            ),
        )
        if keyed_df is None and draft.has_data(FACT):
            rebuild_fact(draft, cluster_by=draft.notes(FACT).get("cluster_by"))


def _with_stored_keys(
    warehouse: Warehouse, dimension: Dimension, incoming_df: DataFrame
) -> DataFrame | None:
    """Build a dimension reusing its surrogate keys; None if not loaded or keys would have gaps."""
    if not is_loaded(warehouse, dimension):
        return None
    natural_key = dimension.natural_key
    surrogate_key = dimension.surrogate_key
    stored_df = (
        warehouse.read(dimension)
        .select(natural_key, surrogate_key)
        .filter(col(surrogate_key) > 0)
    )
    if not stored_df.join(incoming_df, natural_key, "left_anti").isEmpty():
        return None
    joined_df = materialize(incoming_df.join(stored_df, natural_key, "left"))
    keyed_df = assign_surrogate_keys(
        joined_df, surrogate_key, [natural_key], get_max_key(stored_df, surrogate_key)
    )
    return with_unknown_member(keyed_df, dimension)


def is_loaded(warehouse: Warehouse, dimension: Dimension) -> bool:
    """Check whether a dimension has been loaded from its extract since the last warehouse reset."""
    return "source_rows" in warehouse.notes(dimension)


def load_dimension(
    landing: Landing, warehouse: Warehouse, dimension: Dimension, strict: bool = False
) -> None:
    source_df = landing.read(dimension.source.extract, flaws=True)
    replace_dimension(warehouse, dimension, source_df, strict)


def load_dimensions(
    landing: Landing, warehouse: Warehouse, strict: bool = False
) -> None:
    """Load customers, sellers, products and geography, stopping at the first failure."""
    for dimension in SOURCED_DIMENSIONS:
        load_dimension(landing, warehouse, dimension, strict)


def translate_products(landing: Landing, warehouse: Warehouse) -> None:
    """Add English category names to the product dimension, and fill missing names with defaults.

    Keys are preserved, so the fact table needs no rebuild. A load or merge clears the English name.
    """
    stored_df = warehouse.read(PRODUCT, hidden=True).filter(
        col(PRODUCT.surrogate_key) != UNKNOWN_KEY
    )
    translated_df = translate_categories(stored_df, landing.read(CATEGORY_TRANSLATION))
    metadata = warehouse.notes(PRODUCT)
    warehouse.replace(
        PRODUCT, with_unknown_member(translated_df, PRODUCT), notes=metadata
    )


def dimension_report(warehouse: Warehouse) -> DataFrame:
    """Return the source, rejected and stored row counts for each loaded dimension."""

    def get_load_stats(dimension: Dimension) -> DataFrame:
        key = col(dimension.surrogate_key)
        rejected_count_df = warehouse.read(dimension_quarantine_table(dimension)).agg(
            count("*")
        )
        stats_df = warehouse.read(dimension).agg(
            count_if(key != UNKNOWN_KEY).alias("members"), F.max(key).alias("max_key")
        )
        return stats_df.select(
            lit(dimension.name).alias("table_name"),
            lit(warehouse.notes(dimension)["source_rows"])
            .cast("long")
            .alias("source_rows"),
            rejected_count_df.scalar().alias("rejected_rows"),
            "*",
        )

    return union_all(map(get_load_stats, SOURCED_DIMENSIONS))
