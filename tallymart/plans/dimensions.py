"""Transformations that build the seven dimension tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    dayofmonth,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    month,
    quarter,
    rint,
    when,
    year,
)

from tallymart.functions.dates import (
    CALENDAR_YEARS,
    date_key,
    is_weekend,
    month_name,
    weekday_name,
)
from tallymart.operators.changes import latest_changes
from tallymart.operators.constraints import filter_valid_rows, flag_violations
from tallymart.operators.keys import number_rows
from tallymart.schema.extracts import Extract
from tallymart.schema.tables import (
    CALENDAR,
    CODE_LISTS,
    GEOGRAPHY,
    PRODUCT,
    UNKNOWN_KEY,
    Dimension,
    MemberSource,
)
from tallymart.sources.literals import literal_rows

FIRST_DAY = date(CALENDAR_YEARS[0], 1, 1)
LAST_DAY = date(CALENDAR_YEARS[-1], 12, 31)


def build_date_dimension(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension from ``start`` to ``end`` inclusive, keyed by ``yyyyMMdd``."""
    date_col = CALENDAR.natural_key
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    dates = offsets.select(date_add(lit(start), col("id").cast("int")).alias(date_col))
    calendar_df = dates.select(
        date_key(date_col).alias("sk_data"),
        date_col,
        dayofmonth(date_col).alias("dia"),
        month(date_col).alias("mes"),
        year(date_col).alias("ano"),
        quarter(date_col).alias("trimestre"),
        weekday_name(date_col).alias("dia_semana"),
        month_name(date_col).alias("nome_mes"),
        is_weekend(date_col).alias("flag_fim_semana"),
    )
    return with_unknown_member(calendar_df, CALENDAR)


def build_code_dimension(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Build the order status or payment type dimension from its code list."""
    entries = enumerate(CODE_LISTS[dimension].items(), start=1)
    codes = literal_rows(
        spark, [(key, *entry) for key, entry in entries], dimension.columns
    )
    return with_unknown_member(codes, dimension)


def build_static_dimension(spark: SparkSession, dimension: Dimension) -> DataFrame:
    """Build the date dimension or a code dimension. These are fixed-size and safe to broadcast."""
    return (
        build_date_dimension(spark)
        if dimension is CALENDAR
        else build_code_dimension(spark, dimension)
    ).coalesce(1)


def size_rules(extract: Extract) -> dict[str, Column]:
    """Return rules that flag source values too long or too large for the warehouse columns."""
    rules = {}
    for field in extract.fields:
        if field.max_length:
            rules[f"{field.name}_too_long"] = expr(
                f"length({field.name}) > {field.max_length}"
            )
        elif field.max_digits and field.type == "double":
            # Spark treats NaN as greater than any number, so this also flags NaN.
            rules[f"{field.name}_too_large"] = expr(
                f"abs({field.name}) >= 1e{field.max_digits}"
            )
    return rules


def validate_members(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Flag extract rows with oversized values, a null id, or the unknown member's reserved id."""
    return _validate_source_rows(df, dimension, dimension.source)


def validate_changes(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Filter the change feed to this dimension's rows and apply the member validation rules."""
    return _validate_source_rows(
        changes.filter(dimension.feed.where), dimension, dimension.feed
    )


def _validate_source_rows(
    df: DataFrame, dimension: Dimension, source: MemberSource
) -> DataFrame:
    id_col = source.columns[dimension.natural_key]
    id_rules = {
        f"{id_col}_missing": isnull(id_col),
        f"{id_col}_reserved": col(id_col) == dimension.unknown[dimension.natural_key],
    }
    return flag_violations(df, {**id_rules, **size_rules(source.extract)})


def select_valid_members(
    flagged_df: DataFrame, source: MemberSource, *extra_columns: str
) -> DataFrame:
    """Select the valid rows and rename their source columns to match the dimension."""
    aliases = [f"{old} AS {new}" for new, old in source.columns.items()]
    return filter_valid_rows(flagged_df).selectExpr(*aliases, *extra_columns)


def members(flagged_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Build dimension members from validated extract rows, without assigning surrogate keys."""
    valid_df = select_valid_members(flagged_df, dimension.source)
    return aggregate_postal_areas(valid_df) if dimension is GEOGRAPHY else valid_df


def get_latest_member_changes(flagged_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest valid change feed record for each changed member."""
    changes = select_valid_members(
        flagged_df, dimension.feed, "changed_at", "update_id"
    )
    return latest_changes(changes, dimension.natural_key)


def aggregate_postal_areas(points: DataFrame) -> DataFrame:
    """Aggregate points by postal prefix: mean coordinates and first non-null city and state."""

    def first_non_null(name: str) -> Column:
        return min_by(name, when(isnotnull(name), col("line"))).alias(name)

    def mean_coordinate(name: str) -> Column:
        # Scale to whole numbers so the sum is exact and task order cannot affect rounding.
        scaled_mean = F.round(avg(rint(col(name) * 1e10)))
        return (scaled_mean / 1e10).try_cast(GEOGRAPHY.columns[name]).alias(name)

    return points.groupBy("zip_code_prefix").agg(
        first_non_null("city"),
        first_non_null("state"),
        mean_coordinate("latitude"),
        mean_coordinate("longitude"),
    )


def finalize_dimension(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Assign surrogate keys starting at 1 and add the unknown member."""
    keyed_df = number_rows(members_df, dimension.surrogate_key, dimension.key)
    return with_unknown_member(keyed_df, dimension)


def unknown_member(spark: SparkSession, dimension: Dimension) -> DataFrame:
    values = {dimension.surrogate_key: UNKNOWN_KEY, **dimension.unknown}
    member = [values.get(name) for name in dimension.columns]
    return literal_rows(spark, [member], dimension.columns)


def with_unknown_member(df: DataFrame, dimension: Dimension) -> DataFrame:
    return unknown_member(df.sparkSession, dimension).unionByName(
        df, allowMissingColumns=True
    )


def translate_categories(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Add English category names and fill null names with the unknown member's values."""
    lookup_df = translations.selectExpr(
        "product_category_name AS category_name",
        "product_category_name_english AS category_name_english",
    )
    translated = products.drop("category_name_english").join(
        lookup_df, "category_name", "left"
    )
    return translated.fillna(
        {name: PRODUCT.unknown[name] for name in lookup_df.columns}
    )


def with_double_coordinates(geography: DataFrame) -> DataFrame:
    """Cast the stored decimal coordinates to double."""
    return geography.withColumns(
        {c: col(c).cast("double") for c in ("latitude", "longitude")}
    )
