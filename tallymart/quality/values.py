"""Checks for missing, malformed, oversized and out-of-domain values in the extracts."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    inline,
    length,
    lit,
    regexp_extract,
    struct,
    when,
)

from tallymart.functions.text import clean_text, parse
from tallymart.operators.joins import union_all
from tallymart.plans.dimensions import build_code_dimension
from tallymart.schema import extracts
from tallymart.schema.extracts import Extract, Field
from tallymart.schema.tables import ORDER_STATUS, PAYMENT_TYPE, UNKNOWN_KEY, Dimension
from tallymart.sources.landing import Landing


def check_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and blank values per extract column. A required column fails if it has any."""
    landing = Landing(spark, folder)

    def count_missing(extract: Extract) -> DataFrame:
        stats_sql = ", ".join(
            f"struct('{f.name}' AS column_name, count(*) AS row_count,"
            f" count(*) - count({f.name}) AS missing, {f.required} AS required)"
            for f in extract.fields
        )
        counts = landing.read(extract).selectExpr(f"array({stats_sql}) AS columns")
        return counts.select(lit(extract.name).alias("table_name"), inline("columns"))

    counts = union_all(map(count_missing, extracts.TRANSACTIONS + extracts.MASTER_DATA))
    return counts.withColumn("passed", ~col("required") | (col("missing") == 0))


def count_malformed_values(
    df: DataFrame, extract: Extract, columns: Collection[str] | None = None
) -> DataFrame:
    """Count occurrences of each unparseable value in ``columns`` (default: all typed columns)."""
    fields = [
        f for f in extract.fields if f.holds and (columns is None or f.name in columns)
    ]
    malformed = {
        f.name: when(parse(f.name, f.holds).isNull(), clean_text(f.name))
        for f in fields
    }
    return (
        df.select(*[value.alias(name) for name, value in malformed.items()])
        .filter(coalesce(*malformed).isNotNull())
        .unpivot([], list(malformed), "column_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy(lit(extract.name).alias("table_name"), "column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def check_value_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Return transaction values that fail to parse as the expected integer, amount or timestamp."""
    read_extract = Landing(spark, folder).read_for_parsing
    return union_all(
        count_malformed_values(read_extract(extract), extract)
        for extract in extracts.TRANSACTIONS
    )


def check_value_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return values that exceed their column's maximum length or number of integer digits."""
    landing = Landing(spark, folder)

    def find_violations(extract: Extract) -> DataFrame:
        violation_exprs = [
            _describe_limit_violation(f)
            for f in extract.fields
            if f.max_length or f.max_digits
        ]
        return (
            landing.read(extract)
            .filter(
                reduce(operator.or_, (expr.isNotNull() for expr in violation_exprs))
            )
            .select(
                lit(extract.name).alias("table_name"),
                concat_ws("/", *extract.key).alias("row_key"),
                inline(array_compact(array(*violation_exprs))),
            )
        )

    violations = union_all(
        map(find_violations, (extracts.ORDER_ITEMS, *extracts.MASTER_DATA))
    )
    return violations.select(
        "table_name", "column_name", "row_key", "actual_size", "max_size"
    )


def _describe_limit_violation(field: Field) -> Column:
    """Return a violation struct if the value exceeds the field's size limit, otherwise null."""
    limit = field.max_length or field.max_digits
    if field.type == "double":
        magnitude = F.abs(field.name)
        integer_part = format_string("%.0f", magnitude - magnitude % 1)
        size = when(magnitude < float("inf"), length(integer_part))
        exceeds_limit = magnitude >= 10**limit
    else:
        integer_part = regexp_extract(field.name, r"^-?([0-9]+)(?:[.][0-9]+)?\z", 1)
        size = length(field.name if field.max_length else integer_part)
        exceeds_limit = (length(field.name) > limit) & (size > limit)
    violation = struct(
        lit(field.name).alias("column_name"),
        size.alias("actual_size"),
        lit(limit).alias("max_size"),
    )
    return when(exceeds_limit, violation)


def check_code_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per order status and payment type, and flag the codes the warehouse defines."""
    landing = Landing(spark, folder)

    def union_codes(extract: Extract, col_name: str, dimension: Dimension) -> DataFrame:
        observed_codes = landing.read(extract).selectExpr(col_name, "1", "false")
        known_codes = build_code_dimension(spark, dimension).filter(
            col(dimension.surrogate_key) != UNKNOWN_KEY
        )
        all_codes = observed_codes.union(
            known_codes.selectExpr(dimension.natural_key, "0", "true")
        )
        return all_codes.toDF("code", "uses", "listed").withColumn(
            "column_name", lit(col_name)
        )

    return (
        union_codes(extracts.ORDERS, "order_status", ORDER_STATUS)
        .union(union_codes(extracts.ORDER_PAYMENTS, "payment_type", PAYMENT_TYPE))
        .groupBy("column_name", "code")
        .agg(F.sum("uses").alias("row_count"), bool_or("listed").alias("listed"))
    )
