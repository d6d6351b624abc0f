"""Test physical plan properties that cannot be verified from results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, xxhash64

from tallymart import reports
from tallymart.operators.joins import join_summary
from tallymart.plans.fact import build_fact_candidates
from tallymart.plans.marketplace import open_marketplace
from tallymart.schema import extracts
from tallymart.schema.tables import FACT
from tallymart.session import apply_defaults
from tests.odd_rows import make_order
from tests.support import settings, write_extracts, write_rows

# Simulate terabyte-scale plans on a few megabytes: no automatic broadcasts or partition coalescing.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 48,
    "spark.sql.files.minPartitionNum": 12,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def largest_task_share(df) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    hashed_df = df.select(
        spark_partition_id().alias("task"), xxhash64("*").alias("row")
    )
    sizes = [
        row[1]
        for row in hashed_df.groupBy("task").agg(count("*"), F.max("row")).collect()
    ]
    return max(sizes) / sum(sizes)


def test_view_on_extracts_prunes_review_text_and_price_columns(spark, odd, plan_of):
    plan = plan_of(reports.review_vs_delivery(spark, odd))
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(schemas) == 3
    assert {"order_id:string", "order_id:string,review_score:string"} <= set(schemas)


def test_top_products_applies_window_group_limit_before_shuffle(spark, odd, plan_of):
    with settings(spark, LARGE_SCALE_CONF):
        assert "row_number(), 5, Partial" in plan_of(
            reports.top_products_per_category(spark, odd)
        )


def test_join_summary_splits_skewed_key_unlike_plain_join(spark):
    apply_defaults(spark)
    ids_df = spark.range(150000, numPartitions=12)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS content"
    )
    counts_df = skewed_df.groupBy("key").count()
    with settings(spark, LARGE_SCALE_CONF):
        assert largest_task_share(skewed_df.join(counts_df, "key")) > 0.33
        assert largest_task_share(join_summary(skewed_df, counts_df, ["key"])) < 0.1


def test_fact_build_uses_skew_joins_for_order_product_and_seller(
    spark, tmp_path, plan_of
):
    def make_skewed_key(index, prefix, run_length):
        return f"{prefix}{0 if index // run_length % 3 == 0 else index % 5000}"

    ids = range(5000)
    rows_by_extract = {
        extracts.ORDERS: [make_order(f"o{n}", "2018-01-01 10:00:00") for n in ids],
        extracts.ORDER_PAYMENTS: [(f"o{n}", "1", "boleto", "1", "10") for n in ids],
        extracts.PRODUCTS: [(f"p{n}",) for n in ids],
        extracts.SELLERS: [(f"s{n}",) for n in ids],
    }
    folder = write_extracts(tmp_path, rows_by_extract)
    for part in range(12):
        indices = range(part * 10000, (part + 1) * 10000)
        items = [
            (
                make_skewed_key(n, "o", 1),
                str(n + 1),
                make_skewed_key(n, "p", 3),
                make_skewed_key(n, "s", 9),
                None,
                str(n),
            )
            for n in indices
        ]
        path = tmp_path / f"raw_order_items.parquet/{part}.parquet"
        write_rows(path, extracts.ORDER_ITEMS, items)

    market = open_marketplace(spark, folder)
    with settings(spark, LARGE_SCALE_CONF):
        sources = market.items(), market.orders(), market.payments(), market.reviews()
        candidates_df = build_fact_candidates(*sources, market.dimension)
        summary_df = candidates_df.agg(count("*"), F.max(xxhash64("*")))
        assert summary_df.collect()[0][0] == 120000
        assert (
            plan_of(summary_df).partition("== Initial Plan ==")[0].count("(skew=true)")
            >= 3
        )
