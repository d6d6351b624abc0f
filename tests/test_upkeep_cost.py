"""Test that load and refresh optimizations skip unnecessary work without changing results."""

import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallymart import streaming
from tallymart.functions.money import pro_rata
from tallymart.jobs import fact, incremental
from tallymart.operators import changes, constraints, joins
from tallymart.operators.keys import number_rows
from tallymart.schema.tables import FACT, Partition, Table
from tallymart.session import materialized
from tallymart.sources.files import Folder
from tallymart.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, collect_sorted_rows, settings

JOBS = "tallymart.jobs"
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}
STOCK = Table(
    "dw",
    "stock",
    {"id": "bigint", "shelf": "int", "units": "int"},
    key=("id",),
    partition=Partition("aisle", lambda: col("shelf")),
)


def test_prefilter_keeps_all_matches_without_shuffling(spark):
    df = spark.range(50000, numPartitions=5).withColumn("task", spark_partition_id())
    keys_df = spark.range(0, 50000, 50).selectExpr("int(id) AS id")
    with settings(spark, NO_BROADCAST):
        candidates = collect_sorted_rows(
            joins.prefilter_by_keys(df, keys_df).withColumn("now", spark_partition_id())
        )
        assert joins.prefilter_by_keys(
            df, keys_df, passing=False
        ).count() == 50000 - len(candidates)
    assert (
        set(range(0, 50000, 50)) <= {row[0] for row in candidates}
        and len(candidates) < 1010
    )
    assert all(
        partition_before == partition_after
        for _, partition_before, partition_after in candidates
    )


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_prefiltered_reads_and_version_diffs_apply_all_patches(
    spark, new_warehouse, monkeypatch, words
):
    def make_stock(start, end, shelf, units):
        return spark.range(start, end).selectExpr(
            "id", f"{shelf} AS shelf", f"{units} AS units"
        )

    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    new_warehouse.replace(STOCK, make_stock(0, 400, 1, 0))
    new_warehouse.upsert(STOCK, make_stock(390, 400, 1, 9))
    old_version = new_warehouse.version(STOCK)
    old_df = new_warehouse.read(STOCK)
    new_warehouse.upsert(
        STOCK, make_stock(0, 100, 2, 1), removing=make_stock(0, 150, 1, 0)
    )
    new_warehouse.upsert(
        STOCK, make_stock(50, 120, 2, 2).union(make_stock(400, 420, 1, 3))
    )
    new_warehouse.upsert(
        STOCK, make_stock(400, 405, 1, 4), removing=make_stock(410, 420, 1, 3)
    )

    old_units, new_units = (
        dict(collect_sorted_rows(df, "id", "units"))
        for df in (old_df, new_warehouse.read(STOCK))
    )
    for column, value in (("id", 60), ("units", 0)):
        prefiltered_df = new_warehouse.read(
            STOCK, near=spark.sql(f"SELECT {value} AS {column}")
        )
        matches = {row for row in new_units.items() if row[column == "units"] == value}
        assert (
            matches
            <= set(collect_sorted_rows(prefiltered_df, "id", "units"))
            <= set(new_units.items())
        )
    expected = [
        (key, old_units.get(key), new_units.get(key))
        for key in sorted(old_units | new_units)
    ]
    uncompacted_diff_df = new_warehouse.compare(STOCK, old_version, ["units"])
    new_warehouse.compact(STOCK)
    for diff_df in (
        uncompacted_diff_df,
        new_warehouse.compare(STOCK, old_version, ["units"]),
    ):
        assert (
            collect_sorted_rows(diff_df, "id", "before.units", "after.units")
            == expected
        )


def test_refresh_is_correct_with_saturated_prefilters(spark, sample, monkeypatch):
    monkeypatch.setattr(joins, "SIEVE_WORDS", 1)
    assert_matches_sql(
        incremental.refreshed_sales(spark, sample), sample, JOBS, "refreshed_sales"
    )


def test_stream_skips_change_detection_for_new_facts(spark, odd, monkeypatch):
    compared_counts = []

    def spy_differences(old, new):
        compared_counts.append(new.count())
        return changes.differences(old, new)

    monkeypatch.setattr(fact, "differences", spy_differences)
    result_df = streaming.stream_fact_upsert(spark, odd)
    assert_matches_sql(result_df, odd, "tallymart.streaming", "stream_fact_upsert")
    assert sum(compared_counts) == 0


def test_deduplication_compares_full_rows_only_when_hashes_match(spark):
    unique_df = spark.range(100)
    assert constraints.drop_duplicate_rows(unique_df) is unique_df
    assert collect_sorted_rows(
        constraints.drop_duplicate_rows(unique_df.union(unique_df))
    ) == collect_sorted_rows(unique_df)
    # Hashing skips nulls, so these two distinct rows produce a hash collision.
    colliding_df = spark.sql("VALUES ('a', NULL), (NULL, 'a') AS pairs(x, y)")
    assert constraints.drop_duplicate_rows(colliding_df).count() == 2
    flagged_df = constraints.flag_duplicate_keys(
        constraints.flag_violations(colliding_df, {}), ["x", "y"]
    )
    assert constraints.filter_valid_rows(flagged_df).count() == 2


def test_has_orphans_detects_single_gap_in_parent_keys(spark):
    parents = {
        "a": spark.range(-1, 200).filter("id NOT IN (0, 63)"),
        "b": spark.range(64),
    }
    for key, is_orphan in {
        -1: False,
        127: False,
        "NULL": False,
        63: True,
        -65: True,
    }.items():
        child_df = spark.sql(f"SELECT int({key}) AS a, 63L AS b")
        assert constraints.has_orphans(child_df, parents) == is_orphan


def test_pro_rata_is_exact_for_small_and_large_amounts(spark):
    amounts = list(
        map(Decimal, ["0.01", "-0.02", "0.05", "9999999.99", "-9999999.99", "1e7"])
    )
    cases = sorted(product(amounts, repeat=3))
    df = spark.createDataFrame(
        cases, "a decimal(20,2), w decimal(10,2), s decimal(20,2)"
    )
    shares = [(a * w / s).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, w, s in cases]
    actual = [
        row[3]
        for row in collect_sorted_rows(df.withColumn("share", pro_rata("a", "w", "s")))
    ]
    assert actual == [share if abs(share) < 10**8 else None for share in shares]


def test_warehouse_enables_shuffled_hash_joins_unless_overridden(spark, tmp_path):
    key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    with settings(spark, {key: "0"}):
        Warehouse(spark, str(tmp_path))
        assert spark.conf.get(key) == "0"
        spark.conf.unset(key)
        Warehouse(spark, str(tmp_path))
        assert spark.conf.get(key) == "64m"


@pytest.fixture
def shuffle_keys(capsys):
    def get_shuffle_keys(df):
        df.explain()
        return set(
            re.findall(r"Exchange hashpartitioning\((\w+)#", capsys.readouterr().out)
        )

    return get_shuffle_keys


def test_read_where_evaluates_predicate_on_patched_values(spark, new_warehouse):
    stock_df = spark.range(6).selectExpr("id", "1 AS shelf", "int(id % 2) AS units")
    new_warehouse.replace(STOCK, stock_df)
    updates_df = stock_df.filter("id < 2").withColumn("units", 1 - col("units"))
    new_warehouse.upsert(
        STOCK, updates_df, removing=stock_df.filter("id = 2").drop("units")
    )
    assert collect_sorted_rows(
        new_warehouse.read_where(STOCK, col("units") == 0), "id"
    ) == [(1,), (4,)]


def test_materialized_files_are_compressed(spark):
    ids_df = spark.range(50000, numPartitions=1).selectExpr("md5(string(id)) AS id")
    with materialized(ids_df) as materialized_df:
        [(_, size, _)] = Folder(spark, materialized_df.inputFiles()[0]).data_files()
    assert size < 0.7 * 32 * 50000


def test_has_orphans_groups_only_keys_outside_contiguous_range(spark, monkeypatch):
    original_as_words = constraints._as_words
    grouped_counts = []

    def spy_as_words(keys_df):
        grouped_counts.append(keys_df.dropna().count())
        return original_as_words(keys_df)

    monkeypatch.setattr(constraints, "_as_words", spy_as_words)
    parent_df = spark.range(-1, 201).filter("id != 0")
    assert not constraints.has_orphans(parent_df, {"id": parent_df})
    assert grouped_counts == [201, 1]
    for key in (-2, 0, 201):
        assert constraints.has_orphans(spark.range(key, key + 1), {"id": parent_df})
    # A duplicate or zero key must not mask a gap in the parent key range.
    assert constraints.has_orphans(
        spark.range(2, 3), {"id": spark.sql("VALUES 0, 1, 1, 3")}
    )


def test_number_rows_caps_task_size_and_uses_full_waves_without_changing_output(
    spark, monkeypatch
):
    def collect_numbered_rows(shuffle_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": shuffle_partitions}):
            df = number_rows(spark.range(29000), "number", ["id"])
            return collect_sorted_rows(df.withColumn("task", spark_partition_id()))

    baseline_rows = collect_numbered_rows(1)
    monkeypatch.setattr("tallymart.operators.keys._MAX_ROWS_PER_TASK", 12000)
    partitioned_rows = collect_numbered_rows(2)
    sizes = Counter(partition_id for *_, partition_id in partitioned_rows)
    assert max(sizes.values()) <= 12000
    assert len(sizes) % min(2, spark.sparkContext.defaultParallelism) == 0
    assert [row[:2] for row in partitioned_rows] == [row[:2] for row in baseline_rows]
