"""Tests for reading CSV extracts, storing tables, and writing to a database."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, raise_error, spark_partition_id

from tallymart.jobs.dimensions import load_dimension
from tallymart.jobs.staging import stage
from tallymart.operators.constraints import ConstraintViolation
from tallymart.schema import extracts, tables
from tallymart.schema.tables import Partition, Table
from tallymart.session import TUNING, materialize, materialized
from tallymart.sources.csv import write_csv
from tallymart.sources.files import Folder, Journal
from tallymart.sources.landing import Landing
from tallymart.sources.warehouse import MAX_PATCHES, Warehouse
from tests.support import collect_sorted_rows, settings

SELLER_HEADER = ",".join(extracts.SELLERS.columns)

NUMBERS = Table(
    "demo",
    "numbers",
    {"id": "bigint", "value": "int"},
    key=("id",),
    partition=Partition("tens", lambda: expr("value div 10")),
)


@pytest.fixture
def read_csv(spark, tmp_path):
    def read(extract, content):
        (tmp_path / "any name.csv").write_bytes(content.encode())
        landing = Landing(
            spark, str(tmp_path), {extract.name: str(tmp_path / "any name.csv")}
        )
        return landing.read(extract)

    return read


@pytest.fixture
def numbers(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id long, value int"
    ).coalesce(1)


@pytest.mark.parametrize("extract", extracts.ALL, ids=lambda extract: extract.name)
def test_csv_round_trip_preserves_types_and_rows(spark, odd, tmp_path, extract):
    write_csv(
        spark.read.parquet(f"{odd}/{extract.name}.parquet"),
        f"{tmp_path}/{extract.name}.csv",
    )
    csv_df, parquet_df = (Landing(spark, str(f)).read(extract) for f in (tmp_path, odd))
    assert csv_df.dtypes == parquet_df.dtypes
    assert sorted(map(repr, csv_df.collect())) == sorted(
        map(repr, parquet_df.collect())
    )


@pytest.mark.parametrize("city", ['a ""b"", c\\', "line\r\nbreak"])
def test_csv_read_handles_bom_crlf_and_no_trailing_newline(read_csv, city):
    content = f'﻿{SELLER_HEADER}\r\n s1 ,01037,"{city}"," SP "\r\n#s2,"",NULL,'
    assert collect_sorted_rows(read_csv(extracts.SELLERS, content)) == [
        ("#s2", None, "NULL", None),
        ("s1", "01037", city.replace('""', '"'), "SP"),
    ]


def test_large_csv_is_split_unless_it_has_multiline_values(spark, read_csv):
    content = SELLER_HEADER + "".join(f'\ns{n},1037,"a, ""b""",SP' for n in range(2000))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8192}):
        for suffix, is_split in (("", True), ('\nlast,1037,"padded\n",SP', False)):
            sellers_df = read_csv(extracts.SELLERS, content + suffix)
            assert sellers_df.filter("seller_state = 'SP'").count() == 2000 + bool(
                suffix
            )
            assert (
                sellers_df.select(spark_partition_id()).distinct().count() > 1
            ) == is_split


def test_multiline_value_disables_splitting_only_for_its_file(spark, tmp_path):
    (folder := tmp_path / "raw_sellers.csv").mkdir()
    for name, suffix in (("plain [1]", ""), ("odd %20", '\nlast,1037,"two\nlines",SP')):
        rows = "".join(f"\n{n},1037,{name},SP" for n in range(2000))
        (folder / f"{name}.csv").write_text(SELLER_HEADER + rows + suffix)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8192}):
        sellers_df = Landing(spark, str(tmp_path)).read(extracts.SELLERS)
        counts = (
            sellers_df.groupBy("seller_city", spark_partition_id()).count().collect()
        )
    partition_sizes = {
        city: [row[2] for row in counts if row[0] == city] for city, *_ in counts
    }
    assert (partition_sizes["odd %20"], partition_sizes["two\nlines"]) == ([2000], [1])
    assert (
        len(partition_sizes["plain [1]"]) > 1
        and sum(partition_sizes["plain [1]"]) == 2000
    )


def test_stream_splits_large_csv_in_single_line_mode(spark, tmp_path):
    rows = "".join(f"\ns{n},1037,rio,SP" for n in range(2000))
    (tmp_path / "raw_sellers.csv").write_text(SELLER_HEADER + rows)
    sizes = []

    def record_partition_sizes(batch_df, _):
        sizes.extend(
            row[1] for row in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8192}):
        sellers_df = Landing(spark, str(tmp_path), one_line=True).stream(
            extracts.SELLERS
        )
        writer = sellers_df.writeStream.foreachBatch(record_partition_sizes).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert len(sizes) > 1 and sum(sizes) == 2000


@pytest.mark.parametrize("task_bytes", [2048, 1 << 27])
def test_zip_prefix_uses_city_from_first_file(
    spark, tmp_path, new_warehouse, task_bytes
):
    header = ",".join(f.name for f in extracts.GEOLOCATION.fields if not f.optional)
    (folder := tmp_path / "raw_geolocation.csv").mkdir()
    (folder / "1.csv").write_text(
        header + "\n9,1,1,other,SP" * 500 + "\n7,1,1,first,SP"
    )
    (folder / "2.csv").write_text(header + "\n7,1,1,second,RJ" * 900)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": task_bytes}):
        load_dimension(Landing(spark, str(tmp_path)), new_warehouse, tables.GEOGRAPHY)
    rows = collect_sorted_rows(
        new_warehouse.read(tables.GEOGRAPHY), "zip_code_prefix", "city", "state"
    )
    assert rows[1:] == [("7", "first", "SP"), ("9", "other", "SP")]


def test_missing_geolocation_line_numbers_are_assigned_in_file_order(spark, read_csv):
    header = ",".join(f.name for f in extracts.GEOLOCATION.fields if not f.optional)
    content = header + "".join(f"\n01037,{n},-46.5,city,SP" for n in range(2000))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8192}):
        numbered_df = read_csv(extracts.GEOLOCATION, content)
        points = collect_sorted_rows(numbered_df, "geolocation_line", "geolocation_lat")
    assert [latitude for _, latitude in points] == list(range(2000))
    assert len({line for line, _ in points}) == 2000


@pytest.mark.parametrize(
    "content", ["a,b,c,d\n1,2,3,4", f"{SELLER_HEADER}\ns1,1037,a,SP,extra"]
)
def test_csv_read_fails_on_wrong_header_or_field_count(read_csv, content):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(extracts.SELLERS, content).collect()


@pytest.mark.parametrize(("stored", "files"), [(1000, 2), (10, 1)])
def test_patch_limit_triggers_patch_merge_or_full_compaction(
    new_warehouse, numbers, stored, files
):
    expected = dict.fromkeys(range(stored), 0)
    new_warehouse.replace(NUMBERS, numbers(*expected.items()))
    for step in range(MAX_PATCHES):
        new_warehouse.upsert(
            NUMBERS, numbers((step % 5, step % 10)), numbers((step % 3, 0))
        )
        expected.pop(step % 3, None)
        expected[step % 5] = step % 10
    assert collect_sorted_rows(new_warehouse.read(NUMBERS)) == sorted(expected.items())
    assert len(new_warehouse.read(NUMBERS).inputFiles()) == files


def test_landing_zone_does_not_modify_session_tuning(spark, odd):
    session = spark.newSession()
    modifiable_keys = [key for key in TUNING if session.conf.isModifiable(key)]
    for key in modifiable_keys:
        session.conf.unset(key)
    Landing(session, odd)
    assert [session.conf.get(key, None) for key in modifiable_keys] == [None] * 3


def test_failed_write_or_audit_leaves_table_unchanged(new_warehouse, numbers):
    def fail_audit(df):
        raise ValueError(f"{df.count()} rows")

    new_warehouse.replace(NUMBERS, numbers((1, 5)))
    with pytest.raises(Exception, match="disk full"):
        new_warehouse.replace(
            NUMBERS, numbers((2, 6)).withColumn("id", raise_error("disk full"))
        )
    with pytest.raises(ValueError, match="2 rows"):
        new_warehouse.append(NUMBERS, numbers((2, 6)), audit=fail_audit)
    assert collect_sorted_rows(new_warehouse.read(NUMBERS)) == [(1, 5)]


def test_append_new_is_idempotent_and_supports_compaction(new_warehouse, numbers):
    for batch in ([(1, 5), (None, 6)], [(1, 5), (None, 6), (2, 7)], [(2, 7)]):
        new_warehouse.append_new(NUMBERS, numbers(*batch))
    assert len(new_warehouse.read(NUMBERS).inputFiles()) == 2
    new_warehouse.compact(NUMBERS)
    assert len(new_warehouse.read(NUMBERS).inputFiles()) == 1
    assert collect_sorted_rows(new_warehouse.read(NUMBERS)) == [
        (None, 6),
        (1, 5),
        (2, 7),
    ]


def test_catalog_table_reflects_only_its_own_warehouse(
    spark, new_warehouse, numbers, tmp_path
):
    new_warehouse.clear(NUMBERS)
    new_warehouse.register(NUMBERS)
    assert spark.table("demo.numbers").isEmpty()
    new_warehouse.replace(NUMBERS, numbers((1, 5), (2, 15)))
    new_warehouse.upsert(NUMBERS, numbers((2, 16)))
    Warehouse(spark, str(tmp_path / "other")).replace(NUMBERS, numbers((9, 9)))
    assert collect_sorted_rows(spark.table("demo.numbers")) == [(1, 5, 0), (2, 16, 1)]


def test_catalog_table_uses_single_scan_after_multiple_appends(
    spark, new_warehouse, numbers, capsys
):
    for row_id in range(3):
        new_warehouse.append(NUMBERS, numbers((row_id, 5)))
    new_warehouse.register(NUMBERS)
    spark.table("demo.numbers").explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert spark.table("demo.numbers").count() == 3


def test_journal_returns_latest_record_and_rejects_duplicate_version(spark, tmp_path):
    journal = Journal(Folder(spark, str(tmp_path / "journal")))
    assert journal.latest() == (0, {})
    for version in range(1, 19):
        journal.add(version, {"é": version})
        assert journal.latest() == (version, {"é": version})
    with pytest.raises(FileExistsError):
        journal.add(18, {})


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(path.startswith(checkpoint_uri) for path in files)


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        files = [Path(path.removeprefix("file://")) for path in df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
