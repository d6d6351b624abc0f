"""End-to-end CLI tests using CSV extracts."""

import pytest

from tallymart.cli import main
from tallymart.schema import extracts
from tallymart.schema.tables import FACT, PRODUCT, SELLER
from tallymart.sources.csv import write_csv


@pytest.fixture(scope="module")
def csv_folder(spark, odd, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    for name in (extract.name for extract in extracts.ALL):
        write_csv(spark.read.parquet(f"{odd}/{name}.parquet"), f"{csv_dir}/{name}.csv")
    return str(csv_dir)


def test_dimension_load_stops_at_first_failed_extract(csv_folder, new_warehouse):
    missing_extract = f"raw_products={csv_folder}/absent.csv"
    assert (
        main(
            [
                "dimensions",
                csv_folder,
                new_warehouse.root.path,
                "--extract",
                missing_extract,
            ]
        )
        == 1
    )
    assert new_warehouse.holds(SELLER) and not new_warehouse.holds(PRODUCT)
    assert main(["fact", new_warehouse.root.path]) == 1


def test_lists_superseded_load_after_streaming_and_compaction(
    csv_folder, new_warehouse, capsys
):
    warehouse_path = new_warehouse.root.path
    assert main(["stream", "review_staging", csv_folder, warehouse_path]) == 0
    assert main(["compact", warehouse_path, "order_reviews"]) == 0
    assert main(["superseded", warehouse_path]) == 0
    (superseded_dir,) = capsys.readouterr().out.split()
    assert superseded_dir.startswith(f"{warehouse_path}/stg/order_reviews/load=")
