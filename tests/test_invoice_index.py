"""Tests that the index detects invoices stored by any writer without rescanning history."""

import os
import shutil
from pathlib import Path

import pytest

from tankbook import schemas
from tankbook.plans import ingest
from tankbook.sources.scratch import materialize
from tankbook.sources.warehouse import Warehouse
from tests.builders import (
    add_file,
    file,
    create_appendable_sources,
    invoice,
    purchase,
    registry_entry,
    sale,
)
from tests.comparing import values
from tests.faults import stopped_after, stopped_at, unreadable
from tests.settings import LARGE_DATA_CONF, configured


class AppendableSources:
    """Source tables with registry and fact directories that an external writer appends to."""

    def __init__(self, warehouse, folder):
        self.warehouse = warehouse
        self.books = create_appendable_sources(warehouse.spark, folder)

    def store(self, table, file_name, *rows):
        return add_file(self.books, table, file_name, rows)

    def offer(self, *uuids):
        """Load the given invoices and return a mapping of UUID to its `seen_in` value."""
        file_rows = [file(f"in/sales/{uuid}.xml", invoice(uuid)) for uuid in uuids]
        files_df = self.warehouse.spark.createDataFrame(
            file_rows, schemas.INVOICE_FILES
        )
        result_df = ingest.load_invoices(
            self.warehouse, self.books, ingest.Inbox(files_df.coalesce(1))
        )
        return dict(values(result_df, "uuid", "seen_in"))


@pytest.fixture
def chain(warehouse, tmp_path):
    return AppendableSources(warehouse, tmp_path / "libros año 1")


def list_index_files(warehouse):
    return set(
        Path(warehouse.invoice_index.folder.path).glob("entries/bucket=*/*.parquet")
    )


def read_uuids(spark, path):
    return values(spark.read.parquet(str(path)), "uuid")


def test_indexes_new_facts_without_rereading_old_files(chain, warehouse):
    indexed_files = [
        chain.store("sales", "first", sale("2025-01-01", 1, uuid="A")),
        chain.store("registry", "first", registry_entry("R")),
    ]
    assert chain.offer("A", "N") == {"A": "sales", "N": None}

    chain.store(
        "sales", "100% late", *[sale("2025-01-01", 1, uuid=uuid) for uuid in "BR"]
    )
    backdated_file = chain.store(
        "purchases", "moved", purchase("2025-01-01", 1, uuid="P")
    )
    os.utime(backdated_file, (1, 1))
    with unreadable(*indexed_files):
        seen_in = chain.offer("A", "B", "b", "N", "P", "R")
    expected_tables = ["sales", "sales", None, "registry", "purchases", "registry"]
    assert seen_in == dict(zip("ABbNPR", expected_tables))
    assert values(warehouse.sales.read(), "uuid") == ["N", "b"]


def test_index_reflects_overwritten_and_deleted_files(chain):
    chain.store("sales", "kept", sale("2025-01-01", 1, uuid="A"))
    cancelled_file = chain.store("sales", "cancelled", sale("2025-01-01", 1, uuid="C"))
    assert chain.offer("A", "C") == {"A": "sales", "C": "sales"}

    chain.store("sales", "kept", sale("2025-01-01", 1, uuid="B"))
    cancelled_file.unlink()
    assert chain.offer("A", "B", "C") == {"A": None, "B": "sales", "C": None}


def test_detects_unregistered_invoice_appended_to_warehouse(chain, warehouse, books_of):
    chain.offer("A")
    warehouse.purchases.append(
        books_of(purchases=[purchase("2025-01-01", 1, uuid="B")]).purchases
    )
    assert chain.offer("B") == {"B": "purchases"}


def test_non_file_source_is_scanned_on_every_load(chain, books_of):
    for uuid in "AB":
        sales_df = books_of(sales=[sale("2025-01-01", 1, uuid=uuid)]).sales
        chain.books = chain.books.replace(sales=sales_df)
        assert chain.offer(uuid) == {uuid: "sales"}


@pytest.mark.parametrize("stop", [stopped_at, stopped_after])
def test_failure_before_index_checkpoint_loses_no_entries(chain, warehouse, stop):
    chain.store("sales", "first", sale("2025-01-01", 1, uuid="A"))
    with stop(warehouse.invoice_index, "_store"):
        chain.offer("A", "B")
    assert chain.offer("A", "B") == {"A": "sales", "B": None}


def test_deleted_index_is_rebuilt(chain, warehouse):
    chain.store("sales", "first", sale("2025-01-01", 1, uuid="A"))
    chain.offer("B")
    shutil.rmtree(warehouse.invoice_index.folder.path)
    assert chain.offer("A", "B") == {"A": "sales", "B": "registry"}


def test_compaction_preserves_lookups_and_writes_one_file_per_bucket(chain, warehouse):
    index = warehouse.invoice_index
    duplicate_rows = [sale("2025-01-01", 1, uuid="A")] * 2
    assert index.compact() == 0
    retained_file = chain.store("sales", "kept", *duplicate_rows)
    cancelled_file = chain.store("sales", "cancelled", sale("2025-01-01", 1, uuid="C"))
    chain.offer(*"NOPQRS")
    cancelled_file.unlink()
    chain.offer()

    with stopped_after(index, "_store"):
        ingest.compact_index(warehouse)
    assert warehouse.superseded_folders() == []
    with unreadable(retained_file):
        ingest.compact_index(warehouse)
    successful_runs_df = warehouse.run_log.read().filter(
        "process = 'index compaction' AND error_count = 0"
    )
    assert values(successful_runs_df, "row_count") == [1 + 2 * len("NOPQRS")]

    index_dir = Path(index.folder.path)
    assert warehouse.superseded_folders() == [
        str(index_dir / "entries"),
        str(index_dir / "entries-1"),
    ]
    buckets = [path.parent for path in index_dir.glob("entries-2/*/*.parquet")]
    assert len(buckets) == len(set(buckets))
    with unreadable(
        retained_file,
        *list_index_files(warehouse),
        *index_dir.glob("entries-1/*/*.parquet"),
    ):
        assert chain.offer("A", "C", "N") == {"A": "sales", "C": None, "N": "registry"}
        assert chain.offer("C") == {"C": "registry"}


def test_small_load_prunes_unrelated_buckets(spark, chain, warehouse):
    chain.store(
        "registry", "all", *[registry_entry(f"invoice-{n}") for n in range(500)]
    )
    chain.offer()
    matching_files = [
        p for p in list_index_files(warehouse) if "invoice-7" in read_uuids(spark, p)
    ]
    other_files = list_index_files(warehouse) - set(matching_files)
    assert (len(matching_files), len(other_files)) == (1, 3)

    # The bucket count is fixed on first use, so the new setting is ignored.
    chain.warehouse = Warehouse(spark, warehouse.root.path, invoice_buckets=7)
    with unreadable(*other_files):
        assert chain.offer("invoice-7") == {"invoice-7": "registry"}


def test_small_delivery_keys_are_pushed_down_to_scan(
    spark, warehouse, books_of, capsys
):
    lines = [sale("2025-01-01", 1, uuid=f"invoice-{n}") for n in range(3000)]
    existing_df = books_of(sales=lines).sales
    ingest.append_delivery(warehouse, warehouse.sales, existing_df)
    warehouse.invoice_index.catch_up()

    delivery_df = books_of(sales=[lines[7], lines[7] | {"line_no": 2}]).sales
    entries_df = warehouse.invoice_index.entries_near(materialize(delivery_df, "keys"))
    assert values(entries_df, "uuid", "line_no") == [("invoice-7", 1)]
    entries_df.explain("formatted")
    assert "EqualTo(uuid,invoice-7)" in capsys.readouterr().out

    fact_files = Path(warehouse.sales.folder.path).rglob("*.parquet")
    with unreadable(*fact_files), configured(spark, LARGE_DATA_CONF):
        assert ingest.append_delivery(warehouse, warehouse.sales, delivery_df).rows == 1
        assert ingest.append_delivery(warehouse, warehouse.sales, existing_df).rows == 0


def test_large_delivery_lookup_returns_all_matches_with_few_false_positives(
    warehouse, books_of
):
    lines = [sale("2025-01-01", 1, uuid=f"invoice-{n}") for n in range(6000)]
    warehouse.sales.append(books_of(sales=lines).sales)
    warehouse.invoice_index.catch_up()

    delivery_df = books_of(sales=lines[:1500]).sales
    candidate_uuids = values(warehouse.invoice_index.entries_near(delivery_df), "uuid")
    assert set(candidate_uuids) >= set(values(delivery_df, "uuid"))
    assert len(candidate_uuids) < 1510


def test_delivery_is_deduplicated_against_target_table_only(chain, warehouse, books_of):
    sale_row, purchase_row = (
        build_fact("2025-01-01", 1, uuid="A") for build_fact in (sale, purchase)
    )
    facts = books_of(sales=[sale_row], purchases=[purchase_row])
    chain.store("sales", "given", sale_row)
    chain.offer()
    assert (
        ingest.append_delivery(warehouse, warehouse.purchases, facts.purchases).rows
        == 1
    )
    assert ingest.append_delivery(warehouse, warehouse.sales, facts.sales).rows == 1
