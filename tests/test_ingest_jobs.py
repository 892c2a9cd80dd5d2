"""Tests that ingestion stores each invoice once across reruns, failures and folder sweeps."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tankbook.frames import create_literal_df
from tankbook.plans import ingest
from tankbook.sources import inbox
from tankbook.sources.books import Books
from tankbook.sources.inbox import archive
from tests.builders import (
    read_file_tree,
    file,
    folder,
    invoice,
    write_files,
    line,
    read_rows,
    sale,
)
from tests.comparing import assert_same_rows, values
from tests.faults import stopped_at, unreadable
from tests.plain_load import plain_load

# The third file is deliberately corrupted for the tests.
INBOX = [
    file("in/sales/a.xml", invoice("A", line(), line("Hielo"), line())),
    file("in/purchases/b.xml", invoice("B")),
    file("in/sales/broken.xml", b"<cut off \xff"),
    file("in/sales/shop.xml", invoice("C", line("Hielo"))),
]


def assert_inbox_is_stored_once(warehouse):
    assert values(warehouse.sales.read(), "uuid", "line_no") == [("A", 1), ("A", 3)]
    assert values(warehouse.purchases.read(), "uuid") == ["B"]
    assert values(warehouse.registry.read(), "uuid", "line_count") == [
        ("A", 2),
        ("B", 1),
        ("C", 0),
    ]
    assert values(warehouse.quarantine.read(), "content") == [INBOX[2]["content"]]


def read_log_messages(warehouse, process):
    return " ".join(
        values(warehouse.run_log.read().filter(col("process") == process), "message")
    )


def test_load_invoices_is_idempotent(warehouse, books_of):
    sources = books_of(files=INBOX)
    ingest.load_invoices(warehouse, sources)
    rerun_df = ingest.load_invoices(warehouse, sources)

    assert values(rerun_df, "outcome") == [
        "duplicado",
        "duplicado",
        "duplicado",
        "error",
    ]
    assert_inbox_is_stored_once(warehouse)
    log = values(warehouse.run_log.read(), "row_count", "error_count", "status")
    assert log == [(0, 1, "warning"), (3, 1, "warning")]


@pytest.mark.parametrize(
    "table", ["load_journal", "sales", "purchases", "quarantine", "registry"]
)
def test_load_recovers_from_failure_at_any_write(warehouse, books_of, table):
    sources = books_of(files=INBOX)
    with stopped_at(getattr(warehouse, table), "append"):
        ingest.load_invoices(warehouse, sources)
    assert warehouse.registry.read().isEmpty()

    # A journaled load can be recovered without the source files.
    ingest.load_invoices(warehouse, sources if table == "load_journal" else books_of())
    assert_inbox_is_stored_once(warehouse)
    assert ingest.find_unfinished_loads(warehouse) == []


def test_quarantines_each_invalid_version_and_loads_repaired_file(warehouse, books_of):
    attempts = [
        invoice("A", issued="soon"),
        invoice("A", line(quantity="1,5")),
        invoice("A"),
    ]
    for content in attempts:
        ingest.load_invoices(
            warehouse, books_of(files=[file("in/sales/a.xml", content)])
        )
    assert values(warehouse.quarantine.read(), "reason") == ["bad_date", "bad_number"]
    assert values(warehouse.sales.read(), "uuid") == ["A"]


def test_ingest_folders_archives_files_without_data_loss(
    spark, warehouse, awkward_dir, tmp_path
):
    sources = Books(spark, awkward_dir)
    expected = plain_load(awkward_dir)
    root = write_files(tmp_path / "inbox", read_rows(awkward_dir, "files"))
    files_before = read_file_tree(root)
    result_df = ingest.ingest_folders(warehouse, sources, root)

    def get_final_path(row):
        archive_path = f"{row['folder']}/procesados/{row['file_name']}"
        return row["file_path"] if row["outcome"] == "error" else archive_path

    files_after = read_file_tree(root)
    moves = [
        {"final_path": get_final_path(row), "move_error": None} | row
        for row in expected.files
    ]
    assert_same_rows(result_df, moves)
    expected_counts = [
        row | {"archived": row["processed"] + row["duplicates"], "move_failures": 0}
        for row in expected.folder_counts()
    ]
    assert_same_rows(warehouse.sweep_counts.read(), expected_counts)
    assert all(
        files_after[get_final_path(row)] == row["content"] for row in expected.files
    )
    assert sorted(files_after.values()) == sorted(files_before.values())

    # Only failed files remain. Those whose invoice has since been stored are now duplicates.
    stored_uuids = {row["uuid"] for row in expected.registry()}
    remaining_files = [
        row | {"outcome": "duplicado" if row["uuid"] in stored_uuids else "error"}
        for row in expected.with_outcome("error")
    ]
    rerun_df = ingest.ingest_folders(warehouse, sources, f"file:{root}")
    assert_same_rows(rerun_df.drop("final_path", "move_error"), remaining_files)
    assert_same_rows(warehouse.sales.read().drop("loaded_at"), expected.facts("venta"))


def test_files_are_archived_only_after_invoices_are_stored(
    warehouse, books_of, tmp_path
):
    sources = books_of()
    root = write_files(tmp_path / "inbox", INBOX)
    with stopped_at(warehouse.registry, "append"):
        ingest.ingest_folders(warehouse, sources, root)
    assert read_file_tree(root) == {row["file_path"]: row["content"] for row in INBOX}

    ingest.ingest_folders(warehouse, sources, root)
    assert_inbox_is_stored_once(warehouse)
    assert [path for path in read_file_tree(root) if "procesados" not in path] == [
        "in/sales/broken.xml"
    ]


def test_archive_is_idempotent_on_task_retry(spark, tmp_path):
    root = write_files(tmp_path, INBOX[:1])
    moved_df = archive(
        root, create_literal_df(spark, {"file_path": "in/sales/a.xml"}), lit(True)
    )
    assert (
        values(moved_df, "final_path")
        == values(moved_df, "final_path")
        == list(read_file_tree(root))
    )
    assert list(read_file_tree(root)) == ["in/sales/procesados/a.xml"]


def test_ingest_folders_skips_duplicate_and_out_of_root_paths(
    warehouse, books_of, tmp_path
):
    write_files(
        tmp_path,
        [file("outside/a.xml", invoice("A")), file("inbox/in/b.xml", invoice("B"))],
    )
    paths = ["../outside", str(tmp_path / "outside"), "in/", "./in", "", "in"]
    sources = books_of(
        folders=[folder(index, path) for index, path in enumerate(paths)]
    )
    result_df = ingest.ingest_folders(warehouse, sources, str(tmp_path / "inbox"))
    assert values(result_df, "file_path", "outcome") == [("in/b.xml", "procesado")]
    assert (tmp_path / "outside/a.xml").exists()
    assert "3 folders outside the root" in read_log_messages(warehouse, "sweep")


def test_ingest_folders_accepts_unnormalized_paths(warehouse, books_of, tmp_path):
    root = write_files(tmp_path / "inbox", [*INBOX[:2], file("top.xml", invoice("T"))])
    paths = ["./in/sales", "in//gone/../purchases", "."]
    sources = books_of(
        folders=[folder(index, path) for index, path in enumerate(paths)]
    )
    assert values(
        ingest.ingest_folders(warehouse, sources, root), "final_path", "outcome"
    ) == [
        ("./in/sales/procesados/a.xml", "procesado"),
        ("./procesados/top.xml", "procesado"),
        ("in//gone/../purchases/procesados/b.xml", "procesado"),
    ]
    assert all("procesados/" in path for path in read_file_tree(root))


def test_failed_move_still_stores_invoice_and_is_retried(warehouse, books_of, tmp_path):
    blocking_file = file(
        "in/purchases/procesados", "a file where the archive should be"
    )
    sources = books_of()
    root = write_files(tmp_path / "inbox", [*INBOX, blocking_file])

    def ingest_and_get_counts():
        ingest.ingest_folders(warehouse, sources, root)
        assert_inbox_is_stored_once(warehouse)
        count_columns = [
            "processed",
            "duplicates",
            "errors",
            "archived",
            "move_failures",
        ]
        return [
            row[1:]
            for row in values(warehouse.sweep_counts.read(), "folder", *count_columns)
        ]

    assert ingest_and_get_counts() == [(1, 0, 0, 0, 1), (2, 0, 1, 2, 0)]
    assert "1 files not archived, such as in/purchases/b.xml: " in read_log_messages(
        warehouse, "sweep"
    )
    Path(root, blocking_file["file_path"]).unlink()
    assert ingest_and_get_counts() == [(0, 1, 0, 1, 0), (0, 0, 1, 0, 0)]


def test_unreadable_file_is_retried_without_quarantine(
    warehouse, books_of, tmp_path, monkeypatch
):
    sources = books_of()
    root = write_files(tmp_path / "inbox", INBOX)
    original_read = inbox._read
    with monkeypatch.context() as patch:
        patch.setattr(
            inbox,
            "_read",
            lambda fs, path: original_read(fs, path.replace("/a.", "/lost.")),
        )
        ingest.ingest_folders(warehouse, sources, root)
    assert "in/sales/a.xml: FileNotFoundError" in read_log_messages(warehouse, "ingest")
    assert "in/sales/a.xml" in read_file_tree(
        root
    ) and "in/sales/shop.xml" not in read_file_tree(root)

    ingest.ingest_folders(warehouse, sources, root)
    assert_inbox_is_stored_once(warehouse)


def test_later_load_detects_unregistered_duplicate_without_scanning_facts(
    warehouse, books_of
):
    sources = books_of(files=INBOX[:2], sales=[sale("2025-01-01", 1, uuid="A")])
    ingest.load_invoices(warehouse, sources.replace(files=sources.files.limit(0)))
    with unreadable(Path(sources.path_of("sales"))):
        result_df = ingest.load_invoices(warehouse, sources)
    assert values(result_df, "uuid", "outcome") == [
        ("A", "duplicado"),
        ("B", "procesado"),
    ]


def test_overlapping_deliveries_keep_first_copy_of_each_line(warehouse, books_of):
    duplicates = [(9, "2025-01-03"), (2, "2025-01-04"), (7, "2025-01-03")]
    first_batch = [
        sale("2025-01-01", litres, loaded_at=ts, uuid="A") for litres, ts in duplicates
    ]
    second_batch = [sale("2025-01-01", 1, uuid="A"), sale("2025-01-01", 5, uuid="a")]
    deliveries = [
        books_of(sales=rows).sales for rows in (first_batch, second_batch, first_batch)
    ]
    write_metrics = [
        ingest.append_delivery(warehouse, warehouse.sales, df) for df in deliveries
    ]
    assert [metrics.rows for metrics in write_metrics] == [1, 1, 0]
    assert values(warehouse.sales.read(), "uuid", "litres") == [("A", 7), ("a", 5)]
