"""Tests that the cost of polling inbox folders scales with new files, not with load history."""

import os
import shutil
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext

from tankbook.plans import ingest
from tankbook.plans.arrivals import InboxWatcher, load_arrivals
from tankbook.sources import inbox
from tankbook.sources.folders import Folder
from tests.builders import read_file_tree, file, invoice, write_files
from tests.comparing import values
from tests.faults import patch_to_fail, stopped_at, unreadable

# The last file is deliberately corrupted for the tests.
FILES = [
    file("in/sales/a.xml", invoice("A")),
    file("in/sales/copy.xml", invoice("A")),
    file("in/purchases/b.xml", invoice("B")),
    file("in/sales/broken.xml", "<cut off"),
]


@pytest.fixture
def root(tmp_path):
    return write_files(tmp_path / "inbox", FILES)


def list_pending_files(root):
    return sorted(path for path in read_file_tree(root) if "procesados/" not in path)


def read_outcomes(warehouse):
    return values(warehouse.load_journal.read(), "outcome")


def test_archives_processed_files_and_tracks_only_unarchived_files(
    warehouse, books_of, root
):
    sources = books_of()
    load_arrivals(warehouse, sources, root)
    assert list_pending_files(root) == values(
        warehouse.handled_files.read(), "file_path"
    )
    assert list_pending_files(root) == ["in/sales/broken.xml"]

    write_files(Path(root), [file("in/sales/broken.xml", invoice("C"))])
    load_arrivals(warehouse, sources, root)
    assert values(warehouse.registry.read(), "uuid") == ["A", "B", "C"]
    assert (
        list_pending_files(root)
        == values(warehouse.handled_files.read(), "file_path")
        == []
    )


def test_idle_poll_skips_load_history_and_writes_nothing(warehouse, books_of, root):
    sources = books_of()
    warehouse_dir = Path(warehouse.root.path)
    load_arrivals(warehouse, sources, root)
    for table in (warehouse.load_journal, warehouse.registry):
        (first_write,) = Path(table.folder.path).glob("write=*")
        for i in range(300):
            shutil.copytree(
                first_write, first_write.with_name(f"write=000000_earlier{i}")
            )
            (first_write.parent / f"_finished/000000_earlier{i}").mkdir()

    paths_before = set(warehouse_dir.rglob("*"))
    latest_write = max(Path(warehouse.handled_files.folder.path).glob("write=*"))
    with unreadable(
        *set(warehouse_dir.rglob("*.parquet")) - set(latest_write.iterdir())
    ):
        load_arrivals(warehouse, sources, root)
    assert set(warehouse_dir.rglob("*")) == paths_before


def test_idle_watcher_skips_table_listing_and_valid_load_skips_quarantine_reads(
    warehouse, books_of, root
):
    sources = books_of()
    watcher = InboxWatcher(warehouse, root)
    for _ in range(2):
        watcher.look(sources)
    with patch_to_fail(Folder, "names"):
        watcher.look(sources)

    write_files(Path(root), [file("in/sales/c.xml", invoice("C"))])
    with unreadable(*Path(warehouse.quarantine.folder.path).rglob("*.parquet")):
        with stopped_at(warehouse.registry, "append"):
            watcher.look(sources)
        watcher.look(sources)
    assert values(warehouse.registry.read(), "uuid") == ["A", "B", "C"]
    assert len(read_outcomes(warehouse)) == len(FILES) + 1
    assert list_pending_files(root) == values(warehouse.quarantine.read(), "file_path")


@pytest.mark.parametrize(
    ("table", "method"),
    [("registry", "append"), ("handled_files", "upsert"), ("handled_files", "replace")],
)
def test_crash_recovery_skips_processed_files_and_loads_new_file_at_same_path(
    warehouse, books_of, root, table, method
):
    sources = books_of()
    with stopped_at(getattr(warehouse, table), method):
        load_arrivals(warehouse, sources, root)
    write_files(Path(root), [file("in/purchases/b.xml", invoice("Namesake"))])
    load_arrivals(warehouse, sources, root)

    assert read_outcomes(warehouse) == [
        "duplicado",
        "error",
        "procesado",
        "procesado",
        "procesado",
    ]
    assert values(warehouse.purchases.read(), "uuid") == ["B", "Namesake"]
    assert list_pending_files(root) == values(
        warehouse.handled_files.read(), "file_path"
    )


def test_failed_archive_is_retried_without_reloading_file(warehouse, books_of, root):
    sources = books_of()
    blocking_file = Path(root, "in/purchases/procesados")
    blocking_file.write_text("a file where the archive should be", encoding="utf-8")
    load_arrivals(warehouse, sources, root)
    messages = " ".join(values(warehouse.run_log.read(), "message"))
    assert "1 files not archived, such as in/purchases/b.xml" in messages

    blocking_file.unlink()
    load_arrivals(warehouse, sources, root)
    assert list_pending_files(root) == ["in/sales/broken.xml"]
    assert len(read_outcomes(warehouse)) == len(FILES)


def test_files_can_be_left_in_place(warehouse, books_of, root):
    sources = books_of()
    files_before = read_file_tree(root)
    for _ in range(2):
        load_arrivals(warehouse, sources, root, move=None)
    assert read_file_tree(root) == files_before
    assert len(read_outcomes(warehouse)) == len(FILES)

    Path(root, "in/sales/copy.xml").unlink()
    load_arrivals(warehouse, sources, root, move=None)
    assert list_pending_files(root) == values(
        warehouse.handled_files.read(), "file_path"
    )


def test_mtime_lookups_for_one_folder_are_distributed_across_tasks(
    books_of, tmp_path, monkeypatch
):
    root = write_files(
        tmp_path / "inbox", [file(f"in/sales/{n}.xml", "") for n in range(400)]
    )
    sources = books_of()
    assert set(values(inbox.list_files(root, sources.folders), "modified_at")) == {None}

    monkeypatch.setattr(
        inbox, "_changed_at", lambda *_: TaskContext.get().partitionId()
    )
    partition_ids = values(ingest.list_pending_paths(root, sources), "modified_at")
    assert (
        len(partition_ids) == 400
        and max(map(partition_ids.count, set(partition_ids))) < 100
    )


def test_skips_file_deleted_before_mtime_lookup(spark, root):
    os.utime(Path(root, "in/sales/a.xml"), ns=(0, 1_700_000_000_123_456_000))
    paths_df = spark.createDataFrame(
        [("in/sales/a.xml",), ("in/sales/gone.xml",)], ["file_path"]
    )
    ((path, mtime),) = values(
        inbox.with_modification_times(root, paths_df), "file_path", "modified_at"
    )
    assert (path, str(mtime)) == ("in/sales/a.xml", "2023-11-14 22:13:20.123456")


def test_mtime_is_fetched_once_for_load_and_once_for_archive(
    spark, warehouse, books_of, root, monkeypatch
):
    call_count = spark.sparkContext.accumulator(0)
    original_changed_at = inbox._changed_at

    def changed_at_spy(filesystem, path):
        call_count.add(1)
        return original_changed_at(filesystem, path)

    monkeypatch.setattr(inbox, "_changed_at", changed_at_spy)
    load_arrivals(warehouse, books_of(), root)
    assert call_count.value == 2 * len(FILES)


def test_archive_directory_is_created_once_per_folder(root):
    filesystem = mock.Mock(wraps=inbox.open_root(root))
    for path in ("in/sales/a.xml", "in/sales/copy.xml"):
        inbox.move_to_archive(filesystem, path)
    assert filesystem.create_dir.call_count == 1
    assert list_pending_files(root) == ["in/purchases/b.xml", "in/sales/broken.xml"]
