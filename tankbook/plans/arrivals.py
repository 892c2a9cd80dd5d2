"""Poll the inbox directories, cheaply enough to run every few minutes for years.

Processed files are archived, so the inbox holds only new or failed files. The narrow
``handled_files`` table tracks files that have been read but are still in the inbox. A poll that
finds nothing new only reads those directories and that table, and writes nothing.
"""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct

from tankbook import labels
from tankbook.functions.calendar import timestamp_ntz_literal
from tankbook.operators.admission import ARRIVAL_ORDER
from tankbook.plans import ingest
from tankbook.plans.runs import logged_run
from tankbook.sources.books import Books
from tankbook.sources.folders import Folder
from tankbook.sources.inbox import (
    MoveFunction,
    archive,
    move_to_archive,
    read_files,
    with_modification_times,
)
from tankbook.sources.scratch import materialize, short_lived_folder
from tankbook.sources.warehouse import Warehouse

_LOAD_PREFIX = "arrival-"


class InboxWatcher:
    """Poll an inbox repeatedly. Assumes a single process loads the inbox.

    The ``handled_files`` DataFrame is reused between idle polls to avoid listing earlier loads
    again.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        root: str,
        files_per_load: int | None = None,
        move: MoveFunction | None = move_to_archive,
    ):
        self._warehouse = warehouse
        self._root = Folder(warehouse.spark, root).qualified()
        self._files_per_load = files_per_load
        self._move = move
        self._handled: DataFrame | None = None

    def look(self, source_tables: Books) -> None:
        """Load unprocessed files, identified by path and modification time, then archive them.

        A backlog is batched in order of modification time and path, so ``files_per_load`` never
        affects which duplicate is kept. A failed file stays in the inbox and is reprocessed once
        modified. A file that can't be read or moved is retried on the next poll.
        """
        warehouse = self._warehouse
        root = self._root
        move = self._move
        handled_files, self._handled = self._handled, None
        if handled_files is None:
            _recover_unfinished_loads(warehouse)
            handled_files = warehouse.handled_files.read()
        with short_lived_folder(warehouse.spark, "arrivals") as scratch:
            listing = ingest.list_pending_paths(root, source_tables).withColumn(
                "is_there", lit(True)
            )
            files = materialize(
                listing.join(handled_files, [*ARRIVAL_ORDER], "full"), "files", scratch
            )
            should_skip = (
                col("outcome").eqNullSafe(labels.FAILED)
                if move
                else isnotnull("outcome")
            )
            if files.filter(isnull("is_there") | ~should_skip).isEmpty():
                self._handled = handled_files
                return

            new_files = files.filter("outcome IS NULL").select(*ARRIVAL_ORDER)
            for batch in _batch_by_arrival_order(new_files, self._files_per_load):
                inbox = ingest.Inbox(read_files(root, batch), ARRIVAL_ORDER)
                load_id = f"{_LOAD_PREFIX}{uuid.uuid4().hex}"
                ingest.load_invoices(warehouse, source_tables, inbox, load_id)
                _mark_files_handled(warehouse, load_id)
            _archive_handled_files(warehouse, root, move, scratch)


def load_arrivals(
    warehouse: Warehouse,
    source_tables: Books,
    root: str,
    files_per_load: int | None = None,
    move: MoveFunction | None = move_to_archive,
) -> None:
    """Poll the inbox once and load any new files."""
    InboxWatcher(warehouse, root, files_per_load, move).look(source_tables)


def _recover_unfinished_loads(warehouse: Warehouse) -> None:
    """Complete interrupted loads from the journal without rereading input files."""
    for unfinished_load in ingest.find_unfinished_loads(warehouse):
        ingest.finish_load(warehouse, unfinished_load)
    arrival_load_ids = [
        tag for tag in warehouse.load_journal.tags() if tag.startswith(_LOAD_PREFIX)
    ]
    if arrival_load_ids and not warehouse.handled_files.has(arrival_load_ids[-1]):
        _mark_files_handled(warehouse, arrival_load_ids[-1])


def _mark_files_handled(warehouse: Warehouse, load_id: str) -> None:
    readable_files = warehouse.load_journal.read_writes(load_id).filter(
        "read_error IS NULL"
    )
    warehouse.handled_files.upsert(readable_files, tag=load_id)


def _archive_handled_files(
    warehouse: Warehouse, root: str, move: MoveFunction | None, scratch: Folder
) -> None:
    """Archive files unchanged since processing, and stop tracking those no longer in the inbox."""
    with logged_run(warehouse, "archive", unless=labels.RUN_SUCCEEDED) as run:
        handled_files = warehouse.handled_files.read()
        remaining_files = handled_files.join(
            with_modification_times(root, handled_files.select("file_path")),
            [*ARRIVAL_ORDER],
        )
        if move:
            remaining_files = materialize(remaining_files, "left", scratch)
            move_results = archive(
                root, remaining_files, col("outcome") != labels.FAILED, move
            )
            remaining_files = materialize(move_results, "moved", scratch).filter(
                "final_path = file_path"
            )
            run.met_problems(
                remaining_files,
                files_not_archived=ingest.format_file_error("move_error"),
            )
        warehouse.handled_files.replace(remaining_files)


def _batch_by_arrival_order(
    files: DataFrame, files_per_load: int | None
) -> Iterator[DataFrame]:
    sort_key = struct(*ARRIVAL_ORDER)
    pending_files = files
    while files_per_load and pending_files.count() > files_per_load:
        batch = pending_files.orderBy(*ARRIVAL_ORDER).limit(files_per_load)
        modified_at, file_path = batch.agg(F.max(sort_key)).first()[0]
        upper_bound = struct(
            timestamp_ntz_literal(modified_at).alias("modified_at"),
            lit(file_path).alias("file_path"),
        )
        yield pending_files.filter(sort_key <= upper_bound)
        pending_files = files.filter(sort_key > upper_bound)
    if not pending_files.isEmpty():
        yield pending_files
