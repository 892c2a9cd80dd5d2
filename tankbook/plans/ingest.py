"""Ingest invoice files into the fact tables with exactly-once semantics.

Each load first records its results in a write-ahead journal, in a single write. The fact and
quarantine tables are populated from that entry, and the registry is written last. An interrupted
load is thus an entry without registry rows, which the next run completes before loading new files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    localtimestamp,
    when,
)

from tankbook import labels
from tankbook.frames import create_empty_df, union_by_name
from tankbook.functions.fuels import FUEL_KEYWORDS, FuelKeywords
from tankbook.operators import admission, facts, invoices
from tankbook.operators.admission import FOLDER_ORDER, DEDUP_SOURCES, sightings
from tankbook.partitioning import (
    apply_bloom_filter,
    build_pushdown_filter,
    repartition_if_small,
)
from tankbook.plans.runs import Run, logged_run, run_concurrently
from tankbook.sources.books import Books
from tankbook.sources.folders import Folder
from tankbook.sources.inbox import (
    MoveFunction,
    archive,
    is_unsafe_path,
    list_files,
    move_to_archive,
    read_files,
    with_modification_times,
)
from tankbook.sources.invoice_index import InvoiceIndex
from tankbook.sources.scratch import materialize, short_lived_folder
from tankbook.sources.tables import AppendTable, ConcurrentWriteError, WriteMetrics
from tankbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Inbox:
    """Input files, the sort order for deduplication, and the keywords that identify fuels."""

    files: DataFrame
    order: Sequence[str] = FOLDER_ORDER
    keywords: FuelKeywords = field(default_factory=lambda: FUEL_KEYWORDS)

    @classmethod
    def of(cls, sources: Books) -> Inbox:
        return cls(repartition_if_small(sources.files, "file_path"))

    def decoded(self, sources: Books) -> DataFrame:
        """Parse the files, then join the folder list, so raw file contents stay out of the join."""
        parsed = admission.fingerprint(
            invoices.decode(invoices.invoice_files(self.files))
        )
        return invoices.join_listed_folders(parsed, sources.folders)

    def judged(
        self,
        sources: Books,
        temp_dir: Folder | None = None,
        index: InvoiceIndex | None = None,
    ) -> DataFrame:
        """Return each pending file with its outcome, parsing it once and without loading it.

        UUIDs are checked against the registry and both fact tables. If given, ``index`` is updated
        and used in place of the file-backed source tables and its own warehouse's tables.
        """

        def parse() -> DataFrame:
            return materialize(self.decoded(sources), "invoices", temp_dir)

        paths = {
            name: sources.path_of(name)
            for name in DEDUP_SOURCES
            if index and sources.path_of(name)
        }
        unindexed = [
            sightings(getattr(sources, name), name)
            for name in DEDUP_SOURCES
            if name not in paths
        ]
        if index:
            parsed, _ = run_concurrently(
                sources.spark, parse, lambda: index.catch_up(paths)
            )
            existing_uuids = [index.entries_near(parsed).select("uuid", "seen_in")]
        else:
            parsed, existing_uuids = parse(), []
        existing_uuids += [
            apply_bloom_filter(df, parsed.select("uuid")) for df in unindexed
        ]
        return admission.judge(parsed, union_by_name(*existing_uuids), self.order)

    def screened(
        self,
        sources: Books,
        temp_dir: Folder | None = None,
        index: InvoiceIndex | None = None,
    ) -> DataFrame:
        """Return each pending file with its outcome, validating the lines of processed files."""
        classified = self.judged(sources, temp_dir, index)
        return invoices.validate_lines(classified, sources.products, self.keywords)


def load_invoices(
    warehouse: Warehouse,
    sources: Books,
    inbox: Inbox | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load ``inbox`` (by default the source files) and return its journal entry, one row per file.

    Idempotent for a given ``load_id``.
    """
    with logged_run(warehouse, "ingest") as run:
        for unfinished_id in find_unfinished_loads(warehouse):
            run.wrote(finish_load(warehouse, unfinished_id))
        load_id = begin_load(warehouse, sources, inbox, load_id)
        run.wrote(finish_load(warehouse, load_id))

        load_df = warehouse.load_journal.read_writes(load_id)
        is_failed = (col("outcome") == labels.FAILED) & isnull("read_error")
        run.met_problems(
            load_df,
            files_failed=when(is_failed, format_file_error("reason")),
            files_not_read=format_file_error("read_error"),
        )
    return load_df


def begin_load(
    warehouse: Warehouse,
    sources: Books,
    inbox: Inbox | None = None,
    load_id: str | None = None,
) -> str:
    """Validate and deduplicate the pending files, journal the result and return the load ID.

    Earlier loads must be complete, or their unwritten invoices would be treated as new. For the
    same reason, nothing is journalled if another load writes to the journal in the meantime.
    """
    load_id = load_id or uuid.uuid4().hex
    journal = warehouse.load_journal.pinned()
    if not journal.has(load_id):
        if find_unfinished_loads(warehouse):
            raise ConcurrentWriteError("Another load has yet to store its invoices.")
        inbox = inbox or Inbox.of(sources)
        with short_lived_folder(warehouse.spark, "load") as temp_dir:
            load_df = inbox.screened(sources, temp_dir, warehouse.invoice_index)
            journal.append(load_df.withColumn("loaded_at", localtimestamp()), load_id)
    return load_id


def finish_load(warehouse: Warehouse, load_id: str) -> WriteMetrics:
    """Apply a journalled load's outstanding writes and report the number of fact rows inserted."""
    load_df = warehouse.load_journal.read_writes(load_id)
    sales_metrics, purchase_metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.sales.append(facts.build_sales_facts(load_df), load_id),
        lambda: warehouse.purchases.append(
            facts.build_purchase_facts(load_df), load_id
        ),
        lambda: _quarantine_failed_files(warehouse.quarantine, load_df, load_id),
    )
    warehouse.registry.append(facts.build_registry_rows(load_df), load_id)
    return WriteMetrics(inserted=sales_metrics.rows + purchase_metrics.rows)


def _quarantine_failed_files(
    quarantine: AppendTable, load_df: DataFrame, load_id: str
) -> WriteMetrics:
    """Quarantine a load's failed files, reading existing quarantine rows only for their paths."""
    failed_paths = admission.with_outcome(load_df, labels.FAILED).select("file_path")
    existing = create_empty_df(load_df.sparkSession, quarantine.schema)
    if not (quarantine.is_new() or failed_paths.isEmpty()):
        existing = quarantine.read().filter(build_pushdown_filter(failed_paths))
    return quarantine.append(facts.build_quarantine_rows(load_df, existing), load_id)


def compact_index(warehouse: Warehouse) -> None:
    """Compact the small files in the invoice index. Must not run concurrently with a load."""
    with logged_run(warehouse, "index compaction") as run:
        run.wrote(WriteMetrics(inserted=warehouse.invoice_index.compact()))


def find_unfinished_loads(warehouse: Warehouse) -> list[str]:
    """Return the latest load's ID if it has no registry rows. Earlier loads are always complete."""
    return [
        tag
        for tag in warehouse.load_journal.tags()[-1:]
        if not warehouse.registry.has(tag)
    ]


def ingest_folders(
    warehouse: Warehouse,
    sources: Books,
    root: str,
    move_fn: MoveFunction = move_to_archive,
) -> DataFrame:
    """Load the files in the listed folders under ``root``, then archive all but the failed ones.

    Returns each file's ``folder``, ``outcome``, ``fact_count``, ``final_path`` and ``move_error``.
    Files are moved only after the load commits. If the run is interrupted in between, or a move
    fails, the next run archives the file as a duplicate. Unreadable files remain pending.
    """
    root = Folder(warehouse.spark, root).qualified()
    with logged_run(warehouse, "sweep") as run:
        report_rejected_folders(run, sources)
        with short_lived_folder(warehouse.spark, "sweep") as temp_dir:
            files = read_files(
                root, materialize(list_pending_paths(root, sources), "paths", temp_dir)
            )
            load_df = load_invoices(warehouse, sources, Inbox(files))

        batch_id = uuid.uuid4().hex
        should_archive = col("outcome") != labels.FAILED
        run.wrote(
            warehouse.swept_files.append(
                archive(root, load_df, should_archive, move_fn), batch_id
            )
        )
        results = warehouse.swept_files.read_writes(batch_id)
        move_failed = isnotnull("move_error")
        conditions = {
            "archived": should_archive & ~move_failed,
            "move_failures": move_failed,
        }
        warehouse.sweep_counts.replace(
            admission.count_files_per_folder(results, sources.folders, **conditions)
        )
        run.met_problems(results, files_not_archived=format_file_error("move_error"))
    return results


def report_rejected_folders(run: Run, sources: Books) -> None:
    unsafe_folder = when(is_unsafe_path(col("folder")), col("folder"))
    run.met_problems(sources.folders, folders_outside_the_root=unsafe_folder)


def ingest_table_or_folders(
    warehouse: Warehouse, sources: Books, root: str | None
) -> DataFrame:
    """Ingest the folders under ``root`` if it is given, otherwise the source table of files."""
    return (
        ingest_folders(warehouse, sources, root)
        if root
        else load_invoices(warehouse, sources)
    )


def append_delivery(
    warehouse: Warehouse, table: AppendTable, batch_df: DataFrame
) -> WriteMetrics:
    """Append a batch of prebuilt facts that may overlap earlier batches, deduplicating by line key.

    ``table`` is the warehouse's sales or purchases table. It isn't scanned: existing lines are
    looked up in the index, and a small batch's keys are pushed down to the index scan.
    """
    index = warehouse.invoice_index
    table = table.pinned()
    with short_lived_folder(warehouse.spark, "delivery") as temp_dir:
        keys, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                batch_df.select(*facts.LINE_KEY).distinct(), "keys", temp_dir
            ),
            index.catch_up,
        )
        in_target = col("in_warehouse") & (col("seen_in") == table.name)
        existing = (
            index.entries_near(keys)
            .filter(in_target)
            .join(keys, facts.LINE_KEY, "left_semi")
        )
        return table.append(facts.deduplicate_new_lines(batch_df, existing))


def list_pending_paths(root: str, sources: Books) -> DataFrame:
    """Return ``file_path`` and ``modified_at`` for the invoice files in the listed folders."""
    return with_modification_times(
        root, invoices.filter_invoice_paths(list_files(root, sources.folders))
    )


def format_file_error(error_col: str) -> Column:
    """Format a file's path and error for the run log. The result is null if there is no error."""
    return concat("file_path", lit(": "), error_col)
