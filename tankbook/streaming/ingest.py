"""Load invoice files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tankbook import labels
from tankbook.operators.admission import ARRIVAL_ORDER
from tankbook.partitioning import repartition_if_small
from tankbook.plans.arrivals import InboxWatcher
from tankbook.plans.ingest import Inbox, load_invoices, report_rejected_folders
from tankbook.plans.runs import logged_run
from tankbook.sources.books import Books
from tankbook.sources.inbox import MoveFunction, move_to_archive
from tankbook.sources.warehouse import Warehouse
from tankbook.streaming.batches import start


def start_invoice_stream(
    warehouse: Warehouse, sources: Books, files_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Run one load per micro-batch of ``files_df``, keeping the first valid copy of each invoice.

    Deduplication uses a table of uuids rather than streaming state, so it has no time limit.
    """

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        inbox = Inbox(repartition_if_small(batch_df, "file_path"), ARRIVAL_ORDER)
        load_invoices(warehouse, sources.reopened(), inbox, load_id=tag)

    return start(warehouse, "invoices", files_df, process_batch, every)


def start_inbox_stream(
    warehouse: Warehouse,
    sources: Books,
    root: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    move: MoveFunction | None = move_to_archive,
) -> StreamingQuery:
    """Poll the configured folders under ``root``, then load and archive their invoice files.

    Each trigger loads the new files, regardless of name, size or age. With ``move=None``, files
    stay in place and are listed again on every poll.
    """
    with logged_run(warehouse, "folder list", unless=labels.RUN_SUCCEEDED) as run:
        report_rejected_folders(run, sources)

    watcher = InboxWatcher(warehouse, root, files_per_batch, move)

    def poll_inbox(batch_df: DataFrame, tag: str) -> None:
        watcher.look(sources.reopened())

    trigger_df = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(warehouse, "invoice-folders", trigger_df, poll_inbox, every)
