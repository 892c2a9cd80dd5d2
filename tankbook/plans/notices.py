"""Enqueue stock alert notifications in an append-only outbox. This module does not send them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tankbook.operators import alerts
from tankbook.period import ALL_TIME, Period
from tankbook.plans.progress import read_checkpoint, make_checkpoint_tag
from tankbook.plans.runs import logged_run
from tankbook.sources.tables import AppendTable, WriteMetrics
from tankbook.sources.warehouse import Warehouse


def enqueue_notifications(warehouse: Warehouse, alerts_df: DataFrame) -> WriteMetrics:
    """Append notifications for ``alerts_df`` to the outbox, skipping those already enqueued.

    ``run_no`` is a sequence number that a sender can use as an offset to resume from.
    """
    with logged_run(warehouse, "notices") as run:
        return run.wrote(
            _append_new_notifications(warehouse.outbox.pinned(), alerts_df)
        )


def enqueue_stored_alerts(
    warehouse: Warehouse, skip_log_status: str | None = None
) -> WriteMetrics:
    """Enqueue notifications for alerts written since the checkpoint, reading only their months."""
    with logged_run(warehouse, "notices", unless=skip_log_status) as run:
        outbox = warehouse.outbox.pinned()
        (checkpoint,), tag = read_checkpoint(outbox) or [0], make_checkpoint_tag(
            warehouse.alerts.last_number()
        )
        alerts_df = warehouse.alerts.written_after(checkpoint)
        date_range = Period.spanning(alerts_df) if checkpoint else ALL_TIME
        return run.wrote(_append_new_notifications(outbox, alerts_df, date_range, tag))


def _append_new_notifications(
    outbox: AppendTable,
    alerts_df: DataFrame,
    date_range: Period = ALL_TIME,
    tag: str | None = None,
) -> WriteMetrics:
    notifications = alerts.build_new_notifications(alerts_df, outbox.read(date_range))
    return outbox.append(
        notifications.withColumn("run_no", lit(outbox.last_number() + 1)), tag
    )
