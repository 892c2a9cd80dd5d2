"""Run logging, heartbeats and concurrent execution of independent writes."""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tankbook import labels
from tankbook.frames import create_literal_df
from tankbook.sources.tables import WriteMetrics
from tankbook.sources.warehouse import Warehouse

logger = logging.getLogger("tankbook")

T = TypeVar("T")


@dataclass
class Run:
    """Metrics and messages for a job run. Non-fatal errors give it a warning status."""

    process: str
    row_count: int | None = 0
    error_count: int = 0
    notes: list[str] = field(default_factory=list)
    aborted: bool = False

    @property
    def status(self) -> str:
        if self.aborted:
            return labels.RUN_FAILED
        return labels.RUN_WARNED if self.error_count else labels.RUN_SUCCEEDED

    def wrote(self, metrics: WriteMetrics, table: str | None = None) -> WriteMetrics:
        self.row_count += metrics.rows
        self.notes.append(f"{table}: {metrics}" if table else str(metrics))
        return metrics

    def met_errors(self, message: str, count: int = 1) -> None:
        self.error_count += count
        self.notes.append(message)

    def met_problems(self, df: DataFrame, **error_cols: Column) -> None:
        """Record the non-null count of each error column, along with one example message."""
        error_stats = df.agg(
            *[struct(F.count(col), F.min(col)) for col in error_cols.values()]
        )
        for name, (count, example) in zip(error_cols, error_stats.first()):
            if count:
                self.met_errors(
                    f"{count} {name.replace('_', ' ')}, such as {example}", count
                )


@contextmanager
def logged_run(
    warehouse: Warehouse,
    process: str,
    heartbeat: bool = False,
    unless: str | None = None,
) -> Iterator[Run]:
    """Log the run on exit, even on error, and optionally update its heartbeat if it didn't fail.

    Nothing is written if the status equals ``unless``. Use it for outcomes another row reports.
    """
    run, started_at = Run(process), _utc_now()
    try:
        yield run
    except BaseException as error:
        run.aborted = True
        run.met_errors(format_error(error))
        raise
    finally:
        if run.status != unless:
            _record_run(warehouse, run, started_at, heartbeat and not run.aborted)


def format_error(error: BaseException) -> str:
    """Format an error as one line, without the stack trace that Spark includes in its messages."""
    first_line = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently, so that straggler tasks don't leave the cluster idle.

    Waits for all jobs to finish before raising the first error.
    """
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _record_run(
    warehouse: Warehouse, run: Run, started_at: datetime, heartbeat: bool
) -> None:
    finished_at = _utc_now()
    message = "; ".join(run.notes)
    logger.info("%s: %s (%s)", run.process, run.status, message)
    log_row = {
        "process": run.process,
        "started_at": started_at,
        "finished_at": finished_at,
        "duration_seconds": (finished_at - started_at).total_seconds(),
        "status": run.status,
        "row_count": run.row_count,
        "error_count": run.error_count,
        "message": message,
    }
    writes = [(warehouse.run_log.append, log_row)]
    if heartbeat:
        heartbeat_row = {
            "process": run.process,
            "last_run_at": finished_at,
            "status": labels.ACTIVE,
        }
        writes.append((warehouse.heartbeats.upsert, heartbeat_row))
    for write, row in writes:
        try:
            write(create_literal_df(warehouse.spark, row))
        except Exception:
            # A logging failure must not fail a successful job or mask a failed job's error.
            logger.exception("Could not record the run of %s", run.process)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)
