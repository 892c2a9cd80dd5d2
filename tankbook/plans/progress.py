"""Sync derived tables incrementally by checkpointing the source versions in each write's tag.

The checkpoint and the rows are committed atomically, so an interrupted run never double-counts.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from tankbook.period import ALL_TIME
from tankbook.sources.tables import AppendTable, KeyedTable, WriteMetrics

_CHECKPOINT_PREFIX = "through"


def make_checkpoint_tag(*versions: int) -> str:
    """Return a unique write tag that records the last processed version of each source."""
    return "-".join([_CHECKPOINT_PREFIX, *map(str, versions), uuid.uuid4().hex])


def read_checkpoint(table: AppendTable | KeyedTable) -> list[int] | None:
    """Return the source versions in the latest write's tag, or None if there is no checkpoint."""
    prefix, *parts = "".join(table.tags()[-1:]).split("-")
    return (
        [int(version) for version in parts[:-1]]
        if prefix == _CHECKPOINT_PREFIX
        else None
    )


def follow(
    target: KeyedTable, source: KeyedTable, transform: Callable[[DataFrame], DataFrame]
) -> WriteMetrics:
    """Incrementally update ``target`` to equal ``transform(source)``.

    ``transform`` must map each row to at most one row with the same key. Only rows written since
    the checkpoint are processed, so rows must never be deleted from ``source``.
    """
    target = target.pinned()
    (checkpoint,), latest_version = read_checkpoint(target) or [0], source.last_number()
    if checkpoint == latest_version:
        return WriteMetrics()
    changed = source.written_after(checkpoint)
    return target.replace(
        transform(changed),
        changed if checkpoint else ALL_TIME,
        make_checkpoint_tag(latest_version),
    )
