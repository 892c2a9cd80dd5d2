"""Appends and upserts on plain, partitioned Parquet.

Each write goes to its own partition, named by version and tag, and is committed by a marker::

    daily_sales/write=000001_<tag>/month=2025-03-01/bucket=5/part-....parquet
    daily_sales/_finished/000001_<tag>

Writes are therefore atomic, a DataFrame keeps reading the snapshot it was opened on, and no files
are ever deleted. A write whose tag is already committed is skipped, which makes restarts and
replayed micro-batches idempotent. Spark handles partition discovery and pruning.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from tankbook import labels, schemas
from tankbook.frames import create_empty_df
from tankbook.functions.calendar import month_start
from tankbook.operators.upserts import (
    OnMatch,
    build_initial_inserts,
    merge_rows,
    pack_existing_rows,
    apply_audit_columns,
)
from tankbook.partitioning import bucket_id
from tankbook.period import ALL_TIME, EMPTY_PERIOD, Period
from tankbook.sources.folders import Folder

_PARTITION_SCHEMA = schemas.columns(
    write=schemas.TEXT, month=schemas.DATE, bucket=schemas.INTEGER
)

# Packs month and bucket into a bigint. It runs on every written row, so it avoids string formatting.
_PARTITION_ID_EXPR = "shiftleft(bigint(unix_date(month)), 32) + bucket"

# The scope of a write: a date range, or a DataFrame of keys that is cheap to recompute.
Scope = Period | DataFrame


class ConcurrentWriteError(RuntimeError):
    """A write was aborted because another job is writing the table or changed it after the read."""


@dataclass(frozen=True)
class WriteMetrics:
    """Counts of the rows inserted and updated by a write."""

    inserted: int = 0
    updated: int = 0

    @property
    def rows(self) -> int:
        return self.inserted + self.updated

    def __str__(self) -> str:
        return f"{self.inserted} inserted, {self.updated} updated"


class _WriteId(NamedTuple):
    number: int
    tag: str

    def __str__(self) -> str:
        return f"{self.number:06d}_{self.tag}"


class _Table:
    _hidden = _PARTITION_SCHEMA
    _pin: int | None = None

    def __init__(
        self, folder: Folder, schema: StructType, date_column: str | None = None
    ):
        self.spark, self.folder = folder.spark, folder
        self.name = folder.path.rpartition("/")[2]
        self.schema = schema
        self.date_column = date_column

    def tags(self) -> list[str]:
        """Return the tags of the committed writes, oldest first."""
        return [write_id.tag for write_id in self._finished()]

    def last_number(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((write_id.number for write_id in self._finished()), default=0)

    def is_new(self) -> bool:
        return not self.last_number()

    def has(self, tag: str | None) -> bool:
        """Return whether a write with this tag has been committed."""
        return tag is not None and tag in self.tags()

    def pinned(self):
        """Return a copy for one read-modify-write, which fails if another write commits first."""
        table = copy.copy(self)
        table._pin = self.last_number()
        return table

    def _basis(self) -> int:
        return self.last_number() if self._pin is None else self._pin

    def _finished(self) -> list[_WriteId]:
        return _parse_write_ids((self.folder / "_finished").names())

    def _started(self) -> list[_WriteId]:
        return _parse_write_ids(
            [name.removeprefix("write=") for name in self.folder.names()]
        )

    def _next_write(self, tag: str | None) -> _WriteId:
        version = 1 + max((write_id.number for write_id in self._started()), default=0)
        write_id = _WriteId(version, tag or uuid.uuid4().hex)
        if not self._home(write_id).claim():
            raise ConcurrentWriteError(
                f"Another job has begun the same write to {self.name}."
            )
        return write_id

    def _home(self, write_id: _WriteId | str) -> Folder:
        return self.folder / f"write={write_id}"

    def _scan(self, *folders: Folder) -> DataFrame:
        schema = schemas.columns(self.schema, self._hidden)
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder.path)
        return reader.parquet(*[folder.path for folder in folders])

    def _within(self, period: Period) -> Column:
        if not self.date_column:
            return lit(True)
        return period.whole_months().contains("month") & period.contains(
            self.date_column
        )

    def _write(
        self,
        df: DataFrame,
        write_id: _WriteId,
        base_version: int | None,
        partition_cols: list[str],
        *metrics: Column,
    ) -> WriteMetrics:
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        df = df.hint("rebalance", *partition_cols) if partition_cols else df
        observation = Observation()
        writer = df.observe(observation, *metrics).write.partitionBy(*partition_cols)
        writer.mode("append").parquet(self._home(write_id).path)
        # Optimistic concurrency: the later writer wins, so a crashed job leaves no stale lock.
        if base_version is not None and (
            self._started()[-1] != write_id or self.last_number() != base_version
        ):
            raise ConcurrentWriteError(
                f"Another job wrote to {self.name} meanwhile. Run this one again."
            )
        (self.folder / f"_finished/{write_id}").create()
        return WriteMetrics(**observation.get)


class AppendTable(_Table):
    """An append-only table whose rows are the union of all committed writes."""

    def read(self, period: Period = ALL_TIME, through: int | None = None) -> DataFrame:
        """Return the rows in ``period`` as of version ``through``, which defaults to the latest."""
        visible_writes = {
            w for w in self._finished() if through is None or w.number <= through
        }
        df = self._scan(self.folder) if visible_writes else self._scan()
        excluded_writes = [
            str(write_id)
            for write_id in self._started()
            if write_id not in visible_writes
        ]
        predicate = ~col("write").isin(excluded_writes) & self._within(period)
        return df.filter(predicate).select(*self.schema.names)

    def read_writes(self, *tags: str) -> DataFrame:
        """Return the rows appended with the given tags."""
        folders = [
            self._home(write_id)
            for write_id in self._finished()
            if write_id.tag in tags
        ]
        return self._scan(*folders).select(*self.schema.names)

    def read_between(self, after: int, through: int) -> DataFrame:
        """Return the rows appended in versions ``after`` (exclusive) to ``through`` (inclusive)."""
        folders = [
            self._home(write_id)
            for write_id in self._finished()
            if after < write_id.number <= through
        ]
        return self._scan(*folders).select(*self.schema.names)

    def append(self, df: DataFrame, tag: str | None = None) -> WriteMetrics:
        """Append ``df``. Untagged appends to an unpinned table, such as a log, can be concurrent."""
        base_version = self._basis() if tag else self._pin
        if self.has(tag):
            return WriteMetrics()
        partition_exprs = (
            {"month": month_start(self.date_column)} if self.date_column else {}
        )
        df = df.to(self.schema).withColumns(partition_exprs)
        write_id = self._next_write(tag)
        return self._write(
            df, write_id, base_version, [*partition_exprs], count("*").alias("inserted")
        )


class KeyedTable(_Table):
    """A single-writer table with one row per key.

    With a ``date_column``, it is partitioned by month and station bucket; the first write fixes the
    bucket count. Each write rewrites the partitions affected by its scope, and lists those retained
    from earlier writes in a small manifest table, ``_kept``.
    """

    _hidden = schemas.columns(schemas.AUDIT, _PARTITION_SCHEMA)

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        date_column: str | None = None,
        num_buckets: int = 1,
    ):
        super().__init__(folder, schema, date_column)
        self.key, self._buckets = list(key), num_buckets
        self.values = [name for name in schema.names if name not in key]
        self._opened: dict[_WriteId, DataFrame] = {}

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        return self._current().filter(self._within(period)).select(*self.schema.names)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the partitions that the keys in ``keys_df`` map to."""
        return self._current().filter(self._touched(keys_df)).select(*self.schema.names)

    def old_around(self, keys_df: DataFrame) -> DataFrame:
        """Like ``read_around``, but packed as key, ``old`` and ``audit`` for a ``paired`` upsert."""
        return pack_existing_rows(
            self._current().filter(self._touched(keys_df)), self.key, self.values
        )

    def read_audited(self, period: Period = ALL_TIME) -> DataFrame:
        """Return the rows with the audit columns ``computed_at``, ``action`` and ``changed``.

        ``action`` and ``changed`` are null for rows that the latest write did not modify.
        """
        is_latest = col("revision") == self.last_number()
        audit_exprs = {
            name: when(is_latest, col(name)) for name in ("action", "changed")
        }
        df = self._current().filter(self._within(period))
        return df.withColumns(audit_exprs).drop("revision", *_PARTITION_SCHEMA.names)

    def written_after(self, version: int) -> DataFrame:
        """Return the rows inserted or updated after ``version``."""
        predicate = (
            f"int(substring_index(write, '_', 1)) > {version} AND revision > {version}"
        )
        return self._current().filter(predicate).select(*self.schema.names)

    def span(self) -> Period:
        """Return the table's date range, reading only its first and last months."""
        month_range = (
            EMPTY_PERIOD
            if self.is_new()
            else Period.spanning(self._partitions(), "month")
        )
        if month_range.is_empty:
            return EMPTY_PERIOD
        boundary_df = self._current().filter(
            f"month IN (DATE '{month_range.start}', DATE '{month_range.end}')"
        )
        return Period.spanning(boundary_df, self.date_column)

    def upsert(
        self,
        df: DataFrame,
        scope: Scope = ALL_TIME,
        tag: str | None = None,
        on_match: OnMatch | None = None,
        paired: bool = False,
    ) -> WriteMetrics:
        """Insert new keys and update existing ones. ``df`` must have unique keys, all in ``scope``.

        ``on_match(existing, new)`` can override the values written for a matched key.

        A caller that already reads the existing rows can skip the join with ``paired``. ``df`` must
        then hold all of ``old_around(scope)`` plus the keys to insert, with any values to write in
        the ``new`` column.
        """
        return self._merge(df, scope, tag, "paired" if paired else "full", on_match)

    def replace(
        self, df: DataFrame, scope: Scope = ALL_TIME, tag: str | None = None
    ) -> WriteMetrics:
        """Like ``upsert``, but also delete existing keys in ``scope`` that are missing from ``df``."""
        return self._merge(df, scope, tag, "left", None)

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer use, for the retention policy to expire."""
        referenced_folders = self._older_homes()
        retained_df = self._kept()
        latest_version = self.last_number()
        older_paths = {
            self._home(write_id).path
            for write_id in self._started()
            if write_id.number < latest_version
        }
        stale_partitions = (
            self._scan(*referenced_folders)
            .select(*retained_df.columns)
            .subtract(retained_df)
            .collect()
        )
        return sorted(
            older_paths - {folder.path for folder in referenced_folders}
        ) + sorted(
            f"{self._home(write_id).path}/month={month}/bucket={bucket}"
            for write_id, month, bucket in stale_partitions
        )

    def _kept(self) -> DataFrame:
        """Return the partitions retained from earlier writes, at most one per month and bucket."""
        for latest_write in self._finished()[-1:]:
            if (manifest_folder := self._home(latest_write) / "_kept").names():
                # Dynamic partition pruning only applies if this side of the join has a filter.
                manifest_df = self.spark.read.schema(_PARTITION_SCHEMA).parquet(
                    manifest_folder.path
                )
                return manifest_df.filter(col("write") != str(latest_write))
        return create_empty_df(self.spark, _PARTITION_SCHEMA)

    def _older_homes(self) -> list[Folder]:
        return [
            self._home(row.write)
            for row in self._kept().select("write").distinct().collect()
        ]

    def _partitions(self) -> DataFrame:
        latest_df = self._scan(self._home(self._finished()[-1]))
        return latest_df.select(*_PARTITION_SCHEMA.names).union(self._kept())

    def _current(self) -> DataFrame:
        for latest_write in self._finished()[-1:]:
            if (df := self._opened.get(latest_write)) is None:
                df = self._scan(self._home(latest_write))
                if (self._home(latest_write) / "_kept").names():
                    partition_key = concat_ws("/", *_PARTITION_SCHEMA.names)
                    retained_df = broadcast(
                        self._kept().select(partition_key.alias("kept"))
                    )
                    older_df = self._scan(*self._older_homes())
                    df = df.unionByName(
                        older_df.join(
                            retained_df,
                            partition_key == retained_df["kept"],
                            "left_semi",
                        )
                    )
                self._opened = {latest_write: df}
            return df
        return self._scan()

    def _place(self) -> dict[str, Column]:
        if not self.date_column:
            return {}
        num_buckets = self.folder.settle("buckets", self._buckets)
        return {
            "month": month_start(self.date_column),
            "bucket": bucket_id("station_id", num_buckets),
        }

    def _touched(self, scope: Scope) -> Column:
        """Build a partition filter that matches the partitions affected by ``scope``."""
        if not self.date_column:
            return lit(True)
        if isinstance(scope, Period):
            return scope.whole_months().contains("month")
        partitions = (
            scope.withColumns(self._place())
            .selectExpr(_PARTITION_ID_EXPR)
            .distinct()
            .collect()
        )
        ids_sql = ", ".join(
            f"{partition_id}L"
            for (partition_id,) in partitions
            if partition_id is not None
        )
        return expr(
            f"coalesce({_PARTITION_ID_EXPR} IN ({ids_sql}), false)"
            if ids_sql
            else "false"
        )

    def _other_keys(self, existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Anti-join against ``keys_df``, encoding its days as monthly bitmasks to move less data."""
        if not self.date_column:
            return existing_df.join(keys_df, self.key, "anti")
        series_cols = [name for name in self.key if name != self.date_column]
        day_bit = f"shiftleft(1L, day({self.date_column}))"
        monthly_keys = keys_df.groupBy(
            *series_cols, month_start(self.date_column).alias("month")
        )
        monthly_keys = monthly_keys.agg(expr(f"bit_or({day_bit}) AS day_bits"))
        joined_df = existing_df.join(monthly_keys, [*series_cols, "month"], "left")
        return joined_df.filter(f"(coalesce(day_bits, 0) & {day_bit}) = 0")

    def _merge(
        self,
        df: DataFrame,
        scope: Scope,
        tag: str | None,
        how: str,
        on_match: OnMatch | None,
    ) -> WriteMetrics:
        base_version = self._basis()
        if self.has(tag):
            return WriteMetrics()
        write_id = self._next_write(tag)
        partition_filter = self._touched(scope)
        in_scope = (
            self._within(scope) if isinstance(scope, Period) else partition_filter
        )
        is_current_revision = col("revision") == write_id.number
        partition_exprs = self._place()
        is_first_write = self.is_new()
        if how == "paired":
            merged_df = apply_audit_columns(df, self.key, write_id.number)
            merged_df = merged_df.withColumns(partition_exprs).filter(
                partition_filter | is_current_revision
            )
        elif is_first_write:
            merged_df = build_initial_inserts(df.to(self.schema), write_id.number)
        else:
            df = df.to(self.schema)
            existing_df = self._current().filter(partition_filter)
            merged_df = merge_rows(
                df, existing_df, self.key, write_id.number, how, on_match
            )
            if how == "left" and isinstance(scope, Period):
                merged_df = merged_df.union(
                    existing_df.filter(~in_scope).select(*merged_df.columns)
                )
            elif how == "left":
                merged_df = merged_df.union(
                    self._other_keys(existing_df, scope).select(*merged_df.columns)
                )
        if not is_first_write and self.date_column and scope != ALL_TIME:
            retained_df = self._partitions().filter(~partition_filter).distinct()
            retained_df.write.parquet((self._home(write_id) / "_kept").path)

        # Reject out-of-scope rows: their month and bucket would collide with a retained partition.
        scope_error = raise_error(
            f"A row for {self.name} lies outside the period being written."
        )
        validated_revision = when(
            ~is_current_revision | in_scope, col("revision")
        ).otherwise(scope_error)
        return self._write(
            merged_df.withColumns(partition_exprs).withColumn(
                "revision", validated_revision
            ),
            write_id,
            base_version,
            [*partition_exprs],
            count_if(is_current_revision & (col("action") == labels.INSERTED)).alias(
                "inserted"
            ),
            count_if(is_current_revision & (col("action") == labels.UPDATED)).alias(
                "updated"
            ),
        )


def _parse_write_ids(names: list[str]) -> list[_WriteId]:
    parts = (name.partition("_") for name in names)
    return sorted(
        _WriteId(int(version), tag) for version, _, tag in parts if version.isdigit()
    )
