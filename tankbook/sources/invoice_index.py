"""Index for locating invoices without scanning the registry or the fact tables.

The index is plain Parquet, hash-partitioned and sorted by uuid. It holds one narrow entry per
registry row and invoice line, and is updated incrementally from each input file and warehouse
append. Other programs can therefore write facts without updating the index themselves.

Entries are independent of each other, and checkpoints advance only after the entries are written.
An interrupted job leaves at worst some duplicates, which don't affect lookup results. The index
holds only derived data: if its folder is deleted, the next load rebuilds it.

Each load appends a file to the affected buckets. ``compact`` rewrites them as a new generation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lit

from tankbook import schemas
from tankbook.frames import create_empty_df, union_by_name
from tankbook.partitioning import (
    bucket_id,
    apply_bloom_filter,
    join_lookup,
    build_pushdown_filter,
)
from tankbook.sources.folders import Folder
from tankbook.sources.input_files import InputFileLog, with_file_id
from tankbook.sources.tables import AppendTable

_LINE_KEY_FIELDS = schemas.columns(uuid=schemas.TEXT, line_no=schemas.INTEGER)
_ENTRY_SCHEMA = schemas.columns(
    _LINE_KEY_FIELDS, seen_in=schemas.TEXT, file_id=schemas.ID
)


class InvoiceIndex:
    """Maps the uuids in the warehouse's ``tables`` and in input files to their source table names.

    The bucket count is fixed on first use.
    """

    def __init__(self, folder: Folder, tables: list[AppendTable], num_buckets: int):
        self.spark = folder.spark
        self.folder = folder
        self.files = InputFileLog(folder / "files")
        self._tables, self._buckets = tables, num_buckets

    def catch_up(self, input_paths: Mapping[str, str] | None = None) -> None:
        """Index new warehouse appends and new files under ``input_paths`` (table name to path).

        Files already indexed are listed but not opened. Entries of deleted files become stale.
        """
        entry_dfs = []
        latest_versions = {table.name: table.last_number() for table in self._tables}
        for table in self._tables:
            if (checkpoint := self._taken(table.name)) < latest_versions[table.name]:
                entry_dfs.append(
                    _to_index_entries(
                        table.read_between(checkpoint, latest_versions[table.name]),
                        table.name,
                    )
                )
        if input_paths is not None:
            latest_versions["files"] = files_version = self.files.look(
                input_paths.values()
            )
            if (checkpoint := self._taken("files")) < files_version and input_paths:
                lines_df = union_by_name(
                    *[
                        _to_index_entries(self._lines(path), name)
                        for name, path in input_paths.items()
                    ]
                )
                entry_dfs.append(
                    self.files.added_rows(lines_df, checkpoint, files_version)
                )
        if entry_dfs:
            self._store(union_by_name(*entry_dfs), self._entries())
            for source, version in latest_versions.items():
                (self.folder / f"taken/{source}/{version}").create()

    def entries_near(self, invoices_df: DataFrame) -> DataFrame:
        """Return all entries for the uuids in a materialized table, possibly with false positives.

        The result has the columns ``uuid``, ``line_no``, ``seen_in`` and ``in_warehouse``.
        """
        uuids_df = invoices_df.select("uuid").filter("uuid IS NOT NULL")
        bucket_names = {
            f"bucket={row[0]}"
            for row in uuids_df.select(self._bucket()).distinct().collect()
        }
        entries_folder = self._entries()
        bucket_paths = [
            (entries_folder / name).path
            for name in entries_folder.names()
            if name in bucket_names
        ]
        entries_df = create_empty_df(self.spark, _ENTRY_SCHEMA)
        if bucket_paths:
            entries_df = (
                self.spark.read.schema(_ENTRY_SCHEMA)
                .parquet(*bucket_paths)
                .filter(build_pushdown_filter(uuids_df))
            )
            entries_df = apply_bloom_filter(entries_df, uuids_df)
        entries_df = self._still_true(entries_df, self.files.log.last_number())
        return entries_df.select(
            *_LINE_KEY_FIELDS.names, "seen_in", isnull("file_id").alias("in_warehouse")
        )

    def compact(self) -> int:
        """Compact the index without reading the fact tables, and return its entry count.

        Duplicates and entries of deleted input files are dropped. The new generation is committed
        only once fully written, and the old one is left for the retention policy to expire.
        """
        if not any(name.startswith("bucket=") for name in self._entries().names()):
            return 0
        entries_df = self.spark.read.schema(_ENTRY_SCHEMA).parquet(self._entries().path)
        entries_df = self._still_true(entries_df, self._taken("files")).select(
            *_ENTRY_SCHEMA.names
        )
        generation = 1 + max(self._generations())
        output_folder = self._entries(generation)
        self._store(entries_df.distinct(), output_folder)
        (self.folder / f"taken/generation/{generation}").create()
        return self.spark.read.schema(_ENTRY_SCHEMA).parquet(output_folder.path).count()

    def superseded_folders(self) -> list[str]:
        """Return the paths of the generations older than the current one."""
        current_generation = self._taken("generation")
        return [
            self._entries(generation).path
            for generation in self._generations()
            if generation < current_generation
        ]

    def _entries(self, generation: int | None = None) -> Folder:
        generation = self._taken("generation") if generation is None else generation
        return self.folder / (f"entries-{generation}" if generation else "entries")

    def _generations(self) -> list[int]:
        parts = (name.partition("-") for name in self.folder.names())
        return sorted(
            int(generation or 0)
            for prefix, _, generation in parts
            if prefix == "entries"
        )

    def _still_true(self, entries_df: DataFrame, version: int) -> DataFrame:
        """Filter to entries from warehouse tables or from input files present at ``version``."""
        active_files_df = self.files.added(0, version).withColumn(
            "is_present", lit(True)
        )
        return join_lookup(entries_df, active_files_df, ["file_id"], "left").filter(
            "file_id IS NULL OR is_present"
        )

    def _taken(self, source: str) -> int:
        return max(map(int, (self.folder / f"taken/{source}").names()), default=0)

    def _lines(self, path: str) -> DataFrame:
        return with_file_id(self.spark.read.schema(_LINE_KEY_FIELDS).parquet(path))

    def _bucket(self) -> Column:
        return bucket_id("uuid", self.folder.settle("buckets", self._buckets))

    def _store(self, entries_df: DataFrame, output_folder: Folder) -> None:
        bucketed_df = entries_df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        writer = bucketed_df.sortWithinPartitions("bucket", "uuid").write.partitionBy(
            "bucket"
        )
        # Use zstd because the default codec doesn't compress random hex strings.
        writer.mode("append").parquet(output_folder.path, compression="zstd")


def _to_index_entries(df: DataFrame, table_name: str) -> DataFrame:
    return df.withColumn("seen_in", lit(table_name)).to(_ENTRY_SCHEMA)
