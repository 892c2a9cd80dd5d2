"""Detect changes in externally written source tables by tracking added and removed files."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tankbook import schemas
from tankbook.frames import union_by_name
from tankbook.partitioning import build_pushdown_filter, get_partition_count
from tankbook.sources.folders import Folder
from tankbook.sources.tables import AppendTable

# Include size and modification time so that a file overwritten at the same path gets a new ID.
_FILE_ID_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
_MAX_EXPLICIT_PATHS = 20_000


def with_file_id(scan_df: DataFrame) -> DataFrame:
    return scan_df.withColumn("file_id", expr(_FILE_ID_EXPR))


class InputFileLog:
    """A change log of added (+1) and removed (-1) files. Each write creates a new version."""

    def __init__(self, folder: Folder):
        self.log = AppendTable(
            folder, schemas.columns(file_id=schemas.ID, change=schemas.COUNT)
        )

    def look(self, paths: Iterable[str]) -> int:
        """Log file changes under ``paths`` without opening the files, and return the latest version."""
        negated_log_df = self.log.read().withColumn("change", -col("change"))
        changes_df = _compute_net_changes(
            union_by_name(negated_log_df, *map(self._list, paths))
        )
        if self.log.is_new() or not changes_df.isEmpty():
            self.log.append(changes_df)
        return self.log.last_number()

    def added(self, old_version: int, new_version: int) -> DataFrame:
        """Return the ``file_id`` of each file present in ``new_version`` but not ``old_version``."""
        return (
            _compute_net_changes(self.log.read_between(old_version, new_version))
            .filter("change > 0")
            .select("file_id")
        )

    def any_gone(self, old_version: int, new_version: int) -> bool:
        return (
            not _compute_net_changes(self.log.read_between(old_version, new_version))
            .filter("change < 0")
            .isEmpty()
        )

    def added_rows(
        self, scan_df: DataFrame, old_version: int, new_version: int
    ) -> DataFrame:
        """Filter a scan from ``with_file_id`` to rows in files added between the two versions.

        Filter pushdown skips all other files, unless too many files were added.
        """
        added_df = self.added(old_version, new_version)
        return scan_df.filter(
            build_pushdown_filter(added_df, _MAX_EXPLICIT_PATHS)
        ).join(added_df, "file_id", "left_semi")

    def _list(self, path: str) -> DataFrame:
        files_df = with_file_id(self.log.spark.read.format("binaryFile").load(path))
        # Coalesce because Spark sizes partitions by file size, even though no content is read.
        return files_df.selectExpr("file_id", "1L AS change").coalesce(
            get_partition_count(files_df)
        )


def _compute_net_changes(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.groupBy("file_id")
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
