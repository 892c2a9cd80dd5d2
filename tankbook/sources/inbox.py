"""List, read and archive invoice files on the executors.

Spark's ``binaryFile`` source is unsuitable: it skips empty files and names that begin with ``_`` or
``.``, collects the full listing on the driver, and can't move files. ``root`` is any URI supported
by ``pyarrow.fs``, or a path mounted on every executor, and all other paths are relative to it.
Paths are kept as written in the folder list and normalized only for file system access.
"""

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    lit,
    min_by,
    split,
    struct,
    when,
)

from tankbook.functions.invoice_xml import DOCUMENT_SCHEMA, with_parsed_xml
from tankbook.partitioning import (
    repartition_by_row_count,
    repartition_evenly,
    repartition_by_range,
)
from tankbook.schemas import BYTES, TEXT, TIMESTAMP_NTZ, columns
from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)

# Each inbox folder's archive for processed files, and the archive's subfolder for replaced versions.
ARCHIVE_DIR = "procesados"
REPLACED_DIR = "reemplazados"

_FOLDERS_PER_TASK = 100
_FILES_PER_TASK = 20_000
_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 256
_BYTES_PER_BATCH = 4 << 20
_LISTING_ARROW_SCHEMA = pa.schema(
    {"file_path": pa.string(), "modified_at": pa.timestamp("us")}
)
_LISTING_SPARK_SCHEMA = columns(file_path=TEXT, modified_at=TIMESTAMP_NTZ)
_MOVE_RESULT_TYPE = pa.struct({"final_path": pa.string(), "move_error": pa.string()})

MoveFunction = Callable[[fs.FileSystem, str], str]


def open_root(root: str) -> fs.SubTreeFileSystem:
    """Return a file system whose paths are relative to ``root``."""
    if urlsplit(root).scheme in ("", "file"):
        local_path = posixpath.abspath(root.removeprefix("file:"))
        return fs.SubTreeFileSystem(local_path, fs.LocalFileSystem())
    filesystem, path = fs.FileSystem.from_uri(root)
    return fs.SubTreeFileSystem(path, filesystem)


def is_unsafe_path(folder: Column) -> Column:
    """Check whether a path is empty, absolute or escapes the root. Such folders are never opened."""

    def update_depth(depth: Column, segment: Column) -> Column:
        next_depth = depth + when(segment == "..", -1).when(
            segment.isin("", "."), 0
        ).otherwise(1)
        return when(next_depth >= 0, next_depth)

    depth = aggregate(split(folder, "/"), lit(0), update_depth)
    return folder.rlike(r"\A(/|\z)") | depth.isNull()


def list_files(root: str, folders: DataFrame) -> DataFrame:
    """List each ``file_path`` directly under each ``folder``, without per-file metadata calls.

    ``modified_at`` is null unless the listing includes it, as on object stores. Missing folders
    yield no rows. Folders are deduplicated by normalized path, preferring the entry that is already
    normalized and otherwise the lowest ``entry_id``.
    """

    def normalize_paths(paths: pa.Array) -> pa.Array:
        return pa.array(map(posixpath.normpath, paths.to_pylist()), pa.string())

    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_root(root)
        files = (
            (f"{folder}/{name}", mtime_us)
            for batch in batches
            for folder in batch["folder"].to_pylist()
            for name, mtime_us in _list_folder(filesystem, posixpath.normpath(folder))
        )
        while chunk := list(islice(files, _NAMES_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_LISTING_ARROW_SCHEMA)

    safe_folders = folders.filter(~is_unsafe_path(col("folder")))
    safe_folders = safe_folders.withColumn(
        "place", arrow_udf(normalize_paths, "string")("folder")
    )
    preferred_path = min_by("folder", struct(col("folder") != col("place"), "entry_id"))
    unique_folders = repartition_by_row_count(
        safe_folders, "place", _FOLDERS_PER_TASK
    ).groupBy("place")
    unique_folders = unique_folders.agg(preferred_path.alias("folder"))
    return unique_folders.mapInArrow(list_batches, _LISTING_SPARK_SCHEMA)


def with_modification_times(root: str, listing: DataFrame) -> DataFrame:
    """Return each ``file_path`` with its UTC ``modified_at``, fetching any missing from ``listing``.

    Fetching takes one call per file, so large folders are repartitioned across all tasks. Files
    that no longer exist at lookup time are dropped.
    """

    def fill_mtimes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_root(root)
        for batch in batches:
            paths = batch["file_path"].to_pylist()
            mtimes = [
                _changed_at(filesystem, path) if mtime_us is None else mtime_us
                for path, mtime_us in zip(
                    paths, batch["modified_at"].cast("int64").to_pylist()
                )
            ]
            yield pa.record_batch(
                [paths, mtimes], schema=_LISTING_ARROW_SCHEMA
            ).drop_null()

    return repartition_evenly(
        listing.to(_LISTING_SPARK_SCHEMA), "file_path"
    ).mapInArrow(fill_mtimes, _LISTING_SPARK_SCHEMA)


def read_files(root: str, listing: DataFrame) -> DataFrame:
    """Add each file's ``content`` or a ``read_error``, and its parsed attributes as ``xml``.

    Large folders are repartitioned across all tasks. Files are read and parsed in one step, since a
    separate step would need a second Python worker per task and send all bytes to that worker too.
    """

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = open_root(root)
        for batch in batches:
            while batch.num_rows:
                paths = batch["file_path"].slice(0, _FILES_PER_BATCH).to_pylist()
                contents, errors = zip(*_read_batch(filesystem, paths))
                chunk = batch.slice(0, len(contents))
                batch = batch.slice(len(contents))
                chunk = chunk.append_column("content", pa.array(contents, pa.binary()))
                chunk = chunk.append_column("read_error", pa.array(errors, pa.string()))
                yield with_parsed_xml(chunk)

    schema = columns(
        listing.schema, content=BYTES, read_error=TEXT, xml=DOCUMENT_SCHEMA
    )
    return repartition_by_range(listing, "file_path", _FILES_PER_TASK).mapInArrow(
        read_batches, schema
    )


def move_to_archive(filesystem: fs.FileSystem, path: str) -> str:
    """Move a file to the archive, unless already moved, and return its archive path."""
    folder, _, name = path.rpartition("/")
    final_path = f"{folder}/{ARCHIVE_DIR}/{name}"
    path = posixpath.normpath(path)
    target = posixpath.normpath(final_path)
    source_info, target_info = filesystem.get_file_info([path, target])
    if source_info.is_file and not target_info.is_file:
        # Try the move first: the archive usually exists, and creating it would lock the whole folder.
        with suppress(OSError):
            filesystem.move(path, target)
            return final_path
    if source_info.is_file:
        if target_info.is_file:
            # Back up the existing file, since an archived tax document must never be overwritten.
            backup_dir = (
                f"{posixpath.dirname(target)}/{REPLACED_DIR}/{uuid.uuid4().hex}"
            )
            filesystem.create_dir(backup_dir)
            filesystem.move(target, f"{backup_dir}/{name}")
        filesystem.create_dir(posixpath.dirname(target))
        filesystem.move(path, target)
    elif not target_info.is_file:
        raise FileNotFoundError(f"{path} disappeared before it could be archived.")
    return final_path


def archive(
    root: str,
    files: DataFrame,
    should_archive: Column,
    move: MoveFunction = move_to_archive,
) -> DataFrame:
    """Add ``final_path``. As a side effect, evaluating it moves files matching ``should_archive``.

    Files that can't be moved stay in place, with the cause in ``move_error``. Tasks are safe to retry.
    """

    def try_move(filesystem: fs.FileSystem, path: str) -> tuple[str | None, str | None]:
        try:
            return move(filesystem, path), None
        except OSError as error:
            return None, _format_error(error)

    def move_batch(paths: pa.Array) -> pa.Array:
        filesystem = open_root(root)
        return pa.array(
            [path and try_move(filesystem, path) for path in paths.to_pylist()],
            _MOVE_RESULT_TYPE,
        )

    move_udf = arrow_udf(
        move_batch, "final_path string, move_error string"
    ).asNondeterministic()
    return (
        repartition_by_range(files, "file_path", _FILES_PER_TASK)
        .withColumn("moved", move_udf(when(should_archive, col("file_path"))))
        .select(*files.columns, "moved.*")
        .withColumn("final_path", coalesce("final_path", "file_path"))
    )


def _list_folder(
    filesystem: fs.SubTreeFileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield each file's name and modification time in microseconds (None if not in the listing)."""
    if filesystem.get_file_info(folder).type != fs.FileType.Directory:
        return
    if isinstance(filesystem.base_fs, fs.LocalFileSystem):
        # Scan mounted folders lazily to avoid holding the full listing in memory.
        with os.scandir(f"{filesystem.base_path}{folder}") as entries:
            yield from ((entry.name, None) for entry in entries if entry.is_file())
    else:
        entries = filesystem.get_file_info(fs.FileSelector(folder))
        yield from (
            (entry.base_name, entry.mtime_ns // 1000)
            for entry in entries
            if entry.is_file
        )


def _changed_at(filesystem: fs.FileSystem, path: str) -> int | None:
    file_info = filesystem.get_file_info(posixpath.normpath(path))
    return file_info.mtime_ns // 1000 if file_info.is_file else None


def _read_batch(
    filesystem: fs.FileSystem, paths: list[str]
) -> Iterator[tuple[bytes, str | None]]:
    """Read whole files in order, stopping once their total size reaches ``_BYTES_PER_BATCH``."""
    bytes_read = 0
    for path in paths:
        content, error = _read(filesystem, path)
        yield content, error
        bytes_read += len(content)
        if bytes_read >= _BYTES_PER_BATCH:
            return


def _read(filesystem: fs.FileSystem, path: str) -> tuple[bytes, str | None]:
    try:
        with filesystem.open_input_file(posixpath.normpath(path)) as file:
            return file.read(), None
    except OSError as error:
        return b"", _format_error(error)


def _format_error(error: OSError) -> str:
    return f"{type(error).__name__}: {error}"
