"""Fault injection helpers to simulate a crash at a chosen write and check what a job reads."""

import os
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql.functions import raise_error


def patch_to_fail(table, method):
    return mock.patch.object(table, method, side_effect=OSError("power cut"))


@contextmanager
def stopped_at(table, method):
    with patch_to_fail(table, method), pytest.raises(Exception, match="power cut"):
        yield


@contextmanager
def stopped_after(table, method):
    original_write = getattr(table, method)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("power cut")

    patcher = mock.patch.object(table, method, write_then_fail)
    with patcher, pytest.raises(Exception, match="power cut"):
        yield


@contextmanager
def unreadable(*paths):
    """Temporarily zero-fill files so that reads fail, preserving their sizes and timestamps."""
    assert paths

    def overwrite(path, content):
        original_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {path: path.read_bytes() for path in paths}
    for path, content in original_contents.items():
        overwrite(path, bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            overwrite(path, content)


def with_unreadable_facts(sources):
    return sources.facts_where(raise_error("an old fact was read").cast("boolean"))


def with_read_counter(df):
    """Return a pass-through DataFrame and an accumulator counting the rows that tasks read."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter
