"""Test warehouse tables and scratch storage."""

import re
import shutil
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark import TaskContext

from tankbook.period import EMPTY_PERIOD, Period
from tankbook.sources.books import Books
from tankbook.sources.folders import Folder
from tankbook.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_folder,
)
from tankbook.sources.tables import WriteMetrics
from tankbook.sources.warehouse import Warehouse
from tests.builders import day, dec, sale
from tests.comparing import assert_same_rows, values
from tests.faults import unreadable
from tests.settings import LARGE_DATA_CONF, configured

FEBRUARY = Period(day("2025-02-01"), day("2025-02-28"))


@pytest.fixture
def table(warehouse):
    table = warehouse.balances
    table.upsert(balances(table, {"01-31": 1, "02-01": 2, "02-02": 3, "03-01": 4}))
    return table


def balances(table, closing_by_day):
    rows = [
        (1, 1, day(f"2025-{date}"), dec(closing))
        for date, closing in closing_by_day.items()
    ]
    return table.spark.createDataFrame(rows, table.schema)


def by_day(df, column="closing"):
    return {
        f"{date:%m-%d}": value for date, value in values(df, "business_date", column)
    }


def list_data_files(table, pattern="*"):
    return set(Path(table.folder.path).glob(f"write={pattern}/month=*/**/*.parquet"))


def copy_write(table, version, finished=True):
    root = Path(table.folder.path)
    latest_write = max((root / "_finished").iterdir()).name
    shutil.copytree(
        root / f"write={latest_write}", root / f"write={version:06d}_copy{version}"
    )
    if finished:
        (root / f"_finished/{version:06d}_copy{version}").mkdir()


def get_partition_filters(df, capsys):
    df.explain("formatted")
    return " ".join(re.findall("PartitionFilters: .*", capsys.readouterr().out))


def test_upsert_inserts_updates_and_sets_audit_columns(table):
    timestamps_before = by_day(table.read_audited(), "computed_at")
    metrics = table.upsert(balances(table, {"02-01": 2, "02-02": 30, "02-03": 5}))

    assert metrics == WriteMetrics(inserted=1, updated=2)
    audited_df = table.read_audited()
    assert by_day(audited_df) == {
        "01-31": 1,
        "02-01": 2,
        "02-02": 30,
        "02-03": 5,
        "03-01": 4,
    }
    expected_actions = [None, "actualizado", "actualizado", "insertado", None]
    assert list(by_day(audited_df, "action").values()) == expected_actions
    assert list(by_day(audited_df, "changed").values()) == [
        None,
        False,
        True,
        False,
        None,
    ]
    timestamps_after = by_day(audited_df, "computed_at")
    assert (
        timestamps_after["01-31"]
        == timestamps_before["01-31"]
        < timestamps_after["02-01"]
    )


def test_period_prunes_partitions_on_write_and_read(table, capsys):
    pruned_files = [
        path for path in list_data_files(table) if "month=2025-02-01" not in str(path)
    ]
    table.upsert(
        balances(table, {"02-02": 30}), Period(day("2025-02-02"), day("2025-02-02"))
    )

    assert [Path(path).parent.name for path in table.superseded_folders()] == [
        "month=2025-02-01"
    ]
    assert re.search(
        r"month#\d+ >= 2025-02-01", get_partition_filters(table.read(FEBRUARY), capsys)
    )
    with unreadable(*pruned_files):
        assert by_day(table.read(FEBRUARY)) == {"02-01": 2, "02-02": 30}


def test_upsert_rewrites_only_affected_month_partitions(table):
    updates_df = balances(table, {"01-31": 10, "03-02": 50})
    table.upsert(updates_df, updates_df, "ends")

    partitions = sorted(
        path.name for path in Path(table.folder.path).glob("*_ends/month=*")
    )
    assert partitions == ["month=2025-01-01", "month=2025-03-01"]
    assert values(table.read(), "closing") == [2, 3, 4, 10, 50]
    assert values(table.written_after(1), "closing") == [10, 50]
    assert table.span() == Period(day("2025-01-31"), day("2025-03-02"))


def test_only_affected_station_buckets_are_rewritten(spark, tmp_path):
    table, expected = Warehouse(spark, str(tmp_path), station_buckets=24).balances, {}

    def make_balances(station_ids, closing):
        rows = [
            (station_id, 1, day("2025-01-01"), dec(closing))
            for station_id in station_ids
        ]
        return materialize(spark.createDataFrame(rows, table.schema), "rows")

    def upsert_and_count_written_rows(tag, station_ids):
        updates_df = make_balances(station_ids, len(tag))
        table.upsert(updates_df, updates_df, tag)
        expected.update(dict.fromkeys(station_ids, len(tag)))
        assert values(table.read(), "station_id", "closing") == sorted(expected.items())
        return spark.read.parquet(*map(str, list_data_files(table, f"*_{tag}"))).count()

    assert upsert_and_count_written_rows("a", range(300)) == 300
    assert len(list_data_files(table)) == 24

    # Bucket assignments are preserved when the table is reopened with a different bucket count.
    table = Warehouse(spark, str(tmp_path), station_buckets=5).balances
    assert upsert_and_count_written_rows("bb", [7]) < 30
    assert upsert_and_count_written_rows("ccc", [8, 300]) < 60
    assert table.read_around(make_balances([7], 0)).count() < 30

    table.replace(make_balances([10], 9), make_balances([9, 10], 0), "gone")
    expected |= {10: 9}
    del expected[9]
    assert upsert_and_count_written_rows("dddd", [7]) < 30

    stale_files = [
        p for path in table.superseded_folders() for p in Path(path).rglob("*.parquet")
    ]
    with unreadable(*stale_files):
        assert values(table.read(), "station_id", "closing") == sorted(expected.items())
    assert len(list_data_files(table) - set(stale_files)) == 24


def test_table_is_intact_after_superseded_folders_are_deleted(spark, warehouse, table):
    for closing in (30, 31):
        table.upsert(balances(table, {"02-02": closing}), FEBRUARY)
    for path in table.superseded_folders():
        shutil.rmtree(path)
    reopened = Warehouse(spark, warehouse.root.path).balances
    reopened.upsert(balances(table, {"03-02": 5}), Period(start=day("2025-03-02")))
    assert values(reopened.read(), "closing") == [1, 2, 4, 5, 31]


def test_folder_listings_and_input_files_do_not_grow_with_write_history(table):
    def measure_io(write_count):
        for version in range(table.last_number() + 1, write_count + 1):
            copy_write(table, version)
        with mock.patch.object(
            Folder, "names", autospec=True, side_effect=Folder.names
        ) as spy:
            table.upsert(
                balances(table, {"02-02": write_count}), FEBRUARY, f"after{write_count}"
            )
            assert values(table.read(), "closing") == [1, 2, 4, write_count]
        return spy.call_count, len(table.read().inputFiles())

    table.upsert(balances(table, {"02-02": 0}), FEBRUARY)
    assert measure_io(5) == measure_io(300)


def test_replace_can_empty_a_month_or_the_table(table):
    table.replace(balances(table, {}), Period(start=day("2025-02-02")))
    assert by_day(table.read()) == {"01-31": 1, "02-01": 2}
    assert table.span() == Period(day("2025-01-31"), day("2025-02-01"))

    table.replace(balances(table, {}))
    assert by_day(table.read()) == {}
    assert table.span() == EMPTY_PERIOD


def test_replace_by_key_shuffles_by_month_and_preserves_other_dates(table, capsys):
    scope_df = materialize(
        balances(table, {"01-31": 0, "02-01": 0, "03-02": 0}), "scope"
    )
    write_patch = mock.patch.object(table, "_write", wraps=table._write)
    with configured(table.spark, LARGE_DATA_CONF), write_patch as write_spy:
        table.replace(balances(table, {}).limit(0), scope_df)
        write_spy.call_args.args[0].explain()
    assert by_day(table.read()) == {"02-02": 3, "03-01": 4}
    shuffles = re.findall(r"hashpartitioning\(.*", capsys.readouterr().out)
    assert shuffles and not any("business_date" in keys for keys in shuffles)


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read(FEBRUARY)
    table.replace(balances(table, {"02-09": 9}), FEBRUARY)
    assert by_day(snapshot_df) == {"02-01": 2, "02-02": 3}


def test_failed_write_leaves_table_unchanged_and_retry_is_idempotent(table):
    before = by_day(table.read())
    for scope in (FEBRUARY, balances(table, {"02-05": 5})):
        with pytest.raises(Exception, match="outside the period"):
            table.replace(
                balances(table, {"02-05": 5, "03-05": 6}), scope, tag="february"
            )
    assert by_day(table.read()) == before

    assert (
        table.replace(balances(table, {"02-05": 5}), FEBRUARY, tag="february").rows == 1
    )
    assert (
        table.replace(balances(table, {"02-06": 6}), FEBRUARY, tag="february").rows == 0
    )
    assert (
        by_day(table.read(FEBRUARY)) == by_day(table.written_after(1)) == {"02-05": 5}
    )


def test_retried_tasks_store_and_count_each_row_once(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    runs_df = spark.range(50_000, numPartitions=2).selectExpr("string(id) AS process")
    flaky_df = runs_df.mapInArrow(fail_on_first_attempt, runs_df.schema)
    assert warehouse.run_log.append(flaky_df) == WriteMetrics(inserted=50_000)
    assert warehouse.run_log.read().count() == 50_000


def test_fully_replaced_write_is_superseded_as_one_folder(table):
    (first_write_dir,) = Path(table.folder.path).glob("write=*")
    table.upsert(balances(table, {"02-02": 30}))
    assert table.superseded_folders() == [str(first_write_dir)]
    assert not any(first_write_dir.name in path for path in table.read().inputFiles())


def test_append_is_idempotent_per_tag(warehouse, books_of):
    sales_df = books_of(sales=[sale("2025-01-31", 1), sale("2025-02-01", 2)]).sales
    assert warehouse.sales.read().isEmpty()
    assert [
        warehouse.sales.append(sales_df, tag).rows for tag in ("a", "a", "b_c")
    ] == [2, 0, 2]
    assert warehouse.sales.tags() == ["a", "b_c"]
    assert values(warehouse.sales.read(FEBRUARY), "litres") == [2, 2]
    assert values(warehouse.sales.read_writes("a"), "litres") == [1, 2]
    assert values(warehouse.sales.read(FEBRUARY, through=1), "litres") == [2]


def test_read_scans_one_root_path_and_skips_uncommitted_appends(
    warehouse, books_of, capsys
):
    table = warehouse.sales
    table.append(books_of(sales=[sale("2025-01-31", 1), sale("2025-02-01", 2)]).sales)
    for version in range(2, 22):
        copy_write(table, version, finished=version != 7)
    Path(table.folder.path, "write=000022_empty").mkdir()

    february_df = table.read(FEBRUARY)
    with unreadable(
        *[path for path in list_data_files(table) if "month=2025-01" in str(path)]
    ):
        assert values(february_df, "litres") == [2] * 20
    assert re.search(
        r"month#\d+ >= 2025-02-01", get_partition_filters(february_df, capsys)
    )
    february_df.explain()
    assert "InMemoryFileIndex(1 paths)" in capsys.readouterr().out


def test_source_tables_can_be_filtered_by_load_time(books_of):
    sources = books_of(
        sales=[sale("2025-01-01", 1), sale("2025-01-01", 2, loaded_at="2025-02-01")]
    )
    assert values(sources.loaded_before(datetime(2025, 2, 1)).sales, "litres") == [1]
    assert values(
        sources.loaded_since(datetime(2025, 2, 1)).reopened().sales, "litres"
    ) == [2]
    with pytest.raises(TypeError, match="no table called sails"):
        sources.replace(sails=sources.sales)


def test_reopened_source_tables_discover_new_partitions(spark, books_of, tmp_path):
    sales_df = books_of(sales=[sale("2025-01-31", 1), sale("2025-02-01", 2)]).sales
    sources = Books(spark, str(tmp_path))
    for litres in (1, 2):
        writer = sales_df.filter(f"litres = {litres}").write.partitionBy(
            "business_date"
        )
        writer.mode("append").parquet(sources.path_of("sales"))
        assert values(sources.sales, "litres") == [1]
    assert sources.sales.columns == sales_df.columns
    assert_same_rows(sources.reopened().sales, sales_df)


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3), "numbers")
    with short_lived_folder(spark, "trial") as folder:
        assert materialize(materialized_df, "copy", folder).count() == 3
    assert not Path(folder.path).exists()
    assert all(checkpoint_dir in path for path in materialized_df.inputFiles())
    assert values(materialized_df, "id") == [0, 1, 2]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )
