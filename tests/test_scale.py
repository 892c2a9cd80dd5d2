"""Test that query plans scale to large, skewed tables."""

import re
import subprocess
import sys

import pytest
from pyspark.sql.functions import spark_partition_id
from tankbook.operators import (
    admission,
    catalogue,
    drilldown,
    invoices,
    sketches,
)
from tankbook.partitioning import apply_bloom_filter
from tankbook.plans.ingest import Inbox, list_pending_paths
from tankbook.queries import inventory, reports
from tankbook.queries import invoices as invoice_queries
from tankbook.sources import inbox
from tankbook.sources.books import Books
from tankbook.sources.scratch import materialize
from tests.builders import file, invoice, write_files, registry_entry
from tests.comparing import assert_same_rows, collect_rows, values
from tests.settings import LARGE_DATA_CONF, configured


@pytest.fixture
def executed_plan(capsys):
    def execute_and_explain(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return execute_and_explain


def extract_final_plan(plan):
    return plan.partition("== Initial Plan ==")[0]


def test_sales_today_pushes_down_date_filter_and_prunes_columns(
    spark, sample_dir, executed_plan
):
    plan = executed_plan(reports.sales_today(spark, sample_dir))
    assert "GreaterThanOrEqual(business_date,2025-06-27)" in plan
    assert "customer_name" not in plan


@pytest.mark.parametrize(
    "query",
    [
        inventory.pending_alerts,
        reports.headline_kpis,
        reports.sales_below_cost,
        reports.station_benchmark,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_avoid_python_udfs_cross_joins_and_broadcasts(
    spark, sample_dir, executed_plan, query
):
    with configured(spark, LARGE_DATA_CONF):
        plan = executed_plan(query(spark, sample_dir))
    assert not re.search("Cartesian|Broadcast|Python|InArrow|InPandas", plan)


def test_each_file_is_parsed_once(spark, sample_dir, executed_plan):
    plan = extract_final_plan(
        executed_plan(invoice_queries.invoice_lines(spark, sample_dir))
    )
    assert plan.count("ArrowEvalPython") == 1


def test_folder_lookup_uses_skew_join_when_too_large_to_broadcast(
    spark, books_of, executed_plan
):
    files_df = spark.range(40_000, numPartitions=8).selectExpr(
        "concat('in/sales/', id, '.xml') AS file_path",
        "binary(sha1(string(id))) AS content",
    )
    with configured(spark, LARGE_DATA_CONF):
        plan = executed_plan(invoices.get_pending_files(files_df, books_of().folders))
    assert "skew=true" in extract_final_plan(plan)


def test_sales_joins_handle_skewed_station_product_and_invoice_keys(
    spark, executed_plan
):
    sales_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS uuid",
        "if(id % 3 = 1, 0, id % 500) AS station_id",
        "1 + id % 3 AS product_id",
        "date_add(DATE '2025-01-01', int(id % 99)) AS business_date",
        "CAST(abs(hash(id)) / 1000 AS DECIMAL(18,6)) AS litres",
        "litres AS total",
    )
    fences_df = materialize(sketches.estimate_line_fences(sales_df), "fences")
    counts_df = materialize(
        drilldown.count_invoices_by_fuel_set(sales_df), "footprints"
    )
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "40"}):
        for df in (
            sketches.count_outliers(sales_df, fences_df),
            drilldown.totals(sales_df, counts_df),
        ):
            assert "skew=true" in extract_final_plan(executed_plan(df))


def test_deduplication_of_one_invoice_is_distributed_across_tasks(spark, books_of):
    sources = books_of(
        files=[file(f"in/sales/{n:04}.xml", invoice("A")) for n in range(2000)]
    )
    with configured(spark, LARGE_DATA_CONF):
        pending_df = invoices.get_pending_files(sources.files, sources.folders)
        stored_df = admission.sightings(sources.registry, "registry")
        classified_df = admission.judge(
            admission.fingerprint(invoices.decode(pending_df)), stored_df
        )
        rows = collect_rows(classified_df.withColumn("task", spark_partition_id()))
    partition_ids = values(rows, "task")
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 2
    assert values(rows, "first_path") == [None] + ["in/sales/0000.xml"] * 1999


@pytest.mark.parametrize(
    "words, most_others", [(1_000_000, 1), (200, 400), (1, 19_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, words, most_others
):
    df = spark.range(20_000).selectExpr("string(id) AS uuid", "id")
    keys_df = df.where("id % 20 = 0").select("uuid")
    candidate_ids = values(apply_bloom_filter(df, keys_df.union(keys_df), words), "id")
    assert sorted(n for n in candidate_ids if n % 20 == 0) == list(range(0, 20_000, 20))
    assert len(candidate_ids) <= 1000 + most_others
    assert apply_bloom_filter(df, keys_df.limit(0), words).isEmpty()


def test_load_without_index_filters_out_unrelated_registry_rows(books_of, monkeypatch):
    original_judge = admission.judge
    compared_uuids = []

    def judge_spy(parsed, stored, order):
        compared_uuids.extend(values(stored, "uuid"))
        return original_judge(parsed, stored, order)

    monkeypatch.setattr(admission, "judge", judge_spy)
    files = [
        file(f"in/sales/{uuid}.xml", invoice(uuid)) for uuid in ("invoice-7", "new")
    ]
    sources = books_of(
        files=files, registry=[registry_entry(f"invoice-{n}") for n in range(500)]
    )
    classified_df = Inbox(sources.files).judged(sources)
    assert values(classified_df, "uuid", "seen_in") == [
        ("invoice-7", "registry"),
        ("new", None),
    ]
    assert compared_uuids == ["invoice-7"]


def test_active_pairs_are_unchanged_without_broadcast(spark, awkward_dir):
    sources = Books(spark, awkward_dir)
    expected = collect_rows(
        catalogue.get_active_pairs(sources.stations, sources.products)
    )
    with configured(spark, LARGE_DATA_CONF):
        for batch_size in (1, 2, catalogue.FUEL_BATCH_SIZE):
            assert_same_rows(
                catalogue.get_active_pairs(
                    sources.stations, sources.products, batch_size
                ),
                expected,
            )
    assert catalogue.get_active_pairs(
        sources.stations, sources.products.limit(0)
    ).isEmpty()


def test_station_fan_out_depends_on_catalogue_size_not_shuffle_partitions(
    spark, awkward_dir, executed_plan, capsys
):
    sources = Books(spark, awkward_dir)
    fuel_count = sources.products.where("active").count()
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "41"}):
        single_batch_plan = executed_plan(
            catalogue.get_active_pairs(sources.stations, sources.products)
        )
        catalogue.get_active_pairs(
            sources.stations, sources.products, fuel_count - 1
        ).explain(extended=True)
    assert not re.search("Exchange|Join", single_batch_plan)
    assert "explode(sequence(0, 1," in capsys.readouterr().out


def test_xml_is_not_shuffled_before_parsing(spark, sample_dir, executed_plan):
    sources = Books(spark, sample_dir)
    with configured(spark, LARGE_DATA_CONF):
        plan = extract_final_plan(executed_plan(Inbox(sources.files).decoded(sources)))
    downstream, _, upstream = plan.partition("ArrowEvalPython")
    assert (
        "SortMergeJoin" in downstream
        and "Exchange" not in upstream.partition("Scan parquet")[0]
    )


def test_one_python_worker_both_reads_and_parses_a_file(
    books_of, tmp_path, executed_plan
):
    sources = books_of()
    root = write_files(tmp_path, [file("in/sales/a.xml", invoice("A"))])
    files_df = inbox.read_files(
        root, materialize(list_pending_paths(root, sources), "paths")
    )
    decoded_df = Inbox(files_df).decoded(sources)
    assert re.findall(
        "MapInArrow|EvalPython", extract_final_plan(executed_plan(decoded_df))
    ) == ["MapInArrow"]
    assert values(decoded_df, "uuid") == ["A"]


def test_large_files_are_read_in_full_in_size_limited_batches(
    books_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(inbox, "_BYTES_PER_BATCH", 1)
    uuid_by_path = {f"in/sales/{n:02}.xml": f"invoice-{n}" for n in range(40)}
    root = write_files(
        tmp_path, [file(path, invoice(uuid)) for path, uuid in uuid_by_path.items()]
    )
    assert len(list(inbox._read_batch(inbox.open_root(root), list(uuid_by_path)))) == 1
    files_df = inbox.read_files(
        root, materialize(list_pending_paths(root, books_of()), "paths")
    )
    assert dict(values(invoices.decode(files_df), "file_path", "uuid")) == uuid_by_path
