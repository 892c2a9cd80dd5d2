"""Tests that invoice queries match a reference load that processes files sequentially."""

from collections import Counter, defaultdict

import pytest

from tankbook.queries import invoices
from tests.builders import read_rows
from tests.comparing import assert_same_rows
from tests.plain_load import plain_load


def descriptions(load, data_dir):
    counts = Counter(line["description"] for line in load.lines)
    examples = {line["description"]: line for line in load.lines}
    return [
        examples[description] | {"line_count": count}
        for description, count in counts.items()
    ]


def rejected_lines(load, data_dir):
    return [line for line in load.lines if line["reason"]]


def whole_registry(load, data_dir):
    existing_rows = [row | {"is_new": False} for row in read_rows(data_dir, "registry")]
    return existing_rows + [row | {"is_new": True} for row in load.registry()]


def control_totals(load, data_dir):
    registered_uuids = {row["uuid"] for row in whole_registry(load, data_dir)}
    groups = defaultdict(list)
    for kind, table in (("venta", "sales"), ("compra", "purchases")):
        for row in read_rows(data_dir, table) + load.facts(kind):
            groups[kind, row["station_id"]].append(row)
    return [
        {
            "kind": kind,
            "station_id": station_id,
            "fact_count": len(rows),
            "invoice_count": len({row["uuid"] for row in rows}),
            "litres": sum(row["litres"] for row in rows),
            "amount": sum(row["total"] for row in rows),
            "unregistered": len({row["uuid"] for row in rows} - registered_uuids),
        }
        for (kind, station_id), rows in groups.items()
    ]


EXPECTED = {
    invoices.invoice_decode: lambda load, _: load.files,
    invoices.invoice_lines: lambda load, _: load.lines,
    invoices.classify_product: descriptions,
    invoices.duplicate_invoices: lambda load, _: load.with_outcome("duplicado"),
    invoices.rejected_invoice_lines: rejected_lines,
    invoices.ingest_counts: lambda load, _: load.folder_counts(),
    invoices.invoice_ingest: lambda load, _: load.files,
    invoices.sales_invoice_load: lambda load, _: load.facts("venta"),
    invoices.purchase_invoice_load: lambda load, _: load.facts("compra"),
    invoices.invoice_quarantine: lambda load, _: load.with_outcome("error"),
    invoices.invoice_registry_update: whole_registry,
    invoices.invoice_ingest_restart: control_totals,
}

parametrize_queries = pytest.mark.parametrize(
    "query", EXPECTED, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_reference_load(spark, data_dir, query):
    expected = EXPECTED[query](plain_load(data_dir), data_dir)
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


@parametrize_queries
def test_query_handles_empty_inbox(spark, factless_dir, query):
    expected = EXPECTED[query](plain_load(factless_dir), factless_dir)
    assert_same_rows(query(spark, factless_dir), expected)


def test_edge_case_inbox_covers_every_outcome(awkward_dir):
    load = plain_load(awkward_dir)
    error_reasons = {"unreadable", "no_uuid", "bad_date", "no_lines", "bad_number"}
    assert {file["reason"] for file in load.with_outcome("error")} == error_reasons
    duplicate_sources = {None, "registry", "sales", "purchases", "batch"}
    assert {file["seen_in"] for file in load.files} == duplicate_sources
    assert {file["same_bytes"] for file in load.files} == {None, True, False}
    rejection_reasons = {None, "unclassified", "quantity", "unknown_product"}
    assert {line["reason"] for line in load.lines} == rejection_reasons
