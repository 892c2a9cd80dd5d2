import pyarrow as pa
import pytest
from pyspark.sql.functions import isnotnull, lit

from tankbook.llm import merkle
from tankbook.llm.merkle import TreeShape
from tankbook.llm.positions import with_group_positions
from tankbook.sources.scratch import materialize
from tests.comparing import collect_rows, values
from tests.llm import plain
from tests.llm.corpora import (
    DOC_SCHEMA,
    assert_no_python_udfs,
    doc,
    create_df,
    edge_case_rows,
)
from tests.settings import configured

SCHEMA_WITH_LENGTH = DOC_SCHEMA.append(pa.field("n_chars", pa.int64()))

# Language groups with a single leaf, full blocks, and full blocks plus one leaf. The last two keys
# sort differently in UTF-16 and UTF-8.
GROUP_SIZES = {
    "": 1,
    "de": 2,
    "Fr": 4,
    "es": 16,
    "fr": 17,
    "it": 64,
    "pt": 65,
    "～": 3,
    "🙂": 9,
}
ROWS = [
    doc(7 * n - 50, f"text {n}", lang) | {"n_chars": n}
    for lang, size in GROUP_SIZES.items()
    for n in range(size)
] + edge_case_rows()


def index_by_position(rows, columns):
    return {
        (row["lang"], row["position"]): [row[name] for name in columns] for row in rows
    }


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(2, 2), TreeShape(3, 2)], ids=str
)
def test_manifest_matches_reference_tree(spark, shape):
    manifest = merkle.build_manifest(
        create_df(spark, ROWS, SCHEMA_WITH_LENGTH), shape=shape
    )
    manifest = merkle.verify_proofs(
        manifest.withColumn("proof_sha256", merkle.proof_digest())
    )
    assert_no_python_udfs(manifest)

    actual = collect_rows(manifest)
    columns = manifest.columns[:-2]
    assert len(actual) == len(ROWS) and all(row["verified"] for row in actual)
    assert index_by_position(actual, columns) == index_by_position(
        plain.build_manifest(ROWS, shape.arity), columns
    )


def test_single_leaf_is_root_and_conflicting_column_names_are_handled(spark):
    docs = create_df(spark, [doc(1, "é", None, None)], SCHEMA_WITH_LENGTH)
    conflicting_columns = {
        name: lit(name) for name in ("root", "tree", "node", "row", "size")
    }
    leaves = docs.withColumn("leaf", merkle.leaf_digest()).withColumns(
        conflicting_columns
    )
    (row,) = collect_rows(merkle.verify_proofs(merkle.build_proofs(leaves)))
    assert row["leaf"] == row["subroot"] == row["root"] == plain.sha("1:1---2:é")
    assert (row["proof"], row["verified"], row["tree"], row["copy"]) == (
        [],
        True,
        "tree",
        "copy",
    )


def test_empty_input_returns_empty_manifest(spark):
    assert merkle.build_manifest(create_df(spark, [], SCHEMA_WITH_LENGTH)).count() == 0


def test_audit_rejects_only_modified_and_unknown_rows(spark):
    manifest = materialize(
        merkle.build_manifest(create_df(spark, ROWS, SCHEMA_WITH_LENGTH)), "manifest"
    )
    root = next(plain.build_manifest(ROWS))["root"]
    invalid_rows = [doc(9001, ""), doc(9002, "", source=None), doc(123_456, "unknown")]
    audited = merkle.audit_against_manifest(
        create_df(spark, edge_case_rows() + invalid_rows, SCHEMA_WITH_LENGTH),
        manifest,
        root,
    )
    audited = collect_rows(audited.withColumn("has_proof", isnotnull("folded_root")))

    rejected = [row for row in audited if not row["verified"]]
    assert len(audited) - len(rejected) == len(edge_case_rows())
    assert values(rejected, "doc_id", "has_proof") == [
        (9001, True),
        (9002, True),
        (123_456, False),
    ]
    assert (
        merkle.verify_proofs(manifest, root=plain.sha("another dataset"))
        .filter("verified")
        .isEmpty()
    )


def test_row_numbering_splits_skewed_group_across_partitions(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        "tankbook.llm.positions.materialize",
        lambda *args: materialized_dfs.append(materialize(*args))
        or materialized_dfs[-1],
    )
    df = spark.range(9000).selectExpr("id < 1000 AS side", "0 AS doc_id", "id")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = values(
            with_group_positions(df, "side", "doc_id", "id"), "id", "position", "size"
        )
    assert numbered == [
        (n, n, 1000) if n < 1000 else (n, n - 1000, 8000) for n in range(9000)
    ]
    assert max(values(materialized_dfs[0].groupBy("range").count(), "count")) < 2000
