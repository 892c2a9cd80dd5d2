import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tankbook.sources.scratch import materialize
from tests.comparing import values
from tests.llm.corpora import DOC_SCHEMA, doc, create_df, edge_case_rows, generate_text

BENCHMARK_ITEM = generate_text("item", 25)


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(DOC_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [
        doc(n, generate_text(n, 60), source="web" if n % 5 else "books")
        for n in range(200)
    ]
    rows += [
        doc(300, generate_text(300, 60).upper()),
        doc(301, generate_text(7, 60).lower()),
    ]
    rows += [doc(302, f"{generate_text(302, 40)} {BENCHMARK_ITEM}")]
    docs = create_df(spark, rows + edge_case_rows())
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder), name)
        ids_by_stage[name] = values(docs, "doc_id")

    base_ids = [None, *range(200)]
    assert ids_by_stage["quality_rules"] == [
        *base_ids,
        301,
        302,
        9004,
        9005,
        9006,
        9006,
        9007,
        9007,
    ]
    assert ids_by_stage["near_dedup"] == [*base_ids, 302, 9004, 9005, 9006, 9007, 9007]
    assert ids_by_stage["decontamination"] == [*base_ids, 9004, 9005, 9006, 9007, 9007]
    assert (
        set(range(0, 200, 5))
        < set(ids_by_stage["mixing"])
        < set(ids_by_stage["decontamination"])
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert docs.columns == [*columns, "region", "rack", "shard", "slot"]


def test_empty_corpus_returns_empty_output(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_run_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch
):
    def make_filter_stage(condition):
        return lambda spark, docs, folder: docs.filter(condition)

    def run_pipeline(first_condition, second_condition):
        stages = [
            ("first", make_filter_stage(first_condition)),
            ("second", make_filter_stage(second_condition)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, sample_dir, str(tmp_path / "stages"))

    with pytest.raises(Exception, match="power cut"):
        run_pipeline("doc_id < 5", "boolean(raise_error('power cut'))")
    assert values(
        run_pipeline("boolean(raise_error('run again'))", "doc_id > 2"), "doc_id"
    ) == [3, 4]
