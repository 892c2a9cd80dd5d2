import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tankbook.llm import mixing, queries
from tankbook.llm.mixing import TemperatureTarget
from tests.comparing import assert_same_rows, collect_rows, values
from tests.llm.corpora import (
    DOC_SCHEMA,
    assert_no_python_udfs,
    doc,
    create_df,
    edge_case_rows,
    with_conflicting_columns,
)

SCHEMA_WITH_TOPIC = DOC_SCHEMA.append(pa.field("topic", "string"))
DIMENSIONS = ("source", "lang", "topic")
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 0.6, "fr": 0.4},
    "topic": {"general": 3, "legal": 1},
}


@pytest.fixture(scope="module")
def skewed():
    rng, rows = random.Random(1), []
    for n in range(8000):
        source = rng.choices(["web", "books", None], [7, 2, 1])[0]
        lang = rng.choices(["en", "fr"], [4, 1] if source == "web" else [1, 1])[0]
        topic = rng.choices(["general", "legal"], [2, 1])[0]
        rows.append(
            doc(n, "A" + " word" * rng.randrange(20), lang, source) | {"topic": topic}
        )
    return rows


def run_calibration(docs, targets, share):
    dimensions = mixing.dimension_columns(targets)
    return collect_rows(
        mixing.calibrate_sampling_probabilities(
            docs, mixing.word_count(), dimensions, targets, share
        )
    )


def expected_tokens(cells, dimension):
    totals = Counter()
    for cell in cells:
        totals[cell["cell"][dimension]] += cell["tokens"] * cell["probability"]
    return totals


def test_probabilities_match_reference_raking(spark, skewed):
    token_counts = Counter()
    for row in skewed:
        token_counts[row["source"], row["lang"], row["topic"]] += len(
            row["text"].split()
        )
    raked, budget = dict(token_counts), 0.2 * token_counts.total()
    for i, dimension in list(enumerate(DIMENSIONS)) * 200:
        for value, weight in TARGETS[dimension].items():
            cells = [cell for cell in raked if cell[i] == value]
            factor = (
                budget
                * weight
                / sum(TARGETS[dimension].values())
                / sum(map(raked.get, cells))
            )
            raked |= {cell: raked[cell] * factor for cell in cells}

    cells = run_calibration(create_df(spark, skewed, SCHEMA_WITH_TOPIC), TARGETS, 0.2)
    actual = {tuple(cell["cell"].values()): cell["probability"] for cell in cells}
    assert actual == pytest.approx(
        {cell: raked[cell] / token_counts[cell] for cell in token_counts}, rel=2e-3
    )


def test_sample_matches_target_shares(spark, skewed):
    sample = mixing.mix(create_df(spark, skewed, SCHEMA_WITH_TOPIC), TARGETS, share=0.3)
    assert_no_python_udfs(sample)
    rows = collect_rows(sample)
    total_tokens = sum(len(row["text"].split()) for row in rows)
    for dimension in ("source", "lang"):
        for value, weight in TARGETS[dimension].items():
            tokens = sum(
                len(row["text"].split()) for row in rows if row[dimension] == value
            )
            assert tokens / total_tokens == pytest.approx(
                weight / sum(TARGETS[dimension].values()), abs=0.03
            )


def test_small_source_is_fully_sampled_and_unlisted_source_is_excluded(spark):
    sizes = {"rare": 10, "web": 600, "books": 290, "spam": 100}
    docs = create_df(
        spark, [doc(0, "word " * n, source=source) for source, n in sizes.items()]
    )
    cells = run_calibration(docs, {"source": {"rare": 1, "web": 1, "books": 1}}, 0.41)
    expected = {"rare": 10, "web": 200, "books": 200, "spam": 0}
    assert expected_tokens(cells, "source") == pytest.approx(expected)


def test_distributed_calibration_balances_many_sources_in_one_language(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 5000)
    sizes = np.arange(1, 20_001) ** 2
    docs = spark.range(1, 20_001).selectExpr(
        "id AS source", "'en' AS lang", "id * id AS size"
    )
    targets = {"source": TemperatureTarget(0), "lang": {"en": 1}}
    cells = mixing.calibrate_sampling_probabilities(
        docs, col("size"), {n: col(n) for n in targets}, targets, 0.8
    )

    by_source = expected_tokens(collect_rows(cells), "source")
    allocated_tokens = np.array([by_source[source] for source in range(1, 20_001)])
    assert allocated_tokens.sum() == pytest.approx(0.8 * sizes.sum())
    assert allocated_tokens == pytest.approx(np.minimum(sizes, allocated_tokens.max()))


def test_temperature_sampling_flattens_distribution(spark):
    docs = create_df(
        spark, [doc(1, "word " * 900), doc(2, "word " * 100, source="books")]
    )
    cells = run_calibration(docs, {"source": TemperatureTarget(0.5)}, 0.2)
    assert expected_tokens(cells, "source") == pytest.approx({"web": 150, "books": 50})


def test_conflicting_targets_are_logged(spark, caplog):
    docs = create_df(spark, [doc(1, "word " * 50), doc(2, "mot " * 50, "fr", "books")])
    targets = {"source": {"web": 3, "books": 1}, "lang": {"en": 1, "fr": 3}}
    assert expected_tokens(
        run_calibration(docs, targets, 0.4), "lang"
    ) == pytest.approx({"en": 10, "fr": 30})
    assert "misses its targets" in caplog.text


def test_full_sample_preserves_edge_case_rows(spark):
    assert_same_rows(
        mixing.mix(create_df(spark, edge_case_rows()), share=1),
        with_conflicting_columns(edge_case_rows()),
    )


def test_empty_input_returns_empty_sample(spark):
    assert mixing.mix(create_df(spark, [])).count() == 0


def test_nested_target_splits_language_quota_across_topics(spark):
    sizes = {("en", "news"): 900, ("en", "law"): 280, ("en", "art"): 20}
    sizes |= {("fr", "news"): 500, ("fr", "food"): 300}
    rows = [
        doc(0, "word " * n, lang) | {"topic": topic}
        for (lang, topic), n in sizes.items()
    ]
    docs = create_df(spark, rows, SCHEMA_WITH_TOPIC)
    uniform_target = TemperatureTarget(0, within="lang")
    cells = run_calibration(
        docs, {"lang": {"en": 1, "fr": 1}, "topic": uniform_target}, 0.2
    )
    expected = {"news": 90 + 100, "law": 90, "art": 20, "food": 100}
    assert expected_tokens(cells, "topic") == pytest.approx(expected, rel=2e-3)
    assert expected_tokens(cells, "lang") == pytest.approx(
        {"en": 200, "fr": 200}, rel=2e-3
    )

    with pytest.raises(ValueError, match="must come before"):
        run_calibration(docs, {"topic": uniform_target}, 0.2)


def test_uses_existing_topic_and_assigns_sampling_decision_to_every_row(spark):
    docs = create_df(spark, edge_case_rows()).withColumns(
        dict.fromkeys(["topic", "probability"], lit("x"))
    )
    (profiles, _), dimensions = (
        mixing.profile_documents(docs),
        mixing.dimension_columns(),
    )
    cells = mixing.calibrate_sampling_probabilities(
        profiles, col("n_tokens"), dimensions
    )
    assert values(cells.select("cell.topic").distinct(), "topic") == ["x"]

    decisions_df = mixing.draw(docs, dimensions, cells)
    assert values(decisions_df, "doc_id") == values(edge_case_rows(), "doc_id")
    assert (
        len(set(values(decisions_df.filter("doc_id = 9006"), "probability", "sampled")))
        == 1
    )
    assert mixing.draw(docs.limit(0), dimensions, cells).count() == 0


@pytest.fixture(scope="module")
def sample_mix(spark, sample_dir):
    return collect_rows(queries.source_mix(spark, sample_dir))


def test_mix_matches_documents_sampled_by_query(spark, sample_dir, sample_mix):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    sample = mixing.mix(docs)
    assert_no_python_udfs(sample)
    assert sample.columns == docs.columns
    assert values(sample, "doc_id") == values(
        [r for r in sample_mix if r["sampled"]], "doc_id"
    )


def test_reported_shares_match_sampling_probabilities(sample_mix):
    rows = sample_mix
    for dimension in DIMENSIONS:
        expected = Counter()
        for row in rows:
            expected[row[dimension]] += row["n_tokens"] * row["probability"]
        expected_shares = {
            value: tokens / expected.total() for value, tokens in expected.items()
        }
        assert {
            row[dimension]: row[f"reached_{dimension}"] for row in rows
        } == pytest.approx(expected_shares)
        targets = {row[dimension]: row[f"target_{dimension}"] for row in rows}
        assert targets == pytest.approx(expected_shares, abs=2e-3)
