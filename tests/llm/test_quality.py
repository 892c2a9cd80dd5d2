import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tankbook.llm import quality, queries, robust_fit
from tankbook.llm.text_statistics import compute_text_statistics
from tests.comparing import assert_same_rows, collect_rows, values
from tests.llm.corpora import (
    assert_no_python_udfs,
    doc,
    create_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text := text or "")
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_stutters": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def generate_tabular_text(seed):
    return generate_text(seed, 80).replace(" ", " | ")


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    ngram_hashes = spark.range(400_000).selectExpr(
        "id", "hash(string(id), 'b', 'c', 'd', 'e') AS hash"
    )
    hash_groups = ngram_hashes.groupBy("hash").agg(
        F.min("id").alias("one"), F.max("id").alias("other")
    )
    collision = hash_groups.filter("one < other").first()
    docs = create_df(
        spark, [doc(1, f"{collision.one} b c d e {collision.other} b c d e")]
    )
    assert values(compute_text_statistics(docs), "n_words", "n_repeat_words") == [
        (10, 0)
    ]


def test_text_statistics_match_reference(spark):
    rng = random.Random(3)
    parts = ["a ", "a ", "b ", "b\n", "\n", "\r\n", "🙂 ", "#<\t", " "]
    texts = ["".join(rng.choices(parts[: 2 + n % 8], k=n % 45)) for n in range(400)]
    rows = [doc(n, text) for n, text in enumerate(texts)] + edge_case_rows()
    counts = compute_text_statistics(create_df(spark, rows), doc_id=col("doc_id")).drop(
        "n_capitals", "n_lines"
    )
    assert_no_python_udfs(counts)
    assert_same_rows(counts, [row | reference_counts(row["text"]) for row in rows])


def test_chi_squared_quantiles_match_known_values():
    assert robust_fit.chi_squared_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert robust_fit.chi_squared_quantile(0.5, 2) == pytest.approx(1.3863, abs=1e-4)


def test_robust_fit_ignores_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    true_covariance = np.array([[1.0, 0.8, 0.2], [0.8, 1.0, 0.0], [0.2, 0.0, 0.5]])
    samples = {
        "clean": rng.multivariate_normal([0, 0, 0], true_covariance, 3000),
        "spoilt": rng.multivariate_normal([0, 0, 0], true_covariance, 1000),
        "all equal": np.ones((50, 3)),
    }
    samples["spoilt"][:200] = rng.normal([6, -6, 0], 1, (200, 3))
    rows = [
        {"group": group, "point": list(p)}
        for group, sample in samples.items()
        for p in sample
    ]
    points = spark.createDataFrame(pa.Table.from_pylist(rows))
    estimates = {
        row["group"]: row for row in collect_rows(robust_fit.fit(points, [0.01] * 3))
    }

    def get_whitening_matrix(group):
        return np.array(
            [row + [0] * (3 - len(row)) for row in estimates[group]["whitener"]]
        )

    assert np.linalg.inv(
        get_whitening_matrix("clean").T @ get_whitening_matrix("clean")
    ) == pytest.approx(true_covariance, abs=0.12)
    assert get_whitening_matrix("all equal") == pytest.approx(100 * np.eye(3))
    whitened = (
        samples["spoilt"] - estimates["spoilt"]["centre"]
    ) @ get_whitening_matrix("spoilt").T
    inlier_indices = np.argsort((whitened**2).sum(axis=1))[:750]
    assert inlier_indices.min() >= 200
    inlier_mean = samples["spoilt"][inlier_indices].mean(axis=0)
    assert estimates["spoilt"]["centre"] == pytest.approx(inlier_mean, abs=0.02)


def test_robust_fit_uses_minimum_covariance_determinant_subset(spark):
    sample = np.random.default_rng(1).normal(size=(12, 2))
    sample[:3] += [[9, 0], [7, 8], [0, -10]]
    subsets = [sample[list(indices)] for indices in combinations(range(12), 9)]
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))

    points = spark.createDataFrame(
        pa.table({"group": [0] * 12, "point": sample.tolist()})
    )
    (estimate,) = collect_rows(robust_fit.fit(points, [1e-4] * 2))
    assert estimate["centre"] == pytest.approx(best_subset.mean(axis=0))
    whitening_matrix = np.array(
        [[*estimate["whitener"][0], 0], estimate["whitener"][1]]
    )
    whitened = whitening_matrix @ np.cov(best_subset.T) @ whitening_matrix.T
    assert whitened / whitened[0, 0] == pytest.approx(np.eye(2), abs=1e-4)


def test_quality_filter_uses_per_source_baselines(spark):
    clean_rows = [doc(n, generate_text(n, 30 + 5 * n)) for n in range(120)]
    clean_rows += [
        doc(200 + n, generate_tabular_text(n), source="tables") for n in range(32)
    ]
    clean_rows += [
        doc(300, generate_text(300, 50), source="tiny"),
        doc(301, generate_text(301, 50), lang="rare"),
    ]
    clean_rows += [
        doc(
            302,
            f"{generate_text('motto', 9)}\n{generate_text(302, 85, 85)}\n{generate_text('motto', 9)}",
        )
    ]
    clean_rows += [
        doc(
            303,
            f"{generate_text(303, 12)} very very very {generate_text(304, 12)} had had",
        )
    ]
    # Synthetic low-quality rows. Duplicates of one text outnumber all other rows in its source.
    bad_rows = [doc(400 + n, generate_tabular_text("flood")) for n in range(200)]
    bad_rows += [
        doc(700, generate_text(700, 90).upper()),
        doc(701, "same words " * 30),
        doc(702, "too short"),
    ]
    bad_rows += [
        doc(703, generate_tabular_text(703), source="tiny"),
        doc(9007, generate_tabular_text(704)),
        doc(None, "short"),
    ]
    bad_rows += [
        doc(705, " ".join(f"{word} {word}" for word in generate_text(705, 30).split()))
    ]
    valid_edge_cases = [
        row
        for row in edge_case_rows()
        if not reference_counts(row["text"])["base_failed"]
    ]

    filtered_df = quality.drop_low_quality(
        create_df(spark, clean_rows + bad_rows + edge_case_rows())
    )
    assert_same_rows(
        filtered_df, with_conflicting_columns(clean_rows + valid_edge_cases)
    )


def test_evaluation_reports_baseline_used_for_each_row(spark):
    rows = [doc(n, generate_text(n, 40)) for n in range(35)]
    rows += [
        doc(40, generate_text(40, 40), source="tiny"),
        doc(41, generate_text(41, 40), "rare"),
        doc(42, None),
    ]
    result_df = quality.evaluate_quality(create_df(spark, rows))
    expected = dict.fromkeys(range(35), "source") | {
        40: "language",
        41: "corpus",
        42: "base rules",
    }
    assert dict(values(result_df, "doc_id", "judged_by")) == expected


def test_small_corpus_falls_back_to_base_rules(spark):
    result_df = quality.evaluate_quality(
        create_df(spark, [doc(1, generate_tabular_text(1)), doc(2, None)])
    )
    assert values(result_df, "doc_id", "kept", "distance") == [
        (1, True, None),
        (2, False, None),
    ]


def test_quality_report_agrees_with_ground_truth_labels(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    report = queries.quality_report(spark, sample_dir)
    counts = report.drop("kept", "distance", "judged_by")
    assert_same_rows(counts, [d | reference_counts(d["text"]) for d in docs])

    assert report.filter("base_failed <> (judged_by = 'base rules')").isEmpty()
    assert report.filter("base_failed AND kept").isEmpty()
    predictions = dict(values(report.filter("NOT base_failed"), "doc_id", "kept"))
    for label in (0, 1):
        ids = [row["doc_id"] for row in labels if row["quality"] == label]
        assert (
            np.mean(
                [
                    predictions[doc_id] == label
                    for doc_id in ids
                    if doc_id in predictions
                ]
            )
            >= 0.98
        )
