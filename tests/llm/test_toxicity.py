import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tankbook.llm import gru, queries, toxicity
from tankbook.llm.toxicity_model import WINDOW, ToxicityModel, compute_windows
from tests.comparing import assert_same_rows, collect_rows, values
from tests.llm.corpora import doc, create_df, edge_case_rows, generate_text

LABEL_SCHEMA = pa.schema({"doc_id": "int64", "toxic": "int32"})

# Made-up insults used to generate synthetic toxic text.
INSULTS = ["grobnik", "snarfwit", "blörgh"]


def generate_toxic_text(seed, n_words):
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for insult in rng.choices(INSULTS, k=2):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        doc(n, generate_text(n, 40 + n) if n % 4 else generate_toxic_text(n, 40 + n))
        for n in range(160)
    ]
    labels = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(170)]
    labels += [{"doc_id": 9001, "toxic": 0}, {"doc_id": 9005, "toxic": None}, labels[0]]
    docs = create_df(spark, rows + edge_case_rows())
    return toxicity.train_toxicity(
        docs, create_df(spark, labels, LABEL_SCHEMA), steps=80
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {name: array.shape for name, array in gru.init_weights(3, 2, rng).items()}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 4]
    forward_pass = gru.forward(weights, inputs, mask, keep=True)
    gradients, d_inputs = gru.backward(weights, forward_pass, d_logits)

    for array, gradient in [
        *((weights[n], gradients[n]) for n in weights),
        (inputs, d_inputs),
    ]:
        for index in np.ndindex(array.shape):
            array[index] += 1e-6
            delta = (
                gru.forward(weights, inputs, mask).logits - forward_pass.logits
            ) @ d_logits
            array[index] -= 1e-6
            assert gradient[index] == pytest.approx(delta / 1e-6, abs=1e-4)


@given(st.integers(1, 500))
def test_windows_overlap_and_cover_full_text(length):
    _, starts, ends = compute_windows(np.array([7]), np.array([7 + length]))
    assert (starts[0], ends[-1]) == (7, 7 + length)
    assert (starts[1:] < ends[:-1]).all() and (
        ends - starts == min(length, WINDOW)
    ).all()


def test_classifies_unseen_texts_correctly(spark, model):
    toxic = [generate_toxic_text(n, 100) for n in range(1000, 1020)]
    toxic += [
        f"{generate_text(1, 30_000)} “GROBNIK”, snarfwit!",
        f"Blörgh,grobnik {generate_text(2, 5000)}",
    ]
    clean = [generate_text(n, 100) for n in range(2000, 2020)]
    docs = create_df(spark, [doc(n, text) for n, text in enumerate(toxic + clean)])
    scores = values(toxicity.score_toxicity(docs, model), "doc_id", "score")
    assert [score >= 0.5 for _, score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_stem_is_counted_once_per_distinct_word_in_document():
    texts = pa.array(
        ["grobnik grobnik grobnak Grobnuk", "grobnik snarf", "grobnet other"]
    )
    model = ToxicityModel.fit(texts, np.array([1, 1, 0]), steps=1, seed=0)
    word_index = model.words.find(pa.array(["grobnik"]))
    stem_index = model.stems.find(pa.array(["grobn"]))
    assert model.words.counts[:, word_index].ravel().tolist() == [0, 2]
    assert model.stems.counts[:, stem_index].ravel().tolist() == [1, 4]


def test_batch_scores_match_single_row_scores_for_edge_cases(spark, model):
    actual = values(
        toxicity.score_toxicity(create_df(spark, edge_case_rows()), model),
        "doc_id",
        "score",
    )
    expected_rows = [
        row | {"score": model.score(pa.array([row["text"] or ""]))[0]}
        for row in edge_case_rows()
    ]
    for (doc_id, score), expected in zip(
        actual, values(expected_rows, "doc_id", "score"), strict=True
    ):
        assert doc_id == expected[0] and score == pytest.approx(expected[1], abs=1e-5)
    assert (
        dict(actual)[9001] == pytest.approx(dict(actual)[9002])
        and dict(actual)[9001] < 0.5
    )


def test_untrained_model_predicts_non_toxic(spark):
    untrained_model = toxicity.train_toxicity(
        create_df(spark, []), create_df(spark, [], LABEL_SCHEMA)
    )
    scores = values(
        toxicity.score_toxicity(create_df(spark, edge_case_rows()), untrained_model),
        "score",
    )
    assert len(set(scores)) == 1 and 0 < scores[0] < 0.5
    assert toxicity.score_toxicity(create_df(spark, []), untrained_model).count() == 0


def test_toxicity_query_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    holdout_labels = {
        r["doc_id"]: r["toxic"]
        for r in labels
        if zlib.crc32(b"%d" % r["doc_id"]) % 5 == 0
    }
    scores = collect_rows(queries.toxicity_scores(spark, sample_dir))
    holdout_rows = [row for row in scores if row["doc_id"] in holdout_labels]
    assert all(row["held_out"] for row in holdout_rows)
    for label, min_recall in ((0, 0.95), (1, 0.6)):
        is_correct = [
            row["predicted"] == label
            for row in holdout_rows
            if holdout_labels[row["doc_id"]] == label
        ]
        assert np.mean(is_correct) >= min_recall

    flipped_labels = [
        r | {"toxic": r["toxic"] ^ (r["doc_id"] in holdout_labels)} for r in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)).drop("score"), scores
    )


def test_gru_forward_matches_unbatched_reference():
    rng, hidden_size = np.random.default_rng(4), 3
    initial_weights = gru.init_weights(5, hidden_size, rng)
    weights = {
        name: rng.normal(size=array.shape) for name, array in initial_weights.items()
    }
    inputs = rng.normal(size=(6, 5, 3))
    lengths = np.array([6, 4, 1])

    def iter_hidden_states(sequence, direction):
        state = np.zeros(hidden_size)
        for x in sequence:
            input_proj = np.split(
                weights["input"][direction] @ x + weights["bias"][direction, :, 0], 3
            )
            hidden_proj = np.split(weights["state"][direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[n] - hidden_proj[n])) for n in (0, 1)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    def compute_logit(sequence, length):
        hidden_states = np.hstack(
            [
                list(iter_hidden_states(sequence, 0)),
                list(iter_hidden_states(sequence[::-1], 1))[::-1],
            ]
        )[:length]
        attention_head, output_head = np.hstack(weights["heads"])
        return (
            np.average(hidden_states, 0, np.exp(hidden_states @ attention_head))
            @ output_head
            + weights["intercept"][0]
        )

    actual = gru.forward(weights, inputs, np.arange(6)[:, None] < lengths).logits
    assert actual == pytest.approx(
        [compute_logit(inputs[:, :, n], lengths[n]) for n in range(3)]
    )
