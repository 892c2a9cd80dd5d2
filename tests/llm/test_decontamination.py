import math
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tankbook.llm import decontamination, queries
from tankbook.llm.decontamination import MatchConfig
from tests.comparing import assert_same_rows, collect_rows, values
from tests.llm.corpora import (
    assert_no_python_udfs,
    doc,
    create_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})
INSTRUCTIONS = generate_text("instructions", 60)
ITEMS = {
    1: generate_text("short item", 12),
    2: generate_text("long item", 80),
    3: "round and round it goes again " * 4,
    4: "too short",
    5: None,
    6: "Who wrote Don Quixote?",
    7: "Xylophone",
    8: "下列哪一项是中国历史上最早的朝代？",
    **{n: f"{INSTRUCTIONS} {generate_text(n, 6)}" for n in range(10, 30)},
}


def embed_passage(seed, passage):
    return f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 30)}"


def replace_words(text, *positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


DOCS = [
    doc(1, embed_passage(101, ITEMS[1])),
    doc(2, embed_passage(102, ITEMS[2].upper().replace(" ", "!! "))),
    doc(3, embed_passage(103, replace_words(ITEMS[2], 40))),
    doc(4, embed_passage(104, replace_words(ITEMS[2], 10, 30, 50, 70))),
    doc(5, " ".join(ITEMS[2].split()[4:-4])),
    doc(6, f"{ITEMS[2]} {generate_text(106, 9)} {ITEMS[1]}"),
    doc(7, embed_passage(107, INSTRUCTIONS)),
    doc(8, embed_passage(108, ITEMS[17])),
    doc(9, "round and round it goes again " * 9),
    doc(None, embed_passage(110, ITEMS[1])),
    doc(9007, embed_passage(111, ITEMS[1])),
    doc(12, generate_text(112, 9000) + " " + ITEMS[1]),
    doc(13, " ".join(ITEMS[17].split()[-52:])),
    doc(14, embed_passage(114, replace_words(ITEMS[2], *range(10, 50, 4)))),
    doc(15, "who wrote don quixote"),
    doc(16, embed_passage(116, "a xylophone, too short")),
    doc(17, "请回答：下列哪一项是中国历史上最早的朝代。谢谢"),
    doc(18, "Who wrote Don Juan? Xylophones are too long. 下列哪一项是错的"),
    doc(19, embed_passage(119, replace_words(ITEMS[2], 20, 60))),
]
CLEAN_DOCS = [DOCS[6], DOCS[13], DOCS[17], *edge_case_rows()]


def tokenize(text):
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", (text or "").lower())


def shingles(words, length):
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def reference_contamination(docs, threshold):
    """Yield expected matches by brute force, scoring every document window against every item."""
    item_tokens = {item_id: tokenize(text) for item_id, text in ITEMS.items() if text}
    shingles_by_item = {
        item_id: shingles(words, min(5, len(words)))
        for item_id, words in item_tokens.items()
    }
    item_frequency = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in set(item_shingles)
    )

    for item_id, item_shingles in shingles_by_item.items():
        length, window_size = len(item_shingles[0]), len(item_shingles)
        covering_shingles = [
            set(item_shingles[max(i - length + 1, 0) : i + 1])
            for i in range(window_size + length - 1)
        ]
        weights = [
            min(round(1000 / (1 + math.log(item_frequency[s]))) for s in c)
            for c in covering_shingles
        ]
        for row in docs:
            doc_shingles = shingles(tokenize(row["text"]), length)
            if set(item_shingles) & set(doc_shingles):
                windows = (
                    set(doc_shingles[i : i + window_size])
                    for i in range(len(doc_shingles))
                )
                best_score = max(
                    sum(w for w, c in zip(weights, covering_shingles) if c & window)
                    for window in windows
                )
                if (similarity := best_score / sum(weights)) >= threshold:
                    yield {
                        "id": row["doc_id"],
                        "item_id": item_id,
                        "similarity": similarity,
                    }


@pytest.fixture(scope="module")
def items(spark):
    rows = [{"item_id": item_id, "text": text} for item_id, text in ITEMS.items()]
    return create_df(spark, rows + rows[:2], ITEM_SCHEMA)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(threshold=0.4, radius=64)]
)
def test_leaks_match_brute_force_reference(spark, items, matching):
    leaks_df = decontamination.find_leaks(create_df(spark, DOCS * 2), items, matching)
    assert_no_python_udfs(leaks_df)
    expected = reference_contamination(DOCS, matching.threshold)
    assert_same_rows(leaks_df.select("key.id", "item_id", "similarity"), expected)


def test_detects_leak_in_short_document_with_truncated_shared_prefix(spark, items):
    docs = [doc(n, " ".join(ITEMS[17].split()[-n:])) for n in range(5, 67)]
    expected = list(reference_contamination(docs, 0.8))
    assert {"id": 52, "item_id": 17, "similarity": 17_500 / 21_000} in expected
    leaks_df = decontamination.find_leaks(create_df(spark, docs), items)
    assert_same_rows(leaks_df.select("key.id", "item_id", "similarity"), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_SIEVE_WORDS", 200)
    shingles_df = spark.range(50_000).selectExpr("id", "xxhash64(id) AS shingle")
    candidate_ids = values(
        decontamination._apply_bloom_filter(
            shingles_df, shingles_df.filter("id < 1000")
        ),
        "id",
    )
    assert candidate_ids[:1000] == list(range(1000)) and len(candidate_ids) < 2000


def test_zero_radius_finds_only_exact_matches(spark, items):
    leaks_df = decontamination.find_leaks(
        create_df(spark, DOCS[:3]), items, MatchConfig(radius=0)
    )
    assert values(leaks_df.select("key.id", "item_id"), "id", "item_id") == [
        (1, 1),
        (2, 2),
    ]


def test_flags_report_best_matching_item_and_offset(spark, items):
    rows = [DOCS[0], DOCS[0], DOCS[5], DOCS[6], doc(20, None)]
    flagged_df = decontamination.flag_contaminated(create_df(spark, rows), items)
    assert values(
        flagged_df, "doc_id", "contaminated", "n_items", "item_id", "first_word"
    ) == [
        (1, True, 1, 1, 30),
        (1, True, 1, 1, 30),
        (6, True, 2, 1, 89),
        (7, False, 0, None, None),
        (20, False, 0, None, None),
    ]


def test_drops_only_contaminated_rows(spark, items):
    clean_df = decontamination.drop_contaminated(
        create_df(spark, DOCS + edge_case_rows()), items
    )
    assert_same_rows(clean_df, with_conflicting_columns(CLEAN_DOCS))


def test_empty_tables_have_no_leaks(spark, items):
    assert decontamination.flag_contaminated(create_df(spark, []), items).count() == 0
    clean_df = decontamination.drop_contaminated(create_df(spark, DOCS), items.limit(0))
    assert clean_df.count() == len(DOCS)


def test_long_item_repeated_in_document_is_reported_once(spark):
    texts = [generate_text("chapter", 1000), "ha " * 1000]
    items = [{"item_id": n, "text": text} for n, text in enumerate(texts)]
    docs = [doc(n, f"Once more: {f'{text} ' * 20}") for n, text in enumerate(texts)]
    flagged_df = decontamination.flag_contaminated(
        create_df(spark, docs), create_df(spark, items, ITEM_SCHEMA)
    )
    assert values(flagged_df, "item_id", "similarity", "first_word") == [
        (0, 1, 2),
        (1, 1, 2),
    ]


def test_recall_stays_high_when_middle_word_is_replaced(spark, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    docs = [
        doc(
            n,
            embed_passage(
                n + 1, replace_words(item["text"], len(item["text"].split()) // 2)
            ),
        )
        for n, item in enumerate(items)
    ]
    flagged_df = decontamination.flag_contaminated(
        create_df(spark, docs), create_df(spark, items, ITEM_SCHEMA)
    )
    assert flagged_df.filter("contaminated").count() >= 0.9 * len(items)


def test_query_flags_documents_containing_benchmark_item(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    expected_ids = {
        d["doc_id"] for d in docs if any(t.lower() in d["text"].lower() for t in texts)
    }
    flagged_rows = collect_rows(queries.benchmark_leaks(spark, sample_dir))
    assert len(flagged_rows) == len(docs)
    assert (
        expected_ids
        and {row["doc_id"] for row in flagged_rows if row["similarity"] == 1}
        == expected_ids
    )
