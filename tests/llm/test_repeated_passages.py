import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tankbook.llm import anchors, bwt, queries, repeated_passages
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    DOC_SCHEMA,
    doc,
    create_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

STRINGS = st.lists(st.text("ab\0", max_size=14).map(str.encode), min_size=1, max_size=7)


def reference_repeated_spans(texts, length):
    """Yield each text's maximal byte spans covered by windows that occur more than once."""
    starts = [range(len(text) - length + 1) for text in texts]
    window_counts = Counter(
        text[i : i + length] for text, offsets in zip(texts, starts) for i in offsets
    )
    for text, offsets in zip(texts, starts):
        repeat_mask = bytearray(len(text))
        for i in offsets:
            if window_counts[text[i : i + length]] > 1:
                repeat_mask[i : i + length] = b"x" * length
        yield [match.span() for match in re.finditer(b"x+", repeat_mask)]


def reference_passage_removal(rows, length):
    texts = [(row["text"] or "").encode() for row in rows]
    for row, text, spans in zip(rows, texts, reference_repeated_spans(texts, length)):
        remaining_bytes = bytearray(text)
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        max_span_words = max(
            (len(text[start:end].split()) for start, end in spans), default=0
        )
        sizes = {"size": len(text), "most_words": max_span_words}
        yield {
            "id": row["doc_id"],
            "spans": spans,
            "kept": bytes(remaining_bytes),
            **sizes,
        }


@pytest.fixture(scope="module")
def corpus():
    passage = generate_text("common", 100)
    letters = re.sub("[^a-z]", "", generate_text("exact", 400))
    texts = [
        f"{generate_text(n, n % 9)} {passage[n % 5 :]} {generate_text(n + 99, 30)}"
        for n in range(40)
    ]
    texts += [
        f"1{letters[:400]}2",
        f"3{letters[:400]}4",
        f"5{letters[400:799]}",
        letters[400:799],
    ]
    texts += [f"{letters[800:1250]} within {letters[800:1250]}", "z" * 401, "y" * 400]
    texts += ["ha " * 15_000, f"é{letters[1300:1700]}é", f"©{letters[1300:1700]}è"]
    many_words = " ".join(letters[i : i + 3] for i in range(1800, 1965, 3))
    for n, short_passage in enumerate([many_words, letters[2000:2200]] * 2, 1):
        texts.append(
            f"{generate_text(-n, 40)} {short_passage} {generate_text(-n - 0.5, 40)}"
        )
    return [doc(n, text) for n, text in enumerate(texts)] + edge_case_rows()


@given(STRINGS, STRINGS)
def test_bwt_merge_returns_suffix_order_and_lcp_array(first, second):
    shards = [bwt.transform(first), bwt.transform(second)]
    suffixes = []
    for shard, strings in zip(shards, (first, second)):
        shard_suffixes = [
            string[i:] for string in strings for i in range(len(string) + 1)
        ]
        suffixes += [shard_suffixes[i] for i in shard.positions]
    interleave, lcp = bwt.merge([shard.symbols for shard in shards], depth=15)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    assert list(lcp) == [len(commonprefix(pair)) for pair in zip(merged, merged[1:])]
    symbols = np.concatenate([shard.symbols for shard in shards])[interleave]
    assert list(symbols) == list(bwt.transform(first + second).symbols)


@given(STRINGS, st.integers(1, 9), st.booleans())
def test_spans_cover_repeated_windows_within_group(strings, length, duplicate_first):
    copy_counts = [1 + duplicate_first] + [1] * (len(strings) - 1)
    full_bounds = np.array([(0, len(string)) for string in strings]).T
    actual = zip(
        *next(
            bwt.find_repeated_spans(
                strings, copy_counts, {length: full_bounds, 2 * length: full_bounds}
            )
        )
    )
    expected = zip(
        range(len(strings)),
        reference_repeated_spans(strings + strings[:duplicate_first], length),
    )
    assert {
        (n, offset) for n, start, end in actual for offset in range(start, end)
    } == {
        (n, offset)
        for n, spans in expected
        for span in spans
        for offset in range(*span)
    }


@given(st.text("abc", min_size=8, max_size=120).map(str.encode))
def test_long_and_short_windows_each_belong_to_exactly_one_segment(text):
    long_starts, short_starts = [], []
    data = np.frombuffer(text, np.uint8)
    offsets = np.array([0, len(text)])
    segments = anchors._compute_segment_columns(data, 0, offsets, [8, 16], 2)
    for start, length, _, inner_start, inner_end, _ in zip(*segments):
        long_starts += range(start, start + length - 15)
        short_starts += range(start + inner_start, start + inner_end - 7)
    assert (sorted(long_starts), sorted(short_starts)) == (
        [*range(len(text) - 15)],
        [*range(len(text) - 7)],
    )


@pytest.mark.parametrize("length, group_bytes", [(400, 1500), (23, 1 << 19)])
def test_repeats_match_brute_force(spark, corpus, length, group_bytes):
    repeats = repeated_passages.find_repeats(
        create_df(spark, corpus), length, group_bytes
    )
    actual = [
        (
            row["key"]["id"],
            tuple(tuple(span.values()) for span in row["spans"]),
            row["kept"],
        )
        for row in collect_rows(repeats)
    ]
    expected = {
        (r["id"], tuple(r["spans"]), r["kept"])
        for r in reference_passage_removal(corpus, length)
    }
    assert Counter(actual) == Counter(row for row in expected if row[1])


def test_long_and_short_repeats_match_brute_force_in_skewed_groups(spark, corpus):
    repeats = collect_rows(
        repeated_passages.find_repeats(create_df(spark, corpus), 400, 1500, 200)
    )
    for column, length in {"spans": 400, "reported": 200}.items():
        actual = {
            (r["key"]["id"], s["start"], s["end"]) for r in repeats for s in r[column]
        }
        assert actual == {
            (r["id"], *s)
            for r in reference_passage_removal(corpus, length)
            for s in r["spans"]
        }


def test_removal_keeps_all_rows_and_columns(spark):
    passage = generate_text("shared", 80)
    rows = [
        doc(1, f"ab{passage}é"),
        doc(2, f"{passage}èz"),
        doc(3, None),
        doc(4, "short"),
    ]
    expected = [doc(1, "ab�"), doc(2, "�z"), *rows[2:]]
    assert_same_rows(
        repeated_passages.remove_repeats(create_df(spark, rows)),
        with_conflicting_columns(expected),
    )


def test_empty_input_returns_no_repeats(spark):
    assert repeated_passages.find_repeats(create_df(spark, [])).count() == 0


def test_passage_removal_query_hashes_remaining_text_of_every_document(
    spark, corpus, tmp_path
):
    pq.write_table(
        pa.Table.from_pylist(corpus, DOC_SCHEMA), tmp_path / "documents.parquet"
    )
    expected = [
        {
            "doc_id": row["id"],
            "n_bytes": row["size"],
            "n_removed": row["size"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
            "repeats_passage": short_window_row["most_words"] > 50,
            "n_repeated": short_window_row["size"] - len(short_window_row["kept"]),
        }
        for row, short_window_row in zip(
            reference_passage_removal(corpus, 400),
            reference_passage_removal(corpus, 200),
        )
    ]
    short_repeat_rows = [
        row for row in expected if row["n_repeated"] and not row["n_removed"]
    ]
    assert {row["repeats_passage"] for row in short_repeat_rows} == {False, True}
    assert_same_rows(queries.passage_removal(spark, str(tmp_path)), expected)
