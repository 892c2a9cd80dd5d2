import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tankbook.llm import near_duplicates, pigeonring, queries
from tankbook.llm.components import connected_components
from tests.comparing import assert_same_rows, values
from tests.llm.corpora import (
    doc,
    create_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

UINT64_MASK = (1 << 64) - 1


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(len(words) - 2)] or [words] * bool(
        words
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node.update(
                dict.fromkeys(
                    merged := component_by_node[a] | component_by_node[b], merged
                )
            )
    return component_by_node


def reference_simhash_components(rows):
    """Return each row's SimHash fingerprint and the row indices in its connected component."""
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return fingerprints, reference_connected_components(range(len(rows)), edges)


def reference_near_duplicates(rows):
    fingerprints, components = reference_simhash_components(rows)
    doc_ids = [[rows[n]["doc_id"] for n in components[i]] for i in range(len(rows))]
    component_ids = [
        min((n for n in group if n is not None), default=None) for group in doc_ids
    ]
    return [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component_id,
        }
        for row, fingerprint, component_id in zip(rows, fingerprints, component_ids)
    ]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def drifting():
    """Build a corpus with successive one-word edits, so near-duplicates connect transitively."""
    words = generate_text("drift", 700).split()
    rows = []
    for n in range(40):
        words[n * 17] = f"edit{n}"
        rows.append(doc(100 - n, " ".join(words)))
    return (
        rows
        + [doc(n, generate_text("copied", 50)) for n in range(200, 230)]
        + edge_case_rows()
    )


@given(st.text(" \t\n\x0b\x1c\x85 abAÉ", max_size=40))
def test_simhash_matches_reference(text):
    assert near_duplicates.simhash(text.encode()) & UINT64_MASK == reference_simhash(
        text
    )


@given(
    st.integers(0, 6).flatmap(
        lambda d: st.tuples(st.just(d), st.permutations(range(64)))
    )
)
def test_probes_have_no_false_negatives(case):
    distance, bits = case
    diff_mask = sum(1 << bit for bit in bits[:distance])
    budgets = pigeonring.chain_budgets(distance)
    assert any(
        not diff_mask & probe.equal
        and all(
            (diff_mask & mask).bit_count() <= budget
            for mask, budget in zip(probe.stretches, budgets)
        )
        for probe in pigeonring.build_probes(distance)
    )


@pytest.mark.parametrize("distance, bucket_limit", [(2, 20), (3, 512), (0, 512)])
def test_finds_all_hamming_pairs_in_skewed_buckets(spark, distance, bucket_limit):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(64), rng.randrange(4)) for _ in range(500)]
    fingerprints = sorted(
        {
            to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        }
    )
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    actual = values(
        pigeonring.find_hamming_pairs(fingerprints_df, distance, bucket_limit), "a", "b"
    )
    pairs = combinations(fingerprints, 2)
    assert set(actual) == {
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    }


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(5)
    path = rng.sample(range(-100, 100), 200)
    edges = [*zip(path, path[1:]), *((500, n) for n in range(450, 550)), (900, 900)]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        values(connected_components(edges_df, links_per_task=150), "node", "root")
        == expected
    )


def test_near_duplicate_groups_match_brute_force(spark, drifting):
    actual = near_duplicates.group_near_duplicates(create_df(spark, drifting))
    expected = reference_near_duplicates(drifting)
    for row in expected:
        row["fingerprint"] = to_signed_int64(int(row["fingerprint"], 16))
    assert len(set(values(expected, "fingerprint"))) > len(
        set(values(expected, "component_id"))
    )
    assert_same_rows(actual, expected)


def test_deduplication_keeps_one_row_per_component(spark, drifting):
    components = {
        frozenset(component)
        for component in reference_simhash_components(drifting)[1].values()
    }
    expected = [
        drifting[min(component, key=lambda i: drifting[i]["doc_id"])]
        for component in components
    ]
    deduplicated_df = near_duplicates.drop_near_duplicates(create_df(spark, drifting))
    assert deduplicated_df.columns == create_df(spark, []).columns
    assert_same_rows(deduplicated_df, with_conflicting_columns(expected))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicates.group_near_duplicates(create_df(spark, [])).count() == 0


def test_near_duplicate_query_matches_brute_force(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir),
        reference_near_duplicates(docs),
    )
