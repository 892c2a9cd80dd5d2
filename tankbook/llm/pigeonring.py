"""Find all pairs of 64-bit fingerprints within a Hamming distance, by the pigeonring principle.

Split the bits into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, some
segment starts a chain whose first ``l`` segments differ in at most ``l * d / m`` bits, for every
``l`` (Qin and Xiao, VLDB 2018). Most segments of such a chain match exactly. Each valid choice of
segments that may differ defines a *probe*: the matching segments form the join key, the chain's
prefix budgets prune the candidate pairs, and the full Hamming distance is verified last.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, combinations
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    map_from_arrays,
    posexplode,
)

from tankbook.frames import union_by_name
from tankbook.llm.corpus import join_lookup_table
from tankbook.sources.scratch import materialize

_ALL_BITS = (1 << 64) - 1

# Number of segments in excess of the distance. Three gives 38-bit join keys for a distance of 2.
_KEY_SEGMENTS = 3


class Probe(NamedTuple):
    """Bit masks for the join key (``equal``) and for each prefix of the chain (``stretches``)."""

    equal: int
    stretches: list[int]


def chain_budgets(max_distance: int) -> list[int]:
    """Return the maximum number of differing bits allowed in each prefix of a chain."""
    num_segments = max_distance + _KEY_SEGMENTS
    return [length * max_distance // num_segments for length in range(1, num_segments)]


def build_probes(max_distance: int) -> list[Probe]:
    """Build a probe for each starting segment and each set of differing segments within budget."""
    ring = _split_mask(_ALL_BITS, max_distance + _KEY_SEGMENTS)
    budgets = chain_budgets(max_distance)
    probes = []
    for start in range(len(ring)):
        chain = (ring[start:] + ring[:start])[:-1]
        for wildcard_indices in combinations(range(len(chain)), budgets[-1]):
            if all(
                budgets[i] > mismatches for mismatches, i in enumerate(wildcard_indices)
            ):
                key_mask = sum(
                    mask for i, mask in enumerate(chain) if i not in wildcard_indices
                )
                probes.append(Probe(key_mask, list(accumulate(chain))))
    return probes


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 512
) -> DataFrame:
    """Return the fingerprint pairs ``a < b`` that differ in at most ``max_distance`` bits.

    The input must be a materialized table of distinct ``fingerprint`` values. A pair may appear
    more than once. All matching pairs are found, regardless of bucket skew.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("The distance must be between 0 and 8 bits.")
    probes = build_probes(max_distance)
    entries = _buckets(
        fingerprints, [probe.equal for probe in probes], max_distance, bucket_limit
    )
    left, right = (entries.withColumnRenamed("fingerprint", name) for name in "ab")

    differing_bits = col("a").bitwiseXOR(col("b"))
    prefix_masks = array(*[_long_array_literal(probe.stretches) for probe in probes])[
        col("probe")
    ]
    within_budget = [
        bit_count(differing_bits.bitwiseAND(prefix_masks[i])) <= budget
        for i, budget in enumerate(chain_budgets(max_distance))
    ]
    return (
        left.join(right, ["probe", "mask", "bits"])
        .filter(reduce(and_, within_budget, col("a") < col("b")))
        .filter(bit_count(differing_bits) <= max_distance)
        .select("a", "b")
    )


def _buckets(
    fingerprints: DataFrame, masks: list[int], max_distance: int, bucket_limit: int
) -> DataFrame:
    """Assign each fingerprint to a bucket for each probe, splitting oversized buckets.

    The bits outside an oversized bucket's key are split into ``max_distance + 1`` segments, and a
    matching pair must agree on at least one. The bucket's entries are rebucketed once per segment,
    with that segment added to the key.
    """
    bucket_columns = ["probe", "mask", "bits"]
    key_bits = col("fingerprint").bitwiseAND(col("mask"))
    entries = fingerprints.select(
        "fingerprint", posexplode(_long_array_literal(masks)).alias("probe", "mask")
    )
    entries = entries.withColumn("bits", key_bits)
    finalized = []
    while True:
        bucket_sizes = (
            entries.filter(64 - bit_count("mask") > max_distance)
            .groupBy(*bucket_columns)
            .count()
        )
        oversized_buckets = materialize(
            bucket_sizes.filter(col("count") > bucket_limit).drop("count"), "crowded"
        )
        if oversized_buckets.isEmpty():
            return union_by_name(*finalized, entries)
        finalized.append(
            join_lookup_table(entries, oversized_buckets, bucket_columns, "left_anti")
        )

        extended_masks = {
            m: [m | segment for segment in _split_mask(_ALL_BITS ^ m, max_distance + 1)]
            for m in masks
        }
        masks = sorted(
            {mask for extensions in extended_masks.values() for mask in extensions}
        )
        extension_map = map_from_arrays(
            _long_array_literal(extended_masks),
            array(*map(_long_array_literal, extended_masks.values())),
        )
        entries = join_lookup_table(
            entries, oversized_buckets, bucket_columns, "left_semi"
        )
        entries = entries.withColumn("mask", explode(extension_map[col("mask")]))
        entries = materialize(
            entries.withColumn("bits", key_bits).distinct(), "entries"
        )


def _split_mask(mask: int, count: int) -> list[int]:
    """Split the set bits of ``mask`` into ``count`` consecutive masks of nearly equal size."""
    bits = [1 << i for i in range(64) if mask >> i & 1]
    return [
        sum(bits[n * len(bits) // count : (n + 1) * len(bits) // count])
        for n in range(count)
    ]


def _long_array_literal(masks: Sequence[int]) -> Column:
    signed = (mask - (mask >> 63 << 64) for mask in masks)
    return expr(f"array({', '.join(f'{value}L' for value in signed)})")
