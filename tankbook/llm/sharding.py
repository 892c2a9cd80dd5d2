"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level of the tree, every child of the selected node draws an exponential arrival time from a
hash of the document id and its own path, divided by its weight, and the earliest is selected (the
"straw" buckets of Weil et al., *CRUSH*, SC 2006). Selection is thus proportional to weight, and
since a child's draw is independent of its siblings, a document only ever moves into or out of a
subtree whose weight has changed.

A planned or drained shard keeps its weight but is out of service. If it would have been selected,
its rack's arrival is *delayed* until the next shard's, and likewise for its region. The exponential
distribution is memoryless, so the remaining shards stay in exact proportion, and bringing a shard
into service only moves documents to that shard. Everything is implemented as Spark expressions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    least,
    lit,
    log,
    row_number,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from tankbook.llm.corpus import uniform, unique_column_name
from tankbook.partitioning import get_partition_count

LEVELS = ("region", "rack", "shard")

_BLOCKS_PER_TASK = 8

Path = tuple[int, ...]


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. Racks are numbered within their region, and shards across the tree."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    in_service: bool = True

    @property
    def path(self) -> Path:
        return self.region, self.rack, self.shard


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
) -> list[Shard]:
    """Build a tree of ``n_shards`` equally weighted shards, filling racks and regions in order.

    The last region is padded with out-of-service shards, so adding a shard only moves documents to it.
    """
    padded_count = n_shards + -n_shards % (shards_per_rack * racks_per_region)
    return [
        Shard(
            *divmod(n // shards_per_rack, racks_per_region), n, in_service=n < n_shards
        )
        for n in range(padded_count)
    ]


def with_shard_placement(
    docs: DataFrame, tree: Sequence[Shard], seed: int = 0, prefix: str = ""
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns, prefixed with ``prefix``, without a shuffle.

    Placement depends only on ``doc_id``, the tree and the seed, so rows with equal or null ids are
    co-located. Existing columns with those names are replaced.
    """
    _validate_tree(tree)
    leaves = [leaf for leaf in tree if leaf.weight]
    column_names = [prefix + level for level in LEVELS]
    for depth, name in enumerate(column_names):
        docs = docs.withColumn(
            name, _select_child(leaves, [*map(col, column_names[:depth])], seed)
        )
    return docs


def assign_shards(docs: DataFrame, tree: Sequence[Shard], seed: int = 0) -> DataFrame:
    """Apply ``with_shard_placement`` and add ``slot``, a contiguous 0-based index within each shard.

    Slots are ordered by a hash of the id, which randomizes each shard for training. Every row is
    kept regardless of its text; rows with the same id get adjacent slots. Shards are indexed in
    hash-range blocks, so no task holds a whole shard. The block count doesn't affect the result.

    An existing ``slot`` column is replaced. Empty input returns no rows.
    """
    block_col = unique_column_name(docs, "block")
    offset_col = unique_column_name(docs, "offset")
    sort_key = xxhash64("doc_id", lit(seed), lit("slot"))
    block_bits = (
        _BLOCKS_PER_TASK * get_partition_count(docs) // max(len(tree), 1) + 1
    ).bit_length()
    sharded = with_shard_placement(docs, tree, seed).withColumn(
        block_col, shiftright(sort_key, 64 - block_bits)
    )

    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy(block_col))
    offsets = sharded.groupBy("shard", block_col).count()
    offsets = offsets.select(
        "shard", block_col, (running_count - col("count")).alias(offset_col)
    )
    rank = row_number().over(
        Window.partitionBy("shard", block_col).orderBy(sort_key, "doc_id")
    )
    return (
        # Safe to broadcast: the offsets have a few rows per task and shard, regardless of corpus size.
        sharded.join(broadcast(offsets), ["shard", block_col])
        .select(sharded["*"], offset_col)
        .withColumn("slot", col(offset_col) + rank - 1)
        .drop(block_col, offset_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. File name order matches slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _validate_tree(tree: Sequence[Shard]) -> None:
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("Shard numbers must be unique.")
    if any(leaf.weight < 0 for leaf in tree):
        raise ValueError("No weight may be negative.")
    if not any(leaf.weight and leaf.in_service for leaf in tree):
        raise ValueError("At least one shard with weight must be in service.")


def _group_by_subtree(leaves: Iterable[Shard], depth: int) -> dict[Path, list[Shard]]:
    """Group leaves by the path of their ancestor at ``depth``."""
    subtrees = defaultdict(list)
    for leaf in leaves:
        subtrees[leaf.path[:depth]].append(leaf)
    return subtrees


def _name(path: Path) -> str:
    return "".join(f"/{segment}" for segment in path)


def _total_weight(leaves: Iterable[Shard]) -> float:
    return float(sum(leaf.weight for leaf in leaves))


def _arrival_time(
    path: Sequence[Column | int], weight: Column | float, seed: int
) -> Column:
    return -log(uniform(col("doc_id"), *map(lit, [seed, *path]))) / weight


def _earliest_arrival(times: Iterable[Column]) -> Column:
    return least(*times, lit(None))


def _select_child(leaves: list[Shard], parent: list[Column], seed: int) -> Column:
    """Return the number of the child of ``parent`` with the earliest arrival time."""
    depth = len(parent)
    children_by_parent = {
        path: _group_by_subtree(subtree, depth + 1)
        for path, subtree in _group_by_subtree(leaves, depth).items()
    }

    def to_structs_sql(siblings: dict[Path, list[Shard]]) -> str:
        return ", ".join(
            f"struct({path[-1]} AS number, {_total_weight(subtree)}D AS weight)"
            for path, subtree in siblings.items()
            if any(leaf.in_service for leaf in subtree)
        )

    # Look up children per row, so that hashes are only computed along that row's path.
    parent_key = concat_ws("/", lit(""), *parent)
    entries = (
        f"'{_name(path)}', array({to_structs_sql(siblings)})"
        for path, siblings in children_by_parent.items()
    )
    children = expr(f"map({', '.join(entries)})")[parent_key]

    def draw_arrival(child: Column) -> Column:
        return _arrival_struct(
            _arrival_time([*parent, child["number"]], child["weight"], seed),
            child["number"],
        )

    selected = array_min(transform(children, draw_arrival))
    for path, siblings in children_by_parent.items():
        if any(
            len({leaf.in_service for leaf in subtree}) > 1
            for subtree in siblings.values()
        ):
            times = _in_service_arrival_times(siblings, seed)
            delayed = _earliest_arrival(
                _arrival_struct(time, lit(child[-1])) for child, time in times.items()
            )
            selected = when(parent_key == _name(path), delayed).otherwise(selected)
    # A child is always selected. Making the result non-nullable stops joins from adding a null
    # check that would re-evaluate the expression.
    return coalesce(selected["number"], lit(-1))


def _arrival_struct(time: Column, number: Column) -> Column:
    return struct(time.alias("time"), number.alias("number"))


def _in_service_arrival_times(
    siblings: dict[Path, list[Shard]], seed: int
) -> dict[Path, Column]:
    """Return the earliest arrival time of an in-service shard for each sibling that has one."""
    times = {}
    for path, subtree in siblings.items():
        if any(leaf.in_service for leaf in subtree):
            times[path] = _arrival_time(path, _total_weight(subtree), seed)
            if not all(leaf.in_service for leaf in subtree):
                children = _group_by_subtree(subtree, len(path) + 1)
                undelayed = _earliest_arrival(
                    _arrival_time(p, _total_weight(children[p]), seed) for p in children
                )
                times[path] += (
                    _earliest_arrival(
                        _in_service_arrival_times(children, seed).values()
                    )
                    - undelayed
                )
    return times
