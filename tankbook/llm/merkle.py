"""Build a Merkle manifest: a root hash for the dataset and an inclusion proof for each document.

Each language's documents, sorted by ID, are the leaves of a tree whose root is that language's
*subroot*. The subroots are the leaves of a top-level tree, which yields the dataset *root*.

Trees are split into aligned blocks spanning a few levels. A block stores each level as one string
of hex digests, so a parent is the hash of a fixed-width substring, and a node's siblings are the
adjacent substrings. Block roots become the input nodes of the next tier of blocks. Proofs are then
propagated top-down by joining each block to its root's proof. No task holds more than one block,
regardless of language size, and everything runs as native Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
)

from tankbook.frames import union_by_name
from tankbook.llm.positions import with_group_positions
from tankbook.partitioning import join_lookup
from tankbook.sources.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HEX_DIGITS = 64
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"
_ROOT_COLUMNS = ["subroot", "root"]


@dataclass(frozen=True)
class TreeShape:
    """Number of children per node and levels per block. Only ``arity`` affects the digests."""

    arity: int = 2
    block_levels: int = 6

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1 or self.block_nodes > 4096:
            raise ValueError(f"These settings are out of range: {self}")

    @property
    def block_nodes(self) -> int:
        return self.arity**self.block_levels


def leaf_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<UTF-8 length>:<text>`` or ``-`` if null.

    Length prefixes distinguish ``("ab", "c")`` from ``("a", "bc")``, and null from an empty string.
    """
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*[coalesce(part, lit("-")) for part in prefixed]), 256)


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``leaf`` and the ``build_proofs`` columns for each input row.

    Any field may be null, and columns not in ``fields`` are ignored. Each text is hashed in full
    before any shuffle, using about three times its size in memory.
    """
    return build_proofs(
        docs.select("doc_id", "lang", leaf_digest(fields).alias("leaf")), shape
    )


def build_proofs(leaves: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """Add ``position``, ``subroot``, ``root`` and ``proof`` to ``(doc_id, lang, leaf)`` rows.

    Each group of ``arity`` nodes is replaced by the SHA-256 of its concatenated hex digests until
    one node remains. The last group may be smaller, even a single node. A language's only leaf is
    its subroot, and a dataset's only subroot is its root. ``proof`` has one step per level up to
    the root, holding the sibling digests ``before`` and ``after`` the node.

    Nulls sort first, and languages sort in byte order. Rows with the same ID sort by leaf digest,
    and each duplicate gets its own leaf. Empty input produces no rows and no root. Extra columns
    are passed through, so they should be narrow; any named like an output column are overwritten.
    """
    output_cols = ["position", *_ROOT_COLUMNS, "proof"]
    leaves = leaves.drop(*output_cols).select(
        struct("lang").alias("tree"),
        "doc_id",
        col("leaf").alias("node"),
        monotonically_increasing_id().alias("copy"),
        struct("*").alias("row"),
    )
    lang_tiers = _build_tiers(
        materialize(leaves, "leaves"), ["doc_id", "node", "copy"], shape
    )

    subroots = _get_tree_roots(lang_tiers).selectExpr(
        "'all' AS tree", "node", "struct(tree, tier) AS row"
    )
    dataset_tiers = _build_tiers(subroots, ["row"], shape)
    dataset_root = _get_tree_roots(dataset_tiers).withColumns(
        dict.fromkeys(_ROOT_COLUMNS, col("node"))
    )
    subroots = _propagate_proofs(
        dataset_tiers, dataset_root.withColumn("proof", expr(_EMPTY_PROOF_SQL)), shape
    )
    subroots = subroots.selectExpr("row.*", "node AS subroot", "root", "proof")
    return _propagate_proofs(lang_tiers, subroots, shape).select("row.*", *output_cols)


def verify_proofs(
    proofs: DataFrame, leaf_col: str = "leaf", root: str | None = None
) -> DataFrame:
    """Recompute each row's root from ``leaf_col`` and ``proof``, and add it as ``folded_root``.

    ``verified`` is true if it matches the trusted ``root``, which defaults to the row's own root.
    """

    def hash_parent(node: Column, step: Column) -> Column:
        return sha2(concat(step["before"], node, step["after"]), 256)

    recomputed = proofs.withColumn(
        "folded_root", aggregate("proof", col(leaf_col), hash_parent)
    )
    root_matches = col("folded_root") == (col("root") if root is None else lit(root))
    return recomputed.withColumn("verified", coalesce(root_matches, lit(False)))


def audit_against_manifest(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify a dataset copy against a manifest; return ``doc_id``, ``folded_root``, ``verified``.

    Only ``root`` has to be trusted. A modified row is checked with the first proof for its ID. A
    row whose ID is missing from the manifest has a null ``folded_root`` and also fails verification.
    """
    id_key = struct("doc_id").alias("id")
    location = struct("lang", "position")
    doc_leaves = docs.select(id_key, leaf_digest(fields).alias("leaf"))
    entries = manifest.select(id_key, "leaf", location.alias("place"), "proof")
    for key in ("leaf", "id"):
        first_locations = entries.groupBy(key).agg(F.min("place").alias(f"by_{key}"))
        doc_leaves = join_lookup(doc_leaves, first_locations, [key], "left")
    doc_leaves = doc_leaves.withColumn("place", coalesce("by_leaf", "by_id"))
    proofs = join_lookup(
        doc_leaves, entries.select("place", "proof"), ["place"], "left"
    )
    return verify_proofs(proofs, root=root).select(
        "id.doc_id", "folded_root", "verified"
    )


def proof_digest() -> Column:
    """Return the SHA-256 of all sibling digests in ``proof``, by level and then left to right."""
    siblings = transform("proof", lambda step: concat(step["before"], step["after"]))
    return sha2(array_join(siblings, ""), 256)


def _build_tiers(
    leaves: DataFrame, order_by: list[str], shape: TreeShape
) -> list[DataFrame]:
    """Materialize the blocks of every ``tree`` by tier. A tree's last tier has a single block."""
    nodes = with_group_positions(leaves, "tree", *order_by)
    tiers = []
    block_size = shape.block_nodes
    while not tiers or not nodes.isEmpty():
        tiers.append(materialize(_build_blocks(nodes, shape), "blocks"))
        nodes = tiers[-1].filter(f"size > {block_size}")
        nodes = nodes.selectExpr(
            "tree",
            f"(size - 1) div {block_size} + 1 AS size",
            "block AS position",
            "node",
            "0 AS row",
        )
    return tiers


def _build_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Group nodes into blocks, each with its ``rows``, non-root ``levels`` and root ``node``.

    ``spans`` holds, for each level, the number of the block's leaf nodes covered by one node.
    """
    group_width = shape.arity * _HEX_DIGITS
    spans = ", ".join(str(shape.arity**level) for level in range(shape.block_levels))
    level = "element_at(levels, -1)"
    starts = f"sequence(1, octet_length({level}), {group_width})"
    parents = f"transform({starts}, start -> sha2(substring({level}, start, {group_width}), 256))"
    append_level = f"(levels, span) -> array_append(levels, array_join({parents}, ''))"

    members = collect_list(struct("position", "node", "row"))
    sorted_members = array_sort(
        members, lambda a, b: (a["position"] - b["position"]).cast("int")
    )
    return (
        nodes.groupBy(
            "tree", "size", expr(f"position div {shape.block_nodes}").alias("block")
        )
        .agg(sorted_members.alias("members"))
        .withColumn("spans", expr(f"filter(array({spans}), span -> span < size)"))
        .withColumn("lowest", array_join("members.node", ""))
        .withColumn("grown", expr(f"aggregate(spans, array(lowest), {append_level})"))
        .selectExpr(
            "tree",
            "size",
            "block",
            "spans",
            "members.row AS rows",
            "slice(grown, 1, size(spans)) AS levels",
            "element_at(grown, -1) AS node",
        )
    )


def _get_tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """Return each tree's root ``node`` and the index of the ``tier`` that contains it."""
    first_blocks = [
        blocks.filter("block = 0").select("tree", "node", lit(tier).alias("tier"))
        for tier, blocks in enumerate(tiers)
    ]
    root_aggs = [F.max("tier").alias("tier"), max_by("node", "tier").alias("node")]
    return union_by_name(*first_blocks).groupBy("tree").agg(*root_aggs)


def _propagate_proofs(
    tiers: list[DataFrame], roots: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return each leaf with its proof: the steps to its tree's root, then that root's own proof."""
    inherited_cols = ["tree", *_ROOT_COLUMNS, "proof"]
    nodes = None
    for tier, blocks in reversed(list(enumerate(tiers))):
        proofs = roots.filter(col("tier") == tier).selectExpr(
            *inherited_cols, "0L AS block"
        )
        if nodes is not None:
            proofs = proofs.union(
                nodes.selectExpr(*inherited_cols, "position AS block")
            )
        # Blocks grow much larger when exploded, so use a sort-merge join to keep them distributed.
        nodes = blocks.hint("merge").join(proofs, ["tree", "block"])
        nodes = nodes.selectExpr(*inherited_cols, _explode_block_sql(shape))
        nodes = nodes.withColumn("proof", concat("steps", "proof"))
    return nodes


def _explode_block_sql(shape: TreeShape) -> str:
    """Return SQL that explodes a block into its leaf nodes, with proof ``steps`` to its root."""

    def slice_digests(level: str, start: str, count: str) -> str:
        return f"substring({level}, int({start}) * {_HEX_DIGITS} + 1, int({count}) * {_HEX_DIGITS})"

    node_index = "index div span"
    sibling_index = f"(index div span) % {shape.arity}"
    return f"""inline(transform(rows, (member, index) -> struct(
        member AS row,
        block * {shape.block_nodes} + index AS position,
        {slice_digests("coalesce(get(levels, 0), node)", "index", "1")} AS node,
        zip_with(levels, spans, (level, span) -> struct(
            {slice_digests("level", f"{node_index} - {sibling_index}", sibling_index)} AS before,
            {slice_digests("level", f"{node_index} + 1", f"{shape.arity - 1} - {sibling_index}")} AS after
        )) AS steps)))"""
