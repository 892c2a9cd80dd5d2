"""Extract the main text of each web page by removing lines shared with its nearest neighbours.

Each host's pages are sorted by URL path, and each page is aligned line by line with the pages at
the nearest paths. Shared lines are treated as the site template. Diffing can't detect boilerplate
that varies between pages, such as adverts and comments, so lines that the markup places outside
the article are also removed.

Only line hashes are sorted and compared, in fixed-size blocks of pages, so large hosts don't cause
skew. Exact duplicates are compared once, and a run of near-duplicates takes a single position in
the sort order. If a page's window still contains only duplicates, the search expands block by block
until it finds enough neighbours or exhausts the host. A second pass over the pages removes the lines.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    lower,
    max_by,
    pmod,
    regexp_extract,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tankbook.llm.alignment import longest_common_subsequence
from tankbook.llm.batches import split_batches_by_bytes
from tankbook.llm.corpus import MAX_BROADCAST_ROWS, row_key
from tankbook.llm.html_lines import Line, extract_visible_lines
from tankbook.llm.html_zones import Zone
from tankbook.partitioning import join_lookup
from tankbook.shipping import register_module_by_value
from tankbook.sources.scratch import materialize

register_module_by_value(__name__)

# Captures the host and the path, including the query string.
_URL_PATTERN = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
_PAGES_PER_BLOCK = 200
_BATCH_BYTES = 2 << 20
_WEIGHT_BITS = 24
_SKETCH_SCHEMA = pa.schema(
    {
        "hashes": pa.list_(pa.int64()),
        "weights": pa.list_(pa.int32()),
        "headline": pa.int64(),
        "marked": pa.bool_(),
    }
)
# Pages that match on these columns are exact duplicates.
_PAGE_KEY_COLUMNS = ["host", "digest"]
_SHARED_LINES_SCHEMA = pa.schema(
    {"host": pa.string(), "digest": pa.int64(), "shared": pa.list_(pa.int32())}
)
_NEIGHBOUR_SCHEMA = pa.schema(
    {"host": "string", "digest": "int64", "step": "int32", "distance": "int64"}
)


def extract_main_text(pages: DataFrame, neighbours: int = 6) -> DataFrame:
    """Extract the article as ``text`` for each input row of ``page_id``, ``url`` and ``html``.

    Text blocks are separated by a blank line. ``n_shared_lines`` counts the lines removed by diffing
    alone. A line is removed if at least half of the ``neighbours`` share it; duplicates of the page
    don't vote. Inside an ``article`` element, where a shared line may be a quotation, every page
    within twice that range must share it, and there must be at least ``neighbours`` such pages.

    Duplicates never count towards the range. Identical pages on a host are treated as one page at
    their first path and get the same result. Each path votes once, using its page with the most
    lines. A run of paths that share their headline and most of their text also votes once.

    Null, empty or textless HTML yields an empty string. A page that has no URL, or is the only one
    on its host, is extracted from its markup alone. Duplicate rows get the same result, extra
    columns are ignored, and empty input returns no rows. Each page is parsed in full, which takes
    about ten times its size in memory.
    """
    if not 1 <= neighbours <= _PAGES_PER_BLOCK:
        raise ValueError(
            f"Between 1 and {_PAGES_PER_BLOCK} neighbours can be compared."
        )
    pages = pages.select(
        row_key(pages, "page_id", "url", "html").alias("key"),
        "page_id",
        "url",
        coalesce("html", lit("")).cast("binary").alias("html"),
    )
    shared_lines = materialize(
        _find_template_lines(_build_page_sketches(pages), neighbours), "shared"
    )
    if (shared_lines.agg(F.sum(size("shared"))).first()[0] or 0) <= MAX_BROADCAST_ROWS:
        shared_lines = broadcast(shared_lines)
    schema = pages.select("page_id", "url").schema.add("text", "string")
    joined = pages.join(shared_lines, "key", "left").drop("key")
    return joined.mapInArrow(_extract_articles, schema.add("n_shared_lines", "long"))


def _flag_candidate_lines(lines: Sequence[Line]) -> list[bool]:
    """Flag candidate article lines from the markup: the most specific zone plus the headline."""
    best_zone = max(
        [Zone.UNMARKED, *(line.zone for line in lines if not line.only_links)]
    )
    flags = [
        line.zone == best_zone and (best_zone == Zone.ARTICLE or not line.only_links)
        for line in lines
    ]
    headline_indices = [
        i for i, line in enumerate(lines) if line.element == "h1" and line.zone
    ]
    if any(flags) and not any(flags[i] for i in headline_indices):
        for i in [i for i in headline_indices if i < flags.index(True)][-1:]:
            flags[i] = True
    return flags


def _parse_html(html: pa.Scalar) -> list[Line]:
    return extract_visible_lines(html.as_py().decode("utf-8-sig", "replace"))


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _build_page_sketches(pages: DataFrame) -> DataFrame:
    """Compute each page's host, path, line hashes, candidate line lengths and sketch digest."""

    def build_sketch(html: pa.Scalar) -> dict:
        lines = _parse_html(html)
        flags = _flag_candidate_lines(lines)
        headings = [
            line.text
            for line, keep in zip(lines, flags)
            if keep and line.element in ("h1", "h2")
        ]
        return {
            "hashes": [_hash_text(line.text) for line in lines],
            "weights": [len(line.text) * keep for line, keep in zip(lines, flags)],
            "headline": _hash_text("\n".join(headings)) if headings else None,
            "marked": any(
                keep and line.zone == Zone.ARTICLE for line, keep in zip(lines, flags)
            ),
        }

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "html", _BATCH_BYTES):
            sketch_array = pa.array(
                map(build_sketch, batch["html"]), pa.struct(_SKETCH_SCHEMA)
            )
            yield batch.drop_columns("html").append_column("sketch", sketch_array)

    host, path = (regexp_extract(trim("url"), _URL_PATTERN, group) for group in (1, 2))
    with_url_parts = pages.select(
        "key", lower(host).alias("host"), path.alias("path"), "html"
    )
    sketch_type = "struct<hashes: array<long>, weights: array<int>, headline: long, marked: boolean>"
    schema = (
        with_url_parts.drop("html")
        .withColumn("sketch", lit(None).cast(sketch_type))
        .schema
    )
    sketches = with_url_parts.where("host <> ''").mapInArrow(sketch_batches, schema)
    digest = xxhash64("sketch").alias("digest")
    return materialize(
        sketches.select("key", "host", "path", digest, "sketch.*"), "sketches"
    )


def _find_template_lines(sketches: DataFrame, neighbours: int) -> DataFrame:
    """Return the ``key`` and ``shared`` line indices of pages with candidate lines to remove."""
    pages = sketches.groupBy(*_PAGE_KEY_COLUMNS, *_SKETCH_SCHEMA.names).agg(
        F.min("path").alias("path")
    )
    pages = materialize(pages, "pages")
    longest_sketch = max_by(
        struct(*_SKETCH_SCHEMA.names), struct(size("hashes"), "digest")
    )
    paths = pages.groupBy("host", "path").agg(longest_sketch.alias("fullest"))
    paths = _with_path_positions(paths.select("host", "path", "fullest.*"))
    pages = pages.where(array_max("weights") > 0)
    pages = join_lookup(
        pages, paths.select("host", "path", "position"), ["host", "path"]
    )
    paths = paths.where("starts_run").drop("starts_run")

    results = materialize(
        _find_local_shared_lines(pages, paths, neighbours), "verdicts"
    )
    unresolved = results.where("shared IS NULL")
    if not unresolved.isEmpty():
        pages = materialize(
            join_lookup(pages, unresolved, _PAGE_KEY_COLUMNS, "left_semi"), "undecided"
        )
        results = results.unionByName(_far_verdicts(pages, paths, neighbours))
    row_keys = sketches.select("key", *_PAGE_KEY_COLUMNS).distinct()
    return join_lookup(
        row_keys, results.where(size("shared") > 0), _PAGE_KEY_COLUMNS
    ).select("key", "shared")


def _find_local_shared_lines(
    pages: DataFrame, paths: DataFrame, neighbours: int
) -> DataFrame:
    """Return each page's ``shared`` lines, or null if they depend on paths outside its window."""
    # An oversized window lets most pages with a few near-duplicates skip the expanded search.
    radius = 3 * neighbours

    def compare_block(
        block_pages: list[dict], block_paths: list[dict]
    ) -> Iterator[dict]:
        for page in block_pages:
            i = page["position"] - block_paths[0]["position"]
            sides = (
                block_paths[max(i - radius - 1, 0) : i][::-1],
                block_paths[i + 1 : i + radius + 2],
            )
            sides = [
                [other for other in side if other["host"] == page["host"]]
                for side in sides
            ]
            yield page | {"shared": _find_shared_lines(page, sides, neighbours, radius)}

    # Replicate paths near a block boundary into the adjacent block.
    block_bounds = [
        _block_id(f"position + {offset}") for offset in (-radius - 1, radius + 1)
    ]
    paths = paths.withColumn("block", explode(sequence(*block_bounds)))
    return _compare_by_block(
        pages.withColumn("block", _block_id("position")),
        paths,
        compare_block,
        _SHARED_LINES_SCHEMA,
    )


def _far_verdicts(pages: DataFrame, paths: DataFrame, neighbours: int) -> DataFrame:
    """Return each page's ``shared`` lines, with no limit on the distance to its neighbours."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared_lines = []
            for page in (row.as_py() for row in batch.to_struct_array()):
                preceding = [
                    other
                    for other in page["others"]
                    if other["position"] < page["position"]
                ]
                sides = preceding[::-1], page["others"][len(preceding) :]
                shared_lines.append(_find_shared_lines(page, sides, neighbours))
            yield batch.select(_PAGE_KEY_COLUMNS).append_column(
                "shared", pa.array(shared_lines, pa.list_(pa.int32()))
            )

    neighbour_paths = join_lookup(
        _find_neighbour_paths(pages, paths, 2 * neighbours), paths, ["host", "position"]
    )
    sorted_paths = sort_array(
        collect_list(struct("position", "path", "hashes", "headline"))
    )
    pages = pages.join(
        neighbour_paths.groupBy(*_PAGE_KEY_COLUMNS).agg(sorted_paths.alias("others")),
        _PAGE_KEY_COLUMNS,
    )
    return pages.mapInArrow(compare_batches, from_arrow_schema(_SHARED_LINES_SCHEMA))


def _find_neighbour_paths(
    pages: DataFrame, paths: DataFrame, max_per_side: int
) -> DataFrame:
    """Find the ``position`` of the nearest non-duplicate paths on both sides of each page.

    Each iteration scans more blocks, until ``max_per_side`` paths are found or the host is exhausted.
    """

    def search_block(
        block_pages: list[dict], block_paths: list[dict]
    ) -> Iterator[dict]:
        # Group paths that differ only in lines absent from all these pages, as they align identically.
        page_hashes = {h for page in block_pages for h in page["hashes"]}
        path_groups = defaultdict(list)
        for other in block_paths:
            common_hashes = tuple(h for h in other["hashes"] if h in page_hashes)
            path_groups[other["host"], other["headline"], common_hashes].append(other)
        for page in block_pages:
            step, start, distances = page["step"], page["position"], []
            for group in path_groups.values():
                last = group[-1 if step > 0 else 0]
                is_ahead = (
                    last["host"] == page["host"]
                    and step * (last["position"] - start) > 0
                )
                if is_ahead and _match_candidate_lines(page, last) is not None:
                    distances += [step * (other["position"] - start) for other in group]
            for distance in sorted(d for d in distances if d > 0)[:max_per_side]:
                yield page | {"distance": distance}

    paths = paths.withColumn("block", _block_id("position"))
    host_bounds = paths.groupBy("host").agg(
        F.min("block").alias("first"), F.max("block").alias("last")
    )
    page_block = _block_id("position")
    step = col("step")
    search_keys = [*_PAGE_KEY_COLUMNS, "step"]
    searches = join_lookup(pages, host_bounds, ["host"]).withColumn(
        "step", explode(lit([-1, 1]))
    )
    blocks_available = when(step > 0, col("last") - page_block).otherwise(
        page_block - col("first")
    )
    searches = searches.withColumns(
        {"room": blocks_available, "distances": array().cast("array<long>")}
    )
    completed, min_offset, max_offset = [], 0, 7
    while not completed or not searches.isEmpty():
        blocks = sequence(
            page_block + step * min_offset,
            page_block + step * least("room", lit(max_offset)),
        )
        matches = _compare_by_block(
            searches.withColumn("block", explode(blocks)),
            paths,
            search_block,
            _NEIGHBOUR_SCHEMA,
        )
        matches = matches.groupBy(*search_keys).agg(
            collect_list("distance").alias("found")
        )
        distances = sort_array(coalesce(concat("distances", "found"), "distances"))
        searches = searches.join(matches, search_keys, "left")
        searches = searches.withColumn(
            "distances", F.slice(distances, 1, max_per_side)
        ).drop("found")
        searches = materialize(searches, "searches")
        is_pending = (size("distances") < max_per_side) & (col("room") > max_offset)
        completed.append(searches.where(~is_pending))
        searches = searches.where(is_pending)
        min_offset = max_offset + 1
        max_offset = 4 * max_offset
    matches = reduce(DataFrame.unionByName, completed).withColumn(
        "distance", explode("distances")
    )
    return matches.selectExpr(
        *_PAGE_KEY_COLUMNS, "position + step * distance AS position"
    )


def _block_id(position: str) -> Column:
    return expr(f"({position}) div {_PAGES_PER_BLOCK}")


def _compare_by_block(
    pages: DataFrame,
    paths: DataFrame,
    compare_fn: Callable[[list[dict], list[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``compare_fn`` to each block's pages and paths, with the paths sorted by position.

    A path can have any number of pages, so skewed blocks are salted into smaller groups.
    """

    def process_block(block: pa.Table) -> pa.Table:
        rows = block.sort_by("position").to_pylist()
        block_pages = [row for row in rows if row["digest"] is not None]
        block_paths = [row for row in rows if row["digest"] is None]
        return pa.Table.from_pylist(list(compare_fn(block_pages, block_paths)), schema)

    salt_counts = ceil(F.count("*") / (2 * _PAGES_PER_BLOCK)).alias("shares")
    salt_counts = materialize(pages.groupBy("block").agg(salt_counts), "shares")
    pages, paths = (join_lookup(df, salt_counts, ["block"]) for df in (pages, paths))
    pages = pages.withColumn("share", pmod("digest", "shares"))
    paths = paths.withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
    blocks = pages.unionByName(paths, allowMissingColumns=True).groupBy(
        "block", "share"
    )
    return blocks.applyInArrow(process_block, from_arrow_schema(schema))


def _with_path_positions(paths: DataFrame) -> DataFrame:
    """Add each path's global sort ``position`` and ``starts_run`` flag, using range partitioning.

    A near-duplicate of the previous path continues that path's run and shares its position.
    """
    # Pack each line's weight into the low bits of its hash so set intersections can be weighted.
    mask = (1 << _WEIGHT_BITS) - 1
    packed_lines_sql = f"zip_with(hashes, weights, (h, w) -> shiftleft(h, {_WEIGHT_BITS}) | least(w, {mask}))"
    path_window = Window.partitionBy("range").orderBy("host", "path")

    def lag_column(name: str) -> Column:
        return lag(name).over(path_window)

    def sum_weights(lines: Column | str) -> Column:
        return aggregate(
            lines, lit(0).cast("long"), lambda acc, line: acc + line.bitwiseAND(mask)
        )

    same_host_and_headline = (col("host") == lag_column("host")) & (
        col("headline") == lag_column("headline")
    )
    shared_weight = sum_weights(array_intersect("earlier", "lines"))
    is_near_duplicate = 2 * shared_weight > greatest(
        sum_weights("earlier"), sum_weights("lines")
    )
    output_columns = ["host", "path", "hashes", "headline", "starts_run"]
    partitioned = (
        paths.repartitionByRange("host", "path")
        .withColumns({"range": spark_partition_id(), "lines": expr(packed_lines_sql)})
        .withColumn("earlier", when(same_host_and_headline, lag_column("lines")))
        .withColumn("starts_run", ~is_near_duplicate.eqNullSafe(True))
        .select(
            *output_columns,
            "range",
            count_if("starts_run").over(path_window).alias("run"),
        )
    )
    partitioned = materialize(partitioned, "ranges")
    run_counts = partitioned.groupBy("range").agg(F.max("run").alias("n"))
    offset = F.sum("n").over(Window.orderBy("range")) - col("n") - 1
    # Safe to broadcast: there is only one row per range partition.
    partition_offsets = broadcast(run_counts.select("range", offset.alias("shift")))
    return partitioned.join(partition_offsets, "range").selectExpr(
        *output_columns, "run + shift AS position"
    )


def _iter_nearest_paths(page: dict, sides: Sequence[Sequence[dict]]) -> Iterator[dict]:
    """Merge both sides, each sorted nearest first, by longest common prefix and then by distance."""

    def distance_key(other: dict) -> tuple[int, int]:
        prefix_length = len(commonprefix([page["path"], other["path"]]))
        return -prefix_length, abs(other["position"] - page["position"])

    return heapq.merge(*sides, key=distance_key)


def _match_candidate_lines(page: dict, other: dict) -> list[int] | None:
    """Return the indices of candidate lines shared with ``other``, or None if it is a duplicate."""
    weights = page["weights"]
    shared = [
        i
        for i in longest_common_subsequence(page["hashes"], other["hashes"])
        if weights[i]
    ]
    shared_weight = sum(weights[i] for i in shared)
    total_weight = sum(weights)
    same_headline = (
        page["headline"] is not None and page["headline"] == other["headline"]
    )
    return (
        None
        if shared_weight == total_weight
        or (same_headline and 2 * shared_weight > total_weight)
        else shared
    )


def _find_shared_lines(
    page: dict,
    sides: Sequence[Sequence[dict]],
    neighbours: int,
    radius: int | None = None,
) -> list[int] | None:
    """Return the line indices to remove, or None if they depend on a path beyond ``radius``."""
    votes = Counter()
    side_counts = Counter()
    n_compared = 0
    for other in _iter_nearest_paths(page, sides):
        offset = other["position"] - page["position"]
        if side_counts[offset > 0] == 2 * neighbours:
            continue
        if radius is not None and abs(offset) > radius:
            return None
        if (shared := _match_candidate_lines(page, other)) is None:
            continue
        votes.update(shared)
        side_counts[offset > 0] += 1
        n_compared += 1
        none_unanimous = n_compared not in votes.values()
        if none_unanimous if page["marked"] else n_compared == neighbours:
            break
    min_votes = max(n_compared, neighbours) if page["marked"] else n_compared / 2
    return sorted(i for i, count in votes.items() if count >= min_votes)


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "html", _BATCH_BYTES):
        texts, shared_counts = [], []
        for html, shared in zip(batch["html"], batch["shared"].to_pylist()):
            lines = _parse_html(html)
            flags = _flag_candidate_lines(lines)
            for i in shared or []:
                flags[i] = False
            texts.append(
                "\n\n".join(line.text for line, keep in zip(lines, flags) if keep)
            )
            shared_counts.append(len(shared or []))
        batch = batch.select(["page_id", "url"]).append_column("text", pa.array(texts))
        yield batch.append_column("n_shared_lines", pa.array(shared_counts))
