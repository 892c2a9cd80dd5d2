"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Tokens are aggregated per *cell*, a combination of one value from each dimension. Iterative
proportional fitting, or raking (Deming and Stephan, 1940), then scales the cells to each
dimension's targets in turn until convergence. A cell's scale factor, capped at 1, is the sampling
probability of its documents.

Only native Spark expressions are used, and only cell totals are shuffled. Marginal totals use a
window when a count shows that the dimension is not skewed, and an aggregation and join otherwise.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from tankbook.llm.corpus import broadcast_if_small, text_or_empty, uniform, split_words
from tankbook.llm.topics import Topics, extract_features
from tankbook.partitioning import join_lookup
from tankbook.sources.scratch import materialize

log = logging.getLogger(__name__)

_CELLS_PER_TASK = 200_000
_SWEEPS_PER_JOB = 5


@dataclass(frozen=True)
class TemperatureTarget:
    """Target shares proportional to each value's token count raised to ``exponent``.

    An exponent of 1 preserves the distribution and 0 makes it uniform. If ``within`` names an
    earlier dimension, the quota of each of its values is allocated separately. This allows topics
    to be balanced without conflicting with the targets of their languages.
    """

    exponent: float
    within: str | None = None


Target = TemperatureTarget | Mapping[object, float]

TARGETS = {
    "source": TemperatureTarget(0.5),
    "lang": TemperatureTarget(0.7),
    "topic": TemperatureTarget(0.7, within="lang"),
}


def word_count() -> Column:
    """Count the words in ``text`` to approximate the token count without a tokenizer."""
    return size(split_words(text_or_empty())).cast("long")


def profile_documents(
    docs: DataFrame, names: Collection[str] = TARGETS
) -> tuple[DataFrame, DataFrame]:
    """Return the document profiles, and the documents with all requested dimension columns.

    A profile contains ``doc_id``, the columns in ``names`` and ``n_tokens``. If ``topic`` is
    requested but missing from the input, a topic model is trained on all texts to assign it.
    """
    input_dimensions = [
        name for name in names if name != "topic" or name in docs.columns
    ]
    profile_columns = ["doc_id", *input_dimensions, word_count().alias("n_tokens")]
    if len(input_dimensions) == len(names):
        return docs.select(*profile_columns), docs
    features = materialize(
        docs.select(*profile_columns, extract_features().alias("features")), "features"
    )
    topic_model = Topics.learn(features)
    profiles = topic_model.tag(features, col("features")).select(
        "doc_id", *names, "n_tokens"
    )
    return profiles, topic_model.tag(docs)


def dimension_columns(names: Iterable[str] = TARGETS) -> dict[str, Column]:
    """Map each dimension name to its column."""
    return {name: col(name) for name in names}


def calibrate_sampling_probabilities(
    docs: DataFrame,
    tokens: Column,
    dimensions: Mapping[str, Column],
    targets: Mapping[str, Target] = TARGETS,
    share: float = 0.5,
    tolerance: float = 1e-4,
    max_sweeps: int = 100,
) -> DataFrame:
    """Return one row per cell: ``cell`` (a struct of dimensions), ``tokens`` and ``probability``.

    For each dimension, ``target_<name>`` is the target share of the sample for the cell's value,
    and ``reached_<name>`` is its expected share after calibration.

    ``share`` is the fraction of all tokens to sample. A target is a ``TemperatureTarget`` or a
    mapping of values to weights, where unlisted values have weight 0. Null is treated as a regular
    dimension value, and null token counts as 0. Sampling is without replacement: a value with too
    few tokens for its target is fully included, and the shortfall is redistributed proportionally.
    If targets conflict, the last dimension takes priority and the remaining deviation is logged.
    Empty input produces no cells.
    """
    if not 0 < share <= 1:
        raise ValueError("The share of tokens to keep must be above 0 and at most 1.")
    cell_totals = docs.select(
        _cell_key(dimensions).alias("cell"), tokens.alias("tokens")
    )
    cell_totals = cell_totals.groupBy("cell").agg(
        coalesce(F.sum("tokens"), lit(0)).alias("tokens")
    )
    cell_totals = materialize(cell_totals, "cells")
    num_cells, total_tokens = cell_totals.agg(
        count("*"), coalesce(F.sum("tokens"), lit(0))
    ).first()
    num_partitions = 1 + num_cells // _CELLS_PER_TASK
    token_budget = share * total_tokens
    skewed_dimensions = {
        name
        for name in dimensions
        if num_partitions > 1 and _is_dimension_skewed(cell_totals, name)
    }

    cells = cell_totals.withColumn("scale", lit(float(share)))
    for name in dimensions:
        if isinstance(targets[name], TemperatureTarget) and targets[name].within:
            quotas = _compute_nested_quotas(cells, name, targets[name])
        else:
            quotas = _compute_quotas(cell_totals, name, targets[name], token_budget)
        cells = join_lookup(
            cells.withColumn("value", _dimension_key(name)), quotas, ["value"]
        ).drop("value")

    deviation = float("inf")
    for _ in range(0, max_sweeps, _SWEEPS_PER_JOB):
        cells = cells.repartition(num_partitions)
        for name in [*dimensions] * _SWEEPS_PER_JOB:
            cells = _rake_dimension(
                _with_marginal_totals(cells, name, name in skewed_dimensions), name
            )
        for name in dimensions:
            cells = _with_marginal_totals(cells, name, name in skewed_dimensions)
        cells = materialize(cells, "raked")
        previous_deviation = deviation
        deviation = _max_quota_deviation(cells, dimensions)
        if deviation <= tolerance or previous_deviation - deviation <= tolerance / 100:
            break
    if deviation > tolerance:
        log.warning(
            "The mix misses its targets by %.3g of the sample's tokens.", deviation
        )

    (expected_total,) = cells.agg(F.sum(_expected_tokens())).first()
    share_columns = [
        try_divide(f"{prefix}_{name}", lit(total)).alias(f"{label}_{name}")
        for name in dimensions
        for label, prefix, total in [
            ("target", "quota", token_budget),
            ("reached", "expected", expected_total),
        ]
    ]
    return cells.select(
        "cell", "tokens", _sampling_probability().alias("probability"), *share_columns
    )


def draw(
    docs: DataFrame, dimensions: Mapping[str, Column], cells: DataFrame, seed: int = 0
) -> DataFrame:
    """Add the cell's ``probability``, a ``sampled`` flag and the cell's share columns to each row.

    Sampling hashes ``doc_id``, so rows in the same cell with equal or null ids get the same result.
    Existing columns with the same names are replaced.
    """
    share_columns = cells.drop("cell", "tokens", "probability").columns
    docs = docs.drop("probability", "sampled", *share_columns)
    joined = docs.join(
        broadcast_if_small(cells), _cell_key(dimensions) == cells["cell"]
    )
    is_sampled = _is_sampled(docs, cells, seed).alias("sampled")
    return joined.select(
        docs["*"],
        cells["probability"],
        is_sampled,
        *[cells[name] for name in share_columns],
    )


def mix(
    docs: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return the sampled documents unchanged, using ``profile_documents`` for tokens and topics."""
    (profiles, tagged_docs), dimensions = profile_documents(
        docs, targets
    ), dimension_columns(targets)
    cells = calibrate_sampling_probabilities(
        profiles, col("n_tokens"), dimensions, targets, share
    )
    join_condition = (_cell_key(dimensions) == cells["cell"]) & _is_sampled(
        tagged_docs, cells, seed
    )
    sample = tagged_docs.join(broadcast_if_small(cells), join_condition, "left_semi")
    return sample if "topic" in docs.columns else sample.drop("topic")


def _cell_key(dimensions: Mapping[str, Column]) -> Column:
    return struct(*[column.alias(name) for name, column in dimensions.items()])


def _is_sampled(docs: DataFrame, cells: DataFrame, seed: int) -> Column:
    return uniform(docs["doc_id"], lit(seed), lit("mix")) < cells["probability"]


def _sampling_probability() -> Column:
    return least("scale", lit(1.0))


def _expected_tokens() -> Column:
    return col("tokens") * _sampling_probability()


def _dimension_key(name: str) -> Column:
    return struct(col("cell")[name].alias(name))


def _is_dimension_skewed(cells: DataFrame, name: str) -> bool:
    return (
        not cells.groupBy(_dimension_key(name))
        .count()
        .filter(f"count > {_CELLS_PER_TASK}")
        .isEmpty()
    )


def _compute_quotas(
    cell_totals: DataFrame, name: str, target: Target, token_budget: float
) -> DataFrame:
    """Allocate the token budget across a dimension's values by weighted water-filling.

    Each quota is a common level times the value's weight, capped at its available tokens. Starting
    from 0, each iteration raises the level enough to meet the budget, assuming no further value
    reaches its cap. The loop ends once that assumption holds.
    """
    value_totals = cell_totals.groupBy(_dimension_key(name).alias("value")).agg(
        F.sum("tokens").alias("held")
    )
    available = col("held")
    weight = _target_weight(col("value")[name], available, target)
    level = 0.0
    while True:
        has_capacity = (available > level * weight) & (weight > 0)
        allocated, active_weight, next_saturation_level = value_totals.agg(
            F.sum(least(available, level * weight)),
            F.sum(when(has_capacity, weight)),
            F.min(when(has_capacity, available / weight)),
        ).first()
        previous_level = level
        level = (
            level + (token_budget - allocated) / active_weight
            if active_weight
            else level
        )
        if level <= previous_level or level <= next_saturation_level:
            return value_totals.select(
                "value", least(available, level * weight).alias(f"quota_{name}")
            )


def _compute_nested_quotas(
    cells: DataFrame, name: str, target: TemperatureTarget
) -> DataFrame:
    """Allocate each parent value's quota by water-filling, with a separate level per parent."""
    if f"quota_{target.within}" not in cells.columns:
        raise ValueError(
            f"{name} is shared out within {target.within}, which must come before it."
        )
    subgroups = cells.groupBy(
        _dimension_key(target.within).alias("group"),
        _dimension_key(name).alias("value"),
    )
    subgroups = subgroups.agg(
        F.sum("tokens").alias("held"), F.max(f"quota_{target.within}").alias("due")
    )
    subgroups = materialize(subgroups.withColumn("level", lit(0.0)), "parts")
    available = col("held")
    level = col("level")
    weight = F.pow("held", lit(target.exponent))
    allocated = F.sum(least(available, level * weight))
    has_capacity = available > level * weight
    increment = try_divide(F.max("due") - allocated, F.sum(when(has_capacity, weight)))
    while True:
        increments = subgroups.groupBy("group").agg(
            greatest(increment, lit(0.0)).alias("rise")
        )
        subgroups = join_lookup(subgroups, increments, ["group"])
        subgroups = subgroups.withColumns(
            {"had_more": has_capacity, "level": level + col("rise")}
        )
        subgroups = materialize(subgroups.drop("rise"), "parts")
        if subgroups.filter(col("had_more") & ~has_capacity).isEmpty():
            return subgroups.groupBy("value").agg(allocated.alias(f"quota_{name}"))


def _target_weight(value: Column, tokens: Column, target: Target) -> Column:
    if isinstance(target, TemperatureTarget):
        return F.pow(tokens, lit(target.exponent))
    if any(weight < 0 for weight in target.values()):
        raise ValueError("Target weights can't be negative.")
    weight_cases = [
        when(value.eqNullSafe(key), float(weight)) for key, weight in target.items()
    ]
    return coalesce(*weight_cases, lit(0.0))


def _with_marginal_totals(cells: DataFrame, name: str, is_skewed: bool) -> DataFrame:
    """Add the ``expected_<name>`` and ``adjustable`` token totals per dimension value."""
    aggregations = {
        f"expected_{name}": F.sum(_expected_tokens()),
        "adjustable": F.sum(when(col("scale") < 1, _expected_tokens())),
    }
    if not is_skewed:
        value_window = Window.partitionBy(col("cell")[name])
        return cells.withColumns(
            {label: total.over(value_window) for label, total in aggregations.items()}
        )
    cells = materialize(
        cells.drop(*aggregations).withColumn("value", _dimension_key(name)), "cells"
    )
    totals = cells.groupBy("value").agg(
        *[total.alias(label) for label, total in aggregations.items()]
    )
    return join_lookup(cells, totals, ["value"]).drop("value")


def _rake_dimension(cells: DataFrame, name: str) -> DataFrame:
    """Scale each value's cells to its quota. Fully sampled cells cannot contribute more tokens."""
    quota = col(f"quota_{name}")
    expected = col(f"expected_{name}")
    scalable_tokens = when(quota > expected, col("adjustable")).otherwise(expected)
    adjustment = coalesce(try_divide(quota - expected, scalable_tokens), lit(0.0))
    return cells.withColumn("scale", col("scale") * (1 + adjustment))


def _max_quota_deviation(cells: DataFrame, names: Iterable[str]) -> float:
    """Return the largest absolute deviation from a quota, as a fraction of all expected tokens."""
    deviations = [
        F.abs(col(f"expected_{name}") - col(f"quota_{name}")) for name in names
    ]
    max_deviation = F.max(greatest(*deviations, lit(0.0)))
    return (
        cells.agg(try_divide(max_deviation, F.sum(_expected_tokens()))).first()[0]
        or 0.0
    )
