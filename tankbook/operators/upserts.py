"""Upsert incoming rows into existing ones by key, recording each action in audit columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, struct, when

from tankbook import labels
from tankbook.schemas import AUDIT

# Takes a matched key's existing and incoming value structs; returns overrides for the incoming one.
OnMatch = Callable[[Column, Column], dict[str, Column]]


def build_initial_inserts(df: DataFrame, revision: int) -> DataFrame:
    """Add audit columns marking every row as an insert, for loading an empty table."""
    audit = _build_audit_struct(revision, lit(labels.INSERTED), lit(False))
    return df.withColumn("audit", audit).select(*df.columns, "audit.*")


def merge_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    revision: int,
    how: str = "full",
    on_match: OnMatch | None = None,
) -> DataFrame:
    """Upsert incoming rows by key. A ``full`` join also keeps unmatched existing rows."""
    value_types = {
        field.name: field.dataType
        for field in incoming_df.schema
        if field.name not in key_cols
    }
    joined_df = incoming_df.select(*key_cols, struct(*value_types).alias("new"))
    joined_df = joined_df.join(
        pack_existing_rows(existing_df, key_cols, [*value_types]), key_cols, how
    )
    if on_match:
        old, new = col("old"), col("new")
        merged = {name: new[name] for name in value_types} | on_match(old, new)
        merged_struct = struct(
            *[
                merged[name].cast(dtype).alias(name)
                for name, dtype in value_types.items()
            ]
        )
        is_match = new.isNotNull() & old.isNotNull()
        joined_df = joined_df.withColumn(
            "new", when(is_match, merged_struct).otherwise(new)
        )
    return apply_audit_columns(joined_df, key_cols, revision)


def pack_existing_rows(
    existing_df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Select the key, an ``old`` struct of ``value_cols`` and an ``audit`` struct."""
    audit = struct(*AUDIT.names).alias("audit")
    return existing_df.select(*key_cols, struct(*value_cols).alias("old"), audit)


def apply_audit_columns(
    joined_df: DataFrame, key_cols: Sequence[str], revision: int
) -> DataFrame:
    """Flatten the ``new``, ``old`` and ``audit`` structs into the rows to write.

    Rows with ``new`` values get fresh audit columns. All other rows are unchanged.
    """
    old, new = col("old"), col("new")
    is_existing_only = new.isNull()
    is_insert = old.isNull()
    action = when(is_insert, labels.INSERTED).otherwise(labels.UPDATED)
    audit = _build_audit_struct(revision, action, ~is_insert & ~new.eqNullSafe(old))
    return joined_df.select(
        *key_cols,
        coalesce(new, old).alias("values"),
        when(is_existing_only, col("audit")).otherwise(audit).alias("audit"),
    ).select(*key_cols, "values.*", "audit.*")


def _build_audit_struct(revision: int, action: Column, is_changed: Column) -> Column:
    audit_values = (current_timestamp(), lit(revision), action, is_changed)
    return struct(
        *[value.alias(name) for value, name in zip(audit_values, AUDIT.names)]
    )
