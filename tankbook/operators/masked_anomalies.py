"""Detect anomalies masked by extreme outliers by iteratively removing flagged days."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tankbook.functions.outliers import TIE, USUAL, Thresholds, in_millionths, severity
from tankbook.schemas import STATION_PRODUCT_KEY, DAILY_KEY, DOUBLE, INTEGER, columns
from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)


def detect_anomalies_iteratively(
    series: DataFrame, thresholds: Thresholds = USUAL
) -> DataFrame:
    """Return each anomalous day with the ``round_no`` that flagged it and that round's z-score.

    Iteration stops when a round flags nothing or the remaining series is too short or constant.
    Each series iterates within one task, so there is one shuffle regardless of the round count.
    """
    daily_values = series.select(
        *DAILY_KEY, "litres", in_millionths(col("litres")).alias("value")
    )
    schema = columns(daily_values.schema, round_no=INTEGER, z_score=DOUBLE)
    threshold_args = (
        thresholds.min_days,
        thresholds.fence_factor,
        thresholds.moderate_from,
    )

    def detect_group_anomalies(group: pa.Table) -> pa.Table:
        return _detect_series_anomalies(group, *threshold_args)

    return (
        daily_values.groupBy(*STATION_PRODUCT_KEY)
        .applyInArrow(detect_group_anomalies, schema)
        .select(*DAILY_KEY, "round_no", "litres", "z_score")
        .withColumn("severity", severity(col("z_score"), thresholds))
    )


def _detect_series_anomalies(
    series: pa.Table, min_days: int, fence_factor: float, z_threshold: float
) -> pa.Table:
    series = series.sort_by("business_date")
    values = series["value"].to_numpy()
    flagged_round = np.zeros(len(values), dtype=np.int32)
    z_scores = np.zeros(len(values))
    for round_no in count(1):
        remaining_idx = np.flatnonzero(flagged_round == 0)
        remaining = values[remaining_idx]
        if len(remaining) < min_days or remaining.min() == remaining.max():
            break
        z_scores[remaining_idx] = (remaining - remaining.mean()) / remaining.std(ddof=1)
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        fence_offset = (q3 - q1) * fence_factor
        outside_fences = (remaining < q1 - fence_offset) | (
            remaining > q3 + fence_offset
        )
        outlier_idx = remaining_idx[
            outside_fences & (np.abs(z_scores[remaining_idx]) >= z_threshold - TIE)
        ]
        if not len(outlier_idx):
            break
        flagged_round[outlier_idx] = round_no
    scored = series.append_column("round_no", pa.array(flagged_round))
    return scored.append_column("z_score", pa.array(z_scores)).filter(flagged_round > 0)
