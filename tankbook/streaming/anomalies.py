"""Score streaming sales against a fixed baseline, without waiting for the batch run."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tankbook.operators import anomalies, rollups
from tankbook.period import Period
from tankbook.plans.increments import upsert_aggregates
from tankbook.plans.models import compute_active_series
from tankbook.plans.progress import follow
from tankbook.schemas import DAILY_KEY
from tankbook.sources.books import Books
from tankbook.sources.warehouse import Warehouse
from tankbook.streaming.batches import start


def start_anomaly_stream(
    warehouse: Warehouse,
    sources: Books,
    sales: DataFrame,
    start_date: date,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``live_anomalies`` from ``start_date`` on, using earlier sales as the baseline.

    The baseline is saved on the first run, so a restart neither rescans history nor changes it.
    Each day is scored on its litres so far, so later rows can clear its anomaly flag.
    """
    in_scoring_period = Period(start=start_date).contains()
    if warehouse.live_baselines.is_new():
        history_df = compute_active_series(
            warehouse.with_facts(sources).facts_where(~in_scoring_period)
        )
        warehouse.live_baselines.upsert(anomalies.baselines(history_df))
    baselines_df = warehouse.live_baselines.read()

    def detect_anomalies(daily_df: DataFrame) -> DataFrame:
        return anomalies.score(daily_df, baselines_df).filter("is_anomaly")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        upsert_aggregates(
            warehouse.live_daily_litres, rollups.aggregate_daily_litres(batch_df), tag
        )
        follow(warehouse.live_anomalies, warehouse.live_daily_litres, detect_anomalies)

    stream_df = sales.filter(in_scoring_period).select(*DAILY_KEY, "litres")
    return start(warehouse, "anomalies", stream_df, process_batch, every)
