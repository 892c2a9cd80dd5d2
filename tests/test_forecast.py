"""Tests for the demand forecast's output structure, invariants and out-of-sample accuracy."""

import numpy as np
import pandas as pd
import pytest
from tankbook.plans.models import refresh_forecasts
from tankbook.queries import anomalies_sql, forecasts, inventory_sql
from tankbook.queries.defaults import PREVIOUS_FORECAST
from tankbook.schemas import STATION_PRODUCT_KEY, DAILY_KEY
from tankbook.sources.books import Books
from tests.comparing import assert_same_rows, run_sql, values


def table(df):
    return df.toArrow().to_pandas().sort_values(DAILY_KEY, ignore_index=True)


@pytest.fixture(scope="module")
def predictions(spark, data_dir):
    return table(forecasts.demand_forecast(spark, data_dir))


@pytest.fixture(scope="module")
def history(data_dir):
    return run_sql(
        f"FROM {anomalies_sql.series_sql()} ORDER BY ALL", data_dir
    ).to_pandas()


def test_joining_actuals_preserves_forecast(spark, data_dir, predictions, history):
    comparison = table(forecasts.actual_vs_forecast(spark, data_dir))
    pd.testing.assert_frame_equal(
        comparison[predictions.columns], predictions, check_exact=True
    )
    future = comparison.query("kind == 'prediccion'")
    assert future[["actual", "residual", "in_band"]].isna().all(axis=None)
    in_sample = comparison.query("kind == 'historico'").merge(
        history, on=DAILY_KEY, how="left"
    )
    actual = in_sample.litres.astype(float)
    assert (in_sample.actual == in_sample.litres).all()
    assert np.allclose(in_sample.residual, actual - in_sample.predicted)
    assert (in_sample.in_band == actual.between(in_sample.lower, in_sample.upper)).all()


def test_model_fits_in_sample_and_beats_naive_baseline_on_holdout(spark, sample_dir):
    in_sample = (
        table(forecasts.actual_vs_forecast(spark, sample_dir))
        .dropna()
        .astype({"actual": float})
    )
    deviations = in_sample.actual - in_sample.groupby(
        STATION_PRODUCT_KEY
    ).actual.transform("mean")
    assert (in_sample.residual**2).sum() < 0.65 * (deviations**2).sum()
    assert 0.75 < in_sample.in_band.mean() < 0.85

    scores = forecasts.forecast_accuracy(spark, sample_dir).toPandas()
    overall = scores.iloc[:, -3:].apply(np.average, weights=scores.day_count)
    assert overall.mean_error < 0.75 * overall.naive_mean_error
    assert 70 < overall.coverage_pct < 90


def test_multiplicative_components_reconstruct_forecast(spark, data_dir, predictions):
    components = table(forecasts.demand_components(spark, data_dir))
    reconstructed = components.eval("trend * (1 + weekly + monthly + yearly)").clip(
        lower=0
    )
    assert (reconstructed - predictions.predicted).abs().max() <= 0.00501
    for _, group in components.groupby(STATION_PRODUCT_KEY):
        day_ordinals = group.business_date.map(lambda date: date.toordinal())
        assert group.weekly.groupby(day_ordinals % 7).agg(np.ptp).max() < 1e-9
        assert group.monthly.groupby(day_ordinals % 61).agg(np.ptp).max() < 1e-9
        assert abs(group.weekly.tail(7).sum()) < 1e-9
        assert np.abs(np.diff(group.trend.tail(30), 2)).max() < 1e-7


def test_refresh_upserts_into_previous_forecast(spark, data_dir, predictions):
    previous_sources = Books(spark, data_dir).loaded_before(PREVIOUS_FORECAST)
    previous = table(forecasts.demand_forecast(spark, previous_sources)).set_index(
        DAILY_KEY
    )
    current = predictions.set_index(DAILY_KEY)
    actions = np.where(current.index.isin(previous.index), "actualizado", "insertado")
    unchanged = previous[~previous.index.isin(current.index)].assign(action=None)
    expected = pd.concat([current.assign(action=actions), unchanged]).reset_index()
    assert len(unchanged)
    assert_same_rows(
        forecasts.forecast_table_refresh(spark, data_dir), expected.to_dict("records")
    )


def test_purchase_plan_is_derived_from_stock_and_forecast(spark, data_dir, predictions):
    query = f"FROM ({inventory_sql.CURRENT_STOCK}) JOIN stations USING (station_id)"
    stock = run_sql(query, data_dir).to_pandas().set_index(STATION_PRODUCT_KEY)
    future = predictions[predictions.business_date > stock.business_date.max()]
    expected = []
    for key, group in future.groupby(STATION_PRODUCT_KEY):
        current_stock = stock.closing[key]
        reserve = 0.2 * float(max(stock.capacity[key] or 0, 0))
        stockout_dates = group.business_date[
            group.predicted.cumsum() > float(current_stock)
        ]
        plan = {
            "horizon_days": len(group),
            "current_stock": current_stock,
            "reserve": reserve,
            "demand": group.predicted.sum(),
            "stockout_date": min(stockout_dates, default=None),
            "litres_to_order": max(
                group.predicted.sum() + reserve - float(current_stock), 0
            ),
        }
        expected.append(dict(zip(STATION_PRODUCT_KEY, key)) | plan)
    assert expected
    assert_same_rows(forecasts.forecast_purchase_plan(spark, data_dir), expected)
