"""Tests for daily volume and price anomaly detection."""

import statistics
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import count

from tankbook.plans.models import compute_active_series, refresh_anomalies
from tankbook.queries import anomalies, anomalies_sql
from tests.builders import day, dec, sale, daily_sales_series, station
from tests.comparing import assert_same_rows, collect_rows, run_sql, values

# Each case pairs daily litres with the expected (z-score, direction, severity) of each anomaly.
VOLUME_CASES = [
    ([100] * 29 + [200], [(5.2947, "alta", "extrema")]),
    ([100] * 29 + [None, None, 10], [(-5.2947, "baja", "extrema")]),
    ([100] * 28 + [200] * 2, [(3.6788, "alta", "alta")] * 2),
    ([100] * 26 + [200] * 4, [(2.5067, "alta", "moderada")] * 4),
    # |z| of exactly 2 is flagged; exactly 3 or 4 stays in the lower severity.
    (
        [0.7] * 25 + [0.4, 1] * 4,
        [(-2, "baja", "moderada")] * 4 + [(2, "alta", "moderada")] * 4,
    ),
    (
        [0.7] * 33 + [0.4, 1] * 2,
        [(-3, "baja", "moderada")] * 2 + [(3, "alta", "moderada")] * 2,
    ),
    ([0.7] * 31 + [0.4, 1], [(-4, "baja", "alta"), (4, "alta", "alta")]),
    # Not flagged: |z| < 2 outside the IQR fences, |z| > 2 inside them, |z| > 2 exactly on a fence.
    ([100] * 23 + [200] * 7, []),
    ([90] * 15 + [110] * 14 + [135], []),
    ([0.1] * 15 + [0.7] * 14 + [1.6], []),
    # Not flagged: too few observations, or zero variance.
    ([100] * 28 + [200], []),
    ([100.1] * 30, []),
]


def test_volume_anomaly_threshold_boundaries(spark, books_of):
    cases = list(enumerate(VOLUME_CASES))
    sources = books_of(
        stations=[station(station_id) for station_id, _ in cases],
        sales=[
            row
            for station_id, (litres, _) in cases
            for row in daily_sales_series(litres, station_id=station_id)
        ],
    )
    anomalies_df = anomalies.volume_anomalies(spark, sources)
    expected = [
        (station_id, *outlier)
        for station_id, (_, outliers) in cases
        for outlier in outliers
    ]
    assert (
        values(anomalies_df, "station_id", "z_score", "direction", "severity")
        == expected
    )


def test_price_anomalies_must_exceed_two_standard_deviations(spark, books_of):
    cases = [
        [20] * 5 + [26],
        [20] * 4 + [26],
        [22.7] * 7 + [22.6, 22.8],
        [20],
        [20.1] * 9,
    ]
    # The last case has a z-score of exactly 7.875, a rounding tie.
    cases += [[20] * 9 + [10], [22.7] * 63 + [29.1]]
    sources = books_of(
        stations=[
            station(station_id, active=False) for station_id in range(len(cases))
        ],
        sales=[
            sale(day("2025-01-01") + timedelta(offset), 1, price, station_id=station_id)
            for station_id, prices in enumerate(cases)
            for offset, price in enumerate(prices)
        ],
    )
    rows = collect_rows(anomalies.price_anomalies(spark, sources))
    actual = [
        (row["station_id"], row["expected_price"], row["z_score"]) for row in rows
    ]
    assert actual == [(6, dec("22.8"), 7.88), (5, 19, 2.85), (0, 21, 2.04)]


def test_refresh_clears_table_when_no_anomalies_remain(warehouse, books_of):
    for litres, expected_count in (
        ([100] * 29 + [200], 1),
        ([100] * 29 + [200] * 20, 0),
    ):
        refresh_anomalies(
            warehouse, compute_active_series(books_of(sales=daily_sales_series(litres)))
        )
        assert warehouse.anomalies.read().count() == expected_count


def reference_iterative_outliers(daily_rows):
    for round_no in count(1):
        litres = [Fraction(row["litres"]) for row in daily_rows]
        if len(litres) < 30 or len(set(litres)) == 1:
            return
        mean = statistics.mean(litres)
        variance = statistics.variance(litres)
        q1, _, q3 = statistics.quantiles(litres, method="inclusive")
        fence_margin = (q3 - q1) * Fraction(3, 2)
        inliers = []
        for row, value in zip(daily_rows, litres):
            z_squared = (value - mean) ** 2 / variance
            if z_squared < 4 or q1 - fence_margin <= value <= q3 + fence_margin:
                inliers.append(row)
                continue
            severity = (
                "extrema" if z_squared > 16 else "alta" if z_squared > 9 else "moderada"
            )
            z_score = (value - mean) / variance**0.5
            yield row | {"round_no": round_no, "z_score": z_score, "severity": severity}
        if len(inliers) == len(daily_rows):
            return
        daily_rows = inliers


def test_iterative_detection_matches_exact_reference(spark, data_dir):
    series_by_key = defaultdict(list)
    for row in run_sql(f"FROM {anomalies_sql.series_sql()}", data_dir).to_pylist():
        series_by_key[row["station_id"], row["product_id"]].append(row)
    actual = collect_rows(anomalies.volume_anomalies_iterated(spark, data_dir))

    assert max(row["round_no"] for row in actual) > 1
    assert_same_rows(
        actual,
        [
            row
            for series in series_by_key.values()
            for row in reference_iterative_outliers(series)
        ],
    )
    columns = ["station_id", "product_id", "business_date", "severity"]
    first_pass = [row for row in actual if row["round_no"] == 1]
    assert values(first_pass, *columns) == values(
        anomalies.volume_anomalies(spark, data_dir), *columns
    )
