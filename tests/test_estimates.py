"""Tests for sketch error bounds against exact results, and for customer clustering quality."""

import numpy as np
import pandas as pd
import pytest

from tankbook.operators import sketches
from tankbook.queries import estimates
from tankbook.schemas import STATION_PRODUCT_KEY
from tankbook.sources.books import Books
from tests.builders import read_rows, sale
from tests.comparing import assert_same_rows, collect_rows, values

PROFILE_METRICS = ["invoice_count", "litres_per_invoice", "night_share", "idle_days"]


@pytest.fixture(scope="module")
def sales(data_dir):
    sales_pdf = pd.DataFrame(read_rows(data_dir, "sales")).astype({"litres": float})
    return sales_pdf.assign(
        month_start=sales_pdf.business_date.map(lambda date: date.replace(day=1)),
        customer=sales_pdf.customer_tax_id.where(sales_pdf.customer_tax_id != ""),
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Two months of sales exceeding sketch capacity. One customer has a third of the rows."""
    return spark.range(300_000, numPartitions=7).selectExpr(
        "1L AS station_id",
        "1L AS product_id",
        "if(id < 150000, DATE '2025-01-15', DATE '2025-02-15') AS business_date",
        """CASE WHEN id % 3 = 0 THEN 'walk-in' WHEN id % 600 IN (1, 2, 4) THEN 'half a percent'
                WHEN id % 600 IN (5, 7) THEN 'a third of a percent' ELSE string(id) END
           AS customer_tax_id""",
    )


def assert_is_quantile(estimate, probability, samples):
    assert samples.min() <= estimate <= samples.max()
    assert (samples < estimate).sum() <= (probability + 0.005) * len(samples) + 1
    assert (samples <= estimate).sum() >= (probability - 0.005) * len(samples) - 1


def pair_with_sales_groups(result_df, sales, group_cols):
    groups = dict(list(sales.groupby(group_cols)))
    rows = collect_rows(result_df)
    assert values(rows, *group_cols) == sorted(groups)
    return [(row, groups[tuple(row[name] for name in group_cols)]) for row in rows]


def test_line_iqr_fences(spark, data_dir, sales):
    for row, lines in pair_with_sales_groups(
        estimates.approx_line_fences(spark, data_dir), sales, STATION_PRODUCT_KEY
    ):
        assert_is_quantile(row["q1"], 0.25, lines.litres)
        assert_is_quantile(row["q3"], 0.75, lines.litres)
        fence_margin = 1.5 * (row["q3"] - row["q1"])
        assert (row["lower_fence"], row["upper_fence"]) == (
            row["q1"] - fence_margin,
            row["q3"] + fence_margin,
        )
        is_inlier = lines.litres.between(row["lower_fence"], row["upper_fence"])
        assert (row["line_count"], row["outlier_count"]) == (
            len(lines),
            (~is_inlier).sum(),
        )


def test_price_quantiles(spark, data_dir, sales):
    result_df = estimates.approx_price_quantiles(spark, data_dir)
    for row, lines in pair_with_sales_groups(
        result_df, sales, ["product_id", "month_start"]
    ):
        prices = lines.unit_price
        assert row["line_count"] == len(prices)
        assert (row["min_price"], row["max_price"]) == (prices.min(), prices.max())
        for name, probability in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_is_quantile(row[name], probability, prices.astype(float))


def test_distinct_customers_are_exact_at_low_cardinality(spark, data_dir, sales):
    result_df = estimates.approx_distinct_customers(spark, data_dir)
    for row, lines in pair_with_sales_groups(
        result_df, sales, ["station_id", "month_start"]
    ):
        to_date_mask = (sales.station_id == row["station_id"]) & (
            sales.month_start <= row["month_start"]
        )
        assert (row["line_count"], row["customers"]) == (
            len(lines),
            lines.customer.nunique(),
        )
        assert row["customers_to_date"] == sales.customer[to_date_mask].nunique()


def test_distinct_customers_at_high_cardinality_ignore_duplicates_and_order(crowd):
    columns = ["month_start", "customers", "customers_to_date"]
    counts = values(sketches.estimate_monthly_customers(crowd), *columns)
    assert [
        count for _, *month_counts in counts for count in month_counts
    ] == pytest.approx([98_753, 98_753, 98_753, 197_503], rel=0.03)
    for repartitioned_df in (crowd.union(crowd).repartition(3), crowd.coalesce(1)):
        assert (
            values(sketches.estimate_monthly_customers(repartitioned_df), *columns)
            == counts
        )


def test_frequent_customers_are_exact_at_low_cardinality(spark, data_dir, sales):
    customer_groups = sales.dropna(subset="customer").groupby(
        ["product_id", "customer_tax_id"]
    )
    counts = customer_groups.size().reset_index(name="estimated_lines")
    counts["product_lines"] = counts.groupby("product_id").estimated_lines.transform(
        "sum"
    )
    expected = counts.query("estimated_lines * 200 >= product_lines").to_dict("records")
    assert_same_rows(estimates.approx_frequent_customers(spark, data_dir), expected)


def test_frequent_customers_at_high_cardinality(crowd):
    actual = dict(
        values(
            sketches.estimate_frequent_customers(crowd),
            "customer_tax_id",
            "estimated_lines",
        )
    )
    assert actual == pytest.approx(
        {"walk-in": 100_000, "half a percent": 1_500}, abs=300
    )


def test_sales_without_customers_return_zero_counts_and_empty_results(spark, books_of):
    sources = books_of(
        sales=[sale("2025-01-01", 1, customer_tax_id=tax_id) for tax_id in (None, "")]
    )
    counts_df = estimates.approx_distinct_customers(spark, sources)
    assert values(counts_df, "line_count", "customers", "customers_to_date") == [
        (2, 0, 0)
    ]
    assert estimates.approx_frequent_customers(spark, sources).isEmpty()
    assert estimates.customer_segments(spark, sources).isEmpty()


def test_segments_cluster_customer_profiles(spark, data_dir, sales):
    result_df = estimates.customer_segments(spark, data_dir)
    profiles = [
        {
            "customer_tax_id": customer,
            "invoice_count": lines.uuid.nunique(),
            "litres_per_invoice": lines.litres.sum() / lines.uuid.nunique(),
            "night_share": (lines["shift"] == "Nocturno").mean(),
            "idle_days": (sales.business_date.max() - lines.business_date.max()).days,
        }
        for customer, lines in sales.groupby("customer")
    ]
    assert_same_rows(result_df.drop("segment"), profiles)

    result_pdf = result_df.toPandas()
    features = np.log(result_pdf[PROFILE_METRICS] + [0, 1, 1, 1]).assign(
        night_share=result_pdf.night_share
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result_pdf.segment).mean()
    distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.97
    assert (
        distances[result_pdf.index, result_pdf.segment].sum()
        < 0.55 * (features.values**2).sum()
    )

    sources = Books(spark, data_dir)
    repartitioned_sources = sources.replace(sales=sources.sales.repartition(5))
    assert_same_rows(
        estimates.customer_segments(spark, repartitioned_sources), result_df
    )


@pytest.mark.parametrize(
    "litres", [[1], [1, 2, 3], [1, 1.000001, 1.000002, 1.001, 90_000]]
)
def test_each_distinct_profile_gets_own_segment_up_to_cluster_limit(
    spark, books_of, litres
):
    sales = [
        sale("2025-01-01", value, customer_tax_id=f"{value}/{i}")
        for value in litres
        for i in range(1 if value > 1 else 300)
    ]
    segments = values(
        estimates.customer_segments(spark, books_of(sales=sales)), "segment"
    )
    assert sorted(set(segments)) == list(range(len(litres)))
