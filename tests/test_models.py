"""Tests for model accuracy on held-out data and model behaviour on edge cases."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tallyhouse.models import churn, forecast, segments, swings
from tallyhouse.queries import mining, reports
from tallyhouse.schemas import CUSTOMERS, PRODUCTS, REPS, SALES
from tallyhouse.sources.tables import TableFolder, read_tables
from tests.support import make_df, rows, fetch_sql_rows, read_stored_rows


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_sample_dir):
    forecast_pdf = mining.forecast_product_demand(spark, large_sample_dir).toPandas()
    error = (forecast_pdf.forecast_qty - forecast_pdf.actual_qty).abs().sum()
    assert (
        error
        <= 0.9 * (forecast_pdf.last_year_qty - forecast_pdf.actual_qty).abs().sum()
    )


def test_forecast_covers_known_products_without_data_leakage(spark, awkward_dir):
    units = Counter()
    for _, prod_id, _, _, txn_date, qty, _ in read_stored_rows(awkward_dir, SALES):
        units[prod_id, txn_date.year, txn_date.month] += qty
    sales_df = TableFolder(spark, awkward_dir).read(SALES)
    result = rows(forecast.forecast_product_demand(sales_df, 2022))

    assert [row[:4] for row in result] == [
        (prod_id, month, units[prod_id, 2022, month], units[prod_id, 2021, month])
        for prod_id in sorted({prod_id for prod_id, year, _ in units if year < 2022})
        for month in range(1, 13)
    ]
    assert all(0 <= row[4] < np.inf for row in result)
    history_only = rows(
        forecast.forecast_product_demand(sales_df.where("year(txn_date) < 2022"), 2022)
    )
    assert [row[4] for row in history_only] == [row[4] for row in result]


def test_forecast_is_zero_for_return_only_products_and_omits_new_products(spark):
    sales = [
        (1, 1, 1, 1, date(2021, 5, 1), -4, -9),
        (2, 2, 1, 1, date(2022, 5, 1), 4, 9),
    ]
    result_df = forecast.forecast_product_demand(make_df(spark, SALES, sales), 2022)
    assert rows(result_df, "prod_id", "forecast_qty") == [(1, 0.0)] * 12


def test_segmentation_converges_with_low_within_cluster_variance(spark, sample_dir):
    customers = rows(mining.customer_segments(spark, sample_dir))
    assert [row[:4] for row in customers] == fetch_sql_rows(
        sample_dir,
        """SELECT cust_id, max(max(txn_date)) OVER () - max(txn_date), count(*), sum(amount)::BIGINT
        FROM salestxn GROUP BY cust_id""",
    )
    matrix = np.array(customers)
    features, labels = np.log1p(matrix[:, 1:4].clip(0)), matrix[:, 4]
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array([features[labels == segment].mean(0) for segment in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 5, -9, -1]])
def test_identical_customers_share_segment_in_small_datasets(spark, amounts):
    sales = [
        (key, 1, key, 1, date(2020, 1, 1), 1, amount)
        for key, amount in enumerate(amounts)
    ]
    result = rows(
        segments.segment_customers(make_df(spark, SALES, sales)), "cust_id", "segment"
    )
    assert [segment for _, segment in result] == [
        int(a > 0 > min(amounts)) for a in amounts
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_churn_scores_meet_auc_and_calibration_thresholds(spark, request, folder):
    scored_pdf = mining.customer_churn(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    num_churned = scored_pdf.churned.sum()
    num_retained = (~scored_pdf.churned).sum()
    rank_sum = scored_pdf.churn_score.rank()[scored_pdf.churned].sum()
    assert (rank_sum - num_churned * (num_churned + 1) / 2) / (
        num_churned * num_retained
    ) >= 0.8
    assert abs(scored_pdf.churn_score.mean() - scored_pdf.churned.mean()) <= 0.1


def test_churn_scores_have_no_data_leakage(spark, sample_dir):
    sales_df = TableFolder(spark, sample_dir).read(SALES)
    cutoff = date(2022, 7, 1)
    result = rows(churn.predict_customer_churn(sales_df, cutoff))
    assert [row[:3] for row in result] == fetch_sql_rows(
        sample_dir,
        f"""SELECT cust_id, DATE '{cutoff}' - max(txn_date) FILTER (txn_date < '{cutoff}'),
            count(*) FILTER (txn_date BETWEEN '{cutoff}' AND '2022-12-31') = 0
        FROM salestxn GROUP BY cust_id HAVING min(txn_date) < '{cutoff}'""",
    )
    history_only = rows(
        churn.predict_customer_churn(sales_df.where(f"txn_date < '{cutoff}'"), cutoff)
    )
    assert [row[3] for row in history_only] == pytest.approx(
        [row[3] for row in result], abs=1e-9
    )


def test_churn_model_handles_single_class_training_data(spark, awkward_dir):
    scores = rows(mining.customer_churn(spark, awkward_dir), "churn_score")
    assert scores and all(0.5 < score < 1 for (score,) in scores)


@pytest.mark.parametrize("leavers", [1, 7])
def test_churn_model_handles_extreme_class_imbalance(spark, leavers):
    purchases = [
        (cust_id, date(2021, 1 if cust_id < leavers else 12, 1 + cust_id % 28))
        for cust_id in range(300)
    ]
    purchases += [(cust_id, date(2022, 6, 1)) for cust_id in range(leavers, 300)]
    sales_df = make_df(
        spark,
        SALES,
        [(0, 1, cust_id, 1, txn_date, 1, 1) for cust_id, txn_date in purchases],
    )
    scores = [
        row[-1]
        for row in rows(churn.predict_customer_churn(sales_df, date(2022, 7, 1)))
    ]
    assert min(scores[:leavers]) > max(scores[leavers:])


def test_churn_score_equals_base_rate_when_training_features_are_identical(spark):
    purchases = [(cust_id, date(2021, 6, 1)) for cust_id in range(40)]
    purchases += [(cust_id, date(2022, 3, 1)) for cust_id in range(10)]
    sales = [(0, 1, cust_id, 1, txn_date, 1, 1) for cust_id, txn_date in purchases]
    scores = rows(
        churn.predict_customer_churn(make_df(spark, SALES, sales), date(2022, 7, 1)),
        "churn_score",
    )
    assert [score for (score,) in scores] == pytest.approx([0.75] * 40, abs=0.01)


def read_purchases(data_dir, year_filter):
    products_by_customer = defaultdict(set)
    for _, prod_id, cust_id, _, txn_date, qty, _ in read_stored_rows(data_dir, SALES):
        if qty > 0 and year_filter(txn_date.year):
            products_by_customer[cust_id].add(prod_id)
    return products_by_customer


def test_recommends_up_to_five_unpurchased_products_per_customer(spark, data_dir):
    purchases = read_purchases(data_dir, lambda year: year < 2022)
    recommendations = defaultdict(list)
    for cust_id, *recommendation in rows(
        mining.product_recommendations(spark, data_dir)
    ):
        recommendations[cust_id].append(recommendation)
    assert recommendations.keys() <= purchases.keys()

    catalogue = set().union(*purchases.values())
    for cust_id, products in purchases.items():
        ranks, recommended_ids, scores = (
            zip(*recommendations[cust_id]) if recommendations[cust_id] else ((), (), ())
        )
        assert ranks == tuple(range(1, min(5, len(catalogue - products)) + 1))
        assert len(set(recommended_ids) & (catalogue - products)) == len(ranks)
        assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    train_purchases = read_purchases(sample_dir, lambda year: year < 2022)
    holdout_purchases = read_purchases(sample_dir, lambda year: year == 2022)
    buyer_counts = Counter(
        prod_id for products in train_purchases.values() for prod_id in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda prod_id: (-buyer_counts[prod_id], prod_id)
    )
    baseline_hits = sum(
        len(
            holdout_purchases[cust_id].intersection(
                [p for p in best_sellers if p not in products][:5]
            )
        )
        for cust_id, products in train_purchases.items()
    )
    recommendations = rows(
        mining.product_recommendations(spark, sample_dir), "cust_id", "prod_id"
    )
    assert (
        sum(
            prod_id in holdout_purchases[cust_id]
            for cust_id, prod_id in recommendations
        )
        >= 1.2 * baseline_hits
    )


def test_outlier_sale_is_separated_from_seasonality_and_attributed_to_members(spark):
    def get_baseline_amount(key, year, month):
        return 0 if (key, month) == (1, 1) else 100 + year % 10

    baseline_sales = [
        (
            key,
            key,
            100 * key,
            date(year, month, 1),
            1,
            get_baseline_amount(key, year, month),
        )
        for year in range(2020, 2024)
        for month in range(1, 13)
        for key in (1, 2, 3)
    ]
    outlier_sale = (2, 3, 100, date(2021, 6, 15), 1, 5000)
    swings_pdf = swings.explain_monthly_swings(
        make_df(
            spark,
            SALES,
            [
                (txn_id, *sale)
                for txn_id, sale in enumerate([*baseline_sales, outlier_sale])
            ],
        ),
        make_df(spark, PRODUCTS, [(1, "Zorvex"), (2, "Mendax")]),
        make_df(spark, CUSTOMERS, [(3, "Acme", "Arvenia")]),
        make_df(spark, REPS, [(100, "Ada", "North", "East")]),
    ).toPandas()

    peak_pdf = swings_pdf.query("year == 2021 and extreme == 'peak' and rank == 1")
    assert set(peak_pdf.member_name) == {"Mendax", "Acme", "Arvenia", "Ada North"}
    assert set(peak_pdf.month) == {6}
    assert list(peak_pdf.member_one_off) == pytest.approx([5000] * 4, abs=5)

    low_pdf = swings_pdf.query("extreme == 'low'")
    assert set(low_pdf.month) == {1}
    assert low_pdf.season_effect.between(-105, -95).all()
    assert (low_pdf.one_off_effect.abs() < 5).all() and (
        low_pdf.member_one_off.abs() < 5
    ).all()
    assert (low_pdf.query("member_name == 'Zorvex'").member_season < -60).all()


def test_member_contributions_sum_to_monthly_totals(spark, sample_dir):
    tables = read_tables(spark, sample_dir, SALES, PRODUCTS, CUSTOMERS, REPS)
    swings_pdf = swings.explain_monthly_swings(*tables, k=10**6).toPandas()
    for _, group_pdf in swings_pdf.groupby(["year", "extreme", "dimension"]):
        month_row = group_pdf.iloc[0]
        assert group_pdf.member_sold.sum() == month_row.total_sold
        assert group_pdf.member_expected.sum() == pytest.approx(
            month_row.trend_sold + month_row.season_effect
        )


def test_peak_and_low_months_match_monthly_summary(spark, awkward_dir):
    result = mining.explain_monthly_swings(spark, awkward_dir).toArrow()
    expected = set()
    for year, *extremes, _ in fetch_sql_rows(awkward_dir, reports.MONTHLY_SUMMARY_SQL):
        expected |= {(year, "peak", *extremes[:2]), (year, "low", *extremes[2:])}
    assert set(rows(result, "year", "extreme", "month", "total_sold")) == expected
    assert np.isfinite(result["member_one_off"].to_numpy()).all()
