"""Predict customer churn, defined as making no purchase in the coming months.

The model is trained on customer features as of one horizon before the cutoff, labelled by whether
the customer bought again before the cutoff. Later sales never leak into training.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import stage

_FEATURES = (
    "log1p(recency_days)",
    "least(recency_days, 730) / 365",
    "log1p(tenure_days)",
    "ln(active_days)",
    "log1p(active_in_90)",
    "log1p(active_in_365)",
    # Expected active days since the last purchase, given the customer's historical purchase rate.
    "log1p(recency_days * active_days / (tenure_days - recency_days + 90))",
)


def _build_snapshots(sales: DataFrame, cutoff: date, months: int) -> DataFrame:
    """Build labelled customer snapshots at the cutoff (``is_current``) and one horizon earlier."""
    start_sql, cutoff_sql, end_sql = (
        f"add_months(DATE'{cutoff}', {n})" for n in (-months, 0, months)
    )
    periods = f"false, {start_sql}, {cutoff_sql}, true, {cutoff_sql}, {end_sql}"
    return (
        sales.filter(f"txn_date < {end_sql}")
        .select("cust_id", "txn_date")
        .distinct()
        .selectExpr("*", f"stack(2, {periods}) AS (is_current, as_of, until)")
        .filter("txn_date < until")
        .selectExpr("cust_id", "is_current", "datediff(as_of, txn_date) AS age")
        .groupBy("cust_id", "is_current")
        .agg(
            F.expr("min(age) FILTER (WHERE age > 0) AS recency_days"),
            F.expr("max(age) AS tenure_days"),
            F.expr("count_if(age > 0) AS active_days"),
            F.expr("count_if(age BETWEEN 1 AND 90) AS active_in_90"),
            F.expr("count_if(age BETWEEN 1 AND 365) AS active_in_365"),
            F.expr("every(age > 0) AS churned"),
        )
        .filter("active_days > 0")
    )


def predict_customer_churn(
    sales: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Return existing customers' churn probability and outcome over ``months`` from ``cutoff``."""
    snapshots = stage(
        _build_snapshots(sales, cutoff, int(months)), "customer-snapshots"
    )
    features = F.expr(
        f"array({', '.join(f'double({feature})' for feature in _FEATURES)})"
    )
    features_df = snapshots.withColumn("features", array_to_vector(features))
    train_df = features_df.filter("NOT is_current").selectExpr(
        "features", "double(churned) AS label"
    )
    current_df = features_df.filter("is_current")

    example_count, churned_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < churned_count < example_count:
        # Regularize more strongly on small training sets to limit overfitting.
        reg_param = 1e-3 + 1 / example_count
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, tol=1e-3
        )
        scored_df = estimator.fit(train_df).transform(current_df)
    else:
        # Training needs both classes, so fall back to the smoothed base rate.
        scored_df = current_df.withColumn(
            "prediction", F.lit((churned_count + 1) / (example_count + 2))
        )
    return scored_df.selectExpr(
        "cust_id", "recency_days", "churned", "prediction AS churn_score"
    )
