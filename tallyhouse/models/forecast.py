"""Forecast each product's monthly units a year ahead.

Units follow a log-linear model with a level, a trend, an annual harmonic and month effects. The
model is fitted to the whole market first, and each product's fit is shrunk toward that prior.
Low-volume products inherit the market's seasonality, while high-volume products keep their own.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index
from tallyhouse.sources.scratch import stage

# Log-scale prior standard deviations: level, trend per year, harmonic (2) and month effects (12).
_MARKET_PRIOR_STD = np.array([100.0, 0.2, *[0.2] * 2, *[0.2] * 12])
_PRODUCT_PRIOR_STD = np.array([100.0, 0.15, *[0.25] * 2, *[0.04] * 12])
_MAX_ITERATIONS = 50


def _build_design_matrix(months: np.ndarray) -> np.ndarray:
    """Build features from month offsets: 0 is January of the forecast year, history is negative."""
    angle = 2 * np.pi * months / 12
    return np.column_stack(
        [
            np.ones(len(months)),
            months / 12,
            np.cos(angle),
            np.sin(angle),
            np.eye(12)[months % 12],
        ]
    )


def _predict(design: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(design @ weights, -50, 50))


def _monthly_units(series: pa.Table, months: np.ndarray) -> np.ndarray:
    qty_by_month = dict(zip(series["offset"].to_pylist(), series["qty"].to_pylist()))
    return np.array([qty_by_month.get(month, 0) for month in months], np.int64)


def _fit(
    history: pa.Table, last_month: int, prior_mean: np.ndarray, prior_std: np.ndarray
) -> np.ndarray | None:
    """Fit a penalized quasi-Poisson regression by Newton's method; return None if nothing sold."""
    months = np.arange(min(history["offset"].to_pylist(), default=0), last_month + 1)
    design = _build_design_matrix(months)
    units = _monthly_units(history, months).clip(min=0)
    if not units.any():
        return None
    # Units are sold in orders, so a month's variance is its mean times the typical order size.
    sum_squares, sum_abs = (
        math.fsum(history[name].to_pylist()) for name in ("qty_squared", "qty_moved")
    )
    penalty = sum_squares / sum_abs / prior_std**2
    weights = np.array([np.log(units.mean()), *prior_mean[1:]])
    for _ in range(_MAX_ITERATIONS):
        expected = _predict(design, weights)
        gradient = design.T @ (units - expected) - penalty * (weights - prior_mean)
        step = np.linalg.lstsq(
            design.T * expected @ design + np.diag(penalty), gradient
        )[0]
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-7:
            break
    return weights


def forecast_product_demand(sales: DataFrame, year: int) -> DataFrame:
    """Return monthly forecasts for ``year``, based only on earlier sales, alongside the actuals."""
    monthly = (
        sales.filter(f"txn_date <= DATE'{year:04d}-12-31'")
        .groupBy("prod_id", (month_index("txn_date") - year * 12).alias("offset"))
        .agg(
            F.expr("sum(qty) AS qty"),
            F.expr("sum(abs(double(qty))) AS qty_moved"),
            F.expr("sum(double(qty) * qty) AS qty_squared"),
        )
    )
    monthly = stage(monthly, "monthly-units")
    sums = [F.sum(name).alias(name) for name in ("qty", "qty_moved", "qty_squared")]
    market = monthly.filter("offset < 0").groupBy("offset").agg(*sums).toArrow()
    last_month = max(market["offset"].to_pylist(), default=-1)
    zero_mean = np.zeros(len(_MARKET_PRIOR_STD))
    market_weights = _fit(market, last_month, zero_mean, _MARKET_PRIOR_STD)
    prior_mean = zero_mean if market_weights is None else market_weights

    def forecast_product(series: pa.Table) -> pa.Table:
        history = series.filter(series["offset"].to_numpy() < 0)
        months = np.arange(12 if len(history) else 0, dtype=np.int32)
        weights = _fit(history, last_month, prior_mean, _PRODUCT_PRIOR_STD)
        forecast = (
            np.zeros(len(months))
            if weights is None
            else _predict(_build_design_matrix(months), weights)
        )
        return pa.table(
            {
                "prod_id": pa.repeat(series["prod_id"][0], len(months)),
                "month": months + 1,
                "actual_qty": _monthly_units(series, months),
                "last_year_qty": _monthly_units(series, months - 12),
                "forecast_qty": forecast,
            }
        )

    # The data is small but fitting is expensive; size-based partitioning would use a single task.
    repartitioned = monthly.repartition(
        sales.sparkSession.sparkContext.defaultParallelism, "prod_id"
    )
    return repartitioned.groupBy("prod_id").applyInArrow(
        forecast_product,
        "prod_id BIGINT, month INT, actual_qty BIGINT, last_year_qty BIGINT, forecast_qty DOUBLE",
    )
