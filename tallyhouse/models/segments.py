"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import stage_and_measure

_FEATURES = (
    "log1p(recency_days)",
    "log1p(sale_count)",
    "log1p(greatest(total_sold, 0))",
)


def segment_customers(
    sales: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Run k-means on standardized log features, numbering segments from 0 by ascending spend."""
    customers = sales.groupBy("cust_id").agg(
        F.expr("max(unix_date(txn_date)) AS last_day"),
        F.expr("count(*) AS sale_count"),
        F.expr("sum(amount) AS total_sold"),
    )
    customers, metrics = stage_and_measure(
        customers, "customer-totals", today="max(last_day)"
    )
    customers = customers.selectExpr(
        "cust_id",
        f"{metrics['today'] or 0} - last_day AS recency_days",
        "sale_count",
        "total_sold",
    )
    feature_stats = customers.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in _FEATURES)
    ).first()
    scaled_features = [
        (F.expr(feature) - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(_FEATURES, feature_stats)
        if has_variance
    ]
    if not scaled_features:
        return customers.selectExpr("*", "0 AS segment")

    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01).fit(features_df)
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    labels = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segmented_df = model.transform(features_df).withColumn(
        "segment", labels[F.col("prediction")]
    )
    return segmented_df.drop("features", "prediction")
