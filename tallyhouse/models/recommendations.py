"""Recommend products that a customer has not bought yet.

A customer's favourite is the product they buy most in excess of its market share. Customers with
the same favourite are peers. A product's score is the fraction of peers who buy it, smoothed
toward the fraction of all customers who do. The model uses only counts, which avoids generating
product pairs or a cross join of customers and products.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.numbering import number_rows
from tallyhouse.parallel import run_in_parallel
from tallyhouse.sources.scratch import stage

# Smoothing weight of the market prior, as an equivalent number of peers.
_MARKET_WEIGHT = 5


def recommend_products(purchases: DataFrame, k: int = 5) -> DataFrame:
    """Return each customer's top ``k`` products among those purchased only by other customers."""
    purchase_counts = stage(
        purchases.groupBy("cust_id", "prod_id").count(), "purchase-counts"
    )
    market = purchase_counts.groupBy("prod_id").agg(
        F.expr("count(*) AS buyers"), F.expr("sum(count) AS purchases")
    )
    market, (total_customers, total_purchases) = run_in_parallel(
        purchases.sparkSession,
        lambda: number_rows(market, [F.desc("buyers"), "prod_id"], "place"),
        purchase_counts.selectExpr(
            "greatest(count(DISTINCT cust_id), 1)", "greatest(sum(count), 1)"
        ).first,
    )
    market = market.selectExpr(
        "prod_id",
        "place",
        f"purchases / {total_purchases}L AS market_share",
        f"{_MARKET_WEIGHT} * buyers / {total_customers}L AS market_votes",
    )
    customers = stage(_find_favourite_products(purchase_counts, market), "favourites")
    peer_ranks = stage(
        _rank_peer_products(purchase_counts, customers, market), "peer-lists"
    )

    # For a customer who has bought n products, the top k new ones are within the first n + k of
    # the peer ranking or, for products that no peer has bought, of the market ranking.
    candidate_ranks = customers.selectExpr(
        "*", f"explode(sequence(1, product_count + {int(k)})) AS place"
    )
    peer_candidates = lookup(
        candidate_ranks, peer_ranks, ["favourite", "place"], "inner"
    )
    market_ranks = market.selectExpr("place", "prod_id", "market_votes AS votes")
    candidates = peer_candidates.unionByName(
        lookup(candidate_ranks, market_ranks, "place", "inner")
    )

    rank_window = Window.partitionBy("cust_id").orderBy(F.desc("votes"), "prod_id")
    top_k = (
        candidates.repartition("cust_id")
        .groupBy("cust_id", "favourite", "prod_id")
        .agg(F.max("votes").alias("votes"))
        .join(purchase_counts, ["cust_id", "prod_id"], "left_anti")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
    )
    peer_counts = customers.groupBy("favourite").agg(F.expr("count(*) AS peers"))
    return lookup(top_k, peer_counts, "favourite", keys_like=customers).selectExpr(
        "cust_id", "rank", "prod_id", f"votes / (peers + {_MARKET_WEIGHT}) AS score"
    )


def _find_favourite_products(
    purchase_counts: DataFrame, market: DataFrame
) -> DataFrame:
    """Pick each customer's favourite by signed Poisson deviance; ties go to the lower product key."""
    expected = F.col("market_share") * F.sum("count").over(
        Window.partitionBy("cust_id")
    )
    signed_deviance = (
        "sign(count - expected) * (count * ln(count / expected) - count + expected)"
    )
    return (
        lookup(purchase_counts, market.select("prod_id", "market_share"), "prod_id")
        .withColumn("expected", expected)
        .groupBy("cust_id")
        .agg(
            F.expr(
                f"min_by(prod_id, struct(-({signed_deviance}), prod_id)) AS favourite"
            ),
            F.expr("count(*) AS product_count"),
        )
    )


def _rank_peer_products(
    purchase_counts: DataFrame, customers: DataFrame, market: DataFrame
) -> DataFrame:
    """Rank the products bought by each peer group by ``votes``, storing the rank in ``place``."""
    rank_window = Window.partitionBy("favourite").orderBy(F.desc("votes"), "prod_id")
    return (
        purchase_counts.join(customers, "cust_id")
        .groupBy("favourite", "prod_id")
        .agg(F.expr("count(*) AS peer_buyers"))
        .join(market, "prod_id")
        .selectExpr("favourite", "prod_id", "peer_buyers + market_votes AS votes")
        .withColumn("place", F.row_number().over(rank_window).cast("bigint"))
    )
