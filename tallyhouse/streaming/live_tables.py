"""Summary tables maintained incrementally by streaming queries.

Each micro-batch is aggregated and merged into the stored summary using sums and minimums. These
are order-independent, so neither late rows nor batch boundaries affect the result. All state is in
the stored tables; there is no watermark, because late rows must never be dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.facts import monthly_totals
from tallyhouse.operators.lookup import lookup, prune_by_keys
from tallyhouse.operators.records import judge_records
from tallyhouse.operators.reports import rank_by_total, totals_by
from tallyhouse.plans.ledger import register_and_deduplicate
from tallyhouse.plans.warehouse import upsert_rep_facts
from tallyhouse.schemas import (
    CUSTOMERS,
    FEED_FILES,
    FEED_HEALTH,
    LEADERBOARD,
    NEW_CUSTOMERS,
    RECORD_KEY,
    REP_MONTH_TOTALS,
    REPS,
)
from tallyhouse.sources.scratch import stage, stage_and_measure
from tallyhouse.sources.store import Batch, TableStore
from tallyhouse.sources.tables import TableSource
from tallyhouse.streaming.ingest import ARRIVAL_DAY
from tallyhouse.streaming.runner import start_stream

_FEED_COUNT_COLUMNS = (
    "record_count",
    "invalid_count",
    "unknown_rep_count",
    "late_count",
)


def maintain_rep_facts(
    records_df: DataFrame,
    dimensions: TableSource,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert valid staged records into ``rep_facts`` and quarantine the others."""

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        upsert_rep_facts(batch, batch_df, dimensions.read(REPS))

    return start_stream(records_df, store, "rep_facts", process_batch, every)


def maintain_leaderboard(
    sales_df: DataFrame,
    dimensions: TableSource,
    store: TableStore,
    k: int = 5,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top ``k`` reps per month in ``leaderboard``.

    Totals are also stored for all reps, since a sales return can move any of them into the top ``k``.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        batch_totals_df = REP_MONTH_TOTALS.conform(monthly_totals(batch_df, "rep_id"))
        batch_totals_df, metrics = stage_and_measure(
            batch_totals_df, "added-totals", years="collect_set(year)"
        )
        stored_df = batch.read(REP_MONTH_TOTALS).filter(
            F.col("year").isin(metrics["years"])
        )
        totals_df = totals_by(
            stored_df.union(batch_totals_df), "year", "month", "rep_id"
        )
        top_reps_df = (
            batch.replace_partitions(REP_MONTH_TOTALS, metrics["years"], totals_df)
            .withColumn("rank", rank_by_total("rep_id", "year", "month"))
            .filter(F.col("rank") <= k)
            .join(dimensions.read(REPS), "rep_id", "left")
        )
        batch.replace_partitions(LEADERBOARD, metrics["years"], top_reps_df)

    projected_df = sales_df.select("rep_id", "txn_date", "amount")
    return start_stream(projected_df, store, "leaderboard", process_batch, every)


def maintain_new_customers(
    records_df: DataFrame,
    dimensions: TableSource,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Track names missing from the customer dimension, with first occurrence and first country.

    Each micro-batch appends one row per name; the table merges these rows on read.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        occurrences_df = register_and_deduplicate(
            batch, NEW_CUSTOMERS, batch_df
        ).selectExpr(
            "cust",
            "arrived_at AS first_at",
            "src_file AS first_file",
            "src_pos AS first_pos",
            "arrived_at AS country_at",
            "src_file AS country_file",
            "src_pos AS country_pos",
            "nullif(country, '') AS country",
            "1L AS record_count",
        )
        customers_df = prune_by_keys(
            dimensions.read(CUSTOMERS).select("cust"), batch_df, "cust"
        )
        new_customers_df = NEW_CUSTOMERS.fold(occurrences_df).join(
            customers_df, "cust", "left_anti"
        )
        batch.append(NEW_CUSTOMERS, new_customers_df)

    named_records_df = records_df.filter("cust <> ''").select(
        *RECORD_KEY, "arrived_at", "cust", "country"
    )
    return start_stream(named_records_df, store, "new_customers", process_batch, every)


def maintain_feed_health(
    records_df: DataFrame,
    dimensions: TableSource,
    store: TableStore,
    late_after_days: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain daily counts of files, records, invalid records, unknown reps and late sales.

    ``feed_files`` tracks each day's files, so a file that spans micro-batches is counted once.
    """

    def process_batch(batch: Batch, batch_df: DataFrame) -> None:
        is_late = f"datediff(arrival_day, txn_date) > {int(late_after_days)}"
        new_records_df = register_and_deduplicate(
            batch, FEED_HEALTH, batch_df
        ).selectExpr("*", ARRIVAL_DAY)
        flags_df = judge_records(new_records_df).selectExpr(
            *FEED_FILES.columns,
            "src_pos",
            "rep_id",
            "reason IS NULL AS valid",
            f"{is_late} AS late",
        )
        roster_df = dimensions.read(REPS).selectExpr("rep_id", "true AS on_roster")
        flags_df = stage(flags_df, "feed-marks")
        daily_files_df = flags_df.select(*FEED_FILES.columns).distinct()
        known_files_df = prune_by_keys(batch.read(FEED_FILES), flags_df, "src_file")
        new_files_df = daily_files_df.join(
            known_files_df, FEED_FILES.columns, "left_anti"
        )
        file_counts_df = batch.append(FEED_FILES, new_files_df).selectExpr(
            "arrival_day", "1 AS file_count"
        )
        record_counts_df = lookup(flags_df, roster_df, "rep_id").selectExpr(
            "arrival_day",
            "1 AS record_count",
            "int(NOT valid) AS invalid_count",
            "int(valid AND on_roster IS NULL) AS unknown_rep_count",
            "int(valid AND late) AS late_count",
        )
        counts_df = batch.read(FEED_HEALTH)
        for increment_df in (file_counts_df, record_counts_df):
            counts_df = counts_df.unionByName(increment_df, allowMissingColumns=True)
        sum_exprs = [
            F.expr(f"coalesce(sum({c}), 0) AS {c}")
            for c in ("file_count", *_FEED_COUNT_COLUMNS)
        ]
        batch.replace(FEED_HEALTH, counts_df.groupBy("arrival_day").agg(*sum_exprs))

    return start_stream(records_df, store, "feed_health", process_batch, every)
