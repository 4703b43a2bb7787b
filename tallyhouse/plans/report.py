"""Write and read the sales report, and run the end-to-end pipeline from the XML files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators import reports
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans.load import STANDARD_FEED, Feed, full_refresh
from tallyhouse.plans.warehouse import refresh_facts
from tallyhouse.schemas import REP_FACTS, REPORT_MONTHLY, REPORT_TOP_REPS
from tallyhouse.sources.store import TableStore
from tallyhouse.sources.tables import TableSource


def write_report(warehouse: TableSource, output: TableStore, k: int = 5) -> None:
    """Overwrite the report with the top reps and monthly sales from the stored rep facts."""
    rep_facts = warehouse.read(REP_FACTS)
    batch = output.begin()
    top_reps = reports.top_reps_global_limit(rep_facts, k)
    top_reps = _add_line_numbers(top_reps, "year", F.desc("total_sold"), "rep_id")
    monthly = _add_line_numbers(reports.monthly_sales(rep_facts), "month_start")
    run_in_parallel(
        output.spark,
        lambda: batch.replace(REPORT_TOP_REPS, top_reps),
        lambda: batch.replace(REPORT_MONTHLY, monthly),
    )
    batch.commit()


def read_report(source: TableSource) -> DataFrame:
    """Return the union of both report sections, with nulls for missing columns."""
    top_reps = source.read(REPORT_TOP_REPS).selectExpr("'top_reps' AS section", "*")
    monthly = source.read(REPORT_MONTHLY).selectExpr("'monthly' AS section", "*")
    sections = top_reps.unionByName(monthly, allowMissingColumns=True)
    return sections.selectExpr("* EXCEPT (total_sold)", "total_sold")


def compute_top_reps_from_xml(
    files: DataFrame,
    roster_files: DataFrame,
    store: TableStore,
    k: int = 5,
    feed: Feed = STANDARD_FEED,
) -> DataFrame:
    """Load the XML files, refresh the rep facts and rank reps, persisting tables between steps."""
    full_refresh(files, roster_files, store, feed)
    refresh_facts(store, store, [REP_FACTS])
    return reports.top_reps_per_year(store.read(REP_FACTS), k)


def _add_line_numbers(section: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Sort and number rows in one partition, as a section has only ``k`` rows or one per month."""
    sorted_df = section.repartition(1).sortWithinPartitions(*sort_cols)
    return sorted_df.selectExpr("monotonically_increasing_id() + 1 AS line_no", "*")
