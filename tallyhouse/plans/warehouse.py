"""Build, update and reconcile the fact tables.

``source`` provides the normalized tables and can be a folder, a table store or a database.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.dates import in_years
from tallyhouse.operators import facts, reports, star
from tallyhouse.operators.dimensions import product_names
from tallyhouse.operators.records import (
    get_accepted_records,
    judge_records,
    get_rejected_records,
)
from tallyhouse.parallel import run_in_parallel
from tallyhouse.plans import ledger
from tallyhouse.plans.increments import add_increment
from tallyhouse.plans.members import merge_reps
from tallyhouse.plans.progress import changed_since, frozen, progress_of
from tallyhouse.schemas import (
    CUSTOMERS,
    PRODUCT_FACTS,
    PRODUCTS,
    REP_FACTS,
    REPS,
    SALES,
    Table,
)
from tallyhouse.sources.scratch import scratch_scope, stage_and_measure
from tallyhouse.sources.store import Batch, TableStore
from tallyhouse.sources.tables import TableSource

FACT_TABLES = (PRODUCT_FACTS, REP_FACTS)


class ReconciliationError(RuntimeError):
    """Raised when a stored fact table's totals do not match the sales totals."""


def compute_facts(
    source: TableSource, table: Table, sales: DataFrame | None = None
) -> DataFrame:
    """Compute one fact table from ``sales``, which defaults to all sales in ``source``."""
    sales = source.read(SALES) if sales is None else sales
    if table == PRODUCT_FACTS:
        return facts.product_facts(sales, source.read(PRODUCTS), source.read(CUSTOMERS))
    return facts.rep_facts(sales, source.read(PRODUCTS), source.read(REPS))


def refresh_facts(
    source: TableSource,
    target: TableStore,
    tables: Collection[Table] = FACT_TABLES,
    resumable: bool = True,
) -> None:
    """Rebuild fact tables from all sales and commit them atomically.

    Previously merged records that are not in the sales table are dropped and can be merged again.
    If ``resumable``, the source's watermark is saved so ``refresh_changed_years`` can resume from it.
    """
    batch = target.begin()
    # Reading through the batch lets the store cache the last keys found here for its next load.
    source = batch if source is target else frozen(source)
    rebuild_tasks = [
        partial(_rebuild_fact_table, batch, source, table) for table in tables
    ]
    *_, watermark = run_in_parallel(
        target.spark, *rebuild_tasks, lambda: resumable and progress_of(source)
    )
    for table in tables:
        batch.mark(table.name, watermark)
    batch.commit()


def _rebuild_fact_table(batch: Batch, source: TableSource, table: Table) -> None:
    batch.replace(table, compute_facts(source, table))
    if table == REP_FACTS:
        batch.truncate(
            ledger.get_ledger_table(table),
            schemas.UNMERGED_RECORDS,
            schemas.REP_FACT_CHANGES,
        )
        _register_loaded_records(batch, source, after=0)


def _register_loaded_records(batch: Batch, source: TableSource, after: int) -> None:
    """Add records already counted in the rep facts to the ledger so they are not merged again."""
    if isinstance(source, Batch) and source.has(schemas.SALE_SOURCES):
        loaded = source.read(schemas.SALE_SOURCES).filter(F.col("txn_id") > after)
        ledger.register_records(batch, REP_FACTS, loaded)


def rebuild_years(
    batch: Batch, source: TableSource, table: Table, years: Collection[int]
) -> None:
    """Rebuild the given year partitions of a fact table without rewriting the others.

    Rep facts that contain merged records are fully rebuilt, as the ledger does not track years.
    """
    if table == REP_FACTS and not batch.marked(table.name):
        _rebuild_fact_table(batch, source, table)
    elif years:
        rebuilt = compute_facts(
            source, table, source.read(SALES).filter(in_years(years))
        )
        batch.replace_partitions(table, years, rebuilt)


def load_warehouse(
    source: TableSource, target: TableStore, year: int, product: str
) -> DataFrame:
    """Rebuild both fact tables and compute the four standard reports from the stored results."""
    refresh_facts(source, target)
    return reports.build_standard_reports(*map(target.read, FACT_TABLES), year, product)


def refresh_changed_years(
    source: TableSource, target: TableStore, table: Table
) -> list[int]:
    """Rebuild the year partitions with new sales since the last refresh, and return those years.

    New sales are detected by their increasing keys, so the next run catches up after a missed or
    failed one. If the older rows have changed since the facts were built, for example after a full
    load, every year is rebuilt.
    """
    batch = target.begin()
    years = _refresh_stale_years(batch, frozen(source), table)
    batch.commit()
    return years


def _refresh_stale_years(
    batch: Batch, source: TableSource, *tables: Table
) -> list[int]:
    """Refresh stale years. ``tables`` must share a watermark so that the same years are stale."""
    last_watermark = batch.marked(tables[0].name)
    watermark = progress_of(source)
    is_incremental = (
        bool(last_watermark)
        and progress_of(source, up_to=last_watermark) == last_watermark
    )
    changed_sales = source.read(SALES).filter(
        changed_since(last_watermark, watermark) if is_incremental else "true"
    )
    years = sorted(
        year
        for (year,) in changed_sales.select(F.year("txn_date")).distinct().collect()
    )

    def refresh_table(table: Table) -> None:
        if is_incremental:
            rebuild_years(batch, source, table, years)
            if table == REP_FACTS and years:
                _register_loaded_records(
                    batch, source, after=last_watermark[SALES.name][0]
                )
        else:
            _rebuild_fact_table(batch, source, table)
        batch.mark(table.name, watermark)

    run_in_parallel(batch.spark, *(partial(refresh_table, table) for table in tables))
    return years


@scratch_scope()
def update_warehouse(roster: DataFrame, records: DataFrame, store: TableStore) -> None:
    """Load a roster and staged records into the normalized tables, then update both fact tables.

    All six tables are committed in one batch, and only if the facts reconcile with the sales. Only
    years with new sales are rebuilt; the others just have their rep attributes updated.
    """
    batch = store.begin()
    run_in_parallel(
        store.spark,
        lambda: merge_reps(batch, roster),
        lambda: add_increment(batch, records),
    )
    if batch.marked(PRODUCT_FACTS.name) == batch.marked(REP_FACTS.name):
        rep_years = _refresh_stale_years(batch, batch, *FACT_TABLES)
    else:
        refresh_tasks = (
            partial(_refresh_stale_years, batch, batch, table)
            for table in (PRODUCT_FACTS, REP_FACTS)
        )
        _, rep_years = run_in_parallel(store.spark, *refresh_tasks)
    _update_rep_attributes(batch, batch.read(REPS), rebuilt=rep_years)
    reconcile(batch, batch)
    batch.commit()


@scratch_scope()
def merge_rep_facts(
    records: DataFrame, reps: DataFrame, target: TableStore
) -> DataFrame:
    """Merge raw staged records into the stored rep facts and return the changed rows.

    Merged records are tracked in a ledger, so replaying a batch is idempotent. Invalid records are
    quarantined in ``unmerged_records``.
    """
    batch = target.begin()
    changes = upsert_rep_facts(batch, records, reps)
    batch.commit()
    return changes


def upsert_rep_facts(batch: Batch, records: DataFrame, reps: DataFrame) -> DataFrame:
    """Upsert new records into the affected years of ``rep_facts``; quarantine invalid ones.

    All rows in those years take their attributes from ``reps``, so a reassigned rep is never split
    within a year. The changes are returned, and kept in ``rep_fact_changes`` until the next merge.
    """
    new_records = ledger.register_and_deduplicate(
        batch, REP_FACTS, records.drop("arrived_at")
    )
    # Clear the watermark: the facts now include records beyond the sales they were built from.
    batch.mark(REP_FACTS.name, None)
    valid_years_expr = "collect_set(IF(reason IS NULL, year(txn_date), NULL))"
    validated, metrics = stage_and_measure(
        judge_records(new_records), "judged-records", years=valid_years_expr
    )
    years = metrics["years"]

    def upsert() -> DataFrame:
        existing_facts = batch.read(REP_FACTS).filter(F.col("year").isin(years))
        changes = facts.rep_fact_changes(
            existing_facts, get_accepted_records(validated)
        )
        changes = batch.replace(schemas.REP_FACT_CHANGES, changes)
        unchanged = existing_facts.join(changes, facts.REP_FACT_KEY, "left_anti")
        totals = unchanged.unionByName(changes, allowMissingColumns=True)
        batch.replace_partitions(
            REP_FACTS, years, facts.enrich_rep_totals(totals, reps)
        )
        return changes

    quarantine = partial(
        batch.append, schemas.UNMERGED_RECORDS, get_rejected_records(validated)
    )
    return run_in_parallel(batch.spark, upsert, quarantine)[0]


def relabel_rep_facts(reps: DataFrame, target: TableStore) -> list[int]:
    """Apply roster changes to the rep facts without reading sales; return the updated years."""
    batch = target.begin()
    years = _update_rep_attributes(batch, reps)
    batch.commit()
    return years


def _update_rep_attributes(
    batch: Batch, reps: DataFrame, rebuilt: Collection[int] = ()
) -> list[int]:
    """Update stale rep attributes, skipping the years that were just ``rebuilt`` with ``reps``."""
    existing_facts = batch.read(REP_FACTS).filter(~F.col("year").isin(*rebuilt))
    years = sorted(
        row.year for row in facts.outdated_rep_years(existing_facts, reps).collect()
    )
    updated_facts = facts.enrich_rep_totals(
        existing_facts.filter(F.col("year").isin(years)), reps
    )
    batch.replace_partitions(REP_FACTS, years, updated_facts)
    return years


def read_parent_tables(source: TableSource) -> dict[str, DataFrame]:
    """Map each foreign key of the sales table to the table it references."""
    return {
        "prod_id": source.read(PRODUCTS),
        "cust_id": source.read(CUSTOMERS),
        "rep_id": source.read(REPS),
    }


def reconcile(source: TableSource, warehouse: TableSource) -> DataFrame:
    """Compare monthly totals of the stored facts and the sales, and raise on any mismatch."""
    monthly_totals = facts.reconciliation(
        source.read(SALES),
        read_parent_tables(source),
        *map(warehouse.read, FACT_TABLES),
    )
    is_mismatch = "sales_total <> product_fact_total OR sales_total <> rep_fact_total"
    monthly_totals, metrics = stage_and_measure(
        monthly_totals,
        "reconciliation",
        first_month=f"min(IF({is_mismatch}, format_string('%04d-%02d', year, month), NULL))",
    )
    if metrics["first_month"]:
        raise ReconciliationError(
            f"facts and sales differ, first in {metrics['first_month']}"
        )
    return monthly_totals


@scratch_scope()
def build_star_schema(source: TableSource, target: TableStore) -> None:
    """Write ``sales_facts`` and its four dimensions, with a dimension row for every foreign key."""
    batch = target.begin()
    customers = source.read(CUSTOMERS)
    regions = batch.replace(schemas.REGION_DIM, star.build_region_dimension(customers))
    sales_facts = star.build_sales_facts(source.read(SALES), customers, regions)
    stored_facts = batch.replace(schemas.SALES_FACTS, sales_facts)
    products = product_names(source.read(PRODUCTS))
    dimensions = {
        schemas.MONTH_DIM: star.build_month_dimension(stored_facts),
        schemas.PRODUCT_DIM: star.add_inferred_members(
            products, stored_facts, "prod_id"
        ),
        schemas.REP_DIM: star.add_inferred_members(
            source.read(REPS), stored_facts, "rep_id"
        ),
    }
    run_in_parallel(
        target.spark, *(partial(batch.replace, *item) for item in dimensions.items())
    )
    batch.commit()


def read_star_schema(warehouse: TableSource) -> DataFrame:
    """Return ``sales_facts`` joined to all of its dimensions."""
    df = warehouse.read(schemas.SALES_FACTS)
    for dimension in (
        schemas.MONTH_DIM,
        schemas.PRODUCT_DIM,
        schemas.REGION_DIM,
        schemas.REP_DIM,
    ):
        df = df.join(warehouse.read(dimension), dimension.columns[0])
    return df
