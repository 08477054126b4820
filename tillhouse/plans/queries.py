"""Batch jobs that run on the archive in ``data_dir`` against a temporary warehouse."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.cleaning import clean_valid_rows
from tillhouse.operators.incremental import compute_watermark
from tillhouse.operators.star import build_archive_star
from tillhouse.operators.validation import (
    REASON_COLUMN,
    add_quarantine_reason,
    record_counts,
    rejected,
)
from tillhouse.plans import corrections, payments
from tillhouse.plans.customer_files import check_customer_files, merge_customer_files
from tillhouse.plans.export import export_wide_facts
from tillhouse.plans.load import (
    LoadStep,
    load,
    load_dates,
    load_dimension,
    run_load,
    utc_now,
)
from tillhouse.plans.replay import (
    stage_exports_incrementally,
    replay_loads,
    restore_exports,
)
from tillhouse.runtime import literal_rows, scratch_folder
from tillhouse.sources.archive import FIRST_LOAD_EXPORT, Archive
from tillhouse.sources.catalog import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    SOURCES,
    WAREHOUSE_SOURCES,
    Source,
)
from tillhouse.sources.csv_exports import CsvExports, source_volumes
from tillhouse.sources.raw import union_source_reports, union_all
from tillhouse.storage.constraints import ConstraintViolation
from tillhouse.storage.schema import DIMENSION_BY_SOURCE, STAR_TABLES
from tillhouse.storage.warehouse import Warehouse

TWO_LOADS = (FIRST_LOAD_EXPORT,)
BACKFILL_PERIOD = (date(2024, 7, 1), date(2024, 10, 1))

# The ID column and one descriptive column that help a reviewer identify a quarantined row.
_IDENTIFYING_COLUMNS = {
    CUSTOMERS: ("customer_id", "customer_city"),
    PRODUCTS: ("product_id", "product_category_name"),
    SELLERS: ("seller_id", "seller_city"),
    ORDERS: ("order_id", "order_status"),
    ITEMS: ("order_id", "price"),
}


def full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV exports into an empty warehouse and return the facts."""
    return replay_loads(Archive(spark, data_dir)).facts


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts after an initial load and an incremental load of orders past the watermark."""
    return replay_loads(Archive(spark, data_dir), TWO_LOADS).facts


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log after two loads and a third run with no new data."""
    warehouse = Warehouse.temporary(spark)
    source_dirs = stage_exports_incrementally(Archive(spark, data_dir), TWO_LOADS)
    for source_dir, run_count in zip(source_dirs, (1, 2), strict=True):
        for _ in range(run_count):
            run_load(spark, source_dir, warehouse.folder.path)
    return warehouse.audit().read()


def extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, passed to validation and filtered out per source in each of two loads."""
    warehouse = Warehouse.temporary(spark)
    report_rows = []
    metrics = ("rows_read", "rows_kept", "rows_held_back", "held_without_time")
    for run_no, source_dir in enumerate(
        stage_exports_incrementally(Archive(spark, data_dir), TWO_LOADS), start=1
    ):
        for source_name, extraction in run_load(
            spark, source_dir, warehouse.folder.path
        ).extractions.items():
            counts = {
                metric: F.lit(getattr(extraction, metric)).cast("bigint")
                for metric in metrics
            }
            report_rows.append(
                {"run_no": run_no, "source_table": source_name, **counts}
            )
    return literal_rows(spark, report_rows)


def quarantine_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined rows after two loads, with the number of times each was rejected."""
    warehouse = replay_loads(Archive(spark, data_dir), TWO_LOADS)

    def summarize_quarantine(source: Source) -> DataFrame:
        key_col, detail_col = _IDENTIFYING_COLUMNS[source]
        return (
            warehouse.quarantine(source)
            .read()
            .groupBy(
                "row_id",
                F.col(key_col).alias("raw_key"),
                F.col(detail_col).alias("raw_detail"),
                REASON_COLUMN,
            )
            .agg(F.count("*").alias("times_quarantined"))
        )

    return union_source_reports(WAREHOUSE_SOURCES, summarize_quarantine)


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse status after a load, a load interrupted before its watermark update, and a retry."""

    def stop_after_facts(step: LoadStep) -> None:
        if step is LoadStep.FACTS:
            raise InterruptedError("Stopped before the mark was saved")

    warehouse = Warehouse.temporary(spark)
    snapshots = []
    for source_dir in stage_exports_incrementally(Archive(spark, data_dir), TWO_LOADS):
        if snapshots:
            with suppress(InterruptedError):
                run_load(
                    spark, source_dir, warehouse.folder.path, on_step=stop_after_facts
                )
            snapshots.append(
                _snapshot_warehouse_status(warehouse, attempt=len(snapshots) + 1)
            )
        run_load(spark, source_dir, warehouse.folder.path)
        snapshots.append(
            _snapshot_warehouse_status(warehouse, attempt=len(snapshots) + 1)
        )
    return union_all(snapshots)


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse status after each of two strict loads, which abort on a constraint violation."""
    warehouse = Warehouse.temporary(spark)
    snapshots = []
    for source_dir in stage_exports_incrementally(Archive(spark, data_dir), TWO_LOADS):
        try:
            run_load(spark, source_dir, warehouse.folder.path, strict=True)
            outcome, violation_count = "loaded", 0
        except ConstraintViolation as violation:
            outcome, violation_count = "failed", violation.breaking_rows
        snapshot = _snapshot_warehouse_status(
            warehouse,
            run_no=len(snapshots) + 1,
            outcome=outcome,
            breaking_rows=F.lit(violation_count).cast("bigint"),
        )
        snapshots.append(snapshot.drop("product_rows", "seller_rows", "price_total"))
    return union_all(snapshots)


def scan_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data volume of each of the seven sources, read from its CSV files."""
    exports = CsvExports(spark, scratch_folder(spark, "exports").path)
    restore_exports(Archive(spark, data_dir), exports, SOURCES)
    return source_volumes(exports)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the customer dimension, with the latest valid record for each customer."""
    return _load_and_read_dimension(Archive(spark, data_dir), CUSTOMERS)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the product dimension, with readable category labels."""
    return _load_and_read_dimension(Archive(spark, data_dir), PRODUCTS)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the seller dimension, with the latest valid record for each seller."""
    return _load_and_read_dimension(Archive(spark, data_dir), SELLERS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension, built from the purchase dates of all valid order rows."""
    warehouse = Warehouse.temporary(spark)
    load_dates(warehouse, clean_valid_rows(Archive(spark, data_dir), ORDERS))
    return warehouse.dates


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the shops' customer files, quarantine invalid records, and count outcomes per file."""
    return check_customer_files(
        Archive(spark, data_dir).customer_file_lines(), Warehouse.temporary(spark)
    )


def upsert_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the shops' files into the customer dimension and return it with each row's merge action."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_dimension(warehouse, CUSTOMERS, archive.rows(CUSTOMERS))
    return merge_customer_files(archive.customer_file_lines(), warehouse)


def upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving rows and corrections from later exports, and report fact changes by month."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load(archive.up_to(FIRST_LOAD_EXPORT), warehouse, dimensions=())
    facts_before = warehouse.facts
    corrections.apply_corrections(archive, warehouse, FIRST_LOAD_EXPORT)
    return corrections.monthly_movements(facts_before, warehouse.facts)


def backfill_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the facts by month after two loads and a backfill of Q3 2024."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load(archive.up_to(FIRST_LOAD_EXPORT), warehouse, dimensions=())
    load(archive, warehouse, dimensions=())
    corrections.backfill(archive, warehouse, *BACKFILL_PERIOD)
    return corrections.monthly_summary(warehouse.facts)


def star_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the wide table of facts joined to all four dimensions."""
    output_dir = scratch_folder(spark, "export") / "wide_facts"
    return export_wide_facts(build_archive_star(spark, data_dir), output_dir.path)


def check_min_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments quarantined for lacking an order ID or a non-negative amount."""
    warehouse = Warehouse.temporary(spark)
    payments.validate_and_clean_payments(
        warehouse, Archive(spark, data_dir).rows(PAYMENTS)
    )
    return warehouse.quarantine(PAYMENTS).read()


def payments_of_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned payments for orders purchased after the first load's watermark."""
    archive = Archive(spark, data_dir)
    watermark = compute_watermark(archive, FIRST_LOAD_EXPORT)
    return payments.extract_new_payments(archive, Warehouse.temporary(spark), watermark)


def star_schema_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun table creation after a load and report each star table's primary key, column count and row count."""
    warehouse = Warehouse.temporary(spark)
    load(Archive(spark, data_dir), warehouse)
    warehouse.create()
    return union_all(
        warehouse.table(spec)
        .read()
        .agg(
            F.lit(spec.name).alias("table_name"),
            F.lit(", ".join(spec.key)).alias("primary_key"),
            F.lit(len(spec.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )
        for spec in STAR_TABLES
    )


def sink_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full customer quarantine table after appending the rejected rows of two loads."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for snapshot in (archive.up_to(FIRST_LOAD_EXPORT), archive):
        warehouse.quarantine(CUSTOMERS).append(
            rejected(add_quarantine_reason(snapshot.rows(CUSTOMERS), CUSTOMERS))
        )
    return warehouse.quarantine(CUSTOMERS).read()


def sink_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit log of a dry run that validates every source in full without loading it."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    counts = union_source_reports(
        WAREHOUSE_SOURCES,
        lambda source: add_quarantine_reason(archive.rows(source), source).agg(
            *record_counts()
        ),
    )
    warehouse.record_run(utc_now(), {row.source_table: row for row in counts.collect()})
    return warehouse.audit().read().drop("run_timestamp")


def watermark_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored watermark and the count of pending order rows after each of three updates.

    The candidate watermarks come from the initial exports, all exports, and the initial exports again.
    """
    archive = Archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    first_watermark = compute_watermark(archive, FIRST_LOAD_EXPORT)
    latest_watermark = compute_watermark(archive)
    states = []
    for run_no, candidate in enumerate(
        (first_watermark, latest_watermark, first_watermark), start=1
    ):
        warehouse.advance_mark(candidate)
        states.append(
            F.struct(
                F.lit(run_no),
                timestamp_ntz_literal(candidate),
                timestamp_ntz_literal(warehouse.read_mark()),
            )
        )
    state_columns = ("run_no", "last_purchase", "mark")
    is_pending = F.isnull("mark") | (F.col("order_purchase_timestamp") > F.col("mark"))
    return (
        clean_valid_rows(archive, ORDERS)
        .select(
            "order_purchase_timestamp", F.inline(F.array(*states)).alias(*state_columns)
        )
        .groupBy(*state_columns)
        .agg(F.count_if(is_pending).alias("pending_rows"))
    )


def _load_and_read_dimension(archive: Archive, source: Source) -> DataFrame:
    warehouse = Warehouse.temporary(archive.spark)
    load_dimension(warehouse, source, archive.rows(source))
    return warehouse.table(DIMENSION_BY_SOURCE[source]).read()


def _snapshot_warehouse_status(warehouse: Warehouse, **labels) -> DataFrame:
    """One row of labels, followed by the status of the warehouse at this moment."""
    return warehouse.status().select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )
