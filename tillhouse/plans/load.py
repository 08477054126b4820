"""Load raw exports into the warehouse, with quarantine, watermark tracking and auditing.

A run commits in a fixed order: dimensions, facts, watermark, audit. Each table write is atomic, and the
watermark advances only after the facts and all quarantined rows are written. An interrupted run is
therefore safe to retry: it extracts the same orders, and the upserts are idempotent. If it had already
advanced the watermark, the next run completes its audit from the counts saved with the watermark.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import star
from tillhouse.operators.cleaning import get_rejected_rows, validate_and_clean
from tillhouse.operators.incremental import (
    bought_after,
    purchase_time,
    with_other_versions,
)
from tillhouse.operators.sifting import bloom_prefilter
from tillhouse.operators.validation import REASON_COLUMN, filter_accepted, record_counts
from tillhouse.operators.versions import drop_superseded
from tillhouse.runtime import cached, run_concurrently
from tillhouse.sources.catalog import ITEMS, ORDERS, Source, get_source
from tillhouse.sources.csv_exports import CsvExports
from tillhouse.sources.raw import RawData
from tillhouse.storage.constraints import ConstraintViolation
from tillhouse.storage.schema import DIM_DATE, DIMENSION_BY_SOURCE, FACT_ORDERS
from tillhouse.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_NO_RECORDS = Row(total_records=0, valid_records=0, invalid_records=0)


class LoadStep(StrEnum):
    """The steps of a load, in commit order."""

    DIMENSIONS = "dimensions"
    FACTS = "facts"
    MARK = "mark"
    AUDIT = "audit"


class ExtractionCounts(NamedTuple):
    """Counts of the rows read from a source and passed to validation in one run."""

    rows_read: int
    rows_kept: int
    held_without_time: int = 0

    @property
    def rows_held_back(self) -> int:
        """Number of orders excluded by the watermark, or of items with no matching order in the run."""
        return self.rows_read - self.rows_kept


@dataclass(frozen=True)
class LoadResult:
    """The result of a completed run. ``extractions`` and the audit ``counts`` are keyed by source name."""

    started: datetime
    extractions: dict[str, ExtractionCounts]
    counts: dict[str, Row]
    items_set_aside: int
    mark: datetime | None


def run_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str, **options
) -> LoadResult:
    """Load the CSV exports in one folder into the warehouse in another. See :func:`load`."""
    return load(
        CsvExports(spark, source_dir), Warehouse(spark, warehouse_dir), **options
    )


def load(
    raw_data: RawData,
    warehouse: Warehouse,
    *,
    strict: bool = False,
    ignore_mark: bool = False,
    lookback: timedelta = timedelta(0),
    time_formats: Mapping[str, str] | None = None,
    dimensions: Sequence[Source] = tuple(DIMENSION_BY_SOURCE),
    on_step: Callable[[LoadStep], None] = partial(log.info, "Stored the %s"),
) -> LoadResult:
    """Load the dimensions in full, plus the orders purchased after the watermark and their items.

    Args:
        raw_data: Provider of the raw source rows.
        warehouse: Target warehouse. Missing tables are created.
        strict: Fail on items missing a numeric value required by the fact table, instead of
            writing them to the set-aside table.
        ignore_mark: Ignore the watermark and load all orders, including late arrivals and updates.
        lookback: Start this long before the watermark to capture recent late arrivals and updates.
        time_formats: Non-ISO timestamp formats by source name, e.g. ``dd/MM/yyyy HH:mm``.
        dimensions: Dimension sources to load. Exclude any maintained by a streaming job.
        on_step: Callback invoked after each completed step. It can raise to abort the run.

    Raises:
        FileNotFoundError: If a source is missing. Raised before anything is written.
        ConstraintViolation: If an item violates a constraint in strict mode. Dimensions and quarantined
            rows are already written, while the facts, watermark and audit are unchanged.
    """
    started_at = utc_now()
    formats = {
        get_source(name): time_format
        for name, time_format in (time_formats or {}).items()
    }
    order_source = ORDERS.with_time_format(formats.get(ORDERS))
    sources = (*dimensions, ORDERS, ITEMS)
    *dimension_dfs, orders, items = run_concurrently(
        warehouse.spark, *(partial(raw_data.rows, source) for source in sources)
    )
    warehouse.create().audit_marked_run()
    watermark = None if ignore_mark else warehouse.read_mark()
    since = watermark and watermark - lookback
    log.info(
        "Loading %s", f"the orders bought after {since}" if since else "all orders"
    )
    extract_orders = with_other_versions if since and lookback else bought_after
    extracted_orders = extract_orders(orders, since, order_source)

    with ExitStack() as caches:
        sales, *dimension_counts = run_concurrently(
            warehouse.spark,
            partial(
                _validate_sales,
                warehouse,
                extracted_orders,
                order_source,
                items,
                caches,
                incremental=since is not None,
            ),
            *(
                partial(load_dimension, warehouse, source, df)
                for source, df in zip(dimensions, dimension_dfs, strict=True)
            ),
        )
        on_step(LoadStep.DIMENSIONS)
        _, *sales_extractions = run_concurrently(
            warehouse.spark,
            partial(_store_items, warehouse, sales, strict),
            partial(_count_extracted_orders, orders, order_source, sales, since),
            partial(_count_extracted_items, items, sales),
        )
        on_step(LoadStep.FACTS)

    source_names = [source.name for source in sources]
    dimension_extractions = (
        ExtractionCounts(row.total_records, row.total_records)
        for row in dimension_counts
    )
    extractions = dict(
        zip(source_names, (*dimension_extractions, *sales_extractions), strict=True)
    )
    for name, stats in extractions.items():
        log.info(
            "%s: read %d rows, kept %d, held back %d",
            name,
            stats.rows_read,
            stats.rows_kept,
            stats.rows_held_back,
        )

    counts = dict(
        zip(
            source_names,
            (*dimension_counts, sales.order_counts, sales.item_counts),
            strict=True,
        )
    )
    watermark = warehouse.advance_mark(
        sales.order_counts.last_purchase, started_at, counts
    )
    on_step(LoadStep.MARK)
    if not warehouse.audit_marked_run():
        warehouse.record_run(started_at, counts)
    on_step(LoadStep.AUDIT)
    return LoadResult(
        started_at, extractions, counts, sum(sales.unusable.values()), watermark
    )


def load_dimension(warehouse: Warehouse, source: Source, rows: DataFrame) -> Row:
    """Quarantine invalid rows, upsert the latest valid row per key, and return the validation counts."""
    dimension = warehouse.table(DIMENSION_BY_SOURCE[source]).create()
    with cached(validate_and_clean(rows, source)) as validated:
        counts = _count_records(validated, source)
        jobs = [partial(_quarantine_rejected, warehouse, source, validated, counts)]
        if counts.valid_records:
            jobs.append(
                partial(
                    dimension.upsert,
                    drop_superseded(filter_accepted(validated), source.key),
                )
            )
        run_concurrently(warehouse.spark, *jobs)
    return counts


def load_dates(warehouse: Warehouse, orders: DataFrame) -> None:
    """Upsert the purchase dates of cleaned orders into the date dimension."""
    warehouse.table(DIM_DATE).create().upsert(star.build_date_dimension(orders))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as used for run timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class _ValidatedSales:
    """A run's validated order items, with validation counts for both orders and items."""

    items: DataFrame | None
    order_counts: Row
    item_counts: Row
    unusable: dict[str, int]


def _validate_sales(
    warehouse: Warehouse,
    raw_orders: DataFrame,
    order_source: Source,
    raw_items: DataFrame,
    caches: ExitStack,
    incremental: bool,
) -> _ValidatedSales:
    """Validate orders and their items, quarantine rejected orders, and load the date dimension."""
    orders = caches.enter_context(
        cached(star.validate_and_clean_orders(raw_orders, order_source))
    )
    valid_purchase_ts = F.when(
        F.isnull(REASON_COLUMN), F.col("order_purchase_timestamp")
    )
    null_ts_count = F.count_if(F.isnull("order_purchase_timestamp"))
    order_counts = _count_records(
        orders,
        ORDERS,
        F.max(valid_purchase_ts).alias("last_purchase"),
        null_ts_count.alias("untimed"),
    )
    quarantine_orders = partial(
        _quarantine_rejected, warehouse, ORDERS, orders, order_counts
    )
    if not order_counts.valid_records:
        quarantine_orders()
        return _ValidatedSales(None, order_counts, _NO_RECORDS, {})

    def validate_items() -> _ValidatedSales:
        candidates = (
            bloom_prefilter(raw_items, filter_accepted(orders), "order_id")
            if incremental
            else raw_items
        )
        items = caches.enter_context(
            cached(
                star.validate_and_clean_items(
                    star.join_latest_orders(candidates, orders)
                )
            )
        )
        unusable_column = F.col(star.UNUSABLE_COLUMN)
        counts = _count_records(
            items,
            ITEMS,
            *(
                F.count_if(unusable_column == c).alias(c)
                for c in star.FACT_NUMERIC_COLUMNS
            ),
        )
        unusable_counts = {
            name: counts[name] for name in star.FACT_NUMERIC_COLUMNS if counts[name]
        }
        return _ValidatedSales(items, order_counts, counts, unusable_counts)

    upsert_dates = partial(load_dates, warehouse, filter_accepted(orders))
    return run_concurrently(
        warehouse.spark, validate_items, quarantine_orders, upsert_dates
    )[0]


def _store_items(warehouse: Warehouse, sales: _ValidatedSales, strict: bool) -> None:
    """Route each validated item to the quarantine, set-aside or fact table."""
    quarantine_items = partial(
        _quarantine_rejected, warehouse, ITEMS, sales.items, sales.item_counts
    )
    if strict and sales.unusable:
        quarantine_items()
        raise ConstraintViolation(
            "NOT NULL", FACT_ORDERS.name, sales.unusable, sum(sales.unusable.values())
        )
    jobs = [quarantine_items]
    if sales.item_counts.valid_records:
        jobs.append(
            lambda: warehouse.table(FACT_ORDERS).upsert(
                star.build_validated_facts(sales.items)
            )
        )
    if sales.unusable:
        log.warning("Setting aside items without a usable value: %s", sales.unusable)
        unusable_items = get_rejected_rows(sales.items, star.UNUSABLE_COLUMN)
        jobs.append(
            lambda: warehouse.set_aside().append_unseen(unusable_items, "order_id")
        )
    run_concurrently(warehouse.spark, *jobs)


def _count_extracted_orders(
    raw_orders: DataFrame,
    source: Source,
    sales: _ValidatedSales,
    since: datetime | None,
) -> ExtractionCounts:
    rows_kept = sales.order_counts.total_records
    if since is None:
        return ExtractionCounts(rows_kept, rows_kept)
    rows_read, rows_with_timestamp = raw_orders.agg(
        F.count("*"), F.count(purchase_time(source))
    ).first()
    return ExtractionCounts(
        rows_read,
        rows_kept,
        rows_read - rows_with_timestamp - sales.order_counts.untimed,
    )


def _count_extracted_items(
    raw_items: DataFrame, sales: _ValidatedSales
) -> ExtractionCounts:
    return ExtractionCounts(
        0 if sales.items is None else raw_items.count(), sales.item_counts.total_records
    )


def _count_records(screened: DataFrame, source: Source, *extra_aggs: Column) -> Row:
    counts = screened.agg(*record_counts(), *extra_aggs).first()
    log.info(
        "%s: %d rows, %d rejected",
        source.name,
        counts.total_records,
        counts.invalid_records,
    )
    return counts


def _quarantine_rejected(
    warehouse: Warehouse, source: Source, screened: DataFrame, counts: Row
) -> None:
    if counts.invalid_records:
        warehouse.quarantine(source).append(get_rejected_rows(screened))
