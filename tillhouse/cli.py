"""Command-line interface. Run with ``python -m tillhouse <command>`` or through ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, buyers, estimates, kpis, revenue, sellers
from tillhouse.functions.times import make_timestamp_parser
from tillhouse.plans import corrections
from tillhouse.plans.export import export_wide_facts
from tillhouse.plans.load import load
from tillhouse.quality import cities, exports, late_data, plausibility, reconciliation
from tillhouse.runtime import start_session
from tillhouse.sources.archive import Archive
from tillhouse.sources.catalog import (
    ITEMS,
    ORDERS,
    WAREHOUSE_SOURCES,
    Source,
    get_source,
)
from tillhouse.sources.csv_exports import CsvExports
from tillhouse.sources.raw import RawData
from tillhouse.storage.constraints import ConstraintViolation
from tillhouse.storage.schema import STAR_TABLES
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming import loads
from tillhouse.streaming.runner import Inbox

log = logging.getLogger("tillhouse")

WAREHOUSE_REPORTS = {
    report.__name__: report
    for report in (
        Warehouse.status,
        kpis.revenue_by_month,
        kpis.top_sellers,
        kpis.delivery_time_by_state,
        kpis.orders_by_state,
        revenue.revenue_by_category,
        revenue.revenue_rollup,
        revenue.revenue_by_weekday,
        revenue.revenue_trend,
        sellers.top_sellers_by_month,
        buyers.buyer_value,
        buyers.buyer_cohorts,
        baskets.products_bought_together,
        estimates.approx_orders_by_state,
        estimates.approx_delivery_percentiles,
        plausibility.price_outliers,
        cities.merge_city_spellings,
    )
}

SOURCE_CHECKS = {
    check.__name__: check
    for check in (
        exports.validation_counts,
        exports.repeated_keys,
        exports.open_quarantine,
        exports.coercion_losses,
        late_data.watermark_history,
        reconciliation.item_reconciliation,
    )
}

ARCHIVE_QUERIES = {
    name: query
    for package in (
        "sources",
        "operators",
        "plans",
        "quality",
        "analytics",
        "models",
        "streaming",
    )
    for name, query in inspect.getmembers(
        import_module(f"tillhouse.{package}.queries"), inspect.isfunction
    )
    if query.__module__.endswith(".queries") and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    handlers = [logging.StreamHandler()]
    if args.log_file:
        handlers.append(logging.FileHandler(args.log_file, encoding="utf-8"))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    log.setLevel(logging.INFO)
    try:
        return args.run(start_session(args.local_cores), args) or 0
    except (FileExistsError, FileNotFoundError, ConstraintViolation) as error:
        log.error("%s", error)
        return 1


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the dimensions and the orders purchased after the watermark."""
    result = load(
        _open_raw_data(spark, args),
        Warehouse(spark, args.warehouse),
        strict=args.strict,
        ignore_mark=args.ignore_mark,
        lookback=timedelta(days=args.lookback_days),
        time_formats=dict(args.time_format),
    )
    log.info("The mark is now %s", result.mark)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the orders in a purchase date range, ignoring the watermark."""
    corrections.backfill(
        _open_raw_data(spark, args),
        _require_warehouse(spark, args),
        args.start,
        args.end,
        _get_orders_source(args),
    )


def _correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the orders referenced in later exports, ignoring the watermark."""
    corrections.apply_corrections(
        _open_raw_data(spark, args),
        _require_warehouse(spark, args),
        args.after_export,
        _get_orders_source(args),
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one source from a stream of incoming files."""
    inbox = Inbox(spark, args.inbox, args.format, args.max_bytes_per_batch)
    source = get_source(args.source)
    warehouse = Warehouse(spark, args.warehouse)
    if source is ORDERS:
        job = loads.build_order_load_job(inbox.stream(ORDERS), inbox, warehouse)
    elif source is ITEMS:
        job = loads.build_item_validation_job(inbox.stream(ITEMS), warehouse)
    else:
        job = loads.build_dimension_load_job(inbox.stream(source), source, warehouse)
    job.start(args.every).awaitTermination()


def _kpis(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report the four core business KPIs."""
    report = kpis.kpi_report(Warehouse(spark, args.warehouse))
    _write_or_show(report.rows.orderBy("kpi", "position"), args)
    return 1 if report.failures else 0


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one report on the stored warehouse."""
    _write_or_show(WAREHOUSE_REPORTS[args.name](_require_warehouse(spark, args)), args)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one data quality check on the sources."""
    _write_or_show(SOURCE_CHECKS[args.name](_open_raw_data(spark, args)), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the predefined queries on a Parquet archive."""
    _write_or_show(ARCHIVE_QUERIES[args.name](spark, args.archive), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the star schema, audit and quarantine tables."""
    _require_warehouse(spark, args).register_views()
    _write_or_show(spark.sql(args.query), args)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the facts with all their dimensions as one wide table."""
    export_wide_facts(_require_warehouse(spark, args), args.folder)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact small files in the star schema tables and list the files that are no longer used."""
    warehouse = _require_warehouse(spark, args)
    for table in map(warehouse.table, STAR_TABLES):
        table.compact()
        for path in table.retired_files():
            print(path)


def _open_raw_data(spark: SparkSession, args: argparse.Namespace) -> RawData:
    if args.archive:
        return Archive(spark, args.sources)
    return CsvExports(
        spark, args.sources, dict(args.file), multi_line=not args.single_line
    )


def _get_orders_source(args: argparse.Namespace) -> Source:
    return ORDERS.with_time_format(dict(args.time_format).get(ORDERS.name))


def _require_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse).require()


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _by_source(option: str) -> tuple[str, str]:
    source, value = option.split("=", 1)
    return get_source(source).name, value


def _time_format(option: str) -> tuple[str, str]:
    source, time_format = _by_source(option)
    make_timestamp_parser(time_format)
    return source, time_format


def _build_parser() -> argparse.ArgumentParser:
    source_options = argparse.ArgumentParser(add_help=False)
    source_options.add_argument("sources", help="folder of CSV exports")
    source_options.add_argument(
        "--archive", action="store_true", help="it is a Parquet archive instead"
    )
    source_options.add_argument(
        "--file",
        type=_by_source,
        action="append",
        default=[],
        metavar="SOURCE=NAME",
        help="the file or folder of a source that is not named after it",
    )
    source_options.add_argument(
        "--single-line",
        action="store_true",
        help="no value holds a line break: split large files",
    )
    time_options = argparse.ArgumentParser(add_help=False)
    time_options.add_argument(
        "--time-format",
        type=_time_format,
        action="append",
        default=[],
        metavar="SOURCE=FORMAT",
        help="how a source writes its times, if not in ISO form: 'orders=dd/MM/yyyy HH:mm'",
    )
    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument("warehouse", help="warehouse folder")
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--rows", type=int, default=100, help="how many rows to print"
    )
    output_options.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )
    parser.add_argument("--log-file", help="also append the log to this file")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command(
        "load", _load, source_options, time_options, warehouse_options
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="fail instead of setting items aside"
    )
    load_parser.add_argument(
        "--ignore-mark", action="store_true", help="load all orders again"
    )
    load_parser.add_argument(
        "--lookback-days", type=int, default=0, help="start so long before the mark"
    )

    backfill_parser = add_command(
        "backfill", _backfill, source_options, time_options, warehouse_options
    )
    backfill_parser.add_argument("start", type=date.fromisoformat, help="first day")
    backfill_parser.add_argument(
        "end", type=date.fromisoformat, help="the day after the last"
    )

    correct_parser = add_command(
        "correct", _correct, source_options, time_options, warehouse_options
    )
    correct_parser.add_argument(
        "after_export", type=int, help="the last batch_no that is fully loaded"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "source", choices=[source.name for source in WAREHOUSE_SOURCES]
    )
    stream_parser.add_argument(
        "inbox", help="folder with a sub-folder of files per source"
    )
    stream_parser.add_argument("warehouse", help="warehouse folder")
    stream_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_parser.add_argument(
        "--max-bytes-per-batch", help="bound a micro-batch, such as 500g"
    )

    query_parser = add_command("query", _query, output_options)
    query_parser.add_argument("archive", help="folder of raw Parquet tables")
    query_parser.add_argument(
        "name", choices=ARCHIVE_QUERIES, metavar="name", help="one of %(choices)s"
    )

    add_command("kpis", _kpis, warehouse_options, output_options)
    add_command("report", _report, warehouse_options, output_options).add_argument(
        "name", choices=WAREHOUSE_REPORTS
    )
    add_command("check", _check, source_options, output_options).add_argument(
        "name", choices=SOURCE_CHECKS
    )
    add_command("sql", _sql, warehouse_options, output_options).add_argument("query")
    add_command("export", _export, warehouse_options).add_argument(
        "folder", help="where to publish the table"
    )
    add_command("compact", _compact, warehouse_options)
    return parser
