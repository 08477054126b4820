"""Warehouse storage: the star schema, quarantine tables, run audit and high-water mark."""

import logging
from collections.abc import Mapping
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import Location
from tillhouse.functions.numbers import sum_money
from tillhouse.functions.times import timestamp_ntz_literal
from tillhouse.operators.star import UNUSABLE_COLUMN, roll_up_facts
from tillhouse.operators.validation import REASON_COLUMN
from tillhouse.runtime import apply_job_settings, literal_rows, scratch_folder
from tillhouse.sources.catalog import ITEMS, SOURCES, Source
from tillhouse.sources.raw import union_all
from tillhouse.storage import schema
from tillhouse.storage.journal import Journal
from tillhouse.storage.table import BatchId, MissingTableError, Table

log = logging.getLogger(__name__)

# Record counts keyed by source name, then by metric.
RunCounts = Mapping[str, Mapping[str, int]]

_AUDIT_COUNT_COLUMNS = ("total_records", "valid_records", "invalid_records")
_WATERMARK_FIELD = "last_processed_timestamp"
_SET_ASIDE_SPEC = schema.rejected_table_spec("set_aside", ITEMS, UNUSABLE_COLUMN)


def _quarantine_spec(source: Source) -> schema.TableSpec:
    return schema.rejected_table_spec("quarantine", source, REASON_COLUMN)


class Warehouse:
    """All tables and load state, stored under one root directory on any file system."""

    def __init__(self, spark: SparkSession, folder: str):
        apply_job_settings(spark)
        self.spark = spark
        self.folder = Location(spark, folder)
        self.marks = Journal(self.folder / "mark")
        self._tables: dict[str, Table] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty warehouse in shared scratch space, scoped to the application's lifetime."""
        return cls(spark, scratch_folder(spark, "warehouse").path)

    def create(self) -> "Warehouse":
        """Create any of the five star schema tables that are missing. Existing tables are left unchanged."""
        for spec in schema.STAR_TABLES:
            self.table(spec).create()
        return self

    def require(self) -> "Warehouse":
        """Raise ``MissingTableError`` unless all five star schema tables exist."""
        missing = [
            spec.name for spec in schema.STAR_TABLES if not self.table(spec).exists()
        ]
        if missing:
            raise MissingTableError(
                f"No warehouse at {self.folder.path}: no {', '.join(missing)}"
            )
        return self

    def table(self, spec: schema.TableSpec) -> Table:
        """Return the table for ``spec``, which may not have been created yet."""
        return self._tables.setdefault(spec.name, Table(self.folder / spec.name, spec))

    @property
    def facts(self) -> DataFrame:
        """The current snapshot of ``fact_orders``."""
        return self.table(schema.FACT_ORDERS).read()

    @property
    def customers(self) -> DataFrame:
        """The current snapshot of ``dim_customer``."""
        return self.table(schema.DIM_CUSTOMER).read()

    @property
    def products(self) -> DataFrame:
        """The current snapshot of ``dim_product``."""
        return self.table(schema.DIM_PRODUCT).read()

    @property
    def sellers(self) -> DataFrame:
        """The current snapshot of ``dim_seller``."""
        return self.table(schema.DIM_SELLER).read()

    @property
    def dates(self) -> DataFrame:
        """The current snapshot of ``dim_date``."""
        return self.table(schema.DIM_DATE).read()

    def order_totals(self, *group_columns: str) -> DataFrame:
        """Aggregate the fact table to order level; see ``Star.order_totals``."""
        return roll_up_facts(self.facts, *group_columns)

    def register_views(self) -> None:
        """Register the current snapshots of the loaded tables as temporary views for ``spark.sql``.

        Views are named after the table directory, such as ``fact_orders`` or ``quarantine_items``.
        """
        for spec in (
            *schema.STAR_TABLES,
            schema.RUN_AUDIT,
            _SET_ASIDE_SPEC,
            *map(_quarantine_spec, SOURCES),
        ):
            if self.table(spec).exists():
                df = (
                    self.table(spec)
                    .read_stored()
                    .select(*spec.columns, *spec.partitions)
                )
                df.createOrReplaceTempView(spec.name.replace("/", "_"))

    def quarantine(self, source: Source) -> Table:
        """Return a source's quarantine table, which holds raw rejected rows and their rejection reasons."""
        return self.table(_quarantine_spec(source)).create()

    def set_aside(self) -> Table:
        """Return the table of valid items that could not be loaded as facts, stored raw with the offending column."""
        return self.table(_SET_ASIDE_SPEC).create()

    def audit(self) -> Table:
        """Return the audit table, which holds per-source record counts for every completed run."""
        return self.table(schema.RUN_AUDIT).create()

    def checkpoint(self, spec: schema.TableSpec) -> Location:
        """Return the checkpoint location of the stream that maintains a table."""
        return self.folder / "checkpoints" / spec.name

    def status(self) -> DataFrame:
        """Return a single row with the current table row counts, total fact price and high-water mark."""
        tables = {
            "customer_rows": self.customers,
            "product_rows": self.products,
            "seller_rows": self.sellers,
            "date_rows": self.dates,
            "fact_rows": self.facts,
            "audit_rows": self.audit().read(),
        }
        tagged = union_all(
            df.select(
                F.lit(name).alias("counted_as"),
                (F.col("price") if name == "fact_rows" else F.lit(None)).alias("price"),
            )
            for name, df in tables.items()
        )
        return tagged.agg(
            *(F.count_if(F.col("counted_as") == name).alias(name) for name in tables),
            sum_money("price").alias("price_total"),
            timestamp_ntz_literal(self.read_mark()).alias("mark"),
        )

    def record_run(
        self, started_at: datetime, counts: RunCounts, batch: BatchId | None = None
    ) -> None:
        """Append a run's per-source record counts to the audit table under the next run number."""
        audit = self.audit()
        run_metadata = {
            "run_no": audit.version() + 1,
            "run_timestamp": timestamp_ntz_literal(started_at),
        }
        rows = [
            {
                **run_metadata,
                "source_table": name,
                **{key: metrics[key] for key in _AUDIT_COUNT_COLUMNS},
            }
            for name, metrics in counts.items()
        ]
        audit.append(literal_rows(self.spark, rows), batch)

    def read_mark(self) -> datetime | None:
        """Return the high-water mark: the latest purchase timestamp loaded so far.

        Return None if it is missing or unreadable, which makes the next run a full load. That is
        always safe, because reloaded rows replace the existing ones.
        """
        return self._mark_record().get(_WATERMARK_FIELD)

    def advance_mark(
        self,
        purchase_time: datetime | None,
        started_at: datetime | None = None,
        counts: RunCounts | None = None,
    ) -> datetime | None:
        """Advance the high-water mark to ``purchase_time`` if that is later, and return the resulting value.

        The run's start time and record counts are stored with it for :meth:`audit_marked_run`.
        """
        watermark = self.read_mark()
        if purchase_time is None or (
            watermark is not None and watermark >= purchase_time
        ):
            return watermark
        record = {_WATERMARK_FIELD: purchase_time.isoformat(" ")}
        if started_at and counts:
            run_counts = {
                name: {key: metrics[key] for key in _AUDIT_COUNT_COLUMNS}
                for name, metrics in counts.items()
            }
            record |= {"started": started_at.isoformat(" "), "counts": run_counts}
        self.marks.write(self.marks.next_number(), record)
        return purchase_time

    def audit_marked_run(self) -> bool:
        """Audit the run that last advanced the high-water mark, if missing, and return whether it was added."""
        record = self._mark_record()
        batch_id = BatchId("mark", self.marks.last_number())
        needs_audit = "counts" in record and not self.audit().has_taken(batch_id)
        if needs_audit:
            self.record_run(
                datetime.fromisoformat(record["started"]), record["counts"], batch_id
            )
        return needs_audit

    def _mark_record(self) -> dict:
        version = self.marks.last_number()
        if version is None:
            return {}
        try:
            record = self.marks.read(version)
            return record | {
                _WATERMARK_FIELD: datetime.fromisoformat(
                    record[_WATERMARK_FIELD]
                ).replace(tzinfo=None)
            }
        except (KeyError, TypeError, ValueError, Py4JJavaError) as error:
            log.warning(
                "Ignoring the unreadable mark %s: %r",
                self.marks.entry(version).path,
                error,
            )
            return {}
