"""Read CSV exports, mapping columns by header name.

A source is ``<folder>/<name>.csv`` or a directory ``<folder>/<name>/`` of deliveries. A delivery is
one file, or a subdirectory of part files that share a header. Deliveries may differ in their columns
and column order. Only one header line per delivery is read up front; Spark reads the rest.
"""

import csv
import json
import logging
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.files import Location
from tillhouse.runtime import apply_job_settings, scanned_bytes
from tillhouse.sources.catalog import ARRIVAL_COLUMNS, SOURCES, Source, get_source
from tillhouse.sources.raw import (
    conform,
    union_source_reports,
    repartition_small_scan,
    union_all,
)

log = logging.getLogger(__name__)

# RFC 4180: a quote is escaped by doubling it, and backslashes and surrounding whitespace are literal.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "lineSep": "\n",
}

_URI_SCHEME = "^[^/]*/+"
# A generated row_id is the file's index in its delivery, followed by this many bits for the row position.
_POSITION_BITS = 40
_LARGE_FILE_BYTES = 1 << 30


class _Layout(NamedTuple):
    """The header and line ending that deliveries must share to be read in a single scan."""

    header: tuple[str, ...]
    line_end: str


@dataclass(frozen=True)
class CsvExports:
    """Reader and writer for the CSV exports in a directory.

    The ``batch_no`` and ``row_id`` columns define row order. If they are missing, deliveries are
    numbered in name order, and rows by file name and position within the file.

    Attributes:
        file_names: File or directory name overrides, keyed by source name.
        multi_line: Whether quoted values may contain line breaks. Spark then reads each file in one
            task, so disable it for very large files without multiline values.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    multi_line: bool = True

    def __post_init__(self) -> None:
        apply_job_settings(self.spark)
        for name in self.file_names:
            get_source(name)

    def read(self, name: str) -> DataFrame:
        """Read a source by name. Raise ``ValueError`` if the name is unknown."""
        return self.rows(get_source(name))

    def rows(self, source: Source) -> DataFrame:
        """Read the source's rows and conform them to its schema for validation.

        Raises:
            FileNotFoundError: If the source has no file with a header.
        """
        deliveries_by_layout = defaultdict(dict)
        for batch_no, delivery in enumerate(self._deliveries(source), start=1):
            if layout := _detect_layout(delivery):
                deliveries_by_layout[layout][batch_no] = delivery
        if not deliveries_by_layout:
            raise FileNotFoundError(
                f"No CSV file for source {source.name!r} in {self.folder}"
            )
        return union_all(
            conform(self._scan(layout, deliveries, source), source)
            for layout, deliveries in deliveries_by_layout.items()
        )

    def read_all(self, sources: Iterable[Source] = SOURCES) -> dict[Source, DataFrame]:
        """Read all available sources, skipping missing ones with a warning."""
        source_dfs = {}
        for source in sources:
            try:
                source_dfs[source] = self.rows(source)
            except FileNotFoundError as error:
                log.warning("Skipping %s: %s", source.name, error)
        return source_dfs

    def deliver(
        self,
        df: DataFrame,
        source: Source,
        delivery: str,
        compression: str | None = None,
    ) -> None:
        """Write ``df`` unchanged as a new delivery of a source, with optional ``compression`` such as ``gzip``."""
        df.write.options(**CSV_DIALECT).csv(
            f"{self.folder}/{source.name}/{delivery}", compression=compression
        )

    def _deliveries(self, source: Source) -> list[Location]:
        root = Location(self.spark, self.folder)
        name_override = self.file_names.get(source.name)
        deliveries = []
        for name in (
            [name_override] if name_override else [f"{source.name}.csv", source.name]
        ):
            if (root / name).is_folder():
                deliveries.extend((root / name).children())
            elif (root / name).exists():
                deliveries.append(root / name)
        return deliveries

    def _scan(
        self, layout: _Layout, deliveries: Mapping[int, Location], source: Source
    ) -> DataFrame:
        names = list(layout.header)
        has_ambiguous_header = len({name.lower() for name in names if name}) < len(
            names
        )
        if has_ambiguous_header:
            expected_names = source.schema.names
            names = [
                (
                    name
                    if name in expected_names and names.index(name) == index
                    else f"_unused_{index}"
                )
                for index, name in enumerate(names)
            ]
        # With enforceSchema off, a part file whose header differs fails instead of being misread.
        options = {
            **CSV_DIALECT,
            "multiLine": self.multi_line,
            "lineSep": layout.line_end,
            "enforceSchema": has_ambiguous_header,
            "recursiveFileLookup": True,
        }
        schema = StructType([StructField(name, StringType()) for name in names])
        paths = [delivery.pattern for delivery in deliveries.values()]
        df = scan = self.spark.read.schema(schema).options(**options).csv(paths)
        if self.multi_line and scanned_bytes(scan) > _LARGE_FILE_BYTES * len(
            scan.inputFiles()
        ):
            log.warning(
                "One task reads each large file of %s: split them, or switch multi_line off",
                source.name,
            )
        missing_cols = [
            name
            for name in ARRIVAL_COLUMNS
            if name in source.schema.names and name not in names
        ]
        if missing_cols:
            df = _add_arrival_columns(scan, deliveries, missing_cols)
        return repartition_small_scan(df, scan=scan) if self.multi_line else df


def _add_arrival_columns(
    scan: DataFrame, deliveries: Mapping[int, Location], missing_cols: list[str]
) -> DataFrame:
    """Generate missing ``batch_no`` or ``row_id`` columns. Values stay stable as later deliveries arrive."""
    split_window = Window.partitionBy("_file", "_start").orderBy("_read")
    # A split has no more rows than bytes, so adding the row number to its byte offset preserves split order.
    position = F.col("_start") + F.row_number().over(split_window)
    exprs = {
        "batch_no": F.col("_delivery"),
        "row_id": F.shiftleft("_part", _POSITION_BITS) + position,
    }
    metadata = {
        "_file": F.regexp_replace("_metadata.file_path", _URI_SCHEME, ""),
        "_start": F.col("_metadata.file_block_start"),
        "_read": F.monotonically_increasing_id(),
    }
    # Safe to broadcast: one row per file, no larger than Spark's own file listing.
    files_df = F.broadcast(_file_numbers(scan, deliveries))
    return (
        scan.withColumns(metadata)
        .join(files_df, "_file", "left")
        .withColumns({c: exprs[c] for c in missing_cols})
    )


def _file_numbers(scan: DataFrame, deliveries: Mapping[int, Location]) -> DataFrame:
    """Map each input file to its delivery number and its index within that delivery, in name order."""
    batch_nos = {
        re.sub(_URI_SCHEME, "", delivery.uri): batch_no
        for batch_no, delivery in deliveries.items()
    }
    files, part_counts = [], Counter()
    for file in sorted(re.sub(_URI_SCHEME, "", uri) for uri in scan.inputFiles()):
        batch_no = next(
            batch_nos[path]
            for path in (file, *map(str, PurePosixPath(file).parents))
            if path in batch_nos
        )
        files.append(
            {"_file": file, "_delivery": batch_no, "_part": part_counts[batch_no]}
        )
        part_counts[batch_no] += 1
    file_array = F.from_json(
        F.lit(json.dumps(files)),
        "array<struct<_file: string, _delivery: int, _part: long>>",
    )
    return scan.sparkSession.range(1, numPartitions=1).select(F.inline(file_array))


def _detect_layout(delivery: Location) -> _Layout | None:
    for file in delivery.children() if delivery.is_folder() else [delivery]:
        if line := file.first_line():
            header = tuple(next(csv.reader([line.removeprefix("\ufeff")])))
            line_end = "\r\n" if line.endswith("\r") else "\n"
            return _Layout(header, line_end)
    return None


def source_volumes(exports: CsvExports) -> DataFrame:
    """Count rows, missing values and characters per source, to check that a delivery is complete."""
    source_dfs = exports.read_all()
    if not source_dfs:
        raise FileNotFoundError(f"No CSV source in {exports.folder}")

    def compute_volume_metrics(source: Source) -> DataFrame:
        null_count = sum(F.isnull(name).cast("bigint") for name in source.columns)
        char_count = sum(
            F.zeroifnull(F.length(name)).cast("bigint") for name in source.columns
        )
        return source_dfs[source].agg(
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(null_count)).alias("missing_values"),
            F.zeroifnull(F.sum(char_count)).alias("characters"),
        )

    return union_source_reports(source_dfs, compute_volume_metrics)
