"""Replay archived exports through the CSV load, into a temporary warehouse.

A replay shows what production loads would store, reject and miss, without touching production.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

from tillhouse.plans.load import run_load
from tillhouse.runtime import scratch_folder, run_concurrently
from tillhouse.sources.archive import Archive
from tillhouse.sources.catalog import WAREHOUSE_SOURCES, Source
from tillhouse.sources.csv_exports import CsvExports
from tillhouse.storage.warehouse import Warehouse


def restore_exports(
    archive: Archive,
    exports: CsvExports,
    sources: Iterable[Source],
    batch_name: str = "restored",
) -> None:
    """Write the archived rows of each source, unchanged, as one CSV batch."""
    # Gzip is not splittable, but multiline CSV is read by one task per file anyway, so no parallelism is lost.
    compression = "gzip" if exports.multi_line else None
    write_jobs = (
        partial(
            exports.deliver, archive.delivered(source), source, batch_name, compression
        )
        for source in sources
    )
    run_concurrently(archive.spark, *write_jobs)


def stage_exports_incrementally(
    archive: Archive, cutoffs: Sequence[int] = ()
) -> Iterator[str]:
    """Stage archived exports in batches, yielding the folder path after each cutoff export and at the end.

    The staging folder is removed when the iteration ends.
    """
    with scratch_folder(archive.spark, "exports") as staging_dir:
        exports = CsvExports(archive.spark, staging_dir.path)
        for batch_index, (previous_cutoff, cutoff) in enumerate(
            pairwise([None, *cutoffs, None]), start=1
        ):
            batch = archive.after(previous_cutoff).up_to(cutoff)
            restore_exports(
                batch, exports, WAREHOUSE_SOURCES, f"delivery-{batch_index:05d}"
            )
            yield staging_dir.path


def replay_loads(archive: Archive, cutoffs: Sequence[int] = ()) -> Warehouse:
    """Run a load at each cutoff export and a final one on the whole archive, then return the warehouse."""
    warehouse = Warehouse.temporary(archive.spark)
    for source_dir in stage_exports_incrementally(archive, cutoffs):
        run_load(archive.spark, source_dir, warehouse.folder.path)
    return warehouse
