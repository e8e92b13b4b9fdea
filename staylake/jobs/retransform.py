"""Reapply the cleaning rules to the stored tables in place, without reading the source files.

This repairs tables that were written untyped or under older rules. Already typed values are preserved, so
the job is idempotent.
"""

from collections.abc import Sequence
from datetime import date

from staylake.datasets import DATASETS, Dataset
from staylake.jobs.concurrency import for_each_dataset
from staylake.operators.cleaning import reapply_cleaning, stamp
from staylake.sources.tables import BYTES_PER_COMMIT
from staylake.sources.warehouse import Warehouse


def retransform(
    warehouse: Warehouse,
    processed_date: date,
    datasets: Sequence[Dataset] = DATASETS,
    *,
    afresh: bool = False,
    bytes_per_commit: int = BYTES_PER_COMMIT,
) -> None:
    """Clean each table again without a shuffle. The rewrite is atomic per table, even if the job is interrupted.

    Args:
        afresh: do not resume an interrupted run with the same `processed_date`, e.g. after the cleaning rules change.
        bytes_per_commit: approximate amount of table data per write, which limits the work lost on failure.
    """
    job_id = "" if afresh else f"retransform {processed_date}"

    def rewrite_dataset(dataset: Dataset) -> None:
        table = warehouse.table(dataset.name)
        cleaned_df = stamp(
            reapply_cleaning(table.read(), dataset), dataset, processed_date
        )
        table.rewrite(cleaned_df, job=job_id, bytes_per_commit=bytes_per_commit)

    for_each_dataset(warehouse.spark, datasets, rewrite_dataset)
