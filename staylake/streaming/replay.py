"""Replay the raw history through a new streaming job to simulate live ingestion."""

import math

from pyspark.sql import DataFrame

from staylake import storage
from staylake.operators.snapshots import split_into_snapshot_batches
from staylake.sources.raw_history import RawHistory
from staylake.streaming.stream import StreamingJob

_POLL_SECONDS = 0.05
_MIN_ROWS_PER_TASK = 20_000


def replay(
    job_class: type[StreamingJob],
    history: RawHistory,
    root: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Run a streaming job over the history in several micro-batches and return its result.

    The job is stopped after its first batch and resumed from its checkpoint, so that recovery bugs surface
    early. The history is read in place if it has at least one file per batch. Otherwise, or if the job requires
    ordered snapshots, the columns that it reads are copied to its input directory.
    """
    raw_df = history.raw(job_class.dataset)
    read_in_place = (
        len(raw_df.inputFiles()) >= num_batches and not job_class.needs_order
    )
    job = job_class(
        raw_df.sparkSession,
        root,
        history.path(job_class.dataset) if read_in_place else None,
    )
    if storage.exists(job.spark, job.folder):
        raise FileExistsError(
            f"The stream in {job.folder} has run before. A replay would repeat rows."
        )

    if job_class.needs_order:
        for batch_df in split_into_snapshot_batches(raw_df, num_batches):
            batch_df.select(*job.columns).write.parquet(job.inbox, mode="append")
            job.catch_up()
        return job.result()

    if not read_in_place:
        _write_input_files(raw_df.select(*job.columns), job.inbox, num_batches)
    input_files = job.spark.read.schema(raw_df.schema).parquet(job.inbox).inputFiles()
    files_per_batch = math.ceil(len(input_files) / num_batches)
    _run_first_batch(job, files_per_batch)
    job.catch_up(files_per_batch)
    return job.result()


def _write_input_files(df: DataFrame, input_dir: str, num_batches: int) -> None:
    """Write the rows without a shuffle, split into enough files for each batch to use all cores."""
    rows_per_batch = math.ceil(df.count() / num_batches)
    num_tasks = min(
        rows_per_batch // _MIN_ROWS_PER_TASK + 1,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    df.write.option("maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)).parquet(
        input_dir
    )


def _run_first_batch(job: StreamingJob, files_per_batch: int) -> None:
    query = job.start(every="1 day", max_files_per_batch=files_per_batch)
    try:
        while query.lastProgress is None and not query.awaitTermination(_POLL_SECONDS):
            pass
    finally:
        query.stop()
