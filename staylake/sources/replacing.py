"""Crash-safe directory replacement: a failure at any point leaves either the old or the new data readable."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from staylake import storage

_RUN_MARKER = f"_written-by-{uuid.uuid4().hex}"


class ReplaceableFolder:
    """The directory `name` under a root. New data is staged under `versions/` and then renamed into place.

    Data written by a previous run is never deleted: it stays under `versions/` until its owner prunes it.
    Only one job may write to a directory at a time.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._spark = spark
        self._versions = f"{root}/versions/{name}"
        self.path = f"{root}/{name}"

    @contextmanager
    def replacement(
        self, steps: Sequence[Callable[[str], None]] = (), job: str = ""
    ) -> Iterator[str]:
        """Yield a staging path that replaces the directory if the block succeeds and is discarded otherwise.

        Before the block runs, each of the `steps` writes additional data to its own path. Completed steps are
        checkpointed, so after a crash the next replacement with the same `job` name reuses their output.
        """
        self.recover()
        checkpoint_dir = f"{self._versions}/steps-{job or uuid.uuid4().hex}"
        resumed = bool(steps) and storage.exists(self._spark, checkpoint_dir)
        outputs = [
            self._run_once(step, f"{checkpoint_dir}/{index}")
            for index, step in enumerate(steps)
        ]
        version = uuid.uuid4().hex
        staging_path, backup_path = self._paths_of(version)
        try:
            yield staging_path
        except Exception:
            storage.remove(self._spark, staging_path)
            raise
        for marker_path, output_path in outputs:
            storage.write_text(self._spark, marker_path, "")
            storage.move_into(self._spark, output_path, staging_path)
        if not resumed:
            storage.write_text(self._spark, f"{staging_path}/{_RUN_MARKER}", "")
            if steps:
                storage.remove(self._spark, checkpoint_dir)
        if storage.exists(self._spark, self.path):
            storage.write_text(self._spark, f"{self._versions}/last_replaced", version)
            storage.rename(self._spark, self.path, backup_path)
        storage.rename(self._spark, staging_path, self.path)
        if storage.exists(self._spark, f"{backup_path}/{_RUN_MARKER}"):
            storage.remove(self._spark, backup_path)

    def readable_path(self) -> str:
        """Return the directory's path, or its backup path after a crash between the two renames."""
        pointer_path = f"{self._versions}/last_replaced"
        if storage.exists(self._spark, self.path) or not storage.exists(
            self._spark, pointer_path
        ):
            return self.path
        version = storage.read_text(self._spark, pointer_path)
        staging_path, backup_path = self._paths_of(version)
        return (
            backup_path
            if storage.exists(self._spark, staging_path)
            and storage.exists(self._spark, backup_path)
            else self.path
        )

    def recover(self) -> None:
        """Restore the backup after a crash between the two renames."""
        if (data_path := self.readable_path()) != self.path:
            storage.rename(self._spark, data_path, self.path)

    def _run_once(self, step: Callable[[str], None], step_dir: str) -> tuple[str, str]:
        """Run a step if incomplete and return its marker and output paths. The marker names the successful attempt."""
        marker_path = f"{step_dir}/finished"
        attempt_id = storage.exists(self._spark, marker_path) and storage.read_text(
            self._spark, marker_path
        )
        if not (attempt_id and storage.exists(self._spark, f"{step_dir}/{attempt_id}")):
            attempt_id = uuid.uuid4().hex
            step(f"{step_dir}/{attempt_id}")
            storage.write_text(self._spark, marker_path, attempt_id)
        return marker_path, f"{step_dir}/{attempt_id}"

    def _paths_of(self, version: str) -> tuple[str, str]:
        return (
            f"{self._versions}/draft-{version}",
            f"{self._versions}/replaced-{version}",
        )
