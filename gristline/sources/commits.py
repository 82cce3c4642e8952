"""Atomic commits to output directories, so that jobs are safe to rerun.

Each write goes to its own subdirectory and becomes visible only once its commit marker exists, so readers never
see partial output from a failed run. An overwrite commits a new full snapshot: nothing is deleted, and earlier
versions remain until they are removed manually. Only one job may write to a directory at a time.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from gristline.sources.storage import create_marker, glob_paths

COMMIT_MARKER = "_COMMITTED"


class CheckpointMismatchError(RuntimeError):
    """A stream tried to write into a folder that was filled under another checkpoint."""


class Batch(NamedTuple):
    """A micro-batch identifier: the stream ID from the checkpoint, and the batch number."""

    stream: str
    number: int


class Commit(NamedTuple):
    """A completed write: either a full snapshot or an incremental append."""

    number: int
    is_full: bool
    stream: str
    path: str


@dataclass(frozen=True)
class CommitFolder:
    """A directory of numbered commits, such as `000000003-part-9f2c61d0`. Streams append their ID to that name."""

    spark: SparkSession
    root: str

    def current(self) -> list[Commit]:
        """Return the latest full snapshot and the incremental commits after it, oldest first."""
        commits: list[Commit] = []
        for marker in glob_paths(
            self.spark, f"{self.root}/*-{{full,part}}-*/{COMMIT_MARKER}"
        ):
            path = marker.removesuffix(f"/{COMMIT_MARKER}")
            number, commit_type, _, *stream_id_parts = path.rpartition("/")[2].split(
                "-"
            )
            if commit_type == "full":
                commits.clear()
            commits.append(
                Commit(
                    int(number), commit_type == "full", "-".join(stream_id_parts), path
                )
            )
        return commits

    def commit(
        self, write: Callable[[str], None], is_full: bool, batch: Batch | None = None
    ) -> None:
        """Call `write` with a new subdirectory, then mark it as committed.

        Streams pass their `batch`, which is skipped if already committed. Batch numbers restart under a new checkpoint,
        so a batch whose stream ID differs from the last commit's raises `CheckpointMismatchError` instead.
        """
        commits = self.current()
        next_number = commits[-1].number + 1 if commits else 0
        stream_id, number = batch or ("", next_number)
        if batch and commits and commits[-1].stream != stream_id:
            raise CheckpointMismatchError(
                f"{self.root} was written under another checkpoint. Use that one, or a new target."
            )
        if number >= next_number:
            name = f"{number:09d}-{'full' if is_full else 'part'}-{uuid.uuid4().hex[:8]}-{stream_id}".rstrip(
                "-"
            )
            write(f"{self.root}/{name}")
            create_marker(self.spark, f"{self.root}/{name}/{COMMIT_MARKER}")
