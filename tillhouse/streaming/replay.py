"""Replay of historical data through a streaming job, one slice at a time.

Used to backfill a new job: it processes the history in several batches and is
stopped and resumed between them, as it would be when run on a schedule.
"""

from collections.abc import Callable
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans.scratch import checkpoint
from tillhouse.session import session_setting
from tillhouse.sources.folders import Folder
from tillhouse.sources.inputs import fingerprint, stored_bytes

BATCH_BYTES_KEY = "spark.tillhouse.stream.batchBytes"
_DEFAULT_BATCH_BYTES = 2**38

_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8


class HistoryChangedError(ValueError):
    """Raised when the source is inconsistent with the data already staged for a stream."""


class Feed:
    """A table range-partitioned on ``arrival_col`` into slices, which are moved to an inbox directory in order.

    There are at least ``slices`` slices, and enough to keep each near ``spark.tillhouse.stream.batchBytes``.
    Rows with the same ``arrival_col`` value are delivered together.

    A later run at the same ``location`` resumes the feed and appends any new source rows.
    It raises :class:`HistoryChangedError` if a source row was deleted or updated or, with ``whole_groups``,
    if a new row has an ``arrival_col`` value that was already staged.
    """

    def __init__(
        self,
        df: DataFrame,
        arrival_col: str,
        location: str,
        slices: int = 3,
        *,
        whole_groups: bool = False,
    ):
        self._rows, self._arrival = df, arrival_col
        self._root = Folder(df.sparkSession, location)
        self._waiting, self.inbox = (self._root / "waiting").create(), (
            self._root / "inbox"
        ).create()
        estimated_batches = stored_bytes(df) / int(
            df.sparkSession.conf.get(BATCH_BYTES_KEY, str(_DEFAULT_BATCH_BYTES))
        )
        if not self.slices:
            self._cut(df, max(slices, ceil(estimated_batches)))
        elif fingerprint(staged_df := self._fed()) != fingerprint(df):
            new_df = self._gained(staged_df, whole_groups)
            self._cut(
                new_df, max(1, ceil(estimated_batches * new_df.count() / df.count()))
            )

    @property
    def slices(self) -> int:
        return max(map(int, self._waiting.names()), default=0)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the inbox directory."""
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.option("recursiveFileLookup", True).parquet(self.inbox.path)

    def is_waiting(self, slice_id: int) -> bool:
        """Return whether the slice exists and has not been moved to the inbox yet."""
        return (
            slice_id < self.slices and not (self.inbox / f"slice-{slice_id}").exists()
        )

    def land(self, slice_id: int) -> None:
        """Move a slice to the inbox if it is pending, making it visible to the stream."""
        if not self.is_waiting(slice_id):
            return
        range_end = min(
            end for end in map(int, self._waiting.names()) if end > slice_id
        )
        source = self._waiting / f"{range_end}/slice={slice_id}"
        target = self.inbox / f"slice-{slice_id}"
        if source.exists():
            source.rename(target)
        else:
            # An empty file still triggers a batch, so the job creates its tables even without input.
            self._write_whole(self._rows.limit(0), target)

    def _fed(self) -> DataFrame:
        reader = self._rows.sparkSession.read.schema(self._rows.schema)
        return reader.option("recursiveFileLookup", True).parquet(
            self.inbox.path, self._waiting.path
        )

    def _gained(self, staged_df: DataFrame, whole_groups: bool) -> DataFrame:
        new_df = checkpoint(self._rows.exceptAll(staged_df))
        if staged_df.count() + new_df.count() != self._rows.count():
            raise HistoryChangedError(
                f"rows that {self._root.path} has taken in are gone from its input"
            )
        if (
            whole_groups
            and not new_df.select(self._arrival)
            .intersect(staged_df.select(self._arrival))
            .isEmpty()
        ):
            raise HistoryChangedError(
                f"new rows continue a {self._arrival} that {self._root.path} has taken in"
            )
        return new_df

    def _cut(self, df: DataFrame, num_slices: int) -> None:
        """Stage ``df`` as ``num_slices`` additional slices, in a directory named after the new total slice count."""
        first_id = self.slices
        arrival = F.col(self._arrival)
        probabilities = [i / num_slices for i in range(1, num_slices)]
        bounds = (
            df.approxQuantile(self._arrival, probabilities, 0.03 / num_slices)
            if probabilities
            else []
        )
        offset = F.size(
            F.filter(F.lit(bounds).cast("array<double>"), lambda bound: arrival > bound)
        )
        self._write_whole(
            df.withColumn("slice", first_id + offset),
            self._waiting / str(first_id + num_slices),
            "slice",
        )

    def _write_whole(self, df: DataFrame, target: Folder, *partition_by: str) -> None:
        temp_dir = self._root / f"draft-{uuid4().hex}"
        # Concurrent writers keep a file open per slice, so tasks avoid sorting and spilling their rows.
        with session_setting(df.sparkSession, _MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES):
            df.write.partitionBy(*partition_by).parquet(temp_dir.path)
        temp_dir.rename(target)


def replay(start_job: Callable[..., StreamingQuery], *feeds: Feed) -> None:
    """Run a job until its feeds are fully consumed. ``start_job`` receives one stream per feed."""
    slice_ids = range(max(feed.slices for feed in feeds))
    # Run the job once even if no slices are pending, to finish any interrupted batch.
    for slice_id in [
        slice_id
        for slice_id in slice_ids
        if any(feed.is_waiting(slice_id) for feed in feeds)
    ] or [0]:
        for feed in feeds:
            feed.land(slice_id)
        start_job(*[feed.stream() for feed in feeds]).awaitTermination()
