"""Shared streaming job logic: reading input folders, checkpointing, and starting or resuming queries."""

import logging
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from copaylake.sources import filesystem
from copaylake.sources.schemas import FEED_SCHEMAS
from copaylake.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

# Maximum bytes per feed in each micro-batch when processing a backlog.
BATCH_BYTES = 2**36


def read_feed_stream(
    spark: SparkSession, inbox: str, feed: str, **source_options: str | int
) -> DataFrame:
    """Stream Parquet files from ``inbox/<feed>`` or ``inbox/<feed>.parquet`` using the feed's declared schema."""
    if not filesystem.exists(spark, inbox):
        raise FileNotFoundError(f"The inbox {inbox} doesn't exist")
    feed_pattern = f"{{{feed},{feed}.parquet}}"
    if not filesystem.glob(spark, inbox, feed_pattern):
        log.warning("Nothing of %s has arrived in %s yet", feed, inbox)
    # By default, Spark ignores files last modified more than a week before the newest file.
    source_options.setdefault("maxFileAge", "36500d")
    if "maxFilesPerTrigger" not in source_options:
        source_options.setdefault("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).options(**source_options)
    return reader.parquet(filesystem.join(filesystem.escape_glob(inbox), feed_pattern))


class StreamJob(ABC):
    """Base class for jobs that stream ``feeds`` from an input folder into an output table.

    The checkpoint and all tables are stored in ``folder`` and must be kept together. Starting a job on a
    previously used folder resumes it without losing or duplicating rows. If no folder is given, the job
    uses a scratch folder that is deleted on application exit.
    """

    feeds: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, "stream")

    @abstractmethod
    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer from the input streams, one per feed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self, inbox: str, every: str | None = None, **source_options: str | int
    ) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as ``"1 minute"``.

        If no interval is given, the query processes all available data and stops.
        ``source_options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
        """
        streams = [
            read_feed_stream(self.spark, inbox, feed, **source_options)
            for feed in self.feeds
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.sink(*streams)
            .trigger(**trigger)
            .start(checkpointLocation=self.path("checkpoint"))
        )

    def catch_up(self, inbox: str, **source_options: str | int) -> DataFrame:
        """Process all available data, then stop and return the output table."""
        self.start(inbox, **source_options).awaitTermination()
        return self.result()

    def path(self, name: str) -> str:
        return filesystem.join(self.folder, name)
