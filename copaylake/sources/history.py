"""Plain Parquet tables partitioned by UTC day, so each batch reads and writes only the affected partitions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.operators.joins import null_safe_join
from copaylake.operators.rows import conform_to_schema, create_empty_df
from copaylake.session import default_settings
from copaylake.sources import filesystem

# Day partition values, such as 2025-01-31.
Days = Collection[str]

_UNDATED_PARTITION = "undated"
# For small batches that span many partitions: write with all cores and avoid one listing task per folder.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


@dataclass(frozen=True)
class _DatePartitionedTable:
    """A table with the given ``schema``, partitioned by the date expression ``day``."""

    spark: SparkSession
    path: str
    schema: str
    day: Column

    def days(self) -> set[str]:
        """Return the existing day partition values."""
        return {
            filesystem.base_name(folder).removeprefix("day=")
            for folder in self._folders(None)
        }

    def _folders(self, days: Days | None, suffix: str = "") -> list[str]:
        day_pattern = "*" if days is None else f"{{{','.join(days)}}}"
        return filesystem.glob(self.spark, self.path, f"day={day_pattern}{suffix}")

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        with default_settings(self.spark, _SMALL_PARTITION_SETTINGS):
            return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, df: DataFrame, **partition_values: str) -> None:
        """Overwrite the partitions present in ``df``. Rebalancing writes one file per small day and splits large days."""
        rebalanced_df = (
            conform_to_schema(df, self.schema)
            .withColumn("day", day_partition_value(self.day))
            .hint("rebalance", "day")
        )
        writer = rebalanced_df.select(
            "*", *(F.lit(value).alias(name) for name, value in partition_values.items())
        ).write
        with default_settings(df.sparkSession, _SMALL_PARTITION_SETTINGS):
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, "overwrite", ["day", *partition_values]
            )


class DailyTable(_DatePartitionedTable):
    """A table whose day partitions are recomputed from a :class:`HistoryTable`, so failed writes are safe to retry."""

    def read(self, days: Days | None = None) -> DataFrame:
        return self._read(self._folders(days))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the day partitions present in ``df``."""
        self._write(df)

    def clear(self, days: Days) -> None:
        """Truncate the given day partitions, skipping any that don't exist."""
        for folder in self._folders(days):
            create_empty_df(self.spark, self.schema).write.parquet(
                folder, mode="overwrite"
            )


class HistoryTable(_DatePartitionedTable):
    """The rows a job has ingested, partitioned by day and batch ID.

    Writes are idempotent: a retried or accidentally rerun batch overwrites only its own partitions.
    """

    def read(
        self, days: Days | None = None, without: str | int | None = None
    ) -> DataFrame:
        """Read the given days (all by default), excluding the batch with ID ``without``."""
        excluded_partition = (
            None if without is None else f"batch={_batch_partition_value(without)}"
        )
        return self._read(
            [
                path
                for path in self._folders(days, "/batch=*")
                if filesystem.base_name(path) != excluded_partition
            ]
        )

    def append(self, df: DataFrame, batch_id: str | int) -> None:
        self._write(df, batch=_batch_partition_value(batch_id))

    def append_unseen(
        self, df: DataFrame, batch_id: str | int, identity: Sequence[str]
    ) -> DataFrame:
        """Append the distinct rows whose ``identity`` key isn't in an earlier batch, and read them back.

        Duplicates have the same timestamp as the original, so only the batch's day partitions are scanned.
        """
        days = collect_days(df, self.day)
        existing_keys = self.read(days, without=batch_id).select(*identity)
        # This join order avoids shuffling the stored partitions when the batch is small enough to broadcast.
        duplicate_keys = null_safe_join(
            existing_keys, df.select(*identity).distinct(), identity, "semi"
        )
        self.append(
            null_safe_join(df.distinct(), duplicate_keys, identity, "anti"), batch_id
        )
        return self._read(
            self._folders(days, f"/batch={_batch_partition_value(batch_id)}")
        )


def collect_days(
    df: DataFrame, start_date: Column, end_date: Column | None = None
) -> set[str]:
    """Collect the distinct day partition values for ``start_date``, or for each range through ``end_date``.

    The result size is bounded by the number of calendar days.
    """
    day = (
        start_date
        if end_date is None
        else F.explode_outer(F.sequence(start_date, end_date))
    )
    days_df = df.select(day.alias("day")).distinct()
    return {
        value
        for (value,) in days_df.select(day_partition_value(F.col("day"))).collect()
    }


def expand_days(days: Days, before: int, after: int) -> set[str]:
    """Expand each day to include the preceding ``before`` days and the following ``after`` days."""
    offsets = [timedelta(days=offset) for offset in range(-before, after + 1)]
    dates = [
        date.fromisoformat(day) for day in days if str(date.min) <= day <= str(date.max)
    ]
    return {
        *days,
        *(
            str(day + offset)
            for day in dates
            for offset in offsets
            if date.min - day <= offset <= date.max - day
        ),
    }


def day_partition_value(day: Column) -> Column:
    return F.coalesce(day.cast("string"), F.lit(_UNDATED_PARTITION))


def _batch_partition_value(batch_id: str | int) -> str:
    """Encode the batch ID using only characters that Spark doesn't escape in partition paths."""
    return quote(str(batch_id), safe="").replace("%", "+")
