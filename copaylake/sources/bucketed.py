"""An append-only Spark table bucketed by key, for results that can't be partitioned by date."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.operators.rows import conform_to_schema, create_empty_df
from copaylake.sources import filesystem

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class BucketedTable:
    """Parquet files at ``path/buckets=N/batch=M``, which Spark groups and joins by ``key`` without a shuffle.

    A batch becomes visible only once its commit marker is written, so an interrupted write leaves the
    table unchanged. N is the value of ``spark.sql.shuffle.partitions`` when the first batch is written.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str

    def read(self, batch_ids: range | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = range(self._batch_count()) if batch_ids is None else batch_ids
        if not batch_ids:
            return create_empty_df(self.spark, self.schema)
        table_name, _ = self._declare()
        self.spark.catalog.recoverPartitions(table_name)
        return (
            self.spark.table(table_name)
            .filter(F.col("batch").between(batch_ids[0], batch_ids[-1]))
            .drop("batch")
        )

    def look_up(self, keys_df: DataFrame, batch_ids: range | None = None) -> DataFrame:
        """Return the stored rows whose key appears in ``keys_df``. Only the lookup keys are shuffled."""
        return self.read(batch_ids).join(
            keys_df.select(self.key).distinct(), self.key, "semi"
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch without reading existing data. Streams pass ``batch_id`` so that replays are no-ops."""
        next_batch_id = self._batch_count()
        if batch_id is not None and batch_id < next_batch_id:
            return
        batch_id = next_batch_id if batch_id is None else batch_id
        table_name, num_buckets = self._declare()
        # Repartition by the bucket key; otherwise every task would write a file to every bucket.
        repartitioned_df = conform_to_schema(df, self.schema).repartition(
            num_buckets, self.key
        )
        df.sparkSession.sql(
            f"INSERT OVERWRITE {table_name} PARTITION (batch = {batch_id}) SELECT * FROM {{rows}}",
            rows=repartitioned_df,
        )
        filesystem.touch(
            self.spark,
            filesystem.join(
                self.path, f"buckets={num_buckets}", f"batch={batch_id}", _COMMIT_MARKER
            ),
        )

    def _batch_count(self) -> int:
        markers = filesystem.glob(
            self.spark, self.path, f"buckets=*/batch=*/{_COMMIT_MARKER}"
        )
        return max(
            (
                _parse_partition_value(marker.removesuffix(_COMMIT_MARKER)) + 1
                for marker in markers
            ),
            default=0,
        )

    def _declare(self) -> tuple[str, int]:
        """Register the table if needed and return its name and bucket count. Bucketing requires a catalog entry."""
        folders = filesystem.glob(self.spark, self.path, "buckets=*")
        num_buckets = (
            _parse_partition_value(folders[0])
            if folders
            else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        location = filesystem.qualify_path(
            self.spark, filesystem.join(self.path, f"buckets={num_buckets}")
        )
        table_name = f"copaylake_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({self.schema}, batch bigint) USING parquet PARTITIONED BY (batch)
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {num_buckets} BUCKETS LOCATION :location""",
            args={"location": location},
        )
        return table_name, num_buckets


def _parse_partition_value(folder: str) -> int:
    return int(filesystem.base_name(folder).partition("=")[2])
