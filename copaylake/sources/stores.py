"""Stores for the named tables of a data lake layer, backed by folders or a catalog schema."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from copaylake.operators.rows import create_empty_df
from copaylake.sources import filesystem
from copaylake.sources.concurrency import for_each_table
from copaylake.sources.schemas import FEED_SCHEMAS
from copaylake.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

_BUCKET_KEY = "transaction_id"


@dataclass(frozen=True)
class Store(ABC):
    """Base class for reading and overwriting tables by name."""

    spark: SparkSession

    @abstractmethod
    def address(self, name: str) -> str:
        """Return the path or qualified name the table is written to."""

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the table with all of its stored columns."""

    @abstractmethod
    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""

    def read_optional(self, name: str, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it doesn't exist."""
        if self.exists(name):
            return self.read(name)
        log.warning("%s is missing and counts as empty", self.address(name))
        return create_empty_df(self.spark, schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite multiple tables concurrently."""
        return for_each_table(
            self.spark, tables, lambda name: self.write(name, tables[name])
        )


@dataclass(frozen=True)
class FolderStore(Store):
    """Parquet tables at ``root/<name>``. Reads fall back to exports at ``root/<name>.parquet``."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "FolderStore":
        """Return the store at ``root`` if given, otherwise a temporary store deleted on application exit."""
        return cls(spark, root or create_scratch_folder(spark, "tables"))

    def address(self, name: str) -> str:
        return filesystem.join(self.root, name)

    def locate(self, name: str) -> str:
        """Resolve the path to read the table from."""
        table_path = self.address(name)
        export_path = f"{table_path}.parquet"
        if not filesystem.exists(self.spark, table_path) and filesystem.exists(
            self.spark, export_path
        ):
            return export_path
        return table_path

    def exists(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.locate(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.locate(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(self.address(name), mode="overwrite")
        log.info("Wrote %s", self.address(name))
        return self.spark.read.schema(df.schema).parquet(self.address(name))


@dataclass(frozen=True)
class CatalogStore(Store):
    """Tables in a single catalog schema, specified as ``schema`` or ``catalog.schema``.

    ``table_format`` is any data source available to the session, such as parquet, orc or delta. If
    ``location`` is set, tables are created under it as external tables; otherwise they are managed tables.

    If ``buckets`` is set, tables with a ``transaction_id`` column are bucketed by it, so later joins and
    aggregations on that key avoid a shuffle. Buckets can't be split, so this is unsuitable for skewed keys.
    """

    schema: str
    table_format: str = "parquet"
    location: str | None = None
    buckets: int | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, schema: str | None, table_format: str = "parquet"
    ) -> "CatalogStore":
        """Return the store for ``schema``, defaulting to a new schema whose files are deleted on application exit."""
        if schema:
            return cls(spark, schema, table_format)
        return cls(
            spark,
            f"scratch_{uuid.uuid4().hex}",
            table_format,
            create_scratch_folder(spark, "schema"),
        )

    def address(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.address(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.address(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self._create_schema()
        options = (
            {"path": filesystem.join(self.location, name)} if self.location else {}
        )
        writer = df.write
        if self.buckets and _BUCKET_KEY in df.columns:
            # Repartition by the bucket key; otherwise every task would write a file to every bucket.
            writer = df.repartition(self.buckets, _BUCKET_KEY).write.bucketBy(
                self.buckets, _BUCKET_KEY
            )
        writer.saveAsTable(
            self.address(name), self.table_format, "overwrite", **options
        )
        log.info("Wrote %s", self.address(name))
        return self.read(name)

    def register(self, name: str, path: str) -> None:
        """Register existing Parquet files as an external table without copying them."""
        self._create_schema()
        self.spark.catalog.createTable(self.address(name), path, "parquet")

    def _create_schema(self) -> None:
        statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema)"
        if self.location:
            statement += " LOCATION :location"
        self.spark.sql(
            statement, args={"schema": self.schema, "location": self.location}
        )


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed from a Bronze folder, using its declared schema to avoid a schema inference job."""
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(
        FolderStore(spark, data_dir).locate(feed)
    )


def read_feeds(spark: SparkSession, data_dir: str, *feeds: str) -> list[DataFrame]:
    return [read_feed(spark, data_dir, feed) for feed in feeds]


def publish(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    """Overwrite the table ``name`` in ``output_dir``, or in a scratch folder, and read it back."""
    return FolderStore.at(df.sparkSession, output_dir).write(name, df)
