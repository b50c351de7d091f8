"""Scan every table in a layer for PII columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from copaylake.operators.profile import compute_column_stats
from copaylake.operators.rows import create_empty_df, stack
from copaylake.privacy.columns import (
    PRESCRIBER_PII_COLUMN_NAMES,
    deidentify,
    find_pii_columns,
)
from copaylake.sources.concurrency import for_each_table
from copaylake.sources.schemas import FEED_SCHEMAS
from copaylake.sources.stores import FolderStore, Store

_REPORT_SCHEMA = (
    "table_name string, column_name string, row_cnt bigint, exposed_cnt bigint"
)


def scrub_pii_columns(
    source: Store,
    target: Store,
    extra_names: Sequence[str] = (),
    tables: Iterable[str] = FEED_SCHEMAS,
) -> DataFrame:
    """Write a de-identified copy of each table that has PII columns and return a report of those columns.

    ``exposed_cnt`` is the number of rows with a non-blank value in the column. The report contains no PII values.
    """

    def scrub_table(name: str) -> DataFrame | None:
        table = source.read(name)
        pii_columns = find_pii_columns(table, extra_names)
        if not pii_columns:
            return None
        if target.address(name) == source.address(name):
            raise ValueError(
                f"The cleaned copy would overwrite its own source, {source.address(name)}"
            )
        row_cnt = target.write(name, deidentify(table, name, extra_names)).count()

        def build_stats_sql(column: str, _: DataType) -> str:
            return f"bigint({row_cnt}) AS row_cnt, count_if(trim(string({column})) != '') AS exposed_cnt"

        return compute_column_stats(name, table, pii_columns, build_stats_sql)

    results = for_each_table(source.spark, tables, scrub_table).values()
    reports = [report for report in results if report is not None]
    return stack(reports) if reports else create_empty_df(source.spark, _REPORT_SCHEMA)


def phi_column_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop PII columns, including provider identifiers, from all feeds and report the dropped columns."""
    return scrub_pii_columns(
        FolderStore(spark, data_dir),
        FolderStore.at(spark, output_dir),
        PRESCRIBER_PII_COLUMN_NAMES,
    )
