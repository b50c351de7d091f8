"""Incremental aggregation across micro-batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from copaylake.operators.rows import create_empty_df
from copaylake.sources.history import DailyTable, HistoryTable, collect_days
from copaylake.sources.scratch import materialize, short_lived_scratch


class DailyTotals:
    """Per-group totals, transformed by ``finalize`` and stored at ``path``. ``group_schema`` and ``sums`` are DDL.

    Each batch's increments are stored at ``path_increments``, where late rows appear as corrections.
    The affected partitions are then recomputed, so replaying a batch is idempotent. A day has few groups
    regardless of feed size, so both tables are partitioned by the first day of the month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_schema: str,
        sums: str,
        date_col: Column,
        finalize: Callable[[DataFrame], DataFrame],
    ):
        self._groups = StructType.fromDDL(group_schema).names
        self._sums = StructType.fromDDL(sums).names
        self._present = finalize
        month = F.trunc(date_col, "month")
        self._increments = HistoryTable(
            spark, f"{path}_increments", f"{group_schema}, {sums}", month
        )
        empty_output = finalize(create_empty_df(spark, self._increments.schema))
        self._totals = DailyTable(
            spark, path, ", ".join(map(" ".join, empty_output.dtypes)), month
        )

    @short_lived_scratch()
    def add(self, increments: DataFrame, batch_id: int) -> None:
        increments = materialize(increments, "increments")
        self._increments.append(increments, batch_id)
        affected_increments = self._increments.read(
            collect_days(increments, self._totals.day)
        )
        totals = affected_increments.groupBy(self._groups).agg(
            *(F.sum(name).alias(name) for name in self._sums)
        )
        self._totals.overwrite(self._present(totals))

    def read(self) -> DataFrame:
        return self._totals.read()
