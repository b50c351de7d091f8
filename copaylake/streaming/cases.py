"""Track the current status of each prior authorisation case."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from copaylake.silver.entities import case_states
from copaylake.sources.bucketed import BucketedTable
from copaylake.sources.schemas import FEED_SCHEMAS, PRIOR_AUTHS
from copaylake.streaming.job import StreamJob

_STATUS_COLS = [
    "pa_request_id",
    "transaction_id",
    "request_timestamp_utc",
    "decision_status",
    "decision_timestamp_utc",
]


class CaseStatus(StreamJob):
    """Tracks each case's latest decision, its first decision timestamp, and whether it was ever denied.

    Decisions are ordered by decision timestamp, so a late-arriving pending row never overrides one. Each
    micro-batch appends a partial aggregate of its own cases, without a state store and without reading
    the table. The batches are merged on read, within each bucket.
    """

    feeds = (PRIOR_AUTHS,)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = f"{FEED_SCHEMAS[PRIOR_AUTHS]}, first_decision_ts timestamp, ever_denied boolean"
        self._cases = BucketedTable(spark, self.path("cases"), schema, "pa_request_id")

    def sink(self, case_updates: DataFrame) -> DataStreamWriter:
        initial_state_cols = {
            "first_decision_ts": F.col("decision_timestamp_utc"),
            "ever_denied": F.col("decision_status").eqNullSafe("DENIED"),
        }
        return case_updates.withColumns(initial_state_cols).writeStream.foreachBatch(
            self.process
        )

    def process(self, case_updates: DataFrame, batch_id: int) -> None:
        self._cases.append(_merge_case_states(case_updates), batch_id)

    def result(self) -> DataFrame:
        return _merge_case_states(self._cases.read()).select(
            *_STATUS_COLS, "first_decision_ts", "ever_denied"
        )


def _merge_case_states(states: DataFrame) -> DataFrame:
    return case_states(
        states,
        first_decision_ts=F.min("first_decision_ts"),
        ever_denied=F.bool_or("ever_denied"),
    )


def stream_pa_case_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available case updates and return the current status of each case."""
    return CaseStatus(spark, output_dir).catch_up(data_dir)
