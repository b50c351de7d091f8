"""Price check sessionization: groups the requests made for one member during one visit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from copaylake.functions.flags import null_as_false, not_null
from copaylake.functions.times import add_seconds, time_bucket, utc_date
from copaylake.operators.joins import skew_join
from copaylake.silver.entities import request_time
from copaylake.sources.history import (
    DailyTable,
    Days,
    HistoryTable,
    day_partition_value,
    collect_days,
    expand_days,
)
from copaylake.sources.schemas import REQUESTS
from copaylake.sources.scratch import materialize, short_lived_scratch
from copaylake.streaming.job import StreamJob

# An inactivity gap longer than this starts a new session.
GAP_SECONDS = 30 * 60

_CHECKS_SCHEMA = (
    "member_sk bigint, time timestamp, transaction_id string, pharmacy_sk bigint"
)
_SESSIONS_SCHEMA = """
    member_sk bigint, session_start timestamp, session_end timestamp, txn_cnt bigint, pharmacy_cnt bigint"""


def sessionize(checks: DataFrame) -> DataFrame:
    """Return each member's sessions with distinct transaction and pharmacy counts.

    A session boundary cannot fall inside a time bucket as long as the inactivity gap. Sessions are
    therefore built by merging buckets, of which even the busiest member has at most 48 per day.
    """
    bucketed_checks = checks.withColumn("slot", time_bucket("time", GAP_SECONDS))
    member_window = Window.partitionBy("member_sk").orderBy("slot")
    continues_session = null_as_false(
        F.col("first") <= add_seconds(F.lag("last").over(member_window), GAP_SECONDS)
    )
    session_starts = (
        bucketed_checks.groupBy("member_sk", "slot")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .withColumn("opening", F.when(~continues_session, F.col("first")))
        .select(
            "member_sk",
            "slot",
            F.max("opening").over(member_window).alias("session_start"),
        )
    )
    return (
        skew_join(bucketed_checks, session_starts, ["member_sk", "slot"])
        .groupBy("member_sk", "session_start")
        .agg(
            F.max("time").alias("session_end"),
            F.count_distinct("transaction_id").alias("txn_cnt"),
            F.count_distinct("pharmacy_sk").alias("pharmacy_cnt"),
        )
    )


class PriceCheckSessions(StreamJob):
    """Maintains sessions for all members. A late request may extend a session or merge two.

    Sessions are partitioned by start date. Each micro-batch recomputes sessions for its own and
    neighbouring days, and widens that range only if a session extends beyond it.
    """

    feeds = (REQUESTS,)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._checks = HistoryTable(
            spark, self.path("checks"), _CHECKS_SCHEMA, utc_date("time")
        )
        self._sessions = DailyTable(
            spark, self.path("sessions"), _SESSIONS_SCHEMA, utc_date("session_start")
        )

    def sink(self, requests: DataFrame) -> DataStreamWriter:
        required_cols = ["member_sk", "time", "transaction_id"]
        checks = requests.withColumn("time", request_time(requests)).select(
            *required_cols, "pharmacy_sk"
        )
        return checks.filter(not_null(*required_cols)).writeStream.foreachBatch(
            self.process
        )

    @short_lived_scratch()
    def process(self, checks: DataFrame, batch_id: int) -> None:
        self._checks.append(checks.distinct(), batch_id)
        sessions, recomputed_days = self._reform(
            collect_days(checks, *_session_date_bounds("time", "time"))
        )
        self._sessions.overwrite(sessions)
        # A partition becomes empty if its only session merges with one from the previous day.
        self._sessions.clear(
            recomputed_days - collect_days(sessions, self._sessions.day)
        )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _reform(
        self, affected_days: Days, margin_days: int = 2
    ) -> tuple[DataFrame, set[str]]:
        """Recompute each day on which a session overlapping ``affected_days`` can start. Return (sessions, days)."""
        scanned_days = expand_days(affected_days, before=margin_days, after=margin_days)
        sessions = materialize(sessionize(self._checks.read(scanned_days)), "sessions")
        start_date = utc_date("session_start")
        end_date = utc_date("session_end")
        overlapping = sessions.filter(
            F.exists(
                F.sequence(start_date, end_date),
                lambda day: day_partition_value(day).isin(*affected_days),
            )
        )
        recomputed_days = {*affected_days, *collect_days(overlapping, start_date)}
        sessions = sessions.filter(
            day_partition_value(start_date).isin(recomputed_days)
        )
        if (
            collect_days(
                sessions, *_session_date_bounds("session_start", "session_end")
            )
            & self._checks.days()
            <= scanned_days
        ):
            return sessions, recomputed_days
        return self._reform(affected_days, 2 * margin_days)


def _session_date_bounds(start_col: str, end_col: str) -> tuple[Column, Column]:
    """Return the first and last UTC dates of a time range padded by the inactivity gap."""
    return utc_date(add_seconds(start_col, -GAP_SECONDS)), utc_date(
        add_seconds(end_col, GAP_SECONDS)
    )


def stream_price_check_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream all available requests and return the member sessions."""
    return PriceCheckSessions(spark, output_dir).catch_up(data_dir)
