"""Streaming jobs for audit events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from copaylake.functions.flags import not_null
from copaylake.functions.times import utc_date
from copaylake.sources.history import HistoryTable
from copaylake.sources.schemas import AUDIT_EVENTS, FEED_SCHEMAS
from copaylake.streaming.job import StreamJob
from copaylake.streaming.totals import DailyTotals

# An alert requires at least this many failures and a failure rate above 50%.
MIN_FAILURES = 3

_TIMESTAMP_COL = "event_timestamp_utc"


class AuditIngest(StreamJob):
    """Ingests each audit event into Bronze exactly once, however late the event or its duplicates arrive.

    Events are deduplicated against the Bronze table itself. Duplicates have the same timestamp as the
    original, so only that day's partition is scanned.
    """

    feeds = (AUDIT_EVENTS,)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        schema = f"{FEED_SCHEMAS[AUDIT_EVENTS]}, event_date date"
        self._bronze = HistoryTable(
            spark, self.path(AUDIT_EVENTS), schema, F.col("event_date")
        )

    def sink(self, events: DataFrame) -> DataStreamWriter:
        return events.withColumn(
            "event_date", utc_date(_TIMESTAMP_COL)
        ).writeStream.foreachBatch(self.process)

    def process(self, events: DataFrame, batch_id: int) -> None:
        self._bronze.append_unseen(events, batch_id, ["audit_event_id"])

    def result(self) -> DataFrame:
        return self._bronze.read()


class FailureAlerts(StreamJob):
    """Alerts when most of a system's events fail within a 15-minute window that slides every five minutes.

    An alert is retracted if late-arriving events mean the window no longer meets the threshold.
    """

    feeds = (AUDIT_EVENTS,)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        event_schema = f"audit_event_id string, {_TIMESTAMP_COL} timestamp, source_system string, success_flag string"
        key_schema = "window_start timestamp, source_system string"
        metric_schema = "event_cnt bigint, failed_cnt bigint"
        self._events = HistoryTable(
            spark, self.path("events"), event_schema, utc_date(_TIMESTAMP_COL)
        )
        self._windows = DailyTotals(
            spark,
            self.path("windows"),
            key_schema,
            metric_schema,
            utc_date("window_start"),
            _with_alert_flag,
        )

    def sink(self, events: DataFrame) -> DataStreamWriter:
        valid_events = events.select(
            "audit_event_id", _TIMESTAMP_COL, "source_system", "success_flag"
        ).filter(not_null(_TIMESTAMP_COL))
        return valid_events.writeStream.foreachBatch(self.process)

    def process(self, events: DataFrame, batch_id: int) -> None:
        increments = (
            self._events.append_unseen(events, batch_id, ["audit_event_id"])
            .groupBy(
                F.window(_TIMESTAMP_COL, "15 minutes", "5 minutes").start.alias(
                    "window_start"
                ),
                "source_system",
            )
            .agg(
                F.count("*").alias("event_cnt"),
                F.count_if(F.col("success_flag") == "N").alias("failed_cnt"),
            )
        )
        self._windows.add(increments, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read().filter("is_alert").drop("is_alert")


class DailyEventKpis(StreamJob):
    """Maintains KPIs per UTC day and event type. Each distinct event with a timestamp is counted exactly once.

    A day is marked ``is_closed`` once the watermark passes it, that is, when events from ``grace_days``
    after its end have been ingested. The flag is informational only: an event that arrives even later
    is still appended as a correction and updates that day's KPIs.
    """

    feeds = (AUDIT_EVENTS,)

    def __init__(
        self, spark: SparkSession, folder: str | None = None, grace_days: int = 2
    ):
        super().__init__(spark, folder)
        event_schema = f"audit_event_id string, {_TIMESTAMP_COL} timestamp, event_type string, success_flag string, latency_ms int"
        key_schema = "event_date date, event_type string"
        metric_schema = (
            "event_cnt bigint, failed_cnt bigint, measured_cnt bigint, total_ms bigint"
        )
        self._events = HistoryTable(
            spark, self.path("events"), event_schema, utc_date(_TIMESTAMP_COL)
        )
        self._days = DailyTotals(
            spark,
            self.path("days"),
            key_schema,
            metric_schema,
            F.col("event_date"),
            _with_mean_latency,
        )
        self._grace_days = grace_days

    def sink(self, events: DataFrame) -> DataStreamWriter:
        projected_events = events.select(
            "audit_event_id", _TIMESTAMP_COL, "event_type", "success_flag", "latency_ms"
        )
        return projected_events.filter(
            not_null(_TIMESTAMP_COL)
        ).writeStream.foreachBatch(self.process)

    def process(self, events: DataFrame, batch_id: int) -> None:
        valid_latency = F.when(F.col("latency_ms") >= 0, F.col("latency_ms"))
        increments = (
            self._events.append_unseen(events, batch_id, ["audit_event_id"])
            .groupBy(utc_date(_TIMESTAMP_COL).alias("event_date"), "event_type")
            .agg(
                F.count("*").alias("event_cnt"),
                F.count_if(F.col("success_flag") == "N").alias("failed_cnt"),
                F.count(valid_latency).alias("measured_cnt"),
                F.sum(valid_latency).alias("total_ms"),
            )
        )
        self._days.add(increments, batch_id)

    def result(self) -> DataFrame:
        daily_kpis = self._days.read()
        watermark = daily_kpis.agg(
            F.date_sub(F.max("event_date"), self._grace_days)
        ).scalar()
        return daily_kpis.withColumn("is_closed", F.col("event_date") < watermark)


def _with_alert_flag(windows: DataFrame) -> DataFrame:
    failed_cnt = F.col("failed_cnt")
    return windows.withColumn(
        "is_alert", (failed_cnt >= MIN_FAILURES) & (failed_cnt * 2 > F.col("event_cnt"))
    )


def _with_mean_latency(days: DataFrame) -> DataFrame:
    return days.withColumn(
        "avg_latency_ms", F.try_divide("total_ms", "measured_cnt")
    ).drop("total_ms", "measured_cnt")


def stream_audit_failure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available audit events and return the current alerts."""
    return FailureAlerts(spark, output_dir).catch_up(data_dir)


def stream_event_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available audit events and return daily KPIs per event type."""
    return DailyEventKpis(spark, output_dir).catch_up(data_dir)
