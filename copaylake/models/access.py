"""Detect access to patient data that is anomalous for the user's role.

Scores are computed per access window: the events of one role, system and network in one UTC clock hour.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.flags import not_null
from copaylake.functions.times import time_bucket, utc_hour
from copaylake.operators.joins import null_safe_join
from copaylake.sources.schemas import AUDIT_EVENTS
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import read_feed

# A window is flagged if it has at least this many times the events expected from its role's baseline.
RARITY_THRESHOLD = 100.0

_TIMESTAMP_COL = "event_timestamp_utc"
_ROLE_COL = "user_role"
_ORIGIN_COLS = [_ROLE_COL, "source_system", "request_ip_bucket"]


def aggregate_access_windows(events: DataFrame) -> DataFrame:
    """Count distinct events per access window, excluding events with a null timestamp."""
    grouped = events.filter(not_null(_TIMESTAMP_COL)).groupBy(
        _hour_start(), *_ORIGIN_COLS
    )
    return grouped.agg(F.count_distinct("audit_event_id").alias("event_cnt"))


def build_role_baselines(windows: DataFrame) -> DataFrame:
    """Count events (``seen``) per role, feature (``trait``) and value.

    ``typical`` is the event-weighted mean log count for each role and feature.
    """
    feature_map = F.create_map(
        *(
            part
            for name, value in _feature_columns().items()
            for part in (F.lit(name), value)
        )
    )
    exploded = windows.select(
        _ROLE_COL, "event_cnt", F.explode(feature_map).alias("trait", "value")
    )
    counts = exploded.groupBy(_ROLE_COL, "trait", "value").agg(
        F.sum("event_cnt").alias("seen")
    )
    mean_log_cnt = (F.sum(F.col("seen") * F.log("seen")) / F.sum("seen")).alias(
        "typical"
    )
    return null_safe_join(
        counts,
        counts.groupBy(_ROLE_COL, "trait").agg(mean_log_cnt),
        [_ROLE_COL, "trait"],
    )


def score_access_windows(
    events: DataFrame, rarity_threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Score each access window. An ``anomaly_score`` of s means e**s times the events expected for its role.

    The score sums the rarity of the window's system, network and hour for the role, as in a
    histogram-based outlier score (Goldstein and Dengel, 2012), plus a volume term. A window's own
    events are excluded from the histograms so that a burst cannot mask itself. When ``is_anomaly``
    is true, ``main_reason`` names the largest score component. It is ``missing_origin`` if that
    feature's value or the role is null, which calls for a logging fix rather than a privacy review.
    """
    windows = materialize(aggregate_access_windows(events), "spells")
    baselines = materialize(build_role_baselines(windows), "habits")
    mean_log_sizes = windows.groupBy(_ROLE_COL).agg(
        F.avg(F.log("event_cnt")).alias("usual_size")
    )
    scored = null_safe_join(windows, mean_log_sizes, [_ROLE_COL]).withColumn(
        "volume", F.log("event_cnt") - F.col("usual_size")
    )
    rarity_score = F.col("typical") - F.log1p(F.col("seen") - F.col("event_cnt"))
    for name, value in _feature_columns().items():
        feature_baseline = baselines.filter(F.col("trait") == name).drop("trait")
        scored = null_safe_join(
            scored.withColumn("value", value), feature_baseline, [_ROLE_COL, "value"]
        )
        scored = scored.withColumn(name, rarity_score).drop("seen", "typical")

    score_cols = [*_feature_columns(), "volume"]
    score = sum(F.col(name) for name in score_cols)
    is_anomaly = score >= math.log(rarity_threshold)
    top_feature = F.greatest(
        *(
            F.struct(F.col(name).alias("by"), F.lit(name).alias("trait"))
            for name in score_cols
        )
    )
    top_feature_value = F.coalesce(
        *(
            F.when(top_feature["trait"] == name, value)
            for name, value in _feature_columns().items()
        )
    )
    has_origin = not_null(_ROLE_COL) & (
        top_feature_value.isNotNull() | (top_feature["trait"] == "volume")
    )
    reason = F.when(has_origin, top_feature["trait"]).otherwise("missing_origin")
    return scored.select(
        *windows.columns,
        score.alias("anomaly_score"),
        is_anomaly.alias("is_anomaly"),
        F.when(is_anomaly, reason).alias("main_reason"),
    )


def flag_events(
    events: DataFrame, rarity_threshold: float = RARITY_THRESHOLD
) -> DataFrame:
    """Join each distinct event to its window's score so that the affected transactions can be investigated.

    Events with a null timestamp belong to no window and get a null score.
    """
    deduped = events.select(
        "audit_event_id", "transaction_id", _TIMESTAMP_COL, "event_type", *_ORIGIN_COLS
    ).distinct()
    scores = materialize(
        score_access_windows(events, rarity_threshold).withColumnRenamed(
            "event_cnt", "spell_event_cnt"
        ),
        "scores",
    )
    flagged = null_safe_join(
        deduped.select("*", _hour_start()),
        scores,
        ["hour_start", *_ORIGIN_COLS],
        "left",
    )
    return flagged.drop("hour_start")


def _hour_start() -> Column:
    return F.timestamp_seconds(time_bucket(_TIMESTAMP_COL, 3600) * 3600).alias(
        "hour_start"
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "system": F.col("source_system"),
        "network": F.col("request_ip_bucket"),
        "hour": utc_hour("hour_start").cast("string"),
    }


def audit_access_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-role baselines for system, network, hour and volume, and flag events that deviate from them."""
    return flag_events(read_feed(spark, data_dir, AUDIT_EVENTS))
