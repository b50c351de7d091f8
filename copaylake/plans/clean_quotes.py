"""Compute quote KPIs from normalized, validated and deduplicated raw quotes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions import money
from copaylake.functions.flags import null_as_false, is_high_cost, is_set
from copaylake.operators.rows import stack
from copaylake.quality.quarantine import validate_quotes
from copaylake.silver.entities import current_quotes
from copaylake.silver.normalized import normalize_quotes
from copaylake.sources.schemas import ALTERNATIVES, DRUGS, PLANS, QUOTES
from copaylake.sources.stores import FolderStore, read_feeds

QUARANTINED = "clean_quote_quarantine"
KEPT = "clean_quote_silver"
KPIS = "clean_quote_kpis"


def compute_clean_quote_kpis(
    received: DataFrame,
    quarantined: DataFrame,
    cleaned: DataFrame,
    alternatives: DataFrame,
) -> DataFrame:
    """Compute row counts for each stage and KPIs over the ``cleaned`` quotes, per plan type."""
    plan_type_col = "patient_plan_type"
    cheapest_generics = (
        alternatives.filter(
            (F.lower(F.trim("alt_drug_type")) == "generic")
            & (F.col("alt_price_quote") >= 0)
        )
        .groupBy("transaction_id")
        .agg(F.min("alt_price_quote").alias("generic_price"))
    )
    stages = {
        "input": received.select(plan_type_col),
        "quarantined": quarantined.select(plan_type_col),
        "kept": cleaned.join(cheapest_generics, "transaction_id", "left"),
    }
    counts = {name: F.count_if(F.col("stage") == name) for name in stages}

    def compute_rate(condition: Column) -> Column:
        return F.try_divide(F.count_if(condition), counts["kept"])

    combined = stack(df.withColumn("stage", F.lit(name)) for name, df in stages.items())
    return combined.groupBy(plan_type_col).agg(
        counts["input"].alias("input_cnt"),
        counts["quarantined"].alias("quarantined_cnt"),
        (counts["input"] - counts["quarantined"] - counts["kept"]).alias(
            "superseded_cnt"
        ),
        counts["kept"].alias("kept_cnt"),
        money.mean("price_quote").alias("avg_price_quote"),
        compute_rate(is_high_cost()).alias("high_cost_rate"),
        compute_rate(is_set("prior_auth_required")).alias("pa_rate"),
        compute_rate(is_set("step_therapy_flag")).alias("step_therapy_rate"),
        compute_rate(
            null_as_false(F.col("generic_price") < F.col("price_quote"))
        ).alias("generic_switch_rate"),
    )


def clean_quote_kpi_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize and validate the quotes, then overwrite the quarantine, Silver and KPI tables.

    The Silver table holds the latest valid quote for each transaction.
    """
    quotes, alternatives, plans, drugs = read_feeds(
        spark, data_dir, QUOTES, ALTERNATIVES, PLANS, DRUGS
    )
    normalized = normalize_quotes(quotes).drop("repairs")
    valid, quarantined = validate_quotes(normalized, plans, drugs)
    store = FolderStore.at(spark, output_dir)
    written = store.write_all({QUARANTINED: quarantined, KEPT: current_quotes(valid)})
    return store.write(
        KPIS,
        compute_clean_quote_kpis(
            normalized, written[QUARANTINED], written[KEPT], alternatives
        ),
    )
