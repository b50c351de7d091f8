"""Silver to Gold: the four KPI tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.gold.plan_types import (
    OUT_OF_POCKET,
    PRIOR_AUTH,
    out_of_pocket,
    prior_auth_counts,
)
from copaylake.gold.savings import (
    SAVINGS_DETAIL,
    SAVINGS_SUMMARY,
    savings_detail,
    summarize_detail,
)
from copaylake.operators.profile import compute_control_totals
from copaylake.operators.rows import stack
from copaylake.plans.layer import Layer, TableSpec, build_layer
from copaylake.silver.alternatives import ALTERNATIVES_SILVER
from copaylake.silver.quotes import QUOTES_SILVER
from copaylake.sources.stores import CatalogStore, FolderStore

# The summary reads the persisted detail table, so the two largest tables are joined only once.
GOLD: Layer = {
    OUT_OF_POCKET: TableSpec(out_of_pocket, [QUOTES_SILVER]),
    SAVINGS_DETAIL: TableSpec(savings_detail, [QUOTES_SILVER, ALTERNATIVES_SILVER]),
    SAVINGS_SUMMARY: TableSpec(summarize_detail, [SAVINGS_DETAIL]),
    PRIOR_AUTH: TableSpec(prior_auth_counts, [QUOTES_SILVER]),
}


def build_plan_type_overview(gold_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per plan type with metrics from all four Gold tables."""
    plan_type_col = "patient_plan_type"
    metrics = stack(
        [
            gold_tables[OUT_OF_POCKET],
            gold_tables[PRIOR_AUTH].select(plan_type_col, "pa_required_cnt"),
            gold_tables[SAVINGS_DETAIL].select(
                plan_type_col, F.lit(1).alias("detail_cnt")
            ),
            gold_tables[SAVINGS_SUMMARY].select(
                plan_type_col, "positive_savings_cases"
            ),
        ]
    )
    passthrough_cols = [
        "avg_price_quote",
        "high_cost_txn_cnt",
        "txn_cnt",
        "pa_required_cnt",
    ]
    sum_cols = ["detail_cnt", "positive_savings_cases"]
    return metrics.groupBy(plan_type_col).agg(
        *(F.max(name).alias(name) for name in passthrough_cols),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in sum_cols),
    )


def gold_layer_build(
    spark: SparkSession, silver_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Overwrite the four Gold folders from Silver and return control totals for every numeric column."""
    return compute_control_totals(
        build_layer(
            GOLD, FolderStore(spark, silver_dir), FolderStore.at(spark, gold_dir)
        )
    )


def gold_catalog_build(
    spark: SparkSession,
    silver_schema: str,
    gold_schema: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Overwrite the four Gold catalog tables from a Silver schema and return a summary per plan type."""
    gold = CatalogStore.at(spark, gold_schema, table_format)
    return build_plan_type_overview(
        build_layer(GOLD, CatalogStore(spark, silver_schema), gold)
    )
