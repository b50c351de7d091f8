"""Mean quoted prices over member-enriched quotes.

Enrichment fans each quote out to every member of its plan. Pre-aggregating quotes by plan and
weighting the totals by member count gives the same results without a quote-level join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions import money
from copaylake.functions.flags import not_null
from copaylake.operators.weights import row_weight, weight_by_join_matches
from copaylake.silver.members import find_member_join_key
from copaylake.sources.schemas import MEMBERS, QUOTES
from copaylake.sources.stores import FolderStore, publish, read_feeds

PRICE_BY_PLAN = "avg_oop_by_plan"
PRICE_BY_PLAN_TYPE = "dod_vs_commercial_oop"


def get_plan_columns(quotes: DataFrame) -> list[str]:
    """Return the plan columns present in the quote feed."""
    return [
        column
        for column in ("plan_id", "patient_plan_type")
        if column in quotes.columns
    ]


def compute_price_totals(
    quotes: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Sum and count prices by plan, weighted by the ``members`` rows the enrichment join would match.

    Without members or a member join key, every quote counts once.
    """
    join_key = None if members is None else find_member_join_key(quotes, members)
    group_cols = get_plan_columns(quotes)
    if join_key and join_key.column not in group_cols:
        group_cols.append(join_key.column)
    totals = quotes.groupBy(group_cols).agg(
        money.sum_cents("price_quote").alias("price_cents"),
        F.count("price_quote").alias("priced_cnt"),
    )
    return (
        weight_by_join_matches(totals, members, join_key.column) if join_key else totals
    )


def compute_mean_price(totals: DataFrame, by: list[str]) -> DataFrame:
    """Compute the mean price per group from :func:`compute_price_totals`, excluding groups with any null key."""
    if not by:
        raise ValueError("The quotes have no plan column to group by")
    cents, count = (
        F.sum(F.col(metric) * row_weight(totals))
        for metric in ("price_cents", "priced_cnt")
    )
    return (
        totals.filter(not_null(*by))
        .groupBy(by)
        .agg(F.try_divide(cents, count * 100.0).alias("avg_price_quote"))
    )


def avg_oop_by_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of mean quoted prices by plan. Member weights are equal within a plan and cancel out."""
    totals = compute_price_totals(FolderStore(spark, data_dir).read(QUOTES))
    return publish(
        PRICE_BY_PLAN, compute_mean_price(totals, get_plan_columns(totals)), output_dir
    )


def dod_vs_commercial_oop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table of mean quoted prices by plan type, weighting plans by member count."""
    totals = compute_price_totals(*read_feeds(spark, data_dir, QUOTES, MEMBERS))
    return publish(
        PRICE_BY_PLAN_TYPE,
        compute_mean_price(totals, ["patient_plan_type"]),
        output_dir,
    )
