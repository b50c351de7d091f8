"""Build the member-enriched fact tables and their KPIs.

Both jobs tolerate schema drift. They use whichever tables and columns are available and log
anything they skip.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.gold.generic_switches import SWITCH_RATE, switches_per_transaction
from copaylake.gold.plan_prices import (
    PRICE_BY_PLAN,
    PRICE_BY_PLAN_TYPE,
    compute_mean_price,
    get_plan_columns,
    compute_price_totals,
)
from copaylake.operators.profile import compute_control_totals
from copaylake.operators.rows import stack
from copaylake.operators.weights import collapse_duplicates
from copaylake.privacy.columns import deidentify
from copaylake.silver.members import (
    MEMBER_SILVER,
    join_members,
    require_member_join_key,
)
from copaylake.sources.concurrency import for_each_table
from copaylake.sources.landing import Landing
from copaylake.sources.schemas import (
    ALTERNATIVES,
    CLAIMS,
    FEED_SCHEMAS,
    MEMBERS,
    QUOTES,
)
from copaylake.sources.scratch import materialize
from copaylake.sources.stores import FolderStore, Store

log = logging.getLogger(__name__)


def load_with_fallback(
    feed: str, bronze: Store, raw_dirs: Sequence[str]
) -> tuple[DataFrame, str]:
    """Read a feed from Bronze, falling back to CSV in the first raw directory that exists.

    Return the DataFrame and its source, either ``bronze`` or ``csv``.
    """
    if bronze.exists(feed):
        return bronze.read(feed), "bronze"
    try:
        landing = Landing.first_existing(bronze.spark, raw_dirs)
    except FileNotFoundError as error:
        raise FileNotFoundError(
            f"{feed} is not at {bronze.address(feed)}. {error}"
        ) from error
    if not landing.exists(feed):
        raise FileNotFoundError(
            f"{feed} is neither at {bronze.address(feed)} nor at {landing.address(feed)}"
        )
    log.info("%s is not in Bronze; reading %s", feed, landing.address(feed))
    return landing.read(feed), "csv"


def build_member_silver(
    raw_dirs: Sequence[str], bronze: Store, silver: Store
) -> DataFrame:
    """Overwrite the member-enriched quotes, alternatives and claims, and return a report row for each.

    All three fact tables use the join key between quotes and members, so they share one grain. A fact
    table without that key is written without member enrichment.
    """
    spark = silver.spark
    loaded_feeds = for_each_table(
        spark,
        [*MEMBER_SILVER, MEMBERS],
        lambda feed: load_with_fallback(feed, bronze, raw_dirs),
    )
    (quotes, _), (members, _) = loaded_feeds[QUOTES], loaded_feeds[MEMBERS]
    join_key = require_member_join_key(quotes, members)
    log.info("Joining members by %s, a %s-level key", join_key.column, join_key.level)

    def build_fact_table(feed: str) -> DataFrame:
        fact, source = loaded_feeds[feed]
        df = deidentify(fact, feed)
        has_join_key = join_key.column in df.columns
        if has_join_key:
            df = join_members(df, members, join_key)
        else:
            log.warning(
                "%s has no column %s and goes to Silver without members",
                feed,
                join_key.column,
            )
        return silver.write(MEMBER_SILVER[feed], df).agg(
            F.lit(MEMBER_SILVER[feed]).alias("table_name"),
            F.lit(source).alias("source"),
            F.when(F.lit(has_join_key), join_key.column).alias("join_key"),
            F.when(F.lit(has_join_key), join_key.level).alias("join_level"),
            F.lit(fact.count()).cast("bigint").alias("input_cnt"),
            F.count("*").alias("output_cnt"),
        )

    return stack(for_each_table(spark, MEMBER_SILVER, build_fact_table).values())


def build_member_gold(source: Store, gold: Store) -> dict[str, DataFrame]:
    """Overwrite the three member KPI tables, skipping any whose input tables or columns are missing.

    ``source`` holds either the member-enriched Silver tables or the Bronze feeds. Both give the same
    KPIs, but Bronze is cheaper because quotes are not fanned out per member. Only the quotes are
    required. No KPI uses claims, so a missing claims table only logs a warning.
    """
    quotes, alternatives, members = _load_member_inputs(source)
    tables = {}
    if get_plan_columns(quotes):
        totals = materialize(compute_price_totals(quotes, members), "price-totals")
        tables[PRICE_BY_PLAN] = compute_mean_price(totals, get_plan_columns(totals))
        if "patient_plan_type" in totals.columns:
            tables[PRICE_BY_PLAN_TYPE] = compute_mean_price(
                totals, ["patient_plan_type"]
            )
    if "transaction_id" in quotes.columns and _has_offers(alternatives):
        if members is None:
            quotes = collapse_duplicates(
                quotes.select(
                    "transaction_id", "price_quote", *get_plan_columns(quotes)
                )
            )
        tables[SWITCH_RATE] = switches_per_transaction(quotes, alternatives, members)
    for name in sorted(
        {PRICE_BY_PLAN, PRICE_BY_PLAN_TYPE, SWITCH_RATE} - tables.keys()
    ):
        log.warning(
            "Skipped %s: a table or column that it needs is missing or empty", name
        )
    return gold.write_all(tables)


def _load_member_inputs(source: Store) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return ``(quotes, alternatives, members)``; ``members`` is None if the quotes are already enriched."""
    is_silver = source.exists(MEMBER_SILVER[QUOTES])

    def read_input(feed: str) -> DataFrame:
        return source.read_optional(
            MEMBER_SILVER[feed] if is_silver else feed, FEED_SCHEMAS[feed]
        )

    quotes = read_input(QUOTES)
    if "price_quote" not in quotes.columns or quotes.isEmpty():
        raise ValueError(
            "The quotes are missing, empty or without prices, so no KPI can be computed"
        )
    read_input(CLAIMS)
    return quotes, read_input(ALTERNATIVES), None if is_silver else read_input(MEMBERS)


def _has_offers(alternatives: DataFrame) -> bool:
    return {"transaction_id", "alt_price_quote"} <= set(
        alternatives.columns
    ) and not alternatives.isEmpty()


def member_gold_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the member KPI tables and return control totals for every numeric column."""
    return compute_control_totals(
        build_member_gold(
            FolderStore(spark, data_dir), FolderStore.at(spark, output_dir)
        )
    )
