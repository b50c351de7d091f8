"""Resolve effective formulary rules and validate quotes against them.

A rule applies to one plan and drug from its start date to its end date, both inclusive. Quotes have
no member key, so a rule's age and gender limits can't be applied to them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from copaylake.functions.flags import null_as_false, is_set, not_null
from copaylake.functions.times import MAX_DATE, utc_date
from copaylake.operators.intervals import split_overlapping_ranges
from copaylake.operators.joins import (
    crowded_keys,
    left_join_many,
    skew_join,
    split_by_keys,
)
from copaylake.operators.rows import stack
from copaylake.sources.schemas import QUOTES, RULES
from copaylake.sources.stores import read_feed, read_feeds

_COVERAGE_KEYS = ["plan_id", "ndc"]


def get_active_rules(rules: DataFrame) -> DataFrame:
    """Return active rules with a non-empty date range, adding ``valid_from`` and ``valid_to``."""
    dated_rules = rules.withColumns(
        {
            "valid_from": F.col("effective_start_date"),
            "valid_to": F.coalesce("effective_end_date", F.lit(MAX_DATE).cast("date")),
        }
    )
    return (
        dated_rules.filter(is_set("is_active"))
        .filter("valid_from <= valid_to")
        .filter(not_null(*_COVERAGE_KEYS))
    )


def match_rules(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join each quote to every rule in effect for its plan and drug on the quote date.

    For skewed plan and drug keys with many rules, date ranges are evaluated once per day, not once per quote.
    """
    quote_cols = [
        "transaction_id",
        "plan_id",
        "drug_ndc",
        "response_timestamp_utc",
        "price_quote",
    ]
    rule_cols = ["rule_id", "rule_type", "tier", "max_quantity", "preferred_flag"]
    dated_quotes = _with_rule_join_columns(quotes.select(quote_cols))
    periods = get_active_rules(rules).select(
        *_COVERAGE_KEYS, "valid_from", "valid_to", *rule_cols
    )
    skewed_keys = crowded_keys(periods, *_COVERAGE_KEYS)
    joined_dfs = []
    if skewed_keys is not None:
        dated_quotes, skewed_quotes = split_by_keys(dated_quotes, skewed_keys)
        periods, skewed_periods = split_by_keys(periods, skewed_keys)
        quote_dates = skewed_quotes.select(*_COVERAGE_KEYS, "quote_date").distinct()
        joined_dfs.append(
            left_join_many(
                skewed_quotes,
                _join_effective_periods(quote_dates, skewed_periods.distinct()),
                *quote_dates.columns
            )
        )
    joined_dfs.append(_join_effective_periods(dated_quotes, periods.distinct(), "left"))
    return stack(joined_dfs).select(*quote_cols, *rule_cols)


def resolve_effective_rules(rules: DataFrame) -> DataFrame:
    """Build non-overlapping periods per plan, drug and rule type, each with one effective rule.

    When rules overlap, the latest start date takes precedence, with ties broken by the highest rule ID.
    An older rule becomes effective again if a newer one expires first.
    """
    keys = [*_COVERAGE_KEYS, "rule_type"]
    precedence = F.struct("effective_start_date", "rule_id", "tier", "max_quantity")
    periods = split_overlapping_ranges(
        get_active_rules(rules).filter(not_null("rule_type")), keys, rule=precedence
    )
    period_window = Window.partitionBy(keys).orderBy("valid_from")
    rule_changed = ~F.col("rule.rule_id").eqNullSafe(
        F.lag("rule.rule_id").over(period_window)
    )
    return (
        periods.withColumn("takes_over", rule_changed)
        .withColumn("term", F.count_if("takes_over").over(period_window))
        .groupBy(*keys, "term", "rule")
        .agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
        .select(
            *keys,
            "valid_from",
            "valid_to",
            "rule.rule_id",
            "rule.tier",
            "rule.max_quantity"
        )
    )


def count_flag_mismatches(quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Count distinct quotes per plan that are missing a required flag or have one that no rule requires.

    ``over_limit_cnt`` counts quotes that exceed a quantity limit. Rules are first flattened into
    non-overlapping periods, so each quote matches at most one row.
    """

    def when_rule_type(rule_type: str, value: Column) -> Column:
        return F.when(F.col("rule_type") == rule_type, value)

    requirements = split_overlapping_ranges(
        get_active_rules(rules),
        _COVERAGE_KEYS,
        needs_pa=when_rule_type("PA", F.lit(True)),
        needs_step=when_rule_type("STEP_THERAPY", F.lit(True)),
        negated_limit=when_rule_type(
            "QUANTITY_LIMIT", -F.col("max_quantity").cast("bigint")
        ),
    )
    valid_quotes = quotes.filter(
        not_null("plan_id", "drug_ndc", "response_timestamp_utc")
    ).distinct()
    needs_pa = null_as_false(F.col("needs_pa"))
    has_pa = is_set("prior_auth_required")
    needs_step = null_as_false(F.col("needs_step"))
    has_step = is_set("step_therapy_flag")
    return (
        _join_effective_periods(
            _with_rule_join_columns(valid_quotes), requirements, "left"
        )
        .groupBy("plan_id")
        .agg(
            F.count("*").alias("quote_cnt"),
            F.count_if(needs_pa & ~has_pa).alias("pa_missing_cnt"),
            F.count_if(has_pa & ~needs_pa).alias("pa_unfounded_cnt"),
            F.count_if(needs_step & ~has_step).alias("step_missing_cnt"),
            F.count_if(has_step & ~needs_step).alias("step_unfounded_cnt"),
            F.count_if(F.col("requested_quantity") > -F.col("negated_limit")).alias(
                "over_limit_cnt"
            ),
        )
    )


def _with_rule_join_columns(quotes: DataFrame) -> DataFrame:
    return quotes.withColumns(
        {"ndc": F.col("drug_ndc"), "quote_date": utc_date("response_timestamp_utc")}
    )


def _join_effective_periods(
    dated_quotes: DataFrame, periods: DataFrame, how: str = "inner"
) -> DataFrame:
    in_period = F.col("quote_date").between(F.col("valid_from"), F.col("valid_to"))
    return skew_join(dated_quotes, periods, _COVERAGE_KEYS, how, in_period)


def formulary_rule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formulary rules that applied to each quote."""
    return match_rules(*read_feeds(spark, data_dir, QUOTES, RULES))


def formulary_rule_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve overlapping rule versions into a timeline with one effective rule per day."""
    return resolve_effective_rules(read_feed(spark, data_dir, RULES))


def formulary_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between quotes and the effective formulary rules, per plan."""
    return count_flag_mismatches(*read_feeds(spark, data_dir, QUOTES, RULES))
