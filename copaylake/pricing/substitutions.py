"""Analyze the substitution graph linking quoted drugs to their offered alternatives."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.flags import is_generic_offer, is_set, not_null
from copaylake.operators.graph import connected_components, find_nearest_targets
from copaylake.operators.joins import crowded_keys, skew_join, split_by_keys
from copaylake.operators.rows import stack
from copaylake.silver.entities import get_current_drugs
from copaylake.sources.schemas import ALTERNATIVES, DRUGS, QUOTES
from copaylake.sources.stores import read_feeds


def find_equivalence_groups(quotes: DataFrame, alternatives: DataFrame) -> DataFrame:
    """Find connected components of drugs linked by generic offers, each labeled with its lowest NDC.

    A transaction's quoted drugs and generic offers belong to one component. Linking each to a single
    quoted drug from that transaction gives the same components as linking every pair.
    """
    quoted = _get_quoted_drugs(quotes).withColumn("quoted", F.col("src"))
    offered = _get_offered_drugs(
        alternatives.filter(is_generic_offer())
    ).withColumnRenamed("dst", "src")
    drugs = stack([quoted, offered])
    representatives = (
        drugs.groupBy("transaction_id")
        .agg(
            F.min("quoted").alias("dst"),
            F.bool_or(F.col("quoted").isNull()).alias("has_offer"),
        )
        .filter("has_offer")
    )
    components = connected_components(
        skew_join(drugs, representatives, "transaction_id")
    )
    return components.toDF("ndc", "group_ndc", "group_size")


def find_nearest_generics(
    quotes: DataFrame, alternatives: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Return each quoted drug's nearest generic and the number of substitutions on the shortest path.

    A generic has a distance of zero. Both columns are null if no generic is reachable.
    """
    generics = get_current_drugs(drugs, "is_generic").filter(is_set("is_generic"))
    shortest_paths = find_nearest_targets(
        _build_substitution_edges(quotes, alternatives), generics.select(_node("ndc"))
    )
    shortest_paths = shortest_paths.filter("node.is_drug").select(
        "node.code", "distance", "target.code"
    )
    quoted = quotes.select("drug_ndc").filter(not_null("drug_ndc")).distinct()
    return quoted.join(
        shortest_paths.toDF("drug_ndc", "step_cnt", "generic_ndc"), "drug_ndc", "left"
    )


def _build_substitution_edges(quotes: DataFrame, alternatives: DataFrame) -> DataFrame:
    """Build directed edges of length 1 from each quoted drug to its offered alternatives.

    A skewed transaction with many quotes becomes a hub node between its quoted and offered drugs,
    which avoids creating an edge for every pair.
    """

    def build_edges(df: DataFrame, src: Column, dst: Column, length: int) -> DataFrame:
        return df.select(
            src.alias("src"), dst.alias("dst"), F.lit(length).alias("length")
        )

    quoted = _get_quoted_drugs(quotes)
    offered = _get_offered_drugs(alternatives)
    hub_edges = []
    hot_keys = crowded_keys(quoted, "transaction_id")
    if hot_keys is not None:
        quoted, hot_quoted = split_by_keys(quoted, hot_keys)
        offered, hot_offered = split_by_keys(offered, hot_keys)
        hub = _node("transaction_id", is_drug=False)
        hub_edges = [
            build_edges(hot_quoted, _node("src"), hub, 1),
            build_edges(hot_offered, hub, _node("dst"), 0),
        ]
    pairs = skew_join(quoted, offered, "transaction_id")
    return stack([build_edges(pairs, _node("src"), _node("dst"), 1), *hub_edges])


def _node(code_col: str, is_drug: bool = True) -> Column:
    return F.struct(F.col(code_col).alias("code"), F.lit(is_drug).alias("is_drug"))


def _get_quoted_drugs(quotes: DataFrame) -> DataFrame:
    drugs = quotes.select("transaction_id", F.col("drug_ndc").alias("src"))
    return drugs.filter(not_null(*drugs.columns))


def _get_offered_drugs(alternatives: DataFrame) -> DataFrame:
    drugs = alternatives.select("transaction_id", F.col("alt_drug_ndc").alias("dst"))
    return drugs.filter(not_null(*drugs.columns))


def generic_equivalence_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of interchangeable drugs, inferred from the generics offered for them."""
    return find_equivalence_groups(*read_feeds(spark, data_dir, QUOTES, ALTERNATIVES))


def substitution_steps_to_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quoted drug's distance to the nearest generic, or null if none is reachable."""
    return find_nearest_generics(
        *read_feeds(spark, data_dir, QUOTES, ALTERNATIVES, DRUGS)
    )
