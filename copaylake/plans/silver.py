"""Bronze to Silver: quotes, alternatives and requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions import money
from copaylake.operators.profile import count_nulls, compute_table_size
from copaylake.operators.rows import stack
from copaylake.plans.layer import Layer, TableSpec, build_layer
from copaylake.silver.alternatives import ALTERNATIVES_SILVER, conform_alternatives
from copaylake.silver.quotes import QUOTES_SILVER, enrich_quotes
from copaylake.silver.requests import REQUESTS_SILVER, conform_requests
from copaylake.sources.schemas import ALTERNATIVES, DRUGS, PLANS, QUOTES, REQUESTS
from copaylake.sources.stores import CatalogStore, FolderStore

# The Silver tables that Gold depends on.
PRICING_SILVER: Layer = {
    QUOTES_SILVER: TableSpec(enrich_quotes, [QUOTES, PLANS, DRUGS]),
    ALTERNATIVES_SILVER: TableSpec(conform_alternatives, [ALTERNATIVES]),
}
SILVER: Layer = {
    **PRICING_SILVER,
    REQUESTS_SILVER: TableSpec(conform_requests, [REQUESTS]),
}


def silver_layer_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the three Silver folders and return row and null counts for every column."""
    tables = build_layer(
        SILVER, FolderStore(spark, data_dir), FolderStore.at(spark, output_dir)
    )
    return count_nulls(tables)


def silver_catalog_build(
    spark: SparkSession,
    bronze_schema: str,
    silver_schema: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Overwrite the Silver quotes and alternatives tables from a Bronze schema and return control totals."""
    silver = CatalogStore.at(spark, silver_schema, table_format)
    tables = build_layer(PRICING_SILVER, CatalogStore(spark, bronze_schema), silver)

    price_cols = {QUOTES_SILVER: "price_quote", ALTERNATIVES_SILVER: "alt_price_quote"}
    txn_cnt = F.count_distinct("transaction_id").alias("txn_cnt")
    return stack(
        compute_table_size(
            name,
            tables[name],
            txn_cnt,
            money.sum_amounts(price_col).alias("price_total"),
        )
        for name, price_col in price_cols.items()
    )
