"""Silver benefit requests table."""

from pyspark.sql import DataFrame, SparkSession

from copaylake.privacy.columns import PII_COLUMN_NAMES, deidentify
from copaylake.silver.entities import request_time
from copaylake.sources.schemas import REQUESTS, get_declared_columns
from copaylake.sources.stores import FolderStore, publish

REQUESTS_SILVER = "fact_benefit_request_silver"

_COLUMNS = [
    column
    for column in get_declared_columns(REQUESTS)
    if column not in PII_COLUMN_NAMES
]


def conform_requests(requests: DataFrame) -> DataFrame:
    """De-identify requests and parse their timestamps. Unparseable timestamps become null."""
    parsed_df = requests.withColumn("ts_request_utc", request_time(requests))
    return deidentify(parsed_df, REQUESTS).select(_COLUMNS)


def silver_benefit_request(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the Silver benefit requests table."""
    requests = FolderStore(spark, data_dir).read(REQUESTS)
    return publish(REQUESTS_SILVER, conform_requests(requests), output_dir)
