"""Silver prescriber dimension."""

from pyspark.sql import DataFrame, SparkSession

from copaylake.privacy.columns import PRESCRIBER_PII_COLUMN_NAMES, deidentify
from copaylake.sources.schemas import PRESCRIBERS
from copaylake.sources.stores import FolderStore, publish


def silver_prescriber(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the Silver prescriber table, dropping provider identifiers and other PII columns."""
    prescribers = FolderStore(spark, data_dir).read(PRESCRIBERS)
    return publish(
        "dim_prescriber_silver",
        deidentify(prescribers, PRESCRIBERS, PRESCRIBER_PII_COLUMN_NAMES),
        output_dir,
    )
