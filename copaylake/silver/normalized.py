"""Silver quotes with normalized codes and labels.

The KPIs use raw string values, so ``DOD`` counts as a separate plan type and an NDC without dashes
matches no drug. This table has the feed's columns and is a drop-in replacement for it in any job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from copaylake.functions.spelling import normalize_label, normalize_ndc, trim_to_null
from copaylake.privacy.columns import deidentify
from copaylake.sources.schemas import QUOTES
from copaylake.sources.stores import FolderStore, publish

PLAN_TYPES = ("Commercial", "DoD", "Senior", "Public", "Discount")


def normalize_quotes(
    quotes: DataFrame, plan_types: Sequence[str] = PLAN_TYPES
) -> DataFrame:
    """Normalize each quote's codes and labels, listing the changed columns in ``repairs``."""
    normalized = {
        "patient_plan_type": normalize_label("patient_plan_type", plan_types),
        "plan_id": F.upper(trim_to_null("plan_id")),
        "drug_ndc": normalize_ndc("drug_ndc"),
        "pharmacy_type": F.lower(trim_to_null("pharmacy_type")),
        "prior_auth_required": F.upper(trim_to_null("prior_auth_required")),
        "step_therapy_flag": F.upper(trim_to_null("step_therapy_flag")),
    }
    changed = [
        F.when(~value.eqNullSafe(F.col(name)), name)
        for name, value in normalized.items()
    ]
    return deidentify(quotes, QUOTES).withColumns(
        {**normalized, "repairs": F.array_compact(F.array(*changed))}
    )


def silver_quote_normalized(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the Silver table of quotes with normalized plan types, IDs, NDCs and flags."""
    return publish(
        "quote_normalized_silver",
        normalize_quotes(FolderStore(spark, data_dir).read(QUOTES)),
        output_dir,
    )
