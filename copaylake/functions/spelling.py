"""Normalization of codes and labels. Unrecognized values are only trimmed."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widths of the NDC labeler, product and package segments in the format used on claims.
_NDC_WIDTHS = (5, 4, 2)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalize_label(text: Column | str, labels: Sequence[str]) -> Column:
    """Map the text to its canonical form in ``labels``, ignoring case and surrounding spaces."""
    matches = [
        F.when(F.lower(trim_to_null(text)) == label.lower(), label) for label in labels
    ]
    return F.coalesce(*matches, trim_to_null(text))


def normalize_ndc(text: Column | str) -> Column:
    """Normalize an unhyphenated 11-digit NDC or a hyphenated 10-digit package NDC to 5-4-2 format.

    Unhyphenated 10-digit codes are left unchanged because the segment to zero-pad is ambiguous.
    """
    code = trim_to_null(text)
    segments = [
        F.lpad(F.split(code, "-")[index], width, "0")
        for index, width in enumerate(_NDC_WIDTHS)
    ]
    is_hyphenated_ndc10 = code.rlike(
        r"\A(?:\d{4}-\d{4}-\d{2}|\d{5}-\d{3}-\d{2}|\d{5}-\d{4}-\d)\z"
    )
    return (
        F.when(
            F.length(code) == 11,
            F.regexp_replace(code, r"\A(\d{5})(\d{4})(\d{2})\z", "$1-$2-$3"),
        )
        .when((F.length(code) == 12) & is_hyphenated_ndc10, F.concat_ws("-", *segments))
        .otherwise(code)
    )
