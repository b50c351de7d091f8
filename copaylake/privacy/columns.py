"""Drop columns whose names mark them as protected health information."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Column names corresponding to the identifier categories of HIPAA's Safe Harbor rule.
PII_COLUMN_NAMES = frozenset("""
    name first_name last_name full_name address street city county zip birth_date dob admission_date
    discharge_date death_date prescription_date phone phone_number fax email ssn social_security_number
    medical_record_number mrn health_plan_beneficiary_number subscriber_id account_number
    billing_account_number license_number certificate_number driver_license vehicle_identifier vin
    license_plate device_identifier device_serial url web_url portal_url ip_address biometric fingerprint
    voice_print retinal_scan photo full_face_photo patient_identifier
    """.split())

# An NPI identifies a prescriber rather than a patient, so it isn't on the standard list.
PRESCRIBER_PII_COLUMN_NAMES = ("npi",)


def find_pii_columns(df: DataFrame, extra_names: Iterable[str] = ()) -> list[str]:
    """Return the columns whose full name is in ``PII_COLUMN_NAMES`` or ``extra_names``, ignoring case."""
    pii_names = PII_COLUMN_NAMES.union(name.lower() for name in extra_names)
    return [column for column in df.columns if column.lower() in pii_names]


def deidentify(
    df: DataFrame, table_name: str, extra_names: Iterable[str] = ()
) -> DataFrame:
    """Drop PII columns, logging their names but never their values."""
    pii_cols = find_pii_columns(df, extra_names)
    if pii_cols:
        log.info(
            "Removed identifying columns from %s: %s", table_name, ", ".join(pii_cols)
        )
    return df.drop(*pii_cols)
