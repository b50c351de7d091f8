"""Names and declared schemas of the twelve raw feeds."""

FEED_SCHEMAS = {
    "dim_member": """
        member_sk bigint, member_id string, gender string, age_band string, plan_id string,
        coverage_type string, segment string, enrollment_start_date date, enrollment_end_date date,
        is_active string, risk_score double, region_code string,
        first_name string, last_name string, dob date, ssn string, email string""",
    "dim_plan": """
        plan_sk bigint, plan_id string, plan_name string, plan_type string, metal_tier string,
        network_type string, deductible_individual int, deductible_family int,
        oop_max_individual int, oop_max_family int, pbm_name string, is_dod string""",
    "dim_drug": """
        drug_sk bigint, ndc string, drug_name string, drug_class string, therapeutic_area string,
        is_generic string, tier int, dosage_form string, strength string, route string,
        manufacturer string, is_specialty string""",
    "dim_pharmacy": """
        pharmacy_sk bigint, pharmacy_id string, pharmacy_name string, pharmacy_type string,
        chain_flag string, mail_order_flag string, latitude double, longitude double,
        region_code string, state_code string, opens_24hrs_flag string,
        preferred_network_flag string, contract_tier string""",
    "dim_prescriber": """
        prescriber_sk bigint, prescriber_id string, specialty string, organization_type string,
        practice_region string, is_high_volume string, network_status string, npi_bucket string,
        panel_flag string, telehealth_flag string, quality_score double,
        prescribing_behavior_segment string, npi string, fax string""",
    "fact_benefit_request": """
        transaction_id string, ts_request_utc string, member_sk bigint, plan_sk bigint,
        prescriber_sk bigint, pharmacy_sk bigint, ndc string, days_supply int, quantity int,
        channel string, request_origin string, is_test string, correlation_id string,
        request_status string, ip_address string""",
    "fact_price_quote": """
        transaction_id string, patient_plan_type string, plan_id string, drug_ndc string,
        pharmacy_type string, requested_dosage string, requested_quantity int, price_quote double,
        prior_auth_required string, step_therapy_flag string, deductible_remaining double,
        oop_remaining double, response_timestamp_utc timestamp""",
    "fact_covered_alternative": """
        alt_row_id string, transaction_id string, alt_rank int, alt_drug_ndc string,
        alt_drug_name string, alt_drug_type string, alt_dosage string, alt_quantity int,
        alt_pharmacy_type string, alt_price_quote double, alt_prior_auth_required string,
        formulary_tier int, is_preferred string""",
    "fact_claim": """
        claim_id string, member_sk bigint, plan_sk bigint, pharmacy_sk bigint, ndc string,
        fill_date_utc timestamp, quantity int, days_supply int, paid_amount double,
        member_oop_amount double, claim_status string, reversal_flag string, is_mail_order string""",
    "formulary_rule": """
        rule_id string, plan_id string, ndc string, rule_type string, min_age int, max_age int,
        gender_restriction string, max_quantity int, tier int, preferred_flag string,
        effective_start_date date, effective_end_date date, is_active string""",
    "pa_request": """
        pa_request_id string, transaction_id string, member_sk bigint, plan_sk bigint, ndc string,
        request_channel string, request_timestamp_utc timestamp, decision_status string,
        decision_timestamp_utc timestamp, reason_code string, turnaround_hours int,
        overridden_flag string, appeal_flag string""",
    "audit_event": """
        audit_event_id string, transaction_id string, event_timestamp_utc timestamp,
        event_type string, source_system string, user_role string, is_service_account string,
        request_ip_bucket string, success_flag string, latency_ms int, retry_count int,
        region_code string""",
}

MEMBERS = "dim_member"
PLANS = "dim_plan"
DRUGS = "dim_drug"
PHARMACIES = "dim_pharmacy"
PRESCRIBERS = "dim_prescriber"
REQUESTS = "fact_benefit_request"
QUOTES = "fact_price_quote"
ALTERNATIVES = "fact_covered_alternative"
CLAIMS = "fact_claim"
RULES = "formulary_rule"
PRIOR_AUTHS = "pa_request"
AUDIT_EVENTS = "audit_event"


def get_declared_types(feed: str) -> dict[str, str]:
    """Return a mapping of the feed's column names to their types, in schema order."""
    return dict(field.split() for field in FEED_SCHEMAS[feed].split(","))


def get_declared_columns(feed: str) -> list[str]:
    """Return the feed's column names in schema order."""
    return list(get_declared_types(feed))
