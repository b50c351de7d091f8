"""Every job that needs nothing but a folder of typed feeds, by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from copaylake.claims.adherence import early_refills, medication_adherence
from copaylake.claims.follow_up import (
    pa_fill_outcomes,
    quote_abandonment_rates,
    quote_claim_accuracy,
    realized_generic_switch_rate,
)
from copaylake.claims.spending import (
    member_oop_accumulator,
    member_oop_by_plan_and_segment,
    pharmacy_price_index,
    spend_per_member_month,
)
from copaylake.claims.trends import drug_spend_trend_drivers
from copaylake.formulary.rules import (
    formulary_flag_audit,
    formulary_rule_match,
    formulary_rule_timeline,
)
from copaylake.formulary.step_therapy import step_therapy_compliance
from copaylake.gold.generic_switches import (
    generic_switch_flags,
    generic_switch_rate_by_plan,
    generic_switch_rate_by_plan_txn,
    generic_switch_rate_global,
)
from copaylake.gold.plan_prices import avg_oop_by_plan, dod_vs_commercial_oop
from copaylake.gold.plan_types import (
    avg_oop_by_plan_type,
    prior_auth_rates_by_plan_type,
    restriction_rates_by_plan_type,
    step_therapy_rates_by_plan_type,
)
from copaylake.gold.savings import alt_savings_detail, alt_savings_summary
from copaylake.models.access import audit_access_anomalies
from copaylake.models.claims import claim_oop_model, claim_reversal_model
from copaylake.models.denials import pa_denial_model
from copaylake.models.ranking import alternative_ranking_model
from copaylake.models.segments import member_cost_segments
from copaylake.models.volume import daily_quote_volume_forecast
from copaylake.operations.audit import (
    audit_daily_service_levels,
    audit_outage_periods,
    audit_trail_gaps,
    audit_transaction_timeline,
)
from copaylake.operations.prescribers import prescriber_generic_scorecard
from copaylake.operations.prior_auth import (
    pa_daily_backlog,
    pa_turnaround_by_channel,
    prior_auth_rate_by_drug_class,
)
from copaylake.operations.requests import (
    approx_request_reach,
    request_eligibility_check,
    request_funnel_by_channel,
)
from copaylake.operations.transactions import transaction_overview
from copaylake.plans.clean_quotes import clean_quote_kpi_build
from copaylake.plans.members import member_gold_build
from copaylake.plans.silver import silver_layer_build
from copaylake.pricing.alternatives import (
    alternative_price_outliers,
    approx_most_offered_drugs,
    best_alternative_per_quote,
    top_savings_drugs,
)
from copaylake.pricing.quotes import (
    approx_price_percentiles,
    dod_vs_commercial_by_drug,
    monthly_drug_price_trend,
    quote_cost_subtotals,
)
from copaylake.pricing.substitutions import (
    generic_equivalence_groups,
    substitution_steps_to_generic,
)
from copaylake.privacy.anonymity import member_reidentification_risk
from copaylake.privacy.identity import member_identity_resolution
from copaylake.privacy.release import public_price_release
from copaylake.privacy.sweep import phi_column_sweep
from copaylake.quality.keys import (
    key_uniqueness_report,
    member_key_profile,
    referential_integrity_report,
)
from copaylake.quality.quarantine import quote_quarantine, request_quarantine
from copaylake.quality.samples import audit_review_sample, quote_preview
from copaylake.silver.alternatives import (
    silver_alt_enriched,
    silver_covered_alternative,
)
from copaylake.silver.members import (
    member_price_silver,
    silver_claims_enriched,
    silver_member,
)
from copaylake.silver.normalized import silver_quote_normalized
from copaylake.silver.prescribers import silver_prescriber
from copaylake.silver.quotes import silver_price_quote
from copaylake.silver.requests import silver_benefit_request
from copaylake.streaming.answers import stream_request_quote_match
from copaylake.streaming.audit import stream_audit_failure_alerts, stream_event_kpis
from copaylake.streaming.cases import stream_pa_case_status
from copaylake.streaming.quotes import (
    stream_hourly_quote_kpis,
    stream_silver_price_quote,
)
from copaylake.streaming.savings import stream_alt_savings
from copaylake.streaming.sessions import stream_price_check_sessions

# Each takes a session and the folder. Those that write tables also take an ``output_dir``.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        alt_savings_detail,
        alt_savings_summary,
        alternative_price_outliers,
        alternative_ranking_model,
        approx_most_offered_drugs,
        approx_price_percentiles,
        approx_request_reach,
        audit_access_anomalies,
        audit_daily_service_levels,
        audit_outage_periods,
        audit_review_sample,
        audit_trail_gaps,
        audit_transaction_timeline,
        avg_oop_by_plan,
        avg_oop_by_plan_type,
        best_alternative_per_quote,
        claim_oop_model,
        claim_reversal_model,
        clean_quote_kpi_build,
        daily_quote_volume_forecast,
        dod_vs_commercial_by_drug,
        dod_vs_commercial_oop,
        drug_spend_trend_drivers,
        early_refills,
        formulary_flag_audit,
        formulary_rule_match,
        formulary_rule_timeline,
        generic_equivalence_groups,
        generic_switch_flags,
        generic_switch_rate_by_plan,
        generic_switch_rate_by_plan_txn,
        generic_switch_rate_global,
        key_uniqueness_report,
        medication_adherence,
        member_cost_segments,
        member_gold_build,
        member_identity_resolution,
        member_key_profile,
        member_oop_accumulator,
        member_oop_by_plan_and_segment,
        member_price_silver,
        member_reidentification_risk,
        monthly_drug_price_trend,
        pa_daily_backlog,
        pa_denial_model,
        pa_fill_outcomes,
        pa_turnaround_by_channel,
        pharmacy_price_index,
        phi_column_sweep,
        prescriber_generic_scorecard,
        prior_auth_rate_by_drug_class,
        prior_auth_rates_by_plan_type,
        public_price_release,
        quote_abandonment_rates,
        quote_claim_accuracy,
        quote_cost_subtotals,
        quote_preview,
        quote_quarantine,
        realized_generic_switch_rate,
        referential_integrity_report,
        request_eligibility_check,
        request_funnel_by_channel,
        request_quarantine,
        restriction_rates_by_plan_type,
        silver_alt_enriched,
        silver_benefit_request,
        silver_claims_enriched,
        silver_covered_alternative,
        silver_layer_build,
        silver_member,
        silver_prescriber,
        silver_price_quote,
        silver_quote_normalized,
        spend_per_member_month,
        step_therapy_compliance,
        step_therapy_rates_by_plan_type,
        stream_alt_savings,
        stream_audit_failure_alerts,
        stream_event_kpis,
        stream_hourly_quote_kpis,
        stream_pa_case_status,
        stream_price_check_sessions,
        stream_request_quote_match,
        stream_silver_price_quote,
        substitution_steps_to_generic,
        top_savings_drugs,
        transaction_overview,
    )
}
