SELECT
    o.*,
    p.pa_required_cnt,
    (
        SELECT count(*) FROM $alt_savings_detail d
        WHERE d.patient_plan_type IS NOT DISTINCT FROM o.patient_plan_type
    ) AS detail_cnt,
    (
        SELECT coalesce(sum(positive_savings_cases), 0)::bigint FROM $alt_savings_summary s
        WHERE s.patient_plan_type IS NOT DISTINCT FROM o.patient_plan_type
    ) AS positive_savings_cases
FROM $avg_oop_by_plan_type o
JOIN $prior_auth_rates_by_plan_type p ON p.patient_plan_type IS NOT DISTINCT FROM o.patient_plan_type
