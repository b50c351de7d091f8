SELECT
    r.transaction_id,
    r.member_sk,
    r.plan_sk,
    (r.ts_request_utc AT TIME ZONE 'UTC')::date AS request_date,
    CASE
        WHEN r.member_sk IS NULL THEN 'no_member'
        WHEN m.member_sk IS NULL THEN 'unknown_member'
        WHEN request_date IS NULL THEN 'no_time'
        WHEN request_date < m.enrollment_start_date OR request_date > m.enrollment_end_date THEN 'not_enrolled'
        WHEN (p.plan_id = m.plan_id) IS NOT TRUE THEN 'other_plan'
        ELSE 'eligible'
    END AS verdict
FROM $silver_benefit_request r
LEFT JOIN dim_member m ON m.member_sk = r.member_sk
LEFT JOIN dim_plan p ON p.plan_sk = r.plan_sk
