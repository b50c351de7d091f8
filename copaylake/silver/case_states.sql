SELECT *
FROM pa_request
QUALIFY row_number() OVER (
    PARTITION BY pa_request_id
    ORDER BY decision_timestamp_utc DESC NULLS LAST, transaction_id DESC NULLS LAST,
        member_sk DESC NULLS LAST, plan_sk DESC NULLS LAST, ndc DESC NULLS LAST,
        request_channel DESC NULLS LAST, request_timestamp_utc DESC NULLS LAST,
        decision_status DESC NULLS LAST, reason_code DESC NULLS LAST, turnaround_hours DESC NULLS LAST,
        overridden_flag DESC NULLS LAST, appeal_flag DESC NULLS LAST
) = 1
