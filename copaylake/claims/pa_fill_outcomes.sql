WITH cases AS (
    SELECT decision_status, request_channel, (
        SELECT min(claim.fill_date_utc::date - state.request_timestamp_utc::date)
        FROM $standing_claims AS claim
        WHERE claim.member_sk = state.member_sk AND claim.ndc = state.ndc
            AND claim.fill_date_utc::date - state.request_timestamp_utc::date BETWEEN 0 AND 30
    ) AS days_to_fill
    FROM $case_states AS state
    WHERE member_sk IS NOT NULL AND ndc IS NOT NULL AND request_timestamp_utc IS NOT NULL
)
SELECT
    decision_status,
    request_channel,
    count(*) AS case_cnt,
    count(days_to_fill) AS filled_cnt,
    filled_cnt / case_cnt AS fill_rate,
    avg(days_to_fill) AS avg_days_to_fill
FROM cases
GROUP BY decision_status, request_channel
