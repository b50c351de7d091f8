SELECT
    r.transaction_id,
    r.ts_request_utc AS request_ts,
    min(q.response_timestamp_utc) AS response_ts,
    (epoch_us(response_ts) - epoch_us(r.ts_request_utc)) // 1000 AS wait_ms,
    if(response_ts IS NULL, 'unanswered', 'answered') AS outcome
FROM $silver_benefit_request r
LEFT JOIN fact_price_quote q
    ON q.transaction_id = r.transaction_id
    AND epoch_us(q.response_timestamp_utc) - epoch_us(r.ts_request_utc) BETWEEN 0 AND 300000000
WHERE r.transaction_id IS NOT NULL AND r.ts_request_utc IS NOT NULL
GROUP BY r.transaction_id, r.ts_request_utc
