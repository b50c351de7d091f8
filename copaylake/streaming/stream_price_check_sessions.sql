WITH
checks AS (
    SELECT
        *,
        epoch_us(ts_request_utc) - epoch_us(lag(ts_request_utc) OVER in_order) > 1800000000 AS after_gap
    FROM $silver_benefit_request
    WHERE member_sk IS NOT NULL AND transaction_id IS NOT NULL AND ts_request_utc IS NOT NULL
    WINDOW in_order AS (PARTITION BY member_sk ORDER BY ts_request_utc)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY member_sk ORDER BY ts_request_utc) AS session_no
    FROM checks
)
SELECT
    member_sk,
    min(ts_request_utc) AS session_start,
    max(ts_request_utc) AS session_end,
    count(DISTINCT transaction_id) AS txn_cnt,
    count(DISTINCT pharmacy_sk) AS pharmacy_cnt
FROM numbered
GROUP BY member_sk, session_no
