WITH
r AS (
    SELECT transaction_id, count(*) AS requests, min(ts_request_utc) AS request_ts
    FROM $silver_benefit_request GROUP BY ALL
),
q AS (
    SELECT
        transaction_id, count(*) AS quotes, min(response_timestamp_utc) AS response_ts,
        min(price_quote) AS lowest_price
    FROM fact_price_quote GROUP BY ALL
),
a AS (
    SELECT transaction_id, min(alt_price_quote) AS lowest_alt_price, count(DISTINCT alt_row_id) AS offers
    FROM fact_covered_alternative GROUP BY ALL
),
p AS (SELECT transaction_id, count(DISTINCT pa_request_id) AS cases FROM pa_request GROUP BY ALL),
e AS (
    SELECT
        transaction_id, count(DISTINCT audit_event_id) AS events,
        count(DISTINCT audit_event_id) FILTER (success_flag = 'N') AS failures
    FROM audit_event GROUP BY ALL
)
SELECT
    transaction_id, requests IS NOT NULL AS has_request, quotes IS NOT NULL AS has_quote, request_ts,
    response_ts, lowest_price, lowest_alt_price, coalesce(offers, 0) AS alt_cnt, coalesce(cases, 0) AS pa_cnt,
    coalesce(events, 0) AS event_cnt, coalesce(failures, 0) AS failed_event_cnt
FROM r
FULL JOIN q USING (transaction_id)
FULL JOIN a USING (transaction_id)
FULL JOIN p USING (transaction_id)
FULL JOIN e USING (transaction_id)
WHERE transaction_id IS NOT NULL
