WITH
requested AS (SELECT transaction_id FROM fact_benefit_request WHERE transaction_id IS NOT NULL),
quoted AS (SELECT transaction_id FROM fact_price_quote WHERE transaction_id IS NOT NULL),
received AS (SELECT transaction_id FROM audit_event WHERE event_type = 'RECEIVED'),
responded AS (SELECT transaction_id FROM audit_event WHERE event_type = 'RESPONDED'),
inverted AS (
    SELECT transaction_id
    FROM audit_event
    GROUP BY transaction_id
    HAVING min(event_timestamp_utc) FILTER (event_type = 'RESPONDED')
        < min(event_timestamp_utc) FILTER (event_type = 'RECEIVED')
)
SELECT *, 'receipt_not_logged' AS finding FROM (FROM requested EXCEPT FROM received)
UNION ALL SELECT *, 'response_not_logged' FROM (FROM quoted EXCEPT FROM responded)
UNION ALL SELECT *, 'response_without_quote' FROM ((FROM requested INTERSECT FROM responded) EXCEPT FROM quoted)
UNION ALL SELECT *, 'response_before_receipt' FROM ((FROM requested UNION FROM quoted) INTERSECT FROM inverted)
