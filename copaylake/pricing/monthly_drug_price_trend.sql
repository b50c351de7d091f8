WITH months AS (
    SELECT
        drug_ndc, date_trunc('month', response_timestamp_utc AT TIME ZONE 'UTC')::date AS month_start,
        count(*) AS quote_cnt, sum(price_quote) AS price, sum(requested_quantity) AS units
    FROM (SELECT DISTINCT * FROM fact_price_quote)
    WHERE drug_ndc IS NOT NULL AND response_timestamp_utc IS NOT NULL
        AND price_quote >= 0 AND requested_quantity > 0
    GROUP BY ALL
)
SELECT
    drug_ndc,
    month_start,
    quote_cnt,
    price / units AS unit_price,
    price / units / (
        SELECT nullif(b.price / b.units, 0) FROM months b
        WHERE b.drug_ndc = m.drug_ndc AND date_diff('month', b.month_start, m.month_start) = 1
    ) AS prior_month_ratio,
    (
        SELECT sum(b.price) / sum(b.units) FROM months b
        WHERE b.drug_ndc = m.drug_ndc AND date_diff('month', b.month_start, m.month_start) BETWEEN 0 AND 2
    ) AS unit_price_3m
FROM months m
