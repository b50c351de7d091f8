WITH
offers AS (
    SELECT DISTINCT alt_row_id, alt_drug_ndc, alt_quantity, alt_price_quote
    FROM fact_covered_alternative
    WHERE alt_price_quote IS NOT NULL
),
peers AS (
    SELECT
        alt_drug_ndc, alt_quantity, count(*) AS peer_cnt,
        list(alt_price_quote ORDER BY alt_price_quote)[(count(*) + 3) // 4] AS q1,
        list(alt_price_quote ORDER BY alt_price_quote)[(3 * count(*) + 3) // 4] AS q3
    FROM offers
    GROUP BY alt_drug_ndc, alt_quantity
    HAVING count(*) >= 20
)
SELECT offers.*, peer_cnt, q1, q3
FROM offers JOIN peers USING (alt_drug_ndc, alt_quantity)
WHERE round(alt_price_quote * 100)
    NOT BETWEEN round((q1 - 3 * (q3 - q1)) * 100) AND round((q3 + 3 * (q3 - q1)) * 100)
