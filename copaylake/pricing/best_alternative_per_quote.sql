SELECT
    q.transaction_id, q.drug_ndc, q.price_quote, a.alt_row_id, a.alt_drug_ndc, a.alt_drug_type,
    a.alt_price_quote, round(q.price_quote - a.alt_price_quote, 2) AS savings
FROM $current_quotes q
LEFT JOIN fact_covered_alternative a ON a.transaction_id = q.transaction_id AND a.alt_price_quote < q.price_quote
QUALIFY row_number() OVER (
    PARTITION BY q.transaction_id ORDER BY a.alt_price_quote, a.alt_rank NULLS LAST, a.alt_row_id
) = 1
