SELECT
    a.alt_row_id,
    if(a.alt_price_quote >= 0, round(q.price_quote - a.alt_price_quote, 2), NULL) AS saving,
    if(
        bool_or(
            r.member_sk IS NOT NULL AND (a.alt_drug_ndc = q.drug_ndc) IS NOT TRUE
            AND (q.response_timestamp_utc AT TIME ZONE 'UTC')::date + 30
                <= (SELECT (max(fill_date_utc) AT TIME ZONE 'UTC')::date FROM fact_claim)
        ),
        count(c.claim_id) > 0,
        NULL
    ) AS was_taken
FROM fact_covered_alternative a
JOIN $current_quotes q USING (transaction_id)
LEFT JOIN fact_benefit_request r USING (transaction_id)
LEFT JOIN $standing_claims c
    ON c.member_sk = r.member_sk AND c.ndc = a.alt_drug_ndc
    AND (c.fill_date_utc AT TIME ZONE 'UTC')::date - (q.response_timestamp_utc AT TIME ZONE 'UTC')::date
        BETWEEN 0 AND 30
GROUP BY a.alt_row_id, saving
