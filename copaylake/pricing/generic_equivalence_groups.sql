WITH RECURSIVE
offers AS (
    SELECT DISTINCT drug_ndc, alt_drug_ndc
    FROM fact_price_quote JOIN fact_covered_alternative USING (transaction_id)
    WHERE lower(alt_drug_type) = 'generic' AND drug_ndc <> alt_drug_ndc
),
links (one, other) AS (FROM offers UNION SELECT alt_drug_ndc, drug_ndc FROM offers),
reach (ndc, other) AS (
    SELECT one, one FROM links
    UNION
    SELECT r.ndc, l.other FROM reach r JOIN links l ON l.one = r.other
)
SELECT ndc, min(other) AS group_ndc, count(*) AS group_size FROM reach GROUP BY ALL
