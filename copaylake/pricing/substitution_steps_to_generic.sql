WITH RECURSIVE
offers AS (
    SELECT DISTINCT drug_ndc, alt_drug_ndc
    FROM fact_price_quote JOIN fact_covered_alternative USING (transaction_id)
    WHERE drug_ndc IS NOT NULL
),
ways (ndc, step_cnt, generic_ndc) USING KEY (ndc) AS (
    SELECT ndc, 0, ndc FROM $current_drugs WHERE is_generic = 'Y'
    UNION ALL
    SELECT o.drug_ndc, min(w.step_cnt) + 1, min(w.generic_ndc)
    FROM ways w JOIN offers o ON o.alt_drug_ndc = w.ndc
    WHERE o.drug_ndc NOT IN (SELECT ndc FROM recurring.ways)
    GROUP BY o.drug_ndc
)
SELECT drug_ndc, step_cnt, generic_ndc
FROM (SELECT DISTINCT drug_ndc FROM fact_price_quote WHERE drug_ndc IS NOT NULL)
LEFT JOIN ways ON ndc = drug_ndc
