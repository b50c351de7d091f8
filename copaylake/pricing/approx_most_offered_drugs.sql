SELECT alt_drug_ndc, count(*) AS approx_offer_cnt, (sum(count(*)) OVER ())::bigint AS total_offer_cnt
FROM fact_covered_alternative
WHERE alt_drug_ndc IS NOT NULL
GROUP BY alt_drug_ndc
QUALIFY approx_offer_cnt * 500 >= total_offer_cnt
