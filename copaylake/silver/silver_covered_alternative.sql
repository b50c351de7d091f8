SELECT * FROM fact_covered_alternative
