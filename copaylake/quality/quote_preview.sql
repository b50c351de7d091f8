SELECT * FROM fact_price_quote ORDER BY ALL NULLS LAST LIMIT 5
