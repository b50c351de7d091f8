SELECT * FROM $silver_price_quote
