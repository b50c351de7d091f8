"""Silver tables: conformed, de-identified facts enriched with dimension attributes."""
