"""Privacy controls that keep personally identifiable information (PII) out of the analytical layers."""
