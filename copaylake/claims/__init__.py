"""Claims analytics: actual member and plan spend, and how it compares with quotes."""
