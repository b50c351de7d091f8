"""Data quality checks for the feeds: invalid rows, duplicate keys, orphan keys and schema drift."""
