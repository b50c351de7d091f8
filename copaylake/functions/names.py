"""Escaping for column names that come from source feeds."""


def quoted(name: str) -> str:
    """Backtick-quote a column name so it resolves literally, even if it contains dots or spaces."""
    return f"`{name.replace('`', '``')}`"
