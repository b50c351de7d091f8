"""Looking at query plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_explain_output(rows: DataFrame, mode: str = "simple") -> str:
    """The plan as text. After ``collect`` it shows what adaptive execution made of it."""
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain(mode)
    return printed.getvalue()


def get_final_plan(rows: DataFrame) -> str:
    """Run the query, and return the plan that adaptive execution ended up with."""
    rows.collect()
    return get_explain_output(rows).partition("== Initial Plan ==")[0]
