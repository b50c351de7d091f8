"""Single-pass table profiles and control totals for reconciling layers.

Per-column metrics are built as SQL strings, because building them from ``Column`` objects takes
thousands of JVM calls for a wide table.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from copaylake.functions.names import quoted
from copaylake.operators.rows import stack


def compute_column_stats(
    name: str,
    table: DataFrame,
    columns: Sequence[str],
    build_exprs: Callable[[str, DataType], str],
) -> DataFrame:
    """Return one row for each of ``columns``, with ``table_name``, ``column_name`` and its metrics.

    ``build_exprs`` takes a column's quoted name and data type, and returns a SQL select list of aggregates.
    """
    structs = ", ".join(
        f"struct({build_exprs(quoted(column), table.schema[column].dataType)})"
        for column in columns
    )
    stats = table.selectExpr(f"array({structs}) AS figures").selectExpr(
        "posexplode(figures) AS (place, figures)"
    )
    column_name = F.lit(list(columns))[F.col("place")]
    return stats.select(
        F.lit(name).alias("table_name"), column_name.alias("column_name"), "figures.*"
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, row count, null count and (for strings) character count per table and column."""

    def build_exprs(column: str, data_type: DataType) -> str:
        char_count = (
            f"coalesce(sum(length({column})), 0)"
            if isinstance(data_type, StringType)
            else "bigint(NULL)"
        )
        return f"{data_type.simpleString()!r} AS data_type, {_null_count_exprs(column, data_type)}, {char_count} AS char_cnt"

    return stack(
        compute_column_stats(name, table, table.columns, build_exprs)
        for name, table in tables.items()
    )


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and null count per table and column."""
    return stack(
        compute_column_stats(name, table, table.columns, _null_count_exprs)
        for name, table in tables.items()
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and sum per table and numeric column."""

    def build_exprs(column: str, _: DataType) -> str:
        return f"count(*) AS row_cnt, sum(double({column})) AS total"

    def get_numeric_cols(table: DataFrame) -> list[str]:
        return [
            field.name
            for field in table.schema
            if isinstance(field.dataType, NumericType)
        ]

    return stack(
        compute_column_stats(name, table, get_numeric_cols(table), build_exprs)
        for name, table in tables.items()
    )


def compute_table_size(name: str, table: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return one row with ``table_name``, ``column_cnt``, ``row_cnt`` and any extra aggregates or labels."""
    return table.agg(
        F.lit(name).alias("table_name"),
        F.lit(len(table.columns)).alias("column_cnt"),
        F.count("*").alias("row_cnt"),
        *extra_cols,
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's size, the distinct count of its first column and its null cell count."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        null_cells = " + ".join(
            f"int({quoted(column)} IS NULL)" for column in table.columns
        )
        key_count = F.count_distinct(quoted(table.columns[0])).alias("key_cnt")
        return compute_table_size(
            name,
            table,
            key_count,
            F.expr(f"coalesce(sum({null_cells}), 0) AS null_cell_cnt"),
        )

    return stack(profile_table(name, table) for name, table in tables.items())


def preview(table: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows sorted by all columns, nulls last, so the result is independent of storage layout."""
    return table.orderBy(
        *(F.asc_nulls_last(quoted(column)) for column in table.columns)
    ).limit(num_rows)


def _null_count_exprs(column: str, _: DataType) -> str:
    return f"count(*) AS row_cnt, count(*) - count({column}) AS null_cnt"
