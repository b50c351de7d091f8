"""Synthetic corpora and brute-force reference helpers."""

from collections.abc import Callable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.compare import assert_same_table

# Names that the operators use for temporary columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "id",
    "node",
    "_key",
    "_KEY_",
    "_entry",
    "_findings",
    "_place",
    "block",
    "count",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  Two  spaces,\ttabs\r\nand a line break. ",
    "Grüße İstanbul ΟΔΟΣ é 😀 漢字かな ▁mark \u00a0 \x00 \U0010ffff",
    "It's <|endoftext|> they're <s> 12345!!! a's.b",
)


def table(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in (*CONFLICTING_COLUMN_NAMES, *extra_cols)}
    )


def assert_input_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == "own" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def random_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def brute_force_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """Return (smallest node in its connected component, degree) for each of ``num_nodes`` nodes."""
    adjacency = [
        [other for other in range(num_nodes) if other != node and has_edge(node, other)]
        for node in range(num_nodes)
    ]
    component_ids = {}
    for root in range(num_nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return [(component_ids[node], len(adjacency[node])) for node in range(num_nodes)]


def assert_matches_reference_sql(
    result: DataFrame, query: str, data_dir: str, table_name: str
) -> None:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
        assert_same_table(result.toArrow(), pa.table(conn.sql(query)))
