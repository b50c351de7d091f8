"""Detect schema drift by comparing the inferred and declared column types of CSV feeds."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from copaylake.functions.times import parse_timestamp
from copaylake.operators.rows import create_local_df, stack
from copaylake.sources.concurrency import for_each_table
from copaylake.sources.landing import Landing
from copaylake.sources.schemas import get_declared_types

# Bit flag for each type narrower than string, in order of inference precedence.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}

_HEADER_SCHEMA = (
    "place int, table_name string, column_name string, declared_type string"
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def detect_schema_drift(landing: Landing, feeds: Iterable[str]) -> DataFrame:
    """Compare each feed column's declared type with the narrowest type that fits all of its values.

    This shows what schema inference would produce, for example ``int`` for a ``bigint`` key whose
    values are still small. Undeclared columns are flagged as drifted.
    """

    def profile_types(feed: str) -> DataFrame:
        raw_df = landing.read_text(feed)
        declared_types = get_declared_types(feed)
        fields = raw_df.select(F.posexplode(F.array("*")).alias("place", "field"))
        type_masks = fields.groupBy("place").agg(
            F.bit_and(_compatible_type_mask(F.col("field"))).alias("fitting")
        )
        header = [
            (index, feed, name, declared_types.get(name.lower()))
            for index, name in enumerate(raw_df.columns)
        ]
        return create_local_df(landing.spark, _HEADER_SCHEMA, header).join(
            type_masks, "place", "left"
        )

    candidate_types = [
        F.when(F.col("fitting").bitwiseAND(bit) != 0, name)
        for name, bit in _TYPE_BITS.items()
    ]
    return (
        stack(for_each_table(landing.spark, feeds, profile_types).values())
        .withColumn("inferred_type", F.coalesce(*candidate_types, F.lit("string")))
        .withColumn(
            "drifted", ~F.col("inferred_type").eqNullSafe(F.col("declared_type"))
        )
        .drop("place", "fitting")
    )


def _compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the types that can hold the value. An empty field gives null, which excludes no type."""

    def to_mask(*type_names: str) -> int:
        return sum(_TYPE_BITS[name] for name in type_names)

    def can_cast_to(type_name: str) -> Column:
        return value.try_cast(type_name).isNotNull()

    integer_value = value.try_cast("bigint")
    integer_mask = (
        F.when(
            integer_value.between(-(2**31), 2**31 - 1),
            to_mask("int", "bigint", "double"),
        )
        .when(integer_value.isNotNull(), to_mask("bigint", "double"))
        .otherwise(to_mask("double"))
    )
    # Check the first character up front: it identifies most plain strings and is far cheaper than the regexes.
    return (
        F.when(F.ascii(value) > ord("9"), to_mask())
        .when(value.rlike(_INTEGER_PATTERN), integer_mask)
        .when(value.rlike(_NUMBER_PATTERN), to_mask("double"))
        .when(
            value.rlike(_DATE_PATTERN) & can_cast_to("date"),
            to_mask("date", "timestamp"),
        )
        .when(parse_timestamp(value).isNotNull(), to_mask("timestamp"))
        .when(value.isNotNull(), to_mask())
    )
