"""Build the tables of one layer in dependency order."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from copaylake.sources.concurrency import for_each_table
from copaylake.sources.stores import Store


class TableSpec(NamedTuple):
    """A table's transformation and input tables.

    ``inputs`` come from the upstream layer or, for summary tables, from the same layer.
    """

    derive: Callable[..., DataFrame]
    inputs: Sequence[str]


Layer = Mapping[str, TableSpec]


def build_layer(layer: Layer, source: Store, target: Store) -> dict[str, DataFrame]:
    """Overwrite all tables in the layer and return them as read back from ``target``."""
    return run_in_build_order(
        target.spark, layer, lambda name: build_table(name, layer, source, target)
    )


def build_table(name: str, layer: Layer, source: Store, target: Store) -> DataFrame:
    """Overwrite one table in the layer and return it as read back from ``target``."""
    inputs = [
        (target if input_name in layer else source).read(input_name)
        for input_name in layer[name].inputs
    ]
    return target.write(name, layer[name].derive(*inputs))


def run_in_build_order(
    spark: SparkSession, layer: Layer, job: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Run ``job`` concurrently for tables that depend only on the upstream layer, then for the summary tables."""
    summary_tables = [
        name for name, spec in layer.items() if layer.keys() & spec.inputs
    ]
    base_results = for_each_table(
        spark, [name for name in layer if name not in summary_tables], job
    )
    return base_results | for_each_table(spark, summary_tables, job)
