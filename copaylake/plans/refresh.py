"""Refresh several layers in one call. Each layer starts only after its upstream layer succeeds."""

import logging
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copaylake.operators.profile import compute_table_size
from copaylake.operators.rows import stack
from copaylake.plans.bronze import ingest
from copaylake.plans.gold import GOLD
from copaylake.plans.layer import Layer, build_layer, build_table, run_in_build_order
from copaylake.plans.silver import SILVER
from copaylake.sources import filesystem
from copaylake.sources.landing import Landing
from copaylake.sources.stores import FolderStore, Store

log = logging.getLogger(__name__)


def rebuild_lake(
    landing: Landing, bronze: Store, silver: Store, gold: Store
) -> DataFrame:
    """Overwrite Bronze, Silver and Gold from the CSV feeds, and return each table's row and column counts."""
    tables_by_layer = {
        "bronze": ingest(landing, bronze),
        "silver": build_layer(SILVER, bronze, silver),
        "gold": build_layer(GOLD, silver, gold),
    }
    sizes = stack(
        compute_table_size(name, table, F.lit(layer_name).alias("layer"))
        for layer_name, tables in tables_by_layer.items()
        for name, table in tables.items()
    )
    return sizes.select("layer", "table_name", "column_cnt", "row_cnt")


def refresh(
    bronze: Store, silver: FolderStore, gold: FolderStore, run_id: str
) -> DataFrame:
    """Run a resumable refresh of Silver and Gold.

    To resume, rerun with the same ``run_id``, such as the business date. Tables already completed by
    that run are skipped and reported as ``kept``; the rest are ``built``. A new ID rebuilds all tables.

    Completion is tracked by a run-specific marker file, added to the table's folder after a
    successful write. Overwriting a folder clears its markers, so neither partial output nor an
    earlier run's output can be mistaken for a table completed by this run.
    """
    reports = [
        *_resume_layer("silver", SILVER, bronze, silver, run_id),
        *_resume_layer("gold", GOLD, silver, gold, run_id),
    ]
    return stack(reports).select("layer", "table_name", "action", "row_cnt")


def _resume_layer(
    layer_name: str, layer: Layer, source: Store, target: FolderStore, run_id: str
) -> Iterable[DataFrame]:
    def build_if_needed(name: str) -> DataFrame:
        marker_path = filesystem.join(
            target.address(name), f"_FINISHED.{quote(run_id, safe='')}"
        )
        if filesystem.exists(target.spark, marker_path):
            log.info("Kept %s, which run %s has finished", target.address(name), run_id)
            action, table = "kept", target.read(name)
        else:
            action = "built"
            table = build_table(name, layer, source, target)
            filesystem.touch(target.spark, marker_path)
        return compute_table_size(
            name, table, F.lit(layer_name).alias("layer"), F.lit(action).alias("action")
        )

    return run_in_build_order(target.spark, layer, build_if_needed).values()
