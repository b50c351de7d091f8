"""Landing to Bronze: a typed, one-to-one copy of every feed."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copaylake.operators.rows import stack
from copaylake.sources import filesystem
from copaylake.sources.concurrency import for_each_table
from copaylake.sources.landing import Landing
from copaylake.sources.schemas import FEED_SCHEMAS
from copaylake.sources.stores import Store

log = logging.getLogger(__name__)


def ingest(
    landing: Landing, bronze: Store, feeds: Collection[str] = FEED_SCHEMAS
) -> dict[str, DataFrame]:
    """Overwrite one Bronze table per feed. If any feed is missing, nothing is written."""
    missing = [landing.address(feed) for feed in feeds if not landing.exists(feed)]
    if missing:
        raise FileNotFoundError(f"Missing feeds: {', '.join(missing)}")
    return for_each_table(
        bronze.spark, feeds, lambda feed: bronze.write(feed, landing.read(feed))
    )


def ingest_available(
    landing: Landing, bronze: Store, feeds: Collection[str] = FEED_SCHEMAS
) -> DataFrame:
    """Ingest the available feeds and report whether each feed was loaded or skipped."""
    loaded = ingest(landing, bronze, [feed for feed in feeds if landing.exists(feed)])

    def build_status_row(feed: str) -> DataFrame:
        if feed in loaded:
            folder = F.lit(filesystem.base_name(landing.root))
            return loaded[feed].agg(F.lit(feed), F.lit("loaded"), folder, F.count("*"))
        log.warning("Skipped %s, which has not arrived", landing.address(feed))
        null_cols = [F.lit(None).cast("string"), F.lit(None).cast("bigint")]
        return bronze.spark.range(1, numPartitions=1).select(
            F.lit(feed), F.lit("skipped"), *null_cols
        )

    return stack(
        build_status_row(feed).toDF("table_name", "status", "source_folder", "row_cnt")
        for feed in feeds
    )
