"""Match addresses to the geography dimension across spelling variants."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.changes.logs import (
    CHANGE_KEY,
    CUSTOMER_LOG,
    UPSERT_FILTER,
    deduplicate_changes,
)
from tallyhouse.functions.addresses import ADDRESS
from tallyhouse.functions.text import normalized
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.key_maps import with_lowest_key
from tallyhouse.sources.scratch import materialize_with_metrics
from tallyhouse.sources.source import SourceFolder
from tallyhouse.staging.dimensions import (
    get_distinct_addresses,
    build_staging_dimension,
)

logger = logging.getLogger(__name__)

UNKNOWN_GEOGRAPHY_KEY = 0
MATCH_COUNTS = {
    "with_geography": f"count_if(geography_key <> {UNKNOWN_GEOGRAPHY_KEY})",
    "without_geography": f"count_if(geography_key = {UNKNOWN_GEOGRAPHY_KEY})",
}


def with_matching_geography(df: DataFrame, geography_df: DataFrame) -> DataFrame:
    """Add the count of matching geography rows and their lowest key. Addresses in `df` must already be normalized."""
    by_address = normalized(geography_df, *ADDRESS).groupBy(*ADDRESS)
    matches_df = by_address.agg(
        count("*").alias("matching_rows"), F.min("geography_key").alias("geography_key")
    )
    return lookup(df, matches_df, *ADDRESS).fillna(
        {"matching_rows": 0, "geography_key": UNKNOWN_GEOGRAPHY_KEY}
    )


def with_matching_geography_key(df: DataFrame, geography_df: DataFrame) -> DataFrame:
    """Add the same key as `with_matching_geography` without the match count, so stored rows need not be shuffled."""
    keyed_df = with_lowest_key(
        df, normalized(geography_df, *ADDRESS), ADDRESS, "geography_key"
    )
    return keyed_df.fillna({"geography_key": UNKNOWN_GEOGRAPHY_KEY})


def customer_geography_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the staging geography key for each customer upsert in the CDC log. Unknown addresses get key 0."""
    source = SourceFolder(spark, source_dir)
    changes_df = deduplicate_changes(
        CUSTOMER_LOG.read(source, *ADDRESS).filter(UPSERT_FILTER)
    )
    customers_df = normalized(changes_df, "customer_id", *ADDRESS)
    matched_df = with_matching_geography(
        customers_df, build_staging_dimension(source, "geography")
    )
    matched_df = matched_df.select(
        *CHANGE_KEY, "customer_id", "matching_rows", "geography_key"
    )
    matched_df, match_counts = materialize_with_metrics(matched_df, **MATCH_COUNTS)
    logger.info("logged customers: %s", match_counts)
    return matched_df


def geography_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return addresses with multiple source spellings and the number of orders with an ambiguous key as a result."""
    by_address = normalized(
        get_distinct_addresses(SourceFolder(spark, source_dir)), *ADDRESS
    ).groupBy(*ADDRESS)
    counts_df = by_address.agg(
        count("*").alias("spellings"), F.sum("order_count").alias("order_count")
    )
    return counts_df.filter("spellings > 1")
