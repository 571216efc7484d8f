"""Runnable bronze-layer jobs over stored search responses: each takes (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.plans import bronze
from basinlake.session import store_root
from basinlake.sources import search
from basinlake.sources.tables import TableStore, read_input


def _items(spark, src) -> DataFrame:
    return bronze.content_items(bronze.parse_responses(read_input(spark, src, "search_responses")))


def screen_search_responses(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Screen every response; rejected ones are kept with their reason in a quarantine table.

    The verdicts are stored beside the quarantine, so each response is parsed once for both writes.
    """
    store = TableStore(spark, target or store_root(spark, source_dir))
    parsed = bronze.parse_responses(read_input(spark, source_dir, "search_responses")).persist()
    try:
        store.replace(bronze.quarantined_responses(parsed), "search_response_quarantine")
        return store.replace(bronze.screen_search_responses(parsed), "search_response_screening")
    finally:
        parsed.unpersist()


def parse_json_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per object element of a JSON payload's hit list (``hits``, else ``results``, or the array)."""
    return bronze.parse_json_hits(_items(spark, source_dir)).drop("requested_at")


def parse_text_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Articles from plain-text payloads: one per ``Title:`` block that has any text."""
    return bronze.parse_text_articles(_items(spark, source_dir)).drop("requested_at")


def store_bronze_articles(responses: DataFrame, existing: DataFrame, store: TableStore) -> DataFrame:
    """Screen (quarantining rejects), parse both payload kinds, union with the existing articles, and store.

    The parsed responses feed two writes (quarantine and articles), so they are
    kept for the duration of this step and parsed only once.
    """
    parsed = bronze.parse_responses(responses).persist()
    try:
        store.replace(bronze.quarantined_responses(parsed), "search_response_quarantine")
        items = bronze.content_items(parsed)
        fetched = bronze.fetched_articles(bronze.parse_json_hits(items), bronze.parse_text_articles(items))
        return store.replace(bronze.union_articles(existing, fetched), "bronze_market_data")
    finally:
        parsed.unpersist()


def build_bronze_articles(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the bronze article table: scraped articles plus every fetched hit and text article."""
    store = TableStore(spark, target or store_root(spark, source_dir))
    return store_bronze_articles(read_input(spark, source_dir, "search_responses"),
                                 read_input(spark, source_dir, "scraped_articles"), store)


def fetch_search_results(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Send every planned search and store the first usable response of the service's tools, or its last error.

    The tools come from the setting ``basinlake.search.client``.  Without it, the recorded service in the table
    ``search_recordings`` answers.
    """
    store = TableStore(spark, target or store_root(spark, source_dir))
    names = spark.conf.get(search.CLIENT_CONF, None)
    if names:
        tools = search.client_tools(names)
    else:
        recordings = read_input(spark, source_dir, "search_recordings")
        tools = [search.recorded_tool(recordings, rank) for rank in range(1, (recordings.agg(F.max("tool_rank")).first()[0] or 1) + 1)]
    out = search.search_with_fallback(search.planned_searches(read_input(spark, source_dir, "search_topics")), tools)
    return store.replace(out.withColumn("response_id", F.xxhash64("query", "requested_at")), "fetched_search_responses")


def plan_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every planned search with its usable responses so far, and whether it is due."""
    return search.plan_searches(read_input(spark, source_dir, "search_topics"), read_input(spark, source_dir, "search_responses"))
