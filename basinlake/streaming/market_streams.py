"""Streaming jobs for the market-news layers.

* :func:`stream_bronze_ingest` parses search responses as they arrive.  The
  work is stateless per response; each micro-batch writes its articles and its
  rejected responses into folders named after the batch id, so a replayed
  batch overwrites its own output and no response contributes twice.
* :func:`stream_daily_sentiment` keeps the daily per-commodity summary
  current.  Aggregation state (counts and the headline and recommendation
  lists) lives in the checkpoint without a watermark, so late articles update
  their day; each batch upserts the rows it changed, rewriting only the
  months (table partitions) those rows fall in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.functions.text import utc_date
from basinlake.plans import bronze
from basinlake.plans.market import BRONZE_COLUMNS
from basinlake.session import store_root
from basinlake.streaming.common import run_until_caught_up, stream_checkpoint, table_stream, upsert_by_key

SUMMARY_COLUMNS = ["market_date", "commodity", "article_count", "positive_count", "negative_count", "neutral_count",
                   "headlines", "article_recommendations", "latest_entry", "earliest_reported_date",
                   "latest_reported_date"]


def write_bronze_batch(batch: DataFrame, batch_id: int, articles_path: str, quarantine_path: str) -> None:
    """Parse one batch of responses; write its articles and rejects under the batch id."""
    parsed = bronze.parse_responses(batch).persist()
    try:
        bronze.quarantined_responses(parsed).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        items = bronze.content_items(parsed)
        fetched = bronze.fetched_articles(bronze.parse_json_hits(items), bronze.parse_text_articles(items))
        fetched.select(*BRONZE_COLUMNS).write.mode("overwrite").parquet(f"{articles_path}/batch={batch_id}")
    finally:
        parsed.unpersist()


def stream_bronze_ingest_to(response_stream: DataFrame, articles_path: str, quarantine_path: str,
                            checkpoint: str) -> None:
    writer = response_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: write_bronze_batch(df, bid, articles_path, quarantine_path))
    run_until_caught_up(writer)


def stream_bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the search-response table into bronze articles and return the fetched articles so far."""
    root = store_root(spark, source_dir)
    articles = f"{root}/streams/bronze_fetched"
    stream_bronze_ingest_to(table_stream(spark, source_dir, "search_responses"), articles,
                            f"{root}/streams/bronze_quarantine", stream_checkpoint(spark, "bronze_ingest", source_dir))
    return spark.read.parquet(articles).select(*BRONZE_COLUMNS)


def summary_aggregate(articles: DataFrame) -> DataFrame:
    """Daily summary as a streaming-compatible aggregation (lists sorted on output)."""
    s = F.col("sentiment")
    return articles.groupBy(utc_date("creation_date").alias("market_date"), F.col("commodity")).agg(
        F.count(F.lit(1)).alias("article_count"),
        F.count_if(s == "positive").alias("positive_count"),
        F.count_if(s == "negative").alias("negative_count"),
        F.count_if(s == "neutral").alias("neutral_count"),
        F.collect_list("headline").alias("headlines"),
        F.collect_list("recommendation").alias("article_recommendations"),
        F.max("creation_date").alias("latest_entry"),
        F.min("reported_date").alias("earliest_reported_date"),
        F.max("reported_date").alias("latest_reported_date"),
    )


def stream_daily_sentiment_to(article_stream: DataFrame, table_path: str, work_dir: str, checkpoint: str) -> None:
    def upsert(changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumn("headlines", F.sort_array("headlines")).withColumn(
            "article_recommendations", F.sort_array("article_recommendations")).select(
            *SUMMARY_COLUMNS, F.date_format("market_date", "yyyy-MM").alias("market_month"))
        upsert_by_key(rows, table_path, ["market_date", "commodity"], "market_month",
                      f"{work_dir}/batch={batch_id}")

    writer = (summary_aggregate(article_stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    run_until_caught_up(writer)


def stream_daily_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the extracted articles into the daily summary table and return it."""
    root = store_root(spark, source_dir)
    table_path = f"{root}/streams/daily_sentiment"
    stream_daily_sentiment_to(table_stream(spark, source_dir, "news_extracts"), table_path,
                              f"{root}/streams/daily_sentiment_work",
                              stream_checkpoint(spark, "daily_sentiment", source_dir))
    return spark.read.parquet(table_path).select(*SUMMARY_COLUMNS)
