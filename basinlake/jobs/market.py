"""Runnable market-news jobs: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.functions.enrich import configured_backend
from basinlake.jobs.bronze import store_bronze_articles
from basinlake.operators.answers import input_digest, with_cached_answers
from basinlake.plans import article_search, labelling, market, stories
from basinlake.session import store_root
from basinlake.sources.snapshots import load_snapshot, save_snapshot
from basinlake.sources.tables import TableStore, path_exists, read_input, row_count_table

# The market layers that are saved as CSV, with their columns.
_ARTICLE = "id string, creation_date timestamp, "
CSV_SNAPSHOTS = {
    "bronze_market_data": _ARTICLE + "text_data string, source_url string, reported_date timestamp",
    "silver_market_data": _ARTICLE + "reported_date timestamp, source_url string, headline string, commodity string, price string, currency string, "
                                     "price_direction string, sentiment string, summary string, text_data string, recommendation string",
    "gold_market_summary": "market_date date, commodity string, article_count long, positive_count long, negative_count long, neutral_count long, "
                           "headlines array<string>, article_recommendations array<string>, latest_entry timestamp, earliest_reported_date timestamp, "
                           "latest_reported_date timestamp, overall_recommendation string",
}


def _silver(spark, src) -> DataFrame:
    return read_input(spark, src, "news_extracts")


def _scraped(spark, src) -> DataFrame:
    return read_input(spark, src, "scraped_articles")


def _backend(spark: SparkSession, source_dir: str, backend=None):
    """``backend``, or else the model that the session names."""
    return backend or configured_backend(spark, lambda: read_input(spark, source_dir, "model_lexicon"))


def filter_relevant_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oil and gas articles: commodity or headline mentions an energy keyword (any case, no word boundaries)."""
    return market.filter_relevant_articles(_silver(spark, source_dir))


def normalised_daily_sentiment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sentiment per normalised commodity by reported date, each source URL counted once."""
    return market.normalised_daily_sentiment(_silver(spark, source_dir))


def rolling_sentiment_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing ``days``-day sums of article, positive and negative counts per commodity."""
    return market.rolling_sentiment_index(market.normalised_daily_sentiment(_silver(spark, source_dir)))


def dedupe_articles_by_url(spark: SparkSession, source_dir: str) -> DataFrame:
    """One article per non-empty source URL: earliest ingested (NULL last), then smallest id, text, reported date."""
    return market.dedupe_articles_by_url(_scraped(spark, source_dir))


def ingestion_lag_by_commodity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from publication to ingestion per normalised commodity, with the count over 30 days."""
    return market.ingestion_lag_by_commodity(_silver(spark, source_dir))


def mentioned_price_by_commodity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly statistics of the first number in the free-text price, per normalised commodity."""
    return market.mentioned_price_by_commodity(_silver(spark, source_dir))


def sentiment_direction_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often positive sentiment comes with rising prices (and negative with falling), per commodity."""
    return market.sentiment_direction_agreement(_silver(spark, source_dir))


def approx_daily_distinct_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact article count and HyperLogLog++ estimate of distinct non-empty URLs per UTC ingestion day."""
    return market.approx_daily_distinct_urls(_scraped(spark, source_dir))


def extract_market_fields(spark: SparkSession, source_dir: str, backend=None) -> DataFrame:
    """Extract the seven market fields from every scraped article with the session's model."""
    return market.extract_fields(_scraped(spark, source_dir), _backend(spark, source_dir, backend))


def recommend_articles(spark: SparkSession, source_dir: str, backend=None) -> DataFrame:
    """Recommend buy, sell or hold for each extracted article."""
    return market.recommend_articles(_silver(spark, source_dir), _backend(spark, source_dir, backend))


def gold_summary(silver: DataFrame, store: TableStore, backend) -> DataFrame:
    """Daily summary plus an overall recommendation whose answers are stored under the model's name and reused."""
    summary = market.daily_summary(silver)
    key = input_digest(F.lit(backend.name), F.col("commodity"), F.col("market_date"), F.col("article_count"),
                       F.col("positive_count"), F.col("negative_count"), F.col("neutral_count"), F.col("headlines"))
    answer = market.daily_recommendation(backend)
    return with_cached_answers(summary, key, "overall_recommendation", answer,
                               f"{store.root}/model_answers/{backend.name.replace(':', '-')}/daily_recommendation")


def recommend_daily(spark: SparkSession, source_dir: str, backend=None) -> DataFrame:
    """Overall recommendation per commodity and day from counts and headlines."""
    store = TableStore(spark, store_root(spark, source_dir))
    return gold_summary(_silver(spark, source_dir), store, _backend(spark, source_dir, backend)).select(
        "market_date", "commodity", "article_count", "positive_count", "negative_count", "neutral_count",
        "overall_recommendation")


def build_gold_summary(spark: SparkSession, source_dir: str, target: str | None = None, backend=None) -> DataFrame:
    """Write the gold summary table from the extracted-article snapshot."""
    store = TableStore(spark, target or store_root(spark, source_dir))
    gold = gold_summary(_silver(spark, source_dir), store, _backend(spark, source_dir, backend))
    return store.replace(gold, "gold_market_summary")


def import_market_snapshots(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store the saved bronze and silver snapshots as the market tables and count their rows.

    Both snapshots are checked before anything is written.
    """
    snapshots = {"bronze_market_data": "scraped_articles", "silver_market_data": "news_extracts"}
    missing = [src for src in snapshots.values()
               if not path_exists(spark, f"{source_dir.rstrip('/')}/{src}.parquet")]
    if missing:
        raise FileNotFoundError(f"missing snapshots: {', '.join(missing)}")
    store = TableStore(spark, target or store_root(spark, source_dir))
    written = [(name, store.replace(read_input(spark, source_dir, src), name)) for name, src in snapshots.items()]
    return row_count_table(spark, written)


def save_csv_snapshots(tables: dict[str, DataFrame], folder: str) -> None:
    """Save market tables as ``<name>.csv`` in a folder, for :func:`import_csv_snapshots`."""
    for name in CSV_SNAPSHOTS:
        save_snapshot(tables[name], f"{folder}/{name}.csv")


def import_csv_snapshots(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Store the saved CSV snapshots of the three market layers as tables and return the silver one.

    Nothing is written if a snapshot is missing.
    """
    paths = {name: f"{source_dir.rstrip('/')}/{name}.csv" for name in CSV_SNAPSHOTS}
    missing = [path for path in paths.values() if not path_exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing snapshots: {', '.join(missing)}")
    store = TableStore(spark, target or store_root(spark, source_dir))
    return {name: store.replace(load_snapshot(spark, path, CSV_SNAPSHOTS[name]), name) for name, path in paths.items()}["silver_market_data"]


def build_silver_articles(spark: SparkSession, source_dir: str, target: str | None = None,
                          backend=None) -> DataFrame:
    """Bronze articles (fetched and scraped) → extracted fields → oil and gas only → recommendation."""
    store = TableStore(spark, target or store_root(spark, source_dir))
    bronze_df = store_bronze_articles(read_input(spark, source_dir, "search_responses"), _scraped(spark, source_dir),
                                      store)
    return store.replace(market.build_silver(bronze_df, _backend(spark, source_dir, backend)), "silver_market_data")


def refresh_market_layers(spark: SparkSession, source_dir: str, target: str | None = None,
                          backend=None) -> DataFrame:
    """Rebuild bronze, silver and gold in order, each from the stored layer before it.

    Returns the row count of each refreshed layer.
    """
    store = TableStore(spark, target or store_root(spark, source_dir))
    bronze_df = store_bronze_articles(read_input(spark, source_dir, "search_responses"), _scraped(spark, source_dir),
                                      store)
    silver = store.replace(market.build_silver(bronze_df, _backend(spark, source_dir, backend)), "silver_market_data")
    gold = store.replace(gold_summary(silver, store, _backend(spark, source_dir, backend)), "gold_market_summary")
    return row_count_table(spark, [("bronze_market_data", bronze_df), ("silver_market_data", silver),
                                   ("gold_market_summary", gold)])


def mentioned_vs_benchmark_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly average crude price mentioned in articles next to the light-oil benchmark for that month."""
    return market.mentioned_vs_benchmark_price(_silver(spark, source_dir),
                                               read_input(spark, source_dir, "market_prices"))


def sentiment_price_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of monthly sentiment with the change of each benchmark up to three months later, per commodity."""
    return market.sentiment_price_lead(market.normalised_daily_sentiment(_silver(spark, source_dir)), read_input(spark, source_dir, "market_prices"))


def group_news_stories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Articles grouped by story: those that share at least 90 % of their words, directly or through others."""
    return stories.group_news_stories(_scraped(spark, source_dir))


def search_stored_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten stored articles that match each search topic best, so that no new web search is needed."""
    return article_search.search_articles(read_input(spark, source_dir, "search_topics"), _scraped(spark, source_dir))


def label_article_sentiment(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Learn sentiment from all labelled articles but those of the latest month, and predict it for these.

    The model is stored as ``sentiment_model``, and every scraped article that has text, with its predicted
    sentiment, as ``labelled_articles``.
    """
    store = TableStore(spark, target or store_root(spark, source_dir))
    known = labelling.labelled_articles(_silver(spark, source_dir))
    latest = known.agg(F.max("month")).first()[0]
    model = store.replace(labelling.train_sentiment(known.where(F.col("month") < latest)), "sentiment_model")
    # Rows are numbered where they are read: files give the same order again.
    articles = _scraped(spark, source_dir).where(F.col("text_data") != "").withColumn("_row", F.monotonically_increasing_id())
    store.replace(articles.join(labelling.predict_sentiment(articles, model, "_row"), "_row").drop("_row"), "labelled_articles")
    return labelling.predict_sentiment(known.where(F.col("month") == latest), model, "id")
