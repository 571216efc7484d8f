"""Market-news layers and analytics: silver extraction, gold summaries, sentiment series.

Choosing one article per URL uses ``min(struct(keys..., row))`` — an ordinary
aggregate with map-side partial aggregation — so a URL repeated across a third
of the feed is still reduced in many tasks before its final row is picked.
Dates are taken in UTC from the instant itself, independent of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinlake.functions.enrich import EXTRACTED_FIELDS, RuleBackend
from basinlake.functions.text import first_price, hours_between, mentions_any, norm, utc_date, utc_month

SILVER_COLUMNS = ["id", "creation_date", "reported_date", "source_url", "headline", "commodity", "price", "currency",
                  "price_direction", "sentiment", "summary", "text_data", "recommendation"]
BRONZE_COLUMNS = ["id", "creation_date", "text_data", "source_url", "reported_date"]

LATE_ARRIVAL_HOURS = 720
LONG_MAX = 9_223_372_036_854_775_807


def filter_relevant_articles(silver: DataFrame) -> DataFrame:
    """Oil and gas articles: commodity or headline mentions an energy keyword (any case, no word boundaries)."""
    return silver.where(mentions_any("commodity") | mentions_any("headline"))


def normalised_daily_sentiment(silver: DataFrame) -> DataFrame:
    """Daily sentiment per normalised commodity by reported date, each source URL counted once.

    Per URL the kept row has the latest creation_date (NULL lowest), then the
    smallest id, then the smallest sentiment (NULL first).
    """
    rows = silver.where(F.col("reported_date").isNotNull() & norm("commodity").isNotNull())
    pick = rows.groupBy("source_url").agg(F.min(F.struct(
        F.coalesce(-F.unix_micros("creation_date"), F.lit(LONG_MAX)).alias("k1"),
        F.col("id").alias("k2"),
        F.col("sentiment").alias("k3"),
        F.col("reported_date"),
        F.col("commodity"),
    )).alias("r"))
    kept = pick.select(utc_date("r.reported_date").alias("market_date"), norm("r.commodity").alias("commodity"),
                       norm("r.k3").alias("s"))
    daily = kept.groupBy("market_date", "commodity").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.count_if(F.col("s") == "positive").alias("positive_count"),
        F.count_if(F.col("s") == "negative").alias("negative_count"),
        F.count_if(F.col("s") == "neutral").alias("neutral_count"),
    )
    return daily.withColumn("net_sentiment",
                            (F.col("positive_count") - F.col("negative_count")) / F.col("article_count"))


def rolling_sentiment_index(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sums of article, positive and negative counts per commodity.

    The window runs over one commodity's daily rows, at most one per calendar
    day, so its partitions stay small however many articles a day has.
    """
    w = Window.partitionBy("commodity").orderBy(F.unix_date("market_date")).rangeBetween(-(days - 1), 0)
    out = daily.select(
        "commodity", "market_date",
        F.sum("article_count").over(w).alias("articles_7d"),
        F.sum("positive_count").over(w).alias("positive_7d"),
        F.sum("negative_count").over(w).alias("negative_7d"),
    )
    return out.withColumn("net_7d", (F.col("positive_7d") - F.col("negative_7d")) / F.col("articles_7d"))


def dedupe_articles_by_url(articles: DataFrame) -> DataFrame:
    """One article per non-empty source URL: earliest ingested (NULL last), then smallest id, text, reported date."""
    pick = articles.where(F.col("source_url") != "").groupBy("source_url").agg(F.min(F.struct(
        F.col("creation_date").isNull().alias("k0"),
        F.col("creation_date"), F.col("id"), F.col("text_data"), F.col("reported_date"),
    )).alias("r"))
    return pick.select("r.id", "r.creation_date", "r.text_data", "source_url", "r.reported_date")


def ingestion_lag_by_commodity(silver: DataFrame) -> DataFrame:
    """Hours from publication to ingestion per normalised commodity, with the count over 30 days."""
    rows = silver.where(F.col("creation_date").isNotNull() & F.col("reported_date").isNotNull()
                        & norm("commodity").isNotNull()).select(
        norm("commodity").alias("commodity"), hours_between("creation_date", "reported_date").alias("lag"))
    return rows.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("articles"), F.avg("lag").alias("avg_lag_hours"),
        F.max("lag").alias("max_lag_hours"), F.count_if(F.col("lag") > LATE_ARRIVAL_HOURS).alias("late_articles"),
    )


def mentioned_price_by_commodity(silver: DataFrame) -> DataFrame:
    """Monthly statistics of the first number in the free-text price, per normalised commodity."""
    rows = silver.where(F.col("reported_date").isNotNull() & norm("commodity").isNotNull()).select(
        norm("commodity").alias("commodity"), utc_month("reported_date").alias("price_month"),
        first_price("price").alias("p"))
    return rows.groupBy("commodity", "price_month").agg(
        F.count(F.lit(1)).alias("articles"), F.count("p").alias("priced_articles"), F.avg("p").alias("avg_price"),
        F.min("p").alias("min_price"), F.max("p").alias("max_price"),
    )


def sentiment_direction_agreement(silver: DataFrame) -> DataFrame:
    """How often positive sentiment comes with rising prices (and negative with falling), per commodity."""
    s, d = norm("sentiment"), norm("price_direction")
    judged = s.isin("positive", "negative") & d.isin("up", "down")
    agree = ((s == "positive") & (d == "up")) | ((s == "negative") & (d == "down"))
    g = silver.where(norm("commodity").isNotNull()).groupBy(norm("commodity").alias("commodity")).agg(
        F.count_if(F.coalesce(judged, F.lit(False))).alias("judged"),
        F.count_if(F.coalesce(judged & agree, F.lit(False))).alias("agreeing"),
    )
    return g.withColumn("agreement_rate", F.when(F.col("judged") > 0, F.col("agreeing") / F.col("judged")))


def approx_daily_distinct_urls(articles: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact article count and HyperLogLog++ estimate of distinct non-empty URLs per UTC ingestion day."""
    return articles.where(F.col("creation_date").isNotNull()).groupBy(
        utc_date("creation_date").alias("ingest_date")
    ).agg(
        F.count(F.lit(1)).alias("articles"),
        F.approx_count_distinct(F.when(F.col("source_url") != "", F.col("source_url")), rsd)
        .alias("approx_distinct_urls"),
    )


def daily_summary(silver: DataFrame) -> DataFrame:
    """Per UTC ingestion date and exact commodity: counts, sorted headline and recommendation lists, times."""
    s = F.col("sentiment")
    return silver.groupBy(utc_date("creation_date").alias("market_date"), F.col("commodity")).agg(
        F.count(F.lit(1)).alias("article_count"),
        F.count_if(s == "positive").alias("positive_count"),
        F.count_if(s == "negative").alias("negative_count"),
        F.count_if(s == "neutral").alias("neutral_count"),
        F.sort_array(F.collect_list("headline")).alias("headlines"),
        F.sort_array(F.collect_list("recommendation")).alias("article_recommendations"),
        F.max("creation_date").alias("latest_entry"),
        F.min("reported_date").alias("earliest_reported_date"),
        F.max("reported_date").alias("latest_reported_date"),
    )


def daily_recommendation(backend=None):
    """Overall recommendation over a daily summary row's counts and headlines (NULL without commodity or date)."""
    backend = backend or RuleBackend()
    counts = {"articles": F.col("article_count"), "positive": F.col("positive_count"),
              "negative": F.col("negative_count"), "neutral": F.col("neutral_count")}
    return backend.recommend_daily(F.col("commodity"), F.col("market_date"), counts, F.col("headlines"))


def extract_fields(bronze: DataFrame, backend=None) -> DataFrame:
    """Bronze articles with the seven extracted fields beside the five bronze columns."""
    backend = backend or RuleBackend()
    parsed = bronze.withColumn("_x", backend.extract(F.col("text_data")))
    return parsed.select(*BRONZE_COLUMNS, *[F.col(f"_x.{f}").alias(f) for f in EXTRACTED_FIELDS])


def recommend_articles(silver: DataFrame, backend=None) -> DataFrame:
    """Set each article's one- or two-sentence recommendation from its summary, sentiment and direction."""
    backend = backend or RuleBackend()
    return silver.withColumn("recommendation", backend.recommend_article(
        F.col("summary"), F.col("sentiment"), F.col("price_direction")))


def build_silver(bronze: DataFrame, backend=None) -> DataFrame:
    """Extract fields, keep oil and gas articles, then recommend (the filter runs before the costly call)."""
    extracted = extract_fields(bronze, backend)
    relevant = filter_relevant_articles(extracted.withColumn("recommendation", F.lit(None).cast("string")))
    return recommend_articles(relevant, backend).select(*SILVER_COLUMNS)


BENCHMARKS = ("wti_usd_bbl", "wcs_usd_bbl", "aeco_cad_gj")
LEAD_MONTHS = 3


def sentiment_price_lead(daily: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Correlation of a month's sentiment with each benchmark's change in that month and the three after it.

    Months count by the calendar, so a missing month is never skipped over.  The correlation is null for fewer than
    3 pairs and where either side never changes.
    """
    from basinlake.functions.numbers import month_index

    month = month_index(F.date_format("market_date", "yyyy-MM"))
    monthly = daily.groupBy("commodity", month.alias("m")).agg(
        ((F.sum("positive_count") - F.sum("negative_count")) / F.sum("article_count")).alias("sentiment"))
    prices = market_prices.select(month_index("price_month").alias("m"), F.explode(F.array(*[
        F.struct(F.lit(b).alias("benchmark"), F.col(b).cast("double").alias("price")) for b in BENCHMARKS])).alias("p")).select("m", "p.*")
    before = prices.select((F.col("m") + 1).alias("m"), "benchmark", F.col("price").alias("before"))
    changes = prices.join(before, ["m", "benchmark"]).select("m", "benchmark", (F.try_divide("price", "before") - 1).alias("change"))
    shifted = monthly.select("commodity", "m", "sentiment", F.explode(F.array(*map(F.lit, BENCHMARKS))).alias("benchmark")).withColumn(
        "lag_months", F.explode(F.array(*map(F.lit, range(LEAD_MONTHS + 1))))).withColumn("m", F.col("m") + F.col("lag_months"))
    paired = shifted.join(changes, ["m", "benchmark"], "left")
    s, c = F.when(F.col("change").isNotNull(), F.col("sentiment")), F.col("change")
    varied = (F.count(c) >= 3) & (F.min(s) < F.max(s)) & (F.min(c) < F.max(c))
    return paired.groupBy("commodity", "benchmark", "lag_months").agg(F.count(c).alias("months"), F.when(varied, F.corr(s, c)).alias("correlation"))


# Equivalent DuckDB statements over the input tables, used by the tests.
def _norm_sql(c: str) -> str:
    return f"nullif(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '')"


def _utc_date_sql(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


_KEYWORDS = "(" + "|".join(("oil", "gas", "crude", "petroleum", "brent", "wti", "lng", "energy", "barrel", "opec",
                            "fuel", "diesel", "gasoline", "hydrocarbon")) + ")"

FILTER_RELEVANT_ARTICLES_SQL = f"""
SELECT {", ".join(SILVER_COLUMNS)} FROM news_extracts
WHERE coalesce(regexp_matches(lower(commodity), '{_KEYWORDS}'), false)
   OR coalesce(regexp_matches(lower(headline), '{_KEYWORDS}'), false)
"""

NORMALISED_DAILY_SENTIMENT_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY source_url
           ORDER BY creation_date DESC NULLS LAST, id, sentiment NULLS FIRST) AS rn
  FROM news_extracts WHERE reported_date IS NOT NULL AND {_norm_sql('commodity')} IS NOT NULL),
k AS (SELECT {_utc_date_sql('reported_date')} AS market_date, {_norm_sql('commodity')} AS commodity,
             {_norm_sql('sentiment')} AS s FROM r WHERE rn = 1)
SELECT market_date, commodity, count(*) AS article_count,
  count(*) FILTER (WHERE s = 'positive') AS positive_count, count(*) FILTER (WHERE s = 'negative') AS negative_count,
  count(*) FILTER (WHERE s = 'neutral') AS neutral_count,
  (count(*) FILTER (WHERE s = 'positive') - count(*) FILTER (WHERE s = 'negative')) / count(*) AS net_sentiment
FROM k GROUP BY 1, 2
"""

ROLLING_SENTIMENT_INDEX_SQL = f"""
WITH d AS ({NORMALISED_DAILY_SENTIMENT_SQL})
SELECT a.commodity, a.market_date, CAST(sum(b.article_count) AS BIGINT) AS articles_7d,
  CAST(sum(b.positive_count) AS BIGINT) AS positive_7d, CAST(sum(b.negative_count) AS BIGINT) AS negative_7d,
  (sum(b.positive_count) - sum(b.negative_count)) / sum(b.article_count) AS net_7d
FROM d a JOIN d b ON a.commodity = b.commodity AND b.market_date BETWEEN a.market_date - 6 AND a.market_date
GROUP BY 1, 2
"""

DEDUPE_ARTICLES_BY_URL_SQL = """
SELECT id, creation_date, text_data, source_url, reported_date FROM (
  SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY creation_date ASC NULLS LAST, id,
         text_data NULLS FIRST, reported_date NULLS FIRST) AS rn
  FROM scraped_articles WHERE source_url <> '') WHERE rn = 1
"""

INGESTION_LAG_BY_COMMODITY_SQL = f"""
WITH r AS (SELECT {_norm_sql('commodity')} AS commodity,
                  (epoch_us(creation_date) - epoch_us(reported_date)) / 3600000000.0 AS lag
           FROM news_extracts WHERE creation_date IS NOT NULL AND reported_date IS NOT NULL
             AND {_norm_sql('commodity')} IS NOT NULL)
SELECT commodity, count(*) AS articles, avg(lag) AS avg_lag_hours, max(lag) AS max_lag_hours,
  count(*) FILTER (WHERE lag > 720) AS late_articles
FROM r GROUP BY 1
"""

MENTIONED_PRICE_BY_COMMODITY_SQL = f"""
WITH r AS (SELECT {_norm_sql('commodity')} AS commodity, strftime({_utc_date_sql('reported_date')}, '%Y-%m') AS price_month,
    TRY_CAST(nullif(replace(regexp_extract(price, '[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]+)?|[0-9]+(\\.[0-9]+)?', 0), ',', ''), '') AS DOUBLE) AS p
  FROM news_extracts WHERE reported_date IS NOT NULL AND {_norm_sql('commodity')} IS NOT NULL)
SELECT commodity, price_month, count(*) AS articles, count(p) AS priced_articles, avg(p) AS avg_price,
  min(p) AS min_price, max(p) AS max_price
FROM r GROUP BY 1, 2
"""

SENTIMENT_DIRECTION_AGREEMENT_SQL = f"""
WITH r AS (SELECT {_norm_sql('commodity')} AS commodity, {_norm_sql('sentiment')} AS s,
                  {_norm_sql('price_direction')} AS d FROM news_extracts WHERE {_norm_sql('commodity')} IS NOT NULL),
g AS (SELECT commodity,
        count(*) FILTER (WHERE s IN ('positive', 'negative') AND d IN ('up', 'down')) AS judged,
        count(*) FILTER (WHERE (s = 'positive' AND d = 'up') OR (s = 'negative' AND d = 'down')) AS agreeing
      FROM r GROUP BY 1)
SELECT *, CASE WHEN judged > 0 THEN agreeing / judged END AS agreement_rate FROM g
"""

DAILY_SUMMARY_SQL = f"""
SELECT {_utc_date_sql('creation_date')} AS market_date, commodity, count(*) AS article_count,
  count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
  count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
  count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count,
  coalesce(list_sort(list(headline) FILTER (WHERE headline IS NOT NULL)), []) AS headlines,
  coalesce(list_sort(list(recommendation) FILTER (WHERE recommendation IS NOT NULL)), []) AS article_recommendations,
  max(creation_date) AS latest_entry, min(reported_date) AS earliest_reported_date,
  max(reported_date) AS latest_reported_date
FROM news_extracts GROUP BY 1, 2
"""


# Commodity names made of these words only denote light crude, which is compared with the light-oil benchmark.
LIGHT_CRUDE_NAME = "^((light|sweet|crude|oil|wti|west|texas|intermediate)( |$))+$"


def mentioned_vs_benchmark_price(silver: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Monthly average crude price mentioned in articles next to the light-oil benchmark for that month.

    Articles count by the UTC month of their reported date; the mentioned price
    is the first number in the free-text price.  Months without a benchmark have
    no gap.
    """
    from basinlake.operators.broadcast import bounded_broadcast

    rows = silver.where(F.col("reported_date").isNotNull() & norm("commodity").rlike(LIGHT_CRUDE_NAME)).select(
        utc_month("reported_date").alias("price_month"), first_price("price").alias("p"))
    monthly = rows.groupBy("price_month").agg(
        F.count(F.lit(1)).alias("articles"), F.count("p").alias("priced_articles"),
        F.avg("p").alias("avg_mentioned_price"))
    bench = bounded_broadcast(market_prices.select("price_month", F.col("wti_usd_bbl").cast("double").alias("wti")))
    return monthly.join(bench, "price_month", "left").select(
        "price_month", "articles", "priced_articles", "avg_mentioned_price",
        F.col("wti").alias("wti_usd_bbl"), (F.col("avg_mentioned_price") - F.col("wti")).alias("avg_gap_usd"))


MENTIONED_VS_BENCHMARK_PRICE_SQL = f"""
WITH r AS (SELECT strftime({_utc_date_sql('reported_date')}, '%Y-%m') AS price_month,
    TRY_CAST(nullif(replace(regexp_extract(price, '[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]+)?|[0-9]+(\\.[0-9]+)?', 0), ',', ''), '') AS DOUBLE) AS p
  FROM news_extracts WHERE reported_date IS NOT NULL
    AND regexp_matches({_norm_sql('commodity')}, '{LIGHT_CRUDE_NAME}')),
m AS (SELECT price_month, count(*) AS articles, count(p) AS priced_articles, avg(p) AS avg_mentioned_price
      FROM r GROUP BY 1)
SELECT m.*, CAST(mp.wti_usd_bbl AS DOUBLE) AS wti_usd_bbl, m.avg_mentioned_price - CAST(mp.wti_usd_bbl AS DOUBLE) AS avg_gap_usd
FROM m LEFT JOIN market_prices mp ON mp.price_month = m.price_month
"""

SENTIMENT_PRICE_LEAD_SQL = f"""
WITH d AS ({NORMALISED_DAILY_SENTIMENT_SQL}),
s AS (SELECT commodity, date_trunc('month', market_date) AS m, (sum(positive_count) - sum(negative_count)) / sum(article_count) AS s FROM d GROUP BY 1, 2),
p AS (UNPIVOT (SELECT CAST(price_month || '-01' AS DATE) AS m, wti_usd_bbl::DOUBLE AS wti_usd_bbl, wcs_usd_bbl::DOUBLE AS wcs_usd_bbl,
                 aeco_cad_gj::DOUBLE AS aeco_cad_gj FROM market_prices) ON {", ".join(BENCHMARKS)} INTO NAME benchmark VALUE price),
c AS (SELECT a.m, a.benchmark, a.price / b.price - 1 AS c FROM p a JOIN p b ON a.benchmark = b.benchmark AND a.m = b.m + INTERVAL 1 MONTH),
g AS (SELECT s.commodity, b.benchmark, CAST(l.lag AS INTEGER) AS lag_months, CASE WHEN c.c IS NOT NULL THEN s.s END AS s, c.c AS c
      FROM s, (SELECT DISTINCT benchmark FROM p) b, range(4) l(lag)
      LEFT JOIN c ON c.benchmark = b.benchmark AND c.m = s.m + to_months(CAST(l.lag AS INTEGER)))
SELECT commodity, benchmark, lag_months, count(c) AS months,
  CASE WHEN count(c) >= 3 AND min(s) < max(s) AND min(c) < max(c) THEN corr(s, c) END AS correlation
FROM g GROUP BY 1, 2, 3
"""
