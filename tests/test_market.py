import pytest
from pyspark.sql import functions as F

from basinlake.jobs import market as jobs
from basinlake.plans import market
from compare import assert_same, duck

CASES = [
    (jobs.filter_relevant_articles, market.FILTER_RELEVANT_ARTICLES_SQL),
    (jobs.normalised_daily_sentiment, market.NORMALISED_DAILY_SENTIMENT_SQL),
    (jobs.rolling_sentiment_index, market.ROLLING_SENTIMENT_INDEX_SQL),
    (jobs.dedupe_articles_by_url, market.DEDUPE_ARTICLES_BY_URL_SQL),
    (jobs.ingestion_lag_by_commodity, market.INGESTION_LAG_BY_COMMODITY_SQL),
    (jobs.mentioned_price_by_commodity, market.MENTIONED_PRICE_BY_COMMODITY_SQL),
    (jobs.sentiment_direction_agreement, market.SENTIMENT_DIRECTION_AGREEMENT_SQL),
    (jobs.mentioned_vs_benchmark_price, market.MENTIONED_VS_BENCHMARK_PRICE_SQL),
    (jobs.sentiment_price_lead, market.SENTIMENT_PRICE_LEAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    src = request.getfixturevalue(which)
    assert_same(job(spark, src), duck(src), sql)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_gold_summary_matches_duckdb_and_reuses_answers(spark, request, which):
    src = request.getfixturevalue(which)
    gold = jobs.build_gold_summary(spark, src)
    assert_same(gold.drop("overall_recommendation"), duck(src), market.DAILY_SUMMARY_SQL)
    nulls = gold.where(F.col("commodity").isNull() | F.col("market_date").isNull())
    assert nulls.where(F.col("overall_recommendation").isNotNull()).count() == 0
    again = jobs.build_gold_summary(spark, src)
    assert sorted(map(tuple, again.select("market_date", "commodity", "overall_recommendation").collect()),
                  key=str) == sorted(map(tuple, gold.select("market_date", "commodity",
                                                            "overall_recommendation").collect()), key=str)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_daily_distinct_urls_within_five_percent(spark, request, which):
    src = request.getfixturevalue(which)
    got = {r.ingest_date: r for r in jobs.approx_daily_distinct_urls(spark, src).collect()}
    exact = duck(src).sql(
        "SELECT CAST(timezone('UTC', creation_date) AS DATE), count(*), count(DISTINCT nullif(source_url, '')) "
        "FROM scraped_articles WHERE creation_date IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, n, urls in exact:
        assert got[day].articles == n
        assert abs(got[day].approx_distinct_urls - urls) <= 0.05 * urls


def test_import_snapshots_counts_and_refuses_missing(spark, sf_mid, scratch_dir):
    out = {r.table_name: r.row_count for r in jobs.import_market_snapshots(spark, sf_mid, scratch_dir).collect()}
    con = duck(sf_mid)
    assert out == {"bronze_market_data": con.sql("SELECT count(*) FROM scraped_articles").fetchall()[0][0],
                   "silver_market_data": con.sql("SELECT count(*) FROM news_extracts").fetchall()[0][0]}
    with pytest.raises(FileNotFoundError):
        jobs.import_market_snapshots(spark, scratch_dir, scratch_dir + "/other")


def test_rule_backend_extracts_and_recommends(spark):
    from basinlake.functions.enrich import RuleBackend
    # Made-up article text for the test.
    rows = [("a", "Crude oil prices rose to $1,234.50 on strong demand\n\nAnalysts see growth and a rally."),
            ("b", "Natural gas fell as glut fears weigh\n\nStorage concerns and weak demand."),
            ("c", None)]
    df = spark.createDataFrame(rows, "id string, text_data string")
    b = RuleBackend()
    out = {r.id: r for r in df.select("id", b.extract(F.col("text_data")).alias("x")).select("id", "x.*").collect()}
    assert out["a"].commodity == "crude oil" and out["a"].price == "1,234.50" and out["a"].currency == "USD"
    assert out["a"].price_direction == "up" and out["a"].sentiment == "positive"
    assert out["b"].commodity == "natural gas" and out["b"].price_direction == "down"
    assert out["b"].sentiment == "negative"
    assert out["c"].headline is None and out["c"].sentiment is None
    rec = df.select(b.recommend_article(F.lit("s"), F.lit("positive"), F.lit("up")).alias("r"),
                    b.recommend_article(F.lit(None).cast("string"), F.lit("positive"), F.lit("up")).alias("n")).first()
    assert rec.r.startswith("Buy") and rec.n is None


def test_model_backend_calls_once_per_non_null_prompt(spark):
    from basinlake.functions.enrich import ModelBackend
    rows = [("x", "up"), (None, "down"), ("y", "flat")]
    df = spark.createDataFrame(rows, "summary string, d string")
    b = ModelBackend(lambda: (lambda prompts: ["answer: " + p[-5:] for p in prompts]))
    out = df.select(b.recommend_article(F.col("summary"), F.lit("positive"), F.col("d")).alias("r")).collect()
    assert out[0].r.startswith("answer") and out[1].r is None and out[2].r.startswith("answer")


def test_silver_keeps_relevant_articles_and_refresh_counts_layers(spark, sf_small, scratch_dir):
    silver = jobs.build_silver_articles(spark, sf_small, scratch_dir)
    assert silver.columns == market.SILVER_COLUMNS
    rows = silver.collect()
    keywords = ("oil", "gas", "crude", "petroleum", "brent", "wti", "lng", "energy", "barrel", "opec", "fuel",
                "diesel", "gasoline", "hydrocarbon")
    for r in rows:
        text = " ".join(x for x in (r.commodity, r.headline) if x).lower()
        assert any(k in text for k in keywords)
    counts = {r.table_name: r.row_count for r in jobs.refresh_market_layers(spark, sf_small, scratch_dir).collect()}
    assert counts["silver_market_data"] == len(rows)
    gold = spark.read.parquet(scratch_dir + "/gold_market_summary/" + open(
        scratch_dir + "/gold_market_summary/_current").read().split('"')[3])
    assert gold.agg(F.sum("article_count")).first()[0] == len(rows)


def test_model_backend_drives_silver_extraction_and_filter(spark):
    import json as _json

    from basinlake.functions.enrich import ModelBackend

    def factory():
        # A made-up model for the test: it reads the commodity from the article's first word.
        def answer(prompts):
            out = []
            for p in prompts:
                if p.startswith("Read the news article"):
                    first = p.split("\n\n", 1)[1].split()[0].lower()
                    out.append(_json.dumps({"headline": first.title() + " news", "commodity": first, "price": "$70",
                                            "currency": "USD", "price_direction": "up", "sentiment": "positive",
                                            "summary": "s"}))
                else:
                    out.append("Buy.")
            return out
        return answer

    # Made-up bronze rows for the test.
    bronze_rows = spark.createDataFrame(
        [("1", "Crude prices rise", "u1"), ("2", "Copper slides", "u2"), ("3", None, "u3")],
        "id string, text_data string, source_url string").selectExpr(
        "id", "cast(null as timestamp) as creation_date", "text_data", "source_url",
        "cast(null as timestamp) as reported_date")
    silver = market.build_silver(bronze_rows, ModelBackend(factory))
    rows = {r.id: r for r in silver.collect()}
    assert set(rows) == {"1"}
    assert rows["1"].commodity == "crude" and rows["1"].recommendation == "Buy."
    assert silver.columns == market.SILVER_COLUMNS


def test_lexicon_model_reads_overlapping_terms_and_recommends(spark):
    from basinlake.functions.enrich import EXTRACTED_FIELDS, ModelBackend, lexicon_model_factory
    # Made-up word list and articles for the test.
    lexicon = [{"term": t, "commodity": c, "price_direction": d, "sentiment": s} for t, c, d, s in [
        ("gas", "natural gas", None, None), ("gasoline", "gasoline", None, None), ("wti", "WTI crude", None, None), ("falls", None, "down", "negative"),
        ("holds steady", None, "flat", "neutral"), ("steady rise", None, "up", "positive")]]
    backend = ModelBackend(lexicon_model_factory(lexicon), "test")
    rows = [(1, "Gasoline falls on imports\n\nIt was quoted at C$56.66. Gas was up."), (2, "A holds steady rise"), (3, "Nothing"), (4, None)]
    found = {r.id: r for r in spark.createDataFrame(rows, "id int, text string").select("id", backend.extract(F.col("text")).alias("x")).select("id", "x.*").collect()}
    assert tuple(found[1][f] for f in EXTRACTED_FIELDS) == (
        "Gasoline falls on imports", "gasoline", "56.66", "CAD", "down", "negative", "It was quoted at C$56.66. Gas was up.")
    assert (found[2].price_direction, found[2].sentiment, found[2].commodity) == ("flat", "neutral", None)
    assert found[3].headline == "Nothing" and found[3].sentiment is None and found[4].headline is None
    advice = spark.range(1).select(backend.recommend_article(F.lit("s"), F.lit("negative"), F.lit("down")).alias("r")).first().r
    assert advice.startswith("Sell")


def test_sessions_choose_the_model_and_keep_its_answers_apart(spark, sf_small, scratch_dir):
    import os
    extracted = jobs.extract_market_fields(spark, sf_small).where("text_data <> ''")
    assert extracted.where("commodity is not null and sentiment is not null").count() > 0.8 * extracted.count()
    jobs.build_gold_summary(spark, sf_small, scratch_dir)
    spark.conf.set("basinlake.model", "rules")
    try:
        jobs.build_gold_summary(spark, sf_small, scratch_dir)
    finally:
        spark.conf.unset("basinlake.model")
    names = sorted(os.listdir(scratch_dir + "/model_answers"))
    assert len(names) == 2 and names[0].startswith("lexicon-") and names[1] == "rules"
