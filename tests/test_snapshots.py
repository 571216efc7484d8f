import datetime

import pytest

from basinlake.jobs import market
from basinlake.sources.snapshots import load_snapshot, save_snapshot


def test_saved_tables_come_back_unchanged(spark, scratch_dir):
    # Made-up texts for the test, each a trap for CSV.
    texts = [None, "", " ", "\\N", "\\", "\\\\n", "\\\n", "a\nb\r\nc\r", '"', '""', 'say "x", y', "a,b", " padded ", "é — €", "#", "\t", "\\r\\", "'", "null", "\u2028x\x85"]
    stamp = datetime.datetime(2025, 10, 26, 1, 30, 0, 123456, tzinfo=datetime.timezone.utc)
    rows = [(t, stamp, [t or "x", "\\n\n"], i, None) for i, t in enumerate(texts)]
    schema = "t string, at timestamp, many array<string>, n long, nothing string"
    df = spark.createDataFrame(rows, schema)
    save_snapshot(df.repartition(3), scratch_dir + "/x.csv")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        found = load_snapshot(spark, scratch_dir + "/x.csv", schema)
        assert sorted(found.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_market_layers_are_imported_whole_or_not_at_all(spark, sf_small, scratch_dir):
    bronze, silver = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("scraped_articles", "news_extracts"))
    gold = market.build_gold_summary(spark, sf_small, scratch_dir + "/built")
    market.save_csv_snapshots({"bronze_market_data": bronze, "silver_market_data": silver, "gold_market_summary": gold}, scratch_dir + "/saved")
    found = market.import_csv_snapshots(spark, scratch_dir + "/saved", scratch_dir + "/target")
    store = market.TableStore(spark, scratch_dir + "/target")
    for one, other in ((found, silver), (store.read("bronze_market_data"), bronze), (store.read("gold_market_summary"), gold)):
        assert one.columns == other.columns and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
    with pytest.raises(FileNotFoundError):
        market.import_csv_snapshots(spark, scratch_dir + "/built", scratch_dir + "/none")
    assert not market.path_exists(spark, scratch_dir + "/none")
