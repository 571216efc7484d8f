"""Quoted fields of report CSVs, and white space and ranks that must not change or lose rows; rows are made up."""

from pyspark.sql import functions as F

from basinlake.operators.ranking import rank_within
from basinlake.plans.bronze import parse_text_articles
from basinlake.sources.tables import read_raw_csv


def test_doubled_quotes_and_backslashes_stay_in_their_field(spark, scratch_dir):
    path = f"{scratch_dir}/report.csv"
    with open(path, "w", encoding="latin-1") as out:
        out.write('Name,Note\n"Smith ""Bob"", Ltd","ends in \\"\nPlain,"a, b"\n"two\nlines",c\n')
    assert {tuple(r) for r in read_raw_csv(spark, path).collect()} == {
        ('Smith "Bob", Ltd', "ends in \\"), ("Plain", "a, b"), ("two\nlines", "c")}


def test_article_parts_are_trimmed_of_all_white_space(spark):
    item = (1, "Title: Gas up\t\nDescription: Prices rose.\n\nSnippets:\n- one", "text", 0)
    items = spark.createDataFrame([item], "response_id long, text string, payload_kind string, item_pos int").withColumn(
        "requested_at", F.current_timestamp())
    assert parse_text_articles(items).first().text_data == "Gas up\n\nPrices rose.\n\n- one"


def test_ranks_keep_rows_whose_values_change_when_computed_again(spark):
    drifting = spark.range(500).withColumn("value", F.rand() + F.col("id"))
    assert rank_within(drifting, "value").count() == 500
