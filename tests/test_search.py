"""Search planning and fetching, checked by a round trip through a stand-in search service."""

import json

from pyspark.sql import functions as F

from basinlake.jobs import bronze as bronze_jobs
from basinlake.plans import bronze
from basinlake.sources.search import fetch_search_results, plan_searches, recorded_tool, search_query_grid, search_with_fallback


def test_query_grid_covers_every_topic_and_month(spark):
    grid = [r.query for r in search_query_grid(spark, ["crude oil prices", "gas storage"], "2025-01", "2026-03")
            .collect()]
    assert len(grid) == 2 * 15
    assert "crude oil prices January 2025" in grid and "gas storage March 2026" in grid


def test_fetched_responses_parse_back_into_their_hits(spark):
    # Defined inside the test so it is shipped to Python workers by value.
    def stand_in_client():
        """A made-up search service for the test: each query yields two hits built from the query text."""
        def search(query, limit):
            if "fail" in query:
                raise TimeoutError("no answer")
            hits = [{"description": f"{query} result {i}", "url": f"https://example.test/{i}",
                     "published": "2025-05-01T10:00:00Z"} for i in range(2)]
            text = json.dumps({"hits": hits})
            body = {"jsonrpc": "2.0", "id": 1, "result": {"content": [{"type": "text", "text": text}]}}
            return json.dumps(body), None
        return search

    queries = spark.createDataFrame([("oil one",), ("gas two",), ("will fail",)], "query string")
    fetched = fetch_search_results(queries, stand_in_client, limit=10, partitions=3,
                                   requested_at="2025-06-01T00:00:00Z")
    fetched = fetched.withColumn("response_id", F.xxhash64("query"))
    rows = {r.query: r for r in fetched.collect()}
    assert rows["will fail"].response is None and rows["will fail"].fetch_error.startswith("TimeoutError")
    parsed = bronze.parse_responses(fetched)
    hits = bronze.parse_json_hits(bronze.content_items(parsed)).join(
        fetched.select("response_id", "query"), "response_id")
    got = sorted((r.query, r.hit_pos, r.text_data, r.source_url) for r in hits.collect())
    want = sorted((q, i, f"{q} result {i}", f"https://example.test/{i}") for q in ("oil one", "gas two")
                  for i in range(2))
    assert got == want
    reasons = {r.query: r.reason for r in parsed.select("query", "reason").collect()}
    assert reasons == {"oil one": None, "gas two": None, "will fail": "fetch_failed"}


def _body(text):
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": {"content": [{"type": "text", "text": text}]}})


def test_first_usable_answer_among_the_tools_is_kept(spark):
    # Made-up recordings for the test.
    rows = [("a", 1, _body("Title: one"), None), ("a", 2, _body("Title: never asked"), None), ("b", 1, _body("Error: busy"), None),
            ("b", 2, _body("Title: two"), None), ("c", 1, None, "timeout"), ("c", 2, None, "gone"), ("d", 3, _body("Title: three"), None)]
    recordings = spark.createDataFrame(rows, "query string, tool_rank int, response string, fetch_error string")
    queries = spark.createDataFrame([(q,) for q in "aabcde"], "query string")
    found = search_with_fallback(queries, [recorded_tool(recordings, rank) for rank in (1, 2, 3)]).collect()
    assert {(r.query, r.tool_rank, r.response, r.fetch_error) for r in found} == {
        ("a", 1, _body("Title: one"), None), ("b", 2, _body("Title: two"), None), ("c", 2, None, "gone"), ("d", 3, _body("Title: three"), None),
        ("e", 3, None, "no recorded answer")}
    assert len(found) == 5


def test_each_planned_search_appears_once_with_its_history(spark):
    topics = spark.createDataFrame([(1, "oil"), (2, "gas"), (3, "oil")], "topic_id long, topic string")
    # Made-up responses for the test: a usable and a failed one, one without a usable answer, and one outside the plan.
    rows = [("oil May 2025", "2025-06-01 00:00:00", _body("Title: x")), ("oil May 2025", "2025-07-01 00:00:00", None),
            ("gas March 2026", "2025-08-01 00:00:00", _body("Not Found")), ("tea May 2025", "2025-06-01 00:00:00", _body("Title: x"))]
    responses = spark.createDataFrame(rows, "query string, requested_at string, response string").withColumn("requested_at", F.to_timestamp("requested_at"))
    plan = {r.query: r for r in plan_searches(topics, responses).collect()}
    assert len(plan) == 2 * 15
    may, march = plan["oil May 2025"], plan["gas March 2026"]
    assert (may.search_month, may.usable_responses, may.last_requested_at.month, may.due) == ("2025-05", 1, 7, False)
    assert (march.usable_responses, march.last_requested_at.month, march.due) == (0, 8, True)
    assert plan["oil June 2025"].last_requested_at is None and sum(not r.due for r in plan.values()) == 1


def test_fetching_asks_every_planned_search(spark, sf_small, scratch_dir):
    found = bronze_jobs.fetch_search_results(spark, sf_small, scratch_dir)
    planned = {r.query for r in bronze_jobs.plan_searches(spark, sf_small).collect()}
    rows = found.collect()
    assert {r.query for r in rows} == planned and len(rows) == len(planned)
    assert bronze.parse_responses(found).where("reason is null").count() > 0.8 * len(rows)
