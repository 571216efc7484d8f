"""Planning and sending web searches.

Search queries are ``"<topic> <Month> <yyyy>"`` strings for every topic and
month in a range.  Fetching runs on executors with ``mapInPandas``: queries
are spread over partitions and each task creates its own client once, so
thousands of searches run in parallel instead of one after another.  Each
result row keeps the raw response text or the error that prevented it.

A service may offer several search tools.  They are tried in order, each only
for the queries that no tool before it has answered usably.
"""

from __future__ import annotations

import importlib
import json
from collections.abc import Callable, Iterator
from functools import partial, reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.plans.bronze import parse_responses
from basinlake.session import checkpoint_root, ship_package

#: Setting that names the search tools in the order to try them: ``module:function``, separated by commas.
CLIENT_CONF = "basinlake.search.client"

FETCH_SCHEMA = "query string, requested_at timestamp, response string, fetch_error string"

# Months that the news is searched for.
FIRST_MONTH, LAST_MONTH = "2025-01", "2026-03"

# A search client maps (query, max_results) to (response_text, error_text); one of them is None.
SearchClient = Callable[[str, int], "tuple[str | None, str | None]"]


def search_query_grid(spark: SparkSession, topics: list[str], first_month: str, last_month: str) -> DataFrame:
    """Every topic for every month from ``first_month`` to ``last_month`` (``yyyy-MM``, inclusive)."""
    months = F.sequence(F.to_date(F.lit(first_month + "-01")), F.to_date(F.lit(last_month + "-01")),
                        F.expr("interval 1 month"))
    base = spark.createDataFrame([(t,) for t in topics], "topic string")
    return base.select("topic", F.explode(months).alias("month")).select(
        F.concat_ws(" ", "topic", F.date_format("month", "MMMM yyyy")).alias("query"))


def planned_searches(topics: DataFrame, first_month: str = FIRST_MONTH, last_month: str = LAST_MONTH) -> DataFrame:
    """``(query, topic, search_month)`` for every distinct topic and month from first to last, both included."""
    months = F.sequence(F.to_date(F.lit(first_month + "-01")), F.to_date(F.lit(last_month + "-01")), F.expr("interval 1 month"))
    return topics.where(F.col("topic").isNotNull()).select("topic").distinct().select("topic", F.explode(months).alias("month")).select(
        F.concat_ws(" ", "topic", F.date_format("month", "MMMM yyyy")).alias("query"), "topic", F.date_format("month", "yyyy-MM").alias("search_month"))


def plan_searches(topics: DataFrame, responses: DataFrame) -> DataFrame:
    """The planned searches with their usable responses so far; a search without one is ``due``.

    Responses are screened and counted per query first, so that the plan meets one row for each.
    """
    history = parse_responses(responses.select("query", "requested_at", "response")).groupBy("query").agg(
        F.count_if(F.col("reason").isNull()).alias("usable_responses"), F.max("requested_at").alias("last_requested_at"))
    usable = F.coalesce("usable_responses", F.lit(0)).cast("long")
    return planned_searches(topics).join(history, "query", "left").select(
        "query", "topic", "search_month", usable.alias("usable_responses"), "last_requested_at", (usable == 0).alias("due"))


# A search tool maps queries (column ``query``) to one response row each, with the columns of FETCH_SCHEMA.
SearchTool = Callable[[DataFrame], DataFrame]


def recorded_tool(recordings: DataFrame, rank: int) -> SearchTool:
    """Answers from recorded responses of the tool with that rank; a query without a recording fails."""
    answers = recordings.where(F.col("tool_rank") == rank).select("query", "response", "fetch_error", F.lit(True).alias("recorded"))

    def search(queries: DataFrame) -> DataFrame:
        missing = F.when(F.col("recorded").isNull(), F.lit("no recorded answer"))
        return queries.select("query").join(answers, "query", "left").select(
            "query", F.current_timestamp().alias("requested_at"), "response", F.coalesce("fetch_error", missing).alias("fetch_error"))
    return search


def search_with_fallback(queries: DataFrame, tools: list[SearchTool]) -> DataFrame:
    """``(query, tool_rank, requested_at, response, fetch_error)``: for each query the first usable answer among the tools.

    A query that no tool answers usably keeps the last answer that was not a missing recording, or else the last.
    Every tool's answers are stored before they are screened, so no search is sent twice.
    """
    spark = queries.sparkSession
    checkpoint_root(spark)
    left, attempts = queries.select("query").distinct(), []
    for rank, tool in enumerate(tools, 1):
        answers = parse_responses(tool(left)).select("query", F.lit(rank).alias("tool_rank"), "requested_at", "response", "fetch_error", "reason").checkpoint(eager=True)
        attempts.append(answers)
        left = answers.where(F.col("reason").isNotNull()).select("query")
    answered = F.col("response").isNotNull() | (F.col("fetch_error") != "no recorded answer")
    best = F.max_by(F.struct("tool_rank", "requested_at", "response", "fetch_error"), F.struct(F.col("reason").isNull(), answered, "tool_rank"))
    return reduce(DataFrame.unionByName, attempts).groupBy("query").agg(best.alias("a")).select("query", "a.*")


def client_tools(names: str) -> list[SearchTool]:
    """The tools that a :data:`CLIENT_CONF` setting names; each function makes a client."""
    tools = []
    for name in names.split(","):
        module, _, attr = name.strip().partition(":")
        tools.append(partial(fetch_search_results, client_factory=getattr(importlib.import_module(module), attr)))
    return tools


def fetch_search_results(queries: DataFrame, client_factory: Callable[[], SearchClient], limit: int = 10,
                         partitions: int | None = None, requested_at: str | None = None) -> DataFrame:
    """Send each query (column ``query``) to the search service and keep the raw response or the error.

    ``requested_at`` fixes the request time (ISO text) for repeatable runs;
    by default each request records when it was sent.  Task retries resend
    their queries, so store the result before reusing it.
    """
    ship_package(queries.sparkSession)
    n = partitions or int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fixed = pd.Timestamp(requested_at) if requested_at else None
    if fixed is not None and fixed.tzinfo is None:
        fixed = fixed.tz_localize("UTC")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            out = []
            for q in batch["query"]:
                stamp = fixed if fixed is not None else pd.Timestamp.now(tz="UTC")
                try:
                    response, error = client(q, limit)
                except Exception as exc:  # a failed request is recorded, not fatal
                    response, error = None, f"{type(exc).__name__}: {exc}"
                if response is not None and not isinstance(response, str):
                    response = json.dumps(response)
                out.append((q, stamp, response, error))
            yield pd.DataFrame(out, columns=["query", "requested_at", "response", "fetch_error"])

    return queries.select("query").repartition(n, "query").mapInPandas(run, FETCH_SCHEMA)
