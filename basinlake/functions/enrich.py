"""Field extraction and recommendations: a language model, or built-in rules.

Two backends implement the same three column operators:

* :class:`RuleBackend` is a deterministic heuristic written
  entirely in Spark expressions, so it runs inside whole-stage code generation
  and needs no service.  It is a stand-in, not an equivalent of a model.
* :class:`ModelBackend` sends prompts to a callable you provide.  The callable
  is created once per partition and receives batches of prompts through an
  Arrow-batched iterator ``pandas_udf``; a NULL prompt gives a NULL answer and
  no call.  The UDF is marked nondeterministic so the planner evaluates it
  exactly once per row.

Extraction returns a struct of seven strings: headline, commodity, price,
currency, price_direction, sentiment and summary.
"""

from __future__ import annotations

import hashlib
import importlib
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXTRACTED_FIELDS = ["headline", "commodity", "price", "currency", "price_direction", "sentiment", "summary"]
EXTRACTION_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in EXTRACTED_FIELDS])

# Commodity lexicon for the rule backend, longest phrases first (leftmost match in the text wins).
COMMODITY_TERMS = ("crude oil", "natural gas", "heating oil", "jet fuel", "brent", "wti", "lng", "diesel",
                   "gasoline", "propane", "condensate", "bitumen", "oil", "gas", "coal", "uranium", "copper",
                   "gold", "silver")

# Direction words for the rule backend.
UP_WORDS = ("rise", "rises", "rose", "rising", "gain", "gains", "gained", "climb", "climbs", "climbed", "jump",
            "jumped", "surge", "surged", "rally", "rallied", "higher", "up", "increase", "increased")
DOWN_WORDS = ("fall", "falls", "fell", "falling", "drop", "drops", "dropped", "decline", "declines", "declined",
              "slump", "slumped", "plunge", "plunged", "slide", "slid", "lower", "down", "decrease", "decreased")
FLAT_WORDS = ("flat", "steady", "unchanged", "stable", "hold", "holds", "held")

# Sentiment words for the rule backend.
POSITIVE_WORDS = ("strong", "growth", "gain", "gains", "rise", "rally", "surge", "record", "boost", "optimism",
                  "optimistic", "robust", "recovery", "tight", "bullish", "higher", "beat", "upbeat")
NEGATIVE_WORDS = ("weak", "glut", "slump", "fall", "drop", "decline", "cut", "cuts", "concern", "concerns", "fear",
                  "fears", "risk", "oversupply", "bearish", "lower", "loss", "losses", "disruption", "recession")


def _word_alternation(words) -> str:
    return r"(?i)\b(" + "|".join(words) + r")\b"


class RuleBackend:
    """Deterministic keyword rules expressed as Spark columns."""

    name = "rules"

    def extract(self, text: Column) -> Column:
        body = F.regexp_replace(text, r"\r\n?", "\n")
        headline = F.nullif(F.trim(F.regexp_extract(body, r"^\s*([^\n]*)", 1)), F.lit(""))
        second = F.nullif(F.trim(F.regexp_extract(body, r"\n\s*\n\s*([^\n]+)", 1)), F.lit(""))
        summary = F.coalesce(second, headline)
        commodity = F.nullif(F.lower(F.regexp_extract(body, r"(?i)\b(" + "|".join(COMMODITY_TERMS) + r")\b", 1)),
                             F.lit(""))
        money = r"(\$|USD|CAD)\s?([0-9][0-9,]*(?:\.[0-9]+)?)"
        price = F.nullif(F.regexp_extract(body, money, 2), F.lit(""))
        symbol = F.regexp_extract(body, money, 1)
        currency = F.when(price.isNull(), F.lit(None)).when(symbol == "$", F.lit("USD")).otherwise(symbol)
        word = F.lower(F.regexp_extract(body, _word_alternation(UP_WORDS + DOWN_WORDS + FLAT_WORDS), 1))
        direction = (F.when(word.isin(*UP_WORDS), "up").when(word.isin(*DOWN_WORDS), "down")
                     .when(word.isin(*FLAT_WORDS), "flat"))
        pos = F.size(F.regexp_extract_all(body, F.lit(_word_alternation(POSITIVE_WORDS)), F.lit(1)))
        neg = F.size(F.regexp_extract_all(body, F.lit(_word_alternation(NEGATIVE_WORDS)), F.lit(1)))
        sentiment = F.when(text.isNull(), F.lit(None)).when(pos > neg, "positive").when(pos < neg, "negative") \
            .otherwise("neutral")
        return F.struct(headline.alias("headline"), commodity.alias("commodity"), price.alias("price"),
                        currency.alias("currency"), direction.alias("price_direction"),
                        sentiment.alias("sentiment"), summary.alias("summary"))

    def recommend_article(self, summary: Column, sentiment: Column, direction: Column) -> Column:
        s, d = F.lower(sentiment), F.lower(direction)
        call = (F.when((s == "positive") & (d != "down"), "Buy: coverage is positive and prices are not falling.")
                .when((s == "negative") & (d != "up"), "Sell: coverage is negative and prices are not rising.")
                .otherwise("Hold: sentiment and price direction do not agree on a move."))
        return F.when(summary.isNull() | sentiment.isNull() | direction.isNull(), F.lit(None)).otherwise(call)

    def recommend_daily(self, commodity: Column, market_date: Column, counts: dict[str, Column],
                        headlines: Column) -> Column:
        net = counts["positive"] - counts["negative"]
        call = (F.when(net > 0, F.lit("BUY"))
                .when(net < 0, F.lit("SELL")).otherwise(F.lit("HOLD")))
        text = F.concat(call, F.lit(": "), counts["positive"].cast("string"), F.lit(" positive vs "),
                        counts["negative"].cast("string"), F.lit(" negative of "), counts["articles"].cast("string"),
                        F.lit(" articles."))
        return F.when(commodity.isNull() | market_date.isNull(), F.lit(None)).otherwise(text)


def _model_udf(factory: Callable[[], Callable[[list[str]], list[str]]]):
    @F.pandas_udf(T.StringType())
    def ask(prompts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory()
        for batch in prompts:
            asked = batch.notna().to_numpy().nonzero()[0].tolist()
            # Answers are placed one by one: an array of texts would take the longest one's room for each.
            answers: list[str | None] = [None] * len(batch)
            if asked:
                for at, answer in zip(asked, model(batch.iloc[asked].tolist()), strict=True):
                    answers[at] = answer
            yield pd.Series(answers, index=batch.index, dtype=object)

    return ask.asNondeterministic()


class ModelBackend:
    """Prompts a user-supplied model.

    ``factory`` is a picklable zero-argument callable returning a function
    that maps a list of prompts to a list of answers.  Extraction answers are
    expected as JSON objects with the seven fields.  Task retries repeat
    calls, so store outputs before reusing them.  Stored answers are kept apart
    by ``name``, by default a digest of the factory and what it closes over.
    """

    def __init__(self, factory: Callable[[], Callable[[list[str]], list[str]]], name: str | None = None):
        from basinlake.session import ship_package

        self.name = name or "model-" + hashlib.sha256(cloudpickle.dumps(factory)).hexdigest()
        active = SparkSession.getActiveSession()
        if active is not None:
            ship_package(active)
        self._ask = _model_udf(factory)

    def extract(self, text: Column) -> Column:
        prompt = F.concat(
            F.lit(f"{EXTRACT_PROMPT} and answer with one JSON object with the keys "
                  + ", ".join(EXTRACTED_FIELDS) + ". Use null for anything the article does not state.\n\n"),
            text)
        return F.from_json(self._ask(prompt), EXTRACTION_SCHEMA)

    def recommend_article(self, summary: Column, sentiment: Column, direction: Column) -> Column:
        prompt = F.concat(
            F.lit(f"{ARTICLE_PROMPT} buy, sell or hold for this commodity news. Summary: "), summary,
            F.lit(". Sentiment: "), sentiment, F.lit(". Price direction: "), direction, F.lit("."))
        return self._ask(prompt)

    def recommend_daily(self, commodity: Column, market_date: Column, counts: dict[str, Column],
                        headlines: Column) -> Column:
        prompt = F.concat(
            F.lit(f"{DAILY_PROMPT} recommendation for "), commodity, F.lit(" on "),
            market_date.cast("string"), F.lit(". Articles: "), counts["articles"].cast("string"),
            F.lit(", positive: "), counts["positive"].cast("string"), F.lit(", negative: "),
            counts["negative"].cast("string"), F.lit(", neutral: "), counts["neutral"].cast("string"),
            F.lit(". Headlines: "), F.array_join(headlines, " | "), F.lit("."))
        return self._ask(prompt)


# How each prompt begins, by which a stand-in model tells the questions apart.
EXTRACT_PROMPT = "Read the news article below"
ARTICLE_PROMPT = "In one or two sentences, recommend"
DAILY_PROMPT = "Give an overall buy, sell or hold"

# An amount with its currency sign or code before it.
AMOUNT = re.compile(r"(C\$|US\$|\$|€|USD|CAD|EUR)\s?(\d[\d,]*(?:\.\d+)?)")
CURRENCIES = {"C$": "CAD", "US$": "USD", "$": "USD", "€": "EUR"}


def lexicon_model_factory(lexicon: list[dict]) -> Callable[[], Callable[[list[str]], list[str]]]:
    """A stand-in for a language model that answers the prompts of :class:`ModelBackend` from a word list.

    ``lexicon`` has ``term`` and what it tells about an article: ``commodity``, ``price_direction`` and ``sentiment``.
    Terms match whole words in any case.  Where terms overlap, the longest one at a place counts.  For each field the
    first term that tells it decides, so a headline outweighs what follows.
    """
    told = {row["term"].lower(): row for row in lexicon if row["term"]}

    def model() -> Callable[[list[str]], list[str]]:
        # A look-ahead finds overlapping terms too: in "wti crude oil" also the "crude oil" within.
        terms = re.compile(r"(?<!\w)(?=(" + "|".join(map(re.escape, sorted(told, key=len, reverse=True))) + r")(?!\w))", re.IGNORECASE) if told else None

        def extract(article: str) -> str:
            blocks = [b.strip() for b in re.split(r"\n\s*\n", article.replace("\r\n", "\n").strip(), maxsplit=1)]
            found = [told[m[1].lower()] for m in terms.finditer(article)] if terms else []
            fields = {field: next((row[field] for row in found if row[field]), None) for field in ("commodity", "price_direction", "sentiment")}
            amount = AMOUNT.search(article)
            return json.dumps({"headline": blocks[0].split("\n")[0].strip() or None, "summary": blocks[-1] or None, **fields, "price": amount and amount[2],
                               "currency": amount and CURRENCIES.get(amount[1], amount[1])})

        def answer(prompt: str) -> str:
            if prompt.startswith(EXTRACT_PROMPT):
                return extract(prompt.split("\n\n", 1)[1])
            if prompt.startswith(DAILY_PROMPT):
                positive, negative = (int(re.search(rf", {word}: (\d+)", prompt)[1]) for word in ("positive", "negative"))
            else:
                positive, negative = ("Sentiment: positive" in prompt) + ("direction: up" in prompt), ("Sentiment: negative" in prompt) + ("direction: down" in prompt)
            call = "Buy" if positive > negative else "Sell" if negative > positive else "Hold"
            return f"{call}: {positive} signals point up and {negative} down."

        return lambda prompts: [answer(p) for p in prompts]

    return model


#: Setting that names the model for extraction and recommendations: ``lexicon``, ``rules`` or ``module:function``.
MODEL_CONF = "basinlake.model"


def configured_backend(spark: SparkSession, lexicon: Callable[[], DataFrame]) -> RuleBackend | ModelBackend:
    """The backend that the session names, by default the stand-in model over the word list that ``lexicon`` returns."""
    name = spark.conf.get(MODEL_CONF, "lexicon")
    if name == "rules":
        return RuleBackend()
    if name == "lexicon":
        rows = [row.asDict() for row in lexicon().orderBy("term").collect()]  # a word list, not data
        return ModelBackend(lexicon_model_factory(rows), "lexicon-" + hashlib.sha256(json.dumps(rows).encode()).hexdigest()[:12])
    module, _, attr = name.partition(":")
    return ModelBackend(getattr(importlib.import_module(module), attr), name)
