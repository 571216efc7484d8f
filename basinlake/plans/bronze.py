"""Raw web-search responses → screened responses → article rows (the bronze layer).

Responses are JSON-RPC bodies stored as text.  They are parsed once into
Spark's VARIANT type (``try_parse_json``), so screening, JSON hits and text
blocks are all plain column expressions and explodes: no Python runs per row,
and each response is handled in whichever task holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinlake.functions.text import strip_ws
from basinlake.plans.market import BRONZE_COLUMNS

SCREEN_REASONS = ["fetch_failed", "malformed", "error_key", "no_content", "not_found", "error_text"]

# Keys that may hold a hit's publication time, in the order they are tried.
DATE_KEYS = ("published", "publishedDate", "date", "datePublished")

# Basic (20250301T1000Z) and extended (2025-03-01T10:00Z) forms.  Groups: year, month, day, hour, minute,
# second with fraction, zone, its sign and hours, its minutes.
ISO_PATTERN = (r"^(\d{4})(?:-(?=\d\d-)|(?=\d{4}(?!\d)))(\d{2})-?(\d{2})"
               r"(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2}(?:[.,]\d{1,9})?))?)?)?(Z|([+-]\d{2})(?::?(\d{2}))?)?$")


def _as_map(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _has_key(m: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(F.map_keys(m), F.lit(key)), F.lit(False))


def parse_whole(text: Column) -> Column:
    """The text as one JSON value, NULL if anything follows that value.

    The parser ignores what comes after a value, but not within an array around it.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1
    return F.when(alone, F.try_variant_get(wrapped, "$[0]", "variant"))


def _looks_whole(text: Column, closers: str) -> Column:
    """A whole object or array ends with its closer."""
    return F.regexp_extract(text, r"(?s)(\S)\s*$", 1).isin(*closers)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed body, its content array and the screening verdict to each response."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # of a repeated key, the last counts
    v = parse_whole(F.col("response"))
    top = _as_map(v)
    is_object = top.isNotNull() & _looks_whole(F.col("response"), "}")
    body = F.when(_has_key(top, "result"), top.getItem("result")).otherwise(v)
    content = F.try_variant_get(body, "$.content", "array<variant>")
    first_text = F.lower(F.coalesce(F.try_variant_get(body, "$.content[0].text", "string"), F.lit("")))
    reason = (
        F.when(F.col("response").isNull(), "fetch_failed")
        .when(~is_object, "malformed")
        .when(_has_key(top, "error"), "error_key")
        .when(_as_map(body).isNull() | content.isNull() | (F.size(content) == 0), "no_content")
        .when(first_text.contains("not found"), "not_found")
        .when(F.substring(first_text, 1, 20).contains("error"), "error_text")
    )
    return responses.withColumn("_content", content).withColumn("reason", reason)


def screen_search_responses(parsed: DataFrame) -> DataFrame:
    """One verdict per response: usable, or the first rejection reason."""
    return parsed.select("response_id", F.col("reason").isNull().alias("usable"), "reason")


def quarantined_responses(parsed: DataFrame) -> DataFrame:
    """Rejected responses with their reason, kept for inspection."""
    return parsed.where(F.col("reason").isNotNull()).drop("_content")


def content_items(parsed: DataFrame) -> DataFrame:
    """One row per content item of a usable response, with its text and how that text parses."""
    items = parsed.where(F.col("reason").isNull()).select(
        "response_id", "requested_at", F.posexplode("_content").alias("item_pos", "item"))
    text = F.try_variant_get("item", "$.text", "string")
    payload = parse_whole(text)
    kind = (F.when(_as_map(payload).isNotNull() & _looks_whole(text, "}"), "object")
            .when(F.try_variant_get(payload, "$", "array<variant>").isNotNull() & _looks_whole(text, "]"), "array")
            .otherwise("text"))
    return items.select("response_id", "requested_at", F.col("item_pos").cast("int"), text.alias("text"),
                        payload.alias("payload"), kind.alias("payload_kind"))


def iso_instant(text: Column) -> Column:
    """ISO-8601 date or date-time → TIMESTAMP; an offset converts to UTC, none means UTC; else NULL."""
    t = strip_ws(text)

    def part(group: int, default: str) -> Column:
        return F.coalesce(F.nullif(F.regexp_extract(t, ISO_PATTERN, group), F.lit("")), F.lit(default))

    ok = t.rlike(ISO_PATTERN)
    canonical = F.concat(part(1, ""), F.lit("-"), part(2, ""), F.lit("-"), part(3, ""), F.lit("T"), part(4, "00"), F.lit(":"),
                         part(5, "00"), F.lit(":"), F.translate(part(6, "00"), ",", "."), part(8, "+00"), F.lit(":"), part(9, "00"))
    return F.when(ok, canonical.try_cast("timestamp"))


def _string_value(v: Column) -> Column:
    """The variant's value when it is a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def parse_json_hits(items: DataFrame) -> DataFrame:
    """One row per object element of a JSON payload's hit list (``hits``, else ``results``, or the array)."""
    payload_map = _as_map(F.col("payload"))
    hit_list = (
        F.when(F.col("payload_kind") == "array", F.try_variant_get("payload", "$", "array<variant>"))
        .when(_has_key(payload_map, "hits"), F.try_variant_get(payload_map.getItem("hits"), "$", "array<variant>"))
        .otherwise(F.try_variant_get(payload_map.getItem("results"), "$", "array<variant>"))
    )
    hits = items.where(F.col("payload_kind").isin("object", "array")).select(
        "response_id", "requested_at", "item_pos", "payload_kind", F.posexplode(hit_list).alias("hit_pos", "hit"))
    hit = _as_map(F.col("hit"))
    hits = hits.where(hit.isNotNull()).withColumn("_h", hit)
    h = F.col("_h")

    def field(name: str) -> Column:
        return F.try_variant_get(h.getItem(name), "$", "string")

    primary = (F.when(_has_key(h, "description"), field("description"))
               .when(_has_key(h, "snippet"), field("snippet")).otherwise(F.lit("")))
    snippets = F.try_variant_get(h.getItem("snippets"), "$", "array<string>")
    text = F.when(F.coalesce(primary, F.lit("")) == "",
                  F.coalesce(F.array_join(snippets, " "), F.lit(""))).otherwise(primary)
    first_date = F.coalesce(*[F.nullif(_string_value(h.getItem(k)), F.lit("")) for k in DATE_KEYS])
    reported = F.when(F.col("payload_kind") == "object", iso_instant(first_date))
    return hits.select(
        "response_id", "item_pos", F.col("hit_pos").cast("int"), "payload_kind", text.alias("text_data"),
        F.coalesce(field("url"), F.lit("")).alias("source_url"), reported.alias("reported_date"),
        "requested_at",
    )


def parse_text_articles(items: DataFrame) -> DataFrame:
    """Articles from plain-text payloads: one per ``Title:`` block that has any text."""
    text = F.regexp_replace(F.col("text"), r"\r\n?", "\n")
    blocks = items.where((F.col("payload_kind") == "text") & (F.coalesce(F.col("text"), F.lit("")) != "")).select(
        "response_id", "requested_at", "item_pos",
        F.posexplode(F.split(F.concat(F.lit("\n"), text), r"\n(?=Title:)")).alias("pos", "block"))
    blocks = blocks.where(F.col("pos") > 0).withColumn("block_pos", (F.col("pos") - 1).cast("int"))
    b = F.col("block")
    title = strip_ws(F.regexp_extract(b, r"^Title:([^\n]*)", 1))
    url = F.regexp_extract(b, r"URL:\s*(https?://\S+)", 1)
    stamp = r"Published:\s*(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?"
    published = F.when(
        b.rlike(stamp),
        F.concat(F.regexp_extract(b, stamp, 1), F.lit("T"), F.regexp_extract(b, stamp, 2),
                 F.coalesce(F.nullif(F.regexp_extract(b, stamp, 3), F.lit("")), F.lit(":00")), F.lit("Z"))
        .try_cast("timestamp"))
    description = strip_ws(F.regexp_extract(
        b, r"(?s)Description:(.*?)(?=\n(?:Snippets:|Title:|URL:|Published:)|$)", 1))
    snippets = F.regexp_replace(F.regexp_extract(b, r"Snippets:[^\n]*\n((?:- [^\n]*(?:\n|$))*)", 1), r"\n$", "")
    parts = F.filter(F.array(title, description, snippets), lambda x: x != "")
    articles = blocks.select(
        "response_id", "item_pos", "block_pos", F.array_join(parts, "\n\n").alias("text_data"),
        url.alias("source_url"), published.alias("reported_date"), "requested_at")
    return articles.where(F.col("text_data") != "")


def fetched_articles(json_hits: DataFrame, text_articles: DataFrame) -> DataFrame:
    """Bronze rows for fetched articles; the id is a digest of where the article came from."""
    def rows(df: DataFrame, kind: str, pos: str) -> DataFrame:
        ident = F.sha2(F.concat_ws("/", F.lit(kind), F.col("response_id").cast("string"),
                                   F.col("item_pos").cast("string"), F.col(pos).cast("string")), 256)
        return df.select(ident.alias("id"), F.col("requested_at").alias("creation_date"), "text_data",
                         "source_url", "reported_date")
    return rows(json_hits, "hit", "hit_pos").unionByName(rows(text_articles, "block", "block_pos"))


def union_articles(existing: DataFrame, fetched: DataFrame) -> DataFrame:
    """Existing articles plus fetched ones, by column name, without deduplication.

    An existing table without ``reported_date`` gets it as a NULL timestamp.
    """
    if "reported_date" not in existing.columns:
        existing = existing.withColumn("reported_date", F.lit(None).cast("timestamp"))
    return existing.select(*BRONZE_COLUMNS).unionByName(fetched.select(*BRONZE_COLUMNS))
