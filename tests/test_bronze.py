"""Bronze parsing checked against a plain-Python reading of the same responses."""

import datetime
import json
import os
import re

import pandas as pd
import pytest

from basinlake.jobs import bronze as jobs


def _load(src):
    return pd.read_parquet(os.path.join(src, "search_responses.parquet"))


def _strict_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _screen(resp):
    if resp is None:
        return "fetch_failed", None
    obj = _strict_json(resp)
    if not isinstance(obj, dict):
        return "malformed", None
    if "error" in obj:
        return "error_key", None
    body = obj["result"] if "result" in obj else obj
    if not isinstance(body, dict) or not isinstance(body.get("content"), list) or not body["content"]:
        return "no_content", None
    first = body["content"][0]
    text = first.get("text") if isinstance(first, dict) else None
    text = (text if isinstance(text, str) else "").lower()
    if "not found" in text:
        return "not_found", None
    if "error" in text[:20]:
        return "error_text", None
    return None, body["content"]


def _iso(value):
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?",
                     value.strip())
    if not m:
        return None
    try:
        dt = datetime.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    except ValueError:
        return None
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=datetime.timezone.utc)
    return dt.astimezone(datetime.timezone.utc).replace(tzinfo=None)


def _items(src):
    for rid, resp in zip(*(_load(src)[c] for c in ("response_id", "response"))):
        reason, content = _screen(resp)
        if reason is None:
            for pos, item in enumerate(content):
                text = item.get("text") if isinstance(item, dict) else None
                yield rid, pos, text


def expected_json_hits(src):
    rows = []
    for rid, pos, text in _items(src):
        payload = _strict_json(text) if isinstance(text, str) else None
        if isinstance(payload, dict):
            kind = "object"
            hits = payload["hits"] if "hits" in payload else payload.get("results")
        elif isinstance(payload, list):
            kind, hits = "array", payload
        else:
            continue
        if not isinstance(hits, list):
            continue
        for hpos, hit in enumerate(hits):
            if not isinstance(hit, dict):
                continue
            if "description" in hit:
                body = hit["description"]
            elif "snippet" in hit:
                body = hit["snippet"]
            else:
                body = ""
            if not body:
                snippets = hit.get("snippets")
                body = " ".join(snippets) if isinstance(snippets, list) else ""
            url = hit.get("url") or ""
            reported = None
            if kind == "object":
                for key in ("published", "publishedDate", "date", "datePublished"):
                    val = hit.get(key)
                    if isinstance(val, str) and val:
                        reported = _iso(val)
                        break
            rows.append((rid, pos, hpos, kind, body, url, reported))
    return sorted(rows, key=str)


def expected_text_articles(src):
    rows = []
    for rid, pos, text in _items(src):
        if not isinstance(text, str) or not text:
            continue
        payload = _strict_json(text)
        if isinstance(payload, (dict, list)):
            continue
        text = text.replace("\r\n", "\n").replace("\r", "\n")
        starts = [m.start() for m in re.finditer(r"(?m)^Title:", text)]
        for bpos, start in enumerate(starts):
            end = starts[bpos + 1] - 1 if bpos + 1 < len(starts) else len(text)
            block = text[start:end]
            lines = block.split("\n")
            title = lines[0][len("Title:"):].strip()
            m = re.search(r"URL:\s*(https?://\S+)", block)
            url = m.group(1) if m else ""
            m = re.search(r"Published:\s*(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?", block)
            reported = None
            if m:
                try:
                    reported = datetime.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{m.group(3) or ':00'}")
                except ValueError:
                    reported = None
            desc = ""
            for i, line in enumerate(lines):
                idx = line.find("Description:")
                if idx >= 0:
                    parts = [line[idx + len("Description:"):]]
                    for nxt in lines[i + 1:]:
                        if nxt.startswith(("Snippets:", "Title:", "URL:", "Published:")):
                            break
                        parts.append(nxt)
                    desc = "\n".join(parts).strip()
                    break
            snippets = []
            for i, line in enumerate(lines):
                if "Snippets:" in line:
                    for nxt in lines[i + 1:]:
                        if not nxt.startswith("- "):
                            break
                        snippets.append(nxt)
                    break
            body = "\n\n".join(p for p in (title, desc, "\n".join(snippets)) if p)
            if body:
                rows.append((rid, pos, bpos, body, url, reported))
    return sorted(rows, key=str)


def _spark_rows(df):
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if isinstance(v, datetime.datetime) and v.tzinfo is not None:
                v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=str)


@pytest.fixture(params=["sf_mid", "odd_dir", "sf_small"])
def src(request):
    return request.getfixturevalue(request.param)


def test_screening_matches_plain_reading(spark, src):
    want = sorted(((rid, reason is None, reason) for rid, reason in
                   ((rid, _screen(resp)[0]) for rid, resp in zip(_load(src)["response_id"], _load(src)["response"]))),
                  key=str)
    assert _spark_rows(jobs.screen_search_responses(spark, src)) == want


def test_json_hits_match_plain_reading(spark, src):
    got = _spark_rows(jobs.parse_json_hits(spark, src))
    assert got == expected_json_hits(src)


def test_text_articles_match_plain_reading(spark, src):
    got = _spark_rows(jobs.parse_text_articles(spark, src))
    assert got == expected_text_articles(src)


def test_bronze_is_union_without_dedup(spark, src):
    out = jobs.build_bronze_articles(spark, src)
    n_scraped = len(pd.read_parquet(os.path.join(src, "scraped_articles.parquet")))
    n_fetched = len(expected_json_hits(src)) + len(expected_text_articles(src))
    assert out.count() == n_scraped + n_fetched
    assert out.where("source_url IS NULL").count() == 0
    ids = [r.id for r in out.collect()]
    scraped_ids = set(pd.read_parquet(os.path.join(src, "scraped_articles.parquet"))["id"])
    new_ids = [i for i in ids if i not in scraped_ids]
    assert len(new_ids) == len(set(new_ids)) == n_fetched
