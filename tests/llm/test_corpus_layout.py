"""Sharding, rearranging and comparing documents, against brute force on made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from basinlake.llm import divergence, infilling, sharding

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, least, listed):
    """The same figures, term by term and pair by pair."""
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= least}
        own = {s: Counter({t: n for t, n in c.items() if t in kept}) for (g, s), c in groups.items() if g == lang}
        total = sum(own.values(), Counter())

        def share(counts, t):
            return 1 + 1_000_000_000 * (counts[t] + 2) // (counts.total() + 2 * len(kept))

        def price(a, b, t):
            p, q = share(a, t), share(b, t)
            return (p - q) ** 2 // (p + q)

        for source, counts in own.items():
            pairs = [(-sum(price(counts, other, t) for t in kept), name) for name, other in own.items() if name != source]
            terms = [(-price(counts, total, t), t) for t in counts if share(counts, t) > share(total, t)]
            for part, items in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:listed])):
                items = sorted(items, key=lambda x: (x[0], x[1].encode()))
                found |= {(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(items)}
    return found


def test_divergence_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "COLUMNS", 16)  # so that blocks are halved and tiled
    random.seed(5)
    words = [w + e for w in "river stone Walk green morning paper house gravel élan ÉTÉ".split() for e in ("", "s", "x")]
    rows = [(" ".join(random.choices(words, range(1, 31), k=random.randint(0, 60))), random.choice(["en", "en", "de", None]), random.choice(["a", "a", "a", "b", "ç", None]))
            for _ in range(300)] + [(None, "en", "empty"), ("alone", "fr", "a"), ("alone", "it", "a"), ("other", "it", "b"), ("", "", "b")]
    found = divergence.source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"), least=5, listed=4)
    assert {tuple(r) for r in found.collect()} == plain_divergence(rows, 5, 4)


def test_exact_shares_of_very_large_counts(spark):
    cases = [(123_456_789_012_345, 987_654_321_098_765, 1_000_003), (0, 7, 3), (7, 7, 1)]
    df = spark.createDataFrame(cases, "c long, n long, v long").select("c", "n", "v", divergence.share(F.col("c"), F.col("n"), F.col("v")).alias("p"))
    assert all(r.p == 1 + 1_000_000_000 * (r.c + 2) // (r.n + 2 * r.v) for r in df.collect())


def test_divergence_of_odd_and_no_rows(odd_documents):
    found = {tuple(r) for r in divergence.source_divergence(odd_documents, least=1).collect()}
    assert found == plain_divergence([(r.text, r.lang, r.source) for r in odd_documents.collect()], 1, 10)
    assert divergence.source_divergence(odd_documents.limit(0)).count() == 0


def shards_of(df, shards):
    rows = sharding.deal_rows(df, shards).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows


def test_shards_are_equal_gapless_and_grow_with_few_moves(spark):
    df = spark.range(20_011).select("id", F.lit("x").alias("slot"), (F.col("id") % 3).alias("rank"))
    old, again, grown = ({r.id: r.shard for r in shards_of(df.repartition(n), shards)} for n, shards in ((3, 16), (5, 16), (3, 17)))
    assert old == again and len(old) == 20_011
    moved = sum(old[i] != grown[i] for i in old) / len(old)
    assert 1 / 17 <= moved < 0.2  # dealing by remainder would move 16 of 17


def test_shards_of_repeated_odd_and_no_rows(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(sharding, "RUN", 7)
    df = spark.range(100).select(F.when(F.col("id") > 60, F.col("id")).alias("doc_id"))  # 61 equal rows without an id
    assert Counter(r.doc_id for r in shards_of(df, 9))[None] == 61
    assert len(shards_of(odd_documents, 3)) == 7
    assert sharding.deal_rows(odd_documents.limit(0)).count() == 0


def plain_infilling(doc_id, text):
    """Form and output of a document by whole strings."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(units), "plain", None, None, text
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 50 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if h[3] % 100 < 50 else "psm", len(prefix), len(middle), out


def test_rearranged_documents_against_whole_strings(spark, monkeypatch):
    monkeypatch.setattr(infilling, "PIECE", 11)
    random.seed(9)
    texts = ["", "\n", "\n\n", "one line", "<P", "é\r\nü\n", "a <M> b\nc", "<<S>\n" * 4, "x" * 100 + "\n" + "é" * 50]
    texts += ["".join(random.choice(["<", "P>", "S", ">", "\n", "word ", "é", "\r\n"]) for _ in range(random.randint(1, 90))) for _ in range(300)]
    output = infilling.fill_in_middle(spark.createDataFrame([*enumerate(texts), (5000, None)], "doc_id long, text string").repartition(3))
    whole, ids = defaultdict(bytes), {}
    for r in output.collect():
        whole[r.row] += r.data or b""
        ids[r.row] = r.doc_id or ids.get(r.row)
    found = {int(r.doc_id): r for r in infilling.restored(output).collect()}
    assert len(found) == len(texts) + 1 and {"psm", "spm", "plain"} == {r.form for r in found.values()}
    written = {int(ids[row]): data.decode() for row, data in whole.items()}
    for i, text in [*enumerate(texts), (5000, "")]:
        n, form, prefix_chars, middle_chars, out = plain_infilling(i, text)
        r = found[i]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, written[i]) == (n, form, prefix_chars, middle_chars, out)
        assert (r.output_sha256, r.restored_sha256) == tuple(hashlib.sha256(t.encode()).hexdigest() for t in (out, text))


def test_rearranging_odd_and_no_rows(odd_documents):
    found = infilling.restored(infilling.fill_in_middle(odd_documents)).collect()
    assert sorted(r.restored_sha256 for r in found) == sorted(hashlib.sha256((r.text or "").encode()).hexdigest() for r in odd_documents.collect())
    assert infilling.restored(infilling.fill_in_middle(odd_documents.limit(0))).count() == 0
    none = infilling.restored(infilling.fill_in_middle(odd_documents, infilling.Rearrangement(percent=0)))
    assert {r.form for r in none.collect()} == {"plain"}
