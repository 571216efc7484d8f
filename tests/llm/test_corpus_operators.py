"""Corpus operators against brute force, round trips and expected values, on made-up rows."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from basinlake.llm import decontaminate, embeddings, extraction, licenses, mixing, quality, simhash, toxicity, warc


def test_fingerprints_within_three_bits_share_a_key():
    random.seed(4)
    for _ in range(300):
        a = random.getrandbits(64)
        b = a
        for bit in random.sample(range(64), random.randint(1, 3)):
            b ^= 1 << bit
        keys = [{int(k) for _, ks in simhash._keys(np.array([x], np.uint64).view(np.int64)) for k in ks} for x in (a, b)]
        assert keys[0] & keys[1]


def test_near_duplicates_of_odd_rows(odd_documents):
    found = {r.doc_id: r for r in simhash.near_duplicates(odd_documents).collect()}
    assert found[1].component_id == found[2].component_id == 1
    assert found[3].fingerprint == found[4].fingerprint == "0" * 16
    assert found[4].component_id == 3
    assert simhash.near_duplicates(odd_documents).count() == 7
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    texts = ["gravel moves in spring floods along the river", "a baker sells bread before the sun is up"]
    rows = [(5, texts[0]), (5, texts[1]), (None, texts[0]), (7, texts[1]), (4, texts[1].upper()), (None, None)]
    found = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found, key=str) == sorted([(5, 5), (None, 5), (5, 4), (7, 4), (4, 4), (None, None)], key=str)


def test_fingerprints_without_an_id_still_link_others(spark, monkeypatch):
    # Made-up fingerprints for the test: the middle one lies within three bits of both others, which lie four apart.
    prints = spark.createDataFrame([(2, 0), (None, 0b11), (1, 0b1111)], "doc_id long, fp long")
    monkeypatch.setattr(simhash, "with_fingerprints", lambda documents, shingle: prints)
    assert {r.component_id for r in simhash.near_duplicates(prints).collect()} == {1}


def test_groups_equal_brute_force(spark, monkeypatch):
    random.seed(8)
    prints = [random.getrandbits(63) for _ in range(60)]
    for _ in range(240):
        near = random.choice(prints)
        for bit in random.sample(range(63), random.randint(0, 4)):
            near ^= 1 << bit
        prints.append(near)
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fp long")
    monkeypatch.setattr(simhash, "with_fingerprints", lambda documents, shingle: rows)
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(rows).collect()} == dict(enumerate(group))


def test_vectors_with_missing_and_repeated_ids(spark):
    rows = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (6, [0.0, 1.0]), (None, [2.0, 0.01]), (None, None)]
    found = [tuple(r) for r in embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()]
    assert sorted(found, key=str) == sorted([(5, 1, 5), (5, 1, 5), (6, 1, 5), (None, 1, 5), (None, 0, None)], key=str)


def test_mix_meets_targets_and_limits(spark):
    random.seed(2)
    rows = [(i, "w " * random.randint(1, 60), random.choice("aaaaaaab")) for i in range(4000)] + [(9999, "w " * 3, None), (8888, None, "a")]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("rank") + 1).toPandas()
    assert len(mix) == len(rows) and mix["copies"].between(0, 3).all()
    taken = (mix["copies"] * mix["size"]).groupby(mix["source"].fillna("none")).sum()
    target = mix.groupby(mix["source"].fillna("none"))["target"].first()
    assert target["none"] == 9 == taken["none"]
    assert abs(target.sum() - mix["size"].sum()) < 1e-3
    assert (abs(taken - target) <= 0.01 * target).all()


def test_mix_of_odd_rows(odd_documents):
    assert mixing.mix_sources(odd_documents, F.lit(1)).count() == 7
    assert mixing.mix_sources(odd_documents.limit(0), F.lit(1)).count() == 0


def test_quality_and_toxicity_on_held_out_rows(spark):
    random.seed(1)
    words = ["river", "stone", "walk", "green", "morning", "paper", "you", "house"]
    rows, marks = [], []
    for i in range(600):
        good, toxic = i % 3 > 0, i % 4 == 0
        text = [random.choice(words) for _ in range(40)]
        if toxic:  # "grobnik" is an insult made up for the test
            text[5:5] = ["you", "grobnik"]
        rows.append((i, " ".join(text) if good else "!! ".join(text).upper()))
        marks.append((i, int(good), int(toxic)))
    documents, labels = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    scored = toxicity.score_toxicity(quality.score_quality(documents, quality.train(documents, labels)), toxicity.train(documents, labels))
    found = scored.join(labels, "doc_id").where("crc32(cast(doc_id as string)) % 5 = 0").toPandas()
    assert ((found["quality_score"] >= quality.KEEP_FROM) == (found["quality"] == 1)).mean() > 0.95
    assert ((found["toxicity"] >= toxicity.TOXIC_FROM) == (found["toxic"] == 1)).mean() > 0.95


def test_models_without_labels_score_odd_rows(odd_documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(odd_documents, quality.train(odd_documents, labels))
    scored = toxicity.score_toxicity(scored, toxicity.train(odd_documents, labels))
    assert scored.where("quality_score between 0 and 1 and toxicity between 0 and 1").count() == 7


def test_benchmark_copies_with_few_edits_are_found(spark, odd_documents):
    item = "The quick analysis of seven distant rivers shows that gravel moves mostly in spring floods."
    rows = [(1, "Intro. " * 500 + item + " End."), (2, item.replace("seven", "sevn").upper()), (3, item[:40]), (4, "word " * 400), (5, None)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontaminate.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == {(1, 7, 0), (2, 7, 1)}
    texts = ["Say: what is 6*7? Now.", "what is 6 times 7", "a somewhat is 6 7", "他说天空为什么蓝色的", None]
    short = spark.createDataFrame([(1, "What is 6 * 7?"), (2, "天空为什么蓝"), (3, "")], "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id, r.first_byte, r.edits) for r in decontaminate.find_passages(documents, short).collect()} == {(0, 1, 4, 0), (3, 2, 6, 0)}
    assert {r.doc_id for r in decontaminate.without_benchmark(documents, short).collect()} == {1, 2, 4}
    assert decontaminate.without_benchmark(odd_documents, benchmark).count() == 7


def test_licence_phrases_and_expressions():
    found = licenses.scan_text("Text under CC-BY. cc by cc by, all rights reserved")
    assert found == (11, 4, 2, 8, "cc-by,reserved", "cc-by,reserved", 0.0)
    assert licenses.evaluate("(MIT OR GPL-3.0-only) AND Apache-2.0") == (1.0, ["mit", "gpl-3.0-only", "apache-2.0"])
    assert licenses.evaluate("GPL-2.0-only WITH Classpath-exception-2.0")[0] == 0.5
    assert licenses.evaluate("AND MIT") is None
    assert licenses.scan_text(None) == (0, 0, None, None, "", "", 0.0)


def test_main_text_without_page_parts():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav><p>A long sentence about
      rivers &amp; stones that runs on for many words.</p><div class="sidebar">More</div><p>Another sentence follows it here.</p><footer>c</footer></body>"""
    assert extraction.main_text(page) == "A long sentence about rivers & stones that runs on for many words. Another sentence follows it here."
    assert extraction.main_text(None) == extraction.main_text("<p></p>") == ""


def test_names_of_elements_do_not_outweigh_their_text():
    text = "The river carries gravel from the hills to the sea every spring, and the banks move with it."
    assert extraction.main_text(f'<div class="layout has-sidebar"><article><p>{text}</p></article></div>') == text
    assert extraction.main_text(f'<div class="sidebar"><article><p>{text}</p></article></div>') == text
    assert extraction.main_text(f'<div class="widget"><p>{text}</p></div><div class="cookie-notice"><p>We use cookies.</p></div>') == text
    assert extraction.main_text(f'<article><h1 class="entry-header">Rivers</h1><p>{text}</p><div class="share">Share this</div></article>') == f"Rivers {text}"


def test_archives_return_every_payload(spark, scratch_dir):
    rows = [(1, "http://b.org/x", "<p>é</p>"), (2, "http://a.org/", "<p>é</p>"), (3, None, None), (4, "x", ""), (5, "http://a.org/", "b\r\n\r\nc")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.archive_pages(pages, scratch_dir).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    assert bytes(found[5].payload) == b"b\r\n\r\nc" and found[2].payload_bytes == 9


@pytest.mark.parametrize("sizes", [[], [3], [2, 0, 5], [1, 4, 4, 2, 7]])
def test_loser_tree_merges_sorted_runs(sizes):
    random.seed(3)
    runs = [sorted((f"k{random.randint(0, 9)}", "t", i, str(run), i) for i in range(size)) for run, size in enumerate(sizes)]
    assert list(warc.merge_runs(runs)) == sorted(line for run in runs for line in run)


def test_vector_links_against_brute_force(spark):
    random_ = np.random.default_rng(8)
    centres = np.repeat(random_.normal(size=(60, 64)), 6, axis=0)
    x = centres + random_.normal(size=centres.shape) * random_.uniform(0.05, 0.3, (len(centres), 1))
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64), (903, [float(v) for v in x[0]])]
    found = embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas().set_index("vec_id")
    unit = np.vstack([x, x[0]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(1) - 1
    links = found.loc[[*range(len(x)), 903], "n_links"].to_numpy()
    assert (links <= true).all() and links.sum() >= 0.9 * true.sum()
    assert (found.loc[[900, 901, 902], "n_links"] == 0).all() and found.loc[903, "component_id"] == 0


def _all_first(model):
    """Sum of the probabilities of everything that a text can begin with, its end included."""
    first = sum(10 ** (model.log10(np.array([i])) - np.log10(np.exp(_end_after(model, i)))) for i in range(64))
    return first + np.exp(_end_after(model, None))


def _end_after(model, symbol):
    """Natural log of the probability that a text ends after ``symbol`` (None: at once)."""
    end = len(model.classes) - 1
    if symbol is None:
        return model.log10(np.zeros(0, int)) * np.log(10)
    seen, _ = model.windows(np.array([symbol]))
    group, z = model.classes[end], model.forward(seen)[-1][1]
    share = model.spare[symbol, group] * model.inside[end]
    return z[group] - np.log(np.exp(z).sum()) + np.log(share)
