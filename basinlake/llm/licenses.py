"""Licence notices in documents.

An Aho-Corasick automaton finds notice phrases and licence names in one pass over the words of a
text.  ``SPDX-License-Identifier`` tags are followed by an expression with and, or and with, which a
shunting-yard parser evaluates to how freely the text may be used.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinlake.llm.common import read_table, utf8

#: Notice phrases whose every place is counted, with their labels.
NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Names that give a label of their own.
NAMES = {
    "mit license": "mit", "apache license": "apache", "bsd license": "bsd", "mozilla public license": "mpl",
    "lesser general public license": "lgpl", "affero general public license": "agpl", "isc license": "isc",
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc0": "cc0", "public domain": "public-domain",
    "creative commons attribution": "cc-by", "eclipse public license": "epl", "unlicense": "unlicense",
}
TAG = "spdx license identifier"
#: How freely text under a label may be used, from 0 (not at all) to 1 (any use); unknown names take 0.5.
FREEDOM = {
    "reserved": 0.0, "cc-by-nd": 0.2, "cc-by-nc": 0.3, "agpl": 0.4, "gpl": 0.5, "lgpl": 0.6, "cc-by-sa": 0.6, "mpl": 0.7, "epl": 0.7,
    "cc-by": 0.9, "apache": 1.0, "mit": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0,
}
#: Bytes that are not ASCII letters or digits nor part of another script become spaces; A-Z become lower case.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
EXPRESSION = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.I)
TOKENS = re.compile(r"[()]|[\w.+-]+")
BINDS = {"or": 1, "and": 2, "with": 3}
RESULT = "n_words long, n_notices long, first_word long, last_word long, notice_labels string, labels string, score double"


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*NOTICES, *NAMES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def freedom(name: str) -> float:
    """Freedom of an identifier such as ``GPL-3.0-only``, by the longest label that begins it."""
    return next((FREEDOM[k] for k in sorted(FREEDOM, key=len, reverse=True) if name.lower().startswith(k)), 0.5)


def evaluate(expression: str) -> tuple[float, list[str]] | None:
    """Freedom and identifiers of a licence expression; None if it holds no well-formed one.

    All parts of ``and`` bind, so the least free counts; ``or`` leaves the choice; ``with`` adds an
    exception to its licence, which is never less free for it.  Words after a complete expression are ignored.
    """
    values: list[float] = []
    names: list[str] = []
    waiting: list[str] = []

    def apply() -> None:
        name, right = waiting.pop(), values.pop()
        left = values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": left}[name])

    operand = True
    for token in TOKENS.findall(expression):
        word = token.lower()
        if operand and token == "(":
            waiting.append(token)
        elif operand and word not in BINDS and token != ")":
            if not (waiting and waiting[-1] == "with"):
                names.append(word)
            values.append(freedom(word))
            operand = False
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand and word in BINDS:
            while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[word]:
                apply()
            waiting.append(word)
            operand = True
        else:
            break
    if operand or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0], names


def scan_text(text: str | None) -> tuple:
    """The columns of ``RESULT`` for one whole text.

    ``score`` is how freely the text may be used by the least free of its notices, and 0 without any.
    """
    words = utf8(text).translate(FOLD).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, notices, labels, scores = [], set(), set(), []
    at = seen = 0
    tagged = False
    for end, phrase in _automaton().iter(line):
        tagged |= phrase == TAG
        if phrase in NAMES:
            labels.add(NAMES[phrase])
        if phrase in NOTICES:
            start = end - len(phrase) - 1
            seen += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            places.append(seen)
            notices.add(NOTICES[phrase])
    if tagged:
        for expression in EXPRESSION.findall(text):
            if (value := evaluate(expression)) is not None:
                scores.append(value[0])
                labels.update(n.replace(",", "") for n in value[1])
    labels |= notices
    scores += [FREEDOM[n] for n in labels if n in FREEDOM]
    joined = [",".join(sorted(x)) for x in (notices, labels)]
    return (len(words), len(places), min(places, default=None), max(places, default=None), *joined, min(scores, default=0.0))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents`` with a struct ``license`` of ``RESULT``; null counts as empty text."""
    @F.pandas_udf(RESULT)
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan_text(t) for t in texts], columns=[c.split()[0] for c in RESULT.split(", ")])
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.withColumn("license", scan(F.col("text")))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "license.n_words", F.col("license.n_notices").alias("n_base"), "license.first_word", "license.last_word",
        F.col("license.notice_labels").alias("base_labels"), "license.labels", "license.score")
