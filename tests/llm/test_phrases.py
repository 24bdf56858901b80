"""Phrases against counting by hand, on small texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cinestream.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    vocabulary = "of the Old mill in new york at Ünder de".split()
    stock = "we thank the old mill of new york city for help"
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(1, 40))) + rng.choice([". ", "\n", ", ", "\t", " "]) + rng.choice([stock, ""])
        for _ in range(400)
    ]
    texts += [None, "", " \t.;", "de de de de de de", "one two\x0bthree one\rtwo"]
    return [(i, t, ["en", "fr", None, "und"][i % 4], i) for i, t in enumerate(texts)]


def by_hand(rows, min_count: int, best: int):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        own = counts.setdefault(lang or "und", Counter())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in candidates.items():
            k = len(p)
            if any(
                len(q) > k and 100 * b >= 80 * a and any(q[i : i + k] == p for i in range(len(q) - k + 1))
                for q, b in candidates.items()
            ):
                continue
            score, _, cut = min((2000000 * a // (own[p[:c]] + own[p[c:]]), c, c) for c in range(1, k))
            kept.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("size", [phrases.SLICE, 300])
def test_phrases_match_counting_by_hand(spark, rows, monkeypatch, size):
    monkeypatch.setattr(phrases, "SLICE", size)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = phrases.collocations(docs, min_count=12, best=25).drop("passage").collect()
    assert sorted(tuple(r) for r in got) == by_hand(rows, 12, 25)


def test_passages_are_whole_unambiguous_runs(spark):
    # Made-up edges: one run of seven words, a fork after "a b c", and a ring.
    texts = ["k l m n", "l m n o", "m n o p", "n o p q", "a b c d", "a b c e", "r s t u", "s t u r", "t u r s", "u r s t"]
    edges = spark.createDataFrame([("en", t) for t in texts], "lang string, phrase string")
    got = {r.phrase: r.passage for r in phrases.passages(edges).collect()}
    assert got == {t: "k l m n o p q" if t[0] in "klmn" else t for t in texts}


def test_no_phrases_in_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert phrases.collocations(docs.filter("false")).collect() == []
    assert phrases.collocations(docs.filter("text is null")).collect() == []
