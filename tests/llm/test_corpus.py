"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cinestream.llm import (
    mixing,
    packing,
    pseudonyms,
    quality_rules,
    repeated_lines,
    repeated_strings,
    sharding,
    simhash,
    syncmers,
    warc,
)

WORDS = "ash birch cedar elm fir larch maple oak pine rowan spruce willow yew Ünder naïve 森".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, an edit, NULLs, blanks, one word and a long text."""
    rng = random.Random(5)
    base = prose(rng, 300)
    texts = [base, base, base[:1500] + " changed " + base[1500:], None, "", "  \n\t ", "one", prose(rng, 6000)]
    texts += [prose(rng, rng.randrange(5, 200)) for _ in range(30)]
    return [(i, t, "en", [None, "a", "b"][i % 3], len(t) if t else None) for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_text_counts(spark):
    text = "a b c d e x a b c d e\na b c d e\n\na b c d e\n# $5"
    got = quality_rules.with_counts(spark.createDataFrame([(text, 1), (None, 2)], "text string, n_lines_ int"))
    row, empty = got.orderBy("n_lines_").collect()
    words = text.split()
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (len(words), len(covered), 1, 2)
    assert row.word_chars == sum(map(len, words))
    assert empty.n_words == empty.n_repeat_words == empty.n_lines == 0


def test_learned_rules_on_unseen_rows(spark):
    rng = random.Random(1)
    data = [(rng.random(), rng.random()) for _ in range(4000)]
    labelled = spark.createDataFrame([(x, y, x > 0.8 and y < 0.5) for x, y in data], "x double, y double, bad boolean")
    rules = quality_rules.learn_rules(labelled.limit(3000), ["x", "y"])
    kept = quality_rules.verdict(rules, {"x": F.col("x"), "y": F.col("y")})
    wrong = labelled.filter(kept == F.col("bad")).count()
    assert rules and wrong <= 0.03 * len(data)
    assert quality_rules.learn_rules(labelled.filter("false"), ["x", "y"]) == []


def test_mix_meets_targets(docs, rows):
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    for source in (None, "a", "b"):
        own = [r for r in got if r.source == source]
        longest = max(r.size for r in own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= longest
        assert all(r.copies <= 3 for r in own)
    assert {(r.doc_id, r.copies) for r in mixing.mix(docs).collect()} == {(r.doc_id, r.copies) for r in got}


def test_sources_that_share_ids_stay_apart(spark):
    rows = [(i, "word " * 10, "en", source, 0) for i in range(300) for source in ("a", "b", "c")]
    docs = spark.createDataFrame(rows, SCHEMA)
    wanted = {r.source: r.target for r in mixing.mix(docs).select("source", "target").distinct().collect()}
    taken = Counter(r.source for r in mixing.mixed_documents(spark, docs, "").collect())
    assert all(abs(10 * taken[s] - wanted[s]) <= 10 for s in "abc")


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = {i: simhash.fingerprint(t) for i, t, *_ in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]) % (1 << 64) in (0,) or bin((prints[a] ^ prints[b]) % (1 << 64)).count("1") <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}


def test_links_keep_groups_when_keys_are_cut_into_blocks(spark):
    rng = random.Random(2)
    near = {sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for _ in range(300)}
    values = [v - ((v >> 63) << 64) for v in near]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = [(r.u, r.v) for r in simhash.near_links(prints, block=16).collect()]
    reached, todo = {0}, [0]
    while todo:
        at = todo.pop()
        for pair in links:
            for end in pair if at in pair else ():
                if end not in reached:
                    reached.add(end)
                    todo.append(end)
    assert 0 in values and reached == set(values)


def test_pseudonyms_keep_form_and_link_values():
    permute = pseudonyms.Permutation(b"key made up for this test")
    text = "card 4111 1111 1111 1111, born 1980-02-29 or 29.02.1980, mail jo.doe7@mail.example.com, order 4111111111111112"
    new, kinds = pseudonyms.pseudonymised(text, permute)
    assert kinds == ["card", "day", "day", "email"] and new.endswith("order 4111111111111112")
    card = new[5:24]
    assert card != "4111 1111 1111 1111" and pseudonyms.luhn_digit(card.replace(" ", "")[:-1]) == card[-1]
    assert pseudonyms.pseudonym("card", "4111111111111111", permute) == card.replace(" ", "")
    assert pseudonyms.pseudonym("card", card, permute, back=True) == "4111 1111 1111 1111"
    assert sorted(permute(i, 1000, "x") for i in range(1000)) == list(range(1000))
    for kind, value in [("ssn", "667-01-0001"), ("ip", "10.0.0.255"), ("phone", "+1 (017) 555-0100"), ("day", "2001-12-31")]:
        there = pseudonyms.pseudonym(kind, value, permute)
        assert pseudonyms.pseudonym(kind, there, permute, back=True) == value
    assert pseudonyms.pseudonymised(None, permute) == (None, [])


def test_long_unbroken_words_take_linear_time():
    permute = pseudonyms.Permutation(b"key made up for this test")
    start = time.monotonic()
    text, secret = "xy7z" * 250_000, "ab7c" * 250_000
    assert pseudonyms.pseudonymised(text, permute) == (text, [])
    new, kinds = pseudonyms.pseudonymised(secret, permute)
    assert kinds == ["secret"] and len(new) == len(secret) and new != secret
    assert pseudonyms.pseudonym("secret", new, permute, back=True) == secret
    assert time.monotonic() - start < 30


@pytest.mark.parametrize(
    "kind, value, before, after",
    # Published sample numbers in sentences made up for this test.
    [
        ("card", "4111 1111 1111 1111", "card ", " 12/27"),
        ("card", "4111111111111111", "card ", " 123"),
        ("card", "4111 1111 1111 1111", "order 17 ", " paid"),
        ("iban", "ES91 2100 0418 4502 0005 1332", "to ", " BIC"),
        ("iban", "DE89 3704 0044 0532 0130 00", "to ", " 25 EUR"),
        ("phone", "+34 612 345 678", "call ", ", please"),
        ("phone", "+44 20 7946 0958", "call ", " now"),
        ("phone", "+33 6 12 34 56 78", "call ", "."),
    ],
)
def test_pseudonyms_beside_other_numbers_and_words(kind, value, before, after):
    permute = pseudonyms.Permutation(b"key made up for this test")
    new = pseudonyms.pseudonym(kind, value, permute)
    assert new != value
    assert pseudonyms.pseudonymised(before + value + after, permute) == (before + new + after, [kind])


@pytest.mark.parametrize("most", [2048, 1])
def test_repeated_strings_match_brute_force(docs, rows, monkeypatch, most):
    monkeypatch.setattr(repeated_strings, "MOST_CONTEXTS", most)
    data = {i: (t or "").encode() for i, t, *_ in rows} | {99: b"de " * 300 + b"end"}
    more = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame([(99, data[99].decode())], "doc_id long, text string"))
    seen = Counter(t[i : i + 400] for t in data.values() for i in range(len(t) - 399))
    for row in repeated_strings.without_repeated_strings(more).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = True
        assert bytes(row.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed) == (len(text), gone.sum())


def test_repeated_passages_keep_the_first(spark):
    passage = "\n".join(f"Line {w} of a passage that is repeated here word for word." for w in "one two three four".split())
    docs = spark.createDataFrame([(1, f"First.\n{passage}\nEnd."), (2, f"Other start.\n{passage.upper()}\nOther end."), (3, None), (4, "First.\nNo passage.")], "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_lines.without_repeats(docs, min_line_words=25).collect()}
    assert got[1].n_removed == got[3].n_removed == got[4].n_removed == 0
    assert got[2].text == "Other start.\nOther end." and got[3].text is None
    assert [tuple(s) for s in got[2].removed] == [(13, len(passage) + 1)]


def test_no_earlier_line_is_left(spark):
    rng = random.Random(12)
    # Made-up texts of a few lines each, some of them blank, in other case or with other marks.
    stock = ["One line.", "ONE line!", "Two. Sentences here.", "", " - ", "Ünder", "ünder", "x" * 300, "Last"]
    texts = ["\n".join(rng.choices(stock, k=rng.randrange(1, 9))) for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in repeated_lines.without_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").splitlines(keepends=True):
            key = "".join(c if c.isalnum() else " " for c in line.lower()).split()
            if not key or tuple(key) not in seen:
                kept.append(line)
            seen.add(tuple(key))
        assert got[i].text == (None if text is None else "".join(kept))
        spans = [range(s.start, s.start + s.length) for s in got[i].removed]
        gone = {c for s in spans for c in s}
        assert "".join(c for k, c in enumerate(text or "") if k not in gone) == "".join(kept) and len(gone) == got[i].n_removed


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "same"), (2, "http://b", "same"), (3, None, None), (4, "http://d", ""), (5, "http://e", "é" * 9999)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path, bundle_bytes=4000)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), warc.payload_digest(payload))
    content = open(got[5].file.removeprefix("file:"), "rb").read()
    assert warc.record_at(content, got[5].frame, got[5].frame_offset)[1] == ("é" * 9999).encode()


def test_slots_balance_and_move_little():
    rng = random.Random(3)
    sizes = {s: rng.randrange(1000, 2000) for s in range(sharding.SLOTS)}
    placed = sharding.rebalanced(sizes, 10)
    held = Counter()
    for slot, shard in placed.items():
        held[shard] += sizes[slot]
    assert max(held.values()) - min(held.values()) <= 2000
    grown = sharding.rebalanced(sizes, 11, placed)
    moved = sum(sizes[s] for s in placed if grown[s] != placed[s])
    assert moved <= sum(sizes.values()) / 11 + 10 * 2000  # the new shard's part, and a slot each


def test_syncmer_likeness(docs, rows):
    anchored = syncmers.with_anchors(docs).select("doc_id", syncmers.fingerprint(F.col("anchors")).alias("p"))
    a, b = anchored, anchored.select(F.col("doc_id").alias("other"), F.col("p").alias("q"))
    got = {(r.doc_id, r.other): r.near for r in a.join(b, F.col("doc_id") <= F.col("other")).select("doc_id", "other", syncmers.likeness(F.col("p"), F.col("q")).alias("near")).collect()}
    assert got[0, 1] == got[3, 5] == 1 and got[0, 2] > 0.8 and got[0, 3] == 0 and got[0, 7] < 0.1


def test_every_text_with_words_has_an_anchor(spark):
    texts = [(" ".join(WORDS[i : i + n]),) for n in (1, 2, 3) for i in range(12)]
    anchored = syncmers.with_anchors(spark.createDataFrame(texts, "text string"))
    prints = [tuple(r.p) for r in anchored.select(syncmers.fingerprint(F.col("anchors")).alias("p")).collect()]
    assert all(prints) and len(set(prints)) == len(texts)


def test_short_passage_shared_by_long_texts(spark):
    rng = random.Random(8)
    passage, a, b = (prose(rng, n) for n in (50, 4000, 4000))
    # Made-up texts: a passage amid long texts, the same words in another order, and a copy.
    texts = [f"{a} {passage} {a[::-1]}", f"{b} {passage} {b[::-1]}", " ".join(sorted(b.split())), None, ""]
    rows = syncmers.with_links(syncmers.with_anchors(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    a, b = rows.select("doc_id", "links"), rows.select(F.col("doc_id").alias("other"), F.col("links").alias("there"))
    near = {(r.doc_id, r.other): r.near for r in a.crossJoin(b).select("doc_id", "other", syncmers.shared_links(F.col("links"), F.col("there")).alias("near")).collect()}
    assert 0.05 > near[0, 1] > 0.001 > near[1, 2] and near[0, 0] == near[3, 4] == 1 and near[0, 3] == 0


def test_packing_keeps_every_id(docs, rows):
    path = packing.default_tokenizer()
    exact = Tokenizer.from_file(path)
    pieces = packing.packed(docs, path).toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()
    lengths = pieces.groupby("sequence_id").length.sum()
    assert lengths.max() <= 2048 and (lengths < 2048).sum() <= 1
    for doc_id, text, *_ in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == exact.encode(text or "", add_special_tokens=False).ids + [1]


def test_packing_takes_the_best_unused_neighbour(spark, docs):
    path = packing.default_tokenizer()
    topics = packing.fitted_topics(docs, path)
    tokens = packing.storage.materialize(packing.tokenised(docs, path, topics), "tokens")
    idf, mean_size = packing.term_weights(tokens, "<u2")
    ids = [np.frombuffer(r.ids, "<u2").tolist() for r in tokens.collect()]
    assert mean_size == sum(map(len, ids)) / len(ids)

    def score(seed: int, doc: int) -> float:
        counts, found = Counter(ids[doc]), 0.0
        for term in set(ids[seed]) & set(counts):
            n = sum(term in other for other in holders)
            rarity = np.log(1 + (len(ids) - n + 0.5) / (n + 0.5))
            found += rarity * counts[term] * 2.2 / (counts[term] + 1.2 * (0.25 + 0.75 * len(ids[doc]) / mean_size))
        return found

    holders = [set(i) for i in ids]
    # In windows of two ids nearly every document is the seed for the one that follows.
    order = [doc for doc, _ in packing.Filler(idf, mean_size, 2).order([np.array(i, dtype="<u2") for i in ids])]
    place = 0
    assert sorted(order) == list(range(len(ids)))
    for k, doc in enumerate(order[:-1]):
        place += len(ids[doc])
        if place % 2:
            rest = [score(doc, other) for other in order[k + 1 :]]
            assert rest[0] >= max(rest) - 1e-3


def test_packing_puts_related_documents_in_one_shard(spark):
    rng = random.Random(4)
    # Made-up texts: each base text has an edited copy far away in the table.
    texts = [prose(rng, 120) for _ in range(300)]
    edited = [t.replace(" ", " well ", 1) for t in texts]
    table = spark.createDataFrame(list(enumerate(texts + edited)), "doc_id long, text string")
    path = packing.default_tokenizer()
    rows = packing.tokenised(table, path, packing.fitted_topics(table, path)).orderBy("topic", "sketch").collect()
    place = {r.doc_id: i for i, r in enumerate(rows)}
    near = sum(abs(place[i] - place[i + 300]) <= 2 for i in range(300))
    assert near > 240


def test_pipeline_on_empty_and_odd_tables(spark, docs, data_root):
    odd = os.path.join(data_root, "odd")
    empty = docs.filter("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, odd).count() == 0
    named = docs.withColumns({"n_words": F.lit(1), "copies": F.lit(2), "component": F.lit("x")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, named, odd).columns == named.columns, name
    assert corpus_pipeline.run(spark, odd).count() > 0
