"""Text quality as an ordered list of learned, readable rules.

Counts of words, symbols, repeated lines and repeated word windows describe each text.  A
decision list is learned from labelled texts by sequential covering: a rule grows by the
condition with the highest information gain, is cut back to its best prefix on rows held out
from growing, and the rows it covers are set aside before the next rule is sought.  The list
becomes one ordered ``CASE WHEN`` over the counts, so judging texts runs in Spark's own code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestream.llm.common import spare_names, words
from cinestream.sources.tables import read_table

WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE_COUNTS = ["n_distinct_words", "n_upper", "n_marks", "n_lines"]

#: What rules may test, as a count or one count over another, so that length matters little.
FEATURES = {
    "n_words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "upper_case_share": ("n_upper", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def met(self, values: dict[str, Column]) -> Column:
        value = values[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """Texts that meet all conditions are rejected; ``precision`` is that on held-out rows."""

    conditions: tuple[Condition, ...]
    precision: float

    def met(self, values: dict[str, Column]) -> Column:
        return _all_met(self.conditions, values)

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def _all_met(conditions: tuple[Condition, ...], values: dict[str, Column]) -> Column:
    met = F.lit(True)
    for condition in conditions:
        met = met & condition.met(values)
    return met


def feature_values(names: dict[str, str] | None = None) -> dict[str, Column]:
    """``FEATURES`` from count columns called ``names[count]``; 0 where the divisor is 0."""
    column = {n: F.col((names or {}).get(n, n)) for n in COUNTS + MORE_COUNTS}
    return {
        name: column[above].cast("double")
        if below is None
        else F.coalesce(F.try_divide(column[above], column[below]), F.lit(0.0))
        for name, (above, below) in FEATURES.items()
    }


def with_counts(docs: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with ``COUNTS`` and ``MORE_COUNTS`` of ``text``, called ``names[count]`` if given.

    A NULL text counts like an empty one: all zero.  ``n_repeat_words`` counts the words that
    lie in a window of five words found at least twice in the text.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line.  Every step works on one row's arrays, so
    nothing is shuffled.
    """
    word, lines, window, ordered, starts = spare_names(
        docs, "word", "lines", "window", "ordered", "starts"
    )
    body = F.coalesce("text", F.lit(""))
    size = F.size(word)
    staged = docs.withColumns(
        {
            word: words(F.col("text")),
            lines: F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        }
    ).withColumn(
        window,
        F.transform(
            F.sequence(F.lit(0), F.greatest(size - WINDOW, F.lit(0))),
            lambda i: F.xxhash64(*(F.get(word, i + k) for k in range(WINDOW))),
        ),
    )
    # Equal windows stand side by side once sorted; only texts that have any are sorted.
    staged = staged.withColumn(
        ordered,
        F.when(
            F.size(F.array_distinct(window)) < F.size(window),
            F.sort_array(F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    pairs = F.zip_with(
        F.slice(ordered, 1, F.size(ordered) - 1),
        F.slice(ordered, 2, F.size(ordered) - 1),
        lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)),
    )
    staged = staged.withColumn(
        starts,
        F.when(
            F.col(ordered).isNotNull(),
            F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))),
        ),
    )
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct(
            (s.n + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")
        ),
        lambda s: s.n,
    )

    def left_over(pattern: str) -> Column:
        return F.char_length(F.regexp_replace(body, pattern, ""))

    counts = {
        "n_words": size,
        "word_chars": F.char_length(F.array_join(word, "")),
        "n_symbols": left_over(r"[^#*$%&|<>]+"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_distinct_words": F.size(F.array_distinct(word)),
        "n_upper": left_over(r"\P{Lu}+"),
        "n_marks": left_over(r"\P{Punct}+"),
        "n_lines": F.size(lines),
    }
    # Columns of a generator are computed once, however many rules read them.
    row = F.struct(*(c.cast("long").alias((names or {}).get(n, n)) for n, c in counts.items()))
    return staged.select(*(F.col(f"`{c}`") for c in docs.columns), F.inline(F.array(row)))


def base_failed(names: dict[str, str] | None = None) -> Column:
    """Under ten words, or over a fifth of the words in repeated windows."""
    n_words, n_repeat = (F.col((names or {}).get(n, n)) for n in ("n_words", "n_repeat_words"))
    return (n_words < 10) | (100 * n_repeat > 20 * n_words)


def verdict(rules: list[Rule], values: dict[str, Column]) -> Column:
    """Whether a row is kept, as one ``CASE WHEN``: the first rule that it meets rejects it."""
    if not rules:
        return F.lit(True)
    first, *others = rules
    listed = F.when(first.met(values), False)
    for rule in others:
        listed = listed.when(rule.met(values), False)
    return listed.otherwise(True)


def learn_rules(
    labelled: DataFrame,
    features: list[str],
    bad: str = "bad",
    max_rules: int = 10,
    max_conditions: int = 3,
    cuts: int = 32,
    min_precision: float = 0.95,
    min_support: int = 4,
) -> list[Rule]:
    """Learn rules over the numeric columns ``features`` that reject rows whose ``bad`` is true.

    Each step asks Spark for one histogram of the rows still in play, by feature, threshold
    interval, fold and label; its size depends only on the number of features and ``cuts``.
    One row in three, chosen by a hash of its features, is held out from growing.  A rule is
    kept if at least ``min_support`` held-out rows confirm it with ``min_precision``.  Rows
    with a NULL label are ignored; without labelled rows of both kinds there are no rules.
    """
    values = labelled.filter(F.col(bad).isNotNull()).select(
        F.col(bad).alias("bad"),
        (F.pmod(F.xxhash64(*features), F.lit(3)) == 0).alias("held_out"),
        F.struct(*(F.col(n).cast("double").alias(n) for n in features)).alias("x"),
    )
    values = values.persist()
    x = {n: F.col("x").getField(n) for n in features}
    try:
        steps = [i / (cuts + 1) for i in range(1, cuts + 1)]
        # Thresholds come from both labels, as the rarer one is where rules are needed.
        found = values.groupBy("bad").agg(
            *(F.percentile_approx(x[n], steps, 10_000).alias(n) for n in features)
        ).collect()
        if len(found) < 2:
            return []
        seen = {n: sorted({v for row in found for v in row[n] or []}) for n in features}
        # Halfway between seen values, so that a rule leaves room on both sides.
        halfway = {n: [(a + b) / 2 for a, b in zip(v, v[1:])] for n, v in seen.items()}
        thresholds = {n: at for n, at in halfway.items() if at}
        rules: list[Rule] = []
        left = F.lit(True)
        while thresholds and len(rules) < max_rules:
            rule = _grow(values.filter(left), x, thresholds, max_conditions, min_precision, min_support)
            if rule is None:
                break
            rules.append(rule)
            left = left & ~rule.met(x)
        return rules
    finally:
        values.unpersist()


def _histogram(
    rows: DataFrame, x: dict[str, Column], thresholds: dict[str, list[float]]
) -> dict[tuple, int]:
    """Rows by (feature, thresholds below the value, held out, bad)."""
    def below(value: Column, at: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, at)), lambda threshold: threshold < value))

    cells = F.explode(
        F.array(
            *(
                F.struct(F.lit(name).alias("feature"), below(x[name], at).alias("above"))
                for name, at in thresholds.items()
            )
        )
    )
    counted = rows.select(cells.alias("cell"), "held_out", "bad").groupBy("cell", "held_out", "bad")
    return {
        (r.cell.feature, r.cell.above, r.held_out, r.bad): r["count"]
        for r in counted.count().collect()
    }


def _grow(
    rows: DataFrame,
    x: dict[str, Column],
    thresholds: dict[str, list[float]],
    max_conditions: int,
    min_precision: float,
    min_support: int,
) -> Rule | None:
    conditions: tuple[Condition, ...] = ()
    prefixes = []
    while len(conditions) < max_conditions:
        cells = _histogram(rows.filter(_all_met(conditions, x)), x, thresholds)
        first = next(iter(thresholds))
        p0, n0 = (
            sum(v for (f, _, out, bad), v in cells.items() if f == first and not out and bad == b)
            for b in (True, False)
        )
        if not p0 or not n0:
            break
        best = None
        for feature, at in thresholds.items():
            for above in (True, False):
                for i, threshold in enumerate(at):
                    side = range(i + 1, len(at) + 1) if above else range(i + 1)
                    p, n, held_p, held_n = (
                        sum(cells.get((feature, k, out, b), 0) for k in side)
                        for out in (False, True)
                        for b in (True, False)
                    )
                    if p and p + n < p0 + n0:
                        gain = p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0)))
                        if best is None or gain > best[0]:
                            best = gain, Condition(feature, above, threshold), held_p, held_n
        if best is None or best[0] <= 0:
            break
        conditions += (best[1],)
        prefixes.append((conditions, best[2], best[3]))
    usable = [
        (p - n, -len(c), Rule(c, p / (p + n)))
        for c, p, n in prefixes
        if p >= min_support and p >= min_precision * (p + n)
    ]
    return max(usable, key=lambda u: u[:2])[2] if usable else None


def rules_from_labels(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000
) -> list[Rule]:
    """Learn rules from ``labels`` (doc_id, quality 1 good, 0 bad) on texts the base rules pass.

    ``max_labelled`` bounds the labelled texts used, picked by a hash of their id; that bound
    is also what makes sending the labels to every task safe.  A document with several labels
    counts as bad if one of them is.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("bad"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counted = with_counts(texts.select("text", "bad")).filter(~base_failed())
    values = (v.alias(n) for n, v in feature_values().items())
    return learn_rules(counted.select("bad", *values), list(FEATURES))


def judged(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document: its counts, whether it fails the base rules and whether it is kept."""
    kept = ~base_failed() & verdict(rules, feature_values())
    return with_counts(docs.select("doc_id", "text")).select(
        "doc_id", *COUNTS, base_failed().alias("base_failed"), kept.alias("kept"), *MORE_COUNTS
    )


def keep_good(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the learned list, columns unchanged."""
    counts = COUNTS + MORE_COUNTS
    names = dict(zip(counts, spare_names(docs, *counts)))
    passed = ~base_failed(names) & verdict(rules, feature_values(names))
    return with_counts(docs, names).filter(passed).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, with rules learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return judged(docs, rules_from_labels(docs, read_table(spark, data_dir, "labels")))


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents worth keeping, with rules learned from those that are labelled."""
    return keep_good(docs, rules_from_labels(docs, read_table(spark, data_dir, "labels")))
