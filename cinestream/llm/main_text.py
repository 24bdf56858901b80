"""The main text of web pages, picked block by block by a small recurrent network.

A page is read as a sequence of leaf blocks, the stretches of text between block-level tags.  For
each the network sees the tags, classes and ids around it, its words, and a few measures, and runs
over the whole page in both directions before it decides.  So a short paragraph amid an article
stays and the same words in a menu go.

The network is trained on pages that :func:`practice_page` makes up, where it is known what
belongs to the article.  Training takes seconds and gives the same weights every time.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cinestream.llm.practice_pages import practice_page
from cinestream.sources.tables import read_table

#: Tags whose text is never shown as text.
HIDDEN = frozenset(
    "script style template noscript title textarea select datalist svg math iframe object canvas audio video".split()
)
#: Tags within a block; all others end it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Tags without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open one of the same group, and where the search for it stops.
SIBLINGS = {t: group for group in (("li",), ("dt", "dd"), ("td", "th"), ("tr",), ("option",)) for t in group}
HOLDERS = frozenset("ul ol dl table".split())

#: Hashes of path entries, the sizes of their vectors and of those of words, and of each direction's state.
PATHS, PATH_SIZE = 8192, 12
WORD_SIZE = 8
#: Words on fewer practice pages than this share of them say nothing about other pages.
KNOWN = 0.035
MEASURES = 4
STATE = 16
PRACTICE_PAGES, EPOCHS, BATCH = 1600, 8, 24

UNFINISHED_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*\Z")


def _path_hash(entry: str) -> int:
    return zlib.crc32(entry.encode()) % PATHS


def _word_hashes(text: str) -> list[int]:
    return [zlib.crc32(w) for w in text.lower().encode("utf-8", "replace").split()]


class Blocks(HTMLParser):
    """Collects (text, path, linked characters) of every leaf block; ``path`` is a set of hashes."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, tuple[int, ...], int]] = []
        #: Open tags as (tag, path, hidden).
        self.open: list[tuple[str, tuple[int, ...], bool]] = []
        self.count = Counter()
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((text, self.path, self.linked))
        self.parts, self.linked = [], 0

    @property
    def path(self) -> tuple[int, ...]:
        # The path of the block itself, not of tags within it.
        return next((path for tag, path, _ in reversed(self.open) if tag not in INLINE), ())

    def _close(self, place: int) -> None:
        self.count.subtract(tag for tag, *_ in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "img"):
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            group = SIBLINGS.get(tag, ("p",))
            for place in range(len(self.open) - 1, -1, -1):
                name = self.open[place][0]
                if name in group:
                    self._close(place)
                    break
                if name in HOLDERS or group == ("p",) and name not in INLINE:
                    break
        if tag in EMPTY:
            return
        _, path, hidden = self.open[-1] if self.open else ("", (), False)
        if tag not in INLINE:
            names = [v for k, v in attrs if k in ("class", "id", "role") and v]
            marks = {tag, *(w for n in names for w in re.findall(r"[a-z]+", re.sub("([A-Z])", r" \1", n).lower()))}
            path = tuple(dict.fromkeys([*path, *(_path_hash(m) for m in sorted(marks))]))
        self.open.append((tag, path, hidden or tag in HIDDEN))
        self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.count[tag] > 0:
            self._close(max(i for i, (name, *_) in enumerate(self.open) if name == tag))

    def handle_data(self, data: str) -> None:
        if not self.open or not self.open[-1][2]:
            self.parts.append(data)
            if self.count["a"] > 0:
                self.linked += len(data)


def blocks(html: str) -> list[tuple[str, tuple[int, ...], int]]:
    """The leaf blocks of a page in order.  A tag cut off at the end of the page is no text."""
    parser = Blocks()
    parser.feed(UNFINISHED_TAG.sub("", html[-2000:]) if len(html) <= 2000 else html[:-2000] + UNFINISHED_TAG.sub("", html[-2000:]))
    parser.close()
    parser.end_block()
    return parser.found


def _inputs(pages: list[list[tuple]], known: dict[int, int]) -> tuple[np.ndarray, ...]:
    """Blocks of each page; hashes of paths and places of words in ``known``, with starts and sizes, and
    measures, of all blocks.
    """
    found = [b for page in pages for b in page]
    paths = [path or (0,) for _, path, _ in found]
    words = [[known.get(h, 0) for h in _word_hashes(text)] for text, *_ in found]
    measures = [
        (np.log1p(len(text)) / 6, min(linked / len(text), 1), np.log1p(text.count(". ") + text.count(", ")), text[-1] in ".!?…\"”»:")
        for text, _, linked in found
    ]
    flat = []
    for rows in (paths, words):
        sizes = np.array([len(r) for r in rows])
        flat += [np.concatenate(rows).astype(np.int64), np.cumsum(sizes) - sizes, sizes]
    return np.array([len(p) for p in pages]), *flat, np.array(measures, dtype=np.float64)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * z)


def _run(x: np.ndarray, wx: np.ndarray, wh: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Hidden states of an LSTM over ``x`` (time, page, input), and what its training needs."""
    size = len(wh)
    h = c = np.zeros((x.shape[1], size))
    ahead, states, steps = x @ wx + bias, [], []
    for z in ahead:
        z = z + h @ wh
        gates, new = _logistic(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        into, keep, out = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        before, c = c, keep * c + into * new
        shown = np.tanh(c)
        steps.append((h, before, into, keep, out, new, shown))
        h = out * shown
        states.append(h)
    return np.array(states), steps


def _run_back(x: np.ndarray, steps: list[tuple], wanted: np.ndarray, wx: np.ndarray, wh: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradients for the input, both weights and the bias, given those for the hidden states."""
    ahead, d_wh = np.zeros((*x.shape[:2], wh.shape[1])), np.zeros_like(wh)
    d_h = d_c = np.zeros((x.shape[1], len(wh)))
    for t in range(len(x) - 1, -1, -1):
        h, before, into, keep, out, new, shown = steps[t]
        d_h = d_h + wanted[t]
        d_c = d_c + d_h * out * (1 - shown**2)
        ahead[t] = np.hstack(
            [d_c * new * into * (1 - into), d_c * before * keep * (1 - keep), d_h * shown * out * (1 - out), d_c * into * (1 - new**2)]
        )
        d_wh += h.T @ ahead[t]
        d_h, d_c = ahead[t] @ wh.T, d_c * keep
    return ahead @ wx.T, np.tensordot(x, ahead, ((0, 1), (0, 1))), d_wh, ahead.sum((0, 1))


class Labeller:
    """A bidirectional LSTM that tells for each block of a page whether it is main text."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + MEASURES
        self.weights = {
            "paths": rng.normal(0, 0.1, (PATHS, PATH_SIZE)),
            "words": np.zeros((1, WORD_SIZE)),
            "out": rng.normal(0, 0.1, 2 * STATE),
            "direct": np.zeros(size),
            "shift": np.zeros(1),
        }
        #: The place of each known word's vector by the word's hash; place 0 is for all others.
        self.known: dict[int, int] = {}
        for way in ("on", "back"):
            self.weights[f"{way}_x"] = rng.normal(0, size**-0.5, (size, 4 * STATE))
            self.weights[f"{way}_h"] = rng.normal(0, STATE**-0.5, (STATE, 4 * STATE))
            self.weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], STATE)

    def scores(self, pages: list[list[tuple]]) -> np.ndarray:
        """Log odds of every block, page after page."""
        return self._scores(_inputs(pages, self.known))

    def _scores(
        self, inputs: tuple[np.ndarray, ...], labels: np.ndarray | None = None, context: np.ndarray | float = 1.0
    ) -> np.ndarray | tuple[float, dict]:
        """The log odds; with ``labels`` the loss and its gradients.

        ``context`` weighs what is seen of the rest of the page, by block.
        """
        w = self.weights
        lengths, paths, path_starts, path_sizes, words, word_starts, word_sizes, measures = inputs
        rows = np.hstack(
            [
                np.add.reduceat(w["paths"][paths], path_starts),
                np.add.reduceat(w["words"][words], word_starts) / word_sizes[:, None],
                measures,
            ]
        )
        page = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        cells = {"on": (place, page), "back": (lengths[page] - 1 - place, page)}
        x, states, steps = {}, {}, {}
        for way, at in cells.items():
            x[way] = np.zeros((lengths.max(), len(lengths), rows.shape[1]))
            x[way][at] = rows
            states[way], steps[way] = _run(x[way], w[f"{way}_x"], w[f"{way}_h"], w[f"{way}_bias"])
        seen = np.hstack([states[way][at] for way, at in cells.items()]) * context
        odds = seen @ w["out"] + rows @ w["direct"] + w["shift"]
        if labels is None:
            return odds
        error = (_logistic(odds) - labels) / len(labels)
        grads = {"out": seen.T @ error, "direct": rows.T @ error, "shift": error.sum(keepdims=True)}
        d_rows = np.outer(error, w["direct"])
        d_seen = np.outer(error, w["out"]) * context
        for i, (way, at) in enumerate(cells.items()):
            wanted = np.zeros_like(states[way])
            wanted[at] = d_seen[:, i * STATE : (i + 1) * STATE]
            d_x, *own = _run_back(x[way], steps[way], wanted, w[f"{way}_x"], w[f"{way}_h"])
            grads |= dict(zip((f"{way}_x", f"{way}_h", f"{way}_bias"), own))
            d_rows += d_x[at]
        grads["paths"], grads["words"] = np.zeros_like(w["paths"]), np.zeros_like(w["words"])
        np.add.at(grads["paths"], paths, np.repeat(d_rows[:, :PATH_SIZE], path_sizes, axis=0))
        by_word = d_rows[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] / word_sizes[:, None]
        np.add.at(grads["words"], words, np.repeat(by_word, word_sizes, axis=0))
        grads["words"][0] = 0
        return float(np.mean(np.logaddexp(0, odds) - labels * odds)), grads

    def fit(self, pages: list[list[tuple]], labels: list[np.ndarray], epochs: int = EPOCHS) -> Labeller:
        """Learn from ``pages`` with one label per block, by Adam."""
        rng, step = np.random.default_rng(12), 0
        on_pages = Counter(h for page in pages for h in {h for text, *_ in page for h in _word_hashes(text)})
        common = sorted(h for h, n in on_pages.items() if n >= max(KNOWN * len(pages), 2))
        self.known = {h: i for i, h in enumerate(common, 1)}
        self.weights["words"] = np.zeros((len(common) + 1, WORD_SIZE))
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        by_length = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        parts = [by_length[i : i + BATCH] for i in range(0, len(pages), BATCH)]
        batches = [(_inputs([pages[i] for i in part], self.known), np.concatenate([labels[i] for i in part])) for part in parts]
        for epoch in range(epochs):
            rate = 0.02 * (1 - epoch / epochs)
            for at in rng.permutation(len(batches)):
                step += 1
                # Some blocks go without context, so that telling tags and words count by themselves.
                context = rng.random((len(batches[at][1]), 1)) > 0.2
                _, grads = self._scores(*batches[at], context)
                for name, grad in grads.items():
                    first[name] += 0.1 * (grad - first[name])
                    second[name] += 0.01 * (grad**2 - second[name])
                    scaled = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                    self.weights[name] -= rate * scaled
        return self


def practised(n: int = PRACTICE_PAGES, seed: int = 13) -> tuple[list[list[tuple]], list[np.ndarray]]:
    """Blocks of ``n`` made-up pages, and for each block whether it belongs to the article."""
    rng = Random(seed)
    pages, labels = [], []
    for _ in range(n):
        html, main = practice_page(rng)
        pages.append(blocks(html))
        labels.append(np.array([text in main for text, *_ in pages[-1]], dtype=np.float64))
    return pages, labels


def trained() -> Labeller:
    return Labeller().fit(*practised())


def main_texts(labeller: Labeller, pages: list[str]) -> list[str]:
    """The main text of each page, its blocks joined by line feeds."""
    found = [blocks(html) for html in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if found[i]), key=lambda i: len(found[i]))
    while order:
        # Pages of like length run side by side; very long ones run alone.
        n = max(1, min(len(order), 128, (1 << 15) // len(found[order[0]])))
        while n > 1 and len(found[order[n - 1]]) > 2 * len(found[order[0]]) + 8:
            n //= 2
        group, order = order[:n], order[n:]
        odds = labeller.scores([found[i] for i in group])
        start = 0
        for i in group:
            kept = odds[start : start + len(found[i])] > 0
            texts[i] = "\n".join(text for (text, *_), keep in zip(found[i], kept) if keep)
            start += len(found[i])
    return texts


def with_main_text(pages: DataFrame, labeller: Labeller | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages``.

    ``text`` is empty if the page has no main text or its html is NULL; ``n_chars`` counts its
    code points.
    """
    labeller = labeller or trained()

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = main_texts(labeller, [h or "" for h in batch["html"]])
            yield pd.DataFrame(
                {"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]}
            )

    return pages.select("page_id", "url", "html").mapInPandas(extracted, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return with_main_text(read_table(spark, data_dir, "pages"))
