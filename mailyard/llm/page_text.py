"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks, each with the path of elements it stands
in.  Path and words are hashed into a vector, a bidirectional LSTM reads the
whole sequence, and every block is labelled main text or not in the light of
all others.  The network is trained here, on page layouts drawn from the names that
page makers give to articles and to what stands around them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.frames import table, whole

# What follows a tag's name.  Quotes hold a value only after "=", elsewhere they are plain
# characters; nothing is read twice, and a tag that never ends takes the rest of the page.
REST = r"""(?>=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    rf"|<(?P<raw>script|style|noscript|template|title|textarea|svg|iframe)\b{REST}(?:>|\Z).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{REST})(?:>|\Z)",
    re.I | re.S,
)
NAMED = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
NAME_PART = re.compile(r"[a-z]+")
# Elements that do not end the block they stand in.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that the next of their kind ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())

PATH_SIZE, WORD_SIZE, MEASURES = 320, 16, 4
INPUT = PATH_SIZE + WORD_SIZE + MEASURES
HIDDEN = 12
LONG_PAGE = 2048

Block = tuple[tuple[str, ...], str, float]


def read_blocks(html: str) -> list[Block]:
    """Path, text and share of linked characters of every block, in page order.

    Character references are decoded and white space becomes single spaces.
    Scripts, styles and the like are left out; tags that are never closed or never
    opened are tolerated.
    """
    blocks: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(n for _, names in open_ for n in names), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for tag in TAG.finditer(html):
        piece = html[at : tag.start()]
        at = tag.end()
        if piece:
            parts.append(piece)
            linked += len(piece) * in_link
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not tag["close"]
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        end_block()
        in_link = False
        if tag["close"]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if depth is not None:
                del open_[depth:]
        elif name not in VOID:
            if open_ and open_[-1][0] == "p" or open_ and open_[-1][0] == name and name in SELF_ENDING:
                open_.pop()
            named = " ".join(NAMED.findall(tag["attributes"])).lower() if "=" in tag["attributes"] else ""
            open_.append((name, (name, *("." + part for part in NAME_PART.findall(named)))))
    parts.append(html[at:])
    end_block()
    return blocks


def _place(name: str, size: int) -> tuple[int, float]:
    code = crc32(name.encode("utf-8", "replace"))
    return code % size, 1.0 if code >> 31 else -1.0


def vectors(blocks: list[Block], places: dict[str, tuple[int, float]]) -> np.ndarray:
    """One row per block: hashed path, hashed words, and measures of length, links and depth."""
    found = np.zeros((len(blocks), INPUT), np.float32)
    for row, (path, text, linked) in zip(found, blocks):
        for name in path:
            if name not in places:
                places[name] = _place(name, PATH_SIZE)
            place, sign = places[name]
            row[place] = sign
        words = np.fromiter(map(crc32, text.lower().encode("utf-8", "replace").split()), np.int64)
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(words % WORD_SIZE, minlength=WORD_SIZE) / len(words)
        row[-MEASURES:] = np.log1p(len(text)) / 5, np.log1p(len(words)) / 4, linked, len(path) / 10
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(rng: np.random.Generator) -> dict[str, np.ndarray]:
    def near_zero(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * 0.1).astype(np.float32)

    sides = {f"{side}_{k}": near_zero(n, 4 * HIDDEN) for side in ("ahead", "back") for k, n in (("x", INPUT), ("h", HIDDEN), ("b", 1))}
    return sides | {"out": near_zero(2 * HIDDEN + INPUT, 1), "out_b": near_zero(1, 1)}


def _gates(x: np.ndarray, weights: dict, side: str) -> np.ndarray:
    return x @ weights[f"{side}_x"] + weights[f"{side}_b"][0]


def _read(gates: np.ndarray, weights: dict, side: str, steps: list | None = None) -> np.ndarray:
    """States of one direction over (pages, blocks, gates); ``steps`` takes what training needs of each."""
    h = c = np.zeros((len(gates), HIDDEN), np.float32)
    states = np.empty((*gates.shape[:2], HIDDEN), np.float32)
    for t in range(gates.shape[1]):
        a = gates[:, t] + h @ weights[f"{side}_h"]
        i, f, o = np.split(_sigmoid(a[:, : 3 * HIDDEN]), 3, axis=1)
        g = np.tanh(a[:, 3 * HIDDEN :])
        before = (h, c)
        c = f * c + i * g
        h = o * np.tanh(c)
        states[:, t] = h
        if steps is not None:
            steps.append((i, f, o, g, c, *before))
    return states


def _turned(lengths: np.ndarray, width: int) -> np.ndarray:
    """For each page the places of its blocks in reverse, padding last."""
    at = np.arange(width)
    return np.where(at < lengths[:, None], lengths[:, None] - 1 - at, at)


def label(x: np.ndarray, lengths: np.ndarray, weights: dict) -> tuple[np.ndarray, tuple]:
    """Chance of each block to be main text."""
    turn = _turned(lengths, x.shape[1])[:, :, None]
    steps, back_steps = [], []
    ahead = _read(_gates(x, weights, "ahead"), weights, "ahead", steps)
    back = _read(_gates(np.take_along_axis(x, turn, 1), weights, "back"), weights, "back", back_steps)
    joined = np.concatenate([ahead, np.take_along_axis(back, turn, 1), x], axis=2)
    return _sigmoid((joined @ weights["out"] + weights["out_b"][0])[:, :, 0]), (turn, steps, back_steps, joined)


def label_long(blocks: list[Block], weights: dict, places: dict[str, tuple[int, float]]) -> np.ndarray:
    """What :func:`label` gives for one page, from half a kilobyte for each block.

    Inputs are turned into gates in stretches, so only those are kept for the whole page.
    """
    ahead, back = [np.empty((1, len(blocks), 4 * HIDDEN), np.float32) for _ in range(2)]
    score = np.empty(len(blocks), np.float32)
    for start in range(0, len(blocks), LONG_PAGE):
        part = slice(start, start + LONG_PAGE)
        x = vectors(blocks[part], places)
        ahead[0, part], back[0, part] = _gates(x, weights, "ahead"), _gates(x, weights, "back")
        score[part] = (x @ weights["out"][2 * HIDDEN :])[:, 0]
    score += (_read(ahead, weights, "ahead")[0] @ weights["out"][:HIDDEN])[:, 0]
    score += (_read(back[:, ::-1], weights, "back")[0, ::-1] @ weights["out"][HIDDEN : 2 * HIDDEN])[:, 0]
    return _sigmoid(score + weights["out_b"][0])


def _unroll(x: np.ndarray, steps: list, slope: np.ndarray, weights: dict, side: str) -> dict[str, np.ndarray]:
    """Gradients of one direction, from the slopes of its states."""
    gates = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
    recurrent = np.zeros_like(weights[f"{side}_h"])
    dh = dc = 0.0
    for t in range(len(steps) - 1, -1, -1):
        i, f, o, g, c, h0, c0 = steps[t]
        dh = dh + slope[:, t]
        tanh = np.tanh(c)
        dc = dc + dh * o * (1 - tanh**2)
        a = np.concatenate(
            [dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)], axis=1
        )
        gates[:, t] = a
        recurrent += h0.T @ a
        dh, dc = a @ weights[f"{side}_h"].T, dc * f
    flat = gates.reshape(-1, 4 * HIDDEN)
    return {f"{side}_x": x.reshape(-1, INPUT).T @ flat, f"{side}_h": recurrent, f"{side}_b": flat.sum(0, keepdims=True)}


def gradients(x: np.ndarray, lengths: np.ndarray, y: np.ndarray, weights: dict) -> dict[str, np.ndarray]:
    """Slopes of the mean log loss over all blocks."""
    chance, (turn, steps, back_steps, joined) = label(x, lengths, weights)
    known = np.arange(x.shape[1]) < lengths[:, None]
    error = ((chance - y) * known / known.sum()).astype(np.float32)[:, :, None]
    slope = error @ weights["out"].T
    return {
        "out": joined.reshape(-1, joined.shape[2]).T @ error.reshape(-1, 1),
        "out_b": error.sum().reshape(1, 1),
        **_unroll(x, steps, slope[:, :, :HIDDEN], weights, "ahead"),
        **_unroll(
            np.take_along_axis(x, turn, 1),
            back_steps,
            np.take_along_axis(slope[:, :, HIDDEN : 2 * HIDDEN], turn, 1),
            weights,
            "back",
        ),
    }


# Names of elements, classes and ids around articles, and around all else on a page.
ARTICLES = ("article", "main", "main article", "div .content", "div .post", "div .entry .content", "div .article .body", "div .main article", "section .story", "div .text")
LEAVES = ("p", "p", "p", "p", "p", "h1", "h2", "h3", "ul li", "ol li", "blockquote", "pre", "table tr td", "header h1", "figure figcaption", "div")
BESIDE = (
    "nav ul li", "nav", "div .menu ul li", "div .nav .navigation a", "header", "header .site .header", "div .header", "div .breadcrumb",
    "footer", "div .footer", "footer p", "div .copyright", "div .legal",
)
WITHIN = (
    "aside", "aside p", "div .sidebar", "div .ad", "div .ads", "div .advert", "div .advertisement p", "div .banner", "div .sponsor .sponsored p", "div .promo",
    "div .cookie .notice", "div .cookies .consent p", "div .notice", "div .alert", "div .popup .modal", "form", "form p", "form div", "form select option", "button",
    "section .comments div", "div .comments .comment p", "div .comment", "ol .comment .list li", "div .comments article p", "div .replies", "div .related ul li", "div .share .social",
    "div .newsletter .subscribe", "div .tags", "div .author .bio", "div .pagination", "div .widget",
)
NEUTRAL = ("div", "div .wrapper", "div .container", "div .row", "div .page", "section", "div .inner", "div .layout")


def draw_page(rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """An invented page layout: blocks with made-up words, and which are main text."""

    def pick(names: tuple[str, ...]) -> list[str]:
        return names[rng.integers(len(names))].split()

    def words(n: int) -> str:
        return " ".join("".join(map(chr, rng.integers(97, 123, rng.integers(2, 9)))) for _ in range(n))

    outer = ["html", "body", *(pick(NEUTRAL) if rng.random() < 0.4 else [])]
    home = outer + pick(ARTICLES)
    blocks: list[Block] = []
    labels: list[int] = []

    def aside(at: list[str], names: tuple[str, ...]) -> None:
        path = tuple(at + pick(names))
        links = rng.random() < 0.5
        for _ in range(rng.integers(1, 7) if "li" in path or links else 1):
            blocks.append((path, words(int(rng.integers(1, 4) if links else rng.integers(2, 40))), float(links)))
            labels.append(0)

    for _ in range(rng.integers(0, 4)):
        aside(outer, BESIDE + WITHIN)
    for _ in range(rng.integers(0, 12)):
        if rng.random() < 0.12:
            aside(home, WITHIN)
        leaf = pick(LEAVES)
        n = int(rng.integers(1, 12) if leaf[-1] != "p" else np.exp(rng.uniform(0, 5)))
        blocks.append((tuple(home + leaf), words(n), float(rng.random() < 0.03)))
        labels.append(1)
    for _ in range(rng.integers(0, 4)):
        aside(outer, BESIDE + WITHIN)
    return blocks, labels


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), lengths.max(initial=0), INPUT), np.float32)
    for row, page in zip(x, pages):
        row[: len(page)] = page
    return x, lengths


def train(pages: int = 3000, passes: int = 4, seed: int = 5, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Weights after Adam steps over invented layouts."""
    rng = np.random.default_rng(seed)
    places: dict[str, tuple[int, float]] = {}
    drawn = [page for page in (draw_page(rng) for _ in range(pages)) if page[0]]
    ready = [(vectors(blocks, places), np.array(labels, np.float32)) for blocks, labels in drawn]
    ready.sort(key=lambda page: len(page[1]))
    weights = new_weights(rng)
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    starts = np.arange(0, len(ready), 32)
    step = 0
    for turn in range(passes):
        for start in rng.permutation(starts):
            batch = ready[start : start + 32]
            x, lengths = padded([v for v, _ in batch])
            y = np.zeros(x.shape[:2], np.float32)
            for row, (_, labels) in zip(y, batch):
                row[: len(labels)] = labels
            step += 1
            for k, slope in gradients(x, lengths, y, weights).items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.99 * square[k] + 0.01 * slope**2
                pace = rate / (1 + turn) / (1 - 0.9**step)
                weights[k] = weights[k] - pace * mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return weights


@cache
def trained() -> dict[str, np.ndarray]:
    """The weights of :func:`train` as it stands, computed once in a session."""
    return train()


def main_texts(pages: list[str], weights: dict, places: dict[str, tuple[int, float]]) -> list[str]:
    """The main text of each page: its main blocks joined by blank lines."""
    blocks = [read_blocks(page) for page in pages]
    texts = [""] * len(pages)
    chances = {i: label_long(b, weights, places) for i, b in enumerate(blocks) if len(b) > LONG_PAGE}
    order = sorted((i for i, b in enumerate(blocks) if b and i not in chances), key=lambda i: len(blocks[i]))
    while order:
        # Pages of like length are read together, fewer at a time the longer they are.
        run = order[: max(1, LONG_PAGE // len(blocks[order[min(63, len(order) - 1)]]))][:64]
        del order[: len(run)]
        x, lengths = padded([vectors(blocks[i], places) for i in run])
        chances |= zip(run, label(x, lengths, weights)[0])
    for i, found in chances.items():
        texts[i] = "\n\n".join(b[1] for b, chance in zip(blocks[i], found) if chance >= 0.5)
    return texts


def extract(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The main text of every page, from its whole HTML.

    Null and empty pages, and pages without an article, have empty text.  Rows that
    repeat each have their text; other columns are ignored; an empty table gives
    an empty result.

    Returns page_id, url, text, n_chars (code points).
    """
    weights = trained()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[str, tuple[int, float]] = {}
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                texts = main_texts(part.column("html").to_pylist(), weights, places)
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), sizes],
                    ["page_id", "url", "text", "n_chars"],
                )

    source = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), whole(F.col(html_col)).alias("html")
    )
    kind = source.schema["page_id"].dataType.simpleString()
    return source.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract(table(spark, tables_dir, "pages"))
