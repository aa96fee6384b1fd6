"""Main text of web pages by a recurrent block labeller.

A page becomes the sequence of its text blocks, each with the tags, classes and ids above it.
A bidirectional LSTM reads hashed vectors of those names and of the block's words, so that
each decision sees the whole page, and tells article blocks from everything around them. It is
trained on pages made by a small layout generator, whose blocks have known roles.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 32, 24
INPUT = PATH_SIZE + WORD_SIZE + 2
TRAIN_PAGES, BATCH, ROUNDS = 1600, 32, 3
LEAVES_AT_ONCE = 20_000
_PIECE = re.compile(r"<!--.*?(?:-->|$)|<(script|style|template|noscript|title|textarea|svg)\b"
                    r"(?:(?<=svg)(?:\"[^\"]*\"|'[^']*'|[^>\"'])*(?<=/)>|[^>]*>.*?(?:</\1\s*>|$))"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>|[^<]+|<", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_SPACE = re.compile(r"\s+")


def blocks(page: str) -> list[tuple[list[str], str, float]]:
    """(names above, text, share of linked characters) of every text block of a page."""
    stack: list[tuple[str, list[str]]] = []
    out: list[tuple[list[str], str, float]] = []
    parts: list[str] = []
    linked, links = 0, 0

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            out.append(([x for _, names in stack for x in names], text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    for match in _PIECE.finditer(page):
        tag = match[3]
        if tag is None:
            if match[1] is None and not match[0].startswith(("<!", "<?")):
                parts.append(match[0])
                linked += len(match[0]) if links else 0
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = 0 if match[2] else 1
            continue
        flush()
        open_tags = [name for name, _ in stack]
        if match[2]:
            if tag in open_tags:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag):]
        else:
            if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and open_tags and open_tags[-1] == tag:
                stack.pop()
            elif open_tags and open_tags[-1] == "p":
                stack.pop()
            if tag not in _VOID and not match[4].endswith("/"):
                named = " ".join(x for found in _NAMES.findall(match[4]) for x in found)
                stack.append((tag, [tag, *re.findall(r"[a-z]+", named.lower())]))
    flush()
    return out


def features(page: list[tuple[list[str], str, float]]) -> np.ndarray:
    """One row per block: hashed names above it, hashed words, length and link share."""
    out = np.zeros((len(page), INPUT), dtype=np.float32)
    for row, (names, text, linked) in zip(out, page):
        for depth, name in enumerate(reversed(names)):
            row[zlib.crc32(name.encode()) % PATH_SIZE] += 1 / (1 + 0.2 * depth)
        words = text.lower().split()
        for word in words:
            row[PATH_SIZE + zlib.crc32(word.encode()) % WORD_SIZE] += 1 / len(words)
        row[-2:] = np.log1p(len(text)) / 5, linked
    return out


_ROLES = {
    "menu": (["nav"], ["menu", "nav", "navigation", "navbar", "breadcrumb", "links"]),
    "header": (["header"], ["header", "masthead", "banner", "top", "logo"]),
    "footer": (["footer"], ["footer", "copyright", "legal", "bottom"]),
    "sidebar": (["aside"], ["sidebar", "related", "widget", "recommended", "side"]),
    "notice": (["div"], ["cookie", "notice", "consent", "alert", "popup", "newsletter", "subscribe"]),
    "advert": (["div"], ["ad", "ads", "advert", "sponsored", "promo", "banner"]),
    "form": (["form"], ["form", "search", "login", "signup"]),
    "comments": (["section"], ["comments", "comment", "replies", "disqus", "discussion"]),
    "article": (["article", "main"], ["article", "content", "post", "entry", "story", "body", "text"]),
}


def layout(rng: random.Random) -> tuple[list[tuple[list[str], str, float]], list[int]]:
    """Blocks and roles (1: article) of one made-up page."""
    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeionrstlmdu", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))

    before = rng.sample(["menu", "header", "notice", "advert", "form", "sidebar"], rng.randint(0, 4))
    after = rng.sample(["footer", "comments", "sidebar", "advert", "form", "notice", "menu"], rng.randint(0, 5))
    page, roles = [], []
    for role in [*before, "article", *after]:
        tags, names = _ROLES[role]
        plain = rng.random() < 0.5
        above = ["html", "body", *(["div", rng.choice(["page", "wrapper", "container"])] if rng.random() < 0.4 else [])]
        above += ["div", rng.choice(names)] if plain else [rng.choice(tags)] + ([rng.choice(names)] if tags == ["div"] or rng.random() < 0.3 else [])
        main = role == "article"
        for i in range(rng.choice([1, 2, 3, 5, 8, 14]) if main else rng.randint(1, 7)):
            if main and rng.random() < 0.07:
                page.append(([*above, "div", rng.choice(_ROLES["advert"][1])], words(2, 20), rng.random()))
                roles.append(0)
            inner = (["h1"] if i == 0 else rng.choices([["p"], ["h2"], ["ul", "li"], ["blockquote", "p"], ["div"], ["td"], []], [12, 2, 2, 1, 1, 1, 1])[0]
                     ) if main else rng.choice([["ul", "li"], ["p"], [], ["div"], ["h3"], ["label"]])
            page.append(([*above, *inner], words(1, rng.choice([6, 30, 150])) if main else words(1, rng.choice([3, 12, 40])),
                         float(rng.random() < 0.05) if main else float(rng.random() < 0.6)))
            roles.append(int(main))
    return page, roles


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(x: np.ndarray, mask: np.ndarray, w: np.ndarray, keep: bool = False):
    """States of one direction over x (time, page, input); masked steps carry the state on."""
    steps, pages, _ = x.shape
    h = c = np.zeros((pages, HIDDEN), np.float32)
    out, tape = np.zeros((steps, pages, HIDDEN), np.float32), []
    ready = x @ w[:INPUT] + w[-1]
    for t in range(steps):
        z = ready[t] + h @ w[INPUT:-1]
        i, f, o, g = *(_sigmoid(z[:, j * HIDDEN:(j + 1) * HIDDEN]) for j in range(3)), np.tanh(z[:, 3 * HIDDEN:])
        m = mask[t][:, None]
        new_c = f * c + i * g
        if keep:
            tape.append((h, c, i, f, o, g, new_c, m))
        c = np.where(m, new_c, c)
        h = np.where(m, o * np.tanh(new_c), h)
        out[t] = h
    return (out, tape) if keep else out


def _backward(x: np.ndarray, tape: list, w: np.ndarray, push: np.ndarray) -> np.ndarray:
    grad = np.zeros_like(w)
    dh = dc = np.zeros(push.shape[1:], np.float32)
    for t in range(len(tape) - 1, -1, -1):
        h, c, i, f, o, g, new_c, m = tape[t]
        dh = dh + push[t]
        tanh = np.tanh(new_c)
        inner = np.where(m, dc + dh * o * (1 - tanh ** 2), 0)
        dz = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), np.where(m, dh * tanh, 0) * o * (1 - o),
                             inner * i * (1 - g ** 2)], axis=1)
        grad[:INPUT] += x[t].T @ dz
        grad[INPUT:-1] += h.T @ dz
        grad[-1] += dz.sum(0)
        dc = np.where(m, inner * f, dc)
        dh = np.where(m, dz @ w[INPUT:-1].T, dh)
    return grad


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), INPUT), np.float32), np.zeros((steps, len(pages)), bool)
    for j, page in enumerate(pages):
        x[:len(page), j], mask[:len(page), j] = page, True
    return x, mask


def train(seed: int = 5) -> list[np.ndarray]:
    """Weights of both directions and of the output, from TRAIN_PAGES generated pages."""
    rng, numbers = random.Random(seed), np.random.default_rng(seed)
    made = [layout(rng) for _ in range(TRAIN_PAGES)]
    pages = [(features(page), np.array(roles, np.float32)) for page, roles in made]
    weights = [(numbers.standard_normal((INPUT + HIDDEN + 1, 4 * HIDDEN)) * 0.1).astype(np.float32) for _ in range(2)]
    weights.append((numbers.standard_normal(2 * HIDDEN + 1) * 0.1).astype(np.float32))
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(ROUNDS):
        rng.shuffle(pages)
        for at in range(0, len(pages), BATCH):
            some = pages[at:at + BATCH]
            x, mask = _pad([p for p, _ in some])
            y = np.zeros(mask.shape, np.float32)
            for j, (_, roles) in enumerate(some):
                y[:len(roles), j] = roles
            ahead, tape = _forward(x, mask, weights[0], keep=True)
            back, back_tape = _forward(x[::-1], mask[::-1], weights[1], keep=True)
            both = np.concatenate([ahead, back[::-1]], axis=2)
            error = np.where(mask, _sigmoid(both @ weights[2][:-1] + weights[2][-1]) - y, 0) / len(some)
            push = error[:, :, None] * weights[2][:-1]
            grads = [_backward(x, tape, weights[0], push[:, :, :HIDDEN]),
                     _backward(x[::-1], back_tape, weights[1], push[::-1, :, HIDDEN:]),
                     np.append((both * error[:, :, None]).sum((0, 1)), error.sum())]
            step += 1
            for w, g, m, v in zip(weights, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return weights


def label(pages: list[np.ndarray], weights: list[np.ndarray]) -> list[np.ndarray]:
    """Whether each block of each page belongs to the article."""
    x, mask = _pad(pages)
    both = np.concatenate([_forward(x, mask, weights[0]), _forward(x[::-1], mask[::-1], weights[1])[::-1]], axis=2)
    score = both @ weights[2][:-1] + weights[2][-1]
    return [score[:len(page), j] > 0 for j, page in enumerate(pages)]


def extract_text(pages: DataFrame, weights: list[np.ndarray]) -> DataFrame:
    """The article of every page: its blocks in page order, one to a line.

    `pages` has page_id, url and html. Returns page_id, url, text and n_chars. White space
    inside a block becomes one space and character references are decoded. A null or empty
    page, or one without an article, gives an empty text. Rows are independent.
    """
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                read = [blocks(page or "") for page in part["html"].to_pylist()]
                texts = [""] * len(read)
                order = sorted((i for i, page in enumerate(read) if page), key=lambda i: len(read[i]))
                while order:
                    count = max(1, min(len(order), LEAVES_AT_ONCE // len(read[order[-1]])))
                    some, order = order[-count:], order[:-count]
                    for i, chosen in zip(some, label([features(read[i]) for i in some], shared.value)):
                        texts[i] = "\n".join(text for (_, text, _), yes in zip(read[i], chosen) if yes)
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()),
                                                  pa.array([len(x) for x in texts], pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
