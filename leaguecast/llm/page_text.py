"""Main text of web pages, by labelling every block with a recurrent network.

A page is read as its sequence of text blocks. Each block is described by
hashed vectors of the tags and class words around it and of its own words, and
by its length, link share and punctuation. A bidirectional LSTM reads the whole
sequence, so each block is judged by what stands before and after it, and tells
article text from menus, notices, adverts, forms and comments.

The network is small and is trained from scratch on pages composed from common
layouts (``sample_page``), which need no labelled crawl; their words are random,
so it learns structure rather than topics.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguecast.llm.page_blocks import INLINE, Block, page_blocks

PATH_SIZE, WORD_SIZE, HIDDEN = 32, 8, 16
FEATURES = PATH_SIZE + WORD_SIZE + 5
TRAINING_PAGES, EPOCHS, BATCH_PAGES = 800, 16, 50
SEED = 42

#: Containers around article text, and around everything else: tag, then class words to choose from.
ARTICLE_LAYOUTS = [
    ("article", "post entry story article hentry"), ("main", "main content page"), ("article", ""), ("main", ""),
    ("div", "content article post entry body text story main"), ("section", "article content body story"),
]
OTHER_LAYOUTS = [
    ("nav", "menu nav navbar navigation breadcrumb"), ("header", "header top masthead site banner"), ("nav", ""), ("header", ""),
    ("footer", "footer bottom site legal copyright"), ("footer", ""), ("aside", "sidebar related widget"), ("aside", ""),
    ("div", "ad ads advert advertisement banner promo sponsor sponsored"), ("div", "sidebar related widget recommended trending tags"),
    ("div", "cookie consent notice alert popup modal gdpr banner"), ("form", "newsletter subscribe search login signup contact"),
    ("form", ""), ("div", "share social follow buttons"), ("section", "comments comment replies discussion respond"),
    ("div", "comments comment reply disqus thread"), ("div", "menu nav header footer navigation"),
]


_UNTOLD = {"<html>", "<body>", *(f"<{tag}>" for tag in INLINE)}


def _sign_vector(token: str, size: int) -> np.ndarray:
    """A fixed random vector of plus and minus ones for a token."""
    bits = zlib.crc32(token.encode()) * 0x9E3779B97F4A7C15 >> 16
    return np.array([(bits >> i & 1) * 2.0 - 1.0 for i in range(size)], np.float32)


def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    # The page's own containers and tags within a line say nothing about a block.
    told = [p for p in path if p not in _UNTOLD]
    return sum((_sign_vector(p, PATH_SIZE) for p in told), np.zeros(PATH_SIZE, np.float32)) / max(len(told), 1) ** 0.5


def describe(blocks: list[Block], paths: dict[tuple[str, ...], np.ndarray]) -> np.ndarray:
    """One feature row per block; ``paths`` keeps the vectors of tag paths met so far."""
    rows = np.zeros((len(blocks), FEATURES), np.float32)
    for row, block in zip(rows, blocks):
        words = block.text.encode("utf-8", "replace").split()
        if block.path not in paths:
            paths[block.path] = _path_vector(block.path)
        row[:PATH_SIZE] = paths[block.path]
        hashes = np.fromiter(map(zlib.crc32, words), np.uint32)
        row[PATH_SIZE:PATH_SIZE + WORD_SIZE] = ((hashes[:, None] >> np.arange(WORD_SIZE)) & 1).mean(axis=0) * 2 - 1
        row[-5:] = (np.log1p(len(words)) / 3, block.linked / len(block.text), block.text[-1] in ".!?…\"”",
                    any(p in ("<h1>", "<h2>", "<h3>") for p in block.path[-2:]), 1.0)
    return rows


def sample_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A made-up page and, for each of its blocks, whether it is article text."""
    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))

    def opening(layout: tuple[str, str]) -> str:
        names = layout[1].split()
        chosen = "-".join(rng.sample(names, min(len(names), rng.randint(1, 2))))
        return f'<{layout[0]} {rng.choice(["class", "id"])}="{chosen}">' if chosen else f"<{layout[0]}>"

    labels: list[bool] = []

    def section(layout: tuple[str, str], article: bool) -> str:
        parts = [opening(layout)]
        if article:
            kinds = ["h1"] * rng.randint(0, 1) + rng.choices(["p", "p", "p", "p", "h2", "li", "blockquote", "td", "pre", "div"], k=rng.randint(1, 14))
        else:
            kinds = rng.choice([["li"] * rng.randint(2, 9), ["p"] * rng.randint(1, 4), [""], ["div", "p"], ["h3", "li", "li"], ["label", "button"]])
        for kind in kinds:
            size = (1, 90) if article and kind == "p" else (1, 12) if article else rng.choice([(1, 3), (3, 30)])
            text = words(*size) + rng.choice(["", ".", ".", "!"])
            if not article and rng.random() < 0.5 or rng.random() < 0.03:
                text = f'<a href="/{rng.randint(1, 99)}">{text}</a>'
            wrap = {"li": ("<ul><li>", "</li></ul>"), "td": ("<table><tr><td>", "</td></tr></table>"), "": ("", ""),
                    "label": ("<p><label>", "</label></p>")}.get(kind, (f"<{kind}>", f"</{kind}>"))
            parts.append(wrap[0] + text + wrap[1])
            labels.append(article)
        return "".join([*parts, f"</{layout[0]}>"])

    page = ["<html><body>", *["<div>"] * rng.randint(0, 2)]
    page += [section(rng.choice(OTHER_LAYOUTS), False) for _ in range(rng.randint(0, 4))]
    outer, within = rng.choice(ARTICLE_LAYOUTS), rng.random() < 0.3
    page += [opening(outer)] if within else []
    page.append(section(rng.choice(ARTICLE_LAYOUTS) if within else outer, True))
    if within:
        page += [section(rng.choice(OTHER_LAYOUTS), False), section(rng.choice(ARTICLE_LAYOUTS), True), f"</{outer[0]}>"]
    page += [section(rng.choice(OTHER_LAYOUTS), False) for _ in range(rng.randint(0, 5))]
    return "".join(page), labels


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

#: Blocks, padding included, that are labelled side by side.
CELLS_AT_ONCE = 1 << 16


class BlockLabeller:
    """A bidirectional LSTM over block features with a logistic output."""

    def __init__(self, seed: int = SEED) -> None:
        rng = np.random.default_rng(seed)
        self.weights = {}
        for way in ("forward", "backward"):
            self.weights[way] = (rng.standard_normal((FEATURES + HIDDEN, 4 * HIDDEN)) / (FEATURES + HIDDEN) ** 0.5).astype(np.float32)
        self.weights["out"] = np.zeros(2 * HIDDEN + 1, np.float32)

    def _read(self, x: np.ndarray, present: np.ndarray, w: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and all gates if ``learning``; ``x`` is (blocks, pages, features)."""
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        inputs, states, steps = x @ w[:FEATURES], [], []
        for t in range(len(x)):
            gates = inputs[t] + h @ w[FEATURES:]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            here = present[t][:, None]
            if learning:
                steps.append((h, c, i, f, o, g, here))
            c = np.where(here, f * c + i * g, c)
            h = np.where(here, o * np.tanh(c), h)
            states.append(h)
        return np.array(states), steps

    def _both(self, x: np.ndarray, present: np.ndarray, learning: bool = False) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, steps = self._read(x, present, self.weights["forward"], learning)
        back, back_steps = self._read(x[::-1], present[::-1], self.weights["backward"], learning)
        hidden = np.concatenate([ahead, back[::-1]], axis=2)
        out = self.weights["out"]
        return _sigmoid(hidden @ out[:-1] + out[-1]), hidden, steps, back_steps

    def _learn(self, x: np.ndarray, present: np.ndarray, steps: list, w: np.ndarray, d_hidden: np.ndarray) -> np.ndarray:
        """Gradient of one direction's weights by back-propagation through the sequence."""
        grad, dh, dc = np.zeros_like(w), 0.0, 0.0
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, here = steps[t]
            tanh_c = np.tanh(np.where(here, f * c + i * g, c))
            total = d_hidden[t] + dh
            d_cell = np.where(here, dc + total * o * (1 - tanh_c ** 2), 0)
            gates = np.concatenate([d_cell * g * i * (1 - i), d_cell * c * f * (1 - f),
                                    np.where(here, total * tanh_c, 0) * o * (1 - o), d_cell * i * (1 - g ** 2)], axis=1)
            grad[:FEATURES] += x[t].T @ gates
            grad[FEATURES:] += h.T @ gates
            dh = gates @ w[FEATURES:].T + np.where(here, 0, total)
            dc = np.where(here, d_cell * f, dc)
        return grad

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = EPOCHS, rate: float = 0.02) -> BlockLabeller:
        """Train on (features, labels) pairs with Adam."""
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        pages, step = sorted(pages, key=lambda p: len(p[1])), 0
        batches = [pages[i:i + BATCH_PAGES] for i in range(0, len(pages), BATCH_PAGES)]
        rng = random.Random(SEED)
        for _ in range(epochs):
            rng.shuffle(batches)
            for batch in batches:
                x, present = _stacked([p[0] for p in batch])
                y, _ = _stacked([p[1][:, None] for p in batch])
                p, hidden, steps, back_steps = self._both(x, present, learning=True)
                error = np.where(present, p - y[:, :, 0], 0) / present.sum()
                d_hidden = error[:, :, None] * self.weights["out"][:-1]
                gradients = {
                    "out": np.append((hidden * error[:, :, None]).sum(axis=(0, 1)), error.sum()),
                    "forward": self._learn(x, present, steps, self.weights["forward"], d_hidden[:, :, :HIDDEN]),
                    "backward": self._learn(x[::-1], present[::-1], back_steps, self.weights["backward"], d_hidden[::-1, :, HIDDEN:]),
                }
                step += 1
                for name, gradient in gradients.items():
                    mean, square = moments[name]
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient ** 2 - square)
                    self.weights[name] -= (rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page's feature rows, which blocks are article text.

        Pages of about one length are read side by side, at most ``CELLS_AT_ONCE`` blocks
        with their padding, or one longer page.
        """
        order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        while order:
            n = 1
            while n < min(len(order), 256) and (n + 1) * len(pages[order[n]]) <= CELLS_AT_ONCE:
                n += 1
            some, order = order[:n], order[n:]
            p = self._both(*_stacked([pages[i] for i in some]))[0]
            for column, i in enumerate(some):
                found[i] = p[:len(pages[i]), column] > 0.5
        return found


def _stacked(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side as (blocks, pages, features), and which cells hold a block."""
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((sizes.max(), len(pages), pages[0].shape[1]), np.float32)
    for i, p in enumerate(pages):
        x[:len(p), i] = p
    return x, np.arange(len(x))[:, None] < sizes


def train(pages: int = TRAINING_PAGES, seed: int = SEED) -> BlockLabeller:
    """A labeller fitted on ``pages`` made-up pages."""
    rng = random.Random(seed)
    made, paths = [sample_page(rng) for _ in range(pages)], {}
    return BlockLabeller(seed).fit([(describe(page_blocks(page), paths), np.array(labels, np.float32)) for page, labels in made])


def main_text(pages: DataFrame, labeller: BlockLabeller, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id, url, text, n_chars``.

    Article blocks are joined in page order by line breaks. NULL or empty html,
    and pages without article text, give an empty text. Repeated rows are read
    alike; an empty table gives no rows; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, paths = batch.slice(at, 512), {}
                blocks = [page_blocks(p.as_py() or "") for p in part.column(2)]
                labels = labeller.label([describe(b, paths) for b in blocks])
                texts = ["\n".join(b.text for b, own in zip(page, keep) if own) for page, keep in zip(blocks, labels)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    source = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return source.mapInArrow(run, f"page_id {dict(source.dtypes)['page_id']}, url string, text string, n_chars long")
