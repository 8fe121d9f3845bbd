"""Main text of web pages, by a recurrent labeller that reads a page's blocks in both directions.

Every block becomes a vector: its path of elements and names, its words, both
hashed, and a few lengths. Two LSTM layers, one from the top and one from the
end, give each block the context of the whole document before it is labelled.
The network is trained here, on made-up pages of many layouts whose blocks have
known roles (``page_blocks.PageMaker``), always with the same result.
"""

from __future__ import annotations

import functools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatrack.llm.common import text_rows
from sigmatrack.llm.language_model import token_hashes
from sigmatrack.llm.page_blocks import Block, Element, PageMaker, blocks

_PATH, _WORDS, _LENGTHS, _HIDDEN = 256, 48, 6, 20
_INPUTS = _PATH + _WORDS + _LENGTHS
#: Made-up pages for training, passes over them, and block vectors held at a time.
TRAINING_PAGES, PASSES, CELLS = 1800, 12, 40_000


@functools.lru_cache(maxsize=50_000)
def _names_vector(names: tuple[str, ...]) -> np.ndarray:
    x = np.zeros(_PATH, np.int16)
    for name in names:
        h = zlib.crc32(name.encode())
        x[h % _PATH] += 1 if h & 1 << 20 else -1
    return x


def _path_vector(inside: Element | None) -> tuple[np.ndarray, int]:
    """(hashed names of all elements around a block, how many names), from the nearest element that has been added up."""
    todo = []
    while inside and inside.cached is None:
        todo.append(inside)
        inside = inside.parent
    x, n, last = inside.cached if inside else (np.zeros(_PATH, np.int16), 0, "")
    for e in reversed(todo):
        if e.names:
            x, n, last = x + _names_vector(e.names), n + len(e.names), e.names[0]
        e.cached = x, n, last
    return np.clip(x + _names_vector((f"last {last}",)), -2, 2), n


def vectors(found: list[Block]) -> np.ndarray:
    """One row for each block."""
    x = np.zeros((len(found), _INPUTS), np.float32)
    if not found:
        return x
    depths = np.zeros(len(found))
    for i, b in enumerate(found):
        x[i, :_PATH], depths[i] = _path_vector(b.inside)
    hashes, sizes = token_hashes([b.text.encode("utf-8", "replace") for b in found])
    at = np.repeat(np.arange(len(found)), sizes) * _WORDS + (hashes >> np.uint64(8)).astype(np.int64) % _WORDS
    sign = 1.0 - 2.0 * (hashes >> np.uint64(60) & np.uint64(1))
    x[:, _PATH : _PATH + _WORDS] = np.clip(
            np.bincount(at, sign, len(found) * _WORDS).reshape(-1, _WORDS) / (sizes**0.75)[:, None], -1, 1
        )
    chars = np.array([len(b.text) for b in found])
    ends = [b.text[-1] in ".!?…" for b in found]
    x[:, _PATH + _WORDS :] = np.stack(
        [np.log1p(chars) / 5, np.log(sizes) / 4, [b.linked for b in found], ends, depths / 10, np.ones(len(found))], axis=1
    )
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Labeller:
    """Bidirectional LSTM with one output for each block."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {f"{part}{side}": w for side in "fb" for part, w in (("x", draw(_INPUTS, 4 * _HIDDEN)), ("h", draw(_HIDDEN, 4 * _HIDDEN)))}
        self.weights["out"] = draw(2 * _HIDDEN + 1, 1)

    @staticmethod
    def _turned(x: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each sequence of (time, page, ...) from its end; the padding stays behind."""
        t = np.arange(len(x))[:, None]
        return x[np.where(t < sizes, sizes - 1 - t, t), np.arange(x.shape[1])]

    def _run(self, x: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        z = (x.reshape(-1, _INPUTS) @ self.weights[f"x{side}"]).reshape(*x.shape[:2], -1)
        h = c = np.zeros((x.shape[1], _HIDDEN), np.float32)
        out = np.empty((*x.shape[:2], _HIDDEN), np.float32)
        for t in range(len(x)):
            g = z[t] + h @ self.weights[f"h{side}"]
            gates, new = _sigmoid(g[:, : 3 * _HIDDEN]), np.tanh(g[:, 3 * _HIDDEN :])
            i, f, o = np.split(gates, 3, axis=1)
            before, h_before, c = c, h, f * c + i * new
            wide = np.tanh(c)
            out[t] = h = o * wide
            if keep is not None:
                keep.append((i, f, o, new, before, h_before, wide))
        return out

    def _learn(self, x: np.ndarray, side: str, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction, back through time."""
        dz = np.empty((*x.shape[:2], 4 * _HIDDEN), np.float32)
        dwh, dh, dc = np.zeros_like(self.weights[f"h{side}"]), 0.0, 0.0
        for t in range(len(x) - 1, -1, -1):
            i, f, o, new, before, h_before, wide = kept[t]
            dh = dh + slope[t]
            dc = dc + dh * o * (1 - wide**2)
            dz[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * wide * o * (1 - o), dc * i * (1 - new**2)], axis=1)
            dwh += h_before.T @ dz[t]
            dh, dc = dz[t] @ self.weights[f"h{side}"].T, dc * f
        return {f"x{side}": x.reshape(-1, _INPUTS).T @ dz.reshape(-1, 4 * _HIDDEN), f"h{side}": dwh}

    def odds(self, x: np.ndarray, sizes: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Log-odds (time, page) that each block belongs to the article."""
        both = [self._run(x, "f", kept and kept["f"]), self._turned(self._run(self._turned(x, sizes), "b", kept and kept["b"]), sizes)]
        states = np.concatenate([*both, np.ones((*x.shape[:2], 1), np.float32)], axis=2)
        if kept:
            kept["states"] = states
        return (states @ self.weights["out"])[:, :, 0]

    def train(self, pages: list[tuple[np.ndarray, np.ndarray]], passes: int, at_once: int = 30) -> None:
        """Fit to (vectors, marks) of pages, by gradient descent with momentum and scaled steps."""
        rng = np.random.default_rng(2)
        mean, square, step = {k: 0.0 for k in self.weights}, {k: 0.0 for k in self.weights}, 0
        pages = sorted(pages, key=lambda p: len(p[1]))
        groups = [pages[i : i + at_once] for i in range(0, len(pages), at_once)]
        for n in range(passes):
            for g in rng.permutation(len(groups)):
                x, sizes = padded([p[0] for p in groups[g]])
                marks = padded([p[1][:, None] for p in groups[g]])[0][:, :, 0]
                kept = {"f": _Kept(), "b": _Kept()}
                real = np.arange(len(x))[:, None] < sizes
                d = (_sigmoid(self.odds(x, sizes, kept)) - marks) * real / real.sum()
                grads = {"out": np.einsum("tbh,tb->h", kept["states"], d)[:, None]}
                back = d[:, :, None] * self.weights["out"][:, 0]
                grads |= self._learn(x, "f", kept["f"], back[:, :, :_HIDDEN])
                turned = self._turned(back[:, :, _HIDDEN : 2 * _HIDDEN], sizes)
                grads |= self._learn(self._turned(x, sizes), "b", kept["b"], turned)
                step += 1
                for k, grad in grads.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * grad
                    square[k] = 0.99 * square[k] + 0.01 * grad**2
                    rate = 0.01 * (1 - n / passes) + 0.0005
                    change = rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - change).astype(np.float32)

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page whether each of its blocks belongs to the article. Pages of like length run together."""
        out: list = [np.zeros(0, bool)] * len(pages)
        order = [i for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])]
        while order:
            n = max(1, min(len(order), CELLS // len(pages[order[-1]])))
            own, order = order[-n:], order[:-n]
            x, sizes = padded([pages[i] for i in own])
            marks = self.odds(x, sizes) > 0
            for j, i in enumerate(own):
                out[i] = marks[: sizes[j], j]
        return out


class _Kept(list):
    """A list that counts as true while empty."""

    def __bool__(self) -> bool:
        return True


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(time, page, value) with zeros after each page's end, and the pages' lengths."""
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((sizes.max(), len(pages), pages[0].shape[1]), np.float32)
    for j, p in enumerate(pages):
        x[: len(p), j] = p
    return x, sizes


@functools.lru_cache(maxsize=1)
def trained() -> Labeller:
    """The labeller, trained once in each process that asks for it."""
    maker, labeller = PageMaker(), Labeller()
    pages = [maker.page() for _ in range(TRAINING_PAGES)]
    labeller.train([(vectors(found), marks) for found, marks in pages], PASSES)
    return labeller


def extract(pages: list[str], labeller: Labeller) -> list[str]:
    """Article text of each page: its blocks, one on each line."""
    found = [blocks(p) for p in pages]
    ends = np.cumsum([len(own) for own in found])
    x = vectors([b for own in found for b in own])
    marks = labeller.label(np.split(x, ends[:-1]))
    return ["\n".join(b.text for b, m in zip(own, mark) if m) for own, mark in zip(found, marks)]


def main_text(pages: DataFrame, key: str = "page_id", html: str = "html", url: str = "url") -> DataFrame:
    """(key, url, text, n_chars) for each row of ``pages``.

    ``text`` is the article without what surrounds it, one block on each line;
    character references are decoded and white space inside a block is one space.
    Null and empty pages, and pages without an article, have an empty text. Repeated
    rows and null keys stay. An empty table gives an empty result; other columns
    are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained().weights)

    def run(batches):
        labeller = Labeller()
        labeller.weights = shared.value
        for batch in batches:
            at = 0
            for keys, texts in text_rows([batch.select([0, 1])]):
                found = extract(texts, labeller)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), batch.column(2).slice(at, len(keys)), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())],
                    names=[key, url, "text", "n_chars"],
                )
                at += len(keys)

    chosen = pages.select(F.col(key).cast("bigint"), html, F.col(url).cast("string"))
    return chosen.mapInArrow(run, f"`{key}` bigint, `{url}` string, text string, n_chars bigint")
