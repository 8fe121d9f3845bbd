"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

The model keeps a bounded sample of labelled texts as sparse vectors in an
inverted index. Its terms are words and beginnings of words that toxic examples
use far more often than others do; everything else counts for one background
term, which carries the length. Postings are cut into blocks with the largest
weight of each term, so whole blocks whose bound is below the k-th best
neighbour so far are passed over, and the neighbours found are exact. They
vote with weights that fall with distance. The share of toxic votes, calibrated
on the examples with each left out in turn, is the score, and the neighbours are
its evidence.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatrack.llm.common import release_memory, small_batches, text_rows, written

_WORD = re.compile(r"[^\W_]+")
#: Lengths of word beginnings that count as terms of their own, and words kept in a task's memory.
_STEMS, _REMEMBERED = range(4, 9), 500_000
_BLOCK = 64


def _terms(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in _STEMS if len(word) >= n)]


@dataclass
class Neighbours:
    """An index of labelled vectors. Equal vectors are one entry with a count for each label.

    Every Python worker holds a copy, so only the terms that an entry has are stored.
    """

    terms: dict[str, int]
    rarity: np.ndarray  # inverse document frequency of each term, the background last
    vectors: list[tuple[np.ndarray, np.ndarray]]  # (terms, weights of length one) of each entry
    toxic: np.ndarray
    total: np.ndarray
    example: np.ndarray  # the smallest key among an entry's examples
    k: int = 25
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self):
        sizes = [len(at) for at, _ in self.vectors]
        self.ends = np.cumsum([0, *sizes])
        self.at = np.concatenate([np.empty(0, np.int32), *(at for at, _ in self.vectors)]).astype(np.int32)
        self.weights = np.concatenate([np.empty(0), *(w for _, w in self.vectors)])
        del self.vectors  # now in the two arrays, one entry after another
        entry = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        blocks, terms = -(-len(sizes) // _BLOCK), len(self.rarity)
        self.block_max = np.zeros((blocks, terms))
        np.maximum.at(self.block_max, (entry // _BLOCK, self.at), self.weights)
        # Postings by block, then term, then entry; those of a term in a block lie between two neighbouring cuts.
        place = entry // _BLOCK * terms + self.at
        order = np.argsort(place, kind="stable")
        self.cuts = np.searchsorted(place[order], np.arange(blocks * terms + 1)).astype(np.int32)
        self.posted, self.rows = self.weights[order], entry[order] % _BLOCK

    def __len__(self) -> int:
        return len(self.total)

    def entry(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """(terms, weights) of entry ``i``."""
        own = slice(self.ends[i], self.ends[i + 1])
        return self.at[own], self.weights[own]

    def nearest(self, at: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entries, cosines) from the nearest on, as far as k examples need; ``query`` holds the terms ``at``."""
        bounds = self.block_max[:, at] @ query
        found, cosines, enough = np.empty(0, np.int64), np.empty(0), -1.0
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] < enough - 1e-12:
                break
            own = np.zeros(min(_BLOCK, len(self) - b * _BLOCK))
            first = b * len(self.rarity) + at
            for start, end, q in zip(self.cuts[first], self.cuts[first + 1], query):
                own[self.rows[start:end]] += q * self.posted[start:end]
            found = np.r_[found, b * _BLOCK + np.arange(len(own))]
            cosines = np.r_[cosines, own]
            best = np.lexsort((found, -cosines))
            reached = np.cumsum(self.total[found[best]])
            upto = np.searchsorted(reached, self.k) + 1
            found, cosines = found[best[:upto]], cosines[best[:upto]]
            enough = cosines[-1] if reached[-1] >= self.k else -1.0
        return found, cosines

    def votes(self, at: np.ndarray, query: np.ndarray) -> tuple[float, np.ndarray]:
        """(share of toxic votes, entries that voted)."""
        found, cosines = self.nearest(at, query)
        left = self.k - np.r_[0, np.cumsum(self.total[found])[:-1]]
        weight = np.minimum(self.total[found], left) / (1.05 - np.minimum(cosines, 1.0))
        share = self.toxic[found] / np.maximum(self.total[found], 1)
        return float((weight * share).sum() / max(weight.sum(), 1e-12)), found

    def score(self, counts: dict[int, int], words: int) -> tuple[float, list[int]]:
        """(chance that the text is toxic, keys of the nearest examples) from its terms and number of words."""
        if not len(self):
            return 0.0, []
        share, found = self.votes(*vector(counts, words, self.rarity))
        return float(_chance(self.slope * _odds(share) + self.offset)), self.example[found[:3]].tolist()

    def calibrate(self) -> None:
        """Fit the logistic curve from votes to labels, each example voted on by all the others."""
        odds, toxic, often = [], [], []
        for i in range(len(self)):
            vector = self.entry(i)
            for label, n in ((1, int(self.toxic[i])), (0, int(self.total[i] - self.toxic[i]))):
                if n:
                    self.total[i] -= 1
                    self.toxic[i] -= label
                    odds.append(_odds(self.votes(*vector)[0]))
                    self.total[i] += 1
                    self.toxic[i] += label
                    toxic.append(label)
                    often.append(n)
        x = np.stack([np.array(odds), np.ones(len(odds))], axis=1)
        fit = np.array([self.slope, self.offset])
        for _ in range(30):  # Newton's method; the small penalty keeps the curve near the votes when labels are few
            p = _chance(x @ fit)
            slack = fit - np.array([1.0, 0.0])
            step = np.linalg.solve(
                (x.T * (often * p * (1 - p))) @ x + np.eye(2), x.T @ (often * (np.array(toxic) - p)) - slack
            )
            fit = fit + np.clip(step, -1, 1)
        self.slope, self.offset = max(0.1, float(fit[0])), float(fit[1])


def _odds(share: float) -> float:
    share = min(max(share, 0.002), 0.998)
    return float(np.log(share / (1 - share)))


def _chance(odds):
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def vector(counts: dict[int, int], words: int, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(terms, weights of length one); the background term stands for the number of words, in steps."""
    at = np.array([*sorted(counts), len(rarity) - 1])
    often = np.array([*(counts[t] for t in at[:-1]), 2.0 ** round(np.log2(words + 1))])
    weights = np.log1p(often) * rarity[at]
    return at, weights / np.linalg.norm(weights)


class _Reader:
    """Counts a text's terms; remembers the terms of the words it met."""

    def __init__(self, terms: dict[str, int]):
        self.terms, self.known = terms, {}
        self.openings = {t[: _STEMS[0]] for t in terms}  # of any term, so most words need one look

    def __call__(self, text: str) -> tuple[dict[int, int], int]:
        words = _WORD.findall(text.lower())
        counts: dict[int, int] = {}
        for word, n in Counter(words).items():
            own = self.known.get(word)
            if own is None:
                if len(self.known) >= _REMEMBERED:
                    self.known.clear()
                own = ()
                if word[: _STEMS[0]] in self.openings:
                    own = tuple(self.terms[t] for t in _terms(word) if t in self.terms)
                self.known[word] = own
            for t in own:
                counts[t] = counts.get(t, 0) + n
        return counts, len(words)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    examples: int = 20_000,
    terms: int = 1_000,
    k: int = 25,
) -> Neighbours:
    """Learn from up to ``examples`` texts of ``docs`` that ``labels`` (key, label 0 or 1) covers.

    The sample goes by the hash of the key, so it does not depend on the order
    of rows. Texts join the small sample where they lie and are not shuffled.
    """
    sample = labels.where(f"`{key}` is not null and `{label}` in (0, 1)").select(key, F.col(label).cast("int").alias("is_toxic"))
    sample = sample.orderBy(F.xxhash64(key), key, "is_toxic").limit(examples)
    chosen = written(docs.select(key, text).join(F.broadcast(sample), key).select(key, text, "is_toxic"), "toxicity-examples")

    def count(batches):
        seen, words = {0: Counter(), 1: Counter()}, Counter()
        for batch in batches:
            marks = iter(batch.column(2).to_pylist())
            for _, texts in text_rows([batch.select([0, 1])]):
                for content, mark in zip(texts, marks):
                    found = _WORD.findall(content.lower())
                    words[mark] += len(found)
                    seen[mark].update({t for w in set(found) for t in _terms(w)})
        names = [*(seen[0].keys() | seen[1].keys()), ""]
        yield pa.RecordBatch.from_pydict(
            {
                "term": names,
                "clean": [seen[0][t] if t else words[0] for t in names],
                "toxic": [seen[1][t] if t else words[1] for t in names],
            },
            schema=pa.schema([("term", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]),
        )
        del seen, names
        release_memory()

    counted = chosen.mapInArrow(count, "term string, clean bigint, toxic bigint").groupBy("term")
    counted = written(counted.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "toxicity-terms")
    words = counted.where("term = ''").first()
    lift = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - F.log(
        F.lit(((words["toxic"] or 0) + 1) / ((words["clean"] or 0) + 1) if words else 1.0)
    )
    surprise = lift / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    picked = (
        counted.where("term <> '' and toxic > 2").where(lift > 1.5).where(surprise > 4).orderBy(F.desc(surprise), "term").limit(terms)
    ).collect()
    names = {r["term"]: i for i, r in enumerate(picked)}
    n = chosen.count()
    rarity = np.array([*(np.log1p(n / (r["clean"] + r["toxic"])) for r in picked), np.log(2)])

    def vectors(batches):
        read = _Reader(names)
        for batch in batches:
            marks = iter(batch.column(2).to_pylist())
            for keys, texts in text_rows([batch.select([0, 1])]):
                out = []
                for own, content, mark in zip(keys, texts, marks):
                    counts, words = read(content)
                    at, weights = vector(counts, words, rarity)
                    out.append({"at": at.tolist(), "weights": weights.tolist(), "is_toxic": mark, "example": own})
                yield pa.RecordBatch.from_pylist(out, schema=_VECTOR)
        del read
        release_memory()

    entries = (
        chosen.mapInArrow(vectors, "at array<int>, weights array<double>, is_toxic int, example bigint")
        .groupBy("at", "weights")
        .agg(F.sum("is_toxic").alias("toxic"), F.count("*").alias("total"), F.min("example").alias("example"))
        .orderBy("at", "weights")
    )
    with small_batches(docs.sparkSession):
        entries = entries.collect()
    found = [(np.array(e["at"], np.int32), np.array(e["weights"])) for e in entries]
    counts = [np.array([e[c] for e in entries], np.int64) for c in ("toxic", "total", "example")]
    model = Neighbours(names, rarity, found, *counts, k)
    if len(entries):
        model.calibrate()
    return model


_VECTOR = pa.schema(
    [("at", pa.list_(pa.int32())), ("weights", pa.list_(pa.float64())), ("is_toxic", pa.int32()), ("example", pa.int64())]
)
_SCORE = pa.schema([("key", pa.int64()), ("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])


def toxicity(docs: DataFrame, model: Neighbours, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, evidence) for each row of ``docs``.

    ``score`` is between 0 and 1; ``evidence`` has the keys of up to three of
    the nearest examples. Null and empty texts score as texts without words.
    A model without examples scores 0. Repeated rows and null keys stay. An
    empty table gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        index = shared.value
        read, known = _Reader(index.terms), {}
        for keys, texts in text_rows(batches):
            scores = []
            for content in texts:
                counts, words = read(content)
                same = (round(np.log2(words + 1)) if counts else 0, *sorted(counts.items()))
                if same not in known:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    known[same] = index.score(counts, words)
                scores.append(known[same])
            rows = {"key": keys, "score": [s[0] for s in scores], "evidence": [s[1] for s in scores]}
            yield pa.RecordBatch.from_pydict(rows, schema=_SCORE)
        del read, known
        release_memory()

    scored = docs.select(F.col(key).cast("bigint"), text).mapInArrow(run, "key bigint, score double, evidence array<bigint>")
    return scored.withColumnRenamed("key", key)
