"""Distinct sampled SentencePiece segmentations of whole texts, and their decoding.

A text's lattice has a node for each character and an edge for each piece that
fits there. Pieces never reach over the start of a word, so the lattice is a
chain of word lattices, and each distinct word is worked out once. Every piece
has a probability that falls with its rank in the vocabulary, which gives every
segmentation one.

Samples come without replacement by the Gumbel top-k rule, found by a perturbed
A-star search. All segmentations that are still out fall into regions: the same
edges up to a node, another edge there, anything after it. Each region has the
largest perturbed log-probability of its members, drawn at once for the region
as a whole. The best region gives the next sample and is split along it. Random
numbers depend on the row's key and the place in the text alone, so a row gives
the same samples wherever and whenever it is processed.
"""

from __future__ import annotations

import functools
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatrack.llm.common import ODD, mix, release_memory, text_rows

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}({_SPACE}*[^{_SPACE}]*)")
#: Characters sampled together, and edges of word lattices that a Python worker keeps, at some 30 bytes each.
TEXT_AT_ONCE, EDGES_KEPT = 500_000, 10_000_000
#: Leading bits of a piece's key that lead to its place among the sorted keys.
_LEAD = 18


@functools.lru_cache(maxsize=2)
def load_model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def model_path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Speller:
    """Texts of many piece numbers at a time, the same as the model's own decoder gives."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        written = [self._bytes(model, i) for i in range(model.get_piece_size())]
        self.data = np.frombuffer(b"".join(written), np.uint8)
        self.size = np.array([len(w) for w in written])
        self.start = np.cumsum(self.size) - self.size

    @staticmethod
    def _bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
        if model.is_unknown(i):
            return " ⁇ ".encode()
        if model.is_control(i) or model.is_unused(i):
            return b""
        piece = model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace(_SPACE, " ").encode()

    def __call__(self, ids: np.ndarray) -> str:
        size = self.size[ids]
        end = np.cumsum(size)
        at = np.repeat(self.start[ids] - end + size, size)
        at += np.arange(len(at))
        return self.data[at].tobytes().decode("utf-8", "replace")[1:]  # the first word's space is not the text's


@functools.lru_cache(maxsize=1)
def load_speller(path: str) -> Speller:
    return Speller(load_model(path))


def _words(text: str) -> list[str]:
    """Words of a normalised text without the space before each; further spaces stay with the word that they lead to."""
    return _WORD.findall(text) if _SPACE * 2 in text else text.split(_SPACE)[1:]


class _Numbers(dict):
    """Numbers new words as they come."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


class Lattices:
    """Word lattices as flat arrays: nodes are characters, each with its edges in a row."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, sharpness: float, room: int = EDGES_KEPT):
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        if any(_SPACE in (p := model.id_to_piece(i)).lstrip(_SPACE) for i in plain):
            raise ValueError("the model has pieces that reach over the start of a word")
        if model.normalize("a") != f"{_SPACE}a":
            raise ValueError("the model has no space before a text's first word")
        self.byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.unknown = model.unk_id()
        known: dict[str, int] = {}
        for i in plain:
            piece = model.id_to_piece(i)
            for end in range(1, len(piece)):
                known.setdefault(piece[:end], -1)
            known[piece] = i
        keys = np.array([self._key(p) for p in known], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = np.r_[keys[order], np.uint64(2**64 - 1)], np.r_[np.array(list(known.values()))[order], -1]
        self.place = np.searchsorted(keys[order] >> np.uint64(64 - _LEAD), np.arange(1 << _LEAD))
        rank = np.array([min(-model.get_score(i), len(ids)) for i in ids])
        self.weight = -sharpness * np.log(2 + np.maximum(rank, 0))
        self.rare = -sharpness * np.log(2 + len(ids)) * 2  # for a character that has no piece
        # Room is taken from the machine only as it fills.
        self.room = room
        self.node = np.empty((2, room // 4), np.int64)  # first edge and number of edges
        self.edge = np.empty((2, room), np.int32)  # piece, or minus a character without one; length, negative at a word's end
        self.chance = np.empty((2, room))  # of the edge at its node, and summed up to it
        self.clear()

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key + ord(c) + 1) * ODD & 0xFFFFFFFFFFFFFFFF
        return key

    def _find(self, key: np.ndarray) -> np.ndarray:
        """Place of the first of the sorted keys that is not below each key."""
        slot = self.place[key >> np.uint64(64 - _LEAD)]
        low = np.flatnonzero(self.keys[slot] < key)
        while len(low):
            slot[low] += 1
            low = low[self.keys[slot[low]] < key[low]]
        return slot

    def clear(self) -> None:
        self.number, self.first = _Numbers(), np.empty(0, np.int64)  # of words, and their first nodes
        self.n_nodes = self.n_edges = 0

    def nodes(self, words: list[str]) -> np.ndarray:
        """First node of each word."""
        if self.n_edges > 0.9 * self.room:
            self.clear()
        numbers = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        if len(self.number) > len(self.first):
            self._add([_SPACE + w for w in itertools.islice(self.number, len(self.first), None)])
        return self.first[numbers]

    def _add(self, words: list[str]) -> None:
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        self.first = np.r_[self.first, ends - sizes + self.n_nodes]
        left = np.repeat(ends, sizes) - np.arange(len(chars))
        # Pieces that start at each character, longer ones as long as their beginning opens a piece.
        # Characters go by their distance to the word's end, which is the order of the sums below.
        order = np.argsort(left.astype(np.int32), kind="stable")
        at, key, size, found = order, np.zeros(len(chars), np.uint64), 0, []
        while len(at):
            key = (key + chars[at + size] + np.uint64(1)) * np.uint64(ODD)
            size += 1
            slot = self._find(key)
            hit = self.keys[slot] == key
            piece = np.where(hit, self.ids[slot], -1)
            full = piece >= 0
            found.append((at[full], np.full(full.sum(), size), piece[full], self.weight[piece[full]]))
            if size == 1:
                rare = at[~full]
                plain = [self.byte.get(int(c), self.unknown) if c < 128 or not self.byte else -int(c) for c in chars[rare]]
                found.append((rare, np.ones(len(rare), np.int64), np.array(plain, np.int64), np.full(len(rare), self.rare)))
            more = hit & (left[at] > size)
            at, key = at[more], key[more]
        source, size, piece, weight = (np.concatenate(x) for x in zip(*reversed(found)))
        rank = np.empty(len(chars), np.int32)
        rank[order] = np.arange(len(chars), dtype=np.int32)
        order = np.argsort(rank[source], kind="stable")
        source, size, piece, weight = source[order], size[order], piece[order], weight[order]
        # Log-sum of all ways from each character to its word's end, the last characters first.
        total, reach = np.zeros(len(chars) + 1), left[source]
        cuts = np.flatnonzero(np.r_[True, source[1:] != source[:-1]])
        steps = np.flatnonzero(np.r_[True, reach[1:] != reach[:-1], True])
        heads = np.searchsorted(cuts, steps)
        for a, b, c, d in zip(steps[:-1], steps[1:], heads[:-1], heads[1:]):
            part = slice(a, b)
            weight[part] += np.where(size[part] == reach[part], 0.0, total[source[part] + size[part]])
            own = cuts[c:d] - a
            most = np.maximum.reduceat(weight[part], own)
            often = np.diff(np.r_[own, b - a])
            total[source[cuts[c:d]]] = most + np.log(np.add.reduceat(np.exp(weight[part] - np.repeat(most, often)), own))
        chance = np.exp(weight - total[source])
        often = np.diff(np.r_[cuts, len(source)])
        np.minimum(chance, 1 - 2.0**-53, out=chance, where=np.repeat(often > 1, often))  # only a lone edge is certain
        # Whole numbers add up alike whatever stands before them, so a word's draws never depend on its neighbours.
        whole = np.rint(chance * 2.0**52).astype(np.uint64)
        summed = np.cumsum(whole)
        summed = (summed - np.repeat(summed[cuts] - whole[cuts], often)) * 2.0**-52
        summed[cuts + often - 1] = 2.0  # the last edge takes what rounding leaves
        node = np.empty((2, len(chars)), np.int64)
        node[0, source[cuts]], node[1, source[cuts]] = cuts + self.n_edges, often
        self.node = _appended(self.node, self.n_nodes, node)
        self.edge = _appended(self.edge, self.n_edges, np.stack([piece, np.where(size == reach, -size, size)]).astype(np.int32))
        self.chance = _appended(self.chance, self.n_edges, np.stack([chance, summed]))
        self.n_nodes += len(chars)
        self.n_edges += len(source)


@functools.lru_cache(maxsize=1)
def load_lattices(path: str, sharpness: float, room: int) -> Lattices:
    """Word lattices that later tasks of a Python worker find and go on filling."""
    return Lattices(load_model(path), sharpness, room)


def _appended(kept: np.ndarray, used: int, new: np.ndarray) -> np.ndarray:
    """``kept`` with ``new`` after the first ``used`` columns; room doubles when it runs out."""
    if used + new.shape[1] > kept.shape[1]:
        room = np.empty((len(kept), 2 * (used + new.shape[1])), kept.dtype)
        room[:, :used] = kept[:, :used]
        kept = room
    kept[:, used : used + new.shape[1]] = new
    return kept


def _uniform(seed: np.ndarray, place: np.ndarray, draw: int) -> np.ndarray:
    """Numbers in (0, 1) that depend on their arguments alone."""
    bits = mix(seed + place.astype(np.uint64) * np.uint64(ODD) + np.uint64(draw << 40))
    return ((bits >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def sample(lattices: Lattices, texts: list[str], seeds: np.ndarray, k: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """For each normalised text up to ``k`` distinct (edges, log-probability, log inclusion probability).

    A text with fewer segmentations gives all of them.
    """
    words = [_words(t) for t in texts]
    n_words = np.array([len(w) for w in words])
    flat = [w for own in words for w in own]
    nodes = lattices.nodes(flat)
    sizes = np.fromiter(map(len, flat), np.int64, len(flat)) + 1
    place = np.cumsum(sizes) - sizes  # in all texts, one after the other
    text = np.repeat(np.arange(len(texts)), n_words)
    last_word = np.cumsum(n_words)
    base = np.r_[0, np.cumsum([len(t) for t in texts])]
    node, edge, (chance, summed) = lattices.node, lattices.edge, lattices.chance
    origin = seeds - base[:-1].astype(np.uint64) * np.uint64(ODD)  # so that random numbers depend on the place in the text

    def walk(nodes, place, origin, draw):
        """Draw edges from each node to its word's end: (places, edges), in order."""
        none = np.empty(0, np.int64)
        found = [(none, none)]
        while len(nodes):
            u = _uniform(origin, place, draw)
            e = node[0, nodes]
            miss = np.flatnonzero(u >= summed[e])
            while len(miss):
                e[miss] += 1
                miss = miss[u[miss] >= summed[e[miss]]]
            found.append((place, e))
            on = edge[1, e]
            more = np.flatnonzero(on > 0)
            on = on[more]
            nodes, place, origin = nodes[more] + on, place[more] + on, origin[more]
        places, edges = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(places, kind="stable")
        return places[order], edges[order]

    out: list[list] = [[] for _ in texts]
    regions: list[list] = [[] for _ in texts]  # (value, sample, place, edges that are out) of the best ones
    samples: list[list] = [[] for _ in texts]  # (places, edges)
    values = -np.log(-np.log(_uniform(seeds, np.zeros(len(texts)), 0)))
    chosen = {i: (values[i], None, -1, ()) for i in range(len(texts))}
    for draw in range(1, k + 1):
        # What is drawn anew: the rest of the word after the branch, and all words after it.
        starts, keep = [], {}
        for i, (_, parent, x, barred) in chosen.items():
            begin = last_word[i] - n_words[i]
            if parent is not None:
                places, edges = samples[i][parent]
                upto = np.searchsorted(places, x)
                old = edges[upto]
                head = int(node[0, (at := _node_of(nodes, place, x))])
                free = [e for e in range(head, head + int(node[1, at])) if e not in barred]
                odds = np.cumsum(chance[free])
                u = _uniform(seeds[i : i + 1], np.array([x - base[i]]), draw + 1000)[0]
                e = free[min(int(np.searchsorted(odds, u * odds[-1])), len(free) - 1)]
                keep[i] = (np.append(places[:upto], x), np.append(edges[:upto], e), barred + (e,))
                if edge[1, e] > 0:
                    starts.append(([at + edge[1, e]], [x + edge[1, e]], [i]))
                begin = np.searchsorted(place, x, "right")
            ahead = slice(begin, last_word[i])
            starts.append((nodes[ahead], place[ahead], text[ahead]))
        if not chosen:
            break
        first, at, own = (np.concatenate(s).astype(np.int64) for s in zip(*starts))
        places, edges = walk(first, at, origin[own], draw)
        bounds = np.searchsorted(places, base)
        p = chance[edges]
        logs = np.log(p)
        # What a region's mass and noise come to, but for the edges before it; a lone edge leaves no region.
        with np.errstate(divide="ignore"):
            rest = np.log((1 - p) / -np.log(_uniform(np.repeat(origin, np.diff(bounds)), places, draw + 2000)))
        following = {}
        for i, (value, _, x, _) in chosen.items():
            part = slice(bounds[i], bounds[i + 1])
            own, own_edges, before = places[part], edges[part], 0.0
            room = k + 1 - draw
            if i in keep:
                head, head_edges, barred = keep[i]
                head_logs = np.log(chance[head_edges])
                before = float(head_logs.sum())
                at = _node_of(nodes, place, x)
                if len(barred) < node[1, at]:
                    mass = float(head_logs[:-1].sum() + np.log(max(1 - chance[list(barred)].sum(), 1e-17)))
                    noise = np.log(-np.log(_uniform(seeds[i : i + 1], np.array([x - base[i]]), draw + 3000)[0]))
                    regions[i].append((-np.logaddexp(-value, noise - mass), len(samples[i]), x, barred))
            total = np.cumsum(logs[part])
            above = before + total - logs[part] + rest[part]
            best = np.argpartition(above, -room)[-room:] if len(above) > room else np.arange(len(above))
            new = -np.logaddexp(-value, -above[best])
            regions[i] += [(v, len(samples[i]), int(own[j]), (int(own_edges[j]),)) for v, j in zip(new, best) if v > -np.inf]
            if i in keep:
                own, own_edges = np.concatenate((head, own)), np.concatenate((head_edges, own_edges))
            samples[i].append((own, own_edges))
            out[i].append((own_edges, before + float(total[-1] if len(total) else 0.0)))
            if regions[i]:
                regions[i].sort(key=lambda r: r[0])
                following[i] = regions[i].pop()
        chosen = following
    result = []
    for i, found in enumerate(out):
        bar = chosen[i][0] if i in chosen else -np.inf  # the first value that is not among the samples
        result.append([(e, log, _log_inclusion(log - bar)) for e, log in found])
    return result


def _node_of(nodes: np.ndarray, place: np.ndarray, x) -> np.ndarray:
    """Node at place ``x``: nodes of a word stand in a row."""
    word = np.searchsorted(place, x, "right") - 1
    return nodes[word] + x - place[word]


def _log_inclusion(above: float) -> float:
    """log(1 - exp(-exp(above))), the log-probability that a sample gets over the bar."""
    if above < -30:
        return above
    return float(np.log(-np.expm1(-np.exp(min(above, 30.0)))))


_ARROW = [("rank", pa.int32()), ("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("log_inclusion", pa.float64())]


def segmentations(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    model: str | None = None,
    k: int = 2,
    sharpness: float = 1.0,
    decode: bool = False,
    edges_kept: int = EDGES_KEPT,
    chars_at_once: int = TEXT_AT_ONCE,
    share: bool = True,
) -> DataFrame:
    """(key, rank, ids, log_prob, log_inclusion): up to ``k`` distinct segmentations of each text, best perturbed value first.

    ``ids`` are the model's piece numbers and ``log_prob`` is the natural
    logarithm of the segmentation's probability among all of the text.
    ``log_inclusion`` is that of its chance to be among the samples, given the
    first value that is not. A larger ``sharpness`` favours frequent pieces.
    ``decode`` adds a column ``decoded``, the text that the ids give back.
    ``edges_kept`` and ``chars_at_once`` trade a worker's memory for time, as does ``share``: whether word lattices
    stay for the worker's next task. None of them changes a result.
    ``model`` names a SentencePiece file that every executor can read; the default
    is piece_bpe_32k.model in the folder TOKENIZER_DIR.

    Null and empty texts have one segmentation, without pieces. Texts with fewer
    than ``k`` segmentations give all they have. Rows that repeat a key and a text
    repeat its samples, rows with a null key share one seed. An empty table gives
    an empty result; other columns are ignored.
    """

    def run(batches):
        pieces = load_model(model_path(model))
        lattices = load_lattices(model_path(model), sharpness, edges_kept)
        for batch in batches:
            keys, seeds = batch.column(0), batch.column(2).to_numpy().view(np.uint64)
            at = begin = size = 0
            held: list[str] = []
            for _, texts in text_rows([batch.select([0, 1])]):
                for content in texts:
                    held.append(content)
                    size += len(content)
                    at += 1
                    if size >= chars_at_once or at == batch.num_rows:
                        own = sample(lattices, pieces.normalize(held), seeds[begin:at], k)
                        yield _rows(lattices, own, keys.slice(begin, at - begin), key, load_speller(model_path(model)) if decode else None)
                        held, begin, size = [], at, 0
        if not share:
            del lattices
            load_lattices.cache_clear()
            release_memory()

    seeded = docs.select(F.col(key).cast("bigint"), text, F.xxhash64(F.col(key).cast("bigint")))
    schema = f"`{key}` bigint, rank int, ids array<int>, log_prob double, log_inclusion double"
    return seeded.mapInArrow(run, schema + (", decoded string" if decode else ""))


def _rows(
    lattices: Lattices, samples: list, keys: pa.Array, key: str, speller: Speller | None = None
) -> pa.RecordBatch:
    found = [(i, rank, *s) for i, own in enumerate(samples) for rank, s in enumerate(own, 1)]
    ids = [lattices.edge[0, edges] for _, _, edges, _, _ in found]
    for n, own in enumerate(ids):
        if len(own) and own.min() < 0:  # characters without a piece are written as their bytes
            wide = [[p] if p >= 0 else [lattices.byte[b] for b in chr(-p).encode()] for p in own.tolist()]
            ids[n] = np.array([p for part in wide for p in part], np.int32)
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    columns = [
        keys.take(pa.array([f[0] for f in found], pa.int64())),
        pa.array([f[1] for f in found], pa.int32()),
        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *ids]))),
        pa.array([f[3] for f in found], pa.float64()),
        pa.array([f[4] for f in found], pa.float64()),
    ]
    schema = pa.schema([(key, pa.int64()), *_ARROW])
    if speller:
        columns.append(pa.array(map(speller, ids), pa.string()))
        schema = schema.append(pa.field("decoded", pa.string()))
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def decoded(ids: Column, model: str | None = None) -> Column:
    """Texts of piece numbers; null for null."""

    @F.udf("string", useArrow=True)
    def text(own):
        return None if own is None else load_model(model_path(model)).decode([int(i) for i in own])

    return text(ids)
