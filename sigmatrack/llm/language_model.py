"""Log-probabilities of whole texts under an interpolated n-gram model learned from the same table.

The model mixes maximum-likelihood estimates of all orders, down to a uniform
one. How far each is trusted depends on how often its context was seen: every
bucket of context frequency has its own weights. They are learned by
expectation-maximisation on a part of the training texts, against counts from
which that part is deleted.

Texts are cut into blocks of tokens. A block asks for the counts of its distinct
n-grams: it sends their hashes, sorted and packed, to count buckets, which add up
what all blocks send and answer in the same order. An n-gram thus crosses the
network once for each block that has it, however frequent it is, and no task or
driver holds the vocabulary.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigmatrack.llm.common import ODD, byte_rows, mix, written

#: Tokens in a block, and distinct n-grams in a count bucket, on average.
BLOCK_TOKENS, BUCKET_KEYS = 500_000, 1_000_000
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BLOCK = "block bigint, tuning boolean, n_keys bigint, ids array<bigint>, train binary, sizes binary, vocab binary, tokens binary"


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``np.unique`` with the inverse, for 64-bit hashes.

    Sorting values is several times faster than sorting their places, so each
    place rides in the low bits of its key. If that makes two keys look alike,
    they are sorted in full.
    """
    flat = keys.ravel()
    low = np.uint64((1 << max(1, len(flat).bit_length())) - 1)
    mixed = np.sort((flat & ~low) | np.arange(len(flat), dtype=np.uint64))
    at = (mixed & low).astype(np.int64)
    ordered = flat[at]
    new = np.r_[True, ordered[1:] != ordered[:-1]][: len(flat)]
    if np.count_nonzero(new[1:]) != np.count_nonzero((mixed[1:] ^ mixed[:-1]) > low):
        found, inverse = np.unique(flat, return_inverse=True)
        return found, inverse.reshape(keys.shape)
    inverse = np.empty(len(flat), np.int64)
    inverse[at] = np.cumsum(new) - 1
    return ordered[new], inverse.reshape(keys.shape)


@functools.lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random 64-bit value for each byte; A-Z share those of a-z, white space has none."""
    low = np.arange(256)
    low[65:91] += 32
    values = mix((low.astype(np.uint64) + np.uint64(1)) * np.uint64(ODD))
    values[_SPACE] = 0
    return values


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n - 1, ODD, np.uint64)])


END, START = (int(x) for x in mix(np.array([1, 2], np.uint64)))


def token_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts with END after each, and how many tokens each text has.

    ASCII white space parts words and A-Z count as a-z. A word's hash is a
    polynomial in its bytes.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    powers = _powers(max(4096, 1 << int(place.max()).bit_length()))
    hashes = mix(np.add.reduceat(_byte_values()[data] * powers[place], starts)) if len(starts) else np.empty(0, np.uint64)
    borders = np.cumsum([len(t) + 1 for t in texts])
    upto = np.searchsorted(starts, borders)
    return np.insert(hashes, upto, np.uint64(END)), np.diff(upto, prepend=0) + 1


def ngram_keys(words: np.ndarray, sizes: np.ndarray, order: int) -> np.ndarray:
    """Row k: a key for the (k+1)-gram that ends at each token; its lowest two bits are k.

    N-grams that reach over the start of a text have START there.
    """
    first = np.cumsum(sizes) - sizes
    grams, keys = words, []
    for k in range(order):
        keys.append((grams & ~np.uint64(3)) | np.uint64(k))
        before = np.r_[np.uint64(START), grams[:-1]]
        before[first] = START
        grams = mix(before * np.uint64(ODD) + words)
    return np.stack(keys)


def pack(values: np.ndarray) -> bytes:
    """Integers as planes of like bytes, which compress well when most are small or sorted."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _blocks(docs: DataFrame, key: str, text: str, train: Column, tuning: Column, order: int) -> DataFrame:
    """The texts as blocks of tokens; texts for tuning have blocks of their own."""

    def block(at: int, tuned: bool, parts: list) -> dict:
        words = np.concatenate([p[2] for p in parts])
        sizes = np.concatenate([p[3] for p in parts])
        vocab, index = distinct(words)
        often = np.bincount(index)
        rank = np.argsort(-often, kind="stable")  # frequent words get small numbers
        place = np.empty(len(rank), np.uint32)
        place[rank] = np.arange(len(rank), dtype=np.uint32)
        return {
            "block": (TaskContext.get().partitionId() << 32) + at,
            "tuning": tuned,
            "n_keys": len(vocab) + (order - 1) * len(words),
            "ids": [i for p in parts for i in p[0]],
            "train": np.concatenate([p[1] for p in parts]).astype(np.uint8).tobytes(),
            "sizes": pack(sizes.astype(np.uint32)),
            "vocab": vocab[rank].tobytes(),
            "tokens": pack(place[index]),
        }

    def run(batches):
        held, count, made = {False: [], True: []}, {False: 0, True: 0}, 0
        for batch in batches:
            flags = iter(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()))
            for ids, texts in byte_rows([batch.select([0, 1])]):
                own = [next(flags) for _ in ids]
                for tuned in (False, True):
                    at = [i for i, f in enumerate(own) if f[1] == tuned]
                    if at:
                        words, sizes = token_hashes([texts[i] for i in at])
                        held[tuned].append(([ids[i] for i in at], np.array([own[i][0] for i in at]), words, sizes))
                        count[tuned] += len(words)
                    if count[tuned] >= BLOCK_TOKENS:
                        yield pa.RecordBatch.from_pylist([block(made, tuned, held[tuned])], schema=_BLOCK_ARROW)
                        held[tuned], count[tuned], made = [], 0, made + 1
        for tuned in (False, True):
            if held[tuned]:
                yield pa.RecordBatch.from_pylist([block(made, tuned, held[tuned])], schema=_BLOCK_ARROW)
                made += 1

    return docs.select(F.col(key).cast("bigint"), text, train, tuning).mapInArrow(run, _BLOCK)


_BLOCK_ARROW = pa.schema(
    [("block", pa.int64()), ("tuning", pa.bool_()), ("n_keys", pa.int64()), ("ids", pa.list_(pa.int64()))]
    + [(x, pa.binary()) for x in ("train", "sizes", "vocab", "tokens")]
)


def _read(row: dict, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(n-gram keys, tokens of each text, whether each text is for training) of a block."""
    sizes = unpack(row["sizes"], np.uint32).astype(np.int64)
    words = np.frombuffer(row["vocab"], np.uint64)[unpack(row["tokens"], np.uint32)]
    return ngram_keys(words, sizes, order), sizes, np.frombuffer(row["train"], np.uint8).astype(bool)


def _counts(blocks: DataFrame, order: int, buckets: int) -> DataFrame:
    """(block, bucket, seen, tuned, n_tokens, n_words): counts for the keys of each block that fall in each bucket.

    ``seen`` has the count over all training texts, ``tuned`` the part of it that
    comes from texts for tuning, which only blocks of such texts get. The last two columns add up to the training
    tokens and the distinct words among them.
    """

    def ask(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, sizes, train = _read(row, order)
                flat, at = distinct(keys)
                own = np.tile(np.repeat(train, sizes), order)
                often = np.bincount(at.ravel()[own], minlength=len(flat)).astype(np.uint32)
                cuts = np.searchsorted(_bucket(flat, buckets), np.arange(buckets + 1))
                rows = [
                    {
                        "bucket": b,
                        "block": row["block"],
                        "tuning": row["tuning"],
                        "keys": pack(flat[cuts[b] : cuts[b + 1]]),
                        "often": pack(often[cuts[b] : cuts[b + 1]]),
                    }
                    for b in range(buckets)
                    if cuts[b] < cuts[b + 1]
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=_ASK)

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [unpack(r["keys"], np.uint64) for r in rows]
        often = np.concatenate([unpack(r["often"], np.uint32) for r in rows])
        tuning = np.repeat([r["tuning"] for r in rows], [len(k) for k in keys])
        flat, at = distinct(np.concatenate(keys))
        seen = np.bincount(at, often, len(flat)).astype(np.uint64)
        tuned = np.bincount(at, often * tuning, len(flat)).astype(np.uint64)
        single = (flat & np.uint64(3) == 0) & (seen > 0)
        ends = np.cumsum([len(k) for k in keys])
        out, begin = [], 0
        for i, (r, end) in enumerate(zip(rows, ends)):
            part = at[begin:end]
            total = {"n_tokens": 0, "n_words": 0} if i else {"n_tokens": int(seen[single].sum()), "n_words": int(single.sum())}
            out.append({"block": r["block"], "bucket": r["bucket"], "seen": pack(seen[part]), "tuned": pack(tuned[part]) if r["tuning"] else b"", **total})
            begin = end
        return pa.Table.from_pylist(out, schema=_ANSWER)

    asked = blocks.mapInArrow(ask, "bucket int, block bigint, tuning boolean, keys binary, often binary")
    return asked.groupBy("bucket").applyInArrow(
        answer, "block bigint, bucket int, seen binary, tuned binary, n_tokens bigint, n_words bigint"
    )


_ASK = pa.schema([("bucket", pa.int32()), ("block", pa.int64()), ("tuning", pa.bool_()), ("keys", pa.binary()), ("often", pa.binary())])
_ANSWER = pa.schema(
    [("block", pa.int64()), ("bucket", pa.int32()), ("seen", pa.binary()), ("tuned", pa.binary()), ("n_tokens", pa.int64()), ("n_words", pa.int64())]
)


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of keys, so sorted keys fall into them in order."""
    return (((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def _estimates(row: dict, answers: list[dict], order: int, without_tuning: bool):
    """(counts by order, maximum-likelihood estimates by order, context bucket) at each token, and the texts' sizes."""
    keys, sizes, _ = _read(row, order)
    at = distinct(keys)[1]
    answers = sorted(answers, key=lambda r: r["bucket"])
    known = np.concatenate([unpack(r["seen"], np.uint64) for r in answers]).astype(np.float64)
    if without_tuning:
        known -= np.concatenate([unpack(r["tuned"], np.uint64) for r in answers])
    seen = known[at]
    first = np.cumsum(sizes) - sizes
    texts = seen[0][first[0] + sizes[0] - 1]  # END closes each training text, and START opens it
    likely, bucket = [], np.zeros(keys.shape[1], np.int64)
    for k in range(1, order):
        context = np.r_[0.0, seen[k - 1][:-1]]
        context[first] = texts
        likely.append(np.divide(seen[k], context, out=np.zeros_like(context), where=context > 0))
        bucket = np.where(context > 0, 64 * k + np.log2(np.maximum(context, 1)).astype(np.int64), bucket)
    return seen, likely, bucket, sizes


def _weights(cells: np.ndarray, often: np.ndarray, order: int, rounds: int = 60) -> dict[int, np.ndarray]:
    """Mixture weights (uniform first) for each context bucket, by expectation-maximisation.

    Each cell holds a bucket and, for each order, the estimate's ratio to the
    uniform one in eighths of a power of two, plus one; 0 for an estimate of zero.
    """
    ratio = [np.ones(len(cells))] + [np.where(c > 0, 2.0 ** ((c - 1024) / 8), 0) for c in cells.T[1:]]
    ratio = np.stack(ratio, axis=1)
    out = {}
    for b in np.unique(cells[:, 0]):
        own, n = ratio[cells[:, 0] == b], often[cells[:, 0] == b]
        weights = np.full(order + 1, 1 / (order + 1))
        for _ in range(rounds):
            share = own * weights
            share *= (n / share.sum(axis=1))[:, None]
            weights = (share.sum(axis=0) + 1) / (n.sum() + order + 1)  # one more of each: no weight becomes zero
        out[int(b)] = weights
    return out


def text_scores(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    held_out: str | None = None,
    tuning: str | None = None,
    order: int = 2,
) -> DataFrame:
    """(key, held_out, n_tokens, n_known, train_tokens, base_score, score) for each row of ``docs``.

    ``held_out`` and ``tuning`` are SQL conditions on the columns of ``docs``.
    The model learns from texts that are not held out; those of them for tuning
    set the mixture weights. By default remainders 0 and 1 of the key's CRC-32
    by ten. ``score`` is the log10 probability of the text with its end, and
    ``base_score`` that under single words with 0.1 added to each count.
    n_known counts tokens that occur in training texts, train_tokens all of
    these. ``order`` is the length of the longest n-grams, up to 4.

    Null and empty texts have one token, their end. Rows with a null key are
    scored but not learned from. Repeated rows count each time. An empty table
    gives an empty result; other columns are ignored.
    """
    part = f"crc32(cast(cast(`{key}` as string) as binary)) % 10"
    held = F.coalesce(F.expr(held_out or f"{part} = 0"), F.lit(True))
    tuned = F.coalesce(F.expr(tuning or f"{part} = 1"), F.lit(False)) & ~held
    blocks = written(_blocks(docs, key, text, (~held).alias("train"), tuned.alias("tuning"), order), "token-blocks")
    n_keys = blocks.agg(F.coalesce(F.sum("n_keys"), F.lit(0))).first()[0]
    answers = written(_counts(blocks, order, max(1, math.ceil(n_keys / BUCKET_KEYS))), "ngram-counts")
    total, distinct = answers.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_words")]).first()
    uniform = 1 / (distinct + 1)
    answers = answers.select("block", "bucket", "seen", "tuned")

    def tally(_, block: pa.Table, own: pa.Table) -> pa.Table:
        seen, likely, bucket, _ = _estimates(block.to_pylist()[0], own.to_pylist(), order, True)
        shares = [seen[0] / max(1.0, float(total)), *likely]
        cells = bucket
        for p in shares:
            with np.errstate(divide="ignore"):
                step = np.where(p > 0, np.clip(np.rint(8 * np.log2(p / uniform)) + 1024, 1, 2047), 0)
            cells = (cells << 11) | step.astype(np.int64)
        cells, often = np.unique(cells, return_counts=True)
        return pa.table({"cell": cells, "n": often})

    by_block = [F.col("block")]
    joined = blocks.where("tuning").groupBy(*by_block).cogroup(answers.join(blocks.where("tuning").select("block"), "block", "left_semi").groupBy(*by_block))
    cells = joined.applyInArrow(tally, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect()
    codes, often = (np.array([r[i] for r in cells], np.int64) for i in (0, 1))
    split = np.stack([codes >> (11 * order), *[(codes >> (11 * k)) & 2047 for k in reversed(range(order))]], axis=1)
    weights = _weights(split, often, order)
    even = np.full(order + 1, 1 / (order + 1))

    def score(_, block: pa.Table, own: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        seen, likely, bucket, sizes = _estimates(row, own.to_pylist(), order, False)
        names, at = np.unique(bucket, return_inverse=True)
        mixed = np.stack([weights.get(int(b), even) for b in names])[at]
        chance = mixed[:, 0] * uniform + mixed[:, 1] * seen[0] / max(1.0, float(total))
        for k, p in enumerate(likely):
            chance += mixed[:, k + 2] * p
        base = np.log10((seen[0] + 0.1) / (total + 0.1 * (distinct + 1)))
        first = np.cumsum(sizes) - sizes
        return pa.table(
            {
                "id": pa.array(row["ids"], pa.int64()),
                "held_out": ~np.frombuffer(row["train"], np.uint8).astype(bool),
                "n_tokens": sizes,
                "n_known": np.add.reduceat((seen[0] > 0).astype(np.int64), first),
                "base_score": np.add.reduceat(base, first),
                "score": np.add.reduceat(np.log10(chance), first),
            }
        )

    scored = blocks.groupBy(*by_block).cogroup(answers.drop("tuned").groupBy(*by_block)).applyInArrow(
        score, "id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return scored.select(
        F.col("id").alias(key), "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
