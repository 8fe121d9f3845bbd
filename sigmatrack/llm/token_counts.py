"""Token counts of whole texts under a byte-level BPE vocabulary, huge texts in overlapping chunks.

A text above the chunk size is encoded in chunks that overlap. Two
neighbouring encodings are spliced at a boundary that both have and that the
splitter forces whatever stands around it. From there on both encodings are
the same, so the splice gives the tokens of the whole text. If an overlap holds
no such boundary, it is widened until one turns up or the text ends.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatrack.llm.common import text_rows

#: The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: One space between characters that are not white space: the splitter always cuts before it.
_FORCED = re.compile(r"(?<=\S) (?=\S)")
#: White space that is too long for the split pattern's look-ahead. The pattern's white space is Unicode's, not Python's.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@functools.lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a ``tokenizers`` JSON file (byte-level BPE) as an encoder with offsets."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # The file writes bytes that do not print as characters from code point 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(byte_of[c] for c in piece): i for piece, i in vocab.items() if piece not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Tokens of ``text``. Very long white space is one piece, but for its last character if more text follows."""
    tokens, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        tokens += encoding.encode(text[at : run.start()], allowed_special="all")
        tokens += encoding._encode_single_piece(text[run.start() : end])
        at = end
    return tokens + encoding.encode(text[at:], allowed_special="all")


def _starts(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Where each token of ``text`` starts, in UTF-8 bytes, and where the last one ends."""
    tokens = encode(encoding, text)
    return np.cumsum([0, *map(len, encoding.decode_tokens_bytes(tokens))])


def count_tokens(encoding: tiktoken.Encoding, text: str, chunk: int = 65_536, overlap: int = 256) -> int:
    """Tokens of ``text``; ``chunk`` and ``overlap`` are in characters and change memory, not the count."""
    if len(text) <= chunk:
        return len(encode(encoding, text))
    total, start, end = 0, 0, chunk
    own = _starts(encoding, text[start:end])
    while end < len(text):
        width, splice = overlap, None
        while not splice:
            begin = max(start, end - width)
            stop = min(len(text), begin + max(chunk, 2 * width))
            following = _starts(encoding, text[begin:stop])
            splice = _splice(text, start, begin, end, own, following)
            if begin == start:
                break
            width *= 2
        if splice:
            taken, skipped, start = splice
            total += taken
            own = following[skipped:] - following[skipped]
        else:  # the second encoding starts where the first does and reaches further
            own = following
        end = stop
    return total + len(own) - 1


def _splice(text, start, begin, end, own, following) -> tuple[int, int, int] | None:
    """At the last forced boundary that both encodings have: the tokens of each before it, and its place.

    ``own`` covers text[start:end] and ``following`` starts at text[begin].
    """
    before = len(text[start:begin].encode())
    for found in reversed(list(_FORCED.finditer(text, begin + 1, end - 1))):
        at = len(text[begin : found.start()].encode())
        i, j = np.searchsorted(own, before + at), np.searchsorted(following, at)
        if own[i] == before + at and following[j] == at:
            return int(i), int(j), found.start()
    return None


def token_counts(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
    limit: int = 1024,
    chunk: int = 65_536,
    overlap: int = 256,
) -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) for each row of ``docs``.

    ``tokenizer`` names a byte-level BPE file that every executor can read; the
    default is byte_bpe_50k.json in the folder TOKENIZER_DIR. Special strings in
    a text become special tokens. Null and empty texts have no tokens. Repeated
    rows and null keys stay; other columns are ignored.
    """

    def run(batches):
        encoding = load_encoding(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for keys, texts in text_rows(batches):
            counts = [count_tokens(encoding, t, chunk, overlap) for t in texts]
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                names=[key, "n_bytes", "n_tokens"],
            )

    counted = docs.select(F.col(key).cast("bigint"), text).mapInArrow(
        run, f"`{key}` bigint, n_bytes bigint, n_tokens bigint"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
