"""Secrets in versioned texts, found through a ledger of scanned blobs.

Every version of every path is addressed by the hash of its content. A ledger
table holds which blob was scanned under which version of which rule, with the
findings. A run scans only pairs that the ledger lacks, appends them, and joins
the findings back to all paths that hold the blob. A text that thousands of
paths share is thus moved and scanned once, and a changed rule rescans only
itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigmatrack.llm.common import text_rows, written


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise ``version`` with every change, so that old blobs are scanned again."""

    kind: str
    version: int
    find: Callable[[str], Iterator[tuple[int, int]]]


_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ )?PRIVATE KEY-----")
_WEB_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")


def _assigned(text: str) -> Iterator[tuple[int, int]]:
    low = text.lower()
    if any(word in low for word in _ASSIGN_WORDS):
        yield from (m.span() for m in _ASSIGN.finditer(text) if len(m[1]) >= 6)


def _access_keys(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _ACCESS.finditer(text) if len(m[0]) >= 20)


def _spans(pattern: re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text))


#: In the order in which findings at one place are listed.
RULES = (
    Rule("assign", 1, _assigned),
    Rule("access", 1, _access_keys),
    Rule("hex", 1, _spans(_HEX)),
    Rule("private_key", 1, _spans(_PRIVATE_KEY)),
    Rule("web_token", 1, _spans(_WEB_TOKEN)),
)
#: One row for each scan of a blob: the rules applied, as kind:version, and what each found in it.
#: Spans count code points, end exclusive; ``place`` is the rule's place in the rule list.
LEDGER = "blob string, rules array<string>, found array<struct<start: int, place: int, end: int, rule: string>>"


def addressed(versions: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, blob): the SHA-256 of each text; a null text is the empty one."""
    return versions.select(key, F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("blob"))


def scan_unseen(
    versions: DataFrame,
    blobs: DataFrame,
    ledger: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Ledger rows for every blob and rule version that ``ledger`` lacks.

    ``blobs`` is what ``addressed`` gives for ``versions``.
    """
    current = F.array(*[F.lit(f"{r.kind}:{r.version}") for r in rules])
    todo = blobs.groupBy("blob").agg(F.min(key).alias("holder"))
    if ledger is None:
        todo = todo.withColumn("rules", current)
    else:
        known = ledger.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("known"))
        todo = todo.join(known, "blob", "left").select(
            "blob", "holder", F.array_except(current, F.coalesce("known", F.array().cast("array<string>"))).alias("rules")
        )
        todo = todo.where(F.size("rules") > 0)
    # One holder brings the text. The small side builds the hash table, so texts are moved once and never sorted.
    todo = todo.select(F.col("blob").alias("wanted"), "holder", "rules").hint("shuffle_hash")
    texts = versions.select(key, F.coalesce(F.col(text), F.lit("")).alias("content")).withColumn(
        "blob", F.sha2("content", 256)
    )
    texts = texts.join(todo, F.col("holder").eqNullSafe(F.col(key)) & (F.col("wanted") == F.col("blob")))

    def run(batches):
        places = {f"{r.kind}:{r.version}": (i, r) for i, r in enumerate(rules)}
        for batch in batches:
            wanted = iter(batch.column(2).to_pylist())
            for blobs, texts in text_rows([batch.select([0, 1])]):
                applied = [next(wanted) for _ in blobs]
                found = [
                    [
                        {"start": start, "place": place, "end": end, "rule": f"{rule.kind}:{rule.version}"}
                        for place, rule in (places[name] for name in names)
                        for start, end in rule.find(content)
                    ]
                    for content, names in zip(texts, applied)
                ]
                rows = {"blob": blobs, "rules": applied, "found": found}
                yield pa.RecordBatch.from_pydict(rows, schema=_ARROW)

    return texts.select("blob", "content", "rules").mapInArrow(run, LEDGER).dropDuplicates(["blob"])


_SPAN = pa.struct([("start", pa.int32()), ("place", pa.int32()), ("end", pa.int32()), ("rule", pa.string())])
_ARROW = pa.schema([("blob", pa.string()), ("rules", pa.list_(pa.string())), ("found", pa.list_(_SPAN))])


def find_secrets(
    versions: DataFrame,
    ledger: DataFrame | None = None,
    key: str = "doc_id",
    text: str = "text",
    rules: tuple[Rule, ...] = RULES,
) -> tuple[DataFrame, DataFrame]:
    """(findings, new ledger rows) for a table of versions, a row for each path and version.

    Findings are (blob, key, found): one row for each input row, ``found``
    ordered by start, then by the rule's place in the list. Keep the new ledger
    rows by appending them to the ledger for the next run to pass in. Null texts
    count as empty. Repeated rows and null keys stay. An empty table gives empty
    results; other columns are ignored.
    """
    blobs = written(addressed(versions, key, text), "blobs")
    new = written(scan_unseen(versions, blobs, ledger, key, text, rules), "ledger")
    if ledger is None:
        scans = new
    else:  # a blob has a row for each run that scanned it; findings of replaced rule versions stay behind
        current = F.array(*[F.lit(f"{r.kind}:{r.version}") for r in rules])
        scans = ledger.unionByName(new).groupBy("blob").agg(F.flatten(F.collect_list("found")).alias("found"))
        scans = scans.select("blob", F.filter("found", lambda x: F.array_contains(current, x["rule"])).alias("found"))
    return blobs.join(scans.select("blob", F.array_sort("found").alias("found")), "blob", "left"), new


def find_with_ledger(versions: DataFrame, folder: str | None) -> DataFrame:
    """Findings of ``find_secrets``; the Parquet ledger in ``folder`` is read if present, and gets the new rows.

    Without a folder every blob is scanned.
    """
    if folder is None:
        return find_secrets(versions)[0]
    spark = versions.sparkSession
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    there = root.getFileSystem(spark._jsc.hadoopConfiguration()).exists(root)
    found, new = find_secrets(versions, spark.read.schema(LEDGER).parquet(folder) if there else None)
    new.write.mode("append").parquet(folder)
    return found
