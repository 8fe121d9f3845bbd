"""Text operators against brute force, on small made-up rows that include odd ones."""

import hashlib
import itertools
import math
import os
import pickle
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sigmatrack.llm import queries
from sigmatrack.llm.common import written
from sigmatrack.llm.decontaminate import contamination
from sigmatrack.llm.language_model import text_scores
from sigmatrack.llm.license_scan import licences
from sigmatrack.llm.secret_scan import RULES, Rule, find_secrets
from sigmatrack.llm.simhash import near_duplicates
from sigmatrack.llm.token_counts import count_tokens, load_encoding, token_counts
from sigmatrack.llm.toxicity import Neighbours, fit, toxicity

rng = np.random.default_rng(3)
WORDS = ["".join(rng.choice(list("abcdeiou"), rng.integers(2, 7))) for _ in range(400)]
prose = lambda n: " ".join(rng.choice(WORDS, n))
LEAK = "Seven quiet foxes carried twelve red lanterns over the frozen river bank"
BASE = prose(300)
# The credentials are invented for this test.
TEXTS = [
    None, "", " \n\t", "one", "two words", BASE, BASE, BASE.upper(), f"{BASE} end", prose(50), "x" * 70_000,
    f"{prose(9)} {LEAK.lower()} {prose(5)}, {LEAK.split(maxsplit=1)[1]}", "Tiny ITEM; here", "ünïcode WÖRD ﬁ 梦 😀 \x0b tail",
    'password = "hunter22x" api-key: no; API_KEY:abcdef123 ' + "AKIA" + "Q" * 17 + " " + "0a" * 15, "secret=abc token: abc.def=12/3", prose(4000),
]
ROWS = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "one"), (None, "one")]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beside key and text have names that operators use inside."""
    rows = [(i, t, 1, "a", 2.0, "b", [3]) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id int, row string, score double, blob string, found array<int>")


def by_text(df, docs, *columns):
    return sorted(df.select("doc_id", *columns).collect(), key=repr)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def simhash(text):
    words = re.findall("[^\x20\x09-\x0d]+", lower(text))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs):
    got = near_duplicates(docs).collect()
    prints = {i: simhash(t) for i, t in ROWS if i is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.product(prints, prints):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert len(got) == len(ROWS)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None
        else:
            assert (r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], group[r.doc_id])
    assert group[6] == 5 and group[7] == 5


def test_contamination(spark, docs):
    items = [("a", LEAK), ("b", "tiny item"), ("c", None), ("d", ""), ("a", LEAK), ("e", prose(30))]
    bench = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id string, text string, prefix int")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    windows = {(i, tuple(w[s : s + 10])) for i, t in items if (w := split(t)) for s in range(max(1, len(w) - 9))}
    want = []
    for key, text in ROWS:
        words, hit, found = split(text), set(), set()
        for item, own in windows:
            for s in range(len(words) - len(own) + 1):
                if tuple(words[s : s + len(own)]) == own:
                    hit |= set(range(s, s + len(own)))
                    found.add(item)
        want.append((key, len(words), len(hit), sorted(found)))
    got = [tuple(r) for r in contamination(docs, bench).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(w[2] for w in want) > 20
    assert contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def base_spans(text):
    for place, (kind, pattern, group, least) in enumerate([
        ("assign", r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]):
        for m in re.finditer(pattern, text or ""):
            if len(m[group]) >= least:
                yield m.start(), place, m.end(), kind


def test_secrets_and_ledger(docs):
    found, ledger = find_secrets(docs)
    got = sorted(((r.doc_id, [(s.start, s.place, s.end, s.rule.split(":")[0]) for s in r.found]) for r in found.collect()), key=repr)
    assert got == sorted(((i, sorted(base_spans(t))) for i, t in ROWS), key=repr)
    assert sum(len(s) for _, s in got) >= 5
    assert ledger.count() == len({t or "" for _, t in ROWS})
    again, new = find_secrets(docs, ledger)
    assert new.isEmpty() and sorted(again.collect(), key=repr) == sorted(found.collect(), key=repr)
    changed = tuple(Rule(r.kind, 2, lambda text: iter(())) if r.kind == "hex" else r for r in RULES)
    fewer, new = find_secrets(docs, ledger, rules=changed)
    assert {tuple(r.rules) for r in new.collect()} == {("hex:2",)}
    assert not any(s.rule.startswith("hex") for r in fewer.collect() for s in r.found)


def test_token_counts(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted(((i, len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in ROWS), key=repr)
    for chunk in (65_536, 200):  # small chunks splice often and have to widen
        got = token_counts(docs, chunk=chunk, overlap=20).select("doc_id", "n_bytes", "n_tokens").collect()
        assert sorted(map(tuple, got), key=repr) == want


def test_text_scores(docs):
    got = {r.doc_id: r for r in text_scores(docs, held_out="doc_id % 4 = 1", tuning="doc_id % 4 = 2").collect() if r.doc_id is not None}
    tokens = lambda t: [*re.findall("[^\x20\x09-\x0d]+", lower(t)), None]
    seen = Counter(w for i, t in ROWS if i is not None and i % 4 != 1 for w in tokens(t))
    total, size = sum(seen.values()), len(seen)
    for i, t in ROWS[:-1]:
        own = tokens(t)
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (size + 1))) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
    assert got[7].held_out is False and got[5].score > got[5].base_score


def test_toxicity_learns_on_some_texts_and_tells_others(spark):
    foul = ["vexorude", "slurbane", "hatemong"]  # stand for insults
    rows = [(i, prose(30) + (" " + " ".join(rng.choice(foul, 3)) if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = fit(table.drop("toxic"), table.drop("text").where("doc_id < 400"))
    scored = toxicity(table, model).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 3 == 0) for r in scored if r.doc_id >= 400)
    odd = toxicity(spark.createDataFrame(ROWS, "doc_id bigint, text string"), model).collect()
    assert len(odd) == len(ROWS) and all(0 <= r.score <= 1 for r in odd)
    empty = fit(table.drop("toxic"), table.drop("text").limit(0))
    assert toxicity(table, empty).agg({"score": "max"}).first()[0] == 0


def test_toxicity_index_holds_only_the_terms_that_examples_have():
    rng = np.random.default_rng(5)
    n, terms, k = 5_000, 1_000, 25
    dense, vectors = np.zeros((n, terms)), []
    for row in dense:
        at = np.sort(rng.choice(terms, 4, replace=False))
        w = rng.random(4) + 0.1
        row[at] = w / np.linalg.norm(w)
        vectors.append((at, row[at]))
    ones = np.ones(n, np.int64)
    index = Neighbours({}, np.ones(terms), vectors, ones, ones.copy(), np.arange(n), k)
    assert len(pickle.dumps(index)) < 3_000_000  # 40 MB if every example had a weight for every term
    for i in range(0, n, 500):
        found, cosines = index.nearest(*vectors[i])
        assert found[0] == i and len(found) >= k
        assert np.allclose(cosines[:k], np.sort(dense @ dense[i])[::-1][:k])


def test_written_tables_send_few_rows_at_a_time_to_python(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    found = written(spark.range(0, 4_500, 1, 1).mapInArrow(sizes, "n bigint"), "batch-sizes")
    assert sorted(r["n"] for r in found.collect()) == [500, 1000, 1000, 1000, 1000]
    assert spark.conf.get(setting) == before


def test_licences_are_stated_or_inherited(spark):
    mit = "Released under the MIT License."
    rows = [
        ("a/LICENSE", mit), ("a/b/code.py", prose(20)), ("a/b/own.py", f"Licensed under CC BY 4.0.\n{prose(20)}"),
        ("c/code.py", prose(9)), ("c/null.py", None), (None, mit), ("a/b/code.py", prose(20)), ("ab/code.py", ""), (None, mit),
    ]
    rows += [(f"a/d/{i}.py", prose(3)) for i in range(200)]  # one directory with most of the files
    got = licences(spark.createDataFrame(rows, "path string, text string")).collect()
    want = {"a/LICENSE": "MIT", "a/b/code.py": "MIT", "a/b/own.py": "CC-BY-4.0", "c/code.py": None, "c/null.py": None, None: "MIT", "ab/code.py": None}
    want |= {f"a/d/{i}.py": "MIT" for i in range(200)}
    assert len(got) == len(rows) and all(r.licence == want[r.path] for r in got)


def test_licences_are_found_among_other_words(spark):
    mit = """MIT License

    Copyright (c) 2024 Jane Doe

    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the Software."""
    cases = [
        (f"{prose(20)}\nAll rights reserved.", "Proprietary"),
        ("Copyright 2024 Jane Doe. Released under the MIT License.", "MIT"),
        (f"# Copyright 2024 {prose(12)}. Licensed under the Apache License 2.0 {prose(30)}", "Apache-2.0"),
        ("(c) 2020 Jane Doe. All rights reserved. Released under the MIT License.", "MIT"),
        (mit, "MIT"),
        ("GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\nThis version incorporates the GNU General Public License", "LGPL-3.0"),
        ("Some rights reserved.", None),
        ("It may be released under this License.", None),
    ]
    rows = [(f"{i}/file", text) for i, (text, _) in enumerate(cases)] + [(f"x/{i}", prose(40)) for i in range(300)]
    got = {r.path: r.licence for r in licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert [got[f"{i}/file"] for i in range(len(cases))] == [licence for _, licence in cases]
    assert all(got[f"x/{i}"] is None for i in range(300))


def test_documents_inherit_from_a_licence_text_beside_them(spark, tmp_path):
    # Made up for this test, as are the names in it.
    mit = """The MIT License (MIT)\n\nCopyright (c) 2024 Jane Doe\n
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
    files (the "Software"), to deal in the Software without restriction, including the rights to use, copy and sell it.
    IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM ARISING FROM THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.\n"""
    gpl = f"GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n{prose(900)}"
    short, cc = "Released under the MIT License.", "Licensed under CC BY 4.0."
    rows = [
        # source, language, text, licence, document that states it
        ("full", "en", mit, "MIT", 0), ("full", "en", prose(30), "MIT", 0), ("full", "en", f"{prose(30)}\n{cc}", "CC-BY-4.0", 2),
        ("full", "en", None, "MIT", 0), ("full", "de", prose(30), None, None),
        ("long", None, gpl, "GPL-3.0", 5), ("long", "fr", prose(30), "GPL-3.0", 5), ("longer", "fr", prose(30), None, None),
        ("short", "en", f"Copyright 2024 Jane Doe\n{short}", "MIT", 8), ("short", "en", prose(5), "MIT", 8),
        ("clash", "en", short, "MIT", 10), ("clash", "en", cc, "CC-BY-4.0", 11), ("clash", "en", prose(30), None, None),
        ("code", "en", f"{mit}\n{prose(30)}", "MIT", 13), ("code", "en", f"{prose(3)}\n{short}", "MIT", 14), ("code", "en", prose(30), None, None),
        ("kept", "en", "All rights reserved.", "Proprietary", 16), ("kept", "en", prose(30), None, None),
        (None, "en", short, "MIT", 18), (None, "en", prose(30), None, None), ("", None, short, "MIT", 20), (None, None, prose(30), None, None),
    ]
    docs = [(i, text, lang, source) for i, (source, lang, text, *_) in enumerate(rows)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in queries.licence_job(spark, str(tmp_path)).collect()}
    path = ["/".join([*(p for p in (source, lang) if p is not None), str(i)]) for i, (source, lang, *_) in enumerate(rows)]
    assert len(got) == len(rows)
    for i, (*_, licence, origin) in enumerate(rows):
        assert (got[i].path, got[i].licence, got[i].origin) == (path[i], licence, None if origin is None else path[origin])


def test_empty_table_gives_empty_results(docs):
    none = docs.limit(0)
    for found in (near_duplicates(none), find_secrets(none)[0], token_counts(none), text_scores(none), contamination(none, none, item="doc_id")):
        assert found.isEmpty()


def test_digest_of_spans(spark, tmp_path):
    spark.createDataFrame(ROWS[:-2], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in queries.secret_job(spark, str(tmp_path)).collect():
        spans = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(base_spans(TEXTS[r.doc_id])))
        assert (r.spans, r.base_sha256) == (spans, hashlib.sha256(spans.encode()).hexdigest())


def test_secret_job_scans_only_what_its_ledger_lacks(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    rows = ROWS[:-2]
    for part, n in (("some", 15), ("all", len(rows)), ("all", len(rows))):
        folder = str(tmp_path / part)
        spark.createDataFrame(rows[:n], "doc_id bigint, text string").write.mode("overwrite").parquet(f"{folder}/documents.parquet")
        got = queries.secret_job(spark, folder, ledger)
        assert sorted(got.collect()) == sorted(queries.secret_job(spark, folder).collect())
        assert spark.read.parquet(ledger).count() == len({t or "" for _, t in rows[:n]})


@pytest.mark.parametrize("run", [" ", "\n", "a", " \u3000"])
def test_tokens_of_very_long_runs(run):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, own = Tokenizer.from_file(path), load_encoding(path)
    long = run * (2_000_000 if len(run) == 1 else 12_345)
    for text in (f"one{long}two  three", run * 12_345, f"one {run * 12_345}\n{run * 12_345}.\n"):
        assert count_tokens(own, text) == len(whole.encode(text, add_special_tokens=False).ids)
