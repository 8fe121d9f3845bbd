"""Web pages, embeddings, sampled segmentations and the pipeline, on small made-up rows."""

import math
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sigmatrack.llm.embedding_links import near_vectors
from sigmatrack.llm.main_text import extract, main_text, trained, vectors
from sigmatrack.llm.page_blocks import PageMaker, blocks
from sigmatrack.llm.segmentations import Lattices, decoded, load_model, model_path, sample, segmentations

PAGE = """<html><head><title>No</title><script>var x = "<p>no</p>";</script></head><body><div id="page">
<div class="site-header"><a href=/>My Blog</a></div><div class="cookie-notice">We use cookies. <a href=x>Accept</a></div>
<div class="top-menu"><a href=1>Home</a> <a href=2>About</a></div>
<div class="post"><h2>How to grow  tomatoes</h2><p>They need <b>sun &amp; water</b>.<br>And care.<p>Short one.</p>
<ul><li>Water daily<li>Feed weekly</ul></div><!-- gone --><div class="footer">Copyright 2020 My Blog</div></div></body></html>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE, 0), (2, None, None, 0), (3, "u", "", 0), (None, "u", PAGE, 0), (1, "u", PAGE, 0), (4, "u", "<p", 0)]
    got = main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")).collect()
    article = "How to grow tomatoes\nThey need sun & water. And care.\nShort one.\nWater daily\nFeed weekly"
    assert [r.text for r in got[:5]] == [article, "", "", article, article]
    assert all(r.n_chars == len(r.text) for r in got) and len(got) == len(rows)
    assert [b.text for b in blocks("a<p>b<p>c<div>d<script><p>no")] == ["a", "b", "c", "d"]


@pytest.mark.parametrize(
    "page, texts",
    [
        ('<p>a<svg class="i"/>b</p><p>c</p>', ["ab", "c"]),
        ("<p>a</p><video src=x /><p>b</p><video>no</video><p>c</p>", ["a", "b", "c"]),
        ("<video-player><p>a</p></video-player><button-group>b</button-group><p>c", ["a", "b", "c"]),
        ("<p>a <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> b<math/></p><p>c", ["a x=2 b", "c"]),
        ("<p>a<svg><text>no</text></svg><BUTTON>no</BUTTON></p><canvas><p>b", ["a", "b"]),
    ],
)
def test_text_after_skipped_elements_stays(page, texts):
    assert [b.text for b in blocks(page)] == texts


@pytest.mark.parametrize(
    "comments",
    [
        '<section class="comments"><h3>Comments</h3>{}</section>',
        '<div id="comments"><h3>2 replies</h3>{}</div>',
        '<ol class="comment-list"><li>{}</li></ol>',
        '<div class="discussion">{}</div>',
        '<section class="reader-comments">{}</section>',
        '<aside class="replies">{}</aside>',
    ],
)
@pytest.mark.parametrize("article", ["<article>{}</article>", '<main><div class="post">{}</div></main>'])
def test_comments_inside_articles_go(article, comments):
    """The comments are made up."""
    said = ["I saw this too, great read.", "Not sure that is right. The bridge was open."]
    inner = "".join(f'<div class="comment"><b>Ann</b><p>{text}</p></div>' for text in said)
    prose = "The river rose two metres in one night and the bridge was closed. People waited on the bank until morning."
    story = f"<h1>River rises</h1><p>{prose}</p><h2>After</h2><ul><li>One thing</li><li>Another</li></ul><p>{prose}</p>"
    page = f"<html><body><nav><a href=/>Home</a></nav>{article.format(story + comments.format(inner))}<footer>Copyright</footer></body></html>"
    assert extract([page], trained()) == ["\n".join(["River rises", prose, "After", "One thing", "Another", prose])]


@pytest.mark.parametrize("unit", ["<div>x", "<button>x", "<a", "<table><p><td><div>x", "<ul><li>x<div>", "x</b></p></div>", "<!-- x", "<p title='"])
def test_time_grows_with_the_page(unit):
    def took(n):
        start = time.process_time()
        vectors(blocks(unit * n))
        return time.process_time() - start

    assert min(took(16_000) for _ in range(2)) < 4 * min(took(8_000) for _ in range(3)) + 0.2


def test_labeller_on_pages_that_it_has_not_seen():
    maker = PageMaker(seed=99)
    pages = [maker.page() for _ in range(150)]
    found = trained().label([vectors(b) for b, _ in pages])
    right = np.concatenate([own == (marks > 0) for own, (_, marks) in zip(found, pages)])
    assert right.mean() > 0.97


@pytest.mark.parametrize("chunk", [8192, 20])
def test_near_vectors(spark, chunk):
    rng = np.random.default_rng(5)
    heads = rng.normal(size=(8, 6))
    x = heads[rng.integers(0, 8, 200)] + rng.normal(size=(200, 6)) * 0.25
    x[10:20] = x[9]
    rows = [(i, f"l{i % 2}", v.tolist()) for i, v in enumerate(x)]
    rows += [(200, None, x[9].tolist()), (201, "l0", None), (202, "l0", [0.0] * 6), (203, "l1", [math.nan] * 6), (204, "l1", [1.0, None] * 3), (205, "l1", [1.0])]
    links = {i: set() for i, _, _ in rows}
    for i, a, v in rows[:200]:
        for j, b, w in rows[:200]:
            if i < j and a == b and np.dot(v, w) / math.sqrt(np.dot(v, v) * np.dot(w, w)) >= 0.93:
                links[i].add(j)
                links[j].add(i)
    group = {i: i for i in links}
    for _ in range(50):
        for i in links:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    got = near_vectors(spark.createDataFrame(rows, "vec_id bigint, label string, embedding array<double>"), chunk=chunk, centres=8)
    assert sorted(map(tuple, got.collect())) == [(i, len(links[i]), group[i]) for i in sorted(links)]


def test_samples_follow_the_lattice():
    model = load_model(model_path(None))
    lattices = Lattices(model, 1.0)
    text = model.normalize("a the")

    def every(at=0):
        if at == len(text):
            yield (), 0.0
        for end in range(at + 1, len(text) + 1):
            piece = model.piece_to_id(text[at:end])
            if model.id_to_piece(piece) == text[at:end]:
                yield from (((piece, *rest), log + lattices.weight[piece]) for rest, log in every(end))

    logs = dict(every())
    total = np.logaddexp.reduce(list(logs.values()))
    runs = 4000
    first = Counter()
    for found in sample(lattices, [text] * runs, np.arange(runs).astype(np.uint64), 3):
        ids = [tuple(lattices.edge[0, edges].tolist()) for edges, _, _ in found]
        assert len(set(ids)) == 3
        assert all(math.isclose(log, logs[i] - total, abs_tol=1e-9) for i, (_, log, _) in zip(ids, found))
        first[ids[0]] += 1
    for ids, log in logs.items():
        p = math.exp(log - total)
        assert abs(first[ids] / runs - p) < 5 * math.sqrt(p / runs) + 1e-3
    whole = sample(lattices, [text], np.array([1], np.uint64), len(logs) + 5)[0]  # all there are, each once
    assert {tuple(lattices.edge[0, e].tolist()) for e, _, _ in whole} == set(logs)


def test_segmentations_decode_to_the_text(spark):
    texts = ["Hello  wörld \n\tfoo", "", None, "   ", "a", "\U0001F600 𒀀 x", "word " * 5000, "y" * 3000]
    rows = [(i, t, 0, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0, 0), (None, "null key", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int, rank int")
    got = segmentations(docs, k=3, decode=True).withColumn("back", decoded(F.col("ids"))).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.doc_id, []).append(r)
        assert r.decoded == r.back == ("null key" if r.doc_id is None else texts[r.doc_id] or "")
        assert r.log_prob <= 1e-9 and r.log_inclusion <= 0
    assert len(by_key[1]) == len(by_key[2]) == 1 and len(by_key[6]) == 3
    assert by_key[0][:3] == by_key[0][3:]  # equal rows, equal samples
    again = segmentations(docs.repartition(3), k=3).where("doc_id = 6").drop("back").collect()
    assert [r.ids for r in again] == [r.ids for r in by_key[6]]


def test_pipeline_stages_decide(spark, tmp_path):
    import corpus_pipeline as pipeline

    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("abcdeiou"), 6)) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words, n))
    copy, leak = prose(80), prose(12)
    texts = [prose(40) + (" vexorude slurbane" * 2 if i % 4 == 0 else "") for i in range(400)]
    texts += [copy, copy, f"{prose(20)} {leak}", f"{prose(20)} password=abcdef99 end", None]  # an invented password
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    for name, table in {
        "documents": spark.createDataFrame([*rows, rows[401], rows[1]], schema),
        "labels": spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q", leak)], "item_id string, text string"),
    }.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append(sorted(r.doc_id for r in docs.collect()))
    clean = [i for i in range(400) if i % 4]
    assert kept[0] == sorted([*clean, 1, *range(400, 405), 401])
    assert kept[1] == [*clean, 400, 402, 403, 404]
    assert kept[2] == kept[3] == [*clean, 400, 403, 404]
    masked = docs.where("doc_id = 403").first()
    assert masked.text.endswith(" [secret] end") and masked.n_chars == len(masked.text)
    assert pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).select("doc_id").distinct().count() == len(kept[3])


def test_pipeline_stages_keep_columns_with_names_of_their_own(spark):
    import corpus_pipeline as pipeline

    rows = [(1, "token=abcdef99 end", 7, "b", 5), (2, None, 7, "b", 5), (None, "secret: abcdef99", 7, "b", 5)]  # invented secrets
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, out int, blob string, found int")
    got = pipeline.mask_secrets(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=repr) == [(1, "[secret] end", 7, "b", 5), (2, None, 7, "b", 5), (None, "[secret]", 7, "b", 5)]
    assert pipeline.mask_secrets(spark, docs.limit(0), "").isEmpty()
    kept = pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and kept.count() == 3
    assert pipeline.drop_near_duplicates(spark, docs.limit(0), "").isEmpty()
