"""Page texts, nearest vectors, and the whole corpus pipeline on a small folder."""

import time

import numpy as np

import corpus_pipeline
from cabsight.llm import html_text, nearest

FOOTER = "all rights reserved by the people who wrote this page and its many friends"


def _page(body):
    return f"<html><head><title>t</title><script>var a='</p>';</script></head><body>{body}<p>{FOOTER}</p></body></html>"


def test_main_text_of_a_host(spark):
    pages = [
        (1, "http://a.example/1", _page("<nav>Menu</nav><article><h1>Cabs &amp; co</h1><p>One <b>b</b>ig\n cab<br>left."
                                        "<form>Send</form></article><div class='ad'>Buy</div>")),
        (2, "http://a.example/2", _page("<div>A page without an article.</div><div id=comments><p>First!</div>")),
        (3, None, None), (4, "http://b.example/", ""), (4, "http://b.example/", ""),
    ]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = sorted((r.page_id, r.main_text) for r in html_text.extract(table).collect())
    assert [r for r in rows if r[0] != 1] == [(2, "A page without an article."), (3, ""), (4, ""), (4, "")]
    assert rows[0] == (1, "Cabs & co One big cab left.")
    assert html_text.extract(table.limit(0)).count() == 0


def _texts(spark, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    return {r.page_id: r.main_text for r in html_text.extract(table).collect()}


def test_text_that_two_pages_of_a_large_host_share(spark):
    notice = lambda i: " ".join(f"notice{i}word{j}" for j in range(8))
    pages = [(i, f"http://a.example/{i}", f"<p>Own {i}</p><p>{notice(i % 600)}</p>") for i in range(1200)]
    pages.append((1200, "http://b.example/", f"<p>{notice(0)}</p>"))
    assert _texts(spark, pages) == {i: f"Own {i}" for i in range(1200)} | {1200: notice(0)}


def test_copies_of_a_page_keep_their_text(spark):
    story = "A story without an article element that is told under two addresses of one host."
    page = f"<div>{story}</div><p>{FOOTER}</p>"
    pages = [(1, "http://a.example/1", page), (2, "http://a.example/1", page),
             (3, "http://a.example/2", f"<nav>Two</nav>{page}"), (4, "http://b.example/", page)]
    assert _texts(spark, pages) == dict.fromkeys(range(1, 5), f"{story} {FOOTER}")
    other = (5, "http://a.example/3", f"<p>Other</p><p>{FOOTER}</p>")
    assert _texts(spark, [*pages, other]) == {1: story, 2: story, 3: story, 4: f"{story} {FOOTER}", 5: "Other"}


def test_wrappers_of_the_main_text_are_no_asides():
    def kept(html):
        return [b.text for b in html_text.blocks_of(html) if not b.aside]

    comments = "<section id='comments'><article>A comment longer than the story</article></section>"
    beside = "<div class='sidebar'>Side</div><nav>Menu</nav>"
    for tag in ("div class='layout has-sidebar'", "form", "div class='no-comments'"):
        for main in ("article", "main"):
            end = tag.split()[0]
            assert kept(f"<{tag}>{beside}<{main}>Story</{main}>{comments}</{end}>") == ["Story"]
            assert kept(f"<main><{tag}><article>Story{comments}</article></{end}></main>") == ["Story"]
    assert kept(f"<p>Story</p>{comments}") == ["Story"]


def test_nearest_vectors_against_brute_force(spark):
    random = np.random.default_rng(7)
    data = random.normal(size=(400, 16)).astype(np.float32)
    data[7] = data[3]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest.nearest(table, table.where("vec_id % 20 = 3 or vec_id > 899")).toPandas()
    unit = data.astype(np.float64) / np.linalg.norm(data.astype(np.float64), axis=1)[:, None]
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        own = own.sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own.score, scores[own.vec_id], atol=1e-12)
        hits += len(set(own.vec_id) & set(np.argsort(-scores)[:5]))
    assert found.query_id.nunique() == 20 and hits >= 0.9 * 100
    assert found[(found.query_id == 3) & (found["rank"] == 1)].vec_id.item() == 7
    few = nearest.nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]


def test_pipeline_packs_the_documents_it_keeps(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf0001).toPandas()
    kept = set(pieces.doc_id)
    assert kept < {r.doc_id for r in documents.select("doc_id").collect()}
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
    assert (pieces.ids.map(len) == 4 * pieces.length).all()
    toxic = {r.doc_id for r in spark.read.parquet(f"{sf0001}/labels.parquet").where("toxic = 1").collect()}
    assert not kept & toxic


def test_broken_and_named_markup():
    def text(html):
        return " ".join(b.text for b in html_text.blocks_of(html) if not b.aside)

    start = time.process_time()
    for broken in ("<a ", "<!", "<a =\"x' ", "<button>"):
        text("<p>before</p>" + broken * (1_000_000 // len(broken)))
    assert time.process_time() - start < 20
    assert text("<p>one</p><div><button>press</div><p>two</p>") == "one two"
    assert text("<p>one <button class=x>press</button> two</p><p class='advert'>buy</p><p class=lead>three</p>") == "one two three"
    assert text("""<p title="a > b" data-x='<i>'>kept</p> 1 < 2""") == "kept 1 < 2"


def test_names_of_content_inside_an_article():
    def text(html):
        return " ".join(b.text for b in html_text.blocks_of(f"<article>{html}</article>") if not b.aside)

    for name in ("related-work", "menu-of-the-day", "share_prices", "notice-to-mariners"):
        assert text(f"<section id='{name}'>kept</section><p class={name}>too</p>") == "kept too"
    for name in ("related", "related-posts", "share-buttons", "ad-slot-3", "newsletter-signup", "lead cookie-notice"):
        assert text(f"<div class='{name}'>gone</div><p>kept</p>") == "kept"
    assert text("<p>one <span class='ad'>buy <span>now</span></span> two<p>three <b class=advert>buy<p>four") == (
        "one two three four")
    assert text("<p>see <span class='comment'># code</span>") == "see # code"
