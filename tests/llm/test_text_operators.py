"""Language identification, token counts and page texts on small tables
made up for these tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from boletim.llm import html, jobs, language, token_counts

ENGLISH = "The house by the river was old and the people there were kind to the children of the town."
GERMAN = "Das alte Haus am Fluss war schön und die Leute dort waren freundlich zu den Kindern der Stadt."


def test_mixture_of_two_languages(spark):
    docs = spark.createDataFrame([(1, ENGLISH, "en"), (2, GERMAN, "de"), (3, None, "en"), (4, "123", "de"), (5, GERMAN, None)], "doc_id long, text string, lang string")
    model = language.learn(docs)
    assert model.languages == ["de", "en"]
    shares, fits = language.mixture(model, " ".join([ENGLISH] * 3 + [GERMAN]))
    assert fits and list(shares) == ["en", "de"] and 0.65 < shares["en"] < 0.85
    assert list(language.mixture(model, GERMAN)[0]) == ["de"]
    assert not language.mixture(model, "Ωμέγα άλφα βήτα γάμμα δέλτα")[1]


def test_languages_of_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(1, ENGLISH, "en", "x"), (2, None, "en", "x"), (3, "", "en", "x"), (4, "42 !?", None, "x"), (4, "42 !?", None, "x"), (5, "a", None, "x"), (6, ENGLISH * 3000, None, None)]
    docs = spark.createDataFrame(rows, schema)
    got = language.identify(docs, language.learn(docs), keep=("doc_id", "score")).orderBy("doc_id").collect()
    assert [(r.doc_id, r.lang_pred) for r in got] == [(1, "en"), (2, "und"), (3, "und"), (4, "und"), (4, "und"), (5, "en"), (6, "en")]
    assert [r.score for r in got] == [1, 0, 0, 0, 0, 1, 1]
    empty = docs.limit(0)
    assert language.identify(empty, language.learn(empty)).count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.learn(empty)).collect()} == {"und"}


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_long_texts_in_parts_count_the_same(monkeypatch, size):
    def counts():
        return dict(zip(*map(list, language.gram_counts("x Æther, naïve  words\n und 12 mehr ß𝔘 ")), strict=True))

    whole = counts()
    monkeypatch.setattr(language, "CHUNK", size)
    assert counts() == whole


def test_held_out_language_accuracy(spark, data_dir):
    got = jobs.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang").where("lang is not null")
    assert got.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98


ODD_TEXTS = [
    None, "", " ", "a", " a", "a ", "a  b", "a b  c\n\nd ", "it's 12 o'clock,  don't\t\tgo", "x <|endoftext|> y<|endoftext|>z", "é à 漢字 かな x  y", "w " * 5000, "y" * 3000, "\x1c \x1f a\x85 b", "A. B, c!",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json"])
def test_counts_equal_the_library(spark, name, monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    direct = [len(e) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in ODD_TEXTS], add_special_tokens=False)]
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    assert token_counts.Counter(path).counts(ODD_TEXTS) == direct
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, n_tokens string")
    got = token_counts.count_tokens(docs, path, keep=("doc_id", "n_tokens"), limit=4).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == direct
    assert [r.n_bytes for r in got] == [len((t or "").encode()) for t in ODD_TEXTS]
    assert [r.over_limit for r in got] == [n > 4 for n in direct]


PAGE = """<html><body><header><h1>Site</h1><a href=x>home</a></header>
<div id="cookie-notice">We use cookies, please accept them, thanks</div>
<div class="layout"><div class="content"><h1>Title</h1><p>First part, long enough, with commas,
and more <i>text</i> to count.<div class="ad">Buy now, buy, buy</div><p>Second &amp; more<br>text
<ul><li>one<li><a href=y>two</a></ul><table><tr><td>x<td>y</table><form>Name: <input></form></div>
<div class="sidebar"><p>Other stories, here, there</p></div>
<section id="comments"><p>Great post, thanks, really, I think so too, more, more, more</p></section></div>
<script>var t = "</p>";</script><footer>&copy; me</footer>"""


def test_article_without_furniture():
    want = ["Title", "First part, long enough, with commas, and more text to count.", "Second & more text", "one", "two", "x", "y"]
    assert html.main_text(PAGE).split("\n\n") == want


@pytest.mark.parametrize(
    "around",
    [
        '<div class="layout with-sidebar"><article>{}</article><div class="sidebar"><p>Other stories</p></div></div>',
        '<main><div class="widget"><div>{}</div></div><div class="share"><p>Share this</p></div></main>',
        '<form action="/"><div class="menu"><p>All pages</p></div><table><tr><td>{}</table></form><div class="ad"><p>Buy now</p></div>',
    ],
)
def test_wrappers_named_like_furniture_keep_their_article(around):
    text = "The river rose over night, and by noon the lower town stood under water."
    assert html.main_text(f"<body>{around.format(f'<p>{text}</p><p>It fell again.</p>')}</body>").split("\n\n") == [text, "It fell again."]


def test_short_sections_beside_a_long_one_are_kept():
    long = "The river rose, and by noon, as feared, the lower town stood under water. " * 30
    page = f"""<body><ul><li><a href=a>Home</a><li><a href=b>News</a></ul><div><h1>Flood</h1><div><div><p>{long}</p></div></div>
    <div><h2>After</h2><div><p>It fell again.</p></div></div>Loose end.<p>By A. Writer</p></div><div><a href=c>Next</a></div></body>"""
    assert html.main_text(page).split("\n\n") == ["Flood", long.strip(), "After", "It fell again.", "Loose end.", "By A. Writer"]


@pytest.mark.parametrize(
    "tag",
    ["p data-x=it's", 'p title="a" "', "p it's", "p 'a' b=\"c>d\"", "p x=a=\"b", 'p title="the hidden valley"', "p alt='class=menu'", "p data-x = '>\"'", "p =", "p title=\"it's\"", "P/x", 'p title="x'],
)
def test_stray_quotation_marks_in_tags(tag):
    text = "Rain fell on the town, and the river rose until the old bridge was gone."
    page = f"<body><article><p>{text}</p><{tag}>It fell again, <a {tag[1:]}>they said</a>.</p><p>Later it stopped.</p></article></body>"
    if tag.endswith('="x'):  # an open quotation mark runs to the next one
        page = f"<body><article><p>{text}</p><p>It fell again, they said.</p><{tag}>Later it stopped.</p></article></body>"
    assert html.main_text(page).split("\n\n") == [text, "It fell again, they said.", "Later it stopped."]


def test_page_cut_off_inside_a_tag():
    assert html.main_text('<p>It rained, 1 < 2 &amp; 3 <3.</p><p>Then <a href="x" class="') == "It rained, 1 < 2 & 3 <3.\n\nThen"
    assert html.main_text("<p>a</p>" + "<a x='" * 200_000) == "a"


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>"), (4, "u", "plain <b>text</b> 1 < 2"), (5, "u", "<!-- x"), (5, "u", "<!-- x"), (6, "u", "<div>" * 3000 + "deep"), (7, "u", "<p>" + "word, " * 50_000)]
    got = html.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.text for r in got] == ["", "", "", "plain text 1 < 2", "", "", "deep", ("word, " * 50_000).strip()]
    assert [r.n_chars for r in got] == [len(r.text) for r in got]


def test_marked_articles_are_returned_whole(spark, data_dir):
    for row in jobs.page_texts(spark, f"{data_dir}/sf0.001").join(spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").select("page_id", "html"), "page_id").collect():
        article = row.html.partition("<article>")[2].partition("</article>")[0]
        assert row.text.replace("\n\n", " ").split() == html.main_text(f"<div>{article}</div>").split()
        assert row.text.split("\n\n")[0] in html.unescape(row.html)
