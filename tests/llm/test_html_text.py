import html
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import html_text as h, jobs

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/x">menu</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><{open}><h1>Title &amp; more</h1><p><b>First   line<br>goes on<p>Second &lt;b&gt; line</p>
<div class="ad">Buy</div><aside>side</aside><form><p>mail</p></form><ul><li>item</ul><section id="comments"><p>nice!</p></section></{close}>
<div class="sidebar"><p>{long}</p></div><footer>&copy; site</footer>"""
WANT = "Title & more\nFirst line goes on\nSecond <b> line\nitem"


@pytest.mark.parametrize("element", ["article", "main", "div class='text'"])
def test_article_without_what_surrounds_it(element):
    page = PAGE.format(open=element, close=element.split()[0], long="much text " * 50)
    assert h.article_text(page, "") == WANT


@pytest.mark.parametrize("inner", ["<p>intro</p><ul><li>{0}</li><li>{0}</li></ul>", "<p>intro</p><blockquote><p>{0}</p></blockquote><table><tr><td>{0}</table>",
                                   "<div class=intro><p>{0}</p></div><div class=body><p>{0}</p><p>{0}</p></div>"])
def test_article_keeps_all_its_parts(inner):
    long = "long text " * 40
    page = f"<body><nav>menu</nav><div class=text>{inner.format(long)}</div></body>"
    assert h.article_text(page, "").split("\n") == [x for x in re.sub("<[^>]*>", "\n", inner.format(long.strip())).split("\n") if x]


@pytest.mark.parametrize("opening", ["<body class='single right-sidebar'><article>", "<body><article class='post has-comments header'>",
                                     "<body class=menu><div class='content-sidebar'>", "<body><article class='!mt-0 w-1/!2'>", "<html class=nav><main id=search>"])
def test_layout_names_hide_no_article(opening):
    page = opening + "<p>the text</p><div class='post-comments'>nice!</div><div id=site-footer_2>end</div><div class=sidebar>side</div>"
    assert h.article_text(page, "") == "the text"


def test_a_page_within_a_form_keeps_its_text():
    page = "<body><form id=aspnetForm><div class=menu>menu</div><div class=content><p>{}</p><form><p>your mail</p></form></div></form></body>"
    assert h.article_text(page.format("the text " * 30), "") == ("the text " * 30).strip()


@pytest.mark.parametrize("extra", ["<p class='cookie-notice'>We use cookies</p>", "<ul><li class=advert>Buy</li></ul>", "<div class='feedback'><p>Nice!</p></div>",
                                   "<form><p>your mail</p></form>"])
def test_blocks_that_are_named_otherwise_are_left_out(extra):
    page = f"<body><article><header class=entry-header><h1>Title</h1></header><p>{'the text ' * 20}</p>{extra}</article><header><p>Site</p></header></body>"
    assert h.article_text(page, "") == "Title\n" + ("the text " * 20).strip()


@pytest.mark.parametrize("name", ["a-" * 20_000, "1" * 50_000 + "x", "ad-" * 20_000 + "x", "post-" * 20_000])
def test_long_names_take_no_time(name):
    assert not h.OTHER_NAMES.fullmatch(name)


def test_alignment_makes_missing_slots_optional():
    a = [["b:p+", 10, 1], ["b:ul", 5, 1]]
    b = [["b:h1", 3, 1], ["b:p", 7, 1]]
    assert h.align(a, b) == [["b:h1", 3, 1], ["b:p+", 17, 2], ["b:ul", 5, 1]]


def test_short_article_is_found_by_its_host(spark):
    page = "<html><body><div class=box>{}</div><div class=text><p>{}</p></div></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format("note " * 9, "word " * 99)) for i in range(9)]
    rows += [(20, "http://A.example/x", page.format("note " * 9, "tiny")), (21, "http://b.example/", None), (22, None, ""), (23, None, "just text"),
             (24, "http://a.example/y", "<" * 50_000), (24, "http://a.example/y", "<p>" + "x <b " * 20_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit(1)).withColumn("text", F.lit(1))
    got = {r.page_id: r.main_text for r in h.main_texts(pages).collect()}
    assert (got[20], got[21], got[22], got[23]) == ("tiny", "", "", "just text")
    assert h.main_texts(pages.limit(0)).count() == 0


def test_pages_give_the_text_of_their_article(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{path}/pages.parquet").collect()}
    for r in jobs.page_texts(spark, path).collect():
        inner = re.search("(?s)<article>(.*)</article>", pages[r.page_id])[1]
        lines = [" ".join(html.unescape(re.sub("<[^>]*>", " ", x)).split()) for x in re.split("</?(?:p|h1)>", inner)]
        assert r.text.split("\n") == [x for x in lines if x] and r.n_chars == len(r.text)
