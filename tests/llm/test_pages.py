"""Main text and URL verdicts of small pages."""

import random
import re
import time

import pytest

from meltline.llm import html_text, url_filters

PAGE = """<!DOCTYPE html><html><head><title>Head &amp; shoulders</title><style>p{}</style><script>var t="</p>";</script>
</head><body><header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>no</p> -->
<div class="ad top">Buy</div><div class="cookie-notice">Cookies</div><%s><header><h1>Title &lt;1&gt;</h1></header>
<p><b>First  <i>pa</i>ra&nbsp;graph<br>goes
 on.<p>Second &eacute;&#233; <a href=x>link</a></p><ul><li>One</li><li>Two</li></ul><form><input>Sign up</form>
<div id="comments"><p>Reader says</p></div></%s><aside>Side</aside><footer>&copy; me</footer></body></html>"""
TEXT = "Title <1>\n\nFirst para graph goes on.\n\nSecond éé link\n\nOne\n\nTwo"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows],
                                 "page_id long, url string, html string, path string, host string")


def test_main_text(spark):
    article, plain = PAGE % ("article", "article"), PAGE % ("div class='post p12'", "div")
    long_menu = plain.replace("Menu", "Menu " * 500)
    rows = [(1, "http://a.org/1", article), (2, "http://b.org/1", plain), (3, "http://b.org/2", long_menu), (4, None, None),
            (5, "http://a.org/2", ""), (6, "no url", "just text &amp"), (6, "no url", "just text &amp"),
            (7, "http://a.org/3", article[:article.index("Second")]), (None, "http://a.org/3", "<p>x" * 20_000),
            (8, "http://c.org", "<a <b <div"), (9, "http://c.org", "<script>never closed")]
    got = html_text.extract_pages(frame(spark, rows).repartition(2)).collect()
    found = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert found[1] == TEXT
    assert found[2] == found[3] == TEXT.split("\n\n", 1)[1]  # a header outside an article counts as the page's
    assert (found[4], found[5], found[6], found[9]) == ("", "", "just text &", "")
    assert found[7] == "\n\n".join(TEXT.split("\n\n")[:2]) and found[None] == "\n\n".join("x" * 20_000)


def main_text(source):
    page = html_text.Page(source)
    return page.extract(page.best()[0])


def test_only_real_hidden_attributes_and_open_svgs_hide_text():
    assert main_text('<body style="overflow: hidden"><div title="a hidden b" data-x=\'id="menu" hidden\'><p>Text</div>') == "Text"
    assert main_text('<body><p>Text</p><div class="a"hidden>no</div><div HIDDEN="">no</div>') == "Text"
    assert main_text('<p>One <svg class="i" /> two</p><p>Three <svg><text>no</text></svg>four') == "One two\n\nThree four"


@pytest.mark.parametrize("source", [
    '<ul class="menu"><li>no<ul><li>no</ul><li>no</ul>', '<ol class="comments"><li><p>no</p></li></ol>', '<p class="ad">no',
    '<table id="sidebar"><tr><td>no</table>', '<p>', '<ul role="navigation"><li>no</ul>', '<p hidden>no', '<h2 class="ad">no</h3>',
    '<span class="ad">no</span>', '<span hidden>no<div>no</span></div>', '<a class="share">no<a href="x"></a>',
])
def test_marked_elements_are_left_out(source):
    assert main_text(f"<html class='no-menu'><body><article><p>Before</p>{source}<p>After</article>") == "Before\n\nAfter"


def test_names_that_mark_nothing():
    assert main_text('<h2 id="related-work">Work <i id="menu">of</i> others</h2><table><tr class="header"><th>Year</table>'
                     '<pre>x <span class="comment"># why</span></pre>') == "Work of others\n\nYear\n\nx # why"


def test_host_votes_decide(spark):
    """A page whose own best container differs follows the path that the host's other pages chose."""
    usual = "<body><div class=text><p>%s</p></div><div class=other><p>%s</p></div></body>"
    rows = [(i, "http://a.org/%d" % i, usual % ("long text " * 20, "short")) for i in range(5)]
    rows.append((9, "http://A.org/9", usual % ("brief", "an unusually long box " * 20)))
    rows = [(i, u, h.replace("<body>", "<body><nav>%s</nav>" % ("menu " * 500))) for i, u, h in rows]
    assert {r.page_id: r.text for r in html_text.extract_pages(frame(spark, rows)).collect()}[9] == "brief"


@pytest.mark.parametrize("source,wanted", [
    ("<p>one <a title=don't>two</a> three</p><p>it's four</p>", "one two three\n\nit's four"),
    ('<div class="post-header"><h1>Title</h1></div><p>text</p>', "Title\n\ntext"),
    ('<p>text</p><div class="share-price"><p>up</p></div><div id="related-work"><p>others</p></div>', "text\n\nup\n\nothers"),
    ('<p>text</p><div class="site-header">home</div><div class="x cookie-notice">ok?</div><div id="comment-7">hi</div>', "text"),
])
def test_only_whole_names_tell_what_to_leave_out(source, wanted):
    assert html_text.Page(f"<body>{source}</body>").extract("/body") == wanted


def test_deep_nesting_takes_linear_time():
    began = time.process_time()
    page = html_text.Page("<body>" + "<div class=level>x" * 20_000)
    assert page.extract("/body").count("x") == 20_000 and page.best()[1] > 0
    assert time.process_time() - began < 10


def test_two_different_soft_terms_reject(spark):
    rng = random.Random(4)
    parts = ["casino", "win", "poker", "porn", "popcorn", "-", ".", "/", "1", "é", "free"]
    urls = ["http://a.example.org/" + "".join(rng.choices(parts, k=rng.randint(1, 7))) for _ in range(500)]
    got = {r["page_id"]: r["verdict"] for r in url_filters.judge_urls(frame(spark, [(i, u, "") for i, u in enumerate(urls)])).collect()}
    for i, url in enumerate(urls):
        found = set(re.split(r"[\W_]+", url)) & set(url_filters.TERMS)
        assert got[i] == ("block" if len(found) > 1 or "porn" in found else "allow"), url


def test_empty_tables(spark):
    assert html_text.extract_pages(frame(spark, [])).count() == 0
    assert url_filters.judge_urls(frame(spark, [])).count() == 0


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    (None, "", "", None, "allow"), ("no scheme", "", "", None, "allow"), ("x://", "", "", None, "allow"),
    ("http://A.Example.NET/en/1?q", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"), ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net#/", "a.net", "", None, "allow"), ("http://example.com/de/x#/y", "example.com", "/de/x", "example.com/de/",
                                                     "block"),
    ("http://notexample.com/de/", "notexample.com", "/de/", None, "allow"), ("http://org/fr/", "org", "/fr/", "org/fr/", "allow"),
    ("http://a.org/porn-x", "a.org", "/porn-x", None, "block"), ("http://a.org/popcorn/pornic", "a.org", "/popcorn/pornic", None,
                                                                 "allow"),
    ("http://cheap-pills.a.com/en", "cheap-pills.a.com", "/en", None, "block"),
    ("http://cheap.a.com/cheap/", "cheap.a.com", "/cheap/", None, "allow"),
])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    row = url_filters.judge_urls(frame(spark, [(1, url, "")])).first()
    assert tuple(row)[1:5] == (host, path, rule, verdict)
