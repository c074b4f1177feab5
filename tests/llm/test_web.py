"""Operators on web pages and archive records, on small rows made up here."""

import time
from datetime import datetime, timedelta

from learnlog.llm.page_text import main_text, page_texts, text_blocks
from learnlog.llm.revisits import resolve_revisits
from learnlog.llm.url_filter import judge_urls

PAGES = "page_id long, url string, html string, host string"


def test_rules_then_templates(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "a.org/bad/": "block", "a.org/bad/ok/": "allow"}
    urls = {"http://EXAMPLE.com/en/1?x": ("example.com", "/en/1", "example.com/en/", "block"),
            "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
            "x://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
            "http://b.com#/": ("b.com", "", None, "allow"), "a.org/bad/": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "http://sub.a.org/bad/ok/1": ("sub.a.org", "/bad/ok/1", "a.org/bad/ok/", "allow"),
            "http://É.org/\n/1?": ("É.org", "/\n/1", None, "allow")}
    rows = [(i, u, None, "x") for i, u in enumerate(urls)]
    got = {r.page: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert got == dict(enumerate(urls.values()))
    assert judge_urls(spark.createDataFrame([], PAGES), rules).collect() == []


def test_templates_learn_from_ruled_pages(spark):
    rules = {f"s.org/ads/{i}": "block" for i in range(1, 9)}
    rows = [(i, f"http://s.org/ads/{i}", None, None) for i in range(1, 10)] + [(i, f"http://s.org/news/{i}", None, None) for i in range(20, 40)]
    got = {r.page: r.verdict for r in judge_urls(spark.createDataFrame(rows, PAGES), rules).collect()}
    assert got == {i: "block" if i < 20 else "allow" for i in got}


def test_templates_reach_as_deep_as_rules(spark):
    rows = [(i, f"http://a.org/x/y/z/w/{'ads' if i < 10 else 'news'}/{i}", None, None) for i in range(30)]
    got = {r.page: r.verdict for r in judge_urls(spark.createDataFrame(rows, PAGES), {"a.org/x/y/z/w/ads/": "block"}).collect()}
    assert got == {i: "block" if i < 10 else "allow" for i in got}


def test_article_without_its_surroundings(spark):
    def page(i, body):
        return f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
            <div class="cookie-notice">We use cookies</div>{body}<div id="comments"><p>First!</p></div><footer>&copy; {i}</footer></body></html>"""

    pages = [
        page(1, "<article><h1>One &amp; two</h1><p><b>a\n  b<br>c<p>d &lt; e<script>x('</p>')</script></p><aside>more</aside></article>"),
        page(2, "<div class='story'><p>Text two</p><p>Same words</p></div>"), page(3, "<div class='story'><p>Text three</p></div>"),
        page(4, "<div class='story'><p>Text four</p><form><input>Mail</form></div>"), None, "", "<article>cut &am", "no markup",
    ]
    want = ["One & two\na b c\nd < e", "Text two\nSame words", "Text three", "Text four", "", "", "cut &am", "no markup"]
    rows = [(i, "http://h.org/x", p, "x") for i, p in enumerate(pages)]
    got = {r.page: r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert [got[i] for i in range(len(want))] == want
    assert page_texts(spark.createDataFrame([], PAGES)).collect() == []


def test_side_words_and_forms_around_the_whole_page(spark):
    story, more = "<article><p>The story</p></article>", "<div class='sidebar'>Latest</div><div id='comments'><article>A reply longer than it</article></div>"
    pages = {
        f"<div class='layout has-sidebar'>{story}{more}</div>": "The story",
        f"<div class='site no-header'>{story}</div><p>A long line below that no name marks</p>": "The story",
        f"<form action='/'><div>{story}</div>{more}</form>": "The story",
        f"<div class='sidebar-layout'>{story}<div class='menu'>Home</div></div>": "The story",
        f"{story}{more}": "The story",
        "<main class='header-page'><p>The story</p></main><p>A long line below that no name marks</p>": "The story",
        "<form><div class='widget-page'><p>The story</p><div class='ad'>Buy</div></div></form>": "The story",
        "<div class='story'>The long story</div><div class='related'><article>Another</article></div>": "The long story",
        "<div class='ad'>Buy</div><article></article>": "",
    }
    rows = [(i, f"http://{i}.org/", html, None) for i, html in enumerate(pages)]
    assert {r.page: r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()} == dict(enumerate(pages.values()))


def test_text_that_all_pages_share_is_not_theirs(spark):
    rows = [(i, "http://h.org/", f"<div><p>Welcome to the site</p><section><p>Story {i}</p></section></div>", None) for i in range(5)]
    assert {r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()} == {f"Story {i}" for i in range(5)}


def test_copies_of_a_page_keep_their_text(spark):
    rows = [(i, f"http://h.org/a?from={i}", "<div><h1>Title</h1><p>Only paragraph</p></div>", None) for i in range(4)]
    rows += [(i, f"http://h.org/{i}", f"<section><p>Welcome</p><div>Story {i}</div></section>", None) for i in range(4, 8)]
    want = {i: "Title\nOnly paragraph" if i < 4 else f"Story {i}" for i in range(8)}
    assert {r.page: r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()} == want


def test_articles_that_all_pages_share_are_not_theirs(spark):
    rows = [(i, f"http://h.org/{i}", f"<main><article><p>Join us</p></article><div><article><h1>News</h1><p>Story {i}</p></article></div></main>", None)
            for i in range(4)]
    assert {r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()} == {f"News\nStory {i}" for i in range(4)}


def test_names_of_single_pages_are_no_places_of_their_own(spark):
    # Every page comes in three versions that differ in a line below the text.
    names = [f"post-{i}" for i in range(5)] + ["".join("abcdefghij"[int(d)] for d in str(i)) for i in range(100, 115)]
    rows = [(3 * i + v, f"http://{'n' if i < 5 else 'w'}.org/{i}?v={v}", f"<div id='{name}'><p>Story {i}</p></div><p>Seen {v} times</p>", None)
            for i, name in enumerate(names) for v in range(3)]
    got = {r.page: r.text for r in page_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {3 * i + v: f"Story {i}\nSeen {v} times" for i in range(len(names)) for v in range(3)}


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: datetime(2024, 1, 1) + timedelta(hours=n)
    tag = lambda t, **more: {"ETag": t, **more}
    rows = [
        (1, "http://a.org/x#1", day(0), "response", tag("v1", Type="html", Date="0")),
        (2, "https://A.org:443/x?utm_source=f", day(5), "revisit", tag('W/v1', date="5", Length="0")),
        (3, "http://a.org/x", day(6), "response", tag("v2", Type="text")),
        (4, "http://a.org/x", day(6.2), "revisit", tag("v1")),
        (5, "http://a.org/x", day(900), "revisit", tag("v2")),
        (6, "http://b.org/x", day(9), "revisit", tag("v2")),
        (7, None, day(9), "revisit", None), (8, "http://a.org/x", None, None, {}),
    ]
    schema = "record_id long, url string, captured timestamp_ntz, kind string, headers map<string,string>"
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r.status, r.refers_to) for i, r in got.items()} == {
        1: ("full", 1), 2: ("resolved", 1), 3: ("full", 3), 4: ("changed", None), 5: ("resolved", 3), 6: ("orphan", None),
        7: ("orphan", None), 8: ("ignored", None)}
    assert got[2].headers == {"etag": "W/v1", "type": "html", "date": "5"}
    # Repeated rows give a row each.
    again = [r.refers_to for r in resolve_revisits(spark.createDataFrame([rows[0]] * 2 + [rows[1]] * 3, schema)).collect()]
    assert again == [1] * 5
    assert resolve_revisits(spark.createDataFrame([], schema)).collect() == []


def test_parameters_that_select_content_stay(spark):
    rows = [(1, "http://a.org/x?ref=main", datetime(2024, 1, 1), "response", {"ETag": "m"}), (2, "http://a.org/x?ref=dev", datetime(2024, 1, 2), "response", {"ETag": "d"}),
            (3, "http://a.org/x?ref=main&utm_medium=mail", datetime(2024, 1, 3), "revisit", {"ETag": "m"})]
    schema = "record_id long, url string, captured timestamp_ntz, kind string, headers map<string,string>"
    assert {r.record_id: r.refers_to for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()} == {1: 1, 2: 2, 3: 1}


def test_blocked_section_says_nothing_about_others(spark):
    rows = [(i, f"http://s.net/es/{i}", None, None) for i in range(3)] + [(i, f"http://s.net/{chr(97 + i % 8)}{chr(97 + i // 8)}/x", None, None) for i in range(3, 67)]
    got = {r.page: r.verdict for r in judge_urls(spark.createDataFrame(rows, PAGES), {"net/es/": "block"}).collect()}
    assert got == {i: "block" if i < 3 else "allow" for i in range(67)}


def test_elements_that_hold_no_text(spark):
    pages = {"<article><h1>Title</h1><svg/><p>The whole story</p></article>": "Title\nThe whole story",
             "<article><h1>Title</h1><svg-icon></svg-icon><p>The story</p></article>": "Title\nThe story",
             "<article>a<svg class='x' /> b <svg><text>no</text></svg>c<titles>d</titles></article>": "a b cd",
             "<article><p>1 < 2 <b>and</b> 3 <4</p></article>": "1 < 2 and 3 <4"}
    rows = [(str(i), f"http://{i}.org/", html, "x", {"a": 1}) for i, html in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id string, url string, html string, _host string, host map<string,int>")
    assert {r.page: r.text for r in page_texts(frame).collect()} == {str(i): text for i, text in enumerate(pages.values())}


def test_long_broken_pages_take_little_time():
    for html in ("<p" * 500_000, "<div>x" * 160_000, "<a '" * 250_000, "<!" * 500_000, "<b>x</i>" * 120_000):
        start = time.monotonic()
        main_text(list(text_blocks(html)), {})
        assert time.monotonic() - start < 10, html[:10]
