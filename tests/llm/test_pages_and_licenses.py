"""URL verdicts, page texts and license matches on small made-up rows."""

from __future__ import annotations

import re
from itertools import product

from keyedstreams.llm import html_extract, license_scan, url_filter
from keyedstreams.llm.url_filter import Rule

RULES = (Rule("org", "/", True), Rule("example.org", "/es/", False), Rule("com", "/de/", False),
         Rule("com", "/fr/", True))


def test_rules_and_aliases(spark):
    canonical = '<head><link rel="canonical" href="{}"></head>'.format
    rows = [(1, "http://A.example.ORG/es/1", None), (2, "https://example.org/en", ""),
            (3, "http://x.com/de/9?a=1#b", None), (4, "http://notcom/de/", None),
            # Aliases of the blocked page 3, directly and over another page.
            (5, "http://x.net/1", canonical("http://x.com/de/9?a=1")),
            (6, "http://y.net/1", canonical("https://www.x.net/1/")),
            # Declared targets that are no row: a blocked one, and one of each kind.
            (7, "http://z.net/1", canonical("http://q.com/de/1")),
            (8, "http://z.net/2", canonical("http://q.com/de/2")),
            (9, "http://z.net/2#x", canonical("http://q.org/2")),
            (10, None, "x"), (11, "no address", None), (12, "http://x.com?/de/", None),
            (3, "http://x.com/de/9?a=1#b", None)]
    pages = spark.createDataFrame([(*r, "v") for r in rows],
                                  "page_id long, url string, html string, verdict string")
    found = url_filter.judge_urls(pages, RULES).collect()
    assert len(found) == len(rows)
    by = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert by == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"),
        2: ("example.org", "/en", "org/", "allow"), 3: ("x.com", "/de/9", "com/de/", "block"),
        4: ("notcom", "/de/", None, "allow"), 5: ("x.net", "/1", None, "block"),
        6: ("y.net", "/1", None, "block"), 7: ("z.net", "/1", None, "block"),
        8: ("z.net", "/2", None, "allow"), 9: ("z.net", "/2", None, "allow"),
        10: ("", "", None, "allow"), 11: ("", "", None, "allow"), 12: ("x.com", "", None, "allow")}
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_relative_aliases(spark):
    canonical = '<link href="{}" rel="canonical">'.format
    blocked = [canonical("/de/9"), canonical("//x.com/de/9"), canonical("9"), canonical("./9?ref=a"),
               canonical("../de/./9#top"), canonical("http://x.com/en/../de/9"),
               '<base href="/de/"><link rel=canonical href=9>',
               '<meta content="0; url=/de/9" http-equiv="refresh">',
               """<meta http-equiv=refresh content="0;URL='/de/9'">"""]
    blocked += [canonical("/en/1") + '<meta http-equiv="refresh" content="0; url=/de/9">',
                canonical("/de/9") + '<meta http-equiv="refresh" content="0; url=/en/2">']
    other = [f"<!-- {canonical('/de/9')} -->", f"<script>'{canonical('/de/9')}'</script>",
             canonical("/en/9"), canonical("?a=1"), canonical("#de"), canonical("mailto:a"),
             canonical("/en/8?next=http://x.com/de/9"), '<meta http-equiv="refresh" content="300">']
    rows = [(i, f"http://x.com/de/page{i}", html) for i, html in enumerate(blocked + other)]
    rows.append((99, None, canonical("/de/9")))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = (Rule("x.com", "/de/9", False),)
    found = {r["page_id"]: r["verdict"] for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {i: "block" if i < len(blocked) else "allow" for i in found}
    assert len(found) == len(rows)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>a="</p>"</script>
<body class="page"><header><a href="/">Site name</a></header><nav><ul><li><a>Home</a><li><a>News</a></ul>
</nav><div class="cookie-notice">We use cookies.</div><div id="main"><article><h1>Title &amp; more</h1>
<p>First <b>bo</b>ld  paragraph of the article, long enough.<p>Second&nbsp;one<br>with a break.
<div class="ad">Buy this now.</div><p>Last words.</article><section class="comments"><h3>Comments</h3>
<p>A reader wrote a rather long comment about this article, with many words in it.</p></section></div>
<aside>Related things</aside><form><label>Mail</label></form><footer>&copy; somebody</footer>"""


def test_main_text_of_pages(spark):
    long = "<article>" + "<p>word word</p>" * 20_000 + "</article>"
    pages = spark.createDataFrame([(i, h, "old") for i, h in enumerate(
        [PAGE, None, "", "<nav>a</nav>", "plain < text without any markup, but with several words", long,
         PAGE])], "page_id long, html string, text string")
    text = {r["page_id"]: r["text"] for r in html_extract.extract_text(pages).collect()}
    assert text[0] == text[6] == ("Title & more First bold paragraph of the article, long enough. "
                                  "Second one with a break. Last words.")
    assert [text[1], text[2], text[3]] == ["", "", ""]
    assert text[5].count("word") == 40_000
    assert html_extract.extract_text(pages.limit(0)).count() == 0


def test_names_are_judged_as_a_whole():
    text = "word " * 40 + "end."
    for opening in ('<div class="content no-sidebar"><article>', '<article class="post comments-open">',
                    '<article class="post-7 post tag-social category-ads">', '<main class="hasSidebar">',
                    '<div class="page sidebar-right"><main>', '<div id="content" class="menu-left">'):
        assert html_extract.main_text(f"<body>{opening}<p>{text}</p>") == text, opening
    for opening in ('<div class="site-footer">', '<div class="main-nav">', '<article class="comment">',
                    '<div id="post-comments"><article class="post">', '<div class="menu menu-open">'):
        assert html_extract.main_text(f"<body>{opening}<p>{text}</p>") == "", opening


def test_skipped_elements_end_with_their_parent():
    for skipped in ('<svg class="icon" />', "<svg/>", "<div><button>Share</div>", "<object/>",
                    "<p><span><select><option>One<option>Two</span></p>", "<script src='a.js' />",
                    "<button><div><p>Share</p></div></button>", "<svg><g><path d='M0'/></g></svg>",
                    "<p><button>One <button>Two</button></p>", "<button>Share", "<svg><g>",
                    "<script src=/a/>code</script>"):
        page = f"<article><p>First words.</p>{skipped}<p>Last words.</p></article>"
        assert html_extract.main_text(page) == "First words. Last words.", skipped
    assert html_extract.main_text("<article>Some<template-part>thing</article>") == "Some thing"


def test_names_of_what_holds_most_of_the_page_count_little():
    # Made-up paragraphs and openings, as page templates have them.
    first, second = ("Some words of an article that goes on and on. " * 4 for _ in range(2))
    menu = '<nav><a href="/">Home</a> <a href="/n">News</a></nav><div class="sidebar">Also read this</div>'
    footer = '<div class="footer-links">About us and our terms</div><footer>All rights reserved</footer>'
    for opening in ('<form id="aspnetForm"><article>', '<div class="layout sidebar-right"><article>',
                    '<div id="content-with-sidebar"><article>', '<div class="ad-free"><article>',
                    '<div class="footer-sticky"><article>', '<div class="post-with-sidebar">',
                    '<div class="col-md-8 widget-area-left"><article>',
                    '<div class="nav-fixed"><div class="entry-content">'):
        ends = "".join(f"</{tag}>" for tag in reversed(re.findall(r"<(\w+)", opening)))
        page = f"<body>{menu}{opening}<p>{first}<p>{second}{ends}{footer}"
        assert html_extract.main_text(page) == f"{first}{second}".strip(), opening
    comments = '<section class="comments">' + f"<p>{first}" * 9 + "</section>"
    assert html_extract.main_text(f"<article><p>{first}</article>{comments}") == first.strip()


def test_lists_of_links_in_an_article_are_kept():
    links = "".join(f'<li><a href="/{i}">Source {i}</a></li>' for i in range(9))
    sources = " ".join(f"Source {i}" for i in range(9))
    for tag in ("article", "main"):
        page = f"<ul>{links}</ul><{tag}><p>{'word ' * 40}</p><ul>{links}</ul></{tag}>"
        assert html_extract.main_text(page) == "word " * 40 + sources


def test_cut_has_the_least_cost():
    scores, edges = [3.0, -1.0, 2.0, -5.0, 0.5, -0.25], [
        (0, 1, 2.0), (1, 2, 0.5), (2, 3, 1.5), (3, 4, 1.0), (4, 5, 0.5), (0, 2, 1.0)]

    def cost(sides):
        return (sum(max(s, 0) if not side else max(-s, 0) for s, side in zip(scores, sides))
                + sum(w for a, b, w in edges if sides[a] != sides[b]))

    best = min(cost(sides) for sides in product([False, True], repeat=len(scores)))
    assert cost(html_extract.minimum_cut(scores, edges)) == best


def test_licenses_equal_brute_force(spark):
    texts = [None, "", "MIT License. mit-license, the MIT\nLicense", "cc by cc by nc 4.0 licensed under",
             "x " * 37 + "GNU General Public License " + "y " * 40 + "apache license",
             "Licensed under the Apache License, Version 2.0.", "gnu public general license",
             "word " * 30_000 + "mit license", "K license mİt license é", "x " * 25 + "mit license"]
    docs = spark.createDataFrame([(i, t, "l") for i, t in enumerate(texts)],
                                 "doc_id long, text string, label string")
    rows = {r["doc_id"]: r for r in license_scan.summarise(license_scan.scan_licenses(docs)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        places = [(k, t.label) for t in license_scan.PHRASES for k in range(len(words))
                  if tuple(words[k:k + len(t.words)]) == t.words]
        row = rows[i]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert row["first_word"] == min((k for k, _ in places), default=None)
        assert row["last_word"] == max((k for k, _ in places), default=None)
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
    assert rows[5]["labels"] == "apache,apache-2.0" and rows[5]["score"] == 1.0
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_statements_name_no_other_license(spark):
    expected = {
        "Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "Released under the GNU General Public License": "gpl",
        "Released under the Apache License": "apache", "Released under the BSD license": "",
        "Released under the MIT License": "mit,mit-notice", "Released under the MIT licence": "mit-notice",
        "Licensed under the Apache License, Version 1.0": "apache",
        "Licensed under the Apache License 2.0": "apache,apache-2.0",
        "This work is licensed under the GNU Lesser General Public License version 3": "",
        "This work is licensed under the GNU General Public License, version 2": "gpl,gpl-notice"}
    expected |= {" ".join(t.words): ",".join(sorted({t.label} | {
        p.label for p in license_scan.PHRASES if " ".join(p.words) in " ".join(t.words)}))
        for t in license_scan.STATEMENTS}
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    found = license_scan.summarise(license_scan.scan_licenses(docs)).collect()
    texts = list(expected)
    assert {texts[r["doc_id"]]: r["labels"] for r in found} == expected


def test_statement_blocks_equal_brute_force(spark):
    """Every block with the share of a template's words is found, whatever their order."""
    words = ["red", "green", "blue", "grey", "pink"]
    templates = (license_scan.template("colours", "red green blue grey pink"),)
    texts = [" ".join(words[(i * k) % 5] if (i + k) % 3 else "filler" for k in range(30))
             for i in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["block"]) for r in
             license_scan.scan_licenses(docs, templates, 0.6).collect() if r["label"]}
    expected = {(i, s) for i, t in enumerate(texts) for s in range(0, 30, 5)
                if len(set(t.split()[s:s + 10]) & set(words)) >= 3}
    # A block without words in its first half may be named by the one before it alone.
    assert found == {(i, s) for i, s in expected}
