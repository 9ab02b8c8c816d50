"""URL rules, license notices, quality counts and page texts."""

from __future__ import annotations

import math
import re
import time
from collections import Counter
from itertools import product

import numpy as np
import pytest

from usagelens.llm.html_extraction import Element, extract_main_text, fit_extraction_model, signs_of
from usagelens.llm.licenses import scan_licenses
from usagelens.llm.quality_rules import check_quality, language_references
from usagelens.llm.queries import URL_RULES
from usagelens.llm.url_filter import WordModel, judge_urls


def test_urls(spark):
    # Made-up URLs with the rule and verdict that each should get.
    cases = [
        ("https://Example.com/en/1?x=/es/", "example.com", "/en/1", "example.com/en/", "block"),
        ("http://a.www.example.com/en/", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://b.net/fr/x#y", "b.net", "/fr/x", "net/fr/", "block"),
        ("https://b.net/french", "b.net", "/french", None, "allow"),
        ("https://riverstone.com", "riverstone.com", "", None, "allow"),
        ("https://freecasinobets.org/a", "freecasinobets.org", "/a", None, "block"),
        ("x.com/en/", "", "", None, "allow"), (None, "", "", None, "allow"), ("://", "", "", None, "allow"),
        ("http://c.org?u=http://d.net/es/", "c.org", "", None, "allow")]
    pages = spark.createDataFrame([(i, c[0], "x") for i, c in enumerate(cases)], "page_id long, url string, host string")
    model = WordModel({"river": 50, "stone": 40, "the": 900, "french": 5})
    got = {r.page_id: tuple(r[1:5]) for r in judge_urls(pages, URL_RULES, model).collect()}
    assert got == {i: c[1:] for i, c in enumerate(cases)}
    assert model.words("riverstone") == ["river", "stone"]
    assert model.words("freecasinobets") == ["free", "casino", "bets"]


def test_license_notices(spark, documents):
    # Made-up texts with exact, misspelt and missing notices.
    texts = ["Under the MIT License. mit-license!", "released under the GNU Genral Public Licence v3",
             "permit licenses and patches", "CC BY 4.0; Apache License, 2.0", "ccc by", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
           for r in scan_licenses(df).collect()}
    assert got[0] == (6, 2, 2, 4, "mit", "mit")
    assert got[1] == (8, 0, None, None, "", "gpl")
    assert got[3] == (8, 2, 0, 4, "apache,cc-by", "apache,cc-by")
    assert all(got[i][1:] == (0, None, None, "", "") for i in (2, 4, 5, 6))
    notice = scan_licenses(df).where("doc_id = 1").first()
    assert [(n.word, n.text, n.errors) for n in notice.notices] == [(3, "gnu genral public licence", 2)]
    assert 0.9 < notice.score < 1
    assert scan_licenses(documents).count() == documents.count()


def test_quality_counts(documents, odd_documents):
    got = check_quality(documents, language_references(documents)).collect()
    want = []
    for doc_id, text in odd_documents:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(runs)
        repeated = {j for i, r in enumerate(runs) if count[r] > 1 for j in range(i, i + 3)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                     len(lines) - len(set(lines)), len(repeated),
                     len(words) < 50 or 100 * len(repeated) > 50 * len(words)))
    assert Counter(tuple(r[:7]) for r in got) == Counter(want)
    assert not any(r.kept and r.base_failed for r in got)


def test_text_that_is_unlike_its_language_is_rejected(spark):
    words = "the quick river of stone is in a meadow and to the harbor it ran by night".split()
    plain = [" ".join(words[(i * k) % len(words)] + "x" * (i % 7 == 0) * (i % 5) for i in range(150)) for k in range(1, 40)]
    shouted = " ".join(f"{w}{i}!!" for i, w in enumerate(words * 8)).upper()
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate([shouted, *plain])], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in check_quality(df, language_references(df)).collect()}
    assert not rows[0].base_failed and not rows[0].kept
    assert all(r.kept or r.base_failed for i, r in rows.items() if i)


def test_main_text_of_pages(spark):
    # A made-up page with everything that isn't main text around and inside the article.
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header><h1>Site</h1></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice"><p>Cookies</p></div><article><h1>Fish &amp; chips</h1>
    <p>One<br>two <b>three</b>&nbsp;four<p>Five</p><div class="ad">Buy</div><p>Six</p>
    <section class="comments"><div><p>""" + "</p><p>".join(["I agree"] * 60) + """</p></div></section></article>
    <form><p>Subscribe</p></form><aside>Popular</aside><footer>&copy; Us</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>Plain <i>text</i></p>\n<p>More"),
            (5, "u", "<nav>x</nav><<>&#x;"), (None, "u", "<article><p>" + "long " * 100_000)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: r for r in extract_main_text(df, fit_extraction_model()).collect()}
    assert got[1].text == "Fish & chips\nOne two three four\nFive\nSix"
    assert (got[2].text, got[3].text, got[4].text) == ("", "", "Plain text\nMore")
    assert got[None].n_chars == len(got[None].text) == 499_999


@pytest.mark.parametrize("begin,end", [
    ("<div>", "</div>"), ("<section>", "</section>"), ('<div class="page">', "</div>"), ("", ""),
    ("<div><div>", "</div></div>"), ("<table><tr><td>", "</td></tr></table>"), ("<article>", "</article>")])
def test_articles_in_any_container(begin, end):
    # A made-up page: menus and a footer around an article with linked headline, paragraph and list.
    lines = ["Boats", "They sail.", "A source", *["A book"] * 20, "The end."]
    page = f"""<body><header class="site-header"><a href="/">Home</a><a href="/x">News</a></header>
    <nav><ul>{'<li><a href="/a">Menu</a>' * 9}</ul></nav>{begin}<h1><a href="/b">Boats</a></h1><p>They sail.</p>
    <p><a href="/c">A source</a></p><ul>{'<li><a href="/d">A book</a></li>' * 20}</ul><p>The end.</p>{end}
    <div class="ad">Buy</div><footer><p>Imprint</p></footer></body>"""
    model = fit_extraction_model()
    assert model.main_text(page).split("\n") == lines
    assert model.main_text(page.replace("<body>", "<body><div id=wrap>")).split("\n") == lines


def test_chances_of_elements_are_exact():
    """Message passing against the sum over all ways to label a small page."""
    random = np.random.default_rng(5)
    names = ["<article>", "<footer>", "<p>", "<div>", "content", "ad"]
    model = fit_extraction_model()
    for n in [1, 2, 4, 7, 9] * 4:
        page = [Element(-1, [])] + [Element(int(random.integers(i)), [str(random.choice(names))]) for i in range(1, n)]
        weight = np.zeros((n, 2))
        for labels in product((False, True), repeat=n):
            p = math.exp(model.plain * labels[0])
            for element, label in zip(page, labels):
                p *= math.exp(label * sum(model.signs.get(s, 0) for s in signs_of(element)))
                if element.parent >= 0:
                    main = model.chances[model.kind(element)][not labels[element.parent]]
                    p *= main if label else 1 - main
            weight[range(n), np.array(labels, int)] += p
        assert np.allclose(model.log_odds(page), np.log(weight[:, 1] / weight[:, 0]))


@pytest.mark.parametrize("part", ["<b>", "<b><hr>", "<div>", "<i></b>", "<li><b>", "<b><p>x"])
def test_pages_with_many_unclosed_tags(part):
    begin = time.monotonic()
    fit_extraction_model().main_text("<p>x" + part * 50_000)
    assert time.monotonic() - begin < 20


def test_malformed_declarations_end_no_page(spark):
    # Made-up pages with declarations that no standard knows, or that never end.
    article = "<body><article><h1>Boats</h1><p>They sail %s home.</p></article></body>"
    parts = ["<![foo]>", "<![endif]>", "<![if !x]>", "<![>", "<![ [x]>", "<!DOCTYPE [<!x]>", "<!>", "<?x>", "</>"]
    rows = [(i, "u", article % part) for i, part in enumerate(parts)] + [(99, "u", article % "far" + "<![foo"), (100, "u", "<![foo")]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    texts = {r.page_id: r.text for r in extract_main_text(df, fit_extraction_model()).collect()}
    assert all(texts[i] == "Boats\nThey sail home." for i in (0, 1, 2, 3, 4, 6, 7, 8)), texts
    assert texts[99].startswith("Boats\nThey sail far home.") and len(texts) == len(rows)
