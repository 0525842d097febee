"""Article text from web pages.  All pages here are made up for the tests."""

import random

import pytest

from sparkmarts.llm import jobs
from sparkmarts.llm.main_text import extract_main_text, own_lines, page_lines, shared_lines

SCHEMA = "page_id long, url string, html string, text string, host string, lines string"


def pages(spark, rows):
    """Pages with further columns whose names the operator uses inside."""
    return spark.createDataFrame([(i, url, html, "x", "y", "z") for i, (url, html) in enumerate(rows)], SCHEMA)


def texts(spark, rows):
    found = extract_main_text(pages(spark, rows)).collect()
    assert len(found) == len(rows)
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


@pytest.mark.parametrize(
    "html, text",
    [
        ("<body><nav>Menu</nav><article><h1>A &amp; B</h1>\n<p>One\n <b>two</b>three<br>four</article><footer>f</footer>", "A & B One twothree four"),
        ("<main>lead<article><header><h1>T</h1></header><p>Text<aside>more</aside></p></article></main>", "T Text"),
        ("<div class='page has-sidebar'><article>kept<div class='cookie-notice'>no</div></article></div>", "kept"),
        ("<article>kept</article><section id=comments><article class=comment>first!</article></section>", "kept"),
        ("<article><p>a<form>name<input></form><p>b<!-- c --><script>if (a<b) '</p>'</script><style>p{}</style>c</article>", "a bc"),
        ("<article><p class=advert>buy<p>text<ul><li class=share>tell<li>item</ul></article>", "text item"),
        ("<title>t</title>plain &lt;text&gt; with 1 < 2 and an open <a href='", "plain <text> with 1 < 2 and an open"),
        ("<article></b></p>a</div>b</article>", "a b"),
        ("<article>" + "word " * 50_000 + "</article>", " ".join(["word"] * 50_000)),
        ("<body><nav>only a menu</nav></body>", ""),
    ],
)
def test_markup(html, text):
    assert " ".join(page_lines(html)[1]) == text


def test_longest_common_subsequence_equals_the_table_method():
    chance = random.Random(3)
    for _ in range(300):
        a, b = ([chance.choice("abcde") for _ in range(chance.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        kept = [x for x, shared in zip(a, shared_lines(a, b), strict=True) if shared]
        rest = iter(b)
        assert len(kept) == best[-1][-1] and all(x in rest for x in kept)


def test_neighbours_show_which_lines_are_the_site_s(spark):
    def page(i):
        return f"<div>Our shop</div><p>Article {i}<p>says {i * i}</p><div>Call us</div>"

    rows = [(f"http://a.example/{i:03}?x={i % 3}", page(i)) for i in range(70)]
    rows += [("http://b.example/1", page(1)), (None, "<p>no url</p>"), ("http://[", "odd url"), ("http://a.example/0", None)]
    rows += [("http://a.example/copy", page(5))] * 30
    found = texts(spark, rows)
    assert found[:70] == [f"Article {i} says {i * i}" for i in range(70)]
    assert found[70:74] == ["Our shop Article 1 says 1 Call us", "no url", "odd url", ""]
    assert set(found[74:]) == {"Article 5 says 25"}
    assert texts(spark, []) == []


def test_a_copy_beside_a_page_deletes_nothing_of_its_own():
    page = ["top", "a", "b", "end"]
    assert list(own_lines([page, [*page, "c"], ["top", "x", "end"]]))[0] == ["a", "b"]
    assert list(own_lines([page])) == [page]


def test_neighbours_tell_a_page_s_articles_from_the_site_s(spark):
    def page(i):
        return f"<nav>Menu {i}</nav><article><h2>Editor's choice</h2>Buy a kite</article><article>Page {i}<p>says {i * i}<p>The end</article>"

    rows = [(f"http://a.example/{i:03}", page(i)) for i in range(40)]
    # Near copies on another host: one line differs, and all else stays.
    rows += [("http://b.example/" + x, f"<article>One<p>Two<p>{x}</article><article>More</article>") for x in "abcd"]
    found = texts(spark, rows)
    assert found == [f"Page {i} says {i * i} The end" for i in range(40)] + [f"One Two {x} More" for x in "abcd"]


def test_an_open_button_does_not_hide_the_line_around_it():
    assert page_lines("<p>before<button>press<p>after")[1] == ["before", "after"]
    assert page_lines("<article>one <b class=share>tell</b> two<p>three</article>") == (True, ["one two", "three"])


def test_job_returns_every_page(spark, odd_dir):
    found = jobs.main_texts(spark, odd_dir)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    source = spark.read.parquet(f"{odd_dir}/pages.parquet")
    assert found.count() == source.count()
    want = {(r.page_id, " ".join(page_lines(r.html)[1])) for r in source.collect()}
    assert {(r.page_id, r.text) for r in found.collect() if r.n_chars == len(r.text)} == want
