"""Tests for HTML text extraction. All pages and URLs are synthetic."""

import random

import pytest

from coinstrata.llm.html_extraction import extract_main_text
from coinstrata.llm.html_lines import Role, extract_visible_lines
from coinstrata.llm.queries import page_texts
from tests.compare import assert_rows, run_sql
from tests.llm.corpus import with_conflicting_columns


def run_extraction(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return extract_main_text(with_conflicting_columns(pages))


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p> a&amp;b\n <b>c</b>d&#233;<br>e<p>f", ["a&b cdé", "e", "f"]),
        (
            '<title>t</title><script>x="</p>"</script><!-- c --><style>p{}</style>a',
            ["a"],
        ),
        ("<p>a <span class='ad'>buy</span>b<div hidden><p>c</div>", ["a b"]),
        ("<p class=notice>a<p>1 < 2<![oops[x]]>", ["1 < 2"]),
        (
            "<nav><li>a</nav><form><main>b</main></form><div id=comments><article>c",
            ["b"],
        ),
        (
            "<header>a</header><article><header>b</header>c<footer>d</footer>",
            ["b", "c"],
        ),
        ("<ul><li class=ad>a<li>b</ul><b><nav>c</b>d</nav>", ["b"]),
        ("<P TITLE='a>b'>c<svg/>d<span hidden>e", ["cd"]),
    ],
)
def test_parses_html_like_a_browser(html, lines):
    assert [
        line
        for line, role in zip(*extract_visible_lines(html))
        if role > Role.FURNITURE
    ] == lines


@pytest.mark.parametrize(
    "broken", ["<a ", "<!--", '<a b="', "<script>", "<div>", "</p>"]
)
def test_skips_long_runs_of_malformed_html(broken):
    assert extract_visible_lines(f"a&#{'9' * 5000};{broken * 100_000}")[0] == [
        "a\ufffd"
    ]


def test_removes_section_templates_across_range_partitions(spark):
    rows = [
        (
            i,
            f"https://big.test/{i // 2:03}/{i % 2}",
            wrap_in_divs(f"top {i // 2}", i, "end"),
        )
        for i in range(400)
    ]
    random.Random(0).shuffle(rows)
    actual = run_extraction(spark, rows).select(
        "page_id", "text", "partner_id", "n_shared_lines"
    )
    assert_rows(actual, [(i, str(i), i ^ 1, 2) for i in range(400)])


def test_handles_reordered_lines_duplicates_article_tags_and_edge_cases(spark):
    article = "<p>teaser {0}<article><h1>title {0}</h1><p>quoted</p><div>share</div></article>"
    numbers = list(map(str, range(20_000)))
    rows = [
        (1, "http://a.test/1", wrap_in_divs("moved", "one", "two", "mine")),
        (2, "https://WWW.A.test:443/2#top", wrap_in_divs("one", "two", "moved")),
        *[(3, "http://b.test/story", wrap_in_divs("menu", "story"))] * 2,
        (4, "http://c.test/1", article.format(1)),
        (5, "http://c.test/2", article.format(2)),
        (6, None, wrap_in_divs("menu", "six")),
        (None, None, wrap_in_divs("menu", "seven")),
        (8, "not a url", None),
        (9, "http://d.test/1", wrap_in_divs(*numbers)),
        (10, "http://d.test/2", wrap_in_divs("ten", *numbers[1:])),
    ]
    assert_rows(
        run_extraction(spark, rows).select("page_id", "text", "partner_id"),
        [
            (1, "moved\nmine", 2),
            (2, "moved", 1),
            *[(3, "menu\nstory", None)] * 2,
            (4, "title 1\nquoted", 5),
            (5, "title 2\nquoted", 4),
            (6, "menu\nsix", None),
            (None, "menu\nseven", None),
            (8, "", None),
            (9, "0", 10),
            (10, "ten", 9),
        ],
    )


def test_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected_sql = r"""
        SELECT page_id, replace(replace(trim(regexp_replace(
            regexp_replace(regexp_extract(html, '(?s)<article>.*</article>'), '\s+', ' ', 'g'),
            '( ?<[^>]*> ?)+', chr(10), 'g'), chr(10)), '&quot;', '"'), '&amp;', '&')
        FROM pages"""
    texts = page_texts(spark, sample_dir).select("page_id", "text")
    assert_rows(texts, run_sql(expected_sql, sample_dir)[1])


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).collect() == []
