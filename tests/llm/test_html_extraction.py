import html
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roughselect.llm import jobs
from roughselect.llm.alignment import common_subsequence
from roughselect.llm.html_extraction import extract_main_text
from roughselect.llm.html_lines import extract_text_lines
from tests.llm.corpus import generate_text, table
from tests.support import to_multiset, read_rows

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = [*"<>/=\"' &;!-ap", "<p>", "</p>", "<nav>", "<h1>", "&#", "9" * 5000]
LINE_LISTS = st.lists(st.integers(0, 4), max_size=14)


@settings(deadline=None, max_examples=300)
@given(LINE_LISTS, LINE_LISTS)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = lcs_length(i + 1, j + 1) + (left[i] == right[j])
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    indices = common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


@pytest.mark.parametrize(
    "markup, expected",
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f", ["a bc d", "e", "f"]),
        ("&amp;amp; &#233;&lt;p&gt; &#" + "0" * 5000 + "65;", ["&amp; é<p> A"]),
        ('<title>t</title><SCRIPT>x="</p>"</script ><style>p{}</style>', []),
        ("<!-- <p>c --> a < b", ["a < b"]),
        ('<a title="a > b" href=/x/>link</a> text<p class', ["link text"]),
        ("<nav><ul><li>m<li>n</nav>a</div></span><form><p>f</form><footer>f", ["a"]),
        (
            '<div class="ad"><div>x</div>y</div><div class="read has-sidebar">z</div>',
            ["z"],
        ),
        (
            "<header>site</header><article><header><h1>t</h2></header><p hidden>h<p>b",
            ["t", "b"],
        ),
        (
            '<p>a <span class="sponsored">x</span> b<section id="comments"><article><p>c',
            ["a b"],
        ),
        ('<div class="sidebar-layout">s<main>m</main></div>', ["m"]),
        (
            '<form><nav>n</nav><div id="sidebar-left"><article><h1>t</h1>a<form>f',
            ["t", "a"],
        ),
        (
            '<article class="comments-open"><h1>t</h1><p>a<div class="comments">c',
            ["t", "a"],
        ),
        ('<div class="promo"><article><h1>p</h1></article></div><article><p>a', ["a"]),
        ("<aside><article><h1>teaser</h1></article></aside>a", ["a"]),
    ],
)
def test_extract_text_lines(markup, expected):
    assert [text for _, text in extract_text_lines(markup)] == expected


@settings(deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert all(
        text and "\n" not in text for _, text in extract_text_lines("".join(fragments))
    )


def wrap_in_div_boilerplate(section, body):
    return f"<div>{section} home</div><div>{section} links</div>{body}<div>{section} imprint</div>"


def test_removes_lines_shared_with_nearest_url(spark):
    rows, expected = [], []

    def add_page(page_id, url, markup, expected_text):
        rows.append((page_id, url, markup))
        expected.append((page_id, url, expected_text))

    for i in range(30):
        section = ("blog", "news", "shop")[i % 3]
        first = generate_text(i, 9)
        second = generate_text(-i, 12)
        page = wrap_in_div_boilerplate(
            section, f"<p>{first}</p><div>Sign up</div><p>{second}</p>"
        )
        add_page(
            i,
            f"https://Site.example/{section}/{i:02d}?x={i}",
            page,
            f"{first}\n{second}",
        )
    add_page(40, "http://site.example/blog/00-print", rows[0][2], None)
    add_page(41, "http://site.example/news/04/#top", rows[4][2], expected[4][2])
    expected[30] = (*expected[30][:2], expected[0][2])
    for i in (50, 51):
        page = f"<article><p>Same words.</p><p>{i}</p><div>Tell a friend</div></article>more {i}"
        add_page(i, f"http://marked.example/{i}", page, f"Same words.\n{i}")
    add_page(60, "http://alone.example/blog/00", "<div>blog home</div>", "blog home")
    add_page(61, None, "<nav>menu</nav>text", "text")
    add_page(62, "http://odd.example/a", None, "")
    add_page(None, "http://odd.example/b", "<p>x" * 20_000, "\n".join("x" * 20_000))
    add_page(*rows[7], expected[7][2])
    result_df = extract_main_text(table(spark, rows, PAGES_SCHEMA)).drop(
        "n_shared_lines"
    )
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_empty_table(spark):
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_job_extracts_exact_article_text(spark, medium_data):
    expected = []
    for page in read_rows(medium_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    result_df = jobs.page_texts(spark, medium_data).drop("n_shared_lines")
    assert to_multiset(result_df.collect()) == to_multiset(expected)
