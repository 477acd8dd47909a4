"""Tests for main text extraction from HTML pages. All sites and pages here are synthetic."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import jobs, main_text
from shelfcast.llm.host_streams import HostStream
from shelfcast.llm.main_text import extract_main_text
from shelfcast.llm.page_layout import (
    FURNITURE,
    UNMARKED,
    Line,
    extract_layout,
    select_main_column,
)
from tests.llm import corpus
from tests.llm.corpus import to_multiset
from tests.support import NO_BROADCAST_CONF, session_settings, table

PAGE_SCHEMA = "page_id bigint, url string, html string"
NOTICE = "Our shop is closed on the first Monday of every month."
BODY = " ".join([NOTICE] * 10)


def generate_sentence(seed, n_words=25):
    return " ".join(corpus.generate_text(seed, n_words).split())


def extract_single_page_text(page):
    return [
        x.text
        for x in select_main_column(
            [line for line in extract_layout(page) if line.zone != FURNITURE]
        )
    ]


def extract(spark, rows, **options):
    result_df = extract_main_text(table(spark, rows, PAGE_SCHEMA), **options)
    return [row.text for row in sorted(result_df.collect())]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a<b>b</b> &lt;c&gt;&#233;&amp;amp;\n\t d<br>e<p> <p>f",
            ["ab <c>é&amp; d", "e", "f"],
        ),
        (
            '<script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no -->1 < 2<svg><a>no',
            ["1 < 2"],
        ),
        (
            '<title>no</title><p title="a>b" data=it\'s>yes</p><p hidden>no</p><img src="x',
            ["yes"],
        ),
        ("<nav>no</nav><header>no</header><p>yes<aside>no</aside><footer>no", ["yes"]),
        (
            '<div class="cookie-bar">no</div><p>yes<div id="userComments"><p>no</div>',
            ["yes"],
        ),
        ('<p>yes <span class="ad">no</span>too<form><p>no</form>', ["yes too"]),
        (
            "<ul><li><a href=x>no</a><li><a href=y>no</a></ul><p>see <a href=z>it</a>",
            ["see it"],
        ),
        ("<p>no<article><header><h1>a</h1></header><p>b<article>no", ["a", "b"]),
        ('<form><div class="with-sidebar"><h1>a</h1><p>b</div></form>', ["a", "b"]),
        (
            "<div>no</div><main><p>a</p><table><tr><td>b<td>c</table></main>",
            ["a", "b", "c"],
        ),
        (
            "<div class=x1><h1>a</h1><p>long text</div><div class=x2><p>no</div>",
            ["a", "long text"],
        ),
        ("<nav>no</nav><article></article><p>no", []),
        (f"<form><nav>no</nav><p>{BODY}</form>", [BODY]),
        (f"<article></article><div class=comments>{BODY}</div>", []),
        (
            f"<div class=x><h1>a</h1><p>{BODY}</div><div class=y><p>{BODY}<p>{BODY}",
            ["a", BODY],
        ),
        (
            f"<div class=x><h1>a</h1></div><div><p>no</div><div class=y><p>{BODY}",
            ["a", BODY],
        ),
        ("<h1>no</h1><article><h1>a</h1></article>", ["a"]),
        ('<h1>a</h1><p>no<div class="entry-content">b</div>', ["a", "b"]),
        ("<div>" * 50_000 + "deep &#" + "9" * 5000, ["deep \N{REPLACEMENT CHARACTER}"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_main_text_using_markup_only(page, expected):
    assert extract_single_page_text(page) == expected


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &!-x", "<p>", "</b>", "<b>", "<li>", "<td", "<script"]
        )
    )
)
def test_arbitrary_markup_yields_nonempty_normalized_lines(fragments):
    assert all(
        x.text and x.text == " ".join(x.text.split())
        for x in extract_layout("".join(fragments))
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=12), max_size=6),
    st.integers(1, 4),
)
def test_suffix_array_counts_distinct_pages(pages, min_pages):
    stream = HostStream([[Line(word, UNMARKED) for word in page] for page in pages], 3)
    page_counts = Counter(
        ngram for page in pages for ngram in set(zip(page, page[1:], page[2:]))
    )
    substrings, n_pages = stream.repeats(min_pages)
    order = substrings.argsort()
    actual_counts = stream.count_pages(substrings[order])
    assert sorted(actual_counts) == sorted(
        n for n in page_counts.values() if n >= min_pages
    )
    assert n_pages[order].tolist() == actual_counts.tolist()


def test_job_extracts_exact_article_text(spark, medium_dir):
    expected = []
    for page_id, url, page in corpus.read_sample_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert to_multiset(
        jobs.html_main_text(spark, medium_dir).drop("n_template_words")
    ) == to_multiset(expected)


def test_removes_unmarked_boilerplate_only_within_same_host(spark):
    urls = [
        "http://a.test/1",
        "HTTPS://user@A.test:8080?2",
        "http://b.test/",
        None,
        "no host",
    ]
    template = "<p>{0}<p>{1} {0} {2}<p>{0} ({3})"
    pages = [
        template.format(NOTICE, generate_sentence(n), generate_sentence(-n - 9), n)
        for n in range(5)
    ]
    texts = extract(spark, list(zip(range(5), urls, pages)))
    assert texts[:2] == [
        f"{generate_sentence(n)} {generate_sentence(-n - 9)}" for n in range(2)
    ]
    assert texts[2:] == [page[3:].replace("<p>", "\n") for page in pages[2:]]


def test_removes_marked_article_text_only_if_on_nearly_all_pages(spark):
    quote = generate_sentence(99)
    articles = [[generate_sentence(n), *[quote] * (n < 5)] for n in range(10)]
    pages = ["<p>".join(["<article>", *blocks, NOTICE]) for blocks in articles]
    rows = [(n, "//a.test", page) for n, page in enumerate(pages)]
    duplicates = [(10 + n, "//mirror.test", f"<article><p>{quote}") for n in range(5)]
    assert extract(spark, rows + duplicates) == [
        *map("\n".join, articles),
        *[quote] * 5,
    ]


def test_aggregates_page_counts_across_sections_of_large_host(spark):
    frequent = generate_sentence(-1000)
    infrequent = generate_sentence(-2000)
    # 121 of 400 pages just meets the boilerplate threshold.
    pages = [
        [*[frequent] * (n < 121), generate_sentence(n), *[infrequent] * (n >= 280)]
        for n in range(400)
    ]
    rows = [
        (n, "http://big.test/", "<p>".join(blocks)) for n, blocks in enumerate(pages)
    ]
    expected = [
        "\n".join(block for block in blocks if block != frequent) for blocks in pages
    ]
    assert extract(spark, rows) == expected
    with session_settings(spark, NO_BROADCAST_CONF):
        assert extract(spark, rows, section_bytes=2000) == expected


def test_candidates_per_host_do_not_grow_with_page_count(spark, monkeypatch):
    """With one page per section, every substring of the host is emitted."""
    candidate_counts = []
    original_attach = main_text._attach

    def spy_attach(sections, per_host, how):
        candidate_counts.extend(len(row[-1]) for row in per_host.collect())
        return original_attach(sections, per_host, how)

    monkeypatch.setattr(main_text, "_attach", spy_attach)
    rows = [
        (n, "http://big.test/", f"<p>{NOTICE}<p>{generate_sentence(n)}")
        for n in range(300)
    ]
    assert extract(spark, rows, section_bytes=1) == [
        generate_sentence(n) for n in range(300)
    ]
    assert candidate_counts == [len(NOTICE.split()) - 5] * 2


def test_handles_edge_cases_extra_columns_and_empty_input(spark):
    long_text = generate_sentence(1, 200_000)
    rows = [(1, "//a", None), (2, None, ""), (None, "//a", "x"), (3, "//a", long_text)]
    rows.append((4, "//b", NOTICE))
    df = corpus.with_conflicting_columns(table(spark, [*rows, rows[-1]], PAGE_SCHEMA))
    expected = [(page_id, url, page or "") for page_id, url, page in [*rows, rows[-1]]]
    assert to_multiset(extract_main_text(df).drop("n_template_words")) == to_multiset(
        expected
    )
    assert extract_main_text(df.limit(0)).collect() == []
