"""Tests that the HTML parser's fast paths preserve its output. All markup is synthetic."""

from hypothesis import example, given
from hypothesis import strategies as st

from shelfcast.llm.html_parsing import Page

HTML_FRAGMENTS = (
    "<p>|</p>|<P class='a>b'>|<li>|<ul>|</ul>|<b>|</b>|<br/>|<div hidden>|<div>|</div>|<svg>|"
    "<script a='>'>|</script >|<title>|</TITLE>|<!--|-->|<|</|>|a &amp; b| |\n|&nbsp;|word"
).split("|")


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_page_text_equals_joined_lines(fragments):
    page = Page("".join(fragments))
    assert page.text() == "\n".join(line for line, _ in page.lines())


@given(st.text(st.characters(categories=["Z", "Cc", "Cf", "Ll"])))
@example("a  b")
@example("a\N{NO-BREAK SPACE}b")
def test_collapses_whitespace_to_single_space(text):
    assert Page(text).text() == " ".join(text.split())


def test_repeated_tag_respects_parent_context():
    page = Page("<p>shown</p><div hidden><p>unseen</p></div><p>again")
    assert page.text() == "shown\nagain"
    assert [element.parent for element in page.elements if element.name == "p"] == [
        0,
        2,
        0,
    ]


def test_parses_long_and_short_tags_consistently():
    for href in ("x", "x" * 10_000):
        _, link = Page(f"<A HREF='{href}&amp;' href=other>").elements
        assert (link.name, link.attributes) == ("a", {"href": f"{href}&"})
