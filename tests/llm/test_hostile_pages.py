"""Pages made to be slow to read take time in proportion to their length."""

import time

import pytest

from heatsheet.llm import html_text

PAGES = {
    "tags never closed": "<a " * 330_000,
    "closing marks within quotes": '<a ">" ' * 150_000 + '"',
    "end tags without an element": "<div>" * 100_000 + "</p>" * 100_000,
    "deep nesting under a list": "<li><ul>" + "<x>" * 100_000 + "<li></li>" * 60_000,
    "hidden elements never closed": "<script " * 120_000,
    "unclosed comments": "<!-- " * 200_000,
}


@pytest.mark.parametrize("name", PAGES)
def test_megabyte_is_read_in_seconds(name):
    start = time.process_time()
    page = html_text.parse(PAGES[name] + "<p>end</p>")
    assert time.process_time() - start < 20
    assert page.text or name in ("unclosed comments", "hidden elements never closed")


def test_quotes_and_stray_tags():
    page = html_text.parse("<div title='a > b'>one</span></p><p>two<p>three</div></div>four<a href=\"x>y</a> five")
    assert page.text == ["one", "two", "three", "foury five"]
