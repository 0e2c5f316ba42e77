"""Main text of pages: what belongs to an article stays, and broken pages take no longer. All pages are made up for the tests."""

import time

import pytest

from wardline.llm import html_text


def test_captions_links_and_names_inside_an_article_stay():
    page = """<nav><a href=/>Home</a></nav><article><h1>A title</h1><p>It was the first day of the year.</p>
    <figure><img src=x><figcaption>The harbour in 1901</figcaption></figure><p class="alert-text">He was alert.</p>
    <p>See <a href=x>the whole long report that was given to the town</a>.</p><p class="advert">Buy it now</p>
    <div class="related-posts"><p>More of this and that for you.</p></div>
    <ul><li><a href=a>One of the links.</a></li></ul></article><footer>Made by us</footer>"""
    assert html_text.main_text(page) == (
        "A title It was the first day of the year. The harbour in 1901 He was alert. "
        "See the whole long report that was given to the town.")


@pytest.mark.parametrize("broken", ["<script ", "<a ", '<a "', "<a x='\">", "<div></p>", "<!-- ", "</script ", "<", "<p class ", "<style>"])
def test_a_broken_page_is_read_in_linear_time(broken):
    start = time.process_time()
    assert html_text.main_text("<p>text</p>" + broken * (1_000_000 // len(broken))).startswith("text")
    assert time.process_time() - start < 10


def test_odd_pages():
    assert [html_text.main_text(page) for page in (None, "", "<", "<p", "a &lt; b", "<svg/><p>after</p>")] == ["", "", "<", "", "a < b", "after"]
