"""Pages with faults that browsers forgive keep their article; the pages are made up for these tests."""

import time

import pytest

from vigil.llm.html_text import main_text

PARAGRAPHS = [f"Paragraph number {i} has some words, commas, and it's long enough to count." for i in range(7)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


@pytest.mark.parametrize("fault", ["<img alt='Bob's dog'>", "<p title=it's></p>", '<p class="a""></p>', "<img alt=\"2 > 1\">", "<br/ x=1>", "<svg>", "</nothing>"])
def test_stray_quotes_and_tags_cost_no_text(fault):
    text = main_text("<article>" + BODY.replace("</p>", f"</p>{fault}", 1) + "</article>")
    assert text.splitlines()[0] == PARAGRAPHS[0] and text.splitlines()[-6:] == PARAGRAPHS[1:]
    assert "<" not in text and "=" not in text


@pytest.mark.parametrize("attribute", ["class=share-price", "class='related-work'", "id=noticeText", "data-id=sidebar", "alt='class=ad'"])
def test_names_that_speak_of_the_content_cost_no_text(attribute):
    assert "Inside." in main_text(f"<article>{BODY}<div {attribute}><p>Inside.</p></div></article>")


@pytest.mark.parametrize("attribute", ["class=ad", "class='x ad-box'", "id=cookieBanner", "role=complementary", "hidden", "style='display: none'", "aria-hidden=true"])
def test_marked_parts_are_left_out(attribute):
    assert main_text(f"<article>{BODY}<div {attribute}><p>Inside.</p></div></article>").splitlines() == PARAGRAPHS


def test_a_header_holds_the_title_only_without_links():
    assert main_text(f"<body><header><h1>Title</h1></header><div>{BODY}</div>").splitlines() == ["Title", *PARAGRAPHS]
    assert main_text(f"<body><header><h1>Site</h1><a href=/>Home</a></header><div>{BODY}</div>").splitlines() == PARAGRAPHS


@pytest.mark.parametrize("unit", ["<script ", "<!--", "<a x='", '<a x="', "<svg>", "<title>", "<div>", "<p>x", "<a b=c'd "])
def test_time_grows_with_the_page(unit):
    def seconds(n):
        start = time.process_time()
        main_text(unit * n + BODY)
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.005)
