"""What is and what isn't the main text of a page.  All pages here are made up for the tests."""

from __future__ import annotations

import time

import pytest

from opsframe.llm import pages

STORY = "<p>The mill stood by the river.</p><p>Nobody remembered its keeper.</p>"
TEXT = ["The mill stood by the river.", "Nobody remembered its keeper."]


def read(html):
    return pages.read_page(html, frozenset())[0]


@pytest.mark.parametrize("page", [
    f'<form runat="server"><nav>Menu</nav><article>{STORY}</article></form>',
    f'<form runat="server"><div>{STORY}</div></form><footer>End</footer>',
    f'<div class="social">{STORY}</div>',
    f'<div class="mt-4 hidden-x md:hidden">{STORY}</div>',
    f'<div class="mt-4 hidden md:block">{STORY}</div>',
    f'<aside><article>{STORY}</article></aside>',
    f'<div class="comments"><article>Me too</article></div><article>{STORY}</article>',
    f'<article>{STORY}<article class="comment">Me too</article></article>',
    f'<main-nav>{STORY}</main-nav>',
    f'<div title="5 > 4" data-x=\'a"b\'>{STORY}</div>',
    f'<a name="x""></a>{STORY}',
    f'<DIV>{STORY}<!-- <p>no</p> --><p hidden>no</p><p style="display: none">no</p><p aria-hidden="true">no</p></DIV>',
])
def test_story_stays(page):
    assert read(page) == TEXT


def test_attributes_are_read_by_name():
    assert read('<p title="a hidden gem">Story</p>') == ["Story"]
    assert pages.attributes(' a=1 B = "x y" c data-d=\'"\' e') == {"a": "1", "b": "x y", "c": "", "data-d": '"', "e": ""}


@pytest.mark.parametrize("name", ["cookie-bar", "main-menu", "ad-slot", "related-posts", "comment-list", "ads", "x sidebar", "newsletter_box"])
def test_named_parts_go(name):
    assert read(f'{STORY}<div class="{name}">Something else entirely</div>') == TEXT
    assert read(f'<div id="{name}">Something else</div><h1>Mill</h1>{STORY}') == ["Mill", *TEXT]


@pytest.mark.parametrize("name", ["no-sidebar", "main-content", "with-comments", "post", "admin", "addresses"])
def test_other_names_mean_nothing(name):
    assert read(f'<p>First</p><div class="{name}">{STORY}</div>') == ["First", *TEXT]


@pytest.mark.parametrize("part", ["<a b ", "<!", "<a b='", '<a b="', "<div>", "<p><span>", "</p>", "<li>", "<", "<script>", "<a =", "<table><td>", "<!--"])
def test_broken_pages_take_time_in_proportion(part):
    html = STORY + part * (1_000_000 // len(part))
    began = time.perf_counter()
    assert read(html)[:1] == TEXT[:1]
    pages.read_page(html, None)
    assert time.perf_counter() - began < 20


def test_template_of_one_section_of_a_large_host(table):
    note = "<div><b>Join</b> our club today</div>"
    rows = [(i, f"https://a.example/{'news' if i < 12 else 'shop'}/{i}", f"<body>{note if i < 12 else ''}<p>Story {i}</p><p>Thanks.</p>") for i in range(60)]
    rows += [(100 + i, f"https://a.example/news/copy/{i}", f"<body>{STORY}") for i in range(30)]  # one article under many addresses
    got = {r.page_id: r.text for r in pages.extract_text(table(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story 3" and got[40] == "Story 40" and got[110] == "\n".join(TEXT)
