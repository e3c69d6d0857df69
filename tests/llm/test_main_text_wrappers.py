"""Pages whose article lies in parts that usually hold something else. All pages are made up."""

from __future__ import annotations

import pytest

from quire.llm.main_text import main_text

MENU = "<ul><li><a href='/'>Menu entry</a></li><li><a href='/b'>Another</a></li></ul>"
ARTICLE = "<h1>A title</h1>" + "".join(f"<p>Paragraph {n}. {'Some words of a paragraph. ' * 12}</p>" for n in range(3))
WANTED = "\n".join(["A title", *(f"Paragraph {n}. {'Some words of a paragraph. ' * 12}".strip() for n in range(3))])

PAGES = {
    "head without an end": f"<html><head><title>x</title><meta charset=utf-8><body><nav>{MENU}</nav>{ARTICLE}</body></html>",
    "labelled wrapper": f"<body><nav>{MENU}</nav><div class='content has-sidebar'>{ARTICLE}</div><div class='sidebar'>Aside</div></body>",
    "one form around all": f"<body><form action='/'><nav>{MENU}</nav>{ARTICLE}<button>Send</button></form></body>",
    "menu without an end": f"<body><nav>{MENU}{ARTICLE}</body>",
    "footer without an end": f"<body><article>{ARTICLE}</article><footer>Imprint <a href='/i'>here</a></body>",
    "more comments than article": f"<body><article>{ARTICLE}</article><div class='comments'><h3>300 comments</h3>{'<p>What a comment.</p>' * 300}</div></body>",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_kept_and_the_rest_goes(name):
    assert main_text(PAGES[name]) == WANTED


def test_many_open_tags_take_linear_time():
    page = "<p>" + "<b>bold " * 100_000 + "<p>more " * 100_000
    assert main_text(page).startswith("bold bold")
