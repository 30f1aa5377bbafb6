"""Main text of made-up pages."""

import pytest

from tallystream.llm.pages import extracted, main_text

LONG = "Running text goes on for a good while, sentence after sentence, so that it has few tags."
MENU = "<ul>" + "".join(f"<li><a href='/{i}'>Item {i}</a></li>" for i in range(8)) + "</ul>"


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just &eacute; text &lt;b&gt;\n here", "just é text <b> here"),
        (f"<nav>{MENU}</nav><article><h1>T</h1><p>{LONG}<br>x<p>Short.<p><b>{LONG}</b> y</article><footer>f</footer>", f"T\n{LONG} x\nShort.\n{LONG} y"),
        (f"<div>{MENU}</div><div><h2>Head</h2><p>{LONG}</p><p>Ok.</p><p>{LONG}</p></div><div>{MENU}</div>", f"Head\n{LONG}\nOk.\n{LONG}"),
        (f"<main><header><h1>T</h1></header><p>{LONG}</p><aside>{LONG}</aside><form>{LONG}</form><div class='cookie-notice'>{LONG}</div><section id='comments'><p>{LONG}</p></section></main>", f"T\n{LONG}"),
        (f"<script>var a='<p>';</script><style>p{{}}</style><!-- {LONG} --><p>{LONG}", LONG),
        ("<nav>menu</nav>", ""),
        (f"<main><article>{'<p>' + LONG + '</p>'}</article><article><p>Short one.</p><p>{LONG}</p></article></main>", f"{LONG}\nShort one.\n{LONG}"),
        ("<main>" + "".join("<article>" + f"<p>{LONG}</p>" * n + "</article>" for n in (10, 3)) + "</main>", "\n".join([LONG] * 13)),
        (f"<h1>Title</h1><div>{MENU}</div><div>{f'<p>{LONG}</p>' * 12}</div><div><h2>End</h2><p>In short.</p></div><div>{MENU}</div>", "\n".join(["Title"] + [LONG] * 12 + ["End", "In short."])),
        (f"<article><p>{LONG}</p><div class='social-history'><p>{LONG}</p></div><section id='related-work'><p>Few.</p></section><div class='related-posts'>{LONG}</div></article>", f"{LONG}\n{LONG}\nFew."),
        (f"<main><h1>Title</h1><article><p>{LONG}</p></article><div>{MENU}</div></main><div><h3>Elsewhere</h3></div>", f"Title\n{LONG}"),
        (f"<article><p>{LONG}</p><p>broken <b", f"{LONG}\nbroken"),
        ("<article>" + "<p>word</p>" * 3000 + "</article>", "\n".join(["word"] * 3000)),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


def test_every_row_has_a_text(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (None, None, f"<p>{LONG}é", "y"), (3, "v", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extracted(pages).collect()), key=str) == sorted([(1, "u", "", 0)] * 2 + [(None, None, LONG + "é", len(LONG) + 1), (3, "v", "", 0)], key=str)
    assert extracted(pages.limit(0)).count() == 0
