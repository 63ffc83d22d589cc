"""Main text of pages that mark their story well, wrongly or not at all. All pages are made up for the test."""

import pytest

from firmlens.llm.main_text import extract_main_text, main_text

STORY = "The harbour was quiet when the first boats came back, and nobody on the pier spoke of the storm."

PAGES = {
    "comments marked as articles": (
        f"<main><h1>Boats</h1><p>{STORY}</p><p>The end.</p><section id='comments'><article>{STORY} I agree.</article><article>Me too</article></section></main>",
        f"Boats {STORY} The end.",
    ),
    "unnamed comments marked as articles": (f"<main><h1>Boats</h1><p>{STORY}</p><article><p>Nice one, thanks</p></article></main>", f"Boats {STORY}"),
    "comment inside the article": (f"<article><p>{STORY}</p><article>I agree</article></article>", STORY),
    "teaser marked as article": (f"<div><h1>Boats</h1><p>{STORY}</p></div><article><a href='/x'>Read more</a> on fish</article>", f"Boats {STORY}"),
    "names that are slugs": (
        f"<article><h2 id='share-prices'>Share prices</h2><p>{STORY}</p><section id='search-for-survivors'><p>Found.</p></section></article>",
        f"Share prices {STORY} Found.",
    ),
    "page in one form": (f"<body><form id='page'><nav>Menu</nav><h1>Boats</h1><p>{STORY}</p></form></body>", f"Boats {STORY}"),
    "form beside the story": (f"<div><p>{STORY}</p></div><form><p>Your name</p></form>", STORY),
    "longer notice": (f"<div class='cookie-notice'>{STORY} {STORY}</div><article><p>{STORY}</p><p>x</p></article><footer>{STORY}</footer>", f"{STORY} x"),
    "advert never closed": (f"<div class='ad'>Buy<article><p>{STORY}</p></article>", STORY),
    "several articles": (f"<article><p>{STORY}</p></article><article><p>{STORY}</p></article>", f"{STORY} {STORY}"),
    "references and white space": ("<article><p>Salt &amp;\n  sea&nbsp;air</p></article>", "Salt & sea air"),
    "nothing but a menu": ("<nav>Menu</nav>", ""),
    "no markup": ("plain text", "plain text"),
}


@pytest.mark.parametrize("name", PAGES)
def test_story_is_found(name):
    page, story = PAGES[name]
    assert main_text(page) == story


def test_odd_rows_and_columns(spark):
    rows = [(1, None, "kept"), (2, "", "kept"), (3, f"<article>{STORY}</article>", None), (3, f"<article>{STORY}</article>", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, n_chars string")
    found = sorted((r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect() if r.page_id < 3)
    assert found == [(1, "", "kept"), (2, "", "kept")]
    assert extract_main_text(pages).where("page_id = 3").select("text").collect() == [(STORY,), (STORY,)]
    assert extract_main_text(pages.limit(0)).count() == 0
