"""Main text of ordinary pages, made up for these tests, and of layouts the model was not trained on."""

import pytest

from tabclass.llm.html_extraction import MainTextModel, labelled_pages

HEAD = "The river"
FIRST = "The first paragraph tells a long story about a river that runs through the old town."
LAST = "The second paragraph goes on with the story and says where the river ends in the sea."
TOP, ALL = f"<h1>{HEAD}</h1><p>{FIRST}</p>", [HEAD, FIRST, LAST]
PAGES = {
    "plain": (f"<nav><a href='/'>Home</a></nav><article>{TOP}<p>{LAST}</p></article><footer>Imprint</footer>", ALL),
    "comments inside": (f"<article>{TOP}<p>{LAST}</p><section class='comments'><h3>Comments</h3><p>I liked this one very much, thank you.</p></section></article>", ALL),
    "comments after": (f"<main>{TOP}<p>{LAST}</p></main><div id='comments'><div class='comment'><p>I liked this one very much.</p></div></div>", ALL),
    "form inside": (f"<article>{TOP}<form><p>Subscribe to our newsletter today.</p><input></form><p>{LAST}</p></article>", ALL),
    "advert inside": (f"<article>{TOP}<div class='ad'>Buy cheap shoes now.</div><p>{LAST}</p></article>", ALL),
    "sidebar inside": (f"<article>{TOP}<aside><p>Read more about other rivers in our archive.</p></aside><p>{LAST}</p></article>", ALL),
    "open head, no body": (f"<html><head><title>x</title><article>{TOP}<p>{LAST}</p></article>", ALL),
    "a paragraph that is a link": (f"<article><p>{FIRST}</p><p><a href='/x'>{LAST}</a></p></article>", [FIRST, LAST]),
    "nothing around": (f"<p>{FIRST}</p><p>{LAST}</p>", [FIRST, LAST]),
    "many short blocks": ("<div class='ad'>Buy shoes.</div><article>" + "<p>Yes, yes.</p>" * 3000 + "</article>", ["Yes, yes."] * 3000),
    "no article": ("<nav><a href='/'>Home</a></nav><div class='ad'>Buy cheap shoes now.</div><footer>Imprint</footer>", []),
    "empty": ("", []),
}


@pytest.fixture(scope="module")
def model():
    return MainTextModel(labelled_pages())


@pytest.mark.parametrize("page", PAGES)
def test_ordinary_pages(model, page):
    html, blocks = PAGES[page]
    assert model.main_text(html) == "\n".join(blocks)


def test_layouts_kept_out_of_training(model):
    blocks = [(main, odds > 1) for tree, labels in labelled_pages(400, seed=99) for text, main, odds in zip(tree.texts, labels, model.odds(tree)) if text is not None]
    assert sum(main == found for main, found in blocks) > 0.98 * len(blocks)
