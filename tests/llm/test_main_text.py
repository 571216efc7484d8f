"""Main text of made-up pages, and the minimum cut against trying every labelling."""

import itertools
import random
import time

import pytest

from basinlake.llm.extraction import main_text, minimum_cut

TEXT = "A long sentence about rivers and stones that runs on for many more words than any menu has."
NOTE = "This is one full sentence that tells readers about something else than what they came to read here."


@pytest.mark.parametrize("name", ["cookie-bar", "comment-list", "site-footer", "ad-container", "main-nav", "sidebar-left", "share-buttons", "siteFooter",
                                  "reader-comments", "newsletter_box", "notice"])
def test_composed_names_mark_page_parts(name):
    assert main_text(f'<div><p>{TEXT}</p><p>{TEXT}</p></div><div class="{name}"><p>{NOTE}</p></div>') == f"{TEXT} {TEXT}"


@pytest.mark.parametrize("name", ["layout has-sidebar", "entry-header", "post-content", "section-header", "comments-open", "no-comments", "addendum", "headline"])
def test_names_of_the_article_keep_it(name):
    assert main_text(f'<div class="{name}"><p>{TEXT}</p></div>') == TEXT


@pytest.mark.parametrize("opening", ['<div id="comments">', '<ol class="comment-list"><li><article class="comment-body">', '<div class="sidebar">', '<div class="cookie-notice">'])
def test_page_parts_stay_out_however_long(opening):
    assert main_text(f"<div><p>{TEXT}</p></div>{opening}" + f"<p>{NOTE}</p>" * 12) == TEXT


def test_minimum_cut_equals_trying_every_labelling():
    random.seed(3)
    for _ in range(150):
        n = random.randint(1, 8)
        keep, drop = ([float(random.choice([0, 1, 2, 3, 5, 1000])) for _ in range(n)] for _ in range(2))
        edges = [(*random.sample(range(n), 2), random.choice([0.5, 1.0, 2.0])) for _ in range(random.randint(0, 2 * n) if n > 1 else 0)]
        price = lambda label: (sum(d if kept else k for kept, k, d in zip(label, keep, drop)) + sum(s for a, b, s in edges if label[a] != label[b]))
        labels = list(itertools.product((False, True), repeat=n))
        least = min(map(price, labels))
        best = [label for label in labels if price(label) == least]
        assert minimum_cut(keep, drop, edges) == [all(column) for column in zip(*best)]


@pytest.mark.parametrize("piece", [f"<p>{TEXT}</p><div><a href=x>More</a></div>", "<div>word", "<ul><li>Item</li><li>A longer item with a few more words in it.</li></ul>"])
def test_time_grows_with_the_page(piece):
    started = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - started < 30
