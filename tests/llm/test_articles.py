"""Articles of made-up web pages: odd markup, bare text, and pages that are broken throughout."""

import time

import pytest

from wayfarer.llm.html_text import element_model, extract_main_text, main_texts

TEXT = "This is a longer sentence of the article, with commas and a full stop. It goes on for a while."
MENU = "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>"
FOOT = "<footer>&copy; us</footer>"


@pytest.mark.parametrize("body, want", [
    (f"{MENU}<h1>Title</h1>{TEXT}<br><br>{TEXT} <b>Bold</b> end.<br>{FOOT}", f"Title {TEXT} {TEXT} Bold end."),
    (f"{TEXT}<br>{TEXT}", f"{TEXT} {TEXT}"),
    (f"{MENU}<article><p data-x=it's>{TEXT}</p><p title=Bob's>{TEXT}</p></article>{FOOT}", f"{TEXT} {TEXT}"),
    (f"{MENU}<article><p class=share-price>{TEXT}</p><p>{TEXT}</p></article>{FOOT}", f"{TEXT} {TEXT}"),
    (f"{MENU}<article><p>{TEXT}</p><div class='cookie-notice'>We use cookies</div><p>{TEXT}</p></article>", f"{TEXT} {TEXT}"),
    (f"<article><p title='a > b'>{TEXT}</p><noscript><div>Turn on scripts</div></noscript><svg><text>x</text></svg></article>", TEXT),
    (f"<script>if (a < b) '<p>no</p>'</script><style>p {{}}</style><article><p>{TEXT}<!-- <p>no</p> --></article>", TEXT),
])
def test_whole_articles(body, want):
    assert main_texts([f"<html><head><title>T</title></head><body>{body}</body></html>"], element_model()) == [want]


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<b><p></p>", "<svg>", "<script ", "<a b='", "<!--", "<!", "</x>", "<td><b>"])
def test_reading_time_grows_with_the_page_alone(piece):
    model, took = element_model(), []
    for size in (60_000, 240_000):
        start = time.process_time()
        main_texts([piece * (size // len(piece))], model)
        took.append(time.process_time() - start)
    assert took[1] < 10 * took[0] + 0.5


def test_pages_without_rows_and_very_long_ones(spark):
    rows = spark.createDataFrame([(1, f"<article>{f'<p>{TEXT}</p>' * 5000}</article>", "mine")], "page_id long, html string, names string")
    assert extract_main_text(rows).first().text == " ".join([TEXT] * 5000)
    assert extract_main_text(rows.limit(0)).count() == 0
