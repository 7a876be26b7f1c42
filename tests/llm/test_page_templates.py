import html
import re

import pytest

from routerisk.llm import page_templates, queries
from routerisk.llm.page_templates import extract_main_text
from tests.llm.support import make_dataframe, generate_sentence
from tests.support import assert_same_rows, read_rows

# Synthetic HTML mapped to its expected text. Each host has one page, so extraction relies on markup alone.
STANDALONE_PAGES = {
    None: "",
    "": "",
    "plain &amp; simple,\n 1 < 2": "plain & simple, 1 < 2",
    "<P>One<b>word<br>two&nbsp;&#x1F600;<p>&amp;amp; &lt;p&gt;</i></div>": "Oneword two 😀 &amp; <p>",
    "<title>T</title><script>'</p>'</script><style>p{}</style><p title='a>b'>Text<!-- <p>no --></p><!-- cut": "Text",
    "<nav>Menu</nav><article></article><footer>Foot</footer>": "",
    "<header><h1>Site</h1></header><div class=cookie-notice>Accept</div><main><article><header><h1>Head</h1></header>"
    "<p>Body <a href=x>link</a>.<div class='ad slot'>Buy</div><ul><li>One<li>Two</ul><p hidden>No</p>"
    "<form><label>Mail</label><button>Go</button></form><section id=comments><article><p>First!</article></section>"
    "</article><aside>Side</aside></main>": "Head Body link. One Two",
    f"<form><div class='with-sidebar'><h1>Head</h1><p>{'word ' * 60}</div></form>": "Head"
    + " word" * 60,
    "<div>" * 3000 + "deep": "deep",
    "<article>" + "<p>long text" * 60_000: " ".join(["long text"] * 60_000),
}


def make_non_semantic_page(seed):
    """Return an HTML page without semantic markup and its expected article text."""
    title = generate_sentence(seed, 6)
    paragraphs = [generate_sentence(f"{seed} {i}", 60) for i in range(seed % 5)] + [
        f"End {seed}"
    ]
    comments = (
        f"<div class=r><b>u{i}</b><p>{generate_sentence(f'{seed}r{i}', 15)}</div>"
        for i in range(seed % 3)
    )
    source = f"""<html><body><div class=a><p>Welcome to our site<p>{generate_sentence("about", 200)}</div>
        <div class=b>{generate_sentence(f"offer {seed}", 8)}</div>
        <div class=c><h1>{title}</h1>
        <div class=d><p>{"<p>".join(paragraphs)}<div class=e>Tell a friend</div></div></div>
        <div class=f>{"".join(comments)}</div><div class=g>Imprint</div></body></html>"""
    return source, " ".join([title, *paragraphs])


@pytest.mark.parametrize("layout", [None, "as_if_large"])
def test_extracts_articles_from_non_semantic_pages_using_host_template(
    spark, request, layout
):
    if layout:
        request.getfixturevalue(layout)
    pages = [
        (
            seed,
            f"https://{'ab'[seed % 2]}.example/{seed}",
            *make_non_semantic_page(seed),
        )
        for seed in range(40)
    ]
    extracted_df = extract_main_text(
        make_dataframe(spark, "pages", [page[:3] for page in pages])
    )
    assert_same_rows(
        extracted_df, [(page_id, url, text) for page_id, url, _, text in pages]
    )


def test_handles_standalone_pages_and_edge_cases(spark):
    pages = [
        (i, f"http://host{i}.example", *page)
        for i, page in enumerate(STANDALONE_PAGES.items())
    ]
    pages += [
        (None, None, "<p>No id", "No id"),
        (50, "not a url", "<p>No host", "No host"),
    ]
    pages += [
        (51, "http://copies.example/", "<nav>Menu</nav><p>The same", "The same")
    ] * 6
    extracted_df = extract_main_text(
        make_dataframe(spark, "pages", [page[:3] for page in pages])
    )
    assert_same_rows(
        extracted_df, [(page_id, url, text) for page_id, url, _, text in pages]
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<main><h1>{}</h1><p>{}</p><div class=body>{}</div><p>{}</p></main>",
        "<div class=a><h1>{}</h1><div class=b>{}</div><div class=c>{}</div><div class=d>{}</div></div><div>Shop</div>",
        "<div class=a><h2>{}</h2><p>{}</p><div class=body>{}</div><p>{}</p></div><div>Shop</div>",
    ],
)
def test_keeps_text_from_siblings_of_largest_container(spark, layout):
    # Synthetic pages: six share a template, and two have no host.
    articles = [
        [generate_sentence(f"{seed} {n_words}", n_words) for n_words in (4, 20, 120, 8)]
        for seed in range(8)
    ]
    urls = ["http://a.example/"] * 6 + [None] * 2
    pages = [
        (seed, urls[seed], "<nav>Menu</nav>" + layout.format(*blocks))
        for seed, blocks in enumerate(articles)
    ]
    extracted_df = extract_main_text(make_dataframe(spark, "pages", pages)).select(
        "page_id", "text"
    )
    assert_same_rows(extracted_df, enumerate(map(" ".join, articles)))


def test_frequently_quoted_passage_is_not_removed_as_boilerplate(spark):
    articles = [
        [
            generate_sentence(seed, 20),
            *["A famous line", "and its end"] * (seed % 3 > 0),
        ]
        for seed in range(12)
    ]
    pages = [
        (seed, "http://a.example/", f"<article><p>{'<p>'.join(blocks)}")
        for seed, blocks in enumerate(articles)
    ]
    extracted_df = extract_main_text(make_dataframe(spark, "pages", pages)).select(
        "page_id", "text"
    )
    assert_same_rows(extracted_df, enumerate(map(" ".join, articles)))


def test_token_classes_must_be_ordered_and_nested():
    def get_valid_classes(tokens):
        arrangements = page_templates._hash_arrangements(
            tokens, {"<": 1, "|": 1, ">": 1, "(": 2, ")": 2}
        )
        return {
            class_id
            for class_id, order_hash in arrangements.items()
            if order_hash is not None
        }

    assert get_valid_classes("<()()|x()>") == {1, 2}
    assert (
        get_valid_classes("<(|)>")
        == get_valid_classes("<())(|>")
        == get_valid_classes("(<)|>")
        == {1}
    )


@pytest.mark.parametrize("data", ["tiny_dir", "month_dir"])
def test_page_texts_returns_full_article_for_every_page(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for page in read_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)
