"""Test that articles rendered into synthetic site templates are extracted exactly."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.llm.main_text import extract_main_text
from patronlens.llm.markup import END, KIND_BITS, START, Page
from patronlens.llm.queries import page_texts, read_table
from patronlens.llm.templates import infer_templates
from patronlens.operators import joins
from patronlens.sources.tables import create_local_df
from tests.llm.support import in_order, generate_text, with_colliding_columns

HTML_FRAGMENTS = '<p> </p> <div> </div> <li> <td> </body> <a> <!-- --> < " x'.split()
COOKIE_NOTICE = "We keep small files on your device. " * 6
SEMANTIC_TEMPLATE = """<!doctype html><html><head><title>{title}</title><style>p {{}}</style></head>
    <body class="has-sidebar"><form id="all"><header><h1>The Paper</h1></header><nav>{menu}</nav>
    <div class="cookieBanner">{notice}</div><main><article><h1>{title}</h1>
    <div class="ad-slot">{advert}</div>{body}<script>let a = "</p>";</script></article>
    <section id="comments">{replies}</section></main><aside>{advert}</aside></form>
    <footer>{advert}</footer>"""
# No tag or class name identifies the boilerplate here; it is only detectable by comparing pages.
NON_SEMANTIC_TEMPLATE = """<div class="k1">{menu}</div><div class="k2"><p>{notice}</p></div>
    <div class="k3"><div class="k4"><h1>{title}</h1>{body}<p>Printed on recycled pixels.</p></div>
    <div class="k5">{replies}</div></div><div class="k6">{advert}</div>
    <div>All rights kept.</div>"""
TABLE_LAYOUT_TEMPLATE = """<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{notice}<br>{advert}</table>"""
SPLIT_CONTENT_TEMPLATE = """<div class="page with-sidebar"><div class="a"><h1>{title}</h1></div>
    <div class="b">{advert}</div><div class="c">{body}</div><div class="d">{replies}</div></div>"""
FLAT_LAYOUT = """<ul><li>{menu}</ul>
    <div><h2>{title}</h2>{body}<div><h3>Replies</h3>{replies}</div></div>"""
UNLABELED_LAYOUT = """<div><div>{menu}</div><div><h1>{title}</h1>{body}</div><div>{remarks}</div></div>"""


def generate_page(layout, seed):
    rng = random.Random(seed)
    title = generate_text(rng.random(), 5)
    paragraphs = [
        generate_text(rng.random(), rng.randint(30, 90))
        for _ in range(rng.randint(2, 6))
    ]
    replies = [
        f'<div class="k7"><h4>{generate_text(rng.random(), 2)}</h4><p>{generate_text(rng.random(), 70)}</p></div>'
        for _ in range(rng.randint(0, 8))
    ]
    page_html = layout.format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="".join(
            f'<a href="/{n}">{generate_text(rng.random(), 2)}</a> ' for n in range(6)
        ),
        notice=COOKIE_NOTICE,
        advert=generate_text(rng.random(), 12),
        replies="".join(replies),
        remarks="".join(replies).replace(' class="k7"', ""),
    )
    return page_html, " ".join([title, *paragraphs])


def create_pages_df(spark, rows):
    rows_with_ids = (
        (page_id, url, page_html) for page_id, (url, page_html, *_) in enumerate(rows)
    )
    return create_local_df(
        spark, rows_with_ids, "page_id bigint, url string, html string"
    ).repartition(3)


def assert_extracted(spark, rows):
    actual = in_order(
        extract_main_text(with_colliding_columns(create_pages_df(spark, rows))),
        "page_id",
    )
    assert [(row.url, row.text) for row in actual] == [
        (url, text) for url, _, text in rows
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_extracts_articles_from_templates(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    layouts = {
        "marked": (SEMANTIC_TEMPLATE, 12),
        "unmarked": (NON_SEMANTIC_TEMPLATE, 60),
        "tabled": (TABLE_LAYOUT_TEMPLATE, 9),
    }
    layouts |= {
        "split": (SPLIT_CONTENT_TEMPLATE, 20),
        "flat": (FLAT_LAYOUT, 20),
        "nameless": (UNLABELED_LAYOUT, 20),
    }
    rows = [
        (f"https://{host}.example/{seed}", *generate_page(layout, seed))
        for host, (layout, num_pages) in (
            layouts | {"single": (SEMANTIC_TEMPLATE, 1)}
        ).items()
        for seed in range(num_pages)
    ]
    assert_extracted(spark, rows)


def test_infers_nested_classes_and_rejects_inconsistently_ordered_class(spark):
    def build_html(seed):
        unordered_tags = (
            ["<h5>x</h5>", "<h6>y</h6>"][:: 1 if seed % 4 else -1]
            if seed % 2 == 0
            else []
        )
        items = "".join(f"<li><h2>{seed} {n}</h2></li>" for n in range(1 + seed % 3))
        return f"<h3>Fixed</h3><ul>{items}</ul>{''.join(unordered_tags)}"

    pages_df = create_pages_df(
        spark,
        [("http://User@Shop.example:80/", build_html(seed)) for seed in range(24)],
    )
    template = {row.token: row for row in infer_templates(pages_df).collect()}
    page = Page(build_html(0))
    by_tag = {
        element.tag: template[element.role]
        for element in page.elements
        if element.role in template
    }
    assert set(by_tag) == {"body", "h3", "ul", "li", "h2"}
    assert {row.host for row in by_tag.values()} == {"shop.example"}
    assert by_tag["ul"].class_id == by_tag["body"].class_id == by_tag["li"].parent_class
    assert by_tag["h2"].class_id == by_tag["li"].class_id and by_tag["li"].per_page == 2
    assert by_tag["body"].parent_class is None
    assert [block.text for block in page.blocks if block.token in template] == ["Fixed"]


def test_duplicate_pages_and_shared_passages_are_not_treated_as_boilerplate(spark):
    def make_page_row(host, page_no, paragraphs):
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        return (
            f"//{host}/",
            f"<nav>{page_no}</nav><article>{body}</article>",
            " ".join(paragraphs),
        )

    article = [generate_text(seed, 40) for seed in range(5)]
    rows = [make_page_row("same", 0, article)] * 6 + [
        make_page_row("copies", n, article) for n in range(6)
    ]
    rows += [make_page_row("near", n, [*article, f"edit {n}"]) for n in range(6)]
    rows += [
        make_page_row("quoting", n, [generate_text(n + 9, 50), *article[: n % 2]])
        for n in range(20)
    ]
    assert_extracted(spark, rows)


def test_handles_edge_case_markup_without_host(spark):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav><!-- <p>unfinished": "",
        "bare  text, 1 < 2": "bare text, 1 < 2",
        "<P title='a>b'>In<B>line</b><br>broken<p>\n next ": "Inline broken next",
        "&lt;b&gt; &amp;amp; &#x1F600;": "<b> &amp; 😀",
        "<p>a</p></div><p hidden>b<p>c<button>Buy</button></p><script>open": "a c",
        "<p>&#" + "9" * 5000 + "; cut <a href=": "� cut",
        "<div>" * 5000 + "deep": "deep",
        "<p>word" * 50_000: " ".join(["word"] * 50_000),
    }
    assert_extracted(
        spark, [(url, *case) for case in cases.items() for url in (None, "")]
    )


def test_null_keys_and_empty_table(spark):
    null_keys_df = create_local_df(
        spark, [(None, "a.example", "<p>x")] * 2, "page_id int, url string, html string"
    )
    assert extract_main_text(null_keys_df).collect() == [(None, "a.example", "x")] * 2
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_tokens_are_well_nested_for_arbitrary_markup(fragments):
    open_roles = []
    for token in Page("".join(fragments)).tokens:
        if token & KIND_BITS == START:
            open_roles.append(token)
        elif token & KIND_BITS == END:
            assert open_roles.pop() | END == token
    assert not open_roles


def test_sample_page_text_matches_article_element(spark, data_dir):
    pages = in_order(read_table(spark, data_dir, "pages"), "page_id")
    for row, page in zip(
        in_order(page_texts(spark, data_dir), "page_id"), pages, strict=True
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        expected_text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.text, row.n_chars) == (expected_text, len(expected_text))
