"""Test main text extraction on pages with known content, with and without semantic markup."""

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    create_df,
    generate_sentence,
    create_df_with_conflicting_columns,
)
from tillbook.llm import html_extraction
from tillbook.llm.html_blocks import page_blocks
from tillbook.llm.html_extraction import extract_main_text, build_suffix_array

PAGE_COLUMNS = "page_id url html"
COOKIE_NOTICE = "We store small files on your device to remember you"


def extract_texts_by_page(spark, rows: list[tuple]) -> dict:
    return {
        row.page_id: row.text
        for row in extract_main_text(create_df(spark, rows, PAGE_COLUMNS)).collect()
    }


def make_non_semantic_page(page_id: int) -> str:
    advert = "<div>Buy two ladders today and get a bucket</div>" * (page_id % 5 < 2)
    return (
        f"<div><div>Home</div><div>Our news</div><div>Contact</div></div><div>{COOKIE_NOTICE}</div><p>{generate_sentence(page_id, 30)}"
        f"{advert}<p>{generate_sentence(-page_id - 1, 9)}<div>All rights are kept by the owners of this site, page {page_id}</div>"
    )


@pytest.mark.parametrize("shard_bytes", [html_extraction.SHARD_BYTES, 8000])
def test_removes_per_host_boilerplate_regardless_of_shard_size(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(html_extraction, "SHARD_BYTES", shard_bytes)
    rows = [
        (i, f"https://user@News.example:8080/{i}", make_non_semantic_page(i))
        for i in range(80)
    ]
    expected = {
        i: f"{generate_sentence(i, 30)}\n{generate_sentence(-i - 1, 9)}"
        for i in range(80)
    }
    # Add a duplicate page on the same host, plus pages with another host or no host where the notice is real content.
    rows += [(80, "http://news.example?again", make_non_semantic_page(3))]
    rows += [
        (i, url, f"<p>{COOKIE_NOTICE}<p>{i}")
        for i, url in ((81, "http://other.example/"), (82, None), (83, "nonsense"))
    ]
    expected |= {80: expected[3], **{i: f"{COOKIE_NOTICE}\n{i}" for i in (81, 82, 83)}}
    assert extract_texts_by_page(spark, rows) == expected


def test_removes_only_site_wide_boilerplate_from_articles_and_preserves_duplicate_pages(
    spark,
):
    quote = generate_sentence("quote", 12)
    boilerplate = "Tell your friends about this story"
    bodies = [[generate_sentence(i, 40), *[quote] * (i % 2)] for i in range(10)]
    rows = [
        (i, "http://a.example/", "<article><p>" + "<p>".join([*body, boilerplate]))
        for i, body in enumerate(bodies)
    ]
    rows += [
        (10 + i, "http://b.example/", f"<article>{quote}</article>") for i in range(6)
    ]
    rows += [(20 + i, "http://c.example/", quote) for i in range(2)]
    expected = {i: "\n".join(body) for i, body in enumerate(bodies)} | {
        row[0]: quote for row in rows[10:]
    }
    assert extract_texts_by_page(spark, rows) == expected


def test_returns_one_row_per_edge_case_input_row(spark):
    long_text = generate_sentence(1, 300_000)
    url = "http://a.example/"
    rows = [
        (1, url, None),
        (2, url, ""),
        (None, None, "x"),
        (None, None, "x"),
        (3, url, "<div>" * 5000 + long_text),
    ]
    actual = extract_main_text(
        create_df_with_conflicting_columns(
            create_df(spark, rows, PAGE_COLUMNS), "host shard text stream"
        )
    ).collect()
    expected = [(0, "x"), (0, "x"), (1, ""), (2, ""), (3, long_text)]
    assert sorted((row.page_id or 0, row.text) for row in actual) == expected
    assert extract_texts_by_page(spark, []) == {}


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<title>t</title><script>a='</p>'</script><style>p{}</style><!-- <p>x -->a<b>b</b>\n c",
            ["ab c"],
        ),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x41; 1 < 2<br>next",
            ["<b> &amp; éA 1 < 2", "next"],
        ),
        (
            "<header>h</header><nav>n</nav>out<article><header><h1>T</h1></header>in<aside>s</aside>",
            ["T", "in"],
        ),
        (
            "<main>a<div class='top-ad'>b</div><form>f</form><div id=comments><article>c</article></div>d",
            ["a", "d"],
        ),
        (
            '<P CLASS="ad" title="a > b">x<p>y<ul><li class=promo>z<li>w</ul><div hidden>h</div>',
            ["y", "w"],
        ),
        (
            "<form><body class=sidebar><main><div class='has-sidebar shadow'>a</div>",
            ["a"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>Shop</a></div><p>See <a href=/>this</a>.",
            ["See this."],
        ),
        (
            "<article class='comments-open'>a<article class=comment>b</article></article>",
            ["a"],
        ),
        ("</div></p>text<a href='cut", ["text"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(10),
)
def test_splits_markup_into_text_blocks(markup, blocks):
    assert page_blocks(markup)[0] == blocks


@pytest.mark.parametrize(
    "size, depth", [(0, 5), (3, 5), (300, 1), (300, 5), (300, 300)]
)
def test_suffix_array_is_sorted_up_to_depth(size, depth):
    tokens = random.Random(size).choices(range(3), k=size)
    suffix_array, ranks = build_suffix_array(np.array(tokens, dtype=np.uint64), depth)
    prefixes = [tokens[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(tokens[start : start + depth] for start in range(size))
    assert [a == b for a, b in zip(prefixes, prefixes[1:])] == (
        np.diff(ranks[suffix_array]) == 0
    ).tolist()
