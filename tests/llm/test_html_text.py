from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, with_conflicting_columns
from tillbook.llm.html_blocks import parse_blocks
from tillbook.llm.html_text import extract_main_text
from tillbook.llm.page_streams import suffix_array
from tillbook.session import create_literal_df

PAGES_SCHEMA = "page_id long, url string, html string"


def extract(spark, pages, host_template="site.example", **options):
    rows = [
        (n, f"https://{host_template.format(n)}/{n}", html)
        for n, html in enumerate(pages)
    ]
    result = extract_main_text(
        create_literal_df(spark, rows, PAGES_SCHEMA).repartition(3), **options
    )
    return [row.text for row in sorted(result.collect())]


def article(seed):
    return [
        generate_text(seed, 4),
        generate_text(seed + 1000, 40),
        generate_text(seed + 2000, 30),
    ]


def unmarked_page(blocks, number=0):
    """Build an HTML page with no semantic markup identifying the main content."""
    title, *paragraphs = blocks
    return (
        f"<div class=a><div>Home</div><div>Old news</div><div>About us</div></div>"
        f"<div class=b>{generate_text(-1, 120, 'de')}</div>"
        f"<div class=c><h2>{title}</h2><p>{'<p>'.join(paragraphs)}</div>"
        f"<div class=d>{generate_text(-2, 20, 'fi')} {number}</div>"
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_suffix_array_matches_naive_sort(tokens, depth):
    order, is_new_prefix = suffix_array(np.array(tokens, np.uint64), depth)
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start : start + depth]
    )
    prefixes = [tokens[start : start + depth] for start in order]
    assert is_new_prefix.tolist() == [
        prev != curr for prev, curr in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.parametrize("slice_bytes", [2_000_000, 15_000])
def test_removes_repeated_boilerplate_without_markup_hints(spark, slice_bytes):
    articles = [article(n) for n in range(10, 70)]
    pages = [unmarked_page(blocks, n) for n, blocks in enumerate(articles)]
    assert extract(spark, pages, slice_bytes=slice_bytes) == list(
        map("\n".join, articles)
    )


def test_detects_boilerplate_per_host(spark):
    texts = extract(
        spark, [unmarked_page(article(n)) for n in range(10, 13)], "host{}.example"
    )
    assert all(text.startswith(generate_text(-1, 120, "de")) for text in texts)


def test_keeps_duplicate_articles_and_quoted_passages(spark):
    articles = [article(10)] * 4 + [
        [*article(n), generate_text(5, 60)] for n in range(11, 16)
    ]
    articles += [article(n) for n in range(16, 20)]
    assert extract(spark, list(map(unmarked_page, articles))) == list(
        map("\n".join, articles)
    )


def test_removes_unmarked_comments_outside_article_body_and_keeps_title(spark):
    title, *paragraphs = article(10)
    page = f"<div><h1>{title}</h1></div><div class=a><p>{'<p>'.join(paragraphs)}</div>"
    page += f"<div class=b><p>{generate_text(5, 25)}</div>"
    assert extract(spark, [page]) == ["\n".join(article(10))]


def test_removes_notice_repeated_in_every_article(spark):
    articles = [article(n) for n in range(10, 18)]
    pages = [
        f"<article><p>{'<p>'.join([*blocks, generate_text(5, 12)])}</article>"
        for blocks in articles
    ]
    assert extract(spark, pages) == list(map("\n".join, articles))


def test_uses_markup_hints_for_single_page(spark):
    page = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style></head>
        <body class="comments-open"><header>Site</header><nav><a href="/?a>b">Menu</a></nav>
        <div id="cookie-notice">Cookies</div><div class="wrap has-sidebar"><article>
        <header><h1>A &amp;amp; B</h1><p>By nobody</header><script>x="</p><p>no"</script>
        <P>One  <b>bo</b>ld\n line&nbsp;&#8364;5 < 6<!-- <p>no --><div class="ad-slot">Buy</div>
        <ul><li>First<li><a href=/x>Second</a></ul><form><button>Go</button>Search</form>
        <p hidden>Unseen</p><section class=comments><article>A reader</article></section>
        </article><aside>More</aside></div><footer>End"""
    assert extract(spark, [page]) == ["A &amp; B\nOne bold line €5 < 6\nFirst\nSecond"]


@settings(deadline=None)
@given(st.lists(st.sampled_from([*"<>/=\"'&! x\n", "p", "li", "script", "--", "&#0;"])))
def test_parsed_blocks_are_non_empty_with_normalised_whitespace(parts):
    blocks = parse_blocks("".join(parts))
    assert all(block.text == " ".join(block.text.split()) != "" for block in blocks)


def test_handles_edge_case_rows_and_empty_tables(spark):
    long_text = generate_text(1, 90_000)
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, None, "<p>no address", "no address"),
        (None, "not a url", "plain text", "plain text"),
        (None, None, None, ""),
        (4, "http://b.example", f"<p>{generate_text(4, 30)}", generate_text(4, 30)),
        (4, "http://b.example", f"<p>{generate_text(4, 30)}", generate_text(4, 30)),
        (6, "http://d.example", f"a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b"),
        (5, "http://c.example", "<div>" * 20_000 + long_text, long_text),
    ]
    pages = with_conflicting_columns(
        create_literal_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    result = extract_main_text(pages, slice_bytes=100_000).collect()
    assert Counter(map(tuple, result)) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract(spark, []) == []
