"""Tests for wrapper inference and main-text extraction on synthetic and sample pages."""

import html
import re
from collections import Counter
from functools import reduce
from itertools import product

import pytest

from claimloom.llm import queries, wrappers
from claimloom.llm.extraction import (
    extract_main_text,
    infer_wrappers,
    deserialise_wrapper,
    extract_main_blocks,
)
from claimloom.llm.markup import parse
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    prose,
    collect_dicts,
    with_colliding_columns,
)
from tests.support import collect_by_key, values

LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Home", "News", "About")
)


def induce_wrapper(*pages: str) -> wrappers.Term:
    return reduce(
        wrappers.generalise, (wrappers.wrapper_from_page(parse(page)) for page in pages)
    )


def article(seed: int) -> list[str]:
    return [prose(seed, 5), *prose(seed + 500, 40 + 20 * (seed % 3)).split("\n")]


def paragraphs_html(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def named_page(seed: int) -> str:
    title, *body = article(seed)
    comments = "".join(
        f'<div class="comment"><p>{prose(seed + n, 90)}</p></div>' for n in (7, 8)
    )
    return (
        f'<html><body class="has-sidebar"><header><h1>The Daily</h1></header><ul id="menu">{LINKS}'
        f'</ul><div class="cookieNotice">We value you.</div><main><article><header><h1>{title}</h1>'
        f'</header>{paragraphs_html(body[:1])}<div class="ad-slot">{prose(seed + 1, 9)}</div>'
        f"{paragraphs_html(body[1:])}<form>Your mail<button>Go</button></form></article>"
        f'<section id="comments">{comments}</section></main><aside>{prose(seed + 2, 200)}</aside>'
        "<footer>Imprint</footer></body></html>"
    )


def opaque_page(seed: int) -> str:
    """Build a page with no semantic markup, where the boilerplate is the longest text."""
    title, *body = article(seed)
    replies = "".join(
        f'<div class="k7"><div class="k8">{prose(n, 2)}</div><p>{prose(seed + n, 15)}</p></div>'
        for n in range(1, 1 + seed % 4)
    )
    return (
        f'<div class="k1"><ul>{LINKS}</ul></div><div class="k2"><p>{prose(999, 300)}</p></div>'
        f'<div class="k3"><h1>{title}</h1><div class="k4" id="item-{seed}">{paragraphs_html(body)}'
        f'<p>Support our work today.</p><ul>{LINKS}</ul></div><div class="k6">{replies}</div></div>'
    )


def table_page(seed: int) -> str:
    title, *body = article(seed)
    return (
        f"<TABLE><TR><TD><UL>{LINKS}</UL><TD><H2>{title}</H2><P>{'<P>'.join(body)}"
        f"<TR><TD>Visitor {seed}</TABLE>"
    )


def test_mismatches_become_slots_optional_and_repeated_groups():
    pages = (
        "<h1>One</h1><p>a</p><address>Us</address>",
        "<h1>Two</h1><h2>Sub</h2><p>b</p><p>c</p><address>Us</address>",
        "<h1>Three</h1><p>d</p><dl><dt>x<dd>y<dt>z<dd>w</dl><address>Us</address>",
    )
    expected = (
        "<h1>#slot</h1>(<h2>#slot</h2>)?(<p>#slot</p>)+"
        "(<dl>((<dt>#slot</dt>)?(<dd>#slot</dd>)?)+</dl>)?<address>#constant</address>"
    )
    assert wrappers.format_pattern(induce_wrapper(*pages)) == expected
    assert wrappers.format_pattern(induce_wrapper(*reversed(pages))) == expected


@pytest.mark.parametrize("template", [named_page, opaque_page, table_page])
def test_wrapper_extracts_article_from_each_page(template):
    wrapper = induce_wrapper(*map(template, range(8)))
    assert [extract_main_blocks(template(n), wrapper) for n in range(10)] == list(
        map(article, range(10))
    )


def test_non_semantic_page_requires_host_wrapper():
    assert extract_main_blocks(opaque_page(1)) != article(1)


def test_duplicate_pages_are_not_treated_as_boilerplate():
    assert extract_main_blocks(
        named_page(1), induce_wrapper(*[named_page(1)] * 5)
    ) == article(1)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("", []),
        ("just text, 1 < 2", ["just text, 1 < 2"]),
        (
            "<p>a<b>b</b>c<br>d\n\t e &amp;lt; &eacute;&#x1F600;</p>",
            ["abc d e &lt; é😀"],
        ),
        (
            '<script>x="</p><p>no"</script><!-- <p>no --><p title="a>b">yes<style>p{}',
            ["yes"],
        ),
        ("<p><b>open<br><p>next</i></div>", ["open", "next"]),
        ('<p>seen</p><p hidden>no</p><p style="display: none">no</p>', ["seen"]),
        ("<nav>Only a menu</nav><article></article><footer>Imprint</footer>", []),
        ('<div class="ad">Buy</div><article><h1></h1><p></p></article>', []),
        ("<div>" * 5_000 + "deep", ["deep"]),
        ("<a " * 20_000 + "><p>end", ["<a " * 19_998 + "<a", "end"]),
    ],
    ids=range(10),
)
def test_handles_edge_case_markup(page, blocks):
    assert extract_main_blocks(page) == blocks


def test_wrapper_from_dissimilar_pages_preserves_all_terms_and_text():
    pages = [
        f'<article><p class="{name}">{name} text</p></article>'
        for name in "bcdefghijklm"
    ]
    wrapper = induce_wrapper(*pages)
    assert len(list(wrapper.walk())) == 2 + 2 * len(pages)
    assert [extract_main_blocks(page, wrapper) for page in pages] == [
        [f"{n} text"] for n in "bcdefghijklm"
    ]


def extract_single_host_blocks(spark, html_pages: list[str]) -> list[list[str]]:
    rows = [(n, f"https://example.org/{n}", page) for n, page in enumerate(html_pages)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [
        row["blocks"]
        for row in collect_dicts(extract_main_text(pages).orderBy("page_id"))
    ]


def test_long_boilerplate_notice_is_not_selected_as_main_text(spark):
    notice = paragraphs_html(prose(998, 800).split("\n"))
    html_pages = [
        f'{opaque_page(n)}<div class="legalese">{notice}</div>' for n in range(8)
    ]
    assert extract_single_host_blocks(spark, html_pages) == list(map(article, range(8)))


def test_infers_rare_template_alongside_template_with_thousands_of_terms(spark):
    names = map("".join, product("bcfgjk", repeat=4))
    large_page = "".join(f'<p class="{name}">{name}</p>' for name in names)
    html_pages = [
        page for n in range(8) for page in (opaque_page(n), large_page, large_page)
    ]
    assert extract_single_host_blocks(spark, html_pages)[::3] == list(
        map(article, range(8))
    )


@pytest.mark.usefixtures("large_plans")
def test_handles_multiple_hosts_nulls_duplicates_long_pages_and_colliding_columns(
    spark,
):
    rows = [(n, f"https://Big.example.org:80/{n}", opaque_page(n)) for n in range(60)]
    rows += [
        (n, f"http://old.example.net/?p={n}", table_page(n)) for n in range(60, 66)
    ]
    rows += [
        rows[0],
        (66, None, named_page(66)),
        (None, "https://big.example.org/", None),
    ]
    rows += [(67, "nonsense", paragraphs_html(prose(1, 50_000).split("\n")))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")

    actual = collect_dicts(
        extract_main_text(with_colliding_columns(pages, "text", "blocks"))
    )
    assert_colliding_columns_preserved(actual)
    expected = [(n, " ".join(article(n))) for n in (0, *range(67))]
    expected += [(None, ""), (67, prose(1, 50_000).replace("\n", " "))]
    assert Counter((row["page_id"], row["text"]) for row in actual) == Counter(expected)
    wrappers_by_host = collect_by_key(infer_wrappers(pages), "host", "wrapper")
    assert deserialise_wrapper(wrappers_by_host["big.example.org"]).pages == 62
    assert extract_main_text(pages.limit(0)).count() == 0


def test_sample_page_text_matches_article_element(spark, data_root):
    def extract_article_text(page: str) -> str:
        inner_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = values(spark.read.parquet(f"{data_root}/sf0.01/pages.parquet"))
    expected = [
        (n, url, text := extract_article_text(page), len(text))
        for n, url, page in pages
    ]
    assert sorted(values(queries.page_texts(spark, f"{data_root}/sf0.01"))) == sorted(
        expected
    )
