import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fareledger.llm import queries, tables
from fareledger.llm.html_lines import FURNITURE, extract_page_lines
from fareledger.llm.page_differencing import find_lcs_positions, extract_main_text
from tests.compare import collect_sorted_rows
from tests.llm.corpus import collect_by_id, table, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
LINES_STRATEGY = st.lists(st.integers(0, 5), max_size=14)


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page of plain divs, so markup cannot distinguish content from boilerplate."""
    blocks = [
        "Example Site",
        f"All about {section}",
        *paragraphs,
        "We use cookies",
        "Example Site",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@given(LINES_STRATEGY, LINES_STRATEGY)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            (left[i] == right[j]) + lcs_length(i + 1, j + 1),
        )

    positions = find_lcs_positions(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[i] in remaining for i in positions)


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "<p>a &amp;amp; b&#x21;\n\t c<b>d</b> 1 < 2<br>e<p>f",
            ["a &amp; b! cd 1 < 2", "e", "f"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>c -->ok',
            ["ok"],
        ),
        (
            '<p title="a > b">shown</p><p hidden>no<p style="display: none">no<p>too',
            ["shown", "too"],
        ),
        (
            "<header>h</header><nav>n</nav><p>body</p><aside>s</aside><form>f</form><footer>f",
            ["body"],
        ),
        (
            '<body class="has-sidebar"><div id="cookieBanner">c</div><div class="shadow">x',
            ["x"],
        ),
        (
            "<ul><li class=ad>buy<li>item</ul><p>press <button>here</button>now",
            ["item", "press now"],
        ),
        (
            "<div><a href=/>Home</a> <a href=/b>Blog</a></div><p>see <a href=/c>this</a>",
            ["see this"],
        ),
        (
            """<div>teaser</div><article><header><h1>Title</h1></header><p><a href=/>link</a>
            <div class="comments"><article><p>first!</article></div></article><p>after""",
            ["Title", "link"],
        ),
        (
            f"<div>{'long ' * 20}</div><article>teaser</article>",
            [("long " * 20).strip(), "teaser"],
        ),
        ("<div>by the way</div><div class=post-body><p>the story</div>", ["the story"]),
        (
            "<form><div class=sidebar-layout><h1>Title</h1>body<div class=sidebar>more",
            ["Title", "body"],
        ),
        ("<header><h1>Site</h1></header><p>a longer story", ["a longer story"]),
        pytest.param("<nav>" * 50_000 + "deep", [], id="deep"),
        ("</div></p>text<p", ["text"]),
    ],
)
def test_detects_boilerplate_from_markup(source, expected):
    assert [
        text for text, role in extract_page_lines(source) if role != FURNITURE
    ] == expected


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("per_section", [3, 25])
def test_removes_section_templates_regardless_of_partition_boundaries(
    spark, per_section
):
    rows, expected = [], {}
    for host, section in [("a", "cars"), ("a", "food"), ("a", "news"), ("b", "news")]:
        for page_number in range(per_section):
            quoted = ["Example Site"] if page_number == 1 else []
            paragraphs = [
                f"{host} {section} {page_number}",
                *quoted,
                f"end of {len(rows)}",
            ]
            expected[len(rows)] = "\n".join(paragraphs), 4
            url = f"https://{host}.example/{section}/{page_number}"
            rows.append((len(rows), url, make_non_semantic_page(section, *paragraphs)))
    result = collect_by_id(
        extract_main_text(table(spark, rows, PAGE_SCHEMA), use_markup=False), "page_id"
    )
    assert {
        page_id: (row["text"], row["n_shared_lines"]) for page_id, row in result.items()
    } == expected


def test_does_not_pair_duplicate_pages_and_keeps_marked_up_prose(spark):
    def make_semantic_page(page_number):
        return f"<article><p>story {page_number}<p>Licensed to all.</p><div>Print this</div></article>"

    rows = [
        (0, "http://a.example/1", make_non_semantic_page("x", "one")),
        (
            1,
            "http://A.example/1?from=feed",
            make_non_semantic_page("x", "one") + "<aside>other</aside>",
        ),
        (2, "http://a.example/2", make_non_semantic_page("x", "two")),
        *((3 + n, f"http://b.example/{n}", make_semantic_page(n)) for n in range(3)),
    ]
    texts = [
        row[2]
        for row in collect_sorted_rows(
            extract_main_text(table(spark, rows, PAGE_SCHEMA))
        )
    ]
    assert texts == [
        "one",
        "one",
        "two",
        *(f"story {n}\nLicensed to all." for n in range(3)),
    ]


def test_handles_edge_case_rows(spark):
    many_paragraphs = [f"paragraph {n} 😀" for n in range(30_000)]
    rows = [
        (None, "http://a.example/0", make_non_semantic_page("x", "zero")),
        (1, "http://a.example/1", None),
        (2, None, "<p>no url"),
        (3, "not a url", "<p>no url"),
        (4, "http://b.example/", "<p>alone"),
        (4, "http://b.example/", "<p>alone"),
        (5, "http://a.example/5", make_non_semantic_page("x", *many_paragraphs)),
    ]
    result = collect_sorted_rows(
        extract_main_text(with_clashing_columns(table(spark, rows, PAGE_SCHEMA)))
    )
    expected_texts = [
        "zero",
        "",
        "no url",
        "no url",
        "alone",
        "alone",
        "\n".join(many_paragraphs),
    ]
    assert [row[:4] for row in result] == [
        (*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).count() == 0


def test_query_extracts_article_text_from_each_page(spark, medium_dir):
    def extract_article(source: str) -> str:
        inner_html = re.search("<article>(.*)</article>", source, re.S)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = collect_by_id(tables.pages(spark, medium_dir), "page_id")
    result = collect_by_id(queries.main_text(spark, medium_dir), "page_id")
    assert {page_id: row["text"] for page_id, row in result.items()} == {
        page_id: extract_article(page["html"]) for page_id, page in pages.items()
    }
