"""Tests for main text extraction. The pages are synthetic, and some are intentionally malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm.alignment import aligned_positions
from leadmill.llm.extraction import extract_main_text, extract_main_lines
from leadmill.llm.html_lines import extract_visible_lines
from leadmill.session import create_local_df
from tests.llm import brute_force
from tests.samples import collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_non_semantic_page(site: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    blocks = [
        f"Welcome to {site}",
        f"{site} uses small biscuits",
        *paragraphs,
        f"Printed by {site}",
    ]
    return "".join(f"<div>{block}</div>" for block in blocks)


@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
@settings(deadline=None, database=None, max_examples=300)
def test_alignment_is_a_longest_common_subsequence(left, right):
    positions = sorted(aligned_positions(left, right))
    right_iter = iter(right)
    assert len(positions) == brute_force.common_subsequence_length(left, right)
    assert all(left[position] in right_iter for position in positions)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<title>t</title><p>a &amp;\n <b>b</b>c&nbsp;&#233;<p>d<br>e<br> <br>f",
            ["a & bc é", "d e", "f"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- c --><p hidden>h</p><![odd]>1 < 2</i></div>',
            ["1 < 2"],
        ),
        (
            "<header>site</header><nav>menu</nav><p>text</p><div class='cookie-notice'>ok</div><form>mail</form>",
            ["text"],
        ),
        (
            "<p>out</p><article><header><h1>T</h1></header><p>a<div id=comments><p>no</div><ul><li>b<li>c",
            ["T", "a", "b", "c"],
        ),
        (
            "<body class=sidebar><div class=has-sidebar><p>text</p><p><a href=/>Another story</a></p>",
            ["text"],
        ),
        (
            "<div>Buy</div><div><h1>T</h1><div><p>long text<p>more<ul><li>end</div></div><div><p>Nice!",
            ["T", "long text", "more", "end"],
        ),
        (
            "<form><div class=sidebar-layout><main><p>text</main><aside>more</aside></div></form>",
            ["text"],
        ),
        (
            "<main><section class=a><h1>T</h1><p>long</p></section><section class=b><p>end</p></section></main>",
            ["T", "long", "end"],
        ),
        (
            "<div class=a><h1>T</h1><p>longest</div><div class=b><p>second</div><div class=c><p>third</div>",
            ["T", "longest", "second", "third"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
)
def test_unpaired_page_uses_markup_heuristics(html, blocks):
    assert extract_main_lines(extract_visible_lines(html), set()) == blocks


@pytest.mark.parametrize("partitions", ["1", "23"])
def test_removes_section_boilerplate_regardless_of_partitioning(
    spark, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    sections = ["a.example/blog", "a.example/shop", "b.example/blog"]
    pages = [
        (
            n,
            f"https://{sections[n % 3]}/{n:03d}",
            make_non_semantic_page(sections[n % 3], f"One {n}", f"Two {n}"),
        )
        for n in range(45)
    ]
    result_df = extract_main_text(create_local_df(spark, pages, PAGES_SCHEMA))
    assert collect_sorted_tuples(result_df, "page_id", "text", "n_shared") == [
        (n, f"One {n}\n\nTwo {n}", 3) for n in range(45)
    ]
    assert {
        abs(page_id - partner_id)
        for page_id, partner_id in collect_sorted_tuples(
            result_df, "page_id", "partner_id"
        )
    } == {3}


def test_preserves_content_shared_between_articles(spark):
    html = "<article><h1>Same title</h1><p>Story {}</p><div class=x7>Tell a friend</div><p>Same ending</p></article>"
    pages = [(n, f"http://a.example/{n}", html.format(n)) for n in (1, 2)]
    pages += [
        (
            n,
            f"http://b.example/{n}",
            make_non_semantic_page("B", f"Start {n}", "A proverb", f"End {n}"),
        )
        for n in (3, 4)
    ]
    pages += [(5, "http://b.example/4?print", pages[-1][2])]
    assert collect_sorted_tuples(
        extract_main_text(create_local_df(spark, pages, PAGES_SCHEMA)),
        "page_id",
        "text",
    ) == [
        *[(n, f"Same title\n\nStory {n}\n\nSame ending") for n in (1, 2)],
        *[(n, f"Start {n}\n\nA proverb\n\nEnd {n}") for n in (3, 4)],
        (5, "Start 4\n\nA proverb\n\nEnd 4"),
    ]


@pytest.mark.parametrize("partitions", ["1", "4", "23"])
def test_pairs_consecutive_duplicates_with_a_distinct_page(
    spark, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    story = "A long story. " * 40 + "The end."
    sites = {
        "a": [["Another"], *[[story]] * 9],
        "b": [*([story, f"Visit {n}"] for n in range(9)), ["Another"]],
        "c": [*[[story]] * 5, *[[story, "A sequel. " * 20 + "Done."]] * 4, ["Another"]],
    }
    page_specs = list(
        enumerate(
            (site, blocks) for site, articles in sites.items() for blocks in articles
        )
    )
    pages = [
        (n, f"http://{site}.example/{n:02d}", make_non_semantic_page(site, *blocks))
        for n, (site, blocks) in page_specs
    ]
    pages += [(n, "http://d.example/", "<p>Only copies</p>") for n in range(30, 35)]
    actual = collect_sorted_tuples(
        extract_main_text(create_local_df(spark, pages, PAGES_SCHEMA)),
        "page_id",
        "partner_id",
        "text",
    )
    expected_texts = ["\n\n".join(blocks) for _, (_, blocks) in page_specs] + [
        "Only copies"
    ] * 5
    expected_partner_ids = [1, *[0] * 9, *[19] * 9, 18, *[29] * 9, 28, *[None] * 5]
    assert actual == list(
        zip(range(35), expected_partner_ids, expected_texts, strict=True)
    )


def test_handles_null_empty_duplicate_and_large_pages(spark):
    long_page = "".join(f"<p>Line {n}</p>" for n in range(30_000))
    pages = [
        (None, None, "<p>x</p>"),
        (1, "no url", None),
        (2, "http://a/", ""),
        *[(3, "http://a/3", long_page)] * 2,
    ]
    result_df = extract_main_text(
        create_local_df(spark, pages, PAGES_SCHEMA).selectExpr(
            "*", "0 AS text", "0 AS place"
        )
    )
    long_text = "\n\n".join(f"Line {n}" for n in range(30_000))
    assert collect_sorted_tuples(result_df, "page_id", "text") == [
        (None, "x"),
        (1, ""),
        (2, ""),
        *[(3, long_text)] * 2,
    ]
    assert extract_main_text(create_local_df(spark, [], PAGES_SCHEMA)).count() == 0
