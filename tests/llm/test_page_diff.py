import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm import queries
from candlemill.llm.html_lines import ContentZone, extract_text_lines
from candlemill.llm.page_diff import longest_common_subsequence, extract_main_text
from tests.llm.corpora import generate_text, stored_rows, with_conflicting_columns
from tests.support import simulate_large_data, assert_same_rows, frame, values

PAGES_SCHEMA = "page_id long, url string, html string"


def make_unmarked_page(section, *lines):
    """Build a synthetic page with no semantic markup to distinguish boilerplate from content."""
    return "".join(
        f"<div>{line}</div>"
        for line in ("Home | About", f"All of {section}", *lines, "Write to us")
    )


def extract_page_texts(spark, rows):
    return values(
        extract_main_text(frame(spark, PAGES_SCHEMA, rows)), "page_id", "text"
    )


# Synthetic pages.
@pytest.mark.parametrize(
    ("page", "lines"),
    [
        ("<p>a &amp; <b>b</b>c\n &#233;<br>d<p>e", ["a & bc é", "d", "e"]),
        (
            '<title>t</title><style>p{}</style><script>x="</p><p>y"</script><!-- <p>c --><p>a<i hidden>h</i>b',
            ["ab"],
        ),
        (
            "<header>h</header><nav><ul><li>a<li>b</ul></nav><p>x</p><aside>s</aside><form>f</form><footer>f",
            ["x"],
        ),
        (
            '<p class="ad">buy<p>x<div id="cookie-notice"><div>ok</div>no</div><div class="has-sidebar">y',
            ["x", "y"],
        ),
        (
            'out<article><header><h1>T</h1></header><p>x<div class="comments"><article>c</article></div>',
            ["T", "x"],
        ),
        (
            '<body class="sidebar"><form><div>out</div><main><table><tr><td>a<td>b</table></main></form>',
            ["a", "b"],
        ),
        ("<![if x]><p>1 < 2</b></div><p>cut <a href", ["1 < 2", "cut"]),
    ],
)
def test_extracts_content_lines_from_html(page, lines):
    actual = [
        text for text, zone in extract_text_lines(page) if zone != ContentZone.FURNITURE
    ]
    assert [text.removesuffix(" <a href") for text in actual] == lines


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_finds_longest_common_subsequence(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            lengths[i + 1][j + 1] = (
                lengths[i][j] + 1
                if a == b
                else max(lengths[i][j + 1], lengths[i + 1][j])
            )
    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lengths[-1][-1]
    assert all(left[position] in right_iter for position in positions)


def test_extracts_article_text_from_stored_pages(spark, data_dir):
    expected = []
    for page_id, url, page in stored_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(
        queries.page_texts(spark, data_dir).select("page_id", "url", "text", "n_chars"),
        expected,
    )


def test_removes_section_specific_boilerplate(spark):
    rows = [
        (
            page_id,
            f"https://site.example/{section}/{page_id}",
            make_unmarked_page(section, generate_text(page_id, 9)),
        )
        for page_id, section in enumerate(["news", "sport", "shop"] * 60)
    ]
    with simulate_large_data(spark):
        assert extract_page_texts(spark, rows) == [
            (page_id, generate_text(page_id, 9)) for page_id, *_ in rows
        ]


def test_other_hosts_refetches_and_duplicates_are_not_used_as_templates(spark):
    first_page, second_page = (
        make_unmarked_page("news", generate_text(seed, 30)) for seed in (1, 2)
    )
    rows = [
        (1, "http://A.example/n/1", first_page),
        (2, "https://a.example:443/n/1/?x=1#top", first_page),
    ]
    rows += [
        (3, "http://a.example/n/1-print", first_page),
        (4, "http://a.example/n/0", second_page),
    ]
    rows += [(5, "http://b.example/n/1", first_page)]
    full_text = "\n".join(
        ["Home | About", "All of news", generate_text(1, 30), "Write to us"]
    )
    assert extract_page_texts(spark, rows) == [
        (1, generate_text(1, 30)),
        (2, generate_text(1, 30)),
        (3, full_text),
        (4, generate_text(2, 30)),
        (5, full_text),
    ]


def test_preserves_paragraph_shared_by_two_articles(spark):
    page = "<article><p>A shared quote.</p><p>{}</p><div>Print this</div></article>"
    rows = [
        (page_id, f"http://a.example/{page_id}", page.format(generate_text(page_id, 9)))
        for page_id in (1, 2)
    ]
    assert extract_page_texts(spark, rows) == [
        (page_id, f"A shared quote.\n{generate_text(page_id, 9)}") for page_id in (1, 2)
    ]


def test_returns_text_for_every_edge_case_row(spark):
    rows = [
        (1, None, "<p>a"),
        (2, "http://a.example/x", None),
        (None, "::", "b"),
        (3, "", ""),
    ]
    rows += [(4, "a.example", "<p>c")] * 2
    rows += [
        (5, "http://a.example/long", "<div>deep" * 30_000),
        (6, "http://a.example/other", "<p>deep<p>" + "z" * 9),
    ]
    actual_df = extract_main_text(
        with_conflicting_columns(frame(spark, PAGES_SCHEMA, rows))
    )
    long_text = "\n".join(["deep"] * 29_999)
    expected = [
        (None, "b"),
        (1, "a"),
        (2, ""),
        (3, ""),
        (4, "c"),
        (4, "c"),
        (5, long_text),
        (6, "z" * 9),
    ]
    assert values(actual_df, "page_id", "text") == expected
    assert extract_page_texts(spark, []) == []
