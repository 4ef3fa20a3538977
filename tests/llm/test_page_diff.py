"""Tests for main-text extraction. All pages are synthetic."""

from functools import cache

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from ledgerloom.llm.html_lines import extract_visible_lines
from ledgerloom.llm.page_diff import longest_common_subsequence, extract_main_text
from tests.llm.corpus import collect_by_id, with_conflicting_columns
from tests.support import to_multiset, make_df, settings

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_unlabelled_page(site: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from article content."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<div>Welcome to {site}</div><p>Daily news</p>{body}<p>Write to {site}</p>"


@hypothesis_settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            lcs_length(i + 1, j + 1) + (left[i] == right[j]),
        )

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


@hypothesis_settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! [ -- p li td b script &#x D800 ; x = ' \0".split(" ")
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    assert all(line.text.encode() for line in extract_visible_lines("".join(fragments)))


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_diff_alone_removes_boilerplate_regardless_of_partitioning(partitions):
    pages = [
        (
            n,
            f"http://{site}/news/{n:02}",
            make_unlabelled_page(site, f"Start {n}", "A saying.", f"End {n}"),
        )
        for n, site in enumerate(["big.test"] * 30 + ["small.test"] * 2)
    ]
    with settings({"spark.sql.shuffle.partitions": partitions}):
        extracted = collect_by_id(
            extract_main_text(make_df(pages, PAGES_SCHEMA)), "page_id"
        )
    for n, page in extracted.items():
        assert page.text == f"Start {n}\nA saying.\nEnd {n}"
        assert (page.neighbour_id, page.n_shared_lines) == (
            n - 1 if n % 10 else n + 1,
            3,
        )
    assert len(extracted) == 32


def test_removes_unlabelled_ads_and_comments_outside_main_content():
    def make_page(n):
        return f"""<div class="a">Offer {n}</div><div>Welcome</div><h1>Title {n}</h1>
            <div>Print</div><div class="b"><p>The first part of story {n}.</p></div><div>Ad</div>
            <div class="b"><p>Part two of {n}.</p><ul><li>Point {n}</ul></div><p>Thanks {n}</p>
            <div>Readers write</div><div class="c"><p>I disagree with {n}.</p></div>"""

    pages_df = make_df(
        [(n, f"http://a.test/{n}", make_page(n)) for n in (1, 2)], PAGES_SCHEMA
    )
    assert collect_by_id(extract_main_text(pages_df), "page_id")[1].text == (
        "Title 1\nThe first part of story 1.\nPart two of 1.\nPoint 1\nThanks 1"
    )


def test_neighbour_selection_excludes_duplicates_and_other_hosts():
    story = (
        "The same long story, told under two addresses, word for word and then some. "
        * 4
    )
    pages = [
        (1, "http://a.test/story", make_unlabelled_page("a", story)),
        (2, "http://a.test/story?print", make_unlabelled_page("a", story)),
        (
            3,
            "http://a.test/weather",
            make_unlabelled_page("a", "Rain is expected for most of the week."),
        ),
        (4, "http://b.test/weather", make_unlabelled_page("a", "Sun")),
    ]
    extracted = collect_by_id(
        extract_main_text(make_df(pages, PAGES_SCHEMA)), "page_id"
    )
    assert (extracted[2].neighbour_id, extracted[2].text) == (3, story.strip())
    assert story.strip() in extracted[1].text
    assert extracted[4].neighbour_id is None


def test_removes_markup_labelled_boilerplate_without_a_neighbour():
    html = """<html><head><title>Tab</title><style>p{}</style><script>t="</p>x"</script></head>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li>Home<li>News</nav>
        <div id="cookieNotice">We use cookies</div><!-- hidden --><div class="ad">Buy</div>
        <article><header><h1>The  title</h1><div>By someone</div></header>
        <p><b>Fish &amp; <i>chi</i>ps&nbsp;&#233;\n\tcost&lt;5<br><p class="promo">Offer<p>\N{BANK}
        <ul><li>One<li><a href="/x">Two</a></ul><p hidden>No</p><form><p>Sign up</form>
        <section class="comments"><article><p>First!</p></article></section></article>
        <aside><p>More</p></aside><footer>&copy; Site"""
    page = extract_main_text(
        make_df([(1, "http://a.test/", html)], PAGES_SCHEMA)
    ).first()
    assert page.text == "The title\nFish & chips é cost<5\n\N{BANK}\nOne\nTwo"
    assert page.n_chars == len(page.text)


def test_handles_edge_case_rows():
    lines = [f"Line {n}" for n in range(20_000)]
    long_page = (5, "http://long.test/", "<p>".join(lines))
    pages = [
        (1, None, None),
        (None, "junk", ""),
        *[(3, "http://a.test/", "<p>Twice")] * 2,
        long_page,
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(make_df(pages, PAGES_SCHEMA), "text key lines range")
    )
    assert to_multiset(extracted_df.select("page_id", "url", "text")) == to_multiset(
        [
            (*page[:2], text)
            for page, text in zip(pages, ["", "", "Twice", "Twice", "\n".join(lines)])
        ]
    )
    assert extract_main_text(make_df([], PAGES_SCHEMA)).collect() == []
