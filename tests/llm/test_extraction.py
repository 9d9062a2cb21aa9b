"""Tests for extracting complete articles without boilerplate, including per-host consensus paths."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose, read_rows, table, with_conflicting_columns
from tests.support import collect_rows, collect_sorted_rows
from viewtide.llm.containers import ParsedPage
from viewtide.llm.extraction import find_consensus_paths, extract_main_text
from viewtide.llm.queries import page_texts

LONG_TEXT = prose("furniture", 200)
NAV_LINKS = "".join(f"<li><a href='/{i}'>Section {i}</a>" for i in range(5))


def extract_page_text(markup):
    page = ParsedPage(markup)
    return page.text_in(page.at(page.best().path)) if page.best() else ""


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;\n\tb&nbsp;&#233;<b>c</b> <i>d<br>e<p>f &lt;p&gt;",
            "a & b éc d\ne\nf <p>",
        ),
        (
            "<title>t</title><script>var p='</p>'</script><style>p{}</style>text<!-- no -->",
            "text",
        ),
        (f"<header>{LONG_TEXT}</header><main><p>one</main><footer>{LONG_TEXT}", "one"),
        (
            f"<article>one</article><div id=comments><article>{LONG_TEXT[:200]}</article></div>",
            "one",
        ),
        (
            "<article><header><h1>T</h1></header>a<div class=ad-box>x</div>b</article>",
            "T\na\nb",
        ),
        (
            "<div>a<p class=cookieNotice>x<p>b<span hidden>y</span><form>z</form></div>",
            "a\nb",
        ),
        (
            f"<div><ul>{NAV_LINKS}</ul><p>see <a>this</a><ul><li>x<li>y</ul></div>",
            "see this\nx\ny",
        ),
        (
            "<form><div class='page has-sidebar'><div id=content>kept</div></div></form>",
            "kept",
        ),
        ("<pre>x <span class=comment># why</span></pre>", "x # why"),
        ("<article><section>one</section><section>two</section></article>", "one\ntwo"),
        (
            "<div class=story><p>intro<table><tr><td>1<td>2<tr><td>3</table></div>",
            "intro\n1\n2\n3",
        ),
        ("<nav>only</nav><footer>furniture</footer>", ""),
        (f"<![if x]>a<![<b>&#{'9' * 5000};", "a\N{REPLACEMENT CHARACTER}"),
        (
            "<p>a<noscript><p>enable scripts</p></noscript> b < c<!-- never <b>closed",
            "a b < c",
        ),
        ("cut" + "<a " * 200_000, "cut"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(16),
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_page_text(markup) == text


@given(
    st.lists(
        st.sampled_from("< > / ! [ - & # ; ' = x p div a script <p> </div> <![".split())
    )
)
@settings(database=None, deadline=None)
def test_handles_arbitrary_markup(fragments):
    assert "\n\n" not in extract_page_text("".join(fragments))


def make_templated_page(page_id, article, extra_text="short"):
    body = f"<div class='b7 n-{page_id}'><p>{article}</p></div><div class=c9><p>{extra_text}</p></div>"
    return f"<html><body><div class=w><ul>{NAV_LINKS}</ul>{body}</div>"


def test_host_consensus_overrides_page_level_path(spark):
    misleading_page = make_templated_page(9, "Brief news.", LONG_TEXT)
    rows = [
        (i, f"https://a.example/{i}", make_templated_page(i, prose(i, 50)))
        for i in range(4)
    ]
    rows += [
        (4, "http://user@A.example:80/x", misleading_page),
        (5, "https://a.example/empty", make_templated_page(5, "")),
        (6, "https://a.example/other", "<section>Another template</section>"),
        (7, "https://b.example/", misleading_page),
    ]
    pages_df = table(spark, "pages", rows)
    ranked_paths = ["body>div.w>div.b7.n", "body>div.w>div.c9"]
    assert collect_rows(find_consensus_paths(pages_df)) == [("a.example", ranked_paths)]
    texts = [row[2] for row in collect_sorted_rows(extract_main_text(pages_df))]
    assert texts[:4] == [prose(i, 50) for i in range(4)]
    assert texts[4:] == ["Brief news.", "", "Another template", LONG_TEXT]


def test_tied_paths_are_sorted_lexicographically(spark):
    rows = [
        (i, "//a.example", f"<{tag}>x") for i, tag in enumerate(["main", "article"] * 2)
    ]
    assert collect_rows(find_consensus_paths(table(spark, "pages", rows)))[0][1] == [
        "body>article",
        "body>main",
    ]


def test_handles_edge_cases_and_duplicates_and_preserves_columns(spark):
    large_page = "<article>" + "<p>one more" * 50_000
    rows = [
        (0, None, "bare"),
        (1, "no url", None),
        (2, "//a", ""),
        *[(3, "//a", large_page)] * 2,
    ]
    pages_df = with_conflicting_columns(
        table(spark, "pages", rows), "host paths votes Text path"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == [
        "page_id",
        "url",
        "host",
        "paths",
        "votes",
        "a.b",
        "text",
        "path",
    ]
    expected_article = ("\n".join(["one more"] * 50_000), "body>article")
    actual = [row[-2:] for row in collect_sorted_rows(extracted_df)]
    assert actual == [
        ("bare", "body"),
        ("", None),
        ("", None),
        expected_article,
        expected_article,
    ]
    assert extract_main_text(table(spark, "pages", [])).count() == 0


def test_sample_articles_are_extracted_exactly(spark, sample_dir):
    def extract_reference_text(markup):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = {
        row["page_id"]: extract_reference_text(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    assert (
        dict(collect_rows(page_texts(spark, sample_dir).select("page_id", "text")))
        == expected
    )
