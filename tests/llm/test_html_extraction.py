"""Test extracting a page's article as its highest-scoring token span. The pages are synthetic."""

import html
import re
from itertools import combinations
from statistics import mean

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_by_key, collect_rows
from tests.llm.corpus import assert_columns_preserved, text, with_colliding_columns
from tillroll.llm.html_extraction import (
    PRIOR_WEIGHTS,
    ContentWeights,
    find_max_subarray,
    fit_content_weights,
    with_main_text,
)
from tillroll.llm.html_tokens import WORDS, tokenize
from tillroll.llm.queries import page_main_texts, read_table

ONE = text(1, 40)
TWO = text(2, 30)
OTHER = text(3, 90)
BODY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
WANTED = f"Title\n{ONE}\n{TWO}"
LINKS = "<div><a href='/'>Home</a></div><div><a href=/about/>About us</a></div>"
MASTHEAD = "<header><h1>Site</h1></header>"
SECOND_RANK = BODY.replace("h1>", "h2>")

PAGES = {
    "comments": f"<article>{BODY}</article><div id=comments><article><p>{OTHER}</article></div>",
    "nested comment": f"<article>{BODY}<article><p>{OTHER}</p></article></article>",
    "sidebar": f"<header><h1>Site</h1></header><main>{BODY}</main><div>{OTHER}</div>",
    "inset": f"<article><header><h1>Title</h1></header><p>{ONE}<div class='ad-slot'>{OTHER}</div>"
    f"<form><label>Mail</label><input></form><p>{TWO}<footer>Share</footer></article>",
    "unmarked": f"{LINKS}<div><div>{BODY}</div></div>{LINKS}<div>All rights reserved</div>",
    "link list": f"<div>{BODY}<ul>{f'<li><a href=/more>{text(4, 8)}</a></li>' * 20}</ul></div>",
    "unmarked inset": f"<div class=cookieNotice>{OTHER}</div><div><h1>Title</h1><p>{ONE}</p>"
    f"<aside>{OTHER}</aside><p>{TWO}</p></div>",
    "wrapped": f"<body class=nav-open><form><div class='has-sidebar'>{BODY}</div></form>",
    "related work": f"<article><h1>Title</h1><p>{ONE}<section id=related-work><p>{TWO}</section>",
    "market share": f"<article><h2 id=market-share>Title</h2><p>{ONE}</p><p>{TWO}</p></article>",
    "highlighted": f"<article><h1>Title</h1><p>{ONE}<pre><span class=hljs-comment>{TWO}</span>",
    "title before": f"{LINKS}<h1>Title</h1><article class='post comments-open'><p>{ONE}<p>{TWO}",
    "article in article": f"{LINKS}<article><article>{BODY}</article></article>",
    "sidebar wrap": f"{MASTHEAD}<div class=content-sidebar-wrap><article>{SECOND_RANK}</article>"
    f"<aside>{OTHER}</aside></div>",
    "page-wide form": f"<form>{LINKS}<div>{SECOND_RANK}</div>{LINKS}</form>",
    "long sidebar": f"<article>{BODY}</article><div class=sidebar><article><h2>More</h2><p>{OTHER}",
    "unmarked comments": f"<div>{BODY}</div><div class=comment-list><h2>Replies</h2><p>{OTHER}",
    "only divs": f"{LINKS}<div><h2>Title</h2><div>{ONE}</div><div>{TWO}</div></div>{LINKS}",
    "table": f"<table><tr><td>{LINKS}</td><td><b>Title</b><br>{ONE}<br><br>{TWO}</td></tr></table>",
    "plain list": f"{LINKS}<div><h1>Title</h1><ul><li>{ONE}</li><li>{TWO}</li></ul></div>{LINKS}",
    "code": f"<ARTICLE title='a>b'><script>x='</p>a'</script><style>b{{}}</style>{BODY}<!-- c",
}


@pytest.fixture(scope="module")
def weights(spark, sample):
    return fit_content_weights(read_table(spark, sample, "pages"))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-4, 4)))
def test_max_subarray_finds_highest_sum(scores):
    start, end = find_max_subarray(scores)
    sums = [sum(scores[a:b]) for a, b in combinations(range(len(scores) + 1), 2)]
    assert sum(scores[start:end]) == max([0, *sums])


def test_max_subarray_returns_first_span_on_tie():
    assert find_max_subarray([2, -5, 2]) == (0, 1)


def test_words_score_positive_and_tags_negative(weights):
    for token, _, score in weights.scored(tokenize("".join(PAGES.values()))):
        assert score > 0 if token.kind == WORDS else score < 0


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_from_unseen_layouts(weights, layout):
    assert weights.main_text(PAGES[layout]) == WANTED


def test_strips_tags_and_decodes_entities_in_article(weights):
    page = "<article><p> a\n <b>b</b>c &amp;&#233;&lt;p&gt; 1 < 2</p><ul><li><a>x</a><li>y</ul>"
    assert weights.main_text(page) == "a bc &é<p> 1 < 2\nx\ny"
    assert (
        weights.main_text(f"&#{'0' * 5000}65;&#{'9' * 5000};")
        == "A\N{REPLACEMENT CHARACTER}"
    )


def sample_pages(source) -> list[tuple[int, str, str]]:
    """Return the id, HTML and `<article>` text of each sample page."""
    pages = []
    for page in pq.read_table(f"{source}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = (" ".join(html.unescape(part).split()) for part in parts)
        pages.append((page["page_id"], page["html"], "\n".join(filter(None, lines))))
    return pages


def test_extracts_articles_from_sample_pages(spark, sample):
    expected = {page_id: article for page_id, _, article in sample_pages(sample)}
    assert collect_by_key(page_main_texts(spark, sample), "page_id", "text") == expected


def test_fitted_weights_generalize_to_unseen_pages_without_semantic_markup(
    weights, data_dir
):
    landmark_pattern = re.compile("<(/?)(article|nav|footer|div)[^>]*>")

    def compute_exact_match_rate(model: ContentWeights) -> float:
        return mean(
            model.main_text(landmark_pattern.sub(r"<\1div>", page)) == expected
            for _, page, expected in sample_pages(data_dir / "sf0.1")[-1000:]
        )

    assert compute_exact_match_rate(weights) > 0.97
    assert compute_exact_match_rate(ContentWeights(PRIOR_WEIGHTS)) < 0.5


def test_learns_site_specific_boilerplate_class_from_labels(spark):
    def make_page(seed: int) -> tuple[int, str, str]:
        first, ad_text, last = (text(3 * seed + i, 30) for i in range(3))
        return (
            seed,
            f"<p>{first}<div class=werbung><p>{ad_text}</div><p>{last}",
            f"{first}\n{last}",
        )

    pages_df = spark.createDataFrame(
        map(make_page, range(500)), ["page_id", "html", "main_text"]
    )
    _, unseen_html, expected = make_page(999)
    assert ContentWeights(PRIOR_WEIGHTS).main_text(unseen_html) != expected
    assert fit_content_weights(pages_df).main_text(unseen_html) == expected


def test_learns_site_specific_article_boundary_from_labels(spark):
    def make_page(seed: int) -> str:
        return f"<p>{text(seed, 30)}</p><hr><table><tr><td>Printed on demand</td></tr></table>"

    rows = [(seed, make_page(seed), text(seed, 30)) for seed in range(60)] + [
        (60, make_page(60), None)
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, html string, main_text string"
    )
    assert (
        ContentWeights(PRIOR_WEIGHTS)
        .main_text(make_page(99))
        .endswith("Printed on demand")
    )
    assert fit_content_weights(pages_df, max_pages=50).main_text(make_page(99)) == text(
        99, 30
    )


def test_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Home</nav><footer>Only furniture</footer>"),
        (4, "<article>" + "<div><p>word" * 30_000),
        *[(None, "plain text")] * 2,
    ]
    pages_df = with_colliding_columns(
        spark.createDataFrame(rows, "page_id long, html string"), "text"
    )
    extracted_df = with_main_text(pages_df, fit_content_weights(pages_df))
    assert collect_rows(extracted_df, "page_id", "text") == [
        *[(page_id, "") for page_id in (1, 2, 3)],
        (4, "\n".join(["word"] * 30_000)),
        *[(None, "plain text")] * 2,
    ]
    assert_columns_preserved(extracted_df)
    assert with_main_text(
        pages_df.limit(0), fit_content_weights(pages_df.limit(0))
    ).isEmpty()
