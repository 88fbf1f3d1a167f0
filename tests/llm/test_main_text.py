"""Tests for main text extraction. All pages, including their comments and ads, are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalflow.llm import queries
from pedalflow.llm.articles import select_article_blocks
from pedalflow.llm.html_blocks import split_blocks
from pedalflow.llm.main_text import assign_host_slices, extract_main_text
from pedalflow.llm.suffix_array import max_page_frequency, suffix_array
from pedalflow.storage import filesystem
from pedalflow.storage.workspace import disposable_workspace, workspace
from tests.llm import corpus
from tests.llm.corpus import generate_random_words, table
from tests.rows import tuples
from tests.usage import measure_usage

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_single_page_text(page):
    """Extract the main text of a page as if it were the only page on its host."""
    blocks = split_blocks(page)
    return "\n".join(
        block.text for block in select_article_blocks(blocks, np.zeros(len(blocks)), 1)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=5),
    st.integers(1, 7),
)
def test_suffix_array_and_page_frequency_match_brute_force(sequences, length):
    tokens = [
        token
        for page, sequence in enumerate(sequences)
        for token in [*sequence, 3 + page]
    ]
    pages = [
        page
        for page, sequence in enumerate(sequences)
        for _ in range(len(sequence) + 1)
    ]
    ngrams = [tokens[pos : pos + length] for pos in range(len(tokens))]
    order, _ = suffix_array(np.array(tokens), length)
    assert order.tolist() == sorted(range(len(tokens)), key=ngrams.__getitem__)
    page_counts = [
        len({p for p, other in zip(pages, ngrams) if other == ngram})
        for ngram in ngrams
    ]
    expected = [
        max(page_counts[max(0, pos - length + 1) : pos + 1])
        for pos in range(len(tokens))
    ]
    assert (
        max_page_frequency(np.array(tokens), np.array(pages), length).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain  &amp;\n simple &#x1F6B2; a < b", "plain & simple 🚲 a < b"),
        ("<p>one<b>s <i>x</p><P>two<br>three</b></div>", "ones x\ntwo\nthree"),
        ("<p title='a>b'>&lt;p&gt;<script>x='</p>'</script>s<!-- <p>no -->", "<p>s"),
        (
            "<title>t</title><style>p{}</style><p hidden>no<p>yes<svg><text>no</svg>",
            "yes",
        ),
        ("<article><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e", "a\nb\nc\nd\ne"),
        (
            "<header>site</header><article><header><h1>T</h1></header><p>x</article>y",
            "T\nx",
        ),
        (
            "<article><p>a <span class=ad>buy</span> b<aside>c</aside><form>d</form><p>e",
            "a b\ne",
        ),
        ("<article><p>see <a href=x>this long link</a><p>z", "see this long link\nz"),
        (
            "<main><p>a</p><div id=userComments><article>long reply</article></div></main>",
            "a",
        ),
        (
            "<form><div class='content-sidebar'><h1>T</h1><p>story</p></div></form>",
            "T\nstory",
        ),
        ("<article class='post tag-social'><p>story</article><footer>f", "story"),
        (
            "<nav>menu</nav><article></article><div class='cookie-notice'>accept</div>",
            "",
        ),
        (
            "<div><p>a<div class=ad>x</div><ul><li>b</ul></div><nav>y</nav><ol><li>z",
            "a\nb",
        ),
        (
            "<article><h1>T</h1>a<article>reply</article></article><article>teaser",
            "T\na",
        ),
        ("<h1>T</h1><article>a</article><p>b", "T\na"),
        (
            "<div><h1>T</h1><p>the story itself</div><nav>x</nav><article>y",
            "T\nthe story itself",
        ),
        (
            "x<div><h1>T</h1><div>lead</div><p>the story</div><ul><li>y",
            "T\nlead\nthe story",
        ),
        (
            "<div id=header>x</div><div class=post-header><h2>T</h2></div><div><p>a</div>",
            "T\na",
        ),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>a&#" + "9" * 5_000 + ";b", "a\ufffdb"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_markup_alone(page, text):
    assert extract_single_page_text(page) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>", "<a x='", '<a x="y" ', "<!--", "</p>", "<script>"]
)
def test_pathological_markup_parses_in_linear_time(unit):
    assert extract_single_page_text("<p>kept" + unit * 40_000) == "kept"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / <p> </p> <li> <td> <tr> <a <main> <nav> <h1> = ' & x".split()
        )
    )
)
def test_malformed_markup_yields_whitespace_normalized_blocks(parts):
    text = extract_single_page_text(" ".join(parts))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_removes_repeated_boilerplate_without_markup_hints(spark):
    rng = random.Random(1)

    def generate_sentence(n_words):
        return " ".join(generate_random_words(rng, n_words))

    rows, expected = [], []
    for host, n_pages in [
        ("large.example", 150),
        ("small.example", 3),
        ("pair.example", 2),
    ]:
        header, footer, promo, quote = (
            generate_sentence(n_words) for n_words in (9, 80, 12, 15)
        )
        ads = [generate_sentence(10) for _ in range(1 + n_pages // 50)]
        for i in range(n_pages):
            article = [
                generate_sentence(5),
                generate_sentence(30),
                generate_sentence(2),
                generate_sentence(20),
            ]
            article += [quote] * (i % 5 == 4)
            paragraphs = [*article[1:3], promo, *article[3:]]
            page = (
                f"<div>{header}</div><div>Home</div><div>{ads[i % len(ads)]}</div>"
                f"<div><div><h1>{article[0]}</h1><p>{'<p>'.join(paragraphs)}</div></div>"
                f"<div>{footer} page {i}</div>"
            )
            for _ in range(1 if i else n_pages):
                expected.append((len(rows), "\n".join(article)))
                rows.append((len(rows), f"https://{host}/{i}", page))
    actual = extract_main_text(table(spark, rows, PAGES_SCHEMA), slice_bytes=160_000)
    assert tuples(actual, "page_id", "text") == expected


def test_boilerplate_detection_uses_whole_host_with_small_slices(spark):
    rng = random.Random(3)
    notice = " ".join(generate_random_words(rng, 12))
    rows, expected = [], []
    for host, n_pages in [
        ("several.example", 6),
        ("few.example", 5),
        ("one.example", 1),
    ]:
        for i in range(n_pages):
            title, body = (
                " ".join(generate_random_words(rng, n_words)) for n_words in (4, 30)
            )
            page = f"<article><h1>{title}</h1><p>{body}<p>{notice}</article>"
            text = "\n".join([title, body] + [notice] * (n_pages < 6))
            for _ in range(1 if i else 20):
                expected.append((len(rows), text, int(n_pages > 1)))
                rows.append((len(rows), f"https://{host}/{i}", page))
    actual = extract_main_text(table(spark, rows, PAGES_SCHEMA), slice_bytes=1_000)
    assert tuples(actual, "page_id", "text", "n_repeated") == expected


def test_large_host_disk_usage_is_below_input_size(spark):
    rng = random.Random(4)
    words = generate_random_words(rng, 300)
    articles = [" ".join(rng.choices(words, k=600)) for _ in range(300)]
    rows = [
        (page_id, "https://a.example/", f"<p>{article}")
        for page_id, article in enumerate(articles)
    ]
    pages = table(spark, rows, PAGES_SCHEMA)
    with disposable_workspace(spark):
        actual, usage = measure_usage(
            spark,
            lambda: tuples(
                extract_main_text(pages, slice_bytes=200_000), "page_id", "text"
            ),
        )
        workspace_bytes = filesystem.size(spark, workspace(spark))
    assert actual == list(enumerate(articles))
    assert workspace_bytes + usage.stage_shuffle < sum(map(len, articles))


def test_handles_null_malformed_duplicate_and_long_rows(spark):
    words = generate_random_words(random.Random(2), 200_000)
    rows = [
        (1, None, None),
        (2, "no scheme", ""),
        (None, None, "<p>a"),
        (None, None, "<p>a"),
    ]
    rows += [
        (3, "http://x/", "<article><p>" + "\n".join(words)),
        (3, "http://x/", "<nav>menu"),
    ]
    actual = extract_main_text(
        corpus.with_clashing_columns(table(spark, rows, PAGES_SCHEMA))
    )
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (3, " ".join(words)),
        (None, "a"),
        (None, "a"),
    ]
    assert tuples(actual, "page_id", "text") == expected
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).count() == 0


def expected_article_text(page):
    parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
    return "\n".join(
        filter(None, (" ".join(html.unescape(part).split()) for part in parts))
    )


def test_extracts_exact_article_text_from_sample_data(spark, sample_dir):
    pages = corpus.read_sample_table(sample_dir, "pages").set_index("page_id").html
    actual = queries.page_texts(spark, sample_dir).collect()
    assert len(actual) == len(pages) and sum(row.n_repeated for row in actual) > 0
    for row in actual:
        assert row.text == expected_article_text(
            pages[row.page_id]
        ) and row.n_chars == len(row.text)


def test_skewed_host_is_split_across_tasks_without_aqe_or_auto_broadcast(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    pages = spark.range(3_000).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS host", "'<p>' AS html", "xxhash64(id) AS draw"
    )
    assigned = assign_host_slices(pages, pages, slice_bytes=25_900)
    assigned = assigned.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert len(assigned) == 3_000 and assigned.task.value_counts().max() < 500
    assert set(assigned[assigned.host == "0"].slice) == set(range(10))
    assert set(assigned[assigned.host != "0"].slice) == {0}
