"""Tests for suffix arrays, HTML parsing and main-text extraction on sites with known articles."""

from __future__ import annotations

import html
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from stallwatch.llm import queries
from stallwatch.llm.extraction import ExtractionConfig, extract_main_text
from stallwatch.llm.html_blocks import page_blocks
from stallwatch.llm.suffix_array import count_shared_pages, build_suffix_array
from tests.llm.support import generate_words, table, with_conflicting_columns
from tests.support import collect_by_key, require_dataset_dir

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def make_sentence(seed, num_words=25):
    return " ".join(generate_words(seed, num_words))


def article(number):
    """Generate the headline and paragraphs of a synthetic article."""
    return [
        make_sentence(100 * number + offset, length)
        for offset, length in enumerate([4, 40, 2, 30], 1000)
    ]


def to_html(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])


def extract_paragraphs(spark, pages, config=ExtractionConfig()):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    texts = collect_by_key(
        extract_main_text(
            table(spark, rows, "page_id long, url string, html string"), config
        ),
        "text",
    )
    return [texts[page_id].split("\n\n") for page_id in range(len(pages))]


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 45))
def test_suffixes_are_sorted_and_grouped_by_prefix(tokens, depth):
    suffix_array, intervals = build_suffix_array(np.array(tokens, np.int32), depth)
    prefixes = [tuple(tokens[start : start + depth]) for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(tokens))) and prefixes == sorted(
        prefixes
    )
    assert intervals.tolist() == [
        sorted(set(prefixes)).index(prefix) for prefix in prefixes
    ]


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=12), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_counts_each_ngram_once_per_page(pages, ngram_size):
    tokens = [
        token for page_id, page in enumerate(pages) for token in (*page, 10 + page_id)
    ]
    page_ids = [
        page_id for page_id, page in enumerate(pages) for _ in range(len(page) + 1)
    ]
    pages_by_ngram = defaultdict(set)
    for start, page_id in enumerate(page_ids):
        pages_by_ngram[tuple(tokens[start : start + ngram_size])].add(page_id)
    page_counts = [
        len(pages_by_ngram[tuple(tokens[start : start + ngram_size])])
        for start in range(len(tokens))
    ]
    expected = [
        max(page_counts[max(pos - ngram_size + 1, 0) : pos + 1])
        for pos in range(len(tokens))
    ]
    assert (
        count_shared_pages(np.array(tokens), np.array(page_ids), ngram_size).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("plain  text\n here", ["plain text here"]),
        (
            "<P>a<B>b</b> &amp;&#x41;&eacute;&nbsp;c<br>d<p>1 < 2 &lt;p&gt;",
            ["ab &Aé c d", "1 < 2 <p>"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        ("<p>kept<script>never closed<p>lost", ["kept"]),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f</div></p>",
            list("abcdef"),
        ),
        (
            "<nav>n</nav><header>h</header><p>x<aside>a</aside><form>f</form><footer>f</footer>",
            ["x"],
        ),
        (
            "<div class='cookieBanner'>c</div><div id=comments><p>c</div><div class='download shadow'>x</div>",
            ["x"],
        ),
        (
            "<p>x<span class=ad>buy<span>it</span>now</span><p hidden>h<p style='display: none'>h<p>y",
            ["x", "y"],
        ),
        (
            "<div><a href=/a>Home</a> | <a href=/b>News</a></div><p>see <a href=/c>it</a> here",
            ["see it here"],
        ),
        (
            "<p>o<article><header><h1>t</h1></header><p>x<div class=share>s</div></article><article>teaser",
            ["t", "x"],
        ),
        (
            "<form><div class='page sidebar-left'><h1>t</h1><p>text</div></form><div class=sidebar>s",
            ["t", "text"],
        ),
        (
            "<p>outside<main><p class='ad'>ad<h2 id='social-life'>x</h2><svg/><p>y</main>",
            ["x", "y"],
        ),
    ],
)
def test_parses_page_into_text_blocks(page, blocks):
    assert page_blocks(page).blocks == blocks


@hypothesis_settings
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <b> </b> <div </div> <li> <tr> <nav> <article> <h1> > " = x <!--'.split()
        )
    )
)
def test_parses_malformed_html(fragments):
    page = page_blocks("".join(fragments))
    assert all(page.blocks) and len(page.blocks) == len(page.holders) == len(
        page.closeness
    )


@pytest.mark.parametrize(
    "piece", ["<div>x", "<b>x</i>", "<a b='", "<", "<!", "<script ", "<nav><article>x"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start = time.process_time()
    page_blocks(piece * 50_000)
    assert time.process_time() - start < 5


@pytest.mark.parametrize("group_size", [256, 20])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, group_size):
    def make_page(site_id, number):
        header, inline_boilerplate, footer = (
            make_sentence(10 * site_id + offset) for offset in range(3)
        )
        body = f"{to_html(article(number))}<div>{inline_boilerplate} {number}</div>"
        return (
            f"http://site{site_id}.test/{number}",
            f"<div>{header}</div><div>{body}</div><div>{footer}</div>",
        )

    pages = [make_page(0, number) for number in range(200)] + [
        make_page(1, number) for number in range(200, 202)
    ]
    assert extract_paragraphs(
        spark, pages, ExtractionConfig(group_size=group_size)
    ) == list(map(article, range(202)))


@pytest.mark.parametrize("group_size", [3, 256, 10_000])
def test_oversized_page_does_not_affect_extraction_for_its_host(spark, group_size):
    pages = [
        f"<article>{to_html(article(number))}<p>{make_sentence(1)}</article>"
        for number in range(6)
    ]
    pages[0] += f"<script>{' ' * 20_000_000}</script>"
    texts = extract_paragraphs(
        spark,
        [("http://news.test/", page) for page in pages],
        ExtractionConfig(group_size=group_size),
    )
    assert texts == list(map(article, range(6)))


@pytest.mark.parametrize("group_size", [1, 4, 15, 256])
def test_boilerplate_thresholds_use_host_wide_counts(without_broadcasts, group_size):
    pages, expected = [], []
    for tag, threshold in (("article", 42), ("div", 18)):
        for number in range(60):
            expected.append(
                article(number) + [make_sentence(1)] * (number < threshold - 1)
            )
            boilerplate = f"<p>{make_sentence(2)}" * (number >= 60 - threshold)
            pages.append(
                (
                    f"http://{tag}.test/",
                    f"<{tag}>{to_html(expected[-1])}{boilerplate * 2}</{tag}>",
                )
            )
        pages += [(f"http://{tag}.test/", "")] * 20
        expected += [[""]] * 20
    pages += [("http://mirror.test/", to_html(article(0)))] * 20
    expected += [article(0)] * 20
    assert (
        extract_paragraphs(
            without_broadcasts, pages, ExtractionConfig(group_size=group_size)
        )
        == expected
    )


def test_removes_unmarked_comments_but_keeps_quotations_and_near_duplicates(spark):
    quotation = make_sentence(1)
    boilerplate = make_sentence(2)
    articles = [
        article(number) + [quotation] * (number % 3 == 0) for number in range(12)
    ]
    pages = [
        ("http://news.test/", f"<article>{to_html(blocks)}<p>{boilerplate}</article>")
        for blocks in articles
    ]
    for number in range(20, 26):
        articles.append([f"version {number}", *article(20)[1:]])
        pages.append(("http://mirror.test/", to_html(articles[-1])))
    articles.append(article(30))
    comments = "".join(f"<div><p>{make_sentence(seed)}</div>" for seed in range(3, 7))
    pages.append(
        (
            "http://blog.test/",
            f"<div>{to_html(articles[-1])}</div><div>{comments}</div>",
        )
    )
    assert extract_paragraphs(spark, pages) == articles


def test_extracts_full_article_across_multiple_containers(spark):
    intro = "<div><h1>{}</h1><p>{}<p>{}</div>"
    containers = "<div><p>{}</p></div>" * 3
    layouts = [
        (
            "<div><div><h1>{}</h1><p>{}</p></div><div><p>{}</p></div><div><p>{}</p></div></div>",
            [1, 400, 300, 300],
        ),
        (f"<body>{intro}{containers}</body>", [4, 200, 200, 20, 20, 20]),
        (f"<div>{intro}<div>{containers}</div></div>", [4, 200, 200, 20, 20, 20]),
        (f"{intro}<div>{containers}</div>", [4, 200, 200, 150, 150, 150]),
        (f"{intro}<div>{containers}</div>", [4, 20, 20, 25, 25, 25]),
        (f"{intro}<div><h2>{{}}</h2>{containers}</div>", [4, 200, 200, 3, 20, 20, 20]),
        (f"{intro}<div>{containers}</div><p>{{}}", [4, 200, 200, 20, 20, 20, 50]),
        (f"{intro}<ul><li>{{}}<li>{{}}<li>{{}}</ul>", [4, 200, 200, 20, 20, 20]),
        (f"<div>{containers}</div>{intro}", [20, 20, 20, 4, 200, 200]),
        (
            f"<div><h1>{{}}</h1><p>{{}}</div><div>{containers}</div>",
            [4, 100, 20, 20, 20],
        ),
    ]
    pages, articles = [], []
    for number, (layout, lengths) in enumerate(layouts):
        articles.append(
            [
                make_sentence(100 * number + offset, length)
                for offset, length in enumerate(lengths)
            ]
        )
        pages.append(("http://news.test/", layout.format(*articles[-1])))
    assert extract_paragraphs(spark, pages) == articles


def test_removes_boilerplate_from_cjk_text_without_spaces(spark):
    def make_cjk_line(number):
        return "".join(chr(0x4E00 + 40 * number + offset) for offset in range(30))

    pages = [
        ("http://site.test/", f"<p>{make_cjk_line(0)}<p>{make_cjk_line(number)}")
        for number in range(1, 5)
    ]
    assert extract_paragraphs(spark, pages) == [
        [make_cjk_line(number)] for number in range(1, 5)
    ]


def test_skewed_host_is_spread_across_partitions_without_broadcast(without_broadcasts):
    rows = [(page_id, "http://hot.test/", f"<p>{page_id}") for page_id in range(600)]
    pages = table(without_broadcasts, rows, "page_id long, url string, html string")
    partition_ids = (
        extract_main_text(pages, ExtractionConfig(group_size=10))
        .select(spark_partition_id())
        .collect()
    )
    assert len(partition_ids) == 600 and max(Counter(partition_ids).values()) < 200


def test_extracts_text_for_every_edge_case_row(spark):
    long_article = [make_sentence(seed, 100) for seed in range(3000)]
    shared_text = make_sentence(1)
    rows = [
        (1, None, None),
        (2, "http://a.test", ""),
        (3, "http://a.test", "<nav>menu</nav>"),
    ]
    rows += [
        (None, "nonsense", "\U0001f9f6"),
        *[(4, "http://b.test", to_html(long_article))] * 2,
    ]
    rows += [
        (page_id, None, f"<p>{shared_text}<p>{make_sentence(page_id)}")
        for page_id in (5, 6)
    ]
    pages = with_conflicting_columns(
        table(spark, rows, "page_id long, url string, html string")
    )
    texts = [
        "",
        "",
        "",
        "\U0001f9f6",
        *["\n\n".join(long_article)] * 2,
        *(f"{shared_text}\n\n{make_sentence(n)}" for n in (5, 6)),
    ]
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert Counter(extract_main_text(pages).collect()) == Counter(expected)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_exact_article_text_from_sample_dataset(spark):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = collect_by_key(
        queries.read_corpus_table(spark, require_dataset_dir("sf0.1"), "pages"), "html"
    )
    texts = collect_by_key(
        queries.html_main_text(spark, require_dataset_dir("sf0.1")), "text"
    )
    assert [
        page_id
        for page_id, page in pages.items()
        if texts[page_id] != extract_article_text(page)
    ] == []
