"""Tests for HTML main text extraction. All sites and reader comments are synthetic."""

import re
from collections import Counter
from html import unescape
from random import Random

import numpy as np
import pytest

from clinicmart.llm import queries
from clinicmart.llm.host_stream import HostStream, suffix_classes
from clinicmart.llm.html_blocks import Zone, split_blocks
from clinicmart.llm.html_extraction import BoilerplateRules, extract_main_text
from clinicmart.runtime.literals import create_literal_table
from tests.llm.support import random_words
from tests.support import read_stored_rows


def extract(spark, rows, rules=BoilerplateRules()):
    pages_df = create_literal_table(
        spark,
        [(*row, "x", "y") for row in rows],
        "page_id bigint, url string, html string, text string, host string",
    )
    return sorted(
        (
            (row.page_id, row.text)
            for row in extract_main_text(pages_df, rules).collect()
        ),
        key=lambda row: row[0] or 0,
    )


def random_sentence(rng, num_words=14):
    return " ".join(random_words(rng, num_words))


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_suffix_classes_group_by_common_prefix(depth):
    tokens = Random(depth).choices([3, 9], k=400)
    order, run_offsets = suffix_classes(np.array(tokens), depth)
    assert order.tolist() == sorted(
        range(400), key=lambda start: tokens[start : start + depth]
    )
    assert len(run_offsets) - 1 == len(
        {tuple(tokens[start : start + depth]) for start in range(400)}
    )


def test_substring_page_counts_match_brute_force():
    rng = Random(3)
    blocks = [rng.choices(range(1, 5), k=rng.randint(4, 12)) for _ in range(60)]
    pages = np.sort(rng.choices(range(-1, 9), k=60))
    page_substrings = {
        (page, tuple(block[start : start + 4]))
        for page, block in zip(pages, blocks, strict=True)
        for start in range(len(block) - 3)
    }
    expected = Counter(substring for page, substring in page_substrings if page >= 0)

    stream = HostStream(
        np.concatenate(blocks).astype(np.uint64),
        np.array([len(block) for block in blocks]),
        4,
    )
    substrings, counts = stream.frequent(pages, more_than=1)
    assert sorted(counts) == sorted(count for count in expected.values() if count > 1)
    assert stream.count(substrings, pages).tolist() == counts.tolist()


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>a &amp;amp; b&nbsp;&#x41;\n\t c &lt;p&gt;", ["a &amp; b A c <p>"]),
        ("<P>un<B>broken</b> 1 < 2<p>next<br>line", ["unbroken 1 < 2", "next", "line"]),
        (
            '<title>t</title><script>x = "</p><p>"</SCRIPT><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        (
            '<p title="a > b">text<img alt="x"><span class="ad-label">Ad</span> on<p hidden>no',
            ["text on"],
        ),
        (
            "<header>Site</header><article><header><h1>Title</h1></header><p>Body<aside>Aside</aside></article>",
            ["Title", "Body"],
        ),
        (
            '<article><h1>T</h1><p>Body</article><section id="comments"><article><p>A very long remark</article>',
            ["T", "Body"],
        ),
        (
            '<form><div class="has-sidebar"><h1>Title</h1><p>The whole story</p><div class="sidebar">More</div>',
            ["Title", "The whole story"],
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">Blog</a></div><div>See <a href="/c">this</a></div>',
            ["See this"],
        ),
        (
            "<div><h1>Title</h1><p>First half of it</div><div><p>Second half</div><div><div><p>A remark</div></div>",
            ["Title", "First half of it", "Second half"],
        ),
        (
            "<header><h1>Site</h1><p>A long motto of the site</header><article></article>",
            [],
        ),
        ("</div><p>cut <a href='x", ["cut"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
    ],
    ids=range(12),
)
def test_split_blocks_parses_html_like_a_browser(html, lines):
    assert [
        block.text for block in split_blocks(html) if block.zone != Zone.FURNITURE
    ] == lines


@pytest.mark.parametrize("shard_bytes", [2**22, 40_000])
def test_removes_repeated_boilerplate_without_semantic_markup(spark, shard_bytes):
    rng = Random(0)
    rows, expected = [], []
    for host in range(2):
        header, footer, quote, *ads = (random_sentence(rng) for _ in range(6))
        for i in range(80):
            lines = [
                random_sentence(rng, 4),
                random_sentence(rng, 40),
                *[quote] * (i % 5 == 0),
                random_sentence(rng, 30),
            ]
            html = (
                f'<div class="a">{header}</div><div class="b">{rng.choice(ads)}</div>'
                f'<div class="c"><p>{"<p>".join(lines)}<p>Print this</div><div class="d">{footer} page {i}</div>'
            )
            rows.append((len(rows), f"https://Site{host}.example:80/{i}", html))
            expected.append((len(expected), "\n".join(lines)))
    assert extract(spark, rows, BoilerplateRules(shard_bytes=shard_bytes)) == expected


def test_removes_boilerplate_repeated_only_across_shards(spark, without_broadcasts):
    rng = Random(4)
    ads = [random_sentence(rng) for _ in range(20)]
    articles = [random_sentence(rng, 50) for _ in range(40)]
    html = [
        f'<div class="b">{ads[i % 20]}</div><p>{article}'
        for i, article in enumerate(articles)
    ]
    rows = [
        (i, "http://a.example/", page) for i, page in enumerate(html + html[:1] * 20)
    ]
    assert extract(spark, rows, BoilerplateRules(shard_bytes=1)) == list(
        enumerate(articles + articles[:1] * 20)
    )


@pytest.mark.parametrize("shard_bytes", [2**22, 50_000])
def test_removes_low_frequency_boilerplate_on_large_host(spark, shard_bytes):
    rng = Random(5)
    footer, quote, *ads = (random_sentence(rng) for _ in range(1502))
    rows, expected = [], []
    for i in range(3000):
        lines = [random_sentence(rng, 40), *[quote] * (i % 500 == 0)]
        html = f'<div class="b">{ads[i % 1500]}</div><div class="c"><p>{"<p>".join(lines)}</div>'
        rows.append(
            (
                i,
                f"http://a.example/{i}",
                html + f'<div class="d">{footer}</div>' * (i < 5),
            )
        )
        expected.append("\n".join(lines))
    duplicates = [(3000 + i, f"{url}?copy", html) for i, url, html in rows[:20]]
    assert extract(
        spark, rows + duplicates, BoilerplateRules(shard_bytes=shard_bytes)
    ) == [*enumerate(expected + expected[:20])]


def test_removes_in_article_boilerplate_but_keeps_duplicate_articles(spark):
    rng = Random(1)
    notice = random_sentence(rng)
    duplicate_article = random_sentence(rng, 200)
    articles = [random_sentence(rng, 60) for _ in range(10)] + [duplicate_article] * 30
    rows = [
        (i, "http://a.example/", f"<article><p>{article}<p>{notice}</article>")
        for i, article in enumerate(articles)
    ]
    versions = [f"{duplicate_article} v{i}" for i in range(12)]
    rows += [
        (40 + i, "http://b.example/", f"<article><p>{article}</article>")
        for i, article in enumerate(versions)
    ]
    assert extract(spark, rows) == list(enumerate(articles + versions))


def test_handles_edge_case_rows(spark):
    long_text = random_sentence(Random(2), 200_000)
    rows = [
        (None, "::", "<p>é"),
        (1, None, None),
        (2, None, ""),
        (3, "", "<nav>menu</nav>"),
        (4, "x", "same"),
        (4, "x", "same"),
    ]
    assert extract(
        spark,
        [
            *rows,
            (5, "http://long.example", f"<p>{long_text}"),
            (6, "http://void.example", None),
        ],
    ) == [
        (None, "é"),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "same"),
        (4, "same"),
        (5, long_text),
        (6, ""),
    ]
    assert extract(spark, []) == []


def test_page_texts_query_extracts_sample_articles(spark, data_dir):
    def extract_article(html):
        blocks = re.split(
            r"</?(?:h1|p|br)>",
            re.search("<article>(.*)</article>", html, re.DOTALL)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in read_stored_rows(data_dir, "pages")
    ]
    actual = (
        queries.page_texts(spark, data_dir)
        .select("page_id", "url", "text", "n_chars")
        .collect()
    )
    assert sorted(actual) == sorted((*page, len(page[2])) for page in pages)
