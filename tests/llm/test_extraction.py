import html
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import random_text
from tests.support import to_sorted_tuples, rows_of
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.markup import extract_text_blocks
from tillhouse.llm.queries import main_text, read_table
from tillhouse.llm.suffix_array import substring_support, build_suffix_array


def make_pages_df(spark, rows):
    df = spark.createDataFrame(
        list(rows), "page_id bigint, url string, html string"
    ).coalesce(2)
    return df.selectExpr("*", "'mine' AS host", "'mine' AS text")


def make_non_semantic_page(*paragraphs: str) -> str:
    """Build an HTML page with no semantic markup to identify its boilerplate."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<body><div>{random_text(1, 12)}</div><div>Today</div><div>{body}</div><div>{random_text(2, 30)}</div></body>"


@pytest.mark.parametrize("seed", range(20))
def test_suffix_array_and_substring_support_match_brute_force(seed):
    rng = random.Random(seed)
    streams = [
        rng.choices(range(1 + seed % 3), k=rng.randint(0, 25))
        for _ in range(1 + seed % 6)
    ]
    tokens = sum(streams, [])
    assert build_suffix_array(np.array(tokens, int)).tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )

    substring_sets = [
        {tuple(stream[i : i + 4]) for i in range(len(stream) - 3)} for stream in streams
    ]
    expected = Counter(
        substring for substrings in substring_sets for substring in substrings
    )
    starts, support = substring_support(
        np.array(tokens, int), sizes_to_offsets(list(map(len, streams))), 4
    )
    assert [
        (tuple(tokens[i : i + 4]), count) for i, count in zip(starts, support)
    ] == sorted(expected.items())


@pytest.mark.parametrize(
    ("page", "content"),
    [
        (
            "<title>T</title><script>a='</p>'</script><style>p{}</style><!-- <p>no --><P>yes",
            ["yes"],
        ),
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x1F600; &amp;amp;\n c<br>d",
            ["a&b <i> é😀 &amp; c", "d"],
        ),
        (
            "<p title='a > b'>un<b>closed<p>1 < 2</i></div> <button>Go</button>end",
            ["unclosed", "1 < 2 end"],
        ),
        (
            "<div class='top ad-slot'>a</div><div class='shadow has-sidebar'>b</div><p hidden>c<p>d",
            ["b", "d"],
        ),
        (
            "<header>a</header><article><header>b</header><ol id=comments><li>c</ol>d</article><aside>e",
            ["b", "d"],
        ),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, ["deep"]),
    ],
    ids=range(6),
)
def test_html_parsing_matches_browser_behavior(page, content):
    assert [
        block.text for block in extract_text_blocks(page) if not block.furniture
    ] == content


def test_detects_template_from_repetition_for_any_host_size(spark, nothing_is_small):
    texts = {
        page_id: (random_text(page_id, 30), random_text(page_id + 5000, 3))
        for page_id in range(10, 313)
    }
    hosts = {10: "lone.example", 11: "PAIR.example", 12: "www.pair.example:80"}
    rows = [
        (
            page_id,
            f"https://{hosts.get(page_id, 'hot.example')}/{page_id}",
            make_non_semantic_page(*parts),
        )
        for page_id, parts in texts.items()
    ]
    expected = {page_id: (" ".join(parts), 3) for page_id, parts in texts.items()}
    expected[10] = (
        " ".join([random_text(1, 12), "Today", *texts[10], random_text(2, 30)]),
        0,
    )
    for shard_bytes in (20_000, 10**9):
        extracted_df = extract_main_text(
            make_pages_df(spark, rows), shard_bytes=shard_bytes
        )
        assert {
            row["page_id"]: (row["text"], row["n_repeated_blocks"])
            for row in extracted_df.collect()
        } == expected


@pytest.mark.parametrize("shard_bytes", [900, 60_000, 10**9])
def test_repeats_are_counted_exactly_across_shards(spark, shard_bytes):
    """A passage on 10 of 200 distinct pages is exactly at the boilerplate threshold. Duplicate pages do not count."""
    at_threshold = random_text(3, 12)
    below_threshold = random_text(4, 12)
    passages = {page_id: [at_threshold] for page_id in range(10)} | {
        page_id: [below_threshold] for page_id in range(10, 19)
    }
    pages = [
        make_non_semantic_page(
            random_text(100 + page_id, 40), *passages.get(page_id, [])
        )
        for page_id in range(200)
    ]
    original_ids = [*range(200), *[10] * 60, *range(100, 140)]
    rows = [
        (page_id, f"//a.example/{page_id}", pages[original_id])
        for page_id, original_id in enumerate(original_ids)
    ]
    expected = [
        " ".join(
            [random_text(100 + page_id, 40), *[below_threshold] * (10 <= page_id < 19)]
        )
        for page_id in original_ids
    ]
    extracted_df = extract_main_text(
        make_pages_df(spark, rows), shard_bytes=shard_bytes
    )
    assert rows_of(extracted_df, "page_id", "text") == list(enumerate(expected))


def test_pages_are_parsed_and_shuffled_once(spark, chain):
    extracted_df = main_text(spark, chain)
    extracted_df.collect()
    executed_plan = (
        extracted_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert executed_plan.count("ArrowEvalPython") == 1


def test_keeps_quotes_and_duplicate_articles_but_removes_template(spark):
    quote = random_text(3, 20)
    boilerplate = random_text(4, 10)
    texts = [
        f"{random_text(10 + page_id // 2, 50)}</p><p>{quote if page_id < 5 else page_id}"
        for page_id in range(10)
    ]
    rows = [
        (
            page_id,
            "//a.example",
            f"<p>{page_id}<article><p>{text}<p>{boilerplate}</article>",
        )
        for page_id, text in enumerate(texts)
    ]
    rows += [
        (
            page_id,
            "//b.example",
            make_non_semantic_page(random_text(max(page_id, 21), 90), f"{page_id}"),
        )
        for page_id in range(20, 30)
    ]
    text_by_id = dict(
        rows_of(extract_main_text(make_pages_df(spark, rows)), "page_id", "text")
    )
    assert [text_by_id[page_id] for page_id in range(10)] == [
        text.replace("</p><p>", " ") for text in texts
    ]
    assert [text_by_id[page_id] for page_id in (20, 21)] == [
        f"{random_text(21, 90)} {page_id}" for page_id in (20, 21)
    ]


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    duplicate_text = random_text(2, 40)
    rows = [
        (1, "//a", None),
        (2, "//a", ""),
        (3, None, "😀 plain"),
        (None, "%%", "<nav>menu</nav>"),
    ]
    rows += [(4, "//b", f"<p>{duplicate_text}")] * 2 + [
        (5, "//c", f"<p>{long_text}"),
        (6, "//d", f"&#{'9' * 5000};"),
    ]
    expected_texts = [
        "",
        "",
        "😀 plain",
        "",
        duplicate_text,
        duplicate_text,
        long_text,
        "�",
    ]
    actual = rows_of(
        extract_main_text(make_pages_df(spark, rows)),
        "page_id",
        "url",
        "text",
        "n_chars",
    )
    assert actual == to_sorted_tuples(
        (page_id, url, text, len(text))
        for (page_id, url, _), text in zip(rows, expected_texts)
    )
    assert extract_main_text(make_pages_df(spark, [])).collect() == []


def test_job_extracts_article_text_from_each_page(spark, chain):
    def extract_article_text(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in rows_of(read_table(spark, chain, "pages"))
    ]
    assert rows_of(main_text(spark, chain), "page_id", "url", "text") == expected
