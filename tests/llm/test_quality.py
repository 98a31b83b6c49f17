from pyspark.sql import functions as F

from tests.llm.corpus import assert_matches_sql, make_documents_df, random_text
from tests.support import plan_of, rows_of
from tillhouse.llm.quality import (
    LineRules,
    clean_lines,
    first_failed_rule,
    add_text_statistics,
)
from tillhouse.llm.queries import document_quality, read_table

EXPECTED_RULE_BY_LINE = {
    "A short sentence is fine.": None,
    "So is a long line of prose that just stops without any mark": None,
    "She said: «yes»\r": None,
    "  ": None,
    "Seven words and no mark at all": "punctuation",
    "BUY!! NOW!! CHEAP$$$ PILLS.": "punctuation",
    "Home | Products | About the shop | Contact.": "navigation",
    "Shop > Toys > Trains": "navigation",
    "» Read more...": "navigation",
    "Copyright 2020 Some Shop. All Rights Reserved.": "boilerplate",
    "We use cookies to improve this site.": "boilerplate",
    f"{random_text(1, 40)} and that is why the privacy policy changed.": None,
}


def test_reports_first_failed_rule_per_line(spark):
    lines_df = make_documents_df(spark, enumerate(EXPECTED_RULE_BY_LINE))
    assert (
        dict(
            rows_of(
                lines_df.select("text", first_failed_rule(F.col("text"), LineRules()))
            )
        )
        == EXPECTED_RULE_BY_LINE
    )


def test_keeps_documents_with_at_most_half_of_characters_removed(spark):
    texts = [
        "Read more\nAll well.\n\n",
        "Read more:\nAll well.",
        "Home",
        None,
        "",
        "All well.",
        "All well.",
    ]
    cleaned_df = clean_lines(
        make_documents_df(spark, enumerate(texts), "found", "kept", "line")
    )
    assert rows_of(
        cleaned_df,
        "doc_id",
        "clean_text",
        "n_navigation_lines",
        "lost_share",
        "kept",
        "found",
        "line",
    ) == [
        (*row, "found", "line")
        for row in [
            (0, "All well.\n\n", 1, 0.5, True),
            (1, "All well.", 1, 10 / 19, False),
            (2, "", 1, 1.0, False),
            (3, "", 0, 0.0, False),
            (4, "", 0, 0.0, False),
            (5, "All well.", 0, 0.0, True),
            (6, "All well.", 0, 0.0, True),
        ]
    ]


def test_text_statistics_at_threshold_boundaries(spark):
    five_gram = "a b c d e"
    long_text = random_text(3, 100_000)
    texts = [
        f"{five_gram} {random_text(1, 40)} {five_gram}",
        f"{five_gram} {random_text(1, 39)} {five_gram}",
        "x " * 6,
        random_text(2, 9),
        random_text(2, 10),
    ]
    texts += [None, "😀#\n \n😀#\n \n<a>\v&\n😀# ", f"{long_text}\n{long_text}"]
    stats_df = add_text_statistics(
        make_documents_df(spark, enumerate(texts), "n_words")
    )
    assert rows_of(
        stats_df,
        "doc_id",
        "n_words",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ) == [
        (0, 50, 0, 0, 10, False),
        (1, 49, 0, 0, 10, True),
        (2, 6, 0, 0, 6, True),
        (3, 9, 0, 0, 0, True),
        (4, 10, 0, 0, 0, False),
        (5, 0, 0, 0, 0, True),
        (6, 5, 6, 1, 0, True),
        (7, 200_000, 0, 1, 200_000, True),
    ]
    assert rows_of(stats_df.filter("doc_id = 6"), "word_chars") == [(10,)]
    assert clean_lines(stats_df).filter("kept AND n_words > 1000").count() == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        clean_lines(add_text_statistics(make_documents_df(spark, []))).collect() == []
    )


def test_job_matches_sql_without_python_udfs_or_shuffle(spark, chain):
    assert_matches_sql(spark, document_quality, chain, "documents")
    assert not any(
        operator in plan_of(document_quality(spark, chain))
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_keeps_documents_labelled_high_quality(spark, chain):
    labelled_df = (
        document_quality(spark, chain)
        .filter("NOT base_failed")
        .join(read_table(spark, chain, "labels"), "doc_id")
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.2
