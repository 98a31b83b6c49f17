import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import assert_matches_sql, make_documents_df, words_of
from tests.support import assert_same_rows, losing_shuffle_output, rows_of
from tillhouse.llm.backoff import compute_backoff_scores
from tillhouse.llm.queries import language_model_scores


def ngram_counts(texts: list, order: int) -> Counter:
    counts = Counter()
    for words in filter(None, map(words_of, texts)):
        padded = [None] * order + words
        for end in range(order, len(padded) + 1):
            counts.update(tuple(padded[end - size : end]) for size in range(order + 1))
        counts[()] -= 1
    return counts


def log_score(text: str | None, counts: Counter, order: int) -> float:
    def score(ngram: tuple) -> float:
        if len(ngram) == 1:
            return max(counts[ngram], 0.4) / max(counts[()], 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    padded = [None] * (order - 1) + words_of(text)
    return math.fsum(
        math.log(score(tuple(padded[end - order : end])))
        for end in range(order, len(padded) + 1)
    )


def random_small_vocab_text(seed: int, length: int) -> str:
    return " ".join(
        random.Random(seed).choices(
            ["the"] * 6 + [*"abcdefghÉé", f"rare{seed}"], k=length
        )
    )


ROWS = [(seed, random_small_vocab_text(seed, seed % 30)) for seed in range(60)]
ROWS += [
    (None, "a b"),
    (100, None),
    (101, " \n"),
    (102, "a\tb c"),
    (102, "a\tb c"),
    (103, random_small_vocab_text(0, 50_000)),
]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_leave_one_out_scores_match_reference(spark, order):
    rows = ROWS if order < 5 else ROWS[:-1]
    corpus_counts = ngram_counts([text for _, text in rows], order)
    leave_one_out_counts = {
        text: corpus_counts - ngram_counts([text], order) for _, text in rows
    }
    expected = [
        (
            doc_id,
            len(words_of(text)),
            log_score(text, leave_one_out_counts[text], order),
        )
        for doc_id, text in rows
    ]
    with losing_shuffle_output(spark, times=2):
        documents_df = make_documents_df(spark, rows, "block", "n_words", "id")
        scored_df = compute_backoff_scores(
            documents_df, order=order, block_bytes=500, partition_words=300
        )
    assert_same_rows(rows_of(scored_df, "doc_id", "n_words", "log_score"), expected)


def test_scores_documents_against_separate_corpus(spark):
    corpus_df = make_documents_df(spark, enumerate(["a b c", "a b d"]))
    scored_df = compute_backoff_scores(
        make_documents_df(spark, enumerate(["a b c", "b c z", None])), corpus_df
    )
    backoff_log_score = math.log((0.16 * 2 / 6) * (0.4 * 1 / 2) * (0.16 * 0.4 / 6))
    expected = [
        (0, 3, 0, 0, math.log(0.5), 2 ** (1 / 3)),
        (1, 3, 1, 5, backoff_log_score, math.exp(-backoff_log_score / 3)),
    ]
    assert_same_rows(scored_df.collect(), [*expected, (2, 0, 0, 0, 0.0, None)])


def test_handles_empty_input_and_empty_text(spark):
    assert compute_backoff_scores(make_documents_df(spark, [])).collect() == []
    assert rows_of(compute_backoff_scores(make_documents_df(spark, [(1, "")]))) == [
        (1, 0, 0, 0, 0.0, None)
    ]


def test_job_matches_reference_sql(spark, chain):
    assert_matches_sql(spark, language_model_scores, chain, "documents")
