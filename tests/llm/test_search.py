import math

import numpy as np

from tests.llm.corpus import assert_matches_sql
from tests.support import rows_of
from tillhouse.llm.queries import nearest_vectors
from tillhouse.llm.search import SortedLists, top_k


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<float>"
    ).coalesce(2)
    return df.selectExpr("*", "'mine' AS score", "'mine' AS id")


def test_scan_terminates_early_when_top_scores_are_well_separated():
    vectors = np.random.RandomState(0).randint(0, 100, (6400, 4)).astype(float)
    vectors[[7, 70, 700]] += 1000
    top_indices, scan_depths = SortedLists(vectors).best(np.array([[1.0, 2, 3, 4]]), 3)
    assert (top_indices.tolist(), scan_depths.tolist()) == ([[7, 70, 700]], [100])


def test_sharded_search_with_ties_matches_brute_force(spark):
    quantized = np.random.RandomState(1).randint(-3, 4, (600, 6))
    quantized[::3], quantized[10] = quantized[0], 0
    vectors_df = make_vectors_df(spark, enumerate((quantized / 256).tolist()))
    expected = []
    for query_id in range(0, 600, 10):
        ranked = sorted(
            (-int(score), vec_id)
            for vec_id, score in enumerate(quantized @ quantized[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert (
        rows_of(
            top_k(
                vectors_df.filter("vec_id % 10 = 0"),
                vectors_df,
                shard_rows=100,
                block_rows=25,
            )
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan, 1.0]),
        (13, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [
            (0, [1.0, -0.001]),
            (1, [2.0]),
            (2, []),
            (3, [0.0, 1.0]),
            (3, [0.0, 1.0]),
            *invalid_rows,
        ],
    )
    result_df = top_k(
        vectors_df.filter("vec_id IS NULL OR vec_id NOT BETWEEN 1 AND 3"), vectors_df
    )
    assert rows_of(result_df) == [(0, 1, 1, 256 * 512), (0, 2, 2, 0), (0, 3, 3, -256)]
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]


def test_large_scores_do_not_lose_precision(spark):
    vectors_df = make_vectors_df(
        spark,
        enumerate(
            [[2.0**22, 1 / 256], [2.0**22, 0.0], [2.0**22, 1 / 256], [1e38, 0.0]]
        ),
    )
    assert rows_of(top_k(vectors_df.limit(1), vectors_df)) == [
        (0, 1, 3, None),
        (0, 2, 2, 2**60 + 1),
        (0, 3, 1, 2**60),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = make_vectors_df(spark, [(0, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert [
        top_k(*inputs).count()
        for inputs in (
            (single_row_df, single_row_df),
            (single_row_df, empty_df),
            (empty_df, single_row_df),
        )
    ] == [0, 0, 0]


def test_job_matches_sql(spark, chain):
    assert_matches_sql(spark, nearest_vectors, chain, "embeddings")
