from itertools import pairwise

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    assert_matches_sql,
    brute_force_components,
    make_documents_df,
    replace_random_words,
    random_text,
    words_of,
)
from tests.support import losing_shuffle_output, rows_of
from tillhouse.llm import linking
from tillhouse.llm.minhash import (
    CirculantMinHash,
    required_band_count,
    drop_near_duplicates,
    find_near_duplicate_groups,
    shingle_sets,
)
from tillhouse.llm.queries import near_duplicates


def shingles(text: str, width: int = 5) -> set[tuple]:
    words = words_of(text.encode().lower().decode())
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def test_signature_coordinates_are_minima_of_shifted_permutations():
    minhash = CirculantMinHash(coordinates=16, seed=3)
    values, offsets = shingle_sets(
        pa.array([random_text(1, 3000), random_text(2, 3)]), 5
    )
    for signature, (start, stop) in zip(
        minhash.signatures(values, offsets), pairwise(offsets), strict=True
    ):
        elements = minhash.scatter[values[start:stop] % len(minhash.scatter)]
        assert list(signature) == [
            np.roll(minhash.ranks, shift)[elements].min() for shift in range(1, 17)
        ]


def test_signature_agreement_estimates_jaccard_similarity():
    texts = [random_text(1, 400), replace_random_words(random_text(1, 400), 2, 12)]
    signature_a, signature_b = CirculantMinHash(coordinates=4000, seed=0).signatures(
        *shingle_sets(pa.array(texts), 5)
    )
    shingles_a, shingles_b = map(shingles, texts)
    assert (
        abs(
            np.mean(signature_a == signature_b)
            - len(shingles_a & shingles_b) / len(shingles_a | shingles_b)
        )
        < 0.03
    )


def test_band_count_is_minimal_for_false_negative_rate():
    n_bands = required_band_count(0.8, 5, 1e-6)
    assert (1 - 0.8**5) ** n_bands <= 1e-6 < (1 - 0.8**5) ** (n_bands - 1)


def test_large_clusters_near_threshold_match_brute_force_despite_executor_loss(
    spark, nothing_is_small
):
    base_text = random_text(0, 120)
    shared_passage = random_text(1, 100)
    window_words = random_text(2, 400).split()
    texts = [
        replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(1, 120)
    ] + [base_text] * 150
    texts += [
        f"{shared_passage} {random_text(seed, 5 + seed % 25)}"
        for seed in range(200, 300)
    ]
    texts += [" ".join(window_words[start : start + 100]) for start in range(0, 300, 8)]
    doc_shingles = [shingles(text) for text in texts]
    expected = brute_force_components(
        range(len(texts)),
        lambda a, b: 5 * len(doc_shingles[a] & doc_shingles[b])
        >= 4 * len(doc_shingles[a] | doc_shingles[b]),
    )
    assert 20 < len(set(expected.values())) < 150
    with losing_shuffle_output(spark, times=4):
        groups_df = find_near_duplicate_groups(
            make_documents_df(spark, enumerate(texts)), block_bytes=12_000
        )
    assert rows_of(groups_df) == [
        (doc_id, len(doc_shingles[doc_id]), root_id, doc_id == root_id)
        for doc_id, root_id in expected.items()
    ]


def test_shared_passage_does_not_trigger_all_pairs_block_comparison(spark, monkeypatch):
    tiled_row_counts = []
    original_verify = linking._verified_links

    def count_and_verify(tiled, matcher):
        tiled_row_counts.append(tiled.count())
        return original_verify(tiled, matcher)

    monkeypatch.setattr(linking, "_verified_links", count_and_verify)
    texts = [f"{random_text(0, 70)} {random_text(seed, 30)}" for seed in range(1, 1200)]
    assert (
        find_near_duplicate_groups(
            make_documents_df(spark, enumerate(texts)), block_bytes=4000
        )
        .filter("NOT kept")
        .isEmpty()
    )
    assert sum(tiled_row_counts) < 3 * len(texts)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    words = random_text(1, 104).split()
    long_text = random_text(2, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two Words"),
        (5, "two\vwords "),
        (6, "É"),
        (7, "é"),
        (None, "é"),
    ]
    rows += [
        (8, long_text),
        (9, long_text + " more"),
        (10, "twice"),
        (10, "twice"),
        (11, "TWO WORDS"),
        (11, "x"),
        (12, "x"),
    ]
    rows += [
        (20, " ".join(words)),
        (21, " ".join(words[:84])),
        (22, " ".join(words[21:])),
    ]
    documents_df = make_documents_df(spark, rows, "node", "kept", "component_id", "id")
    assert rows_of(find_near_duplicate_groups(documents_df)) == [
        (None, 1, None, True),
        *((blank_id, 0, blank_id, True) for blank_id in (1, 2, 3)),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 199_996, 8, True),
        (9, 199_997, 8, False),
        *[(10, 1, 10, True)] * 2,
        *[(11, 1, 4, False)] * 2,
        (12, 1, 4, False),
        (20, 100, 20, True),
        (21, 80, 20, False),
        (22, 79, 22, True),
    ]


def test_empty_input_returns_no_rows_and_preserves_columns(spark):
    deduped_df = drop_near_duplicates(make_documents_df(spark, [], "kept"))
    assert (deduped_df.columns, deduped_df.count()) == (["doc_id", "text", "kept"], 0)


def test_job_matches_reference_sql(spark, chain):
    assert_matches_sql(spark, near_duplicates, chain, "documents")
