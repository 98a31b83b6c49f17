import random
import time
from collections import Counter
from fractions import Fraction
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    brute_force_components,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import rows_of
from tillhouse.llm import edit_distance, segments
from tillhouse.llm.edit_distance import EditDistanceComparator
from tillhouse.llm.fuzzy_lines import normalize_lines, remove_duplicate_lines
from tillhouse.llm.segments import find_similarity_roots


def levenshtein(left: str, right: str) -> int:
    offsets = np.arange(len(right) + 1)
    code_points = np.array([ord(character) for character in right], int)
    row = offsets
    for character in left:
        row = np.concatenate(
            [
                [row[0] + 1],
                np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
            ]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def is_similar(left: str, right: str, similarity: Fraction = Fraction(9, 10)) -> bool:
    max_edits = (1 - similarity) * max(len(left), len(right))
    # An edit changes at most two character bigrams, so dissimilar pairs can skip the full Levenshtein computation.
    missing_bigrams = (Counter(pairwise(left)) - Counter(pairwise(right))).total()
    return (
        max(abs(len(left) - len(right)), missing_bigrams / 2) <= max_edits
        and levenshtein(left, right) <= max_edits
    )


def compute_roots(
    lines: list[str], similarity: Fraction = Fraction(9, 10)
) -> list[int]:
    return find_similarity_roots(
        pa.array(lines), *np.ones((2, len(lines)), bool), similarity
    ).tolist()


def add_typos(line: str, seed: int, n_edits: int) -> str:
    """Return the line with ``n_edits`` evenly spaced synthetic typos."""
    rng = random.Random(seed)
    edit_ops = [("字", 0), ("字", 1), ("", 1)]
    for i in reversed(range(n_edits)):
        pos, (inserted, n_deleted) = (2 * i + 1) * len(line) // (2 * n_edits), [
            *edit_ops,
            rng.choice(edit_ops),
        ][seed % 4]
        line = line[:pos] + inserted + line[pos + n_deleted :]
    return line


def test_edit_distances_match_reference():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(0, 12))) for _ in range(40)]
    texts += [
        random_text(1, 100),
        replace_random_words(random_text(1, 100), 1, 3),
        "a" * 700,
        "a" * 690,
    ]
    left, right = np.triu_indices(len(texts), 1)
    distances = np.array([levenshtein(texts[i], texts[j]) for i, j in zip(left, right)])
    comparator = EditDistanceComparator(pa.array(texts))
    assert comparator.within(left, right, distances).all()
    assert not comparator.within(right, left, distances - 1).any()


def test_bit_vector_algorithm_matches_reference(monkeypatch):
    monkeypatch.setattr("tillhouse.llm.edit_distance._COLUMNS_PER_CELL", 1 << 30)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices("ab😀\0", k=size))
        for size in (1, 5, 63, 64, 65, 127, 128, 129, 200, 400)
    ]
    texts += [add_typos(random_text(1, 40), seed, 5 * seed) for seed in range(12)]
    texts += [
        f"{random_text(2, 5)} {random_text(seed, 3 * seed)} {random_text(3, 10)}"
        for seed in range(4, 12)
    ]
    left, right = np.triu_indices(len(texts), 1)
    distances = np.array([levenshtein(texts[i], texts[j]) for i, j in zip(left, right)])
    comparator = EditDistanceComparator(pa.array(texts))
    for limits in (distances, distances - 1, distances // 3, distances + 7):
        assert (
            comparator.within(left, right, limits).tolist()
            == (distances <= limits).tolist()
        )


@pytest.mark.parametrize("costly", ["_BAND_OVERHEAD", "_COLUMN_OVERHEAD"])
def test_strip_and_full_band_algorithms_match_reference(monkeypatch, costly):
    for name, value in {
        costly: 1 << 24,
        "_COLUMNS_PER_CELL": 1 << 40,
        "_BAND_COLUMNS": 7,
    }.items():
        monkeypatch.setattr(edit_distance, name, value)
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("ab😀\0", k=size))
        for size in (1, 2, 6, 7, 8, 14, 15, 64, 65, 130)
    ]
    texts += [add_typos(random_text(1, 30), seed, 4 * seed) for seed in range(8)] + [
        random_text(1, 30)[20:] + random_text(2, 4)
    ]
    left, right = np.triu_indices(len(texts), 1)
    distances = np.array([levenshtein(texts[i], texts[j]) for i, j in zip(left, right)])
    comparator = EditDistanceComparator(pa.array(texts))
    for limits in (distances, distances - 1, distances // 3, distances + 7):
        assert (
            comparator.within(left, right, limits).tolist()
            == (distances <= limits).tolist()
        )


def test_long_lines_at_threshold_are_compared_quickly():
    lines = [random_text(seed, 9000)[:30_000] for seed in (1, 2)]
    lines += [add_typos(lines[0], 1, 3000), add_typos(lines[1], 1, 3001)]
    start_time = time.process_time()
    assert compute_roots(lines) == [0, 1, 0, 3]
    assert time.process_time() - start_time < 3


def test_dissimilar_lines_sharing_one_segment_are_rarely_compared():
    rng = random.Random(4)
    lines = ["123456789" + "".join(rng.choices("abcdef", k=390)) for _ in range(100)]
    index_cls = segments._SegmentIndex
    with patch.object(
        index_cls, "_like_pieces", autospec=True, side_effect=index_cls._like_pieces
    ) as compare_spy:
        assert compute_roots(lines) == list(range(100))
    assert (
        sum(len(call.args[1]) for call in compare_spy.call_args_list) < 100 * 99 // 20
    )


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"_MATCHES_PER_COUNT": 300},
        {"_ENTRIES_PER_CHARACTER": 0},
        {"_CHARACTERS_PER_PASS": 9000},
    ],
)
def test_maximally_shifted_lines_match_with_narrow_zones(monkeypatch, limits):
    for name, value in {"_CHARACTERS_PER_ZONE": 0, **limits}.items():
        monkeypatch.setattr(segments, name, value)
    rng = random.Random(5)
    lines = ["".join(rng.choices("abcdéю字😀", k=10 + 3 * i)) for i in range(160)]
    edited_lines = []
    for i, line in enumerate(lines):
        n_edits = len(line) // 10 + i % 5 // 4
        shifted = [
            line[n_edits // 2 :] + "x" * (n_edits // 2),
            "x" * (n_edits // 2) + line[: len(line) - n_edits // 2],
        ]
        substituted = "".join(
            "x" if pos % 9 == 0 and pos < 9 * n_edits else letter
            for pos, letter in enumerate(line)
        )
        edited_lines.append(
            [
                line[n_edits:],
                line[:-n_edits],
                *shifted,
                substituted,
                add_typos(line, i, n_edits),
            ][i % 6]
        )
    expected = [
        i if is_similar(lines[i], edited_lines[i]) else 160 + i for i in range(160)
    ]
    assert compute_roots(lines + edited_lines) == [*range(160), *expected]


def test_lines_sharing_long_repetitive_suffix_are_distinguished_quickly():
    lines = [random_text(seed, 60)[:280] + " la di" * 300 for seed in range(200)]
    lines += [add_typos(line, seed, 100) for seed, line in enumerate(lines[:8])]
    start_time = time.process_time()
    assert compute_roots(lines) == [*range(200), *range(8)]
    assert time.process_time() - start_time < 20


def test_normalizes_case_punctuation_and_whitespace(spark):
    lines = pa.array(
        ["  «Ça va,\tMONDE» — 42!\r", "ça va monde 42", "monde va ça 42", "-- … --"]
    )
    assert normalize_lines(lines).to_pylist() == [
        "ça va monde 42",
        "ça va monde 42",
        "monde va ça 42",
        "",
    ]
    deduped_df = remove_duplicate_lines(
        make_documents_df(spark, enumerate(lines.to_pylist())), similarity=1
    )
    assert rows_of(deduped_df, "doc_id", "n_removed_lines") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_removes_lines_with_scattered_edits_within_threshold(spark):
    lines = [random_text(seed, 3 + seed) for seed in range(100)]
    edited_lines = [
        add_typos(line, seed, len(line) // 10 + seed % 3 // 2)
        for seed, line in enumerate(lines)
    ]
    expected = [
        int(is_similar(*pair))
        for pair in zip(lines, normalize_lines(pa.array(edited_lines)).to_pylist())
    ]
    assert 60 < sum(expected) < 95
    deduped_df = remove_duplicate_lines(
        make_documents_df(spark, enumerate(lines + edited_lines)), block_bytes=8000
    )
    assert rows_of(deduped_df, "doc_id", "n_removed_lines") == list(
        enumerate([0] * 100 + expected)
    )


@pytest.mark.parametrize(
    "similarity", ["3/10", "1/2", "2/3", "4/5", "87/100", "9/10", "19/20"]
)
def test_segment_index_has_no_false_negatives_at_any_threshold(similarity):
    similarity = Fraction(similarity)
    for seed in range(200):
        line = random_text(seed, 30)[: 4 + seed % 101]
        edited_line = (
            add_typos(line, seed, int(len(line) * (1 - similarity)) + seed % 3) or "x"
        )
        assert compute_roots([line, edited_line], similarity) == [
            0,
            int(not is_similar(line, edited_line, similarity)),
        ]


def test_lines_differing_by_one_word_match_only_within_threshold():
    lines = [
        " ".join([random_text(seed, 5 + seed % 60)] * (1 + seed % 2))
        for seed in range(300)
    ]
    edited_lines = [
        replace_random_words(line, seed + 1, 1) for seed, line in enumerate(lines)
    ]
    expected = [
        i if is_similar(lines[i], edited_lines[i]) else 300 + i for i in range(300)
    ]
    assert compute_roots(lines + edited_lines) == [*range(300), *expected]


def test_matches_every_single_edit_without_false_positives():
    lines = [random_text(length, 20)[:length] for length in range(9, 60)]
    edit_ops = [("字", 0), ("字", 1), ("", 1)]
    edits = [
        (line, pos, *op)
        for line in lines
        for pos in range(len(line) + 1)
        for op in edit_ops
    ]
    edited_lines = [
        line[:pos] + inserted + line[pos + n_deleted :]
        for line, pos, inserted, n_deleted in edits
    ]
    assert compute_roots(lines + edited_lines, Fraction(8, 9)) == [
        *range(len(lines)),
        *(lines.index(line) for line, *_ in edits),
    ]


def test_headings_and_lines_without_spaces_match_after_an_edit(spark):
    original_lines = [
        "All rights reserved.",
        "今天的天气很好我们一起去公园散步",
        "Visit our online toyshop",
        "cat food",
        "Opening hours",
    ]
    # The misspellings are intentional test data.
    edited_lines = [
        "All rights reservd",
        "今天的天气真好我们一起去公园散步",
        "Visit our online toy shop",
        "cat foot",
        "Opening times",
    ]
    deduped_df = remove_duplicate_lines(
        make_documents_df(
            spark, [(1, "\n".join(original_lines)), (2, "\n".join(edited_lines))]
        )
    )
    assert rows_of(deduped_df, "doc_id", "text") == [
        (1, "\n".join(original_lines)),
        (2, "cat foot\nOpening times"),
    ]


def test_duplicate_groups_match_brute_force(spark, nothing_is_small):
    base_lines = [
        random_text(seed, length) for seed, length in enumerate((9, 20, 60, 61))
    ]
    lines = [
        replace_random_words(base_lines[seed % 4], seed, seed // 4 % 5)
        for seed in range(1, 241)
    ]
    lines += (
        [" ".join(reversed(base_lines[2].split()))]
        + [random_text(seed, 12) for seed in range(10, 29)]
        + ["Buy now."] * 130
    )
    random.Random(0).shuffle(lines)
    normalized = normalize_lines(pa.array(lines)).to_pylist()
    roots = set(
        brute_force_components(
            range(len(lines)), lambda i, j: is_similar(normalized[i], normalized[j])
        ).values()
    )
    assert 30 < len(roots) < len(set(lines)) - 50
    starts = range(0, len(lines), 10)
    documents_df = make_documents_df(
        spark, [(start, "\n".join(lines[start : start + 10])) for start in starts]
    )
    retained_by_doc = {
        start: [lines[i] for i in range(start, start + 10) if i in roots]
        for start in starts
    }
    expected = [
        (start, "\n".join(retained), 10, 10 - len(retained))
        for start, retained in retained_by_doc.items()
    ]
    assert rows_of(remove_duplicate_lines(documents_df, block_bytes=4000)) == expected


def test_handles_edge_case_rows(spark):
    long_line = random_text(1, 150_000)
    numbered_lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (1, None),
        (2, ""),
        (3, "Hello, World!\n\n---\nhello world\n---\n"),
        (None, "Shared."),
        (4, "shared\nown"),
    ]
    rows += [
        (5, "twice"),
        (5, "twice"),
        (6, "TWICE"),
        (7, long_line),
        (8, replace_random_words(long_line, 1, 20)),
        (9, "\n".join(numbered_lines * 2)),
    ]
    deduped_df = remove_duplicate_lines(
        make_documents_df(spark, rows, "key", "found", "n_lines", "a.b"),
        similarity=0.95,
    )
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "key",
        "found",
        "n_lines",
        "a.b",
        "n_removed_lines",
    ]
    assert rows_of(deduped_df.select("key", "found", "`a.b`").distinct()) == [
        ("key", "found", "a.b")
    ]
    assert rows_of(deduped_df, "doc_id", "text", "n_lines", "n_removed_lines") == [
        (None, "Shared.", 1, 0),
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "Hello, World!\n\n---\n---\n", 6, 1),
        (4, "own", 2, 1),
        *[(5, "twice", 1, 0)] * 2,
        (6, "", 1, 1),
        (7, long_line, 1, 0),
        (8, "", 1, 1),
        (9, "\n".join(numbered_lines), 60_000, 30_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(make_documents_df(spark, [])).count() == 0
