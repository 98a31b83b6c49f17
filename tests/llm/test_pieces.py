import math
import os
from collections import Counter

import pytest
import sentencepiece

from tests.llm.corpus import make_documents_df, random_text
from tests.support import to_sorted_tuples, rows_of
from tillhouse.llm.pieces import DEFAULT_MODEL, PieceModel, decode, encode
from tillhouse.llm.queries import sampled_pieces

TEXTS = [
    None,
    "",
    " ",
    "  two  spaces  ",
    "a\nb\r\n\tc\x00",
    "▁ is a letter here",
    "<s></s><unk><0x41>",
    "ﬁ 漢字𠜎😀 é é",
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def test_encode_decode_round_trip(spark, model):
    rows = [
        *enumerate([*TEXTS, random_text(1, 200_000), "ab" * 300_000]),
        (None, "no key"),
        (50, "twice"),
        (50, "twice"),
    ]
    encoded_df = encode(make_documents_df(spark, rows, "ids", "found"), model)
    assert rows_of(
        decode(encoded_df.drop("text"), model), "doc_id", "text"
    ) == to_sorted_tuples(rows)

    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    results = encoded_df.collect()
    assert all(row["lossless"] and row["found"] == "found" for row in results)
    assert [row["ids"] for row in results[:2]] == [None, []] and results[-1] == results[
        -2
    ]
    assert [reference_tokenizer.decode(row["ids"]) for row in results[2:]] == [
        text for _, text in rows[2:]
    ]


def test_segmentations_are_sampled_in_proportion_to_weight(spark, model):
    weights = model.weights(0.2)
    piece_bytes = model.spellings.to_pylist()
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(piece_bytes)
        if not model.is_byte[piece_id]
    }

    def enumerate_segmentations(suffix: bytes) -> list[tuple]:
        prefix_lengths = [
            size for size in range(1, len(suffix) + 1) if suffix[:size] in piece_to_id
        ]
        return (
            [
                (piece_to_id[suffix[:size]], *tail)
                for size in prefix_lengths
                for tail in enumerate_segmentations(suffix[size:])
            ]
            if suffix
            else [()]
        )

    segmentation_weights = {
        pieces: math.prod(weights[list(pieces)])
        for pieces in enumerate_segmentations(" thé on".encode())
    }
    n_samples = 20_000
    sampled_df = encode(
        spark.range(n_samples).selectExpr("id AS doc_id", "'thé on' AS text"),
        model,
        alpha=0.2,
    )
    counts = Counter(tuple(ids) for (ids,) in sampled_df.select("ids").collect())
    assert len(counts) > 10 and set(counts) <= set(segmentation_weights)
    for pieces, weight in segmentation_weights.items():
        expected = n_samples * weight / sum(segmentation_weights.values())
        assert abs(counts[pieces] - expected) < 5 * math.sqrt(expected) + 1


def test_sampling_depends_only_on_text_key_and_seed(spark, model):
    documents_df = make_documents_df(
        spark, [(doc_id, random_text(doc_id % 5, 200)) for doc_id in range(30)]
    )
    baseline = rows_of(encode(documents_df, model), "doc_id", "ids")
    assert len({tuple(ids) for _, ids in baseline}) == 30
    assert (
        rows_of(
            encode(documents_df.filter("doc_id >= 7").repartition(4), model),
            "doc_id",
            "ids",
        )
        == baseline[7:]
    )
    assert rows_of(encode(documents_df, model, seed=1), "doc_id", "ids") != baseline


def test_decode_handles_special_and_invalid_ids(spark, model):
    letter_id = model.spellings.to_pylist().index(b" a")
    invalid_utf8_id = model.spellings.to_pylist().index(b"\xff")
    ids_df = spark.createDataFrame(
        [([1, letter_id, None, -5, 10**6, invalid_utf8_id, 2],)], "ids array<int>"
    )
    assert rows_of(decode(ids_df, model), "text") == [("a�",)]


def test_handles_empty_input_and_null_text(spark, model):
    assert decode(encode(make_documents_df(spark, []), model), model).collect() == []
    assert rows_of(
        decode(encode(make_documents_df(spark, [(1, None)]), model), model)
    ) == [(1, None, None, True)]


def test_job_encodes_all_documents_losslessly(spark, chain):
    assert rows_of(sampled_pieces(spark, chain).groupBy("lossless").count()) == [
        (True, 1000)
    ]
