from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import random_text
from tests.support import rows_of
from tillhouse.llm.pieces import PieceModel, decode

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = (
    "score",
    "predicted",
    "n_lines",
    "kept",
    "position",
    "selected",
    "row",
)


def write_corpus(spark, output_dir, records: list[tuple], toxic: set[int]) -> str:
    rows = [
        (doc_id, text, None, source, None if text is None else len(text))
        for doc_id, text, source in records
    ]
    documents_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )
    documents_df.coalesce(2).write.parquet(f"{output_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in toxic))
        for doc_id, *_ in records
        if doc_id is not None and doc_id % 5
    ]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").coalesce(1).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """The input documents and each stage's output by name, written to Parquet and read back."""
    records = [
        (
            doc_id,
            f"{random_text(doc_id, 60)}\nFollow us!",
            "hot" if doc_id < 80 else f"s{doc_id % 2}",
        )
        for doc_id in range(120)
    ]
    # The insults are synthetic test data.
    records += [
        (doc_id, f"You blockhead, {random_text(doc_id, 30)} blockhead.", "s0")
        for doc_id in range(200, 230)
    ]
    records += [
        (300, random_text(1, 60), "s1"),
        (301, random_text(2, 60).replace(" ", "\n", 30), "s1"),
    ]
    records += [
        (400, None, None),
        (401, "", None),
        (None, "No id.", None),
        (402, random_text(402, 60_000), None),
    ]
    records += [(403, "The same row twice.", None)] * 2
    tmp_dir = tmp_path_factory.mktemp("corpus")
    data_dir = write_corpus(spark, tmp_dir, records, toxic=set(range(200, 230)))
    results = {"documents": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for (name, stage), input_name in zip(
        corpus_pipeline.STAGES, ["documents", *dict(corpus_pipeline.STAGES)]
    ):
        stage(spark, results[input_name], data_dir).write.parquet(f"{tmp_dir}/{name}")
        results[name] = spark.read.parquet(f"{tmp_dir}/{name}")
    return results


def test_each_stage_drops_expected_documents(outputs):
    ids_by_stage = {
        name: Counter(doc_id for (doc_id,) in rows_of(df, "doc_id"))
        for name, df in outputs.items()
    }
    assert set(ids_by_stage["documents"] - ids_by_stage["toxicity"]) == set(
        range(200, 230)
    )
    assert set(ids_by_stage["toxicity"] - ids_by_stage["line_dedup"]) == {300}
    assert set(ids_by_stage["line_dedup"] - ids_by_stage["near_dedup"]) == {301}
    assert ids_by_stage["mixing"] == ids_by_stage["sentencepiece"]
    # The sources have 2, 20, 5 and 5 blocks of four documents, so each is capped at the mean of 8 blocks.
    assert rows_of(outputs["mixing"].groupBy("source").count()) == [
        (None, 6),
        ("hot", 32),
        ("s0", 20),
        ("s1", 20),
    ]


def test_stages_preserve_schema_and_column_semantics(outputs):
    for name in ("toxicity", "line_dedup", "near_dedup", "mixing"):
        assert outputs[name].dtypes == outputs["documents"].dtypes
        assert rows_of(outputs[name].select(*CONFLICTING_COLUMNS).distinct()) == [
            CONFLICTING_COLUMNS
        ]
        assert outputs[name].filter("NOT n_chars <=> length(text)").isEmpty()
    assert rows_of(
        outputs["line_dedup"].filter("text LIKE '%Follow us!'"), "doc_id"
    ) == [(0,)]


def test_piece_ids_decode_to_mixing_stage_texts(outputs):
    decoded_df = decode(outputs["sentencepiece"], PieceModel.load())
    assert rows_of(decoded_df, "doc_id", "text") == rows_of(
        outputs["mixing"], "doc_id", "text"
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], set()))
    assert result_df.collect() == [] and "ids" in result_df.columns
