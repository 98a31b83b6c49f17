"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output, and the directory of input tables.
All stages except the last preserve their input columns, regardless of column names. Every stage processes
long texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.fuzzy_lines import remove_duplicate_lines
from tillhouse.llm.minhash import drop_near_duplicates
from tillhouse.llm.mixing import compute_capped_weights, mix_sources
from tillhouse.llm.pieces import PieceModel, encode
from tillhouse.llm.queries import read_table, fit_toxicity_model
from tillhouse.sources.scratch import Scratch, materialize


def _pack_row_with_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select an operator's input columns plus a ``row`` struct of all columns, so its output cannot overwrite them."""
    return docs.select(*input_cols, F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop the rows it predicts as toxic.

    Each row is scored on its text only. Null or empty text gets the model's base score.
    """
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        model.score(_pack_row_with_inputs(docs, "text"))
        .filter(F.col("predicted") == 0)
        .select("row.*")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line from each group of near-duplicate lines, and drop documents that lose all their words as a result.

    Documents whose text was already blank or null are kept. Each line is retained in the document with the
    lowest id (nulls first), and duplicate rows are treated as one document.
    """
    row_without_text = F.col("row").withField("text", F.lit(""))
    deduped_df = remove_duplicate_lines(
        _pack_row_with_inputs(docs, "doc_id", "text").withColumn(
            "row", row_without_text
        )
    )
    retained_df = deduped_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]")
    )
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return retained_df.select(updated_row.alias("row")).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles).

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, capping each source's weight at the mean and dropping documents over the cap.

    Rows are sorted by schedule position, so every output file of this stage and the next preserves the source ratios.
    Null is treated as a regular source, and duplicate rows are counted individually.
    """
    scheduled_df = mix_sources(
        _pack_row_with_inputs(docs, "doc_id", "source"), *compute_capped_weights(docs)
    )
    return scheduled_df.filter("selected").orderBy("position").select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled SentencePiece ids and a flag for whether they decode back to the text.

    Null text yields null ids and empty text yields an empty array. Existing ``ids``, ``lossless`` and ``n_pieces``
    columns are overwritten, and duplicate rows get the same ids.
    """
    encoded_df = encode(docs, PieceModel.load())
    return encoded_df.withColumn(
        "n_pieces", F.coalesce(F.array_size("ids"), F.lit(0))
    ).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result before the next stage."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
