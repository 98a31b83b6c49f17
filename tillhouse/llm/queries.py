"""Jobs that run the operators on a directory of tables. Each takes a Spark session and the directory's location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.backoff import compute_backoff_scores
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.fuzzy_lines import remove_duplicate_lines
from tillhouse.llm.minhash import find_near_duplicate_groups
from tillhouse.llm.mixing import compute_capped_weights, mix_sources
from tillhouse.llm.pieces import PieceModel, encode
from tillhouse.llm.quality import RULE_NAMES, clean_lines, add_text_statistics
from tillhouse.llm.search import top_k
from tillhouse.llm.surrogates import replace_personal_data
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tillhouse.operators.bloom import bloom_prefilter

SURROGATE_SECRET_SETTING = "spark.tillhouse.surrogate.secret"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``, and configure the session for large texts.

    Unless already set, the Arrow batch size is lowered from 64 to 4 MB, since a task holds several copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
    return spark.read.parquet(f"{location}/{name}.parquet")


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Group documents with a Jaccard similarity of at least 0.8 on 4-word shingles, keeping each group's lowest id."""
    return find_near_duplicate_groups(
        read_table(spark, location, "documents"), shingle_words=4, threshold=0.8
    )


def main_text(spark: SparkSession, location: str) -> DataFrame:
    """Extract each page's main content as plain text, without menus, adverts and other site boilerplate."""
    return extract_main_text(read_table(spark, location, "pages"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Assess each document's quality by its length, repetition and the fraction of it that fails the line rules."""
    cleaned = clean_lines(add_text_statistics(read_table(spark, location, "documents")))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    is_kept = (F.col("kept") & ~F.col("base_failed")).alias("kept")
    return cleaned.select(
        "doc_id",
        *count_columns,
        "base_failed",
        is_kept,
        *(f"n_{rule}_lines" for rule in RULE_NAMES),
        "lost_share",
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Assign each document a position in a mix where every source is capped at the mean source size."""
    documents = read_table(spark, location, "documents").select("doc_id", "source")
    return mix_sources(documents, *compute_capped_weights(documents))


def sampled_pieces(
    spark: SparkSession, location: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document into sampled SentencePiece ids, with their count and whether they decode losslessly."""
    encoded = encode(
        read_table(spark, location, "documents"), PieceModel.load(model_path)
    )
    return encoded.select(
        "doc_id",
        "ids",
        F.coalesce(F.array_size("ids"), F.lit(0)).alias("n_pieces"),
        "lossless",
    )


def surrogate_texts(spark: SparkSession, location: str) -> DataFrame:
    """Replace personal data (PII) in each document's text with surrogate values.

    The key is read from ``spark.tillhouse.surrogate.secret``. The default key is public and only suitable for testing.
    """
    key = spark.conf.get(SURROGATE_SECRET_SETTING, "trial run").encode()
    pseudonymized = replace_personal_data(
        read_table(spark, location, "documents").select("doc_id", "text"), key
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("entities").cast("bigint").alias("n_entities")
    )


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Find the five nearest other vectors by inner product for each vector whose id is a multiple of 50."""
    embeddings = read_table(spark, location, "embeddings")
    return top_k(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings, k=5, scale=256
    )


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model on three quarters of the labelled documents, holding out the rest for evaluation."""
    train_labels = labels.filter(~_is_held_out()).select("doc_id", "toxic")
    texts = bloom_prefilter(
        documents.select("doc_id", "text"), train_labels, ["doc_id"]
    )
    return fit_toxicity(texts.join(train_labels.hint("shuffle_hash"), "doc_id"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's probability of being toxic, and flag whether its label was held out from training."""
    documents = read_table(spark, location, "documents")
    scored = fit_toxicity_model(documents, read_table(spark, location, "labels")).score(
        documents, threshold=0.3
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_duplicate_lines(
        read_table(spark, location, "documents").select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's likelihood under a trigram language model trained on all the other documents."""
    return compute_backoff_scores(read_table(spark, location, "documents"), order=3)
