"""Find all pairs of strings at edit distance 1, without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.pairs import tiled_pairs
from tillhouse.operators.sizes import estimate_task_count
from tillhouse.sources.scratch import materialize


def one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Pair distinct ``text`` rows that differ by one inserted or substituted code point, as ``text_a`` and ``text_b``.

    Each text is hashed once per position with that code point deleted (Bocek, Hunt and Stiller,
    2007). Two texts differ by a substitution if they match after deleting the same position, and by
    an insertion if a deletion from one gives the other. The only false positives are hash
    collisions, which the final Levenshtein check removes.
    """
    # Each text explodes to a row per code point, so carry a numeric id instead. Materializing keeps the ids stable.
    numbered = materialize(texts.withColumn("number", F.monotonically_increasing_id()))
    repartitioned = numbered.filter(F.col("text") != "").repartition(
        estimate_task_count(numbered), "number"
    )
    positions = repartitioned.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.length("text")))
    )
    deletion_hash = F.xxhash64(F.overlay("text", F.lit(""), "position", 1))
    deletions = positions.select("number", "position", deletion_hash.alias("remainder"))

    substitution_pairs = tiled_pairs(
        deletions, ["position", "remainder"], "number"
    ).select("number_a", "number_b")
    text_hashes = numbered.select(
        F.col("number").alias("number_a"), F.xxhash64("text").alias("remainder")
    )
    insertion_pairs = deletions.join(text_hashes, "remainder").select(
        "number_a", F.col("number").alias("number_b")
    )
    pairs = substitution_pairs.unionByName(insertion_pairs).distinct()
    for side in "ab":
        pairs = pairs.join(
            numbered.toDF(f"text_{side}", f"number_{side}"), f"number_{side}"
        )
    return pairs.select("text_a", "text_b").filter(
        F.levenshtein("text_a", "text_b") == 1
    )
