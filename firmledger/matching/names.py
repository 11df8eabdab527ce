"""Fuzzy name matching and spelling canonicalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, length, struct, when

from firmledger.functions.text import (
    code_points,
    normalize_text,
    deletion_variants,
    trigram_set,
)
from firmledger.operators.combine import aggregate_for_skewed_join
from firmledger.operators.similarity import find_similar_pairs
from firmledger.runtime import materialize
from firmledger.sources.extracts import read_valid
from firmledger.sources.schemas import REGISTER


def similar_org_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find all pairs of similar short names within a region, as candidate typos and duplicates.

    ``similarity`` is the fraction of character trigrams that two names share. Names are compared
    without normalization.
    """
    names = (
        read_valid(spark, data_dir, REGISTER)
        .filter(length("org_short_name") >= 3)
        .select("region", col("org_short_name").alias("item"))
        .distinct()
        .withColumn("tokens", code_points("item"))
        .withColumn("tokens", trigram_set(col("tokens")))
    )
    pairs = find_similar_pairs(names, ["region"], threshold)
    return pairs.withColumnsRenamed({"item_a": "name_a", "item_b": "name_b"})


def find_canonical_spellings(
    df: DataFrame, column: str, rarer_by: int = 20
) -> DataFrame:
    """Return each distinct value of a text column with its ``row_count`` and ``usual_spelling``.

    Values that differ only in case, spacing, punctuation or Unicode form normalize to one name and
    map to its most common spelling. A name is treated as a typo of another that is one edit away
    and over ``rarer_by`` times as frequent. ``difference`` is ``none``, ``format`` or ``typo``.
    """
    value_counts = df.groupBy(column).agg(count("*").alias("row_count"))
    spellings = materialize(
        value_counts.withColumn("name", coalesce(normalize_text(column), column))
    )
    top_spelling = F.max(struct("row_count", column))[column].alias("spelling")
    name_stats = struct(F.sum("row_count").alias("uses"), top_spelling).alias("own")
    variants = spellings.groupBy("name").agg(name_stats)
    variants = variants.withColumn("variant", explode(deletion_variants(col("name"))))
    candidates = variants.join(
        aggregate_for_skewed_join(variants, ["variant"], F.max("own").alias("rival")),
        "variant",
    )
    best_matches = aggregate_for_skewed_join(
        candidates, ["name", "own"], F.max("rival").alias("rival")
    )

    is_typo = col("rival.uses") > rarer_by * col("own.uses")
    canonical = when(is_typo, col("rival.spelling")).otherwise(col("own.spelling"))
    difference = (
        when(is_typo, "typo").when(canonical != col(column), "format").otherwise("none")
    )
    return spellings.join(best_matches, "name").select(
        column,
        "row_count",
        canonical.alias("usual_spelling"),
        difference.alias("difference"),
    )


def region_spellings(
    spark: SparkSession, data_dir: str, rarer_by: int = 20
) -> DataFrame:
    """Map each region spelling to its canonical form, as a list of corrections for the supplier.

    The warehouse compares text exactly, so an inconsistent spelling splits a region's totals in
    the mart and appears as a relocation in the affected organization's history.
    """
    return find_canonical_spellings(
        read_valid(spark, data_dir, REGISTER), "region", rarer_by
    )
