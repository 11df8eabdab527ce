"""Activity class prediction from organization names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    split,
    struct,
    when,
)

from firmledger.functions.keys import org_key
from firmledger.functions.text import normalize_text
from firmledger.models.fitting import is_held_out
from firmledger.operators.combine import union_by_name
from firmledger.operators.timelines import START
from firmledger.plans.periods import activity_class, read_periods
from firmledger.runtime import materialize

# Pseudo-count: each word is scored as if it also appeared in this many names of other classes.
_CONFIDENCE_SMOOTHING = 3
# Rules for the N most frequent words are broadcast. Any other word accounts for less than 1/N of
# all occurrences, so none of them can skew the shuffle join between names and rules.
_FREQUENT_WORDS = 10_000


def activity_class_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each organization's latest activity class from its latest name, to spot miscoding.

    The model is a decision list. Each word maps to the class in which it is most common, and the
    highest-confidence word in a name determines the prediction. Names with no known words fall back
    to the most common class. The vocabulary and rules remain distributed DataFrames. ``held_out``
    organizations are excluded from training.
    """
    latest = F.max(struct(START, "org_name", "activity_code_main")).alias("latest")
    words = array_distinct(split(normalize_text("org_name"), " ")).alias("words")
    organizations = materialize(
        read_periods(spark, data_dir, ["org_name", "activity_code_main"])
        .groupBy("tin")
        .agg(latest)
        .select(org_key(), "latest.*")
        .select("org_sk", is_held_out(), activity_class(), words)
    )
    training_set = organizations.filter(~col("held_out"))
    most_common_class = F.max(struct("count", "main_okved_class"))["main_okved_class"]
    confidence = F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)
    rule = struct(confidence.alias("confidence"), most_common_class.alias("suggests"))
    rules = materialize(
        organizations.select(
            explode("words").alias("word"), "main_okved_class", "held_out"
        )
        .groupBy("word", "main_okved_class")
        .agg(count_if(~col("held_out")).alias("count"), count("*").alias("uses"))
        .groupBy("word")
        .agg(when(F.sum("count") > 0, rule).alias("rule"), F.sum("uses").alias("uses"))
    )
    default_class = (
        training_set.groupBy("main_okved_class").count().agg(most_common_class).scalar()
    )
    return (
        _join_word_rules(
            organizations.withColumn("word", explode_outer("words")), rules
        )
        .groupBy("org_sk", "held_out", "main_okved_class")
        .agg(F.max("rule")["suggests"].alias("predicted_class"))
        .withColumn("predicted_class", coalesce("predicted_class", default_class))
    )


def _join_word_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join each ``word`` occurrence to its ``rule``.

    Legal forms appear in most names, so frequent words use a broadcast join to avoid skew. The
    remaining vocabulary grows with the register, so it uses a sort-merge join instead.
    """
    frequent_rules = rules.orderBy(desc("uses"), "word").limit(_FREQUENT_WORDS)
    joined = tokens.join(broadcast(materialize(frequent_rules)), "word", "left")
    is_rare = isnotnull("word") & isnull("uses")
    rare_joined = (
        joined.filter(is_rare)
        .select(*tokens.columns)
        .join(rules.hint("merge"), "word", "left")
    )
    return union_by_name([joined.filter(~is_rare), rare_joined])
