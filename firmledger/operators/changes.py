"""Change data capture: diff two snapshots of a keyed table and apply the changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

CHANGE_NO = "change_no"
IS_DELETE = "is_delete"


def diff_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key in either snapshot, with its ``merge_action`` and old and new values.

    The action is ``insert``, ``update``, ``delete`` or ``keep``. ``old`` and ``new`` are structs of
    the new snapshot's non-key columns, and are null on the side where the key is missing.
    """
    values = struct(*(column for column in new.columns if column not in key))
    action = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(col("old") == col("new"), "keep")
        .otherwise("update")
    )
    before = old.select(*key, values.alias("old"))
    after = new.select(*key, values.alias("new"))
    return before.join(after, list(key), "full").withColumn("merge_action", action)


def diff_to_changes(diff: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the inserts, updates and deletes that turn a diff's old snapshot into its new one."""
    changed = diff.filter(col("merge_action") != "keep")
    return changed.select(*key, "new.*", isnull("new").alias(IS_DELETE))


def apply_changes(
    target: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert the rows with each key's highest ``change_no``, or drop the key if it is a delete."""
    is_latest = col(CHANGE_NO) == F.max(CHANGE_NO).over(Window.partitionBy(*key))
    upserts = (
        changes.withColumn("is_latest", is_latest)
        .filter("is_latest")
        .filter(~col(IS_DELETE))
    )
    unchanged = target.join(changes, list(key), "left_anti")
    return upserts.select(*target.columns).unionByName(unchanged)
