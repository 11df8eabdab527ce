"""Cross-table integrity checks on published tables, beyond what primary key checks cover.

Tables are published individually, some by separate jobs. A stale table, or one whose publish was
blocked, therefore shows up as an inconsistency with the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    getbit,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    stack,
    struct,
    when,
)

from firmledger.functions.hashing import fingerprint
from firmledger.operators.changes import diff_by_key
from firmledger.operators.combine import union_by_name
from firmledger.operators.timelines import END, START, cumulative_window
from firmledger.plans.dimensions import (
    HISTORIES,
    LOCATION_HISTORY,
    LOCATIONS,
    ORGANIZATIONS,
)
from firmledger.plans.facts import FACTS
from firmledger.plans.mart import MART, MEASURES, build_mart
from firmledger.plans.profile import PROFILE
from firmledger.plans.refresh import warehouse_full_refresh
from firmledger.plans.warehouse import TableSpec, Warehouse
from firmledger.runtime import create_local_df

_ORG_KEYED_TABLES = [*(table.spec for table in (*HISTORIES, *FACTS)), PROFILE]
_REFERENCING_TABLES = {
    ORGANIZATIONS: _ORG_KEYED_TABLES,
    LOCATIONS: [LOCATION_HISTORY.spec],
}
_ALL_TABLES = [*_REFERENCING_TABLES, *_ORG_KEYED_TABLES, MART]
_CHECK_RESULT_SCHEMA = "table_name string, check_name string, is_violation boolean"
_FINGERPRINT_COLUMNS = ["high", "low"]
# Relative tolerance: sums of doubles vary by about this much depending on summation order.
_ROUNDING_TOLERANCE = 1e-9


def check_integrity(warehouse: Warehouse) -> DataFrame:
    """Count the keys ``checked`` and their ``violations`` per ``table_name`` and ``check_name``.

    A table that has never been published fails ``is_published``, and is not checked further.
    """
    published = [spec for spec in _ALL_TABLES if warehouse.table_of(spec).exists()]
    existence_checks = [
        (spec.name, "is_published", spec not in published) for spec in _ALL_TABLES
    ]
    checks = [create_local_df(warehouse.spark, existence_checks, _CHECK_RESULT_SCHEMA)]
    for parent, children in _REFERENCING_TABLES.items():
        if children := [spec for spec in children if spec in published]:
            checks.append(_check_foreign_keys(warehouse, children, parent))
    if histories := [
        history.spec for history in HISTORIES if history.spec in published
    ]:
        checks.append(_check_history_coverage(warehouse, histories))
    if PROFILE in published and MART in published:
        checks.append(_totals(warehouse))
    results = union_by_name(checks)
    return results.groupBy("table_name", "check_name").agg(
        count("*").alias("checked"), count_if("is_violation").alias("violations")
    )


def _check_result_columns(
    table_name: Column, check_name: str, is_violation: Column
) -> list[Column]:
    return [
        table_name.alias("table_name"),
        lit(check_name).alias("check_name"),
        is_violation.alias("is_violation"),
    ]


def _union_tables(
    warehouse: Warehouse, specs: Sequence[TableSpec], key: str, *columns: str
) -> DataFrame:
    """Union the given columns, tagging rows with a ``table_bit`` for their index in ``specs``.

    The key is only used for grouping, so its two fingerprint halves replace it; nulls stay null.
    """
    key_hash = when(isnotnull(key), fingerprint([key])).alias("identity")
    combined = union_by_name(
        warehouse.table_of(spec)
        .read()
        .select(lit(1 << i).alias("table_bit"), key_hash, *columns)
        for i, spec in enumerate(specs)
    )
    return combined.select("table_bit", "identity.*", *columns)


def _check_foreign_keys(
    warehouse: Warehouse, children: Sequence[TableSpec], parent: TableSpec
) -> DataFrame:
    """Flag foreign keys that are null or missing from the parent dimension (all, if unpublished)."""

    def is_in_table(table_index: Column) -> Column:
        return getbit("tables", table_index) == 1

    (key,) = parent.key
    specs = [*children, parent] if warehouse.table_of(parent).exists() else children
    key_bitmasks = (
        _union_tables(warehouse, specs, key)
        .groupBy(_FINGERPRINT_COLUMNS)
        .agg(bit_or("table_bit"))
    )
    child_names = posexplode(lit([child.name for child in children])).alias(
        "place", "table_name"
    )
    foreign_keys = (
        key_bitmasks.toDF(*_FINGERPRINT_COLUMNS, "tables")
        .select("*", child_names)
        .filter(is_in_table(col("place")))
    )
    is_missing = isnull("high") | ~is_in_table(lit(len(children)))
    return foreign_keys.select(
        *_check_result_columns(col("table_name"), f"{key}_in_{parent.name}", is_missing)
    )


def _check_history_coverage(
    warehouse: Warehouse, histories: Sequence[TableSpec]
) -> DataFrame:
    """Flag organizations whose history has overlaps or lacks months that other histories cover.

    Each history's key allows one row per organization and start, so a single shuffle is enough.
    """
    names = [history.name for history in histories]
    boundaries = stack(lit(2), col(START), lit(1), col(END), lit(-1))
    deltas = [getbit("table_bit", lit(i)) * col("change") for i in range(len(names))]
    active_period_counts = (
        _union_tables(warehouse, histories, "org_sk", START, END)
        .repartition(*_FINGERPRINT_COLUMNS)
        .select("table_bit", *_FINGERPRINT_COLUMNS, boundaries.alias(START, "change"))
        .groupBy(*_FINGERPRINT_COLUMNS, START)
        .agg(*map(F.sum, deltas))
        .toDF(*_FINGERPRINT_COLUMNS, START, *names)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window(_FINGERPRINT_COLUMNS))
                for name in names
            }
        )
    )
    checks = [
        struct(*_check_result_columns(lit(name), check_name, F.max(is_violation)))
        for name in names
        for check_name, is_violation in {
            "no_overlaps": col(name) > 1,
            "no_missing_months": (col(name) < 1) & (greatest(lit(0), *names) > 0),
        }.items()
    ]
    results_by_org = active_period_counts.groupBy(_FINGERPRINT_COLUMNS).agg(
        array(*checks).alias("verdicts")
    )
    return results_by_org.select(inline("verdicts"))


def _totals(warehouse: Warehouse) -> DataFrame:
    """Flag mart groups whose measures differ from totals recomputed from the stored profile."""

    def measure_matches(measure: str) -> Column:
        actual = col("old")[measure]
        expected = col("new")[measure]
        return actual.eqNullSafe(expected) | (
            F.abs(actual - expected) <= _ROUNDING_TOLERANCE * F.abs(expected)
        )

    expected_mart = build_mart(warehouse.table_of(PROFILE).read())
    diff = diff_by_key(warehouse.table_of(MART).read(), expected_mart, MART.key)
    all_match = least(
        *(coalesce(measure_matches(measure), lit(False)) for measure in MEASURES)
    )
    return diff.select(
        *_check_result_columns(lit(MART.name), f"totals_of_{PROFILE.name}", ~all_match)
    )


def warehouse_integrity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check referential integrity, history coverage and totals across the published tables.

    A warehouse that has no mart yet is first built from the extracts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table_of(MART).exists():
        warehouse_full_refresh(spark, data_dir, warehouse.root)
    return check_integrity(warehouse)
