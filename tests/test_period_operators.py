"""Tests for period operators against brute-force pairwise and month-by-month implementations."""

import datetime as dt
import random
from collections import defaultdict
from itertools import groupby
from typing import NamedTuple

import pytest
from pyspark.sql.functions import lit, struct

from firmledger.operators import overlaps, timelines
from firmledger.runtime import create_local_df
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("many_tasks")

SHIP_KEY = ["ship"]
COLUMNS = ["ship", "flag", "start_dt", "end_dt"]
FIRST_YEAR = 2020


class Period(NamedTuple):
    """Validity period of a ship's flag, as month offsets from the start of FIRST_YEAR."""

    ship: int
    flag: str | None
    start: int
    end: int

    @property
    def row(self) -> tuple:
        return self.ship, self.flag, month(self.start), month(self.end)

    def meets(self, other: "Period") -> bool:
        return (
            self.ship == other.ship
            and self.start < other.end
            and other.start < self.end
        )


def month(offset: int) -> dt.date:
    return dt.date(FIRST_YEAR + offset // 12, offset % 12 + 1, 1)


def create_periods_df(spark, periods):
    schema = "ship int, flag string, start_dt date, end_dt date"
    return create_local_df(spark, [period.row for period in periods], schema)


def get_non_overlapping_periods(periods) -> list[Period]:
    distinct = set(periods)
    return [period for period in distinct if sum(map(period.meets, distinct)) == 1]


def get_flags_by_month(periods) -> dict[int, dict[int, str | None]]:
    flags = defaultdict(dict)
    for period in periods:
        flags[period.ship] |= dict.fromkeys(
            range(period.start, period.end), period.flag
        )
    return flags


@pytest.fixture(scope="module")
def periods() -> list[Period]:
    """Generate mostly adjacent periods with some gaps, overlaps and duplicates, skewed so ship 0 has a third."""
    rng, generated = random.Random(4), []
    for ship in [*range(1, 100), *[0] * 50]:
        start = rng.choice([0, 12, rng.randrange(30)])
        for _ in range(rng.randrange(1, 9)):
            end = start + rng.choice([1, 2, 6, 6, 12, 25])
            period = Period(ship, rng.choice(["a", "a", "a", "b", None]), start, end)
            generated += [period] * rng.choice([1, 1, 2])
            start = rng.choice([end] * 12 + [end + 1, end + 20, end - 1, start])
    rng.shuffle(generated)
    return generated


def test_expands_date_ranges_to_whole_months(spark):
    ranges = [((1, 31), (2, 1)), ((3, 20), (3, 10)), ((5, 1), (4, 30))]
    date_ranges = [
        (dt.date(FIRST_YEAR, *first), dt.date(FIRST_YEAR, *last))
        for first, last in ranges
    ]
    expanded_df = overlaps.expand_to_months(
        create_local_df(spark, date_ranges, "a date, b date"), "a", "b"
    )
    assert_rows_equal(
        expanded_df.drop("a", "b"), [(month(0), month(2)), (month(2), month(3))]
    )


def test_drops_all_overlapping_periods(spark, periods):
    starts_df = overlaps.to_start_summaries(
        create_periods_df(spark, periods), COLUMNS, ["ship", "flag"]
    )
    merged_df = overlaps.merge_start_summaries(starts_df, SHIP_KEY, ["flag"])
    remerged_df = overlaps.merge_start_summaries(
        merged_df.unionByName(starts_df), SHIP_KEY, ["flag"]
    )
    for summaries_df in (merged_df, remerged_df):
        actual_df = overlaps.drop_overlapping(summaries_df, SHIP_KEY).select(COLUMNS)
        assert_rows_equal(
            actual_df, [period.row for period in get_non_overlapping_periods(periods)]
        )


def test_overlap_counts_match_brute_force(spark, periods):
    counts = [(*period.row, sum(map(period.meets, periods)) - 1) for period in periods]
    actual_df = overlaps.count_overlaps(create_periods_df(spark, periods), SHIP_KEY)
    assert_rows_equal(actual_df, [row for row in counts if row[-1] > 0])


def test_groups_transitively_overlapping_periods(spark, periods):
    groups = []
    for period in periods:
        overlapping = [group for group in groups if any(map(period.meets, group))]
        groups = [group for group in groups if group not in overlapping] + [
            sum(overlapping, [period])
        ]
    expected = []
    for group in (group for group in groups if len(group) > 1):
        ships, flags, starts, ends = zip(*group)
        max_concurrent = max(
            sum(p.start <= start < p.end for p in group) for start in starts
        )
        span = month(min(starts)), month(max(ends))
        expected.append(
            (ships[0], *span, len(group), max_concurrent, len(set(flags)) == 1)
        )
    assert_rows_equal(
        overlaps.find_overlap_groups(
            create_periods_df(spark, periods), SHIP_KEY, ["flag"]
        ),
        expected,
    )


def test_assigns_each_month_to_latest_covering_period(spark, periods):
    non_null_periods = [period for period in periods if period.flag]
    by_priority_asc = sorted(
        non_null_periods, key=lambda p: (p.start, p.end, -ord(p.flag))
    )
    expected = []
    for ship, flags in get_flags_by_month(by_priority_asc).items():
        for flag, run in groupby(range(max(flags) + 1), flags.get):
            offsets = list(run)
            expected += (
                [Period(ship, flag, offsets[0], offsets[-1] + 1).row] if flag else []
            )
    df = create_periods_df(spark, non_null_periods).selectExpr(
        "ship", "flag", "start_dt first", "end_dt - 1 last"
    )
    resolved_df = overlaps.resolve_overlaps_by_latest(
        df, SHIP_KEY, "first", "last", ["flag"]
    )
    assert_rows_equal(
        timelines.merge_adjacent_periods(resolved_df, SHIP_KEY, ["flag"]).select(
            COLUMNS
        ),
        expected,
    )


def test_merges_adjacent_periods_with_equal_non_null_values(spark, periods):
    merged = []
    for period in sorted(
        get_non_overlapping_periods(periods), key=lambda p: (p.ship, p.start)
    ):
        previous, count = merged[-1] if merged else (period, 0)
        if period.flag and (previous.ship, previous.flag, previous.end) == period[:3]:
            merged[-1] = previous._replace(end=period.end), count + 1
        else:
            merged.append((period, 1))
    timeline_df = create_periods_df(spark, get_non_overlapping_periods(periods))
    actual_df = timelines.merge_adjacent_periods(timeline_df, SHIP_KEY, ["flag"])
    assert_rows_equal(actual_df, [(*period.row, count) for period, count in merged])
    run_ends_df = timelines.mark_runs(timeline_df, SHIP_KEY, {"run": ["flag"]}).filter(
        "run_ends"
    )
    assert_rows_equal(
        run_ends_df.select("ship", "flag", "run_since", "end_dt"),
        actual_df.select(COLUMNS),
    )


def test_yearly_value_is_null_unless_constant_across_months(spark, periods):
    timeline = [
        period for period in get_non_overlapping_periods(periods) if period.flag
    ]
    expected = []
    for ship, flags in get_flags_by_month(timeline).items():
        lifetime = range(min(flags), max(flags) + 1)
        for year in range(
            max(lifetime.start // 12, 1), min(lifetime.stop // 12, 4) + 1
        ):
            year_flags = {
                flags.get(offset) for offset in lifetime if offset // 12 == year
            }
            expected.append(
                (
                    ship,
                    FIRST_YEAR + year,
                    year_flags.pop() if len(year_flags) == 1 else None,
                )
            )
    year_range = struct(
        lit(FIRST_YEAR + 1).alias("first"), lit(FIRST_YEAR + 4).alias("last")
    )
    actual_df = timelines.get_full_year_values(
        create_periods_df(spark, timeline), SHIP_KEY, ["flag"], year_range
    )
    assert_rows_equal(actual_df, expected)


def test_align_histories_splits_at_every_period_boundary(spark):
    flags_df = create_periods_df(
        spark, [Period(1, "a", 0, 6), Period(1, "b", 6, 9), Period(1, "b", 12, 14)]
    )
    owners_df = create_periods_df(
        spark, [Period(1, "x", 0, 3), Period(1, "y", 3, 9), Period(1, "y", 12, 14)]
    )
    histories = {
        "flag": flags_df,
        "owner": owners_df.withColumnRenamed("flag", "owner"),
    }
    segments = [
        (0, 3, "a", "x"),
        (3, 6, "a", "y"),
        (6, 9, "b", "y"),
        (12, 14, "b", "y"),
    ]
    expected = [
        (1, month(start), month(end), *values) for start, end, *values in segments
    ]
    assert_rows_equal(timelines.align_histories(histories, SHIP_KEY), expected)


def test_align_histories_does_not_forward_fill_gaps(spark):
    def create_history_df(col_name: str, *periods: tuple):
        rows = [(1, month(start), month(end), value) for start, end, value in periods]
        return create_local_df(
            spark,
            rows,
            f"{SHIP_KEY[0]} int, start_dt date, end_dt date, {col_name} string",
        )

    flags_df = create_history_df("flag", (0, 9, "a"))
    owners_df = create_history_df("owner", (0, 3, "x"), (5, 7, "y"))
    segments = [(0, 3, "x"), (3, 5, None), (5, 7, "y"), (7, 9, None)]
    expected = [
        (1, month(start), month(end), "a", owner) for start, end, owner in segments
    ]
    assert_rows_equal(
        timelines.align_histories({"flag": flags_df, "owner": owners_df}, SHIP_KEY),
        expected,
    )
