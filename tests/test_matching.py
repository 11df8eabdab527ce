"""Tests for entity resolution, location imputation and spelling normalization. All data is synthetic."""

import math
import random
import unicodedata
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, struct, when

from firmledger import matching
from firmledger.matching.addresses import fill_locations
from firmledger.matching.resolution import (
    MATCH_WEIGHT_THRESHOLD,
    MAX_SAME_NAME_ENTITIES,
    WEIGHTS,
)
from firmledger.sources.extracts import read_valid
from firmledger.sources.schemas import REGISTER
from tests.awkward import PLACEHOLDER_TIN
from tests.builders import make_register_row, make_finance_row, make_headcount_row
from tests.support import assert_rows_equal

EARLY = ("2016-01-01", "2019-06-30")
LATE = ("2019-07-10", "2024-12-31")
MASKED_COLUMNS = ["area", "settlement", "settlement_type", "oktmo", "lat", "lon"]
PROVENANCE_COLUMNS = ["area_source", "settlement_source", "coordinates_source"]


def is_fuzzy_match(left: str, right: str) -> bool:
    """Return whether two strings match after deleting at most one character from each."""
    variants = [{text[:i] + text[i + 1 :] for i in range(20)} for text in (left, right)]
    return not variants[0].isdisjoint(variants[1])


def get_matching_fields(earlier: dict, later: dict) -> set[str]:
    tins = [row["tin"].lstrip("0") for row in (earlier, later)]
    is_adjacent = int(earlier["end_date"][:4]) + 1 == int(later["start_date"][:4])
    comparisons = {
        "digits": all(tins) and tins[0] == tins[1],
        "near_digits": all(tins) and tins[0] != tins[1] and is_fuzzy_match(*tins),
        "registration": earlier["reg_number"]
        and earlier["reg_number"] == later["reg_number"],
        "name": earlier["org_name"].upper() == later["org_name"].upper() != "-",
        "building": earlier["address_raw"].split(",")[0]
        == later["address_raw"].split(",")[0],
        "handover": is_adjacent and earlier["region"] == later["region"],
    }
    return {field for field, matches in comparisons.items() if matches}


def is_match(earlier: dict, later: dict, register: list[dict]) -> bool:
    matched_fields = get_matching_fields(earlier, later)
    if sum(WEIGHTS[field] for field in matched_fields) < MATCH_WEIGHT_THRESHOLD:
        return False
    if matched_fields - {"name", "building", "handover"}:
        return True

    def is_one_to_one(rows: list[dict]) -> bool:
        predecessors = [
            row for row in rows if "handover" in get_matching_fields(row, later)
        ]
        successors = [
            row for row in rows if "handover" in get_matching_fields(earlier, row)
        ]
        ids_by_side = [
            {row["reg_number"] or id(row) for row in side}
            for side in (predecessors, successors)
        ]
        return "handover" in matched_fields and list(map(len, ids_by_side)) == [1, 1]

    same_name_rows = [
        row for row in register if "name" in get_matching_fields(row, later)
    ]
    same_building_rows = [
        row for row in same_name_rows if "building" in get_matching_fields(row, later)
    ]
    reg_numbers = {row["reg_number"] for row in same_building_rows} - {None}
    if "building" in matched_fields and (
        len(reg_numbers) <= 1 or is_one_to_one(same_building_rows)
    ):
        return True
    same_region_rows = [
        row for row in same_name_rows if row["region"] == later["region"]
    ]
    entity_ids = {
        row["reg_number"] or row["tin"].lstrip("0") for row in same_region_rows
    } - {""}
    dates = {
        b["start_date"]
        for a, b in permutations(same_region_rows, 2)
        if "handover" in get_matching_fields(a, b)
    }
    return (
        is_one_to_one(same_region_rows)
        and len(entity_ids) - len(dates) <= MAX_SAME_NAME_ENTITIES
    )


def test_entity_clusters_match_brute_force_scoring(spark, inputs):
    rng = random.Random(9)
    tins = {"0" * rng.randrange(2) + str(rng.randrange(100, 400)) for _ in range(250)}
    register = []
    for office, tin in enumerate([*sorted(tins), *[PLACEHOLDER_TIN] * 100]):
        year = rng.randrange(2010, 2020)
        fields = {
            "reg_number": rng.choice([None, str(rng.randrange(1, 90))]),
            "org_name": rng.choice(["-", "Mill {}", "MILL {}"]).format(
                rng.randrange(90)
            ),
            "address_raw": f"Hall {rng.randrange(6)}, оф. {office}",
            "region": rng.choice(["North", "South"]),
        }
        register.append(
            make_register_row(tin, f"{year}-01-20", f"{year + 1}-12-10", **fields)
        )
    expected_clusters = {
        row["address_raw"]: frozenset([row["address_raw"]]) for row in register
    }
    for earlier, later in permutations(register, 2):
        if is_match(earlier, later, register):
            merged = (
                expected_clusters[earlier["address_raw"]]
                | expected_clusters[later["address_raw"]]
            )
            expected_clusters |= dict.fromkeys(merged, merged)
    resolved_df = matching.org_entity_resolution(spark, inputs(smb=register))
    clusters = (
        resolved_df.groupBy("master_sk").agg(collect_set("address_raw")).collect()
    )
    assert {frozenset(addresses) for _, addresses in clusters} == set(
        expected_clusters.values()
    )
    assert len(clusters) < len(register) - 50


def test_resolves_tins_only_with_sufficient_evidence(spark, inputs):
    def make_org_row(tin, period, name, reg_number=None, address=None) -> dict:
        address = address or f"Street {tin}"
        return make_register_row(
            tin, *period, org_name=name, reg_number=reg_number, address_raw=address
        )

    cases = [
        (make_org_row("0123456789", LATE, 'ООО "Ёлка"', "101"), "0123456789", "master"),
        (make_org_row("123456789", LATE, "ооо елка"), "0123456789", "mistyped"),
        (make_org_row("0123456798", LATE, "Renamed", "101"), "0123456789", "mistyped"),
        (
            make_org_row(PLACEHOLDER_TIN, LATE, "ООО ЕЛКА", "101"),
            "0123456789",
            "placeholder",
        ),
        (make_org_row("2000000111", EARLY, "Mill"), "2999999222", "reissued"),
        (make_org_row("2999999222", LATE, "Mill"), "2999999222", "master"),
        (
            make_org_row("3000000111", LATE, "Forge", None, "Hall 1, оф. 2"),
            "3000000111",
            "master",
        ),
        (
            make_org_row(PLACEHOLDER_TIN, LATE, "Forge", None, "Hall 1, оф. 9"),
            "3000000111",
            "placeholder",
        ),
        # Not enough to match: the same name, the same building with a consecutive TIN, or the placeholder TIN.
        (make_org_row("4555555111", LATE, "Forge"), "4555555111", "master"),
        (
            make_org_row("3000000112", EARLY, "Bakery", None, "Hall 1, оф. 2"),
            "3000000112",
            "master",
        ),
        (make_org_row(PLACEHOLDER_TIN, LATE, "Unknown"), None, "placeholder"),
    ]
    data_dir = inputs(
        smb=[row for row, *_ in cases] * 2,
        revexp=[
            make_finance_row("0123456789", 2020, 1),
            make_finance_row(PLACEHOLDER_TIN, 2020, 1),
        ],
        empl=[
            make_headcount_row("03000000111 ", 2020, 1),
            make_headcount_row("777", 2020, 1),
        ],
    )
    resolved_df = matching.org_entity_resolution(spark, data_dir)
    expected = [
        (row["tin"], row["org_name"], *resolution) for row, *resolution in cases
    ]
    expected += [
        ("03000000111 ", None, "3000000111", "mistyped"),
        ("777", None, "777", "master"),
    ]
    assert_rows_equal(
        resolved_df.select("tin", "org_name", "master_tin", "resolution"), expected
    )
    assert resolved_df.select("master_sk").distinct().count() == 7


def test_does_not_merge_same_name_orgs_with_ambiguous_successors(spark, inputs):
    periods = {
        "1110001110": EARLY,
        "2223332220": EARLY,
        "4445554440": LATE,
        "6667776660": LATE,
    }
    register = [
        make_register_row(tin, *period, org_name="Mill")
        for tin, period in periods.items()
    ]
    resolved_df = matching.org_entity_resolution(spark, inputs(smb=register))
    assert_rows_equal(resolved_df.select("tin", "master_tin"), zip(periods, periods))


@pytest.mark.parametrize("businesses", [2_000, 20_000])
def test_maintains_precision_and_recall_as_name_collisions_increase(
    spark, inputs, businesses
):
    rng = random.Random(businesses)
    register = []
    ground_truth = {}

    def add_record(entity_id: int, months: range, **fields) -> None:
        tin = str(rng.randrange(10**9, 10**10))
        start_date, end_date = (
            f"{2010 + n // 12}-{n % 12 + 1}-15" for n in (months[0], months[-1])
        )
        register.append(make_register_row(tin, start_date, end_date, **fields))
        ground_truth[tin] = entity_id

    for entity_id in range(businesses):
        start_month = rng.randrange(60)
        change_month = rng.randrange(61, 160)
        name = (
            f"Common {rng.randrange(20)}" if entity_id % 3 == 0 else f"Rare {entity_id}"
        )
        base_fields = {
            "org_name": name,
            "region": f"Region {rng.randrange(5)}",
            "reg_number": f"7{entity_id}",
            "address_raw": f"Hall {rng.randrange(businesses // 10)}, оф. {entity_id}",
        }
        add_record(entity_id, range(start_month, change_month), **base_fields)
        if entity_id % 10 == 0:
            new_address = {"address_raw": f"Yard {entity_id}"}
            new_reg_number = {"reg_number": f"8{entity_id}"}
            overrides = rng.choice(
                [{}, new_address, new_reg_number, new_address | new_reg_number]
            )
            add_record(entity_id, range(change_month, 170), **base_fields | overrides)
    resolved_rows = matching.org_entity_resolution(
        spark, inputs(smb=register)
    ).collect()

    def count_pairs(key_func) -> int:
        return sum(
            math.comb(size, 2)
            for size in Counter(map(key_func, resolved_rows)).values()
        )

    true_positives = count_pairs(lambda row: (row.master_sk, ground_truth[row.tin]))
    precision = true_positives / count_pairs(lambda row: row.master_sk)
    recall = true_positives / (businesses // 10)
    print(f"precision {precision:.3f}, recall {recall:.3f}")
    # Recall is limited: 1 in 12 successors shares only a common name and a date with its predecessor.
    assert precision >= 0.98 and recall >= 0.87


def test_assigns_one_master_to_each_edge_case_record(spark, awkward_dir):
    resolved_df = matching.org_entity_resolution(spark, awkward_dir)
    record_cols = ["tin", "reg_number", "org_name", "region", "address_raw"]
    expected_df = (
        read_valid(spark, awkward_dir, REGISTER).select(record_cols).distinct()
    )
    assert_rows_equal(
        resolved_df.dropna(subset=["org_name", "master_sk"]).select(record_cols),
        expected_df,
    )


def test_fills_locations_by_source_priority(spark, inputs):
    def make_org_row(tin: str, location: str, **fields) -> dict:
        return make_register_row(
            tin, *LATE, address_raw=f"012345, Север, {location}, д. 5, оф. 1", **fields
        )

    village = {"area": "Лесной район", "settlement": "Горки", "lat": "55", "lon": "37"}
    register = [
        make_org_row("known", "Лесной район, д. Горки, ул. Новая", **village),
        make_org_row("same", "ул. Старая, ЛЕСНОЙ РАЙОН,  Д.ГОРКИ"),
        make_org_row("nearby", "Лесной район, с. Горки, ул. Новая"),
        make_org_row("city", "г. Старый Град", settlement="As given"),
        make_org_row("nowhere", "-"),
    ]
    filled_df = matching.location_from_address(spark, inputs(smb=register))
    village_values = ("Лесной район", "Горки", 55.0, 37.0)
    expected = [
        ("known", *village_values, "register", "register", "register"),
        ("same", *village_values, "same_place", "same_place", "same_place"),
        ("nearby", *village_values, "address", "address", "same_district"),
        ("city", None, "As given", None, None, None, "register", None),
        ("nowhere", *[None] * 7),
    ]
    assert_rows_equal(filled_df.select("tin", *village, *PROVENANCE_COLUMNS), expected)


def test_location_majority_vote_ignores_duplicate_rows(spark, inputs):
    def make_org_row(tin: object, **fields) -> dict:
        return make_register_row(
            str(tin), *LATE, address_raw=f"Лесной район, д. Горки, д. {tin}", **fields
        )

    correct = {"area": "Лесной район", "settlement": "Горки", "oktmo": "111"}
    incorrect = {
        "area": "Степной район",
        "settlement": "Гроки",
        "oktmo": "999",
        "lat": "5",
        "lon": "3",
    }
    register = [
        make_org_row(n, **correct, lat=f"55.{n}", lon=f"37.{n}") for n in range(1, 10)
    ]
    data_dir = inputs(
        smb=[*register, *[make_org_row(10, **incorrect)] * 20, make_org_row(11)]
    )
    filled_df = matching.location_from_address(spark, data_dir).filter("tin = '11'")
    assert_rows_equal(
        filled_df.select(*correct, "lat", "lon"), [(*correct.values(), 55.4, 37.4)]
    )


def test_leaves_rows_unchanged_when_address_has_no_location(spark, awkward_dir):
    filled_df = matching.location_from_address(spark, awkward_dir)
    assert_rows_equal(
        filled_df.drop(*PROVENANCE_COLUMNS), read_valid(spark, awkward_dir, REGISTER)
    )


def test_recovers_masked_locations(spark, sample_dir):
    is_masked = col("tin").endswith("7") & isnotnull("settlement") & isnotnull("lat")
    # Coordinates cannot be recovered from the register if all rows for a settlement are masked.
    unmasked_count = F.count(when(~is_masked, col("lat")))
    register_df = read_valid(spark, sample_dir, REGISTER).withColumns(
        {
            "truth": when(is_masked, struct(*MASKED_COLUMNS)),
            "witnesses": unmasked_count.over(
                Window.partitionBy("region", "settlement")
            ),
        }
    )
    register_df = register_df.withColumns(
        {name: when(~is_masked, col(name)) for name in MASKED_COLUMNS}
    )
    filled_df = fill_locations(register_df).filter(isnotnull("truth"))
    is_close = "(hypot(lat - truth.lat, lon - truth.lon) < 0.1) <=> true"
    count, *recovery_rates = filled_df.selectExpr(
        "count_if(witnesses > 0)",
        "avg(int(area <=> truth.area)) FILTER (WHERE truth.area IS NOT NULL)",
        "avg(int(settlement <=> truth.settlement))",
        f"avg(int({is_close})) FILTER (WHERE witnesses > 0)",
    ).first()
    assert count >= 500 and min(recovery_rates) >= 0.95, recovery_rates


def test_maps_rare_spellings_to_canonical_name(spark, inputs):
    canonical = "Лесной край"
    expected = [
        (canonical, 50, canonical, "none"),
        (canonical.upper() + " ", 10, canonical, "format"),
        (unicodedata.normalize("NFD", canonical), 1, canonical, "format"),
        ("Лесонй край", 2, canonical, "typo"),
        ("Лесной рай", 30, "Лесной рай", "none"),
        ("Степной край", 1, "Степной край", "none"),
        ("", 1, "", "none"),
    ]
    register = [
        make_register_row("1", *LATE, region=name)
        for name, count, *_ in expected
        for _ in range(count)
    ]
    assert_rows_equal(matching.region_spellings(spark, inputs(smb=register)), expected)


def test_typo_detection_matches_brute_force(spark, inputs):
    rng = random.Random(10)
    names = ["".join(rng.choices("ABC", k=rng.randrange(1, 7))) for _ in range(400)]
    name_counts, expected = Counter(names), []
    for name in name_counts:
        max_count, best_match = max(
            (name_counts[other], other)
            for other in name_counts
            if is_fuzzy_match(name, other)
        )
        correction = (
            (best_match, "typo")
            if max_count > 3 * name_counts[name]
            else (name, "none")
        )
        expected.append((name, name_counts[name], *correction))
    data_dir = inputs(
        smb=[make_register_row("1", *LATE, region=name) for name in names]
    )
    assert_rows_equal(matching.region_spellings(spark, data_dir, rarer_by=3), expected)
