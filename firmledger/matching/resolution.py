"""Resolve mistyped, placeholder and reissued taxpayer numbers (TINs) to a master organization.

A *party* is a TIN or, for placeholder TINs, each distinct combination of registration number,
name, region and address. Two parties match if the total weight of the fields they agree on reaches
the threshold. A master organization is a connected component of the match graph.

There is no pairwise comparison. Each minimal combination of fields that reaches the threshold is a
match key, and all parties sharing a key match each other, so grouping by key finds exactly the
matches that scoring all pairs would. Every key includes a number or a name, and is generated only
for parties that share those values with another party.

Common names are weaker evidence, so a key without a number must also be unambiguous. Parties with
the same name and building match unless their registration numbers differ. A handover (one business
opening as another closes) must be one-to-one and, across buildings, also requires a rare name.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    date_add,
    explode,
    inline,
    isnotnull,
    last_day,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sha2,
    struct,
    to_json,
    trunc,
    when,
    xxhash64,
)

from firmledger.functions.hashing import fingerprint, uuid5
from firmledger.functions.keys import NAMESPACES
from firmledger.functions.text import normalize_text, deletion_variants
from firmledger.operators.combine import aggregate_for_skewed_join, union_by_name
from firmledger.operators.graphs import connected_components
from firmledger.runtime import Scratch, get_text_compression_codec
from firmledger.sources.extracts import read_valid
from firmledger.sources.schemas import FINANCE, HEADCOUNT, REGISTER

# Match weight per field. No single field reaches the threshold, nor do the weak fields combined.
WEIGHTS = {
    "digits": 7,  # the TIN, ignoring whitespace and leading zeros
    "registration": 7,
    "name": 7,
    "near_digits": 3,  # the TIN, allowing one typo
    "building": 3,
    "handover": 3,  # one party opens as the other closes in the same region
}
MATCH_WEIGHT_THRESHOLD = 10
# A name is rare if at most this many businesses in a region use it. Businesses linked by a
# handover count as one.
MAX_SAME_NAME_ENTITIES = 2
_SAME_BUILDING = ("name", "building")
_HANDOVER = ("name", "handover")
_BUILDING_SUCCESSION_KEY = ("name", "building", "handover")
_STRONG_MATCH_FIELDS = ("digits", "registration", "name")
_SHARED_FLAG_COLUMNS = [
    f"{scope}_{field}"
    for scope in ("common", "numbered")
    for field in _STRONG_MATCH_FIELDS
]
_CANDIDATE_COLUMNS = ["node", *_SHARED_FLAG_COLUMNS]

RECORD_COLUMNS = ["tin", "reg_number", "org_name", "region", "address_raw"]
# A match key consists of the fingerprint of the field values and the index of the field combination.
_MATCH_KEY_COLUMNS = ["high", "low", "kind"]
# Placeholder numbers: blank, all zeros, or a single digit repeated eight or more times.
_PLACEHOLDER_PATTERN = r"\A\s*+(?:0*+|([0-9])\1{7,}+)\s*+\z"
_WELL_FORMED_TIN_PATTERN = r"\A(?:[0-9]{10}|[0-9]{12})\z"
# The office, room or flat at the end of an address.
_ADDRESS_UNIT_PATTERN = r"(?ius),\s*+(?:оф|пом|кв|комн)[.\s].*"


def get_match_keys() -> list[tuple[str, ...]]:
    """Return the minimal field sets reaching ``MATCH_WEIGHT_THRESHOLD``, plus one for common names."""
    keys = []
    for size in range(1, len(WEIGHTS) + 1):
        for fields in combinations(WEIGHTS, size):
            weights = [WEIGHTS[field] for field in fields]
            is_minimal_match = (
                sum(weights) - min(weights) < MATCH_WEIGHT_THRESHOLD <= sum(weights)
            )
            counts_tin_twice = {"digits", "near_digits"} <= set(fields)
            if is_minimal_match and not counts_tin_twice:
                keys.append(fields)
    return [*keys, _BUILDING_SUCCESSION_KEY]


def resolve(register_df: DataFrame, reporting_tins: DataFrame) -> DataFrame:
    """Return one row per distinct register record and per TIN found only in ``reporting_tins``.

    ``master_sk`` identifies the master organization. ``master_tin`` is its preferred TIN, ranked by
    valid format, presence of reported figures, then most recent use. It is null if only
    placeholders are known. ``resolution`` describes how the row's TIN relates to it: ``master``,
    ``mistyped``, ``reissued`` or ``placeholder``.
    """
    scratch = Scratch(
        register_df.sparkSession, get_text_compression_codec(register_df.sparkSession)
    )
    records = scratch.keep(
        _add_match_fields(_get_distinct_records(register_df)).drop("building")
    )
    valid_reporting_tins = scratch.keep(
        reporting_tins.distinct().filter(~_is_placeholder("tin"))
    )
    parties = scratch.keep(_build_parties(records, valid_reporting_tins))
    is_candidate = isnotnull("node")
    nodes = parties.filter(is_candidate).select("party", *_CANDIDATE_COLUMNS)
    record_periods = records.select(*RECORD_COLUMNS, "party", "opened", "closed")
    record_nodes = scratch.keep(record_periods.join(nodes, "party", "left"))
    candidates = scratch.keep(
        _add_match_fields(record_nodes.filter(is_candidate)).drop(
            *RECORD_COLUMNS, "party"
        )
    )
    components = connected_components(_build_match_edges(candidates, records, scratch))
    members = parties.filter(is_candidate).join(components, "node", "left")
    members = members.withColumn("root", coalesce("root", "node"))
    best_parties = scratch.keep(
        members.groupBy("root").agg(F.max("merit").alias("best"))
    )
    master_columns = _master_columns(col("best.party"), col("best.is_real"))
    matched = scratch.keep(
        members.join(best_parties, "root").select("party", "digits", *master_columns)
    )
    scratch.free_all_but(record_nodes, valid_reporting_tins, parties, matched)
    singleton_columns = _master_columns(col("party"), isnotnull("digits"))
    masters = union_by_name(
        [
            matched,
            parties.filter(~is_candidate).select("party", "digits", *singleton_columns),
        ]
    )
    registered_dfs = [
        record_nodes.filter(is_candidate)
        .select(*RECORD_COLUMNS, "party")
        .join(matched, "party"),
        record_nodes.filter(~is_candidate)
        .withColumn("digits", _normalize_number("tin"))
        .select(*RECORD_COLUMNS, *singleton_columns),
    ]
    unregistered_tins = valid_reporting_tins.join(
        parties, col("tin") == col("party"), "left_anti"
    )
    return union_by_name(
        [*registered_dfs, _match_by_normalized_tin(unregistered_tins, masters)]
    ).select(
        *RECORD_COLUMNS,
        uuid5(NAMESPACES["org_sk"], col("master")).alias("master_sk"),
        "master_tin",
        _resolution_type().alias("resolution"),
    )


def _master_columns(party: Column, has_real_tin: Column) -> list[Column]:
    return [party.alias("master"), when(has_real_tin, party).alias("master_tin")]


def _is_placeholder(number: str) -> Column:
    return col(number).rlike(_PLACEHOLDER_PATTERN)


def _normalize_number(number: str) -> Column:
    return when(~_is_placeholder(number), regexp_replace(number, r"\A[\s0]++|\s++", ""))


def _get_distinct_records(register_df: DataFrame) -> DataFrame:
    """Deduplicate register records and add their party ID and opening and closing months."""
    placeholder_id = concat(
        lit("placeholder "), sha2(to_json(struct(*RECORD_COLUMNS)), 256)
    )
    record_periods = register_df.groupBy(*RECORD_COLUMNS).agg(
        trunc(F.min("start_date"), "month").alias("opened"),
        date_add(last_day(F.max("end_date")), 1).alias("closed"),
    )
    party = when(_is_placeholder("tin"), placeholder_id).otherwise(col("tin"))
    return record_periods.filter(isnotnull("tin")).withColumn("party", party)


def _add_match_fields(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "digits": _normalize_number("tin"),
            "registration": _normalize_number("reg_number"),
            "name": normalize_text("org_name"),
            "building": normalize_text(
                regexp_replace("address_raw", _ADDRESS_UNIT_PATTERN, "")
            ),
            "region_key": normalize_text("region"),
        }
    )


def _build_parties(records: DataFrame, reporting_tins: DataFrame) -> DataFrame:
    """Return each party with its master ranking (``merit``) and, for match candidates, a ``node`` ID."""
    master_rank = struct(
        isnotnull("digits").alias("is_real"),
        col("party").rlike(_WELL_FORMED_TIN_PATTERN).alias("is_well_formed"),
        isnotnull("tin").alias("has_figures"),
        "month",
        "party",
    )
    return (
        records.groupBy("party", "digits")
        .agg(F.max("closed").alias("month"))
        .join(reporting_tins, col("party") == col("tin"), "left")
        .select("party", "digits", master_rank.alias("merit"))
        .join(
            _find_match_candidates(records), xxhash64("party") == col("holder"), "left"
        )
        .withColumn("node", when(isnotnull("holder"), monotonically_increasing_id()))
        .drop("holder")
    )


def _find_match_candidates(records: DataFrame) -> DataFrame:
    """Find parties that share a number or name with another party, keyed by party hash (``holder``).

    ``common_<field>`` flags which fields are shared. ``numbered_<field>`` considers only parties
    with a non-placeholder TIN, since only those can match on a mistyped TIN.
    """
    hashes = [
        when(isnotnull(field), xxhash64(lit(field), field))
        for field in _STRONG_MATCH_FIELDS
    ]
    field_values = records.select(
        xxhash64("party").alias("holder"),
        isnotnull("digits").alias("is_real"),
        posexplode(array(*hashes)).alias("piece", "value"),
    ).filter(isnotnull("value"))
    party_hashes = {
        "common": col("holder"),
        "numbered": when(col("is_real"), col("holder")),
    }
    shared_aggs = [
        (~_has_at_most_one_value(party_hash)).alias(scope)
        for scope, party_hash in party_hashes.items()
    ]
    shared_values = aggregate_for_skewed_join(
        field_values, ["value"], *shared_aggs
    ).filter("common")
    flags = [
        F.max(col(scope) & (col("piece") == index)).alias(f"{scope}_{field}")
        for scope in party_hashes
        for index, field in enumerate(_STRONG_MATCH_FIELDS)
    ]
    return field_values.join(shared_values, "value").groupBy("holder").agg(*flags)


def _build_match_edges(
    candidates: DataFrame, records: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build edges from each party's node to the lowest node ID that shares a match key with it.

    A handover key applies only if it has both a closing party and an opening party.
    """

    def endpoint_struct(month_column: str) -> Column:
        handover = struct(col(month_column).alias("month"), "region_key").alias(
            "handover"
        )
        return struct(handover, *_STRONG_MATCH_FIELDS, "building")

    keys = get_match_keys()
    handover_keys = [key for key in keys if "handover" in key]
    fuzzy_keys = [key for key in keys if "near_digits" in key]
    exact_keys = [key for key in keys if key not in handover_keys + fuzzy_keys]
    endpoints = candidates.groupBy(_CANDIDATE_COLUMNS).agg(
        F.min(endpoint_struct("opened")).alias("opening"),
        F.max(endpoint_struct("closed")).alias("closing"),
    )
    tin_variants = (
        candidates.filter(
            "digits IS NOT NULL AND (numbered_registration OR numbered_name)"
        )
        .select(*_CANDIDATE_COLUMNS, *_STRONG_MATCH_FIELDS)
        .distinct()
        .withColumn("near_digits", explode(deletion_variants(col("digits"))))
    )
    node_keys = scratch.keep(
        union_by_name(
            [
                _keyed(candidates, exact_keys),
                _keyed(tin_variants, fuzzy_keys),
                _keyed(
                    endpoints.select(*_CANDIDATE_COLUMNS, "opening.*"),
                    handover_keys,
                    closes=False,
                ),
                _keyed(
                    endpoints.select(*_CANDIDATE_COLUMNS, "closing.*"),
                    handover_keys,
                    opens=False,
                ),
            ]
        )
    )
    successor, predecessor = (
        when(col(flag), col("business")) for flag in ("opens", "closes")
    )
    is_shared = (F.min("node") < F.max("node")) & F.max("opens") & F.max("closes")
    key_stats = node_keys.groupBy(_MATCH_KEY_COLUMNS).agg(
        F.min("node").alias("lowest"),
        F.min("local_name").alias("local_name"),
        is_shared.alias("is_shared"),
        _has_at_most_one_value(col("registered_as")).alias("one_registration"),
        (_has_at_most_one_value(successor) & _has_at_most_one_value(predecessor)).alias(
            "one_to_one"
        ),
    )
    unambiguous_keys = _drop_ambiguous_keys(
        scratch.keep(key_stats.filter("is_shared")), records
    )
    return node_keys.join(scratch.keep(unambiguous_keys), _MATCH_KEY_COLUMNS).select(
        "node", "lowest"
    )


def _has_at_most_one_value(column: Column) -> Column:
    """Check whether a group has at most one distinct non-null value."""
    return F.min(column).eqNullSafe(F.max(column))


def _drop_ambiguous_keys(shared_keys: DataFrame, records: DataFrame) -> DataFrame:
    """Drop keys that unrelated businesses with the same name could share by chance."""

    def is_key_kind(fields: tuple[str, ...]) -> Column:
        return col("kind") == get_match_keys().index(fields)

    business_counts = records.groupBy(
        xxhash64("name", "region_key").alias("local_name")
    ).agg(count_distinct(coalesce("registration", "digits")).alias("businesses"))
    handover_counts = (
        shared_keys.filter(is_key_kind(_HANDOVER)).groupBy("local_name").count()
    )
    is_rare = col("businesses") - col("count") <= MAX_SAME_NAME_ENTITIES
    is_unambiguous = (
        when(is_key_kind(_SAME_BUILDING), col("one_registration"))
        .when(is_key_kind(_HANDOVER), col("one_to_one") & is_rare)
        .when(is_key_kind(_BUILDING_SUCCESSION_KEY), col("one_to_one"))
        .otherwise(True)
    )
    name_stats = handover_counts.join(business_counts, "local_name")
    return (
        shared_keys.join(name_stats, "local_name", "left")
        .filter(is_unambiguous)
        .select(*_MATCH_KEY_COLUMNS, "lowest")
    )


def _keyed(
    rows: DataFrame,
    keys: Sequence[Sequence[str]],
    opens: bool = True,
    closes: bool = True,
) -> DataFrame:
    """Emit each row's node once per match key whose fields are all non-null.

    Keys that cannot be shared with another party are skipped.
    """

    def can_match(key: Sequence[str]) -> Column:
        scope = "numbered" if "near_digits" in key else "common"
        shared_flags = [
            col(f"{scope}_{field}") for field in key if field in _STRONG_MATCH_FIELDS
        ]
        return reduce(operator.and_, [*shared_flags, *map(isnotnull, key)])

    key_structs = [
        when(
            can_match(key),
            fingerprint(key).withField("kind", lit(get_match_keys().index(key))),
        )
        for key in keys
    ]
    registration_hash = when(isnotnull("registration"), xxhash64("registration"))
    attribute_columns = [
        lit(opens).alias("opens"),
        lit(closes).alias("closes"),
        registration_hash.alias("registered_as"),
        coalesce(registration_hash, "node").alias("business"),
    ]
    if "handover" in rows.columns:
        attribute_columns.append(
            xxhash64("name", "handover.region_key").alias("local_name")
        )
    return rows.select("node", inline(array(*key_structs)), *attribute_columns).filter(
        isnotnull("kind")
    )


def _match_by_normalized_tin(tins: DataFrame, masters: DataFrame) -> DataFrame:
    """Map each unregistered TIN to a master by normalized TIN, or to itself if there is no unique match."""
    master_lookup = masters.groupBy("digits").agg(
        when(F.min("master") == F.max("master"), F.min("master")).alias("owner")
    )
    master = coalesce("owner", "tin")
    joined = tins.withColumn("digits", _normalize_number("tin")).join(
        master_lookup, "digits", "left"
    )
    return joined.select("tin", master.alias("master"), master.alias("master_tin"))


def _resolution_type() -> Column:
    is_near_match = (
        levenshtein(_normalize_number("tin"), _normalize_number("master_tin"), 2) >= 0
    )
    return (
        when(_is_placeholder("tin"), "placeholder")
        .when(col("tin") == col("master_tin"), "master")
        .when(is_near_match, "mistyped")
        .otherwise("reissued")
    )


def org_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every register record and every finance or headcount TIN to its master organization.

    A business with multiple TINs is otherwise counted more than once, and its figures do not join
    to its register history. Joining on this table consolidates them under ``master_tin``.
    """
    metrics_df = union_by_name(
        read_valid(spark, data_dir, source) for source in (FINANCE, HEADCOUNT)
    )
    return resolve(read_valid(spark, data_dir, REGISTER), metrics_df.select("tin"))
