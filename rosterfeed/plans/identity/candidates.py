"""Candidate pair generation and field comparison for person record linkage.

All current and former names are considered. Records are blocked on a rare attribute value, on
birth date plus first or last name, or on a common phone or address plus a partial name. A
placeholder value alone therefore never produces a pair, and block sizes need no cap.

The number of pairs grows faster than the number of people, so each person's comparison fields are
inlined into a record that is replicated to their blocks. Pairs are then compared within the block
join, without being shuffled. The few people whose records are too large to inline use a fallback
that generates the pairs first and then joins the comparison fields to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfeed.functions.text import extract_digits, normalize_text
from rosterfeed.operators.joins import (
    join_fanout,
    join_splittable,
    semi_join,
    repartition_for_fanout,
    union_all,
)
from rosterfeed.operators.similarity import build_signatures
from rosterfeed.operators.versions import top_n_per_key
from rosterfeed.plans.identity.duplicates import MAX_NAME_DISTANCE, birth_day
from rosterfeed.plans.identity.identifiers import (
    MAX_PEOPLE_PER_ID,
    to_attribute_rows,
    issued_ids,
)
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.scratch import materialize

PAIR_KEY = ["pidm_a", "pidm_b"]
NAME_PARTS = ["first_name", "last_name"]
CONTACT_FIELDS = ["phone", "address"]
COMPARISON_FIELDS = [*NAME_PARTS, "birth_date", *CONTACT_FIELDS]

# Maximum names, shared attributes and blocks inlined per person. Does not affect the results.
MAX_INLINE_VALUES = 128
# Larger blocks are split into buckets and compared across several tasks.
MEMBERS_PER_BUCKET = 256

_ID_TYPES = ["public_id", "udc_id"]
# Match levels for two spellings, strongest first.
_MATCH_LEVELS = ["equal", "close", "initial"]


def compare_candidate_pairs(
    sources: Sources, most_carried: int = MAX_INLINE_VALUES
) -> DataFrame:
    """Return candidate pairs with a match level for each of `COMPARISON_FIELDS` and `shares_id`."""
    names = sources.table("person_names").select(
        "pidm", *(normalize_text(p).alias(p) for p in NAME_PARTS)
    )
    names = materialize(names.distinct())
    birth_dates = sources.table("persons").select("pidm", birth_day().alias("born"))
    attributes = materialize(_person_attributes(sources, names, birth_dates))
    people = materialize(_person_profiles(names, birth_dates, attributes))
    shared_attributes = attributes.filter(F.col("holders") > 1)

    representatives, exact_pairs = _deduplicate_block_profiles(
        _blocking_keys(shared_attributes, names), people
    )
    records = materialize(
        _build_comparison_records(
            representatives, birth_dates, names, shared_attributes, most_carried
        )
    )
    exact_pairs = materialize(_join_pair_details(exact_pairs, records.drop("places")))
    is_inline = F.col("a.carried") & F.col("b.carried")
    inline_pairs = _inline_pairs(records).unionByName(exact_pairs.filter(is_inline))
    oversized_pairs = _oversized_pairs(representatives, records).union(
        exact_pairs.filter(~is_inline).select(*PAIR_KEY)
    )
    fallback_comparisons = _compare_by_joins(
        oversized_pairs.distinct(), people, names, shared_attributes
    )
    return _compare_inline(inline_pairs).unionByName(fallback_comparisons)


def _concat_with_tab(left: Column | str, right: Column | str) -> Column:
    return F.concat(left, F.lit("\t"), right)


def _person_attributes(
    sources: Sources, names: DataFrame, birth_dates: DataFrame
) -> DataFrame:
    """Return distinct (`pidm`, `sort`, `value`) rows, with each value's frequency as `holders`."""
    names_with_birth_date = join_splittable(names, birth_dates, ["pidm"])
    phones = sources.table("contacts", F.col("kind") == "PHONE")
    addresses = sources.table("addresses")
    attributes = union_all(
        [
            issued_ids(sources),
            to_attribute_rows(names, "name", _concat_with_tab(*NAME_PARTS)),
            *(
                to_attribute_rows(
                    names_with_birth_date,
                    f"born_{part}",
                    _concat_with_tab("born", part),
                )
                for part in NAME_PARTS
            ),
            to_attribute_rows(
                phones,
                "phone",
                _concat_with_tab(
                    extract_digits("phone_area"), extract_digits("phone_number")
                ),
            ),
            to_attribute_rows(
                addresses,
                "address",
                _concat_with_tab(normalize_text("street_line1"), normalize_text("zip")),
            ),
        ]
    )
    # A rare hash collision only adds a spurious candidate pair or attribute match.
    attributes = attributes.withColumn("value", F.xxhash64("sort", "value")).distinct()
    value_counts = attributes.groupBy("value").agg(F.count("*").alias("holders"))
    with_counts = join_splittable(
        attributes, value_counts.filter(F.col("holders") > 1), ["value"], "left"
    )
    return with_counts.fillna({"holders": 1})


def _person_profiles(
    names: DataFrame, birth_dates: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Return one row per person, with a `profile` hash of all their comparison fields."""
    name_summary = names.groupBy("pidm").agg(
        *(F.bool_or(F.isnotnull(part)).alias(part) for part in NAME_PARTS),
        F.bit_xor(F.xxhash64(F.to_json(F.struct(*NAME_PARTS)))).alias("names"),
    )
    attribute_summary = attributes.groupBy("pidm").agg(
        F.count("*").alias("facts"),
        F.bit_xor(F.when(F.col("sort").isin(CONTACT_FIELDS), F.col("value"))).alias(
            "contacts"
        ),
    )
    people = attribute_summary.join(name_summary, "pidm", "left").join(
        birth_dates, "pidm", "left"
    )
    return people.withColumn("profile", F.xxhash64("names", "contacts", "born"))


def _blocking_keys(shared_attributes: DataFrame, names: DataFrame) -> DataFrame:
    is_selective = (F.col("holders") <= MAX_PEOPLE_PER_ID) | F.col("sort").startswith(
        "born_"
    )
    placeholders = shared_attributes.filter(
        ~is_selective & F.col("sort").isin(CONTACT_FIELDS)
    )
    first, last = map(F.col, NAME_PARTS)
    partial_names = F.array(
        _concat_with_tab(first, last[1:1]), _concat_with_tab(first[1:1], last)
    )
    composite_keys = join_splittable(placeholders, names.dropna(), ["pidm"])
    composite_keys = composite_keys.withColumn("name", F.explode(partial_names))
    return union_all(
        [
            shared_attributes.filter(is_selective).select(
                "pidm", F.col("value").alias("block")
            ),
            composite_keys.select("pidm", F.xxhash64("value", "name").alias("block")),
        ]
    )


def _deduplicate_block_profiles(
    blocks: DataFrame, people: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate each block by profile, keeping the smallest `pidm` as the representative.

    Returns the representatives to compare pairwise, as (`block`, `pidm`, `profiles`) where
    `profiles` is the block's profile count, and the pairs that link each exact duplicate to its
    representative.
    """
    members = materialize(
        join_splittable(blocks, people.select("pidm", "profile"), ["pidm"])
    )
    profiles = materialize(
        members.groupBy("block", "profile").agg(
            F.min("pidm").alias("pidm_a"),
            (F.min("pidm") < F.max("pidm")).alias("repeated"),
        )
    )
    exact_pairs = join_splittable(
        members, profiles.filter("repeated"), ["block", "profile"]
    )
    exact_pairs = (
        exact_pairs.filter(F.col("pidm_a") < F.col("pidm"))
        .select("pidm_a", "pidm")
        .toDF(*PAIR_KEY)
    )
    representatives = profiles.select("block", F.col("pidm_a").alias("pidm"))
    block_sizes = representatives.groupBy("block").agg(F.count("*").alias("profiles"))
    representatives = join_splittable(
        representatives, block_sizes.filter(F.col("profiles") > 1), ["block"]
    )
    return materialize(representatives), exact_pairs.distinct()


def _build_comparison_records(
    representatives: DataFrame,
    birth_dates: DataFrame,
    names: DataFrame,
    shared_attributes: DataFrame,
    most_carried: int,
) -> DataFrame:
    """Collect each person's comparison fields and block memberships (`places`) into one row.

    A row can only be compared inline if `carried` is true; otherwise it may be incomplete.
    """
    contacts_and_ids = shared_attributes.filter(
        F.col("sort").isin(CONTACT_FIELDS + _ID_TYPES)
    )
    entries = union_all(
        [
            birth_dates.withColumn("is_record", F.lit(True)),
            names,
            contacts_and_ids,
            representatives,
        ]
    )
    # One entry over the limit is enough to detect an oversized record, so skip the rest.
    entries = top_n_per_key(entries, ["pidm"], [F.lit(0)], most_carried + 1)
    attribute_type = F.col("sort")
    is_rare = F.col("holders") <= MAX_PEOPLE_PER_ID

    def collect_values(condition: Column) -> Column:
        return F.collect_list(F.when(condition, F.col("value")))

    membership = F.when(F.isnotnull("block"), F.struct("block", "profiles"))
    return entries.groupBy("pidm").agg(
        ((F.count("*") <= most_carried) & (F.count("is_record") <= 1)).alias("carried"),
        F.max("born").alias("born"),
        *(F.collect_set(part).alias(part) for part in NAME_PARTS),
        *(
            collect_values((attribute_type == field) & is_rare).alias(field)
            for field in CONTACT_FIELDS
        ),
        *(
            collect_values((attribute_type == field) & ~is_rare).alias(
                f"common_{field}"
            )
            for field in CONTACT_FIELDS
        ),
        collect_values(attribute_type.isin(_ID_TYPES) & is_rare).alias("ids"),
        F.collect_list(membership).alias("places"),
    )


def _inline_pairs(records: DataFrame) -> DataFrame:
    """Self-join the inlined records within each block into pairs `a`, `b`.

    Each pair is emitted once, from its lowest shared block key. Blocks are hashed into buckets
    according to their size, and each pair of buckets is joined in one tile.
    """
    fields = F.struct(*records.drop("pidm", "places").columns).alias("evidence")
    record = F.struct("pidm", F.col("places.block").alias("blocks"), fields)
    members = records.filter("carried").select(
        F.inline("places"), record.alias("dossier")
    )
    num_buckets = F.ceil(F.col("profiles") / MEMBERS_PER_BUCKET)
    bucket = F.pmod(F.xxhash64("dossier.pidm"), num_buckets)
    other_bucket = F.col("other")
    tile = F.least(bucket, other_bucket) * num_buckets + F.greatest(
        bucket, other_bucket
    )
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).select(
        "block", tile.alias("tile"), (other_bucket - bucket).alias("step"), "dossier"
    )
    replicated = repartition_for_fanout(replicated, ["block", "tile"])
    left, right = (
        replicated.toDF("block", "tile", f"step_{side}", side) for side in "ab"
    )
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    joined = left.join(right.hint("merge"), ["block", "tile"])
    # Compare the offsets as a sum so they do not become a join key, which would add a shuffle.
    is_tile_pair = (F.col("step_a") + F.col("step_b") == 0) & (
        F.col("a.pidm") < F.col("b.pidm")
    )
    is_min_shared_block = F.col("block") == F.array_min(
        F.array_intersect("a.blocks", "b.blocks")
    )
    pairs = joined.filter(is_tile_pair & is_min_shared_block).select(
        "a.pidm", "b.pidm", "a.evidence", "b.evidence"
    )
    return pairs.toDF(*PAIR_KEY, "a", "b")


def _oversized_pairs(representatives: DataFrame, records: DataFrame) -> DataFrame:
    """Return the representative pairs in each block where either record cannot be inlined."""
    oversized = semi_join(representatives, records.filter(~F.col("carried")), ["pidm"])
    joined = join_fanout(
        oversized,
        representatives.select("block", F.col("pidm").alias("partner")),
        ["block"],
    )
    ordered_ids = [F.least("pidm", "partner"), F.greatest("pidm", "partner")]
    return (
        joined.filter(F.col("pidm") != F.col("partner"))
        .select(*ordered_ids)
        .toDF(*PAIR_KEY)
    )


def _join_pair_details(pairs: DataFrame, people: DataFrame) -> DataFrame:
    """Join the non-key columns of `people` to both sides of each pair, as structs `a` and `b`."""
    details = F.struct(*people.drop("pidm").columns)
    for side in "ab":
        side_details = people.select(
            F.col("pidm").alias(f"pidm_{side}"), details.alias(side)
        )
        pairs = join_splittable(pairs, side_details, [f"pidm_{side}"])
    return pairs


def _compare_inline(pairs: DataFrame) -> DataFrame:
    def has_overlap(field: str) -> Column:
        return F.arrays_overlap(f"a.{field}", f"b.{field}")

    def compare_name(part: str) -> Column:
        names_a = F.col(f"a.{part}")
        names_b = F.col(f"b.{part}")

        def best_level(text: Column) -> Column:
            return F.array_min(
                F.transform(names_b, lambda other: _spelling_match_level(text, other))
            )

        best_match = F.get(
            F.lit(_MATCH_LEVELS), F.array_min(F.transform(names_a, best_level))
        )
        return _name_match_level(
            best_match, (F.size(names_a) > 0) & (F.size(names_b) > 0)
        ).alias(part)

    def compare_contact(field: str) -> Column:
        match_level = F.when(has_overlap(field), "shared").when(
            has_overlap(f"common_{field}"), "placeholder"
        )
        return match_level.otherwise("none").alias(field)

    return pairs.select(
        *PAIR_KEY,
        *map(compare_name, NAME_PARTS),
        _birth_date_match_level(),
        *map(compare_contact, CONTACT_FIELDS),
        has_overlap("ids").alias("shares_id"),
    )


def _compare_by_joins(
    pairs: DataFrame, people: DataFrame, names: DataFrame, shared_attributes: DataFrame
) -> DataFrame:
    pairs = materialize(
        _join_pair_details(pairs, people.select("pidm", "born", "facts", *NAME_PARTS))
    )

    def compare_name(part: str) -> Column:
        return _name_match_level(
            F.col(part), F.col(f"a.{part}") & F.col(f"b.{part}")
        ).alias(part)

    with_name_matches = pairs.join(_compare_names(pairs, names), PAIR_KEY, "left")
    return with_name_matches.join(
        _compare_attributes(pairs, shared_attributes), PAIR_KEY, "left"
    ).select(
        *PAIR_KEY,
        *map(compare_name, NAME_PARTS),
        _birth_date_match_level(),
        *(F.coalesce(field, F.lit("none")).alias(field) for field in CONTACT_FIELDS),
        F.coalesce("shares_id", F.lit(False)).alias("shares_id"),
    )


def _name_match_level(match_level: Column, both_present: Column) -> Column:
    return F.coalesce(match_level, F.when(both_present, "other"), F.lit("unknown"))


def _birth_date_match_level() -> Column:
    is_equal = F.col("a.born") == F.col("b.born")
    return (
        F.when(is_equal, "equal")
        .when(~is_equal, "other")
        .otherwise("unknown")
        .alias("birth_date")
    )


def _orient_by_smaller_side(pairs: DataFrame) -> DataFrame:
    """Label the side with fewer attributes as `pidm` and the other side as `partner`.

    This limits join fan-out, as people with many attributes are only looked up.
    """
    a_has_fewer = F.col("a.facts") <= F.col("b.facts")
    return pairs.select(
        *PAIR_KEY,
        F.when(a_has_fewer, F.col("pidm_a")).otherwise(F.col("pidm_b")).alias("pidm"),
        F.when(a_has_fewer, F.col("pidm_b"))
        .otherwise(F.col("pidm_a"))
        .alias("partner"),
    )


def _compare_attributes(pairs: DataFrame, shared_attributes: DataFrame) -> DataFrame:
    def compare_contact(field: str) -> Column:
        min_frequency = F.min(F.when(F.col("sort") == field, F.col("holders")))
        return (
            F.when(min_frequency <= MAX_PEOPLE_PER_ID, "shared")
            .when(min_frequency > 0, "placeholder")
            .alias(field)
        )

    contacts_and_ids = shared_attributes.filter(
        F.col("sort").isin(CONTACT_FIELDS + _ID_TYPES)
    )
    probe_values = join_splittable(
        _orient_by_smaller_side(pairs), contacts_and_ids, ["pidm"]
    )
    partner_values = contacts_and_ids.select(F.col("pidm").alias("partner"), "value")
    is_id = F.col("sort").isin(_ID_TYPES) & (F.col("holders") <= MAX_PEOPLE_PER_ID)
    matches_by_pair = probe_values.join(
        partner_values, partner_values.columns, "left_semi"
    ).groupBy(*PAIR_KEY)
    return matches_by_pair.agg(
        *map(compare_contact, CONTACT_FIELDS), F.bool_or(is_id).alias("shares_id")
    )


def _compare_names(pairs: DataFrame, names: DataFrame) -> DataFrame:
    """Return each pair's best match level across their first names and across their last names.

    Spellings are joined on a signature to avoid a cross product for people with many names.
    """
    spellings = names.unpivot("pidm", NAME_PARTS, "part", "text").dropna().distinct()

    def explode_signatures(df: DataFrame, mirrored: bool) -> DataFrame:
        signatures = _name_signatures(F.col("text"), mirrored)
        return repartition_for_fanout(df, [F.xxhash64(*df.columns)]).withColumn(
            "signature", F.explode(signatures)
        )

    oriented_pairs = _orient_by_smaller_side(pairs)
    probe_names = explode_signatures(
        join_splittable(oriented_pairs, spellings, ["pidm"]).drop("pidm"),
        mirrored=False,
    )
    partner_names = semi_join(
        spellings.withColumnRenamed("pidm", "partner"), oriented_pairs, ["partner"]
    )
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    partner_names = (
        explode_signatures(partner_names, mirrored=True)
        .withColumnRenamed("text", "other")
        .hint("merge")
    )
    joined = probe_names.join(partner_names, ["partner", "part", "signature"])
    level = _spelling_match_level(F.col("text"), F.col("other"))

    def best_match(part: str) -> Column:
        return F.get(
            F.lit(_MATCH_LEVELS), F.min(F.when(F.col("part") == part, level))
        ).alias(part)

    return joined.groupBy(*PAIR_KEY).agg(*map(best_match, NAME_PARTS))


def _name_signatures(text: Column, mirrored: bool) -> Column:
    """Return join signatures. Matching spellings share one if exactly one side is `mirrored`."""
    is_initial = F.length(F.btrim(text, F.lit("."))) == 1
    initial_signature = F.xxhash64(text[1:1], is_initial != F.lit(mirrored))
    return F.array_append(build_signatures(text, MAX_NAME_DISTANCE), initial_signature)


def _spelling_match_level(text: Column, other: Column) -> Column:
    """Return the index into `_MATCH_LEVELS` for two spellings, or null if they do not match."""

    def is_initial_of(short: Column, full: Column) -> Column:
        return F.btrim(short, F.lit(".")) == full[1:1]

    is_abbreviation = is_initial_of(text, other) | is_initial_of(other, text)
    # A malformed initial such as ".a" must give the same result in the inline and join paths.
    shares_signature = F.arrays_overlap(
        _name_signatures(text, False), _name_signatures(other, True)
    )
    return (
        F.when(text == other, 0)
        .when(F.levenshtein(text, other, MAX_NAME_DISTANCE) >= 0, 1)
        .when(is_abbreviation & shares_signature, 2)
    )
