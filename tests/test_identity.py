"""Tests for duplicate person detection. All person records built here are synthetic."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import combinations
from string import ascii_lowercase

from rosterfeed import Sources
from rosterfeed.operators.learning import fit_probability_model
from rosterfeed.plans.identity import queries
from rosterfeed.plans.identity.candidates import compare_candidate_pairs
from rosterfeed.plans.identity.identifiers import cluster_identities
from rosterfeed.plans.identity.matching import rank_duplicates
from tests.support import (
    to_multiset,
    edit_distance,
    make_df,
    read_records,
    count_shuffled_rows,
    get_sample_data_path,
)


def test_candidates_match_brute_force_comparison(spark, data_dir):
    birth_dates = {
        row["pidm"]: row["birth_date"] for row in read_records(data_dir, "persons")
    }
    by_birth_date = defaultdict(set)
    for row in read_records(data_dir, "person_names"):
        names = [
            (row[name] or "").strip(" ").lower() for name in ("first_name", "last_name")
        ]
        if not row["change_ind"] and all(names) and birth_dates.get(row["pidm"]):
            by_birth_date[birth_dates[row["pidm"]].date()].add((row["pidm"], *names))
    by_birth_date.pop(date(1901, 1, 1), None)

    distances = defaultdict(list)
    for birth_date, records in by_birth_date.items():
        for (a, first_a, last_a), (b, first_b, last_b) in combinations(
            sorted(records), 2
        ):
            if a != b and (first_a == first_b or last_a == last_b):
                distance = edit_distance(first_a, first_b) + edit_distance(
                    last_a, last_b
                )
                distances[a, b, birth_date].append(distance)
    expected = [
        (*pair, min(values)) for pair, values in distances.items() if min(values) <= 2
    ]
    assert expected
    assert to_multiset(
        queries.duplicate_person_candidates(spark, data_dir)
    ) == to_multiset(expected)


def test_shared_identifier_links_at_most_ten_people(make_sources):
    persons = [
        {"pidm": pidm, "udc_id": "ten" if pidm < 10 else "eleven"} for pidm in range(21)
    ]
    other_id_type_rows = [{"pidm": 21, "public_id": "ten"}]
    clusters_df = cluster_identities(
        make_sources(persons=persons, person_names=other_id_type_rows)
    )
    assert to_multiset(clusters_df) == to_multiset(
        (n, 0, 10) if n < 10 else (n, n, 1) for n in range(22)
    )


def test_model_matches_injected_duplicates_but_not_relatives(make_sources):
    rng, tables = random.Random(6), defaultdict(list)

    def random_word():
        return "".join(rng.choices(ascii_lowercase, k=7))

    def random_date():
        return datetime(1960, 1, 1) + timedelta(days=rng.randrange(15_000))

    def add_person(pidm, public_id, first, last, birth_date, street):
        name = {"public_id": str(public_id), "first_name": first, "last_name": last}
        tables["persons"].append({"pidm": pidm, "birth_date": birth_date})
        tables["person_names"].append({"pidm": pidm} | name)
        tables["addresses"].append(
            {"pidm": pidm, "street_line1": street, "zip": "00501"}
        )
        tables["contacts"].append(
            dict(pidm=pidm, kind="PHONE", phone_area="0", phone_number="0")
        )

    for pidm in range(200):
        first, last, birth_date, street = (
            random_word(),
            random_word(),
            random_date(),
            random_word(),
        )
        add_person(pidm, pidm, first, last, birth_date, street)
        add_person(2000 + pidm, 2000 + pidm, random_word(), last, random_date(), street)
        duplicate_id = rng.choice([pidm, 1000 + pidm])
        duplicate_last = rng.choice([last, last.upper(), last[1:], random_word()])
        add_person(
            1000 + pidm,
            duplicate_id,
            first,
            duplicate_last,
            birth_date,
            rng.choice([street, None]),
        )

    pairs = rank_duplicates(make_sources(**tables)).pairs.collect()
    predicted_matches = {
        (row.pidm_a, row.pidm_b) for row in pairs if row.match_probability >= 0.5
    }
    assert predicted_matches == {(pidm, 1000 + pidm) for pidm in range(200)}
    ranked_scores = [
        row.match_probability for row in sorted(pairs, key=lambda row: row.merge_rank)
    ]
    assert ranked_scores == sorted(ranked_scores, reverse=True)


def test_pairs_are_found_despite_relative_at_same_address_or_name_change(make_sources):
    known_dob = datetime(1990, 5, 5)
    placeholder_dob = datetime(1901, 1, 1)
    tables = defaultdict(list)
    for pidm, first, last_names, birth_date, street in [
        (1, "Pedro", ["Lopez"], datetime(1960, 1, 1), "1 Elm"),
        (2, "Maria", ["Lopez"], known_dob, "1 Elm"),
        (3, "Marie", ["Lopez"], placeholder_dob, "1 Elm"),
        (4, "Annabel", ["Stone", "Rivers"], known_dob, "2 Oak"),
        (5, "A.", ["Rivers"], known_dob, "3 Ash"),
        *((n, f"{n}", [f"{n}"], placeholder_dob, "unknown") for n in range(10, 30)),
    ]:
        tables["persons"].append({"pidm": pidm, "birth_date": birth_date})
        tables["addresses"].append(
            {"pidm": pidm, "street_line1": street, "zip": "00501"}
        )
        for last, change_ind in zip(last_names, [None, "N"]):
            name = {"first_name": first, "last_name": last, "change_ind": change_ind}
            tables["person_names"].append({"pidm": pidm} | name)
    pairs_df = compare_candidate_pairs(make_sources(**tables))
    assert to_multiset(
        pairs_df, "pidm_a", "pidm_b", "first_name", "last_name", "birth_date"
    ) == to_multiset(
        [
            (1, 2, "other", "equal", "other"),
            (1, 3, "other", "equal", "unknown"),
            (2, 3, "close", "equal", "unknown"),
            (4, 5, "initial", "equal", "equal"),
        ]
    )


def test_large_block_is_fully_compared_without_shuffling_pairs(spark, make_sources):
    pidms = range(400)
    sources = make_sources(
        persons=[{"pidm": n, "birth_date": datetime(1990, 5, 5)} for n in pidms],
        person_names=[
            {"pidm": n, "first_name": f"{n}", "last_name": "Lee"} for n in pidms
        ],
    )
    shuffled_before = count_shuffled_rows(spark)
    pairs = compare_candidate_pairs(sources).collect()
    assert 0 < count_shuffled_rows(spark) - shuffled_before < len(pairs) / 2
    assert to_multiset(row[:2] for row in pairs) == to_multiset(combinations(pidms, 2))


def test_comparisons_do_not_depend_on_profile_size_limit(make_sources):
    rng, tables = random.Random(3), defaultdict(list)
    spellings = [
        None,
        "A",
        "A.",
        ".A",
        "A....",
        "Abe",
        "Anna",
        "Anne",
        "Bo",
        "n" * 17,
        "n" * 19,
    ]
    for pidm in range(60):
        birth_date = rng.choice([None, datetime(1990, 5, 5), datetime(1991, 6, 6)])
        names = [rng.choices(spellings, k=2) for _ in range(rng.randrange(4))]
        phone, street = (
            rng.choice([None, "0", str(rng.randrange(9))]) for _ in range(2)
        )
        for record_pidm in [pidm, 100 + pidm][: rng.choice([1, 1, 2])]:
            key = {"pidm": record_pidm}
            tables["persons"].append(
                key | dict(birth_date=birth_date, udc_id=str(rng.randrange(70)))
            )
            tables["person_names"] += [
                key | dict(first_name=a, last_name=b) for a, b in names
            ]
            tables["contacts"].append(
                key | dict(kind="PHONE", phone_area="0", phone_number=phone)
            )
            tables["addresses"].append(key | dict(street_line1=street, zip="00501"))
    tables["persons"].append({"pidm": 1, "birth_date": datetime(1990, 5, 5)})
    sources = make_sources(**tables)
    baseline = to_multiset(compare_candidate_pairs(sources, most_carried=0))
    assert {row[2] for row in baseline} == {
        "equal",
        "close",
        "initial",
        "other",
        "unknown",
    }
    assert to_multiset(compare_candidate_pairs(sources, most_carried=9)) == baseline
    assert to_multiset(compare_candidate_pairs(sources)) == baseline


def test_every_candidate_is_scored_directly_or_via_exact_duplicates(spark, data_dir):
    pairs = queries.duplicate_person_match_model(spark, data_dir).collect()
    scored_pairs = {frozenset(row[:2]) for row in pairs}
    exact_matches = defaultdict(set)
    for row in pairs:
        if (row.first_name, row.last_name, row.birth_date) == ("equal",) * 3:
            exact_matches[row.pidm_b].add(row.pidm_a)
    for a, b, *_ in queries.duplicate_person_candidates(spark, data_dir).collect():
        assert scored_pairs & {
            frozenset((x, y))
            for x in {a, *exact_matches[a]}
            for y in {b, *exact_matches[b]}
        }


def test_model_meets_held_out_auc_threshold(spark):
    assert (
        rank_duplicates(
            Sources.from_folder(spark, get_sample_data_path("sf0.1"))
        ).held_out_area
        >= 0.95
    )


def test_model_scores_each_edge_case_pair_once(spark, odd_folder):
    pairs = queries.duplicate_person_match_model(spark, odd_folder).collect()
    assert len({(row.pidm_a, row.pidm_b) for row in pairs}) == len(pairs) > 0
    assert all(
        row.pidm_a < row.pidm_b and 0 <= row.match_probability <= 1 for row in pairs
    )


def test_feature_weight_can_be_constrained_to_non_negative(spark):
    rows = [("a", 0, True)] * 9 + [("b", 0, False)] * 2 + [("b", 1, False)] * 9
    train_df = make_df(spark, "kind string, shared int, label boolean", rows)
    score = fit_probability_model(
        train_df, ["kind", "shared"], "label", never_against=["shared"]
    )
    test_df = make_df(spark, "kind string, shared int", [("a", 0), ("a", 1), ("b", 1)])
    base_score, shared_score, other_kind_score = (
        value for (value,) in test_df.select(score).collect()
    )
    assert shared_score >= base_score > 0.5 > other_kind_score
