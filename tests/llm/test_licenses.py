"""Tests for license scanning. The documents and custom notices are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rosterfeed.llm.license_notices import STANDARD_NOTICES, Notice
from rosterfeed.llm.licenses import required_band_count, scan_licenses
from tests.llm.samples import DOCUMENTS_SCHEMA, make_documents_df, generate_text
from tests.support import to_multiset, get_final_plan, make_df


def test_standard_notices_match_only_their_own_license_at_any_offset(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 3 * n)}\n# {text.upper().replace(' ', ' * ')} {generate_text(rng, n % 3)}"
        for n, (_, text) in enumerate(STANDARD_NOTICES)
    ]
    matches_df = scan_licenses(make_documents_df(spark, texts))
    expected = [
        (n, name, 1.0, text, 3 * n) for n, (name, text) in enumerate(STANDARD_NOTICES)
    ]
    assert to_multiset(matches_df) == to_multiset(expected)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop",
        get_final_plan(matches_df),
    )


def test_containment_matches_exact_shingle_comparison(spark):
    def build_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    rng, texts, expected = random.Random(1), [], []
    notices = [
        Notice(f"own-{num_words}", generate_text(rng, num_words))
        for num_words in (9, 30, 70)
    ]
    for doc_id in range(90):
        name, text = rng.choice(notices)
        words = text.split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(
            " ".join(
                [generate_text(rng, rng.randrange(200)), *words, generate_text(rng, 20)]
            )
        )
        notice_shingles = build_shingles(text.split())
        if (
            containment := len(notice_shingles & build_shingles(words))
            / len(notice_shingles)
        ) >= 0.8:
            expected.append((doc_id, name, containment))
    matches_df = scan_licenses(make_documents_df(spark, texts), notices)
    assert to_multiset(matches_df, "doc_id", "license", "containment") == to_multiset(
        expected
    )
    assert any(containment < 1 for *_, containment in expected) and len(expected) < len(
        texts
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(random.Random(2), 200_000)} All rights reserved"
    mit_notice = "Released under the MIT License."
    rows = [(1, None), (2, ""), (3, "all rights"), (3, "reserved"), (4, long_text)]
    rows += [
        (None, mit_notice),
        (5, f"{mit_notice} {mit_notice} CC BY 4.0"),
        (5, f"{mit_notice} {mit_notice} CC BY 4.0"),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"license": F.lit(1), "words": F.lit(1)}
    )
    assert to_multiset(
        scan_licenses(docs_df), "doc_id", "license", "word"
    ) == to_multiset(
        [
            (4, "LicenseRef-All-Rights-Reserved", 200_000),
            (None, "MIT", 1),
            (5, "MIT", 1),
            (5, "CC-BY-4.0", 10),
        ]
    )


def test_band_count_is_minimal_for_worst_case_window(spark):
    (num_bands,) = (
        spark.range(1)
        .select(required_band_count(F.lit(10), F.lit(8), F.lit(16), 2, 0.001))
        .first()
    )
    miss_probability = 1 - (8 / 34) ** 2
    assert miss_probability**num_bands <= 0.001 < miss_probability ** (num_bands - 1)


@pytest.mark.parametrize(
    "notices", [[], [Notice("blank", " .")], [Notice("vast", "a " * 600_000)]]
)
def test_rejects_invalid_notices(spark, notices):
    with pytest.raises(ValueError):
        scan_licenses(make_documents_df(spark, []), notices)
