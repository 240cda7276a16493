"""Rank likely duplicate person records using positive-unlabelled (PU) learning.

The records are unlabelled, so pairs that share a public or sign-on id serve as positive examples.
The model is trained on name, birth date, phone and address comparisons. The ids are excluded from
the features, so it also finds pairs with similar match patterns but no shared id.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterfeed.operators.learning import area_under_roc, fit_probability_model
from rosterfeed.plans.identity.candidates import (
    CONTACT_FIELDS,
    COMPARISON_FIELDS,
    PAIR_KEY,
    compare_candidate_pairs,
)
from rosterfeed.sources.catalog import Sources
from rosterfeed.sources.scratch import materialize

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 4


@dataclass(frozen=True)
class MatchResult:
    """Ranked pairs and the ROC AUC on the holdout set."""

    pairs: DataFrame
    held_out_area: float | None


def rank_duplicates(sources: Sources) -> MatchResult:
    """Score and rank every candidate pair; `merge_rank` 1 is the most likely match.

    Only some true duplicates share an id, so scores are divided by the mean score of the labelled
    positives (Elkan and Noto, "Learning Classifiers from Only Positive and Unlabeled Data").
    """
    personal_fields = [name for name in COMPARISON_FIELDS if name not in CONTACT_FIELDS]
    # Most pairs blocked on a phone or address are non-matches. Constrain these features so the
    # model cannot learn to penalise a shared contact when two records otherwise match.
    contact_features = {
        f"shares_{field}": (F.col(field) == "shared").cast("int")
        for field in CONTACT_FIELDS
    }
    derived_columns = contact_features | {
        "held_out": F.pmod(F.xxhash64("pidm_a"), F.lit(HOLDOUT_MODULUS)) == 0,
        "identity": F.concat_ws("/", *personal_fields),
    }
    pairs = materialize(compare_candidate_pairs(sources).withColumns(derived_columns))
    is_training = ~F.col("held_out")
    training_pairs = pairs.filter(is_training)
    features = [*personal_fields, "identity", *contact_features]
    score = fit_probability_model(
        training_pairs, features, "shares_id", never_against=list(contact_features)
    )
    scored_pairs = pairs.withColumn("score", score)
    auc = area_under_roc(scored_pairs.filter("held_out"), "score", "shares_id")
    log.info("area under the ROC curve on held-out pairs: %s", auc)

    # Safe to collect: there is one score per feature combination, so a few hundred at most.
    positive_counts = dict(
        scored_pairs.groupBy("score")
        .agg(F.count_if(is_training & F.col("shares_id")))
        .collect()
    )
    distinct_scores = sorted(positive_counts, reverse=True)
    mean_positive_score = (
        fmean(distinct_scores, [positive_counts[s] for s in distinct_scores])
        if any(positive_counts.values())
        else 1.0
    )
    ranking_columns = [
        F.least(F.col("score") / mean_positive_score, F.lit(1.0)).alias(
            "match_probability"
        ),
        F.array_position(
            F.lit(distinct_scores).cast("array<double>"), F.col("score")
        ).alias("merge_rank"),
    ]
    return MatchResult(
        scored_pairs.select(
            *PAIR_KEY, *ranking_columns, "shares_id", "held_out", *COMPARISON_FIELDS
        ),
        auc,
    )
