"""Tests for the quality classifier. All texts are synthetic; low-quality ones are deliberately corrupted."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterfeed.llm import queries
from rosterfeed.llm.quality import FtrlParams, score_quality, train_classifier
from tests.llm.samples import DOCUMENTS_SCHEMA, make_documents_df, generate_text
from tests.support import to_multiset, make_df, get_sample_data_path

LABELS_SCHEMA = "doc_id long, quality int"


def text_of(number):
    text = generate_text(random.Random(number), 40)
    return [text.upper().replace(" ", "!! "), f"{text.split()[0]} " * 40, text, text][
        number % 4
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 > 1)) for n in range(80)] + [
        (None, 1),
        (2, None),
        (3, 1),
        (999, 0),
    ]
    return train_classifier(
        make_documents_df(spark, map(text_of, range(80))),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def test_updates_match_published_ftrl_rule():
    ftrl = FtrlParams(alpha=0.5, beta=1.0, l1=0.2, l2=0.3, epochs=3)
    examples = [
        ([0, 1], [1.0, 0.5], 1.0),
        ([1, 2], [0.5, 0.01], 0.0),
        ([0], [2.0], 1.0),
    ]
    z, n = [0.0] * 3, [0.0] * 3

    def compute_weight(i):
        thresholded = max(abs(z[i]) - 0.2, 0)
        return -math.copysign(thresholded, z[i]) / ((1.0 + math.sqrt(n[i])) / 0.5 + 0.3)

    for indices, values, label in examples * 3:
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * x for i, x in zip(indices, values)))
            )
            - label
        )
        for i, x in zip(indices, values):
            sigma = (math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])) / 0.5
            z[i], n[i] = (
                z[i] + error * x - sigma * compute_weight(i),
                n[i] + (error * x) ** 2,
            )

    table = pa.table([*zip(*examples), [0, 1, 2]], ["slots", "values", "label", "draw"])
    state = ftrl.learn(table, 3)
    weights = ftrl.leader(np.array(state["linear"]), np.array(state["curvature"]))
    assert weights == pytest.approx([compute_weight(i) for i in range(3)])
    assert weights[2] == 0


def test_classifies_unseen_low_and_high_quality_texts(spark, model):
    scored_df = score_quality(
        make_documents_df(spark, map(text_of, range(100, 140))), model
    )
    assert to_multiset(scored_df, "doc_id", "predicted") == to_multiset(
        (n, int(n % 4 > 1)) for n in range(40)
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    junk_with_clean_prefix = " ".join([text_of(2)] * 50 + [text_of(0)] * 5_000)
    texts = [None, "", " \n", text_of(6), text_of(6), junk_with_clean_prefix]
    docs_df = make_df(
        spark, "doc_id long, text string, score string", [(None, t, "x") for t in texts]
    )
    scored_df = score_quality(docs_df, model)
    assert scored_df.columns == ["doc_id", "text", "score", "predicted"]
    null_score, empty_score, blank_score, clean_score, duplicate_score, junk_score = (
        row.score for row in scored_df.collect()
    )
    assert 0 < null_score == empty_score == blank_score < 1
    assert junk_score < 0.3 < clean_score == duplicate_score


def test_model_without_training_examples_scores_one_half(spark):
    empty_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    empty_model = train_classifier(empty_df, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
    assert score_quality(empty_df, empty_model).isEmpty()
    assert to_multiset(
        score_quality(make_documents_df(spark, ["a"]), empty_model)
    ) == to_multiset([(0, "a", 0.5, 1)])


def test_held_out_labels_are_predicted_and_excluded_from_training(spark):
    data_dir = get_sample_data_path("sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    assert (
        min(
            recall
            for _, recall in held_out_df.groupBy("quality")
            .agg(F.avg(is_correct))
            .collect()
        )
        > 0.97
    )
    assert (
        queries.read_training_labels(spark, data_dir)
        .filter("crc32(string(doc_id)) % 5 = 0")
        .isEmpty()
    )
