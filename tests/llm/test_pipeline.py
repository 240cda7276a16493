"""Tests for the corpus pipeline and built-in queries. Texts are synthetic, some deliberately corrupted."""

import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterfeed.llm import queries, sql
from tests.llm.samples import DOCUMENTS_SCHEMA, generate_text
from tests.support import to_multiset, make_df, get_sample_data_path

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
QUERIES = [
    corpus_pipeline.run,
    queries.quality_scores,
    queries.warc_round_trip,
    queries.substring_dedup,
    queries.simhash_groups,
    queries.packed_pieces,
    queries.suffix_dedup,
    queries.declared_licenses,
    queries.benchmark_contamination,
    queries.nearest_neighbours,
    queries.language_predictions,
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(4)
    clean_docs = {n: generate_text(rng, 60) for n in range(40)}
    junk_docs = {n: generate_text(rng, 60).replace(" ", "$$$ ") for n in range(40, 60)}
    benchmark_item = generate_text(rng, 25)
    unique_text = generate_text(rng, 60)
    passage = " ".join(clean_docs[1].split()[5:35])
    edge_cases = {
        60: clean_docs[0].replace(" ", "\n"),
        61: f"{passage} {unique_text}",
        62: passage,
        63: f"{generate_text(rng, 40)} {benchmark_item}",
        64: None,
        65: "",
        None: generate_text(rng, 3_000),
    }
    labels = [(n, int(n in clean_docs)) for n in range(60)]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    items_df = make_df(spark, "item_id long, text string", [(1, benchmark_item)])
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    conflicting_cols = (
        "score",
        "predicted",
        "row",
        "document",
        "n_removed",
        "contaminated",
        "length",
    )
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*(clean_docs | junk_docs | edge_cases).items(), (2, clean_docs[2])],
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    docs_df = docs_df.withColumns({name: F.lit("own") for name in conflicting_cols})

    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [junk_docs, [2, 60, 65], [62], [63]], strict=True
    ):
        filtered_df = stage(spark, docs_df, str(tmp_path)).checkpoint()
        assert filtered_df.dtypes == docs_df.dtypes
        assert to_multiset(docs_df, "doc_id") - to_multiset(
            filtered_df, "doc_id"
        ) == to_multiset(zip(dropped_ids))
        docs_df = filtered_df
    assert set(to_multiset(docs_df, *conflicting_cols)) == {
        ("own",) * len(conflicting_cols)
    }
    expected_docs = clean_docs | {61: unique_text, 64: None, None: edge_cases[None]}
    assert to_multiset(docs_df, "doc_id", "text", "n_chars") == to_multiset(
        (doc_id, text, text and len(text)) for doc_id, text in expected_docs.items()
    )
    pieces_df = pack_stage(spark, docs_df, str(tmp_path))
    assert to_multiset(pieces_df.filter("start = 0"), "doc_id") == to_multiset(
        zip(expected_docs)
    )


def test_empty_tables_return_empty_results(spark, tmp_path):
    for name in TABLES:
        table_df = queries.read_table(spark, get_sample_data_path("sf0.001"), name)
        table_df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
        assert list(results) == [[]] * len(QUERIES)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, sql.DEDUPLICATED_WORDS),
        (queries.suffix_dedup, sql.DEDUPLICATED_BYTES),
    ],
    ids=["words", "bytes"],
)
def test_query_matches_reference_sql_after_shuffle_output_loss(
    spark, tmp_path, query, statement
):
    sample = pq.read_table(
        f"{get_sample_data_path('sf0.001')}/documents.parquet"
    ).select(["doc_id", "text"])
    edge_cases = pa.table(
        {"doc_id": [-1, -2, -3], "text": [None, "", "\t a \r\n\x0b b\n"]}
    )
    pq.write_table(
        pa.concat_tables([sample, edge_cases]), tmp_path / "documents.parquet"
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/documents.parquet").create_view(
            "documents"
        )
        expected = to_multiset(connection.sql(statement).fetchall())
    result_df = query(spark, str(tmp_path))
    assert to_multiset(result_df) == expected
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(result_df) == expected
