"""Shard a corpus in document order, so that locations can be compared as single integers.

A *position* is `shard_id * 2**32 + offset`. Offsets within a shard are measured in words or bytes,
depending on the operator, and each document is followed by one unused offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from rosterfeed.llm.arrays import (
    bounded_slices,
    columns,
    merge_spans,
    serialize_table,
    deserialize_table,
)
from rosterfeed.llm.runtime import required_group_count, ship_library, stage

SHARD_BYTES = 4 << 20
OFFSET_BITS = 32

# Target input size per task. Tasks grow beyond it once Spark's bucket limit is reached.
BYTES_PER_TASK = 8 << 20
DOCUMENTS_PER_TASK = 20_000
MAX_TASKS = 100_000
# Each task gets a disjoint range of the shard ids that fit in a position.
SHARD_IDS_PER_TASK = (1 << (63 - OFFSET_BITS)) // MAX_TASKS


@dataclass(frozen=True)
class ShardedCorpus:
    """A corpus with one row per `shard`, holding document `texts` and other columns in `rows`.

    Shards are bucketed, so `cogroup_by_shard` only shuffles the other side of the cogroup.
    """

    shards: DataFrame
    total_bytes: int

    @classmethod
    def lay_out(
        cls,
        docs: DataFrame,
        id_column: str,
        text_column: str,
        shard_bytes: int,
        *,
        compressed: bool = False,
    ) -> ShardedCorpus:
        """Sort documents by id (nulls last) and text hash, then group them into shards.

        Documents are never split across shards. If `compressed` is set, texts stay compressed
        until a Python task reads them.
        """
        ship_library(docs.sparkSession)
        text = F.col(text_column).cast("binary")
        size_aggs = F.count("*"), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))
        num_docs, total_bytes = docs.agg(*size_aggs).first()
        tasks_by_size = required_group_count(
            total_bytes, max(BYTES_PER_TASK, shard_bytes)
        )
        num_tasks = min(
            max(tasks_by_size, required_group_count(num_docs, DOCUMENTS_PER_TASK)),
            MAX_TASKS,
        )

        sort_keys = [F.asc_nulls_last(id_column), F.xxhash64(text_column)]
        sorted_df = docs.repartitionByRange(num_tasks, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        rows_df = sorted_df.select(
            text.alias("text"), F.struct("*").dropFields(text_column).alias("row")
        )
        texts_type = "binary" if compressed else "array<binary>"
        schema = StructType.fromDDL(f"number long, texts {texts_type}")
        schema.add("rows", ArrayType(rows_df.schema["row"].dataType))
        shards_df = rows_df.mapInArrow(
            lambda batches: _build_shards(batches, shard_bytes, compressed), schema
        )
        shard_id = F.spark_partition_id().cast("long") * SHARD_IDS_PER_TASK + F.col(
            "number"
        )
        shards_df = shards_df.select(shard_id.alias("shard"), "texts", "rows")
        return cls(stage(shards_df, bucket_by=(num_tasks, "shard")), total_bytes)

    @property
    def texts(self) -> DataFrame:
        return self.shards.select("shard", "texts")

    def rewrite(
        self,
        spans_df: DataFrame,
        length_fn: Callable[[bytes], int],
        transform_fn: Callable[[bytes | None, int, list[tuple[int, int]]], tuple],
        result_ddl: str,
    ) -> DataFrame:
        """Return each document's non-text columns, adding or replacing those in `result_ddl`.

        `spans_df` has `position` and `length` columns. `length_fn` returns a text's length in
        offset units. `transform_fn` takes a text, its length and its merged spans, and returns a
        tuple matching `result_ddl`.
        """
        result_schema = StructType.fromDDL(result_ddl)
        arrow_type = to_arrow_type(result_schema)

        def rewrite_shard(shard: pa.Table, shard_spans: pa.Table) -> pa.Table:
            texts = _read_nullable_texts(shard)
            sizes = [length_fn(text or b"") for text in texts]
            doc_bounds = base_position(shard) + np.cumsum(
                [0, *(size + 1 for size in sizes)]
            )
            positions, lengths = columns(shard_spans, "position", "length")
            starts, ends = merge_spans(positions, positions + lengths)
            spans_by_doc = np.split(
                np.column_stack([starts, ends]), np.searchsorted(starts, doc_bounds[1:])
            )
            results = [
                transform_fn(
                    text, size, list(map(tuple, (doc_spans - doc_start).tolist()))
                )
                for text, size, doc_start, doc_spans in zip(
                    texts, sizes, doc_bounds, spans_by_doc
                )
            ]
            rows = pc.list_flatten(shard["rows"])
            return pa.table({"row": rows, "result": pa.array(results, arrow_type)})

        schema = StructType().add(
            "row", self.shards.schema["rows"].dataType.elementType
        )
        spans_df = spans_df.select(position_to_shard("position"), "position", "length")
        rewritten_df = cogroup_by_shard(
            self.shards, spans_df, rewrite_shard, schema.add("result", result_schema)
        )
        row = F.col("row")
        for name in result_schema.names:
            row = row.withField(name, F.col("result")[name])
        return rewritten_df.select(row.alias("row")).select("row.*")


def position_to_shard(position_column: str) -> Column:
    return F.shiftright(position_column, OFFSET_BITS).alias("shard")


def cogroup_by_shard(
    shards_df: DataFrame,
    rows_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup on `shard` and apply `func` to each shard's single row and its matching rows."""
    cogrouped = shards_df.groupBy("shard").cogroup(rows_df.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, shard_rows: func(shard, shard_rows), schema
    )


def base_position(shard: pa.Table) -> int:
    return shard["shard"][0].as_py() << OFFSET_BITS


def read_shard_texts(shard: pa.Table) -> list[bytes]:
    return [text or b"" for text in _read_nullable_texts(shard)]


def _read_nullable_texts(shard: pa.Table) -> list[bytes | None]:
    texts = shard["texts"][0]
    is_compressed = isinstance(texts, pa.BinaryScalar)
    return (
        deserialize_table(texts)["text"] if is_compressed else texts.values
    ).to_pylist()


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int, compressed: bool
) -> Iterator[pa.RecordBatch]:
    shard_counter = count()
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for shard_slice in bounded_slices(sizes, shard_bytes):
            if (local_id := next(shard_counter)) == SHARD_IDS_PER_TASK:
                raise ValueError(
                    "one task has more shards than it can number; raise shard_bytes"
                )
            list_offsets = [0, shard_slice.stop - shard_slice.start]
            if compressed:
                texts = [
                    serialize_table(pa.table({"text": batch["text"][shard_slice]}))
                ]
            else:
                texts = pa.ListArray.from_arrays(
                    list_offsets, batch["text"][shard_slice]
                )
            yield pa.record_batch(
                {
                    "number": [local_id],
                    "texts": texts,
                    "rows": pa.ListArray.from_arrays(
                        list_offsets, batch["row"][shard_slice]
                    ),
                }
            )
