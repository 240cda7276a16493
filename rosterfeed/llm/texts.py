"""Apply a Python function to whole texts in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rosterfeed.llm.arrays import bounded_slices
from rosterfeed.llm.runtime import ship_library

BLOCK_BYTES = 1 << 20


def to_utf8_bytes(text_column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))


def annotate_texts(
    docs: DataFrame,
    text_column: str,
    annotate_batch: Callable[[list[bytes]], Sequence[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns declared in `schema_ddl`, overwriting existing columns of the same name.

    `annotate_batch` receives about a megabyte of whole UTF-8 texts and returns one tuple per text.
    """
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def annotate_udf(texts: pa.Array) -> pa.Array:
        blocks = bounded_slices(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
        chunks = [
            pa.array(annotate_batch(texts[block].to_pylist()), arrow_type)
            for block in blocks
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    result = annotate_udf(to_utf8_bytes(text_column))
    return docs.withColumns({name: result[name] for name in schema.names})
