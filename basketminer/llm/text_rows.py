"""Running an array function over the texts of a DataFrame, slice by slice."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketminer.llm.text_arrays import Texts, text_slices

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with batches of bounded size, however long the texts are.

    By default a batch is 10,000 rows, which both the JVM and Python hold whole.
    A session that sets Spark's own limit of bytes keeps it; else it gets BATCH_BYTES.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF, None) is None:
        conf.set(BATCH_BYTES_CONF, BATCH_BYTES)
    return df.mapInArrow(run, schema)


def wider_schema(docs: DataFrame, kept: Sequence[str], new_columns: str) -> StructType:
    """The ``kept`` columns of ``docs`` followed by the new columns, given as names with types."""
    return StructType([*(docs.schema[c] for c in kept), *StructType.fromDDL(new_columns).fields])


def map_texts(docs: DataFrame, compute: Callable[[Texts], Sequence], new_columns: str, kept: Sequence[str],
              text_col: str = "text") -> DataFrame:
    """The ``kept`` columns of every row, with the new columns that ``compute`` returns for its text.

    ``new_columns`` names them with their types; ``compute`` gets the texts of
    consecutive rows (null as the empty text) and returns one array per new column.
    """
    schema = wider_schema(docs, kept, new_columns)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, texts in text_slices(batch.column(len(kept))):
                rows = [batch.column(k).slice(first, last - first) for k in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*rows, *map(pa.array, compute(texts))], names)

    return map_batches(docs.select(*kept, F.col(text_col).alias("_text")), run, schema)


def fold(id_col: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id's decimal text, modulo ``folds``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))
