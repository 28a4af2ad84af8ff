"""Small helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink import session

#: Work on texts goes through memory in slices of about this many bytes.
SLICE_BYTES = 4 << 20


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame that is read several times to the shared checkpoint folder, and read it from there."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(session.checkpoint_root(df.sparkSession) + "/ledgerlink/rdd")
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``materialize``, as a Parquet table: smaller, and read only in the columns that are used.

    A new plan also knows nothing of the old one's filters, which Spark 4.1 can't carry through a union of
    checkpointed frames.
    """
    path = session.run_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_only(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text) of a table, whatever else it holds; a null text becomes the empty text."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def give_back() -> None:
    """Return memory that was freed to the system. Python workers outlive their task, and keep it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a batch of texts into ranges that end after about ``limit`` bytes."""
    sizes, begin, held = pc.binary_length(texts).to_pylist(), 0, 0
    for i, size in enumerate(sizes, 1):
        held += size or 0
        if held >= limit or i == len(sizes):
            yield begin, i
            begin, held = i, 0


def map_texts(docs: DataFrame, schema: str,
              work: Callable[[list[int | None], list[bytes]], dict[str, pa.Array | list]]) -> DataFrame:
    """Apply ``work`` to slices of (doc_id, text as UTF-8 bytes) rows; it returns the columns of ``schema``.

    Slices end after about ``SLICE_BYTES`` of text, so a worker's memory does
    not depend on how many long texts an Arrow batch happens to hold.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())
            for a, b in slices(texts):
                yield pa.RecordBatch.from_pydict(work(ids[a:b], texts[a:b].to_pylist()), schema=target)
            del batch, texts
            give_back()

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    target = to_arrow_schema(_parse_datatype_string(schema))
    return docs.select("doc_id", "text").mapInArrow(run, schema)
