"""Token-id files: a corpus tokenized once, stored as Parquet list columns.

Documents lie in ascending id order over files that each hold a range of
ids, so a reader of some documents opens few files, and page indexes let it
skip most pages of those. Ids are dictionary- or delta-encoded integers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.tokens import encoder

FILE_SCHEMA = "doc_id long, slice int, slice_start long, n_tokens long, token_ids array<int>"

#: Text that is tokenized at once and goes to the writer as one batch; a longer document goes alone.
GROUP_BYTES = 8 << 20


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_column: str = "doc_id",
                      text_column: str = "text", encoding: str = "dictionary", row_group_mb: int = 32,
                      page_rows: int = 2000) -> None:
    """Tokenize ``docs`` and write them to the new folder ``path``.

    A row holds a document's id, its number of ids, the ids before it in its
    slice (the range of documents that one task wrote) and the ids, ``end_id``
    last. Null texts count as empty; documents without an id come first; rows
    that share an id are all kept. ``encoding`` is ``dictionary`` or
    ``delta``; smaller row groups and pages make selective reads cheaper and
    files larger. An empty table gives an empty set of files.
    """
    if encoding not in ("dictionary", "delta"):
        raise ValueError(f"unknown encoding {encoding!r}")

    def tokenized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        slice_id, before = TaskContext.get().partitionId(), 0
        for rows in batches:
            ends = np.cumsum(pc.binary_length(rows.column(1)).fill_null(0).to_numpy(), dtype="i8")
            at = 0
            while at < len(ends):
                after = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + GROUP_BYTES, "right")))
                texts = rows.column(1).slice(at, after - at).cast(pa.string())
                ids, starts = encoder(tokenizer).ids_of_all(texts, end_id)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).slice(at, after - at), pa.array(np.full(len(texts), slice_id, "i4")),
                    pa.array(starts[:-1] + before), pa.array(np.diff(starts)),
                    pa.ListArray.from_arrays(pa.array(starts.astype("i4")), pa.array(ids.view("i4"))),
                ], names=["doc_id", "slice", "slice_start", "n_tokens", "token_ids"])
                before, at = before + int(starts[-1]), after

    (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(tokenized, FILE_SCHEMA)
     .write.option("parquet.enable.dictionary", str(encoding == "dictionary").lower())
     .option("parquet.writer.version", "PARQUET_2_0" if encoding == "delta" else "PARQUET_1_0")
     .option("parquet.block.size", row_group_mb << 20)
     .option("parquet.page.row.count.limit", page_rows)
     .option("compression", "zstd")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the ids of all documents before
    them; reads only the columns that the caller goes on to use."""
    stored = spark.read.schema(FILE_SCHEMA).parquet(path)
    slices = stored.groupBy("slice").agg(F.sum("n_tokens").alias("ids"))
    # One row for each task that wrote, no more than there are files: small enough to broadcast.
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("slice", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("slice_offset"))
    return stored.join(F.broadcast(slices), "slice").select(
        "doc_id", (F.col("slice_offset") + F.col("slice_start")).alias("start"), "n_tokens", "token_ids")
