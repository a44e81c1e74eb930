"""The corpus operators over a folder of Parquet tables, with production settings.

Each job takes a session and the folder that holds ``documents``, ``pages``
and ``labels``, and reads those tables whole.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import (credentials, exact_copies, katz, line_labels, packing, quality_classifier, simhash, site_pages,
                           source_mix, token_files, vector_search)
from churnwise.llm.text import read_table
from churnwise.session import checkpoint_dir, materialize


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with the co-trained classifier and say which stay."""
    docs = read_table(spark, folder, "documents")
    return quality_classifier.score_documents(docs, quality_classifier.train(docs, read_table(spark, folder, "labels")))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by counts and by its share of content lines."""
    docs = read_table(spark, folder, "documents")
    return line_labels.judge_documents(docs, line_labels.train_lines(docs, read_table(spark, folder, "labels")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose fingerprints differ in three bits or fewer."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=3)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    return site_pages.extract_main_text(read_table(spark, folder, "pages"))


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets and linked credential parts in every document."""
    return credentials.find_credentials(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = read_table(spark, folder, "documents")
    sized = materialize(docs.select("doc_id", "source", source_mix.word_count().alias("size")))
    mixed = source_mix.mix_sources(sized, F.array("source"), F.col("size"), F.col("doc_id"))
    return mixed.select("doc.doc_id", "size", F.col("source_size")[0].alias("source_size"), F.col("target")[0].alias("target"),
                        (F.col("copies") * F.col("size")).alias("taken"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of nine tenths of them, dealt by id."""
    dealt = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return katz.score_texts(read_table(spark, folder, "documents"), F.coalesce(dealt, F.lit(False)))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Name the document that stays for every text: the one of largest id."""
    return exact_copies.copy_groups(read_table(spark, folder, "documents"), largest=True)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; one row per piece,
    with a checksum in place of its ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return with_checksums(pieces)


def with_checksums(rows: DataFrame) -> DataFrame:
    """Replace ``token_ids`` by ``ids_crc32``, the CRC-32 of the ids as
    little-endian unsigned 32-bit integers."""
    names = [c for c in rows.columns if c != "token_ids"]
    kept = rows.select(*names, "token_ids")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            flat, ends = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], names=[*names, "ids_crc32"])

    return kept.mapInArrow(run, ", ".join(f"{c} long" for c in [*names, "ids_crc32"]))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token-id files to a new folder in the shared
    checkpoint folder, read them back and return each document's checksum."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files/{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"))
    return with_checksums(token_files.read_token_files(spark, path))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    return vector_search.nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
