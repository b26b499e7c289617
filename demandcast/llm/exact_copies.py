"""Exact de-duplication by chunk recipes.

Texts are compared without their white space. Each is cut into chunks where its content says
so, and every chunk is known by a digest. The digests are verified on the corpus: no two
different chunks may share one. A text is then its recipe, the ordered list of its chunk
identifiers, and equal texts are those with equal recipes. Chunk bytes move once, to be
verified; after that only recipes do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.texts import ROW_ID, WHITE_SPACE, documents, map_rows, stored, type_of, utf8, with_row_ids, without_rows

MEAN_CHUNK_BITS = 11
MIN_CHUNK, MAX_CHUNK = 512, 16384
DIGEST_BYTES = 16
_MIX = np.uint64(0x9E3779B97F4A7C15)


def cut_points(text: bytes) -> list[int]:
    """Ends of the chunks: after any eight bytes whose hash has enough leading zeros, chunks
    of less than MIN_CHUNK and more than MAX_CHUNK bytes apart."""
    n = len(text)
    if n <= MIN_CHUNK:
        return [n] if n else []
    eights = np.ndarray(n - 7, "<u8", text, 0, (1,))
    marks = (np.flatnonzero(((eights * _MIX) >> np.uint64(64 - MEAN_CHUNK_BITS)) == 0) + 8).tolist()
    ends, last = [], 0
    for mark in [*marks, n]:
        while mark - last > MAX_CHUNK:
            last += MAX_CHUNK
            ends.append(last)
        if mark - last >= MIN_CHUNK or (mark == n and mark > last):
            ends.append(mark)
            last = mark
    return ends


def chunks(text: bytes) -> list[bytes]:
    ends = cut_points(text)
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _identifier(chunk: bytes, size: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=size).digest()


def verified_digest_size(docs: DataFrame, size: int = DIGEST_BYTES) -> int:
    """The digest length, doubled until no two different chunks of the corpus share a digest."""

    def rows(inputs, size) -> Iterator[tuple]:
        for (text,) in inputs:
            for chunk in chunks(text.translate(None, WHITE_SPACE)):
                yield _identifier(chunk, size), chunk

    while True:
        bodies = map_rows(docs.select(utf8()), lambda r, size=size: rows(r, size), "digest binary, chunk binary")
        shared = bodies.distinct().groupBy("digest").count().where("count > 1")
        if shared.isEmpty():
            return size
        if size >= 64:
            raise ValueError("different chunks share a 64-byte digest")
        size *= 2


def group_copies(docs: DataFrame, row_id: Column, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """For every row, known by a unique ``row_id``: the row kept of those with the same text
    (``first``, with its doc_id), how many there are, and the digest of the text."""
    size = verified_digest_size(docs, digest_bytes)

    def rows(inputs) -> Iterator[tuple]:
        for row, doc_id, length, text in inputs:
            packed = text.translate(None, WHITE_SPACE)
            recipe = b"".join([_identifier(c, size) for c in chunks(packed)])
            yield row, doc_id, length, recipe, hashlib.sha256(packed).hexdigest()

    length = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("length")
    recipes = stored(
        map_rows(
            docs.select(row_id.alias("row_id"), "doc_id", length, utf8()),
            rows,
            f"row_id {type_of(docs, row_id)}, doc_id long, length long, recipe binary, text_sha256 string",
        ),
        "recipes",
    )
    groups = recipes.groupBy("recipe").agg(
        F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("length"), F.col("doc_id"), F.col("row_id"))).alias("first")
    )
    return recipes.join(groups, "recipe")


def find_copies(docs: DataFrame, digest_bytes: int = DIGEST_BYTES) -> DataFrame:
    """For every row: the document kept of those with the same text, how many there are, and
    the digest of the text without white space.

    The longest original stays, then the one with the smallest id (null first). Null texts are
    empty, and all empty texts are equal. Rows that repeat a doc_id count one by one and share
    its verdict. An empty table gives an empty result.
    """
    keep = F.col("first.doc_id")
    return group_copies(docs, F.monotonically_increasing_id(), digest_bytes).select(
        "doc_id", keep.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """One row of each text, with all its columns, also if several have the doc_id that is kept.
    Of the null and empty texts one row stays. An empty table stays empty. Set ``in_files`` if
    ``docs`` are Parquet files just as they were read, which saves a copy of them."""
    rows = with_row_ids(docs, in_files)
    texts = rows.select(ROW_ID, "row.doc_id", "row.text")
    return without_rows(rows, group_copies(texts, F.col(ROW_ID)).where("row_id != first.row_id").select("row_id"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_copies(documents(spark, tables_dir))
