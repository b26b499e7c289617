"""Shared steps of the text operators: reading texts in tasks, storing side tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import new_work_dir

# The six white-space characters that separate words; ``bytes.split()`` without an
# argument splits at exactly these.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
ROW_ID = "_row_id"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def utf8(text: str = "text") -> Column:
    """The text as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text")


def map_rows(df: DataFrame, rows: Callable[..., Iterator[tuple]], schema: str, batch: int = 4096) -> DataFrame:
    """Apply a generator to every row of ``df`` in Arrow batches.

    ``rows`` gets an iterator over the input rows as tuples for a whole partition, so it can
    keep state between rows, and yields output tuples in the order of ``schema``.
    """
    empty = df.sparkSession.createDataFrame([], schema)
    names = empty.columns
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in empty.schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def inputs():
            for b in batches:
                for at in range(0, b.num_rows, 512):
                    part = b.slice(at, 512)
                    yield from zip(*(c.to_pylist() for c in part.columns))

        out: list[tuple] = []
        size = 0
        for row in rows(inputs()):
            out.append(row)
            size += sum(len(v) for v in row if isinstance(v, bytes))
            if len(out) >= batch or size > 1 << 23:
                yield _batch(out, names, arrow_schema)
                out, size = [], 0
        if out:
            yield _batch(out, names, arrow_schema)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, so that later steps neither
    recompute it nor depend on the executors that made it. Texts take a quarter less room with
    zstd than with Spark's default."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_ids(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """Every row as the struct ``row``, with a unique ROW_ID that it has each time it is read; a
    doc_id may be missing or repeated. In the struct, columns of any name are safe.

    With ``in_files``, ``docs`` must be Parquet files just as they were read: their rows are
    known by file and place. Other rows are stored with a number first.
    """
    row = F.struct("*").alias("row")
    if in_files:
        place = docs.metadataColumn("_metadata")
        return docs.select(row, F.concat_ws(":", place["file_path"], place["row_index"]).alias(ROW_ID))
    return stored(docs.select(row, F.monotonically_increasing_id().alias(ROW_ID)), "numbered")


def type_of(df: DataFrame, column: Column) -> str:
    return df.select(column).schema[0].dataType.simpleString()


def without_rows(numbered: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of ``with_row_ids`` but those whose ids are in the only column of ``dropped``, as
    they were before they were numbered."""
    return numbered.join(dropped.toDF("dropped_id"), F.col(ROW_ID) == F.col("dropped_id"), "left_anti").select("row.*")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
