"""Token files: raw ids in shards, with constant-time access by document.

A set of token files is a folder with, for each shard, ``N.ids`` (the ids of its documents one
after the other, as little-endian unsigned integers of 2 or 4 bytes) and ``N.index``, and one
``manifest.json``, written last. Shards hold consecutive ranges of doc_id. A shard's index is
a minimal perfect hash from doc_id to record, with a stored fingerprint per key, and the
records' offsets into the payload.
"""

from __future__ import annotations

import io
import json
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.perfect_hash import PerfectHash, mix
from demandcast.llm.texts import documents, map_rows, tokenizer_file, utf8
from demandcast.llm.tokens import shared_encoder
from demandcast.session import new_work_dir

END_OF_DOCUMENT = 2
_FINGERPRINT_SEED = 977
_READ_BYTES = 1 << 22


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, _FINGERPRINT_SEED) >> np.uint64(32)).astype(np.uint32)


def build_index(keys: list[int | None], lengths: list[int]) -> dict[str, np.ndarray]:
    """Index of records in key order, those without a key first. Records of one key are
    neighbours; the index leads to the first and says how many there are."""
    nameless = sum(k is None for k in keys)
    found, first, copies = np.unique(np.array(keys[nameless:], np.int64), return_index=True, return_counts=True)
    function = PerfectHash.build(found)
    slots = function(found)
    index = {"words": function.words, "levels": function.levels, "offsets": np.cumsum([0, *lengths]), "nameless": np.array(nameless)}
    for name, values, kind in (("first", first + nameless, "<u4"), ("copies", copies, "<u4"), ("fingerprints", _fingerprints(found), "<u4")):
        index[name] = np.zeros(len(found), kind)
        index[name][slots] = values
    return index


def find_records(index: dict[str, np.ndarray], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First record and number of records of each key; none for keys that aren't there."""
    if not len(index["first"]):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    slots = PerfectHash(index["words"], index["levels"])(keys)
    known = (slots >= 0) & (index["fingerprints"][slots] == _fingerprints(keys))
    return index["first"][slots].astype(np.int64), np.where(known, index["copies"][slots], 0)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode all documents in ascending doc_id order and write them with their end ids.

    Null and empty texts consist of the end id. Rows that repeat a doc_id are all stored, and
    found together; rows without one come first. A task that runs twice writes the same files
    again under names of its own, and moves them into place when they are complete.
    """
    width = 2 if max(len(shared_encoder(tokenizer).opens), end_id + 1) <= 1 << 16 else 4
    files, folder = _open(path)
    files.create_dir(folder)

    def rows(inputs) -> Iterator[tuple]:
        files, folder = _open(path)
        task = TaskContext.get()
        shard = task.partitionId()
        part = f"{folder}/{shard}.{task.taskAttemptId()}"
        end = end_id.to_bytes(4, "little")
        keys, lengths = [], []
        with files.open_output_stream(f"{part}.ids") as out:
            for (doc_id, _), ids in shared_encoder(tokenizer).encode_rows(inputs):
                ids += end
                keys.append(doc_id)
                lengths.append(len(ids) // 4)
                out.write(np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes())
        if not keys:
            files.delete_file(f"{part}.ids")
            return
        held = io.BytesIO()
        np.savez(held, **build_index(keys, lengths))
        with files.open_output_stream(f"{part}.index") as out:
            out.write(held.getvalue())
        for kind in ("ids", "index"):
            files.move(f"{part}.{kind}", f"{folder}/{shard}.{kind}")
        yield shard, keys[0], keys[-1], len(keys), sum(lengths)

    ordered = docs.select("doc_id", utf8()).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = map_rows(ordered, rows, "shard int, first long, last long, n_docs long, n_ids long").collect()
    start, listed = 0, []
    for s in sorted(shards):
        listed.append(s.asDict() | {"start": start})
        start += s.n_ids
    with files.open_output_stream(f"{folder}/manifest.json") as out:
        out.write(json.dumps({"id_bytes": width, "end_id": end_id, "n_ids": start, "shards": listed}).encode())


class TokenFiles:
    """Reads documents from a set of token files."""

    def __init__(self, path: str):
        self.files, self.folder = _open(path)
        with self.files.open_input_stream(f"{self.folder}/manifest.json") as f:
            manifest = json.loads(f.read())
        self.shards, self.width = manifest["shards"], manifest["id_bytes"]
        self.lasts = [s["last"] for s in self.shards]

    def shard_of(self, key: int | None) -> int | None:
        """Place in the manifest of the shard that holds a key if any does."""
        if key is None:
            return 0 if self.shards else None
        named = [i for i, last in enumerate(self.lasts) if last is not None][:1]
        at = bisect_right(self.lasts, key - 1, lo=named[0]) if named else len(self.lasts)
        return at if at < len(self.shards) else None

    def read(self, at: int, keys: list[int | None]) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Key, number of ids before it in the whole set, and ids, of each record with one of the keys."""
        shard = self.shards[at]
        with self.files.open_input_stream(f"{self.folder}/{shard['shard']}.index") as f:
            index = dict(np.load(io.BytesIO(f.read())))
        named = np.array([k for k in keys if k is not None], np.int64)
        records = [(r, None) for r in range(int(index["nameless"]))] if None in keys else []
        for key, first, copies in zip(named.tolist(), *(x.tolist() for x in find_records(index, named))):
            records += [(r, key) for r in range(first, first + copies)]
        records.sort(key=lambda r: r[0])
        offsets = index["offsets"].tolist()
        with self.files.open_input_file(f"{self.folder}/{shard['shard']}.ids") as f:
            held, held_at = b"", 0
            for record, key in records:
                a, b = offsets[record] * self.width, offsets[record + 1] * self.width
                if b > held_at + len(held):
                    held, held_at = f.read_at(max(b - a, _READ_BYTES), a), a
                yield key, shard["start"] + offsets[record], np.frombuffer(held, f"<u{self.width}", offsets[record + 1] - offsets[record], a - held_at)


def read_token_files(keys: DataFrame, path: str, with_ids: bool = False) -> DataFrame:
    """The stored documents with the doc_ids in ``keys``: place, length and checksum of their
    ids, and on request the ids as little-endian unsigned 32-bit integers."""
    reader = TokenFiles(path)
    lasts = F.array(*[F.lit(x).cast("long") for x in reader.lasts])
    # Keys of a shard go to one task, in order, so that its index and payload are read once.
    shard = F.size(F.filter(lasts, lambda x: x.isNull() | (x < F.col("doc_id"))))

    def rows(inputs) -> Iterator[tuple]:
        reader, held, at = TokenFiles(path), [], None
        for key, place in [*inputs, (None, -1)]:
            if place != at and held:
                for doc_id, start, ids in reader.read(at, held):
                    data = ids.astype("<u4").tobytes()
                    yield (doc_id, start, len(ids), zlib.crc32(data), *([data] if with_ids else []))
                held = []
            at = place
            if place >= 0:
                held.append(key)

    wanted = keys.select("doc_id").distinct().withColumn("place", F.when(F.col("doc_id").isNull(), 0).otherwise(shard))
    wanted = wanted.where(F.col("place") < len(reader.shards)).repartition("place").sortWithinPartitions("place", "doc_id")
    return map_rows(wanted, rows, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files in the work folder, and list them as read back."""
    docs = documents(spark, tables_dir)
    path = new_work_dir(spark, "token-files")
    write_token_files(docs, path, tokenizer_file())
    return read_token_files(docs, path)
