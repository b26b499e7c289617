"""Removal of passages that occur more than once, by sorting suffixes.

A byte goes if any string of LENGTH bytes that covers it also starts somewhere else. Not every
suffix has to be sorted to find these: of all blocks of half that length inside a string, the
one with the smallest hash is its anchor, and equal strings have their anchors at the same
place. So only suffixes at anchors are sorted, and of these only the ones whose block occurs
again. Tasks sort them into front-coded runs, exchange the runs, and merge them. In the merged
order, suffixes that share a long prefix are neighbours; they are compared to the left as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.suffix_runs import LoserTree, common_prefix, decode_run, front_code
from demandcast.llm.texts import documents, map_rows, stored, utf8

LENGTH = 400
RUN_BYTES = 1 << 25
# Texts are searched for anchors in overlapping parts of this size.
PART = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS.get(base, ())) < n:
        out = np.full(max(n, 1 << 16), np.uint64(base))
        out[0] = 1
        _POWERS[base] = np.multiply.accumulate(out)
    return _POWERS[base][:n]


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours: of the rest of one block and the start of the next."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.uint64(2**64 - 1))
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def anchors(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes: their places, how far before them the first
    string they stand for starts, and their blocks' hashes."""
    found = []
    for part in range(0, max(len(text) - length + 1, 0), PART):
        data = np.frombuffer(text, np.uint8)[part : part + PART + length - 1].astype(np.uint64) + np.uint64(1)
        n, block = len(data), length // 2
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(data * _powers(_BASE, n), out=sums[1:])
        hashes = (sums[block:] - sums[:-block]) * _powers(pow(_BASE, -1, 1 << 64), n - block + 1)
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        ranked = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64)
        place = (_window_minimum(ranked, length - block + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        at = place[first]
        found.append((at + part, at - first, hashes[at].view(np.int64)))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    return tuple(np.concatenate(c) for c in zip(*found))


def reaches(group: list[tuple[bytes, bytes, int]], shared: list[int], length: int = LENGTH) -> list[tuple[int, int]]:
    """How far to the left and right of each anchor its text is repeated, (0, 0) if not for
    ``length`` bytes.

    ``group`` holds suffixes in order, the text before each in reverse, and how often both
    occur; ``shared`` the prefix lengths shared with the one before. Suffixes that share a
    prefix are an interval; in each interval the texts before them are sorted to find those
    that share most. Intervals are then split where the shared prefix is shortest.
    """
    left, right = [0] * len(group), [0] * len(group)
    open_ = [(0, len(group))]
    while open_:
        a, b = open_.pop()
        if b - a == 1:
            suffix, before, times = group[a]
            if times > 1 and len(suffix) + len(before) >= length:
                left[a], right[a] = max(left[a], len(before)), len(suffix)
            continue
        forward = min(shared[a + 1 : b])
        order = sorted(range(a, b), key=lambda i: group[i][1])
        near = [common_prefix(group[i][1], group[j][1]) for i, j in zip(order, order[1:])]
        for i, back in zip(order, map(max, [0, *near], [*near, 0])):
            back = len(group[i][1]) if group[i][2] > 1 else back
            if back + forward >= length:
                left[i], right[i] = max(left[i], back), max(right[i], forward)
        cuts = [a, *(i for i in range(a + 1, b) if shared[i] == forward), b]
        open_ += zip(cuts, cuts[1:])
    return list(zip(left, right))


_KEYS = ["k1", "k2"]
_RUN = "bucket int, shared binary, lengths binary, rests binary, before binary, before_lengths binary, times binary, refs binary"


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key that holds for rows that repeat a doc_id, or have none, too."""
    keys = F.coalesce("doc_id", F.lit(-1)).alias("k1"), F.xxhash64("doc_id", "text").alias("k2")
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).select("doc_id", *keys, utf8())


def _sorted_runs(inputs, length: int, buckets: int) -> Iterator[tuple]:
    """Front-coded runs for each bucket; equal strings are stored once with all their places."""
    held: dict[int, dict[tuple[bytes, bytes], list[tuple[int, int, int]]]] = {}
    size = 0

    def runs():
        for bucket, strings in held.items():
            ordered = sorted(strings)
            places = [strings[s] for s in ordered]
            before = [b for _, b in ordered]
            yield (
                bucket, *front_code([s for s, _ in ordered]), b"".join(before), np.array([len(b) for b in before], "<u2").tobytes(),
                np.array([len(p) for p in places], "<u4").tobytes(), np.array([x for p in places for x in p], "<i8").tobytes(),
            )

    for _, k1, k2, found, text in inputs:
        for place in found:
            at, back, code = place["at"], place["back"], place["code"]
            key = text[at : at + length], text[at - back : at][::-1]
            held.setdefault(code % buckets, {}).setdefault(key, []).append((k1, k2, at))
            size += len(key[0]) + len(key[1]) + 300
        if size > RUN_BYTES * 2:
            yield from runs()
            held.clear()
            size = 0
    yield from runs()


def _merge(table: pa.Table, length: int) -> Iterator[tuple[int, int, int, int]]:
    """Repeated stretches (keys, start, end) from all runs of a bucket."""
    runs = table.to_pylist()
    extra = []
    for r in runs:
        ends = np.cumsum(np.frombuffer(r["before_lengths"], "<u2"), dtype=np.int64).tolist()
        times = np.frombuffer(r["times"], "<u4").astype(np.int64)
        last = np.cumsum(times).tolist()
        refs = np.frombuffer(r["refs"], "<i8").reshape(-1, 3)
        extra.append(zip([r["before"][a:b] for a, b in zip([0, *ends], ends)], [refs[a:b] for a, b in zip([0, *last], last)]))
    group, shared, refs = [], [], []

    def resolved():
        if len(group) > 1 or (group and group[0][2] > 1):
            for (left, right), places in zip(reaches(group, shared, length), refs):
                if right:
                    yield from ((k1, k2, at - left, at + right) for k1, k2, at in places.tolist())

    for suffix, n, run in LoserTree([decode_run(r["shared"], r["lengths"], r["rests"]) for r in runs]):
        before, places = next(extra[run])
        if n < length // 2:
            yield from resolved()
            group, shared, refs = [], [], []
        group.append((suffix, before, len(places)))
        shared.append(n)
        refs.append(places)
    yield from resolved()


def repeated_stretches(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``k1``, ``k2``, and ``stretches``: starts and ends, in bytes, of what is repeated elsewhere."""

    def find(inputs) -> Iterator[tuple]:
        for k1, k2, text in inputs:
            for at, back, code in zip(*(x.tolist() for x in anchors(text, length))):
                yield k1, k2, at, back, code

    long_enough = texts.where(F.length("text") >= length).select(*_KEYS, "text")
    all_anchors = stored(map_rows(long_enough, find, "k1 long, k2 long, at long, back int, code long", batch=1 << 15), "anchors")
    again = all_anchors.groupBy("code").count().where("count > 1").select("code")
    places = all_anchors.join(again, "code").groupBy(*_KEYS).agg(F.collect_set(F.struct("at", "back", "code")).alias("found"))
    # All columns are read here so that the caller's join finds the texts already dealt out.
    with_text = texts.join(places.hint("shuffle_hash"), _KEYS).select("doc_id", *_KEYS, "found", "text")

    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = map_rows(with_text, lambda rows: _sorted_runs(rows, length, buckets), _RUN, batch=64)

    def merge(table: pa.Table) -> pa.Table:
        found = np.array(list(_merge(table, length)), np.int64).reshape(-1, 4)
        return pa.table({name: found[:, i] for i, name in enumerate(["k1", "k2", "start", "stop"])})

    stretches = runs.groupBy("bucket").applyInArrow(merge, "k1 long, k2 long, start long, stop long")
    return stretches.groupBy(*_KEYS).agg(F.collect_set(F.struct("start", "stop")).alias("stretches"))


def cut(text: bytes, stretches: list[dict] | None) -> tuple[bytes, int]:
    """The text without the given stretches, and how many separate ones these are."""
    kept, at, spans = [], 0, 0
    last = -1
    for start, stop in sorted((s["start"], s["stop"]) for s in stretches or ()):
        spans += start > last
        kept.append(text[at:start] if start > at else b"")
        at, last = max(at, stop), max(last, stop)
    return b"".join([*kept, text[at:]]), spans


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """Every document without the passages of ``length`` bytes or more that occur elsewhere.

    All places of a passage go, the first too. Lengths are in bytes of UTF-8, so a cut may fall
    inside a character; ``with_text`` adds the remaining bytes. Null texts are empty. Rows
    that repeat are copies of each other. Texts shorter than ``length`` stay whole.
    """
    texts = _keyed(docs)

    def rows(inputs) -> Iterator[tuple]:
        for doc_id, text, stretches in inputs:
            kept, spans = cut(text, stretches)
            row = doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()
            yield (*row, kept) if with_text else row

    joined = texts.join(repeated_stretches(texts, length).hint("shuffle_hash"), _KEYS, "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return map_rows(joined.select("doc_id", "text", "stretches"), rows, schema)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return remove_repeats(documents(spark, tables_dir))
