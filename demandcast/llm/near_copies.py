"""Near-duplicate documents by SimHash and multi-index hashing.

Two 64-bit fingerprints that differ in few bits agree almost everywhere in one of a few
segments. Every fingerprint is therefore filed under the value of each segment, and looked
up under all values within a small Hamming ball around its own; complete distances decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.components import connected_components
from demandcast.llm.fingerprints import shingle_hashes, simhash
from demandcast.llm.texts import ROW_ID, documents, map_rows, stored, type_of, utf8, with_row_ids, without_rows

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENTS = 3
FEW_SEGMENTS = 2


def segment_balls(max_distance: int, segments: int = SEGMENTS, bits: int = 64) -> list[tuple[int, int, list[int]]]:
    """Shift and width of each segment to search, with the bit patterns of its ball.

    Distance d = q * segments + r: if the first r + 1 segments all differ by more than q bits
    and the others by more than q - 1, the whole differs by more than d. So those radii miss
    nothing; a segment whose radius is below zero needs no search.
    """
    q, r = divmod(max_distance, segments)
    found, shift = [], 0
    for i in range(segments):
        width = bits // segments + (i < bits % segments)
        radius = q if i <= r else q - 1
        if radius >= 0:
            masks = [sum(1 << b for b in flipped) for k in range(radius + 1) for flipped in combinations(range(width), k)]
            found.append((shift, width, masks))
        shift += width
    return found


def best_segments(n_fingerprints: int, max_distance: int) -> int:
    """Fewer segments are wider: each fingerprint looks up more values, but finds fewer chance
    matches there, whose number grows with the table. The pairs found are the same."""

    def lookups_and_matches(segments: int) -> float:
        return sum(len(masks) * (1 + n_fingerprints / 2**width) for _, width, masks in segment_balls(max_distance, segments))

    return min(SEGMENTS, FEW_SEGMENTS, key=lookups_and_matches)


def near_pairs(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct values of a long column that differ in at most
    ``max_distance`` bits. A pair may come once for each segment that finds it."""
    value = F.col(fingerprints.columns[0])
    filed, looked_up = [], []
    for number, (shift, width, masks) in enumerate(segment_balls(max_distance, segments)):
        part = F.shiftrightunsigned(value, shift).bitwiseAND((1 << width) - 1)
        tag = F.lit(number << 40)
        filed.append(part.bitwiseOR(tag))
        looked_up += [part.bitwiseXOR(F.lit(mask)).bitwiseOR(tag) for mask in masks]
    table = fingerprints.select(value.alias("b"), F.explode(F.array(*filed)).alias("filed_key"))
    balls = fingerprints.select(value.alias("a"), F.explode(F.array(*looked_up)).alias("ball_key"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return balls.join(table, (F.col("ball_key") == F.col("filed_key")) & (F.col("a") < F.col("b")) & near).select("a", "b")


def group_near_copies(docs: DataFrame, row_id: Column, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint of every row, known by a unique ``row_id``, and the first row of its
    component: that with the smallest doc_id, null last."""

    def rows(inputs) -> Iterator[tuple]:
        for row, doc_id, text in inputs:
            value = simhash(shingle_hashes(text, shingle_words))
            yield row, doc_id, value - (1 << 64) if value >> 63 else value, f"{value:016x}"

    texts = docs.select(row_id.alias("row_id"), "doc_id", utf8())
    prints = stored(map_rows(texts, rows, f"row_id {type_of(docs, row_id)}, doc_id long, bits long, fingerprint string"), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("row_id"))
    nodes = stored(prints.groupBy("bits").agg(F.min(order).alias("smallest")), "nodes")
    roots = connected_components(near_pairs(nodes.select("bits"), max_distance, best_segments(nodes.count(), max_distance)))
    rooted = nodes.join(roots, nodes["bits"] == roots["node"], "left").select(
        "bits", "smallest", F.coalesce("root", "bits").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("smallest").alias("first"))
    components = rooted.select("bits", "root").join(named, "root").select("bits", "first")
    return prints.join(components, "bits")


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint and component of every row; a component is named by its smallest doc_id.

    A text without words (or null) has fingerprint zero and is linked like any other. Rows
    with equal fingerprints are one node of the graph, however many they are. A null doc_id
    never names a component that has another one. An empty table gives an empty result.
    """
    groups = group_near_copies(docs, F.monotonically_increasing_id(), shingle_words, max_distance)
    return groups.select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """One row of every component, with all its columns: that with the smallest doc_id, null last.
    Null and blank texts are near copies of each other. An empty table stays empty. Set
    ``in_files`` if ``docs`` are Parquet files just as they were read, which saves a copy of them."""
    rows = with_row_ids(docs, in_files)
    texts = rows.select(ROW_ID, "row.doc_id", "row.text")
    return without_rows(rows, group_near_copies(texts, F.col(ROW_ID)).where("row_id != first.row_id").select("row_id"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_copy_groups(documents(spark, tables_dir))
