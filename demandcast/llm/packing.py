"""Packing documents into training sequences of balanced attention cost.

The cost of a document grows linearly with its tokens for most of a model's layers and with
their square for attention. Documents are dealt from the longest to the shortest, each to the
sequence that is cheapest so far and has room left; one that doesn't fit is cut there and
goes on in the next cheapest. So sequences end up full, and cost about the same.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.texts import documents, map_rows, tokenizer_file, utf8
from demandcast.llm.tokens import shared_encoder

CAPACITY = 2048
END_OF_DOCUMENT = 1
# A token's linear cost is that of attending to this many tokens.
LINEAR_COST = 4096
# Documents are packed together with those read along with them, up to this many tokens.
TOKENS_AT_ONCE = 1 << 22


def deal(lengths: list[int], capacity: int = CAPACITY, linear_cost: float = LINEAR_COST) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) of documents of the given lengths.

    All sequences are full: those over a whole number of capacities are the powers of two
    that add up to the remaining tokens, which need no padding.
    """
    rest = sum(lengths) % capacity
    rooms = [capacity] * (sum(lengths) // capacity) + [1 << b for b in range(rest.bit_length()) if rest >> b & 1][::-1]
    filled = [0] * len(rooms)
    # Cheapest first, and of equally cheap ones the largest.
    cheapest = [(0.0, sequence) for sequence in range(len(rooms))]
    for doc in sorted(range(len(lengths)), key=lambda d: (-lengths[d], d)):
        start = 0
        while start < lengths[doc]:
            cost, sequence = cheapest[0]
            offset = filled[sequence]
            length = min(lengths[doc] - start, rooms[sequence] - offset)
            yield doc, start, length, sequence, offset
            start += length
            filled[sequence] += length
            if filled[sequence] == rooms[sequence]:
                heapq.heappop(cheapest)
            else:
                heapq.heapreplace(cheapest, (cost + length * (linear_cost + length), sequence))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document, with its place in its document and in its sequence.

    ``with_ids`` adds the piece's token ids as little-endian unsigned 32-bit integers. Null
    and empty texts consist of the end id. Every row is packed, also those that repeat a
    doc_id or have none. An empty table gives an empty result. Documents are packed within
    the partition they are read in; nothing is shuffled.
    """

    def packed(held: list[tuple[int, bytes]], first: int) -> Iterator[tuple]:
        for doc, start, length, sequence, offset in deal([len(ids) // 4 for _, ids in held], capacity):
            doc_id, ids = held[doc]
            piece = ids[4 * start : 4 * (start + length)]
            row = (doc_id, start, length, zlib.crc32(piece), len(ids) // 4, first + sequence, offset)
            yield (*row, piece) if with_ids else row

    def rows(inputs) -> Iterator[tuple]:
        encoder = shared_encoder(tokenizer)
        end = end_id.to_bytes(4, "little")
        first = TaskContext.get().partitionId() << 32
        held, size = [], 0
        for (doc_id, _), ids in encoder.encode_rows(inputs):
            held.append((doc_id, ids + end))
            size += len(ids) // 4 + 1
            if size >= TOKENS_AT_ONCE:
                yield from packed(held, first)
                first += size // capacity + 32
                held, size = [], 0
        yield from packed(held, first)

    schema = (
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
        + ", ids binary" * with_ids
    )
    return map_rows(docs.select("doc_id", utf8()), rows, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_documents(documents(spark, tables_dir), tokenizer_file())
