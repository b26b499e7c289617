"""Which tokens of two tokenizers stand for the same text.

A text is encoded by a byte-level and by a piece tokenizer. Tokens whose bytes overlap belong
together, and so do all that are linked by such overlaps. To label these groups, every token
points to the token that reaches farthest to the right of those that overlap it. Replacing
pointers by the pointers of their targets doubles their reach, until every token points to the
last token of its group, where both tokenizers end a token at the same byte.

Groups never reach over a space that follows a visible character, as both tokenizers start a
token there. So most texts are put together from the groups of their words, which are found once.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.texts import documents, map_rows, stored, tokenizer_file, utf8

CACHED_WORDS = 200_000
# Next to other white space a space may belong to the token before it.
OPEN_ENDED = re.compile(r"(?:\A|\s) |\s\Z")
TEXTS_AT_ONCE = 256
# Pairs of ids whose document counts are sent to every task.
MAX_BROADCAST_PAIRS = 500_000


def group_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the tokens of both tokenizers, given by where they end in the same bytes: the last
    token of their group, as an index into ``b_ends``."""
    n = len(b_ends)
    above_b = np.searchsorted(a_ends, b_ends)  # the token of A that holds the last byte of a token of B
    farthest = np.where(a_ends[above_b] > b_ends, above_b + n, np.arange(n))
    points_to = np.concatenate([farthest, np.searchsorted(b_ends, a_ends)])
    while not np.array_equal(further := points_to[points_to], points_to):
        points_to = further
    return points_to[n:], points_to[:n]


class Aligner:
    """Aligns texts, each with a space before it."""

    def __init__(self, byte_tokenizer: str, piece_tokenizer: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.byte_level = Tokenizer.from_file(byte_tokenizer)
        self.byte_level.encode_special_tokens = True  # their strings in a text are ordinary text
        # The byte-level alphabet shows printable bytes as themselves and the others, in order, from U+0100 on.
        shown = sorted(ByteLevel.alphabet(), key=ord)
        plain = {ord(c): c for c in shown if ord(c) < 256}
        others = (c for c in shown if ord(c) >= 256)
        byte_of = {plain.get(b) or next(others): b for b in range(256)}
        self.a_bytes = {i: bytes(byte_of[c] for c in t) for t, i in self.byte_level.get_vocab(with_added_tokens=False).items() if set(t) <= byte_of.keys()}
        self.pieces = p = SentencePieceProcessor(model_file=piece_tokenizer)
        self.b_bytes = [
            bytes([int(p.id_to_piece(i)[3:-1], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace("▁", " ").encode()
            for i in range(p.get_piece_size())
        ]
        self.words: dict[str, tuple | None] = {}

    def align_whole(self, texts: list[str]) -> list[tuple | None]:
        """For each text: tokens of A and of B, groups, the groups as text, and its linked pairs
        of ids (A id in the upper 32 bits) with how many links each has. None if the tokens
        don't spell the text."""
        tokens = []
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1)):
            a, data = self.byte_level.encode(" " + text, add_special_tokens=False).ids, f" {text}".encode()
            spelled = b"".join(map(self.a_bytes.__getitem__, a)) == data == b"".join(map(self.b_bytes.__getitem__, b))
            tokens.append((a, b) if spelled else None)
        found = [t for t in tokens if t]
        a_ends = np.cumsum([len(self.a_bytes[i]) for a, _ in found for i in a])
        b_ends = np.cumsum([len(self.b_bytes[i]) for _, b in found for i in b])
        if not found:
            return tokens
        a_last, b_last = (ends.tolist() for ends in group_ends(a_ends, b_ends))
        out, at_a, at_b = [], 0, 0
        for t in tokens:
            if t:
                a, b = t
                out.append(_describe(a, b, a_last[at_a : at_a + len(a)], b_last[at_b : at_b + len(b)]))
                at_a, at_b = at_a + len(a), at_b + len(b)
            else:
                out.append(None)
        return out

    def align_words(self, words: list[str]) -> list[tuple | None]:
        """As ``align_whole`` for words that don't end in white space, encoded as one text."""
        text = " ".join(words)
        a, b = self.byte_level.encode(" " + text, add_special_tokens=False).ids, self.pieces.encode(text)
        a_ends, b_ends = np.cumsum([len(self.a_bytes[i]) for i in a]), np.cumsum([len(self.b_bytes[i]) for i in b])
        spelled = f" {text}".encode() == b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b))
        if not spelled:
            # Only words that a tokenizer spells otherwise lack tokens; halving the list finds them.
            half = len(words) // 2
            return self.align_words(words[:half]) + self.align_words(words[half:]) if half else [None]
        a_last, b_last = (ends.tolist() for ends in group_ends(a_ends, b_ends))
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        to_a, to_b = (np.searchsorted(ends, word_ends, "right").tolist() for ends in (a_ends, b_ends))
        return [
            _describe(a[i:j], b[k:m], a_last[i:j], b_last[k:m]) for i, j, k, m in zip([0, *to_a], to_a, [0, *to_b], to_b)
        ]

    def align(self, texts: list[str]) -> list[tuple | None]:
        """As ``align_whole``, for non-empty texts, with the groups of known words looked up."""
        if len(self.words) > CACHED_WORDS:
            self.words = {}
        split: list[list[str]] = []
        for text in texts:
            split.append([] if OPEN_ENDED.search(text) else text.split(" "))
        fresh = list(dict.fromkeys(w for words in split for w in words if w not in self.words))
        new: dict[str, tuple | None] = {}
        for at in range(0, len(fresh), 4096):
            new.update(zip(part := fresh[at : at + 4096], self.align_words(part)))
        out = []
        for text, words in zip(texts, split):
            parts = [self.words[w] if w in self.words else new[w] for w in words]
            if not parts or None in parts:
                out += self.align_whole([text])
            elif len(parts) == 1:
                out.append(parts[0])
            else:
                a, b, groups, texts_, pairs, links = zip(*parts)
                out.append((sum(a), sum(b), sum(groups), b";".join(texts_), b"".join(pairs), b"".join(links)))
        self.words.update((w, found) for w, found in new.items() if len(w) <= 64)
        return out


def _describe(a: list[int], b: list[int], a_last: list[int], b_last: list[int]) -> tuple:
    groups, pairs, links = [], [], []
    at_a = at_b = 0
    while at_a < len(a):
        to_a, to_b, last = at_a + 1, at_b + 1, a_last[at_a]
        while to_a < len(a) and a_last[to_a] == last:
            to_a += 1
        while to_b < len(b) and b_last[to_b] == last:
            to_b += 1
        if to_a - at_a == to_b - at_b == 1:
            x, y = a[at_a], b[at_b]
            groups.append(f"{x}|{y}")
            pairs.append(x << 32 | y)
            links.append(1)
        else:
            of_a, of_b = a[at_a:to_a], b[at_b:to_b]
            groups.append(f"{','.join(map(str, of_a))}|{','.join(map(str, of_b))}")
            if len(of_a) * len(of_b) <= 64:
                pairs += [x << 32 | y for x in of_a for y in of_b]
                links += [1] * (len(of_a) * len(of_b))
            else:
                # Pairs of ids are counted here, so a long group of a few ids stays small.
                counted = [(x << 32 | y, n * m) for x, n in Counter(of_a).items() for y, m in Counter(of_b).items()]
                pairs += [pair for pair, _ in counted]
                links += [n for _, n in counted]
        at_a, at_b = to_a, to_b
    return len(a), len(b), len(groups), ";".join(groups).encode(), array("q", pairs).tobytes(), array("q", links).tobytes()


@lru_cache(maxsize=1)
def shared_aligner(byte_tokenizer: str, piece_tokenizer: str) -> Aligner:
    """The aligner of this worker process; the words it knows serve the tasks that follow."""
    return Aligner(byte_tokenizer, piece_tokenizer)


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str) -> DataFrame:
    """One row per document, with a unique ``id``: its counts, the digest of its groups, and its
    distinct linked pairs of ids (``pairs``, the A id in the upper 32 bits) with how many links
    each has in it (``links``)."""
    nothing = np.zeros(0, np.int64)

    def rows(inputs) -> Iterator[tuple]:
        aligner = shared_aligner(byte_tokenizer, piece_tokenizer)
        while group := list(islice(inputs, TEXTS_AT_ONCE)):
            texts = [r[-1].decode("utf-8", "replace") for r in group]
            found = iter(aligner.align([t for t in texts if t]))
            for (row, doc_id, _), text in zip(group, texts):
                aligned = next(found) if text else None
                if aligned is None:
                    yield row, doc_id, 0, 0, 0, 0, "", nothing, nothing
                    continue
                n_a, n_b, n_groups, groups, pairs, links = aligned
                pairs, links = np.frombuffer(pairs, "<i8"), np.frombuffer(links, "<i8")
                order = np.argsort(pairs)
                distinct, starts = np.unique(pairs[order], return_index=True)
                each = np.add.reduceat(links[order], starts)
                yield row, doc_id, n_a, n_b, n_groups, int(each.sum()), hashlib.sha256(groups).hexdigest(), distinct, each

    return map_rows(
        docs.select(F.monotonically_increasing_id().alias("id"), "doc_id", utf8()),
        rows,
        "id long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<long>",
        batch=512,
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, in how many documents it is linked (``n_docs``), and whether no other pair with
    the same A id is in more (``best``)."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n_docs")), "pair-counts")
    a_id = F.shiftright("pair", 32)
    most = counts.groupBy(a_id.alias("a_id")).agg(F.max("n_docs").alias("most"))  # no longer than the vocabulary
    return counts.join(F.broadcast(most), a_id == F.col("a_id")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def align_tokens(
    docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, max_broadcast: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Alignment of every document, weighed by how common its pairs of ids are in all documents.

    A text that is null or empty, or that one of the tokenizers doesn't spell exactly, has no
    tokens. Texts of any length are encoded whole. Repeated rows each get a row and count as
    documents of their own. An empty table gives an empty result.
    """
    aligned = stored(align_texts(docs, byte_tokenizer, piece_tokenizer), "aligned")
    counts = stored(pair_counts(aligned), "weighed-pairs")
    n_pairs, n_rows = counts.agg(F.count(F.lit(1)), F.sum("n_docs")).first()
    # Pairs in more than ``limit`` documents can't be more than ``max_broadcast``. They are looked
    # up in place; the rest are joined by a shuffle, in which no pair has more rows than that.
    limit = 0 if n_pairs <= max_broadcast else n_rows // max(max_broadcast, 1)
    links = aligned.select("id", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("links").alias("n"))))
    common = F.broadcast(counts.where(F.col("n_docs") > limit))
    weighed = links.join(common, "pair", "left" if limit else "inner")
    if limit:
        rare = weighed.where("n_docs is null").select("pair", "id", "n").join(counts.where(F.col("n_docs") <= limit), "pair")
        weighed = weighed.where("n_docs is not null").union(rare)
    sums = weighed.groupBy(F.col("id").alias("of_id")).agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("n_docs")).alias("count_sum")
    )
    zero = F.lit(0).cast("long")
    return aligned.join(sums, F.col("id") == F.col("of_id"), "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return align_tokens(documents(spark, tables_dir), *[os.path.join(tokenizer_dir, n) if tokenizer_dir else tokenizer_file(n) for n in names])
