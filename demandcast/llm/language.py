"""Language identification by compression.

A text compresses best with a dictionary of its own language. Every language gets a
zstandard dictionary of raw sample text; a text is compressed with each of them, block by
block, and the language with the smallest total wins. When the runner-up is nearly as small,
the verdict is marked as not accepted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.texts import documents, map_rows, utf8

# The sample that dictionaries are made of: so many documents per language, and so much of each.
SAMPLE_DOCUMENTS = 48
SAMPLE_CHARACTERS = 8192
DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 1 << 13
LEVEL = 6
MIN_MARGIN = 0.01
UNKNOWN = "und"

# Only letters speak for a language: A-Z in lower case, other ASCII characters as spaces.
_LETTERS_ONLY = bytes(b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 0x20 for b in range(256))


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw dictionaries by language from a bounded sample of ``doc_id``, ``text`` and ``lang``.

    Of longer documents the middle is taken, as front matter says little about the language.
    """
    usable = labelled.where((F.length("text") > 0) & F.col("lang").isNotNull())
    start = F.greatest(F.lit(0), F.floor((F.length("text") - SAMPLE_CHARACTERS) / 2)).cast("int") + 1
    excerpt = F.substring("text", start, SAMPLE_CHARACTERS).cast("binary").alias("text")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCUMENTS)
    ids = [r.doc_id for r in chosen.collect()]
    texts = defaultdict(list)
    for r in usable.where(F.col("doc_id").isin(ids)).select("doc_id", "lang", excerpt).collect():
        texts[r.lang].append((r.doc_id, bytes(r.text)))
    return {lang: b" ".join(w for _, t in sorted(found) for w in t.translate(_LETTERS_ONLY).split())[-DICTIONARY_BYTES:] for lang, found in sorted(texts.items())}


def compressors(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    made = {}
    for lang, sample in dictionaries.items():
        raw = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=LEVEL)
        made[lang] = zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, level=LEVEL)
    return made


def classify(text: bytes, by_language: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    """Language, how likely it is against the others (0 to 1), and whether the margin is wide enough."""
    if not by_language or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
        return UNKNOWN, 0.0, False
    text = b" ".join(text.translate(_LETTERS_ONLY).split())
    blocks = [text[at : at + BLOCK_BYTES] for at in range(0, len(text), BLOCK_BYTES)]
    sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in by_language.items()}
    lang = min(sizes, key=sizes.get)
    best = sizes.pop(lang)
    second = min(sizes.values(), default=2 * best)
    return lang, 1 / (1 + sum(math.exp(min(0, best - s) / 4) for s in sizes.values())), second - best >= MIN_MARGIN * second


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``lang_pred``, ``score`` and ``accepted`` for every row of ``docs``.

    Null texts and texts without a letter are ``und``, as is everything if nothing labelled is
    given. Only the text decides; rows that repeat get equal results.
    """
    dictionaries = learn_dictionaries(labelled)

    def rows(inputs) -> Iterator[tuple]:
        by_language = compressors(dictionaries)
        for doc_id, text in inputs:
            yield doc_id, *classify(text, by_language)

    return map_rows(docs.select("doc_id", utf8()), rows, "doc_id long, lang_pred string, score double, accepted boolean")


def is_held_out(folds: int, fold: int = 1) -> Column:
    """Whether a document is kept for testing, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for all documents, learned from two thirds of them."""
    docs = documents(spark, tables_dir)
    found = identify_languages(docs, docs.where(~is_held_out(3)))
    return found.select("doc_id", is_held_out(3).alias("held_out"), "lang_pred", "score", "accepted")
