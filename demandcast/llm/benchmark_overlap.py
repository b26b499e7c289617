"""Benchmark passages in training documents, and their removal.

The benchmark's texts are cut into windows of ten words. The distinct windows, keyed by their
hash, are sent to every task, where each window of a document is looked up. A found window is
compared word by word before it counts. The documents' texts are read once and never shuffled;
only the windows found, and one small row per document, are.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.texts import documents, stored

WINDOW_WORDS = 10
# What separates words once A-Z are lower case: all of ASCII but digits and small letters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Windows sent to every task; a larger benchmark is joined by a shuffle on the hashes.
MAX_BROADCAST_WINDOWS = 1_000_000
# Keys over which documents without any window found are spread in that join.
MARKS = 1024


def words_of(text: str = "text") -> Column:
    """The normalised words of a text; none for null."""
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> tuple[DataFrame, DataFrame]:
    """The distinct windows (``key``, ``length``, ``window``, ``items_id``) and the sets of
    items that they name (``items_id``, ``items``).

    An item of fewer words than a window, but not none, is one window. Items that share an id
    are one item; an item without an id has windows but is never listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words_of().alias("words"))
    length = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = (
        items.where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda at: F.slice("words", at, length))).alias("window"))
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .withColumn("items_id", F.sha2(F.to_json("items"), 256))
    )
    windows = stored(windows, "benchmark-windows")
    keyed = windows.select(F.xxhash64("window").alias("key"), F.size("window").alias("length"), "window", "items_id")
    return keyed, windows.select("items_id", "items").distinct()


def found_windows(
    docs: DataFrame, windows: DataFrame, keep: list[Column] = (), max_broadcast: int = MAX_BROADCAST_WINDOWS
) -> DataFrame:
    """Every place in a document where one of ``windows`` occurs.

    Columns: ``row_id`` (unique per row of ``docs``), the columns ``keep``, ``n_words``,
    ``start`` and ``end`` (words, end exclusive) and ``items_id``. Each document also has one
    row without an ``items_id``, whose window is empty. So documents in which nothing is found
    are there too, although their texts are read only once.
    """
    # At most ``window_words`` different lengths; one alone unless the benchmark has short items.
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    marks = docs.sparkSession.range(MARKS).select(
        F.col("id").alias("key"), F.lit(0).alias("length"), F.array().cast("array<string>").alias("window"), F.lit(None).cast("string").alias("items_id")
    )
    table = windows.union(marks)
    if windows.count() <= max_broadcast:
        table = F.broadcast(table)
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), *keep, words_of().alias("words"))

    def places(length: int) -> Column:
        starts = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length))
        found = F.transform(
            starts,
            lambda at: F.struct(at.alias("start"), F.lit(length).alias("n"), F.xxhash64(F.slice("words", at + 1, length)).alias("at_key")),
        )
        return F.coalesce(found, F.array().cast("array<struct<start:int,n:int,at_key:bigint>>"))

    mark = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("n"), (F.col("row_id") % MARKS).alias("at_key")))
    spread = rows.select("*", F.inline(F.concat(mark, *[places(n) for n in lengths])))
    same = (F.col("at_key") == F.col("key")) & (F.col("n") == F.col("length"))
    verified = (F.col("n") == 0) | (F.slice("words", F.col("start") + 1, F.greatest("n", F.lit(1))) == F.col("window"))
    kept_names = [c for c in rows.columns if c != "words"]
    return spread.join(table, same & verified).select(
        *kept_names, F.size("words").cast("long").alias("n_words"), "start", (F.col("start") + F.col("n")).alias("end"), "items_id"
    )


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, max_broadcast: int = MAX_BROADCAST_WINDOWS
) -> DataFrame:
    """For every document: its words, those that lie in a benchmark window, and the items whose
    windows occur in it.

    A null or empty text has no words and is never contaminated. Texts are looked through to
    their ends, however long. Repeated rows each get a row, also if they share a doc_id or have
    none. An empty benchmark contaminates nothing; an empty table gives an empty result.
    """
    windows, item_sets = benchmark_windows(benchmark, window_words)
    found = stored(found_windows(docs, windows, [F.col("doc_id")], max_broadcast), "benchmark-hits")
    earlier = Window.partitionBy("row_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hit = found.withColumn("newly_hit", F.greatest(F.col("end") - covered, F.lit(0)))
    totals = hit.groupBy("row_id").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.sum("newly_hit").cast("long").alias("n_hit")
    )
    items = (
        found.where("items_id is not null").select("row_id", "items_id").distinct()
        .join(item_sets, "items_id")
        .select("row_id", F.explode("items").alias("item")).distinct()
        .groupBy("row_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    return totals.join(items, "row_id", "left").select(
        "doc_id", "n_words", "n_hit",
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _with_spans(docs: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, with the maximal runs of its words that lie in benchmark
    windows as ``spans``, an array of structs (start, end); null where there are none."""
    windows, _ = benchmark_windows(benchmark, window_words)
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")), "numbered")
    found = found_windows(rows.select("id", F.col("row.text").alias("text")), windows, [F.col("id")]).where("items_id is not null")
    earlier = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True))
    numbered = found.withColumn("opens", opens.cast("int")).withColumn(
        "span", F.sum("opens").over(Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0))
    )
    spans = (
        numbered.groupBy("id", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(F.col("id").alias("of_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
    return rows.join(spans, F.col("id") == F.col("of_id"), "left")


def drop_benchmark_documents(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    return _with_spans(docs, benchmark, window_words).where("spans is null").select("row.*")


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """All documents, with the words in benchmark windows cut out of their texts, each together
    with what follows it up to the next word."""
    text, any_word = F.col("row.text"), WORD.replace(r"\x3A-\x60", r"\x3A-\x40\x5B-\x60")
    pieces = F.regexp_extract_all(text, F.lit(f"{any_word}{NOT_WORD}*"), F.lit(0))
    rows = _with_spans(docs, benchmark, window_words).withColumn("pieces", F.when(F.col("spans").isNotNull(), pieces))
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.size("pieces")))
    parts = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")), lambda s: F.slice("pieces", s["a"] + 1, s["b"] - s["a"]))
    left = F.concat(F.regexp_extract(text, f"^{NOT_WORD}*", 0), F.array_join(F.flatten(parts), ""))
    names = rows.schema["row"].dataType.names
    cut = F.when(F.col("spans").isNull(), text).otherwise(left).alias("text")
    return rows.select(*[cut if n == "text" else F.col("row")[n].alias(n) for n in names])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of the tables against the benchmark beside them."""
    return benchmark_overlap(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
