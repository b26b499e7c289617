"""Items whose descriptions share most of their words: probably one thing under several codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import TS
from demandcast.functions import clean_code
from demandcast.session import work_root

WORD = r"[\p{L}\p{Nd}]+"
MIN_SHARED_PERCENT = 80


def item_descriptions(lines: DataFrame) -> DataFrame:
    """``item_code`` (cleaned), its latest ``description`` (the smallest of several) and the
    ``words`` in it, each once and in order. Items without words are left out."""
    known = lines.where(F.col("item_code").isNotNull() & F.col(TS).isNotNull() & F.col("description").isNotNull())
    age = F.timestamp_diff("MICROSECOND", F.col(TS), F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
    # Spark sorts the rows for a minimum that has text in it, so there is first only one for each description.
    each = known.groupBy(clean_code("item_code").alias("item_code"), "description").agg(F.max(TS).alias(TS))
    latest = each.groupBy("item_code").agg(F.min(F.struct(age, "description")).alias("_latest"))
    found = F.regexp_extract_all("description", F.lit(WORD), F.lit(0))
    words = F.sort_array(F.array_distinct(F.transform(found, F.upper)))
    return latest.select("item_code", "_latest.description").withColumn("words", words).where(F.size("words") > 0)


def similar_sets(sets: DataFrame, min_percent: int = MIN_SHARED_PERCENT) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct word sets (id, words) that share at least ``min_percent``
    of all their words, with their ``similarity``.

    With the words in one common order, two such sets share one of the first few of each. In
    order of rarity these are the words that bring the fewest other sets along. The sets are
    compared where they meet, and count at the first word they share, so that the many pairs
    that share too few words are never held.
    """
    word = sets.select("id", F.explode("words").alias("word"))
    rarity = word.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    ranked = word.join(rarity, "word").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("sets", "word")))["word"].alias("words"))
    n = F.size("words")
    first_few = (n - F.ceil(n * min_percent / 100 - 1e-9) + 1).cast("int")
    # A few rows can bring many pairs: they are spread over all tasks, however small they are.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heads = ranked.select("id", "words", F.explode(F.slice("words", F.lit(1), first_few)).alias("word")).repartition(tasks, "word")
    a, b = heads.toDF("a", "words_a", "word"), heads.toDF("b", "words_b", "word")
    n_a, n_b, common = F.size("words_a"), F.size("words_b"), F.array_intersect("words_a", "words_b")
    close = F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * min_percent
    # The same as shared * 100 >= (n_a + n_b - shared) * min_percent.
    similar = F.size(common) * (100 + min_percent) >= (n_a + n_b) * min_percent
    pairs = a.join(b, "word").where((F.col("a") < F.col("b")) & close & similar & (common[0] == F.col("word")))
    return pairs.select("a", "b", (F.size(common) / (n_a + n_b - F.size(common))).alias("similarity"))


def similar_items(lines: DataFrame, min_percent: int = MIN_SHARED_PERCENT) -> DataFrame:
    """Every pair of items whose latest descriptions share enough words. Items with the same
    words are compared with others once, as one set."""
    work_root(lines.sparkSession)
    items = item_descriptions(lines).checkpoint()
    sets = items.groupBy("words").agg(F.min("item_code").alias("id")).checkpoint()
    members = items.join(sets, "words").select("id", F.struct("item_code", "description").alias("item"))
    pairs = similar_sets(sets, min_percent).union(sets.select("id", "id", F.lit(1.0)))
    both = pairs.join(members.toDF("a", "x"), "a").join(members.toDF("b", "y"), "b")
    first, second = F.least("x", "y"), F.greatest("x", "y")
    return both.where((F.col("a") != F.col("b")) | (F.col("x.item_code") < F.col("y.item_code"))).select(
        first["item_code"].alias("item_code_a"), second["item_code"].alias("item_code_b"),
        first["description"].alias("description_a"), second["description"].alias("description_b"), "similarity",
    )
