"""Quality rules per document, and verdicts on the hosts the documents come from.

A document fails on its own when it is too short or mostly repeats itself. Beyond that, a
host whose documents fail far too often is not trusted at all: its failure rate is shrunk
towards the rate of all hosts with a beta prior fitted to them, so that a host with few
documents is not condemned by one or two failures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.texts import WHITE_SPACE, documents, map_rows, stored, utf8

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW = 8
# A host is rejected when its shrunken failure rate exceeds this.
MAX_HOST_FAILURES = 0.5
# The prior counts for at least so many documents.
MIN_PRIOR_DOCUMENTS = 10.0

_NOT_COUNTED = WHITE_SPACE + bytes(range(0x80, 0xC0))  # white space and UTF-8 continuation bytes


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice, overlaps included."""
    if len(words) <= window:
        return 0
    index: dict[bytes, int] = {}
    ids = np.array([index.setdefault(w, len(index)) for w in words])
    if len(index) == len(words):
        return 0
    # Identify runs of 2, 4, 8 ... words from pairs of shorter runs; identifiers are exact.
    length, span = 1, len(words) + 1
    while length < window:
        step = min(length, window - length)
        _, ids = np.unique(ids[:-step] * span + ids[step:], return_inverse=True)
        length += step
    starts = np.flatnonzero(np.bincount(ids)[ids] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines and repeated words of a text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_COUNTED)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def fails(n_words: int, n_repeated: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeated > MAX_REPEATED_PERCENT * n_words


def document_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: doc_id, host, its measures and whether it fails by itself."""

    def rows(inputs) -> Iterator[tuple]:
        for doc_id, name, text in inputs:
            found = measure(text)
            yield doc_id, name, *found, fails(found[0], found[-1])

    return map_rows(
        docs.select("doc_id", F.col(host).alias("host"), utf8()),
        rows,
        "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
        " n_repeat_words long, base_failed boolean",
    )


def host_verdicts(measures: DataFrame, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """One row per host: documents, failures, shrunken failure rate and whether it is rejected.

    The beta prior has the mean and variance of the hosts' true rates (method of moments): what
    rates of few documents scatter by chance is taken off their variance. However much hosts
    differ, the prior weighs as much as MIN_PRIOR_DOCUMENTS.
    """
    hosts = stored(
        measures.groupBy("host").agg(
            F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
        ),
        "hosts",
    )
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, chance = hosts.agg(F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))).first()
    mean = mean or 0.0
    true_variance = (variance - mean * (1 - mean) * chance) / (1 - chance) if variance and chance < 1 else 0.0
    weight = max(MIN_PRIOR_DOCUMENTS, mean * (1 - mean) / true_variance - 1) if true_variance > 0 else MIN_PRIOR_DOCUMENTS
    shrunk = (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_docs") + F.lit(weight))
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_rejected", F.col("failure_rate") > max_failures)


def judge_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every document.

    A null text has no words and fails. Documents without a host form a host of their own.
    Repeated rows each get a row. An empty table gives an empty result.
    """
    measures = stored(document_measures(docs, host), "measures")
    hosts = host_verdicts(measures).select(F.col("host").alias("of_host"), "failure_rate", "host_rejected")
    judged = measures.join(hosts, F.col("host").eqNullSafe(F.col("of_host")), "left")
    return judged.select(
        *[c for c in measures.columns if c != "host"],
        (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"),
    )


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with all their columns, whatever their names. Each row is judged
    by its own text, whatever other rows have its doc_id; null texts fail. An empty table stays
    empty. Verdicts are stored beside the texts, which are never shuffled unless the rejected
    hosts are too many to be broadcast.
    """

    @F.pandas_udf("boolean")
    def failed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fails(len(text.split()), repeated_words(text.split())))

    judged = stored(docs.select(F.struct("*").alias("row"), F.col(host).alias("host"), failed(utf8()).alias("base_failed")), "judged")
    rejected = host_verdicts(judged).where("host_rejected").select(F.col("host").alias("rejected_host"))
    good = judged.where("not base_failed")
    return good.join(rejected, F.col("host").eqNullSafe(F.col("rejected_host")), "left_anti").select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge_documents(documents(spark, tables_dir))
