"""Merkle manifest of a dataset, and the check of its documents against it.

Every document is a leaf. The leaves of a source, in order of doc_id, are hashed together in
runs of three, the results again, up to the source's subroot; the subroots are hashed the same
way up to the root. Each run is stored with a link to the run above that holds its hash. A
recursive query climbs these links from every document, collects the siblings it passes and
hashes the document's own digest into them. It arrives at the root only if nothing has changed.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.texts import documents, stored
from demandcast.operators.lookup import lookup_table
from demandcast.operators.ordered import positions_within_groups

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
BYTES = 32  # of a digest
# Runs sent to every task while climbing: up to some 15 MB. Lower levels are joined by a shuffle.
MAX_BROADCAST_RUNS = 100_000

# From a run to the run above it. Digests are stored as bytes and hashed as lowercase hex text.
CLIMB = f"""
WITH RECURSIVE climb (id, step, level, tree, run, slot, siblings, digest) AS (
  SELECT id, step, level, tree, run, slot, siblings, digest FROM {{start}}
  UNION ALL
  SELECT c.id, c.step + 1, r.up_level, r.up_tree, r.up_run, r.up_slot,
         concat(substring(r.members, 1, {BYTES} * c.slot), substring(r.members, {BYTES} * c.slot + {BYTES + 1})),
         unhex(sha2(lower(hex(concat(
           substring(r.members, 1, {BYTES} * c.slot), c.digest, substring(r.members, {BYTES} * c.slot + {BYTES + 1})))), 256))
  FROM climb c JOIN {{runs}} r ON c.level = r.level AND c.tree = r.tree AND c.run = r.run
)
SELECT * FROM climb
"""


@dataclass
class Manifest:
    leaves: DataFrame  # id, doc_id, leaf, presented, and the run (level, tree, run, slot) with the leaf
    runs: DataFrame  # level, tree, run, members (digests side by side), and the link up_level, up_tree, up_run, up_slot
    subroots: DataFrame  # tree, source, subroot
    root: str | None
    levels: list[int]  # how many runs each level has


def digest(data: Column) -> Column:
    return F.unhex(F.sha2(data, 256))


def hex_text(data: Column) -> Column:
    return F.lower(F.hex(data))


def leaf_digest(fields: dict[str, Column]) -> Column:
    """Digest of a row's fields, each with its length so that no two rows are written alike."""
    texts = [value.cast("string") for value in fields.values()]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _runs_up(nodes: DataFrame, first_level: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash nodes (tree, position, digest, of ``n`` in the tree) together until each tree has
    one left. Returns the runs of each level and what remains of each tree."""
    levels, remaining = [], []
    widest = nodes.agg(F.max("n")).first()[0] or 0
    while widest > 1:
        remaining.append(nodes.where("n = 1"))
        run = F.floor(F.col("position") / ARITY)
        members = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "digest"))), lambda m: F.hex(m["digest"])), "")
        level = stored(
            nodes.where("n > 1").groupBy("tree", run.alias("run")).agg(F.unhex(members).alias("members"), F.first("n").alias("n")),
            f"manifest-level-{first_level + len(levels)}",
        ).withColumn("level", F.lit(first_level + len(levels)))
        levels.append(level)
        above = F.ceil(F.col("n") / ARITY)
        nodes = level.select("tree", F.col("run").alias("position"), digest(hex_text(F.col("members"))).alias("digest"), above.alias("n"))
        widest = -(-widest // ARITY)
    return levels, reduce(DataFrame.union, [*remaining, nodes])


def build_manifest(docs: DataFrame, presented: dict[str, Column] | None = None, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """Build and store all levels over ``docs``.

    ``presented`` replaces fields by what a later copy of the documents shows in them; the
    leaves carry the digests of both. Leaves of a source that share a doc_id, or have none
    (first), are in order of their digests.
    """
    as_built = {name: F.col(name) for name in fields}
    leaves = stored(
        docs.select(
            F.monotonically_increasing_id().alias("id"), "doc_id", "source",
            leaf_digest(as_built).alias("leaf"), leaf_digest(as_built | (presented or {})).alias("presented"),
        ),
        "manifest-leaves",
    )
    placed = positions_within_groups(leaves, ["source"], ["doc_id", "leaf"])
    sources = leaves.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    sources = lookup_table(positions_within_groups(sources, [], ["source"], position="tree").withColumnRenamed("source", "of"))
    placed = stored(placed.join(sources, F.col("source").eqNullSafe(F.col("of"))), "manifest-placed")

    levels, subroots = _runs_up(placed.select("tree", "position", F.col("leaf").alias("digest"), "n"), 0)
    subroots = stored(subroots, "subroots")
    n_sources, top = subroots.count(), len(levels)
    upper, root = _runs_up(
        subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), "digest", F.lit(n_sources).alias("n")), top
    )
    root = root.select(hex_text(F.col("digest"))).first()

    def link(position: Column, level: Column, ends: Column) -> list[Column]:
        """The run that holds the node at ``position`` of ``level``, or the subroot if the tree
        ends there. No run has the level after the last one: the root is there."""
        at = F.when(ends, F.col("tree")).otherwise(position)
        return [
            F.when(ends, F.lit(top)).otherwise(level).alias("up_level"),
            F.when(ends, F.lit(0)).otherwise(F.col("tree")).cast("long").alias("up_tree"),
            F.floor(at / ARITY).alias("up_run"), (at % ARITY).cast("int").alias("up_slot"),
        ]

    own = ["level", "tree", "run", "members"]
    linked = [r.select(*own, *link(F.col("run"), F.col("level") + 1, (F.col("n") <= ARITY) & (F.col("level") < top))) for r in levels + upper]
    nothing = placed.limit(0).select(F.lit(0).alias("level"), "tree", F.col("position").alias("run"), F.col("leaf").alias("members"))
    runs = reduce(DataFrame.union, linked, nothing.select("*", *link(F.col("run"), F.col("level"), F.lit(True))))
    start = placed.select("id", "doc_id", "leaf", "presented", F.col("tree").alias("of_tree"), *link(F.col("position"), F.lit(0), F.col("n") == 1))
    return Manifest(
        start, runs, subroots.select("tree", hex_text(F.col("digest")).alias("subroot")),
        root[0] if root else None, [r.count() for r in levels + upper],
    )


@contextmanager
def _any_number_of_rows(spark: SparkSession):
    """Spark stops recursive queries at a number of rows, a guard against endless ones. A climb
    ends at the root."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def climb(manifest: Manifest, max_broadcast: int = MAX_BROADCAST_RUNS) -> DataFrame:
    """One row for each leaf and level: ``step``, the siblings passed there and, at the root, the
    digest that arrives.

    The lower levels, with many runs, are climbed first; few leaves meet in each of those. The
    upper ones, where all leaves of a source meet, are then looked up in every task.
    """
    spark = manifest.leaves.sparkSession
    split = len(manifest.levels)
    while split and sum(manifest.levels[split - 1 :]) <= max_broadcast:
        split -= 1
    names = ["level", "tree", "run", "slot"]
    start = manifest.leaves.select(
        "id", F.lit(0).alias("step"), *[F.col(f"up_{n}").alias(n) for n in names], F.lit(b"").alias("siblings"), F.col("presented").alias("digest")
    )
    lower, upper = manifest.runs.where(F.col("level") < split), manifest.runs.where(F.col("level") >= split)
    climbed = []
    with _any_number_of_rows(spark):
        if split:
            steps = stored(spark.sql(CLIMB, start=start, runs=lower), "climb-lower")
            climbed, start = [steps.where(F.col("level") < split)], steps.where(F.col("level") >= split)
        climbed.append(stored(spark.sql(CLIMB, start=start, runs=F.broadcast(upper)), "climb-upper"))
    arrived = F.col("level") == len(manifest.levels)
    return reduce(DataFrame.union, climbed).select("id", "step", "siblings", F.when(arrived, F.col("digest")).alias("arrived_with"))


def check_documents(docs: DataFrame, presented: dict[str, Column], max_broadcast: int = MAX_BROADCAST_RUNS) -> DataFrame:
    """Build the manifest of ``docs`` and check each document as ``presented`` against it.

    Nulls differ from empty texts, and documents without a source form a source of their own.
    Repeated rows are leaves of their own. Texts of any length are hashed whole, in their rows.
    A single document is its own root, with no siblings. An empty table gives an empty result.
    """
    manifest = build_manifest(docs, presented)
    steps = climb(manifest, max_broadcast)
    siblings = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("step", "siblings"))), lambda s: F.hex(s["siblings"])), "")
    arrived = steps.groupBy("id").agg(
        F.sha2(F.lower(siblings), 256).alias("proof_sha256"), hex_text(F.max("arrived_with")).alias("folded_root")
    )
    subroots = lookup_table(manifest.subroots.withColumnRenamed("tree", "of_tree"))
    root = F.lit(manifest.root).cast("string")
    return manifest.leaves.join(subroots, "of_tree").join(arrived, "id").select(
        "doc_id", hex_text(F.col("leaf")).alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )


def tampered_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check put to the test: about half of the documents are presented without their line
    ends. Those that have any must fail, all others must pass."""
    chosen = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    text = F.when(chosen, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return check_documents(documents(spark, tables_dir), {"text": text})
