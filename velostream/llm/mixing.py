"""Mix sources to target weights by pivotal dependent rounding.

Every document of a source is wanted ``target / source size`` times. The whole part is taken as it
is; the fraction is settled between documents: two fractional probabilities meet, mass moves at
random from one to the other until one of them is 0 or 1, and the other meets the next. The
expected copies stay exact and their sum hardly varies.

Documents meet in small blocks of about BLOCK documents of one source and like size. Each block
leaves at most one fractional document; those meet again, BLOCK blocks at a time, up a reduction
tree, so no task ever holds a source. The few documents that hold over 1/LARGE of their source are
settled first, and the others make up for what these took too much or too little. The random
numbers are hashes: a rerun decides alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostream.llm.tables import read_table, words, written

BLOCK = 64
LARGE = 25
MOST_COPIES = 3
WEIGHTS = (1, 2, 3)  # of the sources in code-point order, repeating


def source_targets(sized: DataFrame) -> DataFrame:
    """source, source_size, source_docs and target for a table of (source, size).

    The sources, null last, share the sum of all sizes by weight. No target exceeds MOST_COPIES
    times its source's size: sources are filled from the one that reaches its limit first, and the
    rest is shared by those that don't.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()  # one row a source
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    limits = totals.withColumn("weight", weight).withColumn("most", F.lit(MOST_COPIES) * F.col("source_size"))
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("most").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = left / F.sum("weight").over(by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # Passing over a source that reaches its limit raises the share of the rest, and passing over
    # any other lowers it: the greatest share is the level up to which all are filled.
    shares = limits.withColumn("share", share)
    level = F.max("share").over(everything)
    return shares.withColumn("level", level).select(
        "source", "source_size",
        F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _chance(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 40)) / float(1 << 40)


def _settle(items: Column) -> Column:
    """Fold items of (p, chance): indices taken, and the index and probability that stay fractional."""
    start = F.struct(F.lit(-1).alias("held"), F.lit(0.0).alias("p"), F.array().cast("array<int>").alias("taken"),
                     F.lit(0).alias("at"))

    def meet(state: Column, item: Column) -> Column:
        mass = state.p + item.p
        new_wins = F.coalesce(item.chance < F.when(mass < 1, F.try_divide(item.p, mass)).otherwise((1 - state.p) / (2 - mass)),
                              F.lit(False))
        winner, loser = (F.when(new_wins, state.at).otherwise(state.held),
                         F.when(new_wins, state.held).otherwise(state.at))
        return F.struct(
            F.when(mass < 1, winner).otherwise(loser).alias("held"),
            F.when(mass < 1, mass).otherwise(mass - 1).alias("p"),
            F.when(mass < 1, state.taken).otherwise(F.concat(state.taken, F.array(winner))).alias("taken"),
            (state.at + 1).alias("at"))

    return F.aggregate(items, start, meet)


def mix_sources(sized: DataFrame) -> DataFrame:
    """How many copies of each document the mix takes, for a written table of (doc_id, source, size).

    Returns doc_id, source, size, source_size, target and copies (0 to MOST_COPIES). A source
    without words has target 0; repeated rows are decided each for itself; an empty table gives
    no rows.
    """
    targets = written(source_targets(sized), "mix-targets")
    chance = _chance(F.col("doc_id"), F.col("size"), F.col("source"))
    members = F.sort_array(F.collect_list(F.struct("size", chance.alias("chance"), "doc_id"))).alias("documents")
    is_large = F.col("size") * LARGE > F.col("source_size")
    placed = _with_source(sized, targets)

    rate = _rate(F.col("target"), F.col("source_size"))
    first = (_with_source(placed.filter(is_large).groupBy("source").agg(members), targets.withColumn("rate", rate))
             .withColumn("settled", _settle_documents()))
    first = first.withColumn("won", _chance(F.lit("large"), F.col("source")) < F.col("settled.p"))
    large = written(_decided(first), "mix-large")
    spent = large.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("spent"), F.sum("size").alias("held"))
    rest = _with_source(targets, spent, "left").fillna(0, ["spent", "held"])
    rest = rest.withColumn("rate", _rate(F.col("target") - F.col("spent"), F.col("source_size") - F.col("held")))
    rest = written(rest.drop("spent", "held"), "mix-rates")

    strata = (placed.filter(~is_large).select("doc_id", "source", "size")
              .withColumn("stratum", F.floor(2 * F.log2(F.col("size") + F.lit(1))).cast("int")))
    widths = strata.groupBy("source", "stratum").agg(F.ceil(F.count("*") / BLOCK).alias("width"))
    widths = written(widths, "mix-widths").withColumnsRenamed({"source": "of", "stratum": "in"})
    documents = (
        strata.join(widths, F.col("source").eqNullSafe(F.col("of")) & (F.col("stratum") == F.col("in")))
        .withColumn("node", F.pmod(F.xxhash64("doc_id", "size"), F.col("width")))
        .groupBy("source", "stratum", "node").agg(members))
    leaves = written(_with_source(documents, rest).withColumn("settled", _settle_documents()), "mix-blocks")

    # Up the tree: what each node leaves fractional meets the rest of its parent.
    key, widest = ["source", "stratum", "node"], widths.agg(F.max("width")).first()[0] or 1
    levels = [leaves.select(*key, F.col("settled.p").alias("p"))]
    parents = []
    while True:
        below = levels[-1]
        last = widest <= 1
        up = below.withColumn("child", F.struct("stratum", "node"))
        up = up.withColumn("stratum", F.lit(-1) if last else F.col("stratum"))
        up = up.withColumn("node", F.lit(0).cast("long") if last else F.floor(F.col("node") / BLOCK))
        children = F.sort_array(F.collect_list(F.struct(
            "child", "p", _chance(F.lit(len(levels)), F.col("source"), F.col("child")).alias("chance"))))
        up = written(up.groupBy(*key).agg(children.alias("children")).withColumn("settled", _settle(F.col("children"))),
                     "mix-nodes")
        parents.append(up)
        if last:
            break
        levels.append(up.select(*key, F.col("settled.p").alias("p")))
        widest = -(-widest // BLOCK)

    # Down again: a node's fractional child is taken if the node itself is.
    won = parents[-1].select(*key, (_chance(F.lit("root"), F.col("source")) < F.col("settled.p")).alias("won"))
    for nodes in reversed(parents):
        won = (_with_outcome(nodes, won)
               .select("source", "won", "settled", F.posexplode("children").alias("at", "child"))
               .select("source", F.col("child.child.stratum").alias("stratum"), F.col("child.child.node").alias("node"),
                       _is_taken(F.col("at")).alias("won")))
    return _decided(_with_outcome(leaves, won)).unionByName(large)


def _rate(wanted: Column, there: Column) -> Column:
    """Copies wanted of each document; 0 where a source has no words."""
    return F.greatest(F.least(F.coalesce(F.try_divide(wanted, there), F.lit(0.0)), F.lit(float(MOST_COPIES))), F.lit(0.0))


def _with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    return rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), how).drop("of")


def _settle_documents() -> Column:
    fraction = F.col("rate") - F.floor("rate")
    return _settle(F.transform("documents", lambda d: F.struct(fraction.alias("p"), d.chance.alias("chance"))))


def _decided(blocks: DataFrame) -> DataFrame:
    return (blocks.select("source", "source_size", "target", "rate", "won", "settled",
                          F.posexplode("documents").alias("at", "document"))
            .select("document.doc_id", "source", "document.size", "source_size", "target",
                    (F.floor("rate") + _is_taken(F.col("at")).cast("long")).alias("copies")))


def _with_outcome(nodes: DataFrame, won: DataFrame) -> DataFrame:
    won = won.withColumnsRenamed({"source": "of", "stratum": "in", "node": "number"})
    return nodes.join(won, F.col("source").eqNullSafe(F.col("of")) & (F.col("stratum") == F.col("in"))
                      & (F.col("node") == F.col("number")), "left").drop("of", "in", "number")


def _is_taken(at: Column) -> Column:
    return F.array_contains("settled.taken", at) | (F.coalesce(F.col("won"), F.lit(False)) & (F.col("settled.held") == at))


def document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, source and the number of words of each text, written once for the passes that follow."""
    return written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                                    F.size(words(F.col("text"))).cast("long").alias("size")), "document-sizes")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes of each document, beside its source's size and target."""
    mix = mix_sources(document_sizes(read_table(spark, tables_dir, "documents")))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
