"""Mixing sources to target weights by pivotal dependent rounding.

A source's share asks for each of its documents a number of copies that is rarely
whole.  The whole part is taken as it is.  The fractions are rounded in pairs: one
document passes probability to the other until one of them is certain to be taken or
left, and the other carries what remains on.  Small groups are rounded side by side,
their carried documents meet in the next level, and a source ends with one open
document, so the words taken never stray from the target by more than that one's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from varzea.llm.tables import materialized, read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights dealt to the sources in order, again and again.
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_COPIES = 2.0
#: Documents rounded together at one level.
GROUP = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take of each source.

    Takes ``source`` and ``source_size``.  Sources in code point order, null last, get
    ``weights`` in turn and divide ``share`` of all words by them.  No source gives more
    than ``most`` times its size; what it cannot give is divided among the others.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.row_number().over(order) - 1, len(weights)) + 1).cast("int"))
    # Sources fill up in order of size per weight: with the first k at their limit, the rest share what is left.
    weighted = (
        sizes.withColumn("weight", weight)
        .withColumn("wanted", share * F.sum("source_size").over(everything))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("fill", F.col("limit") / F.col("weight"))
    )
    filling = Window.orderBy("fill", F.col("source").isNull(), "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("wanted") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"),
        )
    )


#: One step of pivotal rounding: the carried document c meets the next one d.  Words move
#: from one to the other until either is settled at 0 or 1 copy, so the words expected of
#: both stay the same; u picks the direction such that each keeps its own probability.
_MEET = """
aggregate(slice(members, 2, size(members)),
  named_struct('open', members[0], 'settled', cast(array() as array<struct<at:bigint,more:int>>)), (s, d) ->
  transform(array(named_struct('c', s.open, 'd', d,
      'up', least(s.open.size * (1 - s.open.p), d.size * d.p),
      'down', least(s.open.size * s.open.p, d.size * (1 - d.p)),
      'u', pmod(xxhash64({seed}, s.open.at, d.at), 1000003) / 1000003D)), x ->
    if(x.u * (x.up + x.down) < x.down,
      if(x.c.size * (1 - x.c.p) <= x.d.size * x.d.p,
        named_struct('open', named_struct('size', x.d.size, 'at', x.d.at, 'p', x.d.p - x.up / x.d.size),
          'settled', concat(s.settled, array(named_struct('at', x.c.at, 'more', 1)))),
        named_struct('open', named_struct('size', x.c.size, 'at', x.c.at, 'p', x.c.p + x.up / x.c.size),
          'settled', concat(s.settled, array(named_struct('at', x.d.at, 'more', 0))))),
      if(x.c.size * x.c.p <= x.d.size * (1 - x.d.p),
        named_struct('open', named_struct('size', x.d.size, 'at', x.d.at, 'p', x.d.p + x.down / x.d.size),
          'settled', concat(s.settled, array(named_struct('at', x.c.at, 'more', 0)))),
        named_struct('open', named_struct('size', x.c.size, 'at', x.c.at, 'p', x.c.p - x.down / x.c.size),
          'settled', concat(s.settled, array(named_struct('at', x.d.at, 'more', 1)))))))[0])
"""


def rounded(fractions: DataFrame, seed: int) -> DataFrame:
    """Round fractions to 0 or 1 by source, keeping the words expected of each source.

    Takes ``source``, ``at`` (a distinct long), ``size`` and ``p`` in (0, 1) and returns
    ``at`` and ``more``.  Long documents meet first, so that a short one stays open.
    """
    settled = None
    level = 0
    open_ = fractions.select("source", F.struct("size", "at", "p").alias("member"))
    while True:
        counts = open_.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("n"))
        most = counts.agg(F.max("n")).first()[0] or 0
        groups = F.ceil(F.col("n") / GROUP).cast("long")
        met = (
            open_.join(counts, F.col("source").eqNullSafe(F.col("of")))
            .select(
                "source",
                "member",
                F.pmod(F.xxhash64(F.lit(seed + level), "member.at"), groups).alias("part"),
            )
            .groupBy("source", "part")
            .agg(F.sort_array(F.collect_list("member"), asc=False).alias("members"))
            .select("source", F.expr(_MEET.format(seed=seed + level)).alias("state"))
        )
        met = materialized(met, "rounding")
        done = met.select(F.explode("state.settled").alias("d")).select("d.at", "d.more")
        settled = done if settled is None else settled.unionByName(done)
        open_ = met.select("source", F.col("state.open").alias("member"))
        level += 1
        if most <= GROUP:
            last = open_.select(
                F.col("member.at").alias("at"),
                F.when(_chance(seed, F.col("member.at")) < F.col("member.p"), 1).otherwise(0).alias("more"),
            )
            return settled.unionByName(last)


def _chance(seed: int, at: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), at), F.lit(1000003)) / F.lit(1000003.0)


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = TOTAL_SHARE,
    most: float = MAX_COPIES,
    seed: int = 17,
) -> DataFrame:
    """How often to take each document so that sources meet their target weights.

    Takes ``doc_id``, ``text`` and ``source`` and returns for each row ``doc_id``, ``size``
    (words), ``source_size``, ``target`` (words to take of its source), ``copies`` and
    ``taken`` (words taken, repeats counted).  The same rows and seed give the same answer.

    Null and wordless texts have size 0 and 0 copies; documents without a source form a
    source of their own.  Rows with equal id and text are taken or left together, and an
    empty table gives an empty mix.  Other columns are ignored.
    """
    sized = materialized(
        documents.select(
            F.col("doc_id"),
            "source",
            F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"),
            F.xxhash64("doc_id", "text", "source").alias("at"),
        ).withColumn("size", F.coalesce("size", F.lit(0).cast("long"))),
        "sizes",
    )
    sources = materialized(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "sources")
    plan = (
        source_targets(sources, weights, share, most)
        .select(
            F.col("source").alias("of"),
            "source_size",
            "target",
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("ratio"),
        )
        .withColumn("whole", F.floor("ratio"))
    )
    asked = sized.join(materialized(plan, "targets"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    fractions = asked.where("size > 0 and ratio > whole").select("source", "at", "size", (F.col("ratio") - F.col("whole")).alias("p"))
    decided = rounded(fractions.distinct(), seed)
    return (
        asked.join(decided, "at", "left")
        .withColumn("copies", F.when(F.col("size") > 0, F.col("whole") + F.coalesce("more", F.lit(0))).otherwise(0).cast("long"))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents of a corpus folder at the standard weights."""
    return mix_sources(read_table(spark, folder, "documents"))
