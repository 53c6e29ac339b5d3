"""Reusable relational operators.

All of them are plain DataFrame plans.  The ranking operators are written so
that no single task ever holds a whole (possibly huge) group: they rank over a
histogram of distinct scores instead of over the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 64-bit words of the bit set that marks repeated keys: 8 MB of bits, in rows of so many words.
MARK_WORDS, ROW_WORDS = 1 << 20, 1 << 10

#: Stored bytes whose rows one task can sort or hash in memory; compressed feeds take about 20 bytes a row.
TASK_BYTES = 8 << 20


def _desc_all(df: DataFrame, first: Sequence[str], skip: Sequence[str] = ()) -> list[Column]:
    """Order "latest first, then greatest row": the given columns first, then
    every other column in table order, all descending with NULL lowest."""
    rest = [c for c in df.columns if c not in first and c not in skip]
    return [F.col(c).desc_nulls_last() for c in [*first, *rest]]


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads; of a folder with several of them, all files count."""
    folders: dict[str, list[str]] = {}
    for file in df.inputFiles():
        folders.setdefault(file.rpartition("/")[0], []).append(file)
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f[0] if len(f) == 1 else folder)) for folder, f in folders.items()]
    return sum(path.getFileSystem(conf).getContentSummary(path).getLength() for path in paths)


def task_count(df: DataFrame) -> int:
    """How many tasks to deal rows of ``df`` to, so that none gets more of them as the stored tables grow.

    It is never less than ``spark.sql.shuffle.partitions``.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-stored_bytes(df) // TASK_BYTES))


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by key to :func:`task_count` tasks.

    Spark merges small shuffled partitions by their compressed size.  Rows of ids and flags shrink so much
    that a merged task would sort or hash a gigabyte of them and spill; partitions dealt here are never merged.
    """
    return df.repartition(task_count(df), *keys)


def current_rows(df: DataFrame, keys: Sequence[str] | str, order_by: Sequence[str] | str = "ingestion_date") -> DataFrame:
    """One row per key: the row with the latest ``order_by`` values (NULL
    lowest); ties go to the greatest row, columns compared in table order.

    Plans as one hash exchange on the key plus a sort; the ``row_number() = 1``
    filter lets Spark insert a map-side group limit, so repeated keys are
    thinned before the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*keys).orderBy(*_desc_all(df, order_by, skip=keys))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def split_repeated(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose key surely occurs once, and all others.

    Only a 40-bit hash of each key is shuffled.  Hashes that repeat set three bits
    each in one of ``MARK_WORDS`` words, which every task gets, so neither part shuffles its rows here.
    A key whose bits are all set by others goes to the others as well, which costs time and changes no result.
    """
    spark = df.sparkSession
    hashed = F.xxhash64(*keys).bitwiseAND(F.lit((1 << 40) - 1))
    again = dealt_by(df.select(hashed.alias("__hash")), "__hash").groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")

    def place(number: Column) -> tuple[Column, Column]:
        one = F.lit(1).cast("bigint")
        bits = [F.call_function("shiftleft", one, F.shiftright(number, n).bitwiseAND(F.lit(63)).cast("int")) for n in (20, 26, 32)]
        return F.pmod(number, F.lit(MARK_WORDS)), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])

    word, bits = place(F.col("__hash"))
    unmarked = spark.range(MARK_WORDS).select(F.col("id").alias("__word"), F.lit(0).cast("bigint").alias("__marks"))
    words = again.select(word.alias("__word"), bits.alias("__marks")).unionByName(unmarked).groupBy("__word").agg(
        F.bit_or("__marks").alias("__marks")
    )
    in_order = F.sort_array(F.collect_list(F.struct("__word", "__marks")))["__marks"]
    marks = words.groupBy(F.floor(F.col("__word") / ROW_WORDS).alias("__row")).agg(in_order.alias("__marks"))
    word, bits = place(hashed)
    marked = df.withColumn("__row", F.floor(word / ROW_WORDS)).join(F.broadcast(marks), "__row")
    repeated = F.get("__marks", F.pmod(word, F.lit(ROW_WORDS)).cast("int")).bitwiseAND(bits) == bits
    return marked.where(~repeated).select(*df.columns), marked.where(repeated).select(*df.columns)


def current_rows_of_feed(df: DataFrame, key: str, order_by: Sequence[str] | str = "ingestion_date") -> DataFrame:
    """:func:`current_rows` for a stored feed in which few keys repeat.

    Only rows whose key repeats are shuffled and sorted whole.  The feed is scanned up to three times,
    and later filters and column choices reach the scan of all rows that occur once.
    """
    once, repeated = split_repeated(df, [key])
    return once.unionByName(current_rows(repeated, key, order_by))


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on same-named keys where NULL equals NULL; keeps one copy of each key."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"__r_{c}"]) for c in keys]
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in keys])


def spread_lookup(df: DataFrame, lookup: DataFrame, key: str, spread_by: str, groups: int = 16) -> DataFrame:
    """Left join to a lookup with one row per ``key``, for keys that are very unevenly used.

    The rows of a key, or those without one, are dealt into ``groups`` by a hash of
    ``spread_by``, and the lookup is repeated for each group, so that no task gets
    them all.  Spark's size estimate leaves out the repeats, hence the hint: the repeated
    lookup is shuffled and never collected for a broadcast.
    """
    dealt = df.withColumn("__group", F.pmod(F.xxhash64(spread_by), F.lit(groups)).cast("int"))
    repeated = lookup.withColumn("__group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    return dealt.join(repeated.hint("shuffle_hash"), [key, "__group"], "left").drop("__group")


def competition_rank(
    df: DataFrame,
    partition: Sequence[str],
    score: str,
    rank_col: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Add ``rank = 1 + number of rows of the same partition with a better score``.

    Ties share a rank and the next rank skips, like SQL ``RANK()``.  Instead of
    a window over the rows (which would put a whole partition - possibly a
    third of the data - into one task), the rank is computed on the histogram
    of distinct scores per partition, which is tiny, and joined back.  NULL
    scores rank after every non-NULL score.
    """
    partition = list(partition)
    hist = df.groupBy(*partition, score).agg(F.count(F.lit(1)).alias("__n"))
    order = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_last()
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        *partition,
        score,
        (F.lit(1) + F.coalesce(F.sum("__n").over(w), F.lit(0))).cast("int").alias(rank_col),
    )
    return null_safe_join(df, hist, [*partition, score])


def top_k_with_ties(
    df: DataFrame, partition: Sequence[str], score: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows whose competition rank within their partition is at most ``k``."""
    return competition_rank(df, partition, score, rank_col).where(F.col(rank_col) <= k)


def greatest_per_key(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """One row per non-NULL key with the greatest non-NULL value.

    Used to resolve a name for an id that a dimension may list several times,
    so that a lookup never multiplies the rows it enriches.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(value).alias(alias or value))
