"""From raw documents to a training mix.

Rejects toxic documents, keeps one document of each near-duplicate group, cuts out
benchmark passages, masks personal data and mixes the sources to their target weights.
Each stage takes and returns the columns of ``documents``; the mix adds the number of the
copy.  Every stage's result is written before the next one reads it.

Stages need ``doc_id``, ``text`` and, for the mix, ``source``; all other columns are carried along under any
name, and ``n_chars``, where present, follows the text.  Null and empty texts are neither toxic nor hold passages or
personal data; they stay until the mix, which takes no document without words.  Repeated rows are judged alike,
and near-duplicate detection keeps one of them.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm.decontamination import find_benchmark_passages, without_spans
from varzea.llm.mixing import mix_sources
from varzea.llm.near_duplicates import near_duplicates
from varzea.llm.personal_data import find_personal_data, learn_tagger
from varzea.llm.tables import materialized, read_table
from varzea.llm.toxicity import learn_toxicity, score_toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier scores below one half; documents without an id are judged by text too."""
    keyed = _keyed(docs)
    model = learn_toxicity(keyed.select("doc_id", "text"), read_table(spark, sf_dir, "labels"))
    scored = score_toxicity(keyed.select(F.col("row_key").alias("doc_id"), "text"), model)
    rejected = scored.where("score >= 0.5").select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(rejected, "row_key", "left_anti").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; repeated rows stay once.

    One without an id is kept only if its whole group has none.
    """
    keyed = _keyed(docs)
    groups = near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    kept = (
        groups.select(F.col("doc_id").alias("row_key"), "component_id")
        .distinct()
        .join(keyed.select("row_key", "doc_id").distinct(), "row_key")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("first"))
        .select("first.row_key")
    )
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["doc_id", "text"]).select("row.*")


def cut_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the words that repeat benchmark items; what holds nothing else goes."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    cleaned = found.select(
        _row_key().alias("row_key"),
        F.when(F.col("n_hit") < F.col("n_words"), without_spans("text", "spans")).alias("changed"),
    )
    return _changed(docs, cleaned)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind, such as ``<EMAIL>``."""
    texts = docs.select("doc_id", "text")
    found = find_personal_data(texts, learn_tagger(texts)).where("size(spans) > 0")
    # Kinds can overlap: a span that begins inside an earlier one lengthens it.
    merged = F.expr(
        """aggregate(array_sort(transform(spans, s -> struct(s.start, s.end, s.kind))),
            cast(array() as array<struct<start:bigint,end:bigint,kind:string>>),
            (done, s) -> if(size(done) > 0 and s.start < element_at(done, -1).end,
                concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start,
                    greatest(element_at(done, -1).end, s.end) as end, element_at(done, -1).kind as kind))),
                concat(done, array(s))))"""
    )
    masked = F.expr(
        """concat(array_join(transform(merged, (s, i) -> concat(
                substring(text, int(if(i = 0, 0, merged[i - 1].end)) + 1, int(s.start - if(i = 0, 0, merged[i - 1].end))),
                '<', upper(s.kind), '>')), ''),
            substring(text, int(element_at(merged, -1).end) + 1))"""
    )
    cleaned = found.withColumn("merged", merged).select(_row_key().alias("row_key"), masked.alias("changed"))
    return _changed(docs, cleaned)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, with the number of the copy.

    The number is left out where the documents have a column ``copy`` of their own.
    """
    keyed = _keyed(docs)
    mix = mix_sources(keyed.select(F.col("row_key").alias("doc_id"), "text", "row.source"))
    taken = mix.where("copies > 0").select(F.col("doc_id").alias("row_key"), "copies").dropDuplicates(["row_key"])
    copies = keyed.join(taken, "row_key").select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return copies.select("row.*", *[] if "copy" in docs.columns else ["copy"])


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """Key, id and text of each document, and its whole row in one column, where no name can clash."""
    return docs.select(_row_key().alias("row_key"), "doc_id", "text", F.struct("*").alias("row"))


def _changed(docs: DataFrame, cleaned: DataFrame) -> DataFrame:
    """``docs`` with the changed texts put in; a null one removes its document."""
    edits = cleaned.dropDuplicates(["row_key"]).withColumn("edited", F.lit(True))
    joined = _keyed(docs).join(edits, "row_key", "left").where("edited is null or changed is not null")
    fresh = {"text": F.coalesce("changed", "text")}
    if "n_chars" in docs.columns:
        fresh["n_chars"] = F.when(F.col("edited"), F.length("changed").cast("long")).otherwise(F.col("row.n_chars"))
    return joined.select(*[fresh.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", cut_benchmarks),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
