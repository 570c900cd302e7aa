"""The corpus pipeline: from raw documents to token ids, in stages that each leave a written table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm import byte_bpe, jobs, line_dedup, mixing, ngram_join, toxicity
from flatscope.llm.common import WORD, read, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject.

    Null and empty texts count as texts without words. Rows without an id are scored like others.
    """
    score = toxicity.scorer(spark, jobs.toxicity_model(docs, read(spark, tables_dir, "labels")))
    return docs.withColumn("_score", score(F.col("text"))).where("_score < 0.7").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier one; ``n_chars`` follows the text.

    A document that loses all its words this way is a copy of earlier ones, and goes.
    """
    left = line_dedup.drop_repeated_lines(spark, docs)
    left = left.where(F.col("text").isNull() | (F.col("lines_removed") == 0) | F.col("text").rlike(WORD))
    return left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("bigint"))
                           .otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id stay, and so do null texts and those without a word, which are like nothing else.
    """
    copies = ngram_join.near_duplicates(spark, docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix takes it.

    Every row is mixed by itself, also without an id or with one that others have. Texts without words
    take no room in a mix; they get the copies of the smallest documents.
    """
    rows = stored(spark, docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    copies = (mixing.mix(spark, rows, jobs.source_weights, keep=("_row",)).where("copies > 0")
              .select("_row", F.sequence(F.lit(1), F.col("copies")).alias("_copies")))
    return rows.join(copies, "_row").select(*docs.columns, F.explode("_copies").alias("_copy")).drop("_copy")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, their number, and whether they decode to exactly its text.

    A null text has no ids and counts as empty.
    """
    found = (docs.select("doc_id", "text", byte_bpe.round_trip(spark, jobs.rank_file())("text").alias("_found"))
             .select("doc_id", "text", "_found.*"))
    intact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return found.select("doc_id", "ids", F.size("ids").alias("n_tokens"), intact.alias("intact"))


STAGES = [("toxicity", drop_toxic), ("line dedup", drop_repeated_lines), ("n-gram Jaccard join", drop_near_duplicates),
          ("mixing sources to target weights", mix_to_weights), ("byte-level BPE encoding and decoding", encode)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on ``documents``; each stage reads the table that the one before it wrote."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
