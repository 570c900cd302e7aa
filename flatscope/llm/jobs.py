"""Jobs over the corpus tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm import (byte_bpe, centroid_clusters, line_dedup, mixing, multi_index, ngram_join, quality, token_counts,
                           toxicity, url_templates, vector_codes, word_languages, zip_warc)
from flatscope.llm.common import read, stored, whole_sum
from flatscope.operators.lookups import sized_broadcast

RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = [url_templates.Rule("org", "/", False), url_templates.Rule("example.org", "/es/", True),
             url_templates.Rule("example.org", "/en/1", True), url_templates.Rule("com", "/fr/", False),
             url_templates.Rule("com", "/de/", True)]
MASKS = {"<email>": r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+", "<number>": r"\+?\d(?:[ -]?\d){8,}"}


def rank_file(tokenizer_dir: str | None = None) -> bytes:
    """The vocabulary's rank file from ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE).read_bytes()


def source_weights(sources: list) -> dict:
    """Weights 5, 2 and 1, repeating over the ordered sources."""
    return {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to source weights: the words that the mix takes from each document."""
    mixed = mixing.mix(spark, read(spark, tables_dir, "documents"), source_weights, share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the lines that nearly repeat an earlier line of the corpus."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(spark, docs)


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near-duplicate texts, and how many documents are similar to it."""
    return ngram_join.near_duplicates(spark, read(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of both results show changes between runs."""
    found = with_tokens_and_bytes(spark, read(spark, tables_dir, "documents"), rank_file(tokenizer_dir))
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def with_tokens_and_bytes(spark: SparkSession, docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, the token ids of each whole text, and the bytes that they decode to."""
    return docs.select("doc_id", byte_bpe.round_trip(spark, ranks)("text").alias("found")).select("doc_id", "found.*")


def with_tokens(spark: SparkSession, docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text."""
    return docs.select("doc_id", byte_bpe.encoder(spark, ranks)(F.col("text")).alias("ids"))


def held_out() -> Column:
    """Whether a document's labels are kept for testing: about a third, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn from confirmed toxic documents and unlabelled text, leaving out what is held out for testing."""
    known = labels.where(~held_out() & F.col("toxic").isNotNull())
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return toxicity.train(docs.where(~held_out()), known.where("toxic = 1"), prior)


def score_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity score of every document."""
    docs = read(spark, tables_dir, "documents")
    score = toxicity.scorer(spark, toxicity_model(docs, read(spark, tables_dir, "labels")))
    return (docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether rules and outlier test keep it."""
    return quality.judge(spark, read(spark, tables_dir, "documents"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_templates.judge(spark, read(spark, tables_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in ZIP packages of WARC records, and list the records read back from them."""
    manifest = zip_warc.write_packages(spark, read(spark, tables_dir, "pages"))
    return zip_warc.read_packages(manifest).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def count_masked_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document before and after masking mail addresses and long numbers.

    ``encoded_chars`` is how much text had to be encoded again for the new count.
    """
    ranks = rank_file(tokenizer_dir)
    build, edit = token_counts.tree_builder(spark, ranks), token_counts.editor(spark, ranks)
    text = F.coalesce("text", F.lit(""))
    return (read(spark, tables_dir, "documents")
            .select("doc_id", text.alias("text"), build(text).alias("tree"), token_counts.masking(MASKS)(text).alias("edits"))
            .withColumn("new", F.when(F.size("edits") > 0, edit("text", "tree", "edits")))
            .select("doc_id", F.get("tree.tokens", F.lit(1)).cast("bigint").alias("n_tokens"), F.size("edits").alias("n_edits"),
                    F.coalesce(F.get("new.tree.tokens", F.lit(1)), F.get("tree.tokens", F.lit(1))).cast("bigint").alias("n_tokens_masked"),
                    F.coalesce("new.encoded_chars", F.lit(0)).alias("encoded_chars")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return multi_index.search(spark, read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def _digest(numbers) -> str:
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An eight-part code for every vector, with its error and that of all vectors of its label."""
    coded, codebooks = vector_codes.compress(spark, read(spark, tables_dir, "embeddings"), keep=["vec_id", "label"])
    hexadecimal = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    coded = stored(spark, coded.select("kept.vec_id", "kept.label", hexadecimal.alias("code"), "error"), "coded-vectors")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(whole_sum("error").alias("label_error"))
    return (coded.join(sized_broadcast(by_label), F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(_digest(codebooks)).alias("codebooks_sha256")))


def detect_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from the labelled ones that are not held out for testing."""
    docs = read(spark, tables_dir, "documents")
    languages = word_languages.labeller(spark, word_languages.train(docs.where(~held_out())))
    return (docs.select("doc_id", held_out().alias("held_out"), languages("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def cluster_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, its distance to the centroid, and the summed distances."""
    vectors, length = read(spark, tables_dir, "embeddings"), 64
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found, centroids = centroid_clusters.cluster(spark, vectors, length, k=40, rounds=5, start_order=by_hash)
    found = stored(spark, found, "clustered-vectors")
    sums = found.groupBy("cluster").agg(whole_sum("distance").alias("inertia")).collect()  # one row per cluster
    inertia = min(sum(row["inertia"] for row in sums), (1 << 63) - 1)
    clusters = spark.createDataFrame([(row["cluster"], row["inertia"], inertia, _digest(centroids[row["cluster"]])) for row in sums],
                                     "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (found.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
