"""Removal of lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, hashed and in an order that puts rare ones first. Lines whose
word sets are similar then hold some pair of neighbouring words in common, with nothing between
them in either line: each word that only one of them has breaks few such pairs, so one is left
among the first pairs of both. These pairs are the keys of a line. Two words together are far more
selective than one, and stay so in large collections, where most single words are frequent.

Keys that only one line has are dropped early. Shared keys only lead to a candidate if the two
sizes allow the similarity (length filter), and if a parity sketch doesn't already show too many
differing words. Each two lines meet at one of their shared keys only. Candidates are verified on
the full word sets, the nearest one of each line first, and the others only where that one isn't
similar.

A line needs just one earlier match to go. Keys that many lines share are treated
first: their lines are compared with the earliest one, then with more and more of the
earliest ones that are still open. This settles groups of near copies without forming
their pairs. A single join then compares the lines left open with everything else.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatscope.llm.common import discard, stored
from flatscope.operators.lookups import sized_broadcast

_FEW_OPEN = 1024  # so many open lines of a word may be compared with all its lines
_LONG = 64  # lines of more words need a wider sketch
_SPACE = " \t\n\x0b\x0c\r"


def _split(line: Column) -> Column:
    """The words of a line."""
    others = "\t\n\x0b\x0c\r"  # rare within a line, and splitting by a single character is faster
    spaced = F.when(reduce(or_, [line.contains(c) for c in others]), F.translate(line, others, " " * len(others))).otherwise(line)
    return F.array_remove(F.split(spaced, " "), "")


def _words(line: Column) -> Column:
    """The distinct words of a line, as 64-bit hashes."""
    return F.array_distinct(F.transform(_split(line), lambda w: F.xxhash64(w)))


def _rare_first(line: Column) -> Column:
    """The distinct words of a line as whole numbers in ascending order.

    Long words tend to have the small numbers, as they are rare in most languages. Any common order
    finds all similar lines; a good one finds few others.
    """
    return F.sort_array(F.array_distinct(F.transform(_split(line), lambda w: F.call_function(
        "shiftrightunsigned", F.xxhash64(w), 2 * F.least(F.octet_length(w), F.lit(12))))))


def _differ() -> Column:
    """In how many words the lines of two postings differ at least."""
    every, upper = (F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}")) for c in ("every", "upper"))
    return F.when(F.least("x.n", "y.n") > _LONG, F.bit_count(every.bitwiseXOR(upper)) + F.bit_count(upper)).otherwise(F.bit_count(every))


def _possible(similarity: float) -> Column:
    """Whether two postings of one word may belong to similar lines, ``y`` being the earlier one."""
    n, m = F.col("x.n"), F.col("y.n")
    return ((F.col("x.word") == F.col("y.word")) & (F.struct("y.doc_id", "y.line_no") < F.struct("x.doc_id", "x.line_no"))
            & (m >= similarity * n - 1e-9) & (n >= similarity * m - 1e-9)
            & (_differ() <= (n + m) * (1 - similarity) / (1 + similarity) + 1e-9))


def _nearest(candidates: DataFrame) -> DataFrame:
    """For each ``line``, the ``other`` one whose sketch is nearest, and whether there are ``more``."""
    return candidates.groupBy("line").agg(F.min_by("other", "differ").alias("other"), (F.min("other") < F.max("other")).alias("more"))


def _candidates(later: DataFrame, earlier: DataFrame, possible: Column) -> DataFrame:
    """Each ``line`` of ``later`` postings with the ``other`` lines of ``earlier`` ones that may be similar.

    Lines that share many keys meet only at the smallest of them.
    """
    return (later.alias("x").join(earlier.alias("y"), possible & ~F.arrays_overlap("x.before", "y.before"))
            .select(F.col("x.line").alias("line"), F.col("y.line").alias("other"), _differ().alias("differ")))


def _verified(spark: SparkSession, pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The lines of stored ``pairs`` whose ``other`` line is similar, checked on all their words."""
    asked = stored(spark, pairs.select("line").union(pairs.select("other")).distinct(), "line-ids")
    words = stored(spark, texts.join(sized_broadcast(asked), "line", "left_semi").dropDuplicates(["line"])
                   .select("line", _words(F.col("text")).alias("words")), "line-words")
    other = words.select(F.col("line").alias("other"), F.col("words").alias("other_words"))
    shared = F.size(F.array_intersect("words", "other_words"))
    similar = shared >= similarity * (F.size("words") + F.size("other_words") - shared) - 1e-9
    matches = stored(spark, pairs.join(words, "line").join(other, "other").where(similar).select("line").distinct(), "line-matches")
    for spent in (asked, words):
        discard(spark, spent)
    return matches


def _described(lines: DataFrame, similarity: float) -> DataFrame:
    """``lines`` with two sketches, the number of distinct words and the keys in place of their ``text``.

    In a sketch each word flips a bit, so that two lines differ in no fewer words than bits. The first has
    64 bits for all words. In long lines too many words share a bit, so the second has the flips of half of
    the words; together they make 128 bits.
    """
    # Of x's pairs, each word that y lacks breaks two and each that only y has breaks one. Up to a similarity of 0.5, that may be all.
    in_key = 2 if similarity > 0.5 else 1
    n_keys = F.least(F.col("n"), F.floor(in_key * (1 - similarity) * F.col("n") + 1e-9) + 1).cast("int")
    first = F.slice("words", F.lit(1), n_keys)
    keys = F.transform(first, lambda word, i: F.xxhash64(word, F.get("words", i - 1))) if in_key == 2 else first
    flip = "shiftleft(1L, CAST(w & 63 AS INT))"
    kept = [c for c in lines.columns if c != "text"]
    return (lines.select(*kept, _rare_first(F.col("text")).alias("words")).withColumn("n", F.size("words"))
            .select(*kept, F.expr(f"aggregate(words, 0L, (s, w) -> s ^ {flip})").alias("every"),
                    F.expr(f"IF(n > {_LONG}, aggregate(words, 0L, (s, w) -> IF(w & 64 = 0, s, s ^ {flip})), 0L)").alias("upper"),
                    "n", keys.alias("keys")))


def _prefix() -> Column:
    """Aggregate: the keys of a line in ascending order."""
    return F.sort_array(F.collect_list("word")).alias("prefix")


def _with_shared_keys(lines: DataFrame) -> DataFrame:
    """The ``lines`` that share a key with another one, with only such keys, as ``prefix``."""
    keys = lines.select("line", F.explode("keys").alias("word")).withColumn("lines", F.count(F.lit(1)).over(Window.partitionBy("word")))
    shared = keys.where("lines > 1").groupBy("line").agg(_prefix())
    return lines.drop("keys").join(shared, "line")


def _postings(prefixes: DataFrame) -> DataFrame:
    """One row per line and key of its prefix, with the smaller keys that the line has as well."""
    others = [c for c in prefixes.columns if c != "prefix"]
    return (prefixes.select(*others, "prefix", F.posexplode("prefix").alias("place", "word"))
            .select(*others, "word", F.slice("prefix", F.lit(1), F.col("place")).alias("before")))


def _matches(spark: SparkSession, prefixes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Lines that are similar to an earlier one: first those of words that many lines share, then all others.

    ``texts`` has the ``text`` of every ``line``. Few lines are ever candidates, so their words are found again when needed.
    """
    postings = _postings(prefixes)
    settled, crowded, heads_per_word, spent = prefixes.select("line").where("false"), postings, 1, []
    while True:
        left = crowded.join(sized_broadcast(settled), "line", "left_anti")
        few = min(_FEW_OPEN, 32 * heads_per_word)  # most groups of near copies are settled by their earliest line
        counts = stored(spark, left.groupBy("word").agg(F.count(F.lit(1)).alias("open")).where(F.col("open") > few), "open-words")
        if counts.isEmpty():
            break
        left = stored(spark, left.join(sized_broadcast(counts), "word"), "open-postings")
        for table in spent:
            discard(spark, table)
        place = F.row_number().over(Window.partitionBy("word").orderBy("doc_id", "line_no"))
        first = left.withColumn("turn", place).where(F.col("turn") <= heads_per_word)
        heads = stored(spark, _postings(first.groupBy(*[c for c in prefixes.columns if c != "prefix"]).agg(_prefix())), "open-heads")
        pairs = stored(spark, _nearest(_candidates(left, sized_broadcast(heads), _possible(similarity))), "line-pairs")
        found = _verified(spark, pairs, texts, similarity)
        settled, spent = stored(spark, settled.union(found), "settled-lines"), [left, heads, counts, pairs]
        # Words whose open lines were all compared with each other are done.
        crowded, heads_per_word = left.where(F.col("open") > heads_per_word).drop("open"), 32 * heads_per_word
    known = sized_broadcast(settled.withColumn("closed", F.lit(1)))
    marked = _postings(prefixes.join(known, "line", "left")
                       .withColumn("is_open", F.when(F.col("closed").isNull(), 1).otherwise(0)).drop("closed"))
    # Says x.is_open = 1, but names both sides: so neither is filtered first, and one shuffle serves both.
    still_open = 2 * F.col("x.is_open") + F.col("y.is_open") >= 2
    pairs = stored(spark, _nearest(_candidates(marked, marked, _possible(similarity) & still_open)), "line-pairs")
    found = _verified(spark, pairs, texts, similarity)
    missed = stored(spark, pairs.where("more").join(sized_broadcast(found), "line", "left_anti").select("line"), "missed-lines")
    again = stored(spark, _postings(prefixes.join(sized_broadcast(missed), "line", "left_semi")), "missed-postings")
    others = stored(spark, _candidates(sized_broadcast(again), _postings(prefixes), _possible(similarity))
                    .select("line", "other").distinct(), "line-pairs")
    return settled.union(found).union(_verified(spark, others, texts, similarity))


def repeated_lines(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The lines of ``docs`` (``doc_id``, ``text``) that are similar to an earlier line.

    Lines are in the order of ``doc_id`` and then of the text. Returns
    ``doc_id``, ``text_id`` (a hash of the text, which tells rows of one id
    apart) and ``line_no``, from 0. Lines without a word match nothing.
    """
    rows = (docs.where("doc_id IS NOT NULL")
            .select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
            .where(F.ltrim("text", F.lit(_SPACE)) != "").withColumn("line", F.xxhash64("text")))
    here = F.struct("doc_id", "line_no")
    copied = stored(spark, rows.groupBy("line").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("copies"))
                    .where("copies > 1"), "copied-lines")
    # Most lines occur once. Equal rows can hold the first copy of a line more than once.
    found = (rows.join(sized_broadcast(copied.select("line", "first")), "line", "left").where(F.col("first").isNull() | (here == F.col("first")))
             .select("line", "doc_id", "line_no", F.col("first").isNotNull().alias("copied"), "text"))
    described = stored(spark, _described(found, similarity), "lines")
    lines = described.where("NOT copied").union(described.where("copied").dropDuplicates(["line"])).drop("copied")
    prefixes = stored(spark, _with_shared_keys(lines), "line-prefixes")
    discard(spark, described)
    matched = _matches(spark, prefixes, rows.select("line", "text"), similarity).withColumn("matched", F.lit(True))
    repeated = stored(spark, copied.select("line", "first").join(matched, "line", "full"), "repeated-lines")
    for spent in (copied, prefixes):
        discard(spark, spent)
    return (rows.drop("text").join(sized_broadcast(repeated), "line")
            .where(F.col("matched").isNotNull() | (here != F.col("first"))).select("doc_id", "text_id", "line_no"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with each line removed that is similar to an earlier line of any document.

    Adds ``lines_removed``, in place of a column of that name. Documents stay, even with nothing left of their
    text. Null texts stay null. Rows that repeat an id and its text count as
    one document, and rows without an id keep their text.
    """
    gone = stored(spark, repeated_lines(spark, docs, similarity).distinct().groupBy("doc_id", F.col("text_id").alias("_text_id"))
                  .agg(F.collect_list("line_no").alias("_gone")), "removed-lines")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    return (docs.withColumn("_text_id", F.xxhash64("text")).join(sized_broadcast(gone), ["doc_id", "_text_id"], "left")
            .withColumns({"text": F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
                F.array_join(kept, "\n")),
                "lines_removed": F.coalesce(F.size("_gone"), F.lit(0))})
            .select(*[c for c in docs.columns if c != "lines_removed"], "lines_removed"))
