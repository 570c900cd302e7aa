"""Near-duplicate texts by a Jaccard join on word n-grams with Bayesian candidate pruning.

A text is the set of its n-grams of words. Texts with equal sets form a class,
and only one text of each class is compared. MinHash values lead to candidates:
two texts meet if a whole band of their values agrees. Their other values are
then compared a few at a time. After each step, the posterior distribution of
the similarity tells how likely the pair still reaches the threshold, and it is
dropped once that is unlikely. The rest are verified on the full n-gram sets.

Large groups of near copies have far too many pairs to write down. Tasks
compare blocks of texts with each other, and emit only enough links to keep
similar texts connected, and the number of similar texts for each one. Both
passes work alike: the first one joins candidates into families, the second one
verifies all pairs within each family.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.llm.common import WORD, stored
from flatscope.llm.components import connected_components
from flatscope.operators.lookups import sized_broadcast

BANDS, ROWS = 25, 4
VALUES = BANDS * ROWS
BLOCK = 256  # texts that a task compares at a time
_STEP = 20  # MinHash values compared between two looks at the posterior
_find_words = re.compile(WORD).findall


def shingles(text: str | None, n: int) -> np.ndarray:
    """Distinct 64-bit hashes of the text's word n-grams; a shorter text is one n-gram of all its words."""
    words = _find_words(text or "")
    if not words:
        return np.zeros(0, dtype=np.uint64)
    known = {w: int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8).digest(), "little") for w in set(words)}
    codes = np.array([known[w] for w in words], dtype=np.uint64)
    size = min(n, len(words))
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):  # order counts: each place has its own odd factor
        total = _mix(total * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(codes) - size + 1 + i])
    return np.unique(total)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values, so that like inputs get unlike outputs."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_SEEDS = _mix(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def minhash(grams: np.ndarray) -> np.ndarray:
    """The least value of each of VALUES hash functions over a set, shortened to 32 bits."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(grams), 2048):
        part = grams[start:start + 2048]
        scattered = part[None, :] * _SEEDS[:, None]
        scattered ^= scattered >> np.uint64(29)
        scattered *= np.uint64(0xBF58476D1CE4E5B9)
        least = np.minimum(least, scattered.min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


@lru_cache(maxsize=8)
def least_matches(similarity: float, tolerance: float) -> list[int]:
    """How many of the first _STEP, 2 * _STEP, ... values must agree for a pair to stay.

    The prior of the similarity is uniform. A pair is dropped when the posterior
    probability of reaching ``similarity`` is below ``tolerance``.
    """
    s = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(_STEP, VALUES + 1, _STEP):
        for agree in range(n + 1):
            weight = agree * np.log(s) + (n - agree) * np.log1p(-s)
            weight = np.exp(weight - weight.max())
            if weight[s >= similarity].sum() >= tolerance * weight.sum():
                out.append(agree)
                break
    return out


def likely_pairs(a: np.ndarray, b: np.ndarray, similarity: float, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs between two blocks of MinHash rows that may reach ``similarity``."""
    i, j = (x.ravel() for x in np.indices((len(a), len(b))))
    agree = np.zeros(len(i), dtype=np.int16)
    for k, least in enumerate(least_matches(similarity, tolerance)):
        part = slice(k * _STEP, (k + 1) * _STEP)
        agree += (a[i, part] == b[j, part]).sum(axis=1, dtype=np.int16)
        stay = agree >= least
        i, j, agree = i[stay], j[stay], agree[stay]
    return i, j


def similar_pairs(a: list[np.ndarray], b: list[np.ndarray], i: np.ndarray, j: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the pairs ``a[i], b[j]`` of sorted n-gram sets reach ``similarity``, exactly."""
    keep = np.zeros(len(i), dtype=bool)
    if not len(i):
        return keep
    rows = [a[x] for x in range(len(a))] + [b[x] for x in range(len(b))]
    sizes = np.array([len(r) for r in rows])
    owner = np.repeat(np.arange(len(rows)), sizes)
    _, gram, count = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    shared = count[gram] > 1
    owner, gram = owner[shared], np.unique(gram[shared], return_inverse=True)[1]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    both = np.zeros((len(a), len(b)), dtype=np.float32)
    width = 8192
    for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        low, high = np.searchsorted(gram, [start, start + width])
        part = np.zeros((len(rows), width), dtype=np.float32)
        part[owner[low:high], gram[low:high] - start] = 1
        both += part[:len(a)] @ part[len(a):].T
    common = both[i, j]
    return common >= similarity * (sizes[i] + sizes[len(a) + j] - common) - 1e-6


def spanning(i: np.ndarray, j: np.ndarray, size: int) -> list[int]:
    """Positions of links that connect all that the links ``i``-``j`` connect, without a circle."""
    root, out = list(range(size)), []
    for k, (x, y) in enumerate(zip(i.tolist(), j.tolist())):
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[max(x, y)] = min(x, y)
            out.append(k)
    return out


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("similar", pa.int64())])


def _compare_groups(rows: DataFrame, group: str, width: int, compare: Callable) -> DataFrame:
    """Compare the texts (``id``, ``data``) of each group with each other, block by block.

    A group of ``members`` texts is cut into blocks by id hash. Each pair of
    blocks is a group of its own, whose tasks hold two blocks at a time.
    ``compare`` takes the data of two blocks and returns the positions of their
    similar pairs. Returns links ``a``-``b``, and rows with a null ``b`` that
    carry how many ``similar`` texts ``a`` has there, weighted by ``copies``.
    """
    blocks = F.ceil(F.col("members") / width).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = (rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select(group, F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "own", "id", "copies", "data"))
    keys = [group, "x", "y"]

    def links(left: list, right: list, same: bool) -> Iterator[pa.RecordBatch]:
        i, j = compare([r[2] for r in left], [r[2] for r in right])
        if same:
            i, j = i[i < j], j[i < j]
        if not len(i):
            return
        ids = np.array([r[0] for r in left] + ([] if same else [r[0] for r in right]))
        copies = np.array([r[1] for r in left] + ([] if same else [r[1] for r in right]))
        j = j if same else j + len(left)
        similar = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        tree, found = spanning(i, j, len(ids)), np.flatnonzero(similar)
        yield pa.RecordBatch.from_pydict({
            "a": np.concatenate([ids[i[tree]], ids[found]]), "b": [*ids[j[tree]].tolist(), *[None] * len(found)],
            "similar": np.concatenate([np.zeros(len(tree)), similar[found]]).astype(np.int64)}, schema=_LINKS)

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sides = None, ([], [])

        def finish():
            x, y = sides
            if key is None or not x:
                return
            step = 2 * width  # hashes deal blocks unevenly
            for p in range(0, len(x), step):
                for q in range(p if key[1] == key[2] else 0, len(x if key[1] == key[2] else y), step):
                    other = x if key[1] == key[2] else y
                    yield from links(x[p:p + step], other[q:q + step], key[1] == key[2] and p == q)
        for frame in frames:
            columns = [frame.column(c).to_pylist() for c in (*keys, "own", "id", "copies", "data")]
            for *now, side, text, copies, data in zip(*columns):
                if now != key:
                    yield from finish()
                    key, sides = now, ([], [])
                sides[side != now[1]].append((text, copies, data))
        yield from finish()
    return (dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a bigint, b bigint, similar bigint"))


def near_duplicates(spark: SparkSession, docs: DataFrame, n: int = 5, similarity: float = 0.8,
                    tolerance: float = 1e-4) -> DataFrame:
    """Group texts whose word n-gram sets have a Jaccard similarity of ``similarity`` or more.

    Takes ``doc_id`` and ``text`` and returns ``doc_id``, ``class_id`` (the
    smallest id among all texts that similar pairs connect) and ``links`` (how
    many other rows are similar to this one). Texts without a word, and null
    ones, are similar to nothing. ``tolerance`` is the posterior probability
    below which a candidate is dropped.
    """
    @F.arrow_udf("struct<set_id:binary,signature:binary>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sets = [shingles(t, n) for t in batch.to_pylist()]
            yield pa.StructArray.from_arrays([
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], type=pa.binary()),
                pa.array([minhash(s).tobytes() if len(s) else None for s in sets], type=pa.binary())], names=["set_id", "signature"])

    signed = stored(spark, docs.where("doc_id IS NOT NULL").select("doc_id", sign("text").alias("s")).select("doc_id", "s.*"), "signatures")
    classes = stored(spark, signed.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("signature").alias("data")), "text-classes")

    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda b: F.xxhash64(b, F.substring("data", b * ROWS * 4 + 1, F.lit(ROWS * 4))))
    keyed = classes.select("id", F.explode(band).alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    meeting = stored(spark, keyed.join(shared, "bucket"), "buckets")
    candidates = meeting.join(classes.select("id", "copies", "data"), "id")

    def likely(a: list[bytes], b: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        matrix = lambda rows: np.frombuffer(b"".join(rows), dtype=np.uint32).reshape(-1, VALUES)
        return likely_pairs(matrix(a), matrix(b), similarity, tolerance)
    links = _compare_groups(candidates, "bucket", BLOCK, likely).where("b IS NOT NULL").select("a", "b").distinct()
    families = connected_components(spark, stored(spark, links, "likely-links"))

    sizes = families.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    members = stored(spark, families.join(sizes, "component").join(classes, "id"), "families")
    texts = (docs.select(F.col("doc_id").alias("id"), "text")
             .join(sized_broadcast(members.select("id")), "id", "left_semi").join(members, "id").dropDuplicates(["id"])
             .select("component", "members", "id", "copies", F.struct("text", F.col("data").alias("signature")).alias("data")))

    def verified(a: list[dict], b: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        i, j = likely([r["signature"] for r in a], [r["signature"] for r in b])
        sets = lambda rows, used: [shingles(r["text"], n) if k in used else np.zeros(0, np.uint64) for k, r in enumerate(rows)]
        good = similar_pairs(sets(a, set(i.tolist())), sets(b, set(j.tolist())), i, j, similarity)
        return i[good], j[good]
    found = stored(spark, _compare_groups(texts, "component", BLOCK, verified), "links")
    grouped = connected_components(spark, found.where("b IS NOT NULL").select("a", "b"))
    counted = found.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("similar").alias("similar"))
    known = (classes.drop("data").join(grouped, "id", "left").join(counted, "id", "left")
             .select("set_id", F.coalesce("component", "id").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("similar", F.lit(0))).alias("links")))
    return (signed.select("doc_id", "set_id").join(known, "set_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")))
