import numpy as np
import pytest
from pyspark.sql import functions as F

from flatscope.llm import centroid_clusters, jobs, vector_codes

KIND = "vec_id bigint, embedding array<double>, label string, code int"
ODD = [(7000, None), (7001, []), (7002, [1.0] * 5), (7003, [float("nan")] * 8), (7004, [float("inf")] + [0.0] * 7), (7005, [None] * 8)]


def vectors(spark, points, odd=ODD):
    """Vectors with odd rows, and columns named like those of the operators."""
    rows = [(i, list(map(float, p))) for i, p in enumerate(points)] + odd
    return spark.createDataFrame([(i, v, "xy"[i % 2] if i % 5 else None, 9) for i, v in rows], KIND)


def clumps(n, length, seed=3):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(6, length))[rng.integers(0, 6, n)] + rng.normal(scale=0.2, size=(n, length))
    points[n // 2:n // 2 + 40] = points[0]  # repeated vectors
    return points


def plain_kmeans(points, centroids, rounds):
    """Nearest centroids by comparing all pairs, ties to the smaller number."""
    nearest = lambda: ((points[:, None] - centroids) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = nearest().argmin(axis=1)
        for c in np.unique(own):
            centroids[c] = [int(s) // int((own == c).sum()) for s in points[own == c].sum(axis=0)]
    return nearest().argmin(axis=1), nearest().min(axis=1), centroids


def test_clusters_match_comparing_all_pairs(spark):
    points = clumps(500, 8)
    found, centroids = centroid_clusters.cluster(spark, vectors(spark, points), 8, k=9, rounds=4, start_order=F.col("vec_id") * -1)
    whole = np.floor(points * 256).astype(int)
    own, distance, expected = plain_kmeans(whole, whole[::-1][:9].copy(), 4)
    assert (centroids == expected).all()
    assert sorted(map(tuple, found.collect())) == list(zip(range(500), own.tolist(), distance.tolist()))


def test_few_or_no_vectors(spark):
    few = vectors(spark, np.ones((3, 8)))
    found, centroids = centroid_clusters.cluster(spark, few, 8, k=9, rounds=2, start_order=F.col("vec_id"))
    assert len(centroids) == 3 and sorted(map(tuple, found.collect())) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert centroid_clusters.cluster(spark, few.limit(0), 8, k=9, rounds=2, start_order=F.col("vec_id"))[0].count() == 0
    coded, books = vector_codes.compress(spark, few, keep=["vec_id"], places=4)
    assert books.shape == (4, 3, 2) and {tuple(r.code) for r in coded.collect()} == {(0, 0, 0, 0)}
    assert vector_codes.compress(spark, few.limit(0), keep=["vec_id"])[0].count() == 0


def test_huge_components_keep_their_distances_within_a_long(spark):
    huge = vectors(spark, [[1e300] * 8, [-1e300] * 8, [0] * 8])
    found, _ = centroid_clusters.cluster(spark, huge, 8, k=1, rounds=0, start_order=F.col("vec_id"))
    assert sorted(r.distance for r in found.collect()) == [0, 8 << 54, 8 << 56]


def test_codes_match_comparing_all_entries(spark):
    points = clumps(600, 8)
    coded, books = vector_codes.compress(spark, vectors(spark, points), keep=["vec_id", "code"], places=4, entries=16, rounds=6)
    whole = np.floor(points * 4096).astype(int)
    parts = [plain_kmeans(whole[:, i:i + 2], whole[:16, i:i + 2].copy(), 6) for i in range(0, 8, 2)]
    assert (books == np.stack([centroids for _, _, centroids in parts])).all()
    codes, errors = np.stack([own for own, _, _ in parts], axis=1), sum(distance for _, distance, _ in parts)
    got = sorted((r.kept.vec_id, r.kept.code, r.code, r.error) for r in coded.collect())
    assert got == [(i, 9, c, e) for i, (c, e) in enumerate(zip(codes.tolist(), errors.tolist()))]


@pytest.mark.parametrize("spread", [2, 5, 1000])
def test_balls_settle_ties_like_a_full_comparison(spread):
    rng = np.random.default_rng(spread)
    parts, entries = rng.integers(-spread, spread, (400, 3)), rng.integers(-spread, spread, (12, 3))
    entries[7] = entries[2]
    every = ((parts[:, None] - entries) ** 2).sum(axis=2)
    codes, distance = vector_codes.nearest_entries(parts, rng.integers(0, 12, 400), entries)
    assert (codes == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_a_length_that_parts_cannot_share_fails(spark):
    with pytest.raises(ValueError):
        vector_codes.compress(spark, vectors(spark, np.ones((2, 7)), odd=[]), keep=["vec_id"], places=4)


def test_digests_and_sums_over_labels_and_clusters(spark, scratch):
    table = vectors(spark, clumps(300, 64))
    table.write.parquet(f"{scratch}/embeddings.parquet")
    rows = jobs.compress_vectors(spark, scratch).collect()
    label = {r.vec_id: r.label for r in table.collect()}
    total = {}
    for r in rows:
        total[label[r.vec_id]] = total.get(label[r.vec_id], 0) + r.error
    assert len(rows) == 300 and all(r.label_error == total[label[r.vec_id]] and len(r.code) == 16 for r in rows)
    rows = jobs.cluster_vectors(spark, scratch).collect()
    assert len(rows) == 300 and {r.inertia for r in rows} == {sum(r.distance for r in rows)}
    assert sum({r.cluster: r.cluster_inertia for r in rows}.values()) == rows[0].inertia
