import base64
import hashlib
import io
import zipfile

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from flatscope.llm import multi_index, zip_warc


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 16))
    points[100:400] = points[5]  # many copies of one vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    got = multi_index.search(spark, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 20 == 0)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    points = points.astype(np.float32).astype(float)
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, rows in found.items():
        scores = points @ points[q]
        scores[q] = -np.inf
        assert len(rows) == 20 and rows == sorted(rows, key=lambda r: (-r[1], r[0]))
        assert np.allclose([s for _, s in rows], scores[[i for i, _ in rows]])
        hits += np.sum(np.array([s for _, s in rows]) >= np.sort(scores)[-20] - 1e-9)
    assert hits / (20 * len(found)) >= 0.9


def test_no_task_group_holds_all_queries(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(rng.normal(size=(600, 8)))], "vec_id bigint, embedding array<double>")
    search = lambda: sorted(map(tuple, multi_index.search(spark, vectors, F.col("vec_id") % 2 == 0, k=5).collect()))
    whole, sizes, grouped = search(), [], PandasCogroupedOps.applyInPandas

    def counted(self, function, schema):
        keys = [F.col(c) for c in ("to_shelf", "to_block") if c in self._gd2._df.columns]
        sizes.append(self._gd2._df.groupBy(*keys).count().agg(F.max("count")).first()[0])
        return grouped(self, function, schema)
    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", counted)
    monkeypatch.setattr(multi_index, "QUERIES_PER_BLOCK", 50)
    monkeypatch.setattr(multi_index, "ENTRIES_PER_SHELF", 70)
    monkeypatch.setattr(multi_index, "FIRST_VISIT", 40)
    monkeypatch.setattr(multi_index, "VISIT_GROWTH", 3)
    assert search() == whole
    assert len(sizes) > 2 and max(s or 0 for s in sizes) <= 100  # a round can be without visits


def test_few_vectors(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id bigint, embedding array<double>")
    got = multi_index.search(spark, rows, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(2, 1.0), (1, 0.0)]
    assert multi_index.search(spark, rows.limit(0), F.col("vec_id") == 0).count() == 0


def test_packages_are_zip_files_and_read_by_range():
    out = io.BytesIO()
    writer = zip_warc.PackageWriter(out)
    for name, data in (("a", b"first"), ("b", b"")):
        writer.open(name)
        writer.write(data)
        writer.close_member()
    writer.finish()
    assert zipfile.ZipFile(out).read("a") == b"first" and zipfile.ZipFile(out).testzip() is None
    found = zip_warc.members(out, len(out.getvalue()))
    assert out.getvalue()[found["a"].start:][:found["a"].size] == b"first" and found["b"].size == 0
    plain = io.BytesIO()  # without ZIP64 records, with a comment and a compressed member
    with zipfile.ZipFile(plain, "w") as z:
        z.writestr("stored", b"xyz")
        z.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        z.comment = b"note"
    found = zip_warc.members(plain, len(plain.getvalue()))
    assert list(found) == ["stored"] and plain.getvalue()[found["stored"].start:][:3] == b"xyz"


def test_pages_come_back_from_their_archives(spark):
    html = [None, "", "<p>\u00e9</p>\r\n\r\nx", "same", "same", "same", "y" * 200_000]
    pages = spark.createDataFrame([(i, "http://x/\r\nA: b" if i else None, h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    got = {r.page_id: r for r in zip_warc.read_packages(zip_warc.write_packages(spark, pages)).collect()}
    first = [0, 0, 2, 3, 3, 3, 6]
    for i, h in enumerate(html):
        raw, r = (h or "").encode(), got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first[i] == i else ("revisit", first[i]))
        assert r.payload == (raw if first[i] == i else None)
    assert zip_warc.read_packages(zip_warc.write_packages(spark, pages.limit(0))).count() == 0
    kinds = {r.page_id: r.record_type for r in zip_warc.read_packages(zip_warc.write_packages(spark, pages, min_bytes=4)).collect()}
    assert kinds[1] == "response" and kinds[4] == "revisit"
