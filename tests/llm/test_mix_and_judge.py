import random
import re
from collections import Counter, defaultdict

import numpy as np
from rows import ODD_TEXTS, documents, text

from flatscope.llm import jobs, mixing, quality, toxicity, url_templates
from flatscope.llm.url_templates import Rule


def test_targets_share_what_small_sources_cannot_give():
    got = mixing.targets({"a": 100, "b": 1000, "c": 1000}, {"a": 5, "b": 2, "c": 1}, 3150, 2)
    assert got == {"a": 200, "b": 2950 * 2 / 3, "c": 2950 / 3}


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, text(i, rng.randint(5, 300)), rng.choice(("a", "b", "b", "b", "c", "d", None))) for i in range(900)]
    rows += [(1000 + i, t, "b") for i, t in enumerate(ODD_TEXTS[:5])]
    docs = documents(spark, rows)
    got = mixing.mix(spark, docs, jobs.source_weights).collect()
    assert sorted(got) == sorted(mixing.mix(spark, docs, jobs.source_weights).collect())
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    taken, target, sizes = defaultdict(int), {}, defaultdict(int)
    for r in got:
        taken[r.source] += r.taken
        sizes[r.source] += r.size
        target[r.source] = r.target
    assert abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1
    for s in target:
        assert abs(taken[s] - target[s]) <= max(0.02 * target[s], 300), s


def test_statistics_of_texts():
    def plain(t):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (t or "").split("\n") if x.split()]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(covered))
    for t in [*ODD_TEXTS[:5], "a b c a b c", "a a a a", "x\nx\n\n\nx #1 <b>", *(text(i, 200, 3) for i in range(5))]:
        assert quality.text_statistics(t) == plain(t)


def test_quality_keeps_normal_texts_and_rejects_junk(spark):
    rows = [(i, text(i, 60 + i), "a" if i % 3 else None) for i in range(200)]
    rows += [(500 + i, "&&& ".join(text(i, 80).split()), "a") for i in range(10)]
    rows += [(600 + i, t, "b") for i, t in enumerate(ODD_TEXTS)]
    got = {r.doc_id: r for r in quality.judge(spark, documents(spark, rows)).collect()}
    assert all(got[i].kept for i in range(200))
    assert not any(got[i].kept for i in got if i >= 500)
    assert not got[500].base_failed and got[600].base_failed
    assert quality.judge(spark, documents(spark, [])).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults among made-up prose.
    rng = np.random.default_rng(0)
    insults = ("zorkface", "grumbler", "vilewit")
    rows, toxic = [], []
    for i in range(1500):
        words = text(i, 60).split()
        if i % 8 == 0:
            toxic.append(i)
            for at in rng.integers(0, 60, 2):
                words[at] = insults[rng.integers(3)]
        rows.append((i, " ".join(words), "s"))
    docs = documents(spark, rows)
    known = spark.createDataFrame([(i,) for i in toxic if i < 700], "doc_id bigint")
    model = toxicity.train(docs.where("doc_id < 1000"), known, 1 / 8)
    score = toxicity.scorer(spark, model)
    got = {r[0]: r[1] for r in docs.select("doc_id", score("text")).collect()}
    assert all(got[i] >= 0.7 for i in toxic) and all(s < 0.7 for i, s in got.items() if i % 8)
    odd = documents(spark, [(i, t, "s") for i, t in enumerate(ODD_TEXTS)])
    assert all(0 <= r[0] < 0.7 for r in odd.select(score("text")).collect())
    assert toxicity.train(docs, known.limit(0), 0.1).weights == {}


def test_urls(spark):
    rules = [Rule("org", "/", False), Rule("example.org", "/es/", True), Rule("com", "/ads/", True), Rule("com", "/news/", False)]
    urls = ["http://A.example.ORG/es/1?x", "https://example.org/en", "ftp://notexample.org/es/2#a", None, "no address", "x://", "http://a.com/ads/7"]
    urls += [f"http://shop.com/{kind}/{i}" for i in range(60) for kind in ("ads", "news", "other")]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id bigint, url string, template string")
    got = {r.page_id: r for r in url_templates.judge(spark, pages, rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(7)] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en", "org/", "allow"),
        ("notexample.org", "/es/2", "org/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.com", "/ads/7", "com/ads/", "block")]
    assert {got[7 + k].template for k in range(0, 180, 3)} == {"/ads/*"}
    assert url_templates.judge(spark, pages.limit(0), rules).count() == 0


def test_sections_without_labels_do_not_follow_blocked_ones(spark):
    rules = [Rule("com", "/fr/", False), Rule("com", "/de/", True)]
    counts = {"few.com": {"de": 150, "fr": 300, "en": 9550}, "none.com": {"de": 40, "en": 3000, "": 1}}
    urls = [f"http://{host}/{part}/{i}" if part else f"http://{host}/" for host, parts in counts.items()
            for part, n in parts.items() for i in range(n)]
    for some in (urls, [u for u in urls if "none.com" in u]):  # in the second table every labelled page is blocked
        pages = spark.createDataFrame(list(enumerate(some)), "page_id bigint, url string")
        got = url_templates.judge(spark, pages, rules).collect()
        assert len(got) == len(some)
        assert all((r.verdict == "block") == r.path.startswith("/de/") for r in got)


def test_deep_sections_are_told_apart(spark):
    # Below the fourth segment, one host mixes blocked and allowed sections; pages outside the rules follow their likes.
    deep = "/a/b/c/d/e"
    rules = [Rule("x.com", f"{deep}/bad/1", True), Rule("x.com", f"{deep}/good/1", False)]
    paths = [f"{deep}/{kind}/{lead}{i:03}" for kind in ("bad", "good") for lead, n in (("1", 90), ("2", 20)) for i in range(n)]
    pages = spark.createDataFrame([(i, f"http://x.com{p}") for i, p in enumerate(paths)], "page_id bigint, url string")
    got = url_templates.judge(spark, pages, rules).collect()
    assert len(got) == len(paths)
    assert sum(r.rule is None for r in got) == 40
    assert all((r.verdict == "block") == ("/bad/" in r.path) for r in got)


def test_quality_distances_match_numpy(spark):
    rows = [(i, text(i, 60 + i % 50) + " #" * (i % 7), "a" if i % 4 else "b") for i in range(120)]
    docs = documents(spark, rows)
    got = {r.doc_id: r for r in quality.judge(spark, docs, core_share=1.0, steps=1).collect()}
    groups = defaultdict(list)
    for i, t, source in rows:
        n, chars, symbols, lines, repeated = quality.text_statistics(t)
        groups[source].append((i, [np.log(chars / n), np.sqrt(symbols / n), min(10 * lines / n, 1), repeated / n]))
    for members in groups.values():  # with the whole group as its core, the estimate is the plain covariance
        x = np.array([v for _, v in members])
        inverse = np.linalg.inv(np.cov(x.T, bias=True) + np.diag(np.square(quality.SPREAD)))
        off = x - x.mean(axis=0)
        for (i, _), d in zip(members, np.einsum("ij,jk,ik->i", off, inverse, off)):
            assert abs(got[i].distance - d) < 1e-6 * max(1, d)
