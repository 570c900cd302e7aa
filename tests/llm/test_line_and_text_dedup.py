from collections import defaultdict

from rows import ODD_TEXTS, documents, text

from flatscope.llm import line_dedup, ngram_join
from flatscope.llm.components import connected_components


def _jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0


def _expected_lines(rows):
    lines = [(i, n, set(x.split())) for i, t in rows for n, x in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[2]]
    return {(i, n) for k, (i, n, words) in enumerate(lines) if any(_jaccard(words, y[2]) >= 0.8 for y in lines[:k])}


def test_repeated_lines_match_brute_force(spark):
    rows = []
    for i in range(60):
        lines = text(i % 45, 60 + i % 7, 5 + i % 9).split("\n")
        if i % 3 == 0:  # one word differs from an earlier document's line
            lines[0] = text(i % 15, 60, 12).split("\n")[0].rsplit(" ", 1)[0] + f" new{i}"
        rows.append((i, "\n".join(lines) + "\nthe end\nof it"))
    got = {(r.doc_id, r.line_no) for r in line_dedup.repeated_lines(spark, documents(spark, [(i, t, "s") for i, t in rows])).collect()}
    assert got == _expected_lines(rows)
    assert got


def test_near_copies_after_unlike_lines_form_few_pairs(spark, monkeypatch):
    shared = text(1, 200, 1).split("\n")
    shared = list(dict.fromkeys(shared))[:12]
    rows = [(0, "\n".join(shared), "s")] + [(i, " ".join([*shared, f"name{i}"]), "s") for i in range(1, 2001)]
    pairs, stored = [], line_dedup.stored

    def counted(spark, df, purpose, **options):
        out = stored(spark, df, purpose, **options)
        if purpose == "line-pairs":
            pairs.append(out.count())
        return out
    monkeypatch.setattr(line_dedup, "stored", counted)
    got = {(r.doc_id, r.line_no) for r in line_dedup.repeated_lines(spark, documents(spark, rows)).collect()}
    assert got == {(i, 0) for i in range(2, 2001)}
    assert sum(pairs) < 5 * len(rows)


def test_groups_of_near_copies_form_few_candidates(spark, monkeypatch):
    words = [f"word{i}" for i in range(30)]
    rows = [(i, " ".join([*words, f"name{i}"]), "s") for i in range(400)]
    formed, candidates = [], line_dedup._candidates

    def counted(*args):
        out = candidates(*args)
        formed.append(out.count())
        return out
    monkeypatch.setattr(line_dedup, "_candidates", counted)
    assert line_dedup.repeated_lines(spark, documents(spark, rows)).count() == 399
    assert sum(formed) < len(words) * len(rows)


def test_lines_that_share_many_words_meet_once_and_without_python_workers(spark, monkeypatch):
    words = [f"word{i}" for i in range(30)]
    rows = [(i, " ".join([*words, f"name{i}"]), "s") for i in range(20)]
    formed, plans, candidates, stored = [], [], line_dedup._candidates, line_dedup.stored

    def counted(*args):
        out = candidates(*args)
        formed.append((out.count(), out.select("line", "other").distinct().count()))
        return out

    def planned(spark, df, purpose, **options):
        plans.append(df._jdf.queryExecution().toString())
        return stored(spark, df, purpose, **options)
    monkeypatch.setattr(line_dedup, "_candidates", counted)
    monkeypatch.setattr(line_dedup, "stored", planned)
    assert line_dedup.repeated_lines(spark, documents(spark, rows)).count() == 19
    assert sum(n for n, _ in formed) == sum(n for _, n in formed) > 0
    assert not [p for p in plans if "InArrow" in p or "EvalPython" in p]


def test_words_with_equal_short_hashes_differ(spark):
    docs = documents(spark, [(0, "word50830", "s"), (1, "word123705", "s")])  # equal in Spark's 32-bit hash
    assert line_dedup.repeated_lines(spark, docs).count() == 0


def test_documents_keep_their_columns_and_other_lines(spark):
    rows = [(i, t, "s") for i, t in enumerate(ODD_TEXTS)] + [(50, "first of all\nsame text here\n\nlast one", None)]
    docs = documents(spark, rows)
    out = line_dedup.drop_repeated_lines(spark, docs)
    assert out.columns == [*docs.columns, "lines_removed"]
    found = {r.doc_id: (r.text, r.lines_removed) for r in out.collect()}
    assert len(found) == len(rows)
    assert found[50] == ("first of all\n\nlast one", 1)
    assert found[0] == (None, 0) and found[2] == (" \t\n", 0)
    assert found[7] == ("same text here", 0) and found[8] == ("", 1)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert line_dedup.drop_repeated_lines(spark, none).count() == 0
    assert ngram_join.near_duplicates(spark, none).count() == 0


def _grams(t):
    words = (t or "").split()
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rows = [(i, text(i, 80), "s") for i in range(40)]
    for i in range(400, 720):  # more near copies than a block holds, and some exact ones
        words = text(3, 80).split()
        if i % 4:
            words[i % 80] = f"edit{i}"
        rows.append((i, " ".join(words), "s"))
    rows += [(900 + i, t, None) for i, t in enumerate(["one two", "one two", "", None, "three", " "])]
    got = {r.doc_id: (r.class_id, r.links) for r in ngram_join.near_duplicates(spark, documents(spark, rows)).collect()}
    sets = {i: _grams(t) for i, t, _ in rows}
    near = defaultdict(set)
    for i in sets:
        for j in sets:
            if i < j and _jaccard(sets[i], sets[j]) >= 0.8:
                near[i].add(j), near[j].add(i)
    assert {i: n for i, (_, n) in got.items()} == {i: len(near[i]) for i in sets}
    assert all(got[i][0] == got[j][0] for i in near for j in near[i])
    assert got[400][0] == 3 and got[900][0] == got[901][0] == 900 and got[902] == (902, 0)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    got = {r.id: r.component for r in connected_components(spark, links).collect()}
    assert got == {i: 0 for i in range(51)} | {100: 100, 101: 100}
