import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from flatscope.llm import jobs, word_languages
from tests.conftest import tables_dir
from tests.llm.rows import ODD_TEXTS

# Made-up languages: each builds its words from syllables of its own.
SYLLABLES = {"aa": ("ka", "lo", "mi", "ner"), "bb": ("sch", "ung", "eit", "ver"), "cc": ("él", "eau", "oi", "que")}


def prose(lang: str, words: int, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def documents(spark, rows):
    """Rows with a column named like one of the result."""
    return spark.createDataFrame([(i, t, lang, "x") for i, (t, lang) in enumerate(rows)], "doc_id bigint, text string, lang string, score string")


def test_forward_backward_sums_over_all_labellings():
    rng = np.random.default_rng(1)
    lengths, moves = np.array([3, 0, 1, 4]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(8, 3))
    labels, counts = word_languages.forward_backward(scores, lengths, moves)
    expected, transitions, start = np.zeros((8, 3)), np.zeros((3, 3)), 0
    for n in lengths:
        ways = list(itertools.product(range(3), repeat=int(n)))
        weights = np.array([np.exp(sum(scores[start + i, x] for i, x in enumerate(way)) + sum(moves[a, b] for a, b in zip(way, way[1:]))) for way in ways])
        for way, weight in zip(ways, weights / weights.sum()):
            for i, x in enumerate(way):
                expected[start + i, x] += weight
            for a, b in zip(way, way[1:]):
                transitions[a, b] += weight
        start += n
    assert np.allclose(labels, expected) and np.allclose(counts, transitions)


def test_letter_features_do_not_depend_on_other_words():
    alone = [sorted(word_languages.letter_features([w])[1]) for w in ("a", "ver", "eau")]
    owners, found = word_languages.letter_features(["a", "ver", "eau"])
    assert [sorted(found[owners == i]) for i in range(3)] == alone
    assert len(word_languages.letter_features([])[0]) == 0


def test_words_are_labelled_where_languages_switch(spark):
    known = documents(spark, [(prose(lang, 60, i), lang) for i in range(40) for lang in SYLLABLES] + [(t, "aa") for t in ODD_TEXTS[:3]] + [("x", None)])
    model = word_languages.train(known)
    assert model.languages == ["aa", "bb", "cc"]
    parts = [prose("aa", 30, 99), prose("bb", 50, 99), prose("cc", 20, 99)]
    texts = [" ".join(parts), *ODD_TEXTS, prose("cc", 3, 98), "123 一"]
    label = word_languages.labeller(spark, model)
    rows = documents(spark, [(t, None) for t in texts]).select("doc_id", "text", label(F.col("text")).alias("found")).orderBy("doc_id").collect()
    spans = rows[0].found.spans
    assert [s.lang for s in spans] == ["aa", "bb", "cc"] and rows[0].found.lang == "bb"
    assert "".join(texts[0][s.begin:s.end] for s in spans) == texts[0]
    for expected, span in zip(parts, spans):
        assert abs(len(expected) - len(texts[0][span.begin:span.end].strip())) <= 15  # at most two words off
    assert [r.found.lang for r in rows[1:4]] == ["und"] * 3 and all(0 <= r.found.score <= 1 for r in rows)
    assert rows[-2].found.lang == "cc" and rows[-1].found.lang != "und"
    assert word_languages.train(known.limit(0)) is None
    nothing = documents(spark, [("x", None)]).select(word_languages.labeller(spark, None)("text").alias("found")).first().found
    assert (nothing.lang, nothing.score, nothing.spans) == ("und", 0.0, [])


def test_held_out_documents_get_their_language(spark):
    d = tables_dir("sf0.01")
    truth = spark.read.parquet(f"{d}/documents.parquet").select("doc_id", "lang")
    rows = jobs.detect_languages(spark, d).join(truth, "doc_id").where("held_out AND lang_pred <> 'und'").collect()
    assert len(rows) > 100 and sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97
