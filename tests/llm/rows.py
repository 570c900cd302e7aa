"""Small tables that the tests build, odd rows included."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to") for b in ("bel", "dor", "fin", "gam", "hul", "jek")]


def text(seed: int, words: int, line: int = 12) -> str:
    """Made-up prose: ``words`` random words in lines of ``line``."""
    rng = random.Random(seed)
    chosen = [rng.choice(WORDS) + rng.choice(("", "a", "en", "is")) for _ in range(words)]
    return "\n".join(" ".join(chosen[i:i + line]) for i in range(0, words, line))


def documents(spark, rows):
    """A documents table with a column whose name an operator might use itself."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x") for i, t, s in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, line string")


ODD_TEXTS = [None, "", " \t\n", "one", "a\u00e9\u65e5\u672c \x00 \x1c b", "word " * 20_000, "x" * 5_000, "same text here", "same text here"]
