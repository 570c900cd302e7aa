"""The language of every word in texts that may switch languages.

A linear-chain conditional random field labels the words of a text. A word's own
evidence comes from its beginnings and endings (affixes), the letter sequences
inside it (n-grams), and lexicons of each language's frequent words. Learned
transitions tell how readily one language follows another. The forward-backward
algorithm combines both into the probability of each language for each word,
given the whole text.

The model is trained with numpy on a bounded sample of passages, taken evenly
from all over the sampled texts. Two passages at a time form a training
sequence, often of two languages, so that the model meets switches. Tasks then
label whole texts, and all texts of a batch advance together, word by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatscope.operators.ranking import top_n_within

UNKNOWN = "und"
PASSAGE_WORDS = 12
PASSAGES_PER_TEXT = 6
BATCH_CHARS = 2_000_000
KEPT_WORDS = 300_000
_BUCKETS = 1 << 16
_AFFIXES, _NGRAMS = (2, 3, 4, 5), (2, 3)  # lengths, of which an affix counts the word's edge
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")


@dataclass(frozen=True)
class LanguageModel:
    """Weights by letter feature and by lexicon, and of each language following another."""

    languages: list[str]
    letters: np.ndarray
    lexicons: dict[str, list[int]]
    in_lexicon: np.ndarray
    transitions: np.ndarray


def letter_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed affixes and n-grams of each word: pairs of a word's number and a feature, by word."""
    letters = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words], dtype=np.int64)
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left = np.repeat(lengths, lengths) - place  # letters from here to the word's end
    owners, found, value = [], [], np.zeros(len(letters), dtype=np.uint64)
    for n in range(1, max(_AFFIXES) + 1):
        value = value[:len(letters) - n + 1] * np.uint64(1_000_003) + letters[n - 1:]
        inside = left[:len(value)] >= n
        at_edge = (place[:len(value)] == 0) | (left[:len(value)] == n)
        chosen = np.flatnonzero(inside & (at_edge if n not in _NGRAMS else True)) if n > 1 else []
        if len(chosen):
            owners.append(word[chosen])
            found.append((value[chosen] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64) % _BUCKETS)
    if not owners:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    owners, found = np.concatenate(owners), np.concatenate(found)
    order = np.argsort(owners, kind="stable")
    return owners[order], found[order]


def _lexicon_matrix(words: list[str], lexicons: dict[str, list[int]], languages: int) -> np.ndarray:
    """Whether each word is in the lexicon of each language."""
    out = np.zeros((len(words), languages))
    for i, word in enumerate(words):
        out[i, lexicons.get(word, [])] = 1
    return out


def _sums(owners: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Rows of ``values`` added up by owner."""
    return np.stack([np.bincount(owners, column, minlength=size) for column in values.T], axis=1)


def word_scores(words: list[str], model: LanguageModel) -> np.ndarray:
    """The evidence of each word for each language, whatever its neighbours."""
    owners, found = letter_features(words)
    return (_sums(owners, model.letters[found], len(words))
            + _lexicon_matrix(words, model.lexicons, len(model.languages)) @ model.in_lexicon)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and the expected number of each transition.

    ``scores`` holds the words of all texts one after another, ``lengths`` the number of words of each text.
    """
    order = np.argsort(-lengths, kind="stable")
    first, falling = (np.cumsum(lengths) - lengths)[order], -lengths[order]
    longest = int(lengths.max(initial=0))
    running = np.searchsorted(falling, -np.arange(1, longest + 1), side="right")  # texts with a word at each place
    own = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -50))
    move = np.exp(transitions)
    before, after = np.empty_like(own), np.ones_like(own)
    state = None
    for place in range(longest):
        at = first[:running[place]] + place
        state = own[at] if place == 0 else (state[:len(at)] @ move) * own[at]
        state /= state.sum(axis=1, keepdims=True)
        before[at] = state
    for place in range(longest - 2, -1, -1):
        at = first[:running[place + 1]] + place
        state = (after[at + 1] * own[at + 1]) @ move.T
        after[at] = state / state.sum(axis=1, keepdims=True)
    labels = before * after
    labels /= labels.sum(axis=1, keepdims=True)
    last = np.zeros(len(own), dtype=bool)
    last[np.cumsum(lengths)[lengths > 0] - 1] = True
    here = np.flatnonzero(~last)
    onward = after[here + 1] * own[here + 1]
    weight = 1 / np.einsum("ni,ij,nj->n", before[here], move, onward, optimize=True)
    return labels, move * ((before[here] * weight[:, None]).T @ onward)


def _passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Up to PASSAGES_PER_TEXT runs of words from evenly spaced places of each text."""
    for batch in batches:
        out = []
        for text in batch.to_pylist():
            words = _WORD.findall((text or "").lower())
            starts = np.linspace(0, max(0, len(words) - PASSAGE_WORDS), PASSAGES_PER_TEXT).astype(int)
            out.append([words[s:s + PASSAGE_WORDS] for s in np.unique(starts)] if words else [])
        yield pa.array(out, type=pa.list_(pa.list_(pa.string())))


def fit(passages: dict[str, list[list[str]]], steps: int = 60, rate: float = 0.1, decay: float = 1e-4,
        lexicon_words: int = 300) -> LanguageModel:
    """Maximise the likelihood of the passages' languages (Adam steps over all sequences)."""
    languages = sorted(passages)
    rows = [(words, label) for label, name in enumerate(languages) for words in passages[name]]
    mixed = [rows[i] for i in np.random.default_rng(0).permutation(len(rows))]
    frequent = [Counter(chain.from_iterable(passages[name])).most_common(lexicon_words) for name in languages]
    lexicons: dict[str, list[int]] = {}
    for label, entries in enumerate(frequent):
        for word, count in entries:
            if count > 1:
                lexicons.setdefault(word, []).append(label)
    text = [word for words, _ in mixed for word in words]
    truth = np.repeat([label for _, label in mixed], [len(words) for words, _ in mixed])
    sizes = np.array([len(words) for words, _ in mixed] + [0] * (len(mixed) % 2)).reshape(-1, 2).sum(axis=1)
    vocabulary = sorted(set(text))
    number = {word: i for i, word in enumerate(vocabulary)}
    word = np.array([number[w] for w in text])
    owners, found = letter_features(vocabulary)
    in_lexicon = _lexicon_matrix(vocabulary, lexicons, len(languages))
    one = np.eye(len(languages))
    inner = np.ones(len(text), dtype=bool)
    inner[np.cumsum(sizes) - 1] = False
    inner = np.flatnonzero(inner)
    true_moves = one[truth[inner]].T @ one[truth[inner + 1]]
    weights = [np.zeros((_BUCKETS, len(languages))), np.zeros((len(languages), len(languages))), np.zeros((len(languages), len(languages)))]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        scores = _sums(owners, weights[0][found], len(vocabulary)) + in_lexicon @ weights[1]
        labels, moves = forward_backward(scores[word], sizes, weights[2])
        by_word = _sums(word, labels - one[truth], len(vocabulary)) / len(text)
        slopes = [_sums(found, by_word[owners], _BUCKETS), in_lexicon.T @ by_word, (moves - true_moves) / len(text)]
        for i, slope in enumerate(slopes):
            slope = slope + decay * weights[i] / len(languages)
            mean[i], square[i] = 0.9 * mean[i] + 0.1 * slope, 0.99 * square[i] + 0.01 * slope * slope
            weights[i] = weights[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.99 ** step)) + 1e-6)
    return LanguageModel(languages, weights[0], lexicons, weights[1], weights[2])


def train(docs: DataFrame, most_texts: int = 400) -> LanguageModel | None:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``): at most ``most_texts`` texts of each language.

    Those with the lowest id hashes are taken. Rows without a language, or without a word, teach nothing. Without any
    other row there is no model.
    """
    known = docs.where("lang IS NOT NULL AND doc_id IS NOT NULL")
    chosen = top_n_within(known.select("doc_id", "lang"), ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")], most_texts)
    rows = (known.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
            .select("doc_id", "lang", F.arrow_udf(_passages, "array<array<string>>")("text").alias("passages")).collect())
    passages: dict[str, list[list[str]]] = {}
    for row in sorted(rows):
        passages.setdefault(row["lang"], []).extend(row["passages"])
    passages = {lang: found for lang, found in passages.items() if found}
    return fit(passages) if passages else None


class _Labeller:
    """A model in one task, with the scores of the words met so far."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)))

    def label(self, texts: list[str]) -> Iterator[dict]:
        """Spans of one language each, and the language that most words of a text probably have."""
        if len(self.number) > KEPT_WORDS:
            self.forget()
        words = [_WORD.findall(t.lower()) for t in texts]
        new = sorted(set().union(*words).difference(self.number))
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.scores = np.concatenate([self.scores, word_scores(new, self.model)])
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        word = np.fromiter(map(self.number.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=lengths.sum())
        labels, _ = forward_backward(self.scores[word], lengths, self.model.transitions)
        best = labels.argmax(axis=1)
        ends = np.cumsum(lengths)
        for text, start, end in zip(texts, (ends - lengths).tolist(), ends.tolist()):
            if start == end:
                yield {"lang": UNKNOWN, "score": 0.0, "spans": []}
                continue
            share = labels[start:end].mean(axis=0)
            switches = [0, *(np.flatnonzero(np.diff(best[start:end])) + 1).tolist()]
            cuts = [0]
            if len(switches) > 1:
                places = [m.start() for m in _WORD.finditer(text)]
                cuts += [places[s] for s in switches[1:]]
            yield {"lang": self.model.languages[share.argmax()], "score": min(1.0, float(share.max())),
                   "spans": [{"begin": a, "end": b, "lang": self.model.languages[best[start + s]]}
                             for a, b, s in zip(cuts, [*cuts[1:], len(text)], switches)]}


def labeller(spark: SparkSession, model: LanguageModel | None) -> Callable[[Column], Column]:
    """A column function from a text to its languages.

    ``lang`` is the language that the text's words most probably have on average,
    and ``score`` that average probability. ``spans`` cut the text where its
    language changes (``begin`` and ``end`` count characters). A text that is
    null or has no letter, and any text without a model, has the language
    ``und``, the score 0 and no spans.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, spans array<struct<begin:int,end:int,lang:string>>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
            [("begin", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))])
        tagger = _Labeller(shared.value) if shared.value else None
        for batch in batches:
            texts, out, part, size = batch.to_pylist(), [], [], 0
            for i, text in enumerate(texts):
                part.append(text or "")
                size += len(part[-1])
                if size > BATCH_CHARS or i == len(texts) - 1:
                    out.extend(tagger.label(part) if tagger else ({"lang": UNKNOWN, "score": 0.0, "spans": []} for _ in part))
                    part, size = [], 0
            yield pa.array(out, type=kind)
    # The struct feeds several columns; Spark copies a deterministic function into each of them.
    return label.asNondeterministic()
