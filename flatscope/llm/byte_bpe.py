"""Byte-level BPE encoding and decoding with recursive queries inside each task.

Every Python worker opens its own in-memory DuckDB, which holds the vocabulary
as a merge table: pair of ids -> merged id, where a lower id is an
earlier merge. A word is a set of (word, position, token) rows. The recursive
query joins neighbouring tokens with the merge table and contracts each word's
leftmost lowest-ranked pair, until no pair of the word is in the table.

One contraction a step would take as many steps as a very long word has
letters. Long words therefore use a second query, which contracts every pair
that has the lowest rank within the longest token's reach, leftmost first where
such pairs overlap. The tokens are the same: another contraction could only take
a letter of the pair first as part of a token that reaches it, through pairs of
lower ranks. The query runs a bounded number of steps at a time, because a
recursive query keeps the rows of all its steps.

Decoding joins token rows with the vocabulary and concatenates their bytes in
token order.

Texts repeat their words, so a worker keeps the words it has encoded, up to a
fixed number of bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
BATCH_CHARS = 2_000_000
KEPT_BYTES = 80_000_000  # of encoded words, with what Python needs to hold them
_WORD_OVERHEAD = 200
WORDS_PER_QUERY = 8_000
LONG_WORD_BYTES = 100
LONG_WORDS_BYTES = 200_000  # of long words contracted together
ROWS_PER_QUERY = 2_000_000  # of all steps over long words

# ``place`` is a token's place among all words, which lie 128 places apart.
_CONTRACT_LEFTMOST = """
WITH RECURSIVE step(n, place, token) AS (
    SELECT 0, word * 128 + pos, token FROM start_tokens
  UNION ALL
    SELECT s.n + 1, s.place - (s.place > b.place)::INT,
           CASE WHEN s.place = b.place THEN b.merged ELSE s.token END
    FROM step s
    JOIN (SELECT word, (min(rank_place) >> 32)::INT AS merged, (min(rank_place) & 4294967295)::INT AS place
          FROM (SELECT l.place >> 7 AS word, (m.merged::BIGINT << 32) | l.place AS rank_place
                FROM step l
                JOIN step r ON r.place = l.place + 1
                JOIN merges m ON m.pair = (l.token::BIGINT << 32) | r.token)
          GROUP BY word) b ON b.word = s.place >> 7
    WHERE s.place <> b.place + 1)
SELECT last.word, token
FROM step JOIN (SELECT place >> 7 AS word, max(n) AS n FROM step GROUP BY ALL) last
  ON last.word = step.place >> 7 AND last.n = step.n
ORDER BY place
"""

# ``near`` is the lowest rank that can decide whether a pair is contracted; ``run`` is a row of overlapping equal pairs.
_CONTRACT_ALL = """
WITH RECURSIVE step(n, word, pos, token) AS (
    SELECT 0, word, pos, token FROM start_tokens
  UNION ALL
    SELECT n + 1, word, pos, CASE WHEN take THEN merged ELSE token END
    FROM (
        SELECT *, coalesce(lag(take) OVER (PARTITION BY word ORDER BY pos), false) AS eaten
        FROM (
            SELECT n, word, pos, token, merged,
                   coalesce(merged = near AND merged = first_value(near) OVER of_run
                            AND row_number() OVER of_run % 2 = 1, false) AS take
            FROM (
                SELECT *, min(merged) OVER (PARTITION BY word ORDER BY pos
                                            ROWS BETWEEN {reach} PRECEDING AND {reach} FOLLOWING) AS near,
                       sum(starts::INT) OVER (PARTITION BY word ORDER BY pos) AS run
                FROM (
                    SELECT *, merged IS DISTINCT FROM lag(merged) OVER (PARTITION BY word ORDER BY pos) AS starts,
                           count(merged) OVER (PARTITION BY word) AS open_pairs
                    FROM (SELECT *, lead(token) OVER (PARTITION BY word ORDER BY pos) AS next_token
                          FROM step WHERE n < {steps}) p
                    LEFT JOIN merges m ON m.pair = (p.token::BIGINT << 32) | p.next_token)
                WHERE open_pairs > 0)
            WINDOW of_run AS (PARTITION BY word, run ORDER BY pos)))
    WHERE NOT eaten)
SELECT word, token FROM step
QUALIFY n = max(n) OVER (PARTITION BY word)
ORDER BY word, pos
"""

_DECODE = """
SELECT t.word, string_agg(v.shown, '' ORDER BY t.pos)
FROM start_tokens t JOIN vocabulary v ON v.id = t.token
GROUP BY t.word
"""


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token, a blank and its id on each line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in rank_file.splitlines() if line.strip())}


def _shown(token: bytes) -> str:
    """One character per byte, beyond the control characters, so that SQL strings can hold any bytes."""
    return "".join(chr(256 + b) for b in token)


class WordCodec:
    """A vocabulary in one worker's DuckDB, with the words encoded and decoded so far."""

    def __init__(self, rank_file: bytes):
        ranks = read_ranks(rank_file)
        self.reach = max(map(len, ranks))
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.single = {token: np.int32(i).tobytes() for token, i in ranks.items()}
        self.encoded: dict[str, bytes] = {}
        self.kept = 0
        self.split = regex.compile(SPLIT_PATTERN).findall
        pairs = np.array([(ranks[t[:k]], ranks[t[k:]], i) for t, i in ranks.items()
                          for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks],
                         dtype=np.int32).reshape(-1, 3)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "1GB", "temp_directory": ""})
        self._store("merges", pair=pairs[:, 0].astype(np.int64) << 32 | pairs[:, 1], merged=pairs[:, 2])
        self._store("vocabulary", id=np.array(list(ranks.values()), dtype=np.int32),
                    shown=[_shown(t) for t in ranks])

    def _store(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _store_tokens(self, tokens: np.ndarray, lengths: np.ndarray) -> None:
        """Token-position rows of consecutive words."""
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        self._store("start_tokens", word=np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
                    pos=(np.arange(len(tokens)) - starts).astype(np.int32), token=tokens)

    def _contract(self, tokens: np.ndarray, lengths: np.ndarray, query: str) -> tuple[np.ndarray, np.ndarray]:
        """Contract consecutive words, given and returned as their tokens and the length of each."""
        self._store_tokens(tokens, lengths)
        done = self.db.execute(query).fetchnumpy()
        return done["token"].astype(np.int32), np.bincount(done["word"], minlength=len(lengths))

    def _contract_words(self, words: list[bytes], long_words: bool) -> list[bytes]:
        """Each word's ids, as the bytes of an int32 array."""
        tokens, lengths = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)], np.array([len(w) for w in words])
        if long_words:
            before = None
            while len(tokens) != before:
                before = len(tokens)
                steps = max(1, ROWS_PER_QUERY // before)
                tokens, lengths = self._contract(tokens, lengths, _CONTRACT_ALL.format(reach=self.reach, steps=steps))
        else:
            tokens, lengths = self._contract(tokens, lengths, _CONTRACT_LEFTMOST)
        ends, raw = 4 * np.cumsum(lengths), tokens.tobytes()
        return [raw[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of ``words`` to those kept."""
        raw = {w: w.encode() for w in words}
        self.encoded.update((w, self.single[r]) for w, r in raw.items() if r in self.single)
        for long_words in (False, True):
            own = [w for w, r in raw.items() if r not in self.single and (len(r) > LONG_WORD_BYTES) == long_words]
            for part in _by_size([len(raw[w]) for w in own], LONG_WORDS_BYTES if long_words else BATCH_CHARS):
                self.encoded.update(zip(own[part], self._contract_words([raw[w] for w in own[part]], long_words)))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if self.kept > KEPT_BYTES:
            self.encoded.clear()
            self.kept = 0
        words = [self.split(t) for t in texts]
        new = list(set().union(*words).difference(self.encoded))
        for i in range(0, len(new), WORDS_PER_QUERY):
            self._learn(new[i:i + WORDS_PER_QUERY])
        self.kept += sum(_WORD_OVERHEAD + 5 * len(w) for w in new)
        return [np.frombuffer(b"".join(map(self.encoded.__getitem__, own)), dtype=np.int32) for own in words]

    def decode(self, texts: list[np.ndarray]) -> list[bytes]:
        """The bytes of each text, from its ids."""
        self._store_tokens(np.concatenate([np.zeros(0, np.int32), *texts]), np.array([len(t) for t in texts]))
        shown = dict(self.db.execute(_DECODE).fetchall())
        return [shown.get(i, "").encode("utf-16-le")[::2] for i in range(len(texts))]


@lru_cache(maxsize=1)
def _codec(rank_file: bytes) -> WordCodec:
    """One codec per Python worker, which later tasks of the same worker go on using."""
    return WordCodec(rank_file)


def _by_size(lengths: list[int], most: int = BATCH_CHARS) -> Iterator[slice]:
    """Consecutive slices of at most ``most``, or of one longer item."""
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > most:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield slice(start, len(lengths))


def encoder(spark: SparkSession, rank_file: bytes) -> Callable[[Column], Column]:
    """A column function from a string to its token ids (``array<int>``).

    ``rank_file`` is the content of the rank file; its size is the vocabulary's.
    A null text counts as empty, and an empty text has no ids. Special tokens
    in a text are ordinary text.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            out = [ids for part in _by_size([len(t) for t in texts]) for ids in codec.encode(texts[part])]
            ends = np.cumsum([0, *map(len, out)], dtype=np.int64).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(out or [np.zeros(0, np.int32)])))
    # The ids feed several columns; Spark copies a deterministic function into each of them.
    return encode.asNondeterministic()


def decoder(spark: SparkSession, rank_file: bytes) -> Callable[[Column], Column]:
    """A column function from token ids to the bytes they stand for (``binary``); null ids count as none."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for batch in batches:
            texts = [np.zeros(0, np.int32) if not ids.is_valid
                     else ids.values.to_numpy(zero_copy_only=False).astype(np.int32) for ids in batch]
            yield pa.array([raw for part in _by_size([4 * len(t) for t in texts])
                            for raw in codec.decode(texts[part])], type=pa.binary())
    return decode


def round_trip(spark: SparkSession, rank_file: bytes) -> Callable[[Column], Column]:
    """A column function from a string to its token ids and the bytes that they decode to.

    Both come from one worker per task, which holds the vocabulary once. Null and
    empty texts have no ids and no bytes.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(shared.value)
        for batch in batches:
            texts, ids, decoded = [t or "" for t in batch.to_pylist()], [np.zeros(0, np.int32)], []
            for part in _by_size([len(t) for t in texts]):
                found = codec.encode(texts[part])
                ids += found
                decoded += codec.decode(found)
            ends = np.cumsum([len(i) for i in ids], dtype=np.int64).astype(np.int32)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                                              pa.array(decoded, type=pa.binary())], ["ids", "decoded"])
    return both.asNondeterministic()
