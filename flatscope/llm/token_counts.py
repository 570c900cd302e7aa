"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree over its text. The leaves are stretches of a
few hundred characters that end where white space follows another character. No
piece of the tokenizer's split pattern crosses such a place, so tokens of a leaf
can be counted on their own. Inner nodes hold the sums of characters and tokens
below them; the root has the document's count.

An edit walks down the tree to the leaves that it touches. The character before
and the one after the edit count as touched, because a leaf's end depends on
them. Only those leaves are encoded again, and the sums above them updated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flatscope.llm.byte_bpe import SPLIT_PATTERN, read_ranks

LEAF_CHARS = 256
TREE_TYPE = "struct<chars:array<int>,tokens:array<int>>"
EDIT_TYPE = "array<struct<start:int,end:int,text:string>>"
_leaf_end = regex.compile(r"\S(?=\s)").search


@lru_cache(maxsize=1)
def _counter(rank_file: bytes) -> Callable[[str], int]:
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


class TokenTree:
    """Characters and tokens of a text's leaves, and their sums: node ``i`` has the children ``2i`` and ``2i + 1``."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def build(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        ends, at = [], 0
        while at < len(text):
            cut = _leaf_end(text, at + LEAF_CHARS - 1)
            at = cut.end() if cut else len(text)
            ends.append(at)
        width = 1 << max(0, len(ends) - 1).bit_length()
        tree = cls(np.zeros(2 * width, dtype=np.int32), np.zeros(2 * width, dtype=np.int32))
        for i, (start, end) in enumerate(zip([0, *ends], ends)):
            tree.chars[width + i], tree.tokens[width + i] = end - start, count(text[start:end])
        for level in (tree.chars, tree.tokens):
            for i in range(width - 1, 0, -1):
                level[i] = level[2 * i] + level[2 * i + 1]
        return tree

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where that leaf starts."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if place - start >= self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - int(self.chars[leaf]), tokens - int(self.tokens[leaf])
        while leaf and (more_chars or more_tokens):
            self.chars[leaf] += more_chars
            self.tokens[leaf] += more_tokens
            leaf //= 2

    def edit(self, text: str, start: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``text[start:end]`` by ``new``; returns the new text and how many characters were encoded again."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        edited = text[:start] + new + text[end:]
        if not text:
            first, begin, last, stop = len(self.chars) // 2, 0, len(self.chars) // 2, 0
        else:
            first, begin = self._leaf_at(max(start - 1, 0))
            last, last_start = self._leaf_at(min(end, len(text) - 1))
            stop = last_start + int(self.chars[last])
        region = edited[begin:stop + len(edited) - len(text)]
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0, 0)
        self._set(first, len(region), count(region))
        return edited, len(region)


def tree_builder(spark: SparkSession, rank_file: bytes) -> Callable[[Column], Column]:
    """A column function from a text to its token tree; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf(TREE_TYPE)
    def build(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = _counter(shared.value)
        for batch in batches:
            trees = [TokenTree.build(text or "", count) for text in batch.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([t.chars for t in trees], type=pa.list_(pa.int32())),
                 pa.array([t.tokens for t in trees], type=pa.list_(pa.int32()))], names=["chars", "tokens"])
    return build.asNondeterministic()  # so that Spark builds each tree once


def editor(spark: SparkSession, rank_file: bytes) -> Callable[[Column, Column, Column], Column]:
    """A column function from a text, its tree and its edits to the edited text, its tree and ``encoded_chars``.

    Edits apply in their order, each to the text that the one before left. Null edits change nothing.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    @F.arrow_udf(f"struct<text:string,tree:{TREE_TYPE},encoded_chars:bigint>")
    def apply(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        count = _counter(shared.value)
        ints = pa.list_(pa.int32())
        kind = pa.struct([("text", pa.string()), ("tree", pa.struct([("chars", ints), ("tokens", ints)])),
                          ("encoded_chars", pa.int64())])
        for texts, trees, edits in batches:
            out = []
            for text, kept, changes in zip(texts, trees, edits):
                text, kept, again = text.as_py() or "", kept.as_py(), 0
                tree = TokenTree(np.array(kept["chars"], dtype=np.int32), np.array(kept["tokens"], dtype=np.int32))
                for change in changes.as_py() or []:
                    text, encoded = tree.edit(text, change["start"], change["end"], change["text"] or "", count)
                    again += encoded
                out.append({"text": text, "tree": {"chars": tree.chars, "tokens": tree.tokens}, "encoded_chars": again})
            yield pa.array(out, type=kind)
    return apply.asNondeterministic()


def masking(patterns: dict[str, str]) -> Callable[[Column], Column]:
    """A column function from a text to the edits that put a mask over each match, last match first.

    ``patterns`` maps a mask to the pattern it covers. Where matches overlap, the first one counts.
    """
    names = list(patterns)
    find = regex.compile("|".join(f"({patterns[name]})" for name in names))

    @F.arrow_udf(EDIT_TYPE)
    def edits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())]))
        for batch in batches:
            yield pa.array([[{"start": m.start(), "end": m.end(), "text": names[m.lastindex - 1]}
                             for m in find.finditer(text or "")][::-1] for text in batch.to_pylist()], type=kind)
    return edits.asNondeterministic()
