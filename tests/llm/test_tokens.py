import hashlib
import os
import random

import tiktoken
from rows import ODD_TEXTS, documents, text

from flatscope.llm import byte_bpe, jobs, token_counts
from pyspark.sql import functions as F


def _reference():
    return tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks=byte_bpe.read_ranks(jobs.rank_file(os.environ["TOKENIZER_DIR"])))


def test_encoding_and_decoding(spark):
    ranks = jobs.rank_file()
    texts = [*ODD_TEXTS, "it's  12345 x\u0301 <|endoftext|>\n\n ", *(text(i, 50) for i in range(20))]
    docs = documents(spark, [(i, t, "s") for i, t in enumerate(texts)])
    rows = jobs.with_tokens(spark, docs, ranks).withColumn("raw", byte_bpe.decoder(spark, ranks)(F.col("ids"))).collect()
    encode = _reference().encode_ordinary
    assert {r.doc_id: r.ids for r in rows} == {i: encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.raw) for r in rows} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_digests_of_both_results(spark, scratch):
    texts = [*ODD_TEXTS, *(text(i, 50) for i in range(20))]
    documents(spark, [(i, t, "s") for i, t in enumerate(texts)]).write.parquet(f"{scratch}/documents.parquet")
    encode, digest = _reference().encode_ordinary, lambda raw: hashlib.sha256(raw).hexdigest()
    for r in jobs.encode_documents(spark, scratch).collect():
        t = texts[r.doc_id] or ""
        ids = encode(t)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(" ".join(map(str, ids)).encode()), digest(t.encode()))


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(byte_bpe, "KEPT_BYTES", 3_000)
    codec, encode = byte_bpe.WordCodec(jobs.rank_file()), _reference().encode_ordinary
    for i in range(10):
        assert codec.encode([text(i, 40)])[0].tolist() == encode(text(i, 40))
        assert len(codec.encoded) < 100


def test_white_space_between_words():
    codec, encode = byte_bpe.WordCodec(jobs.rank_file()), _reference().encode_ordinary
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab'sre \n\t\x1c\x85\xa0 \u00e91\u00b2!\u3000.") for _ in range(30)) for _ in range(3000)]
    assert [ids.tolist() for ids in codec.encode(texts)] == [encode(t) for t in texts]


def test_words_of_any_length():
    codec, encode = byte_bpe.WordCodec(jobs.rank_file()), _reference().encode_ordinary
    rng = random.Random(3)
    parts = ["ab", "aaab", "etaoinshrdlu", "ACGT", "=-", "\u65e5\u672c\u8a9e", ["the", "tion", "straw", "ing", "aaaa", "Mississippi"]]
    texts = ["".join(rng.choice(own) for _ in range(n)) for n in (90, 101, 130, 300, 3000) for own in parts * 3]
    texts += ["a" * 5001, "=" * 50_001, "".join(rng.choice("etaoinshrdlu") for _ in range(20_000))]
    assert [ids.tolist() for ids in codec.encode(texts)] == [encode(t) for t in texts]


def test_counts_follow_edits():
    count = lambda t: len(_encode(t))
    _encode = _reference().encode_ordinary
    rng = random.Random(2)
    for start in ("", text(1, 400), "x" * 700, "a  b\n\n" * 200):
        current = start
        tree = token_counts.TokenTree.build(current, count)
        assert tree.total == count(current)
        for _ in range(40):
            a = rng.randint(0, len(current))
            b = min(len(current), a + rng.choice((0, 1, 5, 300)))
            current, _ = tree.edit(current, a, b, rng.choice(("", " ", "ing", "new words\n", "'s")), count)
            assert tree.total == count(current)
            assert tree.chars[1] == len(current)


def test_masked_counts(spark, tmp_path):
    # Made-up personal data.
    texts = [*ODD_TEXTS, text(1, 300) + " write to some.one@mail.example.org or +49 170 1234567 " + text(2, 300)]
    documents(spark, [(i, t, "s") for i, t in enumerate(texts)]).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in jobs.count_masked_tokens(spark, str(tmp_path)).collect()}
    encode = _reference().encode_ordinary
    masked = texts[-1].replace("some.one@mail.example.org", "<email>").replace("+49 170 1234567", "<number>")
    last = rows[len(texts) - 1]
    assert (last.n_tokens, last.n_edits, last.n_tokens_masked) == (len(encode(texts[-1])), 2, len(encode(masked)))
    assert 0 < last.encoded_chars < 1500
    assert all(rows[i].n_tokens == rows[i].n_tokens_masked == len(encode(t or "")) for i, t in enumerate(ODD_TEXTS))
