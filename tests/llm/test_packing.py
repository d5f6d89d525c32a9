"""Packing: every token of every document comes back in place."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tonecast.llm import packing
from tonecast.llm.packing import pack, pack_lengths, sequences, word_tokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    "ΑΣ ΟΔΟΣ.", "İstanbul, I'll don't can't.", "áb Å x y\x85z\x1cq", "it's... 's,. ,,", "", " ", "ǅungla ŉ ẞ ß straße,",
    "\0 a\0b", "<|endoftext|> a<|startoftext|>", "a <|endoftext|> B.<|endoftext|>c", "日本語 と 123 4٣", "ﬁ ª º ʰa ƻƻ", "\r\n\ta\tb  c", "😀👍🏽 ok😀.", "Ünï. Über, ÜBER",
    "say*** (so) don' Rock'n'Roll'. é'', x=\u0338 End<|endoftext|>! <|EndOfText|>. a\tb\vc\fd\u00a0e",
]


@pytest.mark.parametrize("text", TEXTS)
def test_words_give_the_tokens_of_the_whole_text(text):
    ids = Tokenizer.from_file(VOCABULARY).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(word_tokenizer(VOCABULARY).token_bytes(text), "<u4").tolist() == [*ids, 0]


def test_different_words_are_worked_out_once_when_few_are_remembered(monkeypatch):
    monkeypatch.setattr(packing, "_REMEMBERED", 10)
    words, asked = ["w" + chr(97 + i) + chr(97 + j) for i in range(20) for j in range(5)], Counter()
    tokenizer = packing.WordTokenizer(VOCABULARY)
    model = tokenizer.letters
    tokenizer.letters = lambda word: asked.update([word]) or model(word)
    texts = [" ".join(words), None, "", " ".join(words[::-1])] * 20
    assert list(tokenizer.tokens_of(pa.array(texts))) == [word_tokenizer(VOCABULARY).token_bytes(t or "") for t in texts]
    assert asked == Counter(words)


def test_texts_may_be_longer_than_a_stretch(monkeypatch):
    monkeypatch.setattr(packing, "_TOGETHER", 16)
    texts = [*TEXTS, None, "", "word " * 50, None]
    found = list(word_tokenizer(VOCABULARY).tokens_of(pa.array(texts)))
    ids = [Tokenizer.from_file(VOCABULARY).encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [[*i, 0] for i in ids]
    assert list(word_tokenizer(VOCABULARY).tokens_of(pa.array([], pa.string()))) == []


def _least_sequences(counts: dict[int, int], capacity: int) -> int:
    """No packing has fewer: pieces over half the capacity never share a
    sequence, and pieces of ``k`` and more only fit into what these leave."""

    def bound(k: int) -> int:
        alone = sum(c for n, c in counts.items() if n > capacity - k)
        large = {n: c for n, c in counts.items() if capacity // 2 < n <= capacity - k}
        rest = sum(n * c for n, c in counts.items() if k <= n <= capacity // 2)
        room = sum((capacity - n) * c for n, c in large.items())
        return alone + sum(large.values()) + max(0, -(-(rest - room) // capacity))

    return max(bound(k) for k in range(capacity // 2 + 1))


@pytest.mark.parametrize("scale", [1, 1000])
def test_plans_hold_all_pieces_in_nearly_the_least_sequences(scale):
    rnd = random.Random(4)
    for top in (20, 100, 256):
        counts = Counter(rnd.randint(1, top) for _ in range(500))
        counts = {n: c * scale for n, c in counts.items()}
        plan, used = pack_lengths(counts, 256), Counter()
        for content, copies in plan:
            assert sum(n * t for n, t in content) <= 256
            used.update({n: t * copies for n, t in content})
        assert used == Counter(counts)
        least = _least_sequences(counts, 256)
        assert sum(copies for _, copies in plan) <= max(least + 2, least * 1.02)
    assert pack_lengths({}, 256) == []


def test_sequences_hold_every_document(spark, odd_docs, no_docs):
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string"))
    packed = pack(docs, VOCABULARY, 64, with_ids=True).persist()
    rows, whole = packed.collect(), {r.sequence_id: r.ids for r in sequences(packed).collect()}
    room = {}
    for r in rows:
        part = whole[r.sequence_id][r.offset : r.offset + r.length]
        assert part == r.ids and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        room.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in room.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    encode = word_tokenizer(VOCABULARY).token_bytes
    want = Counter((d.doc_id, i, s // 4) for d in docs.collect() for i, s in enumerate(range(0, len(encode(d.text or "")), 256)))
    assert Counter((r.doc_id, r.piece, r.start) for r in rows) == want
    assert pack(no_docs, VOCABULARY).count() == 0
