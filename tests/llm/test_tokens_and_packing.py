"""Token counts and packing against the tokenizer library, odd texts included. All texts are invented."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from marketlake.llm import packing, token_counts
from marketlake.llm.corpus import tokenizer_file

PARTS = ["a", "aaa", "b", "é", "Σ", "İ", "ß", "12", "'s", "'LL", " ", "\n", "\x1c", "\xa0", "<|endoftext|>", "<|", "😀", "日本", "́", "%%%", "tion"]


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(300)]
    return [*texts, "a" * 3000, "word " * 5000, "", None, "same text", "same text"]


def test_counts_equal_the_library(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r for r in token_counts.count_tokens(docs).collect()}
    library = Tokenizer.from_str(tokenizer_file(token_counts.VOCABULARY).decode())
    for i, found in enumerate(library.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        assert (got[i].n_tokens, got[i].n_bytes) == (len(found.ids), len((texts[i] or "").encode())), texts[i]
        assert got[i].over_limit == (len(found.ids) > token_counts.TOKEN_LIMIT)
    assert len(got) == len(texts) and token_counts.count_tokens(docs.limit(0)).count() == 0


def test_packed_pieces_hold_every_token_once(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, pieces_per_group=100).collect()
    library = Tokenizer.from_str(tokenizer_file(packing.VOCABULARY).decode())
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for i, found in enumerate(library.encode_batch([t or "" for t in texts], add_special_tokens=False)):
        ids = np.array([*found.ids, 0], dtype="<u4")
        for n, start in enumerate(range(0, len(ids), 2048)):
            part, r = ids[start : start + 2048], pieces.pop((i, n))
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_search_empties_sequences_that_best_fit_leaves():
    lengths = np.random.default_rng(1).integers(300, 900, 2000)
    bins = packing.Bins(lengths, 2048)
    bins.best_fit()
    before = len(bins.free)
    bins.search()
    used = np.unique(bins.bin_of)
    assert bins.fewest() <= len(used) < before
    assert (np.bincount(bins.bin_of, lengths) <= 2048).all()
    assert len(packing.pack(np.array([], dtype=np.int64), 2048)[0]) == 0


def test_two_short_pieces_go_for_a_long_one():
    """A sequence of many short pieces gives two of them for one that leaves it emptier."""
    lengths = np.array([60] * 17 + [1928, 110])
    bins = packing.Bins(lengths, 2048)
    bins.bin_of = np.array([0] * 17 + [1, 1])
    bins.free = np.array([2048 - 1020, 10])
    assert bins._spread(0, np.arange(len(lengths)))
    assert bins.free.tolist() == [1038, 0] and np.bincount(bins.bin_of, bins.lengths).tolist() == [1010, 2048]
