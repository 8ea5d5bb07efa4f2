"""Token counts of whole texts under a byte-level BPE vocabulary with word ends.

The vocabulary file is that of the ``tokenizers`` library and the counts equal the library's, but the
merging runs on numpy arrays: the distinct pre-tokens of a group of texts lie end to end in one array
of symbols, and each step applies every pre-token's lowest-ranked pair at once. What is left when no
pair can merge are its tokens. Texts repeat most of their words, so each task keeps the counts of words
it has seen and only merges new ones.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .corpus import WordMemory, batches_of_task, read_table, return_memory, text_groups, tokenizer_file, utf8

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

_NO_PAIR = np.int64(1) << 40
# Letters below U+0250 are in composed form already and classed alike by every Unicode version. Words with
# others, with characters that may count as white space, or with the start of a special string go one by one.
_NOT_PLAIN = re.compile("[\x1c-\x1f\x85\xa0\u0250-\U0010ffff<]")


class PairMerger:
    """Merges pre-tokens to the vocabulary's tokens."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self.library = Tokenizer.from_str(content.decode())
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")") if self.specials else None
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern)
        shown = _shown_bytes()
        self.byte_of = {c: b for b, c in enumerate(shown)}
        self.inner = np.array([vocab[c] for c in shown], dtype=np.int64)
        self.last = np.array([vocab[c + suffix] for c in shown], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        left = np.array([vocab[a] for a, _ in pairs], dtype=np.int64)
        right = np.array([vocab[b] for _, b in pairs], dtype=np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        # A merge whose product takes part in a pair of a lower rank must go one place at a time.
        first_use = np.full(max(vocab.values()) + 1, len(pairs), dtype=np.int64)
        np.minimum.at(first_use, left, np.arange(len(pairs)))
        np.minimum.at(first_use, right, np.arange(len(pairs)))
        self.one_by_one = first_use[made] < np.arange(len(pairs))
        self.made = made
        keys = (left << 32) | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.byte_ranks = np.stack([self._pair_ranks(self.inner[:, None], end[None, :]) for end in (self.inner, self.last)])

    def pre_tokens(self, word: str) -> list[str]:
        """The pre-tokens of any word without special strings, as the library finds them."""
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(word))
        return [bytes(self.byte_of[c] for c in t).decode() for t, _ in found]

    def merged(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the vocabulary tokens of all non-empty pre-tokens in turn, and how many each has."""
        sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        raw = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[raw[ends]]
        owner = np.repeat(np.arange(len(tokens)), sizes)
        # Rank of the pair that starts at each place. At first these are pairs of bytes, each looked up once.
        is_last = np.zeros(len(raw), dtype=np.int64)
        is_last[ends] = 1
        rank = np.append(self.byte_ranks[is_last[1:], raw[:-1], raw[1:]], _NO_PAIR)[: len(raw)]
        rank[ends] = _NO_PAIR
        done_symbols, done_owners = [symbols[:0]], [owner[:0]]
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(owner)])
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            open_ = best != _NO_PAIR
            done_symbols.append(symbols[~open_])
            done_owners.append(owner[~open_])
            at = np.flatnonzero((rank == best) & open_)
            # Of overlapping places, as in a run of one letter, every second one merges.
            fresh = np.r_[True, np.diff(at) > 1][: len(at)]
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            single = self.one_by_one[rank[at]]
            if single.any():
                first = np.r_[True, owner[at][1:] != owner[at][:-1]]
                at = at[first | ~single]
            symbols[at] = self.made[rank[at]]
            open_[at + 1] = False
            place = np.cumsum(open_)[at] - 1
            symbols, owner, rank = symbols[open_], owner[open_], rank[open_]
            # Only pairs that hold a new symbol have changed.
            changed = np.concatenate([place, place[place > 0] - 1])
            after = np.minimum(changed + 1, len(symbols) - 1)
            inside = (owner[changed] == owner[after]) & (after > changed)
            rank[changed] = np.where(inside, self._pair_ranks(symbols[changed], symbols[after]), _NO_PAIR)
        owner = np.concatenate(done_owners)
        ids = np.concatenate(done_symbols)[np.argsort(owner, kind="stable")]
        return ids, np.bincount(owner, minlength=len(tokens))

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, or ``_NO_PAIR``."""
        pair = (left << 32) | right
        place = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        return np.where(self.keys[place] == pair, self.ranks[place], _NO_PAIR)

    def _parts(self, words: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Pre-tokens and special strings of all words, and the word that each belongs to, both in any word order."""
        text = b" ".join(words).decode("utf-8", "replace")
        apart = text.split(" ")
        ends = np.cumsum(np.fromiter(map(len, apart), dtype=np.int64, count=len(apart)) + 1)
        odd = np.unique(np.searchsorted(ends, [m.start() for m in _NOT_PLAIN.finditer(text)], side="right"))
        plain = np.delete(np.arange(len(words)), odd)
        # Plain words are split together: their pre-tokens leave no character out, so lengths tell whose they are.
        lowered = (" ".join([apart[i] for i in plain.tolist()]) if len(odd) else text).lower()
        found = self.split.findall(lowered)
        stops = np.cumsum(np.fromiter(map(len, lowered.split(" ")), dtype=np.int64, count=max(len(plain), 1)))
        starts = np.cumsum([0, *map(len, found)])[:-1]
        owners = [plain[np.searchsorted(stops, starts, side="right")]]
        for i in odd.tolist():
            pieces = self.special_split.split(apart[i]) if self.special_split else [apart[i]]
            own = [t for p in pieces if p for t in ([p] if p in self.specials else self.pre_tokens(p))]
            found += own
            owners.append(np.full(len(own), i))
        return found, np.concatenate(owners)

    def word_ids(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in turn, and how many each has; a special string inside a word is one token."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        parts, owner = self._parts(words)
        numbers = dict(zip(dict.fromkeys(chain(self.specials, parts)), count()))
        part = np.fromiter(map(numbers.__getitem__, parts), dtype=np.int64, count=len(parts))
        order = np.argsort(owner, kind="stable")
        part, owner = part[order], owner[order]
        ids, lengths = self.merged([p.encode() for p in islice(numbers, len(self.specials), None)])
        ids = np.concatenate([np.array(list(self.specials.values()), dtype=np.int64), ids])
        lengths = np.concatenate([np.ones(len(self.specials), dtype=np.int64), lengths])
        first = np.cumsum(lengths) - lengths
        taken = lengths[part]
        before = np.cumsum(taken) - taken
        places = np.repeat(first[part] - before, taken) + np.arange(taken.sum())
        return ids[places], np.bincount(owner, weights=taken, minlength=len(words)).astype(np.int64)

    def count_words(self, words: list[bytes]) -> list[int]:
        """Number of tokens of each word."""
        return self.word_ids(words)[1].tolist()

    def pack_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word as little-endian unsigned 32-bit numbers."""
        ids, counts = self.word_ids(words)
        packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


def _shown_bytes() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself where it is
    printable in Latin-1, else the next free character from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def pair_merger(content: bytes) -> PairMerger:
    """The merger of a vocabulary file, built once per Python worker."""
    merger = PairMerger(content)
    return_memory()  # what reading the file took
    return merger


def token_lengths(texts: pa.Array, counts: WordMemory) -> list[int]:
    """Number of tokens of each text; ``counts`` knows those of words."""
    found = []
    for group in text_groups(texts):
        split = [text.split() for text in group]
        known = counts.of(split)
        found += [sum(map(known.__getitem__, words)) for words in split]
    return found


def count_tokens(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    vocabulary: str = VOCABULARY,
    limit: int = TOKEN_LIMIT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row, repeated rows included. A
    null or empty text has 0 of both. Other columns of the input are not carried and may have any name.
    """
    spark = docs.sparkSession
    content = spark.sparkContext.broadcast(tokenizer_file(vocabulary, tokenizer_dir))

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = WordMemory(pair_merger(content.value).count_words)
        for texts in batches_of_task(batches):
            yield pa.array(token_lengths(texts, counts), pa.int64())

    text = utf8(F.col(text_col))
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        n_tokens(text).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all documents, to see how many exceed a training sequence."""
    return count_tokens(read_table(spark, base_dir, "documents"))
