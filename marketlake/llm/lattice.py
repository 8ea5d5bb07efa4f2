"""Unigram model over a fixed vocabulary of subword pieces.

A word's probability is the sum over all ways to spell it with pieces, each the product of its pieces'
probabilities. Words of equal length run through the recursion together as numpy columns.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import sentencepiece

WORD_START = "▁"
WORDS_AT_ONCE = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(content: bytes) -> tuple[list[str], np.ndarray]:
    """Pieces of a vocabulary file and their stored scores; control, unknown and byte pieces are left out."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids])


class Lattice:
    """All segmentations of words into ``pieces``.

    A character that is no piece is spelled by its UTF-8 bytes, which are pieces of their own: the pieces'
    numbers are followed by 256 for the bytes and one for the end of a text.
    """

    def __init__(self, pieces: list[str]):
        self.pieces = len(pieces)
        self.size = self.pieces + 257
        self.end = self.size - 1
        # Every piece and every beginning of one, so that a search stops where no piece goes on.
        begun = {piece[:n]: -1 for piece in pieces for n in range(1, len(piece))} | {p: i for i, p in enumerate(pieces)}
        self.slots = 1 << (4 * len(begun)).bit_length()
        self.hashes = np.zeros(self.slots, dtype=np.uint64)
        self.numbers = np.full(self.slots, -2, dtype=np.int64)
        hashes = {"": np.uint64(0)}
        for text in sorted(begun):
            hashes[text] = hashed = self._extend(hashes[text[:-1]], np.uint64(ord(text[-1])))
            slot = int(hashed >> np.uint64(20)) % self.slots
            while self.numbers[slot] > -2:
                slot = (slot + 1) % self.slots
            self.hashes[slot], self.numbers[slot] = hashed, begun[text]

    @staticmethod
    def _extend(hashed, chars):
        with np.errstate(over="ignore"):
            mixed = (hashed ^ chars) * _STEP
        return mixed ^ (mixed >> np.uint64(29))

    def _find(self, hashed: np.ndarray) -> np.ndarray:
        """Piece number of each hash, -1 where a piece only begins so, or -2."""
        slot = ((hashed >> np.uint64(20)) % np.uint64(self.slots)).astype(np.int64)
        found = np.where(self.hashes[slot] == hashed, self.numbers[slot], -2)
        open_ = np.flatnonzero((found == -2) & (self.numbers[slot] > -2))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % self.slots
            match = self.hashes[slot[open_]] == hashed[open_]
            found[open_[match]] = self.numbers[slot[open_[match]]]
            open_ = open_[~match & (self.numbers[slot[open_]] > -2)]
        return found

    def _groups(self, words: list[str]):
        """Words of one length at a time: their places and one row of characters for each position."""
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            by_length[len(word)].append(i)
        for length, places in by_length.items():
            for at in range(0, len(places), WORDS_AT_ONCE):
                part = places[at : at + WORDS_AT_ONCE]
                text = "".join([WORD_START + words[i] for i in part])
                chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(part), length + 1)
                yield np.array(part), np.ascontiguousarray(chars.T).astype(np.uint64)

    def _edges(self, chars: np.ndarray, logs: np.ndarray) -> list[list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
        """For each start the pieces that fit there: where they end, the words they fit, their numbers and
        log-probabilities. Bytes that spell a character have the number -1."""
        count, width = chars.shape
        edges = []
        for start in range(count):
            at, hashed, out = np.arange(width), np.zeros(width, dtype=np.uint64), []
            for stop in range(start, count):
                hashed = self._extend(hashed, chars[stop, at])
                numbers = self._find(hashed)
                fits = numbers >= 0
                if stop == start and not fits.all():
                    spelled = at[~fits]
                    scores = [logs[self._bytes(char)].sum() for char in chars[start, spelled]]
                    out.append((start + 1, spelled, np.full(len(spelled), -1), np.array(scores)))
                if fits.any():
                    out.append((stop + 1, at[fits], numbers[fits], logs[numbers[fits]]))
                goes_on = numbers > -2
                at, hashed = at[goes_on], hashed[goes_on]
                if not len(at):
                    break
            edges.append(out)
        return edges

    def _bytes(self, char: np.uint64) -> np.ndarray:
        """Numbers of the pieces that spell a character byte by byte."""
        return self.pieces + np.frombuffer(chr(int(char)).encode("utf-8", "surrogatepass"), dtype=np.uint8).astype(np.int64)

    @staticmethod
    def _forward(edges, count: int, width: int) -> np.ndarray:
        """Log-probability of each word up to each position."""
        ahead = np.full((count + 1, width), -np.inf)
        ahead[0] = 0.0
        for start, out in enumerate(edges):
            for stop, at, _, scores in out:
                ahead[stop, at] = np.logaddexp(ahead[stop, at], ahead[start, at] + scores)
        return ahead

    def log_probabilities(self, words: list[str], logs: np.ndarray) -> np.ndarray:
        """Natural log-probability of each word, summed over all its segmentations."""
        found = np.zeros(len(words))
        for places, chars in self._groups(words):
            found[places] = self._forward(self._edges(chars, logs), *chars.shape)[-1]
        return found

    def expected_counts(self, words: list[str], weights: np.ndarray, logs: np.ndarray) -> np.ndarray:
        """How often each piece is used by ``words``, occurring ``weights`` times, over all segmentations."""
        used = np.zeros(self.size)
        for places, chars in self._groups(words):
            count, width = chars.shape
            edges = self._edges(chars, logs)
            ahead = self._forward(edges, count, width)
            back = np.full((count + 1, width), -np.inf)
            back[count] = 0.0
            uses = []
            for start in range(count - 1, -1, -1):
                for stop, at, numbers, scores in edges[start]:
                    rest = scores + back[stop, at]
                    back[start, at] = np.logaddexp(back[start, at], rest)
                    share = np.exp(ahead[start, at] + rest - ahead[count, at]) * weights[places[at]]
                    if numbers[0] >= 0:
                        uses.append((numbers, share))
                        continue
                    for char, part in zip(chars[start, at], share, strict=True):
                        np.add.at(used, self._bytes(char), part)
            if uses:
                used += np.bincount(np.concatenate([n for n, _ in uses]), np.concatenate([s for _, s in uses]), self.size)
        return used
