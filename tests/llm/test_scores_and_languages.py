"""Text scores against brute force, languages on held-out texts. All texts are invented."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import language, scoring
from marketlake.llm.lattice import Lattice


def test_word_probability_is_the_sum_over_segmentations():
    lattice = Lattice(["▁", "▁a", "a", "b", "ab", "▁ab", "ba"])
    weights = np.arange(1, lattice.size + 1, dtype=float)
    weights /= weights.sum()
    number = {p: i for i, p in enumerate(["▁", "▁a", "a", "b", "ab", "▁ab", "ba"])}

    def brute(word: str) -> tuple[float, Counter]:
        total, uses = 0.0, Counter()
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            pieces, piece = [], word[0]
            for cut, char in zip(cuts, word[1:], strict=True):
                pieces, piece = (pieces + [piece], char) if cut else (pieces, piece + char)
            pieces.append(piece)
            if all(p in number for p in pieces):
                p = math.prod(weights[number[p]] for p in pieces)
                total += p
                uses.update({number[x]: p * n for x, n in Counter(pieces).items()})
        return total, uses

    words = ["a", "ab", "abab", "bbaba", "aab"]
    found = lattice.log_probabilities(words, np.log(weights))
    used = np.zeros(lattice.size)
    for word, log in zip(words, found, strict=True):
        total, uses = brute("▁" + word)
        assert log == pytest.approx(math.log(total))
        for i, n in uses.items():
            used[i] += n / total
    assert lattice.expected_counts(words, np.ones(len(words)), np.log(weights)) == pytest.approx(used)
    spelled = lattice.log_probabilities(["é"], np.log(weights))[0]
    assert spelled == pytest.approx(np.log(weights[[0, 7 + 0xC3, 7 + 0xA9]]).sum())


@pytest.mark.parametrize("frequent_words", [3, 1000])
def test_scores_of_small_texts(spark, frequent_words):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["the", "The", "tion", "x1", "é", "sea", "seasand", "q" * 40], k=rng.randint(1, 30))) for _ in range(60)]
    texts += ["", None, "never seen", "never seen"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in scoring.score_texts(docs, F.col("doc_id") % 4 == 3, frequent_words=frequent_words).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, own in tokens.items() if i % 4 != 3 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert got[i].base_score == pytest.approx(base)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert got[i].held_out == (i % 4 == 3) and got[i].score < 0
    assert got[62].score == pytest.approx(got[63].score) and got[60].score == pytest.approx(got[61].score)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = scoring.score_texts(docs, F.lit(True)).collect()
    assert len(got) == 2 and all(math.isfinite(r.score) and r.n_known == 0 for r in got)
    assert scoring.score_texts(docs.limit(0), F.lit(False)).count() == 0


def speech(rng: random.Random, syllables: list[str], words: int) -> str:
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    spoken = {"aa": ["the", "ing", "tion", "and", "ea", "sh"], "bb": ["sch", "ung", "ver", "ein", "ö", "keit"], "cc": ["que", "ción", "ado", "los", "ñ"]}
    rows = [(i, speech(rng, spoken[lang], rng.choice([30, 300, 4000])), lang) for i, lang in enumerate(list(spoken) * 40)]
    rows += [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 34 !", None), (1003, "€ 😀", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.dictionaries(docs.where("doc_id % 4 <> 2"))
    got = docs.select("doc_id", "lang", language.predict_language(spark, found, F.col("text")).alias("p")).collect()
    assert all(r.p.lang == r.lang and r.p.accepted and 0.5 < r.p.score <= 1 for r in got if r.doc_id < 1000)
    assert all(tuple(r.p) == ("und", 0.0, False) for r in got if r.doc_id >= 1000)
    assert language.dictionaries(docs.limit(0)) == {}
    assert language.classify("some text", ())["lang"] == "und"


def test_dictionaries_learn_from_all_parts_of_texts(spark):
    """Every text starts alike; what tells its language comes later."""
    rng = random.Random(6)
    rows = [(i, "0 " * 3000 + speech(rng, ["the", "ing", "and"], 3000), "aa") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert len(language.dictionaries(docs)["aa"]) > 1000
