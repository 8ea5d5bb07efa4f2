"""Language-model scores of whole texts, summed over all segmentations into vocabulary pieces.

The vocabulary is an existing one of subword pieces. Its stored scores are ranks, so they only start the
estimate; the pieces' probabilities are then their expected use over all segmentations of the corpus's
distinct words. Words seen in training are pieces too, as likely as they are frequent, and the share of
words seen once is what new spellings get together. A text is its words and one end, in the order of a
unigram model, so every distinct word is evaluated once for the whole corpus.

The most frequent words travel to every task in a table of fixed size, which settles most of a text in
place. Only the rarer words of each document are shuffled to meet their scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .corpus import read_table, text_groups, tokenizer_file, utf8, written
from .language import fold
from .lattice import Lattice, read_pieces

VOCABULARY = "piece_bpe_32k.model"
ROUNDS = 2
PIECE_PRIOR = 0.01
FREQUENT_WORDS = 100_000
# Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
# The baseline adds this to every word's count.
BASE_PRIOR = 0.1

PARTIAL = "struct<tokens:long,known:long,base:double,score:double,rare:array<struct<word:binary,times:int>>>"


@lru_cache(maxsize=1)
def _lattice(content: bytes) -> Lattice:
    return Lattice(read_pieces(content)[0])


def _joined(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.Table]:
    """Batches put together, so that many words of one length run through the lattice at once."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _texts(words: pa.ChunkedArray) -> list[str]:
    return [w.decode("utf-8", "replace") for w in words.to_pylist()]


def word_counts(docs: DataFrame, text: Column, held_out: Column) -> DataFrame:
    """``word, seen``: how often the texts not held out have each word; words of held-out texts have a row too."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "seen"])
            seen.clear()
            return batch

        for batch in batches:
            for part, hidden in zip(batch["text"].to_pylist(), batch["held_out"].to_pylist(), strict=True):
                words = part.lower().split()
                seen.update(dict.fromkeys(words, 0) if hidden else words)
                if len(seen) > COUNTED_WORDS:
                    yield rows()
        yield rows()

    counts = docs.select(text.alias("text"), held_out.alias("held_out")).mapInArrow(counted, "word binary, seen long")
    return counts.groupBy("word").agg(F.sum("seen").alias("seen"))


def piece_probabilities(words: DataFrame, content: bytes, rounds: int = ROUNDS) -> np.ndarray:
    """Log-probability of each piece, from its expected use in the distinct training ``words``."""
    lattice = _lattice(content)
    rank = np.arange(lattice.size) + 20.0  # pieces are stored by rank; their use falls about as its inverse
    logs = np.log(1 / rank / (1 / rank).sum())
    shared = words.sparkSession.sparkContext.broadcast(content)
    for _ in range(rounds):

        def used(batches: Iterator[pa.RecordBatch], logs: np.ndarray = logs) -> Iterator[pa.RecordBatch]:
            lattice = _lattice(shared.value)
            total = np.zeros(lattice.size)
            for batch in _joined(batches):
                total += lattice.expected_counts(_texts(batch["word"]), np.ones(len(batch)), logs)
            pieces = np.flatnonzero(total)
            yield pa.record_batch([pa.array(pieces, pa.int32()), pa.array(total[pieces])], ["piece", "used"])

        totals = words.select("word").mapInArrow(used, "piece int, used double").groupBy("piece").agg(F.sum("used").alias("used"))
        counts = np.full(lattice.size, PIECE_PRIOR)
        for row in totals.collect():  # at most one row per piece of the vocabulary
            counts[row.piece] += row.used
        logs = np.log(counts / counts.sum())
    return logs


def score_texts(
    docs: DataFrame,
    held_out: Column,
    tokenizer_dir: str | None = None,
    vocabulary: str = VOCABULARY,
    frequent_words: int = FREQUENT_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, one row per input row.
    Tokens are the words, A-Z lower-cased, and one end; ``base_score`` is that of smoothed word frequencies.
    A null or empty text has only its end. With nothing to learn from, the pieces' ranks alone decide.
    Other columns of the input are not carried and may have any name.
    """
    spark = docs.sparkSession
    content = tokenizer_file(vocabulary, tokenizer_dir)
    hidden = F.coalesce(held_out, F.lit(False))
    words = written(word_counts(docs, utf8(F.col(text_col)), hidden), "words")
    ends = docs.where(~hidden).count()
    learned = words.where("seen > 0")
    row = learned.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*"), F.count_if(F.col("seen") == 1)).first()
    tokens, distinct, once = row[0] + ends, row[1] + (ends > 0), row[2]
    new = max(once, 1) / (tokens + 1)  # share of words never seen before
    logs = piece_probabilities(learned, content)
    shared = spark.sparkContext.broadcast((content, logs))

    def scores(seen: np.ndarray, spelled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Baseline and model log10 probability of tokens ``seen`` so often and with log-probability ``spelled``."""
        base = np.log10((seen + BASE_PRIOR) / (tokens + BASE_PRIOR * (distinct + 1)))
        with np.errstate(divide="ignore"):
            whole = np.log((1 - new) * seen / max(tokens, 1))
        return base, np.logaddexp(whole, math.log(new) + spelled) / math.log(10)

    def evaluated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        content, logs = shared.value
        for batch in _joined(batches):
            found = scores(batch["seen"].to_numpy(), _lattice(content).log_probabilities(_texts(batch["word"]), logs))
            yield from batch.append_column("base", pa.array(found[0])).append_column("score", pa.array(found[1])).to_batches()

    scored = written(words.mapInArrow(evaluated, "word binary, seen long, base double, score double"), "scored-words")
    frequent = scored.orderBy(F.desc("seen"), "word").limit(frequent_words).toArrow()
    table = spark.sparkContext.broadcast(
        ({w: i for i, w in enumerate(frequent["word"].to_pylist())}, *(frequent[c].to_numpy() for c in ("seen", "base", "score")))
    )
    end_base, end_score = (float(v[0]) for v in scores(np.array([ends]), logs[-1:]))

    def partial(text: bytes) -> dict:
        places, seen, base, score = table.value
        words = text.lower().split()
        at = np.fromiter(map(places.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        there = at[at >= 0]
        return {
            "tokens": len(words) + 1,
            "known": int((seen[there] > 0).sum()) + (ends > 0),
            "base": float(base[there].sum()) + end_base,
            "score": float(score[there].sum()) + end_score,
            "rare": [{"word": w, "times": n} for w, n in Counter(compress(words, (at < 0).tolist())).items()],
        }

    @F.arrow_udf(PARTIAL)
    def partials(texts: pa.Array) -> pa.Array:
        rare = pa.list_(pa.struct({"word": pa.binary(), "times": pa.int32()}))
        fields = {"tokens": pa.int64(), "known": pa.int64(), "base": pa.float64(), "score": pa.float64(), "rare": rare}
        # Groups of texts become Arrow arrays one by one, so their words are not all Python objects at once.
        parts = [pa.array([partial(text) for text in group], pa.struct(fields)) for group in text_groups(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(fields))

    found = docs.select(F.col(id_col).alias("doc_id"), hidden.alias("held_out"), partials(utf8(F.col(text_col))).alias("p"))
    found = written(found.select("doc_id", "held_out", "p.*").withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    times = lambda c: F.sum(F.col("times") * F.col(c))
    rest = (
        found.select("row", F.inline("rare"))
        .join(scored.withColumnsRenamed({"base": "word_base", "score": "word_score"}), "word")
        .groupBy("row")
        .agg(
            times("word_base").alias("rare_base"),
            times("word_score").alias("rare_score"),
            F.sum(F.when(F.col("seen") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        )
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return found.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        F.col("tokens").alias("n_tokens"),
        plus("known", "rare_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        plus("base", "rare_base").alias("base_score"),
        plus("score", "rare_score").alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents, a tenth of which the model has not seen."""
    return score_texts(read_table(spark, base_dir, "documents"), fold("doc_id", 10) == 0)
