"""Language identification by compression.

A language is known by a raw-content dictionary: excerpts of labelled texts. A text belongs to the
language whose dictionary compresses it best, and is rejected when the runner-up is nearly as good.
Whole texts are scored, in segments, so that late parts of a long text profit from the dictionary as
much as its beginning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .corpus import batches_of_task, read_table

# The labelled sample: at most so many documents of each language, and so many bytes of each.
SAMPLE_DOCUMENTS = 256
EXCERPT_BYTES = 1024
DICTIONARY_BYTES = 64 << 10
SEGMENT_BYTES = 4096
LEVEL = 5
# A text is rejected unless the best language saves more than this share of its bytes over the next one.
NARROW_MARGIN = 0.001
UNKNOWN = "und"

# Bytes that are neither ASCII letters nor part of a longer character tell nothing about the language.
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))

PREDICTION = "struct<lang:string,score:double,accepted:boolean>"


def letters_of(text: str) -> bytes:
    """The text's lower-cased words without ASCII digits and punctuation."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def dictionaries(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> dict[str, bytes]:
    """A dictionary for each language from a bounded sample of the labelled rows.

    The sample is the ``SAMPLE_DOCUMENTS`` documents of each language whose identifiers hash lowest, the
    same on every run, and of each an excerpt from a place that its identifier decides. Only identifiers are ranked; texts are read for the chosen ones.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    labels = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL AND id IS NOT NULL")
    chosen = [row.id for row in labels.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCUMENTS).collect()]
    if not chosen:
        return {}
    # An excerpt starts anywhere in its text, so that no part of long texts is left out of the dictionary.
    last = F.greatest(F.length(text_col) - 2 * EXCERPT_BYTES, F.lit(0)) + 1
    excerpt = F.substring(text_col, F.pmod(F.xxhash64(id_col, F.lit("start")), last).cast("int") + 1, F.lit(2 * EXCERPT_BYTES))
    excerpts = (
        labelled.where(F.col(id_col).isin(chosen) & F.col(lang_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), excerpt.alias("text"))
        .collect()
    )
    found: dict[str, bytes] = {}
    for row in sorted(excerpts, key=lambda r: (r.lang, r.id, r.text or "")):
        if (words := letters_of(row.text or "")[:EXCERPT_BYTES]) and len(found.get(row.lang, b"")) < DICTIONARY_BYTES:
            found[row.lang] = found.get(row.lang, b"") + words + b" "
    return found


@lru_cache(maxsize=2)
def _compressors(languages: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, content in languages:
        prepared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        prepared.precompute_compress(level=LEVEL)
        made.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=prepared, write_content_size=False, write_dict_id=False)))
    return made


def classify(text: str | None, languages: tuple[tuple[str, bytes], ...]) -> dict:
    """Language, score and acceptance of one text.

    The score is the share of the best language when each weighs ``2 ** -(bytes it needs)``: 1 for a clear
    decision, one half for a tie of two. Ties go to the language first in order.
    """
    if text is None or not languages or not any(map(str.isalpha, text)):
        return {"lang": UNKNOWN, "score": 0.0, "accepted": False}
    words = letters_of(text)
    segments = [words[at : at + SEGMENT_BYTES] for at in range(0, len(words), SEGMENT_BYTES)]
    sizes = [(sum(len(c.compress(s)) for s in segments), lang) for lang, c in _compressors(languages)]
    best, lang = min(sizes)
    runner_up = sorted(sizes)[1][0] if len(sizes) > 1 else math.inf
    score = 1 / sum(2.0 ** -min(size - best, 1000) for size, _ in sizes)
    return {"lang": lang, "score": score, "accepted": runner_up - best > NARROW_MARGIN * len(words)}


def predict_language(spark: SparkSession, found: dict[str, bytes], text: Column) -> Column:
    """``struct(lang, score, accepted)`` of a text column under the dictionaries ``found``.

    A text that is null or has no letter is ``und`` with score 0 and not accepted, as is every text when
    no language was learned.
    """
    languages = spark.sparkContext.broadcast(tuple(sorted(found.items())))

    @F.arrow_udf(PREDICTION)
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches_of_task(batches):
            rows = [classify(text.as_py(), languages.value) for text in texts]
            yield pa.array(rows, pa.struct({"lang": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}))

    return predicted(text)


def fold(id_col: str, folds: int) -> Column:
    """Number of the fold, from 0, that a document's identifier puts it in."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them; the rest measures accuracy.

    Returns ``doc_id, held_out, lang_pred, score, accepted``.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    found = dictionaries(docs.where(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), predict_language(spark, found, F.col("text")).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")
