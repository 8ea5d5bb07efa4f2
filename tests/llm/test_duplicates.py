"""Exact and near duplicates against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import circulant_minhash, exact_dedup, similar_sets
from marketlake.llm.near_duplicates import _shared_leading, link_similar_texts
from marketlake.llm.shingles import shingle_set, word_hashes


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda c: F.substring(exact_dedup.sha256(c), 1, 1)])
def test_exact_copies(spark, digest):
    """The second digest has 16 values, so that most hits are different texts."""
    texts = [None, "", "A b", "a B", "É", "é", "long " * 5000, "LONG " * 5000, *(f"text {i % 40}" for i in range(100))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, digest string, kept string")
    got = {r.doc_id: r for r in exact_dedup.deduplicate(docs.repartition(3), digest=digest, files_per_batch=1).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[lowered(t)].append(i)
    for members in groups.values():
        for i in members:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(members), len(members), i == max(members))
    assert len(got) == len(texts)


def test_each_text_stays_once_with_its_columns(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (2, "A", "y"), (3, "c", "z"), (None, "d", "n"), (None, "D", "n"), (4, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert Counter(lowered(r.text) for r in left.collect()) == Counter([b"a", b"b", b"c", b"d", b""])
    assert exact_dedup.without_copies(docs.limit(0)).count() == 0


def test_texts_are_not_shuffled_however_many_copies_go(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BROADCAST_DIGESTS", 10)
    docs = spark.createDataFrame([(i, f"text {i % 30}") for i in range(90)], "doc_id long, text string")
    left = exact_dedup.without_copies(docs)
    assert "SortMergeJoin" not in left._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.doc_id for r in left.collect()) == list(range(60, 90))


def components(texts: list[str | None], width: int, percent: int) -> list[tuple[int, int, int]]:
    sets = []
    for text in texts:
        words = lowered(text).split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    parent = list(range(len(texts)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    holders = defaultdict(list)
    for i, own in enumerate(sets):
        shared = Counter(j for s in own for j in holders[s])
        for s in own:
            holders[s].append(i)
        for j, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[j]) - n):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [(i, len(own), root(i)) for i, own in enumerate(sets)]


def near_texts() -> list[str | None]:
    """Families of edited copies, one with hundreds of members, and a passage that many texts share."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    edited = lambda base, share: " ".join(rng.choice(words) if rng.random() < share else w for w in base)
    texts: list[str | None] = ["", None, " \t", "A b", "a  B"]
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([3, 5, 8, 20, 60, 150, 400]))
        texts += [edited(base, rng.choice([0, 0.005, 0.02, 0.04])) for _ in range(rng.choice([1, 2, 5, 20]))]
    base, passage = rng.choices(words, k=120), rng.choices(words, k=57)
    texts += [edited(base, rng.choice([0.005, 0.01, 0.02, 0.05])) for _ in range(600)]
    texts += [" ".join(rng.choices(words, k=rng.choice([10, 60, 300])) + passage) for _ in range(120)]
    texts += [" ".join(rng.choices("abcde", k=rng.randint(0, 9))) for _ in range(200)]
    return texts


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_no_link_is_lost(spark, width, percent):
    texts = near_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    got = sorted(tuple(r) for r in link_similar_texts(docs, width, percent).collect())
    assert got == components(texts, width, percent)


def test_large_families_of_unlike_sets_are_taken_apart(spark, monkeypatch):
    """A chain of sets, each of which shares a third of its words with the next: one family, few of them similar."""
    monkeypatch.setattr(similar_sets, "SETS_PER_BLOCK", 16)
    monkeypatch.setattr(similar_sets, "BROADCAST_ROWS", 100)
    texts = [" ".join(f"w{20 * i + j}" for j in range(30)) for i in range(300)]
    texts += [f"{t} more" for t in texts[:50]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    digest = F.udf(lambda t: hashlib.blake2b(shingle_set(t.encode(), 1, word_hashes()).tobytes(), digest_size=16).digest(), "binary")
    members = docs.select(F.col("doc_id").alias("row"), "doc_id", F.xxhash64(F.col("text").cast("binary")).alias("text_hash"), digest("text").alias("digest"), F.lit(0).cast("long").alias("family"))
    apart = similar_sets._smaller_families(docs, members, 1, 85, "doc_id", "text").select("family", "row", "sets").collect()
    families = defaultdict(set)
    for r in apart:
        families[r.family].add(r.row)
    assert max(map(len, families.values())) <= 16
    assert all(any({i, 300 + i} <= f for f in families.values()) for i in range(50))
    assert {tuple(r) for r in similar_sets.verified_links(docs, members, 1, 85, "doc_id", "text").collect()} == {(300 + i, i) for i in range(50)}


def test_keys_of_the_band_above_are_made_only_where_a_family_has_that_band(spark):
    """Row 1 shares families with row 2 only, of its own band, and row 3 with row 4, of the band above."""
    keys = [(1, [7, 2, 10, 11, 20]), (2, [7, 2, 10, 12, 21]), (3, [7, 1, 13, 22, 23]), (4, [8, 1, 22, 30])]
    found = spark.createDataFrame(keys, "row long, keys array<long>")
    members = spark.createDataFrame([(5, 1), (5, 2), (6, 2), (6, 1), (9, 3), (9, 4)], "family long, row long")
    got = sorted(tuple(r) for r in similar_sets._needed_keys(found, members).select("node", "key").collect())
    assert got == [(2, 10), (2, 11), (4, 10), (4, 12), (6, 13), (7, 22), (7, 23), (8, 22)]


def test_no_texts_no_groups(spark):
    assert link_similar_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shared_shingles_do_not_depend_on_the_order_of_rows(spark):
    """Rows come in another order each time they are read, and about half of the batches find a shingle frequent."""
    rng = np.random.default_rng(2)
    sets = [np.flatnonzero(rng.random(60) < 0.5).astype(np.uint64) for _ in range(1280)]

    def reordered(batches):
        table = pa.Table.from_batches(batches)
        yield from table.take(np.random.default_rng().permutation(len(table))).to_batches()

    table = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(sets)], "row long, leading binary").coalesce(1)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "128")
    try:
        got = _shared_leading(table.mapInArrow(reordered, table.schema)).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.row, r.shingle) for r in got) == [(i, int(x)) for i, s in enumerate(sets) for x in s]
    assert all(r.frequent for r in got)


def test_rows_without_identifier_are_linked_like_others(spark):
    text = lambda name, last: " ".join([*(f"{name}{i}" for i in range(60)), last])
    rows = [(1, text("a", "x")), (2, text("a", "x")), (None, text("a", "x")), (7, text("a", "y"))]
    rows += [(None, text("b", "x")), (None, text("b", "x")), (9, text("b", "y")), (8, text("b", "z"))]
    rows += [(None, text("c", "x")), (None, text("c", "y")), (None, text("d", "x")), (3, text("e", "x"))]
    got = link_similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == Counter(
        [(1, 1), (2, 1), (None, 1), (7, 1), (None, 8), (None, 8), (9, 8), (8, 8), (None, None), (None, None), (None, None), (3, 3)]
    )


@pytest.mark.parametrize(("width", "percent"), [(2, 80), (5, 80), (3, 50)])
def test_circulant_signatures_lose_no_link(spark, width, percent):
    texts = near_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, keys string").repartition(3)
    got = sorted(tuple(r) for r in circulant_minhash.find_near_copies(docs, width, percent).collect())
    assert got == [(i, size, component, i == component) for i, size, component in components(texts, width, percent)]
    assert circulant_minhash.find_near_copies(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for share in (0.2, 0.5, 0.9):
        pool = rng.integers(0, 2**63, 2000, dtype=np.uint64)
        both = int(2000 * share)
        sets = [np.concatenate([pool[:both], half]) for half in np.array_split(pool[both:], 2)]
        one, other = (circulant_minhash.signature(s, 512) for s in sets)
        assert (one == other).mean() == pytest.approx(share, abs=0.08)
