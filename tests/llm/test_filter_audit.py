"""The audit of filters against filtering one document after another. All texts are invented."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import filter_audit


def fails(text: str | None, smaller: set[str]) -> set[str]:
    text = text or ""
    words = text.encode().split()
    found = {"A"} if len(words) < 50 else set()
    found |= {"B"} if 100 * len(set(words)) < 65 * len(words) else set()
    found |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text) else set()
    found |= {"D"} if set(text) & set("#$%&*|") else set()
    return found | ({"E"} if text in smaller else set())


def test_equals_filtering_in_every_order(spark):
    rng = random.Random(8)
    words = ["sea", "Sea", "é", "ÀB", "tide", "SALT", "foam\xa0x", *(f"w{i}" for i in range(90))]
    texts = [" ".join(rng.choices(words[: rng.choice([5, 40, 97])], k=rng.choice([0, 3, 49, 50, 120]))) + rng.choice(["", "", "", " #"]) for _ in range(150)]
    texts += [None, "", "long " * 3000, *rng.choices(texts, k=60)]
    sources = [rng.choice(["hot", "hot", "hot", "a", "", None]) for _ in texts]
    ids = rng.sample(range(10_000), len(texts))
    rows = list(zip(ids, texts, sources))
    marks = {i: (rng.random() < 0.4, rng.random() < 0.2) for i in ids if rng.random() < 0.7}
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, part string").repartition(4)
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, good boolean, toxic boolean")
    failures = filter_audit.text_failures(docs).join(labels, "doc_id", "left")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit_filters(failures, "ABCDE", "good", "toxic", 20).collect()}

    failed, smaller = {}, set()
    for i, text, _ in sorted(rows):
        failed[i] = fails(text, smaller)
        smaller.add(text or "")
    expected = {}
    for part in {s or "" for s in sources}:
        members = [i for i, _, s in rows if (s or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone = [i for i in left if f in failed[i]]
                left = [i for i in left if f not in failed[i]]
                total[f] += len(gone)
                redundant = sum(f in failed[i] for i in members) - len(gone)
                alone = sum(failed[i] == {f} for i in members)
                lost = [sum(marks.get(i, (False, False))[n] for i in gone) for n in (0, 1)]
                expected[part, "".join(order), step] = (len(left), len(gone), redundant, alone, *lost)
        for (p, order, step), value in expected.items():
            if p == part:
                expected[p, order, step] = (*value[:6], total[order[step - 1]])
    assert got == expected


def test_repeated_and_missing_identifiers(spark):
    rows = [(5, "same"), (5, "same"), (None, "same"), (4, "other"), (6, "same")]
    found = filter_audit.text_failures(spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, source string"))
    assert sorted((r.doc_id or 0, r.E) for r in found.collect()) == [(0, False), (4, False), (5, False), (5, False), (6, True)]
    assert filter_audit.audit_filters(found.limit(0).withColumns({"good": F.lit(True), "toxic": F.lit(None).cast("boolean")}), "ABCDE", "good", "toxic").count() == 0


def test_unions_of_lists():
    lists = [np.array(x, dtype=np.int64) for x in ([1, 2, 9], [], [2, 3, 10])]
    sizes = filter_audit.union_sizes(lists, [np.array([2, 10]), np.array([], dtype=np.int64)])
    assert sizes[:, 0].tolist() == [0, 3, 0, 3, 3, 5, 3, 5] and sizes[:, 1].tolist() == [0, 1, 0, 1, 2, 2, 2, 2]
