"""Source mixing, neighbour search, pseudonyms and the URL filter. Every text, number and address is invented."""

from __future__ import annotations

import datetime
import math
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import mixing, neighbours, url_filter
from marketlake.llm.components import connected_components
from marketlake.llm.pseudonyms import Feistel, iban_check, luhn_digit, pseudonymise, replace_personal_data


def test_highest_quotients():
    assert mixing.apportion(np.array([53, 24, 23]), 7, np.array([9, 9, 9])).tolist() == [3, 2, 2]
    assert mixing.apportion(np.array([10, 10]), 3, np.array([9, 9])).tolist() == [2, 1]
    assert mixing.apportion(np.array([90, 10]), 10, np.array([4, 3])).tolist() == [4, 3]
    assert mixing.apportion(np.array([0.0, 0.0]), 0, np.array([0, 0])).tolist() == [0, 0]


def test_targets_stop_at_three_times_a_source():
    assert mixing.targets([10, 100, 100, 90]) == [30.0, 2 * 270 / 8, 270 / 8, 5 * 270 / 8]
    assert mixing.targets([]) == [] and mixing.targets([0, 0]) == [0.0, 0.0]


def test_mix_takes_what_sources_should_give(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.choice([1, 50, 900]), rng.choice(["b", "a", None, "é", "hot", "hot", "hot"])) for i in range(900)]
    rows += [(900, None, "a"), (901, "", "void"), (5, "twice", "a"), (5, "twice", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    got = mixing.mix_sources(docs.repartition(3), documents_per_shard=100).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all() and (got["taken"] >= 0).all()
    by_source = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), size=("size", "sum"), target=("target", "first"))
    assert by_source["target"].sum() == pytest.approx(got["size"].sum())
    assert ((by_source["taken"] - by_source["target"]).abs() <= 0.01 * by_source["target"] + 128).all()
    again = mixing.mix_sources(docs.repartition(5), documents_per_shard=100).toPandas()
    order = ["doc_id", "size", "taken"]
    assert got[order].sort_values(order).values.tolist() == again[order].sort_values(order).values.tolist()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_keeps_large_identifiers_beside_a_missing_one(spark):
    ids = [2**60 + i for i in range(40)] + [None]
    docs = spark.createDataFrame([(i, "some words here", "a") for i in ids], "doc_id long, text string, source string")
    assert {r.doc_id for r in mixing.mix_sources(docs).collect()} == set(ids)


def test_neighbours_are_nearly_all_found(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24))
    vectors[1000:1800] = vectors[7]  # one vector holds a large share of all rows
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [math.nan] * 24), (5300, [None] * 24), (5400, [1.0, 2.0]), (5500, [math.inf] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit("x"))
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    queries, hits = range(0, 3000, 100), 0
    for q in queries:
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 11))
        assert [r.score for r in mine] == pytest.approx([distance[r.vec_id] for r in mine])
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits >= 0.9 * 10 * len(queries) and {r.query_id for r in got} == set(queries)


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(6)], "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(3, 0.0), (1, 1.0), (4, 1.0), (2, 2.0), (5, 2.0)]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_feistel_permutes(size):
    assert sorted(Feistel(b"key")(i, size, "t") for i in range(size)) == list(range(size))


def test_values_keep_their_format_and_link():
    cipher = Feistel(b"key")
    text = "card 4111 1111 1111 1111 27.65.93.188, +1 (743) 555-3824 on 2024-02-29; mail jo.82@mail.example.com DE89 3704 0044 0532 0130 00"
    changed, kinds = pseudonymise(text, cipher)
    assert kinds == ["card", "ip", "phone", "date", "email", "iban"]
    assert [c.isalnum() for c in changed if not c.isdigit()] == [c.isalnum() for c in text if not c.isdigit()]
    digits = changed[5:24].replace(" ", "")
    assert digits != "4111111111111111" and luhn_digit(digits[:-1]) == digits[-1]
    assert pseudonymise("again 4111 1111 1111 1111", cipher)[0][6:] == changed[5:24]
    assert pseudonymise(text, Feistel(b"other"))[0] != changed
    for clean in ("", "Version 2.0.", "4111111111111112", "999.1.1.1", "31/02/2024", "pi is 3.14159265358979", "a@b"):
        assert pseudonymise(clean, cipher) == (clean, [])


def test_account_numbers_with_letters():
    cipher = Feistel(b"key")
    for number in ("GB82 WEST 1234 5698 7654 32", "NL91ABNA0417164300", "FR14 2004 1010 0505 0001 3M02 606", "BE68 5390 0754 7034"):
        changed, kinds = pseudonymise(f"pay {number} bank", cipher)
        value = changed[4:-5]
        assert kinds == ["iban"] and value != number and changed.startswith("pay ") and changed.endswith(" bank")
        assert [c.isdigit() for c in value] == [c.isdigit() for c in number] and iban_check(value[:2], value[4:]) == value[2:4]
    assert pseudonymise("GB83 WEST 1234 5698 7654 32", cipher)[1] == []


def test_the_key_restores_every_value():
    rng = random.Random(5)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    there, back = Feistel(b"key"), Feistel(b"key", undo=True)
    for _ in range(300):
        day = datetime.date(1950, 1, 1) + datetime.timedelta(days=rng.randrange(40_000))
        card, body = f"4{digits(14)}", f"{rng.choice(['ABNA', 'RABO'])}{digits(10)}"
        text = (
            f"{card}{luhn_digit(card)} {day:%d/%m/%Y} {day:%m/%d/%Y} {day} NL{iban_check('NL', body)}{body} +44 20 7946 {digits(4)} "
            f"(743) 555-{digits(4)} +1 012 345 {digits(4)} 10.{rng.randrange(256)}.0.1 jo.{digits(2)}x@mail.example.com 123-45-6789 "
            f"key={rng.getrandbits(128):032x}."
        )
        changed, kinds = pseudonymise(text, there)
        assert len(kinds) >= 11 and pseudonymise(changed, back) == (text, kinds)


def test_long_unbroken_texts_take_linear_time():
    started = time.monotonic()
    text = "a1b." * 250_000 + " 10.0.0.1"
    changed, kinds = pseudonymise(text, Feistel(b"key"))
    assert kinds == ["ip"] and changed.startswith("a1b." * 250_000) and time.monotonic() - started < 60


def test_personal_data_of_a_table(spark):
    rows = [(1, "to 10.0.0.1", "x"), (2, None, "x"), (3, "clean", "x"), (3, "clean", "x")]
    got = replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kinds string"), b"key").orderBy("doc_id").collect()
    assert [r.kinds for r in got] == [["ip"], [], [], []] and [r.text for r in got][1:] == [None, "clean", "clean"]


def test_rules_first_then_links(spark):
    rows = [
        (1, "http://good.org/fr/a", '<a href="http://mid.com/x">'),
        (2, "http://mid.com/", "<a HREF=//far.com/>"),
        (3, "http://bad.NET/", None),
        (4, "http://friend.com/", "<a href='https://bad.net/q'>x"),
        (5, None, None),
        (6, "no host", ""),
        (7, "http://a.example.net/en/x?q#f", None),
        (8, "http://a.example.net/de/", None),
        (9, "http://net?x=/", None),
    ]
    got = {r.page_id: r for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    verdicts = {i: (r.rule, r.verdict) for i, r in got.items()}
    assert verdicts == {
        1: ("org/fr/", "allow"), 2: (None, "allow"), 3: ("net/", "block"), 4: (None, "block"), 5: (None, "allow"),
        6: (None, "allow"), 7: ("example.net/en/", "allow"), 8: ("net/", "block"), 9: (None, "allow"),
    }
    assert got[2].trust > 0 and got[2].distrust == 0 and (got[7].host, got[7].path) == ("a.example.net", "/en/x")
    assert url_filter.judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_hosts_known_only_from_links_are_seeds(spark):
    rows = [
        (1, "http://friend.com/", "<a href='http://SPAM.net'>x"),
        (2, "http://fan.com/", '<a href="https://example.com/de/a?b#c">'),
        (3, "http://other.com/", '<a href="https://example.org/en/">'),
        (4, "http://reader.com/", '<a href="http://paper.org/fr/x"><a href="http://shop.com/x">'),
        (5, "http://shop.com/", None),
    ]
    got = {r.page_id: r.verdict for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 200)] + [(300, 300), (7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 200)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
