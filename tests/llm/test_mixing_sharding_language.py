"""Source mixing, shard placement and language identification."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ratinglab.llm.language import identify_languages, reference_texts
from ratinglab.llm.mixing import mix_sources, slot_schedule, source_targets
from ratinglab.llm.queries import document_languages, document_shards, source_mix
from ratinglab.llm.sharding import assign_shards, claim_slots


def targets(sizes):
    """Water-filling by repeated resharing: sources in code-point order, null last."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, out = float(sum(sizes.values())), set(names), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= 3 * sizes[s]}
        if not full:
            return out | {s: weight[s] * level for s in free}
        out |= {s: 3.0 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full
    return out


def check_mix(rows, docs, near):
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, text, _, source in docs:
        sizes[source] += size(text)
    want = targets(sizes)
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(docs)
    for doc, text, _, source in docs:
        r = got[doc]
        assert (r["size"], r["source_size"]) == (size(text), sizes[source])
        assert r["target"] == pytest.approx(want[source]) and 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    for source in want:
        assert abs(taken[source] - want[source]) <= near * want[source] + 3


def test_mix_with_odd_sources(documents):
    docs = [(i, None if i % 50 == 0 else "w " * (i % 90), None, s)
            for i, s in enumerate([None, "", "a", "b", "Z", "é", "only nulls"] * 60 + ["hot"] * 700)]
    docs = [(i, None if s == "only nulls" else t, x, s) for i, t, x, s in docs]
    rows = mix_sources(documents(docs)).collect()
    check_mix(rows, docs, 0.01)
    assert sorted(rows) == sorted(mix_sources(documents(docs)).collect())


def test_mix_of_corpus(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet").select("doc_id", "text", "lang", "source").collect()
    check_mix(source_mix(spark, corpus[0]).collect(), [tuple(d) for d in docs], 0.01)


def test_mix_of_nothing(documents):
    assert mix_sources(documents([])).count() == 0
    assert [r["taken"] for r in mix_sources(documents([(1, None), (2, " ")])).collect()] == [0, 0]


def test_every_stretch_of_the_schedule_keeps_the_shares(spark):
    sizes = spark.createDataFrame([("=a", "a", 60_000), ("=b", "b", 60_000), ("=c", "c", 60_000)],
                                  "source_key string, source string, source_size long")
    slots = slot_schedule(source_targets(sizes)).orderBy("slot").collect()
    for at in range(0, len(slots) - 400, 400):
        share = Counter(r["source_key"] for r in slots[at:at + 400])
        assert abs(share["=a"] - 250) <= 4 and abs(share["=b"] - 100) <= 4
    for key in ("=a", "=b", "=c"):
        turns = [r["turn"] for r in slots if r["source_key"] == key]
        assert turns == list(range(len(turns)))


def test_shards_are_even_and_stable(spark, corpus):
    shards = [f"s{i}" for i in range(20)]
    owner = claim_slots(shards, 10007)
    sizes = Counter(owner)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = claim_slots(shards[:-1], 10007)
    moved = sum(a != b for a, b in zip(owner, fewer) if a != 19)
    assert moved < 0.15 * 10007
    rows = document_shards(spark, corpus[0]).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(d for d, _ in corpus[1])


def test_shards_of_odd_keys(spark):
    df = spark.createDataFrame([(None, "a", 1), ("x", "b", 2), ("x", "c", 3), (None, "d", 4)], "k string, shard string, slot int")
    rows = assign_shards(df, "k", ["one", "two", "three"], 13).collect()
    assert len(rows) == 4 and len({r["shard"] for r in rows if r["k"] == "x"}) == 1
    assert len({r["shard"] for r in rows if r["k"] is None}) == 1
    assert assign_shards(df.limit(0), "k", ["one"], 13).count() == 0
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            claim_slots(bad)


def test_language_accuracy_on_held_out_documents(spark, corpus):
    labels = spark.read.parquet(f"{corpus[0]}/documents.parquet").select("doc_id", "lang", F.length("text").alias("n"))
    rows = document_languages(spark, corpus[0]).join(labels, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 20
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.95 * len(rows)


def test_language_of_odd_texts(documents, odd_rows):
    labelled = documents([(1, "the cat sat on the mat and the dog ran " * 5, "en", None),
                          (2, "der hund und die katze sind nicht hier " * 5, "de", None), (3, "x" * 500, None, None)])
    references = reference_texts(labelled)
    assert list(references) == ["de", "en"]
    rows = {r["doc_id"]: r for r in identify_languages(documents(odd_rows), references).collect()}
    for doc, text in odd_rows:
        letters = any(c.isalpha() for c in text or "")
        assert (rows[doc]["lang_pred"] in references) == letters and 0 <= rows[doc]["score"] <= 1
    two = documents([(1, "the mat and the cat"), (2, "die katze und der hund"), (3, "12 !!")])
    assert [r["lang_pred"] for r in identify_languages(two, references).orderBy("doc_id").collect()] == ["en", "de", "und"]
    assert {r["lang_pred"] for r in identify_languages(two, {}).collect()} == {"und"}
    assert reference_texts(documents([])) == {}


def test_every_labelled_language_has_a_reference_of_different_texts(documents):
    copied = ["the cat sat on the mat " * 6, "a bird sang in that tree " * 6]
    rows = [(t, "en") for t in copied * 70] + [("der hund und die katze", "de"), ("le chat est sur la table " * 300, "fr")]
    references = reference_texts(documents([(i, t, lang, None) for i, (t, lang) in enumerate(rows)]))
    assert list(references) == ["de", "en", "fr"]
    assert sorted(references["en"].split()) == sorted(" ".join(copied).split())
