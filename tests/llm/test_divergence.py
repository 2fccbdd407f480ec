"""Source divergence against sums over the whole vocabulary, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postlens.llm import divergence

COLUMNS = "doc_id long, text string, lang string, source string, rank int, item string"
TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["River", "stone-wall", "été", "ÉTÉ", "中文", "paper", "it's", "x1y", "summer", "rare"]
    rows = []
    for i in range(240):
        source = rng.choice(["a", "a", "a", "b", "é", None])
        weights = [9 if (source == "b") == (k < 4) else 2 for k in range(9)] + [0.1]
        rows.append((i, " ".join(rng.choices(words, weights, k=rng.randint(1, 40))), rng.choice(["en", "fr", None]), source))
    rows += [(500, None, "en", "quiet"), (501, "12 3", "en", "quiet"), (502, "only here", "xx", "p"), (503, "", "xx", "q"), (504, "a" * 5000, "xx", "p")]
    return [(*r, 1, "i") for r in rows + rows[:5]]


def summed_over_all_terms(rows: list[tuple]) -> set[tuple]:
    documents, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, *_ in rows:
        found = TERM.findall((text or "").translate(LOWER))
        documents[lang or ""].update(set(found))
        counts[lang or ""][source or ""].update(found)
    out = set()
    for lang, of in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        away = lambda p, q: (p - q) ** 2 // (p + q)
        share, whole = {s: shares(c) for s, c in of.items()}, shares(sum(of.values(), Counter()))
        for s, p in share.items():
            pairs = [(sum(away(p[t], share[o][t]) for t in kept), o) for o in of if o != s]
            terms = [(away(p[t], whole[t]), t) for t in kept if of[s][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found = sorted(found, key=lambda x: (-x[0], x[1].encode()))[: 10 if part == "term" else None]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def test_divergence_matches_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    want = summed_over_all_terms(rows)
    assert {r[3] for r in want if r[:3] == ("en", "a", "pair")} == {"b", "é", "", "quiet"}
    got = divergence.source_divergence(docs).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    # Many small parts of the index and blocks of sources give the same.
    monkeypatch.setattr(divergence, "PART_ENTRIES", 9)
    monkeypatch.setattr(divergence, "CELLS", 6)
    assert set(map(tuple, divergence.source_divergence(docs).collect())) == want


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], COLUMNS)).count() == 0


def test_sources_of_a_term_meet_in_one_partition(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        counts = divergence.term_counts(spark.createDataFrame(made_up_rows(), COLUMNS).repartition(3))
        places = counts.withColumn("place", F.spark_partition_id()).groupBy("lang", "term").agg(F.count_distinct("place").alias("places"), F.count("*").alias("sources")).collect()
    finally:
        spark.conf.set(setting, before)
    assert max(r.sources for r in places) > 3
    assert {r.places for r in places} == {1}
