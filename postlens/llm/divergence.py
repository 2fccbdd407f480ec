"""How far the vocabularies of a language's sources lie apart, and which terms set a source off.

Every source has a smoothed share for every term of its language, also for
terms it never uses, so comparing two sources sums over the whole vocabulary.
Most of those terms are absent from one or both.  Absent terms all have the
source's baseline share, so a pair starts from the sum of two baselines, and
only the terms that a source does use correct it.  The corrections of one
source against all others are gathered in one dense row: its terms are looked
up in the term-major index, and what is found there is added at the peer's
place.  No pair of entries is ever written out.

All arithmetic is on whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.words import slices, words_of
from postlens.session import checkpointed

#: A term is kept if so many documents of its language have it.
MIN_DOCUMENTS = 10
#: Shares are parts of this whole.
WHOLE = 1_000_000_000
#: Terms named per source.
TOP_TERMS = 10

#: Distinct (language, source, term) rows that a counting task holds before it hands them on.
HELD_ROWS = 1_000_000
#: Index entries that one accumulating task takes, about.
PART_ENTRIES = 250_000
#: Cells of the dense rows that one task fills.
CELLS = 4_000_000

# Terms are runs of ASCII letters and of everything beyond ASCII.
_GAPS = np.ones(256, bool)
_GAPS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


def _batch_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of every (lang, source, term), and a row without a term for every (lang, source)."""
    n = batch.num_rows
    groups: dict[tuple, int] = {}
    of_doc = [groups.setdefault(g, len(groups)) for g in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())]
    words = words_of(batch.column("text"), gaps=_GAPS)
    doc = np.repeat(np.arange(n), np.diff(words.first))
    _, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    in_doc, times = np.unique(which * n + doc, return_counts=True)
    keys, back = np.unique(in_doc // n * len(groups) + np.array(of_doc)[in_doc % n], return_inverse=True)
    none = [0] * len(groups)
    owner = np.concatenate([keys % len(groups), np.arange(len(groups))])
    langs, sources = (pa.array([g[i] for g in groups], pa.string()).take(pa.array(owner)) for i in (0, 1))
    terms = pa.concat_arrays([words.texts(at[keys // len(groups)]), pa.nulls(len(groups), pa.string())])
    counts = [np.concatenate([np.bincount(back, w, len(keys)), none]).astype(np.int64) for w in (times, None)]
    return pa.table([langs, sources, terms, *counts], ["lang", "source", "term", "n", "docs"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summed(tables: list[pa.Table]) -> pa.Table:
        out = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
        return out.select(["lang", "source", "term", "n_sum", "docs_sum"]).rename_columns(["lang", "source", "term", "n", "docs"])

    held: list[pa.Table] = []
    for batch in slices(batches):
        held.append(_batch_counts(batch))
        if sum(t.num_rows for t in held) > HELD_ROWS:
            held = [summed(held)]
            if held[0].num_rows > HELD_ROWS // 2:
                yield from held.pop().to_batches(max_chunksize=50_000)
    if held:
        yield from summed(held).to_batches(max_chunksize=50_000)


def term_counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and ``docs`` documents of every lang, source and term; ``term`` is NULL in one row per lang and source.

    All sources of a term lie in one partition, so what is summed over them needs no further shuffle.
    """
    texts = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
    return counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences in a vocabulary of ``vocabulary`` terms."""
    exact = f"1 + ({WHOLE} * (cast({n} as decimal(26, 0)) + 2)) div ({total} + 2 * cast(vocabulary as decimal(20, 0)))"
    return F.expr(f"case when vocabulary > 0 then {exact} else 1 end")


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _dense_rows(entries: pa.Table) -> pa.Table:
    """Each own source's distances to all peers over the terms of one part of the index.

    Rows without a term tell the sources' baselines.  What a source's own
    terms contribute also counts for the peer, which looks at them from the
    other side, so it is returned both ways.
    """
    is_base = entries.column("term").is_null().to_numpy()
    base = entries.filter(pa.array(is_base)).sort_by("source")
    names = base.column("source").combine_chunks()
    zero = base.column("p").to_numpy()
    first = base.column("part").to_numpy()[0] == 0
    vocabulary = int(base.column("vocabulary")[0].as_py()) if first else 0
    index = entries.filter(pa.array(~is_base))
    _, term = np.unique(index.column("term").to_numpy(zero_copy_only=False), return_inverse=True) if len(index) else (None, np.zeros(0, np.int64))
    order = np.argsort(term, kind="stable")
    term = term[order]
    peer = pa.compute.index_in(index.column("source"), names).to_numpy()[order].astype(np.int64)
    share = index.column("p").to_numpy()[order]
    starts, ends = np.searchsorted(term, term, "left"), np.searchsorted(term, term, "right")
    by_source = np.argsort(peer, kind="stable")
    bounds = np.searchsorted(peer[by_source], np.arange(len(names) + 1))
    sources, items, values = [], [], []
    for a in np.flatnonzero(base.column("own").to_numpy(zero_copy_only=False)):
        mine = by_source[bounds[a] : bounds[a + 1]]
        both_zero = _distance(zero[a], zero)
        levels, times = np.unique(share[mine], return_counts=True)
        own = np.zeros(len(names), np.int64)
        for i in range(0, len(levels), 256):
            own += times[i : i + 256] @ (_distance(levels[i : i + 256, None], zero) - both_zero)
        # The entries of all its terms, one term after the other.
        n = ends[mine] - starts[mine]
        at = np.repeat(starts[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
        p, q, b = np.repeat(share[mine], n), share[at], peer[at]
        row = own + vocabulary * both_zero
        np.add.at(row, b, _distance(p, q) - _distance(p, zero[b]) - _distance(zero[a], q) + both_zero[b])
        others = np.delete(np.arange(len(names)), a)
        here = np.full(len(others), a)
        sources += [here, others]
        items += [others, here]
        values += [row[others], own[others]]
    flat = lambda x: np.concatenate([np.zeros(0, np.int64), *x])
    langs = pa.repeat(entries.column("lang")[0], sum(map(len, values)))
    return pa.table([langs, names.take(pa.array(flat(sources))), names.take(pa.array(flat(items))), flat(values)], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For every lang and source: its distance to each other source of the lang, and the terms that it overuses most.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` the
    item is another source, in part ``term`` a term whose share is above the
    language's, at most ``top_terms`` of them.  Ranks go by falling value, ties
    by item.

    NULL in text, lang or source counts as ''.  Texts without terms still
    make their source occur; a language without kept terms has distances of 0;
    repeated rows count each; an empty table gives no rows.  Other columns are
    not read.
    """
    of_term = Window.partitionBy("lang", "term")
    counts = term_counts(docs).withColumn("in_lang", F.sum("n").over(of_term)).withColumn("docs", F.sum("docs").over(of_term))
    counts = checkpointed(counts.where(F.col("term").isNull() | (F.col("docs") >= min_documents)).drop("docs"))
    kept = counts.where("term is not null")
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("vocabulary"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = checkpointed(sources.fillna(0, ["total", "vocabulary", "lang_total"]))
    entries = kept.join(sources, ["lang", "source"]).withColumn("p", _share("n", "total"))

    value = F.expr("(p - q) * (p - q) div (p + q)")
    by_term = entries.withColumn("q", _share("in_lang", "lang_total")).where("p > q")
    by_term = by_term.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))

    columns = ["lang", "source", "term", "p", "vocabulary", "own", "block", "part"]
    parts = max(1, -(-kept.count() // PART_ENTRIES))
    # A language of many sources has its dense rows split into blocks, each with an index of its own.
    blocks = F.ceil(F.count("*").over(Window.partitionBy("lang")) ** 2 / CELLS).cast("int")
    sources = sources.withColumn("blocks", blocks).withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    base = sources.withColumn("own", F.pmod(F.xxhash64("source"), "blocks") == F.col("block"))
    base = base.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("n", F.lit(0)).withColumn("term", F.lit(None).cast("string"))
    base = base.withColumn("p", _share("n", "total")).select(*columns)
    per_lang = sources.select("lang", "block").distinct()
    index = entries.join(per_lang, "lang").withColumn("own", F.lit(False)).withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int"))
    rows = base.union(index.select(*columns)).groupBy("lang", "block", "part")
    rows = rows.applyInArrow(_dense_rows, "lang string, source string, item string, value bigint")
    pairs = rows.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    return ranked(pairs).union(ranked(by_term).where(F.col("rank") <= top_terms))
