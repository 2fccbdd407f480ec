"""Language identification by rank-order n-gram profiles.

A profile lists a text's most frequent letter n-grams (one to three letters,
words padded with a space), most frequent first.  A document gets the
language whose profile is nearest by out-of-place distance: the sum, over the
document's n-grams, of how far each one's rank is from its rank in the
language's profile, with a fixed penalty for n-grams that the profile lacks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from postlens.llm.words import slices

#: N-grams in a profile.
PROFILE_SIZE = 400
UNKNOWN = "und"
_BITS = np.int64(21)  # a code point's


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it isn't a letter."""
    out = np.full(0x110000, 32, np.int64)
    for i in range(0x110000):
        if unicodedata.category(c := chr(i))[0] == "L":
            out[i] = ord(c.lower()[0])
    return out


def ngram_codes(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three letters, none of them across words; one int64 each."""
    raw = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[raw]
    padded = np.concatenate([[32], letters, [32]])
    space = padded == 32
    keep = np.ones(len(padded), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    c = padded[keep]
    if len(c) < 3:
        return np.zeros(0, np.int64)
    two = c[:-1] << _BITS | c[1:]
    three = (two[:-1] << _BITS | c[2:])[c[1:-1] != 32]
    return np.concatenate([c[c != 32], two, three])


def ranked(codes: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes, most frequent first, ties by code."""
    values, n = np.unique(codes, return_counts=True)
    if len(n) > size:
        least = np.partition(n, len(n) - size)[len(n) - size]
        values, n = values[n >= least], n[n >= least]
    return values[np.argsort(-n, kind="stable")][:size]


def learn_profiles(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """Profiles of all languages in ``docs``: rows of ``lang``, ``code`` and ``rank`` from 0.

    Every text with a language counts, whole.  Tasks add up their own counts
    first, so what is shuffled per task is at most the n-grams in use.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            by_lang: dict[str, list] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_lang.setdefault(lang, []).append(text)
            for lang, texts in by_lang.items():
                codes, n = np.unique(ngram_codes(" ".join(texts)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(n)], ["lang", "code", "n"])

    labelled = docs.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = labelled.mapInArrow(count, "lang string, code bigint, n bigint").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    best = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    return counts.withColumn("rank", F.row_number().over(best) - 1).where(F.col("rank") < size).select("lang", "code", "rank")


def identify_languages(docs: DataFrame, profiles: DataFrame, text_column: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (1: ranks as in the profile, 0: no n-gram in common).

    ``und`` with score 0 if the text is NULL or has no letter, or no language
    was learned; equal distances go to the first language by name.  Columns of
    these two names are replaced; all others stay as they are, repeated rows
    too.  Profiles are ``size`` rows a language and are handed to all tasks.
    """
    learned: dict[str, list] = {}
    for lang, code, rank in profiles.orderBy("lang", "rank").collect():
        learned.setdefault(lang, []).append(code)
    langs = sorted(learned)
    orders = [np.argsort(np.array(learned[x], np.int64)) for x in langs]
    tables = [np.array(learned[x], np.int64)[o] for x, o in zip(langs, orders)]

    def predict(text: str | None) -> tuple[str, float]:
        own = ranked(ngram_codes(text or ""), size)
        if not len(own) or not langs:
            return UNKNOWN, 0.0
        place = np.arange(len(own))
        best, name = None, UNKNOWN
        for lang, order, table in zip(langs, orders, tables):
            at = np.minimum(np.searchsorted(table, own), len(table) - 1)
            distance = int(np.where(table[at] == own, np.abs(order[at] - place), size).sum())
            if best is None or distance < best:
                best, name = distance, lang
        return name, 1.0 - best / (size * len(own))

    base = docs.drop("lang_pred", "score")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found = [predict(t) for t in batch.column(text_column).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    return base.mapInArrow(label, StructType([*base.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
