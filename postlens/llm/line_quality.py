"""Quality rules for documents: repetition within a text, and lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm import sql_text
from postlens.llm.components import connected_components
from postlens.llm.sql_text import text_of
from postlens.session import checkpointed

#: A line is frequent if so many different texts of its host have it; one of fewer words than LONG_LINE recurs by
#: chance, and must be in this share of them, too.
LINE_DOCUMENTS = 20
LINE_SHARE = 0.01
LONG_LINE = 10
MIN_WORDS = 50

#: Tasks that share the rows of one frequent line or of one family of near copies.
LINE_PARTS = 16

#: Near copies have this share of their runs of GRAM words in common.
GRAM = 5
COPY_SHARE = 0.8
#: Texts are compared if they agree in all samples of a band: of 1,000 pairs just alike enough, one shares no band.
BANDS = 10
BAND_SAMPLES = 3
#: Least run hashes kept of a text.  The common share is exact for two texts that have no more together.
SKETCH = 256


def add_text_counts(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text.  A NULL or blank text has no words and fails.
    """
    docs = docs.withColumn("_words", sql_text.words(text)).withColumn("n_words", F.size("_words").cast("long"))
    bits = sql_text.bits_for(F.col("n_words"))
    word = F.col("_words")
    hashed = F.transform("_words", lambda w, i: F.xxhash64(w, F.get(word, i + 1), F.get(word, i + 2)))
    docs = docs.withColumn("_hashes", F.slice(hashed, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
    # Most texts repeat no window, and then there is nothing to sort.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    windows = F.sort_array(F.transform("_hashes", lambda h, i: sql_text.packed(h, i, bits)))
    docs = docs.withColumn("_windows", F.when(repeats, windows).otherwise(F.array().cast("array<bigint>")))

    def repeated(value: Column, i: Column) -> Column:
        same = lambda k: F.coalesce(sql_text.hash_part(F.get(F.col("_windows"), k), bits) == sql_text.hash_part(value, bits), F.lit(False))
        return same(i + 1) | same(i - 1)

    places = F.transform(F.filter("_windows", repeated), lambda v: sql_text.place_part(v, bits))
    covered = F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2))))
    lines = F.transform(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x))
    docs = docs.withColumn("_lines", lines)
    docs = docs.select(
        *[c for c in docs.columns if c not in ("_words", "_hashes", "_windows", "_lines")],
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.withColumn("base_failed", failed)


def normalised_lines(text: Column) -> Column:
    """Lines of a text in lower case, numbers as 0, white space as one space."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), "[0-9]+", "0"), r"[\x20\x09\x0B-\x0D]+", " ")
    return F.transform(F.split(text, "\n", -1), lambda x: F.trim(x))


def _line_rows(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    """Each document's distinct lines: id, text hash, host, line hash and words in all its occurrences."""
    text = text_of(text_column)
    entry = lambda x: F.struct(F.xxhash64(x).alias("line"), F.size(F.split(x, " ")).alias("words"))
    lines = F.transform(F.filter(normalised_lines(text), lambda x: x != ""), entry)
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("text"),
        F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
        lines.alias("lines"),
    )
    return rows.withColumn("x", F.explode("lines")).select("id", "text", "host", "x.line", "x.words")


def _dealt_join(many: DataFrame, few: DataFrame, on: list[str]) -> DataFrame:
    """Join with the rows of ``many`` that share a key dealt to several tasks by their ``text``."""
    part = F.pmod(F.xxhash64("text"), F.lit(LINE_PARTS)).cast("int")
    few = few.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LINE_PARTS - 1))))
    return many.withColumn("part", part).join(few, [*on, "part"]).drop("part")


def _sketches(texts: DataFrame) -> DataFrame:
    """``text``, ``bands`` and ``least`` run hashes of every text with words, from its ``content``.

    Evenly spaced marks are sorted in among the hashes of all runs; what
    follows a mark is a random sample that texts share as often as they share
    runs.  Hashes are even and marks odd, so one pass finds all samples.
    """
    word = F.col("_words")
    hashed = F.transform("_words", lambda w, i: F.call_function("shiftleft", F.hash(w, *[F.get(word, i + k) for k in range(1, GRAM)]), F.lit(1)))
    runs = F.array_distinct(F.slice(hashed, F.lit(1), F.greatest(F.size("_words") - GRAM + 1, F.lit(1))))
    n = BANDS * BAND_SAMPLES
    marks = F.array(*[F.lit(-(2**31) + i * (2**32 // n) | 1).cast("int") for i in range(n)])
    is_mark = lambda x: x.bitwiseAND(F.lit(1)) == 1
    texts = texts.withColumn("_words", sql_text.words(F.lower("content"))).where(F.size("_words") > 0)
    texts = texts.select("text", F.sort_array(F.concat(runs, marks)).alias("_all"))
    after = F.transform("_all", lambda x, i: F.when(is_mark(x), F.coalesce(F.get("_all", i + 1), F.lit(0))))
    texts = texts.withColumn("_samples", F.array_compact(after))
    sample = lambda k: F.get("_samples", F.lit(k))
    bands = [F.xxhash64(F.lit(b), *[sample(b * BAND_SAMPLES + k) for k in range(BAND_SAMPLES)]) for b in range(BANDS)]
    least = F.slice(F.filter(F.slice("_all", 1, SKETCH + n), lambda x: ~is_mark(x)), 1, SKETCH)
    return texts.select("text", F.array(*bands).alias("bands"), least.alias("least"))


def near_copies(texts: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """``text`` and ``family`` of all texts that have near copies, from texts' hashes and their ``content``.

    With ``among`` only texts whose hash it has are compared.

    Texts that share a band are compared with the first of them, so the work
    grows with the number of texts, not with the square of a family.  Only a
    bounded sketch of each text is stored and compared.
    """
    # Sketches are much smaller than texts, so they are made before anything is shuffled.
    sketches = _sketches(texts).dropDuplicates(["text"])
    sketches = checkpointed(sketches if among is None else sketches.join(among.select("text").distinct(), "text", "left_semi"))
    keys = sketches.select("text", F.explode("bands").alias("band"))
    firsts = keys.groupBy("band").agg(F.min("text").alias("first"), F.count("*").alias("n")).where("n > 1").select("band", "first")
    pairs = checkpointed(_dealt_join(keys, firsts, ["band"]).where("text != first").select("text", "first").distinct())
    own = sketches.select("text", "least")
    # Where one text is the first of very many, Spark splits its rows.
    both = pairs.join(own, "text").join(own.select(F.col("text").alias("first"), F.col("least").alias("others")), "first")
    # The least hashes of both together are a fair sample of all their runs.
    both = both.withColumn("union", F.slice(F.array_sort(F.array_union("least", "others")), 1, SKETCH))
    common = F.size(F.array_intersect("union", F.array_intersect("least", "others")))
    links = both.where(common >= COPY_SHARE * F.size("union")).select(F.col("text").alias("a"), F.col("first").alias("b"))
    return connected_components(links).select(F.col("node").alias("text"), F.col("component").alias("family"))


def shared_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    min_documents: int = LINE_DOCUMENTS,
    min_share: float = LINE_SHARE,
) -> DataFrame:
    """For documents with boilerplate: ``id``, ``text`` (hash), ``lines`` (hashes) and ``words`` in those lines.

    A line is boilerplate if ``min_documents`` different texts of its host
    have it and, for a line of few words, they are ``min_share`` of the host's
    texts.  A family of near copies counts as one text: its members share
    their lines because they are copies, and are not to be thrown out together.

    Documents without a host share the host "".  Counts are combined in every
    task before they are shuffled, so a common line or a large host is spread.
    """
    rows = _line_rows(docs, id_column, text_column, host_column)
    texts = rows.groupBy("host", "text", "line").agg(F.first("words").alias("line_words"))
    hosts = docs.select(F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"), F.xxhash64(text_of(text_column)).alias("text"))
    hosts = hosts.distinct().groupBy("host").agg(F.count("*").alias("texts"))
    enough = (F.col("n") >= min_documents) & ((F.col("line_words") >= LONG_LINE) | (F.col("n") >= min_share * F.col("texts")))
    often = texts.groupBy("host", "line").agg(F.count("*").alias("n"), F.first("line_words").alias("line_words")).where(F.col("n") >= min_documents)
    often = checkpointed(often.join(hosts, "host").where(enough).drop("n"))
    found = checkpointed(rows.join(often.select("host", "line"), ["host", "line"]))
    contents = docs.select(text_of(text_column).alias("content")).withColumn("text", F.xxhash64("content"))
    holders = found.select("host", "line", "text").distinct().join(near_copies(contents, found), "text", "left")
    lines = holders.groupBy("host", "line").agg(F.count_distinct(F.coalesce("family", "text")).alias("n"))
    lines = lines.join(often, ["host", "line"]).where(enough).select("host", "line")
    # A very frequent line's rows are dealt to many tasks; each line is repeated less often than it has rows.
    boilerplate = _dealt_join(found, lines, ["host", "line"])
    return boilerplate.groupBy("id", "text").agg(F.collect_set("line").alias("lines"), F.sum("words").alias("words"))


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """One row per document: its id as ``doc_id``, the text counts, ``shared_words`` and ``kept``.

    A document is kept if it passes the rules on its own text and still has
    MIN_WORDS words without its boilerplate lines.  Blank and NULL texts are
    rejected, repeated rows judged alike, and an empty table gives no rows.
    """
    return _judged(docs, id_column, text_column, host_column).drop("text", "lines")


def keep_good_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The documents that are kept, with all their columns and without their boilerplate lines."""
    # Stored first: a filter on the verdict would otherwise be worked out again inside the counts.
    judged = checkpointed(_judged(docs, id_column, text_column, host_column).select("doc_id", "text", "lines", "kept"))
    same = F.col(f"d.{id_column}").eqNullSafe(F.col("j.doc_id")) & (F.xxhash64(text_of(f"d.{text_column}")) == F.col("j.text"))
    found = docs.alias("d").join(judged.where("kept").distinct().alias("j"), same)
    text = F.col(f"d.{text_column}")
    lines = F.arrays_zip(F.split(text, "\n", -1).alias("own"), normalised_lines(text).alias("plain"))
    rest = F.transform(F.filter(lines, lambda x: ~F.array_contains("j.lines", F.xxhash64(x["plain"]))), lambda x: x["own"])
    text = F.when(F.col("j.lines").isNull(), text).otherwise(F.array_join(rest, "\n")).alias(text_column)
    return found.select(*[text if c == text_column else F.col(f"d.`{c}`") for c in docs.columns])


def _judged(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    shared = shared_lines(docs, id_column, text_column, host_column)
    own = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    counts = add_text_counts(own, F.col("text")).withColumn("text", F.xxhash64("text"))
    same = F.col("d.doc_id").eqNullSafe(F.col("s.id")) & (F.col("d.text") == F.col("s.text"))
    out = counts.alias("d").join(shared.alias("s"), same, "left")
    out = out.select("d.*", "s.lines", F.coalesce("s.words", F.lit(0)).alias("shared_words"))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("n_words") - F.col("shared_words") >= MIN_WORDS))
