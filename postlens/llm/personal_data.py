"""Personal data in texts, in Spark SQL alone: known forms by pattern, others by the contexts they share.

E-mail and IP addresses, card and phone numbers are the seeds.  A word that
stands before seeds much more often than before anything else is a context;
an identifier in a known context is personal data too, and its other
occurrences teach further contexts.  Repeated until nothing new turns up, this
finds identifiers of forms that no pattern describes, such as membership or
passport numbers.  Once known, an identifier is reported wherever it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm import sql_text
from postlens.llm.sql_text import text_of
from postlens.session import checkpointed

#: A match starts at the start of a run of its characters, or where the last match ended within the run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Words with a digit or @ in them.
TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
#: What of such a word can be an identifier.
IDENTIFIER = r"[A-Za-z0-9@](?:[A-Za-z0-9@._/-]*[A-Za-z0-9])?"

#: A context needs so many different confirmed identifiers, which are this share of all it stands before.
MIN_INSTANCES = 5
MIN_CONFIDENCE = 0.5
#: Contexts up to this many are sent to all tasks, more are joined by shuffles.
BROADCAST_ROWS = 50_000

LEARNED = "identifier"


def _kind(text: Column, name: str, order: int, pattern: str, may: Column, valid) -> Column:
    as_span = lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(name).alias("kind"), s["found"].alias("found"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,found:string>>")
    return F.when(may, F.transform(F.filter(sql_text.spans(text, pattern), lambda s: valid(s["found"])), as_span)).otherwise(none)


def known_spans(text: Column) -> Column:
    """Spans of the four known forms by start, then in the order e-mail, IP address, card, phone."""
    digits = lambda found: F.regexp_replace(found, "[^0-9]", "")
    between = lambda found, low, high: F.length(digits(found)).between(low, high)
    luhn = lambda found: F.when(between(found, 12, 19), F.call_function("luhn_check", digits(found))).otherwise(False)
    return F.sort_array(
        F.concat(
            _kind(text, "email", 0, EMAIL, text.contains("@"), lambda f: F.lit(True)),
            _kind(text, "ip", 1, IP, text.rlike(r"[0-9]\.[0-9]"), lambda f: f.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
            _kind(text, "card", 2, CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}"), luhn),
            _kind(text, "phone", 3, PHONE, text.contains("+"), lambda f: between(f, 9, 15)),
        )
    )


def _context(text: Column, start: Column) -> Column:
    """The word before a place, in lower case and without closing signs; empty at the start of a text."""
    before = F.substr(text, F.greatest(start - 39, F.lit(1)), F.least(start, F.lit(40)))
    return F.lower(F.regexp_extract(before, r"([^\x20\x09-\x0D]*?)[:=#,.]*[\x20\x09-\x0D]*$", 1))


def _instances(docs: DataFrame) -> DataFrame:
    """Known spans and identifier-like words outside them, with the word before each."""
    text = F.col("text")
    inside = lambda t: F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    core = lambda t: F.regexp_extract(t["found"], IDENTIFIER, 0)

    def trimmed(t: Column) -> Column:
        start = t["start"] + F.instr(t["found"], core(t)) - 1
        return F.struct(start.alias("start"), F.lit(4).alias("order"), (start + F.length(core(t))).alias("end"), F.lit(LEARNED).alias("kind"), core(t).alias("found"))

    like = lambda t: (F.length(t["found"]) >= 5) & t["found"].rlike("[0-9].*[0-9].*[0-9]|.@|@.")
    others = F.filter(F.transform(F.filter(sql_text.spans(text, TOKEN), lambda t: ~inside(t)), trimmed), like)
    rows = docs.withColumn("x", F.explode(F.concat("spans", others)))
    return rows.select("doc_id", "x.*", _context(text, F.col("x.start")).alias("context"))


def _frequencies(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """How often each context word stands anywhere in the texts."""
    words = docs.select(F.explode(sql_text.words(F.lower("text"))).alias("word"))
    words = words.select(F.regexp_replace("word", "[:=#,.]+$", "").alias("context"))
    if contexts.count() <= BROADCAST_ROWS:
        return words.join(F.broadcast(contexts), "context", "left_semi").groupBy("context").agg(F.count("*").alias("n"))
    return words.groupBy("context").agg(F.count("*").alias("n")).join(contexts, "context", "left_semi")


def learned_identifiers(docs: DataFrame) -> DataFrame:
    """Identifiers that no pattern describes, found by context: the ``doc_id`` and span of each.

    ``docs`` has doc_id, text and spans.  Every round scores contexts by the
    share of confirmed identifiers among all words they stand before, then
    confirms the identifiers of good contexts, until a round confirms none.
    Grouping combines in every task first, so a context or identifier that
    many rows share is spread.
    """
    every = checkpointed(_instances(docs))
    rows = every.where("context != ''")
    wide = rows.groupBy("context").agg(F.count_distinct("found").alias("n")).where(F.col("n") >= MIN_INSTANCES)
    often = checkpointed(_frequencies(docs, wide.select("context")))
    rows = checkpointed(rows.join(often, "context").select("found", "context", "n"))
    confirmed = checkpointed(every.where(F.col("kind") != LEARNED).select("found").distinct())
    before, now = -1, confirmed.count()
    while now > before:
        known = rows.join(confirmed, "found", "left_semi")
        scores = known.groupBy("context").agg(F.count_distinct("found").alias("instances"), F.count("*").alias("hits"), F.first("n").alias("n"))
        good = scores.where((F.col("instances") >= MIN_INSTANCES) & (F.col("hits") >= MIN_CONFIDENCE * F.col("n"))).select("context")
        found = rows.join(good, "context", "left_semi")
        confirmed = checkpointed(confirmed.union(found.select("found")).distinct())
        before, now = now, confirmed.count()
    return every.where(F.col("kind") == LEARNED).join(confirmed, "found", "left_semi").select("doc_id", "start", "order", "end", "kind", "found")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``spans`` of the known forms and ``learned`` spans of every document.

    A span has start, order, end, kind and the text found; places count
    characters from 0, ends exclusive.  NULL and empty texts have no spans.
    Ids are unique; other columns aren't read; an empty table gives no rows.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    docs = docs.withColumn("spans", known_spans(F.col("text")))
    learned = learned_identifiers(docs)
    per_document = learned.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "order", "end", "kind", "found"))).alias("learned"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,found:string>>")
    return docs.select("doc_id", "spans").join(per_document, "doc_id", "left").withColumn("learned", F.coalesce("learned", none))


def span_text(spans: str | Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
