"""Column expressions over texts that stay inside Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space and the control characters U+0009 to U+000D separate words.
GAP = r"[\x20\x09-\x0D]+"

#: Matches whose places are worked out together.
SPAN_BLOCK = 400


def text_of(column: str | Column) -> Column:
    """The text; NULL counts as empty."""
    return F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Words of a text in order."""
    return F.array_remove(F.split(text, GAP), "")


def bits_for(n: Column) -> Column:
    """How many bits the number ``n`` takes."""
    return F.length(F.bin(n))


def packed(hashed: Column, place: Column, bits: Column) -> Column:
    """A hash above a place below 2**bits in one positive bigint: sorts by hash, then by place."""
    high = F.call_function("shiftrightunsigned", hashed, bits + 1)
    return F.call_function("shiftleft", high, bits) + place


def hash_part(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def place_part(value: Column, bits: Column) -> Column:
    return value.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1)


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches in order: start and end in characters, and the matched text.

    The pieces between matches and the matches themselves, laid end to end,
    give every match its place.  They are laid out in blocks, which are then
    put end to end, so the work grows with the number of matches.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(between.alias("gap"), matches.alias("found"))
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")
    span = lambda start, end, found: F.struct(start.alias("start"), end.alias("end"), found.alias("found"))

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["found"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span(start, end, pair["found"]))).alias("spans"))

    def lay_out(pairs: Column) -> Column:
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)

    def place(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: span(s["start"] + done["at"], s["end"] + done["at"], s["found"]))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["blocks"], F.array(moved)).alias("blocks"))

    # The last gap has no match after it.
    found = F.filter(pairs, lambda p: p["found"].isNotNull())
    blocks = F.transform(F.array(found), lambda all_: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(SPAN_BLOCK)), lambda i: lay_out(F.slice(all_, i, SPAN_BLOCK))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,found:string>>>").alias("blocks"))
    return F.aggregate(F.get(blocks, F.lit(0)), start, place, lambda done: F.flatten(done["blocks"]))
