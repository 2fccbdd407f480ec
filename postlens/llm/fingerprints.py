"""Document fingerprints by winnowing, in Spark SQL alone.

Every run of ``gram`` tokens is hashed; of each ``window`` neighbouring hashes
the least is kept, the rightmost of equal ones, with its position.  Any
passage of ``window + gram - 1`` tokens that two texts share therefore leaves
an equal hash in both fingerprints.  A token is a lower-case word, or each
sixteen characters of a longer one, so that texts without spaces have many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.sql_text import text_of

TOKEN = r"[^\x20\x09-\x0D]{1,16}"
GRAM = 5
WINDOW = 8

#: A position is kept in the low bits, counted from the end so that the least value is the rightmost.
_PLACES = 1 << 32


def add_fingerprint(docs: DataFrame, text: Column, output: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``output``: an array of hash and position in one bigint each, in text order.

    A text with fewer tokens than ``gram`` has the hash of all of them; a NULL
    text or one without tokens has an empty fingerprint.  Equal texts have
    equal fingerprints; nothing else in a row matters.
    """
    tokens, grams = f"{output}_tokens", f"{output}_grams"
    all_tokens = F.regexp_extract_all(F.lower(text_of(text)), F.lit(TOKEN), F.lit(0))
    docs = docs.withColumn(tokens, F.transform(all_tokens, lambda t: F.xxhash64(t)))

    def gram_at(_: Column, i: Column) -> Column:
        run = F.xxhash64(*[F.get(F.col(tokens), i + k) for k in range(gram)])
        return F.shiftrightunsigned(run, 33) * _PLACES + (_PLACES - 1 - i)

    def least(value: Column, i: Column) -> Column:
        return F.least(value, *[F.get(F.col(grams), i + k) for k in range(1, window)])

    n_grams = F.greatest(F.size(tokens) - (gram - 1), F.least(F.size(tokens), F.lit(1)))
    docs = docs.withColumn(grams, F.transform(F.slice(F.col(tokens), F.lit(1), n_grams), gram_at))
    n_windows = F.greatest(F.size(grams) - (window - 1), F.least(F.size(grams), F.lit(1)))
    docs = docs.withColumn(output, F.array_distinct(F.slice(F.transform(grams, least), F.lit(1), n_windows)))
    return docs.drop(tokens, grams)


def hashes(fingerprint: str | Column) -> Column:
    """The hashes of a fingerprint without their positions."""
    return F.transform(fingerprint, lambda v: F.shiftright(v, 32))


def fingerprint_text(fingerprint: str | Column) -> Column:
    """``hash:position`` in text order, separated by spaces; positions count tokens from 0."""
    pair = lambda v: F.concat(F.lower(F.hex(F.shiftright(v, 32))), F.lit(":"), (_PLACES - 1 - v.bitwiseAND(_PLACES - 1)).cast("string"))
    return F.array_join(F.transform(fingerprint, pair), " ")


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct hashes that two fingerprints have in common: 1 if both are empty."""
    union = F.size(F.array_union(one, other))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / union)


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row with the next greater ``key``; the last row's next is the first.

    Rows are dealt to blocks of neighbouring keys, a few for every shuffle
    partition.  A block's first row also goes to the block before, as the next
    of its last row, so one shuffle is enough and no block sees the whole
    table.  Only the blocks' first keys come to the driver.  Rows with equal
    keys follow each other in no set order.  Rows with a NULL key have no next.
    """
    spark = docs.sparkSession
    blocks = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / blocks for i in range(blocks)]
    cut = docs.agg(F.percentile_approx(key, shares, 20 * blocks).alias("cuts"), F.min(key).alias("least")).first()
    firsts = sorted({cut["least"], *(cut["cuts"] or [])} - {None}) or [0]
    n = len(firsts)
    starts = F.array(*[F.lit(x) for x in firsts])
    # Halve the range of blocks that a key can lie in until one is left.
    halve = lambda r, _: F.when(
        F.get(starts, F.floor((r["low"] + r["high"]) / 2).cast("int")) <= F.col(key),
        F.struct(F.floor((r["low"] + r["high"]) / 2).cast("int").alias("low"), r["high"].alias("high")),
    ).otherwise(F.struct(r["low"].alias("low"), F.floor((r["low"] + r["high"]) / 2).cast("int").alias("high")))
    steps = F.sequence(F.lit(1), F.lit(max(1, n.bit_length())))
    block = F.aggregate(steps, F.struct(F.lit(0).alias("low"), F.lit(n).alias("high")), halve, lambda r: r["low"])
    spread = -1 - F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("int")
    placed = docs.withColumn("_block", F.when(F.col(key).isNull(), spread).otherwise(block))
    own = F.struct(F.col("_block").alias("block"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("_block") - 1, F.lit(n)).cast("int").alias("block"), F.lit(True).alias("guest"))
    is_first = F.col("_block") >= 0
    is_first &= F.get(starts, F.greatest(F.col("_block"), F.lit(0))) == F.col(key)
    dealt = placed.withColumn("_home", F.explode(F.when(is_first, F.array(own, before)).otherwise(F.array(own))))
    dealt = dealt.select(*docs.columns, F.col("_home.block").alias("_block"), F.col("_home.guest").alias("_guest"))
    order = Window.partitionBy("_block").orderBy("_guest", key)
    known = F.col(key).isNotNull()
    for c in columns:
        dealt = dealt.withColumn(f"next_{c}", F.when(known, F.lead(c).over(order)))
    return dealt.where(~F.col("_guest")).drop("_block", "_guest")


def fingerprints_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text, of its edited form and their likeness to each other and to the next text's.

    The edited form keeps the first half and takes as many characters from
    the start of the next document by id as the second half had.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
    docs = with_next(add_fingerprint(docs, F.col("text"), "fingerprint"), "doc_id", ["text", "fingerprint"])
    n, half = F.char_length("text"), F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - half), F.substr(text_of("next_text"), F.lit(1), half))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    docs = add_fingerprint(docs, F.col("edited"), "edited_fingerprint")
    none = F.array().cast("array<bigint>")
    return docs.select(
        "doc_id",
        "n_chars",
        F.col("edited").alias("edited_text"),
        "fingerprint",
        "edited_fingerprint",
        likeness(hashes("fingerprint"), hashes("edited_fingerprint")).alias("near_edited"),
        likeness(hashes("fingerprint"), hashes(F.coalesce("next_fingerprint", none))).alias("near_next"),
    )
