"""I-Match fingerprints over several randomised lexicons.

The lexicon holds the terms whose inverse document frequency lies in a band:
neither words that nearly every document has nor ones found hardly anywhere.
Near copies count as one document where a term's commonness is measured, so the
terms of a much copied text stay in.
It is cut at random into sixteen parts, and each part into smaller ones down to
a few terms in ten thousand. A text's distinct terms in a part are sorted and
hashed. One changed term changes the hashes of its parts only.
Short texts have terms in the large parts, long ones also in the small parts,
and some part stays free of an edit.

The likeness of two fingerprints is, for the size of part where they agree
best, the share of parts with equal hashes among those where either has a term.

Everything is built from DataFrame functions. The lexicon reaches the texts as
a table of `SLOTS` numbers with a bit for each term, 8 MB however many documents
there are, so that no term leaves its text. Terms that share a bit with one of
the lexicon count as part of it, in every text alike. As lexicon terms occur in at
least one of `RAREST` documents, there are at most `RAREST` times as many as a
document has terms on average, and usually far fewer than bits.

Defined results: null counts as the empty text; equal texts have equal
fingerprints; a text with fewer than `FEW` lexicon terms gets its fingerprint from
all its terms; one without any term is hashed whole and is like equal texts only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMMONEST = 0.1  # a lexicon term occurs in at most this share of documents, near copies counted as one
COPIED = 1000  # groups of near copies count as one if they hold more than one of so many documents
RAREST = 20_000  # and in at least one of so many, and two in all
PARTS = 16
FEW = PARTS // 4
DENSITIES = [0, 2, 4, 6, 8]  # a smaller part holds one of 2^d terms of its part
SLOTS = 1 << 20  # numbers of 64 bits in the table of the lexicon
DIGITS = 3  # hexadecimal digits of a part's hash
NONE = "-" * DIGITS


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct terms (runs of letters and digits, in lower case)."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w)))


def copy_group(text: Column) -> Column:
    """The least hash of three words in a row, which most copies of a text have in common and other texts don't."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    # three single words, as taking a slice copies the whole array
    three = lambda words: F.array_min(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))), lambda k: F.xxhash64(*[F.get(words, k + n) for n in range(3)])))
    # never null, or Spark would test for nulls by working it out once more
    return F.coalesce(F.transform(F.array(words), three)[0], F.lit(0))


def lexicon(docs: DataFrame, text: str = "text") -> DataFrame:
    """(term): hashes of the terms in the band, counted over all documents."""
    total = docs.count()
    marked = docs.select(F.col(text).alias("text"), copy_group(F.col(text)).alias("group"))
    copied = marked.groupBy("group").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > max(1, total / COPIED))
    weight = F.coalesce(1 / F.col("copies"), F.lit(1.0))
    used = (marked.join(F.broadcast(copied), "group", "left").select(weight.alias("weight"), F.explode(term_hashes(F.col("text"))).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("count"), F.sum("weight").alias("apart")))
    return used.where((F.col("count") >= max(2, total / RAREST)) & (F.col("apart") <= max(2, total * COMMONEST) + 1e-6)).select("term")


def part_hashes(own: Column) -> Column:
    """The digits of one part: a hash of its sorted terms for each density."""
    rarer = lambda d: F.filter(own, lambda t: F.shiftright(t, 8).bitwiseAND(F.lit((1 << d) - 1)) == 0)
    return F.concat(*[F.when(F.size(x) > 0, F.right(F.lower(F.hex(F.xxhash64(x))), F.lit(DIGITS))).otherwise(NONE)
                      for x in map(rarer, DENSITIES)])


def table_place(term: Column) -> tuple[Column, Column]:
    """Slot and bit of a term in the table, by the upper bits of its hash."""
    place = F.shiftrightunsigned(term, 64 - (64 * SLOTS - 1).bit_length())
    return F.shiftright(place, 6).cast("int"), place.bitwiseAND(F.lit(63)).cast("int")


def bit_table(terms: DataFrame) -> DataFrame:
    """The lexicon as one row with an array of `SLOTS` numbers."""
    slot, bit = table_place(F.col("term"))
    used = terms.groupBy(slot.alias("slot")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    every = terms.sparkSession.range(SLOTS).join(used, F.col("id") == F.col("slot"), "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(ordered.alias("slots")).select(F.col("slots.bits").alias("slots"))


def fingerprint(text: Column, table: Column) -> Column:
    """The fingerprint of a text by its terms in the table."""
    def known(term, slots):
        slot, bit = table_place(term)
        return F.getbit(F.get(slots, slot), bit) == 1

    def part(own, k):
        return F.transform(F.array(F.filter(own, lambda t: F.pmod(t, F.lit(PARTS)) == k)), part_hashes)[0]

    def made(own):
        parts = [part(own, k) for k in range(PARTS)]
        return F.when(F.size(own) > 0, F.concat(digits(F.xxhash64(own)), *parts))

    def chosen(terms):
        own = F.transform(F.array(table), lambda slots: F.filter(terms, lambda t: known(t, slots)))
        return F.transform(own, lambda own: F.when(F.size(own) >= FEW, own).otherwise(terms))[0]

    terms = F.transform(F.array(F.array_sort(term_hashes(text))), chosen)
    return F.coalesce(F.transform(terms, made)[0], F.concat(digits(F.xxhash64(text)), F.lit(NONE * PARTS * len(DENSITIES))))


def with_fingerprints(docs: DataFrame, texts: dict[str, str], terms: DataFrame) -> DataFrame:
    """Add a fingerprint for each text column; `texts` maps new columns to text columns.

    No row leaves its place. The table is a session variable, which Spark puts
    into plans as a constant, since functions of array elements take no subquery.
    """
    spark, name = docs.sparkSession, f"lexicon_{uuid.uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {name} ARRAY<BIGINT>")
    spark.sql(f"SET VARIABLE {name} = (SELECT slots FROM {{table}})", table=bit_table(terms))
    table = F.expr(f"session.{name}")
    return docs.select("*", *[fingerprint(F.coalesce(t, F.lit("")), table).alias(out) for out, t in texts.items()])


def digits(number: Column) -> Column:
    """A number as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1."""
    numbers, levels = F.sequence(F.lit(0), F.lit(PARTS - 1)), []
    for k in range(len(DENSITIES)):
        at = lambda text, r, k=k: F.substring(text, r * (DIGITS * len(DENSITIES)) + 17 + DIGITS * k, F.lit(DIGITS))
        used = F.filter(numbers, lambda r: (at(a, r) != NONE) | (at(b, r) != NONE))
        same = F.filter(used, lambda r: at(a, r) == at(b, r))
        levels.append(F.when(F.size(used) >= PARTS // 4, F.size(same) / F.size(used)))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.greatest(*levels), F.lit(0.0)))
