"""Exact copies of whole texts, found by progressive refinement.

1. Texts are grouped by their length. One with a length of its own has no copy.
2. The rest are grouped by length and a hash of their beginning.
3. Only texts that still share a group are read in full and get a SHA-256.

Between the steps, surviving groups travel as a bit set of fixed size that is
sent to the scan, so texts are never shuffled. Two groups may share a bit;
then a text is hashed in full without need, and the last step tells it apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vicinity.operators.joins import splittable_join
from vicinity.sources.storage import stored

BEGINNING = 256
#: Size of a bit set: at most a million rows of two numbers are broadcast.
BITS = 1 << 26


def _word(key: Column) -> Column:
    return F.shiftright(F.pmod(key, F.lit(BITS)), 6)


def _bit(key: Column) -> Column:
    return F.pmod(key, F.lit(64)).cast("int")


def _repeated(rows: DataFrame, keys: list[str], position: Column) -> DataFrame:
    """The bit set ``(word, bits)`` of the ``keys`` that several rows share."""
    shared = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(position.alias("at"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit(F.col("at")))
    return shared.groupBy(_word(F.col("at")).alias("word")).agg(F.bit_or(bit).alias("bits"))


def _marked(rows: DataFrame, bit_set: DataFrame, position: Column) -> DataFrame:
    """``rows`` with ``likely``, whether the bit at ``position`` is set."""
    joined = rows.join(F.broadcast(bit_set), _word(position) == F.col("word"), "left")
    found = F.coalesce(F.getbit("bits", _bit(position)) == 1, F.lit(False))
    return joined.withColumn("likely", found).drop("word", "bits")


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``documents``, without its text, and what became of it.

    ``keep_id`` is the id of the row that stays, the largest among equal texts,
    ``group_size`` the number of rows with that text, and ``kept`` whether this
    row stays. Texts are equal if identical; null counts as empty. Exactly one row of
    a group stays, also where rows repeat an id, and a null id counts as the
    smallest. Columns that have one of the three names are replaced.
    """
    added = ("keep_id", "group_size", "kept")
    others = [c for c in documents.columns if c.lower() != text.lower() and (c == id_column or c.lower() not in added)]
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"),
        content.alias("content"),
        F.octet_length(content).alias("n_bytes"),
        F.xxhash64(F.substring(content, 1, BEGINNING)).alias("beginning"),
    )
    length = F.col("n_bytes").cast("bigint")
    beginning = F.xxhash64("n_bytes", "beginning")
    sizes = stored(rows.select("n_bytes", "beginning"), "text-sizes")
    same_length = _marked(sizes, _repeated(sizes, ["n_bytes"], length), length).where("likely")
    likely = _marked(rows, _repeated(same_length, ["n_bytes", "beginning"], beginning), beginning)
    digest = F.when(F.col("likely"), F.unhex(F.sha2("content", 256)))
    own_id = F.col("row").getField(id_column)
    # The row number is stored, so it stays the same however often the rows are read.
    marked = likely.select("row", own_id.alias("id"), digest.alias("digest"), F.monotonically_increasing_id().alias("nr"))
    marked = stored(marked, "text-digests")

    groups = marked.where("digest is not null").groupBy("digest")
    groups = groups.agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("id", "nr")).alias("last"))
    members = splittable_join(marked.where("digest is not null"), groups, ["digest"])
    alone = marked.where("digest is null")
    found = members.select("row", F.col("last.id").alias(added[0]), F.col("n").alias(added[1]), (F.col("nr") == F.col("last.nr")).alias(added[2]))
    found = found.unionByName(alone.select("row", F.col("id").alias(added[0]), F.lit(1).cast("bigint").alias(added[1]), F.lit(True).alias(added[2])))
    return found.select(*[F.col("row").getField(c).alias(c) for c in others], *added)
