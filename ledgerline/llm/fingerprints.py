"""Document fingerprints by order min-hashing.

A text's k-mers of words are numbered by occurrence, so that a repeated k-mer
counts as often as it occurs.  Each signature entry selects a few of them by
least hash, puts those back into text order and hashes the tuple.  Two texts
agree in an entry if they share the selected k-mers in the same order, which
follows their edit distance more closely than a set resemblance does.

Everything runs as built-in column expressions on one row at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACE, let, read_documents, whole_text

KMER_WORDS = 2
TUPLE = 2
# Entries of a signature, as a power of two.
ENTRY_BITS = 5

# A 64-bit value holds a hash in its upper part and a position in its lower
# part, so that sorting plain numbers sorts by hash and then by text order.
POSITION_BITS = 24
POSITION = (1 << POSITION_BITS) - 1


def _hash_part(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(~POSITION))


def _position(packed: Column) -> Column:
    return packed.bitwiseAND(F.lit(POSITION))


def fingerprint(text: Column) -> Column:
    """The signature of ``text``: 2 ** ENTRY_BITS hashes of 8 hexadecimal digits in one string.

    Every entry owns a point on the ring of hash values and selects the k-mers
    that follow it there, which is a min-wise choice for each entry and needs
    one sort for all.  Texts of no words have a signature too.
    """
    words = F.transform(F.split(text, f"[{SPACE}]+"), lambda w: F.xxhash64(w))
    kmers = let(words, lambda w: F.transform(w, lambda h, i: F.xxhash64(
        h, *(F.get(w, i + j) for j in range(1, KMER_WORDS)))))
    return let(kmers, _signature)


def _signature(kmers: Column) -> Column:
    sizes = F.size(kmers)

    def number(ordered: Column) -> Column:
        """Hash each k-mer with its occurrence number; ``ordered`` has equal ones side by side."""
        starts = F.filter(F.sequence(F.lit(0), sizes - 1), lambda i: (i == 0) | (
            _hash_part(ordered[i]) != _hash_part(F.get(ordered, i - 1))))
        runs = let(starts, lambda s: F.flatten(F.transform(s, lambda a, i: F.sequence(
            F.lit(0), F.coalesce(F.get(s, i + 1), sizes) - a - 1))))
        return F.zip_with(ordered, runs, lambda x, n: _hash_part(
            F.xxhash64(_hash_part(x), n)).bitwiseOR(_position(x)))

    packed = F.transform(kmers, lambda h, i: _hash_part(h).bitwiseOR(i.cast("long")))
    ring = F.sort_array(let(F.sort_array(packed), number))
    return let(ring, lambda ring: _entries(kmers, ring, sizes))


def _entries(kmers: Column, ring: Column, sizes: Column) -> Column:
    entries = 1 << ENTRY_BITS

    def arc(packed: Column) -> Column:
        return (F.shiftright(packed, 64 - ENTRY_BITS) + entries // 2).cast("int")

    # The first k-mer of every arc of the ring that has one; it also answers
    # for the empty arcs before it, and the first of all for those at the end.
    firsts = F.filter(F.sequence(F.lit(0), sizes - 1), lambda i: (i == 0) | (
        arc(ring[i]) != arc(F.get(ring, i - 1))))
    chosen = let(firsts, lambda f: F.flatten(F.transform(f, lambda a, i: F.array_repeat(
        a, arc(ring[a]) - F.when(i == 0, -1).otherwise(arc(ring[F.get(f, i - 1)]))))))
    whole = F.concat(chosen, F.array_repeat(F.lit(0), entries - 1 - arc(ring[sizes - 1])))

    def entry(at: Column) -> Column:
        places = F.sort_array(F.array(*(
            _position(ring[(at + j) % sizes]) for j in range(TUPLE))))
        value = let(places, lambda p: F.xxhash64(*(kmers[p[j].cast("int")] for j in range(TUPLE))))
        return F.lpad(F.hex(F.shiftrightunsigned(value, 32)), 8, "0")

    return F.lower(F.array_join(F.transform(whole, entry), ""))


def likeness(one: Column, other: Column) -> Column:
    """The share of entries in which two signatures agree, 0 to 1."""
    entries = 1 << ENTRY_BITS
    same = F.filter(F.sequence(F.lit(0), F.lit(entries - 1)), lambda i: F.substring(
        one, i * 8 + 1, F.lit(8)) == F.substring(other, i * 8 + 1, F.lit(8)))
    return F.size(same) / float(entries)


def _place_among(cuts: list[int], value: Column) -> Column:
    """How many of the ascending ``cuts`` are at most ``value``, by binary search; 0 for NULL."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))))
    return let(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda cuts: F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) <= value, at + step).otherwise(at)))


def with_next(docs: DataFrame, blocks: int) -> DataFrame:
    """doc_id, text and fingerprint of every row with the text and fingerprint of the next one.

    Rows are in order of doc_id (NULL first), then text; the first follows the
    last.  The ids are cut into about ``blocks`` ranges of equal size; a row's
    successor is found within its range, and only the last of a range takes it
    from the next range's first row.
    """
    docs = docs.select("doc_id", whole_text().alias("text"))
    cuts = docs.agg(F.percentile_approx(
        "doc_id", [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0] or []
    docs = docs.withColumn("block", _place_among(sorted(set(cuts)), F.col("doc_id")) if cuts else F.lit(0))
    order = [F.col("doc_id").asc_nulls_first(), F.col("text")]
    own = Window.partitionBy("block").orderBy(*order)
    rows = docs.withColumn("fingerprint", fingerprint(F.col("text"))).withColumns({
        "next_text": F.lead("text").over(own), "next_fingerprint": F.lead("fingerprint").over(own)})

    # One row per block: its first row, passed to the block before it.
    heads = docs.groupBy("block").agg(F.min(F.struct("doc_id", "text")).alias("head"))
    along = Window.orderBy("block")
    all_blocks = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("block", F.coalesce(
        F.lead("head").over(along), F.first("head").over(all_blocks))["text"].alias("head_text"))
    return rows.join(heads.hint("merge"), "block").select(
        "doc_id", "text", "fingerprint", F.coalesce("next_text", "head_text").alias("next_text"),
        "next_fingerprint")


def compare_edits(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both and the next text.

    The edited copy has the last quarter of its characters replaced by as many
    first characters of the next document (see :func:`with_next`; ``blocks``
    defaults to four for each shuffle partition).  Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  NULL text counts as empty; other columns are
    ignored; no rows give no rows.
    """
    blocks = blocks or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    rows = with_next(docs, blocks).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - quarter),
        F.substring("next_text", F.lit(1), quarter)))
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        F.explode(F.array(fingerprint(F.col("edited")))).alias("edited_fingerprint"),
        F.coalesce("next_fingerprint", fingerprint(F.col("next_text"))).alias("next_fingerprint"),
    ).select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
             likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprints of all documents and of their edited copies."""
    return compare_edits(read_documents(spark, data_dir))
