"""Secret scans: known key formats, and random-looking strings by windowed entropy.

Everything runs as built-in column expressions.  Known formats are found by
regular expressions.  Any other long unbroken string is a candidate: a window
slides over it, the counts of the characters inside are updated as one enters
and one leaves, and a window whose Shannon entropy is too high for ordinary
text of its character class marks the string.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import let, read_documents, whole_text

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGN_MIN_VALUE = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

# Candidates for the entropy scan: whole unbroken runs of key characters.
WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Allow-list: strings that are long for other reasons.
ALLOWED = (
    r"^(?!.*(?:[0-9]|[A-Z]{2}))",  # words, also joined or in camel case
    r"^[A-Z+/_=-]+$",
    r"^[0-9+/_=-]+$",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # record ids
)
# Least entropy in bits of a window of 20 characters, by character class: random
# hexadecimal text has about 3.4, random base-64 text about 4.1.
HEX_BITS = 3.0
MIXED_BITS = 3.6


# Long lists of matches are worked through in blocks of this size.
BLOCK = 256


def scan(items: Column, start: Column, found: str, step: Callable[[Column, Column], Column],
         enter: Callable[[Column, Column], Column] | None = None) -> Column:
    """Fold ``items`` in order and return all that the steps find, an array of ``found`` (a type).

    ``step`` takes the state and an item and returns a struct of the new state and an
    array, found.  Each result is only copied within its block, so the time stays in
    proportion to the number of items.  ``enter`` changes the state, given the items of
    the next block, before these are worked through.
    """
    def nothing(kind: str) -> Column:
        return F.expr(f"cast(array() as array<{kind}>)").alias("found")

    def in_block(state: Column, block: Column) -> Column:
        def add(so_far: Column, item: Column) -> Column:
            return let(step(so_far["state"], item), lambda new: F.struct(
                new["state"].alias("state"), F.concat(so_far["found"], new["found"]).alias("found")))

        return F.aggregate(block, F.struct(state.alias("state"), nothing(found)), add)

    def add_block(so_far: Column, block: Column) -> Column:
        state = enter(so_far["state"], block) if enter else so_far["state"]
        return let(in_block(state, block), lambda new: F.struct(
            new["state"].alias("state"), F.concat(so_far["found"], F.array(new["found"])).alias("found")))

    blocks = let(items, lambda items: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(items, i * BLOCK + 1, F.lit(BLOCK))))
    return F.aggregate(blocks, F.struct(start.alias("state"), nothing(f"array<{found}>")), add_block,
                       lambda so_far: F.flatten(so_far["found"]))


MATCH = "struct<value: string, start: int, end: int>"
SPAN = "struct<start: int, rank: int, end: int>"


def matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` with their places.

    An array of (value, start, end) in code points, end exclusive.  The lengths
    of the text between the matches give their starts.
    """
    def add(at: Column, pair: Column) -> Column:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return F.struct(end.alias("state"), F.array(F.struct(
            pair["value"].alias("value"), start.alias("start"), end.alias("end"))).alias("found"))

    def places(found: Column) -> Column:
        pairs = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)),
                           lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
        return F.when(F.size(found) > 0, scan(pairs, F.lit(0), MATCH, add)).otherwise(
            F.expr(f"cast(array() as array<{MATCH}>)"))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), places)


def random_part(value: Column) -> Column:
    """Where ``value`` looks random: (start, end) around its high-entropy windows, or NULL.

    With c_i the counts in a window of W characters, its entropy is
    log2(W) - sum(c_i log2 c_i) / W, so a step changes two terms of the sum.
    """
    first_code, last_code = ord("+"), ord("z")
    weight = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)))
    bits = F.when(value.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(MIXED_BITS)
    most = (math.log2(WINDOW) - bits) * WINDOW

    def scan(codes: Column, weight: Column, most: Column) -> Column:
        def change(counts: Column, code: Column, by: int) -> Column:
            return F.transform(counts, lambda n, i: F.when(i == code, n + by).otherwise(n))

        def step(state: Column, i: Column) -> Column:
            entering, leaving = codes[i], F.get(codes, i - WINDOW)
            left = F.when(i >= WINDOW, change(state["counts"], leaving, -1)).otherwise(state["counts"])
            lost = F.when(i >= WINDOW, weight[state["counts"][leaving]]
                          - weight[state["counts"][leaving] - 1]).otherwise(0.0)

            def enter(counts: Column) -> Column:
                total = state["sum"] - lost + weight[counts[entering] + 1] - weight[counts[entering]]
                high = (i >= WINDOW - 1) & (total <= most)
                return F.struct(
                    change(counts, entering, 1).alias("counts"), total.alias("sum"),
                    F.when(high & (state["start"] < 0), i - (WINDOW - 1))
                    .otherwise(state["start"]).alias("start"),
                    F.when(high, i + 1).otherwise(state["end"]).alias("end"))

            return let(left, enter)

        start = F.struct(F.array_repeat(F.lit(0), last_code - first_code + 1).alias("counts"),
                         F.lit(0.0).alias("sum"), F.lit(-1).alias("start"), F.lit(-1).alias("end"))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(codes) - 1), start, step,
            lambda state: F.when(state["end"] > 0, F.struct(state["start"].alias("start"),
                                                            state["end"].alias("end"))))

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - first_code)
    return let(codes, lambda codes: let(weight, lambda weight: let(most, lambda most: scan(
        codes, weight, most))))


def scan_text(text: Column) -> Column:
    """All secrets in ``text``: an array of (start, rank, end), sorted.

    ``rank`` is the kind's place in :data:`KINDS`; places are code points, end
    exclusive.  Random-looking strings inside a span of a known format are not
    listed again; one that reaches beyond it is listed whole, so that nothing of
    a key joined to its secret is missed.
    """
    def spans(found: Column, kind: str) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end")))

    assigned = F.filter(matches(text, ASSIGN), lambda m: F.length(
        F.regexp_extract(m["value"], ASSIGN, 2)) >= ASSIGN_MIN_VALUE)
    known = F.concat(spans(assigned, "assign"), spans(matches(text, ACCESS), "access"),
                     spans(matches(text, HEX), "hex"))

    strange = F.filter(matches(text, CANDIDATE), lambda m: ~F.greatest(
        *(m["value"].rlike(pattern) for pattern in ALLOWED)))
    parts = F.transform(strange, lambda m: let(random_part(m["value"]), lambda part: F.struct(
        (m["start"] + part["start"]).alias("start"), F.lit(KINDS.index("entropy")).alias("rank"),
        (m["start"] + part["end"]).alias("end"))))

    def unless_within(reach: Column, span: Column) -> Column:
        # Known spans with one start come first, and reach is how far any of them went.
        random = span["rank"] == KINDS.index("entropy")
        return F.struct(
            F.when(random, reach).otherwise(F.greatest(reach, span["end"])).alias("state"),
            F.filter(F.array(span), lambda s: ~random | (s["end"] > reach)).alias("found"))

    def merge(spans: Column) -> Column:
        return F.when(F.size(spans) == 0, spans).otherwise(scan(spans, F.lit(0), SPAN, unless_within))

    return let(F.sort_array(F.concat(known, F.filter(parts, lambda p: p["end"].isNotNull()))), merge)


def listing(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["rank"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets in every row's text.

    Returns doc_id, n_assign, n_access, n_hex (spans of the known formats),
    base_sha256 (of their listing), spans (the listing of all) and n_entropy.
    NULL and empty texts have no spans.  Every row gives one row, repeated ones
    too; other columns are ignored.
    """
    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["rank"] == KINDS.index(kind))).cast("long")

    base = F.filter("found", lambda s: s["rank"] < KINDS.index("entropy"))
    # The generator keeps the optimizer from computing the spans once per use.
    found = docs.select("doc_id", F.explode(F.array(scan_text(whole_text()))).alias("found"))
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listing(base), 256).alias("base_sha256"), listing(F.col("found")).alias("spans"),
        count("entropy").alias("n_entropy"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document."""
    return find_secrets(read_documents(spark, data_dir))


def redacted(text: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every secret replaced by ``mark``; overlapping ones by a single mark."""
    # The state is how far the text is done and, for each block, the text that it needs.
    def enter(state: Column, block: Column) -> Column:
        end = F.array_max(F.transform(block, lambda span: span["end"]))
        return F.struct(state["at"].alias("at"), state["at"].alias("first"),
                        F.substring(text, state["at"] + 1, F.greatest(end - state["at"], F.lit(0))).alias("text"))

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(state["text"], state["at"] - state["first"] + 1, span["start"] - state["at"])
        return F.struct(
            F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["first"].alias("first"),
                     state["text"].alias("text")).alias("state"),
            F.when(span["start"] < state["at"], F.expr("cast(array() as array<string>)"))
            .otherwise(F.array(gap, F.lit(mark))).alias("found"))

    def cut(spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("first"), F.lit("").alias("text"))
        rest = F.substring(text, F.array_max(F.transform(spans, lambda span: span["end"])) + 1, F.length(text))
        return F.when(F.size(spans) == 0, text).otherwise(
            F.concat(F.array_join(scan(spans, start, "string", replace, enter), ""), rest))

    return let(scan_text(text), cut)


def redact_documents(docs: DataFrame) -> DataFrame:
    """All rows and columns, with secrets in ``text`` replaced and ``n_chars``, if there, counted anew.

    A NULL text stays NULL.
    """
    changed = docs.withColumn("text", redacted(F.col("text")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed
