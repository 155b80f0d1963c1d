"""Finding credentials in texts: known forms by pattern, unknown ones by their entropy.

Key-like strings are cut into windows of fixed length. A window's Shannon entropy
comes from counts of its characters that are carried from one window to the next:
one character enters and one leaves. A string counts as a secret when some window
reaches the limit of its character class and it matches no allowed form.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import read_table
from linetally.llm.line_dedup import bound

# Known forms, in the order in which spans that start together are listed.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_LENGTH = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

# A key-like string: 20 or more characters that keys are written in.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
BLOCK = 64  # how many numbers are combined one by one
# Character classes from narrow to wide: pattern of the whole string, least bits per character of a window.
CLASSES = (
    (r"^[0-9]+$", math.inf),  # plain numbers are never secrets
    (r"^[0-9a-fA-F]+$", 3.0),
    (r"^[A-Za-z0-9]+$", 3.7),
    (r"^[A-Za-z0-9+/_=-]+$", 3.9),
)
# Harmless forms: words without a digit, in capitals or with two or more small letters after each
# capital; one kind of letter broken by dashes or slashes as in names and paths;
# universally unique identifiers; placeholders.
ALLOWED = (
    r"^[^0-9a-z]*$",
    r"^(?:[^0-9a-z]*+[a-z]{2,}+)*+[^0-9a-z]*+$",
    r"^[A-Za-z]*([-_/][A-Za-z]+|[-_/][0-9]{1,4})+[-_/=]*$",
    r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"(?i)(example|placeholder|changeme|0123456789|xxxx|abcdef)",
)


def running(values: Column, combine: Callable[[Column, Column], Column], levels: int = 3) -> Column:
    """For each integer of an array, all integers up to it combined, for example added up.

    Appending to an array copies it, so long arrays are cut into blocks: each block is
    worked through by itself and then combined with what the blocks before it give.
    """
    def within(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<int>"), lambda done, value: F.concat(done, F.array(
            F.coalesce(combine(F.try_element_at(done, F.lit(-1)), value), value))))

    def joined(blocks: Column) -> Column:
        before = running(F.transform(blocks, lambda block: F.try_element_at(block, F.lit(-1))), combine, levels - 1)
        return bound(before, lambda before: F.flatten(F.transform(blocks, lambda block, at: F.when(at == 0, block).otherwise(
            F.transform(block, lambda value: combine(F.get(before, at - 1), value))))))

    def in_blocks(values: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
        blocks = F.transform(first, lambda first: within(F.slice(values, first, F.lit(BLOCK))))
        return F.when(F.size(values) <= BLOCK, within(values)).otherwise(bound(blocks, joined))

    return bound(values, in_blocks if levels > 1 else within)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """array<struct(start, end, value)> of the leftmost non-overlapping matches, in characters.

    `value` is the text of `group`. Positions follow from the lengths of the matches
    and of the texts between them. Texts without a match are searched once.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.zip_with(F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("length"))), values,
        lambda piece, value: F.struct(piece["gap"].alias("gap"), piece["length"].alias("length"),
                                      value.alias("value")))
    nothing = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def placed(pieces: Column) -> Column:
        ends = running(F.transform(pieces, lambda piece: piece["gap"] + piece["length"]), lambda one, other: one + other)
        return F.zip_with(pieces, ends, lambda piece, end: F.struct(
            (end - piece["length"]).alias("start"), end.alias("end"), piece["value"].alias("value")))

    spans = bound(F.filter(pieces, lambda piece: piece["length"].isNotNull()), placed)
    return F.when(text.rlike(pattern), spans).otherwise(nothing)


def apart(candidates: Column, taken: Column) -> Column:
    """Those of `candidates`, spans in order that do not overlap each other, that overlap no span in `taken`.

    In the order of their starts, a candidate overlaps an earlier span if the furthest end so
    far lies beyond its start, and a later one if the next span starts before its end.
    """
    spans = F.array_sort(F.concat(
        F.transform(taken, lambda span: F.struct(span["start"].alias("start"), F.lit(False).alias("new"),
                                                 span["end"].alias("end"), F.lit("").alias("value"))),
        F.transform(candidates, lambda span: F.struct(span["start"].alias("start"), F.lit(True).alias("new"),
                                                      span["end"].alias("end"), span["value"].alias("value")))))

    def free(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda span: F.when(span["new"], 0).otherwise(span["end"])), F.greatest)
        return bound(ends, lambda ends: F.filter(spans, lambda span, at: span["new"] & (F.get(ends, at) <= span["start"])
                     & (F.coalesce(F.get(spans, at + 1)["start"], span["end"]) >= span["end"])))

    found = F.transform(bound(spans, free), lambda span: F.struct(span["start"], span["end"], span["value"]))
    return F.when((F.size(candidates) > 0) & (F.size(taken) > 0), found).otherwise(candidates)


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any `window` characters in a row of a string."""
    codes = F.transform(F.split(value, ""), lambda character: F.ascii(character))

    def weight(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count)).otherwise(0.0)

    def over(codes: Column) -> Column:
        start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("sum"),
                         F.lit(float("inf")).alias("least"))

        def step(state: Column, at: Column) -> Column:
            enters = F.get(codes, at)
            leaves = F.when(at >= window, F.get(codes, at - window)).otherwise(-1)
            more, less = F.get(state["counts"], enters), F.coalesce(F.get(state["counts"], leaves), F.lit(0))
            change = F.when(enters == leaves, 0.0).otherwise(
                weight(more + 1) - weight(more)
                + F.when(leaves >= 0, weight(less - 1) - weight(less)).otherwise(0.0))
            counts = F.transform(state["counts"], lambda count, code: count + (code == enters).cast("int")
                                 - (code == leaves).cast("int"))
            total = state["sum"] + change
            return F.struct(counts.alias("counts"), total.alias("sum"),
                            F.when(at >= window - 1, F.least(state["least"], total))
                            .otherwise(state["least"]).alias("least"))

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step,
                           lambda state: math.log2(window) - state["least"] / window)

    return F.get(F.transform(F.array(codes), over), F.lit(0))


def is_secret(value: Column) -> Column:
    """Whether a key-like string looks random for its character class and has no allowed form."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    limit = F.lit(math.inf)
    for pattern, bits in reversed(CLASSES):
        limit = F.when(value.rlike(pattern), bits).otherwise(limit)
    return F.when(allowed | (limit == math.inf), False).otherwise(highest_entropy(value) >= limit)


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, assign, access, hex, entropy) of every row of `docs` (doc_id, text).

    Each is an array of struct(start, end, value), positions in characters, end
    exclusive. `assign` holds values given to names such as password or api_key,
    `access` access-key ids, `hex` long hexadecimal strings and `entropy` further strings
    that look random and overlap none of these. A null text counts as empty and
    has no spans. Repeated rows each give a row; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    known = docs.select(
        "doc_id",
        F.filter(matches(text, ASSIGN, 1), lambda span: F.length(span["value"]) >= ASSIGN_VALUE_LENGTH).alias("assign"),
        matches(text, ACCESS).alias("access"),
        matches(text, HEX).alias("hex"),
        matches(text, CANDIDATE).alias("candidates"))
    new = F.filter(apart(F.col("candidates"), F.concat("assign", "access", "hex")), lambda span: is_secret(span["value"]))
    return known.select("doc_id", "assign", "access", "hex", new.alias("entropy"))


def listed(*kinds: str) -> Column:
    """The spans of these columns as kind:start:end, by start and then in the order given, comma-joined."""
    def ranked(rank: int, kind: str) -> Column:
        return F.transform(kind, lambda span: F.struct(
            span["start"].alias("start"), F.lit(rank).alias("rank"),
            F.concat_ws(":", F.lit(kind), span["start"].cast("string"), span["end"].cast("string")).alias("label")))

    ordered = F.array_sort(F.concat(*(ranked(rank, kind) for rank, kind in enumerate(kinds))))
    return F.array_join(F.transform(ordered, lambda span: span["label"]), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in each row of the documents table."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed("assign", "access", "hex"), 256).alias("base_sha256"),
        listed("assign", "access", "hex", "entropy").alias("spans"))
