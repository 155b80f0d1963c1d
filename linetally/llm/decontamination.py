"""Finding benchmark questions in documents, also with their numbers, names and units changed.

Texts are turned into templates: numbers, names and units become typed placeholders.
Letter case is ignored, except where a capital may mark a name. Windows of template
words are joined by hash between benchmark and documents. What filled the placeholders is then compared: the same name, number or unit in a question must be one
in the document too, and different ones must differ there.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import Remembered, map_batches, read_table
from linetally.session import saved

WINDOW = 13
# Shorter templates, and those with fewer words that are no placeholders, would fit unrelated texts.
SHORTEST_TEMPLATE = 8
MIN_LITERALS = 6
# Units of measure, time and money; they become placeholders after a number.
UNITS = frozenset("""
    % mm cm m km inch inches feet yards mile miles mg g kg t pounds oz ml l litres liters gallons
    s seconds min minutes h hour hours day days week weeks month months year years cents dollars euros
""".split())
OUTER = "\"'“”‘’«»()[]{}.,;:!?…*#$€£&|<>_~`-–—"
NUMBER = re.compile(r"[-+]?\d[\d.,:/]*")
PLACEHOLDERS = "<number>", "<unit>", "<name>"
# Flags in the low bits of a word's code; the high bits are its hash.
IS_NUMBER, IS_UNIT, IS_CAPITAL, ENDS_SENTENCE, FLAGS = 1, 2, 4, 8, 15
MULTIPLIER = 0x9E3779B97F4A7C15
PLACEHOLDER_HASHES = np.array([0, *map(xxhash.xxh64_intdigest, PLACEHOLDERS)], np.uint64)
# Hash values are looked up in a bitmap of this many bits, however large the benchmark is.
BITMAP_BITS = 24


def plain(word: bytes) -> str:
    """A word without outer punctuation, in lower case."""
    return word.decode("utf-8", "replace").strip(OUTER).lower()


def code(word: bytes) -> int:
    """Hash and flags of a word; 0 for mere punctuation."""
    text = word.decode("utf-8", "replace")
    stripped = text.strip(OUTER)
    core = stripped.lower()
    if not core and "%" not in text:
        return 0
    flags = IS_NUMBER * bool(NUMBER.fullmatch(core)) | IS_UNIT * (core in UNITS)
    flags |= IS_CAPITAL * stripped[:1].isupper() | ENDS_SENTENCE * text.rstrip("\"'”’)").endswith((".", "!", "?"))
    return xxhash.xxh64_intdigest(core) & ~FLAGS | flags


@cache
def power(exponent: int) -> np.uint64:
    return np.uint64(pow(MULTIPLIER, exponent, 1 << 64))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each start of `size` values in a row, put together from the hashes of half as many."""
    if size == 1 or len(hashes) < size:
        return hashes if size == 1 else hashes[:0]
    half = runs(hashes, size // 2)
    total = half[:len(half) - size // 2] * power(size // 2) + half[size // 2:]
    return total[:-1] * power(1) + hashes[size - 1:] if size % 2 else total


def windows(hashes: np.ndarray, first_hashes: np.ndarray, size: int) -> np.ndarray:
    """One signed hash for each start of `size` words, the first of which counts by its value in `first_hashes`."""
    count = max(len(hashes) - size + 1, 0)
    total = first_hashes[:count]
    if size > 1 and count:
        total = total * power(size - 1) + runs(hashes, size - 1)[1:]
    return total.view(np.int64)


def inside_sentence(flags: np.ndarray) -> np.ndarray:
    """Which words are capitalised although no sentence begins with them."""
    inner = flags & IS_CAPITAL > 0
    inner[:1] = False
    inner[1:] &= flags[:-1] & ENDS_SENTENCE == 0
    return inner


class Templates:
    """Turns texts into template words and hashes their windows; it remembers the codes of words."""

    def __init__(self, sizes: list[int]):
        self.sizes, self.codes = sizes, Remembered(code)

    def read(self, text: str | None) -> tuple[list[bytes], np.ndarray]:
        """The words of a text and their codes, without mere punctuation."""
        words = (text or "").encode().split()
        codes = np.fromiter(map(self.codes.__getitem__, words), np.uint64, len(words))
        if not codes.all():
            words = [word for word, known in zip(words, codes.tolist()) if known]
            codes = codes[codes != 0]
        return words, codes

    def readings(self, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ways to read a text, each with more placeholders than the one before.

        Each is the placeholder of every word (0 for none) after the word before it, and as the
        first word of a window: what stands before a window is unknown, so that word is judged
        by itself. No word is a placeholder at first, then numbers and units are, then also the
        words capitalised inside a sentence, and last all capitalised words. Copies in other
        letter case agree in the first two. Readings without a new placeholder are left out.
        """
        flags = (codes & np.uint64(FLAGS)).astype(np.uint8)
        number, capital = flags & IS_NUMBER > 0, flags & IS_CAPITAL > 0
        nothing = np.zeros(len(flags), np.uint8)
        readings, kinds, alone = [(nothing, nothing)], nothing, nothing
        if number.any():
            kinds, alone = number.astype(np.uint8), number.astype(np.uint8)
            kinds[1:][(flags[1:] & IS_UNIT > 0) & number[:-1]] = 2
            readings.append((kinds, alone))
        capital &= kinds == 0
        inner = inside_sentence(flags) & capital
        if inner.any():
            readings.append((np.where(inner, 3, kinds), alone))
        if capital.any():
            readings.append((np.where(capital, 3, kinds), np.where(flags & IS_CAPITAL > 0, 3, alone)))
        return readings

    def inner_names(self, text: str | None) -> set[str]:
        """The words that a text capitalises inside a sentence."""
        words, codes = self.read(text)
        inner = inside_sentence((codes & np.uint64(FLAGS)).astype(np.uint8))
        return {plain(words[place]) for place in np.flatnonzero(inner).tolist()}

    def found(self, text: str | None, wanted) -> list[tuple[int, int, list[str], list[str]]]:
        """(hash, position, template words, plain words) of the windows that `wanted` selects from their hashes.

        A window that two readings turn into the same template is given once.
        """
        words, codes = self.read(text)
        plain_hashes, found = codes & ~np.uint64(FLAGS), []
        readings = [(kinds, alone, *(np.where(some > 0, PLACEHOLDER_HASHES[some], plain_hashes) for some in (kinds, alone)))
                    for kinds, alone in self.readings(codes)]
        for size in self.sizes:
            before = None
            for kinds, alone, hashes, first_hashes in readings[:None if size >= SHORTEST_TEMPLATE else 1]:
                hashed = windows(hashes, first_hashes, size)
                chosen = wanted(hashed) > 0
                if before is not None:
                    chosen &= hashed != before
                before = hashed
                for at in np.flatnonzero(chosen).tolist():
                    texts = [plain(word) for word in words[at:at + size]]
                    types = [int(alone[at]), *kinds[at + 1:at + size].tolist()]
                    found.append((int(hashed[at]), at,
                                  [PLACEHOLDERS[kind - 1] if kind else word for word, kind in zip(texts, types)], texts))
        return found


WINDOW_COLUMNS = "window long, at int, words array<string>, texts array<string>"


def found_windows(rows: DataFrame, sizes: list[int], select) -> DataFrame:
    """The windows of every row of `rows` (key, text) for which `select` holds, as (key, WINDOW_COLUMNS)."""
    def start():
        templates = Templates(sizes)

        def apply(rows):
            found = [(key, *one) for key, text in zip(rows["key"], rows["text"]) for one in templates.found(text, select)]
            return dict(zip(("key", "window", "at", "words", "texts"), zip(*found) if found else [[]] * 5))
        return apply

    return map_batches(rows.select("key", "text"), start,
                       f"key {rows.schema['key'].dataType.simpleString()}, {WINDOW_COLUMNS}")


def item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(item_id, size, openers, WINDOW_COLUMNS) of every benchmark item; one shorter than `window` is a single window.

    `openers` are the names that the item capitalises only where sentences begin. Of templates
    with fewer than MIN_LITERALS words that are no placeholders, only the exact words are given.
    """
    def start():
        def apply(rows):
            found = []
            for key, text in zip(rows["item_id"], rows["text"]):
                size = min(window, len(Templates([]).read(text)[0]))
                if size:
                    templates = Templates([size])
                    inner = templates.inner_names(text)
                    found += [(key, size, [text for word, text in zip(*one[2:]) if word == "<name>" and text not in inner], *one)
                              for one in templates.found(text, lambda hashes: hashes == hashes)]
            return dict(zip(("item_id", "size", "openers", "window", "at", "words", "texts"),
                            zip(*found) if found else [[]] * 7))
        return apply

    literals = F.size(F.filter("words", lambda word: ~word.isin(*PLACEHOLDERS)))
    return map_batches(benchmark.select(F.col("item_id").cast("long"), "text"), start,
                       f"item_id long, size int, openers array<string>, {WINDOW_COLUMNS}").where(
        (literals >= MIN_LITERALS) | (literals == F.size("words")))


def bitmap(windows: DataFrame) -> np.ndarray:
    """A bitmap of the leading BITMAP_BITS bits of all window hashes; its size is fixed."""
    place = F.shiftrightunsigned("window", 64 - BITMAP_BITS)
    parts = windows.groupBy(F.shiftright(place, 15).alias("part")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(32767)).alias("bits")).collect()
    bits = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for row in parts:
        bits[row["part"] * 4096:(row["part"] + 1) * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def same_fillers(words: Column, texts: Column, item_texts: Column) -> Column:
    """Whether what fills the placeholders of equal template words maps one to one, for each type of placeholder."""
    def distinct(*lists: Column) -> Column:
        return F.size(F.array_distinct(F.arrays_zip(*lists)))

    pairs = distinct(words, texts, item_texts)
    return (pairs == distinct(words, texts)) & (pairs == distinct(words, item_texts))


def same_openers(texts: Column, item_texts: Column, openers: Column) -> Column:
    """Whether the names that an item has only where sentences begin are unchanged: they may be words like `What`."""
    return F.forall(F.zip_with(texts, item_texts, lambda text, item_text:
                               (text == item_text) | ~F.array_contains(openers, item_text)), lambda same: same)


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, version, item_id, n_windows, first_word, last_word): documents that hold a benchmark item.

    `docs` has doc_id and text, `benchmark` item_id and text. A document holds an item when
    `window` template words in a row agree, or all of a shorter item, with names, numbers
    and units that each map one to one. A name that begins a sentence may differ if the item also capitalises it
    inside one; other words there must be equal. Items under SHORTEST_TEMPLATE words, and windows
    with fewer than MIN_LITERALS words that are no placeholders, count only where all their words
    are equal; so an item of one word is held by every document with that word. `version` is a hash of
    the document's text, which tells rows with the same or no doc_id apart; equal rows
    count once. Null texts hold nothing. Positions count words that are not mere punctuation.
    """
    wanted = saved(item_windows(benchmark, window))
    sizes = sorted(row["size"] for row in wanted.select("size").distinct().collect())  # at most `window` values
    bits = bitmap(wanted)

    def known(hashes: np.ndarray) -> np.ndarray:
        places = hashes.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
        return bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1

    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"))
    found = found_windows(docs.select(key.alias("key"), "text"), sizes, known)
    items = wanted.select("item_id", "window", F.col("words").alias("item_words"), F.col("texts").alias("item_texts"),
                          "openers")
    return (found.join(items, "window")
            .where((F.col("words") == F.col("item_words")) & same_fillers(F.col("words"), F.col("texts"), F.col("item_texts"))
                   & same_openers(F.col("texts"), F.col("item_texts"), F.col("openers")))
            .groupBy("key", "item_id").agg(
                F.count_distinct("at").alias("n_windows"), F.min("at").alias("first_word"),
                F.max(F.col("at") + F.size("words") - 1).alias("last_word"))
            .select("key.doc_id", "key.version", "item_id", "n_windows", "first_word", "last_word"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` (doc_id, text and any other columns) without the documents that hold a benchmark item.

    Items under SHORTEST_TEMPLATE words, such as `Yes`, are found in ordinary texts too: `find_leaks`
    reports them, but no document is dropped for them. Null texts stay; equal rows go or stay together.
    """
    words = F.filter(F.split("text", r"\s+"), lambda word: word != "")
    leaks = find_leaks(docs, benchmark.where(F.size(words) >= SHORTEST_TEMPLATE), window).select(
        F.struct("doc_id", "version").alias("leak")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("document"))  # keeps its columns apart from those joined
    same = (F.col("document.doc_id").eqNullSafe(F.col("leak.doc_id"))
            & (F.xxhash64("document.text") == F.col("leak.version")))
    return rows.join(leaks, same, "left_anti").select("document.*")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold items of the benchmark table, with the items."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")).drop("version")
