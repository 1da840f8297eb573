"""Benchmark passages in training texts, found with spaced seeds and confirmed word by word.

A seed is a hash of some words of a short window: its mask says which, and the
others may differ. A passage with a replaced word thus still shares the seeds
whose masks skip that word. Seeds of all windows of all texts meet the
benchmark's in a join; each hit fixes how text and item line up, and the aligned
words are then counted. Items shorter than a window have one seed of all their
words. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.storage import BROADCAST_ROWS, saved, with_ids

#: Offsets of the words that each mask reads, within windows of SPAN words. All read
#: the first and the fourth, by which most windows are ruled out beforehand.
MASKS = ((0, 1, 3, 4, 6), (0, 2, 3, 5, 7), (0, 3, 4, 6, 7))
PAIR = (0, 3)
SPAN = 8
#: Shorter items are phrases that any text may hold.
SHORTEST = 5
#: Size of the table that says which pairs the benchmark has; a shared place costs time only.
PAIR_BUCKETS = 1 << 19


def _word_hashes(text: Column) -> Column:
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _windows(words: Column, span: int = SPAN) -> Column:
    return F.when(F.size(words) >= span, F.sequence(F.lit(0), F.size(words) - span))


def _word_at(words: Column, place: Column) -> Column:
    return F.get(words, place.cast("int"))


def _pair_bucket(words: Column, window: Column) -> Column:
    first, second = (_word_at(words, window + offset) for offset in PAIR)
    return first.bitwiseXOR(F.shiftleft(second, 3)).bitwiseAND(F.lit(PAIR_BUCKETS - 1)).cast("int")


def _seeds(words: Column, windows: Column, place: str, masks: list[tuple[int, ...]]) -> Column:
    """Structs (place of the window, seed), one for each window and mask."""
    def seeds_of(mask: tuple[int, ...]) -> Column:
        name = MASKS.index(mask) if mask in MASKS else -len(mask)
        return F.transform(windows, lambda i: F.struct(
            i.alias(place), F.xxhash64(F.lit(name), *[_word_at(words, i + offset) for offset in mask]).alias("seed")))

    return F.concat(*[seeds_of(mask) for mask in masks])


def _item_seeds(items: DataFrame, short: list[int]) -> DataFrame:
    """Rows (item, item_at, seed): all windows of long items, and short items as a whole."""
    words = F.col("words")
    seeds = _seeds(words, _windows(words), "item_at", list(MASKS))
    for size in short:
        seeds = F.when(F.size(words) == size, _seeds(words, F.array(F.lit(0)), "item_at", [tuple(range(size))])).otherwise(seeds)
    return items.select("item", F.inline(seeds))


def _text_seeds(texts: DataFrame, short: list[int], pairs: bytes) -> DataFrame:
    """Rows (id, at, seed) of the windows that start with a pair of words known from the benchmark."""
    words = F.col("words")
    windows = F.filter(_windows(words, min(short, default=SPAN)), lambda i: F.substring(
        F.lit(bytearray(pairs)), _pair_bucket(words, i) + 1, 1) == F.lit(bytearray(b"\x01")))
    return texts.select("id", "words", windows.alias("windows")).select("id", F.inline(_seeds(
        words, F.col("windows"), "at", [*MASKS, *(tuple(range(size)) for size in short)])))


def _stretches(differing: Column, replaced: int) -> Column:
    """Structs (start, length) of the stretches of equal words that hold up to so many replaced words.

    differing are the places of replaced words, between -1 and the number of words.
    """
    count = F.greatest(F.size(differing) - 1 - replaced, F.lit(1))
    ends = F.when(F.size(differing) > 1 + replaced, F.slice(differing, 2 + replaced, count)).otherwise(F.slice(differing, -1, 1))
    return F.zip_with(F.slice(differing, 1, count), ends, lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length")))


def contaminated(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", min_share: float = 0.5, min_passage: int = 20) -> DataFrame:
    """Rows (id, item id, matched_words, item_words, share, passage_words), one for each text and item that it contains.

    A text contains an item if it holds at least min_share of the item's words, or
    a passage of at least min_passage of them with at most one word replaced. The
    words must stand in the same places relative to each other; where words were
    put in or left out, unbroken runs of eight words and more are added up. Items
    of five to seven words must be there as a whole, and shorter ones are not
    looked for. Words are runs of letters and digits, without regard to case.
    Null and empty texts contain nothing. Rows without
    id are left out; texts of rows that repeat an id are taken together. Other
    columns are ignored.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = saved(benchmark.where(F.col(item_col).isNotNull())
                  .select(F.col(item_col).alias("item"), _word_hashes(F.col(item_text_col).cast("string")).alias("words")).distinct(), "items")
    short = sorted(n for n, in items.select(F.size("words").alias("n")).where(F.col("n").between(SHORTEST, SPAN - 1)).distinct().collect())
    seeds = saved(_item_seeds(items, short).distinct(), "item-seeds")
    few = seeds.count() <= BROADCAST_ROWS
    pairs = bytearray(PAIR_BUCKETS)
    for bucket, in items.join(seeds, "item").select(_pair_bucket(F.col("words"), F.col("item_at"))).distinct().toLocalIterator():
        pairs[bucket] = 1
    hashed = texts.select("id", _word_hashes(F.col("text")).alias("words"))
    hits = _text_seeds(hashed, short, bytes(pairs)).join(F.broadcast(seeds) if few else seeds, "seed")
    aligned = saved(hits.select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "alignments")
    found = with_ids(texts, saved(aligned.select("id").distinct(), "hit-ids"), "id")
    found = found.select("id", _word_hashes(F.col("text")).alias("doc_words")).join(aligned, "id")
    lined_up = found.join(F.broadcast(items) if few else items, "item")
    first, length = F.greatest(F.lit(0), -F.col("shift")), F.size("words")
    here = F.slice("doc_words", F.greatest(F.lit(0), F.col("shift")) + 1, length - first)
    there = F.slice("words", first + 1, length - first)
    # Places in the item's part that is compared, from 0, where the text has another word.
    same = F.zip_with(here, there, lambda a, b: F.coalesce(a == b, F.lit(False)))
    places = F.filter(F.transform(same, lambda equal, place: F.when(~equal, place)), lambda place: place.isNotNull())
    compared = lined_up.select("id", "item", length.alias("item_words"), first.alias("first"), F.size(there).alias("n"), places.alias("places"))
    differing = F.concat(F.array(F.lit(-1)), F.col("places"), F.array(F.col("n")))
    runs = F.filter(_stretches(differing, 0), lambda run: run["length"] >= SPAN)
    in_runs = F.flatten(F.transform(runs, lambda run: F.sequence(F.col("first") + run["start"], F.col("first") + run["start"] + run["length"] - 1)))
    measured = compared.select("id", "item", "item_words", (F.col("n") - F.size("places")).alias("matched"),
                               F.array_max(F.transform(_stretches(differing, 1), lambda run: run["length"])).alias("passage"),
                               F.explode_outer(in_runs).alias("place"))
    return (measured.groupBy("id", "item").agg(
                F.greatest(F.max("matched"), F.count_distinct("place")).cast("int").alias("matched_words"),
                F.max("item_words").alias("item_words"), F.max("passage").alias("passage_words"))
            .withColumn("share", F.col("matched_words") / F.col("item_words"))
            .where((F.col("share") >= min_share) | (F.col("passage_words") >= min_passage))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "matched_words", "item_words", "share", "passage_words"))
