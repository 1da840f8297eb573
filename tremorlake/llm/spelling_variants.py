"""Groups of spelling variants: frequent words and the words one letter away from them.

The search uses an index of grams of variable length. A gram starts at every letter
and is as long as it takes to be rare: the dictionary of frequent grams tells where it
may end. So common endings don't give long lists.

One changed letter affects only the grams over it. Its largest number of grams over one
letter is a word's bound b: of any b + 1 of its grams, a near word has at least one,
at the same distance from its start or end. So each word enters the lists of b + 1 grams
only, and near words meet in one of them. Where a letter lies under all rare grams of a
word, the word also enters a list of its text around that letter, which can't be longer
than the alphabet. Words that meet are compared letter by letter.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.storage import saved, with_ids

WORD = r"[A-Za-zÀ-ÿ]+"
#: A gram is frequent if more words than this hold it.
FREQUENT = 512
SHORTEST, LONGEST = 3, 8
_START, _END, _HOLE = "\x02", "\x03", "\x01"


def words_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", pattern: str = WORD) -> DataFrame:
    """Rows (id, word), one for each match of pattern in each text, with A to Z lower-cased; a null text has none."""
    lower = F.translate(F.col(text_col).cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.col(id_col), F.explode(F.regexp_extract_all(lower, F.lit(pattern), 0)).alias("word"))


def variants(words: DataFrame, *, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Rows (word, n, n_near, form, form_n, root) for the distinct words among the rows of words.

    n is the number of rows with the word; words with fewer than min_count rows or
    min_length letters don't count. Two words are near if one inserted, deleted or
    replaced letter parts them, and n_near is the number of near words. form is the near
    word of largest n, of equal ones the first in code-point order, if its n is at least
    ratio times the word's own, else null. root is where the forms lead to in the end.
    Null words are left out; other columns are ignored.
    """
    counts = saved(words.where("word is not null").groupBy("word").agg(F.count("*").alias("n"))
                   .where((F.col("n") >= min_count) & (F.char_length("word") >= min_length)), "word-counts")
    pairs = saved(near_pairs(counts.select("word")), "near-words")
    both = pairs.union(pairs.select("other", "word"))
    near = (both.join(counts.toDF("other", "other_n"), "other").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("best")))
    leads = -F.col("best.rank") >= ratio * F.col("n")
    found = saved(counts.join(near, "word", "left")
                  .select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(leads, F.col("best.form")).alias("form"),
                          F.when(leads, -F.col("best.rank")).alias("form_n")), "word-forms")
    return (found.join(_roots(found.where("form is not null").select("word", F.col("form").alias("root"))), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))


def near_pairs(words: DataFrame) -> DataFrame:
    """Distinct pairs (word, other) of distinct words that one inserted, deleted or replaced letter parts."""
    slots = saved(_slots(saved(words.select("word", F.monotonically_increasing_id().alias("id")), "numbered-words")), "gram-lists")
    hosts = slots.where("not visits").select("slot", F.col("word").alias("other"))
    met = slots.join(hosts, "slot").where("visits or word < other").where(F.levenshtein("word", "other", 1) == 1)
    return met.select(F.least("word", "other").alias("word"), F.greatest("word", "other").alias("other")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last one. Steps double, and every form is more frequent than its word, so few are needed."""
    forms = saved(forms, "roots")
    while True:
        further = forms.toDF("root", "beyond")
        if forms.join(further, "root", "left_semi").isEmpty():
            return forms
        forms = saved(forms.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "roots")


def _slots(words: DataFrame) -> DataFrame:
    """Rows (slot, word, visits): the lists that each word enters. Two near words meet where one of them doesn't visit.

    A word is at home in the lists of its own length and visits those of words one letter shorter.
    """
    letters = F.concat(F.array(F.lit(_START)), F.split("word", ""), F.array(F.lit(_END)))
    windows = F.transform(F.sequence(F.lit(1), F.size("letters")), lambda at: F.concat_ws("", *[F.get("letters", at + (k - 1)) for k in range(LONGEST)]))
    texts = words.select("id", letters.alias("letters")).select("id", windows.alias("windows"))

    # Lengths are counted on distinct windows; a gram is a window's first letters. Outer explodes
    # keep the optimizer from testing the arrays first, which would compute them once more for every letter.
    windows = saved(texts.select(F.explode_outer(F.array_distinct("windows")).alias("window")).groupBy("window").agg(F.count("*").alias("words")), "gram-windows")
    grams = windows.select("window", "words", F.explode(F.sequence(F.lit(SHORTEST), F.greatest(F.char_length("window"), F.lit(SHORTEST)))).alias("size")) \
                   .select("window", "words", F.expr("left(window, size)").alias("gram"))
    frequent = saved(grams.groupBy("gram").agg(F.sum("words").alias("words")).where(F.col("words") > FREQUENT).select("gram"), "frequent-grams")
    longer = with_ids(grams, frequent, "gram").groupBy("window").agg(F.count("*").cast("int").alias("extra"))

    size = SHORTEST + F.coalesce("extra", F.lit(0))
    placed = (texts.select("id", F.posexplode_outer("windows").alias("at", "window")).join(longer, "window", "left")
              .select("id", F.col("at") + 1, F.when(size <= F.char_length("window"), F.struct(
                  F.xxhash64(F.left("window", size)).alias("gram"),
                  (F.col("at") + 1).alias("at"), (F.col("at") + 1 + size).alias("end"))).alias("gram")))
    placed = placed.toDF("id", "at", "gram").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("at", "gram"))).alias("grams")).join(words, "id")

    # over(k): how many rare grams lie over the letter k; over(k, 1): over both it and the letter before.
    def over(k: Column, before: int = 0) -> Column:
        starts = [F.get("grams", k - (back + 1))["gram"]["end"] for back in range(before, LONGEST)]
        return sum((F.when(end > k, 1).otherwise(0) for end in starts[1:]), F.when(starts[0] > k, 1).otherwise(0))

    def entry(*key: Column, visits: bool) -> Column:
        return F.struct(F.xxhash64(*key).alias("slot"), F.lit(visits).alias("visits"))

    def lists_of(gram: Column) -> Column:
        text, at, length = gram["gram"], gram["at"], F.char_length("word")
        return F.array(entry(text, at, length, visits=False), entry(text, at, length - 1, visits=True), entry(text, at - 1, length - 1, visits=True))

    def around(start: Column, end: Column) -> Column:
        return F.concat(F.left("word", start), F.lit(_HOLE), F.substr("word", end))

    length = F.size("grams") - 2
    rare = F.transform(F.filter("grams", lambda g: g["gram"].isNotNull()), lambda g: g["gram"])
    measured = placed.select("word", "grams", rare.alias("rare"), F.size(rare).alias("all"),
                             F.array_max(F.transform(F.sequence(F.lit(2), length + 1), lambda k: over(k))).alias("bound"))
    under_all = F.filter(F.sequence(F.lit(2), length + 1), lambda k: over(k) == F.col("all"))
    between_all = F.filter(F.sequence(F.lit(2), length + 2), lambda k: over(k, 1) == F.col("all"))
    entries = F.concat(F.flatten(F.transform(F.slice(F.sort_array("rare"), 1, F.col("bound") + 1), lists_of)),
                       F.transform(under_all, lambda k: entry(around(k - 2, k), visits=False)),
                       F.transform(between_all, lambda k: entry(around(k - 2, k - 1), visits=True)))
    return measured.select("word", F.inline_outer(entries)).select("slot", "word", "visits")
