"""Languages of texts, from the text itself and from where it was found.

Four pieces of evidence meet in one posterior. The text gives a likelihood by its
letter trigrams. The language declared in the markup is right most of the time.
The site gives a prior: declared languages are counted by host, and a host's
shares are smoothed towards those of its address suffix, and these towards the
shares of all pages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tremorlake.llm.storage import BROADCAST_ROWS, in_small_batches, saved
from tremorlake.llm.words import mix, text_chunks

LANGUAGES = ("de", "en", "es", "fr")
TRIGRAM_BUCKETS = 1 << 14
#: Trigrams overlap, so a long text weighs no more than this many of them.
TEXT_WEIGHT = 60
#: Natural logarithm of how much better evenly spread letters must fit a text of none of the languages.
FOREIGN_MARGIN = 30
#: How often a declared language is right.
DECLARED_RIGHT = 0.8
#: Pages that a suffix's shares count for in a host's, and all pages' in a suffix's.
PRIOR_PAGES = 20

_LETTER = np.zeros(256, np.uint8)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a"):ord("z") + 1] = _LETTER[ord("A"):ord("Z") + 1] = np.arange(1, 27)
#: The part that a letter at each of a trigram's three places has in its bucket.
_MIXED = (mix(np.arange(1, 769, dtype=np.uint64)) % np.uint64(TRIGRAM_BUCKETS)).astype(np.int64).reshape(3, 256)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the texts' letter trigrams in order, and the offsets of each text's among them.

    A trigram has a letter in the middle and one beside it; other characters count as gaps.
    """
    letters = _LETTER[data]
    held = letters[1:-1] > 0
    held &= (letters[:-2] | letters[2:]) > 0
    for skipped in (1, 2):
        edges = offsets[1:-1] - skipped
        held[edges[(edges >= 0) & (edges < len(held))]] = False
    at = np.flatnonzero(held)
    mixed = _MIXED[0][letters[at]] ^ _MIXED[1][letters[at + 1]] ^ _MIXED[2][letters[at + 2]]
    return mixed, np.searchsorted(at, offsets)


def trigram_model(docs: DataFrame, text_col: str, declared_col: str, languages: Sequence[str]) -> np.ndarray:
    """Log probability of each trigram bucket in each language; unseen ones count as a hundredth.

    It learns from all rows whose declared language is one of the languages. The
    table that comes to the driver has one number for each bucket and language.
    """
    number = F.array_position(F.array(*map(F.lit, languages)), F.col(declared_col).cast("string")) - 1
    known = in_small_batches(docs).select(number.cast("int").alias("language"), F.col(text_col).cast("string").alias("text")).where("language >= 0")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * TRIGRAM_BUCKETS, np.int64)
        for batch in batches:
            own = batch.column(0).to_numpy()
            for start, data, offsets in text_chunks(batch.column(1)):
                buckets, edges = _trigrams(data, offsets)
                language = np.repeat(own[start:start + len(offsets) - 1].astype(np.int64), np.diff(edges))
                totals += np.bincount(buckets + language * TRIGRAM_BUCKETS, minlength=len(totals))
        cells = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(totals[cells])], ["cell", "n"])

    counts = np.full(len(languages) * TRIGRAM_BUCKETS, 0.01)
    for cell, n in known.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n")).toLocalIterator():
        counts[cell] += n
    counts = counts.reshape(len(languages), TRIGRAM_BUCKETS)
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def host_priors(docs: DataFrame, host_col: str, declared_col: str, languages: Sequence[str]) -> DataFrame:
    """Rows (host, prior): the log prior of each language on each host."""
    host = F.coalesce(F.lower(F.col(host_col).cast("string")), F.lit(""))
    counted = [F.count_if(F.col(declared_col).cast("string") == x).cast("double") for x in languages]
    hosts = docs.groupBy(host.alias("host")).agg(F.array(*counted).alias("own")).withColumn("suffix", F.substring_index("host", ".", -1))
    summed = F.array(*(F.sum(F.col("own")[k]) for k in range(len(languages))))
    suffixes = hosts.groupBy("suffix").agg(summed.alias("suffix_own"))
    everything = suffixes.agg(F.array(*(F.sum(F.col("suffix_own")[k]) for k in range(len(languages)))).alias("all_own"))
    total = (everything.first() or [None])[0] or []
    total = [(x or 0.0) + 1 for x in total] or [1.0] * len(languages)
    shares = F.array(*(F.lit(x / sum(total)) for x in total))

    def smoothed(own: str, towards: F.Column) -> F.Column:
        pages = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(own, towards, lambda n, share: (n + PRIOR_PAGES * share) / (pages + PRIOR_PAGES))

    suffixes = suffixes.select("suffix", smoothed("suffix_own", shares).alias("suffix_share"))
    return (hosts.join(suffixes, "suffix")
            .select("host", F.transform(smoothed("own", F.col("suffix_share")), lambda share: F.log(share)).alias("prior")))


def identify(docs: DataFrame, text_col: str = "text", declared_col: str = "lang", host_col: str = "source", *,
             languages: Sequence[str] = LANGUAGES, keep: Sequence[str] | None = None, min_confidence: float = 0.5) -> DataFrame:
    """The rows of docs with language, confidence and accepted.

    A text that evenly spread letters fit far better than any of the languages is
    und (undetermined), as is one without two letters in a row, a null or an empty
    one; und is not accepted, nor is a posterior below min_confidence. Unknown or
    missing declared languages and hosts say nothing. Every row stays. keep names
    the columns of docs to return, all by default; columns with the three names
    above are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("language", "confidence", "accepted")]
    model = np.vstack([trigram_model(docs, text_col, declared_col, languages), np.full(TRIGRAM_BUCKETS, -log(TRIGRAM_BUCKETS))])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    priors = saved(host_priors(docs, host_col, declared_col, languages), "host-priors")
    few = priors.count() <= BROADCAST_ROWS

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for _, data, offsets in text_chunks(batch.column(0)):
                buckets, edges = _trigrams(data, offsets)
                counts = np.diff(edges)
                filled = np.flatnonzero(counts)
                sums = np.zeros((len(counts), len(shared.value)))
                for column, chances in enumerate(shared.value if len(filled) else ()):
                    sums[filled, column] = np.add.reduceat(chances[buckets], edges[filled])
                sums *= (np.minimum(counts, TEXT_WEIGHT) / np.maximum(counts, 1))[:, None]
                out += [row if n else None for row, n in zip(sums.tolist(), counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(out, pa.list_(pa.float64()))], names)

    kept = docs.select(F.col(text_col).cast("string").alias("__text"), F.lower(F.col(host_col).cast("string")).alias("__host"),
                       F.col(declared_col).cast("string").alias("__declared"), *keep)
    schema = StructType([*kept.schema.fields[1:], StructField("__text_evidence", ArrayType(DoubleType()))])
    names = schema.names
    scored = kept.mapInArrow(likelihoods, schema).withColumn("__host", F.coalesce("__host", F.lit("")))
    joined = scored.join((F.broadcast(priors) if few else priors).withColumnsRenamed({"host": "__host", "prior": "__prior"}), "__host", "left")
    known = F.array(*map(F.lit, languages))
    declared = F.transform(known, lambda x: F.when(~F.array_contains(known, F.col("__declared")) | F.col("__declared").isNull(), 0.0)
                           .when(x == F.col("__declared"), log(DECLARED_RIGHT)).otherwise(log((1 - DECLARED_RIGHT) / max(len(languages) - 1, 1))))
    evidence = F.zip_with(F.zip_with(F.slice("__text_evidence", 1, len(languages)), declared, lambda a, b: a + b), "__prior", lambda a, b: a + b)
    joined = joined.withColumn("__evidence", F.when(F.col("__text_evidence").isNotNull(), evidence))
    top = F.array_max("__evidence")
    joined = joined.withColumn("__confidence", 1 / F.aggregate("__evidence", F.lit(0.0), lambda a, x: a + F.exp(x - top)))
    fits = F.array_max(F.slice("__text_evidence", 1, len(languages))) > F.element_at("__text_evidence", -1) - FOREIGN_MARGIN
    language = F.when(fits, F.element_at(known, F.array_position("__evidence", top).cast("int")))
    return joined.select(*keep, F.coalesce(language, F.lit("und")).alias("language"),
                         F.coalesce(F.when(fits, F.col("__confidence")), F.lit(0.0)).alias("confidence"),
                         F.coalesce(fits & (F.col("__confidence") >= min_confidence), F.lit(False)).alias("accepted"))
