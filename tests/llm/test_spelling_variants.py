"""Spelling variants, compared with a search through all pairs of made-up words."""

import itertools
import random

import pytest

from tremorlake.llm import spelling_variants
from tremorlake.llm.spelling_variants import variants, words_of


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    partners = {w: [] for w in words}
    for a, b in itertools.combinations(words, 2):
        if near(a, b):
            partners[a].append(b)
            partners[b].append(a)
    forms = {}
    for word, others in partners.items():
        best = min(others, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None
    found = {}
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (n, len(partners[word]), forms[word], words.get(forms[word]), root)
    return found


@pytest.mark.parametrize("frequent", [1, 12, 512])
def test_variants_equal_those_of_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling_variants, "FREQUENT", frequent)
    rng = random.Random(frequent)
    counts = {}
    for _ in range(250):
        word = "".join(rng.choice(["an", "ba", "tion", "é", "s", "na"]) for _ in range(rng.randrange(1, 6)))
        counts[word] = rng.choice([1, 3, 4, 9, 20, 50])
        for _ in range(2):
            at, letter = rng.randrange(len(word) + 1), rng.choice(["", "n", "t", "ü", "𝒂"])
            counts[word[:at] + letter + word[at + rng.randrange(2):]] = rng.choice([2, 3, 5])
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")] * 9
    found = variants(spark.createDataFrame(rows, "word string, slot string")).collect()
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in found} == plain_variants(counts)
    assert len(found) == len({r["word"] for r in found})


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Ärger, ärger ABC-d"), (2, None), (3, ""), (None, "x" * 300_000)], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["word"]) for r in words_of(docs).collect()) == [(0, "x" * 300_000), (1, "abc"), (1, "d"), (1, "Ärger"), (1, "ärger")]


def test_very_long_words_and_no_words(spark):
    long = "ab" * 2_000
    rows = [(w,) for w in (long, long + "c", long[1:], "short") for _ in range(3)]
    found = {r["word"]: r["n_near"] for r in variants(spark.createDataFrame(rows, "word string")).collect()}
    assert found == {long: 2, long + "c": 1, long[1:]: 1, "short": 0}
    assert variants(spark.createDataFrame([], "word string")).count() == 0
