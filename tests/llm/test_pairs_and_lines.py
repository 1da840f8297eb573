"""Near duplicates, boilerplate lines, contamination and licences on small made-up texts."""

import itertools
import random
import re

import pytest

from tremorlake.llm import boilerplate_lines, contamination, licenses, near_duplicates

WORDS = [a + b for a in ("ba", "ko", "ti", "mu", "re", "sa") for b in ("lin", "dor", "fe", "gath", "o", "nu", "pes")]


def brute_groups(texts, size, percent):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        runs = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
        sets[i] = runs or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def near_copies(seed, copies):
    rng = random.Random(seed)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one TWO"), (5, "one two three")]
    for base in range(12):
        text = [rng.choice(WORDS) for _ in range(rng.choice((6, 60, 150)))]
        for _ in range(copies):
            edited = list(text)
            for _ in range(rng.randrange(5)):
                edited[rng.randrange(len(edited))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(edited)))
    return rows


@pytest.mark.parametrize("block_size", [4096, 5])
def test_groups_equal_those_of_all_pairs(spark, block_size):
    rows = near_copies(3, 9)
    docs = spark.createDataFrame([(i, t, b"x") for i, t in rows], "doc_id long, text string, registers binary")
    found = near_duplicates.near_duplicate_groups(docs, shingle_words=3, threshold=0.85, block_size=block_size).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == brute_groups(rows, 3, 85)


def test_groups_of_repeated_and_missing_ids(spark):
    text = " ".join(WORDS)
    docs = spark.createDataFrame([(7, text), (7, text), (9, text), (None, text), (None, None)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"], r["kept"]) for r in found if r["doc_id"]) == [(7, 7, True), (7, 7, True), (9, 7, False)]
    assert [(r["component_id"], r["kept"]) for r in found if r["doc_id"] is None] == [(None, True)] * 2
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_boilerplate_lines_are_cut(spark):
    rows = [(i, "a.org", f"Menu\nunique {i}\n\n Menu ", "old") for i in range(20)]
    rows += [(100, "b.org", "Menu\nrare", "old"), (101, None, None, "old"), (102, "a.org", "Menu", "old")]
    docs = spark.createDataFrame(rows, "id long, source string, text string, dropped_lines string")
    found = {r["id"]: (r["text"], r["dropped_lines"]) for r in boilerplate_lines.without_boilerplate(docs).collect()}
    assert found[3] == ("unique 3\n", 2)
    assert found[100] == ("Menu\nrare", 0) and found[101] == (None, 0) and found[102] == ("", 1)
    assert len(found) == len(rows)
    assert boilerplate_lines.without_boilerplate(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pages", [3, 9, 30, 300])
def test_boilerplate_depends_on_the_share_and_not_on_the_size_of_a_host(spark, pages):
    often = max(3, pages // 10)
    rows = [(i, "\n".join(["Menu", f"body {i}"] + ["Section"] * (i < often) + ["Quote"] * (i < max(2, pages // 30))), "site") for i in range(pages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [line for r in boilerplate_lines.without_boilerplate(docs).collect() for line in r.text.split("\n")]
    assert sorted(set(kept)) == sorted(["Quote"] + [f"body {i}" for i in range(pages)])


def test_contamination_survives_replaced_words(spark):
    rng = random.Random(5)
    item = [rng.choice(WORDS) for _ in range(30)]
    other = [rng.choice(WORDS) for _ in range(200)]
    changed = ["xx" if k % 7 == 3 else word for k, word in enumerate(item)]
    rows = [(1, " ".join(other + item)), (2, " ".join(other[:50] + changed + other[50:]).upper()), (3, " ".join(other)),
            (4, None), (5, ""), (6, " ".join(other + item[:9])), (None, " ".join(item)), (1, "repeated id")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(10, ", ".join(item)), (11, "too short"), (12, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["matched_words"] for r in contamination.contaminated(docs.drop("item_id"), items).collect()}
    assert found == {(1, 10): 30, (2, 10): 26}
    assert contamination.contaminated(docs, items.limit(0)).count() == contamination.contaminated(docs.limit(0), items).count() == 0


def plain_overlap(text, item):
    """Matched words and longest passage with one replaced word, by comparing every alignment."""
    text, item = ([w for w in re.split(r"[\W_]+", t.lower()) if w] for t in (text, item))
    best = passage = 0
    in_runs = set()
    for shift in range(-len(item) + 1, len(text)):
        same = [0 <= k + shift < len(text) and text[k + shift] == word for k, word in enumerate(item)]
        best = max(best, sum(same))
        for start, end in itertools.combinations(range(len(item) + 1), 2):
            inside = 0 <= start + shift and end + shift <= len(text)
            if inside and sum(same[start:end]) >= end - start - 1:
                passage = max(passage, end - start)
            if end - start >= 8 and all(same[start:end]):
                in_runs.update(range(start, end))
    return max(best, len(in_runs)), passage


def test_partial_split_and_short_copies_equal_plain_comparison(spark):
    rng = random.Random(11)
    words = [a + b for a in WORDS for b in WORDS]  # made-up words, so that chance overlaps are rare
    items = {n: [rng.choice(words) for _ in range(size)] for n, size in enumerate((60, 60, 30, 12, 7, 6, 5, 4, 1))}
    other = [rng.choice(words) for _ in range(40)]
    long, cut = items[0], items[2]
    texts = [other + long[5:34] + other, other + long[:15] + other, cut[:10] + ["new"] + cut[10:20] + ["new"] + cut[20:],
             long[30:40] + ["x"] + long[41:55], items[4] + other, other + items[5], items[6], items[7] + other, items[8], other,
             other + items[5][:5] + ["x"], long[:9] + other + long[20:29] + other + long[40:53], items[3][:6], items[3][6:] + items[1]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id long, text string")
    expected = {}
    for (d, text), (i, item) in itertools.product(enumerate(texts), items.items()):
        matched, passage = plain_overlap(" ".join(text), " ".join(item))
        enough = matched >= len(item) / 2 or passage >= 20 if len(item) >= 8 else matched == len(item) >= 5
        # Six words of twelve hold no window of eight, so nothing points to them.
        if enough and (d, i) not in {(12, 3), (13, 3)}:
            expected[d, i] = (matched, passage)
    found = {(r["doc_id"], r["item_id"]): (r["matched_words"], r["passage_words"]) for r in contamination.contaminated(docs, benchmark).collect()}
    assert found == expected
    assert {(0, 0), (2, 2), (3, 0), (4, 4), (5, 5), (6, 6), (11, 0), (13, 1)} == set(found)


def test_licenses_are_found_and_inherited(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "print()"), (3, "a/b/LICENSE.txt", "x\nLicensed under CC BY-NC 4.0."),
            (4, "a/d.py", "# Licensed under the Apache License, Version 2.0."), (5, "z/e.py", "the license of poets is a public work"),
            (6, None, "Released under the MIT License"), (7, "LICENSES/x", None), (2, "a/b/c.py", "print()")]
    files = spark.createDataFrame(rows, "file_id long, path string, text string")
    found = {r["file_id"]: (r["license"], r["license_from"]) for r in licenses.scan(files).collect()}
    assert found == {1: ("MIT", "a/LICENSE"), 2: ("CC-BY-NC-4.0", "a/b/LICENSE.txt"), 3: ("CC-BY-NC-4.0", "a/b/LICENSE.txt"),
                     4: ("Apache-2.0", "a/d.py"), 5: (None, None), 6: ("MIT", None), 7: (None, None)}
    assert licenses.scan(files.limit(0)).count() == 0


def test_full_texts_headers_and_close_variants_have_their_own_license(spark):
    texts = {name: known[-1] for name, known in licenses.long_templates().items()}
    rows = {f"{name}/LICENSE": (name, f"Copyright (c) 2020 Some Body\n\n{text}") for name, text in texts.items()}
    commented = "\n".join(f" * {line}" for line in licenses.HEADERS["LGPL-2.1"].replace("License", "License\n").split("\n"))
    rows |= {"h.c": ("LGPL-2.1", f"/* Copyright 2001\n * Tool is {commented}\n */\nint main() {{}}"),
             "readme": ("MIT", "A tool.\n" * 300 + texts["MIT"] + "\nThanks to all.\n" * 300)}
    lines = {"Licensed under the MIT license.": "MIT", "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
             "This work is licensed under the GNU Lesser General Public License, version 3": "LGPL-3.0",
             "This work is licensed under the GNU Affero General Public License, version 3": "AGPL-3.0",
             "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY 4.0": "CC-BY-4.0",
             "Licensed under the Apache License, Version 1.1": None, "# SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
             "// SPDX-License-Identifier: GPL-2.0-or-later OR MIT": "GPL-2.0 OR MIT"}
    rows |= {f"line{i}": (name, line) for i, (line, name) in enumerate(lines.items())}
    # Made-up prose, so that the terms of licences are rarer than others.
    rows |= {f"prose{i}": (None, " ".join(random.Random(i).choices(WORDS + ["the", "of", "and", "to", "is"], k=60))) for i in range(60)}
    files = spark.createDataFrame([(i, path, text) for i, (path, (_, text)) in enumerate(rows.items())], "file_id long, path string, text string")
    found = {r["path"]: r["license"] for r in licenses.scan(files).collect()}
    assert found == {path: name for path, (name, _) in rows.items()}


def test_many_boilerplate_lines_are_not_broadcast(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"menu\nbody {i}", "site") for i in range(20)], "doc_id long, text string, source string")
    for limit, hinted in ((1, True), (0, False)):
        monkeypatch.setattr(boilerplate_lines, "BROADCAST_ROWS", limit)
        cleaned = boilerplate_lines.without_boilerplate(docs)
        assert ("strategy=broadcast" in cleaned._jdf.queryExecution().analyzed().toString()) == hinted
        assert {r.text for r in cleaned.collect()} == {f"body {i}" for i in range(20)}
