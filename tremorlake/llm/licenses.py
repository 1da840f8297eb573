"""Licences of files, from their notices and licence texts or from the licence file of a directory above.

Passages of a file are compared with templates by the cosine of their TF-IDF weights,
and the nearest template counts. Short notices are compared with single lines: a line
can only reach the wanted similarity if it holds one of a notice's weightiest terms,
so one search for those terms leaves few lines to weigh. Standard headers and full
licence texts are compared as a whole, wherever their opening words stand, and a
licence file is also compared as a whole however it begins. An SPDX tag names its
licence outright. A file without any of these takes the licence of the nearest
directory above it that has a licence file. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import cache
from importlib.resources import files as packaged
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorlake.llm.storage import BROADCAST_ROWS, saved


def _notices(*names: str) -> tuple[str, ...]:
    """Usual sentences around a licence's names, and the names alone, as in titles."""
    return tuple(text for name in names for text in (name, f"Licensed under the {name}", f"Released under the {name}",
                                                     f"This work is licensed under the {name}"))


def _creative_commons(letters: str, words: str) -> tuple[str, ...]:
    return (*_notices(f"CC {letters} 4.0", f"Creative Commons {words} 4.0 International License"), f"{words} 4.0 International",
            f"Creative Commons {words} 4.0 International Public License")


#: Usual short notices by SPDX licence identifier. GNU licences named without a version
#: may be used in any version, which the identifiers of the first versions stand for.
NOTICES = {
    "Apache-2.0": _notices("Apache License, Version 2.0", "Apache 2.0 License"),
    "MIT": _notices("MIT License"),
    "ISC": _notices("ISC License"),
    "BSD-2-Clause": _notices("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": (*_notices("BSD 3-Clause License", "New BSD License"), "Use of this source code is governed by a BSD-style license"),
    "MPL-2.0": _notices("Mozilla Public License, Version 2.0"),
    "GPL-1.0-or-later": ("Licensed under the GNU General Public License", "This work is licensed under the GNU General Public License"),
    "GPL-2.0": _notices("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": _notices("GNU General Public License, version 3", "GPLv3"),
    "LGPL-2.0-or-later": ("Licensed under the GNU Lesser General Public License", "This work is licensed under the GNU Lesser General Public License"),
    "LGPL-2.1": _notices("GNU Lesser General Public License, version 2.1", "LGPLv2.1"),
    "LGPL-3.0": _notices("GNU Lesser General Public License, version 3", "LGPLv3"),
    "AGPL-3.0": _notices("GNU Affero General Public License, version 3", "GNU Affero General Public License", "AGPLv3"),
    "CC0-1.0": _notices("CC0 1.0", "CC0 1.0 Universal"),
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
_GNU_HEADER = ("free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
               "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: Standard headers of source files, from their first words that are the same in all files.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
        law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-2.0": _GNU_HEADER.format("General Public License", "2"),
    "GPL-3.0": _GNU_HEADER.format("General Public License", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General Public License", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General Public License", "3"),
}
LICENSE_FILE = r"(?i)(^|/)(licen[sc]es?|copying)([-_.][a-z0-9_.+-]+)?$"
_IDENTIFIER = r"\(*[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?\)*"
SPDX_TAG = rf"(?i)SPDX-License-Identifier:[ \t]*({_IDENTIFIER}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_IDENTIFIER})*)"
#: A term that can be part of a licence's version; years are longer.
VERSION = r"^[0-9]{1,2}$"


@cache
def long_templates() -> dict[str, tuple[str, ...]]:
    """Standard headers and full licence texts by SPDX licence identifier."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in packaged("tremorlake.llm").joinpath("license_texts").iterdir()
             if f.name.endswith(".txt")}
    return {name: tuple(known[name] for known in (HEADERS, texts) if name in known) for name in sorted({*HEADERS, *texts})}


def _split(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _terms(text: Column) -> Column:
    """Terms of letters and digits in lower case; a version such as 2.0 is two of them."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), lambda t: t != "")


def _weighty(weights: Mapping[str, float], least: float) -> set[str]:
    """Terms of which a line must hold one to reach a cosine; the rest of the unit vector is shorter than that."""
    rest, needed = sum(w * w for w in weights.values()), set()
    for term, weight in sorted(weights.items(), key=lambda x: (-x[1], x[0])):
        if sqrt(max(rest, 0)) < least:
            break
        needed.add(term)
        rest -= weight * weight
    return needed


def _opening(terms: Sequence[str]) -> str:
    """The first words of a template, six or as many more as it takes for them to stand in it only once."""
    whole = f" {' '.join(terms)} "
    return next((start for n in range(6, len(terms)) if whole.count(f" {(start := ' '.join(terms[:n]))} ") == 1), " ".join(terms))


def _long_passages(table: DataFrame, templates: Sequence[Sequence[str]]) -> DataFrame:
    """Rows (file, part, terms): whole licence files, and from each template's opening words on as many terms as it has."""
    lengths = sorted({(_opening(terms), len(terms)) for terms in templates})
    between = r"[^\p{L}\p{N}]+"
    begins = "(?i)(?<![a-z0-9])(" + "|".join(sorted({start.replace(" ", between) for start, _ in lengths})) + ")(?![a-z0-9])"
    is_license = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    found = table.where(is_license | F.col("text").rlike(begins)).select("file", is_license.alias("whole"), _terms(F.col("text")).alias("terms"))
    # Two spaces between terms let neighbouring matches have their own.
    joined = F.concat(F.lit(" "), F.array_join("terms", "  "), F.lit(" "))

    def from_opening(start: str, length: int) -> Column:
        mark = f" {start.replace(' ', '  ')} "
        after = F.split(joined, mark)
        return F.transform(F.slice(after, 2, F.size(after)), lambda rest: F.slice(
            F.concat(F.array(*map(F.lit, start.split())), F.filter(F.split(rest, " +"), lambda t: t != "")), 1, length))

    passages = F.concat(F.when(F.col("whole"), F.array("terms")).otherwise(F.array().cast("array<array<string>>")),
                        *[from_opening(*x) for x in lengths])
    return found.select("file", F.posexplode(F.array_distinct(passages)).alias("part", "terms"))


def scan(files: DataFrame, id_col: str = "file_id", path_col: str = "path", text_col: str = "text", *,
         notices: Mapping[str, Sequence[str]] = NOTICES, texts: Mapping[str, Sequence[str]] | None = None,
         min_similarity: float = 0.75) -> DataFrame:
    """Rows (id, path, license, similarity, license_from), one for each distinct id and path.

    notices are compared with lines, and texts (long_templates() if not given) with
    longer passages. A line that names a version only matches notices of that version.
    license_from is the file itself or the licence file that it inherits from; all
    three are null where no licence is found. Of equally similar templates the first
    identifier in alphabetical order counts. An SPDX tag, without its "-only" or
    "-or-later", goes before all templates, but after them in a licence file. Null and empty texts have no notice, and a null
    path inherits nothing. Other columns are ignored.
    """
    table = files.select(F.col(id_col).alias("id"), F.col(path_col).cast("string").alias("path"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    # Nulls are equal within a file's key, as joins on columns would not have it.
    table = table.withColumn("file", F.to_json(F.struct("id", "path")))
    texts = long_templates() if texts is None else texts
    split = {(long, name, number): _split(text) for long, known in ((False, notices), (True, texts))
             for name, own in known.items() for number, text in enumerate(own)}
    vocabulary = sorted({term for terms in split.values() for term in terms})
    held = F.array_intersect(_terms(F.col("text")), F.array(*map(F.lit, vocabulary)))
    counts = dict(table.select(F.explode(F.concat(held, F.array(F.lit(""))))).groupBy("col").count().collect())
    pages = counts.pop("", 0)
    rarity = {term: log((1 + pages) / (1 + counts.get(term, 0))) + 1 for term in vocabulary}
    unit, anchors = [], set()
    for (long, name, number), terms in split.items():
        weights = {t: (1 + log(n)) * rarity[t] for t, n in Counter(terms).items()}
        length = sqrt(sum(w * w for w in weights.values()))
        weights = {t: w / length for t, w in weights.items()}
        anchors |= set() if long else _weighty(weights, min_similarity)
        versions = sum(bool(re.search(VERSION, t)) for t in weights)
        unit += [(long, name, number, versions, term, weight, rarity[term]) for term, weight in weights.items()]
    templates = table.sparkSession.createDataFrame(
        unit, "long boolean, license string, notice int, versions long, term string, weight double, rarity double")

    anchor = "(?i)(?<![a-z0-9])(" + "|".join(sorted(map(re.escape, anchors))) + ")(?![a-z0-9])"
    lines = (table.where(F.col("text").rlike(anchor)).select("file", F.posexplode(F.split("text", "\n")).alias("part", "text"))
             .where(F.col("text").rlike(anchor)).select(F.lit(False).alias("long"), "file", "part", _terms(F.col("text")).alias("terms")))
    passages = lines.union(_long_passages(table, [terms for (long, *_), terms in split.items() if long]).select(F.lit(True), "file", "part", "terms"))
    place = ["long", "file", "part"]
    terms = passages.select(*place, F.explode("terms").alias("term")).groupBy(*place, "term").agg(F.count("*").alias("times"))
    rarities = F.broadcast(templates.select("term", "rarity").distinct())
    own_weight = (1 + F.log("times")) * F.coalesce("rarity", F.lit(log(1 + pages) + 1))
    weighed = saved(terms.join(rarities, "term", "left").withColumn("own", own_weight), "terms")
    is_version = F.col("term").rlike(VERSION)
    lengths = weighed.groupBy(*place).agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("length"), F.count_if(is_version).alias("named"))
    similar = (weighed.drop("rarity").join(F.broadcast(templates), ["long", "term"]).groupBy(*place, "license", "notice", "versions")
               .agg(F.sum(F.col("own") * F.col("weight")).alias("dot"), F.count_if(is_version).alias("shared")))
    scored = (similar.join(lengths, place).where(F.col("long") | (F.col("named") == 0) | (F.col("shared") == F.col("versions")))
              .withColumn("similarity", F.round(F.col("dot") / F.col("length"), 6)).where(F.col("similarity") >= min_similarity))
    tag = F.regexp_replace(F.regexp_extract("text", SPDX_TAG, 1), r"(?i)(-only|-or-later|\+)(?![A-Za-z0-9.-])", "")
    # Licence files also list the licences of bundled parts, with their tags.
    order = F.when(F.col("path").rlike(LICENSE_FILE), 2).otherwise(0)
    tagged = table.where(F.col("text").rlike(SPDX_TAG)).select("file", tag.alias("license"), F.lit(1.0).alias("similarity"), order.alias("order"))
    best = F.min(F.struct("order", (-F.col("similarity")).alias("distance"), "license"))
    own = saved(scored.select("file", "license", "similarity", F.lit(1).alias("order")).union(tagged).groupBy("file").agg(best.alias("best"))
                .select("file", F.from_json("file", "path string")["path"].alias("path"), F.col("best.license").alias("license"), (-F.col("best.distance")).alias("similarity")), "own-licenses")

    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    above = saved(own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(directory.alias("directory"))
                  .agg(F.max_by(F.struct("license", "similarity", "path"), F.struct("similarity", "path")).alias("found")), "licensed-directories")
    few = above.count() <= BROADCAST_ROWS
    every = table.select("file", "id", "path").distinct()
    steps = F.split(directory, "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = (every.where("path is not null").select("file", F.explode(F.array_distinct(ancestors)).alias("directory"))
                 .join(F.broadcast(above) if few else above, "directory")
                 .groupBy("file").agg(F.max_by("found", F.length("directory")).alias("found")))
    mine = own.select("file", F.col("license").alias("own_license"), F.col("similarity").alias("own_similarity"))
    both = every.join(mine, "file", "left").join(inherited, "file", "left")
    has_own = F.col("own_license").isNotNull()
    return both.select(F.col("id").alias(id_col), F.col("path").alias(path_col),
                       F.coalesce("own_license", "found.license").alias("license"),
                       F.coalesce("own_similarity", "found.similarity").alias("similarity"),
                       F.when(has_own, F.col("path")).otherwise(F.col("found.path")).alias("license_from"))
