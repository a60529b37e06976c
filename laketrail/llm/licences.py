"""Licences of files in source trees.

Whole licence files, header blocks and single lines that speak of a licence are
compared with the texts, headers and short notices of known licences, by the
cosine of their TF-IDF vectors.  A file without a notice of its own takes the
licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.llm.storage import written

# Whole licences, in files named by licence.
TEXTS = Path(__file__).with_name("licence_texts")

RESERVED = "Proprietary"

GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."
    " You should have received a copy of the GNU {name} along with this program. If not, see <https://www.gnu.org/licenses/>.",
)
GNU = (("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"), ("LGPL", "Lesser General Public License", "2.1"), ("LGPL", "Lesser General Public License", "3.0"), ("AGPL", "Affero General Public License", "3.0"))

APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0',
    ' Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    " See the License for the specific language governing permissions and limitations under the License.",
)

# Headers and short notices, with the words that a text must have to mean this licence.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    ("Apache-2.0", APACHE_HEADER[0], "apache 2"),
    ("Apache-2.0", "".join(APACHE_HEADER), "apache 2"),
    ("MIT", "Released under the MIT License", "mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission granted charge"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution source binary"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "mozilla 2"),
    (RESERVED, "All rights reserved", "rights reserved"),
)

CUES = r"(?i)licen[sc]e|creative ?commons|\bcc[ -]by\b|\bcc0\b|copyright|rights reserved|permission|redistribution"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice|unlicense)([.\-_].*)?$"

# Comments of the usual languages; one that isn't closed goes on to the end.
COMMENTS = r"""(?s:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|\"{3}.*?(?:\"{3}|\z)|'{3}.*?(?:'{3}|\z))|(?m:(?:^[ \t]*+(?:#|//|--|;|%|\.\.)[^\n]*+(?:\n|\z))++)"""
# Who holds the copyright, and since when, says nothing of the licence.
HOLDER = r"(?i)copyright\s*+(?:\(c\)|©|[0-9])(?:(?!all rights|licen[sc]|released|permission|redistribution)[^\n])*+"


# Words by which a text states some licence, and by which it leaves that to a licence file.
STATED = r"(?i)licen[sc]ed (?:under|to)\b|(?:released|distributed|published|available|provided) under\b.*licen[sc]e|spdx-license-identifier|^\W*licen[sc]e\s*:"
REFERS = r"\b(?:[Ii]n|[Ss]ee)\s+(?:\W*\s)?(?:the\s+)?(?:\w+\s+)?\W?(?:LICEN[SC]E|COPYING)\b"

CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _creative_commons() -> list[tuple[str, str, str]]:
    """Notices of all variants by short name, full name and address."""
    known = [("CC0-1.0", "Licensed under CC0 1.0", "cc0"), ("CC0-1.0", "Licensed under the Creative Commons CC0 1.0 Universal Public Domain Dedication", "cc0 creative")]
    for short, name in CREATIVE_COMMONS.items():
        letters, words = short.lower().replace("-", " "), name.lower().replace("-", " ")
        for version, kind in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            number = version.replace(".", " ")
            known += [
                (f"CC-{short}-{version}", f"Licensed under CC {short} {version}", f"cc {letters} {number}"),
                (f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {name} {version} {kind} License", f"creative {words} {number}"),
                (f"CC-{short}-{version}", f"Creative Commons {name} {version} {kind} Public License", f"creative {words} {number}"),
                (f"CC-{short}-{version}", f"License: https://creativecommons.org/licenses/{short.lower()}/{version}/", f"creativecommons {letters} {number}"),
            ]
    return known


def _short_names() -> list[tuple[str, str, str]]:
    """SPDX tags and the short names by which a line states a licence."""
    names = {
        "Apache-2.0": ["Apache 2.0", "Apache License 2.0"],
        "BSD-2-Clause": ["BSD 2 Clause", "Simplified BSD 2"],
        "BSD-3-Clause": ["BSD 3 Clause", "New BSD 3"],
        "MIT": ["MIT"],
        "MPL-2.0": ["MPL 2.0", "Mozilla Public License 2.0"],
        "Unlicense": ["The Unlicense"],
        "CC0-1.0": ["CC0 1.0"],
    }
    tags = {licence: [licence] for licence in names}
    for short, _, version in GNU:
        licence, number = f"{short}-{version}", version.removesuffix(".0")
        names[licence] = [f"{short}v{number}", f"{short} v{number}", f"{short} {version}"]
        tags[licence] = [licence, f"{licence}-only", f"{licence}-or-later", f"{licence}+"]
    stated = [(licence, f"SPDX-License-Identifier: {tag}", licence) for licence in tags for tag in tags[licence]]
    stated += [(licence, notice.format(name), name) for licence in names for name in names[licence] for notice in ("License: {}", "Licensed under the {}")]
    return [(licence, notice, " ".join(re.findall("[a-z0-9]+", needs.lower()))) for licence, notice, needs in stated]


def notices(spark: SparkSession) -> DataFrame:
    """The known notices: ``licence``, ``notice``, and ``needs``, the words
    without which a text doesn't mean this licence."""
    known = [*NOTICES, *_creative_commons(), *_short_names()]
    for short, name, version in GNU:
        number = version.removesuffix(".0")
        header = [part.format(name=name, version=number) for part in GNU_HEADER]
        needs = " ".join(["gnu", *name.lower().split()[:-1], *number.split(".")])
        known += [(f"{short}-{version}", notice, needs) for notice in (f"This work is licensed under the GNU {name}, version {number}", header[0], "".join(header))]
    texts = {path.stem: path.read_text(encoding="utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    # The Affero licence is the GNU GPL but for its name and one section.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    known += [(licence, text, "") for licence, text in texts.items()]
    return spark.createDataFrame(known, "licence string, notice string, needs string")


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.regexp_replace(text, HOLDER, " ")), "[^a-z0-9]+"), lambda w: w != "")


def _vectors(units: DataFrame, key: str, idf: DataFrame, unknown: float) -> DataFrame:
    """Unit-length TF-IDF vectors of ``terms``, one row per term."""
    counted = units.select(key, F.explode("terms").alias("term")).groupBy(key, "term").agg(F.count("*").alias("tf"))
    weighted = counted.join(F.broadcast(idf), "term", "left").withColumn("w", F.col("tf") * F.coalesce("idf", F.lit(unknown)))
    length = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    return weighted.join(length, key).select(key, "term", (F.col("w") / F.col("length")).alias("w"))


def match_notices(units: DataFrame, known: DataFrame, min_cosine: float) -> DataFrame:
    """The known notice closest to each distinct unit: ``unit``, ``licence``, ``cosine``.

    ``units`` holds ``unit``, a key, and ``terms``.  Terms are weighted by how
    few of the notices have them, so a file's licence doesn't depend on other
    files.  A term in none of them weighs as much as one in half of them.
    """
    known = written(known.select("licence", F.md5(F.concat_ws(" ", "licence", "notice")).alias("notice"), _terms(F.col("notice")).alias("terms"), F.filter(F.split("needs", " "), lambda w: w != "").alias("needs")), "known-notices")
    n = known.agg(F.count("*").alias("n"))
    idf = written(
        known.select(F.explode(F.array_distinct("terms")).alias("term")).groupBy("term").agg(F.count("*").alias("df")).join(F.broadcast(n), how="inner").select("term", F.log1p(F.col("n") / F.col("df")).alias("idf")),
        "term-weights",
    )
    unknown = math.log1p(2)
    of_notices = _vectors(known, "notice", idf, unknown).join(known.select("licence", "notice", "needs"), "notice")
    of_notices = written(of_notices.select("licence", "notice", "term", F.col("w").alias("v"), F.array_contains("needs", F.col("term")).cast("int").alias("needed"), F.size("needs").alias("needs")), "notice-vectors")
    products = _vectors(units.dropDuplicates(["unit"]), "unit", idf, unknown).join(F.broadcast(of_notices), "term")
    products = products.groupBy("unit", "licence", "notice", "needs").agg(F.sum(F.col("w") * F.col("v")).alias("cosine"), F.sum("needed").alias("has"))
    best = F.max_by("licence", F.struct("cosine", "licence"))
    return products.where((F.col("cosine") >= min_cosine) & (F.col("has") == F.col("needs"))).groupBy("unit").agg(best.alias("licence"), F.max("cosine").alias("cosine"))


def _units(files: DataFrame, is_licence_file: Column) -> DataFrame:
    """What may be a notice: whole licence files (``size`` 2), comments and
    paragraphs (1), and lines (0), if they speak of a licence.  ``stated`` tells
    whether they state one, known or not."""
    text = F.col("text")
    blocks = F.concat(F.regexp_extract_all(text, F.lit(COMMENTS), F.lit(0)), F.split(text, r"\n[ \t\r]*+\n"))
    sized = [(2, F.when(is_licence_file, F.array(text)).otherwise(F.array().cast("array<string>"))), (1, blocks), (0, F.split(text, "\n"))]
    parts = F.array(*[F.struct(F.lit(size).alias("size"), F.filter(found, lambda p: p.rlike(CUES)).alias("parts")) for size, found in sized])
    found = files.where(text.rlike(CUES)).select("doc_id", "path", (text.rlike(REFERS) & ~is_licence_file).alias("refers"), F.explode(parts).alias("p")).select("doc_id", "path", "refers", "p.size", F.explode("p.parts").alias("part"))
    found = found.select("doc_id", "path", "size", _terms(F.col("part")).alias("terms"), ((F.col("size") == 2) | F.col("part").rlike(STATED) & ~F.col("refers")).alias("stated"))
    return found.withColumn("unit", F.md5(F.array_join("terms", " ")))


def scan_licences(files: DataFrame, known: DataFrame, min_cosine: float = 0.6) -> DataFrame:
    """The licence of every file, found in it or above it.

    ``files`` needs ``doc_id``, ``path`` and ``text``; other columns are
    ignored whatever their names.  ``known`` is as :func:`notices` returns it.
    Whole texts are searched.  Returns one row per input row, repeated ones
    included: ``doc_id``, ``path``, ``licence`` (null if there is none, or one that isn't known),
    ``cosine`` of the best notice, and ``found_in``: the file's own path, or
    the directory whose licence file holds for it.  Of several licences the
    one in the largest unit counts, then the closest match, then the last by name.  A file without a path only
    has what its own text says.
    """
    files = files.select("doc_id", "path", "text")
    name, folder = F.element_at(F.split("path", "/"), -1), F.regexp_replace("path", "/?[^/]*$", "")
    units = written(_units(files, F.coalesce(name.rlike(LICENCE_FILE), F.lit(False))), "licence-units")
    matches = match_notices(units.select("unit", "terms"), known, min_cosine)
    # Many licensed files reserve all rights first; larger units say more than their lines.
    # A licence that is stated but not known has no name, and keeps others from being inherited.
    granted = F.when(F.col("licence") == RESERVED, 0).when(F.col("licence").isNotNull(), 2).otherwise(1)
    rank = F.struct(granted.alias("granted"), "size", "cosine", "licence")
    own = written(units.select("doc_id", "path", "size", "stated", "unit").join(matches, "unit", "left").where("stated OR licence IS NOT NULL").groupBy("doc_id", "path").agg(F.max(rank).alias("best")), "own-licences")

    licensed = own.where(name.rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(F.max("best").alias("best"))
    folders = files.where("path IS NOT NULL").select(folder.alias("within")).distinct()
    parts = F.split("within", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.struct(depth.alias("depth"), F.array_join(F.slice(parts, 1, depth), "/").alias("folder")))
    nearest = folders.select("within", F.explode(above).alias("a")).select("within", "a.*").join(licensed, "folder")
    inherited = nearest.groupBy("within").agg(F.max(F.struct("depth", "folder", "best")).alias("above"))

    own = own.select(F.col("doc_id").alias("own_id"), F.col("path").alias("own_path"), "best")
    found = files.select("doc_id", "path").join(own, F.col("doc_id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path")), "left").join(inherited, folder == F.col("within"), "left")
    source = F.coalesce("best", "above.best")
    return found.select("doc_id", "path", source["licence"].alias("licence"), source["cosine"].alias("cosine"), F.when(F.col("best").isNotNull(), F.col("path")).otherwise(F.col("above.folder")).alias("found_in"))

