"""Licences named in file headers and licence files, inherited down the directories."""

from __future__ import annotations

from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogmap.llm.common import free_name, numbered_by_id, saved, whole_text
from smogmap.operators.common import spread

NOTICE, HEADER, FULL = 0, 1, 2
GNU = {"GPL": ("General", "1.0 2.0 3.0"), "LGPL": ("Lesser General", "2.1 3.0"), "AGPL": ("Affero General", "3.0")}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution ShareAlike", "BY-NC": "Attribution NonCommercial",
                    "BY-ND": "Attribution NoDerivatives", "BY-NC-SA": "Attribution NonCommercial ShareAlike",
                    "BY-NC-ND": "Attribution NonCommercial NoDerivatives"}
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_3 = BSD_2 + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
GNU_HEADERS = [
    """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.""",
    """This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License
    version {version} as published by the Free Software Foundation.""",
]


def known_templates() -> list[tuple[str, int, str]]:
    """(licence, level, wording): one-line notices, file headers and short licences, and full licence texts."""
    out = [("MIT", HEADER, MIT), ("ISC", HEADER, ISC), ("BSD-2-Clause", HEADER, BSD_2), ("BSD-3-Clause", HEADER, BSD_3),
           ("Apache-2.0", HEADER, APACHE_HEADER), ("MPL-2.0", HEADER, MPL_HEADER),
           ("BSD-3-Clause", NOTICE, "Redistribution and use in source and binary forms under the BSD 3-Clause License"),
           ("MPL-2.0", NOTICE, "Subject to the terms of the Mozilla Public License, version 2.0")]
    titles = [("MIT", "MIT License"), ("ISC", "ISC License"), ("BSD-2-Clause", "BSD 2-Clause License"),
              ("BSD-3-Clause", "BSD 3-Clause License")]
    titles += [(f"{name}-{v}", f"{title} License, Version {v}") for name, title, versions in (
        ("Apache", "Apache", "1.0 1.1 2.0"), ("MPL", "Mozilla Public", "1.0 1.1 2.0")) for v in versions.split()]
    names = [(short, name, v) for short, (name, versions) in GNU.items() for v in versions.split()] + [("LGPL", "Library General", "2.0")]
    for short, name, v in names:
        titles += [(f"{short}-{v}", f"GNU {name} Public License, version {v}"), (f"{short}-{v}", f"{short} License version {v}"),
                   (f"{short}-{v}", f"{short} version {v}")]
        out += [(f"{short}-{v}", HEADER, h.format(name=name, version=v)) for h in GNU_HEADERS]
    for short, name in CREATIVE_COMMONS.items():
        for v in "1.0 2.0 2.5 3.0 4.0".split():
            titles += [(f"CC-{short}-{v}", f"CC {short} {v}"), (f"CC-{short}-{v}", f"Creative Commons {name} {v} International License")]
    for license, title in titles:
        out += [(license, NOTICE, start + title) for start in ("", "Licensed under the ", "Released under the ", "This work is licensed under the ")]
    texts = {p.name.removesuffix(".txt"): p.read_text() for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    # The Affero licence is version 3 of the general one under its own name, with another section 13.
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return out + [(license, FULL, text) for license, text in texts.items()]


LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
# Every template holds one of these words in its first line.
TELLING = ["licens", "licenc", "permission", "redistribut", "terms", "creative commons", "cc by", "cc-by", "gpl", "statement of purpose"]
# What tells a licence from its relatives; a notice or header must hold all such words of its template.
NAMING = r"[0-9.]+|mit|isc|apache|bsd|mozilla|gnu|[al]?gpl|lesser|library|affero|cc|by|sa|nc|nd|commons|sharealike|noncommercial|noderivatives"
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*([a-z0-9.+-]+(?:[ \t]+(?:and|or|with)[ \t]+[a-z0-9.+-]+)*|\([^\n)]*\)(?:[ \t]+(?:and|or)[ \t]+[a-z0-9.+-]+)*)"


def _telling(text: Column) -> Column:
    low = F.lower(text)
    return reduce(or_, [low.contains(word) for word in TELLING])


def _terms(text: Column) -> Column:
    """Words and numbers; v2, v. 2.0 and version 2 are alike."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"v(?<=\bv|gplv)\.?\s*(?=[0-9])", " version "), r"gpl-(?=[0-9])", "gpl version ")
    return F.regexp_extract_all(F.regexp_replace(plain, r"\.0\b(?<=[0-9]\.0)", ""), F.lit(r"[a-z0-9]+(?:\.[a-z0-9]+)*"), F.lit(0))


def _stretches(files: DataFrame, row: str, text_col: str, short: list[int], long: list[int]) -> DataFrame:
    """(row, at, length, terms): each telling line (length 0), and the next terms from its start on in every template's length.

    Full licence texts, all of which speak of licences often, are looked for from
    the first telling line only.
    """
    lines = F.filter(F.transform(F.split(whole_text(text_col), "\n"), lambda x: F.struct(
        _telling(x).alias("telling"), _terms(x).alias("terms"))), lambda x: F.size(x["terms"]) > 0)
    often = F.regexp_count(whole_text(text_col), F.lit("(?i)licen[cs]e")) >= 5
    told = files.filter(_telling(whole_text(text_col))).select(row, often.alias("often"), lines.alias("lines"))
    starts = told.select(row, "often", "lines", F.posexplode(F.expr("filter(sequence(1, size(lines)), i -> size(lines) > 0 and lines[i - 1].telling)")).alias(
        "nth", "at"))

    def following(length: Column | int) -> Column:
        return F.slice(F.flatten(F.slice(F.col("lines.terms"), F.col("at"), length)), 1, length)

    near = starts.select(row, "at", F.element_at("lines", F.col("at"))["terms"].alias("line"), following(max(short)).alias("next"))
    parts = near.select(row, "at", F.explode(F.array(*map(F.lit, [0, *short]))).alias("length"), "line", "next").select(
        row, "at", "length", F.when(F.col("length") == 0, F.col("line")).otherwise(F.slice("next", 1, F.col("length"))).alias("terms"))
    whole = starts.filter("nth = 0 and often").select(row, "at", "lines", F.explode(F.array(*map(F.lit, long))).alias("length")).select(
        row, "at", "length", following(F.col("length")).alias("terms"))
    return parts.union(whole)


def named_licenses(spark: SparkSession, files: DataFrame, row: str, text_col: str, templates: list[tuple[str, int, str]],
                   min_cosine: float) -> DataFrame:
    """(row, license, cosine, wording): the template closest to any part of a file, by TF-IDF cosine.

    ``wording`` is the number of terms of a licence text or header, 0 for notices
    and tags.  A notice is compared with whole lines, and every template with
    stretches of its own length.  Full texts count before headers, headers before notices.
    Line frequencies come from all lines; a term outside the templates has the
    weight of an unseen one.
    """
    known = saved(spark, spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, level int, wording string")
                  .withColumn("terms", _terms(F.col("wording"))).withColumn("length", F.size("terms")).drop("wording"), "templates")
    sizes = known.select("level", "length").distinct().collect()
    short, long = (sorted({r.length for r in sizes if (r.level == FULL) == full}) for full in (False, True))
    vocabulary = known.select("template", "license", "level", "length", F.explode("terms").alias("term")).groupBy(
        "template", "license", "level", "length", "term").agg(F.count("*").alias("tf_template"))
    listed = sorted(r[0] for r in vocabulary.select("term").distinct().collect())
    total = files.agg(F.sum(F.size(F.split(whole_text(text_col), "\n")))).first()[0] or 0
    counted = files.select(F.explode(F.split(whole_text(text_col), "\n")).alias("content")).select(
        F.explode(F.array_distinct(_terms(F.col("content")))).alias("term")).filter(F.col("term").isin(listed)).groupBy("term").agg(
        F.count("*").alias("df"))
    unseen = F.log(F.lit(total + 2.0))
    weights = saved(spark, vocabulary.select("term").distinct().join(counted, "term", "left").select(
        "term", F.log((total + 2.0) / (F.coalesce("df", F.lit(0)) + 1)).alias("idf")), "weights")
    naming = F.col("term").rlike(f"^(?:{NAMING})$") & (F.col("level") < FULL)
    sides = vocabulary.join(weights, "term").withColumn("naming", naming.cast("int"))
    norms = sides.groupBy("template").agg(F.sqrt(F.sum(F.pow(F.col("tf_template") * F.col("idf"), 2))).alias("norm_template"),
                                          F.sum("naming").alias("n_naming"))
    part = [row, "at", "length"]
    terms = _stretches(files, row, text_col, short, long).select(*part, F.explode("terms").alias("term")).groupBy(*part, "term").agg(
        F.count("*").alias("tf"))
    weighted = saved(spark, terms.join(weights, "term", "left").withColumn("idf", F.coalesce("idf", unseen)), "terms")
    # Dealt out by stretch once; its many partial matches are then scored and dropped where they arise.
    weighted = spread(weighted, weighted.count(), *part)
    lengths = weighted.groupBy(*part).agg(F.sqrt(F.sum(F.pow(F.col("tf") * F.col("idf"), 2))).alias("norm"))
    wanted = sides.drop("idf").union(sides.drop("idf").filter(F.col("level") == NOTICE).withColumn("length", F.lit(0)).select(
        sides.drop("idf").columns))
    # The templates come from a list in memory, so they are small enough to be sent to every task.
    dots = weighted.join(F.broadcast(wanted), ["term", "length"]).groupBy(*part, "template", "license", "level").agg(
        F.sum(F.col("tf") * F.col("tf_template") * F.pow("idf", 2)).alias("dot"), F.sum("naming").alias("named"))
    scored = dots.join(lengths, part).join(norms, "template").withColumn(
        "cosine", F.col("dot") / (F.col("norm") * F.col("norm_template"))).filter(
        (F.col("cosine") >= min_cosine) & (F.col("named") == F.col("n_naming")))
    tag = F.regexp_replace(F.regexp_extract(whole_text(text_col), SPDX, 1), r"(?i)(?<=[0-9])(-only|-or-later|\+)", "")
    tagged = files.filter(F.lower(whole_text(text_col)).contains("spdx-license-identifier")).select(
        row, F.lit(FULL + 1).alias("level"), F.lit(1.0).alias("cosine"), tag.alias("license"), F.lit(0).alias("wording")).filter("license <> ''")
    wording = F.when(F.col("level") > NOTICE, F.col("length")).otherwise(0)
    # Equal cosines differ in their last digits by the order of their sums.
    best = scored.select(row, "level", "cosine", "license", wording.alias("wording")).union(tagged).groupBy(row).agg(
        F.max(F.struct("level", F.round("cosine", 9).alias("close"), "license", "cosine", "wording")).alias("best"))
    return best.select(row, "best.license", "best.cosine", "best.wording")


def license_scan(spark: SparkSession, files: DataFrame, path_col: str = "path", text_col: str = "text",
                 templates: list[tuple[str, int, str]] | None = None, min_cosine: float = 0.7,
                 id_col: str | None = None, file_names: bool = True) -> DataFrame:
    """The files' columns without text, plus struct column ``license_scan`` (license, cosine, origin).

    A file's own SPDX tag, licence text, header or notice counts first (origin
    header); a tag is given as written, without "only" and "or later".  Otherwise
    a file inherits from the licence file in the nearest directory above it
    (origin directory); two such files in one directory are settled by name.
    Without ``file_names``, where a path ends in a mere number, a licence file is
    one that consists of a licence's text or header for at least half its words;
    a directory with texts of different licences passes none on, nor does a
    file outside all directories.
    Null texts and paths name and inherit nothing.  Repeated rows stay; an empty
    table gives an empty result.  ``templates`` are those of ``known_templates``
    unless given.  With ``id_col``, a column of unique whole numbers, the files
    need not be copied to number them.
    """
    row, out = free_name(files, "_row"), free_name(files, "license_scan")
    known = numbered_by_id(spark, files, id_col, row)
    own = saved(spark, named_licenses(spark, known, row, text_col, templates or known_templates(), min_cosine), "own")
    folder = F.regexp_extract(F.col(path_col), r"(?s)^(.*)/[^/]*$", 1)
    placed = known.select(row, F.col(path_col).alias("_path"), folder.alias("_folder"))
    if file_names:
        given = placed.filter(F.col("_path").rlike(LICENSE_FILE)).join(own, row).groupBy("_folder").agg(F.min("license").alias("given"))
    else:
        texts = known.select(row, folder.alias("_folder"), F.col(text_col).alias("_text")).join(own.filter("wording > 0"), row)
        given = texts.filter((F.size(_terms(F.col("_text"))) <= 2 * F.col("wording")) & (F.col("_folder") != "")).groupBy("_folder").agg(
            F.min("license").alias("given"), F.max("license").alias("_last")).filter("given = _last").drop("_last")
    given = given.withColumnRenamed("_folder", "above")
    steps = placed.select("_folder").filter("_folder is not null").distinct().withColumn("parts", F.split("_folder", "/"))
    above = steps.select("_folder", "parts", F.explode(F.expr("sequence(0, size(parts))")).alias("depth")).select(
        "_folder", "depth", F.array_join(F.expr("slice(parts, 1, depth)"), "/").alias("above"))
    nearest = above.join(given, "above").groupBy("_folder").agg(F.max_by("given", "depth").alias("given"))
    verdict = F.struct(F.coalesce("license", "given").alias("license"), "cosine",
                       F.when(F.col("license").isNotNull(), "header").when(F.col("given").isNotNull(), "directory").alias("origin"))
    found = placed.join(own, row, "left").join(nearest, "_folder", "left").select(row, verdict.alias(out))
    return known.drop(text_col).join(found, row).drop(row)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence of every document; a source is the directory of its documents, and its licence text counts for all of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", F.concat_ws("/", "source", F.col("doc_id").cast("string")).alias("path"))
    return license_scan(spark, docs, id_col="doc_id", file_names=False).select("doc_id", "path", "license_scan.*")
