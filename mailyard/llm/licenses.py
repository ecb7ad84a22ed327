"""License notices in texts.

Texts are read as overlapping windows of a few words.  A window's MinHash
bands retrieve the notices that have a window like it, and the share of the
notice's five-word shingles that the text contains decides.  Everything is
one pass over the texts; only hits are ever compared with notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm.frames import table, whole

WORDS = 5
CONTAINED = 0.8

# Names of licenses as notices write them, by SPDX identifier.
LICENSES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MIT": ["the MIT License", "the terms of the MIT License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "ISC": ["the terms of the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License, v. 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Unlicense": ["the terms of the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons Zero 1.0 license"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
}
OPENINGS = ("Licensed under", "Released under", "Distributed under", "Available under")

# The grants and conditions that licenses ask to be copied along.
GRANTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
    "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    # The last condition of two, with the disclaimer right behind it.
    "BSD-2-Clause": "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT "
    "HOLDERS AND CONTRIBUTORS",
    "BSD-3-Clause": "the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission",
    "AGPL-3.0": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "LGPL-3.0": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "LGPL-2.1": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
    "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "GPL-3.0": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "GPL-2.0": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}


def known_notices() -> list[tuple[str, str]]:
    """Pairs of a license and the text of a notice of it."""
    short = [
        (license_id, f"{opening} {name}")
        for license_id, names in LICENSES.items()
        for name in names
        for opening in OPENINGS
    ]
    return short + list(GRANTS.items())


def with_shingles(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add hashes of all runs of five words of a text; case and punctuation don't count.

    The words' hashes are a column of their own, so that runs look them up
    instead of computing them again.
    """
    words = F.filter(F.split(F.lower(whole(F.col(text))), r"[^\p{L}\p{N}]+"), lambda word: word != "")
    starts = F.when(F.size("_codes") >= WORDS, F.sequence(F.lit(0), F.size("_codes") - WORDS)).otherwise(F.array())
    runs = F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col("_codes"), i + k) for k in range(WORDS)]))
    return (
        rows.withColumn("_codes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn(name, runs)
        .drop("_codes")
    )


def bands(found: Column) -> Column:
    """The MinHash bands of every window of two neighbouring shingles.

    One band ranks shingles by their hash and the other by its complement, whose
    minimum is the hash's maximum.  Between them they name both shingles of a
    window, so a window that shares a shingle with a notice always collides with
    it: notices may be as short as one shingle, where random bands could miss.
    """
    following = F.slice(found, 2, F.greatest(F.size(found), F.lit(1)))
    return F.concat(
        F.zip_with(found, following, lambda a, b: F.least(a, b)),
        F.zip_with(found, following, lambda a, b: F.greatest(a, b)),
    )


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """license, notice, wanted (its shingles) and bands of each notice of five words or more."""
    rows = spark.createDataFrame(notices, "license string, notice string")
    return with_shingles(rows, "notice", "found").where(F.size("found") > 0).select(
        "license",
        "notice",
        F.array_distinct("found").alias("wanted"),
        F.array_distinct(bands(F.col("found"))).alias("bands"),
    )


def find_licenses(
    docs: DataFrame,
    notices: list[tuple[str, str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    contained: float = CONTAINED,
) -> DataFrame:
    """The license notices that each text has, one row per row of ``docs`` and license.

    ``notices`` are pairs of a license and a notice's text, by default
    :func:`known_notices`; a few thousand at most, as they are sent to all tasks.
    Notices under five words are ignored.  Texts without a notice, empty and
    null ones have no row; rows that repeat each have theirs.  Every notice that a
    text contains in full counts; of others that begin at the same word, only the one
    contained most.  Whole texts are read, however long.  Other columns are ignored; an
    empty table gives an empty result.

    Returns doc_id, license, notice (the best match), containment, at_word (where it
    begins, counted in words from 0).
    """
    spark = docs.sparkSession
    known = notice_table(spark, known_notices() if notices is None else notices).collect()
    wanted = F.split(F.lit(" ".join({str(band) for row in known for band in row["bands"]})), " ").cast("array<long>")
    lookup = F.broadcast(
        spark.createDataFrame(
            [(band, r["license"], r["notice"], r["wanted"]) for r in known for band in r["bands"]],
            "band long, license string, notice string, wanted array<long>",
        )
    )
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # The row number stands beside the hits because no filter moves below it: moved
    # further down, the filter would compute the shingles anew for each band.
    hits = (
        with_shingles(texts, "text", "found")
        .select(
            "doc_id",
            "found",
            F.array_intersect(bands(F.col("found")), wanted).alias("hits"),
            F.monotonically_increasing_id().alias("row"),
        )
        .where(F.size("hits") > 0)
    )
    shared = F.array_intersect("wanted", "found")
    found = F.struct("containment", F.size("wanted").alias("n"), "license", "notice")
    return (
        hits.withColumn("band", F.explode("hits"))
        .join(lookup, "band")
        .withColumn("containment", F.size(shared) / F.size("wanted"))
        .where(F.col("containment") >= contained)
        .withColumn("at_word", F.array_position("found", F.get(shared, F.lit(0))) - 1)
        .groupBy("row", "doc_id", "at_word")
        .agg(F.max(found).alias("best"), F.collect_set(F.when(F.col("containment") == 1, found)).alias("in_full"))
        .withColumn("best", F.explode(F.when(F.size("in_full") > 0, F.col("in_full")).otherwise(F.array("best"))))
        .groupBy("row", "doc_id", "best.license")
        .agg(F.max(F.struct("best.containment", "best.n", "best.notice", "at_word")).alias("best"))
        .select("doc_id", "license", "best.notice", "best.containment", "best.at_word")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(table(spark, tables_dir, "documents"))
