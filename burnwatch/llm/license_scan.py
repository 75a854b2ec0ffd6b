"""Find license notices in texts by MinHash over overlapping word windows.

Windows of six words, two words apart, hold two five-word shingles each. A band is the smaller
hash of the two; a window that shares one shingle with a template agrees in a band with
probability one half at least, so ten bands retrieve it with more than 0.999. Retrieved places
count when the text around them holds at least 0.8 of the template's shingles.

SPDX tags, which name licenses by identifier in too few words for a shingle, are read as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SHINGLE, BANDS, CONTAINED = 5, 10, 0.8
# The identifiers after an SPDX tag, and what joins several of them.
SPDX_NAME, SPDX_JOIN = "[A-Za-z0-9.-]*[A-Za-z0-9+]", "[ ()]+(?:OR|AND|WITH)[ ()]+"
SPDX_TAG = f"SPDX-License-Identifier:[ (]*({SPDX_NAME}(?:{SPDX_JOIN}{SPDX_NAME})*)"
WORD_BREAK = "[^\\p{L}\\p{N}]+"
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# Name, version and date of the licenses of the GNU project.
GNU = (("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"),
       ("LGPL-2.0", "Library General", "2", "June 1991"),
       ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
       ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
       ("AGPL-3.0", "Affero General", "3", "19 November 2007"))
# Notices by license identifier, as their licenses or common practice word them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files"),
    *((name, notice.format(kind, version, date)) for name, kind, version, date in GNU for notice in (
        "licensed under the GNU {} Public License, version {}",
        "GNU {} Public License as published by the Free Software Foundation, either version {} "
        "of the License",
        "under the terms of the GNU {} Public License version {} as published by the Free "
        "Software Foundation",
        "GNU {} Public License Version {}, {}")),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization "
                "obtaining a copy of the software and accompanying documentation covered by this "
                "license"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no "
             "event will the authors be held liable for any damages arising from the use of this "
             "software"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    *((f"CC-{code}-{version}", notice.format(code, name, version, area))
      for code, name in CREATIVE_COMMONS.items()
      for version, area in (("4.0", "International"), ("3.0", "Unported")) for notice in (
          "Licensed under CC {0} {2}", "Creative Commons {1} {2} {3} License",
          "Creative Commons {1} {2} {3} Public License")),
)


def words(text):
    """Words in lower case; the list starts and ends with an empty one at most."""
    return F.split(F.lower(text), WORD_BREAK)


def shingles(text):
    """Hash of every run of five words, the last ones running over the end of the text."""
    return F.transform(F.sequence(F.lit(0), F.size(text) - 1), lambda i: F.xxhash64(
        *(F.get(text, i + k) for k in range(SHINGLE))))


def tagged_licenses(text):
    """Identifiers that SPDX tags in a text name, those of exceptions included. Whether later
    versions may be used, as ``-only``, ``-or-later`` and ``+`` say, is left out."""
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX_TAG), 1),
                                  lambda tag: F.split(tag, SPDX_JOIN)))
    return F.transform(names, lambda name: F.regexp_replace(name, "(-only|-or-later|[+])$", ""))


def template_table(spark, notices=NOTICES) -> DataFrame:
    """``license``, its notice's distinct ``shingles`` and its number of words, ``length``."""
    table = spark.createDataFrame(list(notices), "license string, text string")
    table = table.select("license", F.array_remove(words(F.col("text")), "").alias("words"))
    whole = F.slice(shingles(F.col("words")), F.lit(1), F.size("words") - SHINGLE + 1)
    return table.where(F.size("words") >= SHINGLE).select(
        "license", F.array_distinct(whole).alias("shingles"), F.size("words").alias("length"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices=NOTICES) -> DataFrame:
    """One row per document: ``doc_id``, ``licenses`` (sorted identifiers found) and
    ``n_places`` (windows in which a notice was confirmed, of several notices that fit one the fullest
    counting, and identifiers in SPDX tags).

    A null or empty text holds none. Rows that repeat an id are one document. Templates, given
    by the caller as (identifier, notice) pairs of at least five words, are few and small.
    Other columns are ignored.
    """
    templates = template_table(docs.sparkSession, notices)
    banded = templates.select(F.explode("shingles").alias("s")).distinct().select(
        *(F.xxhash64("s", F.lit(b)) for b in range(BANDS))).collect()
    reach = templates.agg(F.max("length")).first()[0]

    text = F.split(F.lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), WORD_BREAK)
    hashed = docs.select(F.col(id_col).alias("doc_id"), text.alias("words")).select(
        "doc_id", shingles(F.col("words")).alias("all"))
    windows = hashed.select("doc_id", "all", F.explode(F.sequence(
        F.lit(1), F.size("all"), F.lit(2))).alias("at"))
    # A window at the end of a text may hold one shingle only.
    one = F.get("all", F.col("at") - 1)
    other = F.coalesce(F.get("all", F.col("at")), one)
    retrieved = F.lit(False)
    for b, values in enumerate(zip(*banded)):
        retrieved |= F.least(F.xxhash64(one, F.lit(b)), F.xxhash64(other, F.lit(b))).isin(
            list(values))
    # The text around a retrieved window, as far as the longest template reaches.
    near = F.slice("all", F.greatest(F.lit(1), F.col("at") - reach), 2 * reach + 2)
    places = windows.where(retrieved).select("doc_id", "at", F.array(one, other).alias("window"),
                                             near.alias("near"))
    tagged = docs.select(F.col(id_col).alias("doc_id"), F.explode(
        tagged_licenses(F.col(text_col).cast("string"))).alias("license"))
    share = F.size(F.array_intersect("shingles", "near")) / F.size("shingles")
    found = (places.join(F.broadcast(templates), F.arrays_overlap("window", "shingles"))
             .withColumn("share", share).where(F.col("share") >= CONTAINED)
             .groupBy("doc_id", "at").agg(F.max_by("license", F.struct("share", "length")).alias("license"))
             .select("doc_id", "license").unionByName(tagged).groupBy("doc_id").agg(F.sort_array(F.collect_set("license")).alias("licenses"),
                                    F.count(F.lit(1)).alias("n_places"))
             .withColumnRenamed("doc_id", "found_in"))
    return (docs.select(F.col(id_col).alias("doc_id")).distinct()
            .join(found, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
            .select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
                    F.coalesce("n_places", F.lit(0)).cast("long").alias("n_places")))
