"""Licences of files, by their own notices or by the licence file of the nearest folder above.

A notice is a line that speaks of licensing. Notices and known templates become sparse TF-IDF vectors
and meet in a join on their terms; a file has the licence of the template with the highest cosine. A
licence file passes its licence on to all files below its folder that have none of their own and no
nearer licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Least cosine at which a notice counts as a template's.
LEAST = 0.6
_NOTICE = r"(?i)licen[cs]e|copyright|spdx|redistribution and use|permission is hereby|terms of"
_LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"

#: Short forms in which the licences are named or begin.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]


def _terms(rows: DataFrame, keys: list[str], text: Column) -> DataFrame:
    """``n`` for each term of each row's text."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)")
    return rows.select(*keys, F.explode(words).alias("term")).filter("term <> ''").groupBy(*keys, "term").agg(F.count("*").alias("n"))


def _vectors(terms: DataFrame, keys: list[str], rarity: DataFrame) -> DataFrame:
    """``weight`` for each term, with vectors of length 1."""
    weighed = terms.join(rarity, "term").withColumn("weight", F.col("n") * F.col("idf"))
    length = weighed.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weighed.join(length, keys).select(*keys, "term", (F.col("weight") / F.col("length")).alias("weight"))


def template_table(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``template, licence, text`` for each known form."""
    return spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, text string")


def own_licences(files: DataFrame, templates: DataFrame, least: float = LEAST) -> DataFrame:
    """``path, licence, cosine`` of each file with a notice near enough to a template; ties go by name.

    A term's rarity comes from the different notices of all files and from the templates.
    """
    lines = files.select("path", F.explode(F.split("text", "\n")).alias("notice")).filter(F.col("notice").rlike(_NOTICE))
    lines = lines.select("path", F.trim("notice").alias("notice")).distinct()
    notices = lines.select("notice").distinct()
    terms = _terms(notices, ["notice"], F.col("notice"))
    known = _terms(templates, ["template", "licence"], F.col("text"))
    both = terms.select("term").unionByName(known.select("term"))
    n = notices.count() + templates.count()
    rarity = both.groupBy("term").agg(F.log(1 + n / F.count("*")).alias("idf"))
    meant = _vectors(known, ["template", "licence"], rarity).withColumnRenamed("weight", "known")
    cosine = _vectors(terms, ["notice"], rarity).join(meant, "term").groupBy("notice", "template", "licence")
    near = cosine.agg(F.sum(F.col("weight") * F.col("known")).alias("cosine")).filter(F.col("cosine") >= least)
    best = F.max(F.struct("cosine", "licence"))
    found = near.groupBy("notice").agg(best.alias("best"))
    return lines.join(found, "notice").groupBy("path").agg(F.max("best").alias("best")).select("path", "best.licence", "best.cosine")


def scan_licences(files: DataFrame, templates: DataFrame, least: float = LEAST) -> DataFrame:
    """``path, licence, cosine, declared_in`` for each different path of ``files`` (``path, text``).

    ``declared_in`` is the file that names the licence: the file itself or the licence file of the nearest
    folder above. Files without either have nulls. Null paths are left out, null texts have no notice.
    """
    paths = files.select("path").filter("path is not null").distinct()
    own = own_licences(files, templates, least)
    folder = F.regexp_replace("path", "[^/]*$", "")
    given = own.filter(F.col("path").rlike(_LICENCE_FILE)).select(folder.alias("folder"), F.struct("licence", "cosine", F.col("path").alias("declared_in")).alias("given"))
    given = given.groupBy("folder").agg(F.min("given").alias("given"))
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.concat(F.slice(parts, 1, i - 1), F.array(F.lit(""))), "/"))
    nearest = paths.select("path", F.explode(above).alias("folder")).join(given, "folder")
    nearest = nearest.groupBy("path").agg(F.max_by("given", F.length("folder")).alias("given"))
    own = own.select("path", F.struct("licence", "cosine", F.col("path").alias("declared_in")).alias("own"))
    found = F.coalesce("own", "given")
    return paths.join(own, "path", "left").join(nearest, "path", "left").withColumn("found", found).select(
        "path", "found.licence", "found.cosine", "found.declared_in"
    )
