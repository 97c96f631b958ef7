"""Finds known license notices in documents: MinHash retrieval, then exact containment.

Documents are read as five-word shingles, and as shorter ones where a template has fewer words. Shingles that no template holds cannot count towards
containment, so they are dropped before windows are hashed. What remains of a window of text is
the notice and whatever other notices stand beside it. There are enough MinHash bands to retrieve
a template even from a window full of other notices. Candidates are verified by the exact share of the template's shingles.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.workspace import stager
from ..sources.tables import read_table, spread

SHINGLE_WORDS = 5

# Notices as their publishers word them, one per license; longer texts can be passed as templates.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("All rights reserved", "All rights reserved"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def shingle_rows(texts: DataFrame, key: str, widths: list[int]) -> DataFrame:
    """(key, width, pos, shingle): the hashed shingles of column ``text``, of each of ``widths``
    words, and the word they start at. Words are runs of letters and digits in lower case."""
    words = r"filter(split(lower(text), '[^\\p{L}\\p{N}]+'), w -> w != '')"
    hashes = ", ".join(f"if(i + {w} > size(words), null, xxhash64({', '.join(f'get(words, i + {k})' for k in range(w))}))"
                       for w in widths)
    # The outer transform names the words, so that they are split once and not once per shingle.
    return texts.selectExpr(key, f"""posexplode(flatten(transform(array({words}), words ->
        flatten(transform(words, (w, i) -> array({hashes})))))) AS (at, shingle)""").where("shingle IS NOT NULL").selectExpr(
        key, f"array({', '.join(map(str, widths))})[at % {len(widths)}] AS width", f"at div {len(widths)} AS pos", "shingle")


def template_shingles(templates: DataFrame) -> DataFrame:
    """(template_id, width, pos, shingle) in five words, or all words of a shorter template."""
    rows = shingle_rows(templates, "template_id", list(range(1, SHINGLE_WORDS + 1)))
    return rows.withColumn("most", F.expr("max(width) OVER (PARTITION BY template_id)")).where("width = most").drop("most")


def band_rows(windows: DataFrame, keys: list[str], bands: int) -> DataFrame:
    """(keys, band, signature): ``bands`` minimum hashes of the shingles grouped by ``keys``."""
    minima = [F.min(F.xxhash64(F.lit(i), "shingle")).alias(f"m{i}") for i in range(bands)]
    signatures = F.array(*[f"m{i}" for i in range(bands)])
    return windows.groupBy(*keys).agg(*minima).select(*keys, F.posexplode(signatures).alias("band", "signature"))


def scan_licenses(docs: DataFrame, templates: DataFrame, containment: float = 0.8,
                  miss: float = 1e-6, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """License notices in all documents, one row per document, template and place.

    ``templates`` has ``template_id``, ``license`` and ``text`` of at least one word; it is a
    lookup table that does not grow with the corpus. A window of text as long as the template
    matches if it holds at least ``containment`` of the template's distinct shingles. Windows
    overlap by half, so a notice lies whole in one of them. There are as many bands as it takes to
    miss such a window with a chance of at most ``miss``, even if other notices fill the rest of it.

    Returns the id, ``template_id``, ``license``, ``first_word`` (where the match begins),
    ``containment`` (0 to 1). Null, empty and shorter texts match nothing. Other columns are not
    read; a repeated id counts as one document; an empty input gives no rows."""
    known = template_shingles(templates).select("template_id", "shingle").distinct()
    lengths = (template_shingles(templates).groupBy("template_id", "width")
               .agg(F.countDistinct("shingle").alias("n"), (F.max("pos") + 1).alias("span")))
    # Windows come in the templates' sizes, rounded up to powers of two.
    size = "cast(pow(2, ceil(log2(span)) + 1) AS int)"
    limits = lengths.groupBy("width").agg(F.min(F.expr(
        f"{containment} * n / ({size} + {1 - containment} * n)")).alias("similarity")).collect()
    widths = sorted(r.width for r in limits) or [SHINGLE_WORDS]
    least = min((r.similarity for r in limits), default=1)
    bands = math.ceil(math.log(miss) / math.log1p(-least)) if least < 1 else 1
    texts = spread(docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text"))
    hits = stager(docs.sparkSession, "licenses")(
        shingle_rows(texts, "id", widths).join(F.broadcast(known.select("shingle").distinct()), "shingle", "left_semi"))
    sizes = lengths.agg(F.expr(f"collect_set({size})")).scalar()
    windows = (hits.withColumn("size", F.explode(sizes))
               .selectExpr("id", "width", "size", "pos", "shingle",
                           "explode(array(pos div (size div 2), pos div (size div 2) - 1)) AS window"))
    retrieved = (band_rows(windows, ["id", "width", "size", "window"], bands)
                 .join(F.broadcast(band_rows(known.join(lengths, "template_id").selectExpr(
                     "template_id", "width", "shingle", f"{size} AS size"), ["template_id", "width", "size"], bands)),
                     ["width", "size", "band", "signature"])
                 .select("id", "width", "size", "window", "template_id").distinct())
    found = (windows.join(retrieved, ["id", "width", "size", "window"])
             .join(F.broadcast(known), ["template_id", "shingle"])
             .groupBy("id", "template_id", "window")
             .agg(F.countDistinct("shingle").alias("held"), F.min("pos").alias("first_word"))
             .join(F.broadcast(lengths.drop("width")), "template_id").where(F.col("held") >= F.lit(containment) * F.col("n")))
    return (found.groupBy("id", "template_id", "first_word")
            .agg(F.max(F.col("held") / F.col("n")).alias("containment"))
            .join(F.broadcast(templates.select("template_id", "license")), "template_id")
            .select(F.col("id").alias(id_column), "template_id", "license", "first_word", "containment"))


def notice_templates(spark: SparkSession) -> DataFrame:
    """The built-in notices as a template table."""
    rows = [(i, name, text) for i, (name, text) in enumerate(NOTICES)]
    return spark.createDataFrame(rows, "template_id int, license string, text string")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents, to keep restricted texts out of a training corpus."""
    return scan_licenses(read_table(spark, tables_dir, "documents"), notice_templates(spark))
