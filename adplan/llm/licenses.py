"""License scan by diagonal voting, in DataFrame operations only.

Every rolling k-gram of every text is joined to the places where it stands in
a license template. Matches of one template in one text that lie on the same
diagonal (place in the text minus place in the template) belong together, and
neighbouring diagonals are merged, since an inserted or missing word shifts
the rest of a passage. A passage counts if it holds enough of the template and
little else; of several templates that fit one place, the best covered one names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adplan.llm.tables import read

NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: Words in a k-gram; no phrase or template is shorter.
K = 3
#: Words that a passage may gain or lose and still count as one.
DRIFT = 3
#: Share of a template's k-grams that a passage must hold, and of a passage's k-grams that must be the template's.
COVERAGE = 0.6

#: Short phrases that name a license when they stand word for word.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Public license notices, found also with small changes.
TEMPLATES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software"),
    ("boost", "distributed under the boost software license version 1 0"),
    ("ofl", "this font software is licensed under the sil open font license version 1 1"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nd", "licensed under a creative commons attribution noderivatives 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc-sa", "licensed under a creative commons attribution noncommercial sharealike 4 0 international license"),
    ("cc-by-nc-nd", "licensed under a creative commons attribution noncommercial noderivatives 4 0 international license"),
)


def _words(text: Column) -> Column:
    """Words of a text; only A to Z are lower-cased, as other letters could turn into several or into one of a to z."""
    text = F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(text, NOT_WORD), "")


def _kgrams(words: Column) -> Column:
    """Hashes of all k-grams of the array column ``words``; none when it is shorter."""
    grams = F.transform(F.sequence(F.lit(0), F.size(words) - K), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(K)]))
    return F.when(F.size(words) >= K, grams)


def template_places(spark: SparkSession) -> DataFrame:
    """Every k-gram of the phrases and templates: a table whose size is fixed by the lists above."""
    rows = [(i, label, exact, text) for i, (label, text, exact) in enumerate([(*p, True) for p in PHRASES] + [(*t, False) for t in TEMPLATES])]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, text string")
    table = table.select("template", "label", "exact", F.split("text", " ").alias("words"))
    table = table.select("template", "label", "exact", (F.size("words") - K + 1).alias("n_kgrams"), F.posexplode(_kgrams(F.col("words"))).alias("place", "kgram"))
    return table


def find_licenses(docs: DataFrame) -> DataFrame:
    """Passages that match a phrase or template: ``doc_id, label, exact, first_word, coverage``.

    ``first_word`` counts the text's words from 0. Null, empty and short texts
    match nothing; rows that repeat a ``doc_id`` count as one document; other
    columns are not read.
    """
    texts = docs.select("doc_id", _words(docs["text"]).alias("words"))
    kgrams = texts.select("doc_id", F.posexplode(_kgrams(F.col("words"))).alias("at", "kgram"))
    hits = kgrams.join(F.broadcast(template_places(docs.sparkSession)), "kgram")
    template = ["doc_id", "template", "label", "exact", "n_kgrams"]
    diagonals = hits.groupBy(*template, (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"))

    # A phrase stands on one diagonal; the passages of a template join neighbouring ones.
    by_diagonal = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DRIFT, F.lit(True))
    passages = diagonals.withColumn("passage", F.sum(apart.cast("int")).over(by_diagonal)).groupBy(*template, "passage").agg(
        F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
        F.max(F.col("diagonal") + F.array_max("places")).alias("end"),
        F.greatest(F.min("diagonal"), F.lit(0)).alias("first_word"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
    )
    coverage, span = F.col("found") / F.col("n_kgrams"), F.col("end") - F.col("start") + 1
    needed = F.when(F.col("exact"), 1.0).otherwise(COVERAGE)
    passages = passages.withColumn("coverage", coverage).where((F.col("coverage") >= needed) & (F.col("found") >= needed * span))

    # Notices share sentences, so several templates may fit one place in a text.
    by_place = Window.partitionBy("doc_id", "exact").orderBy("first_word", "template")
    new = F.coalesce(F.col("first_word") - F.lag("first_word").over(by_place) > DRIFT, F.lit(True))
    best = Window.partitionBy("doc_id", "exact", "site").orderBy(F.desc("coverage"), F.desc("n_kgrams"), "template")
    ranked = passages.withColumn("site", F.sum(new.cast("int")).over(by_place)).withColumn("rank", F.row_number().over(best))
    return ranked.where("exact or rank = 1").select("doc_id", "label", "exact", "first_word", "coverage")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, the exact phrases found with their places, and all license labels."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    exact = F.col("exact")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    found = find_licenses(docs).groupBy("doc_id").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).cast("long").alias("last_word"),
        labels(F.when(exact, F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"),
        F.max("coverage").alias("score"),
    )
    counts = docs.select("doc_id", F.size(_words(docs["text"])).cast("long").alias("n_words"))
    return counts.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"),
    )
