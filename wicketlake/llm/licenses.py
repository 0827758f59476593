"""License phrases found by voting on the offset between a text and a template."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# What stands between words, once A-Z are lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose words must stand consecutively, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Longer notices, found also with a word added, changed or left out.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-3-clause",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache-2.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl-2.0",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation": "agpl",
    "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at": "mpl-2.0",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license": "bsl-1.0",
    "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software": "zlib",
    "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute this software": "unlicense",
    "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work": "cc0-1.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-4.0",
}
# By label, the word pairs that tell its notices from those of related licenses: other
# versions, the lesser and the Affero GPL, or terms with a further condition.
DECISIVE = {
    "gpl-3.0": ("gnu general", "version 3"),
    "gpl-2.0": ("gnu general", "version 2"),
    "lgpl": ("gnu lesser",),
    "agpl": ("gnu affero",),
    "cc-by-4.0": ("attribution 4",),
    "cc-by-nc-4.0": ("by nc", "nc 4", "attribution noncommercial", "noncommercial 4"),
    "cc-by-sa-4.0": ("by sa", "sa 4", "attribution sharealike"),
    "mit": ("this software",),
    "bsl-1.0": ("or organization",),
}
# The mark that closes every text; its hit carries the number of words.
END = "\n"


def templates(spark: SparkSession) -> DataFrame:
    """One row per word pair of each template: template, label, exact, pairs, decisive, at, first, second.

    ``decisive`` has a bit for each pair that the template cannot do without.
    """
    rows = [(END, None, True, 1, 0, 0, END, END)]
    for exact, texts in ((True, PHRASES), (False, NOTICES)):
        for text, label in texts.items():
            words = text.split()
            pairs = list(zip(words, words[1:]))
            decisive = sum(1 << i for i, pair in enumerate(pairs) if " ".join(pair) in DECISIVE.get(label, ()))
            rows += [(text, label, exact, len(pairs), decisive, i, *pair) for i, pair in enumerate(pairs)]
    fields = "template string, label string, exact boolean, pairs int, decisive int, at int, first string, second string"
    return spark.createDataFrame(rows, fields)


def license_scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_share: float = 0.75) -> DataFrame:
    """One row per document with its license phrases.

    Columns: doc_id, n_words, n_base (places of the exact phrases), first_word
    and last_word (their smallest and largest start, from 0; null without
    one), base_labels and labels (distinct, sorted, comma-joined; labels adds
    those of the longer notices), score (1 for an exact phrase, else the best
    share of a notice's word pairs, 0 without any).

    Every pair of neighbouring words is hashed and joined to the templates'
    pairs. Each hit votes for its diagonal, the text position less the
    template position. An exact phrase needs all its pairs on one diagonal. A
    notice may drift: diagonals at most two apart within the length of the
    notice are merged, and the merged span must hold ``least_share`` of the
    notice's distinct pairs, with all that tell it from related licenses. Null
    texts count as empty. Repeated rows and null ids each give their own row;
    other columns are ignored.
    """
    spark = docs.sparkSession
    known = templates(spark).withColumn("pair", F.xxhash64("first", "second"))
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BETWEEN_WORDS)
    # Text that starts or ends between words gives an empty first or last part.
    words = F.array_remove(words, "")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), words.alias("words"))
    closed = rows.select("row", "doc_id", F.concat("words", F.array(F.lit(END), F.lit(END))).alias("words"))
    paired = closed.select(
        "row", "doc_id", F.posexplode(F.arrays_zip("words", F.slice("words", 2, 2**31 - 1).alias("next"))).alias("position", "two")
    ).select("row", "doc_id", "position", F.col("two.words").alias("word"), F.col("two.next").alias("next"))
    # The template table has a fixed number of rows, so it can be sent to every task.
    hits = paired.withColumn("pair", F.xxhash64("word", "next")).join(F.broadcast(known), "pair")
    hits = hits.where((F.col("word") == F.col("first")) & (F.col("next") == F.col("second")))

    diagonals = hits.groupBy("row", "doc_id", "template", "label", "exact", "pairs", "decisive", (F.col("position") - F.col("at")).alias("start")).agg(
        F.count(F.lit(1)).alias("votes"),
        F.expr("bit_or(shiftleft(1L, at))").alias("seen"),
    )
    near = "partition by row, template order by start range between {} and {}"
    merged = diagonals.withColumn("around", F.expr(f"bit_or(seen) over ({near.format('2 preceding', '2 following')})"))
    share = F.bit_count("around") / F.col("pairs")
    is_end = F.col("template") == END
    base = F.col("exact") & ~is_end & (F.col("votes") == F.col("pairs"))
    told_apart = F.col("around").bitwiseAND(F.col("decisive")) == F.col("decisive")
    notice = ~F.col("exact") & (share >= least_share) & told_apart
    labels = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    return merged.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.max(F.when(is_end, F.col("start"))).cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(base | notice).alias("labels"),
        F.coalesce(F.max(F.when(base, 1.0).when(notice, share)), F.lit(0.0)).alias("score"),
    ).drop("row")
