"""Fill-in-the-middle texts against a plain version that cuts with a pattern."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from wicketlake.llm import fill_middle

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = UNITS.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    spm = h[3] % 100 < 80
    made = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, "spm" if spm else "psm", len(prefix), len(middle), made


def test_wavelet_matrix_counts_symbols():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix = fill_middle.WaveletMatrix(symbols, 3)
    at = np.array([0, 1, 63, 64, 65, 500, 999, 1000])
    for symbol in range(8):
        assert matrix.rank(symbol, at).tolist() == [int((symbols[:i] == symbol).sum()) for i in at]


def test_outputs_match_a_plain_version(spark):
    draw = random.Random(3)
    prose = lambda n: "".join(draw.choice(["a", "é", "語 ", "<P", "< ", "\n", " \t", "😀", "\xa0", "word "]) for _ in range(n))
    texts = [prose(draw.randint(0, 60)) for _ in range(400)] + [None, "", " ", " \n ", "x", " x", "x ", "has <M> inside", prose(300_000), "z" * 50_000]
    rows = [(i, t, 0, "c", "f") for i, t in enumerate(texts)] + [(None, "no id here", 0, "c", "f"), (3, texts[3], 0, "c", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, cut string, form string").repartition(4)
    made = fill_middle.fill_in_middle(docs).withColumn("back", fill_middle.restored(F.col("output"), F.col("form")))
    found = sorted((tuple(r) for r in made.collect()), key=str)
    assert found == sorted(((i, *plainly(i, t), t or "") for i, t, *_ in rows), key=str)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
