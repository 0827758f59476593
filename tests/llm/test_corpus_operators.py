"""The corpus operators against brute-force versions, round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
import zlib
from pyspark.sql import functions as F

import corpus_pipeline
from wicketlake.llm import bpe, exact_dedup, language, language_model, licenses, mixing, queries, simhash, substring_dedup, topk
from wicketlake.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, block string, word string"
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Made-up texts: passages shared by many, copies, odd white space, nulls, empty and long ones."""
    draw = random.Random(5)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "re", "tu") for b in ("n", "s", "ra", "é", "t's", "X")]
    prose = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    passage = prose(45)
    out = [prose(draw.randint(1, 60)) for _ in range(60)]
    out += [f"{prose(9)} {passage} {prose(7)}" for _ in range(25)] + [passage[5:], passage + " " + passage]
    out += [out[3], out[3], out[3].replace(" ", "\n\t"), out[7] + " ", None, "", " \n", "...", " x\x1cy\x85", "同じ 文 字"]
    out += ["This is under the MIT License, or Apache  license; CC-BY", "mit license mit license", "Licensed under the new Apache License, Version 2.0."]
    out += [prose(30_000), "word " * 300, "it's we'll 'S don't'd  'tis\n\n x", "a" * 3000]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else "en", [None, "a", "b", "c", "a"][i % 5], 0, "k", "b", "w") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def table(df):
    rows = df.collect()
    return {r["doc_id"]: r for r in rows} if len({r["doc_id"] for r in rows}) == len(rows) else pytest.fail("repeated ids")


def test_exact_groups(docs, texts):
    groups = defaultdict(list)
    squeeze = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    for i, t in texts:
        groups[squeeze(t)].append((-len(t or ""), i))
    found = table(exact_dedup.exact_groups(docs))
    for i, t in texts:
        group = groups[squeeze(t)]
        digest = hashlib.sha256(squeeze(t).encode()).hexdigest()
        assert tuple(found[i]) == (i, min(group)[1], len(group), min(group)[1] == i, digest)


def test_index_directory_splits_full_buckets(docs):
    places = exact_dedup.directory(docs, capacity=10)
    buckets = exact_dedup.build_index(docs, places).groupBy("bucket").count().collect()
    assert places.count() == 4096 and len(buckets) > 8 and max(r["count"] for r in buckets) <= 10


def test_nearest_vectors(spark):
    draw = random.Random(3)
    rows = [(i, [draw.choice([-0.5, 0.25, draw.random()]) for _ in range(20)]) for i in range(450)]
    rows += [(500, None), (501, [None] * 20), (502, [math.nan] * 20), (600, rows[0][1]), (601, rows[0][1])]
    found = topk.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    as_float = {r["vec_id"]: r["embedding"] for r in spark.createDataFrame(rows, "vec_id long, embedding array<float>").collect()}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in as_float.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_scores_of_large_vectors_are_exact(spark):
    """Doubles hold whole numbers up to 2**53 only; these scores are larger, and some differ by less than they can tell."""
    draw = random.Random(5)
    rows = [(i, [draw.uniform(1e5, 2e5) for _ in range(20)]) for i in range(120)]
    rows += [(200 + i, [*rows[7][1][:-1], rows[7][1][-1] + i / 1024]) for i in range(30)]
    found = topk.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    assert min(s for *_, s in expected) > 2**53 and {tuple(r) for r in found} == expected


def test_repeated_and_few_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS_PER_BLOCK", 3)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 1)
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (100, [3.0, 0.0]), (100, [2.0, 9.0]), (7, [1.0, 1.0]), (8, [1.0]), (9, []), (None, [1.0, 1.0])]
    found = topk.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    scale = 1024 * 1024
    assert sorted(map(tuple, found.collect())) == [(0, 1, 7, 3 * scale), (0, 2, 100, 3 * scale), (100, 1, 0, 3 * scale), (100, 2, 7, 3 * scale)]


def test_repeated_passages(docs, texts):
    seen, found = set(), table(substring_dedup.repeat_digest(docs))
    for i, t in texts:
        own, gone = words(t), set()
        for at in range(len(own) - 19):
            window = tuple(own[at : at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        kept = " ".join(w for n, w in enumerate(own) if n not in gone)
        assert tuple(found[i]) == (i, len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest()), i


def test_factors_are_copies_of_earlier_text(docs, texts):
    own = {i: words(t) for i, t in texts}
    found = table(substring_dedup.without_repeats(docs))
    assert sum(len(r["factors"]) for r in found.values()) > 30
    for i, row in found.items():
        end = 0
        for f in row["factors"]:
            length = f["end"] - f["start"]
            assert length > 0 and f["start"] >= end and (f["source"], f["source_start"]) < (i, f["start"])
            assert own[i][f["start"] : f["end"]] == own[f["source"]][f["source_start"] : f["source_start"] + length]
            end = f["end"]
    # One repeated word is one copy of itself.
    line = next(i for i, t in texts if t == "word " * 300)
    assert [tuple(f) for f in found[line]["factors"]] == [(1, 300, line, 0)]


def test_a_passage_across_the_end_of_a_factor_is_found():
    """Windows 0 to 5 stand in one text, and 6 to 8 in another; the second passage begins inside the first factor."""
    found = np.array([(9, 6, 3, 2, 40), (9, 3, 3, 1, 13), (9, 0, 3, 1, 10), (9, 50, 1, 4, 0)], substring_dedup.COPY)
    assert substring_dedup.factors(found) == [(0, 25, 1, 10), (25, 28, 2, 59), (50, 70, 4, 0)]


def test_repeated_passages_of_rows_without_a_name_of_their_own(spark):
    """Ids that are missing or repeated: a passage goes from all rows but the first that holds it."""
    draw = random.Random(9)
    prose = lambda n: " ".join(str(draw.randrange(10**6)) for _ in range(n))
    passage, alone = prose(30), prose(60)
    rows = [(4, f"{prose(5)} {passage}"), (4, prose(500)), (4, f"{passage} {prose(9)}"), (None, alone), (None, f"{passage} {prose(40)}"), (None, alone), (1, prose(25))]
    found = substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = sorted(((r["doc_id"], r["n_words"], r["n_removed"]) for r in found), key=str)
    first = {(4, 35, 0), (4, 39, 0)} & set(removed)
    assert len(first) == 1 and len(removed) == 7
    assert set(removed) - first == {(1, 25, 0), (4, 500, 0), (None, 60, 0), (None, 70, 30)} | ({(4, 35, 30), (4, 39, 30)} - {(*f[:2], 30) for f in first})


def test_windows_that_share_half_a_hash_differ():
    hashes = np.array([7 << 32 | 1, 7 << 32 | 2, 7 << 32 | 1], np.uint64)
    assert substring_dedup.earlier(np.array([1, 2, 3]), np.zeros(3, int), hashes).tolist() == [0, 1, 0]


def test_packed_windows_keep_whole_hashes():
    own = [str(n).encode() for n in range(40)]
    digests = b"".join(xxhash.xxh64_digest(w, 7) for w in own)
    sent = b"".join(hashes for _, _, hashes, _ in substring_dedup._packed([1], [40], [digests], 1, np.zeros(0, np.uint64)))
    assert sorted(np.frombuffer(sent, "<u8")) == sorted(substring_dedup.window_hashes(np.frombuffer(digests, "<u8"))[0])


def test_windows_of_a_crowded_anchor_are_spread():
    draw, stream = random.Random(2), [b"w%d" % n for n in range(5000)]
    runs = np.array([xxhash.xxh64_intdigest(w, 7) for w in stream], np.uint64).byteswap()
    for step in (1, 2, 4):
        runs = substring_dedup._joined(runs[:-step], runs[step:])
    phrase = stream[runs.argmin() :][:8]  # its small hash makes it the anchor of every window around it
    bodies = [[b"%d" % draw.randrange(10**9) for _ in range(12)] + phrase + [b"%d" % draw.randrange(10**9) for _ in range(12)] for _ in range(2000)]
    bodies += bodies[:50]
    digests = [b"".join(xxhash.xxh64_digest(w, 7) for w in body) for body in bodies]
    anchors, counts = np.unique(substring_dedup._windows([32] * len(bodies), digests)[1], return_counts=True)

    def sent(crowded):
        windows, known = Counter(), set()
        for block, _, hashes, copies in substring_dedup._packed(list(range(len(bodies))), [32] * len(bodies), digests, 20, crowded):
            windows[block] += len(hashes) // 8
            for doc, start, length, source, at in np.frombuffer(copies, substring_dedup.COPY).tolist():
                known |= {(doc, start + n, source, at + n) for n in range(length)}
        return max(windows.values()) / sum(windows.values()), sum(windows.values()), known

    together, spread = sent(np.zeros(0, np.uint64)), sent(anchors[counts > 1000])
    assert spread[0] < 0.08 < together[0] and spread[1:] == together[1:]
    assert spread[2] == {(doc, start, doc - 2000, start) for doc in range(2000, 2050) for start in range(13)}


def test_spread_windows_find_the_same_repeats(docs):
    several = docs.unionAll(docs.selectExpr("doc_id + 1000", "repeat(text || ' ', 20)", *docs.columns[2:]))
    runs = lambda crowd: {(r["doc"], r["start"] + n) for r in substring_dedup.repeated_windows(several, "doc_id", "text", crowd).collect() for n in range(r["length"])}
    found = runs(10**9)
    assert len(found) > 100_000 and runs(2) == found


def test_source_mix(docs, texts):
    rows = table(mixing.mix(docs))
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    sizes, taken, targets = Counter(), Counter(), {}
    for i, t in texts:
        assert rows[i]["size"] == len(words(t)) and 0 <= rows[i]["taken"] <= 2 * rows[i]["size"]
        sizes[source[i]] += rows[i]["size"]
        taken[source[i]] += rows[i]["taken"]
        targets[source[i]] = rows[i]["target"]
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    full, left = set(), 1.5 * sum(sizes.values())
    while True:
        level = (left - sum(2 * sizes[s] for s in full)) / max(1, sum(w for s, w in weights.items() if s not in full))
        more = {s for s, w in weights.items() if s not in full and level * w > 2 * sizes[s]}
        if not more:
            break
        full |= more
    for s, w in weights.items():
        assert targets[s] == pytest.approx(2 * sizes[s] if s in full else level * w)
        assert abs(taken[s] - targets[s]) <= 1
    assert rows == table(mixing.mix(docs))


def test_training_order_repeats_documents(docs):
    ordered = mixing.training_order(docs)
    counts = Counter(r["doc_id"] for r in ordered.collect())
    assert ordered.columns == docs.columns and max(counts.values()) == 2


def test_mix_reports_the_words_in_training_order(docs, texts):
    rows, placed = mixing.mix(docs).collect(), Counter()
    bodies = dict(texts)
    for r in mixing.training_order(docs).collect():
        placed[r["doc_id"]] += len(words(r["text"]))
        assert bodies[r["doc_id"]].startswith(r["text"])
    assert {r["doc_id"]: r["taken"] for r in rows if r["taken"]} == placed
    firsts = [r["positions"][0] if r["positions"] else 2 for r in rows]
    assert firsts == sorted(firsts) and firsts[0] < 0.1 and all(0 <= p < 1 for r in rows for p in r["positions"])


@pytest.mark.parametrize("texts", [["a b", "c"], [None, " \n"]])
def test_sources_without_words(spark, texts):
    """The source "idle" has only null and blank texts; in the second case no source has a word."""
    rows = [(n, t, "busy") for n, t in enumerate(texts * 3)] + [(10, None, "idle"), (11, " ", "idle"), (12, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = table(mixing.mix(docs))
    assert found.keys() == {i for i, *_ in rows}
    assert all(found[i]["target"] == found[i]["taken"] == 0 for i in (10, 11, 12))
    kept = Counter(r["doc_id"] for r in mixing.training_order(docs).collect())
    assert kept.keys() == {i for i, r in found.items() if r["taken"]}


def test_training_order_keeps_columns_of_any_name(spark):
    names = ["spot_id", "training_position", "text_hash", "position", "size", "words", "again", "row", "target"]
    rows = [(n, "one two three " * n, "web", *names) for n in range(6)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(f'{n} string' for n in names)}")
    ordered = mixing.training_order(docs)
    assert ordered.columns == docs.columns
    assert {tuple(r)[3:] for r in ordered.collect()} == {tuple(names)}


def test_classes_of_all_code_points():
    """The letters, numbers and white space that the tokenizer library's patterns match."""
    characters = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    found = bpe.code_point_classes()
    for kind, pattern in ((bpe.LETTER, r"\p{L}"), (bpe.NUMBER, r"\p{N}"), (bpe.SPACE, r"\s")):
        coder = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        matched = coder.decode_bytes(coder.encode_ordinary(characters)).decode()
        assert np.flatnonzero(found == kind).tolist() == [ord(c) for c in matched]


def test_tokens_match_the_reference_encoder(spark, docs, texts):
    ranks = bpe.read_ranks()
    coder = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    rows = table(bpe.decode(bpe.encode(docs, ranks), ranks))
    for i, t in texts:
        assert list(rows[i]["ids"]) == coder.encode_ordinary(t or "")
        assert bytes(rows[i]["decoded"]).decode() == (t or "")
        assert rows[i]["offsets"][-1] == len(t or "")


def test_pieces_of_odd_characters():
    ranks = bpe.read_ranks()
    coder = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    odd = ["".join(draw.choice("a é'strevl1٣ \n\t 　.,!\x1c​") for _ in range(40)) for _ in range(400)]
    for text, (ids, _) in zip(odd, bpe.encode_texts(odd, bpe.Pieces(ranks))):
        assert list(ids) == coder.encode_ordinary(text)


def test_near_groups(docs, texts):
    prints = {}
    for i, t in texts:
        own = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        own = words(own)
        shingles = [" ".join(own[a : a + 3]) for a in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    found = table(simhash.near_groups(docs))
    for i in prints:
        reached, todo = {i}, [i]
        while todo:
            at = todo.pop()
            new = {j for j in prints if j not in reached and (prints[at] ^ prints[j]).bit_count() <= 2}
            reached |= new
            todo += new
        assert tuple(found[i]) == (i, f"{prints[i]:016x}", min(reached))


def test_links_of_long_postings(spark):
    """A dense group around one value, with more members than a posting is paired off for."""
    draw = random.Random(2)
    values = {0x1234567800000000 ^ sum(1 << b for b in draw.sample(range(16), draw.randint(0, 6))) for _ in range(150)} | {5, 7, 1 << 62}
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r["node"]: r["component"] for r in components(links).collect()}
    for v in values:
        reached, todo = {v}, [v]
        while todo:
            at = todo.pop()
            new = {j for j in values if j not in reached and (at ^ j).bit_count() <= 2}
            reached |= new
            todo += new
        assert found.get(v, v) == min(reached)


def test_components_of_a_long_chain(spark):
    links = [(i + 1, i) for i in range(200)] + [(500, 501), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_license_phrases(docs, texts):
    found = table(licenses.license_scan(docs))
    for i, t in texts:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        places = [(n, label) for phrase, label in licenses.PHRASES.items() for n in range(len(own)) if own[n : n + len(phrase.split())] == phrase.split()]
        row, starts = found[i], [n for n, _ in places]
        assert (row["n_words"], row["n_base"]) == (len(own), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1
    assert any("apache-2.0" in r["labels"] for r in found.values())


def test_notices_of_related_licenses(spark):
    # Made-up license lines: each notice as it stands, then near variants and relatives of them.
    expected = {text: label for text, label in licenses.NOTICES.items()} | {
        "Licensed under the GNU General Public License (GPL), version 3.": "gpl-3.0",
        "Licensed under the GNU General Public License, either version 2 of it or later": "gpl-2.0",
        "Licensed under the GNU General Public License.": None,
        "Licensed under the GNU Lesser General Public License, version 3.": None,
        "Licensed under CC BY-NC-SA 4.0": None,
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": None,
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.": "gpl-2.0",
        "It is free software: you can redistribute it under the terms of your choice.": None,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": None,
    }
    found = table(licenses.license_scan(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")))
    for i, (text, label) in enumerate(expected.items()):
        more = set(found[i]["labels"].split(",")) - set(found[i]["base_labels"].split(","))
        assert more - {""} == {label} - {None, *found[i]["base_labels"].split(",")}, text


def test_text_likelihood(docs, texts):
    from wicketlake.llm.shared import id_remainder

    found = table(language_model.score_texts(docs, id_remainder("doc_id", 7) != 2))
    tokens = {i: [*words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t in texts}
    counts = Counter(w for i, own in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in own)
        row = found[i]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_tables_agree_with_seating_one_by_one():
    random = np.random.default_rng(0)
    for customers, pull in ((2, 0.3), (40, 0.8), (5000, 0.02), (5000, 3.0)):
        singly = []
        for _ in range(300):
            tables = 1
            for seated in range(1, customers):
                tables += random.random() < pull / (seated - language_model.DISCOUNT * tables + pull)
            singly.append(tables)
        grouped = language_model.seated(np.full(20_000, customers), np.full(20_000, pull), random)
        assert grouped.mean() == pytest.approx(np.mean(singly), rel=0.08)


def test_word_model_against_a_plain_version(spark, docs, texts):
    rows = docs.selectExpr("0 as block", "doc_id", "doc_id % 7 <> 2 as learn", "cast(text as binary) as text")
    model = language_model.fit(rows)
    alone = {bytes(r["word"]): r["model"] for r in model.words.collect()}
    known = {bytes(r["word"]) for r in model.words.where("c > 0").collect()}
    # All words learned take less than everything; a word for each spelling never seen shares the rest.
    assert 0.5 < sum(10 ** alone[w] for w in known) < 1
    classes, gain = model.following.classes, model.following.gain
    share = np.array([10 ** alone[w] for w in classes])
    share = np.r_[share, 1 - share.sum()]
    assert len(classes) == len(gain) - 1 and (10.0**gain @ share) == pytest.approx(np.ones(len(gain)), rel=1e-4)
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    found = table(language_model.score_texts(docs, F.expr("doc_id % 7 <> 2")))
    for i, t in texts:
        score, before = 0.0, b""
        for word in [*(w.encode() for w in words(lower(t))), b""]:
            score += alone[word] + float(gain[classes.get(before, -1), classes.get(word, -1)])
            before = word
        assert found[i]["score"] == pytest.approx(score, rel=1e-6)


def test_pairs_of_uncommon_words_are_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 3)
    monkeypatch.setattr(language_model, "BYTES_PER_BLOCK", 150)
    draw = random.Random(8)
    kinds = [f"w{n}" for n in range(60)]
    texts = [(n, " ".join(draw.choices(kinds, [1 / (k + 1) for k in range(60)], k=draw.randrange(40)))) for n in range(120)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    fit, models = language_model.fit, []
    monkeypatch.setattr(language_model, "fit", lambda rows: models.append(fit(rows)) or models[0])
    found = table(language_model.score_texts(docs, F.col("doc_id") < 90))
    model = models[0]
    alone = {r["word"].decode(): r["model"] for r in model.words.collect()}
    classes, gain = {w.decode(): n for w, n in model.following.classes.items()}, model.following.gain
    assert len(classes) == 4
    tokens = {i: ["", *t.split(), ""] for i, t in texts}
    outside = lambda pair: not classes.keys() >= set(pair)
    pairs = Counter(p for i, own in tokens.items() if i < 90 for p in zip(own, own[1:]) if outside(p))
    after = {u: [c for (first, _), c in pairs.items() if first == u] for u in alone}
    rare = 1 - sum(10 ** alone[w] for w in classes)

    def chance(u, v):
        parent = 10 ** (alone[v] + float(gain[classes.get(u, -1), classes.get(v, -1)]))
        if not outside((u, v)):
            return parent
        lead = rare * 10 ** float(gain[classes[u], -1]) if u in classes else 1
        own = max(pairs[u, v] - language_model.DISCOUNT, 0) * lead
        return (own + (language_model.STRENGTH + language_model.DISCOUNT * len(after[u])) * parent) / (sum(after[u]) + language_model.STRENGTH)

    for i, own in tokens.items():
        assert found[i]["score"] == pytest.approx(sum(math.log10(chance(*p)) for p in zip(own, own[1:])), rel=1e-5)


def test_sampling_word_pairs_holds_only_pairs_that_occur():
    random, size = np.random.default_rng(4), 2049
    counts = np.zeros((size, size), np.int64)
    counts[random.integers(0, size, 100_000), random.integers(0, size, 100_000)] = random.integers(1, 50, 100_000)
    base = random.dirichlet(np.ones(size))
    tracemalloc.start()
    gain = language_model.sample_following(counts, base)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert 10.0**gain @ base == pytest.approx(np.ones(size), rel=1e-3)
    # The result takes 17 MB; a number for every pair of words would take 34 MB more.
    assert peak < 2 * gain.nbytes


def test_words_are_counted_by_block(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "BYTES_AT_ONCE", 5000)
    odd = [*texts, (900, "\x1f A\x0bb\x0c\u2003c\u00a0É  "), (901, "\t\r\n")]
    rows = spark.createDataFrame([(i % 5, i % 7 != 2, (t or "").encode()) for i, t in odd], "block int, learn boolean, text binary")
    counts, blocks = Counter(), defaultdict(set)
    for i, t in odd:
        own = [*(t or "").encode().lower().split(), b""]
        counts.update(own if i % 7 != 2 else [])
        for word in own:
            blocks[word].add(i % 5)
    found = {bytes(r["word"]): (r["c"], sorted(r["blocks"])) for r in language_model.count_words(rows.repartition(3)).collect()}
    assert found == {word: (counts[word], sorted(own)) for word, own in blocks.items()}


def test_word_order_and_length_of_unseen_words_matter(spark):
    draw = random.Random(6)
    sentence = lambda: " ".join(f"{a} {b}" for a, b in (draw.choice([("red", "fox"), ("blue", "sky"), ("old", "man"), ("big", "dog")]) for _ in range(30)))
    learned = [(n, sentence()) for n in range(40)]
    text = sentence()
    mixed = text.split()
    draw.shuffle(mixed)
    asked = [(100, text), (101, " ".join(mixed)), (102, "q" * 40), (103, "q" * 400), (104, "q" * 4000)]
    found = table(language_model.score_texts(spark.createDataFrame(learned + asked, "doc_id long, text string"), F.col("doc_id") < 100))
    scores = [found[i]["score"] for i in range(100, 105)]
    assert scores[1] < scores[0] - 5 and scores[4] < 5 * scores[3] < 25 * scores[2] < 0
    assert scores[0] > found[100]["base_score"]


def test_language_is_learned_beyond_a_long_header(spark):
    # Made-up texts in two made-up languages; all open with the same long header.
    draw = random.Random(4)
    prose = lambda letters, n: " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(n))
    header = prose("0123456789", 800)
    rows = [(header + prose(letters, 3000), letters) for letters in ("abcde", "vwxyz") for _ in range(20)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), F.lit(True))
    bodies = [(prose(letters, 50), letters) for letters in ("abcde", "vwxyz") for _ in range(5)]
    found = language.identify(spark.createDataFrame(bodies, "text string, lang string"), model).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found)


def test_learned_queries_on_held_out_rows(spark, sf001):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = [r for r in queries.document_language(spark, sf001).collect() if r["held_out"] and truth[r["doc_id"]]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in rows) >= 0.95 * len(rows)
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).collect()}
    rows = [r for r in queries.document_quality(spark, sf001).collect() if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert sum(r["predicted"] == labels[r["doc_id"]] for r in rows) >= 0.9 * len(rows)


def test_every_query_on_odd_and_empty_tables(spark, odd, tmp_path):
    jobs = [queries.exact_duplicates, queries.nearest_vectors, queries.repeated_passages, queries.source_mix, queries.token_round_trip, queries.near_duplicates, queries.text_likelihood, queries.license_phrases]
    documents = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for name in ("documents", "embeddings", "labels"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in [*jobs, queries.document_language, queries.document_quality]:
        count = job(spark, odd).count()
        assert job is queries.nearest_vectors or count == documents.count(), job.__name__
    for job in [*jobs, queries.document_language, queries.document_quality, corpus_pipeline.run]:
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
