"""Each document operation against a plain version, on small rows with odd cases."""

from __future__ import annotations

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from profileflow.llm import (exact_copies, licenses, mixing, packing, private_data, quality, simhash, sketches,
                             token_files, toxicity)
from profileflow.llm.tokens import default_tokenizer
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, kept string"
LONG = " ".join(f"word{i % 977} and" for i in range(6000))
# Invented texts; the identifiers in them are made up for the test.
TEXTS = [
    None, "", " ", "one", "One two", "a  b\n\nc ", "same text here again", "same text here again", "same text here again",
    "write to ann@mail.example.com or 10.0.0.300, 10.0.0.1 now", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
    "call +1 (136) 555-7479. _x@a.bc_d@e.fg", "été 日本 ann@x.yz", "Licensed under CC BY-NC 4.0. All rights reserved.",
    "the GNU General Public License, version 3", "cc by cc by", LONG, LONG + " end", "tab\tand\x0bmore",
]


@pytest.fixture(scope="module")
def rows():
    return [(i * 7 - 3, text) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(
        [(d, t, "en" if d % 2 else None, [None, "b", "a"][d % 3], len(t or ""), "own", "own") for d, t in rows], SCHEMA)


def test_copies(docs, rows):
    for size in (1 << 20, 1):
        assert {tuple(r) for r in exact_copies.find_copies(docs, size).collect()} == plain.copies(rows)
    once = exact_copies.keep_one_copy(docs, 1)
    assert once.columns == docs.columns
    assert {r.doc_id for r in once.collect()} == {keep for _, keep, *_ in plain.copies(rows)}


def test_repeated_rows_keep_one(docs):
    assert exact_copies.find_copies(docs.union(docs)).where("kept").count() == len({t or "" for t in TEXTS})


def test_near_copies(docs, rows):
    found = {(r.doc_id, f"{r.fingerprint % (1 << 64):016x}", r.component_id)
             for r in simhash.near_components(docs).collect()}
    assert found == plain.components(rows)


def test_near_groups_match_all_pairs():
    import numpy as np

    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 63, 40, np.uint64)
    near = codes[rng.integers(0, 40, 2000)] ^ (np.uint64(1) << rng.integers(0, 64, 2000).astype(np.uint64))
    codes = np.unique(np.concatenate([codes, near, near ^ (np.uint64(1) << np.uint64(5))]))
    groups = simhash.Groups(len(codes))
    for i in range(len(codes)):
        other = np.flatnonzero(np.bitwise_count(codes ^ codes[i]) <= 3)
        groups.join(np.full(len(other), i), other)
    found = simhash.near_groups(codes, 3)
    assert len(set(zip(found, groups.of))) == len(set(found)) == len(set(groups.of))


def test_mix_takes_whole_documents_near_the_targets(docs, rows):
    taken = mixing.words_taken(docs, 4).join(docs.select("doc_id", "source", "text"), "doc_id").collect()
    sizes = {d: len((t or "").translate(dict.fromkeys(map(ord, plain.SPACE), " ")).split(" ")) -
             (t or " ").translate(dict.fromkeys(map(ord, plain.SPACE), " ")).split(" ").count("") for d, t in rows if t}
    assert all(r.size == sizes.get(r.doc_id, 0) and r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in taken)
    for source in {r.source for r in taken}:
        own = [r for r in taken if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 0.5
    mixed = mixing.mix(docs, 4)
    assert mixed.columns == docs.columns
    texts = dict(rows)
    drawn = [(r.doc_id, r.shard) for r in mixed.withColumn("shard", F.spark_partition_id()).collect()
             if r.text == texts[r.doc_id]]
    assert sorted(drawn) == sorted((r.doc_id, s) for r in taken for s in r.shards)


def test_private_data(docs, rows):
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.base]
             for r in private_data.find_private_data(docs).collect()}
    assert found == {d: plain.private_data(t) for d, t in rows}


def test_contexts_reveal_other_forms(spark):
    # Invented numbers: local ones become personal data as they stand where full ones do.
    texts = [f"please ring me: +1 (136) 555-74{i:02}" for i in range(20)] + ["please ring me: 555 0123", "in 5550 1234"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.spans] for r in private_data.find_private_data(docs).collect()}
    assert found[20] == ["phone"] and found[21] == []


def test_contexts_reveal_each_kind(spark):
    # Invented identifiers: twenty of a known form for each context, then one of another form.
    far = "x" * 90
    known = [text for i in range(20) for text in (
        f"please write to: ann{i}@mail.example.com", f"the server at: 10.0.0.{i}", f"now ring me: +1 (136) 555-74{i:02}",
        f"{far} mobile: +1 (136) 555-75{i:02}")]
    known += [f"charge my card: {card}" for card in (
        4111111111111111, 5555555555554444, 4012888888881881, 378282246310005, 6011111111111117, 5105105105105100)]
    other = {"please write to: ann at mail dot example dot com": "email:17:48", "the server at: 10[.]0[.]0[.]77": "ip:15:30",
             "now ring me: (136) 555-7479": "phone:13:27", f"and {far} mobile: (136) 555-7479": "phone:103:117",
             "charge my card: 4111/1111/1111/1112": "card:16:35", "please write to: ann@localhost.": "email:17:30",
             "please write to: 5550 1234": "", "we met at noon.": ""}
    docs = spark.createDataFrame(list(enumerate([*other, *known])), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in private_data.find_private_data(docs).select(
        "doc_id", private_data.as_text("spans").alias("spans")).collect()}
    assert {text: found[i] for i, text in enumerate(other)} == other


def test_fingerprints(docs, rows):
    edited = plain.edited(rows)
    found = {r.doc_id: r for r in sketches.edited_fingerprints(docs).collect()}
    assert {d: r.edited_sha256 for d, r in found.items()} == {
        d: hashlib.sha256(t.encode()).hexdigest() for d, t in edited.items()}
    assert len({r.fingerprint for d, r in found.items() if 6 <= (d + 3) // 7 <= 8}) == 1
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found.values())


def test_licenses(docs, rows):
    found = licenses.scan_licenses(docs).collect()
    assert {tuple(r)[:6] for r in found} == {(d, *plain.phrases(t)) for d, t in rows}
    assert {r.labels for r in found} >= {"cc-by,cc-by-nc-4.0,reserved"}


def license_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    return {text: labels[i] for i, text in enumerate(texts)}


def test_license_lines(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
        "Released under the MIT License.": "mit",
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "All rights reserved.": "reserved",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "Terms: BSD License": "bsd",
        "Mozilla Public License 2.0": "mpl-2.0",
        "See CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
        "See CC BY 4.0": "cc-by,cc-by-4.0",
        "GNU GPL v2": "gpl-2.0",
    }
    assert license_labels(spark, notices) == notices


def test_deciding_words_of_licenses(spark):
    notices = {
        "licensed under CC BY-ND 4.0": "cc-by",
        "licensed under the GNU Lesser General Public License version 3": "gpl",
        "licensed under the GNU Affero General Public License, version 3": "gpl",
        "licensed under the GNU General Public License version 1": "gpl",
        "licensed under the Apache License, Version 2.1": "",
        "This Source Code Form is subject to the terms of the Eclipse Public License": "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "",
        "Redistribution and use in source and binary forms, with or without modification, are not permitted": "",
        # Small changes elsewhere keep the label.
        "2024: licensed under Apache License, Version 2.0": "apache-2.0",
        "licensed under the terms of the GNU General Public License, version 3": "gpl,gpl-3.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the software": "mit",
        "MIT License, MIT License": "mit",
        "CC BY, CC BY 4.0": "cc-by,cc-by-4.0",
    }
    assert license_labels(spark, notices) == notices


def test_packing_and_token_files(spark, docs, rows, tmp_path):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces: dict = {}
    for r in packing.pack(docs).orderBy("doc_id", "start").collect():
        assert r.length & (r.length - 1) == 0 and r.length <= 1024
        pieces[r.doc_id] = pieces.get(r.doc_id, b"") + r.ids
    assert pieces == {d: plain.token_ids(tokenizer, t, 0).tobytes() for d, t in rows}
    packing.pack(docs.repartition(3)).write.parquet(str(tmp_path / "sequences"))
    for file in (tmp_path / "sequences").glob("*.parquet"):
        lengths = pq.read_table(file)["length"].to_pylist()
        assert lengths == sorted(lengths)
    token_files.write_token_files(docs, str(tmp_path / "tokens"))
    read = token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()
    assert {r.doc_id: bytes(r.ids) for r in read} == {d: plain.token_ids(tokenizer, t, 2).tobytes() for d, t in rows}


def test_classifiers_on_held_out_texts(spark):
    # Invented texts: symbols mark poor ones, a made-up insult with misspellings marks toxic ones.
    rows = [(i, ("calm words of a day " * 9 + ("&&& *** " * 9 if i % 4 == 0 else "") + (
        ["grumblefoot", "grumblefoof"][i % 2] if i % 3 == 0 else "kind")), "en", f"s{i % 5}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 <> 0) quality", "int(doc_id % 3 = 0) toxic")
    kept = {r.doc_id for r in quality.keep_good(docs, labels.where("doc_id < 300")).collect()}
    assert kept == {i for i in range(400) if i % 4}
    judged = toxicity.toxicity(docs, labels).where("held_out").collect()
    assert sum(r.predicted == int(r.doc_id % 3 == 0) for r in judged) > 0.95 * len(judged)


def test_repeated_and_missing_ids(spark):
    # Invented texts under ids that repeat or are missing: each row is judged by its own text.
    long = "some rather long story about a boat on a lake with many quiet words in it"
    ring = [(i, f"please ring me: +1 (136) 555-74{i:02}") for i in range(10, 30)]
    rows = [(1, long), (5, long), (5, "cc by and nothing else of note"), (None, long), (None, "all rights reserved"),
            (7, "please ring me: 555 0123"), (7, "a calm day"), *ring]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("dropped", F.lit(1))
    kept = simhash.keep_one_near_copy(docs.where("doc_id is null or doc_id < 7"))
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {rows[0], rows[2], rows[4]}
    found = [(r.doc_id, r.n_words, r.n_base) for r in licenses.scan_licenses(docs).where("n_base > 0").collect()]
    assert sorted(found, key=str) == [(5, 7, 1), (None, 3, 1)]
    spans = [len(r.spans) for r in private_data.find_private_data(docs).where("doc_id = 7").collect()]
    assert sorted(spans) == [0, 1]


def test_empty_table(docs):
    none = docs.where("doc_id is null")
    labels = none.selectExpr("doc_id", "1 quality", "0 toxic")
    for result in (exact_copies.find_copies(none), exact_copies.keep_one_copy(none), simhash.keep_one_near_copy(none),
                   mixing.words_taken(none), mixing.mix(none), private_data.find_private_data(none),
                   sketches.edited_fingerprints(none), licenses.scan_licenses(none), packing.pack(none),
                   quality.keep_good(none, labels), toxicity.toxicity(none, labels)):
        assert result.count() == 0
