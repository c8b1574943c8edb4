"""Operators on texts and vectors against brute force, on small made-up rows."""

from __future__ import annotations

import base64
import json
import math
import os
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import language_model
from sluice.llm.document_copies import near_duplicate_documents
from sluice.llm.language_model import score_documents
from sluice.llm.licenses import SENTENCES, scan_licences
from sluice.llm.line_copies import repeated_lines, without_repeated_lines
from sluice.llm.mixing import mix_sources
from sluice.llm.nearest_vectors import nearest_vectors
from sluice.llm.packing import in_written_order, pack_documents
from sluice.llm.secrets import find_secrets, scan_secrets
from sluice.llm.toxicity import fit, score_toxicity
from sluice.llm.vector_copies import near_duplicate_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, kept string, component string, bucket int"


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_texts() -> list[str | None]:
    """Random words, copies with a few changes, and odd texts."""
    random = np.random.default_rng(3)
    words = ["".join(random.choice(list("abcdeé"), random.integers(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(random.choice(words, random.integers(5, 120))) for _ in range(60)]
    for text in texts[:20]:
        parts = text.split()
        parts[len(parts) // 2] = "changed"
        texts += [text, text.upper(), " ".join(parts)]
    return [*texts, None, "", "  \n\t", "one", "one", "one two", "日本語 テスト", "x " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, with columns whose names the operators use themselves."""
    rows = [(i, text, ("a", "b", None)[i % 3], "x", "y", 1) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text: str | None, n: int) -> set:
    words = WORD.findall(ascii_lower(text or ""))
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def components(n: int, linked) -> list[int]:
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(i):
                if low[i] != low[j] and linked(i, j):
                    low[i] = low[j] = min(low[i], low[j])
                    changed = True
    return low


def test_near_duplicate_documents(docs):
    sets = [shingles(text, 4) for text in made_up_texts()]
    linked = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    want = components(len(sets), linked)
    rows = {row.doc_id: row for row in near_duplicate_documents(docs, words=4).collect()}
    assert [rows[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(sets))] == want
    assert all(row.kept == (row.component_id == row.doc_id) for row in rows.values())


def test_language_model_scores(docs):
    texts = [WORD.findall(ascii_lower(text or "")) for text in made_up_texts()]
    words = Counter(w for text in texts for w in text)
    pairs = Counter(p for text in texts for p in zip(text, text[1:]))
    total = sum(words.values())
    rows = {row.doc_id: row for row in score_documents(docs).collect()}
    for i, text in enumerate(texts):
        own, own_pairs, score, backed = Counter(text), Counter(zip(text, text[1:])), 0.0, 0
        for k, word in enumerate(text):
            alone = max(words[word] - own[word], 0.5) / max(total - len(text), 1)
            pair = (text[k - 1], word)
            if k and pairs[pair] > own_pairs[pair]:
                score += math.log((pairs[pair] - own_pairs[pair]) / (words[pair[0]] - own[pair[0]]))
            else:
                score += math.log(alone * (0.4 if k else 1))
                backed += k > 0
        assert (rows[i].n_words, rows[i].n_backoff) == (len(text), backed)
        assert rows[i].log_score == pytest.approx(score)


def test_packing_is_an_exact_round_trip(docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    rows = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken").collect()
    for i, text in enumerate(made_up_texts()):
        pieces = sorted((row for row in rows if row.doc_id == i), key=lambda row: row.start)
        ids = np.frombuffer(b"".join(bytes(row.ids) for row in pieces), np.uint32).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(row.doc_tokens == len(ids) and len(row.ids) == 4 * row.length for row in pieces)
    sequences: dict[int, int] = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert all(size <= 1024 and size & (size - 1) == 0 for size in sequences.values())


def test_sequences_follow_the_written_order(spark, scratch):
    random = np.random.default_rng(6)
    rows = [(i, "".join(random.choice(list("abcdefghij "), 50 + 40 * i))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    table.repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch}/docs")
    docs = in_written_order(spark.read.parquet(f"{scratch}/docs"))  # a scan would begin with the largest file, the last
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    firsts: dict[int, int] = {}
    for row in pack_documents(docs, ranks).collect():
        firsts[row.sequence_id] = min(row.doc_id, firsts.get(row.sequence_id, row.doc_id))
    places = [firsts[sequence] for sequence in sorted(firsts)]
    assert places == sorted(places)


def test_secrets_are_confirmed_by_structure(spark):
    # all credentials are made up for this test
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    body = bytes([2, 1, 0]) + bytes([2, 60]) + bytes(range(60))
    key = bytes([0x30, len(body)]) + body
    assert [s[2] for s in find_secrets(f"see {token} here")] == ["token"]
    assert find_secrets(f"see {part({'a': 1})}.{part({'sub': 'nobody'})}.c2ln here") == []
    assert "key" in [s[2] for s in find_secrets(base64.b64encode(key).decode())]
    assert "key" not in [s[2] for s in find_secrets(base64.b64encode(key + b"more").decode())]
    assert [s[2] for s in find_secrets(key.hex())] == ["hex", "key"]
    text = 'é Token = "abcdefghijkl" api_key:short secret=api_key: abcdefghijklmnop'
    assert find_secrets(text) == [(2, text.index('" api'), "assign")]
    rows = spark.createDataFrame([(1, None), (2, ""), (None, text), (3, text)], "doc_id bigint, text string")
    assert {row.doc_id: len(row.spans) for row in scan_secrets(rows).collect()} == {1: 0, 2: 0, None: 1, 3: 1}


def test_private_keys_in_other_files():
    # the key is made up for this test
    body = bytes([2, 1, 0]) + bytes([2, 0x81, 200]) + bytes(range(200))
    key = base64.b64encode(bytes([0x30, 0x81, len(body)]) + body).decode()
    lines = [key[i : i + 64] for i in range(0, len(key), 64)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    forms = {
        "plain": "\n".join([begin, *lines, end]),
        "json": json.dumps({"k": "\n".join([begin, *lines, end, ""])}),
        "json in json": json.dumps(json.dumps({"k": "\r\n".join([begin, *lines, end])})),
        "yaml": "k: |\n    " + "\n    ".join([begin, *lines, end]),
        "quoted": " +\n  ".join(f'"{line}\\n"' for line in [begin, *lines, end]),
        "list": ",\n".join(f"'{line}'" for line in lines),
        "before other text": "\n".join([*(line.rstrip("=") for line in lines), "  Other text"]),
    }
    for name, text in forms.items():
        found = [text[start:stop] for start, stop, kind in find_secrets(text) if kind == "key"]
        assert len(found) == 1 and found[0].startswith(lines[0]), name
        assert found[0].rstrip("=").endswith(lines[-1].rstrip("=")), name


def test_licences_need_their_sentences_in_order(spark):
    wrapped = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided"
        " that the following conditions\nare met:\n* Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer.\n* Redistributions in binary form must"
        " reproduce the above copyright notice, this list of conditions and the following disclaimer in the"
        " documentation and/or other materials provided with the distribution."
    )
    rows = [
        (1, "Some text.\nReleased under the MIT License."),
        (2, wrapped),
        (3, "The license of a driver is not a licence rule."),
        (4, None),
        (5, ""),
    ]
    found = scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {row.doc_id: row.licences for row in found.collect()} == {1: ["MIT"], 2: ["BSD-2-Clause"], 3: [], 4: [], 5: []}


def test_lines_that_only_begin_alike_are_no_copies(spark):
    addresses = [
        "https://www.example.com/catalogue/oak-table-120",
        "https://www.example.org/news/2024/storm-in-the-north",
        "https://www.example.net/" + "ab12" * 30,
    ]
    docs = spark.createDataFrame(list(enumerate(addresses)), "doc_id bigint, text string")
    assert repeated_lines(docs).count() == 0


def test_common_licence_wordings(spark):
    lgpl = (
        "/* This library is free software; you can redistribute it and/or\n * modify it under the terms of the GNU Lesser"
        " General Public\n * License as published by the Free Software Foundation; either\n * version 2.1 of the License, or"
        " (at your option) any later version. */"
    )
    agpl = (
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version."
    )
    notice = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    grant = next(sentence for sentence, identifier in SENTENCES.items() if identifier == "mit-grant")
    wanted = {
        "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 OR Apache-2.0)\nimport os": [
            "GPL-2.0-or-later",
            "Apache-2.0",
        ],
        lgpl: ["LGPL-2.1-or-later"],
        agpl: ["AGPL-3.0-or-later"],
        (grant + " " + notice).replace(" ", "\n"): ["MIT"],
        "Distributed under the terms of the Apache License, Version 2.0.": ["Apache-2.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "The driver was not licensed under the MIT License.": [],
        "Permission to enter the license office was licensed.": [],
    }
    rows = spark.createDataFrame(list(enumerate(wanted)), "doc_id bigint, text string")
    assert [row.licences for row in scan_licences(rows).orderBy("doc_id").collect()] == list(wanted.values())


def test_repeated_lines_keep_the_first(spark):
    line = " ".join(f"word{k * k} and" for k in range(40)) + " spare"
    near = line.replace("spare", "share")
    rows = [(1, f"{line}\nonly here"), (2, f"short\n{near}\nthe rest"), (3, line), (4, None), (5, ""), (6, "short\nshort")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {(row.doc_id, row.position): row.kept for row in repeated_lines(docs).collect()}
    long_ones = {(1, 0): True, (2, 1): False, (3, 0): False}
    assert found == long_ones | {(2, 0): True, (6, 0): False, (6, 1): False}
    left = {row.doc_id: row.text for row in without_repeated_lines(docs).collect()}
    assert left == {1: f"{line}\nonly here", 2: "short\nthe rest", 4: None, 5: ""}


def test_most_lines_at_the_lowest_similarity_are_found(spark):
    random = np.random.default_rng(8)
    lines = ["".join(random.choice(list("abcdefghij "), 130)) for _ in range(500)]
    rows = [(i, f"{line}\n{line[:65]}#{line[66:]}") for i, line in enumerate(lines)]  # 129 of 161 shingles are common
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert repeated_lines(docs).where("kept").count() >= 0.985 * len(lines)


def test_mixture_stays_within_a_block_of_its_weights(spark):
    rows = [(i, "x" * 100_000, "a" if i % 4 else "b") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(docs, {"a": 2, "b": 3}).collect()
    assert sorted(row.doc_id for row in mixed) == list(range(300))
    order = sorted({(row.cycle, row.slot, row.source, row.block) for row in mixed})
    assert len(order) == len({place[:2] for place in order})
    seen, both = Counter(), [place for place in order if place[0] < 9]
    for n, place in enumerate(both, 1):
        seen[place[2]] += 1
        assert abs(seen["a"] - n * 2 / 5) < 1 and abs(seen["b"] - n * 3 / 5) < 1


def test_toxicity_of_unseen_spellings(spark):
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("aeioumnrst"), 5)) for _ in range(200)]
    text = lambda *more: " ".join([*random.choice(words, 60), *more, *random.choice(words, 60)])
    labels = np.arange(200) % 2
    model = fit([text(*["zgrblax" + random.choice(["", "en", "ig"])] * label) for label in labels], labels)
    rows = [(1, text("zgrblaxor")), (2, text()), (3, None), (4, ""), (5, text("Zgrblax!"))]
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect()
    assert {row.doc_id: row.predicted for row in scored} == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1}
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in scored)


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(9)
    base = random.normal(size=(150, 12))
    all_rows = np.concatenate([base, base[:40] + random.normal(scale=0.03, size=(40, 12)), base[:5]])
    rows = [(i, x.tolist()) for i, x in enumerate(all_rows)]
    odd = [(900, None), (901, [0.0] * 12), (902, [math.nan] * 12), (903, [None] * 12), (904, [1.0])]
    return all_rows, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")


def test_near_duplicate_vectors(vectors):
    values, table = vectors
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.95) & ~np.eye(len(values), dtype=bool)
    rows = {row.vec_id: row for row in near_duplicate_vectors(table).collect()}
    assert [rows[i].n_links for i in range(len(values))] == linked.sum(axis=1).tolist()
    assert [rows[i].component_id for i in range(len(values))] == components(len(values), lambda i, j: linked[i, j])
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(900, 905))


def test_nearest_vectors(vectors):
    values, table = vectors
    found = nearest_vectors(table, table.where("vec_id % 10 = 0"), k=5).collect()
    hits = 0
    for query in range(0, len(values), 10):
        distance = np.sqrt(((values - values[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(len(values)), distance))[:5]
        rows = sorted((row for row in found if row.query_id == query), key=lambda row: row.rank)
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert all(row.score == pytest.approx(distance[row.vec_id]) for row in rows)
        hits += len(set(want.tolist()) & {row.vec_id for row in rows})
    assert hits >= 0.9 * 5 * len(range(0, len(values), 10))


def test_neighbours_of_a_hot_vector(spark):
    random = np.random.default_rng(4)
    values = random.normal(size=(3000, 16))
    values[2000:] = values[0] * 0.3
    distance = np.sqrt(((values[:2000] - values[2000]) ** 2).sum(axis=1))
    near = np.argsort(distance)[:150]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(values)], "vec_id bigint, embedding array<double>")
    found = nearest_vectors(table, table.where(F.col("vec_id").isin(near.tolist()))).collect()
    hits = wanted = 0
    for query in near:
        own = np.sqrt(((values - values[query]) ** 2).sum(axis=1))
        own[query] = np.inf
        if 2000 in np.lexsort((np.arange(len(values)), own))[:10]:
            wanted += 1
            hits += any(row.query_id == query and row.vec_id >= 2000 for row in found)
    assert wanted > 50 and hits >= 0.95 * wanted


@pytest.mark.parametrize(
    "operator",
    [near_duplicate_documents, score_documents, repeated_lines, mix_sources, scan_secrets, scan_licences],
    ids=lambda operator: operator.__name__,
)
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert near_duplicate_vectors(none).count() == 0
    assert nearest_vectors(none, none).count() == 0


def test_language_model_moves_and_holds_few_bytes_per_word():
    random = np.random.default_rng(8)
    words = np.array(["".join(random.choice(list("abcdefgh"), 6)) for _ in range(30_000)])
    texts = [" ".join(random.choice(words, 1000)) for _ in range(1600)]
    docs = pa.record_batch({"id": range(len(texts)), "text": texts})
    groups = list(language_model._groups(iter([docs])))
    tracemalloc.start()
    asked = [batch for group in groups for batch in language_model._requests(iter([group]), 100)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    assert sum(batch.nbytes for batch in asked) < 8 * 1000 * len(texts)
