"""Row proofs, benchmark leaks, token alignment and the toxicity sample against brute force."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm import manifest, toxicity
from sluice.llm.alignment import align_tokenizers
from sluice.llm.leaks import find_leaks

SCHEMA = "doc_id bigint, text string, lang string, words string, part string, at int"
TEXTS = [
    "The quick, brown fox! Jumps over the lazy dog and runs far away.", "the QUICK brown fox jumps over the lazy dog and", None, "",
    "a  b\t c\n\n d ", "Élan vital été  naïve 日本語 テスト <|endoftext|> </s>", "\u2581odd\u2581piece stays out", "x" * 3000, "same", "same",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts, with columns whose names the operators use themselves."""
    rows = [(i, text, ("en", "fr", None)[i % 3], "w", "p", 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id", "en", "w", "p", 1), rows[8]], SCHEMA)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_proofs_lead_to_the_root_and_show_changes(docs):
    # partitions of two leaves, so that most nodes are fetched
    proofs = manifest.inclusion_proofs(docs, ["doc_id", "text"], "doc_id", "lang", {"at": F.col("at")}, levels=1)
    got = proofs.withColumn("folded", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == len(TEXTS) + 2

    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row.doc_id, row.text)))

    def root(nodes):
        while len(nodes) > 1:
            nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        return nodes[0]

    groups: dict = {}
    for row in docs.collect():
        groups.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id or 0, leaf(row)))
    subroots = {lang: root([node for *_, node in sorted(rows)]) for lang, rows in groups.items()}
    whole = root([subroots[lang] for lang in (None, "en", "fr")])
    assert {row.root for row in got} == {row.folded for row in got} == {whole}
    assert {row.subroot for row in got} == set(subroots.values())
    changed = proofs.select(manifest.folded(F.sha2(F.lit("other"), 256), F.col("path")).alias("folded"))
    assert changed.where(F.col("folded") == whole).count() == 0
    assert manifest.inclusion_proofs(docs.limit(0), ["text"], "doc_id", "lang").count() == 0


def test_fewest_missing_nodes():
    assert manifest.missing_nodes([2, 3], 7) == [(1, 0), (2, 1)]
    assert manifest.missing_nodes([6], 7) == [(1, 2), (2, 0)]
    assert manifest.missing_nodes(range(7), 7) == []


def test_leaks_equal_a_plain_search(spark, docs):
    items = [(1, "quick brown fox jumps over the lazy dog and runs far"), (10, "SAME"), (2, "same"), (3, "naïve 日本語"),
             (4, None), (5, "..."), (6, "words that occur in no document at all, not even once or twice")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in find_leaks(docs, benchmark).collect()}

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    parts = {(i, tuple(w[at : at + 10])) for i, text in items if (w := words(text)) for at in range(max(len(w) - 9, 1))}
    want = set()
    for row in docs.collect():
        found, hit, held = words(row.text), set(), set()
        for item, part in parts:
            for at in range(len(found) - len(part) + 1):
                if tuple(found[at : at + len(part)]) == part:
                    hit |= set(range(at, at + len(part)))
                    held.add(str(item))
        want.add((row.doc_id, len(found), len(hit), tuple(sorted(held))))
    assert got == want
    assert any(hit for _, _, hit, _ in want)
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_alignment_equals_that_of_whole_texts(docs):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    aligned = align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    counts, want = Counter(), []
    for row in docs.collect():
        text, links = row.text or "", []
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text and "\u2581" not in text else []
        ids_b = b.encode(text) if ids_a else []
        sizes = [len(b.decode(ids_b[:i]).encode()) for i in range(len(ids_b) + 1)]
        want.append((row.doc_id, ids_a, ids_b, sizes, links))
    for row, (doc_id, ids_a, ids_b, *_) in zip(sorted(aligned.collect(), key=lambda r: (r.doc_id is None, r.doc_id)),
                                               sorted(want, key=lambda r: (r[0] is None, r[0]))):
        groups = [[list(map(int, side.split(","))) for side in group.split("|")] for group in row.groups.split(";") if group]
        assert row.doc_id == doc_id
        assert ([i for x, _ in groups for i in x], [i for _, y in groups for i in y]) == (ids_a, ids_b)
        assert (row.n_a, row.n_b, row.n_links) == (len(ids_a), len(ids_b), len(groups))
        for x, y in groups:  # both sides of a group are the same text
            if b.decode(y).isascii():
                assert a.decode(x).strip() == b.decode(y).strip()
        counts.update((x[-1], y[-1]) for x, y in groups)
    total = sum(n * n for n in counts.values())
    assert aligned.agg(F.sum("count_sum")).first()[0] == total
    highest = {y: max(n for (_, other), n in counts.items() if other == y) for _, y in counts}
    assert aligned.agg(F.sum("n_best")).first()[0] == sum(n for (_, y), n in counts.items() if n == highest[y])


def test_toxicity_needs_both_classes_and_takes_long_texts(spark):
    long = "plain words of no harm " * 2000
    docs = spark.createDataFrame([(i, long + ("vile slur" if i % 2 else "")) for i in range(40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, toxic int")
    sample = toxicity.labelled_sample(docs, labels)
    assert {r.label for r in sample.collect()} == {0, 1}
    predicted = {r.doc_id: r.predicted for r in toxicity.toxicity(docs, labels).collect()}
    assert predicted == {i: i % 2 for i in range(40)}
    for some in (labels.limit(0), labels.where("toxic = 1"), labels.where("toxic = 0")):
        with pytest.raises(ValueError, match="both"):
            toxicity.toxicity(docs, some)
    assert toxicity.toxicity(docs.limit(0), labels).count() == 0
