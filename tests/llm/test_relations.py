"""Manifest, tokenizer alignment and set join against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwire.llm import alignment, licenses, manifest, packing, set_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        found.append(nodes)
    return found


def siblings(tree, i):
    for level in tree[:-1]:
        yield level[i // 8 * 8:i], level[i + 1:i // 8 * 8 + 8]
        i //= 8


def test_manifest_equals_a_tree_built_by_hand(spark):
    sizes = {None: 1, "": 8, "de": 9, "en": 70, "é": 2}
    rows = [(k * 1000 + i, g, f"t{i}" if i % 5 else None) for k, (g, n) in enumerate(sizes.items()) for i in range(n)]
    random.Random(1).shuffle(rows)
    # Extra columns have names that the operator uses inside.
    table = spark.createDataFrame(rows, "id long, lang string, text string").withColumns({"rank": F.lit(1), "name": F.lit("x")})
    leaves = table.withColumn("leaf", manifest.row_digest("id", "text"))
    got = manifest.with_proofs(manifest.write_manifest(leaves.repartition(5), "lang", "id", "leaf"))
    got = {r.id: r for r in got.select("row.id", "row.name", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof"),
                                       manifest.folded(F.col("leaf"), F.col("path")).alias("folded"),
                                       manifest.folded(F.lit("0"), F.col("path")).alias("forged")).collect()}

    def leaf(i, text):
        return digest(*("-" if v is None else f"{len(str(v))}:{v}" for v in (i, text)))
    trees = {g: levels([leaf(i, t) for i, h, t in sorted(rows, key=lambda r: r[0]) if h == g]) for g in sizes}
    top = levels([trees[g][-1][0] for g in sizes])
    assert len(got) == len(rows)
    for k, g in enumerate(sizes):
        for i, node in enumerate(trees[g][0]):
            row = got[k * 1000 + i]
            proof = [*siblings(trees[g], i), *siblings(top, k)]
            assert (row.leaf, row.subroot, row.root, row.name) == (node, trees[g][-1][0], top[-1][0], "x")
            assert row.proof == digest(*(d for pair in proof for side in pair for d in side))
            assert row.folded == row.root != row.forged


def test_manifest_of_a_few_leaves_and_of_none(spark):
    table = spark.createDataFrame([(i, "g", digest(str(i))) for i in range(40)], "id long, g string, leaf string")
    written = manifest.write_manifest(table, "g", "id", "leaf")
    some = manifest.with_proofs(written, written.groups.leaves.where("rank IN (3, 4, 39)"))
    assert {r.id: r.ok for r in some.select("row.id", (manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("ok"))
            .collect()} == {3: True, 4: True, 39: True}
    assert manifest.with_proofs(manifest.write_manifest(table.where("false"), "g", "id", "leaf")).count() == 0


ODD_TEXTS = [None, "", " ", "▁ mark", "a" * 3000, "=-" * 900, "<s> <|endoftext|>\x00 ok\r\n", "日本語 🎉🎉", "日本語 🎉🎉",
             "the cat sat on the mat, the cat said", "the cat", "x" + " " * 5000 + "y", "é́ z"]


def test_alignment_equals_plain_counts(spark):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    sides = alignment.Tokenizers(folder)
    held, seen = {}, Counter()
    for i, text in enumerate(ODD_TEXTS):
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        if b"".join(sides.b_bytes[t] for t in b) != b" " + (text or "").encode():
            a = b = []
        ends = [[sum(map(len, tokens[:k + 1])) for k in range(len(tokens))] for tokens in
                ([sides.a_bytes[t] for t in a], [sides.b_bytes[t] for t in b])]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[t for t, e in zip(ids, at) if start < e <= end] for ids, at in zip((a, b), ends)])
            start = end
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        seen.update(set(links))
        held[i] = (len(a), len(b), groups, links)
    best = defaultdict(int)
    for (x, _), n in seen.items():
        best[x] = max(best[x], n)
    want = {i: (n_a, n_b, len(groups), len(links), sum(seen[p] == best[p[0]] for p in links), sum(seen[p] for p in links),
                digest(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)) if groups else "")
            for i, (n_a, n_b, groups, links) in held.items()}
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").withColumn("block", F.lit("x"))
    assert {r[0]: tuple(r)[1:] for r in alignment.aligned(docs.repartition(3)).collect()} == want
    assert alignment.aligned(docs.where("false")).count() == 0


def made_up(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnopqr") + rng.choice("stuvwxyz") for _ in range(n)]


@pytest.mark.parametrize("percent", [85, 60])
def test_set_join_equals_all_pairs(spark, percent):
    """Chains of edited copies, a passage that many texts share, exact copies and odd rows."""
    rng, rows = random.Random(5), [(9000, None), (9001, ""), (9002, " \n"), (9003, "Two words"), (9004, "two  WORDS"), (9004, "two  WORDS")]
    shared = made_up(rng, 60)
    for group in range(12):
        words = made_up(rng, rng.choice([8, 30, 90, 200]))
        for copy in range(14):
            rows.append((group * 100 + copy, " ".join(words + shared * (group % 3 == 0))))
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
    sets = {}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    component = {i: i for i in sets}
    changed = True
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            least = min(component[i], component[j])
            changed |= component[i] != component[j]
            component[i] = component[j] = least
    got = set_join.joined_sets(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 4, percent)
    assert sorted(map(tuple, got.collect())) == sorted((i, len(sets[i]), component[i]) for i, _ in rows)


def test_packing_is_dense_for_sorted_documents(spark):
    rng = random.Random(2)
    texts = sorted((" ".join(made_up(rng, rng.choice([3, 20, 60, 150]))) for _ in range(400)), key=len)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(4)
    rows = packing.pack_documents(docs, packing.word_tokenizer(), capacity=512).collect()
    together = packing.best_fit([r.length for r in rows], 512)
    assert len({r.sequence_id for r in rows}) <= len(together) * 1.01 + 1


def test_notices_are_found_in_lines_of_every_length():
    model = licenses.train_model()
    for n in range(0, 200, 3):
        line = " ".join(["The house by the river was sold in spring."] * (n // 9) + ["It was old."]) + " Released under the MIT License."
        assert [family for _, family, _ in model.find(line)] == ["mit"], n
