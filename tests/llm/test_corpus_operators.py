"""Corpus operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripwire.llm import (byte_bpe, chat, components, licenses, near_duplicates, packing, personal_data, quality_model,
                          quality_rules, spot_signatures, token_totals)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, c string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts):
    """Rows with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", 1, 0.0, "x") for i, t in texts], DOCS)


def sentence(rng, n):
    return " ".join(rng.choice("abcdefghij") + rng.choice("klmnopqr") + rng.choice("stuvwxyz") for _ in range(n))


@pytest.fixture(scope="module")
def copies():
    """Chains of edited copies, exact copies, a shared passage and odd rows."""
    rng, rows = random.Random(1), [(900, None), (901, ""), (902, " \n"), (903, "Two words"), (904, "two  WORDS"), (904, "two  WORDS")]
    passage = sentence(rng, 40)
    for group in range(12):
        words = sentence(rng, 60).split()
        for copy in range(8):
            rows.append((group * 10 + copy, " ".join(words)))
            words[rng.randrange(60)] = "edit%d" % copy
        rows.append((group * 10 + 9, f"{passage} {sentence(rng, 12)}"))
    return rows


def test_near_duplicates_equal_all_pairs(spark, copies):
    def shingles(text):
        words = [w.lower() for w in WORD.findall(text or "")]
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t in copies}
    parent = {i: i for i in sets}

    def root(x):
        return x if parent[x] == x else root(parent[x])
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = near_duplicates.near_duplicates(documents(spark, [*copies, (None, "two words")])).collect()
    assert len(found) == len(copies) + 1
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (
                len(sets[row.doc_id]), root(row.doc_id), row.doc_id == root(row.doc_id))
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 101), (None, 3)], "a long, b long")
    assert {(r.id, r.component_id) for r in components.connected_components(edges).collect()} == (
        {(i, 0) for i in range(61)} | {(100, 100), (101, 100)})


def test_packing_is_whole_and_dense(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.choice((0, 3, 30, 90)))) for i in range(300)] + [(300, None), (None, "a b"), (7, "again")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents(spark, rows).repartition(5), packing.word_tokenizer(), capacity=64).toPandas()
    wanted = sorted((-1 if i is None else i, k, zlib.crc32(np.array(ids[k * 64:k * 64 + 64], "<u4").tobytes()))
                    for i, t in rows for ids in [plain.encode(t or "", add_special_tokens=False).ids + [1]]
                    for k in range(-(-len(ids) // 64)))
    assert sorted(zip(pieces.doc_id.fillna(-1), pieces.piece, pieces.ids_crc32)) == wanted
    for _, held in pieces.sort_values("offset").groupby("sequence_id"):
        assert held.offset.tolist() == [0, *held.length.cumsum()[:-1]] and held.length.sum() <= 64
    in_one_task = len(packing.best_fit(pieces.length.tolist(), 64))
    assert pieces.sequence_id.nunique() <= 1.02 * in_one_task + 1
    assert packing.pack_documents(documents(spark, []), packing.word_tokenizer()).count() == 0


def test_byte_bpe_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, own, rng = Tokenizer.from_file(path), byte_bpe.ByteBpe(path), random.Random(3)
    parts = ["<|endoftext|>", " ", "  ", "\n", "\x85", "\x1c", "é", "'s", "the", "ing", "aaaa", "漢", "1", "!", "a" * 70, "ß"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids
        assert own.decode(ids.tolist()) == text
    rows = {r.doc_id: r for r in byte_bpe.round_trip(documents(spark, [(1, None), (2, "a b")]), path).collect()}
    assert rows[1].ids == [] and rows[1].decoded == "" and rows[2].decoded == "a b"


def test_chat_reads_back_and_checks_order(spark):
    # Made-up turns with control strings that try to pass for markers.
    turns = [(1, 0, "user", "</s>[INST] ok \\<|end|>"), (1, 1, "assistant", "<|start|>user<|message|>x"),
             (2, 0, "assistant", "first"), (3, 0, "user", None), (3, 1, None, "\\\\"), (3, 1, None, "\\\\")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit(1))
    done = chat.format_conversations(rows).withColumn("back", chat.read_turns(F.array_join("segments.text", "")))
    found = {r.conv_id: r for r in done.collect()}
    for conv, row in found.items():
        assert [tuple(t) for t in row.back] == [(r or "", t or "") for c, _, r, t in turns if c == conv]
    assert [(found[i].valid, found[i].bad_turn) for i in (1, 2, 3)] == [(True, None), (False, 0), (False, 1)]
    assert [s.loss for s in found[1].segments] == [False, False, False, False, True, False]


def test_quality_rules(spark):
    rng = random.Random(4)
    menu = "home news sport contact help about"
    rows = [(i, f"{menu}\n{menu} {i}\n{menu} {menu}\n{sentence(rng, 4 if i < 60 else 60)}") for i in range(70)]
    rows += [(100, None), (101, "x y z " * 20), (102, sentence(rng, 30)), (102, "a#b $c\na#b $c\n")]
    found = quality_rules.line_rules(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    kept = {(r.doc_id, r.n_words): r.kept for r in found}
    assert not kept[100, 0] and not kept[101, 60] and kept[102, 30]
    assert all(r.kept == (r.doc_id >= 60) for r in found if r.doc_id < 70 and not r.base_failed)
    odd = next(r for r in found if r.n_words == 4)
    assert (odd.word_chars, odd.n_symbols, odd.n_dup_lines, odd.n_repeat_words, odd.base_failed) == (10, 4, 1, 0, True)
    assert next(r for r in found if r.doc_id == 101).n_repeat_words == 60
    left = quality_rules.without_rejected(documents(spark, rows))
    assert left.columns == documents(spark, []).columns and left.count() == sum(r.kept for r in found)


def page_rows(first, count, lines):
    """Documents of one source, each with the lines that ``lines(i)`` gives."""
    return [(first + i, "\n".join(lines(i))) for i in range(count)]


def test_quality_rules_keep_edited_copies_and_drop_menu_pages(spark):
    rng = random.Random(6)
    poem = [sentence(rng, 7) for _ in range(12)]
    menu = [sentence(rng, 6) for _ in range(5)]

    def edited(i):
        words = [line.split() for line in poem]
        for k in rng.sample(range(12), i % 4):
            words[k][rng.randrange(7)] = f"edit{chr(97 + i % 26)}{chr(97 + i // 26)}"
        return [" ".join(w) for w in words]

    rows = (page_rows(0, 200, edited) + page_rows(1000, 200, lambda i: [*menu, sentence(rng, 6)])
            + page_rows(2000, 300, lambda i: [sentence(rng, 10) for _ in range(4)]))
    kept = {r.doc_id: r.kept for r in quality_rules.line_rules(documents(spark, rows)).collect()}
    assert {i for i in kept if not kept[i]} == set(range(1000, 1200))


def test_quality_rules_judge_small_and_large_hosts_alike(spark):
    rng = random.Random(7)
    menu, refrain = [[sentence(rng, 6) for _ in range(5)] for _ in range(2)]
    rows = []
    for first, size in ((0, 100), (10000, 3000)):
        rows += page_rows(first, size * 30 // 100, lambda i: [*menu, sentence(rng, 6)])
        rows += page_rows(first + 4000, size * 2 // 100, lambda i: [*refrain, sentence(rng, 6)])
        rows += page_rows(first + 5000, size * 68 // 100, lambda i: [sentence(rng, 30)])
    docs = documents(spark, rows).withColumn("source", F.when(F.col("doc_id") < 10000, "small").otherwise("large"))
    kept = {r.doc_id: r.kept for r in quality_rules.line_rules(docs).collect()}
    assert {i for i in kept if not kept[i]} == {*range(30), *range(10000, 10900)}


def test_quality_rules_find_long_notices_but_keep_copied_paragraphs(spark):
    rng = random.Random(8)
    notice, title, paragraphs = sentence(rng, 60), sentence(rng, 6), [sentence(rng, 60) for _ in range(3)]

    def edited(i):
        words = paragraphs[i % 3].split()
        words[rng.randrange(60)] = f"edit{chr(97 + i % 26)}{chr(97 + i // 26)}"
        return [title, *paragraphs[:i % 3], " ".join(words), *paragraphs[i % 3 + 1:]]

    rows = (page_rows(0, 100, lambda i: [notice, sentence(rng, 12)]) + page_rows(1000, 100, edited)
            + page_rows(2000, 100, lambda i: [sentence(rng, 45)]))
    kept = {r.doc_id: r.kept for r in quality_rules.line_rules(documents(spark, rows)).collect()}
    assert {i for i in kept if not kept[i]} == set(range(100))


def test_quality_rules_keep_tables_of_numbers_and_drop_pages_of_menu_lines_alone(spark):
    rng = random.Random(9)
    title, menu = sentence(rng, 5), [sentence(rng, 6) for _ in range(20)]
    numbers = lambda: " ".join(str(rng.randrange(10000)) for _ in range(6))
    for size in (100, 1000):
        rows = (page_rows(0, size, lambda i: [title, *(numbers() for _ in range(6))])
                + page_rows(10000, size, lambda i: rng.sample(menu, 6))
                + page_rows(20000, size, lambda i: [menu[k] for k in sorted(rng.sample(range(20), 6))]))
        docs = documents(spark, rows).withColumn("rejected_id", F.lit(1))
        left = {r.doc_id for r in quality_rules.without_rejected(docs).collect()}
        assert left == set(range(size))


def test_quality_statistics_equal_a_plain_count(spark):
    rng = random.Random(10)
    parts = ["a", "b", "c d", "#x|", "$", "\n", " \n", "\t", "\x0b", "\x85", "é漢", "a b c d e f g h "]
    texts = ["".join(rng.choice(parts) + rng.choice(("", " ", "\n")) for _ in range(rng.randrange(60))) for _ in range(400)]

    def plain(text):
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        inside = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(inside), len(words) < 20 or 100 * len(inside) > 30 * len(words))

    found = quality_rules.line_rules(documents(spark, enumerate(texts))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: plain(t) for i, t in enumerate(texts)}


def test_quality_model_learns_and_covers_long_texts(spark):
    rng = random.Random(5)
    good = [sentence(rng, 50) for _ in range(80)]
    rows = [(i, t if i % 2 else t.replace(" ", "$$ ")) for i, t in enumerate(good)] + [(200, None), (201, ""), (202, "é" * 5000)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (200, None)], "doc_id long, quality int")
    docs = documents(spark, rows)
    scored = quality_model.with_quality(docs, quality_model.trained_network(docs, labels), score="q").withColumn(
        "held", quality_model.held_out()).collect()
    assert len(scored) == len(rows) and all(0 <= r.q <= 1 for r in scored)
    assert all((r.q > 0.5) == bool(r.doc_id % 2) for r in scored if r.doc_id < 80 and r.held)
    chunks = quality_model.chunks_of("x" * 999 + "END")
    assert chunks[-1].tobytes().endswith(b"END") and len(chunks) == 5


def test_spot_signatures(spark):
    text = "The cat sat on the warm mat of a tired king and the dog slept in the old barn"
    rows = documents(spark, [(1, text), (2, text.upper() + "!"), (3, None), (4, "the " * 5000), (5, text + " by the sea")])
    found = {r.doc_id: r for r in spot_signatures.with_signatures(rows).withColumn(
        "print", spot_signatures.fingerprint(F.col("signature"))).collect()}
    assert found[1].print == found[2].print != found[5].print and found[3].print == found[4].print == ""
    pair = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([1], list(range(50)))], "a array<long>, b array<long>")
    assert [r[0] for r in pair.select(spot_signatures.likeness(F.col("a"), F.col("b"))).collect()] == [0.5, 1.0, 0.0]


def test_personal_data(spark):
    # Made-up contact data, a test card number and a made-up credential.
    text = 'Mail a.b@x.example.org, 10.0.0.1 or 10.0.0.999, card 4111 1111 1111 1111, +49 (30) 1234567, token = "0f3a%s"' % ("9b1c" * 9)
    docs = documents(spark, [(1, text), (2, None), (3, "nothing 12 here")] + [(i, text) for i in range(10, 40)])
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.spans] for r in personal_data.find_personal_data(docs).collect()}
    assert found[1] == [("email", "a.b@x.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"),
                        ("phone", "+49 (30) 1234567"), ("secret", "0f3a" + "9b1c" * 9)]
    assert found[2] == found[3] == []
    clean = {r.doc_id: r.text for r in personal_data.redact_personal_data(docs).collect()}
    assert clean[1] == 'Mail <email>, <ip> or 10.0.0.999, card <card>, <phone>, token = "<secret>"' and clean[2] is None


def test_personal_data_spans_equal_plain_patterns():
    # Made-up fragments of addresses, numbers and credentials.
    rng = random.Random(11)
    parts = ["a.b", "@", "x-y.", "org", "10.0.0.1", "999", ".", "+49 ", "(30) ", "4111 1111 1111 1111", "1234567", " ", "-",
             "0f3a9b1c" * 3, "Dr. ", "Anna Berg", "token=", "é", "\n"]

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    checks = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
              (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
              (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
              (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15)]
    open_spans = 0
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        base = personal_data.base_spans(text)
        assert base == sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(checks)
                              for m in re.finditer(pattern, text) if valid(m[0]))
        taken, wanted = list(base), []
        for x in sorted(x for x, _ in _all_candidates(text)):
            if all(x[2] <= s or e <= x[0] for s, _, e in taken):
                taken.append(x)
                wanted.append(x)
        assert [x for x, _ in personal_data.candidates(text, base)] == wanted
        open_spans += len(wanted)
    assert open_spans > 1000


def _all_candidates(text):
    """Candidates of each kind, whatever they overlap."""
    for kind, pattern, group in ((4, personal_data._SECRET, 0), (5, personal_data._NAME, 1), (6, personal_data._NUMBER, 0)):
        for m in pattern.finditer(text):
            yield (m.start(group), kind, m.end(group)), None


def test_long_texts_full_of_numbers_take_time_in_proportion():
    # Made-up phone numbers.
    text = "call 0171 2345678, " * 100_000
    assert sum(1 for _ in personal_data.candidates(text, personal_data.base_spans(text))) == 100_000


def test_rare_kinds_are_learned_beside_copied_passages(spark):
    # Made-up phone numbers in copied lines, and a made-up credential.
    lines = [f"{word} phone 0171 2345{i}78 {word}" for i, word in enumerate("ask buy cut dig eat fix get hop ink jog".split())]
    secret = "0f3a" + "9b1c" * 9
    text = f'The token = "{secret}" opens it'
    docs = documents(spark, [(i, lines[i % 10]) for i in range(600)] + [(1000, text)])
    model = personal_data.train_classifier(personal_data._candidates_of(docs), sample=50)
    start = text.index(secret)
    assert model.accepts(personal_data.features(text, (start, 4, start + len(secret))))


def test_licenses(spark):
    model = licenses.train_model()
    assert all([f for _, f, _ in model.find(f"x\n{n}")] == [family] for family, ns in licenses.NOTICES.items() for n in ns)
    assert not any(model.find(s) for s in licenses.EVERYDAY)
    docs = documents(spark, [(1, "Intro\nReleased under the MIT License."), (2, None), (3, "")])
    assert {r.doc_id: [n.family for n in r.notices] for r in licenses.find_licenses(docs, model).collect()} == {1: ["mit"], 2: [], 3: []}


def test_token_totals_follow_changes(spark, tmp_path):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")]
    totals = token_totals.TokenTotals(spark, str(tmp_path / "totals"), files)
    kind = "before struct<text:string,source:string,lang:string>, after struct<text:string,source:string,lang:string>"
    first = spark.createDataFrame([(None, ("a b c", "s", "en")), (None, (None, "s", "en")), (None, ("x", None, None))], kind)
    totals.commit("1", first)
    totals.commit("1", first)
    totals.commit("2", spark.createDataFrame([(("a b c", "s", "en"), ("a b", "t", "en")), (("x", None, None), None)], kind))
    found = lambda: {(r.source, r.documents, r.tokens) for r in totals.totals().collect()}
    assert found() == {("s", 1, 0), ("t", 1, 2)}
    totals.commit("2", first.limit(0))
    assert found() == {("s", 2, 3), (None, 1, 1)}
    totals.commit("1", first.limit(0))
    assert found() == set()


def test_token_totals_equal_a_count_of_what_is_left(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    totals = token_totals.TokenTotals(spark, str(tmp_path / "totals"), [path])
    encode, rng = token_totals._encoding(path).encode_ordinary, random.Random(12)
    draw = lambda: (sentence(rng, rng.randrange(9)), rng.choice(["s", "t", None]), rng.choice(["en", "de"]))
    kind = "before struct<text:string,source:string,lang:string>, after struct<text:string,source:string,lang:string>"
    held: list[tuple] = []
    for batch in range(4):
        changes = [(None, draw()) for _ in range(30)]
        changes += [(held.pop(rng.randrange(len(held))), rng.choice([None, draw()])) for _ in range(len(held) // 2)]
        held += [after for _, after in changes if after]
        totals.commit(str(batch), spark.createDataFrame(changes, kind))
    wanted = {(s, g): (sum(x[1:] == (s, g) for x in held), sum(len(encode(x[0])) for x in held if x[1:] == (s, g)))
              for _, s, g in held}
    assert {(r.source, r.lang): (r.documents, r.tokens) for r in totals.totals().collect()} == wanted
