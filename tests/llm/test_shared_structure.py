"""Conversation beginnings, token alignment and register joins against brute force, on rows built here."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from docmine.llm import register_join as rj
from docmine.llm.prefix_tree import prefix_tree
from docmine.llm.token_alignment import BYTE_BPE, PIECE_BPE, ByteTokenizer, PieceTokenizer, align_tokenizers

TURNS = "conv_id bigint, turn bigint, role string, text string, node string"
DOCS = "doc_id bigint, text string, home string, pair string"


def beginnings(conversations):
    """Every node of the tree, by listing the beginnings of every conversation."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, own in members.items()}


@pytest.mark.parametrize("width", [2, 8])
def test_tree_of_beginnings_matches_brute_force(spark, width):
    # chat turns made up for the test; some conversations are much longer than a block of columns
    long = [("user" if k % 2 else "assistant", f"é turn {k}") for k in range(23)]
    told = {1: long, 2: long[:20], 3: long[:20] + [("user", "other")], 4: long[:5], 5: [("", "")], 7: [("user", "ab")],
            8: [("usera", "b")], 9: long[1:], 10: long, 11: []}
    rows = [(c, k if k else None, role or None, text or None, "x") for c, turns in told.items() for k, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*told, None, 11]], "conv_id bigint")
    assert {tuple(r) for r in prefix_tree(turns, ids, width).collect()} == beginnings(told)


def test_tree_without_conversations_is_empty(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def aligned(texts, folder):
    """Groups and links of every text, by comparing all token ends."""
    a, b = ByteTokenizer(f"{folder}/{BYTE_BPE}"), PieceTokenizer(f"{folder}/{PIECE_BPE}")
    found = []
    for text in texts:
        x, y = a.encode([text or ""])[0], b.encode([text or ""])[0]
        whole = [b"".join(t.bytes[k] for k in ids) for t, ids in ((a, x), (b, y))]
        if not text or set(whole) != {b" " + text.encode()}:
            found.append((0, 0, [], []))
            continue
        ends = [np.cumsum([len(t.bytes[k]) for k in ids]).tolist() for t, ids in ((a, x), (b, y))]
        groups, low = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[k for k, e in zip(ids, own) if low < e <= end] for ids, own in ((x, ends[0]), (y, ends[1]))])
            low = end
        found.append((len(x), len(y), groups, [(p, q) for left, right in groups for p in left for q in right]))
    counts = Counter(pair for *_, links in found for pair in set(links))
    highest = Counter()
    for (p, _), n in counts.items():
        highest[p] = max(highest[p], n)
    return [(n_a, n_b, len(groups), len(links), sum(counts[k] == highest[k[0]] for k in links), sum(counts[k] for k in links),
             hashlib.sha256(";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups).encode()).hexdigest() if n_a else "")
            for n_a, n_b, groups, links in found]


def test_token_alignment_matches_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", " ", "  two  spaces ", "plain words stand here", "plain words stand here", "<s> <|endoftext|> <0x41>", "▁mark", "漢字 テキスト",
             "tab\tand\r\nline", "a" * 3000, "é" * 500, "unbelievably antidisestablishmentarian zxqvk", "x" + " y" * 900, "🏴 \x00"]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], DOCS)
    want = [(k, *row) for k, row in enumerate(aligned(texts, folder))]
    assert sorted(map(tuple, align_tokenizers(docs, folder).collect())) == want
    assert sorted(map(tuple, align_tokenizers(docs, folder, frequent=20).collect())) == want  # most pairs are joined
    assert align_tokenizers(docs.where("false"), folder).count() == 0


def linked(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set())
    first = list(range(len(sets)))
    while True:
        step = [min([first[b] for b in range(len(sets)) if sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])] + [first[a]])
                for a in range(len(sets))]
        if step == first:
            return [(k, len(s), first[k], first[k] == k) for k, s in enumerate(sets)]
        first = step


def test_register_join_matches_brute_force(spark):
    random = np.random.default_rng(4)
    base = [f"w{k}" for k in random.integers(0, 5000, 150)]

    def edited(n):
        words = list(base)
        for k in random.choice(len(words), n, replace=False):
            words[k] = f"edit{random.integers(0, 1 << 40)}"
        return " ".join(words)

    # copies with few edits link directly, those with more only through others, those with many not at all
    texts = [None, "", " \n", "One", "one", "one two", "ONE two", "É a", "é a", "a b c d e", "a b c d e f", *[edited(n) for n in range(16) for _ in range(12)],
             " ".join(base * 40)]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)], DOCS).repartition(7)
    assert sorted(map(tuple, rj.register_join(docs).collect())) == linked(texts)
    assert rj.register_join(docs.where("false")).count() == 0
    assert rj.register_join(docs.select(F.lit(None).cast("bigint").alias("doc_id"), "text")).count() == len(texts)


def test_registers_estimate_similarity():
    random = np.random.default_rng(8)
    for size in (6, 60, 6000):
        errors = []
        for _ in range(40):
            both = random.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
            own = [np.unique(np.concatenate([both, random.integers(0, 1 << 63, size // 3, np.uint64) * np.uint64(2)])) for _ in range(2)]
            errors.append(rj.estimate(*map(rj.registers, own)) - 0.6)
        assert abs(np.mean(errors)) < 0.05
