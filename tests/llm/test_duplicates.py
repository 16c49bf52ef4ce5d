"""Exact copies, near copies, repeated passages and near vectors against brute force."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from helpers import documents, prose
from wardlens.llm.exact_copies import find_copies, golomb_decode, golomb_encode
from wardlens.llm.near_vectors import link_vectors
from wardlens.llm.queries import document_near_copies
from wardlens.llm.repeated_passages import remove_repeated
from wardlens.llm.shingle_join import link_documents
from wardlens.llm.suffix_sort import common_prefix, sort_strings
from wardlens.session import shared_dir


def smallest_reachable(nodes, links):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(found[a], found[b])
            changed |= found[a] != least or found[b] != least
            found[a] = found[b] = least
    return found


def edited(text: str, seed: int, share: float) -> str:
    chosen = random.Random(seed)
    return " ".join("new" + str(chosen.randrange(10**6)) if chosen.random() < share else w for w in text.split(" "))


@pytest.mark.parametrize("values", [[], [5], [0, 2**64 - 1], sorted(random.Random(k).getrandbits(64) for k in range(500)), [3, 4, 5, 6]])
def test_golomb_code_gives_back_the_numbers(values):
    assert golomb_decode(golomb_encode(np.array(values, np.uint64))).tolist() == values


def test_exact_copies(spark):
    texts = ["a b c", "abc", "a\tb\nc  ", None, "", " \r\n", "abd", "é x", "éx", "A b c", "abc"] + ["hot copy"] * 300 + [prose(1, 5000)] * 2
    groups = {}
    for i, t in enumerate(texts):
        plain = (t or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"})
        groups.setdefault(plain, []).append(i)
    rows = {r.doc_id: r for r in find_copies(documents(spark, texts, 7)).collect()}
    assert len(rows) == len(texts)
    for plain, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (keep, len(members), i == keep)
            assert bytes(rows[i].digest) == hashlib.sha256(plain.encode()).digest()
    assert find_copies(documents(spark, [])).count() == 0


def test_near_copies_equal_all_pairs(spark):
    base = [prose(i, 150) for i in range(6)]
    texts = [edited(b, 10 * i + k, 0.004 * k) for i, b in enumerate(base) for k in range(8)]
    common = prose(99, 80)  # a passage that unrelated documents share
    texts += [common + " " + prose(200 + i, 60) for i in range(12)]
    texts += [None, "", " \n", "One two", "one TWO", "one two three", "É a", "é a", base[0].upper(), base[0]] + ["w " * 50] * 3
    sets = []
    for t in texts:
        words = [w for w in (t or "").translate({c: c + 32 for c in range(65, 91)}).replace("\n", " ").split(" ") if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [
        (a, b) for a, b in combinations(range(len(texts)), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = smallest_reachable(range(len(texts)), links)
    rows = link_documents(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert len(links) > 50
    assert link_documents(documents(spark, [])).count() == 0


def test_strings_are_sorted_with_their_common_prefixes():
    chosen = random.Random(3)
    for _ in range(2000):
        start = bytes(chosen.choices(b"ab", k=chosen.randint(0, 25)))
        strings = [start[: chosen.randint(0, 25)] + bytes(chosen.choices(b"abc", k=chosen.randint(0, 5))) for _ in range(chosen.randint(1, 9))]
        order, shared = sort_strings(strings)
        assert [strings[k] for k in order] == sorted(strings) and sorted(order) == list(range(len(strings)))
        assert shared == [0] + [common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:])]


@pytest.mark.parametrize("together", [1, 3, 4_000])
def test_repeated_passages_equal_brute_force(spark, together):
    length, shared = 40, prose(5, 30)
    texts = [prose(20 + i, 15) + shared[i : i + 60 + 7 * i] + prose(50 + i, 10) for i in range(12)]
    texts += [None, "", "x" * 39, "ab" * 60, "é" * 50, prose(5, 20), prose(7, 12), prose(7, 12), shared[:40], "z" * 300]
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    rows = {r.doc_id: r for r in remove_repeated(documents(spark, texts), length, together=together).collect()}
    for i, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if counts[t[k : k + length]] > 1:
                gone[k : k + length] = True
        assert bytes(rows[i].kept_bytes) == np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert rows[i].n_bytes == len(t) and sum(r.end - r.start for r in rows[i].removed) == gone.sum()
        assert len(rows[i].removed) == (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()
    assert remove_repeated(documents(spark, []), length).count() == 0


@pytest.mark.parametrize("together", [1, 3, 4_000])
def test_repeated_runs_of_words_equal_brute_force(spark, together):
    words, shared = 6, prose(5, 30).split(" ")
    texts = [prose(20 + i, 15) + " " + " \n"[i % 2] + " ".join(shared[i : i + 4 + i]) + "\t" + prose(50 + i, 10) for i in range(12)]
    texts += [None, "", " ", "a b c d e", "x " * 40, "y y y y y y", "é ü " * 9, prose(7, 12), prose(7, 12) + "s", "a b c d e f", "b a b c d e g"]
    data = [(t or "").encode() for t in texts]
    places = [[m.span() for m in re.finditer(rb"\S+", t)] for t in data]
    runs = [[tuple(t[a:b] for a, b in p[k : k + words]) for k in range(len(p) - words + 1)] for t, p in zip(data, places)]
    counts = Counter(run for own in runs for run in own)
    rows = {r.doc_id: r for r in remove_repeated(documents(spark, texts), 10_000, together=together, words=words).collect()}
    for i, t in enumerate(data):
        gone = np.zeros(len(t), bool)
        for k, run in enumerate(runs[i]):
            if counts[run] > 1:
                gone[places[i][k][0] : places[i][k + words - 1][1]] = True
        assert bytes(rows[i].kept_bytes) == np.frombuffer(t, np.uint8)[~gone].tobytes()
    assert sum(n > 1 for n in counts.values()) > 20


def test_near_vectors_equal_all_pairs(spark):
    chosen = np.random.default_rng(4)
    centres = chosen.normal(size=(9, 8))
    vectors = [(centres[i % 9] + 0.06 * chosen.normal(size=8)).astype(np.float32).tolist() for i in range(700)]
    vectors += [vectors[0]] * 40 + [[2 * x for x in vectors[0]]]
    labels = [i % 3 if i < 690 else None if i < 693 else 1 for i in range(len(vectors))]
    vectors += [None, [], [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8, [1.0, 2.0], [1.0, 2.0]]
    labels += [1] * 8
    rows = [(i, v, n, "x") for i, (v, n) in enumerate(zip(vectors, labels))]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, id string")).collect()}

    def cosine(a, b):
        a, b = np.array(a, float), np.array(b, float)
        return a @ b / np.sqrt((a @ a) * (b @ b))

    sound = [i for i, v in enumerate(vectors) if labels[i] is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    links = [
        (a, b) for a, b in combinations(sound, 2)
        if labels[a] == labels[b] and len(vectors[a]) == len(vectors[b]) and cosine(vectors[a], vectors[b]) >= 0.98
    ]
    counts = Counter(i for pair in links for i in pair)
    expected = smallest_reachable(range(len(vectors)), links)
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {
        i: (counts[i], expected[i], expected[i] == i) for i in range(len(vectors))
    }
    assert len(links) > 1000
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_repeated_keys_give_one_result_for_every_row(spark):
    chosen = np.random.default_rng(5)
    centres = chosen.normal(size=(6, 8))
    rows = [(10 + i, (centres[i % 6] + 0.03 * chosen.normal(size=8)).tolist(), 1) for i in range(36)]
    rows += [rows[0]] * 4 + [rows[7]] + [(5, rows[1][1], 1), (5, rows[2][1], 1), (3, rows[2][1], 1)]  # key 5 has two vectors
    rows += [(4, rows[3][1], 1), (4, rows[4][1], 1), (60, None, 1), (60, None, 1), (None, rows[0][1], 1)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    sound = [i for i, (k, v, _) in enumerate(rows) if k is not None and v]
    units = {i: np.array(rows[i][1]) / np.linalg.norm(rows[i][1]) for i in sound}
    links = [(a, b) for a, b in combinations(sound, 2) if units[a] @ units[b] >= 0.98]
    counts = Counter(i for pair in links for i in pair)
    groups = smallest_reachable({k for k, _, _ in rows}, [(rows[a][0], rows[b][0]) for a, b in links])
    expected = [(k, counts[i], groups[k], k is None or groups[k] == k) for i, (k, _, _) in enumerate(rows)]
    assert Counter(map(tuple, found)) == Counter(expected)


def test_near_copies_leave_only_their_result(spark, tmp_path):
    """Texts are made up for the test."""
    texts = [(i, " ".join(f"w{(i // 2) * 40 + k}" for k in range(40 + i % 2))) for i in range(40)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    shared = Path(shared_dir(spark).removeprefix("file:"), "wardlens", "llm")
    before = set(shared.glob("*/*/_SUCCESS"))
    found = document_near_copies(spark, str(tmp_path))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(40)}
    assert [p.parent.parent.name for p in set(shared.glob("*/*/_SUCCESS")) - before] == ["near-copies"]
