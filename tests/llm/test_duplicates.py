"""Near duplicates, shared lines and repeated byte strings against brute-force versions."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from keyloom.llm import embeddings, line_overlap, near_duplicates, repeated_bytes
from keyloom.llm.components import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(nodes, links):
    part = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(part[a], part[b])
            changed |= part[a] != least or part[b] != least
            part[a] = part[b] = least
    return part


def shingles(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(1, 30)] + [(50, 50), (60, 61), (61, 60), (60, 61), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    real = [(a, b) for a, b in edges if a is not None and a != b]
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == smallest_reachable({n for e in real for n in e}, real)
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def edited(words, share, rng):
    return [rng.choice("uvwxyz") + str(rng.random()) if rng.random() < share else w for w in words]


@pytest.mark.parametrize("block", [1024, 8])
def test_near_duplicates(spark, monkeypatch, block):
    """With small blocks a group of copies is spread over many tasks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(4)
    texts = [None, "", " \t", "one two", "ONE two", "one two three", "a b c d e", "é" * 5000]
    for copies in (2, 3, 60):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(200)]
        texts += [" ".join(edited(base, rng.choice([0, 0.01, 0.02, 0.04]), rng)) for _ in range(copies)]
    rows = [(i * 3 + 1, t, "x") for i, t in enumerate(texts)] + [(None, "one two", "x")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, part string")).collect()
    sets = {i: shingles(t) for i, t, _ in rows if i is not None}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert len(found) == len(rows)
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_set_is_linked_to_one_that_prefers_another(spark):
    """Threes of a text and two edits of it, at 0.76 with the text and 0.57 with each other."""
    rng = random.Random(8)
    rows = []
    for i in range(400):
        base = [f"w{rng.randrange(10 ** 9)}" for _ in range(224)]
        edits = [[f"new{k}" if k % 35 == at and k < 210 else w for k, w in enumerate(base)] for at in (12, 29)]
        rows += [(3 * i + k, " ".join(words)) for k, words in enumerate([base, *edits])]
    sets = [shingles(t) for _, t in rows[:3]]
    assert [round(len(a & b) / len(a | b), 2) for a, b in combinations(sets, 2)] == [0.76, 0.76, 0.57]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 3 * 3] == []


@pytest.mark.parametrize("block", [1024, 16])
def test_near_duplicate_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((6, 24))
    vectors = [(centres[i % 6] + rng.standard_normal(24) * rng.choice([0, 0.1, 0.3])).astype("f4").tolist() for i in range(150)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [], [1.0], [2.0], [1e-30] * 24, [1e30] * 24]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}

    def cosine(a, b):
        if not a or not b or len(a) != len(b) or None in a or None in b or not np.isfinite(a + b).all() or not any(a) or not any(b):
            return 0
        a, b = np.array(a), np.array(b)
        return a @ b / np.sqrt(a @ a) / np.sqrt(b @ b)

    links = [(i, j) for (i, a), (j, b) in combinations(rows, 2) if cosine(a, b) >= 0.9]
    assert links
    want = smallest_reachable(range(len(rows)), links)
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {i: (sum(i in e for e in links), want[i]) for i in range(len(rows))}


def test_hash_tables_grow_with_the_vectors():
    assert [embeddings.bits_needed(n) for n in (0, 10_000, 10**7, 10**9)] == [10, 10, 14, 20]


def test_patience_alignment():
    assert line_overlap.patience_align(list("abcxd"), list("zabcd")) == [(0, 1), (1, 2), (2, 3), (4, 4)]
    assert line_overlap.patience_align([], list("ab")) == []
    rng = random.Random(2)
    for _ in range(200):
        a, b = ([rng.choice("abcdefgh") for _ in range(rng.randrange(12))] for _ in range(2))
        pairs = line_overlap.patience_align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_shared_lines_go_from_later_documents(spark):
    block = "\n".join(f"line {i} of a passage that two documents share" for i in range(4))
    texts = {1: f"first own line\n{block}\nend of one", 2: f"another start here\n{block}\nend of two", 3: block, 4: "All rights reserved.\nown text of four",
             5: "All rights reserved.\nown text of five", 6: None, 7: "", 8: "x\n" * 1000}
    docs = spark.createDataFrame([(i, t, "v") for i, t in texts.items()] + [(2, texts[2], "v"), (None, block, "v")], "doc_id long, text string, version string")
    found = [(r.doc_id, r.text, r.version) for r in line_overlap.remove_repeated_lines(docs).collect()]
    want = texts | {2: "another start here\nend of two", 3: ""}
    assert sorted(found, key=str) == sorted([(i, t, "v") for i, t in want.items()] + [(2, want[2], "v"), (None, block, "v")], key=str)


def without_repeated(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in line_overlap.remove_repeated_lines(docs).orderBy("doc_id").collect()]


def test_a_block_goes_whole_if_its_lines_have_different_first_owners(spark):
    block = ["take two eggs", "add some flour", "stir it well", "bake until brown"]
    texts = [f"{block[0]}\nfirst", f"second\n{block[2]}", "\n".join(["third", *block]), "\n".join(["fourth", *block[:2], "", *block[2:], "end"])]
    assert without_repeated(spark, texts) == [*texts[:3], "fourth\n\nend"]


def test_short_shared_lines_far_apart_stay(spark):
    texts = [f"all rights are reserved by us\n{own}\nwrite to our office for more" for own in ("one own line", "another line\nand one more")]
    assert without_repeated(spark, texts) == texts


@pytest.mark.parametrize("block", [1000, 2])
def test_repeated_bytes(spark, monkeypatch, block):
    """With small blocks the segments of one anchor meet in many tasks."""
    monkeypatch.setattr(repeated_bytes, "BLOCK", block)
    rng = random.Random(6)
    word = lambda n: "".join(rng.choice("abcdefg é") for _ in range(n))
    shared, long = word(420), word(900)
    texts = [None, "", "a" * 399, "b" * 401, word(500) + shared, shared + word(300), word(7) + shared + word(7) + shared[:380], long, long, word(50) + long[200:],
             long[:650] + word(3), "xyz" * 300, word(399), shared[:399]]
    rows = list(enumerate(texts))
    found = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    data = {i: (t or "").encode() for i, t in rows}
    seen = {}
    for i, d in data.items():
        for s in range(len(d) - 399):
            seen.setdefault(d[s:s + 400], []).append((i, s))
    gone = {(i, s + k) for places in seen.values() if len(places) > 1 for i, s in places for k in range(400)}
    for i, d in data.items():
        assert bytes(found[i].kept) == bytes(b for k, b in enumerate(d) if (i, k) not in gone), i
        assert found[i].n_bytes == len(d)
        assert sum(r.end - r.start for r in found[i].removed) == sum((i, k) in gone for k in range(len(d)))


def test_many_different_segments_at_one_anchor(spark):
    """A template of 250 bytes stands in 1,500 texts; every third one repeats a few bytes more than a window of another."""
    rng = random.Random(2)
    word = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    template, before, texts = word(250), word(80), []
    for i in range(1500):
        texts.append(word(200) + template + word(200) if i % 3 else word(150) + before + template + f"{i // 6:04d}" * 18 + word(150))
    found = repeated_bytes.remove_repeated_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    seen = {}
    for i, t in enumerate(texts):
        for at in range(len(t) - 399):
            seen.setdefault(t[at:at + 400], []).append((i, at))
    removed = [set() for _ in texts]
    for places in seen.values():
        for i, at in places if len(places) > 1 else ():
            removed[i].update(range(at, at + 400))
    assert any(removed) and not all(removed)
    for r in found:
        assert {k for run in r.removed for k in range(run.start, run.end)} == removed[r.doc_id]
