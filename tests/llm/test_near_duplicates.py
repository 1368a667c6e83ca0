"""Near-duplicate groups against comparing all pairs of texts."""

from __future__ import annotations

import os
import random
import re

import pytest

from liftboard.llm import near_duplicates as N

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def shingles(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[k : k + size]) for k in range(max(min(1, len(words)), len(words) - size + 1))}


def plain(rows, size, percent):
    """doc_id, set size and smallest linked doc_id of each row, from all pairs."""
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and group[a] != group[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                old = group[a]
                group = [group[b] if g == old else g for g in group]
    ids = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            ids[g] = min(i, ids.get(g, i))
    return sorted(((i, len(s), ids.get(g, i)) for (i, _), s, g in zip(rows, sets, group)), key=str)


def made_up(seed, n=160):
    """Chains of edited copies, exact copies, texts with a common passage, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcde", k=rng.randint(1, 4)))
    passage, rows = " ".join(word() for _ in range(30)), []
    for k in range(n):
        if rows and rng.random() < 0.7 and rows[-1][1]:
            words = rng.choice(rows[-8:])[1].split() or ["x"]
            for _ in range(rng.randint(0, max(1, len(words) // 25))):
                words[rng.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(rng.randint(1, 120))]
        rows.append((k, " ".join(words) + (f" {passage}" if rng.random() < 0.2 else "")))
    odd = [(n, None), (n + 1, ""), (None, rows[0][1]), (5, rows[5][1]), (3, "one id twice"), (n + 2, " \n"), (n + 3, "ONE id\ttwice"), (None, "alone")]
    return rows + odd


@pytest.mark.parametrize("seed, size, percent, frequent", [(1, 4, 85, 1 << 18), (2, 5, 80, 20), (3, 2, 60, 0)])
def test_same_groups_as_all_pairs(spark, monkeypatch, seed, size, percent, frequent):
    monkeypatch.setattr(N, "FREQUENT_WORDS", frequent)
    rows = made_up(seed)
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, component int")
    got = N.near_duplicates(docs, size, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == plain(rows, size, percent)


def test_large_groups_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(N, "SMALL_GROUP", 1)
    monkeypatch.setattr(N, "BLOCK_SHINGLES", 500)
    rows = made_up(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = N.near_duplicates(docs, 3, 70).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == plain(rows, 3, 70)


def test_shared_counts():
    rng = random.Random(6)
    a, b = ([N.np.array(rng.choices(range(9000), k=rng.randrange(9000)), int) for _ in range(4)] for _ in "ab")
    assert N.shared_counts(a, b).tolist() == [[len(set(x.tolist()) & set(y.tolist())) for y in b] for x in a]


def test_whole_documents(spark):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{FOLDER}/documents.parquet").collect()]
    assert sorted(map(tuple, N.document_components(spark, FOLDER).collect()), key=str) == plain(rows, 4, 85)


def test_one_document_of_each_group_stays(spark):
    rows = made_up(4)
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, component int")
    kept = N.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in kept.collect()]
    groups = {g for _, n, g in plain(rows, 5, 80) if n and g is not None}
    assert {i for i, t in kept if i is not None and (t or "").strip()} == groups
    assert (None, "alone") in kept and len([1 for _, t in kept if not (t or "").strip()]) == 3
    # Two unlike texts have the id 3, and each stands for a group of its own.
    assert sorted(t for i, t in kept if i == 3) == sorted([rows[3][1], "one id twice"])
    assert len(kept) == len(set(kept)) == len(groups) + 5


def test_unlike_texts_without_an_id_or_with_the_same_one_stay(spark):
    rows = [(None, "one text"), (None, "quite another"), (7, "a third"), (7, "and the last of them"), (None, "One  text")]
    kept = N.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower().split()) for r in kept) == sorted((i or 0, t.split()) for i, t in rows[:4])


def test_only_the_groups_stay_stored(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(N, "run_dir", lambda spark, job: str(tmp_path))
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e f"), (3, "g")], "doc_id long, text string")
    got = N.near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 1), (3, 3)]
    assert os.listdir(tmp_path) == ["groups"]


def test_parities_never_rule_out_a_similar_set():
    rng = N.np.random.default_rng(8)
    for n in (1, 7, 40, 900):
        shingles = rng.integers(0, 1 << 63, n, N.np.uint64)
        for lost in range(N.missing(n, 80) + 1):
            sides = []
            for part in (shingles, shingles[lost:]):
                length = int(N.longer_prefix(len(part), 80))
                sides.append(N.parity_bits(N.np.sort(part)[:length], len(part)))
            assert N.differences(sides[:1], sides[1:])[0, 0] <= N.most_different(n, n - lost, 80)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert N.near_duplicates(docs).collect() == N.drop_near_duplicates(docs).collect() == []
