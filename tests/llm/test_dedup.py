"""Exact, near and passage deduplication against direct searches over small made-up documents."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from dimforge.llm import exact_dedup, near_vectors, repeated_passages
from dimforge.llm.common import components
from tests.llm.corpus import frame, key, rows


def groups_by_links(n, links):
    """Component of each of n items."""
    group = list(range(n))
    for a, b in links:
        old, new = group[a], group[b]
        group = [new if g == old else g for g in group]
    return group


def test_exact_groups(spark):
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for r in rows()]
    ids = defaultdict(list)
    for r, t in zip(rows(), texts):
        ids[t].append(r[0])
    want = sorted(((r[0], min((i for i in ids[t] if i is not None), default=None), len(ids[t]), hashlib.sha256(t.encode()).hexdigest())
                   for r, t in zip(rows(), texts)), key=key)
    found = exact_dedup.text_groups(frame(spark)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=key) == want
    assert sum(r.kept for r in found) == len(ids)
    kept = exact_dedup.drop_exact_copies(frame(spark))
    assert kept.columns == frame(spark).columns and kept.count() == len(ids)
    assert exact_dedup.text_groups(frame(spark, [])).count() == 0


def test_repeated_passages(spark):
    texts = [(r[1] or "").encode().split() for r in rows()]
    seen = Counter(tuple(w[i:i + 35]) for w in texts for i in range(len(w) - 34))
    want = []
    for r, words in zip(rows(), texts):
        gone = {k for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for k in range(i, i + 35)}
        want.append((r[0], len(words), len(gone)))
    found, changed = repeated_passages.remove_repeated(frame(spark))
    assert sorted(((r.doc_id, r.n_words, r.n_removed) for r in found.collect()), key=key) == sorted(want, key=key)
    by_id = {r[0]: w for r, w in zip(rows(), texts)}
    removed = {i: n for i, _, n in want}
    assert all(len(r.kept_text.split()) == len(by_id[r.doc_id]) - removed[r.doc_id] for r in changed.collect() if r.doc_id)
    assert repeated_passages.remove_repeated(frame(spark, []))[0].count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 16))
    vectors = [centres[i % 40] + rng.normal(size=16) * (0.02 if i % 3 else 0.12) for i in range(400)]
    data = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    data += [(400, data[0][1], 0), (401, data[0][1], None), (402, None, 0), (403, [0.0] * 16, 0), (404, [float("nan")] * 16, 0), (405, [None] * 16, 0)]
    found = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in data[:401]}
    links = [(a, b) for a in range(401) for b in range(a) if data[a][2] == data[b][2] and unit[a] @ unit[b] >= 0.98]
    degree = Counter(i for pair in links for i in pair)
    assert len(found) == 406 and all(found[i].n_links <= degree[i] for i in range(401))
    assert sum(r.n_links for r in found.values()) >= 0.95 * 2 * len(links)
    assert all(found[i].n_links == 0 and found[i].kept for i in range(401, 406)) and found[400].component_id == 0


def test_near_copies_of_one_vector_in_a_third_of_the_rows(spark):
    rng = np.random.default_rng(4)
    vectors = np.vstack([rng.normal(size=64) + 0.1 * rng.normal(size=(500, 64)), rng.normal(size=(1000, 64))])
    data = [(i, v, 0) for i, v in enumerate(vectors.tolist())]
    found = near_vectors.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = int((unit @ unit.T >= 0.98).sum()) - len(unit)
    assert links > 200_000 and 0.99 * links <= sum(r.n_links for r in found) <= links


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}
    for few in ([], [(1, 1)]):
        assert components(spark.createDataFrame(few, "a long, b long")).count() == 0
