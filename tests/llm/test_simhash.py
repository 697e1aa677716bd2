"""Fingerprints and components against direct definitions over every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from gridpanel.llm import simhash
from gridpanel.llm.components import connected_components


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def roots(pairs, nodes):
    root = {n: n for n in nodes}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def brute(prints, distance):
    return [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance]


def clustered(rng, count):
    """Fingerprints in tight clusters and some far from all others."""
    out = {0, (1 << 64) - 1}
    while len(out) < count:
        base = rng.getrandbits(64)
        out |= {base} | {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(9)) for _ in range(rng.choice([0, 1, 30]))}
    return sorted(out)


def test_fingerprint_matches_definition():
    texts = [None, "", " \t", "One", "one TWO", "a b c", "É é Ü ü x y z", "a b c " * 9, "q w e r t y " * 40_000]
    for text in texts:
        assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_trie_join_finds_exactly_the_near_pairs():
    prints = np.array(clustered(random.Random(2), 400), np.uint64)
    for distance in (0, 1, 2, 5):
        found = [p for a, b in simhash.trie_join(np.zeros(len(prints), int), prints, distance) for p in zip(prints[a].tolist(), prints[b].tolist())]
        assert sorted(found) == sorted(brute(prints.tolist(), distance))


def test_links_connect_what_is_near_with_and_without_division(spark):
    prints = clustered(random.Random(3), 300)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    want = roots([(signed(a), signed(b)) for a, b in brute(prints, 2)], map(signed, prints))
    for subtree in (1000, 60):
        links = [tuple(r) for r in simhash.near_links(df, subtree=subtree).collect()]
        assert roots(links, map(signed, prints)) == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101 + i) for i in range(50)] + [(7, 7), (200, 199)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: r for n, r in roots(links, {x for pair in links for x in pair}).items() if n != r}
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_job_and_filter(spark, tmp_path, odd_documents):
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(200)) for _ in range(5)]
    rows = [(i, base[i % 5] + (" end" if i > 20 else "")) for i in range(30)] + [(40, None), (41, ""), (41, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = simhash.near_duplicate_components(spark, str(tmp_path)).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = roots([(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2], prints)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted((i, f"{prints[i]:016x}", want[i]) for i, _ in rows)
    kept = simhash.keep_one(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = sorted(str(r.doc_id) for r in kept.collect())
    assert ids == ["1", "2", "5", "7", "None"]
    assert simhash.keep_one(odd_documents.limit(0)).count() == 0
