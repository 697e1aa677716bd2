"""Removed bytes against a dictionary of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from gridpanel.llm import repeated_passages as rp


def brute(texts, length=rp.LENGTH):
    bodies = [(t or "").encode() for t in texts]
    uses = Counter(b[i:i + length] for b in bodies for i in range(len(b) - length + 1))
    out = []
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if uses[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(b), sum(gone), runs, hashlib.sha256(bytes(c for c, g in zip(b, gone) if not g)).hexdigest()))
    return out


def texts():
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (30, 40, 45, 50, 60, 200)]
    made = [" ".join(rng.choice([text(rng.randrange(1, 50)), rng.choice(shared)]) for _ in range(rng.randrange(1, 8))) for _ in range(60)]
    long = made[3] * 2 + text(300)
    edited = [long[:k] + "#" + long[k + 1:] for k in rng.sample(range(len(long)), 8)]
    return made + edited + [long, long, None, "", "short", "a" * 199, "b" * 200, "c" * 201, "ab" * 300, text(5) + "c" * 250, "x" * 190 + shared[4]]


def test_matches_brute_force(spark, tmp_path):
    rows = list(enumerate(texts()))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(tuple(r) for r in rp.unique_bytes(spark, str(tmp_path)).collect())
    assert got == [(i, *want) for (i, _), want in zip(rows, brute([t for _, t in rows]))]


def test_parts_of_long_texts_meet(monkeypatch):
    text = random.Random(1).randbytes(5000)
    whole = [(b, e) for _, b, e, _ in rp.segments(text)]
    assert whole[0][0] == 0 and whole[-1][1] == len(text) - rp.LENGTH + 1
    monkeypatch.setattr(rp, "PART", 700)
    parts = [(b, e) for _, b, e, _ in rp.segments(text)]
    assert all(a[1] == b[0] for a, b in zip(parts, parts[1:])) and parts[-1][1] == whole[-1][1]


def test_common_extension_survives_colliding_hashes():
    suffixes = rp.Suffixes([b"abcXdef", b"abcYdef"], [0, 0])
    suffixes.sums = [0] * len(suffixes.sums)
    assert suffixes.after(0, 1) == 3


def test_no_rows(spark, odd_documents):
    assert rp.remove_passages(odd_documents.limit(0)).count() == 0
    assert rp.remove_passages(odd_documents).count() == odd_documents.count()
