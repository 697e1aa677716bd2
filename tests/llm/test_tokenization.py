"""Token ids and decoded text against the tokenizers library on the same vocabulary file."""

from __future__ import annotations

import os
import pickle
import random

import pytest
from tokenizers import Tokenizer as Reference

from gridpanel.llm import tokenization as tok
from gridpanel.sources.tables import read_table


@pytest.fixture(scope="module")
def path(tokenizers_dir):
    return os.path.join(tokenizers_dir, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def reference(path):
    return Reference.from_file(path)


def texts():
    rng = random.Random(5)
    letters = "aaaabbeiinnoorstth'’.!?*-_ \n\t \x1ć éÉßİΣσçñİ漢字🙂0123²Ⅷ<|>"
    made = ["".join(rng.choice(letters) for _ in range(rng.randrange(0, 60))) for _ in range(3000)]
    made += ["".join(rng.choice("aeinst") for _ in range(30)) for _ in range(500)]
    return made + ["", "a" * 999, "ha" * 5000, "<|startoftext|>Hi<|endoftext|> x<|ENDOFTEXT|>", "I'll we've IT'S", "ΟΔΟΣ", "é \x00\x85z", "…" * 300]


def test_every_id_and_decoding_matches_the_library(path, reference):
    coder = tok.Coder(tok.Tokenizer(path))
    for text in texts():
        want = reference.encode(text, add_special_tokens=False).ids
        assert coder.encode(text) == want, repr(text)
        assert coder.decode(want) == reference.decode(want, skip_special_tokens=False)


def test_stored_documents(spark, sf001, path, reference):
    docs = read_table(spark, sf001, "documents")
    rows = tok.tokenize(docs, path, keep=["text"]).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.found.ids == reference.encode(r.row.text or "", add_special_tokens=False).ids


def test_odd_rows_and_clashing_columns(spark, odd_documents, path):
    out = tok.token_ids(odd_documents, path)
    assert out.columns == [*odd_documents.columns, "token_ids"]
    got = {(r.doc_id, r.text and r.text[:5]): r.token_ids for r in out.collect()}
    assert got[2, None] == got[3, ""] == got[4, "   \n\t "[:5]] == []
    assert out.count() == odd_documents.count()
    assert tok.token_ids(out.limit(0), path).columns == out.columns


def test_borders_tell_the_bits_of_a_mask():
    rng = random.Random(3)
    for mask in [0, 1, (1 << 70) - 1, *(rng.getrandbits(90) & rng.getrandbits(90) for _ in range(50))]:
        found = tok.borders(mask)
        assert [tok.bisect(found, k) & 1 for k in range(100)] == [mask >> k & 1 for k in range(100)]


def test_the_tokenizer_that_every_worker_loads_is_small(path):
    assert len(pickle.dumps(tok.Tokenizer(path))) < 10 << 20
