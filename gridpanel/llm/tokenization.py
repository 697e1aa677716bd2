"""Encode and decode text with byte-pair encoding compiled into a deterministic automaton.

The automaton reads tokens and accepts exactly the correct tokenizations of a word.  It starts with one
state that any single character leads back to.  Each merge (u, v) -> w then adds a gadget: the state
reached by u is split off without its v arc, and w gets an arc from every state that allowed u, to where
u v used to lead.  An accepted path is unique, so a word is encoded by following arcs that spell it, and
decoded by emitting the labels of its arcs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from bisect import bisect
from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from gridpanel.llm.rows import annotate
from gridpanel.sources.tables import read_table

WORD_END = "</w>"
#: Distinct words whose ids a worker remembers before it starts anew.
REMEMBERED = 200_000

FOUND = StructType([StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())])


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from 256 on.
    """
    spare = iter(range(256, 512))
    return [chr(b if 33 <= b <= 126 or 161 <= b <= 255 and b != 173 else next(spare)) for b in range(256)]


def borders(mask: int) -> array:
    """Where the runs of equal bits of ``mask`` begin and end, from the lowest bit up.

    A bit is set if an odd number of borders lie at or below it.
    """
    changes, found = mask ^ mask << 1, array("I")
    data = changes.to_bytes(changes.bit_length() // 8 + 1, "little")
    for byte in np.flatnonzero(np.frombuffer(data, np.uint8)).tolist():
        found.extend(byte * 8 + bit for bit in range(8) if data[byte] >> bit & 1)
    return found


class Automaton:
    """The tokenizations of single words, as states and token arcs."""

    START, FINAL = 0, -1

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        pairs = [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in merges]
        started = defaultdict(list)  # tokens by the token they start with, oldest first
        for u, _, w in pairs:
            started[u].append(w)
        made = {w for _, _, w in pairs}
        letters = [i for t, i in vocabulary.items() if i not in made and len(t.removesuffix(WORD_END)) == 1]
        # Numbered so that a token and the later tokens that start with it are neighbours.
        place, end, todo = {}, {}, letters[::-1]
        while todo:
            token = todo.pop()
            if token < 0:
                end[~token] = len(place)
                continue
            place[token] = len(place)
            todo += [~token, *started[token]]
        word_ends = {i for t, i in vocabulary.items() if t.endswith(WORD_END) and t != WORD_END}
        target = dict.fromkeys(letters, self.START) | dict.fromkeys(word_ends, self.FINAL)
        states = [(1 << len(place)) - 1]  # each state is a bit mask of the tokens that have an arc
        users = [1 + len(letters)]
        edge = dict(end)  # where the tokens made so far from a token begin
        for u, v, w in pairs:
            state, after = target[u], target[v]
            if states[state] >> place[v] & 1:
                if users[state] > 1 or u == v:
                    users[state] -= 1
                    target[u] = len(states)
                    states.append(states[state])
                    users.append(1)
                # Tokens made later from v start with it, so they lose their arcs here as well.
                states[target[u]] &= ~((1 << edge[v]) - (1 << place[v]))
            target[w] = after
            edge[u] = place[w]
            if after != self.FINAL:
                users[after] += 1
        self.arcs = [borders(mask) for mask in states]  # few runs each, so far smaller than the masks
        self.target, self.place = target, place
        self.inner = {t: i for t, i in vocabulary.items() if i in place and i not in word_ends}
        self.last = {t.removesuffix(WORD_END): i for t, i in vocabulary.items() if i in word_ends}
        self.reach = defaultdict(int)  # the longest token that starts with these four characters
        for token in chain(self.inner, self.last):
            self.reach[token[:4]] = max(self.reach[token[:4]], len(token))

    def encode(self, word: str) -> tuple[int, ...]:
        """Token ids of the one accepted path that spells ``word``, written in byte characters."""
        arcs, target, place, inner, last, reach = self.arcs, self.target, self.place, self.inner, self.last, self.reach
        n, at, state, size = len(word), 0, self.START, len(word)
        path, dead = [], set()
        while at < n:
            size = min(size, n - at, reach.get(word[at:at + 4], 3))
            while size:
                end = at + size
                token = (last if end == n else inner).get(word[at:end])
                if token is not None and end not in dead and bisect(arcs[state], place[token]) & 1:
                    break
                size -= 1
            if size:
                path.append((token, at, state))
                at, state, size = end, target[token], n
            else:
                dead.add(at)
                end = at
                _, at, state = path.pop()
                size = end - at - 1
        return tuple([step[0] for step in path])


class Tokenizer:
    """Normalises a text, splits it into words and runs the automaton over each."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self.special.items()}
        self.split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.known: dict[str, tuple[int, ...]] = {}  # lives as long as the worker that holds the tokenizer


class Coder:
    """Encodes whole texts, remembering the ids of words it has met."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.pieces = regex.compile(tokenizer.split).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, tokenizer.special)) + ")")
        self.characters = byte_characters()
        self.known = tokenizer.known

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        characters, encode = self.characters, self.tokenizer.automaton.encode
        if chunk.isascii() and chunk.isalpha():
            return encode(chunk)
        return tuple(chain.from_iterable(
            encode("".join([characters[b] for b in piece.encode()])) for piece in self.pieces(chunk)))

    def _plain(self, text: str) -> list[int]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # sigma has one lower case here
        text = text.lower()
        # The file's pattern does not count the four separator controls as white space; str.split does.
        chunks = [text] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for chunk in chunks:
            if chunk not in known:
                known[chunk] = self._chunk(chunk)
        return list(chain.from_iterable(map(known.__getitem__, chunks)))

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; the special tokens' own strings become those tokens."""
        if "<|" not in text:
            return self._plain(text)
        special = self.tokenizer.special
        return [i for part in self.special.split(text) for i in ([special[part]] if part in special else self._plain(part))]

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, separated by spaces: the file names no decoder that would join them."""
        return " ".join(map(self.tokenizer.labels.__getitem__, ids))


def tokenize(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``row`` (the columns ``keep``, by default all) and ``found`` with ``ids`` and ``decoded``.
    Null and empty texts, and those of white space alone, have no ids and decode to the empty text.
    The automaton is built once and sent to the tasks; its size depends on the vocabulary alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Tokenizer(tokenizer_file))

    def start():
        coder = Coder(shared.value)

        def work(texts):
            ids = [coder.encode((t or b"").decode("utf-8", "replace")) for t in texts]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            flat = np.fromiter(chain.from_iterable(ids), np.int32, int(offsets[-1]))
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)), pa.array(map(coder.decode, ids), pa.string())]

        return work

    return annotate(docs, text, docs.columns if keep is None else keep, FOUND, start)


def word_tokenizer_file() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: how many tokens it takes, with digests of the ids and of the decoded text.

    The digests let two runs, or two tokenizer versions, be compared without storing the tokens.
    """
    found = tokenize(read_table(spark, sf_dir, "documents"), word_tokenizer_file(), keep=["doc_id"])
    return found.select(
        "row.doc_id", F.size("found.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("found.ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("found.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every document with its token ids in the column ``token_ids``, which replaces one of that name."""
    keep = [c for c in docs.columns if c != "token_ids"]
    return tokenize(docs, tokenizer_file, keep=keep).select("row.*", F.col("found.ids").alias("token_ids"))
