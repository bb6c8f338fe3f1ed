"""Token counts for byte-level BPE with word ends, by rank-synchronous merging:
all new pre-tokens of a batch lie in one ragged numpy array, and each step merges
every sequence's lowest-ranked pair at once; the symbols left are counted."""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from fixturehouse.llm.batches import map_texts

#: Bytes of counted words that one worker remembers between slices; then it starts afresh.
MEMORY = 64 << 20
#: What a remembered word takes besides its letters.
ENTRY = 180
#: Longer words, such as paragraphs without spaces, are forgotten after their slice.
LONGEST = 256


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: printable Latin-1 bytes stand for themselves, the others take
    the code points from 256 on, in order."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Counter:
    """Counts the tokens of words by the tokenizer definition in ``source``."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([vocab[letters[b]] for b in range(256)])
        self.last = np.array([vocab[letters[b] + end] for b in range(256)])
        self.size = len(vocab)
        pairs = np.array([(vocab[a] * self.size + vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]])
        self.rank = np.argsort(pairs[:, 0], kind="stable")
        self.pair, self.made = pairs[self.rank, 0], pairs[:, 1]
        splits = [s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        self.pieces = regex.compile(splits[0].replace(r"\s", r"\p{White_Space}"))
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.known: dict[bytes, int] = {}
        self.held = 0

    def merged(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols each piece ends with."""
        sizes = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self.inner[raw]
        symbols[ends - 1] = self.last[raw[ends - 1]]
        counts, owner, never = sizes.copy(), np.repeat(np.arange(len(pieces)), sizes), len(self.made)
        while len(symbols) > 1:
            pair = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pair, pair), never - 1)
            rank = np.where((self.pair[at] == pair) & (owner[:-1] == owner[1:]), self.rank[at], never)
            rank = np.append(rank, never)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(symbols))))
            hit = (rank == lowest) & (rank < never)
            # in a run of overlapping pairs (a a a) the 1st, 3rd, ... merge
            place = np.arange(len(hit))
            before = np.maximum.accumulate(np.where(hit, -1, place))
            hit &= (place - before) % 2 == 1
            symbols[hit] = self.made[rank[hit]]
            counts -= np.bincount(owner[hit], minlength=len(counts))
            keep = np.append(True, ~hit[:-1]) & (lowest < never)  # finished sequences leave
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def learn(self, words: set[bytes]) -> None:
        pieces, owner, extra = [], [], []
        for i, word in enumerate(words):
            text = word.decode()
            extra.append(len(self.special.findall(text)) if "<" in text else 0)
            for part in self.special.split(text) if extra[-1] else [text]:
                plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                found = self.pieces.findall(plain.lower())
                pieces += [p.encode() for p in found]
                owner += [i] * len(found)
        counts = np.bincount(owner, self.merged(pieces), len(extra)) if pieces else np.zeros(len(extra))
        self.known.update(zip(words, (counts.astype(int) + extra).tolist()))

    def count(self, texts: list[bytes]) -> list[int]:
        split = [t.split() for t in texts]
        if new := set().union(*split) - self.known.keys():
            self.learn(new)
        counts = [sum(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > LONGEST:
                del self.known[word]
            else:
                self.held += len(word) + ENTRY
        if self.held > MEMORY:
            self.known.clear()
            self.held = 0
        return counts


@lru_cache(maxsize=1)
def counter_of(source: str) -> Counter:
    """The counter of a definition, made once in each worker and shared by its tasks."""
    return Counter(source)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``n_bytes`` of the UTF-8 text,
    ``n_tokens`` without begin or end tokens, and ``over_limit``.

    ``tokenizer`` is the path of a tokenizer definition (.json), read here and
    sent to the tasks. Null texts count as empty: 0 tokens. Special tokens
    written out in a text count as one each."""
    with open(tokenizer, encoding="utf-8") as file:
        source = file.read()
    kind = docs.schema[key].dataType.simpleString()

    def count(keys, texts):
        raw = [(t or "").encode() for t in texts]
        tokens = counter_of(source).count(raw)
        return [keys, [len(t) for t in raw], tokens, [n > limit for n in tokens]]

    return map_texts(docs, [key, text], count, f"`{key}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
