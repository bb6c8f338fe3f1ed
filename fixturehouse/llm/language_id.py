"""Language identification by cross-parsing. A suffix automaton of sample text per
language finds the longest match at each point of a document; the document is cut
into such phrases, and the language that needs the fewest, normalised by sample
and text length, wins."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturehouse.llm.batches import map_texts

#: Bytes told apart in each language, the most frequent of its sample; all others count as one.
SYMBOLS = 64
#: Left out of every text: ASCII characters that are neither letters nor white space.
IGNORED = bytes(b for b in range(128) if not chr(b).isalpha() and not chr(b).isspace())
SPACES = bytes.maketrans(b"\t\n\r\v\f", b"     ")
#: Texts are parsed in blocks of this many bytes, side by side; a phrase ends with its block.
BLOCK = 512


def suffix_automaton(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions [state, symbol] of the automaton that reads every substring
    of ``codes``. Where a match can't go on, the entry is ~state: the state after
    starting anew with this symbol."""
    following, link, length = [{}], [-1], [0]
    last = 0
    for c in codes.tolist():
        new, at = len(following), last
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        while at >= 0 and c not in following[at]:
            following[at][c] = new
            at = link[at]
        if at >= 0:
            target = following[at][c]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                twin = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = twin
                while at >= 0 and following[at].get(c) == target:
                    following[at][c] = twin
                    at = link[at]
        last = new
    anew = np.zeros(symbols, np.int32)
    for c, state in following[0].items():
        anew[c] = state
    table = np.tile(~anew, (len(following), 1))
    for state, row in enumerate(following):
        table[state, list(row)] = list(row.values())
    return table


def plain(text: str) -> bytes:
    """Small letters and spaces."""
    return text.lower().encode().translate(SPACES, IGNORED)


class Parser:
    """Cross-parses texts against one automaton per language."""

    def __init__(self, samples: dict[str, str]):
        raw = {lang: np.frombuffer(plain(text), np.uint8) for lang, text in sorted(samples.items())}
        self.langs, self.codes, self.tables = list(raw), [], []
        for sample in raw.values():
            counts = np.bincount(sample, minlength=256)
            common = np.argsort(-counts, kind="stable")[:min(SYMBOLS - 1, np.count_nonzero(counts))]
            code = np.zeros(256, np.uint8)
            code[common] = np.arange(1, len(common) + 1)
            self.codes.append(code)
            self.tables.append(suffix_automaton(code[sample], SYMBOLS).ravel())
        self.weight = np.array([math.log2(len(x) + 2) for x in raw.values()])

    def entropy(self, texts: list[str]) -> np.ndarray:
        """[text, language]: phrases times log of the sample length, per byte."""
        raw = [plain(t) for t in texts]
        sizes = np.array([len(t) for t in raw])
        joined = np.frombuffer(b"".join(raw), np.uint8)
        blocks = -(-sizes // BLOCK)
        owner = np.repeat(np.arange(len(raw)), blocks)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        start = (np.cumsum(sizes) - sizes)[owner] + nth * BLOCK
        size = np.minimum(sizes[owner] - nth * BLOCK, BLOCK)
        order = np.argsort(-size, kind="stable")
        owner, start, size = owner[order], start[order], size[order]
        state = np.zeros((len(self.tables), len(owner)), np.int64)
        phrases = np.ones((len(self.tables), len(owner)), np.int32)
        for step in range(size[0] if len(size) else 0):
            live = int(np.searchsorted(-size, -step, side="left"))  # blocks longer than step
            byte = joined[start[:live] + step]
            for k, (code, table) in enumerate(zip(self.codes, self.tables)):
                to = table[state[k, :live] * SYMBOLS + code[byte]]
                ended = to >> 31
                phrases[k, :live] -= ended
                state[k, :live] = to ^ ended
        total = np.array([np.bincount(owner, p, len(raw)) for p in phrases]).T.reshape(len(raw), len(self.tables))
        return total * self.weight / np.maximum(sizes, 1)[:, None]


def language_samples(labelled: DataFrame, key: str, text: str, lang: str, sample_docs: int, excerpt_chars: int, sample_chars: int) -> dict[str, str]:
    """At most ``sample_chars`` characters for each language, from the middle of the
    labelled documents that come first in the order of a hash of their key."""
    text = F.col(text)
    start = F.greatest(F.lit(1), F.floor((F.length(text) - excerpt_chars) / 2).cast("int"))
    pick = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "part")
    rows = (labelled.filter(F.col(lang).isNotNull() & text.rlike(r"\p{L}"))
            .select(F.col(lang).alias("lang"), F.col(key).alias("key"), F.substring(text, start, F.lit(excerpt_chars)).alias("part"))
            .withColumn("n", F.row_number().over(pick)).filter(F.col("n") <= sample_docs).collect())
    samples: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["n"])):
        samples[row["lang"]] = (samples.get(row["lang"], "") + row["part"] + "\n")[:sample_chars]
    return samples


def identify(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
             sample_docs: int = 200, excerpt_chars: int = 400, sample_chars: int = 24_000) -> DataFrame:
    """One row per row of ``docs``: key, ``lang_pred`` and ``score`` (0 to 1, the
    share by which the winner needs fewer phrases than the runner-up).

    Languages are learnt from the text and language of ``labelled`` alone. A text
    that is null or has no letter is ``und`` with score 0, as is every text when
    nothing is labelled. Ties go to the language first in the alphabet.

    What is learnt is bounded, since every worker holds it, at some 500 bytes a character:
    per language ``sample_docs`` labelled documents, ``excerpt_chars`` characters of each and
    ``sample_chars`` in all. Predictions read whole texts."""
    samples, parser = language_samples(labelled, key, text, lang, sample_docs, excerpt_chars, sample_chars), []
    kind = docs.schema[key].dataType.simpleString()

    def predict(keys, texts):
        if not parser and samples:
            parser.append(Parser(samples))
        known = [i for i, t in enumerate(texts) if t and samples and any(map(str.isalpha, t))]
        langs, scores = ["und"] * len(texts), [0.0] * len(texts)
        if known:
            cost = parser[0].entropy([texts[i] for i in known])
            best = cost.argmin(axis=1)
            ranked = np.sort(np.column_stack([cost, np.full(len(cost), np.inf)]), axis=1)
            for i, b, s in zip(known, best.tolist(), (1 - ranked[:, 0] / ranked[:, 1]).tolist()):
                langs[i], scores[i] = parser[0].langs[b], s
        return [keys, langs, scores]

    return map_texts(docs, [key, text], predict, f"`{key}` {kind}, lang_pred string, score double")
