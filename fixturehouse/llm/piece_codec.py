"""SentencePiece BPE encoding without a merge queue. Aho-Corasick finds the
pieces that start at each position; the longest that is compatible with its left
neighbour is taken; positions from which no path leads on are marked in a
bitfield and never tried again. Two neighbours are compatible if merging their
joined text gives these two pieces again."""

from __future__ import annotations

import heapq
import re
from functools import lru_cache
from sys import getsizeof

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from fixturehouse.llm.batches import map_texts

SPACE = "▁"
#: Bytes of encoded words that one worker remembers. At half of that, it forgets those not met since the last time.
MEMORY = 64 << 20
#: Borders between two pieces that one worker remembers; then it starts afresh.
BORDERS = 1 << 17
#: Longer words, such as paragraphs without spaces, hardly come again and aren't remembered.
LONGEST = 64
#: What an entry takes besides its characters: a place in a dict, free ones included, and the heads of its objects.
ENTRY = 300
NEVER = float("-inf")


#: How texts are cut into words that are encoded one by one, finest first. The
#: first that leaves every piece of the vocabulary whole is used.
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
WORDS = (f"\n|{SPACE}*(?:[{LATIN}]+|[^{LATIN}{SPACE}\n]+)|{SPACE}+", f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+",
         f"(?s:{SPACE}*[^{SPACE}]+|{SPACE}+)")


class Codec:
    """Encoder and decoder for a model of kind BPE with byte fallback, identity
    normalisation and a space put before the text."""

    def __init__(self, model: bytes):
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(pieces.get_piece_size())
        self.ids = {pieces.id_to_piece(i): i for i in ids
                    if not (pieces.is_control(i) or pieces.is_byte(i) or pieces.is_unknown(i))}
        self.score = {p: pieces.get_score(i) for p, i in self.ids.items()}
        self.byte = [pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.raw = {i: p.encode() for p, i in self.ids.items()} | {i: bytes([b]) for b, i in enumerate(self.byte)}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces that go on past a space are not supported")
        self.words = next(w for w in map(re.compile, WORDS) if all(len(w.findall(p)) == 1 for p in self.ids))
        # for each piece, what stands at its left and right edge while it is merged
        # from letters, and the score of the merge that ends each state
        self.heads: dict[str, list] = {}
        self.tails: dict[str, list] = {}
        for piece in sorted(self.ids, key=len):
            if len(piece) == 1:
                self.heads[piece] = self.tails[piece] = [(piece, NEVER)]
            elif self.merge(piece) == [piece]:  # others never come out of merging
                (left, right), score = self.last, self.score[piece]
                self.heads[piece] = [*self.heads[left][:-1], (left, score), (piece, NEVER)]
                self.tails[piece] = [*self.tails[right][:-1], (right, score), (piece, NEVER)]
        valid = self.heads.keys()
        self.matches = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}
        for piece in valid:
            self.matches.add_word(piece, len(piece))
            self.shorter[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in valid), "")
        self.matches.make_automaton()
        self.known: dict[str, tuple[int, str, str]] = {}
        self.older: dict[str, tuple[int, str, str]] = {}
        self.held = 0
        self.borders: dict[tuple[str, str], bool] = {}

    def merge(self, text: str) -> list[str]:
        """Plain merging: the best-scored pair first, of equal ones the leftmost."""
        parts: list[str | None] = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue = [(-self.score[a + b], i, a, b) for i, (a, b) in enumerate(zip(text, text[1:])) if a + b in self.score]
        heapq.heapify(queue)
        while queue:
            _, i, a, b = heapq.heappop(queue)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j], after[i], self.last = a + b, None, after[j], (a, b)
            if after[j] < len(parts):
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and (pair := parts[left] + parts[right]) in self.score:
                    heapq.heappush(queue, (-self.score[pair], left, parts[left], parts[right]))
        return [p for p in parts if p is not None]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` leaves the border between them: the
        states at the border are gone through in the order of their merges."""
        tail = self.tails.get(left) or [(left, NEVER)]
        head = self.heads.get(right) or [(right, NEVER)]
        i = j = 0
        while True:
            (a, ends_a), (b, ends_b) = tail[i], head[j]
            across = self.score.get(a + b, NEVER)
            if across > ends_a and across >= ends_b:
                return False
            if ends_a == ends_b == NEVER:
                return True
            if ends_a >= ends_b:
                i += 1
            else:
                j += 1

    def split(self, word: str) -> list[str]:
        """The pieces of one word, by backtracking."""
        if word in self.heads:  # a whole piece that merging gives
            return [word]
        longest = [1] * len(word)  # a letter without a piece stands alone
        for end, size in self.matches.iter(word):
            longest[end + 1 - size] = size
        failed, chosen, at = bytearray(len(word) + 1), [], 0
        piece, borders = word[:longest[0]], self.borders
        while True:
            end = at + len(piece)
            fits = not failed[end]
            if fits and chosen and (fits := borders.get(border := (chosen[-1], piece))) is None:
                if len(borders) >= BORDERS:
                    borders.clear()
                fits = borders[border] = self.compatible(*border)
            if fits:
                chosen.append(piece)
                at = end
                if at == len(word):
                    return chosen
                piece = word[at:at + longest[at]]
            else:
                while not (piece := self.shorter.get(piece, "")):
                    failed[at] = 1
                    piece = chosen.pop()
                    at -= len(piece)

    def encode_word(self, word: str) -> list[int]:
        # runs of spaces have pieces of equal score, where order decides: merged plainly
        pieces = self.merge(word) if word.startswith(SPACE * 2) else self.split(word)
        ids = list(map(self.ids.get, pieces))
        if None in ids:  # letters without a piece are spelt out in bytes
            return [i for p, known in zip(pieces, ids) for i in ([self.byte[b] for b in p.encode()] if known is None else [known])]
        return ids

    def decode_word(self, ids: list[int]) -> str:
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")

    def look_up(self, word: str) -> tuple[int, str, str]:
        """(number of ids, ids joined by commas, decoded text) of one word."""
        if (found := self.known.get(word)) is None:
            if (found := self.older.get(word)) is None:
                ids = self.encode_word(word)
                found = len(ids), ",".join(map(str, ids)), self.decode_word(ids)
            if len(word) <= LONGEST:
                size = 2 * getsizeof(word) + len(found[1]) + ENTRY
                if self.held + size > MEMORY // 2:
                    self.older, self.known, self.held = self.known, {}, 0
                self.known[word] = found
                self.held += size
        return found

    def words_of(self, text: str) -> list[str]:
        return self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for w in self.words_of(text) for i in self.encode_word(w)]

    def decode(self, ids: list[int]) -> str:
        return self.decode_word(ids)[1:]


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> Codec:
    """The codec of a model, made once in each worker and shared by its tasks."""
    return Codec(model)


def encode_pieces(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``n_tokens``, ``ids`` (joined by commas)
    and ``decoded``, the text that the ids stand for.

    ``model`` is the path of a SentencePiece model, read here and sent to the
    tasks. No begin or end ids are added. A null text counts as empty."""
    with open(model, "rb") as file:
        source = file.read()
    kind = docs.schema[key].dataType.simpleString()

    def encode(keys, texts):
        codec, rows = codec_of(source), []
        for t in texts:
            counts, ids, decoded = zip(*map(codec.look_up, codec.words_of(t))) if t else ((), (), ())
            rows.append((sum(counts), ",".join(ids), "".join(decoded)[1:]))
        return [keys, *zip(*rows)]

    return map_texts(docs, [key, text], encode, f"`{key}` {kind}, n_tokens long, ids string, decoded string")
