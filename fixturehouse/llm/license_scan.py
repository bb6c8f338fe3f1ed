"""Finds license notices in documents, by the places of rare words.

Of each notice, the words that fewest documents hold are indexed with their position.
A document's own rare words, rarest first, name the places where a notice would begin;
what several of them agree on is checked word by word. A notice counts where its key
phrase stands and enough of its other words are in their places."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fixturehouse.llm.batches import map_texts, slices, summed

#: A-Z made small, and a space for every ASCII character but digits and letters.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """``key`` must stand in the notice's ``text`` and be found in full; both in small letters, words parted by spaces."""
    label: str
    key: str
    text: str = ""

    @property
    def words(self) -> list[bytes]:
        return (self.text or self.key).encode().split()


#: Phrases that are a license statement by themselves.
PHRASES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)
#: How common licenses are stated; the text is the start of their usual notice.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Notice("apache-2", "apache license", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Notice("isc", "for any purpose with or without fee", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Notice("mpl", "mozilla public license", "this source code form is subject to the terms of the mozilla public license"),
    Notice("gpl", "gnu general public license"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("unlicense", "free and unencumbered software released into the public domain"),
    Notice("cc0", "waived all copyright and related", "to the extent possible under law the author has waived all copyright and related or neighboring rights"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
    Notice("cc-by", "creative commons attribution"),
    Notice("all-rights-reserved", "all rights reserved"),
)
#: Words of a notice that are indexed, and how many must agree on its place. A notice of
#: fewer different words needs all of them.
RARE, AGREE = 4, 2


def document_frequencies(docs: DataFrame, vocabulary: list[bytes]) -> np.ndarray:
    """In how many documents each word of the vocabulary occurs."""
    known = dict(zip(vocabulary, range(len(vocabulary))))

    def count(batch):
        seen = Counter(w for part in slices([batch], 0) for t in part.column(0).to_pylist() if t
                       for w in known.keys() & t.encode().translate(WORDS).split())
        return np.array([seen[w] for w in vocabulary], float)

    return summed(docs, count, len(vocabulary))


class Index:
    """Postings (notice, position) of the rare words of notices."""

    def __init__(self, notices: list[tuple[Notice, bool]], frequency: dict[bytes, float], share: float):
        self.notices, self.share = notices, share
        self.words = [n.words for n, _ in notices]
        self.keys = [(words, key, next(i for i in range(len(words)) if words[i:i + len(key)] == key))
                     for words, key in ((n.words, n.key.encode().split()) for n, _ in notices)]
        self.postings, self.agree = defaultdict(list), []
        for i, words in enumerate(self.words):
            first = {w: p for p, w in reversed(list(enumerate(words)))}
            rare = sorted(first, key=lambda w: (frequency[w], w))[:RARE]
            self.agree.append(AGREE if len(words) > len(self.keys[i][1]) else len(rare))
            for word in rare:
                self.postings[word].append((i, first[word]))
        self.order = {w: k for k, w in enumerate(sorted(self.postings, key=lambda w: (frequency[w], w)))}

    def places(self, words: list[bytes]) -> list[tuple[str, int, float, bool]]:
        """(label, first word, share of the notice's words, is a phrase) of every notice in a text."""
        held = defaultdict(list)
        for at, word in enumerate(words):
            if word in self.order:
                held[word].append(at)
        votes, found = Counter(), []
        for word in sorted(held, key=self.order.get):
            for notice, position in self.postings[word]:
                votes.update((notice, at - position) for at in held[word])
        for (i, start), n in votes.items():
            notice, exact = self.notices[i]
            text, key, at = self.keys[i]
            if n < self.agree[i] or start + at < 0 or words[start + at:start + at + len(key)] != key:
                continue
            same = sum(a == b for a, b in zip(text[max(-start, 0):], words[max(start, 0):])) / len(text)
            if same >= self.share:
                found.append((notice.label, max(start, 0), same, exact))
        return sorted(found, key=lambda p: (p[1], p[0], p[2], p[3]))


def find_licenses(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES, share: float = 0.6,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``n_words``, and ``places``, an array of every phrase
    and notice found with its label, ``start`` (word, from 0), ``share`` of its words
    that are in their places, and ``exact``, true for phrases, which are found in full.

    Only A-Z are made small; words are runs of ASCII digits and letters and all
    characters beyond ASCII. Null and empty texts have no words and no places, repeated
    rows are scanned again, and other columns are not read."""
    known = [(n, True) for n in phrases] + [(n, False) for n in notices]
    vocabulary = sorted({w for n, _ in known for w in n.words})
    index = Index(known, dict(zip(vocabulary, document_frequencies(docs.select(text), vocabulary))), share)

    def scan(keys, texts):
        words = [(t or "").encode().translate(WORDS).split() for t in texts]
        places = [[dict(zip(("label", "start", "share", "exact"), p)) for p in index.places(w)] for w in words]
        return [keys, list(map(len, words)), places]

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(docs, [key, text], scan, f"`{key}` {kind}, n_words long, places array<struct<label: string, start: bigint, share: double, exact: boolean>>")
