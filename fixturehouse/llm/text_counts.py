"""Counts that describe one text: words, symbols, repetition, letter cases."""

from __future__ import annotations

from collections import Counter

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
NOT_UPPER = bytes(set(range(256)) - set(UPPER))
NOT_DIGIT = bytes(set(range(256)) - set(b"0123456789"))
NOT_LETTER = bytes(set(range(128)) - set(UPPER) - set(LOWER))

#: name and type of each count, in the order of ``profile``
COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, "
          "n_distinct long, n_upper long, n_letters long, n_digits long, n_exclaims long, n_bytes long")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, total, covered = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if seen[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def profile(text: str | None) -> tuple[int, ...]:
    """The values of COUNTS. Words are runs of anything but ASCII white space."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, " \t\n\r\v\f")), sum(map(raw.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), len(set(words)),
            len(raw.translate(None, NOT_UPPER)), len(raw.translate(None, NOT_LETTER)),
            len(raw.translate(None, NOT_DIGIT)), raw.count(b"!"), len(raw))
