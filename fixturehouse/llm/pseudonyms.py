"""Format-preserving pseudonyms for personal data. E-mail addresses, phone numbers,
IPv4 addresses, payment card numbers, IBANs, dates of birth and access tokens are
replaced by others of the same format, through a keyed Feistel permutation: equal
values stay equal in every document, different ones stay different."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

from fixturehouse.llm.batches import map_texts, slices

ROUNDS = 8
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Values are looked for in this order of alternatives, at the leftmost place.
PATTERN = re.compile(r"""
    (?P<email>(?<![\w.+-])[A-Za-z0-9_+-][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}(?!\w))
  | (?P<secret>\bAKIA[0-9A-Z]{16}\b | \bgh[pousr]_[A-Za-z0-9]{36}\b
      | (?<=[="':\ ])(?=[0-9A-Fa-f]*[0-9])(?:[0-9a-f]{40}|[0-9A-F]{40})\b)
  | (?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w))
  | (?P<iban>\b[A-Z]{2}\d{2}(?:\ ?[0-9A-Z]{4}){2,7}(?:\ ?[0-9A-Z]{1,3})?\b)
  | (?P<date>\b(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])\b)
  | (?P<phone>(?<![\w+])(?:\+\d{1,3}[\ .-]?)?\(\d{3}\)[\ .-]?\d{3}[\ .-]\d{4}(?!\w)
      | (?<![\w+])\+\d{1,3}(?:[\ .-]?\d{2,4}){2,4}(?!\w) | (?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-]))
  | (?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))
  | (?P<card>(?<![\w-])\d(?:[\ -]?\d){12,18}(?![\w-]))
""", re.VERBOSE | re.ASCII)
#: Texts without any of these hold none of the values.
HINT = re.compile(r"[0-9]|@|AKIA")
#: Kinds written in groups, so that other groups beside them look like a part of them.
ROWS = ("card", "iban")
#: Card numbers as the payment networks issue them, by first digits and length.
ISSUED = re.compile(r"""4(?:\d{12}|\d{15}|\d{18}) | (?:5[1-5]|2[2-7])\d{14} | 3[47]\d{13}
  | (?:3[05689]|5[06-9]|6\d|8[12])\d{11,17}""", re.VERBOSE | re.ASCII)
#: Card numbers as they are printed: in one piece, in fours, or as 4-6-5 and 4-6-4.
PRINTED = re.compile(r"\d+|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5}", re.ASCII)
#: The length of each country's IBANs.
IBAN_SIZES = {part[:2]: int(part[2:]) for part in """
    AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29
    ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20
    LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29
    PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20
    YE30""".split()}


def luhn_digit(digits: str) -> str:
    """The check digit that follows these digits of a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_check(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def permute(value: int, size: int, key: bytes, label: str) -> int:
    """A keyed permutation of 0 .. size - 1: an additive Feistel network on
    (value // width, value % width); results past the end are permuted again."""
    width = int(size ** 0.5) or 1
    while width * width < size:
        width += 1
    while True:
        left, right = divmod(value, width)
        for turn in range(ROUNDS):
            mixed = blake2b(f"{label}:{turn}:{right}".encode(), key=key, digest_size=16 + size.bit_length() // 8)
            left, right = right, (left + int.from_bytes(mixed.digest())) % width
        value = left * width + right
        if value < size:
            return value


def same_shape(text: str, key: bytes, label: str, hexadecimal: bool = False) -> str:
    """Digits, capitals and small letters permuted as one number; the rest stays."""
    sets = ([DIGITS + "abcdef", DIGITS + "ABCDEF"][text.isupper()],) if hexadecimal else (DIGITS, UPPER, LOWER)
    alphabets = [next((a for a in sets if c in a), None) for c in text]
    number, size = 0, 1
    for c, a in zip(text, alphabets):
        if a:
            number, size = number * len(a) + a.index(c), size * len(a)
    number = permute(number, size, key, f"{label}:{''.join(a[0] if a else '.' for a in alphabets)}") if size > 1 else 0
    out = []
    for c, a in zip(reversed(text), reversed(alphabets)):
        if a:
            number, digit = divmod(number, len(a))
            c = a[digit]
        out.append(c)
    return "".join(reversed(out))


def refill(shape: str, characters: str) -> str:
    """``shape`` with its letters and digits replaced in order."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The value that stands for ``value``, or None if it isn't a valid one."""
    if kind == "email":
        name, _, host = value.rpartition("@")
        host, _, top = host.rpartition(".")
        return f"{same_shape(name, key, 'name')}@{same_shape(host, key, 'host')}.{top}"
    if kind == "secret":
        start = 4 if value[:4] in ("AKIA", "ghp_", "gho_", "ghu_", "ghs_", "ghr_") else 0
        return value[:start] + same_shape(value[start:], key, kind, hexadecimal=not start)
    if kind == "ip":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, key, kind).to_bytes(4)))
    if kind == "date":
        try:
            day = date.fromisoformat(value).toordinal()
        except ValueError:
            return None
        first, last = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
        return date.fromordinal(first + permute(day - first, last - first + 1, key, kind)).isoformat()
    plain = "".join(c for c in value if c.isalnum())
    if kind == "card":
        if luhn_digit(plain[:-1]) != plain[-1] or plain == plain[0] * len(plain):
            return None
        body = same_shape(plain[:-1], key, kind)
        return refill(value, body + luhn_digit(body))
    if kind == "iban":
        country, account = plain[:2], plain[4:]
        if iban_check(country, account) != plain[2:4]:
            return None
        account = same_shape(account, key, kind)
        return refill(value, country + iban_check(country, account) + account)
    # phone and social security numbers: the country code stays
    country = re.match(r"\+\d{1,3}(?=\D)|", value).group()
    return country + refill(value[len(country):], same_shape(plain[len(country[1:]):], key, kind))


def _key(secret: str) -> bytes:
    return blake2b(secret.encode(), digest_size=32).digest()


def number_in(kind: str, value: str, key: bytes, sure: bool = False) -> tuple[str, str, bool] | None:
    """The card number or IBAN at the start of a row of groups, its pseudonym, and
    if it has the usual form. Other numbers or words may follow it in the row.

    Any digits pass a card's check one time in ten. So a part of a row must be issued
    or printed like a card number; with ``sure``, whatever is found must be both."""
    found = []
    for group in re.finditer(r"\w+", value):
        part = value[:group.end()]
        plain = re.sub("[ -]", "", part)
        if kind == "iban":
            known, usual = IBAN_SIZES.get(plain[:2]) == len(plain), len(plain) >= min(IBAN_SIZES.values())
            likely = usual
        else:
            known, printed = bool(ISSUED.fullmatch(plain)), bool(PRINTED.fullmatch(part))
            usual, likely = known and printed, len(plain) >= 13 and (known or printed)
        if usual or not sure and (likely or part == value):
            found.append((known, len(part), part, usual))
    for _, _, part, usual in sorted(found, reverse=True):
        if (new := pseudonym(kind, part, key)) is not None:
            return part, new, usual
    return None


def _key(secret: str) -> bytes:
    return blake2b(secret.encode(), digest_size=32).digest()


def replace_values(text: str, key: bytes) -> tuple[str, Counter]:
    """The text with its personal data replaced, and how many of each kind."""
    found: Counter = Counter()
    if not HINT.search(text):
        return text, found

    def usual_later(start: int, end: int) -> bool:
        """If a card number of the usual form starts at a later group before ``end``."""
        later = (PATTERN.match(text, start + group.start()) for group in re.finditer(r"(?<= )\w+", text[start:end]))
        return any(m and m.lastgroup == "card" and number_in("card", m.group(), key, sure=True) for m in later)

    out, done, at, row = [], 0, 0, 0
    while match := PATTERN.search(text, at):
        kind, value, start = match.lastgroup, match.group(), match.start()
        at = match.end()
        if kind in ROWS:
            part, new, usual = number_in(kind, value, key, sure=start < row) or (value, None, True)
            if kind == "card" and not usual and usual_later(start, start + len(part)):
                new = None
            if new is None:  # a later group of the row may start another value
                row = row if start < row else at
                at = start + re.match(r"\w+", value).end()
        else:
            part, new = value, pseudonym(kind, value, key)
        if new is not None:
            out += text[done:start], new
            done = at = start + len(part)
            found[kind] += 1
    return "".join(out) + text[done:], found


def with_pseudonyms(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with pseudonyms in column ``text``; other columns stay.

    The same ``secret`` gives the same pseudonyms in every run; keep it out of the
    corpus. Card numbers and IBANs with a wrong check digit and impossible dates or
    addresses are no personal data and stay. A null text stays null."""
    own, at = _key(secret), docs.columns.index(text)

    def run(batches):
        for part in slices(batches, at):
            texts = [t if t is None else replace_values(t, own)[0] for t in part.column(at).to_pylist()]
            yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


def pseudonymise(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``text`` as ``with_pseudonyms`` makes it,
    ``n_replaced`` and ``kinds`` (kind=count, joined by commas)."""
    kind, own = docs.schema[key].dataType.simpleString(), _key(secret)

    def replace(keys, texts):
        made = [(None, Counter()) if t is None else replace_values(t, own) for t in texts]
        return [keys, [t for t, _ in made], [sum(n.values()) for _, n in made],
                [",".join(f"{k}={v}" for k, v in sorted(n.items())) for _, n in made]]

    return map_texts(docs, [key, text], replace, f"`{key}` {kind}, text string, n_replaced long, kinds string")
