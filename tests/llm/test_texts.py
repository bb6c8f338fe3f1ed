"""Tokens, pieces, pseudonyms, languages, quality and archives."""

import os
import random
import re
import sys

import numpy as np
import pytest
import sentencepiece
import tokenizers

from fixturehouse.llm import piece_codec, token_counts, web_archive
from fixturehouse.llm.language_id import identify
from fixturehouse.llm.piece_codec import Codec, encode_pieces
from fixturehouse.llm.pseudonyms import luhn_digit, permute, pseudonymise, replace_values
from fixturehouse.llm.quality_classifier import classify, isotonic
from fixturehouse.llm.quality_rules import judge
from fixturehouse.llm.text_counts import profile, repeated_words
from fixturehouse.llm.token_counts import Counter, count_tokens
from fixturehouse.llm.web_archive import archive_round_trip, merge_runs, url_key

TOKENIZERS = os.environ["TOKENIZER_DIR"]
BPE, PIECES = f"{TOKENIZERS}/word_bpe_49k.json", f"{TOKENIZERS}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(2)
    letters = "aAbBeétßΣσİ \n\t  ▁▁''sd.,!123٣́\x1c\x85 　漢字🎉ﬁ<|>\x00ñç"
    return ["".join(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(3000)] + [
        "x <|endoftext|> y<|startoftext|>z <|endoftext|", " ", "a" * 2000, " " * 300 + "b", "don't  WE'LL"]


def test_token_counts_equal_the_library(docs, corpus, odd_texts):
    library = tokenizers.Tokenizer.from_file(BPE)
    with open(BPE, encoding="utf-8") as file:
        assert Counter(file.read()).count([t.encode() for t in odd_texts]) == [
            len(e.ids) for e in library.encode_batch(odd_texts, add_special_tokens=False)]
    got = count_tokens(docs, BPE, limit=100).collect()
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for _, t in corpus]
    assert sorted(r.n_tokens for r in got) == sorted(want)
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)


def test_token_counts_outlast_a_full_memory(monkeypatch):
    monkeypatch.setattr(token_counts, "MEMORY", 3)
    with open(BPE, encoding="utf-8") as file:
        counter = Counter(file.read())
    first, second = b"one two three four", b"one five six seven eight"
    assert [counter.count([t]) for t in (first, second, first)] == [[4], [5], [4]]


def test_memories_are_bounded_by_bytes(monkeypatch):
    """Paragraphs without spaces are one word each, and new ones never end."""
    rng = random.Random(4)
    letters = [chr(c) for c in range(0x4E00, 0x5E00)]
    texts = ["".join(rng.choices(letters, k=k)) for k in (400, 20) for _ in range(1500)]
    monkeypatch.setattr(token_counts, "MEMORY", 100_000)
    monkeypatch.setattr(piece_codec, "MEMORY", 100_000)
    library = tokenizers.Tokenizer.from_file(BPE), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    with open(BPE, encoding="utf-8") as first, open(PIECES, "rb") as second:
        counter, codec = Counter(first.read()), Codec(second.read())
    for text in texts:
        assert counter.count([text.encode()]) == [len(library[0].encode(text, add_special_tokens=False).ids)]
        assert sum(codec.look_up(w)[0] for w in codec.words_of(text)) == len(library[1].encode(text))
        assert sum(sys.getsizeof(w) for w in counter.known) < 100_000
        assert sum(sum(map(sys.getsizeof, (w, *v))) for w, v in (*codec.known.items(), *codec.older.items())) < 100_000
    assert counter.known and codec.known


def test_frequent_words_outlast_a_full_memory(monkeypatch):
    monkeypatch.setattr(piece_codec, "MEMORY", 100_000)
    with open(PIECES, "rb") as file:
        codec = Codec(file.read())
    encoded, encode = [], codec.encode_word
    monkeypatch.setattr(codec, "encode_word", lambda word: encoded.append(word) or encode(word))
    for i in range(2000):
        codec.look_up("▁frequent")
        codec.look_up(f"▁{i}")
    assert len(encoded) == 2001


def test_pieces_equal_the_library(docs, corpus, odd_texts):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    with open(PIECES, "rb") as file:
        codec = Codec(file.read())
    for text in odd_texts:
        ids = library.encode(text)
        assert codec.encode(text) == ids and codec.decode(ids) == library.decode(ids), repr(text)
    want = sorted((len(i := library.encode(t or "")), ",".join(map(str, i)), library.decode(i)) for _, t in corpus)
    assert sorted((r.n_tokens, r.ids, r.decoded) for r in encode_pieces(docs, PIECES).collect()) == want


def test_pseudonyms_keep_format_and_links():
    key = b"k" * 32
    assert sorted(permute(i, 1000, key, "t") for i in range(1000)) == list(range(1000))
    # made-up personal data; the second card number fails its check digit
    card = "411111111111111" + luhn_digit("411111111111111")
    text = (f"Mail jo.doe7@mail3.example.com, call +1 (555) 010-7788 from 10.20.30.40, born 1990-02-28, card {card}, "
            "order 1234567812345678, date 2023-02-31, version 300.1.2.3")
    new, found = replace_values(text, key)
    assert found == {"email": 1, "phone": 1, "ip": 1, "date": 1, "card": 1}
    for value in ("jo.doe7", "010-7788", "10.20.30.40", "1990-02-28", card):
        assert value not in new
    for value in ("1234567812345678", "2023-02-31", "300.1.2.3"):
        assert value in new
    other = re.search(r"card (\d{16})", new).group(1)
    assert luhn_digit(other[:-1]) == other[-1]
    assert other in replace_values(f"again {card}.", key)[0]
    assert replace_values(text, b"x" * 32)[0] != new


def test_tokens_in_hex_are_replaced():
    # made-up access tokens; the first starts with a letter
    for token in ("b44e15e0" * 5, "7c0ffee1" * 5, "B44E15E0" * 5):
        new, found = replace_values(f'token = "{token}"', b"k" * 32)
        assert found == {"secret": 1} and token not in new
        assert re.fullmatch(r'token = "([0-9a-f]{40}|[0-9A-F]{40})"', new)


@pytest.mark.parametrize("value", [  # made-up card and account numbers with valid check digits
    "4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "3782 822463 10005", "6011 0009 9013 9424",
    "ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "PL61 1090 1014 0000 0712 1981 2874"])
def test_numbers_beside_other_groups_are_replaced(value):
    key = b"k" * 32
    alone, found = replace_values(value, key)
    assert alone != value and found.total() == 1
    for after in (" 12/25", " 7", " 123 ok", " EUR", " BANK", " 2024", f" {value}"):
        assert replace_values(value + after, key)[0] == alone + after.replace(value, alone)
    new, found = replace_values(f"{value} 10.20.30.40", key)
    assert new.startswith(f"{alone} ") and "10.20.30.40" not in new and found["ip"] == 1


def test_numbers_after_other_groups_are_replaced():
    # made-up numbers; the first card number of the last text fails its check digit
    key = b"k" * 32
    for before, value in (("12 ", "4111 1111 1111 1111"), ("662 ", "4948 8519 6364 9770"), ("AB12 ", "ES91 2100 0418 4502 0005 1332")):
        assert replace_values(before + value, key)[0] == before + replace_values(value, key)[0]
    other = "1234 5678 1234 5670"  # of no payment network
    assert replace_values(f"{other} 12/25", key)[0] == replace_values(other, key)[0] + " 12/25"
    new, found = replace_values("4111 1111 1111 1112 10.20.30.40", key)
    assert new.startswith("4111 1111 1111 1112 ") and found == {"ip": 1}


def test_lists_of_numbers_stay():
    text = " ".join(map(str, range(1, 60)))
    assert replace_values(text, b"k" * 32) == (text, {})


def test_pseudonymised_rows(docs, corpus):
    got = pseudonymise(docs, "secret").collect()
    assert len(got) == len(corpus) and sum(r.text is None for r in got) == 1 and all(r.n_replaced == 0 for r in got)


def test_profile_counts():
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert dict(zip(names, profile("é # b\nx\n\nx\nx \n a|b"))) == dict(zip(names, (7, 9, 2, 1, 0)))
    assert repeated_words(b"a b c d a b c".split()) == 6 and repeated_words([b"a"] * 5) == 5
    assert profile(None) == profile("") == (0,) * 12


def test_rules_reject_symbols_and_keep_prose(spark, words):
    rng = random.Random(4)
    good = [(i, " ".join(rng.choices(words, k=120))) for i in range(80)]
    bad = [(100 + i, " ".join(w + rng.choice(["###", "$$$"]) for w in rng.choices(words, k=90))) for i in range(8)]
    odd = [(200, None), (201, "short"), (202, "la " * 90), good[0]]
    kept = {r.doc_id: (r.base_failed, r.kept) for r in judge(spark.createDataFrame(good + bad + odd, "doc_id long, text string")).collect()}
    assert all(kept[k] == (False, k < 100) for k, _ in good + bad)
    assert all(kept[k] == (True, False) for k in (200, 201, 202))


def test_classifier_learns_from_labels_alone(spark, words, nothing):
    rng = random.Random(6)
    rows = [(i, " ".join(w + "*" * (i % 2 * 3) for w in rng.choices(words, k=rng.randint(30, 200)))) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), rows[0]], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(150)] + [(None, 1), (5000, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in classify(docs, labels).collect()}
    assert np.mean([got[i].predicted == 1 - i % 2 for i in range(150, 300)]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values()) and len(got) == 302
    assert {r.score for r in classify(docs, labels.limit(0)).collect()} == {0.5}
    assert classify(nothing, labels).count() == 0


def test_isotonic_never_falls():
    _, p = isotonic(np.arange(5.0), np.array([1, 0, 3, 2, 9.0]), np.array([10, 10, 10, 10, 10.0]))
    assert (np.diff(p) >= 0).all() and p[0] < 0.1 and p[-1] > 0.8


def test_languages(spark):
    rng = random.Random(9)
    sounds = {"aa": ["ka", "to", "mi", "ra"], "bb": ["esch", "unt", "ger", "lich"], "cc": ["eau", "tion", "que", "ou"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(sounds[lang], k=rng.randint(1, 3))) for _ in range(n))

    labelled = spark.createDataFrame([(i, text(lang, 60), lang) for i in range(30) for lang in sounds] + [(99, "???", "zz"), (98, "a", None)],
                                     "doc_id long, text string, lang string")
    rows = [(i, text(lang, rng.choice([6, 300])), lang) for i, lang in enumerate([*sounds] * 20)]
    odd = [(100, None, "aa"), (101, "", "aa"), (102, "12 ...", "aa")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify(docs, labelled).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows)
    assert all(got[i].lang_pred == "und" for i, _, _ in odd)
    assert {r.lang_pred for r in identify(docs, labelled.limit(0)).collect()} == {"und"}


def test_languages_of_many_scripts(spark):
    """Two made-up languages in each of ten scripts, told by texts that were not learnt."""
    rng = random.Random(6)
    scripts = {"latin": "a", "greek": "α", "cyrillic": "а", "hebrew": "א", "arabic": "ب", "hindi": "क", "thai": "ก", "hangul": "가", "kana": "あ", "han": "一"}
    rows = []
    for name, first in scripts.items():
        for n in "12":
            words = ["".join(chr(ord(first) + rng.randrange(20)) for _ in range(rng.randint(2, 6))) for _ in range(80)]
            rows += [(f"{name}{n}", " ".join(rng.choices(words, k=60))) for _ in range(30)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    learnt = frame.filter("doc_id % 3 > 0")
    got = {r.doc_id: r.lang_pred for r in identify(frame.filter("doc_id % 3 = 0"), learnt, sample_docs=15, sample_chars=6000).collect()}
    assert len(got) == 200 and sum(rows[i][0] == lang for i, lang in got.items()) >= 196


def test_archives_round_trip(spark):
    rows = [(5, "https://www.b.example/x?q=1", "<p>é\r\n\r\nWARC/1.1</p>"), (2, "http://a.example/", "<p>é\r\n\r\nWARC/1.1</p>"),
            (9, None, None), (7, "http://a.example/a b\n", ""), (None, "http://c.example", ""), (3, "http://[bad", "z" * 200_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = archive_round_trip(pages).collect()
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got} == {
        (2, 21, "response", None), (5, 21, "revisit", 2), (7, 0, "response", None), (9, 0, "revisit", 7),
        (None, 0, "revisit", 7), (3, 200_000, "response", None)}
    assert [r.url_key for r in got] == sorted(r.url_key for r in got)
    assert archive_round_trip(pages.limit(0)).count() == 0


def test_archives_are_read_as_streams(spark, monkeypatch):
    """Payloads hold what separates records, and runs are short, so that many are merged."""
    monkeypatch.setattr(web_archive, "RUN_ROWS", 7)
    rng = random.Random(4)
    odd = ["\r\n", "\r", "\n", "WARC/1.1\r\n", "WARC/1.1", "WARC-Type: response\r\n", "é", "x" * 70_000, "\r\n\r\n", "W"]
    rows = [(i, f"http://{rng.choice('abc')}.example/{rng.randint(0, 9)}", "".join(rng.choices(odd, k=rng.randint(0, 6)))) for i in range(300)]
    rows += [(i, "http://a.example/same", "<p>not found</p>") for i in range(300, 500)]
    first = {}
    for i, _, html in rows:
        first.setdefault(html, i)
    want = [(i, len(html.encode()), "response" if first[html] == i else "revisit", None if first[html] == i else first[html]) for i, _, html in rows]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    got = archive_round_trip(pages).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got) == want
    places = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert places == sorted(places)


def test_runs_merge_in_order():
    rng = random.Random(1)
    runs = [sorted(((i, 0, "", "", None, "", url_key(f"http://h{rng.randint(0, 5)}.example/"), "t") for i in range(rng.randint(0, 9))),
                   key=lambda r: (r[6], r[7], r[0])) for _ in range(7)]
    for k in range(8):
        merged = list(merge_runs(runs[:k]))
        assert merged == sorted((r for run in runs[:k] for r in run), key=lambda r: (r[6], r[7], r[0])) or (
            [r[6] for r in merged] == sorted(r[6] for run in runs[:k] for r in run))
