"""Spelling variants against a comparison of all pairs."""

import random
import re
from collections import Counter

from fixturehouse.llm.spelling_variants import spelling_variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts):
    count = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "")))
    low = Counter()
    for word, n in count.items():
        low["".join(c.lower() if c < "\x80" else c for c in word)] += n
    words = {w: n for w, n in low.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((v for v in words if one_apart(v, w)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: v[0] if v and words[v[0]] >= 2 * words[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


def test_words_that_differ_by_one_letter(spark):
    rng = random.Random(4)
    base = ["".join(rng.choices("abé", k=rng.randint(4, 9))) for _ in range(60)] + ["a" * k for k in (30, 31, 32, 33, 34, 35, 400, 401)]
    base += ["b" + "a" * 33, "a" * 33 + "b", "ab" * 20, "ba" * 20, "colour", "color", "colours", "ÀÉÎÕÜ", "àéîõü"]
    texts = [None, "", " 12 !? ", "×÷×÷×÷ x×y 漢字colour漢字 🎉colour", "Straße STRASSE straßen" * 3]
    for word in base:
        for k in range(len(word) + 1 if len(word) < 10 else 2):
            i = rng.randrange(len(word))
            typo = rng.choice([word[:i] + word[i + 1:], word[:i] + "b" + word[i:], word[:i] + "a" + word[i + 1:], word])
            texts.append(" ".join([word] * rng.randint(1, 9) + [typo.upper() if typo.isascii() else typo] * rng.randint(2, 5)))
    docs = spark.createDataFrame([(t,) for t in texts + texts[:9]], "text string").selectExpr("text", "'x' word", "1 n", "2 node").repartition(3)
    got = [(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(texts + texts[:9])


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([("lonely lonely lonely",)], "text string").coalesce(1)).first().root == "lonely"
