"""Quality filtering by weak supervision. Rules vote keep or reject, or abstain;
expectation-maximisation over the votes of the whole corpus estimates how often
each rule casts each vote on good and on bad documents; a document stays when its
posterior probability says so."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturehouse.llm.batches import map_texts, stored
from fixturehouse.llm.text_counts import COUNTS, profile

#: Each rule: the measure (a ratio of two counts), votes keep up to the first
#: bound and reject from the second; in between, or without a measure, it abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.25),
    "repetition": ("n_repeat_words", "n_words", 0.15, 0.40),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.10, 0.50),
    "capitals": ("n_upper", "n_letters", 0.15, 0.50),
    "exclamations": ("n_exclaims", "n_words", 0.05, 0.25),
    "digits": ("n_digits", "word_chars", 0.10, 0.40),
    "long_words": ("word_chars", "n_words", 12.0, 25.0),
    "few_distinct_words": ("n_words", "n_distinct", 8.0, 30.0),
}
MIN_WORDS = 50
#: What is believed before any vote is seen: the share of good documents, and how
#: often a rule that votes rejects a good and a bad document. A bad document mostly
#: has one defect, which few good ones have. The belief weighs as much as WEIGHT of
#: all documents.
PRIOR, REJECTS, WEIGHT = 0.9, np.array([[0.002], [0.15]]), 0.01
#: What holds whatever the votes: no rule rejects over a hundredth of the good
#: documents, and at most 95 of 100 documents are good. Without such bounds, a defect
#: that comes alone could as well be a habit of good documents.
MOST_REJECTS, MOST_GOOD = 0.01, 0.95


def _votes():
    """One character a rule: k keep, r reject, - abstain."""
    return F.concat(*(
        F.when(F.col(over) == 0, "-").when(F.col(count) <= low * F.col(over), "k")
        .when(F.col(count) >= high * F.col(over), "r").otherwise("-")
        for count, over, low, high in RULES.values()))


def vote_weights(patterns: dict[str, int], rounds: int = 60) -> tuple[float, np.ndarray, np.ndarray]:
    """Log odds of a good document before any vote, and what a vote of each rule to
    keep and to reject adds, by expectation-maximisation over the vote patterns and
    the number of documents with each. Abstaining says nothing."""
    keeps, rejects = (np.array([[v == c for v in p] for p in patterns], float).reshape(len(patterns), len(RULES)) for c in "kr")
    n = np.array(list(patterns.values()), float)
    share, rate, extra = PRIOR, np.repeat(REJECTS, len(RULES), axis=1), WEIGHT * n.sum()
    for _ in range(rounds if len(n) else 0):
        odds = (math.log(share / (1 - share)) + rejects @ np.log(rate[0] / rate[1]) + keeps @ np.log((1 - rate[0]) / (1 - rate[1])))
        good = 1 / (1 + np.exp(-odds))
        each = np.array([n * good, n * (1 - good)])
        rate = (each @ rejects + extra * REJECTS) / (each @ (keeps + rejects) + extra)
        rate[0] = np.minimum(rate[0], MOST_REJECTS)
        share = min(float((each[0].sum() + extra * PRIOR) / (n.sum() + extra)), MOST_GOOD)
    return math.log(share / (1 - share)), np.log((1 - rate[0]) / (1 - rate[1])), np.log(rate[0] / rate[1])


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, the counts, ``base_failed`` (under 50
    words, or over half of the words repeated), ``p_good`` (posterior) and
    ``kept``. A null text counts as empty and fails. Repeated rows are judged
    alike; other columns are ignored; an empty table gives an empty result."""
    kind = docs.schema[key].dataType.simpleString()

    def count(keys, texts):
        return [keys, *zip(*map(profile, texts))]

    counts = stored(map_texts(docs, [key, text], count, f"`{key}` {kind}, {COUNTS}").withColumn("votes", _votes()))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # at most 3 ** len(RULES) patterns, whatever the size of the corpus
    patterns = {r.votes: r.n for r in counts.filter(~base_failed).groupBy("votes").agg(F.count("*").alias("n")).collect()}
    start, keep, reject = vote_weights(patterns)
    odds = F.lit(start)
    for i in range(len(RULES)):
        vote = F.substring("votes", i + 1, 1)
        odds = odds + F.when(vote == "k", float(keep[i])).when(vote == "r", float(reject[i])).otherwise(0.0)
    return (counts.withColumn("base_failed", base_failed)
            .withColumn("p_good", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))
