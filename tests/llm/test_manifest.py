"""The digest tree against one built in plain Python."""

import random
from hashlib import sha256

import pytest

from fixturehouse.llm import merkle_manifest as m


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """(root, proof of each node) of a list of digests."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        nodes, below = [digest(*[nodes[i] for i in run]) for run in runs], [sum([below[i] for i in run], []) for run in runs]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for key, source, text in rows:
        groups.setdefault(source, []).append((key, digest(field(key), field(source), field(text))))
    groups = [sorted(groups[s], key=lambda r: (r[0] is not None, r)) for s in sorted(groups, key=lambda s: (s is not None, (s or "").encode()))]
    tops = [tree([leaf for _, leaf in group]) for group in groups]
    root, upper = tree([top for top, _ in tops])
    return [(key, leaf, top, root, proof + rest) for group, (top, proofs), rest in zip(groups, tops, upper) for (key, leaf), proof in zip(group, proofs)]


@pytest.mark.parametrize("levels", [2, 6])
def test_manifest_is_the_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(m, "LEVELS", levels)
    monkeypatch.setattr(m, "BLOCK", 3 ** levels)
    rng = random.Random(3)
    sizes = {"hot": 300, "one": 1, "four": 4, "é": 27, "Z": 28, None: 10, "": 2}
    rows = [(rng.randrange(10 ** 6), source, "é" * rng.randrange(9) + "\n") for source, n in sizes.items() for _ in range(n)]
    rows += [(None, "hot", None), (7, "hot", "same"), (7, "hot", "same"), (7, "hot", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'x' g", "1 place", "'y' root", "replace(text, '\\n') arrived")
    got = m.manifest(docs.repartition(5), ["doc_id", "source", "text"], {"text": "arrived"})
    got = got.select("*", m.folded("leaf", "proof").alias("same"), m.folded("received_leaf", "proof").alias("now"), m.proof_digest("proof").alias("all")).collect()
    order = lambda r: (r[0] is not None, r)
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got], key=order) == sorted(expected(rows), key=order)
    assert all(r.same == r.root and r.all == digest(*[a + b for a, b in r.proof]) for r in got)
    assert {r.doc_id for r in got if r.now == r.root} == {None, 7}  # only texts without line breaks arrived whole


def test_no_rows(spark):
    assert m.manifest(spark.createDataFrame([], "doc_id long, source string"), ["doc_id"]).count() == 0
