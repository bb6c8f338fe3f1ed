"""License notices in made-up texts, and phrases against a plain search."""

import re

from fixturehouse.llm.license_scan import NOTICES, PHRASES, find_licenses
from fixturehouse.llm.queries import license_digest

MIT = NOTICES[0].text


def test_phrases_and_notices(spark, words):
    texts = {
        1: "Released UNDER the MIT-License. under the mit license mit license", 2: None, 3: "", 4: "under the\nmit\tlicenseé",
        5: "Licensed under CC BY-NC 4.0, cc by nc cc by nc; Apache License, Version 2.0", 6: " ".join(words) * 3,
        7: " ".join(words[:50]) + " " + MIT.upper() + " the mit under", 8: MIT.replace("obtaining a copy", "who gets one") + " file",
        9: "permission is granted to any person with a copy of this software", 10: "GNU General Public Licence, GNU General Public License",
        11: "under " * 300 + "the mit license", 12: "license version 2 apache", 13: MIT[MIT.index("is hereby"):],
        14: "apache license " + "version 2 " * 200, 15: "rights reserved all rights reserved",
    }
    docs = spark.createDataFrame([*texts.items(), (None, "cc by nc"), (1, "cc by nc")], "doc_id long, text string").selectExpr("*", "1 places", "2 n_words")
    rows = find_licenses(docs.repartition(3)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        if row.doc_id is None or row.doc_id == 1 and row.n_words == 3:
            assert [(p.label, p.start) for p in row.places if p.exact] == [("cc-by-nc", 0)]
            continue
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        want = [(p.label, i) for i in range(len(found)) for p in PHRASES if found[i:i + len(p.key.split())] == p.key.split()]
        assert row.n_words == len(found) and [(p.label, p.start) for p in row.places if p.exact] == want
    labels = {r.doc_id: r.labels for r in license_digest(find_licenses(docs.filter("doc_id > 1"))).collect()}
    assert labels == {2: "", 3: "", 4: "", 5: "apache-2,cc-by-nc", 6: "", 7: "mit", 8: "mit", 9: "", 10: "gpl", 11: "mit", 12: "", 13: "",
                      14: "apache-2", 15: "all-rights-reserved"}


def test_no_documents(nothing):
    assert find_licenses(nothing).count() == 0
