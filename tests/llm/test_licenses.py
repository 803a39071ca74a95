"""License texts, whole and in part, inside made-up documents."""

from __future__ import annotations

from labgaps.llm.licenses import find_licenses, license_templates

FILLER = " ".join(f"w{i}" for i in range(40))


def test_passages_of_licenses_are_found(spark):
    whole = {}
    for label, text in license_templates():
        whole.setdefault(label, text)
    mit, gpl = whole["mit"], whole["gpl"].split()
    warranty = mit[mit.index("THE SOFTWARE IS") :]
    edited = " ".join(w for i, w in enumerate(warranty.split()) if i % 25 != 20)
    texts = {
        "mit": [mit, f"{FILLER}\n{warranty}\n{FILLER}", edited],
        "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
        "cc-by-nc": ["Licensed under CC BY-NC 3.0", "under a Creative Commons Attribution-NonCommercial 4.0 International License"],
        "cc-by": ["Licensed under CC BY 4.0"],
        "isc": [whole["isc"]],
        "bsd": [whole["bsd"]],
        "apache": [whole["apache"]],
        "lgpl": [whole["lgpl"]],
        "gpl": [" ".join(gpl[500:560]), f"{FILLER} {' '.join(gpl[900:1000])}"],
        "cc-by-sa,mit": [f"{warranty} {FILLER} licensed under CC BY-SA 2.5"],
        # The same words in another order, too few of them, or none.
        "": [" ".join(sorted(warranty.split())), " ".join(warranty.split()[:9]), "Licensed under CC", FILLER, "", None],
    }
    rows = [(n, text, label) for n, (label, text) in enumerate((k, t) for k, v in texts.items() for t in v)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id int, text string, wanted string")).collect()
    assert len(found) == len(rows)
    for r in found:
        # The whole texts of these three also name other licenses.
        names_others = r.wanted in ("apache", "lgpl", "mpl")
        assert r.labels == r.wanted or (names_others and r.wanted in r.labels.split(",")), (r.text, r.labels)
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.labels != "") for r in found)
