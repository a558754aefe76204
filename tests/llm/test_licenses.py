"""Licence templates against plain Python and by example."""

import random

import pytest

from barworks.llm import licenses
from tests.llm import brute

MIT = licenses.NOTICES["mit"][0].replace("[(including the next paragraph)] ", "")


def test_short_names_equal_a_plain_search(spark, scratch):
    draw = random.Random(8)
    parts = ["Under the MIT License.", "under the mit", "license", "Apache License, Version 2.0", "CC BY-NC 4.0", "cc by", "nc", "é", "plain words"]
    texts = [" ".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(200)]
    texts += [None, "", " \n", "Under the MIT License. " * 20_000, brute.sentence(1, 5000) + " cc-by_nc", MIT.upper()]
    spark.createDataFrame(brute.rows(texts), brute.SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in licenses.document_licenses(spark, scratch).collect()}
    assert len(got) == len(texts)
    for doc, text in enumerate(texts, 1):
        words, places = brute.words(text), []
        for label, phrase in licenses.PHRASES.items():
            wanted = phrase.split()
            places += [(i, label) for i in range(len(words)) if words[i] == wanted[0] and words[i : i + len(wanted)] == wanted]
        starts = [i for i, _ in places]
        assert tuple(got[doc])[:6] == (
            doc, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))
        )
        assert set(got[doc]["base_labels"].split(",")) <= {"", *got[doc]["labels"].split(",")}
        assert (got[doc]["score"] > 0) == bool(got[doc]["labels"]) and 0 <= got[doc]["score"] <= 1
    assert got[len(texts)]["labels"] == "mit" and got[len(texts)]["base_labels"] == "" and got[len(texts)]["score"] == 1


def test_markup_allows_what_it_names_and_nothing_else():
    found = licenses.Templates([("t", "all rights are [hereby [fully]] reserved by {holder 1-3} and others [worldwide]")])
    cases = {
        "All rights are reserved by Ann and others": [(0, 8)],
        "All rights are hereby reserved by A B C and others, worldwide.": [(0, 12)],
        "x all rights are hereby fully reserved by and and others": [(1, 11)],
        "all rights are fully reserved by Ann and others": [],  # only inside the outer region
        "all rights are reserved by and others": [],
        "all rights are reserved by a b c d and others": [],
        "all rights are not reserved by Ann and others": [],
        "all rights are reserved by Ann": [],
    }
    places = found.search([text.encode() for text in cases])[1]
    assert [[(p["first"], p["end"]) for p in own] for own in places] == list(cases.values())


def test_full_texts_need_every_mandatory_word():
    found = licenses.Templates([("mit", licenses.NOTICES["mit"][0])])
    changed = MIT.replace("without restriction", "with some restriction")
    assert [len(p) for p in found.search([MIT.encode(), changed.encode(), ("Notice. " + MIT + " More.").encode()])[1]] == [1, 0, 1]


@pytest.mark.parametrize("template", ["two words", "[a b c] d e f", "a b c [d", "a b c d]", "a b c {holder}", "a b c {holder 3-1}", ""])
def test_unclear_templates_are_refused(template):
    with pytest.raises(ValueError):
        licenses.Automaton(template)
