import random
import re

import pytest

from labourcost.llm.license_scan import GRANTS, STATEMENTS, Automaton, Template, plain_words, scan_licenses
from tests.llm.rows import documents, empty, prose


def plain_places(text: str | None, templates: list[Template]) -> list[tuple]:
    """Places by a regular expression over the words, for templates without nested parts."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for label, wording in templates:
        pattern = ""
        for piece in re.split(r"(\[\[.*?\]\]|\{\{\d+\}\})", wording, flags=re.S):
            inner = " ".join(w.decode() for w in plain_words(piece.strip("[]").encode()))
            if piece.startswith("{{"):
                pattern += rf"(?:\S+ ){{0,{piece[2:-2]}}}"
            elif inner:
                pattern += f"(?:{inner} )" + "?" * piece.startswith("[[")
        for start in range(len(words)):
            if re.match(pattern, " ".join(words[start:]) + " "):
                places.append((label, start))
    return places


def test_places_match_a_regular_expression(spark):
    templates = [
        Template("a", "x y"),
        Template("b", "x [[y z]] x"),
        Template("c", "y {{2}} x z"),
        Template("d", "z [[x]] {{1}} [[y]] z"),
        Template("e", "É1 x"),
    ]
    draw = random.Random(1)
    texts = [None, "", " .,\n", "x y", "X-Y x/y", "É1 X é1 x"]
    texts += [" ".join(draw.choices("xyz", k=draw.randint(1, 40))) for _ in range(200)]
    rows = scan_licenses(documents(spark, texts), templates).collect()
    got = {r.doc_id: list(zip(r.labels, r.starts, strict=True)) for r in rows}
    assert got == {i: plain_places(t, templates) for i, t in enumerate(texts)}


def test_known_licences(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Released under the MIT License. Released under the MIT-License",
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0.",
        "under the MITS license, a cc by ncc",
        re.sub(r"\[\[.*?\]\]|\{\{\d+\}\}", " ", GRANTS[0].wording),
        GRANTS[0].wording.replace("free of charge", "for a fee"),
    ]
    rows = {r.doc_id: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert [sorted(set(rows[i].labels)) for i in range(7)] == [["apache-2"], ["mit"], ["gpl"], ["cc-by-nc"], [], ["mit"], []]
    assert rows[1].starts == [1, 6] and rows[5].covered_words == rows[5].n_words


def test_odd_rows(spark):
    phrase = " Under the MIT licence, under the MIT license."
    docs = documents(spark, [prose(1, 200_000) + phrase * 500, None])
    docs = docs.union(docs).selectExpr("*", "text as labels", "doc_id as starts")
    rows = scan_licenses(docs, STATEMENTS).collect()
    assert len(rows) == 4
    assert sorted(len(r.labels) for r in rows) == [0, 0, 500, 500]
    assert scan_licenses(empty(spark)).count() == 0
    with pytest.raises(ValueError):
        Automaton(Template("a", "[[no]] fixed start"))
