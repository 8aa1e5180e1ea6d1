from pyspark.sql import functions as F

from labourcost.llm.language_id import SEGMENT, SYMBOL_BITS, Sample, parse_costs, predict_language, symbols
from tests.llm.rows import documents, empty, prose


def test_phrases_match_a_plain_parse():
    sample = prose(1, 200, "abcde")
    text = prose(2, 60, "abcdef")[: SEGMENT - 1]
    known, coded = symbols(sample).tobytes(), symbols(text)
    phrases, start = 0, 0
    while start < len(coded):
        end = start + 1
        while end < len(coded) and occurs(coded[start : end + 1].tobytes(), known):
            end += 1
        phrases, start = phrases + 1, end
    model = Sample(sample.encode())
    unknown = sum(c.tobytes() not in known for c in coded)
    expected = phrases * model.bits + unknown * SYMBOL_BITS
    assert unknown and abs(parse_costs([coded], [model])[0, 0] * len(coded) - expected) < 1e-6


def occurs(part: bytes, whole: bytes) -> bool:
    at = whole.find(part)
    while at % 8 and at >= 0:
        at = whole.find(part, at + 1)
    return at >= 0


def test_held_out_languages(spark):
    alphabets = {"xx": "abcdeo", "yy": "aekmnü", "zz": "iorstz"}
    rows = [(lang, prose(i, 40, letters)) for i in range(60) for lang, letters in alphabets.items()]
    texts = [t for _, t in rows] + [None, "", "123 !?"]
    docs = documents(spark, texts, langs=[lang for lang, _ in rows] + [None, "xx", "xx"])
    found = {r.doc_id: r for r in predict_language(docs, F.col("doc_id") < 90).collect()}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].lang_pred == rows[i][0] for i in range(90, 180))
    assert {found[i].lang_pred for i in (180, 181, 182)} == {"und"}


def test_nothing_to_learn_from(spark):
    assert [r.lang_pred for r in predict_language(documents(spark, ["text"]), F.lit(True)).collect()] == ["und"]
    assert predict_language(empty(spark), F.lit(True)).count() == 0


def test_languages_with_hardly_any_text_win_nothing(spark):
    alphabets = {"xx": "abcdeo", "yy": "aekmnu"}
    rows = [(lang, prose(i, 200, letters)) for i in range(30) for lang, letters in alphabets.items()]
    rows += [("empty", ""), ("blank", " .\n"), ("tiny", "ok"), ("small", "a boa")]
    docs = documents(spark, [t for _, t in rows], langs=[lang for lang, _ in rows])
    found = predict_language(docs, F.lit(True)).where("doc_id < 60").collect()
    assert all(r.lang_pred == rows[r.doc_id][0] for r in found)


def test_texts_that_all_begin_with_the_same_header(spark):
    """Also with copies of one text under many ids, and a very long text."""
    alphabets = {"xx": "abcdeo", "yy": "aekmnu"}
    header = prose(99, 300, "abcdefghijklmnopqrstuvwxyz") + "\n"
    rows = [(lang, header + prose(i, 600, letters)) for i in range(60) for lang, letters in alphabets.items()]
    rows += [("xx", header)] * 100 + [("yy", header + prose(7, 200_000, alphabets["yy"]))]
    docs = documents(spark, [t for _, t in rows], langs=[lang for lang, _ in rows])
    found = {r.doc_id: r.lang_pred for r in predict_language(docs, F.col("doc_id") % 2 + F.col("doc_id") % 3 < 2).collect()}
    assert all(found[i] == rows[i][0] for i in [*range(120), len(rows) - 1])
