import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from labourcost.llm.mixing import cycled_weights, mixed_documents
from labourcost.llm.near_duplicates import drop_near_duplicates
from labourcost.llm.quality_classifier import SHRINKAGE, described, score_quality
from labourcost.llm.quality_rules import judge_quality, keep_good_documents
from tests.llm.rows import documents, empty, prose

PLAIN = "the cat sat on the mat and it was glad to see that the sun was in the sky for a while"


def plain_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_counts_match_plain_python(spark):
    texts = [None, "", " \n\t ", "a", "a b", "x y z x y z x", "a a a a a", "é ü ñ # $$ <b>", "l\nl\n \nm\nl", PLAIN * 3]
    texts += [prose(i, 200, "ab") for i in range(5)]
    judged = judge_quality(documents(spark, texts))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = {r.doc_id: tuple(r[1:]) for r in judged.select("document.doc_id", *[F.col(f"_measures.{n}") for n in names]).collect()}
    assert rows == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_clean_text_stays_and_junk_goes(spark):
    clean = " ".join(f"{PLAIN} {w}" for w in prose(1, 12).split())
    clean += " " + prose(2, 400, "aeinorst")
    junk = ["word " * 100, " ".join(w + "***" for w in clean.split()), clean.upper(), "too short", None]
    docs = documents(spark, [clean, *junk])
    kept = keep_good_documents(docs)
    assert [r.doc_id for r in kept.collect()] == [0]
    assert kept.columns == docs.columns
    assert keep_good_documents(empty(spark)).count() == 0


def test_classifier_on_held_out_rows(spark):
    good = [f"{PLAIN} {prose(i, 60)}" for i in range(60)]
    bad = [" ".join(w + "%%" for w in prose(i, 80).split()) for i in range(60)]
    texts = [t for pair in zip(good, bad, strict=True) for t in pair] + [None, ""]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)] + [(120, None)], "doc_id bigint, label int")
    rows = score_quality(documents(spark, texts), labels, F.col("doc_id") < 80).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 0) for i in range(80, 120)]) > 0.95


def test_classifier_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    rows = score_quality(documents(spark, ["a", None]), labels, F.lit(True)).collect()
    assert [r.score for r in rows] == [0.5, 0.5]
    assert score_quality(empty(spark), labels, F.lit(True)).count() == 0


def test_scores_equal_plain_numpy(spark):
    """Class densities from the covariance matrices themselves, without Cholesky factors."""
    texts = [f"{PLAIN} {prose(i, 20 + i)}" if i % 3 else "a% b% " * i + prose(i, 30) for i in range(90)] + [None]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 90, 2)], "doc_id bigint, label int")
    docs = documents(spark, texts)
    x = {r.doc_id: np.array(r.features) for r in described(docs, "doc_id").collect()}
    seen = np.array([x[i] for i in range(0, 90, 2)])
    centre, scale = seen.mean(0), seen.std(0) + 1e-6
    odds = {i: 0.0 for i in x}
    for label, sign in ((1, 1), (0, -1)):
        own = np.array([(x[i] - centre) / scale for i in range(0, 90, 2) if int(i % 3 > 0) == label])
        spread = (1 - SHRINKAGE) * np.cov(own.T, bias=True) + SHRINKAGE * np.eye(len(centre))
        for i, values in x.items():
            away = (values - centre) / scale - own.mean(0)
            odds[i] += sign * (np.log(len(own)) - (np.linalg.slogdet(spread)[1] + away @ np.linalg.inv(spread) @ away) / 2)
    rows = score_quality(docs.union(docs), labels, F.lit(True)).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        assert np.isclose(r.score, 1 / (1 + np.exp(-np.clip(odds[r.doc_id], -500, 500))), atol=1e-6)


def test_any_column_names(spark):
    names = ["_words", "_lines", "_measures", "_kept", "document", "_u", "_s", "_whole", "_cut", "row", "col"]
    docs = documents(spark, [" ".join(f"{PLAIN} {w}" for w in prose(i, 12).split()) for i in range(5)], ["a", "b", "a", "b", "a"])
    docs = docs.select("*", *[F.lit(n).alias(n) for n in names])
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    for found in (kept, drop_near_duplicates(docs), mixed_documents(docs, cycled_weights(docs, [5.0, 1.0]))):
        assert found.columns == docs.columns and all(r[n] == n for r in found.collect() for n in names)
