"""The corpus queries over a small folder of tables, against plain Python."""

import math
import re
from collections import Counter
from zlib import crc32

import pytest

from labourcost.llm import queries
from tests.llm.test_quality import plain_counts


@pytest.fixture(scope="module")
def docs(spark, small_dir):
    return {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def held_out(doc_id: int, parts: int, part: int) -> bool:
    return crc32(str(doc_id).encode()) % parts == part


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_verdicts(spark, small_dir, docs):
    rows = queries.quality_verdicts(spark, small_dir).collect()
    assert {r.doc_id for r in rows} == docs.keys()
    for r in rows:
        n_words, *_, repeated = counts = plain_counts(docs[r.doc_id].text)
        assert tuple(r[1:6]) == counts
        assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (r.kept and r.base_failed)
    assert any(r.kept for r in rows)


def test_languages(spark, small_dir, docs):
    rows = queries.document_languages(spark, small_dir).collect()
    assert all(r.held_out == held_out(r.doc_id, 3, 1) and 0 <= r.score <= 1 for r in rows)
    tried = [r for r in rows if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in tried) >= 0.95 * len(tried) > 30


def test_quality_scores(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.document_quality(spark, folder).collect()
    assert all(r.held_out == held_out(r.doc_id, 5, 0) and r.predicted == (r.score >= 0.3) for r in rows)
    tried = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(r.predicted == labels[r.doc_id] for r in tried) >= 0.95 * len(tried) > 30


def test_likelihoods_without_context(spark, small_dir, docs):
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", lower(d.text)) + ["\n"] for i, d in docs.items()}
    counts = Counter(t for i, found in tokens.items() if not held_out(i, 7, 2) for t in found)
    total, unit = counts.total(), math.log10(counts.total() + len(counts) + 1)
    for r in queries.text_likelihoods(spark, small_dir).collect():
        found = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(found), sum(t in counts for t in found), total)
        assert math.isclose(r.base_score, sum(math.log10(counts[t] + 1) - unit for t in found), rel_tol=1e-9)
        assert r.held_out == held_out(r.doc_id, 7, 2)


def test_license_wording(spark, data_root):
    folder = f"{data_root}/sf0.01"
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.license_wording(spark, folder).collect()
    assert {r.doc_id for r in rows} == texts.keys()
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[r.doc_id]))
        places = [
            (i, label) for p, label in phrases.items() for i in range(len(words)) if words[i] == p.split()[0]
            and words[i : i + len(p.split())] == p.split()
        ]
        starts = [i for i, _ in places]
        expected = len(words), len(places), min(starts, default=None), max(starts, default=None)
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == expected
        base = {label for _, label in places}
        assert r.base_labels == ",".join(sorted(base)) and base <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert sum(r.n_base for r in rows) > 10
