from collections import defaultdict

import pytest

from labourcost.llm.mixing import cycled_weights, mix_report, mixed_documents
from tests.llm.rows import documents, empty, prose


def plain_targets(sizes: dict, weights: dict, most: float) -> dict:
    """Give every open source its share; clamp those above their cap and share out again."""
    targets, open_, left = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total > most * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: most * sizes[s] for s in over}
        left -= sum(targets[s] for s in over)
        open_ -= over
    return targets


@pytest.fixture(scope="module")
def docs(spark):
    texts, sources = [], []
    for source, lengths in {"B": [3], "a": [5, 7, 9] * 10, None: [400], "é": [0, 1], "c": [20] * 6}.items():
        for n in lengths:
            texts.append(prose(len(texts), n))
            sources.append(source)
    return documents(spark, [*texts, None], [*sources, "a"])


def test_targets_and_words_taken(docs):
    weights = {"B": 5.0, "a": 2.0, "c": 1.0, "é": 5.0, None: 2.0}
    assert {r.source: r.weight for r in cycled_weights(docs, [5.0, 2.0, 1.0]).collect()} == weights
    source_of = {r.doc_id: r.source for r in docs.collect()}
    rows = mix_report(docs, cycled_weights(docs, [5.0, 2.0, 1.0])).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        source = source_of[r.doc_id]
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
        assert 0 <= r.taken <= 3 * r.size
    assert target == pytest.approx(plain_targets(sizes, weights, 3))
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)


def test_mix_repeats_the_documents_that_the_report_names(docs):
    weights = cycled_weights(docs, [5.0, 2.0, 1.0])
    words = defaultdict(int)
    mixed = mixed_documents(docs, weights)
    originals = {r.doc_id: r.text for r in docs.collect()}
    for r in mixed.collect():
        if r.text:
            assert originals[r.doc_id].startswith(r.text)
            words[r.doc_id] += len(r.text.split())
    assert dict(words) == {r.doc_id: r.taken for r in mix_report(docs, weights).collect() if r.taken}
    assert mixed.columns == docs.columns


def test_empty_table(spark):
    docs = empty(spark)
    assert mix_report(docs, cycled_weights(docs, [1.0])).count() == 0
    assert mixed_documents(docs, cycled_weights(docs, [1.0])).count() == 0
