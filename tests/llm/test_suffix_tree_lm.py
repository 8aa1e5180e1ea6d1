import tracemalloc
from collections import Counter
from math import exp, log, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from labourcost.llm.suffix_tree_lm import (
    LEAST_COUNT,
    SLOT_BITS,
    SYMBOLS_AT_ONCE,
    Slots,
    _find,
    _in_ranges,
    _joined,
    add_contexts,
    count_sequences,
    counted_sequences,
    score_texts,
)
from tests.llm.rows import documents, empty, prose


def test_counts_match_plain_python(spark):
    texts = [None, "", "a A b", *[prose(i, 50, "ab") for i in range(20)], "unseen words"]
    learned = range(len(texts) - 1)
    counts = Counter(w for i in learned for w in [*(texts[i] or "").lower().split(), "\n"])
    total, different = sum(counts.values()), len(counts)
    for r in score_texts(documents(spark, texts), F.col("doc_id") < len(texts) - 1).collect():
        tokens = [*(texts[r.doc_id] or "").lower().split(), "\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert r.base_score == pytest.approx(sum(log10((counts[t] + 1) / (total + different + 1)) for t in tokens))


def test_context_helps_on_held_out_texts(spark):
    """Made-up texts in which every word names the next."""
    order = prose(1, 30).split()
    texts = [" ".join(order[(i + k) % 30] for k in range(40)) for i in range(30)]
    rows = score_texts(documents(spark, texts), F.col("doc_id") % 5 != 0).collect()
    assert all(r.score > r.base_score + 10 for r in rows if r.doc_id % 5 == 0)


def test_next_symbols_sum_to_one(spark):
    counts, tokens, symbols = {1: 50, 2: 30, 3: 20}, 110, 6
    single = {word: log((n + 1) / (tokens + symbols + 1)) for word, n in counts.items()}
    known = spark.createDataFrame([(w, n, single[w]) for w, n in counts.items()], "key bigint, count bigint, log_p double")
    pairs = [(12, 1, 2, 25), (13, 1, 3, 15), (21, 2, 1, 28)]
    found = spark.createDataFrame(pairs, "key bigint, context bigint, shorter bigint, count bigint")
    weights = {r.key: r.weight for r in add_contexts(known, found)[1].collect()}
    others = 1 - sum(exp(p) for p in single.values())
    for context in (1, 2):
        after = [single[w] + weights[context] + weights.get(10 * context + w, 0) for w in counts]
        assert sum(map(exp, after)) + others * exp(weights[context]) == pytest.approx(1)


def test_contexts_count_however_large_the_rest_is(spark):
    """Made-up texts of a small source, alone and beside 400,000 words of another."""
    order = prose(1, 30).split()
    small = [" ".join(order[(i + k) % 30] for k in range(30)) for i in range(7)]
    large = [" ".join(f"w{(i * 7919 + k * k) % 5003}" for k in range(4000)) for i in range(100)]
    for texts in (small, small + large):
        rows = score_texts(documents(spark, texts), F.col("doc_id") != 0).collect()
        assert next(r.score - r.base_score for r in rows if r.doc_id == 0) > 15


def test_counting_sequences_takes_little_memory():
    """All that a task counts at once, in texts of 1,000 different words, takes under 100 MB."""
    draw, known = np.random.default_rng(1), Slots(np.full(1 << SLOT_BITS - 3, 255, np.uint8))
    texts = [draw.integers(0, 1 << 63, 1000).astype(np.uint64) for _ in range(SYMBOLS_AT_ONCE // 1000)]
    tracemalloc.start()
    try:
        counted = counted_sequences(texts, known, 4)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counted.num_rows == len(texts) * 997 and counted["count"].to_numpy().sum() == len(texts) * 997
    assert most < 100e6


def test_sequences_are_counted_over_all_tasks_and_ranges(spark):
    """Pairs of made-up words against plain Python, with every pair in one of 7 ranges and few rows for each task."""
    draw = np.random.default_rng(2)
    texts = [draw.integers(1, 40, 200) for _ in range(30)]
    rows = [(True, text.astype("<u4").tobytes(), []) for text in texts]
    table = spark.createDataFrame(rows, "learned boolean, ids binary, rare array<bigint>").repartition(5)
    keys, all_known = np.arange(40, dtype=np.uint64), Slots(np.full(1 << SLOT_BITS - 3, 255, np.uint8))
    counts = Counter(pair for text in texts for pair in zip(text[:-1].tolist(), text[1:].tolist(), strict=True))
    exchanged = count_sequences(table, keys, all_known, 2, 7)
    found = {(r.context, r.shorter): r["count"] for r in exchanged.collect()}
    assert found == {pair: n for pair, n in counts.items() if n >= LEAST_COUNT}


def test_rare_sequences_take_no_row_each():
    """A million different pairs leave a task in as many rows as there are ranges."""
    pairs = np.arange(1_000_000, dtype=np.int64)
    order = np.argsort(_joined(pairs.view(np.uint64), pairs.view(np.uint64)))
    columns = [pa.array(pairs[order]), pa.array(pairs[order]), pa.array(np.ones_like(pairs))]
    packed = _in_ranges(pa.RecordBatch.from_arrays(columns, names=["context", "shorter", "count"]), 9)
    assert packed.num_rows == 9 and sum(map(len, packed["count"].to_pylist())) == 8_000_000


def test_each_key_is_searched_once_and_in_order(monkeypatch):
    keys, wanted, searched = np.array([2, 5, 9], np.uint64), np.array([9, 1, 5, 9, 12, 5, 9], np.uint64), []
    search = np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda table, found: searched.extend(found.tolist()) or search(table, found))
    at, here = _find(keys, wanted)
    assert searched == [1, 5, 9, 12]
    assert here.tolist() == [True, False, True, True, False, True, True]
    assert at[here].tolist() == [2, 1, 2, 1, 2]
    for table, asked in ((keys[:0], wanted), (keys, wanted[:0])):
        at, here = _find(table, asked)
        assert len(at) == len(here) == len(asked) and not here.any()


def test_empty_table(spark):
    assert score_texts(empty(spark), F.lit(True)).count() == 0
