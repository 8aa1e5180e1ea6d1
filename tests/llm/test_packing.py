import os
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from labourcost.llm.packing import VOCABULARY, WordIds, best_fit_decreasing, encoding, pack_documents
from tests.llm.rows import documents, empty, prose


@given(st.lists(st.integers(1, 64), max_size=60))
def test_best_fit_decreasing(lengths):
    room, rows = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in range(len(rows)) if room[r] >= lengths[i]]
        if not fits:
            room.append(64)
            rows.append([])
            fits = [len(rows) - 1]
        best = min(fits, key=lambda r: room[r])
        room[best] -= lengths[i]
        rows[best].append(i)
    packed = best_fit_decreasing(lengths, 64)
    assert sorted(i for row in packed for i in row) == list(range(len(lengths)))
    assert sorted(sum(lengths[i] for i in row) for row in packed) == sorted(64 - r for r in room)


@settings(deadline=None)
@given(st.text("ab1'.| \n\té ", max_size=40))
def test_ids_equal_those_of_the_whole_text(text):
    coder = encoding(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    assert WordIds(coder).ids(text).tolist() == [*coder.encode_ordinary(text), coder.n_vocab]


def test_documents_survive_packing(spark):
    texts = [prose(1, 900), "short", "", None, "a  b \n c", *[prose(i, i) for i in range(2, 40)]]
    parts = defaultdict(list)
    for row in pack_documents(documents(spark, texts), row_length=128).collect():
        ids, positions = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        assert len(ids) == len(positions) == 128 and row.cu_seqlens[0] == 0
        for doc, offset, start, end in zip(row.doc_ids, row.offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[start:end].tolist() == list(range(end - start))
            parts[doc].append((offset, ids[start:end].tolist()))
    coder = encoding(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    whole = {doc: [i for _, ids in sorted(found) for i in ids] for doc, found in parts.items()}
    assert {doc: coder.decode(ids[:-1]) for doc, ids in whole.items()} == {i: t for i, t in enumerate(texts) if t is not None}
    assert pack_documents(empty(spark)).count() == 0
