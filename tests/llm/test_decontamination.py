import random
from collections import Counter

from labourcost.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.llm.rows import documents, empty, prose


def test_passages_are_found_where_they_stand(spark):
    items = {1: prose(1, 40), 2: prose(2, 60), 3: "two words", 4: "", 5: None, 6: prose(1, 40)}
    edited = items[2].split()
    edited[30] = "changed"
    texts = [
        prose(10, 100) + "\n" + items[1].upper() + " " + prose(11, 30),
        prose(12, 70) + " " + " ".join(edited),
        prose(13, 500),
        " ".join(items[1].split()[:20]) + " " + prose(14, 50),
        "says Two\nwords here",
        None,
        "",
        items[2],
    ]
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in find_benchmark_items(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 1), (0, 6), (1, 2), (4, 3), (7, 2)}
    assert (found[0, 1].start_word, found[0, 1].n_words, found[0, 1].similarity) == (100, 40, 1.0)
    assert found[1, 2].start_word == 70 and 0.8 < found[1, 2].similarity < 1
    assert {r.doc_id for r in drop_contaminated(documents(spark, texts), benchmark).collect()} == {2, 3, 5, 6}


def test_rows_are_dropped_by_their_text_alone(spark):
    item = prose(1, 40)
    benchmark = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    docs = spark.createDataFrame([(None, item), (None, "clean"), (3, item), (3, "clean too")], "doc_id bigint, text string")
    assert sorted(r.text for r in drop_contaminated(docs, benchmark).collect()) == ["clean", "clean too"]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert find_benchmark_items(documents(spark, ["a b c d e f"]), benchmark).count() == 0
    assert find_benchmark_items(empty(spark), benchmark).count() == 0


def plain_similarity(text: list[str], item: list[str]) -> float:
    """The best of all windows of the item's length; a shorter text is one window."""
    size = min(len(item), len(text))
    wanted = Counter(zip(*(item[i:] for i in range(5)), strict=False))
    best = 0.0
    for start in range(len(text) - size + 1):
        window = text[start : start + size]
        held = Counter(zip(*(window[i:] for i in range(5)), strict=False))
        best = max(best, (held & wanted).total() / max(1, (held | wanted).total()))
    return best


def test_equals_brute_force_near_the_least_similarity(spark):
    """Made-up passages with words changed or cut off, alone and inside other text, and one very long text."""
    draw = random.Random(8)
    items = [prose(100 + i, draw.randint(20, 120)).split() for i in range(30)]
    texts = []
    for item in items * 8:
        words = list(item)
        for _ in range(draw.randint(0, max(1, len(words) // 40))):
            words[draw.randrange(len(words))] = "other"
        words = words[: len(words) - draw.randint(0, len(words) // 4)]
        around = draw.choice([0, 0, 50])
        texts.append(prose(draw.random(), around).split() + words + prose(draw.random(), around).split())
    texts.append(prose(1, 100_000).split() + items[0])
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string")
    docs = documents(spark, [" ".join(t) for t in texts])
    got = {(r.doc_id, r.item_id): r.similarity for r in find_benchmark_items(docs, benchmark).collect()}
    expected = {}
    for i, text in enumerate(texts):
        k = i % 30
        similarity = plain_similarity(text if i < 240 else text[-300:], items[k])
        if similarity >= 0.8:
            expected[i, k] = similarity
    assert {key: round(x, 9) for key, x in got.items()} == {key: round(x, 9) for key, x in expected.items()}
    assert sum(x < 0.85 for x in expected.values()) > 5 and len(expected) < 241
