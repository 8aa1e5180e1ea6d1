import random

from labourcost.llm.line_dedup import drop_repeated_lines
from tests.llm.rows import documents, empty, prose


def test_one_occurrence_of_each_line_stays(spark):
    """Made-up pages with a common footer, a counter and a slightly edited paragraph."""
    long = prose(1, 120)
    edited = long.replace(long.split()[60], "other", 1)
    texts = [
        f"{long}\nPage 1 of 3\nunique one",
        f"PAGE 2 of 3.\nunique two\n{edited}",
        "--\n\n12\n12",
        None,
        "",
        "page 3 of 3",
        "same same\nsame same",
    ]
    rows = {r.doc_id: (r.text, r.dropped_lines) for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert rows[0] == (texts[0], 0)
    assert rows[1][0].startswith("unique two") and rows[1][1] >= 1
    assert rows[2] == (texts[2], 0)
    assert rows[3] == (None, 0) and rows[4] == ("", 0)
    assert rows[5] == ("", 1)
    assert rows[6] == ("same same", 1)


def test_many_variants_of_one_line_become_one(spark):
    words = prose(3, 200).split()
    texts = [" ".join([*words[:i], "x" * (i % 7 + 2), *words[i + 1 :]]) for i in range(40)]
    kept = [r for r in drop_repeated_lines(documents(spark, texts)).collect() if r.text]
    assert len(kept) <= 4 and 0 in {r.doc_id for r in kept}


def test_different_lines_stay(spark):
    texts = [prose(i, 30) for i in range(60)]
    assert sum(r.dropped_lines for r in drop_repeated_lines(documents(spark, texts)).collect()) == 0
    assert drop_repeated_lines(empty(spark)).count() == 0


def test_every_similar_line_is_found(spark):
    """Lines of 5 to 50 words, each with a copy in which as many words changed as may change."""
    draw, lines = random.Random(5), []
    for n in [*range(5, 51)] * 4:
        words = prose(draw.randrange(1 << 30), n).split()
        changed = set(draw.sample(range(n), n // 5))
        lines += [" ".join(words), " ".join("other" if i in changed else w for i, w in enumerate(words))]
    rows = drop_repeated_lines(documents(spark, lines)).collect()
    assert {r.doc_id for r in rows if r.dropped_lines} == set(range(1, len(lines), 2))


def test_moved_words_and_low_similarities_are_found(spark):
    words = prose(8, 20).split()
    shifted = ["new", "start", *words[:9], *words[10:]]
    rows = drop_repeated_lines(documents(spark, [" ".join(words), " ".join(shifted)])).collect()
    assert sorted(r.dropped_lines for r in rows) == [0, 1]
    rows = drop_repeated_lines(documents(spark, ["one two three four", "one other three some"]), 0.5).collect()
    assert sorted(r.dropped_lines for r in rows) == [0, 1]


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    """Repeated rows, one id with two texts, rows without an id and extra columns."""
    rows = [(1, "first text\nshared line"), (1, "other text\nonly here"), (2, "shared line"), (2, "shared line"), (None, "shared line")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'x' as line_key", "'y' as gone", "1 as n")
    got = sorted((str(r.doc_id), r.text) for r in drop_repeated_lines(docs).collect())
    assert got == [("1", rows[0][1]), ("1", rows[1][1]), ("2", ""), ("2", ""), ("None", "shared line")]
