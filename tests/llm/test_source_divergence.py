import random
import re
from collections import Counter, defaultdict

from labourcost.llm.source_divergence import source_divergence
from tests.llm.rows import documents, empty


def plain_divergence(rows: list[tuple], min_docs: int, smoothing: int, most: int) -> set[tuple]:
    """The same from whole vocabularies, word by word."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= min_docs]
        own = {s: c for (name, s), c in counts.items() if name == lang}
        own = {s: {t: c[t] for t in kept} for s, c in own.items()}
        total = {t: sum(c[t] for c in own.values()) for t in kept}

        def shares(count):
            whole = sum(count.values()) + smoothing * len(kept)
            return {t: 1 + 10**9 * (n + smoothing) // whole for t, n in count.items()}

        usual = shares(total)
        for source, count in own.items():
            p = shares(count)
            pairs = []
            for other in own.keys() - {source}:
                q = shares(own[other])
                pairs.append((-sum(abs(p[t] - q[t]) for t in kept), other.encode()))
            terms = [(usual[t] - p[t], t.encode()) for t in kept if count[t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_equals_a_plain_count(spark):
    draw = random.Random(2)
    words = ["The", "cat", "Öl", "öl", "sat3on", "mat_a", "x", "y", "zebra", "日本", "a\x00b"]
    rows = [(None, None, None), ("", "en", None), (" 12 .", "en", "bare"), ("only once", "rare", "a"), ("also once", "rare", "b")]
    for _ in range(400):
        lang = draw.choice(["en", "de", None, "en\x00x"])
        rows.append((" ".join(draw.choices(words, k=draw.randint(1, 12))), lang, draw.choice(["a", "a", "a", "b", "ü", None])))
    docs = documents(spark, [r[0] for r in rows], source=[r[2] for r in rows], langs=[r[1] for r in rows])
    docs = docs.selectExpr("*", "text as term", "1 as count", "2 as total")
    found = source_divergence(docs, min_docs=8, smoothing=5, most_terms=4).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain_divergence(rows, 8, 5, 4)


def test_no_rows(spark):
    assert source_divergence(empty(spark)).count() == 0
