"""Quality rules: a table of thresholds on ratios of a text, applied in one projection.

Every measure is a Spark expression.  Arrays that several measures share (the
words, the hashes of their three-word windows) are columns of their own, so
each is built once per text.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourcost.functions.staging import one_row

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "was", "with",
    "der", "die", "und", "das", "den", "von", "zu", "ist", "ein", "nicht", "mit",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "pour",
    "el", "los", "las", "en", "y", "del", "por", "con", "no",
]


class Rule(NamedTuple):
    """``measure`` divided by ``per`` must lie between ``low`` and ``high``."""

    measure: str
    per: str | None
    low: float
    high: float


RULES = [
    Rule("n_words", None, 50, 1e9),
    Rule("n_repeat_words", "n_words", 0, 0.5),
    Rule("word_chars", "n_words", 2.5, 12),
    Rule("n_symbols", "n_words", 0, 0.25),
    Rule("n_stop_words", "n_words", 0.02, 1),
    Rule("n_dup_lines", "n_lines", 0, 0.5),
    Rule("n_upper", "word_chars", 0, 0.5),
]


def _next_to_equal(pairs: str) -> Column:
    """Positions, in order, of the entries of a sorted (hash, position) array whose hash occurs twice."""

    def equal(pair: Column, i: Column) -> Column:
        return F.coalesce(F.get(pairs, i - 1)["h"] == pair["h"], F.lit(False)) | F.coalesce(
            F.get(pairs, i + 1)["h"] == pair["h"], F.lit(False)
        )

    return F.sort_array(F.transform(F.filter(pairs, equal), lambda pair: pair["i"]))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with one more column ``_measures``, the counts of each text that rules can use."""
    text = F.coalesce(F.col("text"), F.lit(""))
    windows = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    steps = {
        "_words": F.array_remove(F.split(text, SPACE), ""),
        "_lines": lines,
        "_windows": F.slice(windows, 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        "_pairs": F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
        "_found": _next_to_equal("_pairs"),
    }
    kept = docs.columns
    for name, column in steps.items():
        docs = docs.select("*", column.alias(name))
    # A repeated window adds its three words, or those before the next repeated window.
    added = F.transform("_found", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_found", i + 1) - p, F.lit(3))))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")),
        "n_symbols": F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.aggregate(added, F.lit(0), lambda total, n: total + n), F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))),
        "n_upper": F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")),
    }
    one = F.struct(*[c.cast("bigint").alias(n) for n, c in counts.items()])
    return docs.select(*[F.col(f"`{c}`") for c in kept], one_row({"_measures": one}))


def passes(rules: list[Rule]) -> Column:
    """True when every rule holds; a ratio to zero holds, since there is nothing to measure."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.col(f"_measures.{rule.measure}").cast("double")
        if rule.per:
            value = F.try_divide(value, F.col(f"_measures.{rule.per}"))
        verdict = verdict & F.coalesce(value.between(rule.low, rule.high), F.lit(True))
    return verdict


def judge_quality(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Every row of ``docs``, whole in the struct ``document``, with ``_measures`` and ``_kept``, whether all rules hold.

    NULL counts as an empty text, which has no words and fails the length rule.
    Repeated rows are judged alike; other columns may have any name.
    """
    rows = docs.select(F.struct("*").alias("document"), "text")
    return measured(rows).select("document", "_measures", passes(rules).alias("_kept"))


def keep_good_documents(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that hold to all rules."""
    return judge_quality(docs, rules).where("_kept").select("document.*")
