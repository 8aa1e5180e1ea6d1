"""How far the sources of a language differ in their words.

``CountVectorizer`` turns every text into an exact sparse vector of word counts.
Each word carries its language, so one pass finds the vocabularies of all languages,
each with the words that occur in enough texts of that language.

Words that a source lacks all have the same smoothed share, so only counts above zero
are stored, summed and compared.  Shares are whole billionths and all sums exact.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labourcost.llm.stored import stored

UNIT = 1_000_000_000
MOST_WORDS = 2**31 - 1
TERMS_AT_ONCE = 500_000
ENTRIES_AT_ONCE = 1_000_000
TEXTS_AT_ONCE = 500
MARK = "\x00"
# Bytes of words in lower case; all others become spaces.
LETTER_BYTES = bytes(b if chr(b).isalpha() or b > 0x7F else 0x20 for b in bytes(range(256)).lower())


def tokenised(docs: DataFrame) -> DataFrame:
    """``source`` and ``terms`` of every text: its words in lower case, each behind its language and a mark.

    A text without words has one empty term, which is in no vocabulary.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Marked words take several times the room of their texts.
        for part in (p.slice(start, TEXTS_AT_ONCE) for p in parts for start in range(0, p.num_rows, TEXTS_AT_ONCE)):
            plain = [text.as_py().translate(LETTER_BYTES).strip() for text in part.column(0)]
            terms = pc.ascii_split_whitespace(pa.array(plain, pa.binary()).cast(pa.string()))
            marks = pa.array([lang + MARK for lang in part.column(1).to_pylist()], pa.string())
            marked = pc.binary_join_element_wise(marks.take(pc.list_parent_indices(terms)), terms.flatten(), "")
            terms = pa.ListArray.from_arrays(terms.offsets, marked)
            yield pa.RecordBatch.from_arrays([part.column(2), terms], names=["source", "terms"])

    texts = docs.select(F.col("text").cast("binary"), "lang", "source")
    return texts.mapInArrow(batches, "source string, terms array<string>")


def text_frequencies(docs: DataFrame) -> DataFrame:
    """Every marked ``term`` and the number of ``texts`` that hold it."""

    def counted(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            terms = pc.binary_join_element_wise(lang + MARK, pa.array(list(counts), pa.binary()).cast(pa.string()), "")
            yield pa.RecordBatch.from_arrays([terms, pa.array(list(counts.values()), pa.int64())], names=["term", "texts"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        for part in parts:
            for text, lang in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                held.setdefault(lang, Counter()).update(set(text.as_py().translate(LETTER_BYTES).split()))
            if sum(map(len, held.values())) >= TERMS_AT_ONCE:
                yield from counted(held)
                held = {}
        yield from counted(held)

    texts = docs.select(F.col("text").cast("binary"), "lang")
    return texts.mapInArrow(batches, "term string, texts bigint").groupBy("term").agg(F.sum("texts").alias("texts"))


def vocabulary_examples(frequencies: DataFrame, enough: int) -> DataFrame:
    """Few rows of ``terms`` to learn from: each term that ``enough`` texts hold is in that many of them, others in none."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                terms = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column(0))
                yield from [pa.RecordBatch.from_arrays([terms], names=["terms"])] * enough

    return frequencies.where(F.col("texts") >= enough).select("term").mapInArrow(batches, "terms array<string>")


def vector_sums(vectors: DataFrame) -> DataFrame:
    """``source``, ``at`` and ``count``: the sum of all vectors of a source, where it is above zero."""

    def summed(names: dict[str, int], keys: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(keys), return_counts=True)
        source = pa.array(list(names), pa.string()).take(pa.array(found >> 32))
        at = pa.array((found & 0xFFFFFFFF).astype(np.int32))
        return pa.RecordBatch.from_arrays([source, at, pa.array(counts)], names=["source", "at", "count"])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        keys, size = [], 0
        # Keys take several times the room of their vectors.
        for part in (p.slice(start, TEXTS_AT_ONCE) for p in parts for start in range(0, p.num_rows, TEXTS_AT_ONCE)):
            numbers = np.array([names.setdefault(name, len(names)) for name in part.column(0).to_pylist()], np.int64)
            entries = part.column(1)
            key = np.repeat(numbers, entries.value_lengths().to_numpy()) << 32 | entries.flatten().to_numpy()
            # Once for each occurrence: sorting plain numbers is several times faster than sums by key.
            keys.append(np.repeat(key, part.column(2).flatten().to_numpy().astype(np.int64)))
            size += len(keys[-1])
            if size >= ENTRIES_AT_ONCE:
                yield summed(names, keys)
                keys, size = [], 0
        if size:
            yield summed(names, keys)

    parts = vectors.select("source", "vector.indices", "vector.values")
    parts = parts.mapInArrow(batches, "source string, at int, count bigint")
    return parts.groupBy("source", "at").agg(F.sum("count").alias("count"))


def word_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``count`` of all words that at least ``min_docs`` texts of the language hold."""
    spark = docs.sparkSession
    # The vectorizer refuses to learn an empty vocabulary; the empty term gives it one entry that no text has.
    padding = spark.range(min_docs).select(F.array(F.lit("")).alias("terms"))
    examples = vocabulary_examples(text_frequencies(docs), min_docs).union(padding)
    vectorizer = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=MOST_WORDS)
    model = vectorizer.fit(examples)
    sums = vector_sums(model.transform(tokenised(docs)).select("source", F.unwrap_udt("vector").alias("vector")))
    names = pa.table({"at": pa.array(range(len(model.vocabulary)), pa.int32()), "name": pa.array(model.vocabulary)})
    cut = F.length("name") - F.instr(F.reverse("name"), MARK)
    vocabulary = spark.createDataFrame(names).select(
        "at", F.substring("name", F.lit(1), cut).alias("lang"), F.substring("name", cut + 2, F.length("name")).alias("term")
    )
    return sums.join(vocabulary, "at").select("lang", "source", "term", "count")


def _share(count: Column, smoothing: int) -> Column:
    """Billionths of a group's words that a word makes up, at least 1."""
    part = (count + smoothing).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    whole = F.col("total") + F.lit(smoothing) * F.col("kept_terms")
    return (F.floor(part / whole.cast("decimal(20,0)")) + 1).cast("bigint")


class Sources(NamedTuple):
    """Sources of one language and the shares of words that they lack."""

    names: list[str]
    absent: np.ndarray


def source_pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``, the sum of differences over all words, of every two sources of a language.

    ``groups`` has a row per source, ``shares`` one per source and word above zero.  Each
    task adds up its words' differences in a matrix of sources, as large as the result.
    """
    sources: dict[str, Sources] = {}
    kept: dict[str, int] = {}
    rows = groups.select("lang", "source", "absent", "kept_terms").collect()
    for lang in sorted({r.lang for r in rows}):
        own = sorted((r.source, r.absent or 0, r.kept_terms) for r in rows if r.lang == lang)
        sources[lang] = Sources([s for s, _, _ in own], np.array([a for _, a, _ in own], np.int64))
        kept[lang] = own[0][2]
    places = {lang: {name: i for i, name in enumerate(found.names)} for lang, found in sources.items()}

    def table(lang: str, sums: np.ndarray) -> pa.RecordBatch:
        names = pa.array(sources[lang].names, pa.string())
        at, other = np.nonzero(~np.eye(len(names), dtype=bool))
        columns = [pa.array([lang] * len(at), pa.string()), names.take(pa.array(at)), names.take(pa.array(other)), pa.array(sums[at, other])]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "item", "value"])

    def add(sums: np.ndarray, absent: np.ndarray, held: list[list]) -> None:
        """Add the differences in these words, less what sources differ by where both lack a word."""
        share = np.tile(absent, (len(held), 1))
        row = np.repeat(np.arange(len(held)), list(map(len, held)))
        share[row, [place for word in held for place, _ in word]] = [value for word in held for _, value in word]
        for i in range(len(absent)):
            sums[i] += np.abs(share - share[:, [i]]).sum(axis=0) - len(held) * np.abs(absent - absent[i])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in parts:
            words: dict[str, list] = {}
            for lang, held in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                words.setdefault(lang, []).append([(places[lang][h["source"]], h["share"]) for h in held])
            for lang, found in words.items():
                absent = sources[lang].absent
                total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
                at_once = max(1, ENTRIES_AT_ONCE // len(absent))
                for start in range(0, len(found), at_once):
                    add(total, absent, found[start : start + at_once])
        for lang, found in sums.items():
            yield table(lang, found)

    by_term = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share")).alias("held"))
    schema = "lang string, source string, item string, value bigint"
    partial = by_term.select("lang", "held").mapInArrow(batches, schema)

    def base(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for lang in part.column(0).to_pylist():
                absent = sources[lang].absent
                yield table(lang, kept[lang] * np.abs(absent[:, None] - absent))

    every = partial.union(groups.select("lang").distinct().mapInArrow(base, schema))
    return every.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, smoothing: int = 5, most_terms: int = 50) -> DataFrame:
    """Every source of every language beside the others and beside the language as a whole.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest
    value first).  In part ``pair`` the item is another source of the language and the value
    the sum, over the language's vocabulary, of the differences between both smoothed shares
    in billionths.  In part ``term`` the items are the up to ``most_terms`` words that the source uses more
    than its language does, with the difference.

    NULL texts, languages and sources count as empty ones.  A source without any word is
    compared by its smoothed shares; a language whose words are all rare has pairs of value 0
    and no terms.  Repeated rows all count; other columns are ignored.
    """
    empty = F.lit("")
    docs = docs.select(*[F.coalesce(c, empty).alias(c) for c in ("text", "lang", "source")])
    counts = stored(word_counts(docs, min_docs), "word-counts")
    by_lang = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"))
    sizes = by_lang.groupBy("lang").agg(F.count("*").alias("kept_terms"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.fillna(0, ["total", "kept_terms", "lang_total"])
    absent = F.when(F.col("kept_terms") > 0, _share(F.lit(0), smoothing))
    groups = stored(groups.withColumn("absent", absent), "source-sizes")
    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "kept_terms", "lang_total", _share(F.col("count"), smoothing).alias("share")
    )
    shares = stored(shares, "word-shares")
    usual = by_lang.join(sizes.withColumnRenamed("lang_total", "total"), "lang")
    usual = usual.select("lang", "term", _share(F.col("lang_count"), smoothing).alias("usual"))
    terms = shares.join(usual, ["lang", "term"]).where("share > usual")
    terms = terms.select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    terms = terms.select("*", rank).where(F.col("rank") <= most_terms)
    pairs = source_pairs(shares, groups).select("*", rank)
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").union(
        terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    )
