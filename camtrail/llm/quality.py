"""Quality rules: texts whose make-up strays from that of their language are rejected.

Each document gives two histograms: its characters by class and its words by
common word.  The reference of a language holds the median share of every bin
over all its documents that pass the counting rules.  A document is rejected
when the Jensen-Shannon distance of either histogram from the reference is too
large.  Short documents, whose histograms are mostly noise, and those of a
language with few documents are only judged by the counting rules.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from camtrail.llm import words as w
from camtrail.sources.tables import table_path

# Frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to a in is that for it as was with be by on not he this are or his from at which but have an"
          " had they you were their one all we can her has there been if more when will would who so no",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er"
          " hat dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il sont avec son les"
          " ou cette mais on comme nous tout ses fait été aussi leur bien peut ces elle entre deux même sans",
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le ya o este sí porque"
          " esta entre cuando muy sin sobre también me hasta hay donde quien desde todo nos durante todos uno les ni",
}
LANGUAGES = [*COMMON_WORDS, "other"]
_VOCABULARY = {k: np.sort([w.word_hash(x) for x in sorted(set(v.split()))]) for k, v in COMMON_WORDS.items()}
_VOCABULARY["other"] = np.unique(np.concatenate(list(_VOCABULARY.values())))
WORD_BINS = 1 + len(_VOCABULARY["other"])

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Class of a character by its first byte: blank, lower case, upper case, digit,
# sentence mark, symbol, other ASCII, beyond ASCII; -1 for continuation bytes.
CHAR_BINS = 8
_CLASS = np.full(256, 6)
_CLASS[~w.NOT_BLANK] = 0
_CLASS[ord("a"): ord("z") + 1] = 1
_CLASS[ord("A"): ord("Z") + 1] = 2
_CLASS[ord("0"): ord("9") + 1] = 3
_CLASS[list(b".,;:!?'\"()-")] = 4
_CLASS[SYMBOLS] = 5
_CLASS[0xC0:] = 7
_CLASS[0x80:0xC0] = -1

MIN_WORDS = 10              # fewer: rejected
MAX_REPEATED_PERCENT = 20   # more words in repeated five-word windows: rejected
WINDOW = 5
STEPS = 1000                # resolution of the shares whose medians are taken
MIN_CHARS_JUDGED = 200      # histograms of shorter texts are not judged
MIN_WORDS_JUDGED = 50
MIN_DOCUMENTS = 20          # languages with fewer have no reference
MAX_CHAR_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.6

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def counts(texts: pa.Array) -> pa.StructArray:
    """Counts behind the counting rules, for every text (null: no words)."""
    words = w.split_words(texts, w.NOT_BLANK)
    n_bytes = np.append(0, np.cumsum((words.data & 0xC0 != 0x80) & w.NOT_BLANK[words.data]))
    symbols = np.append(0, np.cumsum(SYMBOLS[words.data]))
    lines = w.split_words(texts, w.LINE)
    filled = np.append(0, np.cumsum(w.NOT_BLANK[words.data]))
    filled = filled[lines.end] > filled[lines.start]
    dup_line = np.zeros(len(filled), bool)
    dup_line[filled] = w.repeats(w.mix(lines.hash + lines.row.astype(np.uint64))[filled])[1]
    windows, whole = w.windows(words, WINDOW)
    starts = np.flatnonzero(whole)
    twice = w.repeats(w.mix(windows + words.row[: len(windows)].astype(np.uint64))[starts])[0]
    repeated = w.covered(starts[twice], WINDOW, len(words.row))
    of = words.offsets
    return w.struct({"n_words": np.diff(words.first), "word_chars": n_bytes[of[1:]] - n_bytes[of[:-1]],
                     "n_symbols": symbols[of[1:]] - symbols[of[:-1]], "n_dup_lines": w.per_row(dup_line, lines.first),
                     "n_repeat_words": w.per_row(repeated, words.first)})


def _failed(counted: pa.StructArray) -> np.ndarray:
    n_words, repeated = (counted.field(k).to_numpy() for k in ("n_words", "n_repeat_words"))
    return (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)


def histograms(texts: pa.Array, language: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shares of character classes and of common words per text, and how many characters and words it has."""
    words = w.split_words(texts, w.ALPHANUMERIC, fold_case=True)
    n = len(texts)
    kind = _CLASS[words.data]
    of_row = np.repeat(np.arange(n), np.diff(words.offsets))[kind >= 0]
    chars = np.bincount(of_row * CHAR_BINS + kind[kind >= 0], minlength=n * CHAR_BINS).reshape(n, CHAR_BINS)
    common = np.zeros((n, WORD_BINS))
    for k, name in enumerate(LANGUAGES):
        vocabulary = _VOCABULARY[name]
        own = np.flatnonzero(language[words.row] == k)
        place = np.searchsorted(vocabulary, words.hash[own])
        known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == words.hash[own]
        np.add.at(common, (words.row[own], np.where(known, place + 1, 0)), 1)
    n_chars, n_words = chars.sum(1), common.sum(1)
    return chars / np.maximum(n_chars, 1)[:, None], common / np.maximum(n_words, 1)[:, None], n_chars, n_words


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) between the rows of ``p`` and ``q``."""
    m = (p + q) / 2

    def part(x):
        return (x * np.log2(np.where(x > 0, x / np.where(m > 0, m, 1), 1))).sum(-1)

    return np.sqrt(np.clip((part(p) + part(q)) / 2, 0, 1))


def _language(codes: pa.Array) -> np.ndarray:
    known = {k: i for i, k in enumerate(LANGUAGES)}
    return np.array([known.get(x, len(LANGUAGES) - 1) for x in codes.to_pylist()], np.int64)


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Typical histograms of each value of ``lang``: in every bin, the median share over its documents.

    Documents that fail the counting rules or are too short to judge are left
    out.  Medians, unlike means, stay put while less than half of the
    documents are junk.  Character classes come first, then common words.
    Null and languages with less than ``MIN_DOCUMENTS`` have no reference.
    """
    bins = CHAR_BINS + WORD_BINS

    def levels(batches):
        """Documents by language, bin and share, the share in steps of 1 / ``STEPS``."""
        total = {}

        def counted():
            for code, n in total.items():
                place = np.flatnonzero(n)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([code] * len(place), pa.string()),
                                                  "bin": place // (STEPS + 1), "step": place % (STEPS + 1), "n": n[place]})
            total.clear()

        for batch in batches:
            for texts, codes in w.slices(batch.column(0), batch.column(1)):
                chars, common, n_chars, n_words = histograms(texts, _language(codes))
                judged = ~_failed(counts(texts)) & (n_chars >= MIN_CHARS_JUDGED) & (n_words >= MIN_WORDS_JUDGED)
                place = np.arange(bins) * (STEPS + 1) + np.rint(np.hstack([chars, common]) * STEPS).astype(np.int64)
                names = np.array(codes.to_pylist(), object)
                for code in set(names[judged]):
                    if len(total) >= 50:  # bounds the memory
                        yield from counted()
                    n = np.bincount(place[judged & (names == code)].ravel(), minlength=bins * (STEPS + 1))
                    total[code] = total.get(code, 0) + n
        yield from counted()

    shares = (docs.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
              .filter("lang IS NOT NULL").mapInArrow(levels, "lang string, bin long, step long, n long")
              .groupBy("lang", "bin", "step").agg(F.sum("n").alias("n")))
    one_bin = Window.partitionBy("lang", "bin")  # at most one row for each step
    medians = (shares.withColumn("below", F.sum("n").over(one_bin.orderBy("step")))
               .withColumn("documents", F.sum("n").over(one_bin))
               .filter((F.col("documents") >= MIN_DOCUMENTS) & (2 * F.col("below") >= F.col("documents")))
               .groupBy("lang", "bin").agg(F.min("step").alias("step")))
    references = {}
    for r in medians.toLocalIterator():  # one number per language and bin
        references.setdefault(r["lang"], np.zeros(bins))[r["bin"]] = r["step"] / STEPS
    for median in references.values():
        for part in (median[:CHAR_BINS], median[CHAR_BINS:]):
            part /= max(part.sum(), 1 / STEPS)
    return references


def verdict(docs: DataFrame, text: str = "text", lang: str = "lang") -> Column:
    """Column for ``docs``: the counts, ``base_failed``, both distances and ``kept``.

    A null or empty text has no words and fails; without a language, or with a
    rare one, only the counting rules judge.  Equal rows get equal verdicts, and
    other columns play no part.
    """
    references, unknown = language_references(docs, text, lang), np.zeros(CHAR_BINS + WORD_BINS)

    @F.arrow_udf(f"struct<{COUNTS.replace(' long', ':long')},base_failed:boolean,char_distance:double,"
                 "word_distance:double,kept:boolean>")
    def judge(texts: pa.Array, codes: pa.Array) -> pa.Array:
        parts = [judged(*part) for part in w.slices(texts, codes)]
        return pa.concat_arrays(parts) if parts else judged(texts, codes)

    def judged(part: pa.Array, part_codes: pa.Array) -> pa.StructArray:
        counted = counts(part)
        failed = _failed(counted)
        language = _language(part_codes)
        chars, common, n_chars, n_common = histograms(part, language)
        reference = np.array([references.get(x, unknown) for x in part_codes.to_pylist()]).reshape(-1, len(unknown))
        known = reference.any(1)
        by_char = js_distance(chars, reference[:, :CHAR_BINS]) * (known & (n_chars >= MIN_CHARS_JUDGED))
        by_word = js_distance(common, reference[:, CHAR_BINS:]) * (known & (n_common >= MIN_WORDS_JUDGED))
        kept = ~failed & (by_char <= MAX_CHAR_DISTANCE) & (by_word <= MAX_WORD_DISTANCE)
        return w.struct({**{f.name: counted.field(f.name) for f in counted.type}, "base_failed": failed,
                         "char_distance": by_char, "word_distance": by_word, "kept": kept})

    return judge(F.col(text).cast("string"), F.col(lang).cast("string"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    return docs.select("doc_id", verdict(docs).alias("v")).select("doc_id", "v.*")
