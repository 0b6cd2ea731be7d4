"""Licence scan: which licences a text names or quotes, even when the quote is altered.

Plain phrases ("MIT License") label a text at once.  Quoted notices are found
through a positional index of each template's rarest words: rare by inverse
document frequency over all the documents scanned, which keeps everyday words
out of the index.  Rare words of a text vote for the place where the template
would begin; when enough weight agrees on one place, a key phrase that the
notice cannot do without must stand inside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camtrail.llm import words as w
from camtrail.sources.tables import table_path

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label, notice or its opening, key phrase.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in"
               " compliance with the license you may obtain a copy of the license at", "except in compliance with"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided"
            " that the following conditions are met", "source and binary forms"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
              "creative commons attribution"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
                 "attribution noncommercial"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "by nc"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights"
            " to this work", "waived all copyright"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
            " public license as published by the free software foundation", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is"
            " hereby granted", "with or without fee"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files the software to deal in the software without restriction", "free of charge"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
            "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
                  "free and unencumbered software"),
    ("all-rights-reserved", "all rights reserved", "rights reserved"),
]
INDEXED_WORDS = 8  # rarest words of each template that are looked up
MIN_SHARE = 0.6    # of their weight that must agree on one place
SLACK = 8          # words by which a place may shift inside an altered quote

_FIELDS = ("struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,labels:string,"
           "score:double>")


def _hashes(text: str) -> np.ndarray:
    return w.split_words(pa.array([text]), w.ALPHANUMERIC, fold_case=True).hash


def _places(words: w.Words, phrase: str) -> np.ndarray:
    """Words at which the phrase begins."""
    wanted = _hashes(phrase)
    count = max(0, len(words.hash) - len(wanted) + 1)
    found = words.row[:count] == words.row[len(wanted) - 1: len(wanted) - 1 + count]
    for k, h in enumerate(wanted):
        found &= words.hash[k: k + count] == h
    return np.flatnonzero(found)


def rare_word_index(docs: DataFrame, text: str = "text") -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each template its rarest words: hashes in ascending order, positions, weights that add up to 1."""
    vocabulary = np.unique(np.concatenate([_hashes(t) for _, t, _ in TEMPLATES]))

    def frequencies(batches):
        """Rows and, by place in the vocabulary, rows that hold the word."""
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            for (texts,) in w.slices(batch.column(0)):
                words = w.split_words(texts, w.ALPHANUMERIC, fold_case=True)
                place = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
                known = vocabulary[place] == words.hash
                pairs = np.unique(words.row[known] * len(total) + place[known])
                total += np.bincount(pairs % len(total), minlength=len(total))
                total[-1] += len(texts)
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "n": total})

    total = np.zeros(len(vocabulary) + 1)
    for r in (docs.select(F.col(text).cast("string")).mapInArrow(frequencies, "place long, n long")
              .groupBy("place").agg(F.sum("n").alias("n")).toLocalIterator()):  # one number per template word
        total[r["place"]] = r["n"]
    rarity = np.log((total[-1] + 2) / (total[:-1] + 1))
    index = []
    for _, template, _ in TEMPLATES:
        hashes = _hashes(template)
        weight = rarity[np.searchsorted(vocabulary, hashes)]
        unique = np.array([(hashes == h).sum() == 1 for h in hashes])  # a word used twice does not fix a place
        rarest = np.lexsort((np.arange(len(hashes)), -weight * unique))[:INDEXED_WORDS]
        rarest = rarest[np.argsort(hashes[rarest])]
        index.append((hashes[rarest], rarest, weight[rarest] / weight[rarest].sum()))
    return index


def _quoted(words: w.Words, template: str, phrase: str, index: tuple) -> np.ndarray:
    """For every row, the largest share of a template's weight that agrees on a place holding its key phrase."""
    hashes, position, weight = index
    share = np.zeros(len(words.first) - 1)
    place = np.minimum(np.searchsorted(hashes, words.hash), len(hashes) - 1)
    at = np.flatnonzero(hashes[place] == words.hash)
    keys = _places(words, phrase)
    if not len(at) or not len(keys):
        return share
    place = place[at]
    begin = at - position[place] + len(template)  # never negative
    for shift in (0, SLACK // 2):  # places are compared in steps; two grids keep neighbours together
        group = np.stack([words.row[at], (begin + shift) // SLACK, place])
        votes = np.unique(group, axis=1)  # each indexed word votes once for a place
        ends = np.flatnonzero(np.append(True, (votes[:2, 1:] != votes[:2, :-1]).any(0)))
        total = np.add.reduceat(weight[votes[2]], ends)
        for row, step, sum_ in zip(*votes[:2, ends[total >= MIN_SHARE]], total[total >= MIN_SHARE]):
            low = step * SLACK - shift - len(template) - SLACK
            inside = (keys >= low) & (keys <= low + 3 * SLACK + len(template.split())) & (words.row[keys] == row)
            if inside.any():
                share[row] = max(share[row], min(1.0, sum_))
    return share


def _scan(texts: pa.Array, index: list) -> pa.StructArray:
    words = w.split_words(texts, w.ALPHANUMERIC, fold_case=True)
    labels = [set() for _ in range(len(texts))]
    places = []
    for phrase, label in PHRASES.items():
        places.append(_places(words, phrase))
        for row in np.unique(words.row[places[-1]]):
            labels[row].add(label)
    base = [",".join(sorted(x)) for x in labels]
    score = np.array([float(bool(x)) for x in labels])
    for (label, template, phrase), rare in zip(TEMPLATES, index):
        share = _quoted(words, template, phrase, rare)
        for row in np.flatnonzero(share):
            labels[row].add(label)
        score = np.maximum(score, share)
    at = np.sort(np.concatenate(places))
    first = np.searchsorted(at, words.first)
    n_base = np.diff(first)
    at = np.append(at, 0)
    none = n_base == 0
    return w.struct({"n_words": np.diff(words.first), "n_base": n_base,
                     "first_word": pa.array(at[first[:-1]] - words.first[:-1], mask=none),
                     "last_word": pa.array(at[first[1:] - 1] - words.first[:-1], mask=none),
                     "base_labels": pa.array(base, pa.string()),
                     "labels": pa.array([",".join(sorted(x)) for x in labels], pa.string()), "score": score})


def licenses(docs: DataFrame, text: str = "text") -> Column:
    """Column for ``docs`` with what each text says about licences.

    ``n_base`` phrases were found, starting at words ``first_word`` to
    ``last_word`` (null without any); ``base_labels`` are theirs and ``labels``
    adds those of quoted notices, both sorted and joined by commas; ``score``
    is 1 for a phrase and else the share of a notice that was recognised.  A
    null or empty text has no words and no labels.
    """
    index = rare_word_index(docs, text)

    @F.arrow_udf(_FIELDS)
    def scan(texts: pa.Array) -> pa.Array:
        parts = [_scan(part, index) for (part,) in w.slices(texts)]
        return pa.concat_arrays(parts) if parts else _scan(texts, index)

    return scan(F.col(text).cast("string"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return docs.select("doc_id", licenses(docs).alias("l")).select("doc_id", "l.*")
