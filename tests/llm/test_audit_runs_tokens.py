"""Filter audit, periodic runs and token ids against plain versions, on small built rows."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from camtrail.llm import filter_audit, periodic_runs, tokens

SCHEMA = "doc_id long, text string, source string, part string, filter string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def nonblank(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def failures(text, copied):
    words = nonblank(text)
    tests = [len(words) < 50, 100 * len(set(words)) < 65 * len(words),
             100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)), copied]
    return {name for name, failed in zip("ABCDE", tests) if failed}


def test_audit_matches_filters_applied_in_every_order(spark):
    rng = random.Random(1)
    vocabulary = [f"{a}{i}" for i in range(60) for a in ("w", "Öl", "Cap")]
    texts = [" ".join(rng.choices(vocabulary[:rng.choice([20, 180])], k=rng.choice([10, 60, 80]))) + rng.choice(["", "", " #"])
             for _ in range(60)]
    texts += [None, "", *texts[:20], "A" * 5000]
    rows = [(i, t, ["a", "b", None, ""][i % 4], "x", None) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[1], "a", None, None), (5, "same id, other text", "b", None, None)]
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 80, 2)] + [(0, 1, 1), (4, None, None), (None, 1, 1)]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = filter_audit.audit(spark, documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    good, toxic = ({i for i, *flags in labels if flags[k] == 1 and i is not None} for k in (0, 1))

    smallest = {}
    for r in rows:
        smallest[r[1] or ""] = min(smallest.get(r[1] or "", 10 ** 9), 10 ** 9 if r[0] is None else r[0])
    failed = [(r[0], r[2] or "", failures(r[1] or "", (10 ** 9 if r[0] is None else r[0]) > smallest[r[1] or ""]))
              for r in rows]
    wanted, shapley = {}, Counter()
    for part in {p for _, p, _ in failed}:
        for order in itertools.permutations("ABCDE"):
            left = [(i, f) for i, p, f in failed if p == part]
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                all_failing = [f for _, p, f in failed if p == part and name in f]
                shapley[part, name] += len(gone)
                wanted[part, "".join(order), step] = [
                    len(left), len(gone), len(all_failing) - len(gone), sum(len(f) == 1 for f in all_failing),
                    sum(i in good for i in gone), sum(i in toxic for i in gone), name]
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in found.collect()} == {
        k: [*v[:-1], shapley[k[0], v[-1]]] for k, v in wanted.items()}


def test_audit_of_no_documents_and_of_clean_ones(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(spark, spark.createDataFrame([], SCHEMA), labels).count() == 0
    clean = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60)), "a", None, None)], SCHEMA)
    rows = filter_audit.audit(spark, clean, labels).collect()
    assert len(rows) == 600 and {tuple(r[3:]) for r in rows} == {(1, 0, 0, 0, 0, 0, 0)}


def runs_by_brute_force(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period) and not any(
                    all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "a", "a " * 23, "a " * 24, "a b " * 12, "é ß\t" * 40 + "é x"]
    for _ in range(150):
        words = []
        while len(words) < rng.choice([30, 100, 200]):
            unit = [rng.choice("abcd") for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 17, 30]))]
            words += (unit * 5)[: rng.randint(1, 5 * len(unit))] + rng.choices("abxyz", k=rng.choice([0, 0, 1, 3]))
        texts.append(rng.choice([" ", "\n "]).join(words))
    rows = [(i, t, "runs") for i, t in enumerate(texts)] + [(0, None, "runs"), (None, texts[7], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    n_runs = 0
    for r in docs.select("text", periodic_runs.periodic_runs(F.col("text")).alias("p")).collect():
        words = nonblank(r.text)
        wanted = runs_by_brute_force(words)
        assert [tuple(x) for x in r.p.runs] == wanted, r.text
        gone = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert r.p.collapsed == " ".join(x for i, x in enumerate(words) if i not in gone)
        n_runs += len(wanted)
    assert n_runs > 100
    best = {r.doc_id: r for r in periodic_runs.run_digests(docs).collect()}
    assert (best[5].start, best[5].length, best[5].period, best[5].exponent_milli) == (0, 24, 1, 24000)
    assert best[4].n_runs == 0 and best[4].start is None and best[4].runs_sha256
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    letters = "aeinrst ABC.,'\n\t  ▁éüß中国日本語😀́​�\x00#<s>"
    texts = ["", " ", "   ", "a", " a  b ", "\n\n\n", "▁", "<s> </s> <0x41> <unk>", "ﬁne Å ½", "中" * 300, "ab" * 2000,
             " " * 1000 + "x" + " " * 77, "=" * 333, "the of " * 500, "x" * 3000, "naïve Straße Привет мир"]
    return texts + ["".join(rng.choices(letters, k=rng.randint(1, 120))) for _ in range(400)]


def test_ids_and_texts_equal_the_library(spark, odd_texts):
    library = SentencePieceProcessor(model_file=MODEL)
    model = tokens.read_model(MODEL)
    docs = spark.createDataFrame([(t, 1) for t in odd_texts] + [(None, None)], "text string, ids int")
    ids = docs.select("text", tokens.encoded(F.col("text"), model).alias("ids"))
    for r in ids.select("text", "ids", tokens.decoded(F.col("ids"), model).alias("back")).collect():
        wanted = [library.bos_id(), *library.encode(r.text or ""), library.eos_id()]
        assert np.frombuffer(r.ids, "<u4").tolist() == wanted, r.text
        assert r.back == library.decode(wanted)
    both = docs.select(tokens.encoded_with_text(F.col("text"), model).alias("t")).select("t.*").collect()
    assert [library.decode(np.frombuffer(r.ids, "<u4").tolist()) for r in both] == [r.text for r in both]
    assert [r.ids for r in both] == [r.ids for r in ids.collect()]
    assert ids.limit(0).count() == 0
