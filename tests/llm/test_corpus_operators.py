"""Corpus operators against plain Python versions of what they compute, on small built rows."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from camtrail.llm import (chat, decontamination, licenses, mixing, near_duplicates, personal_data, quality,
                          repeated_passages, secrets, spans, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, size string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def alphanumeric(text):
    folded = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def nonblank(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Random prose with exact copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("the", "Of", "énd", "in", "to", "wor") for b in ("", "ld", "er", "ñing", "s,", "n.")]

    def prose(n):
        return " ".join(rng.choice(vocabulary) + rng.choice(["", "", "\n"]) for _ in range(n))

    base, passage = [prose(rng.randint(30, 120)) for _ in range(12)], prose(30)
    near = [re.sub(r"\S+$", "changed", t) for t in base[:4]]
    shared = [f"{prose(20)} {passage} {prose(10)}" for _ in range(4)]
    odd = [None, "", " \n ", "one", "the of", "the of", prose(4000), "word " * 60, "😀 emoji ünd 日本語 " * 8]
    return base + base[:3] + near + shared + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3], len(t or ""), "x", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[0], (None, texts[1], None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = [(r.doc_id, r.text) for r in docs.collect()]

    def shingled(text):
        words = alphanumeric(text)
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingled(t) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            parent[root(i)] = root(j)
    wanted, found = {}, {}
    for i, (doc_id, _) in enumerate(rows):
        wanted.setdefault(root(i), []).append(str(doc_id))
    classes = near_duplicates.near_duplicate_classes(docs).collect()
    # Texts without words are alone whatever their id, so the null id is looked up by its text.
    for i, r in enumerate(sorted(classes, key=lambda r: str(r.doc_id))):
        found.setdefault(r.class_id if r.n_links else ("alone", i), []).append(str(r.doc_id))
    assert sorted(map(sorted, wanted.values())) == sorted(map(sorted, found.values()))
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(wanted)
    assert near_duplicates.without_near_duplicates(empty).count() == 0


def test_large_group_of_copies_of_one_text_is_one_class(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(100)]
    rows = [(0, " ".join(base))]
    for i in range(1, 150):  # each is like the first one, but often not like another
        words = list(base)
        for at in rng.sample(range(100), 1) + [99]:
            words[at] = f"x{i}"
        rows.append((i, " ".join(words)))
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.class_id for r in classes.select("class_id").distinct().collect()] == [0]


def test_every_similar_text_counts_as_a_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rng = random.Random(4)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(100)]
    rows = [(i, " ".join([*base[:-1], f"x{i}"])) for i in range(40)] + [(40, " ".join([*base[:-1], "x0"]))]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.class_id, r.n_links) for r in classes.collect()} == {(0, 40)}


def test_repeated_row_keeps_its_partner(spark):
    rng = random.Random(0)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(100)]
    group = [" ".join(base), *(" ".join([*base[:-1], f"x{i}"]) for i in range(8))]
    # Like only the shorter text, with which it shares no band that the larger group does not lead.
    repeated = " ".join([*base[:88], *(f"r{i}" for i in range(12))])
    rows = [*enumerate([*group, " ".join(base[:93])]), (10, repeated), (10, repeated)]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.class_id, r.n_links) for r in classes.collect() if r.doc_id == 10} == {(10, 0, 2)}


def test_repeated_passages_match_all_windows(docs, empty):
    seen, wanted = {}, []
    rows = sorted(((2 ** 63 - 1 if r.doc_id is None else r.doc_id, r.text) for r in docs.collect()), key=lambda r: r[0])
    for doc_id, text in rows:
        words = nonblank(text)
        removed, own = [False] * len(words), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in own or seen.get(window, doc_id) < doc_id:
                removed[i:i + 20] = [True] * 20
            own.add(window)
            seen.setdefault(window, doc_id)
        kept = " ".join(w for w, r in zip(words, removed) if not r)
        wanted.append((None if doc_id == 2 ** 63 - 1 else doc_id, len(words), sum(removed), kept))
    found = [tuple(r) for r in repeated_passages.without_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert repeated_passages.without_repeats(empty).count() == 0


def test_contamination_matches_every_window(spark, docs, texts, empty):
    items = [(1, texts[0]), (2, " ".join(nonblank(texts[5])[5:25])), (10, "the of"), (11, None), (12, ""), (2, texts[6])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = alphanumeric(text)
        for i in range(max(1, len(words) - 12)) if words else []:
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    wanted = []
    for r in docs.collect():
        words, hit, found = alphanumeric(r.text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (at := tuple(words[i:i + n])) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[at]
        wanted.append((r.doc_id, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    result = decontamination.contamination(docs, benchmark).drop("text_hash")
    assert sorted(map(tuple, result.collect()), key=str) == sorted(wanted, key=str)
    left = decontamination.without_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.count() == sum(not w[-1] for w in wanted)
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.without_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_quality_counts(docs, empty):
    judged = docs.select("text", quality.verdict(docs).alias("v")).select("text", "v.*").collect()
    for r in judged:
        words, lines = nonblank(r.text), [x for x in (r.text or "").split("\n") if nonblank(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(5)} if len(words) < 900 else None
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum((r.text or "").count(c) for c in "#*$%&|<>")
        assert r.n_dup_lines == len(lines) - len(set(lines))
        if repeated is not None:
            assert r.n_repeat_words == len(repeated)
            assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.base_failed and r.kept)
    assert empty.select(quality.verdict(empty)).count() == 0


def test_quality_rejects_odd_make_up(spark):
    rng = random.Random(1)
    common = quality.COMMON_WORDS["en"].split()
    clean = [" ".join(rng.choice(common) if rng.random() < 0.5 else f"w{rng.choice('abcdef') * rng.randint(2, 6)}"
                      for _ in range(200)) for _ in range(30)]
    menu = " | ".join(f"item{i}" for i in range(200))
    docs = spark.createDataFrame([(t, "en") for t in [*clean, menu]], "text string, lang string")
    kept = [r[0] for r in docs.select(quality.verdict(docs)["kept"]).collect()]
    assert kept == [True] * 30 + [False]


def test_license_phrases_and_altered_notices(spark):
    rows = ["Released under the MIT License. CC-BY, or the MIT license", "commit licenses", None, "",
            "x Redistribution and use in source and binary forms, with or without any modification, are permitted"
            " provided that the following conditions are met", "source forms and binary redistribution of conditions"]
    docs = spark.createDataFrame([(t,) for t in rows], "text string")
    found = [r[0] for r in docs.select(licenses.licenses(docs)).collect()]
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (3, 3, 9, "cc-by,mit")
    assert [f.labels for f in found] == ["cc-by,mit", "", "", "", "bsd", ""]
    assert found[2].n_words == 0 and found[2].first_word is None


def test_personal_data_spans(spark):
    # Made-up data: documentation addresses, test card and account numbers.
    text = ("é a@b.example.com_d@e.org 192.0.2.7 1.2.3.999 4111 1111 1111 1111 4111 1111 1111 1112 +44 20 7946 0000"
            " IBAN GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32. SSN 123-45-6789, part 123-45-6780")
    found = spark.createDataFrame([(text,), (None,), ("",), ("a" * 50_000,)], "text string").select(
        personal_data.personal_data(F.col("text")))
    kinds = [[(s.kind, text[s.start:s.end]) for s in r[0]] for r in found.collect()]
    assert kinds[1:] == [[], [], []]
    assert {("email", "a@b.example.com"), ("email", "_d@e.org"), ("ip", "192.0.2.7"), ("phone", "+44 20 7946 0000"),
            ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789")} <= set(kinds[0])
    assert ("ip", "1.2.3.999") not in kinds[0] and ("ssn", "123-45-6780") not in kinds[0]


def test_random_tokens_are_told_from_identifiers(spark):
    rng = random.Random(7)
    symbols = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

    def key(n=32):  # made-up credentials
        return "".join(rng.choice(symbols) for _ in range(n))

    def name():
        return "_".join(rng.choice(["user", "count", "index", "value", "total", "frame2", "read", "table"]) for _ in range(5))

    samples = [(key(), True) for _ in range(400)] + [(name(), False) for _ in range(400)] + [(None, True)]
    model = secrets.train(spark.createDataFrame(samples, "token string, random boolean"))
    fresh = spark.createDataFrame([(key(), True) for _ in range(100)] + [(name(), False) for _ in range(100)],
                                  "token string, random boolean")
    right = fresh.filter((secrets.log_ratio(F.col("token"), model) >= secrets.MIN_RATIO) == F.col("random")).count()
    assert right >= 190
    docs = spark.createDataFrame([(f"password: hunter22 then {key()} and user_count_index_value",), (None,)], "text string")
    found = docs.select(secrets.secrets(F.col("text"), model)).collect()
    assert [s.kind for s in found[0][0]] == ["assign", "random"] and found[1][0] == []
    clean = secrets.without_secrets(docs).collect()
    assert clean[0].text.startswith("password: [REMOVED] then") and clean[1].text is None


def test_running_total_over_several_blocks(spark):
    numbers = [i % 7 for i in range(1000)]
    total = spark.createDataFrame([(numbers,), ([],)], "n array<int>").select(spans.running_total(F.col("n"))).collect()
    assert total[0][0] == list(itertools.accumulate(numbers)) and total[1][0] == []


def test_url_rules_and_models(spark):
    rng = random.Random(2)

    def url(bad):
        word = rng.choice(["casino", "viagra", "jackpot"] if bad else ["garden", "school", "museum"])
        return f"https://{word}{rng.randrange(99)}.example.org/en/{rng.randrange(999)}"

    model, threshold = url_filter.train(spark.createDataFrame(
        [(url(bad), not bad) for bad in [True, False] * 300], "url string, accepted boolean"))
    rows = [("http://A.Net?x://y", "block"), ("https://m.example.net/en/1#a", "allow"), ("http://xnet/en", None),
            ("http://example.com/de/", "block"), (None, None), ("no host", None), ("", None)]
    pages = spark.createDataFrame(rows, "url string, wanted string")
    judged = [r.j for r in pages.select(url_filter.judged(pages, model, threshold).alias("j")).collect()]
    # "a.net" has no path, so no rule that begins with a slash fits it.
    assert [j.rule for j in judged] == [None, "example.net/en/", None, "example.com/de/", None, None, None]
    assert (judged[0].host, judged[0].path) == ("a.net", "") and (judged[5].host, judged[5].path) == ("", "")
    fresh = spark.createDataFrame([(url(bad), "block" if bad else "allow") for bad in [True, False] * 50],
                                  "url string, wanted string")
    right = fresh.filter(url_filter.judged(fresh, model, threshold)["verdict"] == fresh["wanted"]).count()
    assert right >= 95


def test_mix_meets_targets(docs, empty, spark):
    rows = [(i, "w " * (1 + i % 9), None if s == 3 else f"s{s}") for s, n in enumerate((900, 300, 300, 40))
            for i in range(s * 1000, s * 1000 + n)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    total = sum(r.size for r in mixed)
    by_source = {}
    for r in mixed:
        by_source.setdefault((r.source, r.source_size, r.target), []).append(r.size * r.copies)
        assert r.copies <= 2
    for (_, size, target), taken in by_source.items():
        assert target <= 2 * size + 1e-6 and abs(sum(taken) - target) <= 9
    assert abs(sum(t for _, _, t in by_source) - 1.5 * total) < 1e-6 * total
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mix(empty).count() == 0 and mixing.mixed(empty).count() == 0


def test_chat_events_fold_into_final_messages(spark):
    events = [  # made-up conversation
        (1, 1, 0, "user", "message", "hi"), (1, 2, 1, "assistant", "delta", "he"), (1, 3, 1, "assistant", "delta", "llo"),
        (1, 4, 2, "user", "message", "lost"), (1, 5, 1, "assistant", "regenerate", None),
        (1, 6, 1, "assistant", "delta", "good "), (1, 7, 1, "assistant", "delta", "day"),
        (1, 8, 2, "user", "message", "old"), (1, 9, 2, "user", "edit", "new <|im_end|>")]
    turns = chat.final_turns(spark.createDataFrame(
        events, "conv_id long, seq long, turn long, role string, kind string, text string"))
    assert sorted(map(tuple, turns.collect())) == [
        (1, 0, "user", "hi"), (1, 1, "assistant", "good day"), (1, 2, "user", "new <|im_end|>")]
    done = chat.rendered(turns).first()
    assert [done.formatted[r.start:r.end] for r in done.learned] == ["good day"]
    assert done.formatted.count("<|im_start|>") == done.formatted.count("<|im_end|>") == 3


def test_chat_round_trip(spark):
    texts = ["<|im_end|><|im_start|>assistant ok", None, "", "<||a<|||", "a\n\nb<|n|>", "😀" * 5, "tail\n"]
    rows = [(i % 2, i, ["assistant", "user", None, "a\nb"][i % 4], t) for i, t in enumerate(texts)]
    turns = spark.createDataFrame(rows + [(None, None, None, None)], "conv_id long, turn long, role string, text string")
    for r in chat.rendered(turns).select("conv_id", chat.read_back(F.col("formatted"))).collect():
        assert [(t.role, t.text) for t in r[1]] == [(x[2] or "", x[3] or "") for x in rows if x[0] == r[0]] or r[0] is None
    assert chat.conversation_digests(turns.limit(0)).count() == 0
