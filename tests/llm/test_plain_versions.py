"""Fixed patterns, phrases and rules of the text scans against plain Python over whole tables."""

import hashlib
import os
import re

import pytest

from camtrail.llm import licenses, personal_data, secrets, url_filter

FOLDERS = ["odd", "sf0.01"]


def _luhn(number):
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) if len(digits) else 1


def _digits(match):
    return len(re.findall("[0-9]", match[0]))


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= _digits(m) <= 19 and _luhn(m[0]) % 10 == 0),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= _digits(m) <= 15),
}
SECRET = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
               lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def _table(spark, folder, name):
    return spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/{folder}/{name}.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("scan, patterns", [(personal_data.personal_data_spans, PERSONAL), (secrets.secret_spans, SECRET)])
def test_pattern_spans(spark, folder, scan, patterns):
    found = scan(spark, f"{os.environ['TEST_DATA_DIR']}/{folder}").collect()
    texts = {r.doc_id: r.text or "" for r in _table(spark, folder, "documents").select("doc_id", "text").collect()}
    assert len(found) == len(texts)
    total = 0
    for r in found:
        spans = sorted((m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, (pattern, valid)) in
                       enumerate(patterns.items()) for m in re.finditer(pattern, texts[r.doc_id]) if valid(m))
        names = [s for _, _, s in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest(), r.doc_id
        assert [r[f"n_{kind}"] for kind in patterns] == [sum(s.startswith(kind) for s in names) for kind in patterns]
        assert set(names) <= set(r.spans.split(","))
        total += len(names)
    assert total > 5


@pytest.mark.parametrize("folder", FOLDERS)
def test_license_phrases(spark, folder):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    texts = {r.doc_id: r.text or "" for r in _table(spark, folder, "documents").select("doc_id", "text").collect()}
    for r in licenses.license_labels(spark, f"{os.environ['TEST_DATA_DIR']}/{folder}").collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(at), min(at, default=None), max(at, default=None)), r.doc_id
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(r.labels.split(","))


@pytest.mark.parametrize("folder", FOLDERS)
def test_url_rules(spark, folder):
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    urls = {r.page_id: r.url for r in _table(spark, folder, "pages").select("page_id", "url").collect()}
    for r in url_filter.url_verdicts(spark, f"{os.environ['TEST_DATA_DIR']}/{folder}").collect():
        _, scheme, rest = (urls[r.page_id] or "").partition("://")
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [rule for rule in rules if f".{host}".endswith("." + rule.partition("/")[0])
                   and path.startswith("/" + rule.partition("/")[2])]
        assert (r.host, r.path, r.rule) == (host, path, max(fitting, key=len, default=None)), urls[r.page_id]
        assert r.verdict == rules.get(r.rule, r.verdict) and r.verdict in ("allow", "block")
