"""Random tokens against ordinary paths, with models from few and from many documents."""

import random

import pytest
from pyspark.sql import functions as F

from camtrail.llm import secrets

SYMBOLS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
PATHS = ["org/wiki/World_War_2", "com/en/news/world-europe-12345678", "user_count_index_value2",
         "blog/2021-03-04-release-notes-v2"]


@pytest.mark.parametrize("size", [200, 4000])
def test_paths_are_no_secrets_at_any_corpus_size(spark, size):
    rng = random.Random(size)
    words = ("the world europe release notes count index value user table reader station information national"
             " water history general interest available").split()

    def text():  # mostly long words, few paths, and made-up credentials
        return (f"{''.join(rng.choices(words, k=3))} {'/'.join(rng.choices(words, k=4))} {rng.randrange(10 ** 15, 10 ** 16)}"
                f" token={''.join(rng.choices('0123456789abcdef', k=32))}")

    model = secrets.train(secrets.ordinary_tokens(spark.createDataFrame([(text(),) for _ in range(size)], "text string")))
    keys = ["".join(rng.choices(SYMBOLS, k=32)) for _ in range(50)]  # made-up credentials
    tokens = spark.createDataFrame([(t,) for t in PATHS + keys], "token string")
    found = {r.token for r in tokens.filter(secrets.log_ratio(F.col("token"), model) >= secrets.MIN_RATIO).collect()}
    assert not found & set(PATHS) and len(found) >= 47


NAMES = [*PATHS, "README_FIRST_VERSION_2", "MAX_CONTENT_LENGTH_1024", "getUserAccountById2Async", "NODE_ENV_PRODUCTION_V3",
         "550e8400-e29b-41d4-a716-446655440000", "assets/images/IMG_20210304_123456"]


def test_keys_of_every_alphabet_are_caught_and_names_left_alone(spark):
    rng = random.Random(9)
    words = ("the world europe release notes count index value user table reader station information national water history"
             " general interest available content length version production environment account image asset async first").split()
    texts = [(f"{rng.randrange(10 ** 15, 10 ** 16)} {'_'.join(rng.choices(words, k=3))} {'/'.join(rng.choices(words, k=4))} {''.join(rng.choices(words, k=3)).title()}",)
             for _ in range(1500)]
    model = secrets.trained_on(spark.createDataFrame(texts, "text string"))
    lower, upper = SYMBOLS[:26] + SYMBOLS[52:], SYMBOLS[26:]
    rows = [(kind, "".join(rng.choices(letters, k=n))) for kind, letters in (("both", SYMBOLS), ("lower", lower), ("upper", upper))
            for n in (20, 32, 40) for _ in range(100)] + [("name", name) for name in NAMES]  # made-up credentials
    tokens = spark.createDataFrame(rows, "kind string, token string")
    share = {r.kind: r.share for r in tokens.groupBy("kind").agg(
        F.avg((secrets.log_ratio(F.col("token"), model) >= secrets.MIN_RATIO).cast("int")).alias("share")).collect()}
    assert share.pop("name") == 0 and min(share.values()) >= 0.9, share


def test_names_in_any_case_and_tokens_at_any_place_are_found(spark):
    names = ["password", "passwd", "secret", "token", "apikey", "api_key"]
    texts = [f"my{name}=made-up" for word in names for name in (word, word.upper(), word.title())]  # made-up credentials
    found = spark.createDataFrame([(t,) for t in [*texts, "pass=made-up", "", None]], "text string").select(
        F.size(secrets.by_pattern(F.col("text"))).alias("n")).collect()
    assert [r.n for r in found] == [1] * len(texts) + [0, 0, 0]
    token = "+/_=-" + SYMBOLS[:10] + SYMBOLS[-5:]
    text = f"{token} {token[:-1]}é{token}.{token}{token}"
    for pattern, wanted in ((secrets.TOKEN, [token, token, token * 2]), (secrets.SAMPLE, [token, token[:-1], token, token * 2])):
        got = spark.createDataFrame([(text,)], "text string").select(F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).first()[0]
        assert got == wanted
