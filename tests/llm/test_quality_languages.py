"""Quality rules on languages of other scripts."""

import random

from camtrail.llm import quality


def test_each_language_is_judged_by_its_own_reference(spark):
    rng = random.Random(2)

    def prose(letters):  # made-up words
        return " ".join("".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(150))

    latin, cyrillic, greek = "abcdefghijklmnoprstuvz", "абвгдежзиклмнопрстуя", "αβγδεζηθικλμνοπρστυω"
    junk = " | ".join(f"#{i}%" for i in range(200))
    rows = ([(prose(latin), lang) for lang in ("it", "pt", "nl") for _ in range(30)]
            + [(prose(cyrillic), "ru") for _ in range(30)] + [(prose(greek), "el") for _ in range(3)] + [(junk, "ru")])
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert [r[0] for r in docs.select(quality.verdict(docs)["kept"]).collect()] == [True] * 123 + [False]
