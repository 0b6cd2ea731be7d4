"""Account numbers next to other words."""

from pyspark.sql import functions as F

from camtrail.llm import personal_data


def test_account_number_before_a_word_in_capitals(spark):
    # Published example numbers, not real accounts.
    numbers = ["ES91 2100 0418 4502 0005 1332", "BE68539007547034", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"]
    docs = spark.createDataFrame([(f"{n} {word} x",) for n in numbers for word in ("BIC", "BANK", "to")], "text string")
    found = docs.select(personal_data.personal_data(F.col("text"))).collect()
    assert [[s.value for s in r[0] if s.kind == "iban"] for r in found] == [[n] for n in numbers for _ in range(3)]
