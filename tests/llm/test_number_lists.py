"""Words that name a number from behind it, or a whole list of numbers."""

from pyspark.sql import functions as F

from camtrail.llm import personal_data


def test_numbers_of_a_list_share_their_context(spark):
    # Made-up numbers.
    docs = spark.createDataFrame([("SSN: 123-45-6789, 234-56-7890 and 345-67-8901",), ("é 123-45-6789 (SSN)",),
                                  ("parts 123-45-6789, 234-56-7890",)], "text string")
    found = docs.select(personal_data.personal_data(F.col("text"))).collect()
    assert [[(s.start, s.value) for s in r[0] if s.kind == "ssn"] for r in found] == [
        [(5, "123-45-6789"), (18, "234-56-7890"), (34, "345-67-8901")], [(2, "123-45-6789")], []]
