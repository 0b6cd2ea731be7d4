"""Personal data: patterns propose spans, checksums confirm them, words around them adjust their score."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camtrail.llm import spans as sp
from camtrail.sources.tables import table_path


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn check."""
    return F.call_function("luhn_check", _digits(value))


def mod97(value: Column) -> Column:
    """Whether an account number leaves 1 modulo 97 (first four characters moved to the end, A = 10 to Z = 35)."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: F.when(c == "", r).when(
        c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97)) == 1


# Characters of an account number after its country code and check digits.
_ACCOUNT = {
    11: "NO", 12: "BE", 14: "DK|FI|FK|FO|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|MN|XK", 17: "CH|HR|LI|LV",
    18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|OM|SO|TL", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    21: "LY|PT|ST", 22: "IS|TR", 23: "BI|DJ|FR|GR|IT|MC|MR|SM", 24: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU|YE", 27: "MT|SC", 28: "LC", 29: "RU",
}
# A word in capitals may follow, so a number ends where its country's do; others take all groups there are.
_IBAN = "|".join([
    *(f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4}}}" + (f" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
      + "(?![A-Za-z0-9])" for n, codes in _ACCOUNT.items()),
    "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])"])


class Kind(NamedTuple):
    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float   # without context
    context: str   # words that raise the score when they stand before or after the span
    listed: str = ""  # pattern of a list of such spans, which share their context


MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

_SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
# Numbers with no word between them but "and" or "or" are one list.
_SSN_LIST = rf"{_SSN}(?:[^\p{{L}}0-9]++(?:(?:and|or|und|oder|et|ou|y|o)[^\p{{L}}0-9]++)?+{_SSN})*+"

# Possessive repeats and the look-behind keep long runs of one character linear.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.7, "mail|contact|kontakt|correo|courriel"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}+", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
         0.6, r"\bip\b|address|host|server|client|adresse"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", lambda v: F.length(_digits(v)).between(12, 19) & luhn(v),
         0.6, "card|visa|master|amex|karte|carte|tarjeta"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15),
         0.6, r"\btel|phone|mobile|call|fax|anruf|teléfono"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})",
         mod97, 0.8, r"iban|account|konto|compte|cuenta"),
    Kind("ssn", _SSN, lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"),
         0.3, r"\bssn\b|social security", _SSN_LIST),
]
BASE_KINDS = ["email", "ip", "card", "phone"]


def personal_data(text: Column) -> Column:
    """Array of confirmed spans (``start``, ``rank``, ``end``, ``kind``, ``value``, ``before``,
    ``after``) in each text.

    E-mail and network addresses, payment cards (Luhn) and international phone
    numbers need no context; account numbers must pass mod 97, and US social
    security numbers need a word that names them or the list they stand in.  Spans of different kinds may
    overlap.  A null or empty text has none.
    """
    def confirmed(rank: int, kind: Kind) -> Column:
        def named(s: Column) -> Column:
            around = F.lower(F.concat(s.before, F.lit(" "), s.after))
            return F.lit(kind.score) + F.when(around.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0) >= MIN_SCORE

        if not kind.listed:
            return F.filter(sp.spans(text, kind.name, rank, kind.pattern), lambda s: kind.valid(s["value"]) & named(s))
        lists = F.filter(sp.spans(text, kind.name, rank, kind.listed), named)
        return F.flatten(F.transform(lists, lambda a: F.transform(
            F.filter(sp.spans(a["value"], kind.name, rank, kind.pattern), lambda s: kind.valid(s["value"])),
            lambda s: F.struct((a.start + s.start).alias("start"), s["rank"].alias("rank"), (a.start + s.end).alias("end"),
                               s.kind.alias("kind"), s["value"].alias("value"), a.before.alias("before"),
                               a.after.alias("after")))))

    return sp.gathered(*[confirmed(i, kind) for i, kind in enumerate(KINDS)])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select(
        "doc_id", *[sp.count(F.col("found"), k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(sp.joined(base), 256).alias("base_sha256"), sp.joined(F.col("found")).alias("spans"))
