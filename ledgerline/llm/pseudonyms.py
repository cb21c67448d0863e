"""Replace personal numbers and dates by format-preserving pseudonyms.

Every card or account number, phone number, social security number, IPv4
address and date is permuted within its own format by a Feistel network under a
secret key: the result has the same shape and stays valid, and equal values get
equal pseudonyms in every document, so records stay linked.  Mail addresses have
no fixed domain to permute; they get a keyed hash as their name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
KEY_SETTING = "spark.ledgerline.pseudonymKey"
DEFAULT_KEY = "change this key"  # for trials; set your own secret in KEY_SETTING

# Letters and digits must not touch a match, so parts of longer codes stay as they are.
_EDGE, _END = r"(?<![A-Za-z0-9])", r"(?![A-Za-z0-9])"
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = _EDGE + r"(?<!\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)" + _END
DATE = _EDGE + r"\d{4}-\d{2}-\d{2}" + _END
CARD = _EDGE + r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})" + _END
PHONE = _EDGE + r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}" + _END
ABROAD = r"(?<![A-Za-z0-9+])\+\d{8,15}" + _END
SOCIAL = _EDGE + r"\d{3}-\d{2}-\d{4}" + _END
PATTERN = "|".join((MAIL, ADDRESS, DATE, CARD, PHONE, ABROAD, SOCIAL))

# The calendar repeats after 400 years of 146,097 days = 189 * 773.
FIRST_DAY, DAYS_HIGH, DAYS_LOW = "1800-01-01", 189, 773


def _feistel(high: Column, low: Column, high_size: Column, low_size: Column, key: str, kind: Column) -> Column:
    """Permute the pair (high, low), each below its size, under ``key``."""

    def keyed(number: Column, other: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), kind, number.cast("string"), other.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(state, number):
        even = number % 2 == 0
        return F.struct(
            F.when(even, (state["high"] + keyed(number, state["low"]) % high_size) % high_size)
            .otherwise(state["high"])
            .alias("high"),
            F.when(even, state["low"])
            .otherwise((state["low"] + keyed(number, state["high"]) % low_size) % low_size)
            .alias("low"),
        )

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.array(*(F.lit(i) for i in range(ROUNDS))), start, step)


def _permute_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 19 digits, permuted among all strings of its length."""
    size = F.length(digits)
    cut = F.floor(size / 2).cast("int")
    ten = F.lit(10.0)
    pair = _feistel(
        F.substr(digits, F.lit(1), cut),
        F.substr(digits, cut + 1),
        F.pow(ten, cut).cast("long"),
        F.pow(ten, size - cut).cast("long"),
        key,
        size.cast("string"),
    )
    return F.concat(
        F.lpad(pair["high"].cast("string"), cut, F.lit("0")), F.lpad(pair["low"].cast("string"), size - cut, F.lit("0"))
    )


def _check_digit(body: Column) -> Column:
    """The digit that makes ``body`` valid by the Luhn rule."""
    digits = F.array(*(F.lit(d) for d in range(10)))
    valid = F.filter(digits, lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))
    return F.get(valid, F.lit(0))


def _permute_number(digits: Column, key: str) -> Column:
    """Permute a number of at least three digits; a valid check digit stays valid, and a wrong one wrong.

    All digits but the last are permuted; the last keeps its distance from the
    check digit, so different numbers get different pseudonyms.
    """
    size = F.length(digits)
    body = F.substr(digits, F.lit(1), size - 1)
    moved = _permute_digits(body, key)
    last = F.substr(digits, size, F.lit(1)).cast("int") - _check_digit(body) + _check_digit(moved)
    return F.concat(moved, F.pmod(last, F.lit(10)).cast("string"))


def _pour(frame: Column, digits: Column) -> Column:
    """``frame`` with its digits replaced, in order, by ``digits``."""

    def step(state, char):
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(state["text"], F.when(is_digit, F.substr(digits, state["at"], F.lit(1))).otherwise(char)).alias("text"),
            (state["at"] + is_digit.cast("int")).alias("at"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(F.split(frame, ""), start, step, lambda s: s["text"])


def _permute_address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    part = [F.get(octets, F.lit(i)) for i in range(4)]
    size = F.lit(1 << 16)
    pair = _feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], size, size, key, F.lit("address"))
    numbers = [F.floor(pair["high"] / 256), pair["high"] % 256, F.floor(pair["low"] / 256), pair["low"] % 256]
    valid = F.forall(octets, lambda x: x < 256)
    return F.when(valid, F.concat_ws(".", *(n.cast("string") for n in numbers))).otherwise(value)


def _permute_date(value: Column, key: str) -> Column:
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date"))
    pair = _feistel(
        F.floor(day / DAYS_LOW), day % DAYS_LOW, F.lit(DAYS_HIGH), F.lit(DAYS_LOW), key, F.lit("date")
    )
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), (pair["high"] * DAYS_LOW + pair["low"]).cast("int"))
    inside = day.between(0, DAYS_HIGH * DAYS_LOW - 1)
    return F.when(inside, F.date_format(moved, "yyyy-MM-dd")).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a date or address that isn't valid stays."""
    digits = F.regexp_replace(value, r"\D", "")
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("mail"), F.lower(value)), 256), 1, 16)
    return (
        F.when(value.contains("@"), F.concat(F.lit("user-"), name, F.lit("@example.org")))
        .when(value.rlike(r"^\d+(\.\d+){3}$"), _permute_address(value, key))
        .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), _permute_date(value, key))
        .otherwise(_pour(value, _permute_number(digits, key)))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced by pseudonyms.

    One row per row of ``docs``, with the same columns; ``n_chars`` follows the
    new text if ``docs`` has it.  Null and empty texts stay as they are.
    """
    text = F.col("text")
    between = F.split(text, PATTERN)
    found = F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))
    pieces = F.zip_with(between, found, lambda b, v: F.concat(b, F.when(v.isNull(), "").otherwise(pseudonym(v, key))))
    # Most texts hold no digit or @ and skip the search.
    changed = F.when(text.rlike("[0-9@]"), F.array_join(pieces, "")).otherwise(text)
    out = docs.withColumn("text", changed)
    return out.withColumn("n_chars", F.length("text")) if "n_chars" in docs.columns else out


def session_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, DEFAULT_KEY)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal values replaced by linked pseudonyms."""
    return pseudonymise(spark.read.parquet(f"{data_dir}/documents.parquet"), session_key(spark))
