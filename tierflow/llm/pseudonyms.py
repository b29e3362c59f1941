"""Format-preserving pseudonyms for personal data, with built-in column functions only.

Payment card numbers, phone numbers, IPv4 addresses and dates are validated
and then permuted within their own format by a keyed Feistel network: a card
number becomes another valid card number, a date another date. A permutation
never maps two values to one, and equal values get equal pseudonyms wherever
they stand, so records stay linked. The local part of an e-mail address is
replaced by a keyed digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9](?:[A-Za-z0-9-]*\.)+[A-Za-z]{2,}"
# Least and most digits after the country code. Where a number ends, text or other numbers may follow.
PHONE_DIGITS = {
    "1": (10, 10), "7": (10, 10), "27": (9, 9), "30": (10, 10), "31": (9, 9), "32": (8, 9), "33": (9, 9), "34": (9, 9),
    "36": (8, 9), "39": (9, 10), "40": (9, 9), "41": (9, 9), "44": (10, 10), "45": (8, 8), "46": (7, 9), "47": (8, 8),
    "48": (9, 9), "49": (10, 11), "52": (10, 10), "55": (10, 11), "61": (9, 9), "65": (8, 8), "81": (9, 10), "86": (11, 11),
    "90": (10, 10), "91": (10, 10), "351": (9, 9), "353": (9, 9), "358": (9, 10), "420": (9, 9),
}
# One digit for North America and Russia, two for the codes listed, three for all others.
COUNTRY_CODE = "(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
_KNOWN = "|".join(rf"{code}(?:[ .()-]{{0,2}}[0-9]){{{least},{most}}}?" for code, (least, most) in PHONE_DIGITS.items())
_UNKNOWN = rf"(?!(?:{'|'.join(PHONE_DIGITS)})){COUNTRY_CODE}(?:[ .-]?\(?[0-9]{{2,12}}\)?){{1,5}}"
PHONE = rf"(?<![\w+])\+(?:{_KNOWN}|{_UNKNOWN})(?![0-9]|\.[0-9])"
ADDRESS = rf"(?<![\w.-])(?:{_OCTET}\.){{3}}{_OCTET}(?![\w-]|\.[0-9])"
ISO_DATE = r"(?<![\w./-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![\w/]|-[0-9])"
DAY_DATE = r"(?<![\w./-])[0-9]{2}([./])[0-9]{2}\1(?:19|20)[0-9]{2}(?![\w/]|[.][0-9])"
# Groups as printed on cards. A group that cannot begin a card, such as a year, is not taken for its first
# four digits when more digits follow.
_FIRST = "(?:4[0-9]{3}|5[0-8][0-9]{2}|2[2-7][0-9]{2}|6[0-9]{3}|3[05689][0-9]{2})"
_GROUPED = [
    form
    for gap in (" ", "-")
    for form in (
        f"{_FIRST}(?:{gap}[0-9]{{4}}){{3}}", f"3[47][0-9]{{2}}{gap}[0-9]{{6}}{gap}[0-9]{{5}}",
        f"[0-9]{{4}}(?:{gap}[0-9]{{4}}){{3}}(?!{gap}[0-9])",
    )
]
CARD = rf"(?<![\w.+-])(?:{'|'.join(_GROUPED)}|[0-9]{{13,19}})(?![\w-]|\.[0-9])"
ANY = "|".join([EMAIL, PHONE, ADDRESS, ISO_DATE, DAY_DATE, CARD])
ROUNDS = 10
# Dates are permuted among the 270 * 270 days from this one on, up to August 2099.
FIRST_DAY, DAY_SPLIT = "1900-01-01", 270


def _keyed(key: str, *parts: Column) -> Column:
    """A non-negative number of 60 bits from the key and some values."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(value: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """Keyed one-to-one map of 0 .. left_size * right_size - 1 onto itself.

    The value is cut into a left and a right part. Rounds add a keyed number,
    drawn from one part, to the other part within its size.
    """
    start = F.struct(F.floor(value / right_size).cast("long").alias("l"), F.pmod(value, right_size).cast("long").alias("r"))

    def turn(state: Column, step: Column) -> Column:
        left = F.pmod(state["l"] + _keyed(key, step, right_size, state["r"]), left_size)
        right = F.pmod(state["r"] + _keyed(key, step, left_size, state["l"]), right_size)
        even = step % 2 == 0
        return F.struct(F.when(even, left).otherwise(state["l"]).alias("l"), F.when(even, state["r"]).otherwise(right).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["l"] * right_size + s["r"])


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("long")


def permute_digits(digits: Column, key: str) -> Column:
    """Keyed permutation of digit strings of one length, for 2 to 18 digits."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    return F.lpad(permute(digits.cast("long"), _power(half), _power(size - half), key).cast("string"), size, "0")


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string; a valid card number's ends in 0."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _refill(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in order, all else kept."""
    gaps = F.split(value, "[0-9]", -1)
    return F.concat(
        F.array_join(F.zip_with(F.slice(gaps, F.lit(1), F.length(digits)), F.split(digits, ""), lambda a, b: F.concat(a, b)), ""), F.element_at(gaps, -1)
    )


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), f"{key}|card")
    check = F.pmod(10 - F.pmod(luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)), F.lit(10))
    valid = luhn_sum(digits) % 10 == 0
    return F.when(valid, _refill(value, F.concat(body, check.cast("string")))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Keep the country code, permute all other digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    code = F.length(F.regexp_extract(digits, f"^{COUNTRY_CODE}", 0))
    rest = F.substring(digits, code + 1, F.length(digits))
    valid = F.length(digits).between(8, 15)
    return F.when(valid, _refill(value, F.concat(F.substring(digits, F.lit(1), code), permute_digits(rest, f"{key}|phone")))).otherwise(value)


def _address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda n, x: n * 256 + x)
    half = F.lit(65536).cast("long")
    made = permute(number, half, half, f"{key}|address")
    return F.array_join(F.transform(F.array(*(F.lit(s) for s in (24, 16, 8, 0))), lambda s: F.pmod(F.floor(made / F.pow(F.lit(2.0), s)), F.lit(256)).cast("string")), ".")


def _date(value: Column, form: str, key: str) -> Column:
    number = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
    side = F.lit(DAY_SPLIT).cast("long")
    made = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(number, side, side, f"{key}|date").cast("int"))
    return F.when(number.between(0, DAY_SPLIT**2 - 1), F.date_format(made, form)).otherwise(value)


def _email(value: Column, key: str) -> Column:
    local = F.substring(F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(value)), 256), 1, 12)
    return F.concat(F.lit("u"), local, F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one matched value; the value itself where validation fails."""
    return (
        F.when(F.contains(value, F.lit("@")), _email(value, key))
        .when(value.startswith("+"), _phone(value, key))
        .when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), _address(value, key))
        .when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), _date(value, "yyyy-MM-dd", key))
        .when(value.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), _date(value, "dd/MM/yyyy", key))
        .when(value.rlike("^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$"), _date(value, "dd.MM.yyyy", key))
        .otherwise(_card(value, key))
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and ``n_replaced``, how many values were.

    Validated are card numbers (13 to 19 digits in a row, or 16 or 15 in the
    groups printed on cards; Luhn), phone numbers with a country code (8 to 15
    digits, however grouped), IPv4 addresses, and dates as 2001-02-03,
    03/02/2001 or 03.02.2001; anything else stays as it is. Null and empty
    texts stay, with 0 values; whole texts are read; other columns stay, but
    one named n_replaced is replaced. Whoever holds ``key`` can link values
    back, so keep it secret.
    """
    values = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    found = documents.withColumn("_values", F.coalesce(values, F.array().cast("array<string>")))
    found = found.withColumn("_made", F.transform("_values", lambda v: pseudonym(v, key)))
    changed = F.size(F.filter(F.zip_with("_values", "_made", lambda a, b: a != b), lambda x: x))
    pieces = F.zip_with(F.split("text", ANY, -1), "_made", lambda gap, made: F.concat(gap, F.coalesce(made, F.lit(""))))
    text = F.when(F.size("_values") == 0, F.col("text")).otherwise(F.array_join(pieces, ""))
    return found.withColumn("n_replaced", changed.cast("long")).withColumn("text", text).drop("_values", "_made")


def pseudonymised_documents(spark: SparkSession, tables: str, key: str = "documents") -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymise(spark.read.parquet(f"{tables}/documents.parquet"), key).select("doc_id", "text", "n_replaced")
