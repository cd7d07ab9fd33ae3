"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, telephone numbers, social security numbers, IP addresses, dates and
e-mail addresses are validated and replaced by others of the same format.  The replacement is a
permutation under a secret key, built as a Feistel network on the value's two halves, so
equal values get equal pseudonyms in every document and stay linked, different values never
fall together, and nothing can be reversed without the key.

Everything runs on Spark's own functions, in one pass over each text and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6  # even, so both halves return to their places
_EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
_IP = r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9])"
_DATE = r"(?<![\w-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])|(?<![\w./])[0-9]{2}[./][0-9]{2}[./][0-9]{4}(?![0-9])"
_SSN = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
_ALONE = r"(?<![\w.-])(?<![0-9][ /])(?:%s)(?![\w-]|[ ./][0-9])"  # not within a longer row of figures
_PHONE = "|".join((
    r"\+[0-9][0-9 ().-]{6,18}[0-9](?![0-9])", r"(?<![\w(])\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])",
    _ALONE % "|".join((
        r"(?:1[ .-])?[2-9][0-9]{2}([ .-])[2-9][0-9]{2}\1[0-9]{4}",  # North America
        r"0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})",  # pairs, as in France
        r"0[1-9][0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{3,4}"))))  # area code first, as in Britain or Germany
_IBAN = r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)"
_CARD = r"(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?![\w-])"
_ANY = "|".join((_EMAIL, _IBAN, _IP, _DATE, _SSN, _PHONE, _CARD))
_DAYS_PER_SIDE = 270  # 270 x 270 days, about 200 years, are permuted among themselves


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _noise(key: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half), 256)


def _number(noise: Column, at: Column | int = 1, digits: int = 8) -> Column:
    return F.conv(F.substr(noise, F.lit(at) if isinstance(at, int) else at, F.lit(digits)), 16, 10) \
        .cast("bigint")


def _feistel_pair(key: str, left: Column, right: Column, size: int) -> Column:
    """Permute a pair of numbers below ``size``; returns ``l`` and ``r``."""
    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, turn: F.struct(
        s["r"].alias("l"),
        F.pmod(s["l"] + _number(_noise(key, turn, s["r"].cast("string"))), F.lit(size)).alias("r")))


def permute_characters(key: str, text: Column) -> Column:
    """Permute the digits and a-z letters of a short text among texts of the same format."""
    def shift(part: Column, noise: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = _number(noise, (i % 16) * 4 + 1, 4)
            code = F.ascii(c)
            return (F.when(c.between("0", "9"), F.char(48 + (code - 48 + by) % 10))
                    .when(c.between("a", "z"), F.char(97 + (code - 97 + by) % 26)).otherwise(c))
        return F.array_join(F.transform(F.filter(F.split(part, ""), lambda c: c != ""), one), "")

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("l"), F.substr(text, half + 1).alias("r"))
    mixed = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, turn: F.struct(
            s["r"].alias("l"), _let(_noise(key, turn, s["r"]), lambda h: shift(s["l"], h)).alias("r")),
        lambda s: F.concat(s["l"], s["r"]))
    return mixed


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of digits, every second one doubled; ``doubled`` is 0 if the last digit is."""
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c, i: F.when(
        i % 2 == doubled, (c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5)).otherwise(c.cast("int")))
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda s, v: s + v)


def _refill(shape: Column, digits: Column) -> Column:
    """Put ``digits`` in place of the digits of ``shape``, keeping its separators."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    chars = F.filter(F.split(shape, ""), lambda c: c != "")
    return F.aggregate(chars, start, lambda s, c: F.when(
        c.between("0", "9"), F.struct(F.concat(s["out"], F.substr(digits, s["at"], F.lit(1))).alias("out"),
                                      (s["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))), lambda s: s["out"])


def _card(key: str, found: Column) -> Column:
    def renumber(digits: Column) -> Column:
        body = F.substr(digits, F.lit(1), F.length(digits) - 1)
        fresh = _let(permute_characters(key + "card", body), lambda b: F.concat(
            b, F.pmod(-_luhn_sum(b, 0), F.lit(10)).cast("string")))
        return F.when(_luhn_sum(digits, 1) % 10 == 0, _refill(found, fresh)).otherwise(found)
    return _let(F.regexp_replace(found, "[^0-9]", ""), renumber)


def _rest_by_97(text: Column) -> Column:
    """The remainder of a text of digits and capitals, read as a number with A as 10 to Z as 35."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    return F.aggregate(chars, F.lit(0).cast("bigint"), lambda s, c: F.when(
        c.between("0", "9"), s * 10 + F.ascii(c) - 48).otherwise(s * 100 + F.ascii(c) - 55) % 97)


def _iban(key: str, found: Column) -> Column:
    """The account's digits are permuted and its check digits computed anew; letters stay."""
    def renumber(whole: Column) -> Column:
        country, account = F.substr(whole, F.lit(1), F.lit(2)), F.substr(whole, F.lit(5))
        fresh = _let(permute_characters(key + "iban", account), lambda a: F.concat(
            F.lpad((98 - _rest_by_97(F.concat(a, country, F.lit("00")))).cast("string"), 2, "0"), a))
        valid = _rest_by_97(F.concat(account, F.substr(whole, F.lit(1), F.lit(4)))) == 1
        return F.when(valid, _refill(found, F.regexp_replace(fresh, "[^0-9]", ""))).otherwise(found)
    return _let(F.replace(found, F.lit(" "), F.lit("")), renumber)


def _phone(key: str, found: Column) -> Column:
    """All digits but the country code's first are permuted, over any separators."""
    def renumber(digits: Column) -> Column:
        lead = F.when(found.startswith("+"), 1).otherwise(0)
        return _refill(found, F.concat(F.substr(digits, F.lit(1), lead),
                                       permute_characters(key + "phone", F.substr(digits, lead + 1))))
    return _let(F.regexp_replace(found, "[^0-9]", ""), renumber)


def _ip(key: str, found: Column) -> Column:
    def renumber(parts: Column) -> Column:
        octets = F.transform(parts, lambda p: p.cast("int"))
        mixed = _feistel_pair(key + "ip", octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], 65536)
        text = _let(mixed, lambda m: F.concat_ws(
            ".", *[x.cast("string") for s in "lr" for x in (F.floor(m[s] / 256), m[s] % 256)]))
        return F.when(F.forall(octets, lambda o: o <= 255), text).otherwise(found)
    return _let(F.split(found, r"\."), renumber)


def _date(key: str, found: Column) -> Column:
    """A date keeps its notation; equal dates match over all notations.

    With slashes the day comes first, unless only the month can.
    """
    iso = found.rlike("^[0-9]{4}-")
    mark = F.substr(found, F.lit(3), F.lit(1))
    month_first = found.rlike("^[0-9]{2}/(1[3-9]|[23])")
    dashed = F.translate(found, "./", "--")
    day = (F.when(iso, F.try_to_date(found, "yyyy-MM-dd")).when(month_first, F.try_to_date(dashed, "MM-dd-yyyy"))
           .otherwise(F.try_to_date(dashed, "dd-MM-yyyy")))

    def move(n: Column) -> Column:
        window = _DAYS_PER_SIDE * _DAYS_PER_SIDE
        base = F.floor(n / window) * window
        at = n - base
        mixed = _feistel_pair(key + "date", F.floor(at / _DAYS_PER_SIDE), at % _DAYS_PER_SIDE, _DAYS_PER_SIDE)
        new = _let(mixed, lambda m: F.date_add(F.lit("1900-01-01").cast("date"), (
            base + m["l"] * _DAYS_PER_SIDE + m["r"]).cast("int")))
        return F.when(n.isNull(), found).when(iso, F.date_format(new, "yyyy-MM-dd")).otherwise(
            F.replace(F.when(month_first, F.date_format(new, "MM-dd-yyyy")).otherwise(
                F.date_format(new, "dd-MM-yyyy")), F.lit("-"), mark))
    return _let(F.date_diff(day, F.lit("1900-01-01").cast("date")), move)


def _email(key: str, found: Column) -> Column:
    return _let(F.split(F.lower(found), "@"), lambda p: F.concat(
        permute_characters(key + "email", p[0]), F.lit("@"), p[1]))


def _pseudonym(key: str, found: Column) -> Column:
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (F.when(found.contains("@"), _email(key, found))
            .when(whole(_IBAN), _iban(key, found)).when(whole(_IP), _ip(key, found)).when(whole(_DATE), _date(key, found))
            .when(whole(_SSN), permute_characters(key + "ssn", found))
            .when(whole(_PHONE), _phone(key, found)).otherwise(_card(key, found)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in every text of ``docs``.

    Returns one row per row of ``docs``: ``doc_id``, ``text`` and ``n_replaced``.  Values
    that fail their check stay as they are: card and account numbers (IBAN) by check digits, IP
    addresses by octet, dates by the calendar, and telephone numbers without a country code by
    the grouping of common national formats.  Cards and accounts keep valid check digits, telephone numbers their
    first digit after ``+`` and all their separators, e-mail addresses their domain.  Null
    and empty texts come back unchanged with 0 replaced.  Other columns are ignored.
    """
    # Every pattern needs a digit or an @; texts without either are not searched further.
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(_ANY), F.lit(0)))
    parts = docs.select("doc_id", "text", found.alias("found"))
    renamed = F.transform("found", lambda f: _pseudonym(key, f))
    named = parts.select("doc_id", "text", "found", F.when(F.size("found") > 0, renamed).alias("new"))
    rebuilt = F.array_join(F.zip_with(F.split("text", _ANY, -1), "new", lambda between, new: F.concat(
        between, F.coalesce(new, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("found", "new", lambda a, b: a != b), lambda x: x))
    return named.select(
        "doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
        F.when(F.col("new").isNull(), 0).otherwise(changed).alias("n_replaced"))
