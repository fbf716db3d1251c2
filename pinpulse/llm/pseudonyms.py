"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A validated number or date is a position in the space of all valid values of
its format.  A keyed Feistel network permutes that space: the two parts of the
position change in turn, each by a keyed hash of the other.  So the result is
again a valid value, different values stay different, and equal values get
equal pseudonyms in every document.  The name in an e-mail address and a token
are permuted among all texts with letters and digits in the same places: the
two halves change in turn.  Numbers that are not valid stay as they are.

Every expression runs inside the scan; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinpulse.llm.common import LOWER, UPPER

ROUNDS = 8
_EDGE_A, _EDGE_Z = r"(?<![\w.%+-])", r"(?![\w]|[.-]\d)"
#: What may be personal, by format; the order settles which format is tried first.
PATTERNS = {
    "mail": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}",
    "secret": r"\b[0-9a-f]{32,64}\b",
    "iso_date": rf"{_EDGE_A}\d{{4}}-\d{{2}}-\d{{2}}{_EDGE_Z}",
    "local_date": rf"{_EDGE_A}\d{{2}}([./])\d{{2}}\1\d{{4}}{_EDGE_Z}",
    "ip": rf"{_EDGE_A}\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_EDGE_Z}",
    "social": rf"{_EDGE_A}\d{{3}}-\d{{2}}-\d{{4}}{_EDGE_Z}",
    "card": rf"{_EDGE_A}\d{{4}}([ -]?)\d{{4}}\2\d{{4}}\2\d{{1,7}}{_EDGE_Z}",
    "phone": r"(?<![\w])(?:\+\d{1,3}[ .-]?)?\(?\d{2,4}\)?[ .-]\d{3,4}[ .-]?\d{3,4}(?![\w])",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
DIGITS = "0123456789"
#: Days of a common year, month first, that can't be read day first.
LATE_DAYS = [f"{m:02}/{d:02}" for m in range(1, 13) for d in range(13, 29 if m == 2 else 31 if m in (4, 6, 9, 11) else 32)]
FIRST_DAY, YEARS_DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days: 1900 to 2099


def _draw(key: str, *parts: Column) -> Column:
    """A keyed pseudo-random number below 2 ** 60."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256), 1, 15), 16, 10).cast("long")


def feistel(key: str, kind: str, left: Column, right: Column, lefts: Column, rights: Column) -> Column:
    """Permute the pairs (left below lefts, right below rights); returns a struct of both."""

    def turn(s: Column, i: Column) -> Column:
        new = F.pmod(s["l"] + F.pmod(_draw(key, F.lit(kind), lefts, rights, i, s["r"]), lefts), lefts)
        return F.struct(new.alias("l"), F.pmod(s["r"] + F.pmod(_draw(key, F.lit(kind), i, new), rights), rights).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _ten_to(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permute_digits(key: str, kind: str, digits: Column) -> Column:
    """A permutation of the digit strings of each length (2 to 36 digits)."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    pair = feistel(key, kind, F.left(digits, half), F.right(digits, n - half), _ten_to(half), _ten_to(n - half))
    return _named(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), n - half, "0")))


def _named(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    put = lambda s, c: F.when(
        c.between("0", "9"), F.struct(F.concat(s["out"], F.substr(digits, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at"))
    ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at")))
    return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("at")), put)["out"]


def luhn_digit(payload: Column) -> Column:
    """The check digit that completes ``payload``."""
    value = lambda c, i: F.when(i % 2 == 0, F.when(c.cast("int") > 4, c.cast("int") * 2 - 9).otherwise(c.cast("int") * 2)).otherwise(c.cast("int"))
    total = F.aggregate(F.transform(F.split(F.reverse(payload), ""), value), F.lit(0), lambda s, x: s + x)
    return F.pmod(-total, F.lit(10)).cast("string")


def _card(key: str, found: Column) -> Column:
    """A number with a valid check digit becomes another one."""
    digits = _digits(found)
    payload = F.left(digits, F.length(digits) - 1)
    valid = luhn_digit(payload) == F.right(digits, F.lit(1))
    completed = _named(permute_digits(key, "card", payload), lambda p: F.concat(p, luhn_digit(p)))
    return F.when(valid, _refill(found, completed)).otherwise(found)


def _date(key: str, found: Column, pattern: str) -> Column:
    day = F.datediff(F.try_to_timestamp(found, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    a, b = YEARS_DAYS
    moved = feistel(key, "date", F.floor(day / b), day % b, F.lit(a), F.lit(b))
    new = _named(moved, lambda p: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * b + p["r"]).cast("int")), pattern))
    return F.when(day.between(0, a * b - 1), new).otherwise(found)


def _american_date(key: str, found: Column) -> Column:
    """A date written month first stays one that can't be read day first; 29 February keeps its day."""
    days, year = F.array(*map(F.lit, LATE_DAYS)), F.substring(found, 7, 4).cast("int") - 1900
    place, leap = F.array_position(days, F.left(found, F.lit(5))), F.floor(year / 4) - 1
    moved = feistel(key, "american date", year, place - 1, F.lit(200), F.lit(len(LATE_DAYS)))
    new = _named(moved, lambda p: F.concat_ws("/", F.element_at(days, (p["r"] + 1).cast("int")), p["l"] + 1900))
    leaps = feistel(key, "leap day", F.floor(leap / 7), leap % 7, F.lit(7), F.lit(7))
    new_leap = _named(leaps, lambda p: F.concat(F.lit("02/29/"), 1904 + 4 * (7 * p["l"] + p["r"])))
    in_range = year.between(0, 199)
    return (
        F.when(in_range & (place > 0), new)
        .when(in_range & (year > 0) & (year % 4 == 0) & found.startswith("02/29"), new_leap)
        .otherwise(found)
    )


def _ip(key: str, found: Column) -> Column:
    part = F.transform(F.split(found, r"\."), lambda x: x.cast("int"))
    at = lambda i: F.element_at(part, i)
    moved = feistel(key, "ip", at(1) * 256 + at(2), at(3) * 256 + at(4), F.lit(65536), F.lit(65536))
    octets = lambda p: F.concat_ws(".", *[F.floor(p[s] / d) % 256 for s in ("l", "r") for d in (256, 1)])
    return F.when(F.forall(part, lambda x: x <= 255), _named(moved, octets)).otherwise(found)


def _social(key: str, found: Column) -> Column:
    """Valid areas are 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    area, group, serial = (F.substring(found, *at).cast("int") for at in ((1, 3), (5, 2), (8, 4)))
    rank = F.when(area > 666, area - 2).otherwise(area - 1)
    moved = feistel(key, "social", rank * 99 + group - 1, serial - 1, F.lit(898 * 99), F.lit(9999))
    area_of = lambda r: F.when(r >= 665, r + 2).otherwise(r + 1).cast("string")
    new = _named(
        moved,
        lambda p: F.concat_ws(
            "-",
            F.lpad(area_of(F.floor(p["l"] / 99)), 3, "0"),
            F.lpad((p["l"] % 99 + 1).cast("string"), 2, "0"),
            F.lpad((p["r"] + 1).cast("string"), 4, "0"),
        ),
    )
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, new).otherwise(found)


def _phone(key: str, found: Column) -> Column:
    """The country code stays; the digits after it are permuted."""
    country = F.regexp_extract(found, r"^\+\d{1,3}[ .-]?", 0)
    rest = F.substr(found, F.length(country) + 1)
    return F.concat(country, _refill(rest, permute_digits(key, "phone", _digits(rest))))


def permute_text(key: str, kind: Column, text: Column, alphabets: tuple[str, ...]) -> Column:
    """A permutation of the texts of up to 64 characters that have the same alphabets in the same places."""

    def shifted(half: Column, other: Column, turn: Column) -> Column:
        drawn = F.sha2(F.concat_ws("|", F.lit(key), kind, turn.cast("string"), other), 256)

        def put(c: Column, i: Column) -> Column:
            by, new = F.conv(F.substr(drawn, 2 * i + 1, F.lit(2)), 16, 10).cast("int"), c
            for alphabet in alphabets:
                place = F.call_function("locate", c, F.lit(alphabet))
                letter = F.substr(F.lit(alphabet), F.pmod(place - 1 + by, F.lit(len(alphabet))) + 1, F.lit(1))
                new = F.when(place > 0, letter).otherwise(new)
            return F.when(c == "", c).otherwise(new)

        return F.array_join(F.transform(F.split(half, ""), put), "")

    def turn(s: Column, i: Column) -> Column:
        left = shifted(s["l"], s["r"], i)
        return _named(left, lambda new: F.struct(new.alias("l"), shifted(s["r"], new, -i).alias("r")))

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.left(text, half).alias("l"), F.substr(text, half + 1).alias("r"))
    return _named(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), start, turn), lambda s: F.concat(s["l"], s["r"]))


def pseudonym(key: str, found: Column) -> Column:
    """Pseudonym of one string that matched ``PATTERNS``; unchanged if it is not valid."""
    is_a = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$".replace(r"\2", r"\1"))
    name, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    return (
        F.when(found.contains("@"), F.concat(permute_text(key, domain, name, (DIGITS, LOWER, UPPER)), F.lit("@"), domain))
        .when(is_a("secret") & found.rlike("[a-f]"), permute_text(key, F.lit("secret"), found, (DIGITS, "abcdef")))
        .when(is_a("iso_date"), _date(key, found, "yyyy-MM-dd"))
        .when(is_a("local_date") & found.contains("."), _date(key, found, "dd.MM.yyyy"))
        .when(is_a("local_date") & (F.substring(found, 4, 2).cast("int") > 12), _american_date(key, found))
        .when(is_a("local_date"), _date(key, found, "dd/MM/yyyy"))
        .when(is_a("ip"), _ip(key, found))
        .when(is_a("social"), _social(key, found))
        .when(is_a("card"), _card(key, found))
        .when(is_a("phone"), _phone(key, found))
        .otherwise(found)
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal values in ``docs`` (doc_id, text, ...): a column ``replaced`` counts them.

    ``text`` is rewritten, a column ``replaced`` is set anew, and every other column
    stays.  Null texts stay null with nothing replaced, empty ones empty.  Equal
    rows get equal results; an empty table gives an empty result.  The same
    ``key`` gives the same pseudonyms, so keep it secret and keep it for all
    tables that should stay linked.
    """
    text, new = F.col("text"), F.col("_pseudonyms")
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(between, new["new"], lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    pairs = F.struct(found.alias("old"), F.transform(found, lambda m: pseudonym(key, m)).alias("new"))
    changed = F.size(F.filter(F.arrays_zip(new["old"], new["new"]), lambda p: p["old"] != p["new"]))
    return docs.withColumn("_pseudonyms", F.when(text.rlike("[0-9@]"), pairs)).withColumns(
        {"replaced": F.when(new.isNull(), 0).otherwise(changed), "text": F.when(new.isNull(), text).otherwise(joined)}
    ).drop("_pseudonyms")
