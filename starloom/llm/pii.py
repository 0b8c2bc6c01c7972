"""Replace personal data in texts by keyed pseudonyms of the same format.

Numbers and dates are permuted within their format by a Feistel network keyed with a
secret: a card number becomes another valid card number, a date another date. The mapping
is a bijection and does not depend on the document, so equal values stay linked across
the corpus while the originals are gone. Everything runs as built-in column expressions.

Numbers are checked before they are changed: card and account numbers by their check
digits, phone numbers by their grouping. Other numbers stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text_arrays import free_name

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_DAY_AND_MONTH = "|".join(f"[0-3]?[0-9][{mark}][0-3]?[0-9][{mark}]" for mark in "./-")
#: Area code in brackets, three groups of 3, 3 and 4 digits or the ten digits alone, a mobile
#: number in groups of 3 and pairs, French pairs, German and British area codes with a long
#: number, and any number with a country code.
_PHONES = (
    r"\([0-9]{2,4}\)[ .-]?[0-9]{2,4}[ .-][0-9]{2,4}(?:[ .-][0-9]{2,4})?(?![0-9])",
    *(f"[2-9][0-9]{{2}}[{mark}][0-9]{{3}}[{mark}][0-9]{{4}}(?![0-9])" for mark in " .-"),
    r"[2-9][0-9]{6}(?!000)[0-9]{3}(?![0-9A-Za-z]|[.,][0-9])",
    r"[67][0-9]{2}(?: [0-9]{2}){3}(?! ?[0-9])",
    r"0[1-9](?:[ .-]?[0-9]{2}){4}(?![0-9])",
    r"(?:0[1-9][0-9]{1,3}|\(0[1-9][0-9]{1,3}\)|0[1-9][0-9]{4})(?: ?[/-] ?| )[0-9]{3,9}(?:[ -][0-9]{2,5}){0,2}(?![0-9])",
    r"\+[0-9](?:[ ./()-]{0,2}[0-9]){7,14}(?![0-9])",
)
#: Months in English, German, French and Spanish.
MONTHS = (
    "january february march april may june july august september october november december "
    "januar februar märz april mai juni juli august september oktober november dezember "
    "janvier février mars avril mai juin juillet août septembre octobre novembre décembre "
    "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
).split()
_MONTH = "(?:" + "|".join(f"[{m[0]}{m[0].upper()}]{m[1:]}" for m in dict.fromkeys(MONTHS)) + ")"
_HEX = "[0-9a-fA-F]{1,4}"
#: What counts as personal data, in order of precedence.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,128}(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2} ?[0-9A-Z]{4}(?: ?(?=[A-Z]{0,3}[0-9])[0-9A-Z]{4}){1,6}(?: ?(?=[A-Z]{0,2}[0-9])[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "address": rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])",
    "date": rf"(?<![0-9/.-])(?:(?:19|20)[0-9]{{2}}-[01][0-9]-[0-3][0-9]|(?:{_DAY_AND_MONTH})(?:19|20)[0-9]{{2}})(?![0-9])",
    "written date": rf"(?<![0-9A-Za-z])(?:[0-3]?[0-9](?:\. | de | ){_MONTH}(?: de)? |{_MONTH} [0-3]?[0-9],? )(?:19|20)[0-9]{{2}}(?![0-9])",
    "long address": rf"(?<![0-9A-Za-z:.])(?=[a-fA-F:]*[0-9])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![0-9A-Za-z:])",
    "phone": rf"(?<![0-9A-Za-z+])(?<![0-9][.,])(?:{'|'.join(_PHONES)})",
    "number": r"(?<![0-9A-Za-z])(?:[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}|3[04678][0-9]{12,13}|4[0-9]{12}|[456][0-9]{17,18})(?![0-9A-Za-z])",
}
_DIGITS_FIRST = "|".join(PATTERNS[k] for k in ("address", "date", "phone", "number"))
#: Those four start with a sign or digit, which one look at the next character tells.
_ANY = f"{PATTERNS['email']}|{PATTERNS['secret']}|{PATTERNS['iban']}|{PATTERNS['written date']}|{PATTERNS['long address']}|(?=[+(0-9])(?:{_DIGITS_FIRST})"
_FIRST_DAY, _YEARS, _DAYS = "1900-01-01", 200, 365


def _keyed(key: str, *parts: Column) -> Column:
    """A number below 2 ** 60 that depends on the key and on every part."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]).cast("binary"), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: Column) -> Column:
    """Keyed bijection of the pairs (left, right) below the two sizes, as a struct."""

    def step(state: Column, turn: Column) -> Column:
        moved = F.pmod(state["l"] + F.pmod(_keyed(key, kind, turn, state["r"]), left_size), left_size)
        return F.struct(moved.alias("l"), F.pmod(state["r"] + F.pmod(_keyed(key, kind, -turn, moved), right_size), right_size).alias("r"))

    return F.aggregate(F.array(*[F.lit(i) for i in range(1, 5)]), F.struct(left.alias("l"), right.alias("r")), step)


def _power_of_ten(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("long")


def permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits; at most 36 digits."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    left = F.coalesce(F.substring(digits, F.lit(1), half).cast("long"), F.lit(0).cast("long"))
    moved = _feistel(left, F.substring(digits, half + 1, size).cast("long"), _power_of_ten(half), _power_of_ten(size - half), key, size)
    joined = F.transform(F.array(moved), lambda m: F.concat(F.when(half > 0, F.lpad(m["l"].cast("string"), half, "0")).otherwise(""), F.lpad(m["r"].cast("string"), size - half, "0")))
    return joined[0]


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a number's digits; valid numbers have a multiple of ten."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.floor(d.cast("int") * 2 / 10) + d.cast("int") * 2 % 10))
    return F.aggregate(F.filter(places, lambda x: x.isNotNull()), F.lit(0).cast("long"), lambda a, x: a + x)


def _into_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in turn by ``digits``."""

    def character(old: Column, i: Column) -> Column:
        nth = F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^0-9]", ""))
        return F.when(old.rlike("[0-9]"), F.substring(digits, nth, F.lit(1))).otherwise(old)

    return F.array_join(F.transform(F.split(value, ""), character), "")


def _number(value: Column, key: str) -> Column:
    """Another valid number; a number with a wrong check digit is no card's and stays."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    checked = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-_luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))[0]
    return F.when(_luhn_sum(digits) % 10 == 0, _into_format(value, checked)).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ (./-])", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _into_format(rest, permuted_digits(F.regexp_replace(rest, "[^0-9]", ""), key)))


def _remainder(account: Column) -> Column:
    """Account number modulo 97, with its first four characters last; 1 if it is valid."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    characters = F.split(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), "")
    numbers = F.transform(F.filter(characters, lambda c: c != ""), lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55))
    return F.aggregate(numbers, F.lit(0), lambda a, n: ((a * F.when(n > 9, 100).otherwise(10) + n) % 97).cast("int"))


def _iban(value: Column, key: str) -> Column:
    """Country and letters stay, and the check digits fit the new number. What fails its
    check digits is no account number and stays."""
    body, country = F.substring(value, F.lit(5), F.length(value)), F.substring(value, 1, 2)
    moved = _into_format(body, permuted_digits(F.regexp_replace(body, "[^0-9]", ""), key))
    checked = F.transform(F.array(moved), lambda new: F.concat(country, F.lpad((98 - _remainder(F.concat(country, F.lit("00"), new))).cast("string"), 2, "0"), new))[0]
    return F.when(_remainder(value) == 1, checked).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Another date of the same notation; text that is no date in range is permuted as
    digits, which leaves no original behind. The month comes first only where the day
    can't."""
    year_first, mark = value.rlike("^[0-9]{4}-"), F.regexp_extract(value, "[./-]", 0)
    padded, plain = value.rlike("^[0-9]{2}.[0-9]{2}."), F.translate(value, ".-", "//")
    month_first = F.try_to_timestamp(plain, F.lit("d/M/yyyy")).isNull()

    def for_style(make: Callable[[str], Column]) -> Column:
        by_month = F.when(padded, make("MM/dd/yyyy")).otherwise(make("M/d/yyyy"))
        by_day = F.when(padded, make("dd/MM/yyyy")).otherwise(make("d/M/yyyy"))
        return F.when(year_first, make("yyyy/MM/dd")).when(month_first, by_month).otherwise(by_day)

    day = F.datediff(for_style(lambda style: F.try_to_timestamp(plain, F.lit(style)).cast("date")), F.lit(_FIRST_DAY).cast("date")).cast("long")
    moved = _feistel(F.floor(day / _DAYS), day % _DAYS, F.lit(_YEARS), F.lit(_DAYS), key, F.lit("date"))
    number = F.transform(F.array(moved), lambda m: m["l"] * _DAYS + m["r"])[0]
    new = F.date_add(F.lit(_FIRST_DAY).cast("date"), number.cast("int"))
    return F.when((day >= 0) & (day < _YEARS * _DAYS), F.replace(for_style(lambda style: F.date_format(new, style)), F.lit("/"), mark)).otherwise(
        _into_format(value, permuted_digits(F.regexp_replace(value, "[^0-9]", ""), key))
    )


def _written_date(value: Column, key: str) -> Column:
    """Another date with its month in words, in the first language that has the month."""
    names, name = F.array(*[F.lit(m) for m in MONTHS]), F.regexp_extract(value, _MONTH, 0)
    place = F.array_position(names, F.lower(name)) - 1
    first, year = F.regexp_extract(value, "[0-9]+", 0), F.substring(value, -4, 4)
    day = F.datediff(F.try_to_timestamp(F.concat_ws("/", year, place % 12 + 1, first), F.lit("y/M/d")).cast("date"), F.lit(_FIRST_DAY).cast("date")).cast("long")
    moved = _feistel(F.floor(day / _DAYS), day % _DAYS, F.lit(_YEARS), F.lit(_DAYS), key, F.lit("date"))

    def written(m: Column) -> Column:
        new = F.date_add(F.lit(_FIRST_DAY).cast("date"), (m["l"] * _DAYS + m["r"]).cast("int"))
        month = F.element_at(names, (F.floor(place / 12) * 12 + F.month(new)).cast("int"))
        month = F.when(F.lower(name) == name, month).otherwise(F.initcap(month))
        changed = F.replace(F.regexp_replace(F.regexp_replace(value, "[0-9]{4}$", "#"), "[0-9]+", F.dayofmonth(new).cast("string")), name, month)
        return F.replace(changed, F.lit("#"), F.year(new).cast("string"))

    return F.when(day.between(0, _YEARS * _DAYS - 1), F.transform(F.array(moved), written)[0]).otherwise(value)


def _long_address(value: Column, digest: Column) -> Column:
    """Each hexadecimal digit gives way to one of the digest."""
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[0-9a-fA-F]"), F.substring(digest, i + 1, F.lit(1))).otherwise(c)), "")


def _address(value: Column, key: str) -> Column:
    octets = F.split(value, r"\.")
    first, second = (octets[i].cast("long") * 256 + octets[i + 1].cast("long") for i in (0, 2))
    moved = _feistel(first, second, F.lit(65536), F.lit(65536), key, F.lit("address"))
    return F.transform(F.array(moved), lambda m: F.concat_ws(".", F.floor(m["l"] / 256), m["l"] % 256, F.floor(m["r"] / 256), m["r"] % 256))[0]


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data, by the pattern that it matches."""
    digest = F.sha2(F.concat(F.lit(key), F.lower(value)).cast("binary"), 256)
    full = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    return (
        F.when(full["email"], F.concat(F.substring(digest, 1, 12), F.lit("@"), F.substring(digest, 13, 8), F.lit(".example")))
        .when(full["secret"], F.substring(F.repeat(digest, 2), F.lit(1), F.length(value)))
        .when(full["iban"], _iban(value, key))
        .when(full["address"], _address(value, key))
        .when(full["date"], _date(value, key))
        .when(full["written date"], _written_date(value, key))
        .when(full["long address"], _long_address(value, digest))
        .when(full["phone"], _phone(value, key))
        .otherwise(_number(value, key))
    )


def pseudonymise(documents: DataFrame, key: str, *, text_column: str = "text", count: str = "n_replaced") -> DataFrame:
    """The documents with personal data in the text replaced, and how many were.

    All other columns and all rows stay as they are; an existing column named like
    ``count`` is replaced. A null text stays null and has none; an empty table stays empty.
    Texts are searched whole, whatever their length. The same ``key`` gives the same
    pseudonyms in every run.
    """
    text = F.col(text_column)
    may_hold = text.rlike("[0-9@]")
    found, between, new = (free_name(documents, name) for name in ("found", "between", "new"))
    parts = documents.withColumns({found: F.when(may_hold, F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))), between: F.when(may_hold, F.split(text, _ANY))})
    parts = parts.withColumn(new, F.transform(found, lambda value: pseudonym(value, key)))
    pieces = F.transform(new, lambda value, i: F.concat(value, F.col(between)[i + 1]))
    replaced = F.size(F.filter(F.arrays_zip(F.col(found).alias("a"), F.col(new).alias("b")), lambda x: x["a"] != x["b"]))
    changed = F.when(F.size(found) > 0, F.concat(F.col(between)[0], F.array_join(pieces, ""))).otherwise(text)
    return parts.withColumns({text_column: changed, count: F.when(F.col(found).isNull(), 0).otherwise(replaced)}).drop(found, between, new)
