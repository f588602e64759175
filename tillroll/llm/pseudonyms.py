"""Format-preserving pseudonyms for personal data, from Spark functions only.

Card numbers, bank accounts (IBAN), phone numbers, social security numbers, IP
addresses, dates, e-mail addresses and access secrets are replaced by values of
the same form. Numbers and dates are checked before they count (card numbers
and accounts by their check digits, dates by the calendar) and stay valid
afterwards. Phone numbers count with a country code in any grouping, else in
groups of three, three and four digits; dates count with a year of four digits. Each value goes
through a keyed Feistel network over its own format, so equal values get equal
pseudonyms in all documents, different values get different ones, and without
the key none can be traced back.

Null texts stay null; texts without such values, empty ones included, stay as
they are.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"[A-Za-z0-9_][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
#: A separator within a phone number, but not the one before a card number.
_GAP = r"[ .-](?!\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}|\d{4}[ -]\d{6}[ -]\d{4}|\d{13})"
PHONE = (
    r"(?:\+\d{1,3} ?)?\(\d{2,4}\) ?\d{3,4}[ -]?\d{4}"
    r"|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
    rf"|\+[2-9]\d{{0,2}}(?:[ .-]?\(\d{{1,4}}\))?(?:(?:{_GAP})?\d){{6,13}}|\+\d{{1,3}}(?:[ .-]\d{{2,4}}){{3}}"
)
IP = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What stays of a phone number: its country code and one more digit.
PHONE_START = r"^(?:\+(?:\d{1,3}(?=[ .(-])|[17]|\d\d)[ .-]?\(?|1[ .-]\(?|\()?\d?"
SSN = r"\d{3}-\d{2}-\d{4}"
DATE = (
    r"(?:19|20)\d\d(?:-[01]?\d-[0-3]?\d|/[01]?\d/[0-3]?\d|\.[01]?\d\.[0-3]?\d)"
    r"|[0-3]?\d(?:-[0-3]?\d-|/[0-3]?\d/|\.[0-3]?\d\.)(?:19|20)\d\d"
)
#: Countries by the length of their account numbers.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "(?=[A-Z]{2}\\d\\d)(?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items()
) + ")"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}"
#: After a colon, a secret has a digit or a capital after a small letter; other
#: words there are prose.
SECRET = (
    r"(?i:password|passwd|secret|token|api_key) ?(?:=|:(?= ?[\"']?[A-Za-z+/_-]*(?:\d|[a-z][A-Z]))) ?"
    r"[\"']?[A-Za-z0-9+/_-]{8,}"
)
#: What must not follow a value.
END = r"(?![\w-]|\.\d)"
NUMBER = rf"\d++(?:-\d++)*+{END}"
#: Neighbouring numbers, up to the next value of another kind. Which of them
#: are card numbers only the check digits tell.
NUMBERS = rf"(?=(?:[ -]?\d){{13}}){NUMBER}(?: (?!(?:{DATE}|{SSN}|{IP}|{PHONE}){END}){NUMBER})*+"
#: How card numbers are grouped where other numbers stand next to them. Rows of
#: years and of short numbers are none.
CARD_GROUPS = r"^(?!(?:19|20)\d\d[ -])(?:\d{4,}+[ -]?)++(?:\d{1,3}[ -]?)?$"
#: Any value, standing apart from letters and digits around it.
VALUE = rf"(?<!\w){EMAIL}(?!\w)|(?<![\w.+-])(?:{DATE}|{SSN}|{IP}|{PHONE}|{NUMBERS}|{IBAN}|{ACCESS_KEY}|{SECRET}){END}"
#: Days of the period within which dates are exchanged, from 1900 on.
LEFT_DAYS, RIGHT_DAYS = 272, 271


def _draw(key: Column, label: str, turn: Column, value: Column) -> Column:
    """64 hex digits that depend on the key, the format, the round and a value."""
    return F.sha2(F.concat_ws("|", key, F.lit(label), turn.cast("string"), value.cast("string")), 256)


def _number(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("bigint")


def _feistel(left: Column, right: Column, mixed: Callable[[Column, Column, Column], Column]) -> Column:
    """Struct of two halves after all rounds; ``mixed(half, other, turn)``
    changes one half by a keyed amount that depends on the other alone."""
    start = F.struct(left.alias("left"), right.alias("right"))

    def turn(halves: Column, k: Column) -> Column:
        even = k % 2 == 0
        return F.struct(
            F.when(even, mixed(halves["left"], halves["right"], k)).otherwise(halves["left"]).alias("left"),
            F.when(even, halves["right"]).otherwise(mixed(halves["right"], halves["left"], k)).alias("right"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_characters(value: Column, key: Column, label: str) -> Column:
    """Exchange digits for digits and letters for letters of the same case;
    all other characters stay. Strings of one character stay as they are."""

    def mixed(half: Column, other: Column, turn: Column) -> Column:
        draw = _draw(key, label, turn, other)

        def moved(char: Column, at: Column) -> Column:
            code, by = F.ascii(char), _number(F.substring(draw, (at * 2) % 60 + 1, F.lit(4)))

            def within(first: int, size: int) -> Column:
                return F.chr(F.lit(first) + (code - first + by) % size)

            return (
                F.when(char.between("0", "9"), within(48, 10))
                .when(char.between("A", "Z"), within(65, 26))
                .when(char.between("a", "z"), within(97, 26))
                .otherwise(char)
            )

        return F.array_join(F.transform(F.split(half, ""), moved), "")

    middle = F.length(value).cast("int") / 2
    left, right = F.substring(value, F.lit(1), middle.cast("int")), F.substring(value, middle.cast("int") + 1, F.length(value))
    halves = _feistel(left, right, mixed)
    return F.when(F.length(value) < 2, value).otherwise(F.concat(halves["left"], halves["right"]))


def _permute_numbers(left: Column, right: Column, left_size: int, right_size: int, key: Column, label: str) -> Column:
    """Exchange pairs of numbers below the given sizes."""

    def mixed(half: Column, other: Column, turn: Column) -> Column:
        size = F.when(turn % 2 == 0, F.lit(left_size)).otherwise(F.lit(right_size))
        return (half + _number(F.substring(_draw(key, label, turn, other), 1, 12))) % size

    return _feistel(left.cast("bigint"), right.cast("bigint"), mixed)


def _fill(form: Column, characters: Column) -> Column:
    """``form`` with its digits and capitals replaced, in order, by ``characters``."""
    places = F.split(F.regexp_replace(form, "[0-9A-Z]", "0"), "")
    state = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(done: Column, char: Column) -> Column:
        filled = char == "0"
        return F.struct(
            F.concat(done["text"], F.when(filled, F.substring(characters, done["next"], F.lit(1))).otherwise(char)).alias("text"),
            (done["next"] + filled.cast("int")).alias("next"),
        )

    return F.aggregate(places, state, put)["text"]


def _luhn_sum(digits: Column) -> Column:
    """Luhn's sum with the last digit counted as it is."""

    def counted(char: Column, at: Column) -> Column:
        doubled = char.cast("int") * (1 + at % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), counted), F.lit(0), lambda a, b: a + b)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & (_luhn_sum(digits) % 10 == 0)


def _card(value: Column, key: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    body = F.concat(F.substring(digits, 1, 1), permute_characters(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card"))
    check = (10 - _luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    return _fill(value, F.concat(body, check.cast("string")))


def _cards(value: Column, key: Column) -> Column:
    """Replace the card numbers in a row of numbers, such as a card with its
    expiry date and security code. From each number on, the longest run with
    a right check digit counts; without any, the row as a whole may."""

    def run(groups: Column, at: Column, size: Column) -> Column:
        return F.array_join(F.slice(groups, at, size), "")

    def longest(groups: Column, at: Column) -> Column:
        def valid(size: Column) -> Column:
            text = run(groups, at, size)
            return text.rlike(CARD_GROUPS) & _is_card(F.regexp_replace(text, r"\D", ""))

        sizes = F.sequence(F.lit(1), F.least(F.lit(5), F.size(groups) - at + 1))
        return F.coalesce(F.array_max(F.filter(sizes, valid)), F.lit(0))

    def replaced(groups: Column, sizes: Column) -> Column:
        def put(done: Column, at: Column) -> Column:
            size, free = F.get(sizes, at - 1), at >= done["next"]
            text = F.when(~free, "").when(size > 0, _card(run(groups, at, size), key)).otherwise(F.get(groups, at - 1))
            return F.struct(
                F.concat(done["text"], text).alias("text"), F.when(free & (size > 0), at + size).otherwise(done["next"]).alias("next")
            )

        start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
        row = F.when(_is_card(F.regexp_replace(value, r"\D", "")), _card(value, key)).otherwise(value)
        return F.when(F.array_max(sizes) > 0, F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, put)["text"]).otherwise(row)

    def search(groups: Column) -> Column:
        return _bound(F.transform(groups, lambda _, at: longest(groups, at + 1)), lambda sizes: replaced(groups, sizes))

    return _bound(F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0)), search)


def _ip(value: Column, key: Column) -> Column:
    part = F.transform(F.split(value, r"\."), lambda octet: octet.cast("int"))
    halves = _permute_numbers(part[0] * 256 + part[1], part[2] * 256 + part[3], 65536, 65536, key, "ip")
    octets = [F.floor(halves["left"] / 256), halves["left"] % 256, F.floor(halves["right"] / 256), halves["right"] % 256]
    return F.concat_ws(".", *(octet.cast("string") for octet in octets))


def _iban(value: Column, key: Column) -> Column:
    account = F.replace(value, F.lit(" "), F.lit(""))
    country, body = F.substring(account, 1, 2), F.substring(account, F.lit(5), F.length(account))

    def remainder(characters: Column) -> Column:
        """Of the number that has 10 to 35 in place of letters, by 97."""

        def add(rest: Column, char: Column) -> Column:
            return F.when(char <= "9", rest * 10 + char.cast("int")).otherwise(rest * 100 + F.ascii(char) - 55) % 97

        return F.aggregate(F.split(characters, ""), F.lit(0), add)

    new = permute_characters(body, key, "iban")

    def filled(new: Column) -> Column:
        check = F.lpad((98 - remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
        return _fill(value, F.concat(country, check, new))

    right = remainder(F.concat(body, F.substring(account, 1, 4))) == 1
    return F.when(right, _bound(new, filled)).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    """Another date, written in the same order and with the same separators.
    With slashes or hyphens before the year the month comes first if it can,
    with dots the day does."""
    first = F.lit("1900-01-01").cast("date")
    parts, mark = F.split(value, r"\D"), F.regexp_extract(value, r"\D", 0)
    size = F.when(value.rlike(r"\b\d\b"), 1).otherwise(2)

    def moved(date: Column) -> Column:
        day = F.datediff(date, first)
        halves = _permute_numbers(F.floor(day / RIGHT_DAYS), day % RIGHT_DAYS, LEFT_DAYS, RIGHT_DAYS, key, "date")
        return F.date_add(first, (halves["left"] * RIGHT_DAYS + halves["right"]).cast("int"))

    def moved_late(date: Column) -> Column:
        """Exchange days after the 12th for one another, so that the result
        can't be read in the other order."""
        return F.aggregate(F.sequence(F.lit(1), F.lit(60)), moved(date), lambda d, _: F.when(F.dayofmonth(d) > 12, d).otherwise(moved(d)))

    def read(year: int, month: int, day: int) -> Column:
        return F.try_to_date(F.concat_ws("-", parts[year], parts[month], parts[day]), "yyyy-M-d")

    def written(date: Column, order: str) -> Column:
        """``date`` with its parts in the ``order`` of their initials."""
        shown = {"y": F.year(date).cast("string")}
        for name, number in (("m", F.month(date)), ("d", F.dayofmonth(date))):
            shown[name] = F.lpad(number.cast("string"), F.greatest(size, F.length(number.cast("string"))), F.lit("0"))
        return F.concat(shown[order[0]], mark, shown[order[1]], mark, shown[order[2]])

    def replaced(usual: Column, other: Column, order: str, other_order: str) -> Column:
        return (
            F.when(usual.isNotNull(), _bound(moved(usual), lambda d: written(d, order)))
            .when(other.isNotNull(), _bound(moved_late(other), lambda d: written(d, other_order)))
            .otherwise(value)
        )

    month_first, day_first = read(2, 0, 1), read(2, 1, 0)
    return (
        F.when(value.rlike(r"^\d{4}"), F.coalesce(_bound(moved(read(0, 1, 2)), lambda d: written(d, "ymd")), value))
        .when(mark == ".", replaced(day_first, month_first, "dmy", "mdy"))
        .otherwise(replaced(month_first, day_first, "mdy", "dmy"))
    )


def _after(value: Column, kept: str, key: Column, label: str) -> Column:
    """Leave the start of ``value`` that matches ``kept``; permute the rest."""
    start = F.regexp_extract(value, kept, 0)
    return F.concat(start, permute_characters(F.substring(value, F.length(start) + 1, F.length(value)), key, label))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value found by ``VALUE``."""
    ending = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    email = F.concat(permute_characters(F.substring(value, F.lit(1), F.length(value) - F.length(ending)), key, "email"), ending)
    return (
        F.when(value.contains("@"), email)
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(f"^{IP}$"), _ip(value, key))
        .when(value.rlike(f"^{ACCESS_KEY}$"), _after(value, "^AKIA", key, "access key"))
        .when(value.rlike(f"^{SECRET}$"), _after(value, r"^\w+ ?[=:] ?[\"']?", key, "secret"))
        .when(value.rlike(f"^(?:{SSN}|{PHONE})$"), _after(value, PHONE_START, key, "phone"))
        .when(value.rlike(f"^{IBAN}$"), _iban(value, key))
        .otherwise(_cards(value, key))
    )


def pseudonymise(docs: DataFrame, key: str | None = None, column: str = "text") -> DataFrame:
    """``docs`` with every personal value in ``column`` replaced.

    Texts are compared across calls only if they share a ``key``; without one
    a fresh key is drawn for this call and forgotten.
    """
    # The key comes from a table, as a literal would stand in the query plan.
    known = docs.sparkSession.createDataFrame([(key or secrets.token_hex(32),)], "key string")
    name = "key"
    while name in docs.columns:
        name += "_"
    keyed, key, text = docs.withColumn(name, known.scalar()), F.col(name), F.col(column)
    between, values = F.split(text, VALUE, -1), F.regexp_extract_all(text, F.lit(VALUE), F.lit(0))
    replaced = F.zip_with(between, F.transform(values, lambda v: pseudonym(v, key)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    return keyed.withColumn(column, F.when(text.rlike(VALUE), F.array_join(replaced, "")).otherwise(text)).drop(name)
