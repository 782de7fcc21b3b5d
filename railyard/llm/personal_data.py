"""Replace personal data in texts by pseudonyms of the same format.

Numbers and dates are replaced by a keyed permutation of all values of their
format (a Feistel network), so a card number stays a valid card number, a date a
date, and two values are equal after if and only if they were before: records of
one person stay linked across documents, and nobody without the key can go back.
Only built-in expressions are used.

=============== ================================================ =======================
found           validated by                                     kept as it is
=============== ================================================ =======================
card number     its check digit, also next to other numbers      first digit, separators
phone number    + and 8 to 15 digits, or a bracketed prefix      country code, separators
the same        0 and an area code, or 3-3-4 digits with hyphens first digit, separators
bank account    the check digits of an IBAN                      country, letters, spaces
US SSN          3-2-4 digits that can be given out               hyphens
IPv4 address    numbers up to 255                                dots
IPv6 address    groups of 4 hexadecimal digits, :: for zeros     the first half
date            the calendar; yyyy-mm-dd, dd.mm.yyyy, dd/mm/yyyy the order of its parts
US date         no valid dd/mm/yyyy, from 1900 to 2099           the order of its parts
e-mail address  its form                                         domain
=============== ================================================ =======================
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
_PHONE = r"(?:\+[0-9]{1,3}[ .-]?\(?|(?<![0-9(])\()[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
#: With a country code the usual grouping is tried first, so that a number after it stays apart.
_PHONE += r"|\+[0-9](?:(?:[ ./-]?\(|\)[ ./-]?|[ ./-])?[0-9]){7,14}(?![0-9])"
_COUNTRY_CODE = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
_ADDRESS = r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?\w)"
_DATE = r"(?<![\w.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}(?:\.[0-9]{2}\.|/[0-9]{2}/)[0-9]{4})(?!-?\w)"
#: All groups of digits in a row, up to the next date or address, from 13 digits on. A card number may be some of them.
_CARD = rf"(?<![\w.])(?=[0-9](?:[ -]?[0-9]){{12}})[0-9]++(?!\w)(?:[ -](?!{_ADDRESS}|{_DATE})[0-9]++(?!\w))*+"
#: In one piece, or in groups of four.
_ACCOUNT = r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: [0-9][A-Z0-9]{3}){1,6}(?: [0-9][A-Z0-9]{0,2})?)(?!\w)"
_SSN = r"(?<![\w-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?!-?\w)"
_HOME_PHONE = r"(?<![\w.+-])(?<![0-9] )(?:0[1-9][0-9]{1,3}[ /-][0-9]{5,8}|[2-9][0-9]{2}-[0-9]{3}-[0-9]{4})(?![ -]?\d|\w)"
#: Begins like the addresses that are given to devices.
_ADDRESS_6 = r"(?<![\w:.])(?:[23][0-9A-Fa-f]{3}|[Ff][C-Ec-e][0-9A-Fa-f]{2})(?:::?[0-9A-Fa-f]{1,4}){1,7}(?:::)?(?![\w:])"
_ANY = "|".join((_EMAIL, _ACCOUNT, _SSN, _PHONE, _ADDRESS, _ADDRESS_6, _DATE, _HOME_PHONE, _CARD))
_DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy")
#: All days from 0001-01-01 to 9999-12-31, as spans of m * n days. The third begins with 1900; the short ones at
#: either end hold dates that stand for "always" or "never".
_DATE_SPANS = ((11, 49), (832, 833), (256, 256), (1699, 1702), (30, 41))


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _permute(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str) -> tuple[Column, Column]:
    """A keyed permutation of all pairs of numbers below ``sizes``."""
    start = F.struct(left.cast("bigint").alias("a"), right.cast("bigint").alias("b"), sizes[0].cast("bigint").alias("m"), sizes[1].cast("bigint").alias("n"))

    def turn(state: Column, step: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), step, state.m, state.n, state.b), 256)
        shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
        return F.struct(state.b.alias("a"), F.pmod(state.a + F.pmod(shift, state.m), state.m).alias("b"), state.n.alias("m"), state.m.alias("n"))

    end = F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, turn)
    return end.a, end.b


def _permute_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of all digit strings as long as ``digits``, from 2 to 30."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = tuple(F.pow(F.lit(10), n) for n in (half, rest))
    left, right = _permute(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), sizes, key, kind)
    return F.concat(F.lpad(left.cast("string"), half, "0"), F.lpad(right.cast("string"), rest, "0"))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _with_digits(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced by ``digits``, in order."""

    def put(done: Column, letter: Column, digits: Column) -> Column:
        is_digit = letter.between("0", "9")
        new = F.when(is_digit, F.substring(digits, done.used + 1, F.lit(1))).otherwise(letter)
        return F.struct(F.concat(done.text, new).alias("text"), (done.used + is_digit.cast("int")).alias("used"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))
    return _bind(digits, lambda digits: F.aggregate(F.split(template, ""), start, lambda done, letter: put(done, letter, digits), lambda done: done.text))


def _check_sum(digits: Column) -> Column:
    """The sum of a card number's digits, every second one from the right but one doubled, modulo 10."""

    def add(total: Column, place: Column, digits: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return _bind(digits, lambda digits: F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: add(total, place, digits)) % 10)


def _is_card(digits: Column) -> Column:
    return F.length(digits).between(13, 19) & (_check_sum(digits) == 0)


def _card(found: Column, key: str) -> Column:
    digits = _digits(found)
    inner = _permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card")
    start = F.concat(F.substring(digits, 1, 1), inner)
    return _with_digits(found, _bind(start, lambda new: F.concat(new, F.pmod(-_check_sum(F.concat(new, F.lit("0"))), F.lit(10)).cast("string"))))


def _cards_among(found: Column, key: str) -> Column:
    """Groups of digits with the card numbers among them replaced, and how many there are.

    A card number is some whole groups in a row. Of two that overlap, the longer
    one counts, else the first.
    """

    def longest_from(first: Column, digits: Column) -> Column:
        """The longest card number that begins with a group: its digits and groups, or null."""
        upto = F.sequence(F.lit(1), F.least(F.lit(19), F.size(digits) - first + 1))
        runs = F.transform(upto, lambda n: F.struct(F.array_join(F.slice(digits, first, n), "").alias("digits"), n.alias("groups")))
        return F.try_element_at(F.filter(runs, lambda run: _is_card(run.digits)), F.lit(-1))

    def replace(groups: Column, cards: Column) -> Column:
        def step(done: Column, at: Column) -> Column:
            card = cards[at - 1]
            rivals = F.slice(cards, at + 1, F.coalesce(card.groups, F.lit(1)) - 1)
            taken = card.isNotNull() & ~F.exists(rivals, lambda other: F.coalesce(F.length(other.digits) > F.length(card.digits), F.lit(False)))
            number = F.struct(
                F.array_append(done.parts, _bind(F.array_join(F.slice(groups, at, card.groups), ""), lambda found: _card(found, key))).alias("parts"),
                (done.n + 1).alias("n"), (at + card.groups).alias("next"),
            )
            other = F.struct(F.array_append(done.parts, groups[at - 1]).alias("parts"), done.n.alias("n"), (at + 1).alias("next"))
            return F.when(at < done.next, done).when(taken, number).otherwise(other)

        start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("n"), F.lit(1).alias("next"))
        end = lambda done: F.struct(F.array_join(done.parts, "").alias("text"), done.n.alias("n"))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, step, end)

    def search(groups: Column) -> Column:
        cards = _bind(F.transform(groups, _digits), lambda digits: F.transform(F.sequence(F.lit(1), F.size(digits)), lambda i: longest_from(i, digits)))
        return _bind(cards, lambda cards: replace(groups, cards))

    return _bind(F.split(found, "(?<=[ -])"), search)


def _phone(found: Column, key: str) -> Column:
    digits = _digits(found)
    country = F.regexp_extract(F.concat(F.substring(found, 1, 1), digits), _COUNTRY_CODE, 1)
    own = F.substring(digits, F.length(country) + 1, F.length(digits))
    return _with_digits(found, F.concat(country, _bind(own, lambda own: _permute_digits(own, key, "phone"))))


def _home_phone(found: Column, key: str) -> Column:
    """A phone number without country code, its first digit kept."""
    digits = _digits(found)
    return _with_digits(found, F.concat(F.substring(digits, 1, 1), _permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 1), key, "phone")))


def _remainder(account: Column) -> Column:
    """An account number modulo 97, letters counting 10 to 35 and the first four characters coming last."""
    value = lambda letter: F.conv(letter, 36, 10).cast("int")
    moved = F.split(F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4)), "")
    return F.aggregate(moved, F.lit(0), lambda rest, letter: (rest * F.when(letter > "9", 100).otherwise(10) + value(letter)) % 97)


def _account(found: Column, key: str) -> Column:
    """An account number with its digits permuted and new check digits."""
    own = F.substring(found, F.lit(5), F.length(found))
    digits = _digits(own)
    new = F.when(F.length(digits) > 1, _with_digits(own, _permute_digits(digits, key, "account"))).otherwise(own)

    def check(new: Column) -> Column:
        rest = _remainder(F.concat(F.substring(found, 1, 2), F.lit("00"), F.replace(new, F.lit(" "), F.lit(""))))
        return F.concat(F.substring(found, 1, 2), F.lpad((98 - rest).cast("string"), 2, "0"), new)

    return _bind(new, check)


def _ssn(found: Column, key: str) -> Column:
    """Permuted among the numbers that can be given out: no part is 0, and the first is below 900 and not 666."""
    area, group, serial = (F.split_part(found, F.lit("-"), F.lit(i)).cast("int") for i in (1, 2, 3))
    left, right = _permute((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1, serial - 1, (F.lit(898 * 99), F.lit(9999)), key, "ssn")

    def write(new: Column) -> Column:
        area = F.floor(new.left / 99) + 1
        return F.format_string("%03d-%02d-%04d", area + F.when(area >= 666, 1).otherwise(0), new.left % 99 + 1, new.right + 1)

    return _bind(F.struct(left.alias("left"), right.alias("right")), write)


def _address_6(found: Column, key: str) -> Column:
    """The second half, which names a device, is permuted. Null if there are not 8 groups, or ``::`` for the missing ones."""
    sides = F.transform(F.split(found, "::"), lambda side: F.filter(F.split(side, ":"), lambda group: group != ""))
    given = F.size(F.flatten(sides))
    missing = F.array_repeat(F.lit("0"), F.greatest(8 - given, F.lit(0)))
    groups = F.when((F.size(sides) == 2) & (given < 8), F.concat(sides[0], missing, F.get(sides, F.lit(1)))).when((F.size(sides) == 1) & (given == 8), sides[0])

    def write(groups: Column) -> Column:
        part = [F.conv(groups[i], 16, 10).cast("bigint") for i in (4, 5, 6, 7)]
        half = F.lit(1 << 32)
        left, right = _permute(part[0] * 65536 + part[1], part[2] * 65536 + part[3], (half, half), key, "address")
        new = F.flatten(F.transform(F.array(left, right), lambda x: F.array(F.floor(x / 65536), x % 65536)))
        return F.array_join(F.concat(F.slice(groups, 1, 4), F.transform(new, lambda x: F.lower(F.hex(x)))), ":")

    return F.when(groups.isNotNull(), _bind(groups, write))


def _address(found: Column, key: str) -> Column:
    part = [F.split_part(found, F.lit("."), F.lit(i)).cast("int") for i in (1, 2, 3, 4)]
    left, right = _permute(part[0] * 256 + part[1], part[2] * 256 + part[3], (F.lit(65536), F.lit(65536)), key, "address")
    numbers = F.flatten(F.transform(F.array(left, right), lambda x: F.array(F.floor(x / 256), x % 256)))
    return F.array_join(numbers.cast("array<string>"), ".")


def _date_in(found: Column, form: str) -> Column:
    return F.try_to_timestamp(found, F.lit(form)).cast("date")


def _date(found: Column, form: str, key: str) -> Column:
    """Dates are permuted within spans, one of them from 1900 to June 2079, and stay in the years 1 to 9999."""
    first = F.lit("0001-01-01").cast("date")
    days = F.datediff(_date_in(found, form), first)
    start, spans = 0, []
    for m, n in _DATE_SPANS:
        spans.append(F.when(days < start + m * n, F.struct(F.lit(start).alias("start"), F.lit(m).alias("m"), F.lit(n).alias("n"))))
        start += m * n

    def move(at: Column) -> Column:
        within = at.days - at.span.start
        left, right = _permute(F.floor(within / at.span.n), within % at.span.n, (at.span.m, at.span.n), key, "date")
        return F.date_add(first, (at.span.start + left * at.span.n + right).cast("int"))

    return F.date_format(_bind(F.struct(days.alias("days"), F.coalesce(*spans).alias("span")), move), form)


def _us_date(found: Column, key: str) -> Column:
    """A date mm/dd/yyyy whose day is above 12, permuted among such dates from 1900 to 2099; null for others.

    So it never looks like a date dd/mm/yyyy. Leap days are permuted among leap days.
    """
    date = _date_in(found, "MM/dd/yyyy")
    year, month, day = F.year(date), F.month(date), F.dayofmonth(date)
    days = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)
    before = [sum(days[:m]) - 12 * m for m in range(13)]  # days above 12 in the months before, leap days left out
    place = F.array(*map(F.lit, before))[month - 1] + day - 13
    moved = _permute(place, year - 1900, (F.lit(before[12]), F.lit(200)), key, "us date")
    leap = _permute(F.floor((year - 1904) / 28), F.floor((year - 1904) / 4) % 7, (F.lit(7), F.lit(7)), key, "us leap day")

    def write(new: Column) -> Column:
        month = F.size(F.filter(F.array(*map(F.lit, before[:12])), lambda first: first <= new.place))
        return F.format_string("%02d/%02d/%04d", month, new.place - F.array(*map(F.lit, before))[month - 1] + 13, new.year + 1900)

    other = _bind(F.struct(moved[0].alias("place"), moved[1].alias("year")), write)
    leap_day = F.format_string("02/29/%04d", 1904 + 28 * leap[0] + 4 * leap[1])
    return F.when((day > 12) & year.between(1900, 2099), F.when((month == 2) & (day == 29), leap_day).otherwise(other))


def _email(found: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(found)), 256), 1, 16)
    return F.concat(F.lit("u"), name, F.lit("@"), F.substring_index(found, "@", -1))


def _pseudonym(found: Column, key: str) -> Column:
    """The replacement of one candidate as ``text``, and ``n``, how many values it held; null if it turns out to hold none."""
    of_address = F.regexp_like(found, F.lit(r"^(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?:\.|$)){4}$"))
    result = F.when(found.contains("@"), _email(found, key)).when(F.regexp_like(found, F.lit(r"^[+(]")), _phone(found, key))
    result = result.when(of_address, _address(found, key)).when(found.contains(":"), _address_6(found, key))
    of_account = F.regexp_like(found, F.lit("^[A-Z]"))
    result = result.when(of_account & (_remainder(F.replace(found, F.lit(" "), F.lit(""))) == 1), _account(found, key))
    result = result.when(F.regexp_like(found, F.lit("^[0-9]{3}-[0-9]{2}-[0-9]{4}$")), _ssn(found, key))
    for form in _DATE_FORMATS:
        result = result.when((F.length(found) == 10) & _date_in(found, form).isNotNull(), _date(found, form, key))
    result = result.when(F.regexp_like(found, F.lit("^[0-9]{2}/[0-9]{2}/[0-9]{4}$")), _us_date(found, key))
    result = result.when(F.regexp_like(found, F.lit(f"^(?:{_HOME_PHONE})$")), _home_phone(found, key))
    result = result.when(~of_account & _is_card(_digits(found)), _card(found, key))
    one = _bind(result, lambda text: F.when(text.isNotNull(), F.struct(text.alias("text"), F.lit(1).alias("n"))))
    several = F.regexp_like(found, F.lit("^(?:[A-Z]{2})?[0-9]+[ -][0-9 -]+$")) & (F.length(_digits(found)) > 13)
    return F.coalesce(one, F.when(several, _cards_among(found, key)))


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and the column ``n_replaced``.

    The same ``key`` gives the same pseudonyms in every run and table. Null and
    empty texts stay, as does everything that fails its validation. A column
    already called ``n_replaced`` is replaced; other columns stay.
    """
    found = F.regexp_extract_all("text", F.lit(_ANY), F.lit(0))
    new = F.transform(found, lambda one: _pseudonym(one, key))
    joined = F.zip_with(F.split("text", _ANY, -1), F.zip_with(found, new, lambda old, new: F.coalesce(new.text, old)), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    marked = F.regexp_like("text", F.lit("[0-9@]|::"))
    changed = F.when(marked, F.struct(F.array_join(joined, "").alias("text"), F.aggregate(new, F.lit(0), lambda n, one: n + F.coalesce(one.n, F.lit(0))).alias("n")))
    return (
        documents.withColumn("n_replaced", changed)
        .withColumn("text", F.coalesce("n_replaced.text", "text"))
        .withColumn("n_replaced", F.coalesce("n_replaced.n", F.lit(0)).cast("bigint"))
    )
