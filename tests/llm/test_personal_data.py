"""Pseudonyms keep format and links. All personal data here is made up for the test."""

from __future__ import annotations

import datetime
import random
import re

import pytest

from railyard.llm import personal_data
from railyard.llm.personal_data import pseudonymise


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def run(documents, texts, key="k"):
    return [(r.text, r.n_replaced) for r in pseudonymise(documents(texts), key).orderBy("doc_id").collect()]


@pytest.mark.parametrize(
    "value, form",
    [
        ("4111 1111-11111111", r"4\d{3} \d{4}-\d{8}"),
        ("+1 (264) 555-1012", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
        ("67.190.110.215", r"\d{1,3}(\.\d{1,3}){3}"),
        ("1984-02-29", r"\d{4}-\d\d-\d\d"),
        ("31/12/1999", r"\d\d/\d\d/\d{4}"),
        ("jo.doe+x@mail3.example.com", r"u[0-9a-f]{16}@mail3\.example\.com"),
    ],
)
def test_values_change_within_their_format(documents, value, form):
    (first, n), (second, _), (other, _) = run(documents, [f"Before {value} after.", f"{value}, {value}", value])
    assert n == 1 and value not in first
    new = re.fullmatch(rf"Before ({form}) after\.", first)[1]
    assert second == f"{new}, {new}" and other == new
    assert run(documents, [value], "another key")[0][0] != new


def test_phone_numbers_of_any_country(documents):
    forms = {
        "+44 20 7946 0958": r"\+44 \d\d \d{4} \d{4}",
        "+33 1 23 45 67 89": r"\+33 \d \d\d \d\d \d\d \d\d",
        "+34 612 345 678": r"\+34 \d{3} \d{3} \d{3}",
        "+49 151 23456789": r"\+49 \d{3} \d{8}",
        "+353 (1) 234-5678": r"\+353 \(\d\) \d{3}-\d{4}",
        "+442079460958": r"\+44\d{10}",
    }
    found = run(documents, [f"Call {number}." for number in forms])
    for (text, n), (number, form) in zip(found, forms.items(), strict=True):
        assert n == 1 and number not in text and re.fullmatch(rf"Call {form}\.", text)
    assert re.sub(r"\D", "", found[0][0]) == re.sub(r"\D", "", found[5][0])
    assert run(documents, ["+1 234 567", "1 + 2 = 3"]) == [("+1 234 567", 0), ("1 + 2 = 3", 0)]


def test_cards_next_to_other_numbers(documents):
    (alone, _), (other, _) = run(documents, ["4111 1111 1111 1111", "5500-0000-0000-0004"])
    plain = alone.replace(" ", "")
    cases = {
        "4111 1111 1111 1111 12/27": f"{alone} 12/27",
        "4111111111111111 123": f"{plain} 123",
        "order 12 4111111111111111": f"order 12 {plain}",
        "1234 5679 4111 1111 1111 1111 12": f"1234 5679 {alone} 12",
        "4111111111111111 7 5500-0000-0000-0004 88x": f"{plain} 7 {other} 88x",
    }
    found = run(documents, list(cases))
    assert [text for text, _ in found] == list(cases.values())
    assert [n for _, n in found] == [1, 1, 1, 1, 2]
    ((text, n),) = run(documents, ["4111 1111 1111 1111 2024-05-01 10.1.2.3"])
    assert n == 3 and text.startswith(f"{alone} ") and "2024-05-01" not in text and "10.1.2.3" not in text
    digits = " ".join(str(i % 10) for i in range(3000)) + " " + "7" * 30_000
    assert len(run(documents, [digits])[0][0]) == len(digits)


def test_numbers_stay_valid_and_different(documents):
    rng = random.Random(1)
    cards = set()
    while len(cards) < 300:
        digits = "4" + "".join(rng.choices("0123456789", k=15))
        if luhn(digits):
            cards.add(digits)
    new = [t for t, _ in run(documents, sorted(cards))]
    assert len(set(new)) == 300 and all(luhn(t) and len(t) == 16 for t in new)
    days = [str(datetime.date(1990, 1, 1) + datetime.timedelta(i)) for i in range(300)]
    moved = [t for t, _ in run(documents, days)]
    assert len({datetime.date.fromisoformat(t) for t in moved}) == 300


def test_more_kinds_change_within_their_format(documents):
    forms = {
        "12/31/1980": r"(0[1-9]|1[0-2])/(1[3-9]|[23]\d)/(19|20)\d\d",
        "02/29/1980": r"02/29/(19|20)\d\d",
        "123-45-6789": r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
        "555-123-4567": r"5\d\d-\d{3}-\d{4}",
        "030 12345678": r"0\d\d \d{8}",
        "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
        "GB82WEST12345698765432": r"GB\d\dWEST\d{14}",
        "2001:db8::8a2e:370:7334": r"2001:db8:0:0(:[0-9a-f]{1,4}){4}",
    }
    found = run(documents, [f"Before {value} after. {value}, {value}" for value in forms])
    for (text, n), (value, form) in zip(found, forms.items(), strict=True):
        assert n == 3 and value not in text and re.fullmatch(rf"Before (?P<new>{form}) after\. (?P=new), (?P=new)", text), text


def _account_is_valid(account):
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def test_every_kind_of_number_stays_valid_and_different(documents):
    rng = random.Random(3)
    accounts = set()
    for _ in range(100):
        own = "FR00 2004 1010 0505 {:04d} {}M02 606".format(rng.randrange(10_000), rng.randrange(10))
        moved = own.replace(" ", "")
        rest = int("".join(str(int(c, 36)) for c in moved[4:] + moved[:4])) % 97
        accounts.add(own.replace("FR00", f"FR{98 - rest:02d}"))
    new = {text for text, _ in run(documents, sorted(accounts))}
    assert all(map(_account_is_valid, accounts | new)) and len(new) == len(accounts) and not new & accounts
    numbers = [f"{area:03d}-{group:02d}-{serial:04d}" for area in (1, 665, 667, 899) for group in (1, 99) for serial in (1, 77, 9999)]
    new = {text for text, _ in run(documents, numbers)}
    assert len(new) == len(numbers) and all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", text) for text in new)
    days = [datetime.date(1900, 1, 13) + datetime.timedelta(i * 97) for i in range(700)]
    days = [f"{day:%m/%d/%Y}" for day in days if day.day > 12] + [f"02/29/{year}" for year in range(1904, 2097, 4)]
    new = {datetime.datetime.strptime(text, "%m/%d/%Y") for text, _ in run(documents, sorted(set(days)))}
    assert len(new) == len(set(days)) and all(day.day > 12 for day in new)


def test_equal_addresses_stay_equal_however_written(documents):
    texts = ["2001:db8::1", "2001:0DB8:0:0:0:0:0:1", "fe80::1", "2001:db8::"]
    (short, _), (long, _), (local, _), (zero, n) = run(documents, texts)
    assert short.split(":")[4:] == long.split(":")[4:] == local.split(":")[4:] and n == 1 and zero != short


def test_cards_after_letters_are_found(documents):
    ((text, n),) = run(documents, ["AB12 4111 1111 1111 1111"])
    assert n == 1 and text.startswith("AB12 4") and "1111 1111" not in text


def test_other_numbers_stay(documents):
    texts = ["12:30:45", "add::bad", "000-12-3456", "DE88 3704 0044 0532 0130 00", "13/13/1980", "2001:1:2", "2001::1::2", "12/31/9999", "1-555-123-4567-8"]
    assert run(documents, texts) == [(t, 0) for t in texts]


def test_a_column_of_the_same_name_is_replaced(documents):
    found = pseudonymise(documents(["10.1.2.3"]).selectExpr("*", "'x' AS n_replaced"), "k")
    assert found.columns.count("n_replaced") == 1 and found.first().n_replaced == 1


def test_other_texts_stay(documents):
    texts = [None, "", "no data", "4111111111111112", "2023-02-30", "300.1.1.1", "version 1.2.3", "a@b", "12345", "x" * 50_000 + "1", "CC BY-NC 4.0"]
    assert run(documents, texts) == [(t, 0) for t in texts]
    assert pseudonymise(documents([]), "k").count() == 0


def test_dates_stay_within_the_years_of_four_digits(documents):
    """Also the first and last days there are; different dates stay different."""
    first, last = datetime.date(1, 1, 1), datetime.date(9999, 12, 31)
    days = [first + datetime.timedelta(i) for i in range(0, 900, 9)] + [last - datetime.timedelta(i) for i in range(0, 2000, 20)]
    days += [datetime.date(year, 2, 28) for year in (1899, 1900, 2079, 2080, 9974)] + [datetime.date(1899, 12, 31), datetime.date(1900, 1, 1)]
    moved = [text for text, _ in run(documents, [f"{day.isoformat()}" for day in days])]
    assert len({datetime.date.fromisoformat(text) for text in moved}) == len(days)
    assert sum(text == day.isoformat() for text, day in zip(moved, days)) < 5


def test_spans_of_dates_cover_the_calendar():
    starts = [0]
    for m, n in personal_data._DATE_SPANS:
        starts.append(starts[-1] + m * n)
    assert starts[2] == datetime.date(1900, 1, 1).toordinal() - 1 and starts[-1] == datetime.date.max.toordinal()
