"""All personal data here is made up for the tests."""

import datetime
import itertools
import random

import pytest

from dialcast.llm.pseudonyms import checksum_holds, permute, pseudonym, pseudonymise, replace_in_text
from tests.llm.corpus import ODD_TEXTS, documents

KEY = b"a key for tests"
VALUES = [
    ("email", "Jo.42@mail7.example.com"),
    ("email", "zoé.7@example.org"),
    ("secret", "04dbebab91ab85687d33eeaaf9ac699e1188f962"),
    ("date", "2024-02-29"),
    ("date", "31.12.1999"),
    ("address", "97.51.17.173"),
    ("card", "4539 1488 0343 6467"),
    ("card", "9807915762804490"),
    ("social", "078-05-1120"),
    ("phone", "+1 (017) 555-7713"),
    ("phone", "+4915112345678"),
    ("secret", "a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d6"),
    ("secret", "ABCDEFABCDEFABCDEFABCDEFABCDEFAB"),
    ("secret", "0f1e2d3c4b5a6978" * 50),
    ("date", "12/25/1990"),
    ("date", "1990/12/25"),
    ("date", "25-12-1990"),
    ("date", "3/7/2001"),
    ("date", "03/7/2001"),
    ("card", "3782 822463 10005"),
]


def test_permutation_is_one_to_one():
    for radices in ([3, 4], [5, 2, 3], [2], [10, 7]):
        every = list(itertools.product(*map(range, radices)))
        images = [tuple(permute(list(v), radices, KEY)) for v in every]
        assert sorted(images) == every
        assert [tuple(permute(list(v), radices, KEY, backwards=True)) for v in images] == every


@pytest.mark.parametrize(("kind", "value"), VALUES)
def test_format_stays_and_the_key_reverses(kind, value):
    other = pseudonym(kind, value, KEY)
    assert other != value and pseudonym(kind, other, KEY, True) == value
    if kind != "address":
        shape = [c if not c.isalnum() else c.isdigit() for c in value]
        assert kind == "secret" or [c if not c.isalnum() else c.isdigit() for c in other] == shape
    if kind == "card":
        holds = [checksum_holds([int(c) for c in v if c.isdigit()]) for v in (value, other)]
        assert holds[0] == holds[1]
    text, counts = replace_in_text(f"see {value}### now", KEY)
    assert text == f"see {other}### now" and counts == {kind: 1}


@pytest.mark.parametrize("text", ["version 3.0.1", "2023-02-30", "999.1.1.1", "12 34", "CC BY-NC 4.0", "a@b", "3.14159265", "13/13/2000", "x/2001/02/03/y", "0" * 64])
def test_other_numbers_stay(text):
    assert replace_in_text(text, KEY)[0] == text


def test_equal_values_stay_linked_and_clean_texts_unchanged(spark):
    texts = ODD_TEXTS + [f"call {VALUES[9][1]} or {VALUES[9][1]}", f"x {VALUES[9][1]}."]
    rows = {r.doc_id: r for r in pseudonymise(documents(spark, texts), KEY).collect()}
    assert [rows[i].text for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    other = rows[len(ODD_TEXTS) + 1].text[2:-1]
    assert rows[len(ODD_TEXTS)].text == f"call {other} or {other}" and rows[len(ODD_TEXTS)].n_replaced == 2
    assert rows[len(ODD_TEXTS)].kinds == {"phone": 2}
    assert pseudonymise(documents(spark, [])).collect() == []


def test_dates_of_one_form_are_permuted_among_themselves():
    """Each way to write the days of some years is closed and one to one."""
    days = [datetime.date(2000, 1, 1) + datetime.timedelta(i) for i in range(0, 3000, 2)]
    for form in ("{d:02}/{m:02}/{y}", "{m:02}/{d:02}/{y}", "{y}/{m:02}/{d:02}", "{d}.{m}.{y}", "{m}/{d}/{y}"):
        written = {form.format(y=day.year, m=day.month, d=day.day) for day in days}
        others = {text: pseudonym("date", text, KEY) for text in written}
        assert len(set(others.values())) == len(written)
        assert all(pseudonym("date", other, KEY, True) == text for text, other in others.items())


def test_a_plain_detector_finds_nothing_that_was_there():
    """Numbers of random documents, found by their digits alone, are all gone."""
    rng = random.Random(3)
    for _ in range(300):
        kind, value = rng.choice(VALUES)
        digits = "".join(str(rng.randrange(10)) if c.isdigit() and kind in ("card", "phone", "social") else c for c in value)
        text = f"Name: {digits}, see page {rng.randrange(10)}."
        replaced, counts = replace_in_text(text, KEY)
        assert counts == {kind: 1} and digits not in replaced, text
        assert replace_in_text(replaced, KEY, backwards=True)[0] == text
