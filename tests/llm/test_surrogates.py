"""Surrogates of names, numbers and addresses in any form. All persons, numbers
and addresses are made up for the tests."""

from __future__ import annotations

import pandas as pd
import pytest

from tonecast.llm.surrogates import GIVEN_NAMES, entities, moved, permuted, signs, surrogate

KEYS = [f"key {i}".encode() for i in range(60)]


def _found(text: str) -> list[tuple[str, str]]:
    return [(text[a:b], kind) for a, b, kind in entities(text)]


def test_permutations_can_be_undone_and_move_everything():
    for size in (2, 3, 17, 256, 1000):
        numbers = [permuted(i, size, b"k", "t") for i in range(size)]
        assert [permuted(n, size, b"k", "t", back=True) for n in numbers] == list(range(size))
        after = [moved(i, size, b"k", "t") for i in range(size)]
        assert sorted(after) == list(range(size)) and all(i != n for i, n in enumerate(after))


def test_nobody_keeps_their_name():
    names = [name for listed in GIVEN_NAMES.values() for name in listed] + ["Müller", "Éé", "Ångström", "Łukasz", "Фёдоров", "Πέτρου", "李娜", "王"]
    for key in KEYS:
        new = [surrogate("person", name, key) for name in names]
        assert all(a != b for a, b in zip(names, new, strict=True))
        assert len(set(new)) == len(names)


def test_accented_letters_are_replaced():
    for name in ("Ångström", "Éléonore", "Núñez"):
        changed = [{i for i, (a, b) in enumerate(zip(name, surrogate("person", name, key), strict=True)) if a != b} for key in KEYS]
        assert set.union(*changed) == set(range(len(name)))


@pytest.mark.parametrize(
    "forms",
    [
        ("+44 20 7946 0958", "+442079460958", "0044 20 7946 0958", "+44 (0)20 7946 0958"),
        ("+1 (988) 555-2485", "988-555-2485", "(988) 555-2485", "+19885552485"),
    ],
)
def test_one_phone_number_has_one_surrogate(forms):
    assert all(_found(f"Call {form} now") == [(form, "phone")] for form in forms)
    for key in KEYS:
        digits = {"".join(c for c in surrogate("phone", form, key) if c.isdigit())[-9:] for form in forms}
        assert len(digits) == 1


def test_one_card_or_address_has_one_surrogate():
    for key in KEYS:
        cards = {surrogate("card", c, key).replace(" ", "").replace("-", "") for c in ("4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111")}
        assert len(cards) == 1 and _found(cards.copy().pop()) == [(*cards, "card")]
        assert surrogate("email", "Anna.M@Mail.example", key).lower() == surrogate("email", "anna.m@mail.example", key)


def test_only_valid_numbers_are_cards():
    assert _found("Order 1234567890123 and 4111 1111 1111 1112.") == []


@pytest.mark.parametrize("number", ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "BE68 5390 0754 7034"])
def test_account_numbers_are_replaced_whole(number):
    assert _found(f"From {number} PAID") == [(number, "iban")]
    for key in KEYS:
        new = surrogate("iban", number, key)
        assert new != number and new[:2] == number[:2] and _found(new) == [(new, "iban")]


def test_names_and_addresses_in_other_scripts():
    assert _found("Write to müller@exämple.de.") == [("müller@exämple.de", "email")]
    assert _found("我叫李娜，来自北京。李娜喜欢茶。张伟先生也来。") == [("李娜", "person"), ("李娜", "person"), ("张伟", "person")]
    assert _found("今天天气很好，我们去公园。") == []


def test_texts_are_searched_for_what_they_have_signs_of_and_nothing_is_missed():
    plain = ["", None, "In 2021 the firm opened 12 offices. Sales rose by 3.5 percent.", "Der Markt wuchs 2020-21 weiter, 公司在北京。"]
    assert [*signs(pd.Series(plain))] == [frozenset()] * len(plain)
    # Made up for this test, as is all personal data here.
    held = [
        "a.hill@mail.example", "Bob Hill <bhill@mail.example>", "DE89 3704 0044 0532 0130 00", "10.20.30.4", "٧.٢.٣.٤", "(555) 123-4567", "555.123.4567",
        "+49 (0)30 1234567", "030/12 34 56 78", "(030) 1234567", "0049 30 123456", "٥٥٥-١٢٣-٤٥٦٧", "123-45-6789", "4111-1111-1111-1111", "4111111111111111",
        "Mrs. Hill", "Anna-Lena von Berg", "Анна Петрова", "Господин Иванов", "my name is\u00a0Kim Lee", "Kunde :Uwe Ost", "Sincerely,\nPia Hill", "Chère Zoé,",
        "姓名：王小明", "李老师",
    ]
    texts = [f"{before}{text}{after}" for text in held for before in ("", "é ", "(") for after in ("", " ", ")\n")]
    for text, seen in zip(texts, signs(pd.Series(texts)), strict=True):
        assert entities(text, seen) == entities(text) != []
