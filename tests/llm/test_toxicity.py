"""Misspelled and quoted terms.  All texts are made up for these tests."""

import pytest

from sievecraft.llm import toxicity

KNOWN = toxicity.KnownWords(toxicity.Lexicon(["grumble", "snarky"]))


@pytest.mark.parametrize("text, finds", [
    ("you gr1mble", [0, 1, 0, 0]),
    ("so sn@rky!", [0, 1, 0, 0]),
    ("grumble/snarky", [2, 0, 0, 0]),
    ("grumble-free, gr-umb-le", [1, 0, 0, 0]),
    ("grumbl.e", [0, 1, 0, 0]),
    ("a snar ky day at 10.5", [0, 0, 0, 0]),
])
def test_a_letter_written_as_a_digit_or_sign_is_one_edit(text, finds):
    assert toxicity.count_finds(text, KNOWN) == finds


@pytest.mark.parametrize("text, quoted", [
    ('"' + "a long way into it " * 9 + 'grumble and on" he went', True),
    ('"one" you grumble "two"', False),
    ('a 5" pipe, you grumble, and a "word"', False),
    ("„so grumble“ and “more”", True),
    ("“one” grumble “two”", False),
    ('never "closed, you grumble', False),
])
def test_quotation_marks_are_paired_over_the_whole_text(text, quoted):
    assert toxicity.count_finds(text, KNOWN) == ([0, 0, 1, 0] if quoted else [1, 0, 0, 0])
