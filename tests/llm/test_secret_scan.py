"""Values that their guess cost alone gives away.  All values are made up for these tests."""

import pytest

from sievecraft.llm import secret_scan


def kinds(text):
    ranks = {"monday": 20, "important": 40}
    return [s[2] for s in secret_scan.find_secrets(text, lambda v: secret_scan.guess_cost(v, ranks))]


@pytest.mark.parametrize("text", [
    "pwd: qzxvkjwpmtrhbn", "pin: 8403917562038", "DB_PASSWORD=vK9#qL2x!Tz7", "MYSQL_PWD=vK9#qL2x!Tz7",
    "db_pass: vK9#qL2x!Tz7", "userPassword: vK9#qL2x!Tz7",
])
def test_values_of_one_kind_and_names_inside_names_are_judged(text):
    assert kinds(text) == ["guess"]


@pytest.mark.parametrize("text", ["the key is important", "pin: 11111111", "monkey: vK9#qL2x!Tz7", "compass: vK9#qL2x!Tz7"])
def test_cheap_values_and_other_words_are_not_secrets(text):
    assert kinds(text) == []
