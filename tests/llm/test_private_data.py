"""Personal data against the plain patterns, and contexts that are learned in turns."""

import random
import re
import time

import pytest

from sluice.llm import private_data


def plain_spans(text):
    """What the four patterns find, with the checks on numbers applied afterwards."""
    digits = lambda s: [int(c) for c in s if c in "0123456789"]
    luhn = lambda d: sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(reversed(d))) % 10 == 0
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, good) in patterns.items() for m in re.finditer(p, text) if good(m[0])]


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    parts = ["4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "256.1.1.1", "a.b@c.de", "@", "+", "+1 (555) 010-", ".", "-", " ", "7", "12", "x", "é", "\n", "1.2.3.4.5"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert private_data.base_spans(text) == plain_spans(text), text


def test_values_found_in_one_turn_teach_the_next(docs_of):
    # Invented numbers: some are known by their form, badges only by where they stand.
    seeds = [(i, f"Call home at +1 (555) 010-{1000 + i} after work.") for i in range(12)]
    badges = [f"55-0199-7{i}" for i in range(3)]
    found_first = [(20 + i, f"Call home at {b} today.") for i, b in enumerate(badges)]
    taught_next = [(30 + i, f"Please reach desk {b} today.") for i, b in enumerate(badges)]
    rows = [*seeds, *found_first, *taught_next, (40, "Please reach desk 81-4400-2 today."), (41, "Version 12345-678 is out."), (42, None), (None, "")]
    found = {r["id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in private_data.find_private_data(docs_of(rows)).collect()}
    assert found[20] == [("phone", 13, 23)]
    assert found[40] == [("phone", 18, 27)]
    assert found[41] == found[42] == found[None] == []


def test_contexts_with_other_words_behind_them_are_not_trusted(docs_of):
    # Invented numbers.
    rows = [(i, f"We met at +1 (555) 010-{1000 + i} once.") for i in range(4)] + [(9, "We met at 12-345-678. " + "They met at noon. " * 20)]
    assert private_data.find_private_data(docs_of(rows)).where("id = 9").first()["spans"] == []


@pytest.mark.parametrize("unit", ["x", "ab ", "id:12345 ", "call me at 555-01 ", "+1", "1-", "a@", "a:"])
def test_time_grows_with_the_length_of_a_text(unit):
    def seconds(n):
        text = unit * (n // len(unit))
        start = time.process_time()
        private_data._mentions(text, private_data.base_spans(text))
        return time.process_time() - start

    seconds(1000)
    assert seconds(800_000) < 40 * seconds(100_000) + 0.5  # 64 times if it grew with the square
