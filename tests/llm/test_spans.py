"""Overlaps of spans, and long texts full of them. All addresses and keys are made up for the tests."""

import random

from strata.llm import personal_data, secret_scan
from strata.llm.spans import touching_none, without_spans


def test_touching_none_against_all_pairs():
    rng = random.Random(4)

    def some():
        starts = [rng.randrange(40) for _ in range(rng.randrange(7))]
        return [("x", s, s + rng.randrange(1, 9)) for s in starts]

    for _ in range(3000):
        spans, others = some(), some()
        assert touching_none(spans, others) == [
            s for s in spans if not any(s[1] < o[2] and o[1] < s[2] for o in others)]


def test_without_spans():
    assert without_spans("ab cd ef", [("y", 3, 5), ("x", 0, 2)]) == "<x> <y> ef"
    assert without_spans("abcdef", [("x", 0, 3), ("y", 2, 5)]) == "<x>f"


def test_log_with_many_spans():
    """Comparing every proposal with every fixed span would take an hour here."""
    n = 100_000
    text = "\n".join(f"10.0.{i % 256}.7 token=abc{i:06}z 0415 555 {i % 9999:04}" for i in range(n))
    fixed = secret_scan.fixed_spans(text)
    assert len(fixed) == n and secret_scan.tested_tokens(text, fixed) == []
    judge = personal_data.Judge.__new__(personal_data.Judge)
    judge.trees = True
    judge.accepted = lambda x: range(len(x))
    spans = personal_data.all_spans(text, judge)
    assert [s[0] for s in spans] == ["ip"] * n + ["phone"] * n
