"""Fixed patterns against their plain regular expressions, and spans in context.

All names, numbers and addresses here are made up for the tests.
"""

import random
import re

import pytest

from strata.llm import personal_data
from strata.llm.personal_data import fixed_spans, luhn, redacted, trained_judge, with_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            yield kind, m.start(), m.end()


def test_fixed_patterns():
    rng = random.Random(6)
    parts = ["a@b.c", "@", ".", "-", "+1", "12", "255", "0300", "1.2.3.4", "4111 1111 1111 1111", " ", "(", ")",
             "é", "٣", "x_y", "%", "4111111111111111", "\n", "a.b@", "c-d.e", "+44 20 7946 0958"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert fixed_spans(text) == list(plain_spans(text)), text
    assert fixed_spans("7" * 5000 + ".1.1.1") == []


def test_spans_and_redaction(spark):
    rng = random.Random(7)
    rows = [(i, f"é call +1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)} or "
                f"10.{rng.randint(0, 255)}.0.{i % 400} now, build {i}.{i}", "s", None) for i in range(400)]
    rows += [(None, None, None, 1), (900, "", "x", 1), (901, "plain words " * 20_000, "x", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string, row int")
    judge = trained_judge(docs)
    found = with_personal_data(docs, judge)
    assert found.columns == ["doc_id", "row", "spans"] and found.count() == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in found.collect():
        base = [(s.kind, s.start, s.end) for s in r.spans if s.base]
        assert base == list(plain_spans(texts[r.doc_id]))
    out = redacted(docs, judge)
    assert out.columns == docs.columns
    got = {r.doc_id: r for r in out.collect()}
    assert got[3].text.startswith("é call <phone> or <ip> now") and got[3].spans == "s"
    assert got[None].text is None and got[900].text == "" and got[901].text == texts[901]


@pytest.mark.parametrize("copies, most", [(1, 20_000), (400, 3000)])
def test_unusual_forms(spark, copies, most):
    rng = random.Random(8)
    n = rng.randint
    words = ["the", "river", "was", "quiet", "and", "people", "walked", "home", "before", "rain"]

    def around(span):
        return " ".join([*rng.choices(words, k=8), span, *rng.choices(words, k=8)])

    def card():
        digits = f"4{n(0, 10 ** 14 - 1):014}"
        return next(digits + str(i) for i in range(10) if luhn(digits + str(i)))

    rows = [around(rng.choice([
        f"+1 ({n(200, 999)}) {n(200, 999)}-{n(1000, 9999)}", f"anna.{n(1, 99)}@mail{n(1, 9)}.example.com",
        ".".join(str(n(0, 255)) for _ in range(4)), card()])) for _ in range(3000)]
    rows += rows[:40] * (copies - 1)
    personal = [("phone", "415-555-0132"), ("phone", "(415) 555 0132"), ("email", "anna [at] example [dot] org"),
                ("email", "anna.b(at)mail.example.org"), ("ip", "81. 92. 162. 58"), ("ip", "81 . 92 . 162 . 58"),
                ("card", "4111.1111.1111.1111")]
    other = ["2021-03-14", "14.03.2021", "1998-2004", "12.04.15", "12 500", "4111.1111.1111.1112", "381. 92. 462. 58"]
    docs = spark.createDataFrame([(None, t) for t in rows] + [
        (i, around(t)) for i, t in enumerate([t for _, t in personal] + other)], "doc_id int, text string")
    out = redacted(docs, trained_judge(docs, most)).where("doc_id is not null").orderBy("doc_id").collect()
    for (kind, span), row in zip(personal, out):
        assert f" <{kind}> " in row.text, (span, row.text)
    for span, row in zip(other, out[len(personal):]):
        assert f" {span} " in row.text, (span, row.text)


def test_every_example_counts(spark, monkeypatch):
    rng = random.Random(9)
    rows = [("".join(rng.choices("ab 123 ", k=30)) + f" +1 ({rng.randint(200, 999)}) 555-{i % 10_000:04} "
             + "".join(rng.choices("ab 123 ", k=30)),) for i in range(25_000)]
    docs = spark.createDataFrame(rows, "text string").repartition(8)
    seen = []

    class Recorder(personal_data.BoostedTrees):
        def __init__(self, rows):
            seen.append(rows.count())
            super().__init__(rows, rounds=2)

    monkeypatch.setattr(personal_data, "BoostedTrees", Recorder)
    trained_judge(docs)
    distinct = len({(*x, y) for text, in rows for x, y in personal_data.examples(text)})
    assert distinct > 25_000 and 0.7 * distinct < seen[0] < 0.8 * distinct


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    judge = trained_judge(docs)
    assert with_personal_data(docs, judge).collect() == [] and redacted(docs, judge).collect() == []
