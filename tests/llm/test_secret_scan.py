"""Fixed patterns against plain regular expressions, and random tokens in prose.

All keys and passwords here are made up for the tests.
"""

import random
import re
import string

from strata.llm.secret_scan import KINDS, evidence_limit, fixed_spans, looks_random, redacted, with_secrets

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_spans(text):
    found = [("assign", *m.span()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def test_fixed_patterns():
    rng = random.Random(8)
    parts = ["Token", "SECRET", "api_key", "passwd", "=", ": ", '"', "'", "abc", "AKIA", "0f" * 12, "ABCD" * 4,
             "é", "K", "ſecret", "x.y/z", " ", "deadbeef", "\n", "apikey=", "hunter2x"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert fixed_spans(text) == plain_spans(text), text


def test_random_keys_of_every_encoding(spark):
    rng = random.Random(10)
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    encodings = [digits + "abcdef", digits + "ABCDEF", upper + "234567", lower + digits, upper + digits,
                 lower + upper + digits, lower + upper + digits + "+/"]
    for letters in encodings:
        for size in (20, 24, 32, 40, 64):
            keys = ["".join(rng.choices(letters, k=size)) for _ in range(200)]
            assert sum(map(looks_random, keys)) >= 190, (letters, size)
    keys = ["".join(rng.choices(letters, k=40))
            for letters in (digits + "ABCDEF", lower + digits, upper + digits) for _ in range(30)]
    docs = spark.createDataFrame([(i, f"it was {k} then") for i, k in enumerate(keys)], "doc_id int, text string")
    got = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in with_secrets(docs, evidence_limit(docs)).collect()}
    for i in range(0, len(keys), 30):
        assert sum(got[j] == [(7, 47)] for j in range(i, i + 30)) >= 24, keys[i]


def test_random_tokens(spark):
    rng = random.Random(9)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(50)]
    rows = [(i, f"é is {k} of donaudampfschifffahrtsgesellschaft and snake_case_name_of_a_function", 1)
            for i, k in enumerate(keys)]
    rows += [(None, None, 1), (98, "", 1), (99, "token = abcdef123 " * 20_000, 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans int")
    limit = evidence_limit(docs)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in with_secrets(docs, limit).collect()}
    found = sum(("random", 5, 45, False) in got[i] for i in range(50))
    assert found >= 42 and all(len(got[i]) <= 1 for i in range(50))
    assert got[None] == got[98] == [] and len(got[99]) == 20_000


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert with_secrets(docs, evidence_limit(docs)).collect() == []


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "login: password=hunter2x now", 3), (2, None, 4), (3, "", 5), (4, "plain", 6)],
                                 "doc_id int, text string, spans int")
    assert [tuple(r) for r in redacted(docs, 5.0).orderBy("doc_id").collect()] == [
        (1, "login: <secret> now", 3), (2, None, 4), (3, "", 5), (4, "plain", 6)]
