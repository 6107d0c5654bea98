"""Near-duplicate groups against a brute-force comparison of all fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from strata.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or (
        [b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, limit=3):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    order = sorted(root)
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            if (a ^ b).bit_count() <= limit:
                root[find(a)] = find(b)
    return {p: find(p) for p in order}


TEXTS = [None, "", "  \n\t", "one", "One", "two words", "TWO words", "a b c", "a b c d",
         "  odd space a b", "É é É é É", "x " * 50, "word " * 30_000]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_counts_each_bit(text):
    assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = list(TEXTS[:-1])
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(60, 200))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i * 7 % 1009, t, "x", i) for i, t in enumerate(texts)] + [(None, "a b c", "x", 0)]
    rows.append(rows[5])
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string, root int")
    got = simhash.near_duplicate_groups(docs).collect()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    groups = plain_groups(set(prints.values()))
    smallest = {}
    for doc_id, p in prints.items():
        if doc_id is not None:
            smallest[groups[p]] = min(smallest.get(groups[p], doc_id), doc_id)
    assert sorted(map(repr, got)) == sorted(
        f"Row(doc_id={r[0]}, fingerprint='{prints[r[0]]:016x}', "
        f"component_id={smallest[groups[prints[r[0]]]]})" for r in rows)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(smallest.values())
    assert ids.count(None) == 1


def test_sliced_buckets_lose_no_link(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    codes = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
             for _ in range(400)} | {rng.getrandbits(64) for _ in range(200)}
    signed = np.array(sorted(codes), np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(c,) for c in signed], "fingerprint bigint")
    links = simhash.fingerprint_links(df, bucket_rows=50).collect()
    root = {c: c for c in codes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        assert a != b
        root[find(a % 2**64)] = find(b % 2**64)
    want = plain_groups(codes)
    pairs = {(find(c), want[c]) for c in codes}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicate_groups(docs).collect() == []
    assert simhash.drop_near_duplicates(docs).collect() == []
