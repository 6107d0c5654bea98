"""Byte-pair encoding and decoding with DuckDB queries inside each task.

A text is split into pieces by a pattern, and pieces recur, so a task encodes
each distinct piece once. A recursive query holds one row per piece and token
position: neighbours are joined with the merge table, and every piece contracts
its leftmost pair of lowest rank until no pair of it merges. In long pieces equal
pairs merge together wherever this gives the same ids. Decoding looks ids up in
the vocabulary, a single row, and puts the bytes together in order of position.
"""

from __future__ import annotations

import base64
import functools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REMEMBERED = 1_000_000
#: Bytes from which a piece is long, and steps after which its earlier states are dropped.
LONG, STEPS = 500, 50
#: Splits a text into contractions, words, numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CONTRACT_PAIRS = """
WITH RECURSIVE state(step, piece, place, token) AS (
    SELECT 0, piece, place, token FROM letters
    UNION ALL
    SELECT s.step + 1, s.piece, s.place - (s.place > b.place)::INTEGER, if(s.place = b.place, b.merged, s.token)
    FROM state s JOIN (
        SELECT l.piece, min(m.merged * 4294967296 + l.place) AS pair,
               pair // 4294967296 AS merged, pair % 4294967296 AS place
        FROM state l JOIN state r ON r.piece = l.piece AND r.place = l.place + 1
        JOIN merges m ON m.first = l.token AND m.second = r.token
        GROUP BY l.piece) b ON b.piece = s.piece
    WHERE s.place <> b.place + 1
)
SELECT piece, list(token ORDER BY place) AS ids
FROM state JOIN (SELECT piece, max(step) AS step FROM state GROUP BY piece) USING (piece, step)
GROUP BY piece
"""

CONTRACT_EQUAL_PAIRS = f"""
WITH RECURSIVE state(step, place, token) AS (
    SELECT 0, place, token FROM letters
    UNION ALL
    (WITH pairs AS (
        SELECT s.*, m.merged, m.alone, min(m.merged) OVER () AS lowest
        FROM (SELECT *, lead(token) OVER (ORDER BY place) AS next FROM state WHERE step < {STEPS}) s
        LEFT JOIN careful_merges m ON m.first = s.token AND m.second = s.next),
    hits AS (
        SELECT *, merged IS NOT DISTINCT FROM lowest AS hit, row_number() OVER (ORDER BY place) AS n,
               row_number() OVER (PARTITION BY merged IS NOT DISTINCT FROM lowest ORDER BY place) AS k,
               bool_or(alone AND merged = lowest) OVER () AS one
        FROM pairs WHERE lowest IS NOT NULL),
    chosen AS (
        SELECT *, hit AND if(one, k = 1, row_number() OVER (PARTITION BY hit, n - k ORDER BY place) % 2 = 1) AS joins
        FROM hits)
    SELECT step + 1, place, if(joins, merged, token)
    FROM (SELECT *, lag(joins, 1, false) OVER (ORDER BY place) AS gone FROM chosen) WHERE NOT gone)
)
SELECT step, place, token FROM state WHERE step = (SELECT max(step) FROM state) ORDER BY place
"""

JOIN_BYTES = """
SELECT text, unhex(string_agg(words[token + 1], '' ORDER BY place)) AS bytes
FROM (SELECT text, unnest(ids) AS token, generate_subscripts(ids, 1) AS place FROM encoded), vocabulary
GROUP BY text
"""


class BytePairs:
    """Encoder and decoder for a file of base64 tokens and their ranks."""

    def __init__(self, ranks_path: str, pattern: str = PATTERN):
        with open(ranks_path, "rb") as lines:
            self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.letters = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)])
        self.careful = False
        merges = [(self.ranks[t[:i]], self.ranks[t[i:]], r) for t, r in self.ranks.items()
                  for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self._table("merges", dict(zip(("first", "second", "merged"), np.array(merges, np.int64).T)))
        by_id = {r: t.hex() for t, r in self.ranks.items()}
        self._table("vocabulary", {"words": [[by_id.get(i) for i in range(max(by_id) + 1)]]})

    def _table(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _merges_alone(self) -> list[tuple[int, int]]:
        """Pairs that must merge one by one, as the result may pair with its neighbour at a lower rank.

        Such a neighbour can't stand there if it would have merged with the nearer token before.
        """
        ranks, after, before, found = self.ranks, defaultdict(list), defaultdict(list), []
        for token, rank in ranks.items():
            for left, right in ((token[:i], token[i:]) for i in range(1, len(token))):
                if left in ranks and right in ranks:
                    if ranks[left] > rank:
                        after[left].append(right)
                    if ranks[right] > rank:
                        before[right].append(left)
        for token in after.keys() | before.keys():
            rank = ranks[token]
            for left, right in ((token[:i], token[i:]) for i in range(1, len(token))):
                if left in ranks and right in ranks and (
                        any(ranks.get(right + t, rank) >= rank for t in after.get(token, ()))
                        or any(ranks.get(t + left, rank) >= rank for t in before.get(token, ()))):
                    found.append((ranks[left], ranks[right]))
        return found

    def _long(self, piece: bytes) -> bytes:
        """The ids of one long piece, in rounds of a fixed number of steps."""
        if not self.careful:
            alone = np.array(self._merges_alone(), np.int64).reshape(-1, 2)
            self._table("pairs_alone", {"first": alone[:, 0], "second": alone[:, 1]})
            self.db.execute("""CREATE TABLE careful_merges AS SELECT m.*, a.first IS NOT NULL AS alone
                               FROM merges m LEFT JOIN pairs_alone a USING (first, second)""")
            self.careful = True
        place, token, step = np.arange(len(piece)), self.letters[np.frombuffer(piece, np.uint8)], STEPS
        while step == STEPS:
            self._table("letters", {"place": place, "token": token})
            state = self.db.execute(CONTRACT_EQUAL_PAIRS).fetchnumpy()
            place, token, step = state["place"], state["token"], state["step"][0]
        return token.astype("<u4").tobytes()

    def _learn(self, pieces: list[str]) -> None:
        coded = [p.encode() for p in pieces]
        whole = [self.ranks.get(c) for c in coded]
        self.known.update((p, np.array([r], "<u4").tobytes()) for p, r in zip(pieces, whole) if r is not None)
        left = [i for i, r in enumerate(whole) if r is None and len(coded[i]) < LONG]
        self.known.update((p, self._long(c)) for p, c, r in zip(pieces, coded, whole) if r is None and len(c) >= LONG)
        for i in range(0, len(left), 20_000):
            part = left[i:i + 20_000]
            size = np.array([len(coded[p]) for p in part])
            data = np.frombuffer(b"".join(coded[p] for p in part), np.uint8)
            self._table("letters", {
                "piece": np.repeat(part, size), "token": self.letters[data],
                "place": np.arange(len(data)) - np.repeat(np.cumsum(size) - size, size)})
            for piece, ids in self.db.execute(CONTRACT_PAIRS).fetchall():
                self.known[pieces[piece]] = np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text, as unsigned 32-bit numbers."""
        found = []
        for i in range(0, len(texts), 500):
            pieces = [self.split(t) for t in texts[i:i + 500]]
            new = set().union(*pieces)
            new = [p for p in new if p not in self.known]
            self._learn(new)
            found += [np.frombuffer(b"".join(map(self.known.__getitem__, p)), "<u4") for p in pieces]
            if len(self.known) > REMEMBERED:  # common pieces come early, so those known longest stay
                for piece in new:
                    del self.known[piece]
        return found

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes each array of ids stands for."""
        found = [b""] * len(ids)
        for i in range(0, len(ids), 200):
            part = ids[i:i + 200]
            edges = np.cumsum([0, *map(len, part)])
            self.db.register("encoded", pa.table({
                "text": np.arange(i, i + len(part)),
                "ids": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(part)))}))
            for text, data in self.db.execute(JOIN_BYTES).fetchall():
                found[text] = data
        return found


@functools.cache
def byte_pairs(ranks_path: str) -> BytePairs:
    """One encoder for each worker process, which keeps its pieces between tasks."""
    return BytePairs(ranks_path)


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (array) and ``decoded`` (binary) of every row's text.

    A null or empty text has no ids and decodes to nothing. Strings that look like
    special tokens are ordinary text.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(ranks_path)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                ids = pairs.encode(part.column("text").to_pylist())
                edges = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(
                        pa.array(edges, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32))),
                     pa.array(pairs.decode(ids), pa.binary())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id bigint, ids array<int>, decoded binary")
