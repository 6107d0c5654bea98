"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens, so a token is known by the byte at
which it ends. Two dictionaries map such ends to places in the two lists of ids; the
ends found in both cut the lists into groups that cover the same bytes. Within a group,
tokens whose bytes overlap are linked. How often each pair of ids is linked in the whole
corpus tells how well a link represents its tokens, as needed to carry embeddings or
token probabilities from one vocabulary to another.
"""

from __future__ import annotations

import functools
import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.byte_pairs import PATTERN

#: Bytes whose ends are held in dictionaries at once; more only while no end is common.
SPAN = 1 << 18
#: A worker remembers so many words of up to ``SHORT`` characters.
REMEMBERED, SHORT = 1 << 19, 40
#: Bytes of text aligned together, but for a longer text.
TOGETHER = 2_000_000
#: Pairs linked most often are sent to every task; all others are joined by shuffle.
FREQUENT_PAIRS = 100_000


SPACES = re.compile(r"\s ").search
WORDS = re.compile(r"(?s).+?(?<=\S)(?= .)|.+").findall


class Tokens:
    """A tokenizer as ids of a text, and the bytes that each id stands for."""

    def __init__(self, encode: Callable[[str], list[int]], pieces: list[bytes]):
        self.encode, self.pieces = encode, pieces
        self.sizes = np.array([len(p) for p in pieces])

    @classmethod
    def byte_level(cls, path: str) -> Tokens:
        """From a byte-level BPE vocabulary in JSON, where ids are in order of merging."""
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Bytes that don't print stand in the file as the characters from 256 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        letters = {chr(b): b for b in shown}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        special = {token for token in model["vocab"] if not set(token) <= letters.keys()}
        merged = {a + b for a, b in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])}
        ids = {bytes(map(letters.__getitem__, t)): i for t, i in model["vocab"].items()
               if t not in special and (len(t) == 1 or t in merged)}
        pieces = [b""] * (max(model["vocab"].values()) + 1)
        for piece, i in ids.items():
            pieces[i] = piece
        return cls(tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={}).encode_ordinary, pieces)

    @classmethod
    def pieces_of(cls, path: str) -> Tokens:
        """From a SentencePiece model with byte fallback, which puts a space before a text."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                  else model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))]
        return cls(lambda text: model.encode(text, num_threads=1), pieces)


@functools.cache
def tokenizers(byte_level_path: str, piece_path: str) -> tuple[Tokens, Tokens]:
    """Both tokenizers, loaded once for each worker process."""
    return Tokens.byte_level(byte_level_path), Tokens.pieces_of(piece_path)


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[list[int], list[int]]:
    """How many tokens of each list lie before every byte at which both have a token's end, from 0 on."""
    found_a, found_b = [0], [0]
    done, span = 0, SPAN
    while found_a[-1] < len(ends_a):
        a, b = found_a[-1], found_b[-1]
        to_a, to_b = (int(np.searchsorted(ends, done + span, "right")) for ends in (ends_a, ends_b))
        places_a = dict(zip(ends_a[a:to_a].tolist(), range(a + 1, to_a + 1)))
        places_b = dict(zip(ends_b[b:to_b].tolist(), range(b + 1, to_b + 1)))
        common = sorted(places_a.keys() & places_b.keys())
        if not common:
            span *= 2
            continue
        found_a += map(places_a.__getitem__, common)
        found_b += map(places_b.__getitem__, common)
        done, span = common[-1], SPAN
    return found_a, found_b


#: How both tokenizers cut a word: its numbers of tokens, its groups as text, and each pair of
#: linked ids as the first times 2^32 plus the second. Plain tuples cost the garbage collector nothing.
Word = tuple[int, int, str, tuple[int, ...]]


class Pairs(dict):
    """Links with the written form of a group that has no other link. Each link is one object
    wherever it occurs, which keeps counting fast."""

    def __missing__(self, pair: int) -> tuple[int, str]:
        found = pair, f"{pair >> 32}|{pair & 0xFFFFFFFF}"
        if len(self) < REMEMBERED:
            self[pair] = found
        return found


class Aligner:
    """Groups and links of texts.

    Neither tokenizer joins a space to what stands before it, so texts are aligned word by
    word. Words recur: those met first are remembered, and new ones are aligned many at a time.
    With pieces that do join a space to other signs, a text counts as one word.
    """

    def __init__(self, a: Tokens, b: Tokens):
        self.a, self.b = a, b
        self.joined = any(re.search(rb"[^ ] ", piece) for piece in b.pieces)
        self.known: dict[str, Word | None] = {}
        self.pairs = Pairs()

    def words(self, text: str) -> list[str]:
        """The words of a text, each without the space before it, cut where a space follows another
        sign. A single space at the end stays with the last word, as no tokenizer reads it alone."""
        if self.joined:
            return [text]
        if text[-1] != " " and not SPACES(f" {text}"):
            return text.split(" ")
        return [word[1:] for word in WORDS(f" {text}")]

    def links(self, a: list[int], b: list[int]) -> list[int]:
        """The pairs of a group's tokens whose bytes overlap."""
        found, i, j = [], 0, 0
        end_a, end_b = len(self.a.pieces[a[0]]), len(self.b.pieces[b[0]])
        while True:
            found.append(a[i] << 32 | b[j])
            on_a, on_b = end_a <= end_b, end_b <= end_a
            i, j = i + on_a, j + on_b
            if i == len(a):
                return found
            end_a += len(self.a.pieces[a[i]]) if on_a else 0
            end_b += len(self.b.pieces[b[j]]) if on_b else 0

    def learn(self, words: list[str]) -> None:
        """Aligns words; one that a tokenizer doesn't give back unchanged is known as none. The
        second tokenizer adds the space before the first word itself."""
        if not words:
            return
        text = " ".join(words)
        whole, a, b = f" {text}".encode(), self.a.encode(f" {text}"), self.b.encode(text)
        if any(b"".join(map(t.pieces.__getitem__, ids)) != whole for t, ids in ((self.a, a), (self.b, b))):
            if len(words) == 1:
                self.known[text] = None
            else:
                self.learn(words[:len(words) // 2])
                self.learn(words[len(words) // 2:])
            return
        ends = self.a.sizes[a].cumsum()
        edges_a, edges_b = common_ends(ends, self.b.sizes[b].cumsum())
        first_a, first_b = np.array(edges_a), np.array(edges_b)
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        last = np.searchsorted(ends[first_a[1:] - 1], word_ends, "right")
        # A group of one token each is its only link; wider ones are expanded.
        links = (np.array(a)[first_a[:-1]] << 32 | np.array(b)[first_b[:-1]]).tolist()
        links, groups = map(list, zip(*map(self.pairs.__getitem__, links)))
        wide = np.flatnonzero((np.diff(first_a) > 1) | (np.diff(first_b) > 1))
        further: dict[int, list[int]] = defaultdict(list)
        for group, word in zip(wide.tolist(), np.searchsorted(last, wide, "right").tolist()):
            part_a = a[edges_a[group]:edges_a[group + 1]]
            part_b = b[edges_b[group]:edges_b[group + 1]]
            groups[group] = f"{','.join(map(str, part_a))}|{','.join(map(str, part_b))}"
            further[word] += [self.pairs[pair][0] for pair in self.links(part_a, part_b)[1:]]
        done = 0
        for i, (word, to) in enumerate(zip(words, last.tolist())):
            self.known[word] = (edges_a[to] - edges_a[done], edges_b[to] - edges_b[done],
                                ";".join(groups[done:to]), (*links[done:to], *further.get(i, ())))
            done = to

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, str, list[int], list[int]]]:
        """Per text the numbers of tokens, groups and links, the groups as text, and the distinct
        links with their numbers."""
        cut = [self.words(text) if text else [] for text in texts]
        new = list(set().union(*cut) - self.known.keys())
        self.learn([word for word in new if not word[-1].isspace()])
        for word in new:  # white space at an end would join the next word's
            if word[-1].isspace():
                self.learn([word])
        for words in cut:
            told = list(map(self.known.__getitem__, words))
            if not told or None in told:
                yield 0, 0, 0, 0, "", [], []
                continue
            n_a, n_b, groups, links = zip(*told)
            written = ";".join(groups)
            times = Counter(chain.from_iterable(links))
            yield (sum(n_a), sum(n_b), written.count(";") + 1, times.total(), written,
                   list(times), list(times.values()))
        full = len(self.known) > REMEMBERED
        for word in new:  # common words come early, so those known longest stay
            if full or len(word) > SHORT:
                del self.known[word]


ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "pairs array<bigint>, times array<bigint>")


def aligned(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Groups of tokens that cover the same bytes, for every row's text.

    The first tokenizer reads the text after a space, the second puts one there itself.
    Strings that look like special tokens are ordinary text. Returns per row ``doc_id``;
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``groups``, such as ``a1,a2|b1;a3|b2,b3`` in ids;
    ``pairs``, each distinct pair of linked ids as the first times 2^32 plus the second; and
    ``times``, how often each occurs. Texts that are null or empty, or that a tokenizer
    doesn't give back unchanged, have no tokens: zeros, an empty text and empty lists.
    Repeated rows stay, and other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*tokenizers(byte_level_path, piece_path))
        kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            edges = np.unique(size.astype(np.int64).cumsum() // TOGETHER, return_index=True)[1].tolist()
            for i, to in zip(edges, [*edges[1:], len(batch)]):
                part = batch.slice(i, to - i)
                rows = aligner.align(part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def link_counts(found: DataFrame, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """How common each row's links are in the whole table.

    ``found`` has a unique ``row``, and ``pairs`` and ``times`` as ``aligned`` gives them; store it
    first, as it is read several times. A pair's count is how many links join its two ids in
    all rows. Returns per ``row`` with links ``n_best``, those whose pair no other pair with the
    same second id exceeds, and ``count_sum``, the counts of all its links added up.

    The ``frequent`` commonest pairs, which most links belong to, are looked up where the rows
    lie. The links of all others move to the counts of their pairs.
    """
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("n"))
    second = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    counts = links.groupBy("pair").agg(F.sum("n").alias("count"))
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(second))
    near = F.broadcast(counts.orderBy(F.desc("count"), "pair").limit(frequent))
    here = links.join(near, "pair")
    moved = links.join(near.select("pair"), "pair", "left_anti").join(counts, "pair")
    return here.unionByName(moved).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
