"""Exact token counts of texts and of all their prefixes under a byte-level BPE vocabulary.

The last token of a BPE encoding can be found prefix by prefix: it is the one
token that ends there and stays next to the last token of the prefix before it.
One more entry for each prefix gives its token count, so questions about
truncation and budgets need no further encoding. Pieces between spaces repeat
all the time and are counted once for each Python worker.
"""

from __future__ import annotations

import functools
import json
import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from polder.session import ship_package

#: Splits a text into the pieces that are encoded one by one; L and N stand for the letters and numbers.
PIECES = r"""(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"""
COUNT_TYPE = "struct<n_tokens:bigint,cut:bigint>"
CACHED_PIECES = 500_000


@functools.cache
def piece_pattern() -> str:
    """``PIECES`` with letters and numbers as the tokenizer library tells them apart.

    Its Unicode tables differ from those of ``regex`` in characters assigned
    lately, so both are asked about every character and the difference is
    written out.
    """
    import regex
    from tokenizers import Regex, pre_tokenizers

    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)

    def written(characters: set[str]) -> str:
        codes = sorted(map(ord, characters))
        starts = [c for c in codes if chr(c - 1) not in characters]
        ends = [c for c in codes if chr(c + 1) not in characters]
        return "".join(rf"\U{a:08X}-\U{b:08X}" for a, b in zip(starts, ends, strict=True))

    pattern = PIECES
    for kind in "LN":
        own = set(regex.findall(rf"\p{{{kind}}}", every))
        others = pre_tokenizers.Split(Regex(rf"\p{{{kind}}}+"), "removed").pre_tokenize_str(every)
        theirs = set(every).difference(*(part for part, _ in others))
        found = rf"[\p{{{kind}}}{written(theirs - own)}]"
        pattern = pattern.replace(f"{{{kind}}}", f"[{found}--[{written(own - theirs)}]]" if own - theirs else found)
    return pattern


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Known(dict):
    """Token counts of short texts; the first ones met are kept."""

    def __init__(self, count: Callable[[str], int]) -> None:
        super().__init__()
        self.count = count

    def __missing__(self, part: str) -> int:
        known = self.count(part)
        if len(self) < CACHED_PIECES and len(part) <= 64:
            self[part] = known
        return known


class PrefixCounter:
    """Token counts of every prefix of a text.

    ``tokenizer`` is the content of a tokenizer's JSON file with a byte-level
    BPE model, ``pieces`` the pattern that splits texts, by default
    ``piece_pattern()``.
    """

    def __init__(self, tokenizer: str, pieces: str | None = None) -> None:
        import ahocorasick
        import regex

        spec = json.loads(tokenizer)
        read = _byte_of_character()

        def decode(token: str) -> str:
            return "".join(chr(read[c]) for c in token)

        self.rank: dict[tuple[str, str], int] = {}
        self.halves: dict[str, tuple[int, str, str]] = {}
        for i, merge in enumerate(spec["model"]["merges"]):
            left, right = map(decode, merge if isinstance(merge, list) else merge.split(" "))
            self.rank[left, right] = i
            if left + right in self.halves:
                raise ValueError(f"two merges make the same token: {left + right!r}")
            self.halves[left + right] = (i, left, right)
        self.ending = ahocorasick.Automaton()  # finds the tokens that end at each byte
        for token in spec["model"]["vocab"]:
            word = decode(token)
            self.ending.add_word(word, word)
        self.ending.make_automaton()
        special = sorted((t["content"] for t in spec.get("added_tokens", [])), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.pieces, self.blank = regex.compile(pieces or piece_pattern()), regex.compile(r"\s+")
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.whole = _Known(lambda piece: self.piece(piece)[-1])
        self.spaced = _Known(lambda part: self._plain(" " + part))

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Tokens that stand at one end of ``token`` while it is built, each with the merge that ends it."""
        edge, until = [(token, math.inf)], math.inf
        while token in self.halves:
            until, token = self.halves[token][0], self.halves[token][side]
            edge.append((token, until))
        return edge

    def stays(self, left: str, right: str) -> bool:
        """Whether two tokens remain as they are when their texts meet.

        They don't if, at some time, the tokens on both sides of the border can
        merge before either is taken up by its own side. Of equal merges the
        leftmost comes first.
        """
        known = self.neighbours.get((left, right))
        if known is None:
            known = not any(
                (a, b) in self.rank and self.rank[a, b] < a_ends and self.rank[a, b] <= b_ends
                for a, a_ends in self._edge(left, 2)
                for b, b_ends in self._edge(right, 1)
            )
            if len(self.neighbours) < CACHED_PIECES:
                self.neighbours[left, right] = known
        return known

    def piece(self, piece: str) -> list[int]:
        """Token count of each prefix of one piece, by its number of bytes from 0 on."""
        counts, last, neighbours, done = [0], [""], self.neighbours.get, 0
        for end, token in self.ending.iter(piece.encode().decode("latin-1")):
            if end < done:
                continue  # the last token of this prefix is known
            start = end + 1 - len(token)
            if start:
                left = last[start]
                stays = neighbours((left, token))
                if not (self.stays(left, token) if stays is None else stays):
                    continue
            counts.append(counts[start] + 1)
            last.append(token)
            done = end + 1
        return counts

    def _plain(self, text: str) -> int:
        return sum(map(self.whole.__getitem__, self.pieces.findall(text)))

    def _segment(self, text: str) -> int:
        """Tokens of a text without special tokens. A piece never reaches over a space after a visible character."""
        parts = text.split(" ") if not _WIDE.search(text) else _SPACE.split(text)
        return self._plain(parts[0]) + sum(map(self.spaced.__getitem__, parts[1:]))

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token written in it counts as one."""
        if self.special is None or not (found := self.special.findall(text)):
            return self._segment(text)
        return len(found) + sum(map(self._segment, self.special.split(text)))

    def prefixes(self, text: str) -> list[int]:
        """Token count of every prefix of a text, by its number of characters from 0 on."""
        counts = [0]
        at = 0
        for match in self.special.finditer(text) if self.special else ():
            self._extend(counts, text[at : match.start()])
            base, behind = counts[-1], text[at : match.start()]
            pieces = self.pieces.findall(behind)
            tail = pieces[-1] if pieces else ""
            before = base - (self._plain(tail) if tail else 0)
            counts += [before + self._plain(tail + match[0][:n]) for n in range(1, len(match[0]))] + [base + 1]
            at = match.end()
        self._extend(counts, text[at:])
        return counts

    def _extend(self, counts: list[int], text: str) -> None:
        """Append the counts of a stretch without special tokens."""
        blank = None  # count before the white space that a prefix ends in, and that white space
        for piece in self.pieces.findall(text):
            before = counts[-1] if blank is None else blank[2]
            inner = self.piece(piece)
            done = 0
            blank_piece = self.blank.fullmatch(piece) is not None
            for n, c in enumerate(piece, 1):
                done += len(c.encode())
                if blank_piece:
                    start, run = (blank[0], blank[1] + c) if blank else (before, c)
                    whole = before + inner[done] if n == len(piece) else None
                    blank = (start, run, whole)
                    counts.append(start + self.piece(run)[-1])
                    continue
                partial = piece[0] == "'" and 1 < n < len(piece) and piece[1].isalpha()
                counts.append(before + (self._plain(piece[:n]) if partial else inner[done]))
            if not blank_piece:
                blank = None


_WIDE = re.compile(r"\s ")
_SPACE = re.compile(r"(?<!\s) ")


def cut_at(counts: list[int], limit: int) -> int:
    """Characters of the longest prefix with at most ``limit`` tokens."""
    return max(n for n, c in enumerate(counts) if c <= limit)


@functools.cache
def _counter(name: str, sent: Broadcast) -> PrefixCounter:
    """The counter of a Python worker, kept from one task to the next."""
    return PrefixCounter(*sent.value)


def _read_file(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0] if "://" in path else open(path, encoding="utf-8").read()


def token_count(spark: SparkSession, text: Column | str, tokenizer: str, limit: int | None = None) -> Column:
    """A struct column with the tokens of each whole text (``n_tokens``).

    ``tokenizer`` is the path of a tokenizer's JSON file. With a ``limit``,
    ``cut`` is the number of characters of the longest prefix with at most that
    many tokens, read from the same counts; otherwise it is null. A missing text
    is empty and has no tokens.
    """
    ship_package(spark)
    name, sent = tokenizer, spark.sparkContext.broadcast((_read_file(spark, tokenizer), piece_pattern()))

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(name, sent)
        for batch in texts:
            rows = []
            for t in batch:
                value = t.as_py() or ""
                n = counter.count(value)
                cut = None if limit is None else len(value) if n <= limit else cut_at(counter.prefixes(value), limit)
                rows.append({"n_tokens": n, "cut": cut})
            yield pa.array(rows, pa.struct([("n_tokens", pa.int64()), ("cut", pa.int64())]))

    return F.arrow_udf(count, COUNT_TYPE)(text)


def prefix_counts(spark: SparkSession, text: Column | str, tokenizer: str) -> Column:
    """An array column with the token count of every prefix of each text, from the empty prefix on."""
    ship_package(spark)
    name, sent = tokenizer, spark.sparkContext.broadcast((_read_file(spark, tokenizer), piece_pattern()))

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(name, sent)
        for batch in texts:
            yield pa.array([counter.prefixes(t.as_py() or "") for t in batch], pa.list_(pa.int32()))

    return F.arrow_udf(count, "array<int>")(text)
