"""Words of UTF-8 texts, and where they stand in the original."""

from __future__ import annotations

import re

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _word_bytes() -> bytes:
    """Translation of UTF-8 bytes: A-Z to lower case, everything between words to a space."""
    table = bytearray(b" " * 128) + bytearray(range(128, 256))
    for c in b"0123456789abcdefghijklmnopqrstuvwxyz":
        table[c] = c
    for c in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
        table[c] = c + 32
    return bytes(table)


_TABLE = _word_bytes()


def normalised_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of letters, digits and non-ASCII characters."""
    return text.translate(_TABLE).split() if text else []


def character_spans(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Character offsets in the original text of runs of words."""
    at = [m.span() for m in WORD.finditer(text.decode("utf-8", "replace"))] if runs else []
    return [(at[first][0], at[last][1]) for first, last in runs]
