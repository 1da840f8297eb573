"""Vocabulary files of byte-level tokenizers, and the split of texts into pre-tokens."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex

#: Split pattern that the rank files were made for; every character belongs to one match.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts are worked on in groups of about this many characters.
GROUP_CHARS = 1 << 18
#: A task forgets what it knows of pre-tokens beyond this number, which bounds its memory.
KNOWN_PRETOKENS = 400_000


@lru_cache(maxsize=4)
def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Rank of each token in a file of lines with a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines.splitlines() if x.strip())}


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def pretoken_groups(texts: pa.Array) -> Iterator[tuple[int, list[list[str]]]]:
    """The pre-tokens of each text, in groups of whole texts with the first one's row; null is empty."""
    split = regex.compile(PATTERN).findall
    start, chars, group = 0, 0, []
    for row, text in enumerate(texts):
        text = text.as_py() or ""
        group.append(split(text))
        chars += len(text)
        if chars >= GROUP_CHARS:
            yield start, group
            start, chars, group = row + 1, 0, []
    if group:
        yield start, group


def learn(known: dict, groups: list[list[str]], work) -> None:
    """Add to known what work(sorted new pre-tokens as bytes) gives for each pre-token of a group."""
    new = set().union(*groups).difference(known)
    if len(known) + len(new) > KNOWN_PRETOKENS:
        known.clear()
        new = set().union(*groups)
    if new:
        ordered = sorted((x.encode(), x) for x in new)
        known.update(zip((x for _, x in ordered), work([x for x, _ in ordered])))
