"""Secrets in texts: known formats, and random strings exposed by a tokenizer.

A tokenizer's vocabulary holds what is frequent in written text, so words and
ordinary identifiers take few tokens, while random strings fall apart into tokens
of hardly two characters.  Long unbroken strings with few characters per token
are therefore reported too, unless they are digests, UUIDs or plain numbers.

Rare words and names of one case take short tokens as well, but common ones, which
have low ranks.  Strings that look like words or names are reported if the ranks of
their tokens take as many bits as letters drawn at random.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import log2

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.text_batches import text_blocks, texts_of

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Digests have the length of MD5, SHA-1, SHA-224, SHA-256, SHA-384 or SHA-512.
NOT_SECRET = re.compile(
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
    r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+)",
    re.ASCII,
)
MAX_CHARS_PER_TOKEN = 2.2
#: Letters of one case, or capitals only where a word may start and digits only at the end.
WORD_LIKE = re.compile(r"[a-z+/_=-]+|[A-Z+/_=-]+|(?:[-/_]*+[A-Z]?[a-z]++)++[0-9]*+", re.ASCII)
MIN_BITS_PER_CHAR = log2(26)
#: Alphabets and repeated letters have no more different steps from one letter to the next.
REGULAR_STEPS = 4

Span = tuple[int, int, str]


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, or in the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def token_counter(ranks: bytes) -> Callable[..., float]:
    """A function that counts a text's tokens, or the bits of their ranks.

    The vocabulary is only built when it is first called.
    """
    built: list[tiktoken.Encoding] = []

    def count(text: str, in_bits: bool = False) -> float:
        if not built:
            table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
            built.append(tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}))
        tokens = built[0].encode_ordinary(text)
        return sum(log2(rank + 2) for rank in tokens) if in_bits else len(tokens)

    return count


def is_random(string: str, count_tokens: Callable[..., float]) -> bool:
    """Whether a long unbroken string falls apart into tokens as random ones do."""
    if NOT_SECRET.fullmatch(string):
        return False
    if not WORD_LIKE.fullmatch(string):
        return len(string) < MAX_CHARS_PER_TOKEN * count_tokens(string)
    lowered = string.lower()  # the vocabulary has few words in capitals
    if count_tokens(lowered, in_bits=True) < MIN_BITS_PER_CHAR * len(string):
        return False
    return len({ord(b) - ord(a) for a, b in pairwise(lowered)}) > REGULAR_STEPS


def find_secrets(text: str, count_tokens: Callable[..., float]) -> list[Span]:
    """Spans (start, end, kind) in code points, by start and then in the order of ``KINDS``.

    Spans of known formats may overlap one another.  A random string is left out
    where one of them already covers part of it.
    """
    spans: list[Span] = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGN_NAMES):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    known = iter(sorted(spans))
    following, covered_to = next(known, None), 0
    for m in UNBROKEN.finditer(text):
        start, end = m.span()
        while following and following[0] < end:
            covered_to = max(covered_to, following[1])
            following = next(known, None)
        if covered_to <= start and is_random(m[0], count_tokens):
            spans.append((start, end, "random"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def written(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redacted(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """The text with every stretch that spans cover replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan(documents: DataFrame, ranks: bytes, keep: dict[str, Column], text: str = "text", with_redacted: bool = False) -> DataFrame:
    """Find the secrets of every whole text.

    Returns the ``keep`` columns with a count for each kind, ``base_sha256`` (of the
    spans of known formats), ``spans``, and if asked for the ``redacted`` text.  A null
    text has no secrets and stays null when redacted.
    """
    source = documents.select(F.struct(*(c.alias(name) for name, c in keep.items())).alias("kept"), F.col(text).alias("text"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = token_counter(ranks)
        for block in text_blocks(batches, "text"):
            texts = texts_of(block, "text")
            found = [find_secrets(t, count_tokens) for t in texts]
            columns = {"kept": block.column("kept")}
            for kind in KINDS:
                columns[f"n_{kind}"] = pa.array([sum(s[2] == kind for s in spans) for spans in found], pa.int64())
            base = [written([s for s in spans if s[2] != "random"]) for spans in found]
            columns["base_sha256"] = pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string())
            columns["spans"] = pa.array([written(spans) for spans in found], pa.string())
            if with_redacted:
                given = block.column("text").to_pylist()
                columns["redacted"] = pa.array([t and redacted(t, spans) for t, spans in zip(given, found)], pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    counts = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    schema = f"kept {source.schema['kept'].dataType.simpleString()}, {counts}, base_sha256 string, spans string{', redacted string' if with_redacted else ''}"
    found = source.mapInArrow(search, schema)
    return found.select("kept.*", *found.columns[1:])
