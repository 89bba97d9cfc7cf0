"""Secrets in texts, also where they hide in nested encodings."""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from heapq import merge
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

# Assigned passwords and tokens, cloud access keys, and long hexadecimal strings; each with the least length of its value.
KINDS = ("assign", "access", "hex")
_FORMS = (
    (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 1, 12),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    (re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
_ESCAPED = re.compile(r"%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}")
_HEAD, _HEX, _SIZES = re.compile(r"[%\\]"), frozenset("0123456789abcdefABCDEF"), {"%": 3, "\\": 4, "\\x": 4, "\\u": 6}
# Base64 characters, also over line breaks (in quoted text these are written \\n).
_BREAK = re.compile(r"[ \t]*(?:\r?\n|(?:\\r)?\\n)[ \t]*")
_BASE64 = re.compile(
    r"(?:(?<=\\[nrt])|(?<![A-Za-z0-9+/_-])(?!(?<=\\)[nrt]))(?:[A-Za-z0-9+/_-]{16,}+|[A-Za-z0-9+/_-]++(?=BREAK[A-Za-z0-9+/_-]))"
    r"(?:BREAK[A-Za-z0-9+/_-]++)*+={0,2}".replace("BREAK", _BREAK.pattern)
)
_PART = re.compile(r"(?<=[/_-])")
_COMPRESSED = re.compile(rb"\x1f\x8b\x08|x[\x01^\x9c\xda]")  # gzip and zlib
_URLSAFE = str.maketrans("-_", "+/")

#: Compressed data is unpacked and scanned in pieces of this size. An encoded run longer than the overlap may be cut between two.
PIECE_BYTES, OVERLAP_BYTES = 1 << 26, 1 << 16

Span = tuple[int, int, int, int]  # start, index of the kind, end, depth
Place = Callable[[int, int], tuple[int, int]]  # from the start and end of a stretch to those in the text around it


def _direct(text: str) -> Iterator[tuple[int, int, int]]:
    """Secrets that stand in the text itself: start, kind, end."""
    for kind, (form, group, least) in enumerate(_FORMS):
        for match in form.finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield match.start(), kind, match.end()


def _unescaped(text: str) -> tuple[str, Place]:
    """A text with its URL and Unicode escapes resolved until none is left, and where its stretches stand in the given text.

    The text is read once, however deeply escapes are nested: a resolved
    character may begin, continue or end another escape. Each escape becomes one
    character. A letter escaped as several bytes becomes several characters,
    none of which can be part of a secret.
    """
    pieces: list[str] = []
    firsts, starts, ends, size = [], [], [], 0  # runs of characters; the end is set where a run is an escape

    def put(piece: str, start: int, end: int) -> None:
        nonlocal size
        whole = len(piece) == end - start
        if not (whole and firsts and ends[-1] is None and starts[-1] + size - firsts[-1] == start):
            firsts.append(size)
            starts.append(start)
            ends.append(None if whole else end)
        pieces.append(piece)
        size += len(piece)

    begun: list[list[tuple[str, int, int]]] = []  # unfinished escapes, each inside the one before it
    at = 0
    while at < len(text):
        if not begun:
            head = _HEAD.search(text, at)
            stop = head.start() if head else len(text)
            if stop > at:
                put(text[at:stop], at, stop)
            if not head:
                break
            at = stop
        char, start, end = text[at], at, at + 1
        at += 1
        while begun and char in ("xu" if begun[-1][-1][0] == "\\" else _HEX):
            begun[-1].append((char, start, end))
            escape = "".join([letter for letter, _, _ in begun[-1]])
            if len(escape) < _SIZES[escape[:2] if escape[0] == "\\" else "%"]:
                break
            char, start = chr(int(escape.lstrip("%\\ux"), 16)), begun.pop()[0][1]
        else:
            if char in "%\\":
                begun.append([(char, start, end)])
            else:
                for letter in (letter for escape in begun for letter in escape):
                    put(*letter)
                begun = []
                put(char, start, end)
    for letter in (letter for escape in begun for letter in escape):
        put(*letter)

    def place(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(firsts, start) - 1, bisect_right(firsts, end - 1) - 1
        begin = starts[first] + (start - firsts[first] if ends[first] is None else 0)
        return begin, starts[last] + end - firsts[last] if ends[last] is None else ends[last]

    return "".join(pieces), place


def _inflated(stream: zlib._Decompress, data: bytes, at: int) -> Iterator[tuple[bytes, int]]:
    """What ``stream`` unpacks from the data from ``at`` on, in blocks, each with the place up to which it was read."""
    held = b""
    try:
        while not stream.eof and (held or at < len(data)):
            held = held or data[at : (at := at + (1 << 16))]
            block = stream.decompress(held, 1 << 20)
            held = stream.unconsumed_tail
            yield block, min(at, len(data)) - len(held) - len(stream.unused_data)
        yield stream.flush(), min(at, len(data)) - len(stream.unused_data)
    except zlib.error:
        pass  # what came out before the damage counts


def _compressed(data: bytes) -> Iterator[tuple[int, int]]:
    """Where compressed streams stand in the data."""
    at = 0
    while match := _COMPRESSED.search(data, at):
        start, end, size, stream = match.start(), 0, 0, zlib.decompressobj(47)
        for block, end in _inflated(stream, data, start):
            size += len(block)
        at = end if stream.eof else start + 1
        if size:
            yield start, end if stream.eof else len(data)


def _unpacked(data: bytes, start: int) -> Iterator[bytes]:
    """What is compressed in the data from ``start`` on: in pieces of ``PIECE_BYTES`` that overlap, so memory stays bounded."""
    held, size = [], 0
    for block, _ in _inflated(zlib.decompressobj(47), data, start):
        held.append(block)
        size += len(block)
        if size >= PIECE_BYTES:
            piece = b"".join(held)
            yield piece
            held = [piece[-OVERLAP_BYTES:]]
            size = len(held[0])
    yield b"".join(held)


def _decoded(text: str) -> Iterator[tuple[bytes, Place]]:
    """The data in each base64 run of a text.

    A run can begin with a path or a word that isn't part of the encoding, so it is
    decoded from each of its first four characters: one of them is in step with
    the encoding, wherever that begins. Stretches are placed by the lines they
    touch, from the first part of the run that is in step.
    """
    for run in _BASE64.finditer(text):
        if run.end() - run.start() < 16:
            continue
        lines, at = [], run.start()
        for gap in _BREAK.finditer(text, *run.span()):
            lines.append((at, gap.start()))
            at = gap.end()
        lines.append((at, run.end()))
        joined = "".join([text[start:end] for start, end in lines])
        firsts = [0, *accumulate(end - start for start, end in lines[:-1])]
        body = joined.rstrip("=").translate(_URLSAFE)
        for shift in range(4):
            size = len(body) - shift
            data = binascii.a2b_base64(body[shift : len(body) - (size % 4 == 1)] + "=" * (-size % 4 % 3))
            parts = merge(firsts, (part.start() for part in _PART.finditer(joined)))
            in_step = next((part for part in parts if (part - shift) % 4 == 0), 0)

            def place(start: int, end: int, shift: int = shift, in_step: int = in_step, firsts: list[int] = firsts, lines: list = lines) -> tuple[int, int]:
                first, last = shift + start * 4 // 3, shift + (end * 8 - 1) // 6
                line = bisect_right(firsts, first) - 1
                begin = max(firsts[line], in_step if in_step <= first else 0)
                return lines[line][0] + begin - firsts[line], lines[bisect_right(firsts, last) - 1][1]

            if data:
                yield data, place


def secret_spans(text: str | None) -> list[Span]:
    """All secrets of a text, by start, kind and end, with the number of encodings around each.

    A worklist unwraps URL and Unicode escapes, base64 and compressed data, and
    scans each new layer until nothing is left to unwrap; the same data at the
    same place is unwrapped once, so no text leads in circles. Escapes are
    resolved in the whole layer, so a value keeps the name in front of it. A
    secret in a layer is reported at the place of the encoded characters: exactly
    under escapes, as the whole encoded lines under base64. Compressed layers may
    have any size: they are unpacked and scanned piece by piece. A null text has no secrets.
    """
    found: dict[tuple[int, int, int], int] = {}
    unwrapped: set[tuple[bytes, int, int]] = set()
    # Layers, the number of encodings around each, and the steps that lead to their places in the text; the least wrapped come first.
    # Base64 shrinks with each step and compressed data has one place for all of it, so there are never many steps.
    layers: deque[tuple[Iterable[str | bytes], int, tuple[Place, ...]]] = deque([([text or ""], 0, ())])
    while layers:
        pieces, depth, steps = layers.popleft()

        def placed(start: int, end: int, steps: tuple[Place, ...] = steps) -> tuple[int, int]:
            for step in reversed(steps):
                start, end = step(start, end)
            return start, end

        for layer in pieces:
            if isinstance(layer, bytes):
                known = (blake2b(layer, digest_size=16).digest(), *placed(0, len(layer)))
                if known in unwrapped:
                    continue
                unwrapped.add(known)
                for start, end in _compressed(layer):
                    layers.append((_unpacked(layer, start), depth + 1, (lambda _, __, span=placed(start, end): span,)))
                layer = layer.decode("latin-1")  # secrets are plain ASCII, so they read the same in any data around them
            for start, kind, end in _direct(layer):
                start, end = placed(start, end)
                found.setdefault((start, kind, end), depth)
            if _ESCAPED.search(layer):
                inner, within = _unescaped(layer)
                layers.append(([inner], depth + 1, (*steps, within)))
            layers += (([inner], depth + 1, (*steps, within)) for inner, within in _decoded(layer))
    return sorted((*span, depth) for span, depth in found.items())


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets`` for each row of ``docs(doc_id, text)``; a secret has ``start, kind, end, depth``.

    Positions count characters, ``end`` exclusive. ``depth`` 0 marks secrets
    that stand in the text as they are.
    """
    kind = "struct<start:long,kind:string,end:long,depth:int>"

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("depth", pa.int32())]))
        for batch in batches:
            found = [[{"start": a, "kind": KINDS[k], "end": b, "depth": d} for a, k, b, d in secret_spans(text.as_py())] for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, fields)], ["doc_id", "secrets"])

    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].cast("string").alias("text"))
    return texts.mapInArrow(scan, f"doc_id long, secrets array<{kind}>")


def without_secrets(docs: DataFrame, mask: str = "[removed]") -> DataFrame:
    """``docs`` with ``mask`` in place of each secret in ``text``; all other columns stay."""

    def redacted(text: str | None) -> str | None:
        spans = secret_spans(text)
        if not spans:
            return text
        out, reached = [], 0
        for start, _, end, _ in spans:
            if start >= reached:
                out += [text[reached:start], mask]
            reached = max(reached, end)
        return "".join([*out, text[reached:]])

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([redacted(text.as_py()) for text in batch["text"]], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(rewrite, docs.schema)
