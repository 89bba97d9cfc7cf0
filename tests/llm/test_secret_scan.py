"""Secrets are found in plain texts and inside encodings. All credentials are made up for the test."""

from __future__ import annotations

import base64
import gzip
import re
import zlib
from urllib.parse import quote

import pandas as pd
import pytest

from roomrank.llm import secret_scan
from roomrank.llm.secret_scan import KINDS, find_secrets, secret_spans, without_secrets

KEY = "AKIA" + "MADEUPFORTHETEST"
PLAIN = f"Größe Password: 'abcdefghij12' token=short {KEY} and 0123456789abcdef0 0123456789abcde"


def found(text):
    return {(KINDS[kind], text[start:end], depth) for start, kind, end, depth in secret_spans(text)}


def test_plain_secrets():
    assert found(PLAIN) == {("assign", "Password: 'abcdefghij12", 0), ("access", KEY, 0), ("hex", "0123456789abcdef0", 0)}
    # A match that fails its length uses up its text all the same.
    assert found("token: password: abcdefghijklmno") == set()
    assert secret_spans(None) == secret_spans("") == []


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


@pytest.mark.parametrize("wrap", [
    lambda s: b64(s.encode()),
    lambda s: b64(b64(s.encode()).encode()),
    lambda s: b64(gzip.compress(s.encode())),
    lambda s: b64(zlib.compress(b64(s.encode()).encode())),
    lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
    lambda s: "".join(f"%{ord(c):02X}" for c in s),
    lambda s: quote("".join(f"%{ord(c):02X}" for c in s)),
])
def test_wrapped_secrets(wrap):
    run = wrap(KEY)
    assert ("access", run) in {(kind, span) for kind, span, depth in found(f"é {run} then {run} end") if depth}
    spans = [s for s in secret_spans(f"é {run} then {run} end") if KINDS[s[1]] == "access"]
    assert [s[0] for s in spans] == [2, 8 + len(run)]  # each place is reported


def test_escapes_keep_places():
    text = f"x http://site/é?a={KEY[:6]}%{ord(KEY[6]):02x}{KEY[7:]}&b=%C3%A9 y"
    (start, _, end, depth), = [s for s in secret_spans(text) if KINDS[s[1]] == "access"]
    assert text[start:end] == text[text.index("AKIA") : text.index("&b")] and depth == 1


@pytest.mark.parametrize("text", [
    "token = abcd%2Fefghijklmnop",
    r'"password": "abcd\u002fefghijklmnop',
    "password%20%3D abcd%252Fefghijklmnop",
])
def test_escaped_value_keeps_its_name(text):
    start = text.index("token") if "token" in text else text.index("password")
    assert {("assign", text[start:])} == {(kind, span) for kind, span, depth in found(f"100 % é {text} end") if depth}


@pytest.mark.parametrize("around", ["\ufeff".encode(), "Clé\u00a0: ".encode(), "\u200b".encode(), b"\x00\x07", "Clé ".encode("latin-1"), b"\xff\xfe\x80"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress, lambda data: b"\x80" + b64(data).encode()])
def test_layers_need_not_be_clean_text(around, pack):
    run = b64(pack(around + KEY.encode() + b" " + around))
    assert ("access", run) in {(kind, span) for kind, span, _ in found(f"é {run} end")}


@pytest.mark.parametrize("newline", ["\n", "\r\n", "\n    ", "\\n"])
@pytest.mark.parametrize("width", [10, 64, 75, 76])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_wrapped_lines(newline, width, pack):
    data = b64(pack("".join(f"{n * n} lines, " for n in range(40)).encode() + KEY.encode() + b" and more" * 9))
    lines = [data[at : at + width] for at in range(0, len(data), width)]
    text = f"key: {newline.join(lines)}\nend"
    (start, end), = {(start, end) for start, kind, end, _ in secret_spans(text) if KINDS[kind] == "access"}
    if pack is bytes:  # only the lines with the key
        first = data[: 4 * (len(base64.b64decode(data).split(KEY.encode())[0]) // 3)]
        assert start == 5 + len(first) // width * (width + len(newline)) and end - start <= (28 // width + 2) * (width + len(newline))
    else:
        assert text[start:end] == newline.join(lines)


@pytest.mark.parametrize("path", ["https://host.example/v1/", "https://host.example/v12/", "https://host.example/a-b/v123/", "id_", "x"])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_base64_after_a_path(path, pack):
    run = b64(pack(f"key {KEY}".encode()))
    spans = {text for kind, text, _ in found(f"see {path}{run} end") if kind == "access"}
    assert len(spans) == 1 and all(text.endswith(run) for text in spans)


@pytest.mark.parametrize("size, piece", [(80_000_000, None), (5_000, 1_000), (1_900, 1_000)])
def test_large_compressed_layers_are_scanned_whole(monkeypatch, size, piece):
    if piece:
        monkeypatch.setattr(secret_scan, "PIECE_BYTES", piece)
        monkeypatch.setattr(secret_scan, "OVERLAP_BYTES", 100)
    for at in (size - 30,) if piece is None else range(piece - 30, piece + 30):
        run = b64(zlib.compress(b"." * at + KEY.encode() + b"." * (size - at)))
        assert {(kind, span) for kind, span, _ in found(f"é {run} end")} == {("access", run)}


@pytest.mark.parametrize("level", ["%25", "%5Cx25", "%3"])
def test_deeply_nested_escapes(level):
    """Ten thousand escapes around one letter, of one kind or mixed, or each ending with the one inside it."""
    letter = {"%25": "%" + "25" * 10_000 + "41", "%5Cx25": "%" + "5Cx25" * 10_000 + "41", "%3": "%3" * 10_000 + "%35"}[level]
    text = f"x {'AKIA' if level == '%3' else ''}{letter}{'' if level == '%3' else 'KIA'}{KEY[4:]} y"
    runs = " ".join([text] * 20)
    spans = [(start, end) for start, kind, end, depth in secret_spans(runs) if KINDS[kind] == "access"]
    assert {runs[start:end] for start, end in spans} == {text[2:-2]} and len(set(spans)) == 20


def test_compressed_data_in_compressed_data():
    data = KEY.encode()
    for _ in range(300):
        data = zlib.compress(data, 0)
    run = b64(data)
    assert ("access", run) in {(kind, span) for kind, span, _ in found(f"see {run} end") }


def test_base_spans_of_a_whole_table(odd_dir):
    """Secrets in plain sight are those that the plain patterns find, in every text."""
    forms = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
        "access": (r"AKIA[A-Z0-9]+", 0, 18), "hex": (r"[0-9a-f]+", 0, 16),
    }
    total = 0
    for text in pd.read_parquet(f"{odd_dir}/documents.parquet")["text"]:
        want = {(m.start(), kind, m.end()) for kind, (form, group, least) in forms.items() for m in re.finditer(form, text or "") if len(m[group]) >= least}
        assert {(start, KINDS[kind], end) for start, kind, end, depth in secret_spans(text) if not depth} == want
        total += len(want)
    assert total


def test_tables(spark, docs, rows, no_docs):
    assert {r["doc_id"]: r["secrets"] for r in find_secrets(docs).collect()} == {doc_id: [] for doc_id, _ in rows}
    assert find_secrets(no_docs).count() == without_secrets(no_docs).count() == 0
    frame = spark.createDataFrame([(1, PLAIN, "x"), (2, None, "y"), (3, "none", None)], "doc_id long, text string, secrets string")
    masked = {r["doc_id"]: (r["text"], r["secrets"]) for r in without_secrets(frame).collect()}
    assert masked == {1: (re.sub(r"Password: '\w+|AKIA\w+|0123456789abcdef0", "[removed]", PLAIN), "x"), 2: (None, "y"), 3: ("none", None)}
