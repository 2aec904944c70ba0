"""Secrets in texts, also where they are wrapped in one or more encodings.

A work list starts with the text itself.  Each layer is scanned, and whatever
can be unwrapped in it (percent escapes, character escapes, base64, compressed
data) becomes a layer of its own, until nothing new turns up.  Every layer
remembers where its characters come from, so a secret is reported where it
stands in the original text.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import lzma
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote_to_bytes

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets in the order in which they are listed.
KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(
    r"(?:[\\%]u[0-9A-Fa-f]{4})+|\\x([0-9A-Fa-f]{2})|&#([0-9]{1,7});|&#[xX]([0-9A-Fa-f]{1,6});|\\u\{([0-9A-Fa-f]{1,6})\}")
#: ASCII characters of UTF-16 text that was read as bytes.
_WIDE = re.compile(r"([\x01-\x7f])\x00")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NEXT_LINE = re.compile(r"[\x20\t]*\r?\n[\x20\t>]*([A-Za-z0-9+/_-]+={0,2})")
#: How compressed data begins: gzip, zlib, bzip2 and xz.
_PACKED = re.compile(rb"\x1f\x8b\x08|x[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00")
#: The same in percent escapes, and what follows it.
_PERCENT_PACKED = re.compile(
    r"(?:%1f%8b%08|x%(?:01|5e|9c|da)|BZh[1-9]1AY%26SY|%fd7zXZ%00)(?:%[0-9a-f]{2}|[a-z0-9_.~/!*'()+-])*", re.IGNORECASE | re.ASCII)
#: What decoded bytes hold, in lower case, if a secret or a character escape may be in them.
_HINTS = (b"passw", b"secret", b"token", b"api", b"akia", b"\\u", b"\\x", b"&#")
#: Long numbers and encoded parts; percent escapes; UTF-16 text.
_RUN = re.compile(rb"[A-Za-z0-9+/_-]{16}")
_PERCENT_BYTES = re.compile(rb"%u?[0-9A-Fa-f]{2}")
_WIDE_BYTES = re.compile(rb"(?:[\x20-\x7e]\x00){6}")

#: Compressed data is unpacked in pieces of this many bytes, which grow up to
#: ``LONGEST`` so that they end at a space; the next one repeats the last ``OVERLAP``.
PIECE = 1 << 20
LONGEST = 4 * PIECE
OVERLAP = 1 << 12
#: Bytes that a decompressor is given at a time.
_FED = 1 << 16


@dataclass
class Layer:
    """A text and, for each of its characters, where its origin begins and ends in the original text.

    ``line``: it comes from lines of an encoded part that may go on in the next one.
    """

    text: str
    starts: np.ndarray
    ends: np.ndarray
    line: bool = False


def plain_secrets(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of the secrets that stand in the text as they are."""
    if ":" in text or "=" in text:
        for m in _ASSIGN.finditer(text):
            if m.end(1) - m.start(1) >= 6:
                yield m.start(), 0, m.end()
    for m in _ACCESS.finditer(text):
        if m.end() - m.start() >= 20:
            yield m.start(), 1, m.end()
    for m in _HEX.finditer(text):
        yield m.start(), 2, m.end()


def _text(data: bytes) -> str:
    """The data as text; a byte that isn't UTF-8 becomes a character of its own."""
    return data.decode("utf-8", "surrogateescape")


def _worth_reading(data: bytes) -> bool:
    """Whether a secret or a further encoded part may be in the data."""
    small = data.lower()
    return (any(hint in small for hint in _HINTS) or _RUN.search(data) is not None
            or b"%" in data and _PERCENT_BYTES.search(data) is not None
            or b"\x00" in data and _WIDE_BYTES.search(data) is not None)


def _percent(m: re.Match) -> str:
    return _text(bytes.fromhex(m[0].replace("%", "")))


def _escape(m: re.Match) -> str | None:
    if m[0][1] == "u" and m[4] is None:
        return bytes.fromhex(re.sub(r"[\\%]u", "", m[0])).decode("utf-16-be", "surrogatepass")
    code = int(m[2]) if m[2] else int(m[1] or m[3] or m[4], 16)
    return chr(code) if code < 0x110000 else None


def _rewritten(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with every match decoded in place, or None if there is none."""
    parts, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        new = decode(m)
        if new is None:
            continue
        first, end = m.span()
        parts += [layer.text[at:first], new]
        starts += [layer.starts[at:first], np.broadcast_to(layer.starts[first], len(new))]
        ends += [layer.ends[at:first], np.broadcast_to(layer.ends[end - 1], len(new))]
        at = end
    if not parts:
        return None
    return Layer("".join([*parts, layer.text[at:]]), np.concatenate([*starts, layer.starts[at:]]),
                 np.concatenate([*ends, layer.ends[at:]]), layer.line)


def _inflated(unpack, data: memoryview) -> Iterator[bytes]:
    """The unpacked data in pieces of ``PIECE`` bytes at most, up to its end or the first fault."""
    try:
        for at in range(0, len(data), _FED):
            fed, piece = data[at : at + _FED], b""
            while not unpack.eof and (fed or len(piece) == PIECE):
                piece = unpack.decompress(fed, PIECE)
                fed = getattr(unpack, "unconsumed_tail", b"")
                yield piece
            if unpack.eof:
                return
    except (zlib.error, OSError, lzma.LZMAError, EOFError):
        return


def _unpacked(unpack, data: memoryview) -> Iterator[str]:
    """The text inside compressed data, in pieces that overlap, so that no secret is cut.

    Pieces end at a space, or else at a line break, as encoded parts have no spaces.
    """
    rest, new = b"", False
    for piece in _inflated(unpack, data):
        rest, new = rest + piece, new or bool(piece)
        if len(rest) < PIECE + OVERLAP:
            continue
        cut = rest.rfind(b" ", OVERLAP) + 1
        if not cut and len(rest) >= LONGEST:
            cut = rest.rfind(b"\n", OVERLAP) + 1 or len(rest)
        if cut:
            if _worth_reading(rest[:cut]):
                yield _text(rest[:cut])
            rest, new = rest[max(cut - OVERLAP, 0) :], cut < len(rest)
    if new and _worth_reading(rest):
        yield _text(rest)


def _unpackers(data: bytes) -> Iterator[tuple[int, object]]:
    """Where compressed data may begin, each with what unpacks it."""
    # Deflated data without a header can't be told by its first bytes.
    yield 0, zlib.decompressobj(wbits=-15)
    for m in _PACKED.finditer(data):
        kind = m[0][:1]
        yield m.start(), (bz2.BZ2Decompressor() if kind == b"B" else lzma.LZMADecompressor() if kind == b"\xfd"
                          else zlib.decompressobj(wbits=47))


def _packed_in_percent(layer: Layer) -> Iterator[Layer]:
    for m in _PERCENT_PACKED.finditer(layer.text):
        data = unquote_to_bytes(m[0].replace("+", " "))
        for at, unpack in _unpackers(data):
            for piece in _unpacked(unpack, memoryview(data)[at:]):
                yield Layer(piece, np.broadcast_to(layer.starts[m.start()], len(piece)),
                            np.broadcast_to(layer.ends[m.end() - 1], len(piece)), layer.line)


def _lines(text: str, first: re.Match) -> list[tuple[int, int]]:
    """Where the lines of a base64 part are that begins with ``first``: equally long, but for a shorter last one."""
    spans, width = [first.span()], len(first[0])
    while not text.endswith("=", *spans[-1]) and (m := _NEXT_LINE.match(text, spans[-1][1])) and len(m[1]) <= width:
        spans.append(m.span(1))
        if len(m[1]) < width:
            break
    return spans


def _places(values: np.ndarray, index: np.ndarray) -> np.ndarray:
    """``values[index]``; where all are the same, as inside compressed data, it takes no memory."""
    return np.broadcast_to(values[0], len(index)) if values[0] == values[-1] else values[index]


def _decoded(part: Layer) -> Iterator[Layer]:
    """What the base64 characters of ``part`` hold: a text, or pieces of a compressed one.

    The encoded part may begin after other characters of its alphabet, as in an
    address or a name, so it is read from each of the first four.
    """
    whole = part.text.rstrip("=").replace("-", "+").replace("_", "/")
    for skipped in range(4):
        token = whole[skipped:]
        token = token[: len(token) - (len(token) % 4 == 1)]
        data = base64.b64decode(token + "=" * (-len(token) % 4))
        for at, unpack in _unpackers(data):
            for piece in _unpacked(unpack, memoryview(data)[at:]):
                yield Layer(piece, np.broadcast_to(part.starts[skipped + at * 4 // 3], len(piece)),
                            np.broadcast_to(part.ends[-1], len(piece)), part.line)
        if not _worth_reading(data):
            continue
        text = _text(data)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        size = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        size[(codes >= 0xDC80) & (codes <= 0xDCFF)] = 1
        # Three bytes come from four characters.
        after = np.cumsum(size)
        starts = _places(part.starts, skipped + (after - size) * 4 // 3)
        ends = _places(part.ends, skipped - (-after * 4 // 3) - 1)
        yield Layer(text, starts, np.append(ends[:-1], part.ends[-1]), part.line)


def _from_base64(layer: Layer) -> Iterator[Layer]:
    lines_end = 0
    for m in _BASE64.finditer(layer.text):
        if m.start() >= lines_end:
            lines = _lines(layer.text, m)
            lines_end = lines[-1][1] if len(lines) > 1 else 0
            # A shorter last line may also be the first word after the encoded part.
            shorter = lines[-1][1] - lines[-1][0] < len(m[0])
            for spans in (lines, lines[:-1]) if shorter else (lines,):
                if len(spans) > 1:
                    yield from _decoded(Layer(
                        "".join(layer.text[a:b] for a, b in spans), np.concatenate([layer.starts[a:b] for a, b in spans]),
                        np.concatenate([layer.ends[a:b] for a, b in spans]), len(spans) < len(lines)))
        # Lines can also be encoded each by itself.
        yield from _decoded(Layer(m[0], layer.starts[m.start() : m.end()], layer.ends[m.start() : m.end()], m.start() < lines_end))


def _unwrapped(layer: Layer) -> Iterator[Layer]:
    if "%" in layer.text:
        yield from _packed_in_percent(layer)
        if new := _rewritten(layer, _PERCENT, _percent):
            yield new
    if any(mark in layer.text for mark in ("\\", "&#", "%u")) and (new := _rewritten(layer, _ESCAPE, _escape)):
        yield new
    if "\x00" in layer.text and (new := _rewritten(layer, _WIDE, lambda m: m[1])):
        yield new
    yield from _from_base64(layer)


def wrapped_secrets(text: str) -> set[tuple[int, int, int]]:
    """(start, kind, end) in ``text`` of the secrets inside its encoded parts, however deeply nested."""
    found: set[tuple[int, int, int]] = set()
    in_lines: set[tuple[int, int, int]] = set()
    seen: set[tuple[bytes, int, int]] = set()
    places = np.arange(len(text) + 1)
    open_layers = [(_unwrapped(Layer(text, places[:-1], places[1:])), False)]
    while open_layers:
        layers, in_line = open_layers[-1]
        layer = next(layers, None)
        if layer is None:
            open_layers.pop()
            continue
        if not layer.text:
            continue
        # The same text from another place has secrets of its own.  Padding, which may itself
        # be encoded, moves the end of the last character but not where it starts.
        key = hashlib.sha256(layer.text.encode("utf-8", "surrogatepass")).digest(), int(layer.starts[0]), int(layer.starts[-1])
        if key in seen:
            continue
        seen.add(key)
        in_line = in_line or layer.line
        (in_lines if in_line else found).update(
            (int(layer.starts[start]), kind, int(layer.ends[end - 1])) for start, kind, end in plain_secrets(layer.text))
        open_layers.append((_unwrapped(layer), in_line))
    # A secret that a line break cuts short is listed once, in full.
    longest: dict[tuple[int, int], int] = {}
    for start, kind, end in found | in_lines:
        longest[start, kind] = max(end, longest.get((start, kind), 0))
    return found | {(start, kind, end) for start, kind, end in in_lines if end == longest[start, kind]}


def _listed(spans) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


_FOUND = "struct<n_assign:long,n_access:long,n_hex:long,base_sha256:string,spans:string,n_wrapped:long>"


def _scan(texts: pa.Array) -> pa.Array:
    columns: list[list] = [[] for _ in range(6)]
    for value in texts:
        text = value.as_py() or ""
        plain = set(plain_secrets(text))
        wrapped = wrapped_secrets(text) - plain
        kinds = [kind for _, kind, _ in plain]
        row = (*(kinds.count(k) for k in range(3)), hashlib.sha256(_listed(plain).encode()).hexdigest(),
               _listed(plain | wrapped), len(wrapped))
        for column, item in zip(columns, row):
            column.append(item)
    whole = pa.int64()
    return pa.StructArray.from_arrays(
        [pa.array(c, kind) for c, kind in zip(columns, (whole, whole, whole, pa.string(), pa.string(), whole))],
        names=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_wrapped"])


def found_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where the secrets of every document are.

    Kinds are ``assign`` (a password, secret, token or key with its value),
    ``access`` (an access key id) and ``hex`` (a long hexadecimal number).
    Returns the id, the number of each kind in the text as it stands, the
    checksum of their list, ``spans`` with those and the secrets found in encoded
    parts (``kind:start:end`` in characters, end exclusive) and ``n_wrapped``,
    the number of the latter.  A null text is searched as an empty one.
    """
    scanned = docs.select(F.col(id_col), F.arrow_udf(_scan, _FOUND)(F.col(text_col).cast("string")).alias("_found"))
    return scanned.select(id_col, "_found.*")
