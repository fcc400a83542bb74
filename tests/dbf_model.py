"""Test helpers: build dBASE bytes by hand, and a plain-Python reading of them.

The reader follows the documented layout and decoding rules field by field; it
is the brute-force check for the Spark framing and decoders.
"""

from __future__ import annotations

import datetime as dt
import decimal
import struct


def make_dbf(fields, records, *, version=0x03, deleted=(), end_marker=True, cut_last=0,
             declared=None, header_padding=0) -> bytes:
    """fields: [(name, type, width, decimals)]; records: [[raw text per field]]."""
    descs = b""
    for name, ftype, width, dec in fields:
        descs += name.encode("ascii").ljust(11, b"\x00")[:11] + ftype.encode("ascii") + b"\x00" * 4
        descs += bytes([width, dec]) + b"\x00" * 14
    header_len = 32 + len(descs) + 1 + header_padding
    rec_len = 1 + sum(f[2] for f in fields)
    n = len(records) if declared is None else declared
    head = bytes([version, 126, 1, 1]) + struct.pack("<IHH", n, header_len, rec_len) + b"\x00" * 20
    body = b""
    for i, rec in enumerate(records):
        flag = b"*" if i in deleted else b" "
        raw = b"".join((v if isinstance(v, bytes) else v.encode("latin-1")).ljust(f[2], b" ")[:f[2]]
                       for v, f in zip(rec, fields))
        body += flag + raw
    data = head + descs + b"\x0d" + b"\x00" * header_padding + body
    if cut_last:
        data = data[:-cut_last]
    if end_marker:
        data += b"\x1a"
    return data


def read_header(content: bytes):
    h = struct.unpack_from("<H", content, 8)[0]
    r = struct.unpack_from("<H", content, 10)[0]
    declared = struct.unpack_from("<I", content, 4)[0]
    fields, pos, offset = [], 32, 1
    limit = min(h, len(content))
    while pos + 32 <= limit and content[pos] != 0x0D:
        d = content[pos:pos + 32]
        name = d[:11].split(b"\x00")[0].decode("latin-1").strip() or None
        fields.append({"name": name, "type": chr(d[11]).upper(), "width": d[16], "decimals": d[17],
                       "offset": offset})
        offset += d[16]
        pos += 32
    full = (len(content) - h) // r if r > 0 and len(content) >= h else 0
    return h, r, declared, fields, full


def clean(raw: bytes):
    s = "".join(chr(b) for b in raw if 32 <= b <= 126).strip(" ")
    return s or None


def _sign(t):
    return -1 if t.startswith("-") else 1


def dec_value(text, scale):
    if text is None:
        return None
    ip, _, fp = text.partition(".")
    ip = "".join(c for c in ip if c.isdigit()) or "0"
    fp = "".join(c for c in fp if c.isdigit()) or "0"
    v = decimal.Decimal(f"{ip}.{fp}") * _sign(text)
    return v.quantize(decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP)


def int_value(text):
    if text is None:
        return None
    if "." in text:
        v = int(dec_value(text, 0))
    else:
        digits = "".join(c for c in text if c.isdigit())
        v = int(digits or "0") * _sign(text)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def date_value(text):
    if text is None:
        return None
    fmt = "%Y%m%d" if len(text) == 8 else "%Y-%m-%d"
    ok = text.isdigit() if len(text) == 8 else (len(text) == 10 and text[4] == "-" and text[7] == "-"
                                                 and (text[:4] + text[5:7] + text[8:]).isdigit())
    if not ok:
        return None
    try:
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


def bool_value(text):
    if text is None:
        return None
    u = text.upper()
    return True if u in ("Y", "T", "1") else False if u in ("N", "F", "0") else None


def records(content: bytes):
    """Yield (recno, deleted, {field: text}) for every full record."""
    h, r, _, fields, full = read_header(content)
    for i in range(full):
        rec = content[h + i * r:h + (i + 1) * r]
        yield i, rec[:1] == b"*", {f["name"]: clean(rec[f["offset"]:f["offset"] + f["width"]])
                                   for f in fields if f["name"] is not None}, fields
