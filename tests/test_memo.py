"""Memo texts read from hand-made memo files."""

from __future__ import annotations

import datetime as dt
import re
import struct

from ferry.sources.memo import CHUNK, memo_texts
from tests.dbf_model import make_dbf

BLOCK = 64


def test_memo_texts(spark):
    # Made-up memo file: each entry is placed at a block; texts cross chunk borders.
    long_text = "".join(chr(97 + i % 26) for i in range(2 * CHUNK + 11))
    texts = {8: (1, b" caf\xe9\tone\r\n "), 9: (0, b"picture"), 10: (1, b""), 11: (1, long_text.encode())}
    edge = CHUNK * 3 // BLOCK
    texts[edge] = (1, b"at a border")
    content = bytearray(struct.pack(">IHH", 0, 0, BLOCK).ljust(512, b"\0"))
    for block, (kind, text) in texts.items():
        content[len(content):] = b"\0" * max(0, block * BLOCK - len(content))
        entry = struct.pack(">II", kind, len(text)) + text
        content[block * BLOCK:block * BLOCK + len(entry)] = entry
    cut = -(-len(content) // BLOCK)
    content += b"\0" * (cut * BLOCK - len(content)) + struct.pack(">II", 1, 50) + b"cut off"
    pointers = [8, 9, 10, 11, edge, cut, 0, 1, 99999, 8]
    table = make_dbf([("NOTE", "M", 10, 0)], [[f"{p:>10}"] for p in pointers] + [[""]])
    blobs = {"/a/V.DBF": table, "/a/V.fpt": bytes(content), "/a/v.FPT": b"", "/b/V.dbf": make_dbf([("NOTE", "M", 10, 0)], [["8"]])}
    files = spark.createDataFrame([(p, dt.datetime(2026, 1, 1), len(b), bytearray(b)) for p, b in blobs.items()],
                                  "path string, modification_time timestamp_ntz, length bigint, content binary")
    got = {(r["path"], r["recno"]): (r["pointer"], r["found"], r["memo"]) for r in memo_texts(files).collect()}
    memos = {8: "caf\tone\r\n", 10: None, 11: long_text, edge: "at a border"}
    want = {("/a/V.DBF", i): (p, p in memos, memos.get(p)) for i, p in enumerate(pointers)}
    assert got == want | {("/b/V.dbf", 0): (8, False, None)}


def test_memos_are_put_together_without_their_chunks(spark):
    files = spark.createDataFrame([], "path string, modification_time timestamp_ntz, length bigint, content binary")
    plan = memo_texts(files)._jdf.queryExecution().optimizedPlan().toString()
    collected = re.findall(r"collect_list\(.*", plan)
    assert collected and not any("bytes#" in c for c in collected)
