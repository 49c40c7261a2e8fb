"""Texts rearranged for infilling, compared with a plain version that cuts one text at a time."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tallyho.llm import infilling

TOKEN = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "one", " é ", "a\tb  ", "x <P> y", "<S>", "a < P> <M", "ends with <", "P> begins", "ñ o \U0001f600 x", "w " * 40_000]


def plain_version(doc_id, text):
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or three % 100 >= 50:
        return len(tokens), "plain", None, None, text
    first, second = sorted((one % (len(tokens) + 1), two % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:first], tokens[first:second], tokens[second:]))
    if four % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("at_once", [50, infilling.BYTES_AT_ONCE])
def test_rearranged_texts_equal_the_plain_version_and_come_back(spark, monkeypatch, at_once):
    monkeypatch.setattr(infilling, "BYTES_AT_ONCE", at_once)
    letters = random.Random(3)
    texts = ODD * 8 + ["".join(letters.choices("ab é\n<>PSM", k=letters.randint(1, 40))) for _ in range(600)]
    rows = [(i, text, "x", "x") for i, text in enumerate(texts)] + [(None, "no id", "x", "x"), (0, texts[0], "x", "x")]
    table = spark.createDataFrame(rows, "doc_id LONG, text STRING, form STRING, restored STRING")
    found = infilling.restore_texts(infilling.rearrange_texts(table)).collect()
    order = lambda row: (row[0] is None, row[0] or 0)
    assert [tuple(r) for r in sorted(found, key=order)] == [
        (doc_id, *plain_version(doc_id, text), text or "") for doc_id, text, *_ in sorted(rows, key=order)]
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_an_empty_table_stays_empty(spark):
    table = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert infilling.restore_texts(infilling.rearrange_texts(table)).count() == 0
