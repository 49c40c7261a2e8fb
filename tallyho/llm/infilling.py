"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and written with marks as
prefix-suffix-middle (``psm``) or suffix-prefix-middle (``spm``). The rest stay plain.

The texts of a batch are worked on together, as the bytes of their Arrow column. A part
moves as a whole, so only the first byte of each part changes the distance that
bytes move. The running sum of these changes gives every byte its new place, and one
scatter writes them all. Restoring a text runs the same way back, as a gather.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyho.llm.common import read

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
# Bytes of text that are worked on together; a longer text is worked on alone.
BYTES_AT_ONCE = 4_000_000
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def moves(size: int, starts: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """How far each of ``size`` bytes moves, from the first byte of each part and its distance, in order."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, np.diff(distances, prepend=0))
    return np.cumsum(steps[:-1])


def _in_order(*parts: np.ndarray) -> np.ndarray:
    """The first parts of all texts and the second ones and so on, text by text."""
    return np.stack(parts, axis=1).reshape(-1)


def token_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the tokens of all texts end, and how many there are before each text.

    A token is a word with the white space before it, or the white space at the end of a text.
    """
    text_end = np.zeros(len(data) + 1, bool)
    text_end[offsets[1:]] = True
    space = SPACE[data]
    ends = text_end[1:] | (~space & np.append(space[1:], True)[:len(data)])
    return np.flatnonzero(ends) + 1, np.append(0, np.cumsum(ends))[offsets]


def scatter(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray,
            forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts rearranged: their bytes and offsets. Each is cut at ``first`` and ``second``."""
    start, end, changed, suffix_first = offsets[:-1], offsets[1:], forms != "plain", forms == "spm"
    mark = len(PREFIX)
    out_offsets = offsets + np.append(0, np.cumsum(changed * 3 * mark))
    at = out_offsets[:-1]
    prefix, middle, suffix = first - start, second - first, end - second
    prefix_mark = at + np.where(suffix_first, mark + suffix, 0)
    suffix_mark = at + np.where(suffix_first, 0, mark + prefix)
    middle_mark = at + 2 * mark + prefix + suffix
    targets = [np.where(changed, place + mark, at + before) for place, before in
               ((prefix_mark, 0), (middle_mark, prefix), (suffix_mark, prefix + middle))]
    result = np.empty(out_offsets[-1], np.uint8)
    distance = moves(len(data), _in_order(start, first, second), _in_order(*targets) - _in_order(start, first, second))
    result[np.arange(len(data)) + distance] = data
    for text, places in ((PREFIX, prefix_mark), (SUFFIX, suffix_mark), (MIDDLE, middle_mark)):
        for i, letter in enumerate(text.encode()):
            result[places[changed] + i] = letter
    return result, out_offsets


def gather(data: np.ndarray, offsets: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts from which :func:`scatter` made these, from their marks and forms alone."""
    start, end, changed, suffix_first = offsets[:-1], offsets[1:], forms != "plain", forms == "spm"
    mark = len(PREFIX)
    place = {}
    for text in MARKS:
        hits = np.ones(max(len(data) - mark + 1, 0), bool)
        for i, letter in enumerate(text.encode()):
            hits &= data[i:len(data) - mark + 1 + i] == letter
        hits = np.flatnonzero(hits)
        row = np.searchsorted(offsets, hits, "right") - 1
        place[text] = end.copy()
        # Plain texts may hold marks, and two texts side by side may seem to.
        place[text][changed] = hits[changed[row] & (hits + mark <= end[row])]
    prefix = np.where(changed, place[PREFIX] + mark, start)
    prefix_end = np.where(suffix_first, place[MIDDLE], place[SUFFIX])
    middle = np.where(changed, place[MIDDLE] + mark, end)
    suffix = np.where(changed, place[SUFFIX] + mark, end)
    old_offsets = offsets - np.append(0, np.cumsum(changed * 3 * mark))
    first = old_offsets[:-1] + prefix_end - prefix
    second = first + end - middle
    starts = _in_order(old_offsets[:-1], first, second)
    distance = moves(old_offsets[-1], starts, _in_order(prefix, middle, suffix) - starts)
    return data[np.arange(old_offsets[-1]) + distance], old_offsets


def _groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches of about ``BYTES_AT_ONCE``, each with the bytes and offsets of a text column."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_string())
        if not len(texts):
            continue
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BYTES_AT_ONCE, "right")) - 1)
            yield batch.slice(row, stop - row), data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
            row = stop


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    large = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data))
    return large.cast(pa.string())


def draws(seed: Column | str, id_column: str) -> list[Column]:
    """Four numbers from 0 to 2 ** 32 - 1 that depend on the seed and a row's id alone; a null id counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def rearrange_texts(documents: DataFrame, seed: int = 42, changed_percent: int = 50, suffix_first_percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its text rearranged for infilling.

    Returns the id, ``n`` (tokens of the text), ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars`` and ``middle_chars`` (code points; null for plain texts) and the new text.
    Nothing is shuffled, and a row's result depends on its id and text alone.

    A null text counts as an empty one. Empty texts and those that hold one of the marks stay
    plain. Repeated rows give repeated results, other columns are ignored, and an empty
    table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    one, two, three, four = draws(seed, id_column)
    marked = F.lit(False)
    for mark in MARKS:
        marked |= text.contains(mark)
    form = (F.when((text == "") | marked | (three % 100 >= changed_percent), "plain")
            .when(four % 100 < suffix_first_percent, "spm").otherwise("psm"))
    rows = documents.select(F.col(id_column).alias("id"), text.alias("text"), form.alias("form"), one.alias("one"), two.alias("two"))

    def work(batches):
        for rows, data, offsets in _groups(batches, "text"):
            forms = rows.column("form").to_numpy(zero_copy_only=False).astype(str)
            ends, before = token_ends(data, offsets)
            count = np.diff(before)
            cuts = np.sort([rows.column(name).to_numpy() % (count + 1) for name in ("one", "two")], axis=0)
            # A cut after no token is the text's start; plain texts are a prefix alone.
            places = np.append(ends, 0)
            first, second = (np.where(forms == "plain", offsets[1:], np.where(cut == 0, offsets[:-1], places[before[:-1] + cut - 1])) for cut in cuts)
            letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            plain = forms == "plain"
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array(count, pa.int64()), rows.column("form"),
                 pa.array(letters[first] - letters[offsets[:-1]], pa.int64(), mask=plain),
                 pa.array(letters[second] - letters[first], pa.int64(), mask=plain),
                 _strings(*scatter(data, offsets, first, second, forms))],
                ["id", "n", "form", "prefix_chars", "middle_chars", "text"])

    made = rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, n long, form string, "
                                 "prefix_chars long, middle_chars long, text string")
    return made.withColumnsRenamed({"id": id_column, "text": text_column})


def restore_texts(rearranged: DataFrame, text_column: str = "text", form_column: str = "form") -> DataFrame:
    """``rearranged`` with a further column ``restored``: the text before :func:`rearrange_texts`."""
    def work(batches):
        for rows, data, offsets in _groups(batches, text_column):
            forms = rows.column(form_column).to_numpy(zero_copy_only=False).astype(str)
            yield pa.RecordBatch.from_arrays([*rows.columns, _strings(*gather(data, offsets, forms))], [*rows.schema.names, "restored"])

    kept = rearranged.drop("restored")
    return kept.mapInArrow(work, StructType([*kept.schema, StructField("restored", StringType())]))


def infilling_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents rearranged for infilling, with digests of the new texts and of those restored from them."""
    rows = restore_texts(rearrange_texts(read(spark, base_dir, "documents", "doc_id", "text")))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
