"""Documents packed whole: every token once, and few sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tallyho.llm import tokens, whole_packing


def test_groups_hold_every_item_and_hardly_more_sequences_than_needed():
    numbers = random.Random(4)
    for capacity, sizes in ((2048, [min(2048, int(numbers.paretovariate(1.1) * 90)) for _ in range(4000)]),
                            (10, [4, 6, 5, 5, 3, 7, 10, 1, 1, 8]), (10, [6] * 4), (10, []), (9, [3] * 9), (7, [7, 1, 7])):
        groups = whole_packing.pack_lengths(sizes, capacity)
        assert sorted(at for group in groups for at in group) == list(range(len(sizes)))
        assert all(sum(sizes[at] for at in group) <= capacity for group in groups)
        assert all(sum(3 * sizes[at] > capacity for at in group) <= 2 for group in groups)
        alone = sum(2 * size > capacity for size in sizes)
        assert len(groups) <= max(-(-sum(sizes) // capacity), alone) * 1.01 + 1


def test_pieces_cover_whole_documents(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    definition = tokens.read_tokenizer("byte_bpe_50k.json")
    texts = [None, "", " \n\n\n x", "word " * 9000, *(" ".join(random.Random(i).choices(["a", "few", "plain", "words"], k=9 * i)) for i in range(80))]
    table = spark.createDataFrame([(i, text, 7, "x") for i, text in enumerate(texts)], "doc_id LONG, text STRING, length INT, ids STRING")
    rows = whole_packing.pack_whole(table.union(table.where("doc_id = 2")).coalesce(2), definition, 0, capacity=512).collect()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    whole = [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for text in texts]
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
        assert len(r.ids) == 4 * r.length
    assert len(pieces.pop(2)) == 2 and len(pieces) == len(texts) - 1
    for doc_id, found in pieces.items():
        found.sort(key=lambda r: r.piece)
        assert b"".join(r.ids for r in found) == whole[doc_id] and [r.piece for r in found] == list(range(len(found)))
        assert [r.start for r in found] == [0, *np.cumsum([r.length for r in found])[:-1]]
        assert all(r.length == 512 for r in found[1:])
    for found in sequences.values():
        found.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in found])
        assert [r.offset for r in found] == [0, *ends[:-1]] and ends[-1] <= 512
    assert whole_packing.pack_whole(table.limit(0), definition, 0).count() == 0
