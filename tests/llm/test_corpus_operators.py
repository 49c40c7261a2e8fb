"""Corpus operators on small tables built here, compared with plain versions of the same rules.

All texts, credentials and labels are made up for these tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest

from tallyho.llm import (contamination, credentials, language_model, languages, near_duplicates, neighbours,
                         packing, pages, token_files, tokens, toxicity)

DOCUMENTS = "score STRING, doc_id LONG, text STRING, source STRING, lang STRING, kept STRING"
random.seed(5)
WORDS = ["".join(random.choices("abcdeghilmnorstu", k=random.randint(2, 8))) for _ in range(900)]


def prose(seed, count=120):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def documents(spark, texts):
    """A table of texts, with further columns named like those of results."""
    return spark.createDataFrame([("x", i, text, f"owner{i}", "en", "x") for i, text in enumerate(texts)], DOCUMENTS)


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.read_tokenizer("byte_bpe_50k.json")


ODD = [None, "", "   \n ", "one", "Zwei  Wörter\n\n", prose(1, 9000), prose(2), prose(2)]


def test_near_duplicates_match_all_pairs(spark):
    texts = list(ODD)
    for seed in range(20, 32):  # copies with more and more changed words
        words = prose(seed).split()
        texts += [" ".join(words[:-n] + [f"new{n}"] * n if n else words) for n in (0, 3, 9, 20, 40)]
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_near_duplicates_compare_few_texts_of_a_group_that_just_misses_the_limit(spark, monkeypatch):
    changed = [set(random.Random(i).sample(range(5, 995), 19)) for i in range(60)]  # any two share less than 0.75 of their shingles
    texts = [" ".join(f"x{i}" if n in changed[i] else f"w{n}" for n in range(1000)) for i in range(60)]
    compared, confirm = spark.sparkContext.accumulator(0), near_duplicates._confirm

    def counting(least_percent):
        def counted(batches):
            for rows in batches:
                compared.add(len(rows))
                yield rows

        return lambda batches: confirm(least_percent)(counted(batches))

    monkeypatch.setattr(near_duplicates, "_confirm", counting)
    found = near_duplicates.near_duplicates(documents(spark, [*texts, texts[0] + " more"])).collect()
    assert sorted(r.doc_id for r in found if not r.kept) == [60]
    assert 0 < compared.value <= len(texts)


def test_packing_covers_every_token_once_without_padding(spark, definition):
    texts = [*ODD, *(prose(s, 30 + 7 * s) for s in range(60))]
    rows = packing.pack_documents(documents(spark, texts).coalesce(2), definition, 0).collect()
    ids = [t + b"\0\0\0\0" for t in tokens.PieceEncoder(definition).encode(texts)]
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)])
    for doc_id, found in pieces.items():
        ends = np.cumsum([r.length for r in sorted(found, key=lambda r: r.start)])
        assert [r.start for r in sorted(found, key=lambda r: r.start)] == [0, *ends[:-1]] and ends[-1] == len(ids[doc_id]) // 4
    assert len(pieces) == len(texts)
    for found in sequences.values():
        ends = np.cumsum([r.length for r in sorted(found, key=lambda r: r.offset)])
        assert [r.offset for r in sorted(found, key=lambda r: r.offset)] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and ends[-1] & (ends[-1] - 1) == 0


def test_pieces_encode_like_whole_texts(definition):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(definition)
    whole.encode_special_tokens = True
    texts = ["a  b", " a", "a ", "a \n b", "it's  'x' \t y  z", "don't <|endoftext|> 12 3.5 — ñandú", "", "\n\n", "a\x1c b", prose(3)]
    assert tokens.PieceEncoder(definition).encode(texts) == [
        np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_token_files_return_what_was_written(spark, definition):
    ids = np.random.default_rng(1).integers(0, 2**32, 1001, dtype=np.uint32)
    for bits in (False, True):
        assert (token_files.from_planes(token_files.to_planes(ids, bits), len(ids)) == ids).all()
    rows = sorted(token_files.read_documents(token_files.encode_chunks(documents(spark, ODD), definition, 1)).collect())
    expected = [t + b"\1\0\0\0" for t in tokens.PieceEncoder(definition).encode(ODD)]
    assert [(r.n_tokens, r.ids_crc32) for r in rows] == [(len(t) // 4, zlib.crc32(t)) for t in expected]
    assert [r.start for r in rows] == [0, *np.cumsum([len(t) // 4 for t in expected])[:-1]]


def test_credentials_are_found_counted_and_masked(spark):
    own, copied = "Zx9" * 7, "a1b2c3d4" * 4
    texts = [None, "", f"é password = '{own}' end", f"see {own} here", *[f"token: {copied}"] * 4, "password: abc token=1234567"]
    rows = {r.doc_id: r.spans for r in credentials.find_credentials(documents(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end, s.live) for s in rows[2]] == [(0, 2, 14 + len(own), True)]
    assert [(s.kind, s.start, s.end) for s in rows[3]] == [(3, 4, 4 + len(own))]
    assert {(s.kind, s.owners, s.live) for s in rows[4]} == {(0, 4, False), (2, 4, False)}
    assert rows[0] == rows[1] == [] and len(rows) == len(texts)
    masked = {r.doc_id: r.text for r in credentials.mask_credentials(documents(spark, texts)).collect()}
    assert masked[0] is None and masked[2] == "é [credential]' end" and masked[3] == "see [credential] here"
    assert masked[4] == "[example credential]"


def test_contamination_sees_changed_values_and_literal_parts(spark):
    question = "a farmer named Anna sells 12 apples to her neighbour and then 12 more to the baker before she walks home"
    texts = [None, "", prose(4) + " " + question + " " + prose(5), question.replace("12", "31").replace("Anna", "Clara"),
             question.replace("12", "31", 1), prose(6),
             question.replace("Anna", "Clara").replace("12 apples", "5 apples").replace("12 more", "6 more")]
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id LONG, text STRING")
    found = {(r.doc_id, r.item_id): r.changed for r in contamination.find_contamination(documents(spark, texts), benchmark).collect()}
    assert found == {(2, 7): False, (3, 7): True, (4, 7): False, (6, 7): True}


def test_credentials_of_several_parts_are_found_alone(spark):
    # Made up for this test.
    own, padded = "abc1def.ghi2jkl.mno3pqr", "Qw3rTy=Ui0pAs"
    texts = [f"token={own}", f"see {own}. Then", f"session={own}", f"secret: {padded}", f"or {padded} here"]
    masked = {r.doc_id: r.text for r in credentials.mask_credentials(documents(spark, texts)).collect()}
    assert [masked[i] for i in (1, 2, 4)] == ["see [credential]. Then", "session=[credential]", "or [credential] here"]


def test_credentials_of_any_text_are_found_in_linear_time(spark):
    # Long runs made up for this test: letters only, one value of many parts, and many dots.
    texts = ["x" * 1_000_000, "a1." * 100_000, "." * 200_000, "token=" + "b2." * 50_000 + "b2", "gh" * 200_000 + "." * 9]
    rows = {r.doc_id: r.spans for r in credentials.find_credentials(documents(spark, texts)).collect()}
    assert [len(rows[i]) for i in range(5)] == [0, 0, 0, 1, 0]
    assert (rows[3][0].start, rows[3][0].end) == (0, 6 + 150_002)


def test_contamination_finds_new_names_and_numbers_but_no_lists(spark):
    items = ["Tom has 3 boxes. Tom gives 2 boxes to Ann. Tom then buys 4 more.", "Continue the series 3 5 7 9 11 13 15 17 19 21",
             "A town of 1,200 people grows by 2.5 percent a year", "what is the capital of Peru", "yes"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id LONG, text STRING")
    texts = ["Mary has 5 boxes. Mary gives 1 boxes to Bob. Mary then buys 9 more.", "Prices today " + " ".join(map(str, range(20, 62, 3))),
             "A town of 950 people grows by 3 percent a year", "I asked: What is the capital of Peru?", "What is the capital of Chile", "yes", "yes it is",
             "so the series 3 5 7 9 11 13 15 17 19 21 goes on"]
    found = {(r.doc_id, r.item_id): r.changed for r in contamination.find_contamination(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 0): True, (2, 2): True, (3, 3): False, (5, 4): False, (7, 1): False}


def test_contamination_finds_copies_in_any_case(spark):
    question = "On Monday Anna Smith of Leeds and Peter Jones of York sold 12 apples to Clara Brown near London Bridge"
    texts = [question.upper(), question.lower(), question.upper().replace("12", "31"), prose(7)]
    benchmark = spark.createDataFrame([(7, question)], "item_id LONG, text STRING")
    found = {r.doc_id: r.changed for r in contamination.find_contamination(documents(spark, texts), benchmark).collect()}
    assert found == {0: False, 1: False, 2: True}


def test_contamination_allows_two_values_to_become_the_same(spark):
    question = "there are 3 red and 7 blue and 4 green marbles in one of 9 boxes with 2 lids and 8 locks"
    text = "there are 5 red and 5 blue and 6 green marbles in one of 6 boxes with 1 lids and 1 locks"
    benchmark = spark.createDataFrame([(7, question)], "item_id LONG, text STRING")
    assert [r.changed for r in contamination.find_contamination(documents(spark, [text]), benchmark).collect()] == [True]


def test_language_model_prefers_texts_like_those_it_learnt(spark):
    training = documents(spark, [prose(s) for s in range(40)])
    texts = [None, prose(99), " ".join(random.Random(1).choices(["zzqx", "qqjw", "xxkv"], k=120))]
    rows = sorted(language_model.score_documents(documents(spark, texts), training, "lang").collect())
    assert [r.n_tokens for r in rows] == [1, 121, 121] and rows[0].score > rows[1].score > 2 * rows[2].score
    trie = language_model.ContextTrie(*[np.array(c) for c in zip((1, 0x2061, 3), (1, 0x2062, 1))])
    words = [bytes([b]) for b in range(256) if b not in (9, 10, 11, 12, 13, 32)]
    first = language_model._events(words)
    starts = np.flatnonzero(np.r_[True, first[0][1:] != first[0][:-1]])
    chances = 10 ** trie.scores(len(starts), np.arange(len(starts)), first[1][starts], first[2][starts])
    assert 0.9 < chances.sum() <= 1 + 1e-9  # the missing bytes are white space
    assert len(language_model.score_documents(training.limit(0), training.limit(0)).collect()) == 0


def test_language_model_keeps_rare_sequences(spark, monkeypatch):
    training, texts = documents(spark, [prose(s) for s in range(30)]), documents(spark, [prose(99), None, "zzqx \u00e9 " + prose(3)])
    score = lambda: {r.doc_id: r.score for r in language_model.score_documents(texts, training, "lang").collect()}
    whole = score()
    monkeypatch.setattr(language_model, "FREQUENT_SEQUENCES", 20)
    assert score() == pytest.approx(whole)
    sequences = language_model.count_sequences(language_model.count_words(training.selectExpr("text", "'a' AS group"))).cache()
    table = sequences.toPandas()
    trie = language_model.ContextTrie(*language_model._sizes_and_codes(table["key"].to_numpy()), table["n"].to_numpy())
    _, size, code = language_model._events([b"zzqx", b"\xc3\xa9", *sorted(set(prose(3).encode().split())), b""])
    wanted = np.unique(language_model._keys(size, code))
    exact = trie.scores(len(wanted), np.arange(len(wanted)), *language_model._sizes_and_codes(wanted))
    asked = spark.createDataFrame([(int(key),) for key in wanted], "key LONG")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")  # endings then span batches
    found = {r.key: r.scores[0] for r in language_model.predict_sequences(sequences, asked, ["a"], part_size=50).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == pytest.approx(dict(zip(wanted.tolist(), exact)))


def test_language_model_predicts_where_few_sequences_are_asked(spark):
    sequences = spark.createDataFrame([("a", key, 1) for key in range(1 << 56 | 0x6162, 1 << 56 | 0x7062, 256)],
                                      "group STRING, key LONG, n LONG")
    asked = sequences.select("key").limit(1)
    assert len(language_model.predict_sequences(sequences, asked, ["a"], part_size=1).collect()) == 1
    assert language_model.predict_sequences(sequences, asked.limit(0), ["a"]).collect() == []


def test_toxicity_finds_exactly_the_nearest_examples(spark):
    rng = np.random.default_rng(3)
    # Words from frequent to rare; the last 40 examples repeat the first 40.
    dense = (rng.random((900, 300)) < np.geomspace(0.5, 0.005, 300)) * (rng.random((900, 300)) + 0.1)
    dense[:, 0] += 0.05
    dense[860:] = dense[:40]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    rows, terms = np.nonzero(dense)
    ids = rng.permutation(900)
    index = toxicity.ExampleIndex(ids, ids % 2, rows, terms, dense[rows, terms], 300)
    ends = np.searchsorted(rows, np.arange(901))
    for query, (cosines, places) in enumerate(index.nearest(ends, terms, dense[rows, terms])):
        exact = np.round(dense @ dense[query], 6)
        assert np.allclose(cosines, np.sort(exact)[::-1][:15], atol=2e-6)
        copies = [ids[query % 860], ids[query % 860 + 860]] if query % 860 < 40 else [ids[query]]
        assert index.ids[places[:len(copies)]].tolist() == sorted(copies)
    texts = [prose(s) + (" vile wretch" if s % 4 == 0 else "") for s in range(160)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)] + [(130, None)], "doc_id LONG, toxic INT")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, texts + ["", None]), labels).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(160)) and scores[160] == scores[161] < 0.3


def test_toxicity_sums_light_words_only_where_they_matter(monkeypatch):
    rng = np.random.default_rng(8)
    # Every example has many light words and a few heavy ones.
    dense = np.hstack([(rng.random((2000, 400)) < 0.3) * 0.01, rng.random((2000, 100)) < 0.05])
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    rows, terms = np.nonzero(dense)
    index = toxicity.ExampleIndex(np.arange(2000), np.arange(2000) % 2, rows, terms, dense[rows, terms], 500)
    summed, places = [], toxicity._places
    monkeypatch.setattr(toxicity, "_places", lambda starts, lengths: summed.append(lengths.sum()) or places(starts, lengths))
    ends = np.searchsorted(rows, np.arange(101))
    for query, (cosines, _) in enumerate(index.nearest(ends, terms[:ends[-1]], dense[rows, terms][:ends[-1]])):
        assert np.allclose(cosines, np.sort(dense @ dense[query])[::-1][:15], atol=2e-6)
    assert sum(summed) < 0.2 * np.bincount(terms)[terms[:ends[-1]]].sum()


def test_toxicity_learns_from_few_examples_of_each_insult(spark):
    insults = ["wretch", "vermin", "cretin", "lout"]
    texts = [prose(s) + (f" {insults[s // 6 % 4]}" if s % 6 == 0 else "") for s in range(192)]
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(144)], "doc_id LONG, toxic INT")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, texts), labels).collect()}
    assert [i for i in range(144, 192) if scores[i] >= 0.3] == list(range(144, 192, 6))


def test_toxicity_index_takes_little_memory():
    rng = np.random.default_rng(5)
    rows, words = np.divmod(np.unique(rng.integers(0, 4000 * 50_000, 1_200_000)), 50_000)
    examples = toxicity.Examples(np.arange(50_000), np.ones(50_000), np.arange(4000), np.arange(4000) % 2, rows, words, np.ones(len(rows), int))
    tracemalloc.start()
    assert len(examples.index.ids) == 4000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50 * len(rows)  # every process of an executor makes an index of its own


def test_toxicity_without_examples_or_documents(spark):
    rows, none = documents(spark, ["a b", None]), spark.createDataFrame([], "doc_id LONG, toxic INT")
    assert {(r.doc_id, r.score) for r in toxicity.score_toxicity(rows, none).collect()} == {(0, 0.0), (1, 0.0)}
    assert toxicity.score_toxicity(rows.where("false"), none).collect() == []
    # The only example has no words, so just the text without known words resembles it.
    assert all(r.score == 1 for r in toxicity.score_toxicity(rows, spark.createDataFrame([(1, 1)], none.schema)).collect())


def test_neighbours_reach_their_recall_and_rank_ties_by_id(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(1500, 16))
    rows[700:760] = rows[3]
    table = [(i, v.tolist()) for i, v in enumerate(rows)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0])]
    vectors = spark.createDataFrame(table, "vec_id LONG, embedding ARRAY<DOUBLE>")
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found[700] == [3, 701, 702, 703, 704] and not found.keys() & {2000, 2001}
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    hits = [len({*np.argsort(-np.where(np.arange(1500) == q, -9, units @ units[q]))[:5].tolist()} & {*ids}) for q, ids in found.items() if q not in (700, 750)]
    assert sum(hits) >= 0.9 * 5 * len(hits)


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = ("<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a href=/>Home</a></nav><{tag}><h1>Title {n}</h1>"
            "<p>Caf&eacute; &amp; <b>b</b>ar {n}.\n  More text.<p>Next one {n}.<div class='comments'><p>Nice!</p></div></{tag}><footer>Foot</footer></body>")
    rows = [(i, page.format(tag="article" if i % 3 else "div", n=i)) for i in range(30)] + [(30, None), (31, ""), (32, "<nav>x")]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows, "page_id LONG, html STRING")).collect()}
    assert all(found[i] == f"Title {i} Café & bar {i}. More text. Next one {i}." for i in range(30))
    assert found[30] == found[31] == found[32] == ""


def test_numbers_alone_have_no_language(spark):
    learnt = documents(spark, ["a few plain words"] * 3)
    rows = languages.identify_languages(documents(spark, ["½ ² 12", None, "_ 7"]), learnt).collect()
    assert {r.lang_pred for r in rows} == {"und"}


def test_languages_within_and_across_families(spark):
    samples = {"en": "the of and to in is that it was for with", "de": "der die und das nicht ist mit von ein zu auf",
               "es": "el la de que y en los se del las por", "fr": "le la les des et est une que dans pour sur"}
    rows = [(i, " ".join(random.Random(i).choices(samples[lang].split(), k=40)), lang) for i, lang in enumerate(list(samples) * 40)]
    table = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 !", None)], "doc_id LONG, text STRING, lang STRING")
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(table, table.where("doc_id < 100")).collect()}
    assert all(found[i] == lang for i, _, lang in rows) and found[900] == found[901] == "und"
