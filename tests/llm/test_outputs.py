"""Mixing, token files, archives, chat windows and the trained models."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lineworks.llm import chat_windows, context_tree, factorization_machine, mixing, token_files, warc_bundles
from lineworks.session import scratch_path


def test_mix_meets_its_weights_and_budget(spark, documents, rows, nothing):
    weights = {r.source: r for r in mixing.source_weights(documents, max_repeats=3.0).collect()}
    assert sum(r.weight for r in weights.values()) == pytest.approx(1)
    order = mixing.mixed_order(documents, max_repeats=3.0, block_words=5000).collect()
    used = Counter()
    for r in order:
        used[r.source] += r.n_words
    longest = max(r.n_words for r in order)
    assert all(r.quota <= used[s] <= r.quota + longest for s, r in weights.items())
    assert {r.doc_id for r in order} == {r[0] for r in rows}
    repeats = [r.quota / r.n_words for r in weights.values()]
    assert max(repeats) / min(repeats) <= 3.01
    assert Counter(r.doc_id for r in mixing.mixed_documents(documents, max_repeats=3.0).collect()) == Counter(r.doc_id for r in order)
    assert mixing.mixed_order(nothing).isEmpty()


def test_mix_meets_an_entropy(spark):
    docs = spark.createDataFrame([(i, "w " * 10, "abbbbccccccccc"[i % 14]) for i in range(140)], "doc_id long, text string, source string")
    weights = [r.weight for r in mixing.source_weights(docs, target_entropy=1.4).collect()]
    assert -sum(w * math.log2(w) for w in weights) == pytest.approx(1.4, abs=1e-4)


def test_token_files_hold_what_the_tokenizer_gives(spark, documents, rows, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    extra = ["It's 1,000. <|endoftext|> É, «a», ÉCOLE.", "...,. a.b,c <|ENDOFTEXT|>", "Σίσυφος. ×, \x1c"]
    more = spark.createDataFrame([(1000 + i, x) for i, x in enumerate(extra)], "doc_id long, text string")
    docs = documents.select("doc_id", "text").unionByName(more)
    folder = scratch_path(spark, "tokens")
    token_files.write_token_files(docs, folder, path)
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    texts = [(r[0], r[1]) for r in rows] + [(1000 + i, x) for i, x in enumerate(extra)]
    expected = Counter((i, *tokenizer.encode(x or "", add_special_tokens=False).ids, 2) for i, x in texts)
    assert Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    ids = [r.doc_id for r in got if r.doc_id is not None]
    assert ids == sorted(ids)
    assert token_files.encoded(nothing, path).isEmpty()


def test_archives_round_trip(spark):
    pages = [(3, "http://a/b c\r\n", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (5, "u", ""), (None, "u", "<p>é</p>"), (7, "u", "x" * 600_000), (8, "u", "z"), (8, "u", "z")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, first long")
    folder = scratch_path(spark, "warc")
    warc_bundles.write_archives(table, folder)
    first = {"<p>é</p>": 1, "": 2}
    expected = Counter()
    for page, _, html in pages:
        data = (html or "").encode()
        refers = first.get(html or "", page)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected[(page, len(data), digest, *(("response", None, data) if refers == page else ("revisit", refers, None)))] += 1
    assert Counter((*r[:5], None if r[5] is None else bytes(r[5])) for r in warc_bundles.read_archives(spark, folder).collect()) == expected
    assert warc_bundles.read_page(spark, folder, 7)["payload"] == b"x" * 600_000
    assert warc_bundles.read_page(spark, folder, 99) is None
    empty = scratch_path(spark, "warc")
    warc_bundles.write_archives(table.limit(0), empty)
    assert warc_bundles.read_archives(spark, empty).isEmpty()


def test_tokenizers_that_heed_case_are_refused(nothing):
    with pytest.raises(ValueError, match="case"):
        token_files.encoded(nothing, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_chat_windows_keep_every_turn_once(spark):
    # Made-up turns; some look like markup.
    turns = [(1, 0, "system", "Be <b>kind</b> \\")] + [(1, i, ["assistant", "user"][i % 2], f"</turn> \\<turn {i}> " + "w " * (i % 9)) for i in range(1, 60)]
    turns += [(2, 0, "user", None), (2, 1, None, "x"), (2, 1, None, "x"), (None, 0, "assistant", "no id"), (3, 0, "assistant", "long " * 500)]
    table = spark.createDataFrame([(*t, "c") for t in turns], "conv_id long, turn long, role string, text string, window string")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    windows = chat_windows.windows(table, file, window_tokens=120, history_tokens=60)
    first = [w for w in windows.orderBy("window").collect() if w.conv_id == 1]
    assert len(first) > 5
    assert all(w.text.startswith("<turn system>Be \\<b\\>kind") for w in first)
    assert all(w.n_repeated > 1 for w in first[1:])
    got = {r.conv_id: r for r in chat_windows.described(windows).collect()}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat_windows.described(chat_windows.windows(table.limit(0), file)).isEmpty()


def test_chat_windows_stay_within_their_tokens(spark):
    # Made-up turns of all sizes, one without spaces and one larger than a window.
    pick = random.Random(3)
    said = ["Be brief."] + ["word, " * pick.choice([1, 5, 30, 70]) for _ in range(150)] + ["a1b2" * 40, "long " * 300, "end"]
    turns = [(c, i, "system" if i == 0 and c else ["assistant", "user"][i % 2], t) for c in (0, 1) for i, t in enumerate(said)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    windows = chat_windows.windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), file, 200, 80).collect()
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    over = 0
    for w in windows:
        assert w.n_tokens == size(w.text)
        lines = w.text.splitlines(keepends=True)
        if w.n_tokens > 200:
            over += 1
            assert len(lines) == w.conv_id + 1 and w.n_repeated == w.conv_id
        elif w.window:
            repeated = lines[w.conv_id : w.n_repeated]
            assert sum(map(size, repeated)) <= 80
            # One more turn of the history would break a limit.
            told = sum(len(v.text.splitlines()) - v.n_repeated for v in windows if v.conv_id == w.conv_id and v.window < w.window)
            earlier = told - len(repeated) - 1
            if earlier >= w.conv_id:
                more = size(f"<turn {turns[earlier + w.conv_id * len(said)][2]}>{said[earlier]}</turn>\n")
                used = sum(map(size, lines[: w.n_repeated + 1]))
                assert sum(map(size, repeated)) + more > 80 or used + more > 200
    assert over == 2


def test_text_scores(documents, rows, nothing):
    held_out = lambda doc: doc is not None and zlib.crc32(str(doc).encode()) % 7 == 2
    tokens = [(r[0], [*(r[1] or "").encode().lower().split(), b"\n"]) for r in rows]
    counts = Counter(w for doc, words in tokens if not held_out(doc) for w in words)
    total, distinct = counts.total(), len(counts)
    expected = Counter()
    for doc, words in tokens:
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        expected[doc, held_out(doc), len(words), sum(counts[w] > 0 for w in words), total, round(base, 4)] += 1
    got = context_tree.text_scores(documents).collect()
    assert Counter((*r[:5], round(r.base_score, 4)) for r in got) == expected
    assert all(r.score < 0 for r in got)
    assert context_tree.text_scores(nothing).isEmpty()


def test_byte_probabilities_add_up_and_follow_the_counts(spark):
    words = [(bytearray([b]), 0) for b in range(256) if b not in (10, 32)] + [(b"ab", 90), (b"ac", 10), (b"\n", 20)]
    grams = Counter()
    for word, n in words:
        text = bytes(context_tree.DEPTH - 1) + b" " + word + (b"" if word == b"\n" else b" ")
        for end in range(context_tree.DEPTH + 1, len(text) + 1):
            grams[int.from_bytes(text[end - context_tree.DEPTH - 1 : end], "big")] += n
    model = context_tree.byte_model(spark.createDataFrame(list(grams.items()), "gram long, n long")).collect()
    first = {r.gram & 255: 10**r.score for r in model if r.gram >> 8 == 32}
    assert 0.99 < sum(first.values()) < 1
    assert first[ord("a")] > 0.7
    after = {r.gram & 255: r.score for r in model if r.gram >> 8 == 32 << 8 | ord("a")}
    assert after[ord("b")] > after[ord("c")] > after[ord(" ")]


def test_the_order_of_words_counts(spark):
    words = "the river runs under an old stone bridge".split()
    texts = [" ".join(words)] * 80 + [" ".join(words[::-1])]
    scores = {r.doc_id: r.score for r in context_tree.text_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert scores[0] > scores[80] + 3


def test_krichevsky_trofimov_estimate():
    expected = 1.0
    for k, bit in enumerate([0, 1, 1, 0, 1]):
        expected *= ([0, 1, 1, 0, 1][:k].count(bit) + 0.5) / (k + 1)
    assert math.exp(context_tree.coded(np.array([2.0]), np.array([3.0]))[0]) == pytest.approx(expected, rel=1e-9)


def test_pairs_are_summed_by_the_identity():
    random_ = np.random.default_rng(3)
    width = 3
    values = random_.normal(size=(factorization_machine.BUCKETS + width, 1 + factorization_machine.FACTORS))
    words, structure = np.array([5, 9, 5, 70]), random_.normal(size=(1, width))
    x = [(w, 0.25) for w in words] + [(factorization_machine.BUCKETS + i, structure[0, i]) for i in range(width)]
    expected = sum(values[i, 0] * a for i, a in x)
    expected += sum(values[x[p][0], 1:] @ values[x[q][0], 1:] * x[p][1] * x[q][1] for p in range(len(x)) for q in range(p))
    got, _ = factorization_machine._pairs(values, words, np.array([0, 4]), structure)
    assert got[0] == pytest.approx(expected)


def test_classifier_on_held_out_texts(spark, documents, nothing):
    pick = random.Random(1)
    good, bad = "river stone walks under green light".split(), "buy now $$$ click free !!!".split()
    rows = [(i, " ".join(pick.choices((good if i % 3 else bad) + ["and", "the"], k=40)), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = factorization_machine.quality_scores(table.drop("quality"), table.select("doc_id", "quality")).collect()
    held_out = [r for r in got if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    assert sum(r.predicted == int(r.doc_id % 3 > 0) for r in held_out) >= 0.95 * len(held_out)
    without = factorization_machine.quality_scores(documents, table.select("doc_id", "quality").limit(0)).collect()
    assert {r.score for r in without} == {0.5}
    assert factorization_machine.quality_scores(nothing, table).isEmpty()
