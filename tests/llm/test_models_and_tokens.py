"""Tokenizers against the public library, the language model, vectors, chats and languages against plain versions."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tremorlake.llm import byte_bpe, chat_format, language_id, language_model, token_counts, vector_search
from tremorlake.llm.vocabulary import PATTERN, parse_ranks, read_ranks

#: Made up: white space of many kinds, contractions, marks, other scripts and long runs.
ODD_TEXTS = [None, "", " ", "It's  the\n\n end\t ", "aaaa" * 90, " " * 300 + "x", "Größe ñandú 東京 🙂🙂", "\x1c\x85 a　b", "<|endoftext|>",
             r"\### Assistant: </turn> ok", "1234567 + x_y == 'll"]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_token_ids_equal_the_public_library(spark, ranks_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "x")], "doc_id int, text string, token_ids string")
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=parse_ranks(read_ranks(ranks_path)), special_tokens={})
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks_path), ranks_path).collect()
    for row in found:
        text = "no id" if row["doc_id"] is None else ODD_TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
    assert sorted(map(str, byte_bpe.encode(docs, ranks_path, decoded=True).collect())) == sorted(map(str, found))
    assert len(found) == len(ODD_TEXTS) + 1 and byte_bpe.encode(docs.limit(0), ranks_path).count() == 0


def test_shared_prefixes_count_like_all_splits():
    scores = {bytes((b,)): -3.0 for b in b"abc"} | {b"ab": -4.0, b"abc": -8.0, b"bc": -4.0, b"ca": -6.0, b"caab": -5.0}

    def splits(word):
        return [[]] if not word else [[word[:n], *rest] for n in range(1, len(word) + 1) if word[:n] in scores for rest in splits(word[n:])]

    words = sorted({bytes(random.Random(k).choices(b"abc", k=k % 9 + 1)) for k in range(80)})
    expected = [min((-sum(scores[p] for p in s), len(s)) for s in splits(w))[1] for w in words]
    assert token_counts.best_counts(words, token_counts.with_endings(scores)) == expected


def test_token_counts_of_odd_rows(spark, ranks_path):
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, " the the")], "doc_id long, text string")
    assert sorted(map(tuple, token_counts.count_tokens(docs, ranks_path).collect())) == [(1, 0, 0), (1, 0, 0), (2, 0, 0), (3, 2, 2)]


def plain_kneser_ney(texts):
    """The chance of a word after another by the textbook's formulas, and the words with an unseen one."""
    pairs = Counter(pair for t in texts for pair in zip(["<", *t.split()], [*t.split(), ">"]))
    lefts = Counter(word for _, word in pairs)

    def discounts(counts):
        n = [max(sum(c == k for c in counts.values()), 1e-9) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0.0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k), 0.9 * k) for k in (1, 2, 3)]

    upper, lower = discounts(pairs), discounts(lefts)
    spread = sum(lower[min(c, 3)] for c in lefts.values()) / len(pairs) / (len(lefts) + 1)

    def chance(before, word):
        alone = spread + (lefts[word] - lower[min(lefts[word], 3)]) / len(pairs)
        after = {w: c for (v, w), c in pairs.items() if v == before}
        if not after:
            return alone
        count, total = after.get(word, 0), sum(after.values())
        return (count - upper[min(count, 3)] + sum(upper[min(c, 3)] for c in after.values()) * alone) / total

    return chance, [*lefts, "unseen"]


def test_scores_equal_textbook_model_whose_chances_add_up(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("abcdefghijklmnop", [1 / k for k in range(1, 17)], k=rng.randrange(12))) for _ in range(60)]
    chance, words = plain_kneser_ney(texts)
    for before in ["<", *words]:
        assert sum(chance(before, word) for word in words) == pytest.approx(1)
    asked = [*texts[:20], "", "p unseen a", "unseen", *(f"{v} {w}" for v in words[:6] for w in words if w != ">" and v != ">")]
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in language_model.score(rows, model).collect()}
    for k, text in enumerate(asked):
        steps = zip(["<", *text.split()], [*text.split(), ">"])
        assert found[k] == pytest.approx(sum(math.log10(chance(*step)) for step in steps), abs=1e-9)


def test_scoring_fails_if_a_model_file_is_lost(spark):
    rows = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = language_model.train(rows)
    folder = model.folder.removeprefix("file:")
    for name in os.listdir(folder):
        if name.startswith("pair-"):
            os.remove(os.path.join(folder, name))
    with pytest.raises(Exception, match="FileNotFoundError"):
        language_model.score(rows, model).collect()


def test_model_beats_single_tokens(spark):
    rng = random.Random(2)
    follow = {w: rng.sample("abcdefgh", 2) for w in "abcdefgh"}

    def text():
        words = [rng.choice("abcdefgh")]
        while len(words) < 30:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    train = [text() for _ in range(200)]
    model = language_model.train(spark.createDataFrame([(t,) for t in [*train, None]], "text string"))
    counts = Counter(w for t in train for w in t.split())
    assert (model.tokens, model.distinct) == (sum(counts.values()) + 201, 9)
    rows = spark.createDataFrame([(1, text()), (2, None), (3, "A unseen")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_model.score(rows, model).collect()}
    assert found[1]["score"] > found[1]["base_score"] and found[2]["n_tokens"] == 1 and found[3]["n_known"] == 2
    base = sum(math.log10((n + 1) / (model.tokens + 10)) for n in (counts["a"], 0, 201))
    assert found[3]["base_score"] == pytest.approx(base)
    empty = language_model.train(rows.limit(0))
    assert [r["score"] for r in language_model.score(rows.where("doc_id = 2"), empty).collect()] == [0.0]


@pytest.mark.parametrize("outlier", [0.0, 70_000.0, 2.0 ** 24])
def test_nearest_vectors_equal_a_full_scan(spark, outlier):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(400, 8)).astype("float32")]
    vectors[5:40] = [vectors[0]] * 35
    vectors[77] = [outlier, *vectors[77][1:]]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(1000, None, 1), (1100, [math.nan] * 8, 1), (1200, [None] * 8, 1), (1300, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    found = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = np.floor(np.array(vectors, "float32").astype(float) * 1024).astype(int)
    assert sorted(found) == list(range(0, 400, 20))
    for query, got in found.items():
        scores = sorted((-int(whole[query] @ whole[i]), i) for i in range(400) if i != query)[:10]
        assert sorted(got) == [(k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_chats_of_all_layouts_come_back(spark):
    records = ['{"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}',
               '{"instruction": "a", "output": "b"}', '{"prompt": "a", "response": "b"}',
               '{"conversations": [{"from": "user", "value": "a"}, {"from": "assistant", "value": "b"}]}', '{"other": 1}', "no JSON", None]
    turns = chat_format.canonical_turns(spark.createDataFrame(list(enumerate(records)), "conv_id long, record string"))
    read = {r["conv_id"]: r for r in chat_format.read_back(chat_format.formatted(turns)).collect()}
    assert all([tuple(t) for t in read[i]["turns"]] == [("user", "a"), ("assistant", "b")] and read[i]["loss_text"] == "b" for i in range(4))
    assert all(read[i]["turns"] is None for i in (4, 5, 6))


@pytest.mark.parametrize("text", [t or "" for t in ODD_TEXTS] + ["\\", "####", "#\\#", "</turn>\n### user: x</turn>\n", "</turn</turn>", ": a"])
def test_marks_inside_texts_come_back(text):
    formatted, ((start, end),) = chat_format.format_turns([(text, text), ("assistant", text)])
    assert [(chat_format.unescape(r), chat_format.unescape(t)) for r, t in chat_format._FORMATTED.findall(formatted)] == [(text, text), ("assistant", text)]
    assert chat_format.unescape(formatted[start:end]) == text


def test_languages_from_text_declaration_and_host(spark):
    # Made-up sentences of common words of each language.
    words = {"en": "the and with that there which from have been would".split(), "de": "der und nicht mit sich auch werden einer durch wurde".split()}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang, f"{lang}.example.{lang}", "x") for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(900, " ".join(words["de"]), "en", None, "x"), (901, None, "en", "en.example.en", "x"), (902, "", None, None, "x"),
             (903, "こんにちは世界、今日はとても良い天気ですね。散歩に行きましょう。" * 3, "ja", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, language string")
    found = {r["doc_id"]: r for r in language_id.identify(docs, languages=("de", "en")).collect()}
    assert len(found) == len(rows) and all(found[i]["language"] == rows[i][2] and found[i]["accepted"] for i in range(80))
    assert found[900]["language"] == "de"
    assert [(found[i]["language"], found[i]["accepted"]) for i in (901, 902, 903)] == [("und", False)] * 3
    assert language_id.identify(docs.limit(0)).count() == 0
