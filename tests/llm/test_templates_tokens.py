"""Benchmark search on made-up questions, and the round trip of token files."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from tallyho.llm import templates, token_files
from tallyho.llm.common import read_table
from tallyho.llm.elias_fano import EliasFano, encode

QUESTION = "a train leaves at 9 and drives 120 km to Paris where Anna waits for 3 hours and then drives back with Anna at 60 km per hour"


def test_questions_with_other_values_are_found(spark):
    texts = {
        1: "Well. " + QUESTION + " and so on",
        2: QUESTION.replace("Anna", "Boris").replace("120", "85").replace("km", "miles"),
        3: QUESTION.replace("with Anna", "with Boris"),
        4: "some other text about a train that leaves at 9 and never comes back to where it was",
        5: None,
        6: "",
        7: " ".join(QUESTION.split()[:12]),
        8: (QUESTION + ". ") * 50,
        9: QUESTION.upper(),
        10: QUESTION.replace("120", "85").replace("with Anna", "with Boris").replace("9", "7").replace("3", "5"),
    }
    items = spark.createDataFrame([(0, QUESTION, 1), (0, QUESTION, 1), (1, None, 1), (2, "too short", 1)], "item_id long, text string, doc_id int")
    df = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, item_id int")
    got = {r.doc_id: r for r in templates.find_items(df, items).collect()}
    assert set(got) == {1, 2, 3, 8, 9}
    assert {d for d, r in got.items() if r.same_values} == {1, 8, 9}
    assert templates.find_items(df, items.limit(0)).count() == templates.find_items(df.limit(0), items).count() == 0


def lined_up(doc, item):
    """Share of an item's windows that lie in a document word for word, or with other values that stay the same."""

    def split(text):
        marked = re.sub(r"(?<=[\w,;] )([A-Z])(?=[a-z])", "\x01\\1", text).lower()
        words = [w for w in re.split(r"[^\w\x01]+", marked) if w]
        kinds = []
        for k, w in enumerate(words):
            unit = k and words[k - 1][0].isdigit() and w in templates.UNITS
            kinds.append("#" if w[0].isdigit() else "@" if w[0] == "\x01" else "%" if unit else w)
        return [w.strip("\x01") for w in words], kinds

    (doc_words, doc_kinds), (words, kinds) = split(doc), split(item)
    n, found = templates.WINDOW, set()
    for shift in range(-len(words), len(doc_words)):
        places = [p for p in range(len(words) - n + 1) if 0 <= p + shift <= len(doc_words) - n]
        alike = [p for p in places if kinds[p : p + n] == doc_kinds[p + shift : p + shift + n]]
        exact = {p for p in places if words[p : p + n] == doc_words[p + shift : p + shift + n]}
        pairs = {(words[k], doc_words[k + shift]) for p in alike for k in range(p, p + n) if kinds[k] in "#@%"}
        steady = len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)
        found |= exact | (set(alike) if steady else set())
    return len(found) / (len(words) - n + 1)


def test_found_items_equal_plain_search(spark):
    """Parts of a question, once or many times over, with other values or words between them."""
    r = random.Random(4)
    words = QUESTION.split()
    texts = [" ".join(words[:8]) + " again " + " and ".join([" ".join(words[8:16])] * 20), "so " + (" ".join(words[3:12]) + " ") * 40]
    for _ in range(60):
        parts = []
        for _ in range(r.randrange(1, 5)):
            a = r.randrange(len(words))
            part = " ".join(words[a : a + r.randrange(6, 28)])
            parts.append(part.replace("Anna", r.choice(["Anna", "Boris"])).replace("120", r.choice(["120", "7"])))
        texts.append(" then ".join(parts))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x.doc_id: x.share for x in templates.find_items(df, spark.createDataFrame([(0, QUESTION)], "item_id long, text string")).collect()}
    shares = {k: lined_up(t, QUESTION) for k, t in enumerate(texts)}
    assert got == pytest.approx({k: s for k, s in shares.items() if s >= templates.COVERED})
    assert 5 < len(got) < len(texts) - 5 and 1 not in got


def test_short_questions_are_found_at_every_place(spark):
    questions = {n: " ".join(f"{'abcdefghijklm'[i]}{'xyz'[n % 3]}{n}q" for i in range(n)) for n in range(1, 14)}
    questions[20] = "Who met Anna in Paris?"
    filler = "some words before it go here and there"
    rows = [(100 * n + lead, " ".join([*filler.split()[:lead], q, "and", "more"])) for n, q in questions.items() for lead in range(5)]
    rows += [(1, "who met anna in london"), (2, "WHO MET ANNA IN PARIS"), (3, None), (100, rows[0][1])]
    items = spark.createDataFrame(list(questions.items()), "item_id long, text string")
    found = templates.find_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    want = [(100 * n + lead, n) for n in questions for lead in range(5)] + [(2, 20)]
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted(want)


def test_whole_items_in_stored_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    documents = {r.doc_id: " ".join((r.text or "").split()) for r in read_table(spark, folder, "documents").collect()}
    items = {r.item_id: " ".join(r.text.split()) for r in read_table(spark, folder, "benchmark").collect()}
    held = {(d, i) for i, item in items.items() for d, text in documents.items() if item in text}
    found = {(r.doc_id, r.item_id) for r in templates.benchmark_leaks(spark, folder).collect()}
    assert held and held <= found
    assert len({d for d, _ in found}) <= 0.04 * len(documents)


@pytest.mark.parametrize("values", [[], [0], [7], [-5, -5, 3], [0, 2**40], list(range(1000)), [0] * 700 + [2**33] * 5])
def test_elias_fano_round_trip(values):
    coded = EliasFano(encode(np.array(values, np.int64)))
    assert coded.values().tolist() == values and [coded[k] for k in range(len(coded))] == values


def test_elias_fano_is_small():
    values = np.cumsum(np.random.default_rng(1).integers(0, 1000, 100_000))
    assert len(encode(values)) * 8 < 11.5 * len(values)


TEXTS = [None, "", " ", "It's 3.14, isn't it?\n\nYes  no \n x", "naïve Ünï²3 àb — \U0001f600 <|endoftext|>", "a,b. c.d\n e\nF", "end.<|endoftext|> Next<|endoftext|>", " lead", "word " * 4000, "a  b   c \n d\n e \n", "  two\t x\n ", "x \u00a0 y \x1c z", "\n \n", "it 's don't  're", "x" * 5000]


@pytest.mark.parametrize("rows", ["odd cases", "table"])
def test_token_files_hold_what_the_tokenizer_returns(spark, data_dir, tmp_path, monkeypatch, rows):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK_IDS", 5000)
    df = read_table(spark, f"{data_dir}/sf0.001", "documents")
    if rows != "table":
        df = spark.createDataFrame([(i * 3 - 5, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int").repartition(4)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: r for r in token_files.encode_documents(df).collect()}
    start = 0
    for r in sorted(df.collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        want = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert (got[r.doc_id].start, got[r.doc_id].n_tokens, got[r.doc_id].ids_crc32) == want, r.text
        start += len(ids)
    assert token_files.encode_documents(df.limit(0)).count() == 0


def test_words_are_forgotten_in_turn(monkeypatch):
    """With a small memory, the ids stay those of whole texts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    monkeypatch.setattr(token_files, "CACHED", 20)
    encoder, r = token_files.Encoder(path), random.Random(3)
    for _ in range(60):
        texts = ["".join(r.choice(["a", "Bc", " ", " ", "\n", "'s", "12", ".", "é", "\u3000", "\t", "z" * 70]) for _ in range(r.randrange(30))) for _ in range(5)]
        whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(texts)] == whole
        assert len(encoder.known) < 20 + 5 * 30 and not any(len(w) > token_files.LONGEST for w in encoder.known)


def test_a_word_is_learned_once_whatever_follows_it():
    """Punctuation, line breaks and endings make no new words, and the ids stay those of whole texts."""
    encoder = token_files.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["the word, the word. the word\nthe word; the word's end", "", "two  <|endoftext|>\n\n<|endoftext|>  more ", "x12 345b 'll6 \x85 \x1c  é,\u2003 y\n"]
    whole = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(texts)] == whole
    assert len([w for w in map(str, encoder.known) if "word" in w]) == 1
