"""Word-pair encoding against the tokenizers library, and fill-in-the-middle cuts against a plain split."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from marketbars.llm import bytepairs, middles

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
SCHEMA = "doc_id long, text string, n int, h1 string, ids string"
ODD = ["Hello's WORLD, you'll see 12½ x² naïve—“quoted” İstanbul ΑΣ Σ", "日本語のテキスト。 漢字 한국어", "é å Å ̈́", "a\x1cb\x85c\xa0d e　f",
       "<|endoftext|>A<|startoftext|> <|endoftext", "👩‍👩‍👧 \U0001f600!!!???", "aaaaaaaaaaaaaaaa ababababab", "Ǆ ǅ ŉ ß ſ ﬁ", "\x00\x01\t\r\n", "é " * 50]
TEXTS = [None, "", " \n ", " lead and trail  ", "one", "one", "<P> marked", *ODD, " ".join(map(str, range(30_000)))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(TEXTS)] + [(None, "no id", None, None, None), (4, "one", 1, "x", "y")], SCHEMA)


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_ids_and_decoded_text_equal_the_library(spark, docs):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(3)
    letters = "abcdeéßñ日Σσ'’.,-12²́ \n\t\xa0"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(2000)]
    frame = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    for row in bytepairs.encode_documents(frame, path).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids, texts[row["doc_id"]]
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bytepairs.encode_documents(docs, path).count() == len(TEXTS) + 2
    assert bytepairs.encode_documents(docs.limit(0), path).count() == 0


def test_words_are_forgotten_and_learnt_again(monkeypatch):
    if not TOKENIZERS:
        pytest.skip("TOKENIZER_DIR is not set")
    encoder = bytepairs.PairEncoder(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    texts = [f"word{i} number {i * 7919}" for i in range(200)]
    before = list(encoder.encode(texts))
    monkeypatch.setattr(bytepairs, "CACHED_WORDS", 20)
    monkeypatch.setattr(bytepairs, "SLICE_CHARS", 50)
    assert list(encoder.encode(texts)) == before == list(encoder.encode(texts)) and len(encoder.known) <= 40


def test_wavelet_ranks_equal_counts():
    symbols = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix, at = middles.WaveletMatrix(symbols, 2), np.arange(1001)
    for s in range(4):
        assert (matrix.rank(s, at) == np.concatenate([[0], np.cumsum(symbols == s)])).all()


def test_cuts_equal_a_plain_split(docs, monkeypatch):
    token = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    rows = {r["doc_id"]: r for r in middles.fill_in_middle(docs, rate=100).withColumn("back", middles.restored(middles.F.col("output"), middles.F.col("form"))).collect()}
    forms = set()
    for i, text in enumerate(TEXTS):
        text, row = text or "", rows[i]
        tokens = token.findall(text)
        digest = hashlib.sha256(f"42:{i}".encode()).hexdigest()
        a, b = sorted(int(digest[k:k + 8], 16) % (len(tokens) + 1) for k in (0, 8))
        assert row["n"] == len(tokens) and row["back"] == text
        forms.add(row["form"])
        if row["form"] == "plain":
            assert not text or "<P>" in text
            assert row["output"] == text and row["prefix_chars"] is None
        else:
            prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
            assert (row["prefix_chars"], row["middle_chars"]) == (len(prefix), len(middle))
            assert row["output"] == (f"<S>{suffix}<P>{prefix}<M>{middle}" if row["form"] == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert forms == {"plain", "psm", "spm"}
    assert middles.fill_in_middle(docs.limit(0)).count() == 0
    # Slices of a long text are joined without a seam.
    monkeypatch.setattr(middles, "SLICE_CHARS", 7)
    assert [len(token.findall(t or "")) for t in TEXTS] == middles.cuts([t or "" for t in TEXTS], np.zeros((len(TEXTS), 2), np.int64))[0].tolist()
