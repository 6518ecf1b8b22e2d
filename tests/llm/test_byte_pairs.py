import os
import random

import pytest
from tokenizers import Tokenizer

from skywatts.llm.byte_pairs import ASCII_WORD, WORD, Vocabulary, _Memory, decoder, encoder, round_trip


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_documents_equal_the_library(spark, documents, path):
    library = Tokenizer.from_file(path)
    coded = documents.withColumn("ids", encoder(spark, path)("text")).withColumn("back", decoder(spark, path)("ids"))
    coded = coded.withColumn("both", round_trip(spark, path)("text"))
    for row in coded.collect():
        assert (row.both.ids, row.both.text) == (row.ids, row.back)
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.back == library.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_special_tokens_and_odd_ids(spark, path):
    library = Tokenizer.from_file(path)
    texts = ["a<|endoftext|>b  <|endoftext|> c", "!!<|endoftext|>", "<|endof", "unassigned ՘ ࣿ x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", encoder(spark, path)("t").alias("ids")).collect()
    assert [r.ids for r in rows] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    ids = spark.createDataFrame([([64, None, 99_999_999, -1, 65],), ([50256],), ([],), (None,), ([222],)], "ids array<int>")
    assert [r[0] for r in ids.select(decoder(spark, path)("ids")).collect()] == ["ab", "<|endoftext|>", "", None, "�"]


def test_speculation_equals_merging(path):
    vocabulary, rng = Vocabulary(path), random.Random(3)
    words = ["".join(rng.choices("aehtinrs 0é", k=rng.randint(1, 30))) for _ in range(3000)]
    merged = [vocabulary.merged(w.encode().decode("latin-1")) for w in words]
    proposed = [vocabulary.proposed(w.encode().decode("latin-1")) for w in words]
    assert vocabulary.encode_words(words) == merged
    assert 0 < sum(a != b for a, b in zip(merged, proposed, strict=True)) < len(words)


def test_ascii_words_equal_those_of_all_texts():
    rng, signs = random.Random(4), [*map(chr, range(128)), *"''''", *"stremvldSTR", *" \n\t\r", *"09"]
    for _ in range(5000):
        text = "".join(rng.choices(signs, k=40))
        assert ASCII_WORD.findall(text) == WORD.findall(text)


def test_each_word_is_encoded_once(path, monkeypatch):
    vocabulary, encoded = Vocabulary(path), []
    encode = vocabulary.encode_words
    monkeypatch.setattr(vocabulary, "encode_words", lambda words: encoded.extend(words) or encode(words))
    memory, library = _Memory(vocabulary), Tokenizer.from_file(path)
    for texts in (["a cat, a dog", "", "the cat"], ["a dog<|endoftext|> naïve"], []):
        ids, ends = memory.encode(texts)
        assert ids.tolist() == [i for text in texts for i in library.encode(text, add_special_tokens=False).ids]
        assert len(ends) == len(texts) and (not texts or ends[-1] == len(ids))
    assert sorted(encoded) == sorted({"a", " cat", ",", " a", " dog", "the", " naïve"})


def test_no_documents(spark, no_documents, path):
    assert no_documents.select(decoder(spark, path)(encoder(spark, path)("text"))).collect() == []
