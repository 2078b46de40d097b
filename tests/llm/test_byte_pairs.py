"""Token ids against the tokenizers library, and the round trip of every text."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadshape.llm import byte_pairs
from loadshape.llm.byte_pairs import Encoder, Vocabulary, encode_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def definition(path):
    with open(path, encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(Vocabulary(definition))


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@settings(max_examples=500, deadline=None)
@given(st.text(max_size=80) | st.text("ab 'st\n\t09é<|endoftext|>", max_size=60))
def test_any_text_equals_the_library(encoder, library, text):
    (ids,) = encoder.encode_all([text])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert encoder.vocabulary.decode(ids) == text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("word", ["x" * 3000, "abcab" * 500, "thethethe" * 100, "日本語" * 300])
def test_long_words_merge_in_the_same_order(encoder, library, word):
    assert len(word.encode()) > byte_pairs.LONG_WORD
    assert encoder.encode(word).tolist() == library.encode(word, add_special_tokens=False).ids


def test_odd_documents(odd_documents, odd_texts, no_documents, definition, library):
    for row in encode_documents(odd_documents, definition).collect():
        text = odd_texts[row.doc_id] or ""
        assert row.decoded == text and row.token_ids == library.encode(text, add_special_tokens=False).ids
    assert encode_documents(no_documents, definition).count() == 0
