import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from floorcast.llm.tokens import Vocabulary
from floorcast.llm.words import Words
from tests.llm.corpora import words_of

TEXT_FRAGMENTS = [
    *" \t\n\v\f\r\x00\x1c\x85\xa0　́̌",
    *"aJÉßİΣ中😀1.,!'<|>",
    "'s",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from([*TEXT_FRAGMENTS, "x" * 31])).map("".join),
    min_size=1,
)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_words_match_regex_reference_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert words.spelled(np.arange(len(words.starts))) == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes.tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS_STRATEGY)
def test_cached_word_encoding_matches_tokenizer_ids(vocabulary, ids_of, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_latin_character_encoding_matches_tokenizer(vocabulary, ids_of):
    text = " ".join(
        f"{chr(code_point)} a{chr(code_point)}b" for code_point in range(33, 0x180)
    )
    assert vocabulary.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_encodes_unsplit_text(vocabulary):
    path = os.path.join(os.path.dirname(vocabulary.path), "byte_bpe_50k.json")
    text = "Two  spaces,\n\nand a Line"
    ids, _ = Vocabulary(path, 50256).encode(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 50256]
