"""Test that the automaton accepts exactly the outputs of byte-pair encoding and matches the tokenizers library."""

from __future__ import annotations

import json
import random
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobaugur.errors import SettingsError
from jobaugur.llm import queries
from jobaugur.llm.bpe import (
    AutomatonTokenizer,
    compile_tokenizer,
    decode_documents,
    encode_documents,
)
from jobaugur.llm.pieces import tokenizer_path
from jobaugur.llm.token_automaton import START, TokenAutomaton
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

WORD_TOKENIZER_PATH = tokenizer_path(queries.WORD_TOKENIZER)
FRAGMENTS = [*" \n'.!<=>aSté1Σİ̸́  世", "'LL", "the", "aaaa", "</w>", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def both(request) -> tuple[AutomatonTokenizer, Tokenizer]:
    definition = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return AutomatonTokenizer(compile_tokenizer(definition)), Tokenizer.from_str(
        definition
    )


def apply_merges_by_rank(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


def generate_random_merges(seed: int) -> tuple[list[str], list[tuple[str, str]]]:
    """Generate a vocabulary and merges over a two-letter alphabet, allowing self-merges and unreachable merges."""
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 9:
        pair = rng.choice(tokens), rng.choice(tokens)
        if "".join(pair) not in tokens and len("".join(pair)) < 6:
            merges.append(pair)
            tokens.append("".join(pair))
    return tokens, merges


@pytest.mark.parametrize("seed", range(25))
def test_automaton_acceptance_and_encoding_match_reference_bpe(seed):
    tokens, merges = generate_random_merges(seed)
    automaton = TokenAutomaton(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    for sequence in product(tokens, repeat=3):
        state = START
        for token in sequence:
            state = (
                None if state is None else automaton.step(state, tokens.index(token))
            )
        expected = apply_merges_by_rank("".join(sequence), merges)
        assert (state is not None) == (list(sequence) == expected)
        assert [
            tokens[token_id] for token_id in automaton.encode("".join(sequence))
        ] == expected
    assert automaton.n_states <= len(merges) + 1


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_and_decoding_match_reference_tokenizer(both, texts):
    tokenizer, reference = both
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(both):
    tokenizer, reference = both
    rng = random.Random(0)
    sequences = [
        [rng.choice([rng.randrange(300), rng.randrange(51_000)]) for _ in range(n % 9)]
        for n in range(300)
    ]
    decoded = tokenizer.decode(pa.array(sequences, pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == reference.decode_batch(
        sequences[1:], skip_special_tokens=False
    )


def test_rejects_unsupported_configs_and_unknown_characters():
    with pytest.raises(SettingsError, match="earlier tokens"):
        TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])
    with pytest.raises(SettingsError, match="no token for 'x'"):
        TokenAutomaton({"a": 0}, []).encode("axa")
    config = json.loads(Path(WORD_TOKENIZER_PATH).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    with pytest.raises(SettingsError, match="dropout"):
        compile_tokenizer(json.dumps(config))


def test_encodes_edge_cases_and_preserves_other_columns(spark):
    reference = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    texts = [*EDGE_CASE_TEXTS, prose(30_000, 2)]
    encoded_df = encode_documents(
        with_conflicting_columns(create_documents_df(spark, texts).coalesce(1)),
        WORD_TOKENIZER_PATH,
    )
    rows = decode_documents(encoded_df, WORD_TOKENIZER_PATH).collect()
    assert [row.ids for row in rows] == [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row.decoded for row in rows] == [
        reference.decode(row.ids, skip_special_tokens=False) for row in rows
    ]
    assert [(row.text, row.score, row["odd.name"]) for row in rows] == [
        (text, "own", "own") for text in texts
    ]


def test_handles_null_ids_and_empty_tables(spark):
    ids_df = make_df(
        spark, [(None,), ([],), ([None, -1, 320, 10**6],)], "ids array<int>"
    ).coalesce(1)
    assert [
        row.decoded for row in decode_documents(ids_df, WORD_TOKENIZER_PATH).collect()
    ] == ["", "", "a</w>"]
    assert (
        encode_documents(create_documents_df(spark, []), WORD_TOKENIZER_PATH).collect()
        == []
    )


def test_round_trip_query_hashes_match_reference_tokenizer(spark, tables):
    reference = Tokenizer.from_file(WORD_TOKENIZER_PATH)
    table = pq.read_table(Path(tables, "documents.parquet"))
    encodings = reference.encode_batch_fast(
        table["text"].to_pylist(), add_special_tokens=False
    )
    expected = []
    for doc_id, ids in zip(
        table["doc_id"].to_pylist(),
        (encoding.ids for encoding in encodings),
        strict=True,
    ):
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in hash_inputs),
            )
        )
    assert sorted(queries.bpe_round_trip(spark, tables).collect()) == sorted(expected)
