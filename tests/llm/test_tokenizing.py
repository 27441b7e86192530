"""Test that token counts and SentencePiece IDs exactly match the tokenizer libraries."""

import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from limitwatch.llm import sentence_pieces, token_counts
from limitwatch.llm.tables import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, random_text
from tests.support import assert_same_rows

BYTE_BPE = resolve_tokenizer_path("byte_bpe_50k.json")
PIECE_BPE = resolve_tokenizer_path("piece_bpe_32k.model")
FRAGMENTS = [*"aabeetnh  ,.'s\n\t-=_é\u00a0\u2003\u0301中😀1İΣ\x85\x1c"]
FRAGMENTS += ["<|endoftext|>", "'ll", " " * 17]
ROWS = [*EDGE_CASE_ROWS, (1, random_text(random.Random(0), 30_000))]


def random_strings(fragments: list[str], count: int = 2000) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts(sample_dir) -> list[str]:
    sample = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    unsegmented = [
        "a" * 70_001,
        " " * 999,
        "漢字" * 2000,
        *("".join(t.split()) for t in sample[:20]),
    ]
    return [*sample[:200], *random_strings(FRAGMENTS), *unsegmented]


def test_token_counts_match_tokenizers_library(texts):
    expected = [
        len(tokens.ids) for tokens in Tokenizer.from_file(BYTE_BPE).encode_batch(texts)
    ]
    assert (
        token_counts.TokenCounter(BYTE_BPE).count(pa.array(texts)).tolist() == expected
    )


def test_token_counts_for_edge_case_rows(spark):
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    sizes = [
        (n, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for n, text in ROWS
    ]
    counts_df = token_counts.count_tokens(documents(spark, ROWS), BYTE_BPE, limit=4)
    assert_same_rows(counts_df, [(*size, size[2] > 4) for size in sizes])
    assert token_counts.count_tokens(documents(spark, []), BYTE_BPE).isEmpty()


def test_single_token_fast_path_excludes_unreachable_tokens(tmp_path):
    # In this synthetic vocabulary "b c" merges first, which makes "abc" unreachable.
    vocabulary = {
        token: i for i, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "tokenizer.json"))
    assert token_counts.find_single_token_strings(tokenizer) == vocabulary.keys() - {
        "abc"
    }
    assert token_counts.TokenCounter(path).count(pa.array(["abc", "ab"])).tolist() == [
        2,
        1,
    ]


def test_bpe_encoding_matches_sentencepiece_and_round_trips(texts):
    codec = sentence_pieces.PieceCodec(PIECE_BPE)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=PIECE_BPE).encode(texts)
    assert codec.decode(ids).to_pylist() == texts


def test_decoding_random_ids_matches_sentencepiece():
    rng = random.Random(0)
    ids = [rng.choices(range(400), k=rng.randrange(8)) for _ in range(2000)]
    decoded = sentence_pieces.PieceCodec(PIECE_BPE).decode(pa.array(ids))
    assert decoded.to_pylist() == [
        *map(SentencePieceProcessor(model_file=PIECE_BPE).decode, ids)
    ]


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model with the given scores and no byte pieces or normalization rules."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    return b"".join(pieces) + encode_field(3, encode_field(1, b"identity"))


def test_unigram_codec_matches_sentencepiece(tmp_path):
    rng = random.Random(0)
    stems = ("".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(80))
    subwords = [rng.choice(["", "▁"]) + stem for stem in stems]
    scores = {piece: -rng.randrange(8, 80) / 8 for piece in [*"▁abc", *subwords, "xa"]}
    (path := tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    texts = random_strings([*"aaabbcc  xy"]) + random_strings(["abc", "ba", "cc"], 200)
    reference = SentencePieceProcessor(model_file=str(path))
    codec = sentence_pieces.PieceCodec(str(path))
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids).to_pylist() == [*map(reference.decode, ids.to_pylist())]


def test_edge_case_rows_round_trip(spark):
    encoded_df = sentence_pieces.encode_pieces(
        documents(spark, ROWS), PIECE_BPE, verify=True
    )
    decoded_df = sentence_pieces.decode_pieces(
        encoded_df.where("round_trip"), PIECE_BPE
    )
    assert_same_rows(decoded_df, [(doc_id, text or "") for doc_id, text in ROWS])
    assert sentence_pieces.encode_pieces(documents(spark, []), PIECE_BPE).isEmpty()


def test_decode_skips_nulls_and_maps_out_of_range_ids_to_unknown():
    codec = sentence_pieces.PieceCodec(PIECE_BPE)
    decoded = codec.decode(pa.array([None, [None, 261], [-1], [10**6]]))
    assert decoded == codec.decode(pa.array([[], [261], [0], [0]]))
