"""Encode and decode text with SentencePiece unigram and BPE models.

The `sentencepiece` package loads the model file and applies its normalisation rules. Segmentation
and decoding are vectorised over batches here, and match that package's output.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from limitwatch.llm import tasks
from limitwatch.llm.arrays import (
    to_binary_array,
    from_list_array,
    lengths_to_offsets,
    iter_batch_bounds,
    segment_sums,
    to_bytes,
    to_list_array,
)
from limitwatch.llm.piece_lattice import Segmenter
from limitwatch.llm.tables import (
    select_id_and_text,
    read_corpus_table,
    resolve_tokenizer_path,
)
from limitwatch.llm.word_memo import RaggedArray, WordCache, decode_words

_SPACE = "▁"
_BYTES_PER_SEARCH = 1 << 19
_IDS_PER_DECODE = 1 << 18
# Protobuf field numbers and enum values used in the model file.
_PIECES_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
# Control ids decode to a sentinel byte that UTF-8 never uses, so no character can span one.
# The sentinel is then dropped, while every other invalid byte becomes a replacement character.
_BREAK, _STRAY = b"\xff", b"\xfe"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDCFF), 0xFFFD) | {
    0xDCFF: None
}


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _read_fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message's varint and length-delimited fields, keyed by field number."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if fixed_size := {1: 8, 5: 4}.get(tag & 7):
            pos += fixed_size
            continue
        value, pos = _read_varint(message, pos)
        if tag & 7 == 2:
            value, pos = message[pos : pos + value], pos + value
        fields[tag >> 3].append(value)
    return fields


def _read_type(message: bytes) -> int:
    return _read_fields(message).get(_TYPE_FIELD, [1])[-1]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _build_boundary_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that span two characters and occur in no piece."""
    is_boundary = np.arange(1 << 16) & 0xC0 != 0x80
    piece_bytes = np.frombuffer(_BREAK.join(map(str.encode, pieces)), np.uint8)
    is_boundary[_byte_pairs(piece_bytes)] = False
    return is_boundary


class PieceCodec:
    """Encoder and decoder for a SentencePiece model file.

    Pieces that span words, and the user-defined and unused piece types, are not supported.
    """

    def __init__(self, path: str):
        model_proto = Path(path).read_bytes()
        self._model = model = SentencePieceProcessor(model_proto=model_proto)
        fields = _read_fields(model_proto)
        types = [*map(_read_type, fields[_PIECES_FIELD])]
        algorithm = _read_type(b"".join(fields[_TRAINER_FIELD]))
        vocab = {
            model.id_to_piece(id_): id_
            for id_, type_ in enumerate(types)
            if type_ == _NORMAL
        }
        if algorithm not in (_UNIGRAM, _BPE) or {*types} - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(f"{path} is not a plain unigram or BPE model")
        if any(_SPACE in piece.lstrip(_SPACE) for piece in vocab):
            raise ValueError(f"{path} has pieces that reach across words")
        scores = {piece: model.get_score(id_) for piece, id_ in vocab.items()}
        self._segmenter = Segmenter(scores, by_merging=algorithm == _BPE)
        self._ids = np.array([*map(vocab.get, self._segmenter.pieces), model.unk_id()])
        self._byte_ids = np.flatnonzero(np.array(types) == _BYTE)
        self._is_border = _build_boundary_table(vocab)
        self._memo = WordCache(self._encode_words)
        self._is_control = np.array(types) == _CONTROL
        surfaces = [self._surfaces(id_, type_) for id_, type_ in enumerate(types)]
        self._surfaces_by_place = pa.array(
            [form for forms in zip(*surfaces) for form in forms]
        )

    def _surfaces(self, id_: int, type_: int) -> tuple[bytes, bytes]:
        """Return a piece's mid-text and start-of-text forms. The latter may drop a space."""
        piece = self._model.id_to_piece(id_)
        at_start = self._model.decode([id_]).encode()
        if type_ == _CONTROL:
            return _BREAK, _BREAK
        if type_ == _BYTE:
            return (bytes.fromhex(piece[3:5]).replace(_BREAK, _STRAY),) * 2
        return (
            piece.replace(_SPACE, " ").encode() if type_ == _NORMAL else at_start
        ), at_start

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids, without BOS or EOS ids."""
        normalised = [
            self._model.normalize(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        data, offsets = to_bytes(pa.array(normalised, pa.binary()))
        boundaries = self._word_offsets(data, offsets)
        ids, word_offsets = self._memo(to_binary_array(data, boundaries))
        offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        # Collapse consecutive unknown characters into a single unknown id.
        unk_indices = np.flatnonzero(ids == self._model.unk_id())
        repeats = np.setdiff1d(unk_indices[1:][np.diff(unk_indices) == 1], offsets)
        return to_list_array(
            np.delete(ids, repeats), offsets - np.searchsorted(repeats, offsets)
        )

    def _word_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find split offsets that no piece can span, including the start of each run of spaces."""
        first, second, third = _SPACE.encode()
        spaces = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces] = True
        is_boundary[spaces + 3] = False
        is_boundary[1:-1] |= self._is_border[_byte_pairs(data)]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        batch_bounds = iter_batch_bounds(
            to_bytes(words)[1], _BYTES_PER_SEARCH, len(words)
        )
        ids, lengths = zip(
            *(self._search(words[start:stop]) for start, stop in batch_bounds)
        )
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _search(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids and counts per word, with byte fallback if the model supports it."""
        pieces, code_points, offsets = self._segmenter.segment(decode_words(words))
        if not len(self._byte_ids):
            return self._ids[pieces], np.diff(offsets)
        is_unknown = pieces == self._segmenter.unknown
        utf8_chars = [
            chr(code_point).encode() for code_point in code_points[is_unknown]
        ]
        counts = np.ones(len(pieces), np.int64)
        counts[is_unknown] = [*map(len, utf8_chars)]
        ids = np.repeat(self._ids[pieces], counts)
        unk_bytes = np.frombuffer(b"".join(utf8_chars), "u1")
        ids[np.repeat(is_unknown, counts)] = self._byte_ids[unk_bytes]
        return ids, segment_sums(counts, offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Control ids and null ids produce no output."""
        batch_bounds = iter_batch_bounds(
            from_list_array(id_lists)[1], _IDS_PER_DECODE, len(id_lists)
        )
        texts = [
            text
            for start, stop in batch_bounds
            for text in self._spell(id_lists[start:stop])
        ]
        return pa.array([*map(_decode_utf8, texts)], pa.string())

    def _spell(self, id_lists: pa.ListArray) -> list[bytes]:
        ids, offsets = from_list_array(id_lists)
        ids, offsets = ids[~np.isnan(ids)], lengths_to_offsets(~np.isnan(ids))[offsets]
        ids = np.where(
            (ids >= 0) & (ids < len(self._is_control)), ids, self._ids[-1]
        ).astype(int)
        non_control = np.append(np.flatnonzero(~self._is_control[ids]), len(ids))
        text_starts = non_control[np.searchsorted(non_control, offsets[:-1])]
        ids[text_starts[text_starts < offsets[1:]]] += len(self._is_control)
        data, piece_offsets = to_bytes(self._surfaces_by_place.take(ids))
        return to_binary_array(data, piece_offsets[offsets]).to_pylist()


def encode_pieces(
    documents: DataFrame, model_file: str, verify: bool = False
) -> DataFrame:
    """Encode each document in full, returning `doc_id` and `ids` for every input row.

    Null text yields an empty list. `verify` decodes the ids and adds a `round_trip` column, which
    is false where the model's normalisation is lossy. Null and duplicate document ids pass
    through, other columns are ignored, and empty input produces empty output.
    """
    codec = documents.sparkSession.sparkContext.broadcast(PieceCodec(model_file))

    def encode_batch(batch: pa.RecordBatch) -> tasks.Columns:
        ids = codec.value.encode(batch["text"])
        checks = [pc.equal(codec.value.decode(ids), batch["text"])] if verify else []
        return batch["doc_id"], ids, *checks

    schema = "doc_id long, ids array<int>" + (", round_trip boolean" if verify else "")
    return tasks.map_text_batches(
        select_id_and_text(tasks.repartition_small_input(documents)),
        encode_batch,
        schema,
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode the `ids` column, returning `doc_id` and `text` for every input row.

    A null list decodes to an empty string, and an out-of-vocabulary id to the unknown piece.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(PieceCodec(model_file))
    return tasks.map_batches(
        encoded.select("doc_id", "ids"),
        lambda batch: (batch["doc_id"], codec.value.decode(batch["ids"])),
        "doc_id long, text string",
    )


def run_sentence_pieces(
    spark: SparkSession, data_dir: str, model: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Encode every document as SentencePiece ids, and check that they decode to its text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_pieces(documents, resolve_tokenizer_path(model), verify=True)
    return encoded.withColumn("n_pieces", F.size("ids").cast("long"))
