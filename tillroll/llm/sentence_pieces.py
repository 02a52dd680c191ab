"""Encoding and decoding with a SentencePiece model, run by the tokenizers library.

The model file is a protocol buffer. Its pieces, scores and normaliser
settings are read here and rebuilt as a ``tokenizers`` pipeline, whose
batches are encoded by several threads. ``encode_documents`` holds every
document against the original implementation.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from tillroll.llm.batches import handing_back, text_slices

SPACE = "▁"
# Values of the model file's enumerations.
UNIGRAM, BPE = 1, 2
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6


def default_model_path() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol-buffer message."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte, at = data[at], at + 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value, at

    at = 0
    while at < len(data):
        key, at = number(at)
        kind = key & 7
        if kind == 0:
            value, at = number(at)
        else:
            size, at = number(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """What the model file says, as far as encoding needs it."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    model_type: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    trim_spaces: bool


def read_model(content: bytes) -> PieceModel:
    pieces, scores, kinds = [], [], []
    trainer, normaliser = {}, {}
    for number, value in _fields(content):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append(piece[1].decode())
            scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
            kinds.append(piece.get(3, 1))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normaliser = dict(_fields(value))
    return PieceModel(
        tuple(pieces),
        tuple(scores),
        tuple(kinds),
        trainer.get(3, UNIGRAM),
        bool(trainer.get(35, 0)),
        normaliser.get(2, b""),
        bool(normaliser.get(3, 1)),
        bool(normaliser.get(4, 1)),
    )


def word_pattern(model: PieceModel) -> str:
    """What can be encoded on its own: a word with the spaces before it.

    Where no piece has a space after another character, no merge crosses from
    a word into the next space. Otherwise a text is one such unit.
    """
    if any(SPACE in piece.lstrip(SPACE) for piece in model.pieces):
        return "(?s).+"
    return f"{SPACE}*[^{SPACE}]+|{SPACE}+"


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The same encoder and decoder as a ``tokenizers`` pipeline."""
    if model.model_type not in (UNIGRAM, BPE):
        raise ValueError(f"model type {model.model_type} is neither unigram nor BPE")
    unknown = model.kinds.index(UNKNOWN)
    if model.model_type == UNIGRAM:
        core = models.Unigram(
            list(zip(model.pieces, model.scores, strict=True)), unknown, model.byte_fallback
        )
    else:
        ids = {piece: i for i, piece in enumerate(model.pieces)}
        usable = {p for p, kind in zip(model.pieces, model.kinds, strict=True) if kind == 1}
        # Any split of a piece into two pieces may be merged; the piece with
        # the best score goes first.
        merges = [
            (-model.scores[ids[piece]], ids[piece[:cut]], ids[piece[cut:]], piece[:cut], piece[cut:])
            for piece in usable
            for cut in range(1, len(piece))
            if piece[:cut] in usable and piece[cut:] in usable
        ]
        core = models.BPE(
            ids,
            [merge[3:] for merge in sorted(merges)],
            unk_token=model.pieces[unknown],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(word_pattern(model)), "isolated")
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
        + [decoders.Strip(" ", 1, 0)] * model.dummy_prefix
    )
    return tokenizer


class WordEncoder:
    """Encodes batches of texts, each distinct word once.

    Words go to ``tokenizers`` in batches, which it encodes on several
    threads, and to the original implementation for comparison. The first
    ``max_words`` words met stay known between batches; frequent words are
    among them.
    """

    def __init__(self, content: bytes, max_words: int = 500_000) -> None:
        model = read_model(content)
        self.tokenizer = build_tokenizer(model)
        self.original = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.word = re.compile(word_pattern(model))
        self.dummy_prefix = model.dummy_prefix
        self.max_words = max_words
        # Ids are kept as the bytes of 32-bit integers.
        self.known: dict[str, bytes] = {}
        # Words have their space mark already, and keep it when decoded.
        self.bare = Tokenizer(self.tokenizer.model)
        self.bare.decoder = decoders.Sequence(
            [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
        )

    def segment(self, words: list[str]) -> list[list[int]]:
        """Piece ids of words that carry their leading space mark already."""
        return [e.ids for e in self.bare.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[dict[str, bytes], set[str], set[str]]:
        """Ids of each word, the words that the original encodes otherwise,
        and those that decode to something else."""
        own = self.segment(words)
        spaced = [w.replace(SPACE, " ") for w in words]
        plain = [w.removeprefix(" ") if self.dummy_prefix else w for w in spaced]
        other = self.original.encode(plain, num_threads=1)
        back = self.bare.decode_batch(own, skip_special_tokens=False)
        ids = {word: array("i", encoded).tobytes() for word, encoded in zip(words, own, strict=True)}
        # The original adds its prefix to text only, so a lone space says nothing.
        unlike = {w for w, t, a, b in zip(words, plain, own, other, strict=True) if t and a != b}
        return ids, unlike, {w for w, a, b in zip(words, spaced, back, strict=True) if a != b}

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool], list[bool]]:
        """Piece ids of each text, whether they decode to the text again, and
        whether the original agrees on its words."""
        normalise = self.tokenizer.normalizer.normalize_str
        # The dummy prefix goes before text only.
        normal = [normalise(text) if text else "" for text in texts]
        words = [self.word.findall(text) for text in normal]
        new = set().union(*words).difference(self.known)
        fresh, unlike, lossy = self._encode_words(list(new))
        self.known |= fresh
        table = self.known.__getitem__
        ids = [np.frombuffer(b"".join(map(table, own)), np.int32) for own in words]
        # Only words without a fault are remembered, so that each is found again.
        for word in fresh if len(self.known) > self.max_words else unlike | lossy:
            del self.known[word]
        start = int(self.dummy_prefix)
        whole = [
            a[start:].replace(SPACE, " ") == b and (not lossy or lossy.isdisjoint(own))
            for a, b, own in zip(normal, texts, words, strict=True)
        ]
        return ids, whole, [not unlike or unlike.isdisjoint(own) for own in words]


@lru_cache(maxsize=1)
def _encoder(content: bytes) -> WordEncoder:
    """One encoder per Python worker; its known words last for a task."""
    return WordEncoder(content)


def decode_ids(ids: Column, model_path: str) -> Column:
    """The text that a column of piece ids stands for; null stays null.

    Ids that the model doesn't have fail the query.
    """
    with open(model_path, "rb") as file:
        content = file.read()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = build_tokenizer(read_model(content))
        size = tokenizer.get_vocab_size()
        for batch in batches:
            known = batch.dropna()
            if any(len(own) and not 0 <= own.min() <= own.max() < size for own in known):
                raise ValueError(f"piece ids must lie between 0 and {size - 1}")
            texts = tokenizer.decode_batch([own.tolist() for own in known], skip_special_tokens=False)
            yield pd.Series(texts, known.index, dtype=object).reindex(batch.index, fill_value=None)

    return decode(ids)


def encode_documents(
    documents: DataFrame, model_path: str, batch_chars: int = 1_000_000, threads: int = 2
) -> DataFrame:
    """Piece ids of each text, with what decoding and the original say.

    One row per row: doc_id; ``ids``; ``round_trip``, whether the ids decode
    to the text again; ``parity``, whether the original implementation gives
    the same ids for every word. Null counts as the empty text. The model
    file is read where the plan is built and travels with the tasks. Texts
    are encoded in batches of about ``batch_chars`` characters, a longer text
    alone, by ``threads`` threads in each Python worker.
    """
    with open(model_path, "rb") as file:
        content = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Read when the library starts its threads; by default it takes all cores.
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        encoder = _encoder(content)
        try:
            for part in text_slices(batches, batch_chars):
                texts = [text or "" for text in part.column(1).to_pylist()]
                ids, same, parity = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists, pa.array(same), pa.array(parity)],
                    ["doc_id", "ids", "round_trip", "parity"],
                )
        finally:
            # The worker lives on and may run other stages, which need the memory.
            encoder.known.clear()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        handing_back(encode), "doc_id long, ids array<int>, round_trip boolean, parity boolean"
    )
