"""SentencePiece ids with sampled segmentations that a row key reproduces, and lossless decoding."""

import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import wrap_texts, utf8_bytes
from tillhouse.llm.frames import make_arrow_text_udf, with_derived_columns
from tillhouse.llm.lattice import LatticeSampler, PieceTrie

DEFAULT_MODEL = "piece_bpe_32k.model"

# So low that a byte piece is drawn only for a character that the vocabulary lacks.
_BYTE_FALLBACK_WEIGHT = 1e-30
_MIN_LOG_PROB = -30.0


@dataclass(frozen=True)
class PieceModel:
    """What tasks need of a SentencePiece model: by id, the ``spellings`` in bytes and the ``log_chances``."""

    spellings: pa.Array
    log_chances: np.ndarray
    is_byte: np.ndarray
    trie: PieceTrie
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Read a model with byte fallback, by default ``DEFAULT_MODEL`` in the folder that TOKENIZER_DIR names.

        A unigram model's scores are log chances. A BPE model only ranks its pieces, so Zipf's law stands in.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = list(range(model.get_piece_size()))
        is_byte = np.array(model.is_byte(ids))
        scores = np.array(model.get_score(ids))
        if is_byte.sum() != 256:
            raise ValueError(
                f"{path} has no byte fallback, so it cannot encode every text without loss"
            )

        def spelling(piece_id: int) -> bytes:
            piece = model.id_to_piece(piece_id)
            if (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                return b""
            return (
                bytes.fromhex(piece[3:5])
                if is_byte[piece_id]
                else piece.replace("▁", " ").encode()
            )

        spellings = [spelling(piece_id) for piece_id in ids]
        bytes_first = np.argsort(~is_byte, kind="stable").tolist()
        trie = PieceTrie.of(
            {
                spellings[piece_id]: piece_id
                for piece_id in bytes_first
                if spellings[piece_id]
            }
        )
        if np.array_equal(scores, np.round(scores)):
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(
                zipf
                / zipf[~is_byte & np.array([bool(piece) for piece in spellings])].sum()
            )
        prefix = " " if model.encode("a", out_type=str)[0].startswith("▁") else ""
        return cls(
            pa.array(spellings),
            np.maximum(scores, _MIN_LOG_PROB),
            is_byte,
            trie,
            prefix,
        )

    def weights(self, alpha: float) -> np.ndarray:
        """Each piece's chance to the power of ``alpha``."""
        return np.where(
            self.is_byte, _BYTE_FALLBACK_WEIGHT, np.exp(alpha * self.log_chances)
        )

    def spell(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids, less the space that encoding puts first."""
        flat = ids.values.fill_null(-1).to_numpy()
        known = pa.array(flat, mask=(flat < 0) | (flat >= len(self.spellings)))
        pieces = pa.ListArray.from_arrays(
            ids.offsets, self.spellings.take(known).fill_null(b"")
        )
        spelt = pc.if_else(ids.is_valid(), pc.binary_join(pieces, b""), None)
        return (
            pc.replace_substring_regex(spelt, f"^{self.prefix}", "", max_replacements=1)
            if self.prefix
            else spelt
        )


def _make_encoder(model: PieceModel, alpha: float):
    sampler = LatticeSampler(
        model.trie, pc.binary_length(model.spellings).to_numpy(), model.weights(alpha)
    )

    def encode_slice(texts: pa.Array, seeds: pa.Array) -> dict:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, wrap_texts(texts, model.prefix, "")
        )
        values, offsets = sampler.sample(*utf8_bytes(prefixed), seeds.to_numpy())
        ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), values, mask=texts.is_null()
        )
        return {
            "ids": ids,
            "lossless": pc.equal(model.spell(ids), texts.cast(pa.binary())).fill_null(
                True
            ),
        }

    return encode_slice


def encode(
    documents: DataFrame,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """All documents with sampled piece ``ids``, and ``lossless``, the proof that they decode to the text.

    ``alpha`` runs from 0, where all segmentations are equally likely, to 1, where they follow the model.
    The draw depends on the text, the key and the ``seed`` alone, so partitioning and retries don't change it,
    and another seed gives another epoch. Texts are not normalised; unknown characters become byte pieces.

    A null text has null ids, an empty text has none, and a long text is encoded in full. Null is a key like
    any other, and rows with the same key and text get the same ids. A column named like a result is replaced,
    and no rows give no rows.
    """
    if not 0 <= alpha <= 1:
        raise ValueError("alpha must be from 0 to 1")
    sample = make_arrow_text_udf(
        partial(_make_encoder, model, alpha), "ids array<int>, lossless boolean"
    )
    text = F.col(text_column)

    def columns(found: Column) -> dict[str, Column]:
        return {
            "ids": found["ids"],
            "lossless": found["lossless"]
            & F.coalesce(F.is_valid_utf8(text), F.lit(True)),
        }

    return with_derived_columns(
        documents, sample(text, F.xxhash64(key_column, F.lit(seed))), columns
    )


def decode(
    encoded: DataFrame,
    model: PieceModel,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """All rows with the text that their ids spell, whichever segmentation they are.

    Null ids give a null text and no ids an empty one. Control ids, null ids in a list and ids outside the
    vocabulary spell nothing, and bytes that form no character become U+FFFD.
    """
    spelt = F.arrow_udf(lambda ids: model.spell(ids), "binary")(F.col(ids_column))
    return encoded.withColumn(text_column, F.make_valid_utf8(spelt.cast("string")))
