"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from sample text. A document is assigned
the language whose dictionary compresses it best, and is rejected if the runner-up is too close.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from patronage.llm.arrays import slices
from patronage.llm.samples import stratified_sample
from patronage.llm.steps import make_arrow_udf

UNDETERMINED = "und"
MIN_MARGIN = 0.01

# Compress in chunks; otherwise a long text would match its own content instead of the dictionary.
CHUNK_BYTES = 2048
EXCERPT_BYTES = 512
# Higher compression levels skip short matches, which are the only signal in a short text.
QUICK_LEVEL, THOROUGH_LEVEL = 5, 10
CLEAR_MARGIN, CLEAR_BYTES = 0.05, 16

# Compressible padding stops Zstandard from storing a short chunk raw, which would tie all languages.
_TAIL_PADDING = bytes(128)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_NON_LETTER_BYTES = bytes(
    b for b in range(128) if not (bytes([b]).isalpha() or bytes([b]).isspace())
)


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and strip ASCII digits and symbols. Texts with no letters become empty."""
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    lowered = pc.utf8_lower(pc.if_else(has_letter, texts, "")).cast(pa.binary())
    return [
        text.translate(_WHITESPACE_TO_SPACE, _NON_LETTER_BYTES)
        for text in lowered.to_pylist()
    ]


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]


def _build_dictionary(texts: Sequence[str], size: int) -> bytes:
    """Concatenate distinct excerpts round-robin so that no long text dominates the dictionary."""
    excerpts = (
        _split_into_chunks(text, EXCERPT_BYTES)
        for text in _normalise_texts(pa.array(texts))
    )
    interleaved = filter(None, chain.from_iterable(zip_longest(*excerpts)))
    return b" ".join(dict.fromkeys(interleaved))[:size]


class _Compressors:
    """One compressor per language, all at the same compression level."""

    def __init__(self, dictionaries: Sequence[bytes], level: int):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            level, source_size=CHUNK_BYTES, dict_size=max(map(len, dictionaries))
        )
        self._compressors = []
        for content in dictionaries:
            raw_dict = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            raw_dict.precompute_compress(compression_params=parameters)
            self._compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=raw_dict, compression_params=parameters
                )
            )
        self._overhead = len(self._compressors[0].compress(_TAIL_PADDING))

    def rank(self, text: bytes) -> tuple[int, int, float]:
        """Return the best language's index and its byte and relative margins over the runner-up."""
        chunks = [
            chunk + _TAIL_PADDING
            for chunk in _split_into_chunks(b" %b " % text, CHUNK_BYTES)
        ]
        sizes = [
            max(
                1,
                sum(
                    len(compressor.compress(chunk)) - self._overhead for chunk in chunks
                ),
            )
            for compressor in self._compressors
        ]
        if len(sizes) == 1:
            return 0, CLEAR_BYTES, 1.0
        best, second = sorted(sizes)[:2]
        return sizes.index(best), second - best, 1 - best / second


@dataclass(frozen=True)
class LanguageModel:
    """One compression dictionary per language. The most frequent language is first and wins ties."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rows_per_language: int = 400,
        bytes_per_language: int = 2 << 20,
        dictionary_bytes: int = 128 << 10,
        seed: int = 42,
    ) -> LanguageModel:
        """Build dictionaries from a sample of the rows that have a ``lang``, capped per language."""
        labels = docs.select("doc_id", col("lang").alias("label"))
        strata = stratified_sample(
            docs, labels, rows_per_language, bytes_per_language, seed
        )
        dictionaries = (
            (stratum.label, _build_dictionary(stratum.texts, dictionary_bytes))
            for stratum in strata
        )
        return cls({language: content for language, content in dictionaries if content})

    def identify(self, docs: DataFrame, min_margin: float = MIN_MARGIN) -> DataFrame:
        """Add or replace ``lang_pred``, ``score`` and ``rejected``, based on the full ``text``.

        ``score`` is the best language's relative size saving over the runner-up, or 1 if the model
        has only one language. Predictions below ``min_margin`` are returned but marked as rejected.
        If the text is null or has no letters, or the model has no languages, the result is a
        rejected ``und`` with a score of 0.
        """
        prediction = self._verdict(min_margin)
        output_cols = ("lang_pred", "score", "rejected")
        return docs.withColumns({name: prediction[name] for name in output_cols})

    def drop_rejected(
        self, docs: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Drop the rows that ``identify`` rejects, leaving the columns unchanged."""
        return docs.filter(~self._verdict(min_margin)["rejected"])

    def _verdict(self, min_margin: float) -> Column:
        languages = pa.array([*self.dictionaries, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> pa.Array:
            lang_indices, margins = self._rank(texts)
            rejected = (margins < min_margin) | (lang_indices == len(self.dictionaries))
            fields = languages.take(lang_indices), pa.array(margins), pa.array(rejected)
            return pa.StructArray.from_arrays(
                fields, ["lang_pred", "score", "rejected"]
            )

        predict_udf = make_arrow_udf(
            predict_batch, "lang_pred string, score double, rejected boolean"
        )
        return predict_udf(make_valid_utf8("text"))

    def _rank(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return language indices and margins, rescoring low-margin texts at ``THOROUGH_LEVEL``."""
        dictionaries = list(self.dictionaries.values())
        lang_indices = np.full(len(texts), len(dictionaries))
        margins = np.zeros(len(texts))
        if not dictionaries:
            return lang_indices, margins
        quick, thorough = (
            _Compressors(dictionaries, level) for level in (QUICK_LEVEL, THOROUGH_LEVEL)
        )
        for rows in slices(texts):
            for row, text in enumerate(_normalise_texts(texts[rows]), rows.start):
                if not text:
                    continue
                lang_idx, margin_bytes, margin = quick.rank(text)
                if margin < CLEAR_MARGIN or margin_bytes < CLEAR_BYTES:
                    lang_idx, _, margin = thorough.rank(text)
                lang_indices[row], margins[row] = lang_idx, margin
        return lang_indices, margins
