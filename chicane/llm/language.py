"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training and scoring each make one pass over the full text and never shuffle it. Only the count matrix, with
``languages x 2 ** bits`` cells, is collected to the driver and broadcast.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chicane.llm.batches import each_as_bytes, lengths_to_offsets, iter_text_chunks
from chicane.llm.joins import unwrap_rows, wrap_rows

UNDETERMINED = "und"
# N-grams with no letters hash to this column. It carries no signal, so it is reused for the document count.
_BLANK = 0
_WINDOW = 1 << 18


@dataclass(frozen=True)
class NgramHasher:
    """Hashes the 1- to ``longest``-grams of lowercased text to ``2 ** bits`` columns. Non-letters count as blanks."""

    longest: int = 4
    bits: int = 18

    def sparse_rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the texts' n-grams as sparse matrix blocks of (row slice, row start offsets, column indices).

        Each block covers a fixed number of characters, so a long text spans several blocks.
        """
        padding = " " * max(self.longest - 1, 1)
        for chunk in iter_text_chunks(texts, _WINDOW):
            padded = [
                padding + text.decode(errors="replace").lower() + padding
                for text in each_as_bytes(texts[chunk])
            ]
            offsets = lengths_to_offsets([len(text) for text in padded])
            code_points = np.frombuffer(
                "".join([*padded, padding]).encode("utf-32-le"), "<u4"
            )
            for begin in range(0, offsets[-1], _WINDOW):
                end = min(begin + _WINDOW, offsets[-1])
                first = np.searchsorted(offsets, begin, "right") - 1
                last = np.searchsorted(offsets, end)
                starts = np.maximum(offsets[first:last] - begin, 0) * self.longest
                columns = self._columns(code_points[begin : end + self.longest - 1])
                yield slice(chunk.start + first, chunk.start + last), starts, columns

    def _columns(self, code_points: np.ndarray) -> np.ndarray:
        letters = code_points * np.strings.isalpha(code_points.view("<U1"))
        num_positions = len(letters) - self.longest + 1
        columns = np.empty((num_positions, self.longest), np.intp)
        hashes = np.zeros(num_positions, np.uint32)
        for order in range(self.longest):
            hashes = (
                hashes * np.uint32(1_000_003) + letters[order : order + num_positions]
            )
            multiplier = np.uint32(0x9E3779B1 * (2 * order + 1) % 2**32)
            columns[:, order] = (hashes * multiplier) >> (32 - self.bits)
        return columns.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model holding each language's log prior and its log probability for each n-gram column."""

    hasher: NgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of ``text``, and ``score``, its posterior probability.

        Ties go to the language that sorts first. Text that is null or has no letters gets ``und`` and
        score 0, as does all text if the model has no languages.
        """
        hasher = self.hasher
        log_priors = self.log_priors
        labels = [*self.languages, UNDETERMINED]
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            log_scores = np.tile(log_priors, (len(texts), 1))
            for rows, starts, columns in hasher.sparse_rows(texts):
                for language, weights in enumerate(broadcast_weights.value):
                    log_scores[rows, language] += np.add.reduceat(
                        weights.take(columns), starts, dtype=np.float64
                    )
            best = np.full(len(texts), len(log_priors))
            score = np.zeros(len(texts))
            if len(log_priors):
                best = log_scores.argmax(axis=1)
                score = 1 / np.exp(
                    log_scores - log_scores.max(axis=1, keepdims=True)
                ).sum(axis=1)
            return pa.StructArray.from_arrays(
                [pa.array(labels).take(best), pa.array(score)], ["lang_pred", "score"]
            )

        predictions = wrap_rows(
            documents,
            guess=predict_language("text"),
            lettered=F.col("text").rlike(r"\p{L}"),
        )
        results = {
            "lang_pred": F.when(F.col("lettered"), F.col("guess.lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(F.col("lettered"), F.col("guess.score")).otherwise(0.0),
        }
        return unwrap_rows(predictions, results)


def _count_ngrams(examples: DataFrame, hasher: NgramHasher) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counts: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(1 << hasher.bits, np.int64)
        )
        document_counts: Counter[str] = Counter()
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                document_counts[language] += len(texts)
                for _, _, columns in hasher.sparse_rows(texts):
                    ngram_counts[language] += np.bincount(
                        columns, minlength=1 << hasher.bits
                    )
        for language, row in ngram_counts.items():
            row[_BLANK] = document_counts[language]
            seen = np.flatnonzero(row)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "column": seen,
                    "count": row[seen],
                }
            )

    partial_counts = examples.mapInArrow(
        count_partition, "lang string, column long, count long"
    )
    return partial_counts.groupBy("lang", "column").agg(F.sum("count").alias("count"))


def fit_language_model(
    examples: DataFrame,
    hasher: NgramHasher = NgramHasher(),
    smoothing: float = 0.1,
    max_cells: int = 1 << 26,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of all examples. Rows with a null ``lang`` are ignored.

    ``max_cells`` limits the matrix that is collected and broadcast: by default 256 MB, or 256 languages.
    A larger model raises ``ValueError`` before any text is read.
    """
    examples = examples.select("text", "lang").dropna(subset=["lang"])
    num_languages = examples.select("lang").distinct().count()
    if num_languages << hasher.bits > max_cells:
        raise ValueError(
            f"{num_languages} languages need more than {max_cells} cells; use fewer bits or raise max_cells"
        )

    cells = _count_ngrams(examples, hasher).toArrow()
    languages = sorted(cells["lang"].unique().to_pylist())
    row_indices = pc.index_in(
        cells["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), 1 << hasher.bits))
    counts[row_indices, cells["column"].to_numpy()] = cells["count"].to_numpy()

    log_priors = np.log(counts[:, _BLANK] / counts[:, _BLANK].sum())
    counts[:, _BLANK] = 0
    # Give n-grams unseen in training zero weight, since they would favour the language with the least text.
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return LanguageModel(hasher, tuple(languages), log_priors, log_probabilities)
