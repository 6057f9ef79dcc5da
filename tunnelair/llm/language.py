"""Language identification with hyperdimensional profiles.

The method is from Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
Each letter has a random vector of +1 and -1. An n-gram vector *binds* (multiplies) its letter
vectors, each rotated by its position. A text vector *bundles* (sums) its n-gram vectors, and a
language prototype does so over all training texts. The highest cosine similarity is the prediction.

N-grams are weighted by the square root of their count, so that a repeated word cannot dominate.
"""

import hashlib
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunnelair import settings
from tunnelair.llm import arrays, corpus
from tunnelair.workspace import store

UNDETERMINED = "und"

# More labels than this are unlikely to be languages. Also bounds what is collected and broadcast.
MAX_LANGUAGES = 1000

# Bin edges for a language's frequency spectrum, the histogram of its n-gram counts.
_SPECTRUM_COUNTS = 2 ** np.arange(0, 56, 0.25)

# Number of top n-grams per language whose counts may be inflated by a frequently repeated phrase.
_SUSPECT_NGRAMS = 100

_LETTER_BITS = 16
_NGRAM_BATCH_SIZE = 1024
_TRAINING_BATCH_BYTES = 2 << 20
_TEXT_BYTES_AT_ONCE = 1 << 20
_TEXT_BATCH_SIZE = 1024
_BROADCAST_BYTES_PER_HASH = 64
_PREDICTION_SCHEMA = (
    StructType()
    .add("lang_pred", "string")
    .add("score", "double")
    .add("usual", "double")
)


@dataclass(frozen=True)
class NgramVectorSpace:
    """Letter and n-gram vectors, derived from the seed on demand rather than stored."""

    dimensions: int = 4096
    gram_letters: int = 3
    seed: int = 42

    def __post_init__(self):
        if self.dimensions % 8 or not 1 <= self.gram_letters <= 64 // _LETTER_BITS:
            raise ValueError(
                "Dimensions come in eights, and n-grams have one to four letters"
            )

    @property
    def chance_cosine(self) -> float:
        """The cosine similarity that unrelated vectors exceed about 0.1% of the time."""
        return 3 / self.dimensions**0.5

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all n-grams encoded as integers, and the n-gram count per text.

        Texts are lowercased, and each run of non-letters is collapsed to a single space.
        """
        padded = [
            f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()
        ]
        lengths = np.fromiter(map(len, padded), np.int64, len(padded))
        letters = self._letter_numbers[arrays.code_points("".join(padded))]
        keep_mask = (letters | np.roll(letters, 1)) > 0
        keep_mask[arrays.lengths_to_offsets(lengths)[:-1]] = True
        letters = letters[keep_mask]
        lengths = arrays.segment_sums(keep_mask, lengths)

        ngrams = letters.astype(np.int64)
        for lag in range(1, self.gram_letters):
            ngrams[lag:] |= letters[:-lag].astype(np.int64) << lag * _LETTER_BITS
        n_partial = np.minimum(lengths, max(1, self.gram_letters - 1))
        partial_indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(lengths)[:-1], n_partial
        )
        return np.delete(ngrams, partial_indices), lengths - n_partial

    def bundle(
        self,
        n_rows: int,
        rows: np.ndarray,
        ngrams: np.ndarray,
        counts: np.ndarray,
        dtype: type,
    ) -> np.ndarray:
        """Sum (row, n-gram, count) entries into one vector per row. Equal n-grams must be adjacent.

        Weights are rounded to integers, so a row's sum does not depend on the rest of the batch.
        """
        is_new = np.r_[True, ngrams[1:] != ngrams[:-1]][: len(ngrams)]
        distinct_ngrams = ngrams[is_new]
        columns = np.cumsum(is_new) - 1
        weights = np.rint(4 * np.sqrt(counts))
        bundles = np.zeros((n_rows, self.dimensions), dtype)
        for start in range(0, len(distinct_ngrams), _NGRAM_BATCH_SIZE):
            bits = self._bound(distinct_ngrams[start : start + _NGRAM_BATCH_SIZE])
            entries = slice(*np.searchsorted(columns, [start, start + len(bits)]))
            weight_matrix = np.zeros((n_rows, len(bits)), dtype)
            weight_matrix[rows[entries], columns[entries] - start] = weights[entries]
            bundles += weight_matrix @ bits.astype(dtype)
        return np.bincount(rows, weights, n_rows)[:, None] - 2 * bundles

    def _bound(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's bit vector. A set bit encodes -1, so multiplying signs is an XOR."""
        n_bytes = self.dimensions // 8
        packed = np.zeros((len(ngrams), n_bytes), np.uint8)
        for position in range(self.gram_letters):
            letter_ids = (ngrams >> position * _LETTER_BITS) % (1 << _LETTER_BITS)
            letters, inverse = np.unique(letter_ids, return_inverse=True)
            hashers = (
                hashlib.shake_128(f"{self.seed}:{letter}".encode())
                for letter in letters
            )
            vectors = np.frombuffer(
                b"".join(hasher.digest(n_bytes) for hasher in hashers), np.uint8
            )
            packed ^= np.roll(vectors.reshape(-1, n_bytes), position, axis=1)[inverse]
        return np.unpackbits(packed, axis=1)

    @cached_property
    def _letter_numbers(self) -> np.ndarray:
        """Lookup table from code point to 16-bit letter id. Non-letters map to zero."""
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        letter_ids = code_points % ((1 << _LETTER_BITS) - 1) + 1
        return np.where(
            np.strings.isalpha(code_points.view("<U1")), letter_ids, 0
        ).astype(np.uint16)


@dataclass(frozen=True)
class LanguageProfiles:
    """Alphabetically sorted `languages`, each with a unit prototype vector and a frequency spectrum."""

    space: NgramVectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray
    spectra: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        ngrams, n_ngrams = self.space.grams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        rows = np.repeat(np.arange(len(texts)), n_ngrams)
        entries = encoded.indices.to_numpy().astype(np.int64) * len(texts) + rows
        entries, counts = np.unique(entries, return_counts=True)
        ngram_indices, rows = np.divmod(entries, len(texts))
        ngrams = encoded.dictionary.to_numpy()[ngram_indices]
        vectors = _l2_normalise(
            self.space.bundle(len(texts), rows, ngrams, counts, np.float32)
        )

        fallback = np.where(n_ngrams > 0, -np.inf, 0.0)
        cosines = np.column_stack([fallback, vectors @ self.prototypes.T]).round(12)
        best_indices = cosines.argmax(axis=1)
        languages = pa.array([UNDETERMINED, *self.languages]).take(best_indices)
        scores = cosines.max(axis=1).clip(0, 1)
        expected_scores = _expected_scores(
            np.pad(self.spectra, [(1, 0), (0, 0)])[best_indices], n_ngrams
        )
        return pa.StructArray.from_arrays(
            [languages, scores, expected_scores], _PREDICTION_SCHEMA.names
        )


def fit_profiles(
    docs: DataFrame, space: NgramVectorSpace | None = None
) -> LanguageProfiles:
    """Fit language profiles on the full `text` of every row with a non-null `lang`.

    Texts are deduplicated per label, so that duplicates cannot dominate a profile.
    N-gram counts are pre-aggregated before the shuffle, so a dominant language does not cause skew.
    """
    space = space or NgramVectorSpace()

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, rows in _group_by_language(batch):
                for chunk in arrays.rebatch_by_text_size([rows], _TRAINING_BATCH_BYTES):
                    ngrams, counts = pc.value_counts(
                        space.grams(chunk["text"])[0]
                    ).flatten()
                    labels = pa.repeat(language, len(ngrams))
                    yield pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})

    def bundle_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, rows in _group_by_language(batch):
                ngrams = rows["gram"].to_numpy()
                counts = rows["n"].to_numpy()
                [partial_sum] = space.bundle(
                    1, np.zeros_like(ngrams), ngrams, counts, np.float64
                )
                bin_indices = _SPECTRUM_COUNTS.searchsorted(counts)
                spectrum = np.bincount(bin_indices, minlength=len(_SPECTRUM_COUNTS))
                yield pa.record_batch(
                    {"lang": [language], "part": [np.append(partial_sum, spectrum)]}
                )

    sums = (
        _deduplicate_labelled_docs(docs)
        .mapInArrow(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(bundle_ngrams, "lang string, part array<double>")
        .select("lang", F.posexplode("part").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"].alias(
                "sum"
            )
        )
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
        .sort_by("lang")
    )
    if sums.num_rows > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} labels")
    width = space.dimensions + len(_SPECTRUM_COUNTS)
    totals = np.array(sums["sum"].to_numpy().tolist()).reshape(-1, width)
    bundles, spectra = np.hsplit(totals, [space.dimensions])
    return LanguageProfiles(
        space, tuple(sums["lang"].to_pylist()), _l2_normalise(bundles), spectra
    )


def with_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace the columns `lang_pred` and `score` (cosine similarity, from 0 to 1).

    Predictions use only `text`, untruncated. The result is `und` with score 0 if the text is null
    or has no letters, or if `profiles` is empty. Ties are broken alphabetically by language.
    Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    """
    prediction = _predict_language(docs.sparkSession, profiles)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def drop_unidentified(
    docs: DataFrame, profiles: LanguageProfiles, min_score_ratio: float = 0.6
) -> DataFrame:
    """Filter to rows whose text plausibly matches a fitted language, leaving columns unchanged.

    Cosine similarity grows with text length, so no fixed threshold suits both short and long texts.
    The threshold is `min_score_ratio` times the expected score for the language and length, minus a
    noise margin. This drops unknown languages, random letters and extreme repetition, but keeps
    texts too short to classify. Texts that score 0, including null and empty ones, are dropped.
    """
    prediction = _predict_language(docs.sparkSession, profiles)
    threshold = min_score_ratio * prediction["usual"] - profiles.space.chance_cosine
    return docs.filter(prediction["score"] > F.greatest(threshold, F.lit(0.0)))


def _deduplicate_labelled_docs(docs: DataFrame) -> DataFrame:
    """Return the distinct (`lang`, `text`) pairs of the labelled rows.

    Only texts with a duplicate hash are shuffled, unless there are too many such hashes to broadcast.
    Deduplication compares the full texts, and runs within each task before the shuffle.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "text"))
    )
    key = F.xxhash64("lang", "text")
    duplicate_keys = store(
        labelled.groupBy(key.alias("key")).count().filter("count > 1").select("key")
    )
    if (
        duplicate_keys.n_rows * _BROADCAST_BYTES_PER_HASH
        > settings.get_broadcast_threshold(docs.sparkSession)
    ):
        return labelled.distinct()
    hashes = F.broadcast(duplicate_keys.frame)
    join_condition = key == F.col("key")
    duplicates = labelled.join(hashes, join_condition, "semi")
    return labelled.join(hashes, join_condition, "anti").union(duplicates.distinct())


def _predict_language(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    space = profiles.space
    model_params = (profiles.languages, profiles.prototypes, profiles.spectra)
    broadcast_params = spark.sparkContext.broadcast(model_params)

    def identify(texts: pa.Array) -> pa.Array:
        model = LanguageProfiles(space, *broadcast_params.value)
        row_bytes = _TEXT_BYTES_AT_ONCE // _TEXT_BATCH_SIZE
        spans = arrays.slices_by_text_size(texts, _TEXT_BYTES_AT_ONCE, row_bytes)
        return pa.concat_arrays([model.identify(texts[span]) for span in spans])

    return F.arrow_udf(identify, _PREDICTION_SCHEMA)(corpus.text_or_empty())


def _expected_scores(spectra: np.ndarray, n_ngrams: np.ndarray) -> np.ndarray:
    """Conservatively estimate the mean cosine for each pair of language spectrum and text length.

    With square-root weights, the cosine is the sum of sqrt(p q), where p and q are an n-gram's
    relative frequencies in the language and the text. An n-gram expected m times in the text
    contributes at least sqrt(m / (1 + m)) of that on average. The estimate assumes that the text
    contains none of the language's most frequent n-grams.
    """
    ranks = spectra[:, ::-1].cumsum(axis=1)[:, ::-1]
    n_excluded = np.minimum(_SUSPECT_NGRAMS, ranks[:, :1] // 4)
    occurrences = (ranks - n_excluded).clip(0, spectra) * _SPECTRUM_COUNTS
    n_included = occurrences.sum(axis=1).clip(1)
    n_total = (spectra @ _SPECTRUM_COUNTS).clip(1)
    mean_counts = np.outer(n_ngrams / n_included, _SPECTRUM_COUNTS)
    return (occurrences * np.sqrt(mean_counts / (1 + mean_counts))).sum(
        axis=1
    ) / np.sqrt(n_included * n_total)


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    labels = batch["lang"].dictionary_encode()
    for label_idx, rows in arrays.groups(labels.indices.to_numpy()):
        yield labels.dictionary[label_idx].as_py(), batch.take(rows)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale integer-valued vectors to unit length, leaving zero vectors unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
