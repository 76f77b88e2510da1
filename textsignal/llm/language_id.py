"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

N-grams of one to three characters are extracted from a text's lower-cased words, each word padded
with a space on both sides. A word is a run of letters. A *profile* ranks the most frequent n-grams,
breaking ties alphabetically. The distance from a document to a language is the out-of-place
measure: the sum of the rank differences between the two profiles over the document's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from textsignal.core.ordering import top_k_per_group
from textsignal.llm import arrays

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300

# Text in a script that no profile covers scores 0. Random letters score well below this threshold.
MIN_SCORE = 0.3

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21
_COUNT_BATCH_SIZE = 1 << 19


def learn_profiles(
    labelled_docs: DataFrame, size: int = LANGUAGE_PROFILE_SIZE
) -> DataFrame:
    """Return ``lang, ngram, place`` for the top ``size`` n-grams in the ``text`` of each ``lang``.

    N-grams are encoded as 21-bit code points, left-aligned in 63 bits. Rows with a null ``lang`` or
    without letters are ignored, and duplicate rows are counted each time.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches, 2 * arrays.BLOCK_BYTES):
            languages = block["lang"].dictionary_encode()
            lang_idx, ngrams, counts = _count_ngrams(
                block["text"], languages.indices.to_numpy()
            )
            labels = languages.dictionary.take(lang_idx)
            yield pa.record_batch({"lang": labels, "ngram": ngrams, "count": counts})

    texts = labelled_docs.select("lang", "text").filter(col("lang").isNotNull())
    counts = texts.mapInArrow(
        count_partition_ngrams, "lang string, ngram bigint, count bigint"
    )
    totals = counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    return top_k_per_group(totals, ["lang"], [desc("count"), "ngram"], size).drop(
        "count"
    )


def identify_languages(
    docs: DataFrame,
    profiles: DataFrame,
    document_profile_size: int = DOCUMENT_PROFILE_SIZE,
    language_profile_size: int = LANGUAGE_PROFILE_SIZE,
) -> DataFrame:
    """Add ``lang_pred``, the language nearest to each full ``text``, and its ``score`` to ``docs``.

    Rank differences are capped at ``language_profile_size``, which is also the penalty for an
    n-gram missing from a language. The score is 1 minus the ratio of the distance to the maximum
    possible. Ties go to the first language alphabetically. A text that is null or has no letters
    gets ``und`` and 0, as does every text if there are no profiles.

    Existing ``lang_pred`` and ``score`` columns are replaced. No shuffle is needed: the profiles
    are broadcast, with at most ``language_profile_size`` entries per language.
    """
    entries = profiles.filter(col("place") <= language_profile_size).select(
        "lang", "ngram", "place"
    )
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(entries.toArrow())
    prediction = arrays.make_text_udf(
        lambda: partial(
            _ProfileMatrix(broadcast_profiles.value, language_profile_size).nearest,
            size=document_profile_size,
        ),
        "struct<lang: string, score: double>",
    )("text")
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_identified_languages(
    docs: DataFrame, profiles: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unchanged rows of ``docs`` that match a language with at least ``min_score``."""
    wrapped = docs.select("text", struct(docs.drop("text").columns).alias("others"))
    predictions = identify_languages(wrapped, profiles)
    is_identified = (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    return (
        predictions.filter(is_identified)
        .select("text", "others.*")
        .select(docs.columns)
    )


class _ProfileMatrix:
    """Language profiles stored as a rank matrix indexed by language and n-gram."""

    def __init__(self, entries: pa.Table, penalty: int):
        self._penalty = penalty
        names, lang_idx = np.unique(entries["lang"].to_numpy(), return_inverse=True)
        self._names = pa.array([*names, UNDETERMINED], pa.string())
        vocabulary, ngram_idx = np.unique(
            entries["ngram"].to_numpy(), return_inverse=True
        )
        self._ngrams = np.append(vocabulary, np.iinfo(np.int64).max)
        self._places = np.zeros(
            (len(names), len(self._ngrams)), np.min_scalar_type(penalty)
        )
        self._places[lang_idx, ngram_idx] = entries["place"].to_numpy()

    def nearest(self, texts: pa.Array, size: int) -> pa.Array:
        """Return each text's nearest language and score, based on its top ``size`` n-grams."""
        doc_idx, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
        distinct_counts = np.bincount(doc_idx, minlength=len(texts))
        profile_sizes = np.minimum(distinct_counts, size)
        order = np.argsort((doc_idx << 32) - counts, kind="stable")
        top_idx = order[
            arrays.concat_ranges(
                arrays.sizes_to_offsets(distinct_counts)[:-1], profile_sizes
            )
        ]
        doc_idx = doc_idx[top_idx]
        ngrams = ngrams[top_idx]
        doc_ranks = arrays.concat_ranges(1, profile_sizes)
        ngram_idx = np.searchsorted(self._ngrams, ngrams)
        ngram_idx[self._ngrams[ngram_idx] != ngrams] = -1

        best_lang_idx = np.full(len(texts), len(self._places))
        min_distances = np.full(len(texts), np.inf)
        for lang_idx, ranks in enumerate(self._places):
            lang_ranks = ranks[ngram_idx]
            rank_diffs = np.minimum(np.abs(lang_ranks - doc_ranks), self._penalty)
            distances = np.bincount(
                doc_idx, np.where(lang_ranks > 0, rank_diffs, self._penalty), len(texts)
            )
            is_closer = (distances < min_distances) & (profile_sizes > 0)
            best_lang_idx[is_closer], min_distances[is_closer] = (
                lang_idx,
                distances[is_closer],
            )
        scores = (1 - min_distances / (profile_sizes.clip(1) * self._penalty)).clip(0)
        return pa.StructArray.from_arrays(
            [self._names.take(best_lang_idx), scores], ["lang", "score"]
        )


def _count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count n-grams per group. Returns ``group_id, ngram, count``, sorted by group and n-gram."""
    code_points, offsets = arrays.code_points(texts)
    char_table = arrays.build_character_table(code_points, _normalize_character)
    # Encode with a block-local alphabet so that an n-gram and its group id fit in one integer.
    alphabet = np.union1d(char_table[char_table > 0], 0).astype(np.int64)
    base, space_digit = len(alphabet), 1
    digits = np.searchsorted(alphabet, char_table)
    char_groups = np.repeat(group_ids.astype(np.int16), np.diff(offsets))

    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for start in range(0, len(code_points), _COUNT_BATCH_SIZE):
        batch_groups = char_groups[start : start + _COUNT_BATCH_SIZE].astype(np.int64)
        symbols = np.append(
            digits[code_points[start : start + len(batch_groups) + 2]],
            [space_digit, space_digit],
        )
        first, second, third = (
            symbols[shift : shift + len(batch_groups)] for shift in range(3)
        )
        unigrams = (batch_groups * base + first) * base**2
        bigrams = unigrams + second * base
        first_is_letter = first > space_digit
        second_is_letter = second > space_digit
        batch_keys = [
            unigrams[first_is_letter],
            bigrams[first_is_letter | second_is_letter],
            (bigrams + third)[second_is_letter],
        ]
        new_keys, new_counts = np.unique(np.concatenate(batch_keys), return_counts=True)
        if start:
            new_keys, inverse = np.unique(
                np.append(keys, new_keys), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.append(counts, new_counts)).astype(
                np.int64
            )
        keys, counts = new_keys, new_counts

    ngrams = np.zeros_like(keys)
    for position in range(3):
        quotient = keys // base
        ngrams |= alphabet[keys - quotient * base] << position * _CODE_POINT_BITS
        keys = quotient
    return keys, ngrams, counts


def _normalize_character(character: str) -> int:
    return ord(character.lower()[0]) if character.isalpha() else _SPACE_CODE_POINT
