"""Select high-quality documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models are fitted over hashed unigrams and bigrams: one to the documents
labelled good, one to the whole corpus. A document's importance weight is the ratio of its
likelihoods under the two. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights.

A few abusive words barely affect the likelihood of a well-written text. If toxicity labels are
provided, a second likelihood ratio, between hashed word models of toxic and non-toxic text,
detects toxic documents, which are excluded from sampling.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    flatten,
    hash_substrings,
    mix64,
    segment_ids,
    find_runs,
)
from tallyhouse.llm.frames import add_columns, compute_histogram, row_key, text_or_empty
from tallyhouse.llm.words import IS_WORD_BYTE, SPACE
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.scratch import stage

MAX_LABELS = 100_000
FEATURE_BUCKETS = 1 << 16
# Weights are normalized to a passage of this many n-grams to avoid length bias.
PASSAGE_FEATURES = 256
# Additive smoothing for both models, at the target's scale, so rare n-grams have negligible weight.
_PSEUDO_COUNT = 10
# Toxicity is signalled by individual, often rare words, so use more buckets to limit collisions.
WORD_BUCKETS = 1 << 20
# A word adds to toxicity only to the extent that its toxic/non-toxic frequency ratio exceeds this.
_MIN_INFORMATIVE_RATIO = 4
# Byte classes are whitespace (0), word (1) and punctuation (2); a token is a run of one class.
_BYTE_CLASSES = np.where(IS_WORD_BYTE, 1, 2 * (np.arange(256) > SPACE)).astype(np.uint8)


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of every word and every run of punctuation."""
    data, offsets = flatten(texts)
    data = np.insert(data, offsets[1:], SPACE)
    offsets = offsets + np.arange(len(offsets))
    byte_classes = _BYTE_CLASSES.take(data)
    starts, lengths = find_runs(byte_classes)
    is_token = byte_classes[starts] > 0
    starts = starts[is_token]
    lengths = lengths[is_token]
    row_ids = segment_ids(np.diff(np.searchsorted(starts, offsets)))
    return row_ids, hash_substrings(data, starts, lengths)


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and feature bucket of every unigram and bigram.

    Case and punctuation are preserved as quality signals. A bigram is hashed by the difference of
    its token hashes, so all bigrams of a repeated token share one bucket, however rare the token.
    """
    row_ids, token_hashes = hash_tokens(texts)
    is_same_row = row_ids[1:] == row_ids[:-1]
    hashes = np.append(token_hashes, mix64(np.diff(token_hashes)[is_same_row]))
    return np.append(row_ids, row_ids[1:][is_same_row]), (
        hashes & (FEATURE_BUCKETS - 1)
    ).view(np.int64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and word bucket of every token, after ASCII lowercasing."""
    row_ids, token_hashes = hash_tokens(pc.ascii_lower(texts))
    return row_ids, (token_hashes & (WORD_BUCKETS - 1)).view(np.int64)


def fit_log_ratios(docs: DataFrame) -> np.ndarray:
    """Compute each bucket's log ratio of its probability in ``good`` rows to that in all rows."""

    def compute_bins(chunk: pa.RecordBatch) -> np.ndarray:
        row_ids, buckets = hash_ngrams(chunk["text"])
        is_good = chunk["good"].fill_null(False).to_numpy(zero_copy_only=False)
        return buckets + FEATURE_BUCKETS * is_good[row_ids]

    counts = compute_histogram(
        docs.select("text", "good"), compute_bins, 2 * FEATURE_BUCKETS
    )
    other_counts, target_counts = counts.reshape(2, -1)
    expected_counts = (other_counts + target_counts) * (
        target_counts.sum() / max(counts.sum(), 1)
    )
    return np.log((target_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT))


def fit_toxic_ratios(docs: DataFrame) -> np.ndarray:
    """Compute each word bucket's clipped log ratio of ``toxic`` to non-toxic frequency; most are 0.

    Each word is counted once per document, so that no single text can skew a word's score.
    """

    def compute_bins(chunk: pa.RecordBatch) -> np.ndarray:
        row_ids, buckets = hash_words(chunk["text"])
        row_bucket_keys = np.sort(row_ids * WORD_BUCKETS + buckets)
        row_ids, buckets = divmod(
            row_bucket_keys[find_runs(row_bucket_keys)[0]], WORD_BUCKETS
        )
        return (
            buckets
            + WORD_BUCKETS * chunk["toxic"].to_numpy(zero_copy_only=False)[row_ids]
        )

    labelled = docs.select("text", "toxic").filter("toxic IS NOT NULL")
    non_toxic, toxic = compute_histogram(
        labelled, compute_bins, 2 * WORD_BUCKETS
    ).reshape(2, -1)
    expected = non_toxic * (toxic.sum() / max(non_toxic.sum(), 1))
    return np.log(
        np.maximum((toxic + 1) / (expected + 1) / _MIN_INFORMATIVE_RATIO, 1),
        dtype=np.float32,
    )


def with_scores(
    docs: DataFrame,
    log_ratios: np.ndarray,
    toxic_ratios: np.ndarray,
    dropped: Sequence[str] = (),
) -> DataFrame:
    """Add each text's ``log_weight`` (null if it has no tokens) and ``toxicity``.

    Toxicity is not scaled up for texts shorter than a passage, to avoid amplifying an isolated word.
    """

    def score_texts(texts: pa.Array) -> tuple:
        sums, counts = _sum_ratios_by_row(*hash_ngrams(texts), log_ratios, len(texts))
        log_weights = pa.array(
            PASSAGE_FEATURES * sums / np.maximum(counts, 1), mask=counts == 0
        )
        sums, counts = _sum_ratios_by_row(*hash_words(texts), toxic_ratios, len(texts))
        return log_weights, PASSAGE_FEATURES * sums / np.maximum(
            counts, PASSAGE_FEATURES
        )

    return add_columns(
        docs,
        ["text"],
        "log_weight DOUBLE, toxicity DOUBLE",
        score_texts,
        dropped=dropped,
    )


def gumbel_noise(*keys: Column) -> Column:
    """Generate standard Gumbel noise by hashing ``keys``, so recomputed tasks are deterministic."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``log_weight``, ``toxic``, ``draw`` and ``keep`` per row.

    ``draw`` is the 1-based sampling order, and ``keep`` is true for the first ``k`` rows. ``k``
    defaults to the number of eligible documents above the weight threshold that best separates good
    labels from bad; unless both classes are labelled, every document with tokens passes it.
    A document is ``toxic`` if it exceeds the toxicity threshold that best separates toxic labels
    from non-toxic; unless both classes are labelled, none is. Toxic documents rank last and are
    never kept.

    ``labels`` has ``doc_id``, ``quality`` (1 for good, 0 for bad) and optionally ``toxic`` (1 or
    0). At most ``max_labels`` labels are used, sampled by hash; the corpus model uses every
    document. Null labels are ignored, and conflicts resolve to the worse label. A null, empty or
    blank text has a null weight and is never kept. Rows with the same id and text are ranked
    consecutively.
    """
    return _Resampler(docs, labels, seed, max_labels).draw(k).drop("perturbed")


def filter_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return the rows that ``resample_by_importance`` keeps, unchanged and including duplicates.

    A row's perturbed weight depends only on that row. Each task can therefore rescore its rows and
    compare them with the last sampled row, so text is never shuffled, regardless of corpus size.
    """
    resampler = _Resampler(docs, labels, seed, max_labels)
    sort_key = F.struct((-F.col("perturbed")).alias("lightness"), "row_key")
    cutoff = resampler.draw(k).filter("keep").agg(F.max(sort_key)).first()[0]
    if cutoff is None:
        return docs.filter("false")
    cutoff_key = F.struct(
        *(F.lit(value).alias(name) for name, value in cutoff.asDict().items())
    )
    rows = docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    scored = resampler.weigh(rows.withColumn("row_key", row_key()))
    scored = scored.filter(F.col("perturbed").isNotNull() & (sort_key <= cutoff_key))
    return scored.select(
        *(
            (F.col("text") if c.lower() == "text" else F.col("row")[c]).alias(c)
            for c in docs.columns
        )
    )


class _Resampler:
    """Holds the models fitted to a corpus and its labels, along with the corpus scores."""

    def __init__(self, docs: DataFrame, labels: DataFrame, seed: int, max_labels: int):
        texts = docs.select(
            "doc_id", text_or_empty().alias("text"), row_key().alias("row_key")
        )
        texts = texts.join(
            F.broadcast(_sample_labels(docs, labels, max_labels)), "doc_id", "left"
        )
        self._seed = seed
        self._ratios = fit_log_ratios(texts), fit_toxic_ratios(texts)
        self._scored = stage(
            with_scores(texts, *self._ratios, dropped=["text"]), "weights"
        )
        self._most_toxicity = max(
            _fit_threshold(self._scored, "toxicity", "toxic", np.inf), 0
        )

    def weigh(self, docs: DataFrame) -> DataFrame:
        """Score ``docs`` and add ``toxic`` and the ``perturbed`` weight (null for ineligible rows)."""
        return self._perturb(with_scores(docs, *self._ratios))

    def draw(self, k: int | None) -> DataFrame:
        weighted = self._perturb(self._scored)
        is_eligible = F.col("perturbed").isNotNull()
        if k is None:
            weight_threshold = _fit_threshold(
                self._scored, "log_weight", "good", -np.inf
            )
            k = weighted.filter(
                is_eligible & (F.col("log_weight") > weight_threshold)
            ).count()
        weighted = weighted.select(
            "doc_id", "row_key", "log_weight", "toxic", "perturbed"
        )
        ranked = number_rows(
            weighted, [F.desc_nulls_last("perturbed"), "row_key"], "draw"
        )
        return ranked.withColumn("keep", (F.col("draw") <= k) & is_eligible)

    def _perturb(self, scored: DataFrame) -> DataFrame:
        is_toxic = F.col("toxicity") > self._most_toxicity
        perturbed = F.col("log_weight") + gumbel_noise(
            F.lit(self._seed), F.col("row_key")
        )
        return scored.withColumns(
            {"toxic": is_toxic, "perturbed": F.when(~is_toxic, perturbed)}
        )


def _sample_labels(docs: DataFrame, labels: DataFrame, max_labels: int) -> DataFrame:
    toxic = F.col("toxic") if "toxic" in map(str.lower, labels.columns) else F.lit(None)
    valid_labels = labels.select("doc_id", "quality", toxic.cast("int").alias("toxic"))
    valid_labels = valid_labels.dropna(how="all", subset=["quality", "toxic"])
    doc_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("good"), (F.max("toxic") > 0).alias("toxic"))
    )
    return stage(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels),
        "label-sample",
    )


def _sum_ratios_by_row(
    row_ids: np.ndarray, buckets: np.ndarray, ratios: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of feature ``ratios`` and the feature count for each of ``num_rows`` rows."""
    return np.bincount(row_ids, ratios[buckets], num_rows), np.bincount(
        row_ids, minlength=num_rows
    )


def _fit_threshold(
    scored: DataFrame, score_col: str, label_col: str, default: float
) -> float:
    """Find the lowest ``score_col`` threshold that predicts ``label_col`` with the fewest errors.

    Scores above the threshold predict true. Only labelled documents are collected to the driver.
    Returns ``default`` unless both classes are present.
    """
    labelled = scored.dropna(subset=[label_col, score_col]).groupBy("doc_id", label_col)
    sample = labelled.agg(F.min(score_col).alias(score_col)).toArrow()
    sample = sample.sort_by([(score_col, "ascending"), (label_col, "descending")])
    scores = sample[score_col].to_numpy()
    is_positive = sample[label_col].to_numpy()
    if is_positive.all() or not is_positive.any():
        return default
    split_index = np.argmin(np.append(0, np.cumsum(np.where(is_positive, 1, -1))[:-1]))
    return (
        float(scores[split_index - 1 : split_index + 1].mean())
        if split_index
        else -np.inf
    )
