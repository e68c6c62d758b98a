"""Quality filtering with heuristic rules and a hashed n-gram likelihood ratio, using only built-in Spark functions.

The ratio is the importance weight of Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023). Here it is normalized by document length and compared with a fixed threshold,
so filtering is deterministic for a given corpus.

Features are word n-grams plus runs of non-letter, non-whitespace characters. These runs have a small
vocabulary shared by most languages, so they separate prose from markup even with little trusted text.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.llm.columns import WORD_PATTERN, let, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
_NON_LETTER_PATTERN = r"[^\p{L}\s\p{M}]++"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``min_log_ratio`` is in nats per n-gram; 0 means equally likely in raw and trusted text."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.15

    def base_failed(self, n_words: Column, n_repeat_words: Column) -> Column:
        """Return whether a document has too few words or too high a share of repeated words."""
        n_words = n_words.cast("bigint")
        n_repeated = n_repeat_words.cast("bigint")
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )

    def is_likely(self, log_ratio: Column) -> Column:
        """Return whether the log ratio meets the threshold, or false if it is null."""
        return F.coalesce(log_ratio >= self.min_log_ratio, F.lit(False))


@dataclass(frozen=True)
class QualityModel:
    """Log-likelihood ratios of trusted to raw text, one per n-gram hash bucket."""

    log_ratios: tuple[float, ...]
    order: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        trusted_ids: DataFrame,
        bucket_bits: int = 15,
        order: int = 2,
        smoothing: float = 16.0,
        max_trusted: int = 1_000_000,
    ) -> "QualityModel":
        """Fit the model by counting n-grams of up to ``order`` words in the full corpus and its trusted subset.

        Trusted ids are sampled down to the ``max_trusted`` with the smallest hashes to bound the broadcast
        size. Each task emits one count per bucket. The target distribution gets ``smoothing`` pseudo-counts
        per bucket and the corpus gets a proportional number, so rare buckets carry little weight.
        Without trusted text, all log ratios are 0 and only the heuristic rules reject documents.
        """
        n_buckets = 1 << bucket_bits
        trusted = (
            trusted_ids.select("doc_id")
            .dropna()
            .distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id")
        )
        trusted = F.broadcast(
            trusted.limit(max_trusted).withColumn("is_trusted", F.lit(True))
        )
        texts = documents.select("doc_id", "text").join(trusted, "doc_id", "left")
        hashes = let(
            split_words("text"),
            lambda words: _hash_features(F.col("text"), words, order),
        )
        hashed = texts.select("is_trusted", F.explode(hashes).alias("hash"))
        by_bucket = hashed.groupBy(F.col("hash").bitwiseAND(n_buckets - 1))
        counts = by_bucket.agg(F.count("*"), F.count("is_trusted")).collect()

        trusted_share = sum(target for _, _, target in counts) / max(
            sum(raw for _, raw, _ in counts), 1
        )
        ratios = {
            bucket: math.log((target + smoothing) / (raw * trusted_share + smoothing))
            for bucket, raw, target in counts
        }
        return cls(
            tuple(round(ratios.get(bucket, 0.0), 4) for bucket in range(n_buckets)),
            order,
        )

    def _log_ratio(self, text: Column, words: Column) -> Column:
        """Return the mean log ratio of a text's n-grams and non-letter runs, or null if it has no words."""
        ratios = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<double>"
        )

        def add_log_ratio(acc: Column, feature_hash: Column) -> Column:
            return acc + ratios[feature_hash.bitwiseAND(len(self.log_ratios) - 1)]

        hashes = _hash_features(text, words, self.order)
        return let(
            hashes,
            lambda arr: F.try_divide(
                F.aggregate(arr, F.lit(0.0), add_log_ratio), F.size(arr)
            ),
        )

    def assess(
        self, text: Column | str, rules: QualityRules = QualityRules()
    ) -> Column:
        """Return a struct of document-level quality metrics and the filter decision.

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (matches of ``SYMBOL_PATTERN``)
        - ``n_dup_lines``: lines that contain a word and duplicate an earlier line
        - ``n_repeat_words``: words covered by repeated windows, including the first occurrence
        - ``base_failed``: the text fails the word count or repetition rule
        - ``kept``: the text passes both rules and its ``log_ratio`` is at or above the threshold

        Null or blank text gets zero counts and a null ratio, and is rejected. Rows are scored independently.
        """
        text = F.coalesce(text, F.lit(""))

        def compute_metrics(words: Column) -> Column:
            counts = {
                "n_words": F.size(words),
                "word_chars": F.length(F.concat_ws("", words)),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
                "n_dup_lines": _count_duplicate_lines(text),
                "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
            }
            metrics = [
                count.cast("bigint").alias(name) for name, count in counts.items()
            ]
            return F.struct(*metrics, self._log_ratio(text, words).alias("log_ratio"))

        def apply_rules(metrics: Column) -> Column:
            failed = rules.base_failed(metrics["n_words"], metrics["n_repeat_words"])
            passes_filter = ~failed & rules.is_likely(metrics["log_ratio"])
            return metrics.withField("base_failed", failed).withField(
                "kept", passes_filter
            )

        return let(let(split_words(text), compute_metrics), apply_rules)

    def keeps(self, text: Column | str, rules: QualityRules = QualityRules()) -> Column:
        """Return the ``kept`` field of ``assess`` as a filter predicate, computing only the metrics it needs."""
        text = F.coalesce(text, F.lit(""))

        def apply_rules(words: Column) -> Column:
            failed = rules.base_failed(
                F.size(words), _count_repeated_words(words, rules.repeat_window)
            )
            return ~failed & rules.is_likely(self._log_ratio(text, words))

        return let(split_words(text), apply_rules)


def _hash_features(text: Column, words: Column, order: int) -> Column:
    """Hash a text's non-letter runs and word n-grams, treating the end of the text as a padding token."""

    def hash_ngrams(unigrams: Column) -> Column:
        ngrams = [unigrams]
        for shift in range(1, order):
            ngrams.append(
                F.zip_with(
                    ngrams[-1],
                    _drop_first(unigrams, shift),
                    lambda prefix, word: F.hash(prefix, word),
                )
            )
        return F.concat(*ngrams)

    runs = F.transform(
        F.regexp_extract_all(text, F.lit(_NON_LETTER_PATTERN), 0),
        lambda run: F.bitwise_not(F.hash(run)),
    )
    return F.concat(
        runs, let(F.transform(words, lambda word: F.hash(word)), hash_ngrams)
    )


def _drop_first(values: Column, count: int) -> Column:
    return F.slice(values, count + 1, F.size(values))


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count words in repeated windows. Sorting makes duplicates adjacent; text is built only for candidates."""

    def build_window(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, window)).alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["text"].isin(
                F.get(windows, index - 1)["text"], F.get(windows, index + 1)["text"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(window)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    candidates = F.sort_array(
        F.transform(_find_duplicate_candidates(words, window), build_window)
    )
    return F.when(
        F.size(words) > window,
        let(let(candidates, find_duplicate_starts), count_covered_words),
    ).otherwise(0)


def _find_duplicate_candidates(words: Column, window: int) -> Column:
    """Return the start offsets of windows that share a hash of their first, middle and last words.

    Each key packs the hash into the high 32 bits and the offset into the low 32, so the sort runs on plain integers.
    """

    def build_key(first: Column, start: Column) -> Column:
        middle = words[start + window // 2]
        last = words[start + (window - 1)]
        return F.shiftleft(F.xxhash64(first, middle, last), 32) + start

    def find_collisions(keys: Column) -> Column:
        def pair_if_same_hash(key: Column, next_key: Column) -> Column:
            return F.when(
                F.shiftright(key.bitwiseXOR(next_key), 32) == 0, F.array(key, next_key)
            )

        return F.array_distinct(
            F.flatten(
                F.array_compact(
                    F.zip_with(keys, _drop_first(keys, 1), pair_if_same_hash)
                )
            )
        )

    keys = F.sort_array(
        F.transform(F.slice(words, 1, F.size(words) - (window - 1)), build_key)
    )
    return F.transform(
        let(keys, find_collisions), lambda key: key.bitwiseAND(0xFFFFFFFF).cast("int")
    )
