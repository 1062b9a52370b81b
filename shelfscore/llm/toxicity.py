"""Toxicity scoring with a support vector machine (SVM) over a Nystroem approximation of the subsequence kernel.

The SVM is trained on labelled sentences. A sentence is a bag of words whose margin is the maximum word margin
(the multiple-instance SVM of Andrews et al., 2002), and the kernel scores "stuupid" like the correct spelling.
A text takes the score of its most toxic sentence, so surrounding text does not dilute an insult. Where this
misclassifies training texts, because some words are only toxic in context, a learned correction accounts for
the next-highest word margins and the text length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscore.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    split_batch,
    is_run_start,
)
from shelfscore.llm.subsequences import N_FEATURES, SubsequenceKernel
from shelfscore.runtime.session import create_small_df
from shelfscore.runtime.sizing import spread

# Longer words are split into overlapping chunks of this length to keep the cost linear.
MAX_WORD_LENGTH = 24
# A run of at least this many single letters is also treated as one spelled-out word.
MIN_SPELLED_OUT_LENGTH = 4
# When punctuation joins words without a space, each part with at least this many letters also counts as a word.
MIN_PART_LENGTH = 3
SLICE_BYTES = 8 << 20
TRAINING_SLICE_BYTES = 2 << 20

# Toxicity odds are also computed for prefixes of these lengths, so that words sharing a stem pool their counts.
STEM_LENGTHS = range(4, 9)
MINING_PASSES = 5
NEGATIVES_PER_PASS = 800

# The correction uses this many next-highest word margins. Only texts that violate TEXT_MARGIN affect its fit.
NUM_CONTEXT_SCORES = 2
TEXT_MARGIN = 0.5

# Slope of the logistic function that maps a margin to a score.
SIGMOID_SCALE = 4.0


class ToxicityModel(NamedTuple):
    """A trained SVM, where ``direction`` is the weighted sum of the landmarks in the kernel's feature space."""

    direction: np.ndarray
    bias: float
    correction: tuple[float, ...] = (0.0,) * (NUM_CONTEXT_SCORES + 2)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add ``output_col`` with a score from 0 to 1, where 0.5 or more means that ``text`` is toxic.

        The score depends only on the text, which is never truncated. Null texts and texts without letters score 0.
        Rows are scored independently, including duplicates. Other columns are preserved, and an existing
        ``output_col`` is replaced.
        """
        # Capture a plain tuple, since executors could not unpickle this class without the library installed.
        model_params = tuple(self)

        @F.arrow_udf("double")
        def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kernel = SubsequenceKernel()
            for texts in batches:
                chunks = split_batch(
                    texts, pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES
                )
                yield pa.array(
                    np.concatenate(
                        [
                            np.empty(0),
                            *(
                                _score_texts(chunk, kernel, *model_params)
                                for chunk in chunks
                            ),
                        ]
                    )
                )

        return spread(docs).withColumn(output_col, toxicity_udf("text"))

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
        scored = self.score(docs.select("text", F.struct("*").alias("document")))
        return scored.filter(F.col("score") < threshold).select("document.*")

    def _margins(self, words: pa.Array, kernel: SubsequenceKernel) -> np.ndarray:
        return kernel.project(words, self.direction) + self.bias


def _score_texts(
    texts: pa.Array,
    kernel: SubsequenceKernel,
    direction: np.ndarray,
    bias: float,
    correction: tuple[float, ...],
) -> np.ndarray:
    words = _TokenizedTexts.of(texts)
    max_margins, context = words.evidence(
        kernel.project(words.distinct, direction) + bias
    )
    return (
        1
        + np.tanh(
            SIGMOID_SCALE / 2 * (max_margins + (context * correction).sum(axis=1))
        )
    ) / 2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 24 << 20,
    n_landmarks: int = 512,
    cost: float = 10.0,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), where toxic is 1 or 0.

    Training uses a hash-based sample, capped per class at ``max_rows`` labels and ``max_bytes`` of untruncated
    texts. A text may have one or more sentences. Every sentence of a clean text is labelled clean. In a toxic
    text, the sentences containing its most discriminative words are labelled toxic and the rest stay unlabelled.

    Null IDs, labels and texts are skipped, and texts are deduplicated. If either class has no examples,
    the model classifies nothing as toxic.
    """
    toxic, clean = _split_into_sentences(
        _sample_labelled_texts(docs, labels, max_rows, max_bytes, seed)
    )
    pa.default_memory_pool().release_unused()
    return _train(toxic, clean, n_landmarks, cost, seed)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample distinct (text, toxic) rows. The sampled IDs are broadcast to avoid shuffling the other texts."""
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    id_hash = F.xxhash64(F.lit(seed), "doc_id")
    toxic, clean = (
        valid_labels.filter(F.col("toxic") == label).orderBy(id_hash).limit(max_rows)
        for label in (True, False)
    )
    texts = docs.select("doc_id", "text").filter("text <> ''")
    sampled = texts.join(F.broadcast(toxic.union(clean).distinct()), "doc_id")
    sizes = (
        sampled.groupBy("doc_id", "toxic")
        .agg(F.sum(F.octet_length("text")), id_hash)
        .collect()
    )

    remaining_bytes = {True: max_bytes, False: max_bytes}
    selected = []
    for doc_id, label, size, _ in sorted(sizes, key=lambda row: row[-1]):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected.append((doc_id, label))
    selected_labels = F.broadcast(
        create_small_df(docs.sparkSession, selected, valid_labels.schema)
    )
    return (
        texts.join(selected_labels, "doc_id")
        .select("text", "toxic")
        .distinct()
        .toArrow()
    )


class _TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts: occurrence i is ``distinct[word[i]]`` in text ``text[i]``."""

    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        """Tokenize ``texts`` by splitting on whitespace, lowercasing and stripping non-letters."""
        tokens = pc.utf8_split_whitespace(texts.cast(pa.string()))
        encoded = pc.dictionary_encode(pc.list_flatten(tokens))
        parent_ids = lengths_to_run_ids(
            pc.list_value_length(tokens).fill_null(0).to_numpy()
        )
        raw_vocabulary, token_ids, text_ids = _append_token_parts(
            pc.utf8_lower(encoded.dictionary), encoded.indices.to_numpy(), parent_ids
        )
        cleaned = pc.dictionary_encode(_strip_non_letters(raw_vocabulary))
        vocabulary = cleaned.dictionary
        vocab_lengths = pc.utf8_length(cleaned.dictionary).to_numpy()
        word_ids = cleaned.indices.to_numpy()[token_ids]

        word_lengths = vocab_lengths[word_ids]
        runs = [
            (text_ids[i], vocabulary[word_ids[i]].as_py())
            for i in np.flatnonzero(word_lengths > MAX_WORD_LENGTH)
        ]
        runs += [
            (text_ids[run[0]], "".join(vocabulary.take(word_ids[run]).to_pylist()))
            for run in _find_single_letter_runs(word_lengths, text_ids)
        ]
        chunks = [
            (text_id, chunk) for text_id, letters in runs for chunk in _pieces(letters)
        ]
        has_valid_length = (vocab_lengths > 0) & (vocab_lengths <= MAX_WORD_LENGTH)
        keep_mask = has_valid_length[word_ids]
        encoded_chunks = pc.dictionary_encode(
            pa.array([chunk for _, chunk in chunks], pa.string())
        )
        return cls(
            pa.concat_arrays(
                [vocabulary.filter(has_valid_length), encoded_chunks.dictionary]
            ),
            np.append(
                (np.cumsum(has_valid_length) - 1)[word_ids[keep_mask]],
                encoded_chunks.indices.to_numpy() + has_valid_length.sum(),
            ),
            np.append(
                text_ids[keep_mask],
                np.array([text_id for text_id, _ in chunks], np.int64),
            ),
            len(texts),
        )

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum of the per-occurrence ``values`` for each text."""
        max_values = np.full(self.n_texts, -np.inf)
        np.maximum.at(max_values, self.text, values)
        return max_values

    def once_per_text(self) -> _TokenizedTexts:
        pair_keys = np.sort(self.text.astype(np.int64) * len(self.distinct) + self.word)
        text_ids, word_ids = np.divmod(
            pair_keys[is_run_start(pair_keys)], max(len(self.distinct), 1)
        )
        return self._replace(word=word_ids, text=text_ids)

    def counts(self) -> np.ndarray:
        return np.bincount(self.word, minlength=len(self.distinct))

    def evidence(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum margin and correction features: next-highest margins, log length, intercept."""
        token_margins = margins[self.word]
        top_margins = [self.highest(token_margins)]
        for _ in range(NUM_CONTEXT_SCORES):
            token_margins[token_margins == top_margins[-1][self.text]] = -np.inf
            top_margins.append(self.highest(token_margins))
        log_length = np.log10(np.bincount(self.text, minlength=self.n_texts) + 1)
        return top_margins[0], np.column_stack(
            [
                *(np.clip(top_margins[1:], -1, 1) + 1),
                log_length,
                np.ones_like(log_length),
            ]
        )


def _strip_non_letters(tokens: pa.Array) -> pa.Array:
    has_non_letters = pc.invert(pc.utf8_is_alpha(tokens))
    stripped = pc.replace_substring_regex(
        tokens.filter(has_non_letters), r"[^\pL\pM]+", ""
    )
    return pc.replace_with_mask(tokens, has_non_letters, stripped)


def _append_token_parts(
    vocabulary: pa.Array, token_ids: np.ndarray, text_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split tokens like "you,fool" on punctuation and append the parts to ``vocabulary`` and the occurrence arrays."""
    non_alpha_ids = pc.indices_nonzero(pc.invert(pc.utf8_is_alpha(vocabulary)))
    compound_ids = non_alpha_ids.filter(
        pc.match_substring_regex(
            vocabulary.take(non_alpha_ids), r"[\pL\pM][\pP\pS]+\pL"
        )
    ).to_numpy()
    split_tokens = pc.split_pattern_regex(vocabulary.take(compound_ids), r"[\pP\pS]+")
    parts = _strip_non_letters(split_tokens.flatten())
    is_word = pc.greater_equal(pc.utf8_length(parts), MIN_PART_LENGTH)
    parent_ids = compound_ids[
        pc.list_parent_indices(split_tokens).filter(is_word).to_numpy()
    ].astype(np.int64)
    n_parts = np.bincount(parent_ids, minlength=len(vocabulary))

    occurrences = np.flatnonzero((n_parts > 0)[token_ids])
    counts = n_parts[token_ids[occurrences]]
    part_ids = len(vocabulary) + concat_ranges(
        lengths_to_offsets(n_parts)[token_ids[occurrences]], counts
    )
    return (
        pa.concat_arrays([vocabulary, parts.filter(is_word)]),
        np.append(token_ids, part_ids.astype(token_ids.dtype)),
        np.append(text_ids, np.repeat(text_ids[occurrences], counts)),
    )


def _find_single_letter_runs(
    word_lengths: np.ndarray, text_ids: np.ndarray
) -> list[np.ndarray]:
    """Return the positions of each run of at least ``MIN_SPELLED_OUT_LENGTH`` single letters within a text."""
    positions = np.flatnonzero(word_lengths == 1)
    _, starts, sizes = np.unique(
        positions + text_ids[positions] - np.arange(len(positions)),
        return_index=True,
        return_counts=True,
    )
    is_long = sizes >= MIN_SPELLED_OUT_LENGTH
    return [
        positions[start : start + size]
        for start, size in zip(starts[is_long], sizes[is_long])
    ]


def _pieces(letters: str) -> list[str]:
    stride = MAX_WORD_LENGTH // 2
    return [
        letters[start : start + MAX_WORD_LENGTH]
        for start in range(0, max(len(letters) - stride, 1), stride)
    ]


class _SentenceBatch(NamedTuple):
    """A batch of training texts, holding each sentence's words and the index of its ``source`` text."""

    words: _TokenizedTexts
    source: np.ndarray

    def by_text(self) -> _TokenizedTexts:
        return self.words._replace(
            text=self.source[self.words.text], n_texts=self.source[-1] + 1
        )


def _split_into_sentences(
    sample: pa.Table,
) -> tuple[list[_SentenceBatch], list[_SentenceBatch]]:
    """Split the toxic and clean texts into deterministically ordered sentence batches with a shared vocabulary."""
    order = pc.sort_indices(sample["text"])
    batches_by_label = {True: [], False: []}
    for label, batches in batches_by_label.items():
        rows = order.filter(
            pc.equal(sample["toxic"].take(order), label).combine_chunks()
        )
        for chunk in split_batch(
            rows,
            pc.binary_length(sample["text"]).take(rows).to_numpy(),
            TRAINING_SLICE_BYTES,
        ):
            texts = pa.array([sample["text"][row].as_py() for row in chunk.to_pylist()])
            sentences = pc.split_pattern_regex(texts, r"[.!?]\s+|\n")
            words = _TokenizedTexts.of(sentences.flatten())
            words_int32 = words._replace(
                word=words.word.astype(np.int32), text=words.text.astype(np.int32)
            )
            batches.append(
                _SentenceBatch(
                    words_int32, pc.list_parent_indices(sentences).to_numpy()
                )
            )

    all_batches = [*batches_by_label[True], *batches_by_label[False]]
    vocabulary = pa.chunked_array(
        [batch.words.distinct for batch in all_batches], pa.string()
    ).combine_chunks()
    vocabulary = vocabulary.dictionary_encode()
    id_maps = np.split(
        vocabulary.indices.to_numpy(),
        np.cumsum([len(batch.words.distinct) for batch in all_batches]),
    )
    for batch, id_map in zip(all_batches, id_maps):
        batch.words.word[:] = id_map[batch.words.word]
    remapped = [
        batch._replace(words=batch.words._replace(distinct=vocabulary.dictionary))
        for batch in all_batches
    ]
    return (
        remapped[: len(batches_by_label[True])],
        remapped[len(batches_by_label[True]) :],
    )


def _train(
    toxic: list[_SentenceBatch],
    clean: list[_SentenceBatch],
    n_landmarks: int,
    cost: float,
    seed: int,
) -> ToxicityModel:
    fallback_model = ToxicityModel(np.zeros(N_FEATURES, np.float32), -1.0)
    if not toxic or not any(len(batch.words.word) for batch in clean):
        return fallback_model
    positive_words, weights = _select_positive_words(toxic, clean, 4 * n_landmarks)
    if not len(positive_words):
        return fallback_model

    kernel = SubsequenceKernel()
    model = _fit_with_hard_negatives(
        kernel,
        positive_words,
        weights,
        [batch.words for batch in clean],
        n_landmarks,
        cost,
        seed,
    )
    margins = model._margins(clean[0].words.distinct, kernel)
    signed_features, target_margins = [], []
    for sign, batches in ((1, toxic), (-1, clean)):
        for max_margins, context in (
            batch.by_text().evidence(margins) for batch in batches
        ):
            signed_features.append(sign * context[np.isfinite(max_margins)])
            target_margins.append(
                TEXT_MARGIN - sign * max_margins[np.isfinite(max_margins)]
            )
    signed_features = np.concatenate(signed_features)
    target_margins = np.concatenate(target_margins)
    return model._replace(
        correction=tuple(
            _minimise_squared_hinge(
                signed_features, np.ones(len(signed_features)), target_margins
            )
        )
    )


def _fit_with_hard_negatives(
    kernel: SubsequenceKernel,
    positive_words: pa.Array,
    weights: np.ndarray,
    clean: list[_TokenizedTexts],
    n_landmarks: int,
    cost: float,
    seed: int,
) -> ToxicityModel:
    """Fit with hard negative mining, adding the top-scoring word of each clean sentence that violates the margin.

    The landmarks are the highest-weighted positives and the hardest negatives, which define the decision boundary.
    """

    def sort_by_margin_desc(word_ids: np.ndarray) -> np.ndarray:
        return word_ids[np.argsort(-margins[word_ids], kind="stable")]

    def find_margin_violators(sentences: _TokenizedTexts) -> np.ndarray:
        token_margins = margins[sentences.word]
        return sentences.word[
            (token_margins == sentences.highest(token_margins)[sentences.text])
            & (token_margins > -1)
        ]

    augmented, augmented_weights = _augment_with_insertions(
        positive_words, weights, n_landmarks, seed
    )
    positives = pa.concat_arrays([positive_words, augmented])
    weights = np.append(weights, augmented_weights)
    vocabulary = clean[0].distinct
    word_counts = sum(sentences.counts() for sentences in clean)
    candidates = np.flatnonzero(word_counts)
    negatives = candidates[
        np.argsort(-word_counts[candidates], kind="stable")[:NEGATIVES_PER_PASS]
    ]
    margins = np.zeros(len(vocabulary))
    for _ in range(MINING_PASSES):
        hard_negatives = vocabulary.take(sort_by_margin_desc(negatives))
        landmarks = pa.concat_arrays(
            [positive_words[: n_landmarks // 2], hard_negatives]
        )[:n_landmarks]
        signs = np.repeat([1.0, -1.0], [len(positives), len(hard_negatives)])
        costs = cost * np.append(weights, np.ones(len(hard_negatives)))
        model = _fit_nystrom_svm(
            kernel,
            landmarks,
            pa.concat_arrays([positives, hard_negatives]),
            signs,
            costs,
        )

        margins[:] = -np.inf
        margins[candidates] = model._margins(vocabulary.take(candidates), kernel)
        violators = np.setdiff1d(
            np.concatenate(list(map(find_margin_violators, clean))), negatives
        )
        if not len(violators):
            break
        negatives = np.append(
            negatives, sort_by_margin_desc(violators)[:NEGATIVES_PER_PASS]
        )
        candidates = sort_by_margin_desc(candidates)[
            : max(len(candidates) // 2, 20 * NEGATIVES_PER_PASS)
        ]
    return model


def _select_positive_words(
    toxic: list[_SentenceBatch], clean: list[_SentenceBatch], max_words: int
) -> tuple[pa.Array, np.ndarray]:
    """Return up to ``max_words`` words representing the toxic sentences and their weights, highest weight first.

    Each toxic text splits a weight of 1 among its mostly-toxic words with at least half of its maximum odds.
    """
    vocabulary = toxic[0].words.distinct
    toxic_counts, clean_counts = (
        sum(batch.by_text().once_per_text().counts() for batch in batches)
        for batches in (toxic, clean)
    )
    odds = _compute_toxicity_odds(vocabulary, toxic_counts, clean_counts)
    weights = np.zeros(len(vocabulary))
    for words in (batch.by_text().once_per_text() for batch in toxic):
        is_discriminative = (
            odds[words.word] >= 0.5 * words.highest(odds[words.word])[words.text]
        )
        is_candidate = is_discriminative & (
            toxic_counts[words.word] > clean_counts[words.word]
        )
        text_ids = words.text[is_candidate]
        np.add.at(
            weights, words.word[is_candidate], 1 / np.bincount(text_ids)[text_ids]
        )
    candidates = np.flatnonzero(weights)
    candidates = candidates[np.argsort(-weights[candidates], kind="stable")[:max_words]]
    return vocabulary.take(candidates), weights[candidates]


def _compute_toxicity_odds(
    words: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return the smoothed toxic-to-clean document frequency ratio, taking the maximum over each word and its stems."""
    odds = toxic_counts / (clean_counts + 1)
    for length in STEM_LENGTHS:
        stem_ids = pc.dictionary_encode(
            pc.utf8_slice_codeunits(words, 0, length)
        ).indices.to_numpy()
        odds = np.maximum(
            odds,
            (
                np.bincount(stem_ids, toxic_counts)
                / (np.bincount(stem_ids, clean_counts) + 1)
            )[stem_ids],
        )
    return odds


def _augment_with_insertions(
    words: pa.Array, weights: np.ndarray, count: int, seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Generate misspellings by doubling or inserting one letter, favouring higher-weighted words."""
    variants, rng = [], np.random.default_rng(seed)
    for word in words.take(
        rng.choice(len(words), count, p=weights**2 / (weights**2).sum())
    ).to_pylist():
        position = rng.integers(1, max(len(word), 2))
        letter = (
            word[position - 1]
            if rng.random() < 0.3
            else chr(rng.integers(ord("a"), ord("z") + 1))
        )
        variants.append(word[:position] + letter + word[position:])
    return pa.array(variants), np.full(count, min(0.1 * weights.sum() / count, 0.1))


def _fit_nystrom_svm(
    kernel: SubsequenceKernel,
    landmarks: pa.Array,
    examples: pa.Array,
    signs: np.ndarray,
    costs: np.ndarray,
) -> ToxicityModel:
    """Fit a linear SVM on Nystroem features: kernel values against the landmarks, whitened by their Gram matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.column_stack(
        [kernel.gram(examples, landmarks) @ whitening, np.ones(len(examples))]
    )
    solution = _minimise_squared_hinge(
        features * signs[:, None], costs, np.ones(len(signs))
    )
    return ToxicityModel(
        kernel.combine(landmarks, whitening @ solution[:-1]), float(solution[-1])
    )


def _minimise_squared_hinge(
    signed_features: np.ndarray, costs: np.ndarray, target_margins: np.ndarray
) -> np.ndarray:
    """Find the weights minimising L2-regularised squared hinge loss by Newton's method (Keerthi and DeCoste, 2005)."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(target_margins - signed_features @ weights, 0) ** 2
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        violates_margin = signed_features @ weights < target_margins
        scaled = signed_features[violates_margin] * np.sqrt(
            costs[violates_margin, None]
        )
        rhs = (costs * target_margins)[violates_margin] @ signed_features[
            violates_margin
        ]
        step = np.linalg.solve(np.eye(len(weights)) + scaled.T @ scaled, rhs) - weights
        previous_loss = loss(weights)
        while loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if loss(weights) >= (1 - 1e-4) * previous_loss:
            return weights
