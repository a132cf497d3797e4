"""Feature extraction, windowing and training for the toxicity classifier.

Each word is represented by hashed features for the word and its character n-grams. A feature has a
learned embedding and an *evidence* score: the smoothed log-count ratio of toxic to clean training
texts that contain it (Wang and Manning, ACL 2012). With evidence, the model can learn from a few
dozen toxic texts where embeddings alone would need thousands. Training uses leave-one-out evidence
so that a text's own label does not leak into its features.

Labels are per text, so a text's score is the maximum over its windows, and training backpropagates
through the highest-scoring window only.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm import ragged
from tallystar.llm.boosting import sigmoid
from tallystar.llm.recurrent import Adam, ForwardPass, Weights, init_weights
from tallystar.llm.texts import Words, hash_strings, mix_hash, split_words

WINDOW_WORDS, WINDOW_STRIDE = 160, 120
_GRAM_BYTES = (4, 6, 8)
_EDGE_PUNCTUATION = punctuation + "«»‘’“”"
_FEATURES = 1 << 22
_EMBEDDINGS = 1 << 15
_EMBEDDING_SIZE = 4
_HIDDEN = 8
_EVIDENCE_INPUTS = 3
_INPUTS = _EVIDENCE_INPUTS + 2 * _EMBEDDING_SIZE
_PRIOR_TEXTS = 8
_WORD_DROPOUT = 0.3
_WRONG_LABELS = 0.05
_WINDOWS_AT_ONCE = 512
_WORDS_AT_ONCE = 1 << 14
_TEXTS_PER_STEP = 48


@dataclass(frozen=True)
class Spelling:
    """Hashed features for a vocabulary: one id per word, plus a ragged array of n-gram ids."""

    words: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.StringArray) -> "Spelling":
        normalized = pc.utf8_trim(pc.utf8_lower(vocabulary), _EDGE_PUNCTUATION).cast(
            pa.string()
        )
        padded = pc.binary_join_element_wise("", normalized, "", " ")
        chunks = [
            padded[i : i + _WORDS_AT_ONCE]
            for i in range(0, len(normalized) + 1, _WORDS_AT_ONCE)
        ]
        return cls(
            np.concatenate([_hash_to_feature(hash_strings(chunk)) for chunk in chunks]),
            np.concatenate([_gram_features(chunk) for chunk in chunks]),
            ragged.from_binary(padded)[1] * len(_GRAM_BYTES),
        )

    def take(self, indices: np.ndarray) -> "Spelling":
        return Spelling(
            self.words[indices], *ragged.take_rows(self.grams, self.offsets, indices)
        )

    def parts(self) -> Iterator["Spelling"]:
        """Yield the words in chunks, since processing their n-grams is memory-intensive."""
        for start in range(0, max(len(self.words), 1), _WORDS_AT_ONCE):
            yield self.take(
                np.arange(start, min(start + _WORDS_AT_ONCE, len(self.words)))
            )

    def evidence_inputs(self, evidence: np.ndarray) -> np.ndarray:
        """Return each word's evidence, and the max and mean evidence of its n-grams."""
        gram_evidence = evidence[self.grams]
        gram_max = np.maximum.reduceat(gram_evidence, self.offsets[:-1])
        return np.column_stack(
            [evidence[self.words], gram_max, self._means(gram_evidence)]
        )

    def embedding_inputs(self, embeddings: np.ndarray) -> np.ndarray:
        """Return each word's embedding and the mean embedding of its n-grams."""
        words = self.words % _EMBEDDINGS
        grams = self.grams % _EMBEDDINGS
        gram_means = [self._means(component.take(grams)) for component in embeddings[1]]
        return np.column_stack([*embeddings[0][:, words], *gram_means])

    def embedding_gradients(
        self, codes: np.ndarray, input_grads: np.ndarray
    ) -> np.ndarray:
        """Backpropagate per-token gradients to the embeddings; `codes` maps tokens to words."""
        lengths = np.diff(self.offsets)
        words = self.words % _EMBEDDINGS
        grams = self.grams % _EMBEDDINGS
        summed = [
            np.bincount(codes, component, len(words)) for component in input_grads.T
        ]
        word_grads, mean_grads = np.reshape(summed, (2, _EMBEDDING_SIZE, -1))
        gram_grads = np.repeat(mean_grads / lengths, lengths, axis=1)
        return np.array(
            [
                [np.bincount(indices, component, _EMBEDDINGS) for component in grads]
                for indices, grads in ((words, word_grads), (grams, gram_grads))
            ]
        )

    def _means(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1]) / np.diff(
            self.offsets
        ).astype("f4")


def _hash_to_feature(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(_FEATURES - 1)).astype(np.int32)


def _gram_features(words: pa.StringArray) -> np.ndarray:
    """Return feature ids of the n-grams starting at each byte, truncated at the end of the word."""
    data, offsets = ragged.from_binary(words)
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    gram = np.zeros(len(data), np.uint64)
    features = []
    for shift in range(max(_GRAM_BYTES)):
        gram = gram << np.uint64(8) | np.roll(data, -shift) * (remaining > shift)
        if shift + 1 in _GRAM_BYTES:
            features.append(_hash_to_feature(mix_hash(gram)))
    return np.column_stack(features).ravel()


class Windows:
    """Overlapping sliding windows covering every word of a batch of texts, as a ragged array."""

    def __init__(self, words: Words):
        overflow = np.maximum(words.lengths - WINDOW_WORDS, 0)
        self.counts = (words.lengths > 0) * (1 - -overflow // WINDOW_STRIDE)
        self.offsets, self.texts = ragged.lengths_to_offsets(
            self.counts
        ), ragged.row_indices(self.counts)
        self._starts = (
            words.offsets[self.texts]
            + ragged.concat_ranges(0, self.counts) * WINDOW_STRIDE
        )
        self._ends = words.offsets[self.texts + 1]
        self._codes = words.codes

    def words_and_mask(
        self, window_idx: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        positions = self._starts[window_idx] + np.arange(WINDOW_WORDS)[:, None]
        return (
            self._codes.take(positions, mode="clip"),
            positions < self._ends[window_idx],
        )

    def batches(self) -> list[slice]:
        starts = range(0, len(self.texts), _WINDOWS_AT_ONCE)
        return [slice(start, start + _WINDOWS_AT_ONCE) for start in starts]


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with a fixed size of about 18 MB, regardless of the training data."""

    evidence: np.ndarray
    embeddings: np.ndarray
    weights: Weights

    def score(self, texts: pa.StringArray) -> np.ndarray:
        """Return the maximum probability over each text's windows, or 0 if it has no words."""
        words = split_words(texts)
        windows = Windows(words)
        inputs = np.block(
            [
                [
                    chunk.evidence_inputs(self.evidence),
                    chunk.embedding_inputs(self.embeddings),
                ]
                for chunk in Spelling.of(words.vocabulary).parts()
            ]
        )
        logits = np.full(len(texts), -np.inf)
        for batch in windows.batches():
            codes, mask = windows.words_and_mask(batch)
            forward = ForwardPass(self.weights, inputs.take(codes, axis=0), mask)
            np.maximum.at(logits, windows.texts[batch], forward.logits.astype(float))
        return sigmoid(logits)

    @classmethod
    def fit(
        cls,
        texts: pa.StringArray,
        labels: np.ndarray,
        toxic_rate: float,
        steps: int,
        seed: int,
    ) -> "ToxicityModel":
        """Train on a sample from a population whose base rate of label 1 is `toxic_rate`.

        If either class has no texts with words, the model predicts the base rate for every text
        with words.
        """
        rng = np.random.default_rng(seed)
        words = split_words(texts)
        weights = _init_attention_weights(rng)
        embeddings = np.zeros((2, _EMBEDDING_SIZE, _EMBEDDINGS), np.float32)
        log_odds = np.log((toxic_rate + 1e-6) / (1 - toxic_rate + 1e-6))
        class_rows = [
            np.flatnonzero((labels == label) & (words.lengths > 0)) for label in (0, 1)
        ]
        if not all(map(len, class_rows)):
            weights["output"][:], weights["output_bias"][:] = 0, log_odds
            return cls(np.zeros(_FEATURES, np.float32), embeddings, weights)

        sample = _TrainingSample(words, labels)
        optimizer = Adam(weights)
        for step in range(steps):
            batch = np.concatenate(
                [rng.choice(rows, _TEXTS_PER_STEP // 2) for rows in class_rows]
            )
            bags = sample.draw_windows(batch, rng)
            features, codes, inputs, mask = sample.inputs(bags.ravel(), embeddings)
            # Any part of a clean text is clean, so truncate its random window to mimic short texts.
            lengths = WINDOW_WORDS ** np.maximum(
                rng.uniform(0, 2, len(batch)), labels[batch]
            )
            mask[:, 1::2] &= np.arange(1, WINDOW_WORDS + 1)[:, None] <= lengths
            # Dropout on word-level evidence trains the network to recognize unseen words by n-grams.
            inputs[..., 0] *= rng.random(mask.shape) > _WORD_DROPOUT
            forward = ForwardPass(weights, inputs, mask, remember=True)
            logits = forward.logits.reshape(bags.shape)
            is_max = np.arange(bags.shape[1]) == logits.argmax(axis=1, keepdims=True)
            logit_grads = (
                is_max
                * _log_loss_gradient(sigmoid(logits), labels[batch, None])
                / len(batch)
            )
            weight_grads, input_grads = forward.gradients(
                logit_grads.ravel().astype(np.float32)
            )
            embedded_grads = input_grads.reshape(-1, _INPUTS)[:, _EVIDENCE_INPUTS:]
            lr_scale = 1 - step / steps
            optimizer.step(weight_grads, 0.03 * lr_scale)
            embeddings -= (
                0.1 * lr_scale * features.embedding_gradients(codes, embedded_grads)
            )
        weights[
            "output_bias"
        ] += log_odds  # Prior correction: training batches are class-balanced.
        return cls(sample.evidence(), embeddings, weights)


def _init_attention_weights(rng: np.random.Generator) -> Weights:
    """Initialize random weights, with signs set so that attention favours high evidence.

    With uniform attention, a few toxic words in a long window would barely affect the gradient. The
    update gates range from half open to nearly closed, so some units accumulate long-range evidence.
    """
    weights = init_weights(_INPUTS, _HIDDEN, rng)
    evidence_weights = weights["input"][..., :_EVIDENCE_INPUTS]
    for param, scale in (
        (evidence_weights, 1),
        (weights["attention"], 5),
        (weights["output"], 2),
    ):
        param[:] = scale * np.abs(param)
    weights["bias"][:, :_HIDDEN, 0] = np.linspace(0, -6, _HIDDEN)
    weights["recurrent"] *= 0.3
    weights["output_bias"] -= 1
    return weights


def _log_loss_gradient(probs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the gradient of the log loss with respect to the logits, allowing for label noise."""
    likelihood = np.where(labels, 1 - _WRONG_LABELS, _WRONG_LABELS)
    return probs - probs * likelihood / (
        probs * likelihood + (1 - probs) * (1 - likelihood)
    )


class _TrainingSample:
    """Labelled texts, preprocessed for sampling training windows."""

    def __init__(self, words: Words, labels: np.ndarray):
        self._labels = labels
        self._windows = Windows(words)
        self._spelling = Spelling.of(words.vocabulary)
        self._texts_with = np.zeros((2, _FEATURES), np.float32)
        for label, codes in zip(labels, np.split(words.codes, words.offsets[1:-1])):
            features = self._spelling.take(codes)
            self._texts_with[
                label, np.concatenate([features.words, features.grams])
            ] += 1
        self._evidence_inputs = np.stack(
            [
                np.vstack(
                    [
                        chunk.evidence_inputs(evidence)
                        for chunk in self._spelling.parts()
                    ]
                )
                for evidence in map(self.evidence, (0, 1))
            ]
        )
        word_scores = (
            self._evidence_of(batch)[2].sum(axis=2) for batch in self._windows.batches()
        )
        window_scores = [np.exp(evidence).sum(axis=0) for evidence in word_scores]
        self._strongest_first = np.lexsort(
            (-np.concatenate(window_scores), self._windows.texts)
        )

    def evidence(self, held_out_label: int | None = None) -> np.ndarray:
        """Return each feature's log-count ratio minus its standard error, clipped at 0.

        If `held_out_label` is given, one text with that label is left out of the counts.
        """
        totals = self._texts_with.sum(axis=1)
        priors = _PRIOR_TEXTS * totals / totals.sum()
        clean, toxic = (
            np.maximum(self._texts_with[label] - (label == held_out_label), 0)
            + priors[label]
            for label in (0, 1)
        )
        log_ratio = np.log(toxic / clean * (priors[0] / priors[1]))
        return np.maximum(log_ratio - np.sqrt(1 / toxic + 1 / clean), 0)

    def draw_windows(
        self, text_idx: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return each text's highest-evidence window and a randomly sampled one."""
        starts = self._windows.offsets[text_idx]
        sampled = starts + rng.integers(self._windows.counts[text_idx])
        return self._strongest_first[np.column_stack([starts, sampled])]

    def inputs(
        self, window_idx: np.ndarray, embeddings: np.ndarray
    ) -> tuple[Spelling, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct words' features, each token's word index, the inputs and the mask."""
        codes, mask, evidence = self._evidence_of(window_idx)
        unique_codes, codes = np.unique(codes, return_inverse=True)
        features = self._spelling.take(unique_codes)
        embedded = features.embedding_inputs(embeddings)[codes]
        return (
            features,
            codes.ravel(),
            np.concatenate([evidence, embedded], axis=2),
            mask,
        )

    def _evidence_of(self, window_idx: np.ndarray | slice) -> tuple[np.ndarray, ...]:
        codes, mask = self._windows.words_and_mask(window_idx)
        window_labels = self._labels[self._windows.texts[window_idx]]
        return (
            codes,
            mask,
            self._evidence_inputs[window_labels, codes] * mask[..., None],
        )
