"""Language identification with averaged subword embeddings (Joulin et al., EACL 2017).

Each text is represented by the mean embedding of its hashed character n-grams and classified with a
linear softmax. A softmax always predicts a known language, so an extra dimension stores each
subword's minimum surprisal across languages. The threshold for rejecting unknown languages is
calibrated by leaving each language out of that dimension in turn.

The training sample and the model are both bounded in size. Executors run inference on full texts
without a shuffle.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm.batches import lengths_to_offsets
from wordloom.llm.columns import text_or_empty, with_struct_fields
from wordloom.llm.logistic import fit_logistic, sigmoid
from wordloom.llm.shipping import broadcast_model, configure_arrow_batch_size
from wordloom.scaling.joins import skew_join
from wordloom.scaling.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_CHARS_PER_SLICE = 1 << 15
_SHORTEST_CROP, _LONGEST_CROP = 12, 1000
_MIN_LENGTH_FOR_QUOTE = 100
_QUOTE_FRACTION = 0.8
_EMBEDDING_LEARNING_RATE = 20.0
_OUTPUT_LEARNING_RATE = 0.05
# Every Nth sampled text is held out for calibration.
_CALIBRATION_STRIDE = 5
_CALIBRATION_CROPS = 2000
# Floor on subword frequency, so a few rare names cannot get a text rejected as an unknown language.
_MIN_FRACTION = 1e-6


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on random crops from up to ``max_rows`` distinct labelled texts.

    ``foreign_share`` is the expected fraction of the corpus in languages not seen in training.
    """

    max_rows: int = 4000
    steps: int = 12_000
    bucket_bits: int = 17
    dimensions: int = 16
    foreign_share: float = 0.05
    seed: int = 0


class SubwordHasher:
    """Hashes each word's character n-grams, including its word boundaries, into buckets."""

    def __init__(self, bucket_bits: int):
        categories = np.array(
            [unicodedata.category(chr(cp))[0] for cp in range(sys.maxunicode + 1)]
        )
        self._is_in_word = np.isin(categories, ["L", "M"])
        self._shift = np.uint32(32 - bucket_bits)
        # Index n_buckets is an extra sentinel bucket for positions where no subword starts.
        self.n_buckets = 1 << bucket_bits

    def of(self, text: str) -> np.ndarray:
        """Return the bucket index of every subword in the text."""
        buckets = np.concatenate(
            [chunk.ravel() for _, chunk in self._slices(f" {text.lower()} ")]
        )
        return buckets[buckets < self.n_buckets]

    def sums(self, texts: Sequence[str], table: np.ndarray) -> np.ndarray:
        """Sum the ``table`` rows for each text's subwords. The table's last row must be zeros."""
        padded = [f" {text.lower()} " for text in texts]
        offsets = lengths_to_offsets(list(map(len, padded)))
        totals = np.zeros((len(texts), table.shape[1]))
        for start, buckets in self._slices("".join(padded)):
            position_sums = sum(table.take(row, axis=0) for row in buckets)
            first = np.searchsorted(offsets, start, side="right") - 1
            stop = np.searchsorted(offsets, start + len(position_sums))
            local_offsets = (offsets[first:stop] - start).clip(0)
            totals[first:stop] += np.add.reduceat(
                position_sums, local_offsets, dtype=np.float64
            )
        return totals

    def _slices(self, text: str) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each slice's start offset and its buckets, by n-gram length and position."""
        multiplier = np.uint32(0x9E3779B1)
        lookahead = _MAX_SUBWORD_LENGTH - 1
        for start in range(0, len(text), _CHARS_PER_SLICE):
            size = min(_CHARS_PER_SLICE, len(text) - start)
            chunk = text[start : start + size + lookahead].ljust(size + lookahead)
            code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
            in_word = self._is_in_word.take(code_points)
            code_points = code_points * in_word + np.uint32(1)
            hashes = np.uint32(0)
            first, second, third = (
                in_word[shift : shift + size] for shift in range(lookahead)
            )
            buckets = np.empty((_MAX_SUBWORD_LENGTH, size), np.intp)
            for shift, is_subword in enumerate(
                [first, first | second, second, second & third]
            ):
                hashes = (hashes + code_points[shift : shift + size]) * multiplier
                buckets[shift] = np.where(
                    is_subword, hashes >> self._shift, self.n_buckets
                )
            yield start, buckets


class LanguageModel:
    """A classifier trained on ``(language, text)`` examples and calibrated on a held-out subset."""

    def __init__(
        self,
        examples: Sequence[tuple[str, str]],
        config: TrainingConfig = TrainingConfig(),
    ):
        self.languages = sorted({language for language, _ in examples})
        if not self.languages:
            return
        self._subwords = SubwordHasher(config.bucket_bits)
        rng = np.random.default_rng(config.seed)
        texts = [
            [text for label, text in examples if label == language]
            for language in self.languages
        ]
        stride = _CALIBRATION_STRIDE
        train_texts = [
            [text for i, text in enumerate(lang_texts, 1) if i % stride]
            for lang_texts in texts
        ]
        held_out = [
            lang_texts[stride - 1 :: stride] or lang_texts for lang_texts in texts
        ]

        surprisals = np.column_stack(
            [self._surprises(lang_texts) for lang_texts in train_texts]
        )
        # The output layer is linear, so logits can be precomputed per bucket and averaged later.
        logits = np.matmul(*self._descend(train_texts, config, rng))
        rows = np.column_stack([logits, surprisals.min(axis=1), np.ones(len(logits))])
        self._table = np.pad(rows, [(0, 1), (0, 0)]).astype(np.float32)
        labels = np.arange(_CALIBRATION_CROPS) % len(texts)
        crops = [self._example(held_out, language, rng) for language in labels]
        self._fit_temperature(crops, labels)
        monolingual_crops = [
            self._example([held_out[language]], 0, rng) for language in labels
        ]
        self._fit_rejection(
            crops, monolingual_crops, labels, surprisals, config.foreign_share
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability.

        The probability is low if the text is ambiguous or likely to be in an unknown language.
        Returns ``("und", 0)`` if the text has no letters or the model has no languages.
        """
        (language,), (score,) = self.predict_all([text])
        return str(language), float(score)

    def predict_all(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Vectorized ``predict`` for a batch of texts."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        logits, mean_surprisal, lengths = self._means(texts)
        probs = _softmax(self._sharpness(lengths, *self._temperature) * logits)
        known_prob = sigmoid(
            self._evidence(mean_surprisal, probs, lengths) @ self._rejection
        )
        predictions = np.array(self.languages)[probs.argmax(axis=1)]
        has_letter = _has_letter(texts)
        return np.where(
            has_letter, predictions, UNDETERMINED
        ), has_letter * known_prob * probs.max(axis=1)

    def _means(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean logits, mean surprisal and subword count."""
        sums = self._subwords.sums(texts, self._table)
        lengths = sums[:, -1].clip(1)
        return sums[:, :-2] / lengths[:, None], sums[:, -2] / lengths, lengths

    def _sharpness(self, lengths: np.ndarray, scale: float, power: float) -> np.ndarray:
        return scale * (lengths[:, None] / self._longest).clip(max=1) ** power

    def _evidence(
        self, mean_surprisal: np.ndarray, probs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Build rejection features: surprisal above the language's baseline, weighted by length."""
        excess = mean_surprisal - probs @ self._usual
        weight = self._sharpness(lengths, 1, 0.5)[:, 0]
        return np.column_stack([np.ones(len(excess)), weight, weight * excess])

    def _surprises(self, texts: list[str]) -> np.ndarray:
        """Return each bucket's surprisal (negative log relative frequency) over the full texts."""
        counts = np.zeros(self._subwords.n_buckets)
        for text in texts:
            np.add.at(counts, self._subwords.of(text), 1.0)
        return -np.log(counts / max(1, counts.sum()) + _MIN_FRACTION)

    def _example(
        self, texts: list[list[str]], language: int, rng: np.random.Generator
    ) -> str:
        """Sample a random crop in the given language, with a log-uniform length.

        Long crops may get a shorter quote in any language, to teach the model to predict the
        dominant one.
        """
        text = texts[language][rng.integers(len(texts[language]))]
        max_length = min(len(text), _LONGEST_CROP)
        length = round(
            _SHORTEST_CROP * max(1, max_length / _SHORTEST_CROP) ** rng.random()
        )
        example = _random_crop(text, length, rng)
        if length >= _MIN_LENGTH_FOR_QUOTE and rng.random() < _QUOTE_FRACTION:
            quote_texts = texts[rng.integers(len(texts))]
            quote_source = quote_texts[rng.integers(len(quote_texts))]
            example += " " + _random_crop(
                quote_source, round(length * rng.random() ** 0.5), rng
            )
        return example

    def _descend(
        self, texts: list[list[str]], config: TrainingConfig, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train embeddings and softmax weights with SGD, sampling languages round-robin."""
        # Zero-initialize embeddings so that unseen subwords contribute nothing.
        embeddings = np.zeros((self._subwords.n_buckets, config.dimensions), np.float32)
        output_weights = rng.standard_normal(
            (config.dimensions, len(texts)), np.float32
        )
        for step in range(config.steps):
            language = step % len(texts)
            lr_decay = 1 - step / config.steps
            subwords = self._subwords.of(self._example(texts, language, rng))
            buckets, counts = np.unique(subwords, return_counts=True)
            freqs = (counts / max(1, counts.sum())).astype(np.float32)
            hidden = freqs @ embeddings[buckets]
            logit_grad = _softmax(hidden @ output_weights)
            logit_grad[language] -= 1
            hidden_grad = output_weights @ logit_grad
            output_weights -= (
                _OUTPUT_LEARNING_RATE * lr_decay * np.outer(hidden, logit_grad)
            )
            embeddings[buckets] -= (
                _EMBEDDING_LEARNING_RATE * lr_decay * np.outer(freqs, hidden_grad)
            )
        return embeddings, output_weights

    def _fit_temperature(self, crops: list[str], labels: np.ndarray) -> None:
        """Fit a length-dependent softmax temperature by grid search."""
        logits, _, lengths = self._means(crops)
        self._longest = lengths.max()
        # Label smoothing keeps the temperature finite when every crop is classified correctly.
        smoothing = 1 / len(crops)
        n_languages = len(self.languages)
        targets = (
            np.eye(n_languages)[labels] * (1 - smoothing) + smoothing / n_languages
        )

        def cross_entropy(params: tuple[float, float]) -> float:
            probs = _softmax(self._sharpness(lengths, *params) * logits)
            return -(targets * np.log(probs + 1e-300)).sum()

        grid = [(s, p) for s in np.geomspace(0.1, 30, 30) for p in np.linspace(0, 1, 6)]
        self._temperature = min(grid, key=cross_entropy)

    def _fit_rejection(
        self,
        crops: list[str],
        monolingual_crops: list[str],
        labels: np.ndarray,
        surprisals: np.ndarray,
        unknown_prior: float,
    ) -> None:
        """Fit a classifier of ``crops`` vs. ``monolingual_crops`` with their language left out."""
        logits, mean_surprisal, lengths = self._means(monolingual_crops)
        n_languages = len(self.languages)
        self._usual = np.bincount(labels, mean_surprisal * lengths) / np.bincount(
            labels, lengths
        )
        if n_languages == 1:
            self._rejection = np.array([-np.log(unknown_prior), 0, 0])
            return
        for language in range(n_languages):
            other_surprisals = np.delete(surprisals, language, axis=1).min(axis=1)
            lang_rows = slice(language, None, n_languages)
            sums = self._subwords.sums(
                monolingual_crops[lang_rows], np.append(other_surprisals, 0)[:, None]
            )
            mean_surprisal[lang_rows], logits[lang_rows, language] = (
                sums[:, 0] / lengths[lang_rows],
                -np.inf,
            )

        features = [
            self._evidence(
                mean, _softmax(self._sharpness(n, *self._temperature) * scores), n
            )
            for scores, mean, n in (
                self._means(crops),
                (logits, mean_surprisal, lengths),
            )
        ]
        is_known = np.repeat([True, False], len(crops))
        self._rejection = fit_logistic(np.concatenate(features), is_known)
        self._rejection[0] += np.log(1 / unknown_prior - 1)


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on ``(text, lang)`` rows, skipping those with a null in either or no letters.

    Full texts are sampled by hash, so duplicates count once and the sample does not depend on
    partitioning. It is roughly balanced across languages, as far as each has enough texts.
    """
    rows = labelled_docs.select(F.col("lang").cast("string"), "text").where(
        F.col("lang").isNotNull()
    )
    hash_fraction = F.pmod(F.xxhash64(F.lit(config.seed), "text"), F.lit(1 << 53)) / (
        1 << 53
    )
    with scratch_scope(labelled_docs.sparkSession):
        lang_counts = materialize(rows.groupBy("lang").count())
        with_counts = skew_join(rows, lang_counts, "lang", spread_by="text")
        ranked = with_counts.select(
            (hash_fraction * F.col("count")).alias("place"), "lang", "text"
        )
        candidates = ranked.where(F.col("place") < config.max_rows).distinct()
        eligible = materialize(candidates.where(F.col("text").rlike(r"\p{L}")))
        # Compute the rank cutoff without the texts, so each task returns only its part of the sample.
        cutoff = (
            eligible.select("place")
            .orderBy("place")
            .limit(config.max_rows)
            .agg(F.max("place"))
        )
        selected = eligible.where(F.col("place") <= cutoff.scalar())
        sample = selected.orderBy(*selected.columns).limit(config.max_rows).collect()
    return LanguageModel([(row["lang"], row["text"]) for row in sample], config)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Classify each full text and add the ``lang_pred``, ``score`` and ``accepted`` columns.

    A prediction is accepted if its score exceeds ``min_score``. Text in an unknown language gets
    the closest known language and a low score. Null texts and texts with no letters get ``und``
    with score 0 and are rejected. A model with fewer than two languages cannot detect unknown
    ones, and a model with none always predicts ``und``. Ties are broken by language name. Long
    texts are processed in slices, and rows are scored independently. Other columns pass through
    unless their names collide with the three output columns.
    """
    configure_arrow_batch_size(docs.sparkSession)
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        predictions, scores = model_broadcast.value.predict_all(texts)
        accepted = (
            scores > min_score
            if model_broadcast.value.languages
            else _has_letter(texts)
        )
        fields = [pa.array(predictions, pa.string()), scores, accepted]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "accepted"])

    return with_struct_fields(docs, predict(text_or_empty()))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return rows ``identify_languages`` accepts, unchanged, limited to ``languages`` if given."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    accepted = identify_languages(rows, model, min_score).where("accepted")
    if languages is not None:
        accepted = accepted.where(F.col("lang_pred").isin(list(languages)))
    return accepted.select("row.*")


def _has_letter(texts: Sequence[str]) -> np.ndarray:
    return np.array([any(map(str.isalpha, text)) for text in texts], bool)


def _random_crop(text: str, length: int, rng: np.random.Generator) -> str:
    start = rng.integers(max(1, len(text) - length + 1))
    return text[start : start + length]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
