"""Detect license notices with a trained paragraph classifier.

Logistic regressions on word n-grams estimate the probability that a paragraph is a notice and the
probability that it refers to each license family. Both are calibrated on held-out sentence
templates and licenses. A family is reported only if a template match confirms it, and a notice
with no confirmed family is labeled ``unknown``. Scanning does not require a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain, repeat
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm import license_texts as texts
from wordloom.llm.batches import (
    iter_bounded_ranges,
    flatten_strings,
    lengths_to_offsets,
)
from wordloom.llm.columns import let, text_or_empty, with_struct_fields
from wordloom.llm.license_templates import UNKNOWN, LicenseTemplates, tokenize_words
from wordloom.llm.logistic import fit_logistic, sigmoid
from wordloom.llm.shipping import broadcast_model, configure_arrow_batch_size

CLASSES = (*sorted({*texts.NAMES, *texts.NOTICES}), UNKNOWN)
MIN_PROBABILITY, MIN_MATCH = 0.5, 0.6

# A paragraph can span lines. It ends at a blank line or a line that ends a sentence.
_PARAGRAPH_BREAK = re.compile(r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))")
# Boundary tokens placed around a paragraph's words, so n-grams can distinguish headings.
_EDGE, _HEADING_EDGE = b"|", b"#"
_MAX_HEADING_WORDS = 12
_LICENSE_CUE_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|permission|public domain|redistribut|cc[ -]by"
_MAX_NGRAM_LENGTH = 3
_SLICE_BYTES = 1 << 20
_EXAMPLES_PER_CLASS = 250
_EPOCHS = 6
_LEARNING_RATE = 0.2
_NOTICE_SCHEMA = "struct<start: int, length: int, family: string, probability: double, match: double>"
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "length": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "match": pa.float64(),
    }
)


class _TrainingPhrases(NamedTuple):
    """Source phrases for generating synthetic training examples."""

    grants: Sequence[str]
    mentions: Sequence[str]
    non_grants: Sequence[str]
    other_names: Sequence[str]
    prose: Sequence[str]

    def part(self, held_out: bool) -> _TrainingPhrases:
        """Return the held-out split (every third phrase of each field) or the training split."""
        return _TrainingPhrases(
            *(
                [x for i, x in enumerate(field) if (i % 3 == 2) == held_out]
                for field in self
            )
        )


class LicenseModel:
    """Classifier trained on known license phrases mixed with license-free ``background`` text."""

    def __init__(self, background: Sequence[str] = (), seed: int = 0):
        self._templates = LicenseTemplates()
        names = [*chain(*texts.NAMES.values()), *texts.OTHER_NAMES]
        names += list(map(_strip_version, names))
        templates = (
            *texts.GRANT_TEMPLATES,
            *texts.TITLE_TEMPLATES,
            *texts.MENTION_TEMPLATES,
            *texts.NON_GRANT_TEMPLATES,
        )
        corpus = [template.format(name) for template in templates for name in names]
        corpus += [*map(_strip_article, names), *chain(*texts.NOTICES.values())]
        corpus += [*texts.OTHER_NOTICES, *texts.HARD_NEGATIVES]
        vocabulary = sorted(set(chain(*map(edged_words, corpus))))
        self._word_ids = {word: word_id for word_id, word in enumerate(vocabulary, 1)}
        self._ngrams = np.unique(self._ngrams_in(corpus)[1])

        # Fit on the training split, calibrate on unseen phrases, then refit on all phrases.
        rng = Random(seed)
        phrase_groups = (
            texts.GRANT_TEMPLATES,
            texts.MENTION_TEMPLATES,
            texts.NON_GRANT_TEMPLATES,
            texts.OTHER_NAMES,
        )
        phrases = _TrainingPhrases(*phrase_groups, list(background))
        self._descend(*_build_training_examples(phrases.part(held_out=False), rng), rng)
        slopes, intercepts = self._calibration(
            *_build_training_examples(phrases.part(held_out=True), rng)
        )
        self._descend(*_build_training_examples(phrases, rng), rng)
        self._weights, self._bias = (
            slopes * self._weights,
            slopes * self._bias + intercepts,
        )

    def probabilities(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return each paragraph's probability of being a notice for each of ``CLASSES``.

        Classes are not mutually exclusive. ``unknown`` holds the probability of any license notice.
        """
        probs = sigmoid(self._logits(paragraphs))
        probs[:, :-1] *= probs[:, -1:]
        return probs

    def notices(
        self,
        documents: Sequence[str],
        min_probability: float = MIN_PROBABILITY,
        min_match: float = MIN_MATCH,
    ) -> list[list[tuple[int, int, str, float, float]]]:
        """Return the notices in each document. See ``scan_licenses`` for the fields."""
        paragraphs = [
            (row, *part)
            for row, text in enumerate(documents)
            for part in _split_paragraphs(text)
        ]
        all_probs = self.probabilities([paragraph for _, _, paragraph in paragraphs])
        notices_by_doc: list[list[tuple]] = [[] for _ in documents]
        for index in np.flatnonzero(all_probs[:, -1] >= min_probability):
            (row, start, paragraph), probs = (
                paragraphs[index],
                all_probs[index].tolist(),
            )
            matches = self._templates.matches(paragraph)
            confirmed = [
                (family, prob, matches.get(family, 0))
                for family, prob in zip(CLASSES[:-1], probs)
                if prob >= min_probability and matches.get(family, 0) >= min_match
            ]
            if not confirmed and max(matches.values()) >= min(min_match, MIN_MATCH):
                confirmed = [(UNKNOWN, probs[-1], max(matches.values()))]
            notices_by_doc[row] += [
                (start, len(paragraph), *prediction) for prediction in confirmed
            ]
        return notices_by_doc

    def _ngrams_in(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph index and n-gram ID for every n-gram of in-vocabulary words."""
        words = [[*edged_words(paragraph), b""] for paragraph in paragraphs]
        offsets = lengths_to_offsets(list(map(len, words)))
        word_ids = np.fromiter(
            map(self._word_ids.get, chain(*words), repeat(0)), np.int64, offsets[-1]
        )
        positions = np.flatnonzero(word_ids)
        rows = [np.searchsorted(offsets, positions, side="right") - 1]
        ngram_ids = [word_ids[positions]]
        for _ in range(1, _MAX_NGRAM_LENGTH):
            can_extend = word_ids[positions + 1] > 0
            positions = positions[can_extend] + 1
            rows.append(rows[-1][can_extend])
            ngram_ids.append(
                ngram_ids[-1][can_extend] * (len(self._word_ids) + 1)
                + word_ids[positions]
            )
        return np.concatenate(rows), np.concatenate(ngram_ids)

    def _features(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return row and column indices of nonzeros in the binary paragraph-by-n-gram matrix."""
        rows, ngram_ids = self._ngrams_in(paragraphs)
        columns = np.searchsorted(self._ngrams, ngram_ids).clip(
            max=len(self._ngrams) - 1
        )
        flat_indices = (rows * len(self._ngrams) + columns)[
            self._ngrams[columns] == ngram_ids
        ]
        flat_indices.sort()
        return np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(self._ngrams)
        )

    def _logits(self, paragraphs: Sequence[str]) -> np.ndarray:
        rows, columns = self._features(paragraphs)
        sums = [
            np.bincount(rows, weights[columns], len(paragraphs))
            for weights in self._weights.T
        ]
        return np.column_stack(sums) + self._bias

    def _descend(self, paragraphs: list[str], labels: np.ndarray, rng: Random) -> None:
        self._weights = np.zeros((len(self._ngrams), len(CLASSES)), np.float32)
        self._bias = np.full(len(CLASSES), -4.0, np.float32)
        rows, columns = self._features(paragraphs)
        features = np.split(
            columns, np.searchsorted(rows, np.arange(1, len(paragraphs)))
        )
        for epoch in range(_EPOCHS):
            learning_rate = _LEARNING_RATE * (1 - epoch / _EPOCHS)
            for row in rng.sample(range(len(paragraphs)), len(paragraphs)):
                logits = self._weights[features[row]].sum(axis=0) + self._bias
                step = learning_rate * (sigmoid(logits) - labels[row])
                self._weights[features[row]] -= step
                self._bias -= step

    def _calibration(self, paragraphs: list[str], labels: np.ndarray) -> np.ndarray:
        """Fit Platt scaling per class and return a row of slopes and a row of intercepts."""
        inputs = (
            np.column_stack([x, np.ones(len(x))]) for x in self._logits(paragraphs).T
        )
        return np.column_stack(
            [fit_logistic(x, y > 0) for x, y in zip(inputs, labels.T)]
        )


def train_license_model(
    docs: DataFrame, max_rows: int = 2000, seed: int = 0
) -> LicenseModel:
    """Train a license model using a sample of ``docs`` as background text.

    Up to ``max_rows`` distinct texts are sampled by hash. Their paragraphs are used in full,
    excluding any that contain a license keyword. ``docs`` may be empty.
    """
    fraction = min(1.0, max_rows / max(1, docs.count()))
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 53)) / (1 << 53)
    candidates = docs.select(sample_key.alias("chance"), "text").where(
        F.col("chance") < fraction
    )
    sample = (
        candidates.dropna()
        .distinct()
        .orderBy("chance", "text")
        .limit(max_rows)
        .collect()
    )
    paragraphs = (
        paragraph for row in sample for _, paragraph in _split_paragraphs(row["text"])
    )
    return LicenseModel(
        [p for p in paragraphs if not re.search(_LICENSE_CUE_PATTERN, p)], seed
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_match: float = MIN_MATCH,
) -> DataFrame:
    """Scan every paragraph and add ``notices`` and ``licenses`` (their sorted, distinct families).

    Each notice holds its paragraph's ``start`` and ``length`` in code points, a ``family``, that
    family's ``probability``, and its template ``match`` score. A paragraph yields one notice per
    predicted and confirmed family, ordered by name, so no tie-breaking is needed. A paragraph that
    looks like a notice but has no confirmed family yields one ``unknown`` notice. Plain mentions
    of a license and negated grants are ignored.

    Null or empty text has no notices, and a long text is held in memory by a single task. Rows are
    processed independently, so duplicate rows get identical results. Other columns pass through,
    including nulls, unless they are named ``notices`` or ``licenses``.
    """
    configure_arrow_batch_size(docs.sparkSession)
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf(f"array<{_NOTICE_SCHEMA}>")
    def find_notices(batch: pa.Array) -> pa.Array:
        bounds = iter_bounded_ranges(flatten_strings(batch)[1], _SLICE_BYTES)
        chunks = (batch[start:stop].to_pylist() for start, stop in bounds)
        results = (
            model_broadcast.value.notices(chunk, min_probability, min_match)
            for chunk in chunks
        )
        return pa.array(list(chain(*results)), pa.list_(_NOTICE_ARROW_TYPE))

    summary = let(
        find_notices(text_or_empty()),
        lambda notices: F.struct(
            F.sort_array(F.array_distinct(notices["family"])).alias("licenses"),
            notices.alias("notices"),
        ),
    )
    return with_struct_fields(docs, summary)


def edged_words(paragraph: str) -> list[bytes]:
    """Tokenize a paragraph and wrap it in boundary tokens for n-gram extraction."""
    words = tokenize_words(paragraph)
    is_heading = (
        len(words) <= _MAX_HEADING_WORDS and paragraph.rstrip()[-1:] not in ".!?"
    )
    boundary_token = _HEADING_EDGE if is_heading else _EDGE
    return [boundary_token, *words, boundary_token]


def _split_paragraphs(text: str) -> Iterator[tuple[int, str]]:
    start = 0
    for separator in _PARAGRAPH_BREAK.finditer(text):
        yield start, text[start : separator.start()]
        start = separator.end()
    yield start, text[start:]


def _strip_article(name: str) -> str:
    return re.sub(r"^(?:the|an?) ", "", name)


def _strip_version(name: str) -> str:
    return re.sub(r"(?<=Licen[cs]e)\b.*", "", name)


def _build_training_examples(
    phrases: _TrainingPhrases, rng: Random
) -> tuple[list[str], np.ndarray]:
    """Generate paragraphs of notices, mentions and filler text, with multi-hot family labels.

    The last label column indicates whether the paragraph contains a notice.
    """

    def sample_filler() -> str:
        if phrases.prose and rng.random() < 0.5:
            return rng.choice(phrases.prose)
        # Mask random words so the model learns that no single word implies a notice.
        words = rng.choice(texts.HARD_NEGATIVES).split()
        mask_rate = rng.choice([0, 0.3, 0.6])
        return " ".join("…" if rng.random() < mask_rate else word for word in words)

    def fill_template(templates: Sequence[str], family: str) -> str:
        name = rng.choice(texts.NAMES.get(family, phrases.other_names))
        name = rng.choice([name, _strip_version(name)])
        return rng.choice(templates).format(rng.choice([name, _strip_article(name)]))

    def sample_sentence(templates: Sequence[str], family: str) -> str:
        """Fill a template, half the time replacing all but the words just before the name."""
        base, opening, ending = (
            rng.choice(pool).split("{}")
            for pool in (templates, context_templates, context_templates)
        )
        augmented = (
            " ".join([*opening[0].split()[:-5], *base[0].split()[-5:], "{}"])
            + ending[1]
        )
        return fill_template(["{}".join(base), augmented], family)

    def sample_notice(family: str) -> str:
        standard_notices = (
            texts.OTHER_NOTICES if family == UNKNOWN else texts.NOTICES.get(family)
        )
        if family in named_families and (not standard_notices or rng.random() < 0.7):
            return sample_sentence(phrases.grants, family)
        return rng.choice(standard_notices)

    context_templates = [*phrases.grants, *phrases.mentions]
    named_families = [*texts.NAMES, UNKNOWN]
    title_families = [
        *rng.choices(named_families, k=_EXAMPLES_PER_CLASS),
        *[UNKNOWN] * _EXAMPLES_PER_CLASS,
    ]
    paragraphs = [
        fill_template(texts.TITLE_TEMPLATES, family) for family in title_families
    ]
    labels = [
        [name in (family, UNKNOWN) for name in CLASSES] for family in title_families
    ]
    positive_label_sets = [[family] for family in CLASSES] * _EXAMPLES_PER_CLASS
    positive_label_sets += [
        rng.sample(CLASSES[:-1], 2) for _ in range(2 * _EXAMPLES_PER_CLASS)
    ]
    for granted in positive_label_sets + [[]] * len(positive_label_sets):
        mentioned = rng.choices(named_families, k=rng.choice([0, 0, 1, 2]))
        templates = phrases.mentions if rng.random() < 0.9 else phrases.non_grants
        sentences = [
            *map(sample_notice, granted),
            *(sample_sentence(templates, family) for family in mentioned),
        ]
        n_fillers = rng.choice([0, 0, 1, 3] if sentences else [1, 1, 2, 8])
        sentences += [sample_filler() for _ in range(n_fillers)]
        paragraphs.append(" ".join(rng.sample(sentences, len(sentences))))
        labels.append(
            [family in granted + mentioned for family in CLASSES[:-1]] + [bool(granted)]
        )
    return paragraphs, np.array(labels, np.float32)
