"""Detect licence names and notices using a positional inverted index of their rarest words.

The first pass over the corpus computes the inverse document frequency (IDF) of every template word. The second looks up
each document's rare words in the index to find candidate start positions. A template matches at a candidate if enough
of its IDF weight is found at the expected relative positions and its key phrases match word for word.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from rollcall.llm.license_templates import TEMPLATES, LicenseTemplate
from rollcall.llm.tasks import (
    Batches,
    apply_text_udf,
    rebatch_by_bytes,
    sum_arrays,
    text_bytes,
)

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_NORMALIZATION_TABLE = re.sub(rb"[^a-z0-9\x80-\xff]", b" ", bytes(range(256)).lower())
_SCAN_SCHEMA = (
    "struct<n_words: bigint, "
    "matches: array<struct<template: int, label: string, first_word: bigint, last_word: bigint, score: double>>>"
)


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into words made of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class LicenseIndex:
    """Inverted index from the rarest words of each template to (template ID, word offset) postings.

    Enough words are indexed that the rest cannot reach ``min_score`` alone, so every match contains an indexed word.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        idf: Mapping[bytes, float],
        min_score: float,
        slack: int,
    ):
        self.templates = templates
        self.idf = idf
        self.min_score = min_score
        self.slack = slack
        self.words = [tokenize_words(template.text.encode()) for template in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for template_id, (template, words) in enumerate(zip(templates, self.words)):
            weight_budget = (
                (1 - min_score) * sum(map(idf.get, words))
                if template.key_phrases
                else 0
            )
            for offset, word in sorted(
                enumerate(words), key=lambda entry: -idf[entry[1]]
            ):
                if weight_budget >= 0:
                    self.postings.setdefault(word, []).append((template_id, offset))
                    weight_budget -= idf[word]
        self.rare_words = frozenset(self.postings)

    def scan(self, text: bytes) -> dict:
        """Return the text's word count and its licence matches, sorted by start position."""
        words = tokenize_words(text)
        matches = (
            self._matches(words, rare_words)
            if (rare_words := self.rare_words.intersection(words))
            else []
        )
        return {
            "n_words": len(words),
            "matches": sorted(matches, key=lambda match: (match[2], match[0])),
        }

    def _matches(
        self, words: list[bytes], rare_words: frozenset[bytes]
    ) -> Iterator[tuple]:
        positions = defaultdict(list)
        candidate_starts = defaultdict(set)
        for position, word in enumerate(words):
            if word in self.idf:
                positions[word].append(position)
        for word in rare_words:
            for template_id, offset in self.postings[word]:
                candidate_starts[template_id].update(
                    position - offset for position in positions[word]
                )
        for template_id, starts in candidate_starts.items():
            matches = filter(
                None,
                (
                    self._verify(template_id, start, words, positions)
                    for start in sorted(starts)
                ),
            )
            yield from (
                _deduplicate_overlapping_matches(matches)
                if self.templates[template_id].key_phrases
                else matches
            )

    def _verify(
        self,
        template_id: int,
        start: int,
        words: list[bytes],
        positions: Mapping[bytes, list[int]],
    ) -> tuple | None:
        template = self.templates[template_id]
        template_words = self.words[template_id]
        slack = self.slack if template.key_phrases else 0
        hits = [
            (_find_nearest_position(positions[word], start + offset, slack), word)
            for offset, word in enumerate(template_words)
        ]
        hits = [(position, word) for position, word in hits if position is not None]
        score = sum(self.idf[word] for _, word in hits) / sum(
            map(self.idf.get, template_words)
        )
        if score < self.min_score:
            return None
        context = _join_and_pad_words(
            words[max(start - slack, 0) : start + len(template_words) + slack]
        )
        if all(
            _join_and_pad_words(tokenize_words(phrase.encode())) in context
            for phrase in template.key_phrases or [template.text]
        ):
            return template_id, template.label, min(hits)[0], max(hits)[0], score
        return None


def build_index(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
    slack: int = 8,
) -> LicenseIndex:
    """Build the template index, computing IDF weights over all rows of ``docs``.

    A notice needs at least ``min_score`` of its weight within ``slack`` words of the expected positions to match.
    """
    vocabulary = sorted(
        {
            word
            for template in templates
            for word in tokenize_words(template.text.encode())
        }
    )
    *doc_freqs, n_docs = sum_arrays(
        docs.select(text_bytes()),
        partial(_count_document_frequencies, vocabulary),
        (len(vocabulary) + 1,),
    )
    idf = np.log((n_docs + 1) / (np.array(doc_freqs) + 0.5))
    return LicenseIndex(
        templates, dict(zip(vocabulary, idf.tolist())), min_score, slack
    )


def scan_licenses(docs: DataFrame, index: LicenseIndex) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all licence ``matches`` for each row.

    Each match contains the ``template`` index, its ``label``, the zero-based ``first_word`` and ``last_word``
    positions, and a ``score`` (the fraction of the template's weight that matched). Overlapping matches of the same
    notice are deduplicated by highest score, keeping the first on ties.

    Each row is scanned independently and in full, including duplicates and rows with a null ID. Null or empty text has
    no words or matches. Other columns are ignored, and empty input returns no rows.
    """
    scans = docs.select(
        "doc_id",
        apply_text_udf(docs.sparkSession, index.scan, _SCAN_SCHEMA).alias("scan"),
    )
    return scans.select("doc_id", "scan.*")


def _count_document_frequencies(
    vocabulary: list[bytes], batches: Batches
) -> np.ndarray:
    """Return the document frequency of each vocabulary word, followed by the total document count."""
    doc_freqs = dict.fromkeys(vocabulary, 0)
    vocabulary_set = frozenset(vocabulary)
    n_docs = 0
    for batch in rebatch_by_bytes(batches):
        n_docs += len(batch)
        for text in batch["text"].to_pylist():
            for word in vocabulary_set.intersection(tokenize_words(text)):
                doc_freqs[word] += 1
    return np.array([*doc_freqs.values(), n_docs])


def _find_nearest_position(
    positions: list[int], expected: int, slack: int
) -> int | None:
    insert_idx = bisect_left(positions, expected)
    candidates = [
        pos
        for pos in positions[max(insert_idx - 1, 0) : insert_idx + 1]
        if abs(pos - expected) <= slack
    ]
    return min(candidates, key=lambda pos: abs(pos - expected), default=None)


def _deduplicate_overlapping_matches(matches: Iterator[tuple]) -> list[tuple]:
    """Keep the highest-scoring match among consecutive matches that overlap by at least half.

    Duplicates occur because an edited notice can match from several candidate start positions.
    """
    deduplicated = []
    for match in matches:
        *_, first_word, last_word, score = match
        if not deduplicated or (first_word + last_word) / 2 > deduplicated[-1][3]:
            deduplicated.append(match)
        elif score > deduplicated[-1][4]:
            deduplicated[-1] = match
    return deduplicated


def _join_and_pad_words(words: Sequence[bytes]) -> bytes:
    return b" %b " % b" ".join(words)
