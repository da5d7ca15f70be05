"""License notice detection by patience alignment of documents against templates."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchvoice.llm.license_notices import NOTICES, Notice
from branchvoice.llm.patience import align

WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
MATCHES_SCHEMA = "array<struct<license string, start int, end int, coverage double>>"
MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "coverage": pa.float64(),
        }
    )
)
# Maximum length of a notice relative to its template, allowing for insertions such as names and years.
MAX_LENGTH_RATIO = 1.4
# Extra words allowed on each side, so that short templates also tolerate insertions.
SLACK_WORDS = 4


@dataclass(frozen=True)
class Template:
    """A tokenized license notice to match against.

    A match must align at least ``needed`` of the ``words``, including all ``required`` ones, so it always contains one
    of the words indexed by ``seeds``.
    """

    license: str
    words: list[str]
    required: frozenset[str]
    needed: int
    seeds: tuple[int, ...]
    whole_words: int

    @classmethod
    def of(
        cls,
        spdx_id: str,
        wording: str,
        required: str,
        full_text: str,
        min_coverage: float,
    ) -> "Template":
        words = _words(wording)
        required_words = frozenset(_words(required))
        if not words or not required_words <= set(words) or not 0 < min_coverage <= 1:
            raise ValueError(
                f"{spdx_id} needs a wording that holds its required words, and a coverage from 0 to 1"
            )
        min_aligned = math.ceil(min_coverage * len(words) - 1e-9)
        longest_first = sorted(range(len(words)), key=lambda i: -len(words[i]))
        anchor_word = max(sorted(required_words), key=len, default=None)
        seeds = [i for i in longest_first if words[i] == anchor_word] or longest_first[
            : len(words) - min_aligned + 1
        ]
        return cls(
            spdx_id,
            words,
            required_words,
            min_aligned,
            tuple(seeds),
            len(_words(full_text or wording)),
        )

    def alignments(self, words: list[str], vocabulary: set[str]) -> Iterator[list[int]]:
        """Yield the aligned word positions of each match, searching windows around the seed words.

        Wide windows allow for insertions, while narrow ones keep words unique when notices are adjacent.
        """
        if (
            not self.required <= vocabulary
            or sum(word in vocabulary for word in self.words) < self.needed
        ):
            return
        template_counts = Counter(self.words)
        seed_words = {self.words[seed] for seed in self.seeds}
        windows = {
            (
                max(0, i - int(MAX_LENGTH_RATIO * seed) - slack),
                i + 1 + int(MAX_LENGTH_RATIO * (len(self.words) - 1 - seed)) + slack,
            )
            for i, word in enumerate(words)
            if word in seed_words
            for seed in self.seeds
            if self.words[seed] == word
            for slack in range(SLACK_WORDS + 1)
        }
        for start, end in windows:
            if (Counter(words[start:end]) & template_counts).total() >= self.needed:
                aligned = [start + i for i, _ in align(words[start:end], self.words)]
                is_covered = len(aligned) >= self.needed and self.required <= {
                    words[i] for i in aligned
                }
                if is_covered and _score_alignment(self, aligned) >= 0:
                    yield aligned


def detect_licenses(
    docs: DataFrame,
    notices: Iterable[tuple[str, ...]] = NOTICES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add or replace the ``notices`` column: the license, start, end and coverage of each match, sorted by start.

    ``notices`` are (license, wording, required words); coverage is the fraction of the wording's words that aligned.
    An optional fourth element gives the full text that the wording is taken from, and coverage is then relative to it.
    Offsets are in code points. Case and punctuation are ignored. Of overlapping matches the highest-scoring one is
    kept, with ties broken by license name. Null and empty texts have no matches. Row count and order are preserved.
    """
    templates = [Template.of(*Notice(*notice), min_coverage) for notice in notices]

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_notices(text.as_py() or "", templates) for text in texts],
            MATCHES_ARROW_TYPE,
        )

    return docs.withColumn("notices", F.arrow_udf(scan_batch, MATCHES_SCHEMA)("text"))


def find_notices(
    text: str, templates: Sequence[Template]
) -> list[tuple[str, int, int, float]]:
    words = _words(text)
    vocabulary = set(words)
    candidates = [
        (template, aligned)
        for template in templates
        for aligned in template.alignments(words, vocabulary)
    ]
    if not candidates:
        return []
    word_spans = [match.span() for match in WORD_PATTERN.finditer(text)]
    used_positions = set()
    matches = []
    for template, aligned in sorted(
        candidates, key=lambda c: (-_score_alignment(*c), c[0].license, c[1])
    ):
        positions = range(aligned[0], aligned[-1] + 1)
        if used_positions.isdisjoint(positions):
            used_positions.update(positions)
            start = word_spans[aligned[0]][0]
            end = word_spans[aligned[-1]][1]
            matches.append(
                (template.license, start, end, len(aligned) / template.whole_words)
            )
    return sorted(matches, key=lambda notice: notice[1])


def _score_alignment(template: Template, aligned: list[int]) -> int:
    missing = len(template.words) - len(aligned)
    inserted = aligned[-1] + 1 - aligned[0] - len(aligned)
    return len(aligned) - missing - inserted


def _words(text: str) -> list[str]:
    return " ".join(WORD_PATTERN.findall(text)).lower().split()
