"""Detect licence notices in text, including reworded notices and those with names filled in.

Each text is scanned with a single suffix automaton built from all templates. Long matches that are
consecutive in both the text and a template are chained, and a chain that covers enough of the
template is reported as a finding.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column

from eventlake.llm.batches import apply_batch_udf, encode_utf8
from eventlake.llm.columns import ColumnOrName
from eventlake.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from eventlake.llm.suffix_automaton import Match, SuffixAutomaton

_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

# Templates with fewer words than this, such as a versioned licence name, must match exactly.
_NOTICE_WORDS = 12

_FINDING = (
    "template: int, label: string, first_word: long, last_word: long, coverage: double"
)


def scan_licenses(
    text: ColumnOrName,
    templates: Sequence[tuple[str, str]] = LICENSE_NAMES + LICENSE_NOTICES,
    *,
    min_match: int = 4,
    max_gap: int = 20,
    min_coverage: float = 0.6,
) -> Column:
    """Return a struct of the full text's ``n_words`` and ordered ``findings``, including repeats.

    ``templates`` are (label, text) pairs and are sent to every task. Words are runs of letters and
    digits; A to Z are lower-cased and all non-ASCII characters are treated as letters. Matches of
    at least ``min_match`` words are chained across at most ``max_gap`` inserted or deleted words.

    Each finding has its ``template`` index and ``label``, zero-based ``first_word`` and
    ``last_word`` positions, and its ``coverage`` of the template. Coverage is at least
    ``min_coverage``, and always 1 for a short template. If related notices match the same passage,
    only the best match is reported. A null or empty text has no words and no findings.
    """
    sequences = [_tokenize(template.encode()) for _, template in templates]
    labels = [label for label, _ in templates]
    template_lengths = [len(words) for words in sequences]
    automaton = SuffixAutomaton(sequences, min_match)

    def scan_text(content: bytes) -> tuple[int, list[_Finding]]:
        words = _tokenize(content)
        matches_by_template = defaultdict(list)
        for match in automaton.maximal_matches(words):
            if (
                template_lengths[match.sequence] >= _NOTICE_WORDS
                or match.length == template_lengths[match.sequence]
            ):
                matches_by_template[match.sequence].append(match)
        findings = [
            _Finding(
                index,
                labels[index],
                chain.start,
                chain.end - 1,
                chain.covered / template_lengths[index],
            )
            for index, matches in matches_by_template.items()
            for chain in _find_match_chains(matches, max_gap)
            if chain.covered >= min_coverage * template_lengths[index]
        ]
        findings.sort(key=lambda finding: (finding.first_word, finding.template))
        return len(words), _resolve_overlapping_findings(findings, template_lengths)

    return apply_batch_udf(
        scan_text,
        f"n_words long, findings array<struct<{_FINDING}>>",
        encode_utf8(text),
    )


class _Finding(NamedTuple):
    template: int
    label: str
    first_word: int
    last_word: int
    coverage: float


def _resolve_overlapping_findings(
    findings: Sequence[_Finding], template_lengths: Sequence[int]
) -> list[_Finding]:
    """Drop the lower-scoring of any two notices that mostly overlap.

    The score is the number of matched template words minus the number of unmatched ones.
    """

    def score_finding(finding: _Finding) -> float:
        return (2 * finding.coverage - 1) * template_lengths[finding.template]

    suppressed, overlapping = set(), []
    for notice in (
        finding
        for finding in findings
        if template_lengths[finding.template] >= _NOTICE_WORDS
    ):
        overlapping = [
            finding for finding in overlapping if finding.last_word >= notice.first_word
        ]
        for other in overlapping:
            overlap_length = min(other.last_word, notice.last_word) - notice.first_word
            if 2 * overlap_length > min(
                finding.last_word - finding.first_word for finding in (other, notice)
            ):
                suppressed.add(min(notice, other, key=score_finding))
        overlapping.append(notice)
    return [finding for finding in findings if finding not in suppressed]


@dataclass(frozen=True)
class _Chain:
    """Chained matches from ``start`` to ``end`` in a text, up to ``template_end`` in a template."""

    start: int
    end: int
    template_end: int
    covered: int

    def followed_by(self, match: Match, max_gap: int) -> "_Chain | None":
        gaps = match.start - self.end, match.offset - self.template_end
        newly_covered = match.length + min(0, *gaps)
        if newly_covered <= 0 or max(gaps) > max_gap:
            return None
        ends = match.start + match.length, match.offset + match.length
        return _Chain(self.start, *ends, self.covered + newly_covered)


def _find_match_chains(matches: Iterable[Match], max_gap: int) -> Iterator[_Chain]:
    """Chain one template's matches and return the highest-coverage chain per start position."""
    best_by_start: dict[int, _Chain] = {}
    active_chains: list[_Chain] = []
    for match in sorted(matches):
        active_chains = [
            chain for chain in active_chains if match.start - chain.end <= max_gap
        ]
        empty_chain = _Chain(match.start, match.start, match.offset, 0)
        candidates = filter(
            None,
            (
                chain.followed_by(match, max_gap)
                for chain in (empty_chain, *active_chains)
            ),
        )
        active_chains.append(
            chain := max(candidates, key=lambda candidate: candidate.covered)
        )
        if chain.covered > best_by_start.get(chain.start, empty_chain).covered:
            best_by_start[chain.start] = chain
    return iter(best_by_start.values())


def _tokenize(content: bytes) -> list[bytes]:
    return content.translate(_WORD_BYTES).split()
