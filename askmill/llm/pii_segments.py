"""Generate candidate PII segments and extract segment-level features.

Entities only occur within a *region*: a run of whole words that contain digits or ``@``, spell out an email
address, or are capitalised and either consecutive or preceded by a title or greeting. All other text always
has the outside label, so regions can be decoded independently.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import regex

from askmill.llm.pii_rules import has_only_octets, is_card_number
from askmill.llm.semi_crf import Candidate

# Maximum entity length, in tokens.
MAX_ENTITY_TOKENS = 16

_NAME_PREFIX = (
    r"(?i:(?:mrs?|ms|mx|dr|prof)\.?|miss|sir|doctor|professor|dear|name is|signed by) "
)
_BRACKETED_SEPARATOR = r"[\[(](?i:at|dot)[\])]"
_SPACED_DOT = r" [\[(]?(?:dot|DOT)[\])]? "
_CAPITALISED_WORD = r"\p{Lu}(?:\.(?= \p{Lu})|[\p{L}\p{M}'’-]*+)"

# Matches every text that has a region or a rule match. Written for Arrow, which filters a whole batch at once.
ENTITY_PREFILTER_PATTERN = "|".join(
    [
        "[0-9@]",
        _BRACKETED_SEPARATOR,
        _SPACED_DOT,
        r"\p{Lu}(?:\.|[\p{L}\p{M}'’-]*) \p{Lu}",
        _NAME_PREFIX + r"\p{Lu}",
    ]
)

_CANDIDATE_SPAN_PATTERNS = [
    regex.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"),
    regex.compile(rf"(?<!\S)\S++ [\[(]?(?:at|AT)[\])]? \S++(?:{_SPACED_DOT}\S++)++"),
    # Skip isolated words to keep matching linear, even for words with many uppercase letters.
    regex.compile(rf"{_CAPITALISED_WORD}(*SKIP)(?: {_CAPITALISED_WORD})++"),
    regex.compile(rf"\p{{Lu}}(?<=\b{_NAME_PREFIX}.)[\p{{L}}\p{{M}}'’-]*+"),
]
_SEPARATOR_PATTERN = re.compile(_BRACKETED_SEPARATOR)
_WORD_NEAR_SEPARATOR = regex.compile(
    rf"(?<!\S)(?:(?<={_BRACKETED_SEPARATOR} )|(?=\S*? ?{_BRACKETED_SEPARATOR}))\S++"
)
_WORD_START = regex.compile(r"(?r)\p{L}[\p{L}\p{M}'’-]*")
_TOKEN = re.compile(r"[^\W_]+|\S")
_LETTERS = re.compile(r"[^\W\d_]+")
_SPELLED_SEPARATORS = ("at", "dot", "AT", "DOT")
_CONTEXT_CHARS = 32


def _get_token_shapes(token: str) -> tuple[str, str]:
    """Return the fine and coarse word shapes of a token."""
    if not token.isalnum() or token in _SPELLED_SEPARATORS:
        return token.lower(), token.lower()
    if token.isascii() and token.isdigit():
        return f"9{{{min(len(token), 20)}}}", "9"
    if token.isalpha():
        return "Aa" if token.istitle() else "a" if token.islower() else "A", "w"
    return f"a9{{{len(token).bit_length()}}}", "w" if len(token) < 16 else "x"


class CandidateRegion:
    """A tokenized region. Each token is an alphanumeric run or any other single non-whitespace character."""

    def __init__(self, text: str, start: int, end: int):
        self._text = text
        self.starts, self.ends = zip(
            *[match.span() for match in _TOKEN.finditer(text, start, end)]
        )
        self._tokens = [
            text[token_start:token_end]
            for token_start, token_end in zip(self.starts, self.ends)
        ]
        self._fine, self._coarse = zip(*map(_get_token_shapes, self._tokens))
        gaps = [
            "",
            *[
                text[prev_end:next_start]
                for prev_end, next_start in zip(self.ends, self.starts[1:])
            ],
        ]
        self._spaced_fine = [gap + shape for gap, shape in zip(gaps, self._fine)]
        self._spaced_coarse = [gap + shape for gap, shape in zip(gaps, self._coarse)]
        self._cues = [self._cue(token_start) for token_start in self.starts]

    def __len__(self) -> int:
        return len(self._tokens)

    def candidates(self) -> Iterator[list[Candidate]]:
        """Yield the segments ending at each token. They start with a word, ``+`` or ``(`` and end with a word."""
        is_valid_start = [token.isalnum() or token in "+(" for token in self._tokens]
        for end_idx, token in enumerate(self._tokens, 1):
            start_indices = (
                range(max(0, end_idx - MAX_ENTITY_TOKENS), end_idx)
                if token.isalnum()
                else ()
            )
            yield [
                (start_idx, self._features(start_idx, end_idx))
                for start_idx in start_indices
                if is_valid_start[start_idx]
            ]

    def _cue(self, position: int) -> list[str]:
        """Return the last two words in the context window before ``position``."""
        return [
            "",
            "",
            *_LETTERS.findall(
                self._text[max(0, position - _CONTEXT_CHARS) : position].lower()
            ),
        ][-2:]

    def _surroundings(self, start: int, end: int) -> str:
        context = self._text[max(0, start) : end]
        return "".join(
            "9" if char.isdigit() else "w" if char.isalpha() else char.strip() or " "
            for char in context
        )

    def _features(self, start_idx: int, end_idx: int) -> list[str]:
        start = self.starts[start_idx]
        end = self.ends[end_idx - 1]
        coarse_shape = "".join(self._spaced_coarse[start_idx:end_idx]).lstrip()
        token_classes = set(self._coarse[start_idx:end_idx])
        class_signature = "".join(sorted(token_classes))
        n_digits = sum(
            len(token) for token in self._tokens[start_idx:end_idx] if token.isdigit()
        )
        if coarse_shape == "9.9.9.9":
            validation = f"octets {has_only_octets(self._text[start:end])}"
        else:
            validation = (
                f"luhn {is_card_number(self._text[start:end])}"
                if n_digits > 11 and token_classes <= {"9", "-"}
                else ""
            )
        prev_cue, cue = self._cues[start_idx]
        return [
            "bias",
            f"shape={''.join(self._spaced_fine[start_idx:end_idx]).lstrip()}",
            f"outline={coarse_shape}",
            f"inventory={class_signature}",
            f"digits={min(n_digits, 20)} {'w' in token_classes}",
            f"length={(end - start).bit_length()}",
            f"check={validation}",
            f"ends={self._fine[start_idx]} {self._fine[end_idx - 1]}",
            f"before={self._surroundings(start - 2, start).rjust(2, 'w') if start else 'w '}",
            f"after={self._surroundings(end, end + 2) or ' w'}",
            f"cue={cue}",
            f"cue and inventory={cue} {class_signature}",
            f"cues={prev_cue} {cue}",
        ]


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans that may contain an entity. A mid-word match, as in ``al-Amin``, is extended to the word start."""
    for pattern in (
        [*_CANDIDATE_SPAN_PATTERNS, _WORD_NEAR_SEPARATOR]
        if _SEPARATOR_PATTERN.search(text)
        else _CANDIDATE_SPAN_PATTERNS
    ):
        for match in pattern.finditer(text):
            yield (
                _WORD_START.match(text, 0, match.start()) or match
            ).start(), match.end()


def find_candidate_regions(text: str) -> Iterator[CandidateRegion]:
    """Return candidate regions in text order, merging spans that overlap or are separated by one space."""
    merged = []
    for start, end in sorted(_find_candidate_spans(text)):
        if merged and text[merged[-1][1] : start] in ("", " "):
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return (CandidateRegion(text, start, end) for start, end in merged)
