"""Fuzzy matching of short license notices, tolerant of typos and OCR errors.

Texts and notices are normalized to words joined by single spaces: A to Z are lowercased, and every non-alphanumeric
ASCII character is a word separator. A notice that allows k edits is split into k + 1 seeds, at least one of which
must match exactly. An Aho-Corasick automaton finds all seeds in a single pass, and the fuzzy matcher runs only on a
small window around each seed.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import regex
from pyspark.sql import Column

from spoolwatch.llm.texts import map_texts, split_passages

_SCAN_TYPE = """n_words BIGINT,
    matches ARRAY<STRUCT<word BIGINT, start BIGINT, end BIGINT, label STRING, phrase STRING, edits INT>>"""

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class Notice:
    """A license phrase, its label, and the maximum edit distance (character insertions, deletions, substitutions)."""

    phrase: str
    label: str
    max_edits: int = 0


# Standard names and opening phrases of common licenses. Roughly one edit per ten characters is allowed, except that
# licenses differing by a single letter require an exact match.
NOTICES = (
    Notice("gnu affero general public license", "agpl", 3),
    Notice("apache license", "apache", 1),
    Notice("apache software license", "apache", 2),
    Notice("bsd license", "bsd", 1),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("cc by", "cc-by"),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("cc by nc", "cc-by-nc"),
    Notice("attribution noncommercial", "cc-by-nc", 2),
    Notice("cc by nd", "cc-by-nd"),
    Notice("attribution noderivatives", "cc-by-nd", 2),
    Notice("cc by sa", "cc-by-sa"),
    Notice("attribution sharealike", "cc-by-sa", 2),
    Notice("cc0 1 0 universal", "cc0", 1),
    Notice("eclipse public license", "epl", 2),
    Notice("gnu free documentation license", "gfdl", 3),
    Notice("gnu general public license", "gpl", 2),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("mit license", "mit", 1),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("mozilla public license", "mpl", 2),
    Notice("all rights reserved", "proprietary", 2),
    Notice("released into the public domain", "public-domain", 3),
)


def license_scan(text: Column | str, notices: Sequence[Notice] = NOTICES) -> Column:
    """Scan the full text for license notices and return ``n_words`` and ``matches``, ordered by position.

    Matches align to word boundaries. Each has the zero-based index of its first ``word``, its ``start`` and exclusive
    ``end`` as code point offsets in the original text, the notice's ``label`` and ``phrase``, and the minimum number
    of ``edits``. Every exact occurrence is reported, even if notices overlap. Null or empty text has no words and no
    matches.
    """
    for notice in notices:
        if not 0 <= notice.max_edits < len(_normalize_words(notice.phrase).strip()):
            raise ValueError(f"{notice} must have more characters than edits")
    unique_notices = list(dict.fromkeys(notices))
    return map_texts(text, _SCAN_TYPE, lambda: NoticeScanner(unique_notices).scan_all)


class NoticeScanner:
    """Matches a list of notices using an Aho-Corasick seed search followed by fuzzy regex verification."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._notices = notices
        self._phrases = [
            _normalize_words(notice.phrase).strip(" ") for notice in notices
        ]
        self._matchers = [
            [
                regex.compile(f" ((?:{regex.escape(phrase)}){{e<={edits}}}) ")
                for edits in range(notice.max_edits + 1)
            ]
            for notice, phrase in zip(notices, self._phrases)
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_idx, (notice, phrase) in enumerate(zip(notices, self._phrases)):
            # The spaces around a match are never edited, so they make the outer seeds more selective at no cost.
            padded, n_seeds = f" {phrase} ", notice.max_edits + 1
            bounds = [
                0,
                *(1 + len(phrase) * i // n_seeds for i in range(1, n_seeds)),
                len(padded),
            ]
            for start, end in zip(bounds, bounds[1:]):
                seed = padded[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, end - 2)]
                )
        self._seeds.make_automaton()

    def scan_all(self, texts: list[str]) -> list[tuple[int, list[tuple]]]:
        """Return the word count and matches for each text."""
        return [self._scan(text) for text in texts]

    def _scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized = _normalize_words(text)
        matches = []
        word_idx = -1
        position = 0
        for (start, notice_idx), (edits, end) in sorted(
            self._verified(normalized).items()
        ):
            word_idx = word_idx + normalized.count(" ", position, start)
            position = start
            matches.append(
                (
                    word_idx,
                    word_idx + normalized.count(" ", start, end),
                    self._notices[notice_idx],
                    edits,
                )
            )
        boundary_indices = {
            idx for first, last, _, _ in matches for idx in (first, last)
        }
        indexed_words = zip(
            range(max(boundary_indices, default=-1) + 1), _WORD.finditer(text)
        )
        spans = {
            idx: match.span() for idx, match in indexed_words if idx in boundary_indices
        }
        return normalized.count(" ") - 1, [
            (first, spans[first][0], spans[last][1], notice.label, notice.phrase, edits)
            for first, last, notice, edits in matches
        ]

    def _verified(self, normalized: str) -> dict[tuple[int, int], tuple[int, int]]:
        """Verify candidates and map each (start, notice index) to the (edits, end) of its best match."""
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        for notice_idx, start in set(self._candidates(normalized)):
            phrase = self._phrases[notice_idx]
            margin = self._notices[notice_idx].max_edits + 1
            if start > 0 and normalized.startswith(f" {phrase} ", start - 1):
                best_matches[start, notice_idx] = 0, start + len(phrase)
                continue
            for edits, matcher in enumerate(self._matchers[notice_idx]):
                if match := matcher.search(
                    normalized, max(start - margin, 0), start + len(phrase) + margin
                ):
                    key = (match.start(1), notice_idx)
                    value = (edits, match.end(1))
                    best_matches[key] = min(best_matches.get(key, value), value)
                    break
        return best_matches

    def _candidates(self, normalized: str) -> Iterator[tuple[int, int]]:
        """Yield the notice index and expected start offset, assuming no edits, for each seed hit."""
        for seed_end, seed_entries in (
            self._seeds.iter(normalized) if self._notices else ()
        ):
            for notice_idx, end_in_phrase in seed_entries:
                yield notice_idx, seed_end - end_in_phrase


def _normalize_words(text: str) -> str:
    """Return the normalized words joined by single spaces, with a leading and a trailing space."""
    passage_words = (
        passage.encode().translate(_NORMALIZATION_TABLE).split()
        for passage in split_passages(text)
    )
    return b" ".join(
        [b"", *(b" ".join(words) for words in passage_words if words), b""]
    ).decode()
