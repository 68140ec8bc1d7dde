"""Match a lexicon of words and phrases against potentially obfuscated text."""

import re
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate

import ahocorasick

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВЬΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙıİ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_SYMBOL_IN_WORD = re.compile(r"[@$!](?<![@$!]{3})(?=[@$]?\w)")
_NUMBER = re.compile(r" \d+(?= )")
# "1" can stand for either "i" or "l", so both letters normalize to "i".
_TO_LETTERS = bytes.maketrans(
    ("".join(LEET_SUBSTITUTIONS) + "l").encode(),
    ("".join(LEET_SUBSTITUTIONS.values()) + "i").encode(),
)


class _NormalizationTable(dict):
    """Translation table that computes and caches each character's normalized form on first lookup."""

    latin = {
        homoglyph: letter
        for letter, homoglyphs in HOMOGLYPHS.items()
        for homoglyph in homoglyphs
    }

    def __missing__(self, codepoint: int) -> str:
        if unicodedata.category(chr(codepoint)) == "Cf":
            normalized = ""
        else:
            chars = (
                self.latin.get(char, char)
                for char in self.latin.get(chr(codepoint), chr(codepoint)).casefold()
            )
            normalized = "".join(
                char if unicodedata.category(char)[0] in "LMN" else " "
                for char in chars
            )
        self[codepoint] = normalized
        return normalized


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into words, normalizing case, full-width letters, homoglyphs, invisible characters and leetspeak.
    Standalone numbers become ``#`` so that they are not decoded as leetspeak."""
    normalized = _SYMBOL_IN_WORD.sub(
        lambda match: LEET_SUBSTITUTIONS[match[0]], unicodedata.normalize("NFKC", text)
    )
    masked = _NUMBER.sub(" #", f" {normalized.translate(_NORMALIZATION_TABLE)} ")
    return masked.encode().translate(_TO_LETTERS).decode().split()


def build_patterns(*entries: str) -> list[str]:
    """Build normalized patterns. Entries match whole words; a trailing ``*`` also allows a suffix on the last word.

    A pattern ending in a space matches a whole word or phrase. Any other is a prefix that matches only longer words.
    """
    prefixes = [" " + " ".join(normalize_words(entry)) for entry in entries]
    return [f"{prefix} " for prefix in prefixes] + [
        prefix for prefix, entry in zip(prefixes, entries) if entry.endswith("*")
    ]


class Matcher:
    """Match patterns with a single Aho-Corasick automaton, ignoring matches that fall inside an exception phrase."""

    def __init__(self, patterns: Sequence[str], exceptions: Iterable[str]):
        self.automaton = ahocorasick.Automaton()
        for pattern_id, pattern in [
            *enumerate(patterns),
            *((None, phrase) for phrase in exceptions),
        ]:
            self.automaton.add_word(pattern, (pattern_id, len(pattern)))
        self.automaton.make_automaton()

    def count(self, words: list[str]) -> Counter:
        """Count matches in the normalized words, keyed by pattern index."""
        text = f" {' '.join(words)} "
        candidates = self.automaton.iter(text) if len(self.automaton) else []
        matches = [
            (end, match)
            for end, match in candidates
            if text[end] == " " or text[end + 1] != " "
        ]
        exception_spans = sorted(
            (end - length, end)
            for end, (pattern_id, length) in matches
            if pattern_id is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end in exception_spans), max)]
        return Counter(
            pattern_id
            for end, (pattern_id, length) in matches
            if max_ends[bisect_right(starts, end - length)] < end
        )
