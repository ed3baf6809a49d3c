"""Normalize text to a confusable skeleton so that obfuscated spellings of a word match."""

import re
import unicodedata

# Maps each letter to its confusable digits, symbols and lowercase Cyrillic, Greek and Latin letters.
# "1" and "I" resemble both "i" and "l", so those two letters are merged in the skeleton.
CONFUSABLES = {
    "a": "4@аαɑ",
    "b": "8вьβ",
    "c": "с¢",
    "d": "ԁđ",
    "e": "3еєε€",
    "g": "9ɡ",
    "h": "нһ",
    "i": "l1іӏιıł",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "пη",
    "o": "0оοσø",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Greek capitals that resemble a different letter than their lowercase forms do.
UPPERCASE_CONFUSABLES = {"Ζ": "z", "Η": "h", "Μ": "m", "Ν": "n", "Υ": "y"}

_CONFUSABLE_TO_LETTER = {
    char: letter for letter, chars in CONFUSABLES.items() for char in chars
}
_STROKE_IN_WORD = re.compile(r"[!|](?<=\w.)(?=\w)")
_NUMBER = re.compile(r"[0-9](?<![\w@].)[0-9]*+(?![\w@$])")
# Replaces standalone numbers. It maps to no letter, so a number never normalizes to a word.
_NUMBER_PLACEHOLDER = "2"


class _SkeletonTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, codepoint: int) -> str:
        parts = []
        for char in unicodedata.normalize("NFKD", chr(codepoint)):
            for folded in UPPERCASE_CONFUSABLES.get(char) or char.casefold():
                if folded in _CONFUSABLE_TO_LETTER or folded.isalnum():
                    parts.append(_CONFUSABLE_TO_LETTER.get(folded, folded))
                elif unicodedata.category(folded) not in ("Mn", "Mc", "Me", "Cf"):
                    parts.append(" ")
        self[codepoint] = "".join(parts)
        return self[codepoint]


_SKELETON_TABLE = _SkeletonTable()


def normalize_words(text: str) -> list[str]:
    """Split into words, folding case and confusables and removing accents and invisible characters."""
    text = _NUMBER.sub(_NUMBER_PLACEHOLDER, _STROKE_IN_WORD.sub("i", text))
    return text.translate(_SKELETON_TABLE).split()
