"""Language-independent features of writing style."""

from __future__ import annotations

import math
import operator
import unicodedata
from enum import IntEnum

import numpy as np

MAX_BMP_CODE_POINT = 0xFFFF
# The count at which a character-class bigram's presence feature reaches 0.5.
PRESENCE_HALF_SATURATION = 4


class CharClass(IntEnum):
    LETTER, CAPITAL, DIGIT, SPACE, LINE_END, PUNCTUATION, EXCLAMATION, SYMBOL = range(8)


N_CLASS_BIGRAMS = len(CharClass) ** 2
N_FEATURES = 2 * N_CLASS_BIGRAMS + 6


def _classify_char(character: str) -> CharClass:
    category = unicodedata.category(character)
    if character.isspace():
        return CharClass.LINE_END if character in "\n\r" else CharClass.SPACE
    if category[0] in "LM":
        return CharClass.CAPITAL if category == "Lu" else CharClass.LETTER
    if category[0] == "N":
        return CharClass.DIGIT
    if character in "!?":
        return CharClass.EXCLAMATION
    return (
        CharClass.PUNCTUATION
        if category[0] == "P" and character not in "#%&*@\\_{}"
        else CharClass.SYMBOL
    )


class StyleFeatureExtractor:
    """Extracts character-class bigram, repetition and length features from a text.

    Each bigram has both a frequency and a presence feature, since a large amount of boilerplate can
    dilute a small amount of junk. Characters outside the Basic Multilingual Plane count as symbols.
    """

    def __init__(self) -> None:
        self.kinds = np.array(
            [_classify_char(chr(code)) for code in range(MAX_BMP_CODE_POINT + 1)],
            np.uint8,
        )

    def __call__(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(f"\n{text}\n".encode("utf-32-le"), np.uint32)
        char_classes = self.kinds.take(code_points, mode="clip")
        bigram_counts = np.bincount(
            char_classes[:-1] * len(CharClass) + char_classes[1:],
            minlength=N_CLASS_BIGRAMS,
        )
        words, lines = text.split(), text.split("\n")
        n_words = len(words) + 1
        n_adjacent_repeats = sum(map(operator.eq, words, words[1:]))
        text_stats = [
            n_adjacent_repeats / n_words,
            math.sqrt(n_adjacent_repeats / n_words),
            (len(words) - len(set(words))) / n_words,
            1 - len(set(lines)) / len(lines),
            math.log1p(len(text) / n_words) / 4,
            math.log(n_words) / 10,
        ]
        frequencies = np.sqrt(bigram_counts / bigram_counts.sum())
        presence = bigram_counts / (bigram_counts + PRESENCE_HALF_SATURATION)
        return np.concatenate([frequencies, presence, text_stats])
