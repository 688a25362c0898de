"""Surface statistics of a full text, used as features by the quality ranker."""

import math
import string
from collections import Counter
from operator import eq

import numpy as np

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\r\n",
    "stops": b".,;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()[]{}",
    "markup": b"#*$%&<>=@\\^_`~",
    "bars": b"|",
    "non_ascii": bytes(range(0x80, 0x100)),
}

_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()]
)

FEATURES = (
    *_BYTE_CLASSES,
    "repeated_words",
    "repeated_word_pairs",
    "stuttered_words",
    "commonest_word",
    "repeated_lines",
    "log_words",
    "log_word_length",
    "log_line_words",
)


def extract_text_features(data: bytes) -> np.ndarray:
    """Compute ``FEATURES`` for a UTF-8 text: ratios from 0 to 1, then log sizes; all 0 if empty."""
    words = data.split()
    lines = [line for line in data.splitlines() if line.strip()]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    word_counts = Counter(words)
    histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    next_words = words[1:]
    repeat_counts = (
        len(words) - len(word_counts),
        len(next_words) - len(set(zip(words, next_words, strict=False))),
        sum(map(eq, words, next_words)),
        max(word_counts.values(), default=1) - 1,
    )
    return np.array(
        [
            *(_BYTE_CLASS_MASKS @ histogram / max(len(data), 1)),
            *(count / n_words for count in repeat_counts),
            (len(lines) - len(set(lines))) / n_lines,
            math.log1p(len(words)),
            math.log1p(len(data) / n_words),
            math.log1p(len(words) / n_lines),
        ]
    )
