"""Unicode property lookup tables indexed by code point.

Properties are read from the tokenizers library to match the Unicode version it uses for tokenization.
Python's own tables vary by interpreter version and would shift token boundaries.
"""

import sys

import numpy as np
from tokenizers import Regex, normalizers

CODE_POINTS = sys.maxunicode + 1
_SURROGATES = slice(0xD800, 0xE000)


def has_property(name: str) -> np.ndarray:
    """Return a boolean mask of the code points with a given property, such as ``L``, ``N`` or ``White_Space``."""
    all_chars = (
        np.delete(np.arange(CODE_POINTS, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    matching_chars = normalizers.Replace(Regex(rf"[^\p{{{name}}}]+"), "").normalize_str(
        all_chars
    )
    mask = np.zeros(CODE_POINTS, bool)
    mask[np.frombuffer(matching_chars.encode("utf-32-le"), "<u4")] = True
    return mask
