"""Convert texts to lowercased code points, from which the classifiers extract subwords."""

import unicodedata

import numpy as np
import pyarrow as pa

from noctispec.llm.arrays import sizes_to_offsets


class CodePointBatch:
    """The code points of a batch of texts, with a newline before and after each. Null text is treated as empty.

    ``folded`` is ``points`` lowercased, with zero for anything other than a letter or combining mark.
    Text ``j`` starts at ``text_starts[j]``.
    """

    def __init__(self, texts: pa.Array):
        strings = [text or "" for text in texts.to_pylist()]
        self.points = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        self.text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in strings])
        lookup_table = np.zeros(self.points.max() + 1, np.uint32)
        lookup_table[self.points] = 1
        for code_point in np.flatnonzero(lookup_table):
            character = chr(code_point)
            lookup_table[code_point] = (
                ord(character.lower()[0])
                if unicodedata.category(character)[0] in "LM"
                else 0
            )
        self.folded = lookup_table[self.points]
