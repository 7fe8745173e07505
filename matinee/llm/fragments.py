"""Split batches of texts into fragments that a byte-level tokenizer can encode independently.

Running the pre-tokenization regex over every byte costs more than the encoding itself. However,
some of its boundaries can be determined from two adjacent bytes, regardless of context:

    after an ASCII letter that is followed by an ASCII non-letter
    before the last whitespace preceding a visible character, and also after it unless it is a space

These boundaries are found with vectorized operations. Most resulting fragments are a single word,
and the regex splits them the same way in isolation as in context, so each distinct fragment is
processed only once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.operators.batches import lists, sizes_to_offsets

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


class Fragments:
    """Dictionary-encoded fragments of a batch of texts, with null treated as empty.

    Text t is the concatenation of `distinct[i]` for each i in `order[first[t]:first[t + 1]]`.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.string()).fill_null("")
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        buffer = pc.binary_join(lists(texts, [len(texts)]), "")[0].as_buffer()
        boundaries = _find_safe_boundaries(
            np.frombuffer(buffer, np.uint8), text_offsets
        )
        fragments = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), buffer
        ).dictionary_encode()
        self.distinct: list[str] = fragments.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self.order = fragments.indices.to_numpy()
        self.first = np.searchsorted(boundaries, text_offsets)


def _find_safe_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets guaranteed to be pre-token boundaries, including `text_offsets`."""
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (
        (data >= ord("A")) & (data <= ord("Z"))
    )
    is_space = data == ord(" ")
    is_control_whitespace = (data >= ord("\t")) & (data <= ord("\r"))
    is_visible = np.all(
        [data > ord(" "), *(data != lead for lead in _UNICODE_SPACE_LEAD_BYTES)], axis=0
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_last_whitespace = (
        (is_space | is_control_whitespace)[:-1] & is_visible[1:] & ~is_boundary[1:-1]
    )
    is_boundary[:-2] |= is_last_whitespace
    is_boundary[1:-1] |= is_last_whitespace & is_control_whitespace[:-1]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(is_boundary).astype(np.int32)
