"""The vocabulary files that token jobs use unless another path is given."""

from __future__ import annotations

import os

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def read_vocabulary(path: str | None = None, name: str = WORD_BPE) -> str:
    """The text of a tokenizer file, by default the file ``name`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
