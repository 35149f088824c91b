"""Locate the vocabulary files of public pretrained tokenizers. They are loaded, never trained."""

import os
from pathlib import Path

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the process that builds the job opens the file. The data that tasks need is serialized
    with their code.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory, name))
