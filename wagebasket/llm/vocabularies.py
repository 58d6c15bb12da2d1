"""Resolve file paths for pretrained tokenizers."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(name: str, folder: str | Path | None = None) -> Path:
    """Return the path to a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver needs the file, because operators serialise the vocabulary with their tasks.

    Raises:
        ValueError: If neither ``folder`` nor ``TOKENIZER_DIR`` is set.
    """
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(folder) / name
