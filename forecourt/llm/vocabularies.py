"""Path resolution for pretrained tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``filename`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Operators read the file on the driver and ship its contents, so executors need no local copy.
    """
    if not (tokenizer_dir := tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise LookupError(
            f"Name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(tokenizer_dir, filename)
