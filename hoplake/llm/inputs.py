"""Corpus input tables and vocabulary used by the built-in queries and the pipeline."""

import os
from pathlib import Path

from hoplake.llm.bpe import Vocabulary
from hoplake.sources.inputs import InputTable

DOCUMENTS = InputTable("documents", None)
LABELS = InputTable("labels", None)
PAGES = InputTable("pages", None)
EMBEDDINGS = InputTable("embeddings", None)
CONVERSATIONS = InputTable("conversations", None)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50k multilingual vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.read(Path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))
