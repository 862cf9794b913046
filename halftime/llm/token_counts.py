"""Tokens per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document:
merges at section borders differ. So each text is encoded once, every token's
byte span follows from the lengths of the tokens before it, and an interval
join gives each token to a section. A token that crosses a border belongs to
the section that holds its first byte, or its last byte with ``rule="last"``.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halftime.llm.tables import read_table

#: How the vocabulary's ranks were trained to split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding and the byte length of every token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths


def section_starts(text: bytes, separator: bytes) -> np.ndarray:
    """Byte at which each section begins; a separator ends its section."""
    starts, at = [0], text.find(separator)
    while at >= 0 and at + len(separator) < len(text):
        starts.append(at + len(separator))
        at = text.find(separator, starts[-1])
    return np.array(starts, np.int64)


def attribute_tokens(lengths: np.ndarray, starts: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens per section, given token lengths and section starts in bytes."""
    ends = np.cumsum(lengths)
    marker = ends - lengths if rule == "first" else ends - 1
    return np.bincount(np.searchsorted(starts, marker, side="right") - 1, minlength=len(starts))


def _count(path: str, separator: bytes, rule: str):
    def count(batches):
        encoding, lengths = byte_encoder(path)
        for batch in batches:
            parts = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                raw = text.encode()
                starts = section_starts(raw, separator)
                tokens = attribute_tokens(lengths[encoding.encode_to_numpy(text, disallowed_special=())], starts, rule)
                size = np.diff(np.append(starts, len(raw)))
                parts.append((np.full(len(starts), doc), np.arange(len(starts)), starts, size, tokens))
            columns = [np.concatenate(c) for c in zip(*parts)]
            yield pd.DataFrame(dict(zip(("doc_id", "section", "start_byte", "n_bytes", "n_tokens"), columns)))

    return count


def count_section_tokens(documents: DataFrame, ranks_path: str, separator: str = "\n", rule: str = "first") -> DataFrame:
    """(doc_id, section, start_byte, n_bytes, n_tokens) for every section.

    Sections end after each separator; their token counts add up to the whole
    document's. A null or empty text is one empty section without tokens.
    Repeated rows give repeated results; other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(_count(ranks_path, separator.encode(), rule), "doc_id long, section int, start_byte long, n_bytes long, n_tokens long")


def section_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_section_tokens(read_table(spark, data_dir, "documents"), path)
