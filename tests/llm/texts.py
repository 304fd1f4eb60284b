"""Small synthetic text corpora for tests."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  padded\n\nwith   gaps \n",
    "no break spaces\x1care\x85no gaps",
    "ÉCOLE İstanbul ΟΔΟΣ straße 漢字 🙂 é ́",
    "nul\0 inside",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of random words, with a space or newline between sentences."""
    rng = random.Random(seed)
    sentences = []
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(5, 14))
        n_words -= sentence_length
        word_lengths = [rng.randint(2, 8) for _ in range(sentence_length)]
        tokens = (
            "".join(rng.choices("aeinorstlé", k=length)) for length in word_lengths
        )
        sentences += [" ".join(tokens).capitalize() + ".", rng.choice("  \n")]
    return "".join(sentences[:-1])


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text. The seed selects a menu, all caps, symbols or a repeated word."""
    tokens = words(prose(seed, n_words))
    variants = [
        " | ".join(tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(f"{word}#$%" for word in tokens),
        " ".join(tokens[:1] * n_words),
    ]
    return variants[seed % len(variants)]


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
