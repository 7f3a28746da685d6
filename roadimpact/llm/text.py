"""Small helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from roadimpact.session import prepare

#: Spaces between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table of the data folder."""
    prepare_for_texts(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def prepare_for_texts(spark: SparkSession) -> None:
    """Session settings that the text operators rely on."""
    prepare(spark)
    # Batches for Python hold texts, some of them very long, so they take few rows.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    # Python workers import this package from where the driver has it, if it isn't installed.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))


def words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs without ASCII blanks, with A-Z lower-cased.

    ``bytes.lower`` and ``bytes.split`` touch ASCII alone, which makes the
    result independent of Unicode tables.
    """
    return text.lower().split() if text else []


class Memo(dict):
    """Remembers what ``compute`` gave for up to ``limit`` keys of at most ``longest`` characters or bytes.

    Words repeat heavily, so a worker computes each of them about once.  A longer
    key is rarely a word, but may be a whole text without blanks.  ``trim`` is
    called between documents and empties a full memory.
    """

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 100):
        super().__init__()
        self.compute = compute
        self.limit = limit
        self.longest = longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
