"""Locate vocabulary files and broadcast them to the executors."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from typing import Generic, TypeVar

from pyspark import Broadcast
from pyspark.sql import SparkSession

from kudoscope.sources import files

Loaded = TypeVar("Loaded")

# Python workers are reused across tasks, so each caches its most recently used tokenizer.
_vocabulary_cache: dict[tuple, object] = {}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a file in `folder`, which defaults to the local TOKENIZER_DIR."""
    if folder:
        return f"{folder}/{name}"
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


@dataclass(frozen=True)
class SharedVocabulary(Generic[Loaded]):
    """A broadcast vocabulary file. Its size is independent of the corpus."""

    content: Broadcast
    digest: str
    load: Callable[..., Loaded]
    options: tuple

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        load: Callable[..., Loaded],
        *options: object,
    ) -> "SharedVocabulary[Loaded]":
        """Read the file on the driver and broadcast it, so executors need no access to `path`."""
        content = files.read_bytes(spark, path)
        digest = sha256(content).hexdigest()
        return cls(spark.sparkContext.broadcast(content), digest, load, options)

    def get(self) -> Loaded:
        """Return `load(content, *options)`, cached per worker. Call this from within a task."""
        cache_key = (self.digest, self.load, self.options)
        if cache_key not in _vocabulary_cache:
            _vocabulary_cache.clear()
            _vocabulary_cache[cache_key] = self.load(self.content.value, *self.options)
        return _vocabulary_cache[cache_key]
