"""Column expressions shared by the operators."""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Word delimiters for use inside a regex character class: space, and tab through carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"


def string_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into an array of whitespace-delimited words."""
    return F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def constant_vector(values: np.ndarray) -> Column:
    """Build a literal array of doubles, sent to the JVM in bulk (`lit` sends one value at a time)."""
    gateway = SparkSession.active().sparkContext._gateway
    java_array = gateway.new_array(gateway.jvm.double, len(values))
    byte_buffer = gateway.jvm.java.nio.ByteBuffer.wrap(values.astype(">f8").tobytes())
    byte_buffer.asDoubleBuffer().get(java_array)
    return F.lit(java_array)


def total(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
