"""Apply Python functions to a text column in size-bounded blocks."""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 1 << 20

_WHITE_SPACE = re.compile(rb"\s")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_utf8_bytes(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_blocks(
    text: Column, func: Callable[[list[bytes]], Sequence], result_type: str
) -> Column:
    """Apply ``func`` to blocks of UTF-8 texts. It must return one ``result_type`` value per text."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch):
                yield pa.array(func(block.to_pylist()), arrow_type)

    return F.arrow_udf(process_batches, spark_type)(to_utf8_bytes(text))


def map_texts(text: Column, func: Callable[[str], object], result_type: str) -> Column:
    """Apply ``func`` to each text, passing null as an empty string and invalid UTF-8 as U+FFFD."""

    def process_block(texts: list[bytes]) -> list:
        return [func(data.decode(errors="replace")) for data in texts]

    return map_blocks(text, process_block, result_type)


def blocks(texts: pa.Array, n_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Split a batch into blocks of whole texts, each exceeding ``n_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    block_ids = (np.cumsum(sizes) - sizes) // n_bytes
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def split_passages(text: bytes, n_bytes: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Split a text at ASCII whitespace into consecutive passages of about ``n_bytes``."""
    start = 0
    while boundary := _WHITE_SPACE.search(text, start + n_bytes):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]
