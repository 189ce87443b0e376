"""Helpers for applying Python functions to a text column in size-bounded slices, and shared hashing utilities."""

import re
import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, translate
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spoolwatch.session import apply_defaults

# Intermediate arrays are many times larger than their text, so process at most this much at once (or one longer text).
SLICE_BYTES = 2**19

# Spark's default Arrow batches reach 64 MB, and each task holds several copies off-heap.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

_WHITE_SPACE = re.compile(r"\s", re.ASCII)

TextFunction = Callable[[list[str]], Sequence]


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def map_texts(
    text: Column | str, result_type: str, make_batch_fn: Callable[[], TextFunction]
) -> Column:
    """Apply a Python function to a text column using an Arrow UDF.

    ``make_batch_fn`` runs once per task and returns a function that maps a list of texts to one value per text.
    Nulls are passed as empty strings, and invalid UTF-8 bytes as U+FFFD. Also sets a small Arrow batch size on the
    active session unless one is already configured.
    """
    apply_defaults(SparkSession.active(), _ARROW_BATCH_CONF)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for texts in text_slices(batch):
                yield pa.array(batch_fn(texts), arrow_type)

    return arrow_udf(process_batches, spark_type)(null_to_empty(text).cast("binary"))


def text_slices(
    column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[list[str]]:
    """Decode a non-null binary column into lists of strings, with about ``slice_bytes`` bytes per list."""
    for start, end in slice_bounds(pc.binary_length(column).to_numpy(), slice_bytes):
        yield [
            value.decode(errors="replace") for value in column[start:end].to_pylist()
        ]


def slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total size of at most ``limit``. An oversized item gets its own range."""
    offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(offsets):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    offsets, offsets[start] - sizes[start] + limit, side="right"
                )
            ),
        )
        yield start, end
        start = end


def split_passages(text: str, target_size: int = SLICE_BYTES) -> Iterator[str]:
    """Split text into passages, each ending before the first ASCII whitespace after ``target_size`` characters."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + target_size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def word_hashes(text: str) -> np.ndarray:
    """Return a 64-bit hash of each word in order, after lowercasing ASCII letters and splitting on ASCII whitespace."""
    word_lists = (passage.encode().lower().split() for passage in split_passages(text))
    return np.concatenate(
        [
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            for words in word_lists
        ]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
