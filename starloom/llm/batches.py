"""Running numpy and Arrow code over a table in slices of bounded size."""

import ctypes
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]
BatchTask = Callable[[Batches], Iterable[Sequence]]


def map_batches(
    rows: DataFrame, task: BatchTask, schema: str | StructType
) -> DataFrame:
    """Like mapInArrow, for a task that yields plain lists of columns."""
    layout = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_layout = to_arrow_schema(layout)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batches):
            yield pa.record_batch(
                list(map(_as_array, columns, arrow_layout.types)), schema=arrow_layout
            )
        _release_memory()

    run.__name__ = task.__name__
    return rows.mapInArrow(run, layout)


def _release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and Arrow and glibc would keep it all."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def _as_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def map_texts(
    rows: DataFrame, compute: Callable[[pa.Array], Sequence], added: str
) -> DataFrame:
    """Replace the column text by the added columns, which `compute` makes from a slice of texts."""
    kept = rows.drop("text").schema

    def task(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            yield [*batch.drop_columns("text").columns, *compute(batch["text"])]

    task.__name__ = compute.__name__
    return map_batches(rows, task, StructType([*kept, *StructType.fromDDL(added)]))


def slice_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a column holds about `size` bytes. No row is ever cut."""
    for batch in batches:
        if batch.num_rows:
            before = offsets(pc.binary_length(batch[column]).to_numpy() + 1)[:-1]
            for start, stop in pairwise(
                [*find_run_starts(before // size), batch.num_rows]
            ):
                yield batch.slice(start, stop - start)


def offsets(lengths: Sequence[int]) -> np.ndarray:
    """Where each of a row of items starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For owners of so many items each: every item's owner, and its place among that owner's items."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - offsets(counts)[owner]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings or binaries end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    _, ends, data = values.buffers()
    bounds = np.frombuffer(ends, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of an array, cut at the given item offsets."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space in all texts, and each text's offsets among them."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return (
        words if filled.all() else words.filter(filled)
    ).dictionary_encode(), offsets(filled)[lists.offsets]


class _PickleByValue:
    """Makes plain pickle, which broadcasts use, ship an object together with its class."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Send a model of bounded size to each Python worker once. What it caches there lasts from task to task."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
