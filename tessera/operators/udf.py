"""Caller-supplied Python logic, applied in Arrow batches.

Built-in column functions are preferred everywhere in the library; these
entry points exist for logic a caller brings along: a column function, a function over batches, an
aggregate and a function from one row to many.  All exchange Arrow batches with Spark.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def scalar_udf(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap ``fn(series, ...) -> series`` as a vectorised column function."""
    return F.pandas_udf(fn, return_type)


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of each partition; the output has the declared ``schema``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


@dataclass(frozen=True)
class Aggregate:
    """A caller's own aggregate.

    ``initialize()`` makes an empty state, ``update(state, *values)`` takes in a row, ``merge(state, other)`` combines
    states, and ``evaluate(state)`` gives the result's columns as a dict.  States must be picklable, and the order in which
    rows and states come in must not matter.
    """

    initialize: Callable[[], Any]
    update: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    evaluate: Callable[[Any], dict]


# Keys whose states a task holds at once, and the tasks over which one key's states are spread.
HELD_KEYS = 10_000
SPREAD = 16


def aggregate_by(df: DataFrame, keys: list[str], values: list[str], aggregate: Aggregate, schema: str) -> DataFrame:
    """Apply a caller's aggregate to the ``values`` of every key; ``schema`` declares its result columns.

    Rows are aggregated where they are read, and only states are shuffled.  The states of one key are first merged in up
    to ``SPREAD`` tasks and then in one, so a key with very many rows gathers neither its rows nor all of its states.
    """
    key_type = StructType([df.schema[k] for k in keys])
    result = StructType([*key_type.fields, *_parse_datatype_string(schema).fields])
    key_columns = to_arrow_schema(key_type)
    partial = key_columns.append(pa.field("_state_", pa.binary())).append(pa.field("_spread_", pa.int32()))

    def rows_of(batch: pa.RecordBatch, names: list[str]) -> Iterable[tuple]:
        columns = [batch.column(name).to_pylist() for name in names]
        return zip(*columns, strict=True) if columns else iter([()] * batch.num_rows)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}

        def flush() -> pa.RecordBatch:
            columns = list(zip(*states, strict=True)) or [()] * len(keys)
            # States of one key from different tasks are spread by their content.
            packed = [pickle.dumps(state) for state in states.values()]
            batch = pa.RecordBatch.from_arrays(
                [*[pa.array(c, t.type) for c, t in zip(columns, key_columns, strict=True)], pa.array(packed, pa.binary()),
                 pa.array([sum(p[-64:]) % SPREAD for p in packed], pa.int32())], schema=partial)
            states.clear()
            return batch

        for batch in batches:
            for key, row in zip(rows_of(batch, keys), rows_of(batch, values), strict=True):
                if key not in states:
                    if len(states) >= HELD_KEYS:
                        yield flush()
                    states[key] = aggregate.initialize()
                states[key] = aggregate.update(states[key], *row)
        yield flush()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[tuple, Any]]]:
        """Batches of keys and whole states; equal keys follow each other in the input."""
        key, state = None, None
        for batch in batches:
            done = []
            for next_key, packed in zip(rows_of(batch, keys), batch.column("_state_").to_pylist(), strict=True):
                if next_key == key:
                    state = aggregate.merge(state, pickle.loads(packed))
                else:
                    done += [(key, state)] if key is not None else []
                    key, state = next_key, pickle.loads(packed)
            yield done
        if key is not None:
            yield [(key, state)]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for done in merged(batches):
            yield pa.RecordBatch.from_pylist([{**dict(zip(keys, key, strict=True)), "_state_": pickle.dumps(state), "_spread_": 0}
                                              for key, state in done], partial)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for done in merged(batches):
            yield pa.RecordBatch.from_pylist([{**dict(zip(keys, key, strict=True)), **aggregate.evaluate(state)}
                                              for key, state in done], to_arrow_schema(result))

    parts = StructType([*key_type.fields, *_parse_datatype_string("_state_ binary, _spread_ int").fields])
    by = [F.col(f"`{k}`") for k in keys]
    states = df.select(*by, *[F.col(f"`{v}`") for v in values if v not in keys]).mapInArrow(update, parts)
    spread = states.repartition(*by, "_spread_").sortWithinPartitions(*by, "_spread_").mapInArrow(merge, parts)
    return spread.repartition(*by).sortWithinPartitions(*by).mapInArrow(evaluate, result)


def expand_rows(df: DataFrame, fn: Callable[..., Iterable[tuple]], inputs: list[str], schema: str) -> DataFrame:
    """Every row of ``df`` beside each row that ``fn(*inputs)`` gives for it; rows without any disappear.

    ``schema`` declares the added columns.
    """

    class Expand:
        def eval(self, *values):
            yield from fn(*values)

    table = F.udtf(Expand, returnType=schema)
    return df.lateralJoin(table(*[F.col(f"`{c}`").outer() for c in inputs]))
