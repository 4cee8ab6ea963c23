"""Size statistics for DataFrames, collected during checkpointing."""

from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from polypin import settings
from polypin.workspace import checkpoint

# Approximate sizes in Spark's row format: a numeric value, and the overhead of any larger value.
_NUMBER_BYTES = 8
_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Measured:
    """A checkpointed DataFrame with its size and any extra metrics observed during the write."""

    frame: DataFrame
    rows: int
    size_bytes: int
    figures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame fits within the broadcast threshold."""
        return self.size_bytes <= settings.broadcast_bytes(self.frame.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a broadcast or sort-merge join hint, depending on its size."""
        return self.frame.hint("broadcast" if self.is_small else "merge")

    def narrowed(self, frame: DataFrame) -> "Measured":
        """Wrap ``frame``, a subset or regrouping of this DataFrame, reusing the same size bound."""
        return replace(self, frame=frame)


def checkpoint_with_stats(frame: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint ``frame``, collecting its size and the aggregate ``metrics`` in the same pass."""
    row_bytes = " + ".join(
        _bytes_sql(f"`{field.name}`", field.dataType) for field in frame.schema
    )
    observation = Observation()
    observed = frame.observe(
        observation,
        F.expr("count(1) AS _rows"),
        F.expr(f"coalesce(sum({_OVERHEAD_BYTES}L + {row_bytes}), 0) AS _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    checkpointed = checkpoint(observed)
    stats = dict(observation.get)
    return Measured(checkpointed, stats.pop("_rows"), stats.pop("_bytes"), stats)


def _fixed_bytes(data_type: DataType) -> int | None:
    """Return the size in bytes of a fixed-width type, or None for a variable-width type."""
    if isinstance(data_type, StructType):
        widths = [_fixed_bytes(field.dataType) for field in data_type]
        return None if None in widths else _OVERHEAD_BYTES + sum(widths)
    is_variable_width = isinstance(
        data_type, StringType | BinaryType | ArrayType | MapType
    )
    return None if is_variable_width else _NUMBER_BYTES


def _bytes_sql(expr: str, data_type: DataType) -> str:
    """Return SQL that estimates the in-memory size of ``expr`` in bytes."""
    if width := _fixed_bytes(data_type):
        return f"{width}L"
    return f"{_OVERHEAD_BYTES}L + coalesce({_content_bytes_sql(expr, data_type)}, 0)"


def _content_bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            _bytes_sql(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        )
    if isinstance(data_type, MapType):
        key_bytes = _bytes_sql(f"map_keys({expr})", ArrayType(data_type.keyType))
        value_bytes = _bytes_sql(f"map_values({expr})", ArrayType(data_type.valueType))
        return f"{key_bytes} + {value_bytes}"
    if isinstance(data_type, ArrayType):
        if width := _fixed_bytes(data_type.elementType):
            return f"{width}L * array_size({expr})"
        item_bytes = _bytes_sql("item", data_type.elementType)
        return f"aggregate({expr}, 0L, (total, item) -> total + {item_bytes})"
    return f"octet_length({expr})"
