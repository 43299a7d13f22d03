"""DataFrame size estimates used by the operators. None of these functions triggers a Spark job."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Reader option that holds the uncompressed size of a table written by sitetally.
UNCOMPRESSED_BYTES_KEY = "sitetally.plain.bytes"

# Per-task limit. Low enough for the hash table to fit in memory even if the estimate is a compressed file size.
_HASHED_SHARE_BYTES = 2 << 20

_ROW_EXPANDING_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Join (?!LeftSemi|LeftAnti)|Generate |Expand )", re.MULTILINE
)


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Whether everything that `rows` is computed from fits `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_input_bytes(rows) <= _get_broadcast_threshold(rows)


def fits_in_task_memory(rows: DataFrame) -> bool:
    """Return whether each partition of `rows` fits in task memory after an evenly distributed shuffle."""
    return estimate_input_bytes(rows) <= get_shuffle_partitions(
        rows
    ) * _HASHED_SHARE_BYTES and not has_row_expanding_operator(rows)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of the leaf nodes in the query plan of `rows`.

    Uses the measured size for intermediate results and the file size for other tables.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_leaf_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def would_auto_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark would automatically broadcast `rows`. Spark bases this on compressed sizes."""
    return int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _get_broadcast_threshold(rows)


def has_row_expanding_operator(rows: DataFrame) -> bool:
    """Return whether the plan has an operator, such as a join, that can repeat input values any number of times."""
    return bool(
        _ROW_EXPANDING_OPERATOR_PATTERN.search(
            rows._jdf.queryExecution().analyzed().treeString()
        )
    )


def estimate_uncompressed_bytes(schema: StructType) -> Column:
    """Return an aggregate expression that estimates the in-memory size of rows with this schema."""
    return F.expr(
        f"zeroifnull(sum(8L{''.join(f' + {_value_bytes_sql(_quote_identifier(f.name), f.dataType)}' for f in schema)}))"
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return rows.sparkSession._jconf.numShufflePartitions()


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def _estimate_leaf_bytes(leaf) -> int:
    if (
        leaf.nodeName() == "LogicalRelation"
        and (relation := leaf.relation()).toString() == "parquet"
    ):
        if (
            measured_bytes := relation.options().get(UNCOMPRESSED_BYTES_KEY)
        ).isDefined():
            return int(measured_bytes.get())
    return int(str(leaf.stats().sizeInBytes()))


def _value_bytes_sql(expr: str, kind: DataType) -> str:
    match kind:
        case StringType() | BinaryType():
            return f"8 + zeroifnull(octet_length({expr}))"
        case StructType():
            return " + ".join(
                [
                    "16",
                    *(
                        _value_bytes_sql(
                            f"{expr}.{_quote_identifier(f.name)}", f.dataType
                        )
                        for f in kind
                    ),
                ]
            )
        case MapType():
            keys_type = ArrayType(kind.keyType)
            values_type = ArrayType(kind.valueType)
            return f"{_value_bytes_sql(f'map_keys({expr})', keys_type)} + {_value_bytes_sql(f'map_values({expr})', values_type)}"
        case ArrayType() if (
            element_bytes_sql := _value_bytes_sql("item", kind.elementType)
        ) != "8":
            return f"16 + zeroifnull(aggregate({expr}, 0L, (so_far, item) -> so_far + {element_bytes_sql}))"
        case ArrayType():
            return f"16 + 8L * zeroifnull(array_size({expr}))"
    return "8"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
