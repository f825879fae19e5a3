"""Parse a snapshot's ``owner`` column, an object serialised as JSON or as a Python literal."""

import ast
import json
import sys
import warnings

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName, as_column
from askmill.functions.strict_json import parse_variant

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _load_object(text: str | None) -> dict:
    for parser in (json.loads, ast.literal_eval):
        try:
            value = parser(text)
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            continue
        return value if isinstance(value, dict) else {}
    return {}


def _integer(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _text(value: object) -> str | None:
    """Return a string as valid Unicode, or None for other types.

    Escape sequences can produce surrogates, which must be combined or replaced before the string can be stored.
    """
    return (
        value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        if isinstance(value, str)
        else None
    )


def _parse_owners(cells: pa.Array) -> pa.Array:
    with warnings.catch_warnings(action="ignore", category=SyntaxWarning):
        owners = [_load_object(text) for text in cells.to_pylist()]
    fields = {
        "user_id": pa.array(
            [_integer(owner.get("user_id")) for owner in owners], pa.int64()
        ),
        "reputation": pa.array(
            [_integer(owner.get("reputation")) for owner in owners], pa.int64()
        ),
        "display_name": pa.array(
            [_text(owner.get("display_name")) for owner in owners], pa.string()
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def with_owner(df: DataFrame, raw_owner: ColumnOrName) -> DataFrame:
    """Add an ``owner`` struct column with ``user_id``, ``reputation`` and ``display_name``.

    A field is null if it is missing, has the wrong type or cannot be parsed.

    JSON is parsed in the JVM. Only the remaining values fall back to a Python UDF, because Spark's JSON
    parser does not support ``True``, ``None`` or Python escapes, and cannot represent unpaired surrogates.
    """
    raw_owner = as_column(raw_owner)
    parsed = F.col("owner")

    def extract_field(name: str, data_type: str) -> Column:
        value = F.try_variant_get(parsed, f"$.{name}", "variant")
        return F.when(
            F.schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
        ).alias(name)

    json_owner = F.struct(
        extract_field("user_id", "bigint"),
        extract_field("reputation", "bigint"),
        extract_field("display_name", "string"),
    )
    fallback_udf = F.arrow_udf(
        _parse_owners, "user_id bigint, reputation bigint, display_name string"
    )
    owner = F.when(parsed.isNotNull(), json_owner).otherwise(
        fallback_udf(F.when(parsed.isNull(), raw_owner))
    )
    # Exploding a single-element array blocks predicate pushdown, which would evaluate the parsers twice.
    df = df.withColumn(
        "owner",
        F.explode(
            F.array(F.when(~raw_owner.rlike(r"\\u[dD]"), parse_variant(raw_owner)))
        ),
    )
    return df.withColumn("owner", F.explode(F.array(owner)))
