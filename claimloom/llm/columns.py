"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    size,
    spark_partition_id,
    struct,
    transform,
)

from claimloom.operators.joins import lookup, lookup_large, measure

# A word is a sequence of characters other than ASCII whitespace.
WHITE_SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{WHITE_SPACE}]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into an ordered array of words, which is empty for null text."""
    return regexp_extract_all(text_or_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in the text, returning 0 for null."""
    return size(words(text)).cast("long")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a loop."""
    return transform(array(value), lambda x: func(x))[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row. With a plain projection, Spark would inline the entire
    expression into every downstream filter on one of its fields.
    """
    temp_name = unique_column_name(df, "_record")
    struct_df = df.withColumn(temp_name, explode(array(struct_col)))
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def pack_rows(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack each row into a ``row`` struct and add ``extra_cols``, avoiding name collisions."""
    return df.select(struct("*").alias("row"), *extra_cols)


def unpack_rows(df: DataFrame, extra_cols: Iterable[str] = ()) -> DataFrame:
    """Reverse :func:`pack_rows`, keeping ``extra_cols``, which replace same-named columns."""
    extra_cols = {name.lower(): name for name in extra_cols}
    row_cols = [
        (
            extra_cols.pop(name.lower())
            if name.lower() in extra_cols
            else col("row")[name].alias(name)
        )
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_cols, *extra_cols.values())


def join_documents(
    documents_df: DataFrame,
    results_df: DataFrame,
    on: Sequence[str],
    how: str,
    keys_df: DataFrame,
    concern_most: bool = False,
) -> DataFrame:
    """Join documents to computed results that have one row per document.

    The text is not shuffled if the measured size of ``results_df`` is small. Set ``concern_most``
    to skip this size check when the results cover most documents. When a shuffle is needed,
    otherwise indistinguishable duplicate rows are salted by their source partition ID.
    ``keys_df`` is a narrow DataFrame with the same join keys as ``documents_df``.
    """
    join_fn, lookup_table = (
        (lookup_large, results_df)
        if concern_most
        else (lookup, measure(results_df, "found"))
    )
    documents_df = documents_df.withColumn("_origin", spark_partition_id())
    return join_fn(
        documents_df,
        lookup_table,
        on,
        spread_by="_origin",
        how=how,
        nulls_match=True,
        keys_from=keys_df,
    ).drop("_origin")
