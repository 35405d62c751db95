"""Column expressions and join helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from shelfcast.session import checkpointed

BROADCAST_ROWS = 200_000
MAX_HOT_KEYS = 2_000
ROWS_PER_SALT = 100
MAX_SALTS = 10_000


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 bytes replaced by the Unicode replacement character."""
    return make_valid_utf8(text_or_empty(name))


def text_bytes() -> Column:
    """Return `text_or_empty` as raw bytes, without UTF-8 validation."""
    return text_or_empty().cast("binary").alias("text")


def document_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def row_key() -> Column:
    """Return the join key for dedup decisions. It is never null and distinguishes different texts with the same id."""
    return struct(document_id(), xxhash64(text_or_empty()).alias("text_hash"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if the row count is small, else a merge join. Expects checkpointed, fixed-width rows."""
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows.hint("merge")


def salted_left_join(
    rows: DataFrame, table: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Left-join `table`, which has one row per key, salting hot keys to spread their rows across tasks.

    `key_counts` contains the key and its `n_rows`. Up to `MAX_HOT_KEYS` of the most frequent keys are broadcast
    and salted. A key beyond that limit accounts for at most `1 / MAX_HOT_KEYS` of the rows.
    """
    hot_keys = (
        key_counts.filter(col("n_rows") > ROWS_PER_SALT)
        .orderBy(desc("n_rows"), key)
        .limit(MAX_HOT_KEYS)
        .select(
            key,
            least(ceil(col("n_rows") / ROWS_PER_SALT), lit(MAX_SALTS)).alias("n_salts"),
        )
    )
    n_salts = coalesce("n_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), key, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )

    salted_left = add_salt(rows, pmod(xxhash64(*rows.columns), n_salts))
    salted_right = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    # Force a merge join: Spark estimates data read from files inside a task by path size, and would broadcast it.
    return salted_left.join(salted_right.hint("merge"), [key, "salt"], "left").drop(
        "salt"
    )


def deduplicate_by_key(docs: DataFrame, key: Column, name: str) -> DataFrame:
    """Add `key` as column `name` and keep the first row per key, ordered by the non-`text` columns cast to string."""
    sort_columns = [
        f"`{column.replace('`', '``')}`" for column in docs.columns if column != "text"
    ]
    window = Window.partitionBy(name).orderBy(
        struct(*sort_columns, isnull("text")).cast("string")
    )
    row_number_col = unique_column_name(docs, "row_number")
    ranked = docs.withColumn(name, key).withColumn(
        row_number_col, row_number().over(window)
    )
    return ranked.filter(col(row_number_col) == 1).drop(row_number_col)


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row of `docs` per `row_key` marked `kept` in `decisions`, which has one row per input row.

    Only dropped and duplicated keys are joined. If they are few enough to broadcast, no other text is shuffled.
    """
    key_col = unique_column_name(docs, "row_key")
    key_counts = decisions.groupBy(col("row_key").alias(key_col), "kept").count()
    affected_keys = checkpointed(key_counts.filter("NOT kept OR count > 1"))
    keyed = docs.withColumn(key_col, row_key())
    unique_docs = keyed.join(
        broadcast_if_small(affected_keys.select(key_col)), key_col, "left_anti"
    )
    duplicate_docs = keyed.join(
        broadcast_if_small(affected_keys.filter("kept").select(key_col)),
        key_col,
        "left_semi",
    )
    return unique_docs.union(
        deduplicate_by_key(duplicate_docs, col(key_col), key_col)
    ).drop(key_col)
