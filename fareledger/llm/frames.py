"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.functions.columns import alias_columns, as_column, named
from fareledger.workspace import stage

# Approximate number of rows from each side of the join in one tile of a bucket.
TILE_ROWS = 1024

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` with `stage` and clean up its shuffle files once it is written.

    A multi-step job then only needs enough local disk for its largest step.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_RELEASE_SHUFFLES)
    if previous_value == "true":
        return stage(df, label)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return stage(df, label)
    finally:
        conf.set(_RELEASE_SHUFFLES, previous_value)


def text_or_empty(text: Column | str) -> Column:
    """Sanitize text for Python: replace invalid UTF-8 and convert null to an empty string."""
    return F.coalesce(F.make_valid_utf8(as_column(text)), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a bigint and `text` sanitized by `text_or_empty`."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty("text")).toDF(
        "doc_id", "text"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def pack_rows(rows: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name clashes with `working_columns`."""
    return rows.select(
        F.struct(*map(named, rows.columns)).alias("row"),
        *alias_columns(working_columns),
    )


def unpack_rows(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Unpack the `row` struct; `result_columns` replace same-named columns or are appended."""
    original_columns = {
        name.lower() if name.lower() in result_columns else name: F.col("row")[name]
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(*alias_columns(original_columns | result_columns))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to `size` materialized rows, taking those whose unique `key` hashes lowest.

    Rows are prefiltered by a hash threshold, so only about `2 * size` ever reach a single task.
    """
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    return (
        rows.filter(normalized_hash * rows.count() <= 2 * size)
        .orderBy(normalized_hash, key)
        .limit(size)
    )


def tiled_join(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Join `probe` structs to `target` structs on `keys` and `condition`.

    Both sides must include the bucket sizes `n_probes` and `n_targets`. Large buckets are split
    into a grid of tiles, so a task holds at most one tile of a bucket, and only matching pairs are
    emitted. A "left_semi" join stops at a probe's first match in each tile and returns only probes.
    """

    def assign_tiles(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_tiles, n_other_tiles = (
            F.ceil(F.col(f"n_{side}s") / TILE_ROWS) for side in (this_side, other_side)
        )
        return rows.select(
            "*",
            F.pmod(F.xxhash64(this_side), n_tiles).alias(f"{this_side}_tile"),
            F.explode(F.sequence(F.lit(0), n_other_tiles - 1)).alias(
                f"{other_side}_tile"
            ),
        )

    join_keys = [*keys, "probe_tile", "target_tile"]
    target_keys = [F.col(name).alias(f"their_{name}") for name in join_keys]
    targets = assign_tiles(targets, "target", "probe").select("target", *target_keys)
    same_tile = [F.col(name) == F.col(f"their_{name}") for name in join_keys]
    joined = assign_tiles(probes, "probe", "target").join(
        targets, [*same_tile, condition], how
    )
    return joined.select(*probes.columns, *({"target"} & set(joined.columns)))
