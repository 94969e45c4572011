"""Data-quality jobs over the raw landed sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.parse import parse_integer
from retailstar.functions.text import NULL_TOKENS, apply_null_tokens, is_padded, normalize_email, strip_text
from retailstar.operators.cleaning import ID_COLUMNS, RAW_COLUMNS
from retailstar.operators.frequent_keys import join_totals


def profile_columns(tables: Mapping[str, DataFrame], columns: Mapping[str, list[str]] | None = None) -> DataFrame:
    """Per (table, column): rows, NULLs, null tokens, padded cells, distinct values.

    The cells are first counted per distinct value, and everything else follows
    from these counts. A task may hold millions of values, so each is stored with
    its column's number and its count only. A value repeated in a third of all
    cells costs one row per task.
    """
    parts, names = [], []
    for table, df in tables.items():
        cols = (columns or {}).get(table) or [
            c for c in df.columns if c not in ("rec_no", "src_file", "arrived_at")]
        numbered = {str(len(names) + i): c for i, c in enumerate(cols)}
        names += [(int(n), table, c) for n, c in numbered.items()]
        parts.append(df.select(*[F.col(c).cast("string").alias(n) for n, c in numbered.items()])
                     .unpivot([], list(numbered), "number", "value")
                     .select(F.col("number").cast("int"), "value"))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    v, n = F.col("value"), F.col("cells")
    found = cells.groupBy("number", "value").agg(F.count(F.lit(1)).alias("cells")).groupBy("number").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(v.isNull(), n)).alias("nulls"),
        F.sum(F.when(v.isin(*NULL_TOKENS), n)).alias("null_tokens"),
        F.sum(F.when(is_padded(v), n)).alias("padded"),
        F.count(v).alias("distinct_values"),
    )
    # An empty table has no cells, but its columns are listed too.
    listed = cells.sparkSession.createDataFrame(names, "number int, table_name string, column_name string")
    return listed.join(found, "number", "left").drop("number").na.fill(0)


def duplicate_records(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Records whose id already appeared at a smaller ``rec_no`` in the same source.

    The id is stripped, after null tokens except for orders. Each row names
    the first record with that id and whether all source columns equal it.
    Records are compared by a 128-bit digest of their columns, so only ids,
    record numbers and digests are shuffled, and an id that holds a large
    share of the records is matched where these are.
    """
    parts = []
    for source, df in sources.items():
        idc = ID_COLUMNS[source]
        ident = strip_text(F.col(idc) if source == "orders" else apply_null_tokens(idc))
        # The hash skips missing values, so they are marked.
        cells = [x for c in RAW_COLUMNS[source] for x in (F.col(c).isNull(), F.col(c))]
        rec = df.select("rec_no", ident.alias("_id"), F.xxhash64(*cells).alias("_a"),
                        F.xxhash64(F.lit(1), *cells).alias("_b")).where(F.col("_id").isNotNull())
        firsts = rec.groupBy("_id").agg(
            F.count(F.lit(1)).alias("_n"), F.min("rec_no").alias("_first"), F.min_by("_a", "rec_no").alias("_first_a"),
            F.min_by("_b", "rec_no").alias("_first_b")).where("_n > 1")
        repeats = join_totals(rec, firsts, "_id", "_n").where("rec_no > _first")
        parts.append(repeats.select(
            F.lit(source).alias("source"), F.col("rec_no").cast("bigint"), F.col("_id").alias("record_id"),
            F.col("_first").cast("bigint").alias("first_rec_no"),
            ((F.col("_a") == F.col("_first_a")) & (F.col("_b") == F.col("_first_b"))).alias("same_content")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def email_collision_groups(customers: DataFrame) -> DataFrame:
    """Normalised emails held by two or more customer ids, with the id cleaning keeps."""
    rec = customers.select(
        "rec_no",
        parse_integer(apply_null_tokens("customer_id")).alias("customer_id"),
        apply_null_tokens("customer_id").alias("_raw_id"),
        normalize_email(apply_null_tokens("email")).alias("email"),
    ).where(F.col("_raw_id").isNotNull() & F.col("email").isNotNull())
    groups = rec.groupBy("email").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.min_by("customer_id", "rec_no").cast("bigint").alias("kept_customer_id"),
    )
    return groups.where(F.col("customers") >= 2)
