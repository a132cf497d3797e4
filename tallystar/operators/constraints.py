"""Validation of primary key, unique, not-null, domain and foreign key constraints."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.identifiers import GUID_PREFIX_LENGTH, guid_suffix
from tallystar.operators.frames import union_all, union_labelled
from tallystar.operators.id_words import word_index, find_words_with_duplicates
from tallystar.operators.passes import build_hash_filters
from tallystar.session import run_concurrently
from tallystar.sources.scratch import materialize
from tallystar.sources.specs import Field, TableSpec
from tallystar.sources.tables import TEXT, TIME


class ConstraintViolation(ValueError):
    """Raised when rows about to be published violate a declared constraint."""


def null_rules(table: TableSpec) -> dict[str, Column]:
    """Map each required column to a predicate that is true when its value is null."""
    return {f.name: F.col(f.name).isNull() for f in table.stored if f.required}


def domain_rules(table: TableSpec) -> dict[str, Column]:
    """Map each column with a domain constraint to its violation predicate (null for null input)."""
    return {f.name: ~f.domain(F.col(f.name)) for f in table.stored if f.domain}


def violates_any(rules: Mapping[str, Column]) -> Column:
    return reduce(or_, rules.values())


def count_violations(
    rows: DataFrame, rules: Mapping[str, Column], row_id: str
) -> DataFrame:
    """Count checked and violating rows per rule in a single pass.

    A row is not checked by a rule that evaluates to null. Duplicate rows count once, and the
    deduplication shuffles only the row id and rule results, not the column values.
    """
    flags = rows.select(row_id, *[rule.alias(name) for name, rule in rules.items()])
    rule_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("checked_count"),
            F.count_if(name).alias("violation_count"),
            F.min(F.when(F.col(name), F.col(row_id))).alias(f"first_{row_id}"),
        )
        for name in rules
    ]
    return (
        flags.distinct()
        .agg(F.array(*rule_stats).alias("tallies"))
        .select(F.inline("tallies"))
    )


def key_violations(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return primary key values that are duplicated or contain a null, with their row counts.

    The last key column must be an id. Only rows with a null in the key, or whose id shares a
    bitmap word with a duplicate id, are aggregated.
    """
    has_null = reduce(or_, [F.col(name).isNull() for name in key])
    words_with_duplicates = materialize(find_words_with_duplicates(rows, key[-1]))
    return (
        rows.join(words_with_duplicates, word_index(key[-1]) == F.col("word"), "left")
        .filter(has_null | F.col("word").isNotNull())
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"))
        .filter(has_null | (F.col("row_count") > 1))
        .withColumn("problem", F.when(has_null, "null").otherwise("duplicate"))
    )


def repeated_values(rows: DataFrame, value: Column) -> DataFrame:
    """Return the duplicate values of an alternate key, treating nulls as equal.

    Only an 8-byte hash of each value is shuffled. Full values are compared where hashes match.
    """

    def find_duplicates(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*df.columns).agg(F.count("*").alias("row_count"))
        return counts.filter(F.col("row_count") > 1)

    values = rows.select(value.alias("key_value"))
    value_hash = F.xxhash64("key_value")
    duplicate_hashes = materialize(
        find_duplicates(values.select(value_hash.alias("hash")))
    )
    return find_duplicates(
        values.join(duplicate_hashes, value_hash == F.col("hash"), "left_semi")
    )


def count_key_usage(rows: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Count rows per non-null value of several integer keys in a single pass."""
    wide_df = rows.select(
        *[value.cast("long").alias(name) for name, value in keys.items()]
    )
    return (
        wide_df.unpivot([], list(keys), "column_name", "key_value")
        .filter(F.col("key_value").isNotNull())
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("row_count"))
    )


def find_orphan_keys(
    key_counts: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `count_key_usage` rows whose key is missing from its single-column parent table.

    Joining pre-aggregated counts avoids skew because a hot key contributes only one row.
    """
    parent_keys = union_labelled(
        "column_name", {name: keys.toDF("key_value") for name, keys in parents.items()}
    )
    orphans = key_counts.join(parent_keys, ["column_name", "key_value"], "left_anti")
    return orphans.withColumnRenamed("key_value", "missing_key")


def enforce(table: TableSpec, rows: DataFrame, passes: int = 1) -> None:
    """Raise `ConstraintViolation` on a null required value or a duplicate id or alternate key.

    Computed keys, such as the order number, need no check because they derive from the unique id.
    """
    run_concurrently(
        rows.sparkSession,
        partial(_enforce_not_null, table, rows),
        partial(_enforce_identity, table, rows, passes),
        *[
            partial(_enforce_unique, table, field, rows)
            for field in table.stored
            if field.unique
        ],
    )


def _enforce_not_null(table: TableSpec, rows: DataFrame) -> None:
    """Raise `ConstraintViolation` if a required column contains a null.

    Parquet null-count statistics let Spark skip row groups that have no nulls. Spark does not use
    them for timestamps without a time zone, so those columns are scanned separately.
    """
    rules = null_rules(table)
    ntz_rules = {
        name: rules.pop(name) for name in list(rules) if table.field(name).type == TIME
    }
    violations = union_all(
        rows.filter(violates_any(group)).select(
            F.coalesce(*[F.when(rule, name) for name, rule in group.items()]).alias(
                "column"
            )
        )
        for group in (rules, ntz_rules)
        if group
    )
    null_column = violations.agg(F.min("column")).first()[0]
    if null_column:
        raise ConstraintViolation(
            f"{table.name}.{null_column} is required but holds a null"
        )


def _enforce_identity(table: TableSpec, rows: DataFrame, passes: int) -> None:
    for batch in map(
        rows.where, build_hash_filters(word_index(table.identity), passes)
    ):
        if find_words_with_duplicates(batch, table.identity).count():
            _raise_on_duplicates(table, table.field(table.identity), batch)


def _enforce_unique(table: TableSpec, field: Field, rows: DataFrame) -> None:
    """Raise `ConstraintViolation` if `field` contains duplicate values.

    Strings whose suffix encodes the row id, such as sequential GUIDs, differ because the ids do.
    Rows are therefore compared only if they share a prefix with a string that has another suffix.
    All sequential GUIDs from one seed are aggregated to one count per task before the shuffle.
    """
    if field.type == TEXT:
        value_bytes = field.comparable().cast("binary")
        prefix_hash = F.xxhash64(value_bytes.substr(1, GUID_PREFIX_LENGTH))
        suffix = F.substr(value_bytes, F.lit(GUID_PREFIX_LENGTH + 1)).cast("string")
        suffix_matches_id = suffix.eqNullSafe(guid_suffix(table.identity))
        candidate_prefixes = materialize(
            rows.select(
                prefix_hash.alias("_head"), suffix_matches_id.alias("spells_id")
            )
            .groupBy("_head")
            .agg(((F.count("*") > 1) & ~F.every("spells_id")).alias("may_repeat"))
            .filter("may_repeat")
        )
        if candidate_prefixes.isEmpty():
            return
        rows = rows.join(candidate_prefixes, prefix_hash == F.col("_head"), "left_semi")
    _raise_on_duplicates(table, field, rows)


def _raise_on_duplicates(table: TableSpec, field: Field, rows: DataFrame) -> None:
    duplicate = repeated_values(rows, field.comparable()).first()
    if duplicate:
        raise ConstraintViolation(
            f"{table.name}.{field.name} holds {duplicate.key_value!r} {duplicate.row_count} times"
        )
