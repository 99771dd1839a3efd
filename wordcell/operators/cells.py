"""Wide-column cell tables: reads, encodings and bulk changes.

A cell table has columns ``row_key, family, qualifier, version, value``; a cell's
coordinate is (row_key, family, qualifier) and its newest cell is the one with the
greatest version.  Row keys compare as UTF-8 bytes, which is Spark's default string
order, so ``row10`` sorts before ``row2``.

Client calls on single rows become bulk transformations: a table and a table of
changes in, a new table out.  Every change resolves per coordinate with one
aggregation, so no row is collected, and range and prefix filters stay plain
predicates that reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codec import decode_int32, decode_text, encode_int32, encode_text
from .validation import rejected_rows

COORD = ["row_key", "family", "qualifier"]
CELL_COLUMNS = COORD + ["version", "value"]


def latest_cells(cells: DataFrame) -> DataFrame:
    """One row per coordinate: the cell with the greatest version, value unchanged."""
    newest = F.max(F.struct("version", "value")).alias("_c")
    return cells.groupBy(*COORD).agg(newest).select(*COORD, "_c.version", "_c.value")


def row_sizes(cells: DataFrame) -> DataFrame:
    """(row_key, cells, versions, bytes): coordinates, stored cells and value bytes per row.

    Counted per coordinate first and then per row, both combined map-side, so a row
    with very many cells or versions is never gathered in one place.
    """
    per_coordinate = cells.groupBy(*COORD).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("value")).alias("b"))
    return per_coordinate.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("n").alias("versions"), F.sum("b").cast("bigint").alias("bytes"))


def key_range(start: str | None = None, stop: str | None = None) -> Column:
    """Row keys in [start, stop) in byte order; either bound may be left out."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if stop is not None:
        cond = cond & (F.col("row_key") < F.lit(stop))
    return cond


def qualifier_prefixes(prefixes: Sequence[str]) -> Column:
    """Qualifier starts with any of ``prefixes``, case-sensitive and byte-wise."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.col("qualifier").startswith(p)
    return cond


def scan_cells(cells: DataFrame, start: str | None = None, stop: str | None = None,
               filters: Sequence[Column] = ()) -> DataFrame:
    """Newest cells in a key range that pass every filter.

    The predicates are applied before the per-coordinate aggregation, so they are
    pushed to the scan and prune row groups whose key statistics fall outside.
    """
    cond = key_range(start, stop)
    for f in filters:
        cond = cond & f
    return latest_cells(cells.where(cond))


def get_rows(cells: DataFrame, keys: DataFrame | Sequence[str], key: str = "row_key") -> DataFrame:
    """Newest cells of every row whose key appears in ``keys``.

    A list of keys becomes an ``isin`` filter that reaches the scan; a table of keys is
    a semi join, so repeated keys are harmless and Spark picks broadcast or shuffle by
    the table's size.
    """
    if not isinstance(keys, DataFrame):
        return latest_cells(cells.where(F.col("row_key").isin(list(keys))))
    wanted = keys.select(F.col(key).alias("row_key"))
    return latest_cells(cells.join(wanted, "row_key", "left_semi"))


def select_column(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """(row_key, value): the newest ``family:qualifier`` value per row key, NULL when absent.

    Every row key of the table appears, so rows lacking the cell can be reported.
    """
    hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    newest = F.max(F.when(hit, F.struct("version", "value"))).alias("_c")
    return cells.groupBy("row_key").agg(newest).select("row_key", F.col("_c.value").alias("value"))


# Profile fields and how each is stored.
PROFILE_FIELDS = (("id", "text"), ("name", "text"), ("age", "int32"), ("phone", "text"), ("email", "text"))


def _encode(col: str, kind: str) -> Column:
    return encode_int32(col) if kind == "int32" else encode_text(col)


def _decode(col: Column, kind: str) -> Column:
    return decode_int32(col) if kind == "int32" else decode_text(col)


def rows_to_cells(rows: DataFrame, key: str = "row_key", family: str = "f", version: str = "version",
                  fields: Sequence[tuple[str, str]] = PROFILE_FIELDS) -> DataFrame:
    """One cell per non-NULL field of each row, at its key and version.

    Cells equal in coordinate and version appear once; if their values differ, the
    greatest value in byte order stays.
    """
    entries = F.array(*[F.struct(F.lit(name).alias("qualifier"), _encode(name, kind).alias("value"))
                        for name, kind in fields])
    cells = (rows.select(F.col(key).alias("row_key"), F.col(version).alias("version"), F.inline(entries))
             .where(F.col("value").isNotNull())
             .withColumn("family", F.lit(family)))
    return (cells.groupBy("row_key", "family", "qualifier", "version").agg(F.max("value").alias("value"))
            .select(*CELL_COLUMNS))


def cells_to_rows(cells: DataFrame, family: str = "f",
                  fields: Sequence[tuple[str, str]] = PROFILE_FIELDS) -> DataFrame:
    """One row per row key with each named qualifier's newest value decoded.

    A single aggregation per row key takes, for every field, the newest cell of that
    coordinate; absent cells give NULL and other qualifiers are ignored.
    """
    aggs = []
    for name, _ in fields:
        hit = (F.col("family") == family) & (F.col("qualifier") == name)
        aggs.append(F.max(F.when(hit, F.struct("version", "value")))["value"].alias(name))
    wide = cells.groupBy("row_key").agg(*aggs)
    return wide.select("row_key", *[_decode(F.col(name), kind).alias(name) for name, kind in fields])


def render_value(int_qualifiers: Sequence[str] = ("age",)) -> Column:
    """Value as text: a signed decimal for 4-byte integer qualifiers, UTF-8 otherwise."""
    as_int = decode_int32(F.col("value")).cast("string")
    is_int = F.col("qualifier").isin(*int_qualifiers)
    return F.when(is_int & as_int.isNotNull(), as_int).otherwise(decode_text(F.col("value")))


def render_cells(cells: DataFrame, int_qualifiers: Sequence[str] = ("age",)) -> DataFrame:
    """(row_key, family, qualifier, text) with text ``family:qualifier:value`` per newest cell."""
    return latest_cells(cells).select(
        *COORD, F.concat_ws(":", "family", "qualifier", render_value(int_qualifiers)).alias("text"))


def count_int_values(cells: DataFrame, family: str = "f", qualifier: str = "age") -> DataFrame:
    """(<qualifier>, count): row keys per value of each row's newest 4-byte integer cell."""
    newest = select_column(cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)),
                           family, qualifier)
    return (newest.select(decode_int32("value").alias(qualifier)).where(F.col(qualifier).isNotNull())
            .groupBy(qualifier).count())


def merge_puts(existing: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply puts to a table: one cell survives per coordinate.

    The winner is the greatest version, then a put over an existing cell, then the
    greatest value in byte order; coordinates no put names keep their newest cell.
    The rule is a maximum, so repeating the same puts changes nothing.
    """
    old = existing.select(*COORD, F.struct("version", F.lit(0).alias("is_put"), "value").alias("_c"))
    new = puts.select(*COORD, F.struct("version", F.lit(1).alias("is_put"), "value").alias("_c"))
    merged = old.unionByName(new).groupBy(*COORD).agg(F.max("_c").alias("_c"))
    return merged.select(*COORD, "_c.version", "_c.value")


def delete_cells(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove deleted cells, keeping every other version.

    A delete with a version removes that exact cell; one with a NULL version removes
    the coordinate's newest cell, so the previous version, if any, becomes newest.
    Deletes of absent cells do nothing.
    """
    exact = deletes.where(F.col("version").isNotNull()).select(*COORD, "version")
    newest_of = deletes.where(F.col("version").isNull()).select(*COORD)
    newest = (cells.join(newest_of, COORD, "left_semi")
              .groupBy(*COORD).agg(F.max("version").alias("version")))
    return cells.join(exact.unionByName(newest), COORD + ["version"], "left_anti")


def guarded_put_outcomes(cells: DataFrame, guarded: DataFrame, guard_family: str = "f") -> DataFrame:
    """(row_key, version, cells, applied) for every guarded put.

    A guarded put is the rows sharing row key and version.  Per row only the
    lowest-version put counts, and it applies whole only if every guard cell that it
    names is, in ``cells`` as given, absent or empty in its newest version.  A put that
    names no guard is free to apply.
    """
    named = guarded.select("row_key", F.col("guard_qualifier").alias("qualifier"))
    guards = latest_cells(cells.where(F.col("family") == guard_family).join(named, ["row_key", "qualifier"], "left_semi"))
    held = guards.where(F.octet_length("value") > 0).select("row_key", F.col("qualifier").alias("guard_qualifier"), F.lit(1).alias("_held"))
    puts = guarded.join(held, ["row_key", "guard_qualifier"], "left").groupBy("row_key", "version").agg(
        F.count_distinct("qualifier").cast("int").alias("cells"), F.count("_held").alias("_held"))
    first = F.col("version") == F.min("version").over(Window.partitionBy("row_key"))
    return puts.select("row_key", "version", "cells", (first & (F.col("_held") == 0)).alias("applied"))


def apply_guarded_puts(cells: DataFrame, guarded: DataFrame, guard_family: str = "f",
                       outcomes: DataFrame | None = None) -> DataFrame:
    """The cells of the guarded puts that apply, as ordinary puts.

    ``outcomes`` may carry an already computed (and reported) outcome table, so the
    puts applied are exactly the ones reported as applied.
    """
    if outcomes is None:
        outcomes = guarded_put_outcomes(cells, guarded, guard_family)
    applied = outcomes.where("applied").select("row_key", "version")
    return (guarded.join(applied, ["row_key", "version"], "left_semi")
            .where(F.col("value").isNotNull()).select(*CELL_COLUMNS))


def split_mutations(mutations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(puts, guarded puts, deletes) of a mutation table.

    Mutations delivered twice are identical rows, and every rule below is a maximum,
    a semi join or an anti join, so repeats need no separate de-duplication pass.
    A put needs a version and a value to carry a cell, since tables never hold
    NULL versions or values; a guarded put is identified by its version.
    """
    has_version = F.col("version").isNotNull()
    puts = (mutations.where((F.col("op") == "put") & has_version & F.col("value").isNotNull())
            .select(*CELL_COLUMNS))
    guarded = (mutations.where((F.col("op") == "put_if_absent") & has_version)
               .select(*CELL_COLUMNS, "guard_qualifier"))
    deletes = mutations.where(F.col("op") == "delete").select(*COORD, "version")
    return puts, guarded, deletes


def rejected_puts(mutations: DataFrame, op: str = "put") -> DataFrame:
    """(mutation_id, reason) of the puts that carry no cell: ``missing_version`` or ``missing_value``."""
    rules = [("missing_version", F.col("version").isNull()), ("missing_value", F.col("value").isNull())]
    return rejected_rows(mutations.where(F.col("op") == op), rules).select("mutation_id", "reason").distinct()


def change_rows(cells: DataFrame, mutations: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """``cells`` after deletes, guarded puts and puts judged against them, one cell per coordinate."""
    puts, guarded, deletes = split_mutations(mutations)
    applying = apply_guarded_puts(cells, guarded, outcomes=outcomes)
    return merge_puts(delete_cells(cells, deletes), puts.unionByName(applying))


def apply_mutations(cells: DataFrame, mutations: DataFrame, cells_are_latest: bool = False,
                    outcomes: DataFrame | None = None) -> DataFrame:
    """Deletes, guarded puts and puts against one snapshot, then one cell per coordinate.

    Every effect of a mutation stays inside the row it names, so only rows named by
    ``mutations`` go through the delete, guard and merge steps; other rows pass
    through (reduced to their newest cells unless ``cells_are_latest``).  When the set
    of touched row keys is small, Spark broadcasts it and the untouched bulk of the
    table is never shuffled.
    """
    touched = mutations.select("row_key")
    affected = cells.join(touched, "row_key", "left_semi")
    untouched = cells.join(touched, "row_key", "left_anti")
    changed = change_rows(affected, mutations, outcomes)
    kept = untouched.select(*CELL_COLUMNS) if cells_are_latest else latest_cells(untouched)
    return kept.unionByName(changed)


def compare_rows(before: DataFrame, after: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """(key, change, old_* and new_* of each field) for every row of ``after``.

    Both tables have one row per key.  ``change`` is ``new``, ``changed`` or
    ``unchanged``; NULL differs from any value but not from NULL.
    """
    old = before.select(F.col(key).alias("_key"), *[F.col(f).alias(f"old_{f}") for f in fields])
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f"old_{f}").eqNullSafe(F.col(f))
    change = F.when(F.col("_key").isNull(), "new").when(same, "unchanged").otherwise("changed")
    both = [c for f in fields for c in (F.col(f"old_{f}"), F.col(f).alias(f"new_{f}"))]
    return after.join(old, F.col(key) == F.col("_key"), "left").select(key, change.alias("change"), *both)


def value_index(cells: DataFrame, qualifiers: Sequence[str], family: str = "f") -> DataFrame:
    """(qualifier, value, row_keys): which rows hold each non-empty text as their newest value of a qualifier.

    Turns a table that is keyed by row key into one that can be looked up by value.  Row
    keys are in byte order, each once; their array is as long as the value is common.
    """
    newest = latest_cells(cells.where((F.col("family") == family) & F.col("qualifier").isin(*qualifiers)))
    return (newest.where(F.octet_length("value") > 0)
            .groupBy("qualifier", F.col("value").cast("string").alias("value"))
            .agg(F.sort_array(F.collect_set("row_key")).alias("row_keys")))


def find_rows(index: DataFrame, wanted: DataFrame) -> DataFrame:
    """(qualifier, value, row_key) for every wanted (qualifier, value) that the index holds."""
    hits = index.join(wanted.select("qualifier", "value"), ["qualifier", "value"], "left_semi")
    return hits.select("qualifier", "value", F.explode("row_keys").alias("row_key"))


# Characters that would end a field or a line, and how they are written.
ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def escape_field(text: Column) -> Column:
    """Text without tabs and line ends: backslash, tab, LF and CR as ``\\\\``, ``\\t``, ``\\n`` and ``\\r``."""
    for raw, written in ESCAPES:
        text = F.replace(text, F.lit(raw), F.lit(written))
    return text


def unescape_field(text: Column) -> Column:
    """Undo ``escape_field``; what stands between escaped backslashes is read apart."""
    def plain(part: Column) -> Column:
        for raw, written in ESCAPES[1:]:
            part = F.replace(part, F.lit(written), F.lit(raw))
        return part
    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def profile_lines(cells: DataFrame, family: str = "f", fields: Sequence[tuple[str, str]] = PROFILE_FIELDS) -> DataFrame:
    """(row_key, line): every row as ``id:1 TAB name:Ulla TAB age:23 TAB row:row1``, without the fields it lacks."""
    parts = [F.concat(F.lit(f"{name}:"), escape_field(F.col(name).cast("string"))) for name, _ in fields]
    row = F.concat(F.lit("row:"), escape_field(F.col("row_key")))
    return cells_to_rows(cells, family, fields).select("row_key", F.concat_ws("\t", *parts, row).alias("line"))


def profile_line_key(line: Column) -> Column:
    """The row key of a profile line: its last field."""
    return unescape_field(F.substring_index(F.concat(F.lit("\t"), line), "\trow:", -1))


def changed_values(before: DataFrame, after: DataFrame) -> DataFrame:
    """(row_key, family, qualifier, change, old_value, new_value) of coordinates whose newest value differs.

    ``change`` is ``added``, ``removed`` or ``changed``; a new version of the same value is no change.
    """
    sides = before.select(*CELL_COLUMNS, F.lit(0).alias("_side")).unionByName(after.select(*CELL_COLUMNS, F.lit(1).alias("_side")))
    newest = [F.max(F.when(F.col("_side") == side, F.struct("version", "value")))["value"].alias(name)
              for side, name in enumerate(("old_value", "new_value"))]
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    return (sides.groupBy(*COORD).agg(*newest).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(*COORD, change.alias("change"), "old_value", "new_value"))
