"""Apply a change feed (upsert, delete, re-key) to a keyed snapshot.

Changes apply in (batch_no, changed_at, change_id) order. A re-key moves a
record to another key, so what one key ends up with can depend on another
key's history. Everything stays in Spark columns, ids keep all 64 bits, and no
record's history is replayed row by row:

* A key that no re-key touches needs only its latest change and whether it was
  ever deleted: one aggregation with partial sums before the shuffle.
* The history of a key that re-keys touch is cut at every delete, departure
  and arrival. A piece starts from the snapshot, from nothing, or from an
  arrival: then it goes on with the record that moved in, or, if there was
  none to move, with the piece before it. Whether pieces hold a record, and
  where their values come from, is settled by pointer jumping, in rounds that
  grow with the logarithm of the longest chain of moves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.sequences import with_previous

VALID_OPS = ("upsert", "delete", "rekey")

#: The order in which changes apply.
CHANGE_ORDER = ("batch_no", "changed_at", "change_id")


def split_changes(changes: DataFrame, key: str, new_key: str) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) changes. Redeliveries (same change_id) count once;
    op is trimmed and lower-cased; unknown ops and re-keys without a target
    are rejected with a reason."""
    c = changes.dropDuplicates(["change_id"]).withColumn("op", F.lower(F.trim("op")))
    reason = (F.when(F.col("op").isNull(), F.lit("missing op"))
              .when(~F.col("op").isin(*VALID_OPS), F.lit("unknown op"))
              .when((F.col("op") == "rekey") & F.col(new_key).isNull(), F.lit("rekey without target")))
    tagged = c.withColumn("reject_reason", reason)
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return valid, rejected


def _saver(work: str) -> Callable[[DataFrame], DataFrame]:
    """A function that writes a table to a new folder below ``work`` and reads it back."""
    def save(df: DataFrame) -> DataFrame:
        path = f"{work}/step-{uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return save


def _history_pieces(events: DataFrame, table_keys: DataFrame) -> DataFrame:
    """Pieces of the histories of re-keyed keys, with how each one starts.

    ``events`` has slot, at, op, target and update. Returns node (slot, piece
    number), update (the last upsert in the piece, or null), in_table, and for
    a piece that an arrival starts, source (the piece that moved in) and
    previous (the piece before it on the same key).
    """
    moves = events.where(F.col("op") == "rekey")
    arrivals = moves.withColumns({"slot": F.col("target"), "op": F.lit("arrival")})
    rows = events.unionByName(arrivals)
    # Every key starts with a piece of its own, also when its first change cuts.
    starts = rows.select("slot").distinct().withColumn("op", F.lit("start"))
    rows = rows.unionByName(starts, allowMissingColumns=True)
    so_far = (Window.partitionBy("slot").orderBy(F.col("at").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cut = F.col("op").isin("delete", "rekey", "arrival").cast("long")
    rows = rows.withColumn("piece", F.sum(cut).over(so_far))
    arrived = F.when(F.col("op") == "arrival", F.col("at.change_id"))
    last_upsert = F.when(F.col("op") == "upsert", F.struct("at", "update"))
    pieces = rows.groupBy("slot", "piece").agg(
        F.max(last_upsert)["update"].alias("update"), F.max(arrived).alias("arrived"))
    left = rows.where(F.col("op") == "rekey").select(
        F.col("at.change_id").alias("arrived"), F.struct("slot", (F.col("piece") - 1).alias("piece")).alias("source"))
    previous = F.when(F.col("arrived").isNotNull(), F.struct("slot", (F.col("piece") - 1).alias("piece")))
    known = table_keys.select(F.col(table_keys.columns[0]).alias("slot"), F.lit(True).alias("_held"))
    return (pieces.join(left, "arrived", "left").join(known, "slot", "left")
            .select(F.struct("slot", "piece").alias("node"), "update", "source", previous.alias("previous"),
                    ((F.col("piece") == 0) & F.col("_held").isNotNull()).alias("in_table")))


def _settle_presence(pieces: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, present): whether each piece ends with a record.

    A piece that an arrival starts holds a record if either piece before it
    does. Options known to be absent drop out, and an option that itself hangs
    on a single piece gives way to that piece, so chains halve every round.
    The earliest open piece always settles, so the loop ends.
    """
    started = F.col("update").isNotNull() | F.col("in_table")
    present = F.when(started, True).when(F.col("source").isNull(), False)
    state = save(pieces.select("node", present.alias("present"), F.array("source", "previous").alias("options")))
    while state.where(F.col("present").isNull()).limit(1).count():
        ahead = state.select(F.col("node").alias("option"), F.col("present").alias("there"),
                             F.col("options").alias("further"))
        shorter = F.when(F.size("further") == 1, F.col("further")[0]).otherwise(F.col("option"))
        moved = (state.where(F.col("present").isNull()).select("node", F.explode("options").alias("option"))
                 .join(ahead, "option").groupBy("node")
                 .agg(F.bool_or(F.coalesce("there", F.lit(False))).alias("found"),
                      F.collect_set(F.when(F.col("there").isNull(), shorter)).alias("options"))
                 .select("node", F.when(F.col("found"), True).when(F.size("options") == 0, False).alias("present"),
                         "options"))
        state = save(state.where(F.col("present").isNotNull()).unionByName(moved))
    return state.select("node", "present")


def _trace_origins(pieces: DataFrame, presence: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, present, updated_at, began_at): the piece that last updated each
    piece's record, and the piece where that record began."""
    source = presence.select(F.col("node").alias("source"), F.col("present").alias("_moved_in"))
    before = F.when(F.coalesce("_moved_in", F.lit(False)), F.col("source")).otherwise(F.col("previous"))
    began = F.coalesce(before, F.col("node"))
    updated = F.when(F.col("update").isNotNull(), F.col("node")).otherwise(began)
    state = save(pieces.join(source, "source", "left").join(presence, "node")
                 .select("node", "present", updated.alias("updated_at"), began.alias("began_at"),
                         F.lit(True).alias("moved")))
    while state.where("moved").limit(1).count():
        by_update = state.select(F.col("node").alias("updated_at"), F.col("updated_at").alias("_updated"))
        by_begin = state.select(F.col("node").alias("began_at"), F.col("began_at").alias("_began"))
        moved = (F.col("_updated") != F.col("updated_at")) | (F.col("_began") != F.col("began_at"))
        state = save(state.join(by_update, "updated_at").join(by_begin, "began_at")
                     .select("node", "present", F.col("_updated").alias("updated_at"),
                             F.col("_began").alias("began_at"), moved.alias("moved")))
    return state.drop("moved")


def _rekeyed_outcomes(events: DataFrame, table_keys: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(slot, present, update, base): outcome of every key that re-keys touch."""
    pieces = save(_history_pieces(events, table_keys))
    traced = _trace_origins(pieces, _settle_presence(pieces, save), save)
    last = traced.groupBy(F.col("node.slot").alias("slot")).agg(
        F.max(F.struct("node.piece", "present", "updated_at", "began_at")).alias("last")).select("slot", "last.*")
    updates = pieces.select(F.col("node").alias("updated_at"), "update")
    base = F.when(F.col("began_at.piece") == 0, F.col("began_at.slot"))
    return last.join(updates, "updated_at", "left").select("slot", "present", "update", base.alias("base"))


def _plain_outcomes(events: DataFrame) -> DataFrame:
    """(slot, present, update, base): outcome of every key without re-keys."""
    latest = F.max(F.struct("at", "op", "update"))
    deleted = F.bool_or(F.col("op") == "delete")
    return (events.groupBy("slot").agg(latest.alias("last"), deleted.alias("deleted"))
            .select("slot", (F.col("last.op") == "upsert").alias("present"), F.col("last.update").alias("update"),
                    F.when(~F.col("deleted"), F.col("slot")).alias("base")))


def apply_changes(table: DataFrame, changes: DataFrame, key: str, new_key: str, update_cols: Sequence[str],
                  work: str) -> DataFrame:
    """``table`` (one row per key) after all valid ``changes``.

    An upsert sets ``update_cols``; other columns keep the record's values, or
    are null for a new record. A delete removes the record. A re-key moves it
    over any record at the new key, and does nothing where there is no record.
    Changes without a key are ignored. Intermediate tables go to new folders
    below ``work``, so a lost executor costs one step.
    """
    save = _saver(work)
    update = F.when(F.col("op") == "upsert", F.struct(*[F.col(c).cast(table.schema[c].dataType).alias(c)
                                                        for c in update_cols]))
    stays = (F.col("op") == "rekey") & (F.col(key) == F.col(new_key))
    events = (changes.where(F.col(key).isNotNull() & ~F.coalesce(stays, F.lit(False)))
              .select(F.col(key).alias("slot"), F.struct(*CHANGE_ORDER).alias("at"), "op",
                      F.col(new_key).alias("target"), update.alias("update")))
    moves = events.where(F.col("op") == "rekey")
    moved = save(moves.select("slot").unionByName(moves.select(F.col("target").alias("slot"))).distinct())
    outcomes = save(_plain_outcomes(events.join(moved, "slot", "left_anti")).unionByName(
        _rekeyed_outcomes(events.join(moved, "slot", "left_semi"), table.select(key), save)))

    renamed = table.select(F.col(key).alias("base"), *[F.col(c).alias(f"_old_{c}") for c in table.columns if c != key])
    fresh = F.col("update").isNotNull()

    def value(c: str):
        if c == key:
            return F.col("slot").alias(c)
        old = F.col(f"_old_{c}")
        return (F.when(fresh, F.col(f"update.{c}")).otherwise(old) if c in update_cols else old).alias(c)

    changed = outcomes.where("present").join(renamed, "base", "left").select(*[value(c) for c in table.columns])
    untouched = table.join(outcomes.select(F.col("slot").alias(key)), key, "left_anti").select(table.columns)
    return untouched.unionByName(changed)


def _node(changed: bool) -> Column:
    """What names the state of a key after a change, or before its first one."""
    number = F.col("change_id") if changed else F.lit(0)
    return F.struct("slot", F.lit(changed).alias("changed"), number.cast("long").alias("change_id"))


def _moved_records(events: DataFrame, records: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The records that re-keys bring to their new key: slot, changed_at, change_id, record.

    Only the states just before a re-key, on both of its keys, are traced back,
    so this grows with the number of re-keys and not with the whole feed.
    """
    departures = events.where(F.col("op") == "rekey")
    arrivals = departures.withColumns({"slot": F.col("target"), "op": F.lit("arrival")})
    touched = departures.select("slot").unionByName(arrivals.select("slot")).distinct()
    steps = (events.join(touched, "slot", "left_semi").unionByName(arrivals)
             .select("slot", "changed_at", "change_id", "op", _node(True).alias("node")))
    steps = save(with_previous(steps, ["slot"], [F.col("changed_at"), F.col("change_id")], F.to_date("changed_at"),
                               {"node": "before", "op": "before_op"})
                 .withColumns({"before": F.coalesce("before", _node(False)),
                               "before_op": F.coalesce("before_op", F.lit("start"))}))
    left = steps.where(F.col("op") == "rekey").select(
        "change_id", F.col("before").alias("source"), F.col("before_op").alias("source_op"))
    moves = save(steps.where(F.col("op") == "arrival").join(left, "change_id"))

    held = records.where(~F.col("origin.changed")).select(F.col("origin").alias("node"), F.lit(True).alias("held"))
    settled = (moves.select(F.col("source").alias("node"), F.col("source_op").alias("op"))
               .unionByName(moves.select(F.col("before").alias("node"), F.col("before_op").alias("op")))
               .where(F.col("op") != "arrival").distinct().join(held, "node", "left")
               .select("node", ((F.col("op") == "upsert") | F.col("held").isNotNull()).alias("in_table")))
    pieces = save(moves.select("node", "source", F.col("before").alias("previous"), F.lit(False).alias("in_table"))
                  .unionByName(settled, allowMissingColumns=True)
                  .withColumn("update", F.lit(None).cast("boolean")))
    traced = _trace_origins(pieces, _settle_presence(pieces, save), save)
    origins = traced.where("present").select(F.col("node").alias("source"), F.col("began_at").alias("origin"))
    return moves.join(origins, "source").join(records, "origin").select("slot", "changed_at", "change_id", "record")


def record_versions(table: DataFrame, changes: DataFrame, key: str, new_key: str, columns: Sequence[str],
                    work: str) -> DataFrame:
    """Every version of every record of ``table`` under ``changes``, with the time it held.

    Changes take effect at ``changed_at``, ties in ``change_id`` order. An upsert
    ends the key's version and starts one with the change's ``columns``, a delete
    ends it, and a re-key ends the versions of both keys and goes on with the
    record under the new key; without a record to move it does nothing. Changes
    without a key or a time, and re-keys to the same key, are ignored.

    Returns the key, ``columns``, ``valid_from`` (null for the records of
    ``table``) and ``valid_to`` (null while a version holds). Versions that end
    when they start are left out, so those of one key never overlap. Without
    changes every record has one open version. Intermediate tables go to new
    folders below ``work``.
    """
    save = _saver(work)
    stays = (F.col("op") == "rekey") & F.col(key).eqNullSafe(F.col(new_key))
    record = F.struct(*[F.col(c).cast(table.schema[c].dataType).alias(c) for c in columns])
    events = save(changes.where(F.col(key).isNotNull() & F.col("changed_at").isNotNull() & ~stays).select(
        F.col(key).alias("slot"), "changed_at", "change_id", "op", F.col(new_key).alias("target"),
        F.when(F.col("op") == "upsert", record).alias("record")))
    first = table.select(F.col(key).alias("slot"), record.alias("record"))
    records = first.select(_node(False).alias("origin"), "record").unionByName(
        events.where(F.col("op") == "upsert").select(_node(True).alias("origin"), "record"))

    steps = save(events.select("slot", "changed_at", "change_id", "record")
                 .unionByName(_moved_records(events, records, save)))
    # Read backwards, the step before is the one that ends a version.
    later = with_previous(steps, ["slot"], [F.desc("changed_at"), F.desc("change_id")],
                          -F.unix_date(F.to_date("changed_at")), {"changed_at": "valid_to"})
    later = later.where(F.col("record").isNotNull() & ~F.col("changed_at").eqNullSafe(F.col("valid_to")))
    ends = steps.groupBy("slot").agg(F.min("changed_at").alias("valid_to"))
    versions = later.withColumnRenamed("changed_at", "valid_from").drop("change_id").unionByName(
        first.join(ends, "slot", "left"), allowMissingColumns=True)
    return versions.select(F.col("slot").alias(key), "record.*", "valid_from", "valid_to")
