"""Search texts for secrets, each distinct content once per version of a rule.

Every text is addressed by the hash of its content. A ledger keeps, for each content, the
rule versions it was searched with and the spans they found. A run searches only what is
new - contents not met before, or rules that have changed since - and then joins the
spans to every row with that content. DataFrame functions do all the work.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.frames import stored
from ledgerlens.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small
from ledgerlens.session import fresh_folder
from ledgerlens.sources.sinks import open_batch_table, write_batch_partition


class Rule(NamedTuple):
    """What one kind of secret looks like.

    Matches of ``pattern`` are taken from the left without overlap; those whose ``group``
    has fewer than ``least`` characters are then left out. Raise ``version`` with any
    change, so that contents are searched again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

#: What a span and a content's address take in memory, for the choice of a join.
SPAN_BYTES, CONTENT_BYTES = 48, 128
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
LEDGER_SCHEMA = T.StructType([
    T.StructField("content", T.StringType()),
    T.StructField("searches", T.ArrayType(T.StructType([T.StructField("rule", T.StringType()), T.StructField("spans", SPANS)])))])


def spans(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches: code points from the text's start, the end exclusive.

    The text between the matches gives their places.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.zip_with(F.split(text, rule.pattern, -1), found, lambda gap, match: F.struct(
        F.char_length(gap).alias("gap"), F.coalesce(F.char_length(match), F.lit(0)).alias("size"),
        F.coalesce(F.char_length(F.regexp_extract(match, rule.pattern, rule.group)), F.lit(0)).alias("secret")))

    def place(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + piece["size"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        kept = F.when(piece["secret"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.array().cast(SPANS)
    placed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), place)["spans"]
    return F.when(F.size(found) > 0, placed).otherwise(none)


def find_secrets(df: DataFrame, ledger: str, key_columns: Sequence[str] = ("doc_id",), text_column: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """The secrets in every row of ``df``: its key columns, ``content`` and ``secrets``.

    ``content`` is the SHA-256 of the text and ``secrets`` an array of kind, start and end
    in order of start, then rule. A null text counts as empty. Every row has its own
    result, also with null or repeated keys; other columns are not returned. ``ledger`` is
    a shared folder that later runs are given again.
    """
    names = [rule.name for rule in rules]
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    keys = [F.col(f"`{c}`").alias(f"key_{i}") for i, c in enumerate(key_columns)]
    rows = df.select(*keys, text.alias("text")).withColumn("content", F.sha2("text", 256))
    addresses = stored(rows.drop("text"), "contents")
    known, batch_id = open_batch_table(df.sparkSession, ledger, LEDGER_SCHEMA)

    searched = known.select("content", F.explode("searches.rule").alias("rule")).where(F.col("rule").isin(names))
    searched = searched.groupBy("content").agg(F.collect_set("rule").alias("done"))
    # One row stands for each content; rows that equal it in all keys may be searched beside it.
    place = F.struct(*[f"key_{i}" for i in range(len(keys))])
    due = (addresses.groupBy("content").agg(F.min(place).alias("place")).join(searched, "content", "left")
           .where(F.coalesce(F.size("done"), F.lit(0)) < len(set(names)))
           .select(F.col("content").alias("due"), "place", F.coalesce("done", F.array().cast("array<string>")).alias("done")))
    due = broadcast_if_small(stored(due, "due-contents"))
    searches = [F.when(~F.array_contains("done", rule.name), F.struct(F.lit(rule.name).alias("rule"),
                                                                      spans(F.col("text"), rule).alias("spans")))
                for rule in rules]
    new = rows.join(due, (F.col("content") == F.col("due")) & place.eqNullSafe(F.col("place")))
    write_batch_partition(new.select("content", F.array_compact(F.array(*searches)).alias("searches")), ledger, batch_id)

    results = open_batch_table(df.sparkSession, ledger, LEDGER_SCHEMA)[0].select("content", F.inline("searches"))
    order = F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, i)])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    found = (results.where(F.col("rule").isin(names) & (F.size("spans") > 0)).dropDuplicates(["content", "rule"])
             .select("content", order[F.col("rule")].alias("rule"), F.inline("spans"))
             .groupBy("content").agg(F.array_sort(F.collect_list(F.struct("start", "rule", "end"))).alias("found"))
             .select("content", F.transform("found", lambda x: F.struct(
                 kinds[x["rule"]].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("secrets")))
    found = stored(found, "secrets")
    size = found.agg(F.sum(F.size("secrets") * SPAN_BYTES + CONTENT_BYTES)).first()[0] or 0
    joined = addresses.join(F.broadcast(found) if size <= DEFAULT_BROADCAST_BYTES else found, "content", "left")
    empty = F.array().cast(found.schema["secrets"].dataType)
    return joined.select(*[F.col(f"key_{i}").alias(c) for i, c in enumerate(key_columns)], "content",
                         F.coalesce("secrets", empty).alias("secrets"))


def secret_table(df: DataFrame, **options) -> DataFrame:
    """Search ``df`` with a ledger of its own, in a new shared folder."""
    return find_secrets(df, fresh_folder(df.sparkSession, "secret-ledger"), **options)
