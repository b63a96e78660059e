"""Chat transcripts for training, without snapshots of conversations that went on.

Chat logs often hold a conversation again after every turn.  A rolling hash
over its turns identifies each conversation and each of its beginnings; an
anti-join drops conversations that are the beginning of a longer one, and equal
conversations are kept once.  Those that remain are rendered in the ChatML
layout, one text per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontime.llm.shared import table, text_or_empty

START, END = "<|im_start|>", "<|im_end|>"


def _turn_hashes() -> list[Column]:
    content = [F.coalesce(F.col(c), F.lit("\0")) for c in ("role", "text")]
    return [F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b")]


def _placed_hashes(n: str | Column) -> list[Column]:
    """The hashes of a conversation's ``n``-th turn, which its rolling hashes combine."""
    return [F.xxhash64(n, c) for c in ("a", "b")]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, ``n_logged`` (equal conversations) and the hashes ``a`` and ``b`` of those that no longer one begins with.

    Of equal conversations the smallest id stays.  Turns are ordered by number
    (null last), turns that share a number by their content, and repeated rows
    of a turn count once.  Each turn without an id is a conversation of its
    own.  Only hashes of the turns are shuffled.
    """
    hashed = turns.select("conv_id", "turn", *_turn_hashes())
    so_far = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "a", "b")
    placed = hashed.where("conv_id IS NOT NULL").distinct().withColumn("n", F.row_number().over(so_far))
    rolling = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a, b = _placed_hashes("n")
    prefixes = placed.select("conv_id", "n", F.bit_xor(a).over(rolling).alias("a"), F.bit_xor(b).over(rolling).alias("b"),
                             (F.lead("n").over(so_far).isNull()).alias("whole"))
    single = hashed.where("conv_id IS NULL").select("conv_id", F.lit(1), *_placed_hashes(F.lit(1)), F.lit(True))
    key = ["n", "a", "b"]
    whole = prefixes.where("whole").union(single).groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    return (whole.join(prefixes.where("not whole").select(*key).distinct(), key, "left_anti")
            .select("conv_id", F.col("n").alias("n_turns"), "n_logged", "a", "b"))


def _plain(text: Column) -> Column:
    """Text in which the layout's own marks have lost their meaning."""
    return F.replace(F.replace(text, F.lit(START), F.lit("< |im_start| >")), F.lit(END), F.lit("< |im_end| >"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns``, ``n_logged`` and the rendered ``text``.

    ``turns`` has the columns conv_id, turn, role and text; others are not
    read.  Each turn without a conversation id is a conversation of its own.
    A null text is rendered as an empty one and a null role as "user".
    """
    kept = maximal_conversations(turns)
    line = F.concat(F.lit(START), _plain(F.coalesce("role", F.lit("user"))), F.lit("\n"), _plain(text_or_empty("text")),
                    F.lit(f"{END}\n"))
    turn = F.struct(F.isnull("turn").alias("last"), "turn", *_turn_hashes(), line.alias("line"))
    named = (turns.join(kept.drop("a", "b"), "conv_id")
             .groupBy("conv_id", "n_turns", "n_logged").agg(F.sort_array(F.collect_set(turn)).alias("turns"))
             .select("conv_id", "n_turns", "n_logged", F.array_join("turns.line", "").alias("text")))
    a, b = _placed_hashes(F.lit(1))
    single = (turns.where("conv_id IS NULL").select(*_turn_hashes(), line.alias("text"))
              .select(a.alias("a"), b.alias("b"), "text").dropDuplicates(["a", "b"])
              .join(kept.where("conv_id IS NULL"), ["a", "b"]).select("conv_id", "n_turns", "n_logged", "text"))
    return named.union(single)


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of all stored conversations that are not part of a longer one."""
    return format_chats(table(spark, folder, "conversations"))
