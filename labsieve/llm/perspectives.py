"""Dialogues of several speakers as training texts, once from each speaker's side.

For every speaker the dialogue is rendered with that speaker as the assistant
and the others as named users.  Masks mark the assistant's words, the part a
model should learn to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsieve.llm.tables import ranked, saved

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Turns in one row; longer dialogues continue in further rows.
PART_TURNS = 256


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text", part_turns: int = PART_TURNS) -> DataFrame:
    """Rows ``conv_id, speaker, part, text, masks, n_turns``; ``masks`` lists the
    ``start`` and ``end`` (exclusive) of the speaker's words in ``text``, in characters.

    System turns set the scene for everyone and are no speaker's; a turn
    without a role is an unnamed user's.  Null texts count as empty.  Turns
    stand by number, then role and text, with null first; repeated turns stay.
    The markers' first characters are spaced apart where a text or a role
    contains them, and a role's line ends become spaces, so neither can pass for a turn of its own.
    A dialogue with no speaker gives no row.
    """
    rows = ranked(turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("_turn"), F.col(role_col).alias("role"),
                               F.replace(F.coalesce(text_col, F.lit("")), F.lit("<|"), F.lit("< |")).alias("said")),
                  ["conv_id", "_turn", "role", "said"], "_n", "dialogue-turns")
    first = saved(rows.groupBy(F.col("conv_id").alias("_conv")).agg(F.min("_n").alias("_first")), "dialogue-starts")
    speakers = saved(rows.where("role is not null and role != 'system'").groupBy(F.col("conv_id").alias("_of"), F.col("role").alias("speaker")).count(), "dialogue-speakers")
    own = F.col("role") == F.col("speaker")
    name = F.regexp_replace(F.replace("role", F.lit("<|"), F.lit("< |")), "[\\r\\n]+", " ")
    head = F.concat(F.lit(OPEN), F.when(own, "assistant").when(F.col("role") == "system", "system")
                    .when(F.col("role").isNull(), "user").otherwise(F.concat(F.lit("user name="), name)), F.lit("\n"))
    placed = (rows.join(first, F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn("_at", F.col("_n") - F.col("_first"))
              .join(speakers, F.col("conv_id").eqNullSafe(F.col("_of")))
              .select("conv_id", "speaker", (F.col("_at") / part_turns).cast("long").alias("part"),
                      F.struct("_at", F.coalesce(own, F.lit(False)).alias("own"), head.alias("head"), "said").alias("turn")))
    begin = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("masks"))
    masks = F.aggregate("_turns", begin, lambda a, t: F.struct(
        (a["end"] + F.length(t["head"]) + F.length(t["said"]) + len(CLOSE)).alias("end"),
        F.when(t["own"], F.array_append(a["masks"], F.struct((a["end"] + F.length(t["head"])).alias("start"),
                                                             (a["end"] + F.length(t["head"]) + F.length(t["said"])).alias("end"))))
        .otherwise(a["masks"]).alias("masks")))["masks"]
    text = F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["said"], F.lit(CLOSE))), "")
    return (placed.groupBy("conv_id", "speaker", "part").agg(F.sort_array(F.collect_list("turn")).alias("_turns"))
            .select("conv_id", "speaker", "part", text.alias("text"), masks.alias("masks"), F.size("_turns").alias("n_turns")))
