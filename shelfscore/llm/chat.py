"""Convert multi-party conversations into training dialogues, one from each participant's perspective."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscore.llm.columns import running_totals
from shelfscore.llm.steps import store
from shelfscore.runtime.scratch import delete_materialized

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"


def rotate_perspectives(turns: DataFrame, max_turns: int = 256) -> DataFrame:
    """Render the (conv_id, turn, role, text) rows of each conversation once per participant.

    Every role except ``system`` is a participant. In a participant's dialogue, their turns use the assistant
    role and other participants are users named by their role. ``loss_spans`` marks the training targets: the
    participant's texts including their end tokens, as (start, end) code point offsets.

    Conversations are split into sections of ``max_turns`` turn numbers, so that a very long one never ends up
    in a single row or task. Concatenating the sections in (first_turn, piece) order gives the full dialogue.
    ``piece`` is 0 unless so many rows share turn numbers that a section has to be split further.

    Returns (conv_id, speaker, first_turn, piece, n_turns, text, loss_spans). Rows are deduplicated, and ties
    on turn number are ordered by role and text. Null turns form a leading section, a null role becomes
    ``unknown``, null text becomes empty, and rows with a null conv_id form one conversation. Texts are never
    truncated, and "<|" is escaped as "< |" to prevent special token injection. Other columns are ignored.
    Empty input and conversations without participants produce no rows.
    """
    cleaned_turns = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_SPEAKER)).alias("role"),
        _escape_special_tokens(F.coalesce("text", F.lit(""))).alias("text"),
    )
    speakers = store(
        cleaned_turns.filter(F.col("role") != SYSTEM)
        .selectExpr("conv_id AS spoken_in", "role AS speaker")
        .distinct(),
        "speakers",
    )
    speaker_sections = _split_into_sections(cleaned_turns, max_turns).join(
        speakers, F.col("conv_id").eqNullSafe(F.col("spoken_in"))
    )
    rendered = speaker_sections.withColumn(
        "rendered",
        F.transform("turns", lambda turn: _render_turn(turn, F.col("speaker"))),
    )

    def build_loss_span(turn: Column, end: Column) -> Column:
        start = end - 1 - len(TURN_END) - F.length(turn["text"])
        return F.when(
            turn["role"] == F.col("speaker"),
            F.struct(start.alias("start"), (end - 1).alias("end")),
        )

    end_offsets = running_totals(F.transform("rendered", lambda text: F.length(text)))
    return rendered.select(
        "conv_id",
        "speaker",
        "first_turn",
        "piece",
        F.size("turns").alias("n_turns"),
        F.array_join("rendered", "").alias("text"),
        F.array_compact(F.zip_with("turns", end_offsets, build_loss_span)).alias(
            "loss_spans"
        ),
    )


def with_token_masks(dialogues: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``tokens`` column with each dialogue's token ``ids`` and a ``mask`` marking those in a loss span.

    ``tokenizer_path`` points to a ``tokenizers`` library file. Both ChatML special tokens get dedicated ids.
    """
    tokenizer_json = Tokenizer.from_file(str(tokenizer_path)).to_str()

    @F.arrow_udf("ids array<int>, mask array<boolean>")
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.add_special_tokens([TURN_START, TURN_END])
        tokenizer.no_truncation()
        for texts, spans in batches:
            encoded = [
                _encode_with_mask(tokenizer, *dialogue)
                for dialogue in zip(texts.to_pylist(), spans.to_pylist())
            ]
            yield pa.array(
                encoded,
                pa.struct({"ids": pa.list_(pa.int32()), "mask": pa.list_(pa.bool_())}),
            )

    return dialogues.withColumn("tokens", encode("text", "loss_spans"))


def _encode_with_mask(tokenizer: Tokenizer, text: str, spans: list[dict]) -> dict:
    """Encode masked and unmasked segments separately, so that no token crosses a span boundary."""
    boundaries = [
        0,
        *(span[field] for span in spans for field in ("start", "end")),
        len(text),
    ]
    segments = [
        tokenizer.encode(text[a:b], add_special_tokens=False).ids
        for a, b in zip(boundaries, boundaries[1:])
    ]
    mask = np.repeat(np.arange(len(segments)) % 2 == 1, [len(ids) for ids in segments])
    return {"ids": [token for ids in segments for token in ids], "mask": mask}


def _split_into_sections(turns: DataFrame, max_turns: int) -> DataFrame:
    """Group turns into (conv_id, first_turn, piece, turns). Split oversized sections by turn number, then by hash."""
    section_start = F.col("turn") - F.pmod("turn", F.lit(max_turns))
    keyed_turns = turns.withColumn(
        "key", F.struct("conv_id", section_start.alias("section"))
    )
    n_pieces = F.ceil(F.count("*") / (2 * max_turns)).alias("pieces")
    oversized_sections = store(
        keyed_turns.groupBy("key").agg(n_pieces).filter("pieces > 1"),
        "crowded-sections",
    )
    grouped = keyed_turns.join(oversized_sections, "key", "left").groupBy(
        "conv_id",
        F.when(F.isnull("pieces"), section_start)
        .otherwise(F.col("turn"))
        .alias("first_turn"),
        F.coalesce(F.pmod(F.xxhash64("role", "text"), "pieces"), F.lit(0)).alias(
            "piece"
        ),
    )
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    sections = store(grouped.agg(sorted_turns.alias("turns")), "sections")
    delete_materialized(oversized_sections)
    return sections


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _render_turn(turn: Column, speaker: Column) -> Column:
    name = F.regexp_replace(_escape_special_tokens(turn["role"]), r"\s+", "_")
    header = (
        F.when(turn["role"] == speaker, "assistant")
        .when(turn["role"] == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.concat(
        F.lit(TURN_START), header, F.lit("\n"), turn["text"], F.lit(TURN_END + "\n")
    )
