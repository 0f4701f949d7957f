"""Parse raw chat transcripts into canonical turns with a line-level hidden Markov model.

A line's hidden state is the speaker's role and whether the line starts a turn. Its observation is
a small set of features: the name and style of any candidate speaker marker, and the line's context.
Viterbi decoding combines these with the speaker transition probabilities, so it can infer the role
of an unknown name and ignore quoted markers.

Spark extracts the features, counts them to fit the model, and renders the turns. Each transcript is
one row, so parsing needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_position,
    array_prepend,
    array_repeat,
    arrays_zip,
    arrow_udf,
    btrim,
    call_function,
    coalesce,
    col,
    flatten,
    forall,
    format_string,
    get,
    inline,
    length,
    lit,
    log2,
    lower,
    ltrim,
    regexp_extract,
    replace,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    transform,
    when,
)

from claimloom.llm import batches
from claimloom.llm.columns import (
    bind,
    pack_rows,
    text_or_empty,
    unpack_rows,
    expand_struct,
)

# Common speaker names for each role.
SPEAKER_ALIASES = {
    "system": ("instruction", "instructions", "sys", "system"),
    "user": ("customer", "human", "me", "q", "question", "user"),
    "assistant": (
        "a",
        "agent",
        "ai",
        "answer",
        "assistant",
        "bot",
        "model",
        "response",
    ),
}
ROLES = tuple(SPEAKER_ALIASES)

# Speaker marker styles: "### User:", "**User:**", "[User]", "<|user|>" and "User:".
_NAME = r"(\p{L}[\p{L}\p{N}_]{0,19}(?: [\p{L}\p{N}_]{1,20})?)"
_TIME = r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
MARKERS = tuple(
    rf"^{_TIME}{style}(?: |$)"
    for style in (
        rf"#+ ?{_NAME}:",
        rf"\*\*{_NAME}(?::\*\*|\*\*:)",
        rf"\[{_NAME}\]:?",
        rf"<\|?{_NAME}\|?>",
        rf"{_NAME}:",
    )
)

# Format string for a turn; the arguments are its role and text.
CANONICAL_TURN = "<|im_start|>%s\n%s<|im_end|>\n"

# State 2r starts a turn of role r, and state 2r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)

# Cardinality of each line feature.
# - speaker: no marker, an unknown name, or an alias of each role
# - style: no marker, or a style that differs from or matches the transcript's first marker
# - layout: a marker inside a code fence, after a blank line, after other text, or a blank line
# - ending: a question mark, a full stop, or anything else
_FEATURE_SIZES = (2 + len(ROLES), 3, 4, 3)


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities. The last row of ``transitions`` is the initial state distribution."""

    transitions: np.ndarray
    emissions: np.ndarray


def _split_lines(transcript: Column | str) -> Column:
    return split(text_or_empty(transcript), "\r?\n")


def _is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _parse_marker(line: Column) -> Column:
    """Return a candidate speaker marker's ``style``, ``name`` and ``length``, or null if absent."""
    matches = (
        when(
            line.rlike(pattern),
            struct(
                lit(style).alias("style"),
                lower(regexp_extract(line, pattern, 1)).alias("name"),
                length(regexp_extract(line, pattern, 0)).alias("length"),
            ),
        )
        for style, pattern in enumerate(MARKERS)
    )
    return coalesce(*matches)


def _count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, by binary search."""

    def advance(count: Column, power: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), power)
        return when(get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    powers = sequence(log2(F.size(sorted_array) + 1).cast("int"), lit(0))
    return aggregate(powers, lit(0), advance)


def _encode_observations(lines: Column) -> Column:
    """Encode each line's features as a single integer."""

    def encode_line(markers: Column, context: Column, i: Column) -> Column:
        line, marker = lines[i], markers[i]
        first_style = context["style"]
        fences = context["fences"]
        aliases = enumerate(SPEAKER_ALIASES.values(), start=2)
        roles = (when(marker["name"].isin(*names), code) for code, names in aliases)
        speaker = when(marker.isNull(), 0).otherwise(coalesce(*roles, lit(1)))
        style = (
            when(marker.isNull(), 0)
            .when(marker["style"] == first_style, 2)
            .otherwise(1)
        )
        fences_before = _count_below(fences, i)
        layout = (
            when(_is_blank(line), 3)
            .when(
                marker.isNotNull()
                & (fences_before % 2 == 1)
                & (fences_before < F.size(fences)),
                0,
            )
            .when(coalesce(_is_blank(get(lines, i - 1)), lit(True)), 1)
            .otherwise(2)
        )
        ending = when(line.endswith("?"), 0).when(line.endswith("."), 1).otherwise(2)
        encoded = lit(0)
        for feature, size in zip((speaker, style, layout, ending), _FEATURE_SIZES):
            encoded = encoded * size + feature
        return encoded

    def encode_lines(markers: Column) -> Column:
        indices = sequence(lit(0), F.size(lines) - 1)
        context = struct(
            get(array_compact(markers), 0)["style"].alias("style"),
            F.filter(indices, lambda i: lines[i].startswith("```")).alias("fences"),
        )
        return bind(
            context,
            lambda ctx: transform(indices, lambda i: encode_line(markers, ctx, i)),
        )

    return bind(transform(lines, lambda line: _parse_marker(line)), encode_lines)


def _prior_counts() -> tuple[np.ndarray, list[np.ndarray]]:
    """Return pseudo-counts that encode transcript conventions, for when training data is scarce."""
    transitions = np.zeros((_NUM_STATES + 1, _NUM_STATES))
    next_speaker = [[0.1, 4, 0.5], [0.1, 0.3, 4], [0.1, 4, 0.3], [1, 4, 0.5]]
    for role, counts in enumerate(next_speaker):
        transitions[2 * role : 2 * role + 2, 0::2] = counts
    speaker, style, layout, ending = (
        np.ones((_NUM_STATES, size)) for size in _FEATURE_SIZES
    )
    for role in range(len(ROLES)):
        start_state = 2 * role
        continue_state = 2 * role + 1
        transitions[start_state : continue_state + 1, continue_state] = 5
        speaker[start_state], speaker[start_state, 2 + role] = [
            0.3,
            2,
            0.01,
            0.01,
            0.01,
        ], 8
        speaker[continue_state] = [10, 0.3, 0.05, 0.05, 0.05]
        style[start_state], style[continue_state] = [0.3, 0.2, 10], [10, 0.3, 0.2]
        layout[start_state], layout[continue_state] = [1e-6, 5, 5, 1e-6], [0.3, 1, 7, 2]
    return transitions, [speaker, style, layout, ending]


def _model_from_counts(counts: np.ndarray) -> TranscriptModel:
    """Build a model from the prior plus counts indexed by previous state, state and each feature."""

    def log_normalise(table: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            return np.log(table / table.sum(axis=1, keepdims=True))

    transitions, feature_priors = _prior_counts()
    axes = set(range(counts.ndim))
    feature_values = np.indices(_FEATURE_SIZES).reshape(len(_FEATURE_SIZES), -1)
    emissions = sum(
        log_normalise(prior + counts.sum(axis=tuple(axes - {1, 2 + i})))[
            :, feature_values[i]
        ]
        for i, prior in enumerate(feature_priors)
    )
    transitions += counts.sum(axis=tuple(axes - {0, 1}))
    return TranscriptModel(log_normalise(transitions), emissions.T)


def fit_transcript_model(examples: DataFrame | None = None) -> TranscriptModel:
    """Fit the HMM on labelled ``(transcript, turns)`` rows, or use only the prior if none are given.

    ``turns`` is an array of ``(role, n_lines)`` that must cover the transcript's lines in order.
    Rows with mismatched line counts or a role outside :data:`ROLES` are dropped.
    """
    counts = np.zeros((_NUM_STATES + 1, _NUM_STATES, np.prod(_FEATURE_SIZES)))
    if examples is not None:

        def turn_to_states(turn: Column) -> Column:
            start_state = 2 * (array_position(lit(list(ROLES)), turn["role"]) - 1)
            continue_states = array_repeat(
                start_state + 1, (turn["n_lines"] - 1).cast("int")
            )
            return array_prepend(continue_states, start_state)

        states = flatten(transform("turns", turn_to_states)).alias("states")
        observations = bind(_split_lines("transcript"), _encode_observations).alias(
            "seen"
        )
        aligned_df = expand_struct(
            examples.select("transcript", "turns"), struct(states, observations)
        ).filter(
            (F.size("states") == F.size("seen"))
            & forall("states", lambda state: state >= 0)
        )
        prev_states = F.slice(
            array_prepend("states", _NUM_STATES), 1, F.size("states")
        ).alias("before")
        lines_df = aligned_df.select(inline(arrays_zip(prev_states, "states", "seen")))
        for *index, count in lines_df.groupBy(*lines_df.columns).count().collect():
            counts[*index] = count
    return _model_from_counts(
        counts.reshape(_NUM_STATES + 1, _NUM_STATES, *_FEATURE_SIZES)
    )


def viterbi(
    observations: np.ndarray, offsets: np.ndarray, model: TranscriptModel
) -> np.ndarray:
    """Return each line's state on the most likely path, vectorised across transcripts."""
    starts, lengths = offsets[:-1], np.diff(offsets)
    starts_by_length = starts[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    steps = [
        starts_by_length[:n_active] + i for i, n_active in enumerate(active_counts)
    ]

    scores = model.emissions[observations]
    backpointers = np.zeros(scores.shape, np.int8)
    scores[starts] += model.transitions[-1]
    for indices in steps[1:]:
        path_scores = scores[indices - 1, :, None] + model.transitions[:-1]
        backpointers[indices] = path_scores.argmax(axis=1)
        scores[indices] += path_scores.max(axis=1)
    states = scores.argmax(axis=1).astype(np.int32)
    for indices in reversed(steps[1:]):
        states[indices - 1] = backpointers[indices, states[indices]]
    return states


def _build_turns(lines: Column, states: Column) -> Column:
    def build_turn(start: Column, next_start: Column) -> Column:
        # Look up lines by index, since each slice would copy the whole array first.
        turn_indices = sequence(start, coalesce(next_start, F.size(lines)) - 1)
        raw_text = array_join(transform(turn_indices, lambda i: lines[i]), "\n")
        content = substr(
            raw_text, coalesce(_parse_marker(lines[start])["length"], lit(0)) + 1
        )
        role = lit(list(ROLES))[shiftright(states[start], 1)]
        return struct(role.alias("role"), btrim(content, lit(" \t\r\n")).alias("text"))

    def split_into_turns(starts: Column) -> Column:
        return transform(starts, lambda start, i: build_turn(start, get(starts, i + 1)))

    indices = sequence(lit(0), F.size(lines) - 1)
    return bind(
        F.filter(indices, lambda i: (states[i] % 2 == 0) & ~_is_blank(lines[i])),
        split_into_turns,
    )


def render_turns(turns: Column | str, template: str = CANONICAL_TURN) -> Column:
    """Render ``(role, text)`` turns as one string, escaping ``<|`` to prevent delimiter injection."""

    def render(turn: Column) -> Column:
        text = replace(turn["text"], lit("<|"), lit("< |"))
        return format_string(template, turn["role"], text)

    return array_join(transform(turns, render), "")


def format_transcripts(
    transcripts: DataFrame, model: TranscriptModel | None = None
) -> DataFrame:
    """Parse each ``transcript``, adding its ``(role, text)`` ``turns`` and their ``rendered`` text.

    Markers and whitespace around a turn are removed; all other text is kept without truncation.
    Ties between paths go to the earlier role in :data:`ROLES`. A null or blank transcript has no
    turns and renders as an empty string. Duplicate rows get the same result. Other columns pass
    through, nulls included, unless an added column has the same name. Empty input gives empty output.
    """
    model = model or fit_transcript_model()

    @arrow_udf("array<int>")
    def decode_states(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for observations in arrays:
            offsets = batches.lengths_to_offsets(
                pc.list_value_length(observations).to_numpy()
            )
            yield batches.list_array(
                viterbi(observations.flatten().to_numpy(), offsets, model), offsets
            )

    lines = _split_lines(ltrim("transcript", lit(" \t\r\n"))).alias("lines")
    df = expand_struct(pack_rows(transcripts, "transcript"), struct(lines))
    df = expand_struct(df, struct(_encode_observations(col("lines")).alias("seen")))
    df = df.select("row", "lines", decode_states("seen").alias("states"))
    df = expand_struct(
        df, struct(_build_turns(col("lines"), col("states")).alias("turns"))
    )
    return unpack_rows(
        df.withColumn("rendered", render_turns("turns")), ["turns", "rendered"]
    )
