"""Chat formatting: apply a minimum-cost repair to each conversation's roles, then render it as ChatML."""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    trim,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallymill.llm.corpus import materialize_lookup
from tallymill.llm.role_repair import START, RepairStep, TurnRules, find_min_cost_paths
from tallymill.operators.ranking import with_rank

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_COLUMNS = ["turn", "role", "text"]
_PARTS_PER_BATCH = 256
_TRANSITION_COSTS_TYPE = pa.list_(
    pa.struct({"entry": pa.string(), "exit": pa.string(), "cost": pa.int64()})
)
_RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        **{
            name: pa.int64()
            for name in ("n_turns", "n_merged", "n_relabelled", "n_inserted", "cost")
        },
    }
)


def format_chats(
    turns: DataFrame, rules: TurnRules = TurnRules(), part_turns: int = 1024
) -> DataFrame:
    """Repair and render conversations from (``conv_id``, ``turn``, ``role``, ``text``) rows without dropping text.

    Output columns are conv_id, part, text (rendered), roles (of the turns that start in the part), n_turns
    (before repair), n_merged, n_relabelled, n_inserted and cost.

    Each conversation produces one row (part 0) unless it exceeds ``part_turns`` turns, in which case it is split
    into parts whose texts should be concatenated. The repair is still globally optimal, but no task holds more
    than a part.

    Roles are trimmed and lowercased. Turns are ordered by number (nulls first), then by role and text. Rows are
    deduplicated, null text is treated as empty, and rows with a null id form one conversation. Merged turns are
    separated by a blank line. Turn markers in the input text are escaped with a space after the '<', so that they
    cannot be mistaken for real markers.
    """
    text = regexp_replace(
        coalesce("text", lit("")), r"<(?=\|im_(start|end)\|>)", "< "
    ).alias("text")
    cleaned = turns.select(
        col("conv_id").cast("long"), "turn", lower(trim("role")).alias("role"), text
    )
    long_convs = materialize_lookup(
        cleaned.groupBy(col("conv_id").alias("long_id"))
        .count()
        .where(col("count") > part_turns)
    )
    is_long = col("conv_id").eqNullSafe(col("long_id"))
    sorted_turns = sort_array(collect_set(struct(*_TURN_COLUMNS))).alias("turns")

    short_convs = (
        cleaned.join(long_convs, is_long, "left_anti")
        .groupBy("conv_id")
        .agg(sorted_turns)
    )
    parts = short_convs.withColumns(
        {"part": lit(0), "is_last": lit(True), "entry": lit(START), "exit": lit(START)}
    )
    if not long_convs.isEmpty():
        ranked = with_rank(
            cleaned.join(long_convs, is_long, "left_semi").distinct(),
            _TURN_COLUMNS,
            by=["conv_id"],
        )
        long_parts = ranked.groupBy(
            "conv_id", expr(f"(rank - 1) div {part_turns}").alias("part")
        )
        long_parts = long_parts.agg(
            sorted_turns, F.max(col("rank") == col("n_ranked")).alias("is_last")
        )
        parts = parts.unionByName(_with_boundary_states(long_parts, rules))
    return _render(parts, rules)


def _with_boundary_states(parts: DataFrame, rules: TurnRules) -> DataFrame:
    """Add each part's ``entry`` and ``exit`` state on its conversation's minimum-cost path.

    Each part is reduced to its minimum transition cost between every pair of states. The same path search then
    runs over those transitions.
    """
    build_stages = _make_stage_builder(rules)

    def compute_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            transitions = [
                [
                    (entry, state, cost)
                    for entry in rules.follows
                    for state, (cost, _) in find_min_cost_paths(
                        entry, build_stages(part["roles"], part["is_last"])
                    ).items()
                ]
                for part in batch.to_pylist()
            ]
            yield batch.select(["conv_id", "part"]).append_column(
                "crossings", pa.array(transitions, _TRANSITION_COSTS_TYPE)
            )

    def resolve_boundaries(summaries: pa.Table) -> pa.Table:
        def group_by_entry(transitions: pa.ListScalar) -> dict:
            by_entry = defaultdict(list)
            for transition in transitions.as_py():
                by_entry[transition["entry"]].append(
                    (transition["cost"], transition["exit"], transition["exit"])
                )
            return by_entry

        summaries = summaries.sort_by("part")
        _, exits = find_min_cost_paths(
            START, map(group_by_entry, summaries["crossings"])
        )[START]
        return (
            summaries.drop("crossings")
            .append_column("entry", [[START, *exits[:-1]]])
            .append_column("exit", [exits])
        )

    roles = parts.select("conv_id", "part", "is_last", col("turns.role").alias("roles"))
    key_schema = "conv_id long, part long"
    summaries = roles.mapInArrow(
        compute_transitions,
        f"{key_schema}, crossings {from_arrow_type(_TRANSITION_COSTS_TYPE).simpleString()}",
    )
    boundaries = summaries.groupBy("conv_id").applyInArrow(
        resolve_boundaries, f"{key_schema}, entry string, exit string"
    )
    join_key = struct("conv_id", "part").alias("key")
    return (
        parts.select("*", join_key)
        .join(boundaries.select(join_key, "entry", "exit"), "key")
        .drop("key")
    )


def _make_stage_builder(rules: TurnRules):
    """Return a function mapping a part's roles to per-turn repair choices, plus an ending stage for the last part."""
    known = {role: rules.choices(role) for role in rules.roles}
    unknown = rules.choices(None)
    endings = rules.endings()
    return (
        lambda roles, is_last: [known.get(role, unknown) for role in roles]
        + [endings] * is_last
    )


def _render(parts: DataFrame, rules: TurnRules) -> DataFrame:
    build_stages = _make_stage_builder(rules)

    def repair_part(part: dict) -> dict:
        input_roles = [turn["role"] for turn in part["turns"]]
        cost, steps = find_min_cost_paths(
            part["entry"], build_stages(input_roles, part["is_last"])
        )[part["exit"]]
        closing_roles = steps.pop() if part["is_last"] else ()
        fragments = [
            *_iter_fragments(steps, [turn["text"] for turn in part["turns"]]),
            *((role, "") for role in closing_roles),
        ]
        text = "".join(_turn_prefix(role) + content for role, content in fragments)
        return {
            "conv_id": part["conv_id"],
            "part": part["part"],
            "text": (text if part["part"] else text.removeprefix(f"{TURN_END}\n"))
            + f"{TURN_END}\n" * part["is_last"],
            "roles": [role for role, _ in fragments if role],
            "n_turns": len(input_roles),
            "n_merged": sum(step.merged for step in steps),
            "n_relabelled": sum(
                step.role != role for step, role in zip(steps, input_roles, strict=True)
            ),
            "n_inserted": len(fragments) - len(input_roles),
            "cost": cost,
        }

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            yield pa.RecordBatch.from_pylist(
                list(map(repair_part, batch.to_pylist())), _RENDERED_SCHEMA
            )

    return parts.mapInArrow(render_batches, from_arrow_schema(_RENDERED_SCHEMA))


def _iter_fragments(
    steps: list[RepairStep], texts: list[str]
) -> Iterator[tuple[str | None, str]]:
    """Yield (role, text) pairs, including inserted turns. The role is None for text merged into the previous turn."""
    for step, text in zip(steps, texts, strict=True):
        yield from ((role, "") for role in step.inserted)
        yield None if step.merged else step.role, text


def _turn_prefix(role: str | None) -> str:
    return f"{TURN_END}\n{TURN_START}{role}\n" if role else "\n\n"


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _PARTS_PER_BATCH)
            for start in range(0, len(batch), _PARTS_PER_BATCH)
        )
