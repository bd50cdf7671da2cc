"""Turning messages that quote each other into plain conversations in reply order. All is SQL.

Messages have a `conv_id`, a whole-number `turn`, a `role` and a `text`. As in mail and on forums, a
line that starts with `>` is quoted, and each further `>` is one level deeper. Quotes tell which
message is being answered, but a model should not learn to repeat them.

The messages are read and parsed once. No step gathers more than a bounded part of a conversation,
so one of them may hold any share of the table.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    inline,
    sort_array,
    struct,
)

from epipanel.functions.parsing import with_pushdown_barrier
from epipanel.llm.corpus import store
from epipanel.llm.expressions import let, prefix_scan
from epipanel.operators.skew import find_hot_keys, salted_join

MESSAGE = ["conv_id", "turn"]

# A quoted passage is linked if at least this share of its letters is found in earlier messages.
MIN_FOUND_SHARE = 0.5

_MARKS = r"^[ \t]*+>[> \t]*+"
# How the line before a quote ends in English, German, French and Spanish mail programs.
_ATTRIBUTION = r"(?iu)\b(wrote|writes|schrieb[^:]{0,80}|a écrit|escribió)\h?:\s*$"


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per quoted passage: its message, its `place` there, its `depth` and `source` turn.

    Passages are compared sentence by sentence, by the hashes of their letters and digits in lower
    case, so rewrapping or shortening a quote does no harm. A sentence belongs to the first message
    of its conversation that has it unquoted. The source is the earlier message that owns most of
    the passage, on a tie the later one, and null if too little of the passage is found.
    """
    return _link_passages_to_sources(_parse_messages(messages))


def build_conversations(messages: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Lines of replies, in each of which every message answers the one before it.

    A message answers the source of its shallowest linked quote, the first of several; without one,
    the turn just before it. The first answer to a message continues its `branch`. Any later answer
    starts a branch of its own, named by its turn, and so does a message after a gap in the turns.

    Gives `conv_id`, `branch`, `part`, the `messages` with their `turn`, `reply_to`, `role` and
    `text`, and a ChatML `transcript`. Quotes and their "... wrote:" lines are gone, except within
    code fences. A new part starts every `turns_per_part` turns, which bounds a row.

    A message without a conversation or turn has no place and is left out. A null text is empty and
    a null role is "unknown". Rows with the same conversation and turn are one message, with the
    greatest of their texts and the quotes of all. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn")
    parsed = _parse_messages(messages)
    part = expr(f"turn div {turns_per_part}")
    # A union and an aggregation instead of a join, so that the texts are shuffled only once.
    threaded = (
        parsed.select(*MESSAGE, "said")
        .unionByName(
            _assign_branches(_resolve_replies(parsed), part), allowMissingColumns=True
        )
        .withColumn("part", part)
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn")
        .agg(*(F.max(name).alias(name) for name in ("said", "reply_to", "branch")))
    )
    in_order = expr(
        "sort_array(collect_list(struct(turn, reply_to, said.role, said.text)))"
    )
    chat_ml = r"concat('<|im_start|>', m.role, '\n', m.text, '<|im_end|>\n')"
    return (
        threaded.groupBy("conv_id", "branch", "part")
        .agg(in_order.alias("messages"))
        .withColumn(
            "transcript", expr(f"array_join(transform(messages, m -> {chat_ml}), '')")
        )
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """What each message `said` itself, and the hashed `sentences` of all its passages."""
    placed = messages.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "nvl(role, 'unknown') AS role",
        "nvl(text, '') AS text",
    ).dropna(subset=MESSAGE)
    own_passages = "filter(passages, passage -> passage.depth = 0).text"
    unquoted = rf"btrim(array_join({own_passages}, '\n'), ' \t\n')"
    normalized = r"""transform(
        split(lower(passage.text), r'[.!?]\s+|\n\s*\n'),
        sentence -> regexp_replace(sentence, r'[^\p{L}\p{N}]+', ''))"""
    hashed = f"""transform(array_remove({normalized}, ''), letters -> named_struct(
        'place', place, 'depth', passage.depth,
        'sentence', xxhash64(letters), 'n_letters', length(letters)))"""
    parsed = placed.withColumn(
        "passages", with_pushdown_barrier(expr(_split_passages("text")))
    ).selectExpr(
        *MESSAGE,
        f"struct(if(text RLIKE r'(?m){_MARKS}', {unquoted}, text) AS text, role) AS said",
        f"flatten(transform(passages, (passage, place) -> {hashed})) AS sentences",
    )
    return store(parsed, "parsed-messages")


def _split_passages(text: str) -> str:
    """A text's runs of lines of one quote `depth`, each as `text` without marks or attribution."""
    depth = f"length(regexp_replace(regexp_extract(line, r'{_MARKS}', 0), '[^>]', ''))"
    next_depth = "nvl(get(depths, i + if(trim(get(lines, i + 1)) = '', 2, 1)), 0)"
    body = f"""CASE WHEN {next_depth} > depths[i] AND line RLIKE r'{_ATTRIBUTION}' THEN NULL
        WHEN depths[i] > 0 THEN regexp_replace(line, r'{_MARKS}', '') ELSE line END"""
    n_lines = "nvl(get(firsts, i + 1), size(lines)) - first"
    parsed = let(
        rf"""transform(firsts, (first, i) -> named_struct(
            'depth', depths[first],
            'text', array_join(slice(bodies, first + 1, {n_lines}), '\n')))""",
        lines=rf"split({text}, r'\r\n?|\n')",
        is_fence="transform(lines, line -> int(startswith(ltrim(line), '```')))",
        n_fences=prefix_scan("is_fence"),
        depths=f"transform(lines, (line, i) -> if(n_fences[i] % 2 = 1, 0, {depth}))",
        bodies=f"transform(lines, (line, i) -> {body})",
        firsts="filter(sequence(0, size(lines) - 1), i -> i = 0 OR depths[i] != depths[i - 1])",
    )
    return f"if(contains({text}, '>'), {parsed}, array(named_struct('depth', 0, 'text', {text})))"


def _link_passages_to_sources(parsed: DataFrame) -> DataFrame:
    """The rows of `link_quotations`. Each quoted sentence votes for its owner with its letters."""
    key = ["conv_id", "sentence"]
    sentences = parsed.select(*MESSAGE, inline("sentences"))
    owners = (
        sentences.filter("depth = 0").groupBy(*key).agg(F.min("turn").alias("source"))
    )
    quoted = sentences.filter("depth > 0")
    # Only a hot conversation can have a hot sentence, so no other's are shuffled to be counted.
    crowded = quoted.join(
        broadcast(find_hot_keys(quoted, ["conv_id"])), "conv_id", "left_semi"
    )
    votes = (
        salted_join(
            quoted,
            owners,
            key,
            salt_by="turn",
            how="left",
            hot=find_hot_keys(crowded, key),
        )
        .withColumn("source", expr("if(source < turn, source, NULL)"))
        .groupBy(*MESSAGE, "place", "depth", "source")
        .agg(F.sum("n_letters").alias("n_letters"))
        .withColumn("n_found", expr("if(source IS NULL, 0, n_letters)"))
    )
    is_found = f"sum(n_found) >= {MIN_FOUND_SHARE} * sum(n_letters)"
    source = expr(f"if({is_found}, max_by(source, (n_found, source)), NULL) AS source")
    return votes.groupBy(*MESSAGE, "place", "depth").agg(source)


def _resolve_replies(parsed: DataFrame) -> DataFrame:
    """Each message with the turn that it answers, `reply_to`; null if there is no such message."""
    quoted = (
        _link_passages_to_sources(parsed).filter("source IS NOT NULL").groupBy(*MESSAGE)
    )
    quoted = quoted.agg(expr("min_by(source, (depth, place)) AS quoted"))
    turns = parsed.select(*MESSAGE).distinct()
    following = turns.selectExpr(
        "conv_id", "try_add(turn, 1) AS turn", "turn AS previous"
    )
    replies = turns.join(quoted, MESSAGE, "left").join(following, MESSAGE, "left")
    return store(
        replies.selectExpr(*MESSAGE, "nvl(quoted, previous) AS reply_to"), "replies"
    )


def _assign_branches(replies: DataFrame, part: Column) -> DataFrame:
    """Add each message's `branch`, the first turn of its line of replies.

    A message points at an earlier one of its line. Pointers are first followed within each `part`,
    which settles most conversations. In each pass a message then takes over its target's pointer,
    so a line through n parts takes log2(n) passes. Only the messages of one part can point at the
    same target, so no key is hot.
    """
    firsts = replies.filter("reply_to IS NOT NULL").groupBy("conv_id", "reply_to")
    firsts = firsts.agg(F.min("turn").alias("turn")).withColumnRenamed(
        "reply_to", "branch"
    )
    pointers = replies.join(firsts, MESSAGE, "left").selectExpr(
        *MESSAGE,
        "reply_to",
        "nvl(branch, turn) AS branch",
        "branch IS NULL AS is_settled",
    )
    passes = [store(_resolve_local_pointers(pointers, part), "branches")]
    while not (unsettled := passes[-1].filter("NOT is_settled")).isEmpty():
        known = reduce(
            DataFrame.union, (table.filter("is_settled") for table in passes), unsettled
        )
        further = known.selectExpr(
            "conv_id", "turn AS branch", "branch AS further", "is_settled"
        )
        pointers = unsettled.drop("is_settled").join(further, ["conv_id", "branch"])
        pointers = pointers.selectExpr(
            *MESSAGE, "reply_to", "further AS branch", "is_settled"
        )
        passes.append(store(pointers, "branches"))
    return reduce(DataFrame.union, passes).filter("is_settled").drop("is_settled")


def _resolve_local_pointers(pointers: DataFrame, part: Column) -> DataFrame:
    """Follow each pointer until it is settled or leaves its part of the conversation."""
    taken_over = let(
        """named_struct(
            'turn', own.turn, 'reply_to', own.reply_to, 'branch', nvl(target.branch, own.branch),
            'is_settled', nvl(target.is_settled, own.is_settled))""",
        target="get(done, int(array_position(turns, own.branch)) - 1)",
    )
    followed = let(
        f"aggregate(rows, slice(rows, 1, 0), (done, own) -> array_append(done, {taken_over}))",
        turns="rows.turn",
    )
    ordered = sort_array(
        collect_list(struct("turn", "reply_to", "branch", "is_settled"))
    )
    parts = pointers.groupBy("conv_id", part).agg(ordered.alias("rows"))
    return parts.selectExpr("conv_id", f"inline({followed})")
