"""Link tool calls to their results and write both as canonical chat lines.

Input is one row per tool message: ``conv_id``, ``turn`` and ``slot`` (its place in the turn),
``kind`` ('call' or 'result'), ``call_id``, ``name``, ``payload`` (the arguments
or the result, JSON text) and ``after`` (the identifier of a call whose result
this call uses, or null).

Calls and results meet in a hash join by conversation and identifier. Order is
topological: a call follows all results of the call named by ``after``, and a result
follows its call, even where the log has them the other way round; otherwise the log's
order stays. Arguments are checked against the tool's parameters. Everything
runs on Spark's own functions, and a conversation is never gathered in one row
or task.

Defined results for odd input: repeated rows count once; of several calls with
one identifier the first in the log is linked and the others are 'repeated';
results without a call are 'orphan', calls without a result 'open'; a null
identifier links with nothing; an ``after`` that names no call is ignored; calls
that wait for each other in a circle are marked 'circular' and keep the log's
order. Payloads that are not JSON are written as null with ``valid`` false.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medalgrid.session import cut_lineage

KEY = ["conv_id", "call_id"]
COLUMNS = ["conv_id", "turn", "slot", "kind", "call_id", "name", "payload", "after"]

#: Sign, whole part, fraction and exponent of a JSON number.
JSON_NUMBER = r"^(-?)(0|[1-9][0-9]*+)(?:\.([0-9]++))?(?:[eE]([+-]?[0-9]++))?$"
#: A string, a run of characters that may form a number, or any other character of JSON text.
JSON_PIECE = r'"(?:[^"\\]|\\[\s\S])*+"|[0-9eE.+-]++|[^"0-9eE.+-]++|"'
#: A character reserved for private use, which JSON text hardly ever holds.
NUMBER_MARK = "\ue000"
PLAIN_ZEROS = 30

#: The names of Spark's types for parsed values, by JSON type.
TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE", "FLOAT"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
}


def _first_calls(messages: DataFrame) -> DataFrame:
    """The earliest call of each identifier."""
    calls = messages.where((F.col("kind") == "call") & F.col("call_id").isNotNull() & F.col("conv_id").isNotNull())
    return calls.groupBy(*KEY).agg(F.min(F.struct("turn", "slot", "name", "payload", "after")).alias("first")).select(*KEY, "first.*")


def order_calls(calls: DataFrame) -> DataFrame:
    """Give each call (``conv_id``, ``call_id``, ``turn``, ``slot``, ``after``, ``answered``) its place in the order.

    ``answered`` is the (turn, slot) of the call's last result, or null. ``place`` is
    (turn, slot, steps): a call's own log position, or that of the latest call or result
    it waits for with the number of steps since. Each round follows pointers
    twice as far, so a chain of n calls takes log2(n) rounds.
    """
    no_steps = F.lit(0).cast("long").alias("steps")
    own = F.struct("turn", "slot", no_steps)
    answer = F.when(F.col("answered").isNotNull(), F.struct(F.col("answered.turn").alias("turn"), F.col("answered.slot").alias("slot"), no_steps))
    # Until the last step a place tells when a call and its results are all done.
    links = calls.select(*KEY, F.greatest(own, answer).alias("place"), "after", F.lit(1).cast("long").alias("jump"))
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    links = (
        links.join(known, ["conv_id", "after"], "left")
        .withColumn("after", F.when(F.col("known"), F.col("after")))
        .drop("known")
    )
    links = cut_lineage(links)
    total = links.count()
    reach = 1
    while reach <= 2 * total and not links.where(F.col("after").isNotNull()).isEmpty():
        above = links.select(
            "conv_id",
            F.col("call_id").alias("after"),
            F.col("place").alias("above"),
            F.col("after").alias("next"),
            F.col("jump").alias("further"),
        )
        inherited = F.struct(
            F.col("above.turn").alias("turn"), F.col("above.slot").alias("slot"), (F.col("above.steps") + F.col("jump")).alias("steps")
        )
        links = cut_lineage(
            links.join(above, ["conv_id", "after"], "left").select(
                *KEY,
                F.greatest("place", inherited).alias("place"),
                F.col("next").alias("after"),
                (F.col("jump") + F.coalesce("further", F.lit(0))).alias("jump"),
            )
        )
        reach *= 2
    waits = links.select("conv_id", F.col("call_id").alias("before"), F.col("place").alias("done"))
    next_step = F.struct(F.col("done.turn").alias("turn"), F.col("done.slot").alias("slot"), (F.col("done.steps") + 1).alias("steps"))
    circular = F.col("after").isNotNull()
    return (
        calls.select(*KEY, own.alias("own"), F.col("after").alias("before"))
        .join(links.select(*KEY, "after"), KEY)
        .join(waits, ["conv_id", "before"], "left")
        .select(*KEY, F.when(circular, F.col("own")).otherwise(F.greatest("own", F.when(F.col("done").isNotNull(), next_step))).alias("place"), circular.alias("circular"))
    )


def _plain_number(number: Column) -> Column:
    """A JSON number's exact value, written in one way: ``1e2`` and ``100.0`` both as ``100``.

    All digits stay. Numbers of more than ``PLAIN_ZEROS`` zeros before or after their digits
    are written as a whole number and a power of ten.
    """
    parts = [F.regexp_extract(number, JSON_NUMBER, at) for at in range(1, 5)]
    digits = F.regexp_replace(F.concat(parts[1], parts[2]), "^0+", "")
    short = F.regexp_replace(digits, "0+$", "")
    power = F.coalesce(parts[3].try_cast("int"), F.lit(0)).cast("long") - F.length(parts[2]) + F.length(digits) - F.length(short)
    point = F.length(short) + power
    text = (
        F.when(short == "", "0")
        .when((power >= 0) & (power <= PLAIN_ZEROS), F.concat(short, F.repeat(F.lit("0"), power.cast("int"))))
        .when((power < 0) & (point > 0), F.concat(F.left(short, point.cast("int")), F.lit("."), F.substring(short, point.cast("int") + 1, F.length(short))))
        .when((power < 0) & (point >= -PLAIN_ZEROS), F.concat(F.lit("0."), F.repeat(F.lit("0"), (-point).cast("int")), short))
        .otherwise(F.concat(short, F.lit("e"), power.cast("string")))
    )
    huge = (parts[3] != "") & parts[3].try_cast("int").isNull()
    return F.when(huge, number).otherwise(F.concat(F.when(short == "", "").otherwise(parts[0]), text))


def _with_numbers_as_text(payload: Column) -> Column:
    """JSON text with every number as a string that starts with ``NUMBER_MARK``; other strings never do.

    A parser would round numbers of many digits. Strings that begin with the mark get a second one.
    """
    piece = F.regexp_extract_all(payload, F.lit(JSON_PIECE), F.lit(0))
    marked = F.transform(piece, lambda p: (
        F.when(p.rlike(JSON_NUMBER), F.concat(F.lit(f'"{NUMBER_MARK}'), _plain_number(p), F.lit('"')))
        .when(p.startswith(f'"{NUMBER_MARK}'), F.concat(F.lit(f'"{NUMBER_MARK}'), F.substring(p, F.lit(2), F.length(p))))
        .otherwise(p)
    ))
    return F.array_join(marked, "")


def _with_numbers(line: Column) -> Column:
    """Undo the marks of :func:`_with_numbers_as_text` in the written line."""
    numbers = F.regexp_replace(line, rf'(?<!\\)"{NUMBER_MARK}(-?[0-9][0-9.eE+-]*)"', "$1")
    return F.regexp_replace(numbers, rf'(?<!\\)"{NUMBER_MARK}{NUMBER_MARK}', f'"{NUMBER_MARK}')


def _argument_valid(kinds: Column, parameter: Column) -> Column:
    """Whether one declared parameter is there if required, and has its type."""
    kind = F.regexp_extract(F.element_at(kinds, parameter["name"]), "^[A-Z]+", 0)
    right = reduce(lambda found, item: found | ((parameter["type"] == item[0]) & kind.isin(item[1])), TYPES.items(), F.lit(False))
    return F.when(kind.isNull(), ~parameter["required"]).otherwise(right)


def check_arguments(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add ``valid``: arguments are a JSON object that keeps to the tool's parameters.

    ``schemas`` has one row per tool: ``name`` and ``parameters``, a list of
    {``name``, ``type``, ``required``} with the JSON type names 'string', 'integer',
    'number', 'boolean', 'array' and 'object'. Undeclared arguments and unknown
    tools are not valid.
    """
    kinds = F.expr("transform_values(try_cast(_parsed AS map<string, variant>), (key, value) -> schema_of_variant(value))")
    typed = calls.withColumn("_parsed", F.try_parse_json("payload")).withColumn("_kinds", kinds)
    tools = schemas.dropDuplicates(["name"]).select("name", "parameters")
    declared = F.transform("parameters", lambda p: p["name"])
    return (
        typed.join(tools, "name", "left")
        .withColumn(
            "valid",
            F.coalesce(
                F.forall("parameters", lambda p: _argument_valid(F.col("_kinds"), p))
                & (F.size(F.array_except(F.map_keys("_kinds"), declared)) == 0),
                F.lit(False),
            ),
        )
        .drop("_parsed", "_kinds", "parameters")
    )


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool message with its partner, place in the order and canonical line.

    ``line`` is compact JSON with keys in sorted order at every level and equal numbers
    written alike, with all their digits. Sort by
    ``conv_id``, ``place`` to read a conversation in topological order.
    """
    messages = cut_lineage(messages.select(*COLUMNS).distinct())
    first = cut_lineage(_first_calls(messages))
    answered = messages.where(F.col("kind") == "result").groupBy(*KEY).agg(
        F.count("*").alias("n_results"), F.max(F.struct("turn", "slot")).alias("answered")
    )
    checked = check_arguments(first, schemas)
    ordered = checked.join(order_calls(first.join(answered, KEY, "left")), KEY).withColumnsRenamed({"turn": "call_turn", "slot": "call_slot", "name": "tool"})
    partners = ordered.drop("payload", "after").join(answered, KEY, "left")

    is_call = F.col("kind") == "call"
    linked = F.col("call_turn").isNotNull()
    is_first = (F.col("turn") == F.col("call_turn")) & (F.col("slot") == F.col("call_slot"))
    status = (
        F.when(~linked, F.when(is_call, "open").otherwise("orphan"))
        .when(is_call & ~is_first, "repeated")
        .when(F.col("circular"), "circular")
        .when(is_call & F.col("n_results").isNull(), "open")
        .otherwise("linked")
    )
    own = F.struct("turn", "slot", F.lit(0).cast("long").alias("steps"))
    moved = linked & (~is_call | is_first)
    place = F.when(moved, F.greatest(F.col("place"), F.when(~is_call, own))).otherwise(own)
    body = F.when(F.try_parse_json("payload").isNotNull(), F.try_parse_json(_with_numbers_as_text(F.col("payload"))))
    unmarked = lambda text: F.regexp_replace(text, f"^{NUMBER_MARK}", NUMBER_MARK * 2)
    line = F.to_json(
        F.struct(
            F.when(is_call, body).alias("arguments"),
            unmarked(F.col("call_id")).alias("id"),
            unmarked(F.coalesce("tool", "name")).alias("name"),
            F.when(~is_call, body).alias("result"),
            F.col("kind").alias("type"),
        )
    )
    return (
        messages.join(partners, KEY, "left")
        .select(
            "conv_id",
            "turn",
            "slot",
            "kind",
            "call_id",
            F.struct(place.alias("at"), F.when(is_call, 0).otherwise(1).alias("part"), "turn", "slot").alias("place"),
            status.alias("status"),
            F.when(is_call, F.coalesce("valid", F.lit(False))).otherwise(body.isNotNull()).alias("valid"),
            _with_numbers(line).alias("line"),
        )
    )
