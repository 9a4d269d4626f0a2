"""Chat messages from tool calls and their results.

Calls and results are logged apart and in any order. They are linked by their
identifiers, ordered so that a result follows its call and a call follows the
call whose result it uses, checked against the tools' parameters, and written
as canonical JSON: keys sorted, no white space, one text for equal numbers.

All steps are joins and aggregations keyed by conversation and call, so a very
long conversation is spread over many tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How the types of a tool's parameters show in a parsed JSON value.
JSON_TYPES = {"string": "^STRING$", "integer": "^BIGINT$|^DECIMAL\\(\\d+,0\\)$", "number": "^(BIGINT|DOUBLE|DECIMAL.*)$",
              "boolean": "^BOOLEAN$", "array": "^ARRAY<", "object": "^OBJECT<"}


# Stand-ins for escaped characters; JSON texts hold no control characters.
_BACKSLASH, _QUOTE = "\x01", "\x02"


def _plain_number(number: Column) -> Column:
    """A number without exponent and without zeros after its last decimal: 1.5E3 as 1500, 100.0 as 100."""
    sign = F.when(number.startswith("-"), "-").otherwise("")
    lead, decimals, exponent = (F.regexp_extract(number, r"^-?([0-9]+)\.([0-9]*?)0*E(-?[0-9]+)$", i) for i in (1, 2, 3))
    shift = exponent.try_cast("int")
    missing = F.repeat(F.lit("0"), shift - F.length(decimals))
    expanded = (F.when(shift < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -shift - 1), lead, decimals))
                .when(shift >= F.length(decimals), F.concat(lead, decimals, missing))
                .otherwise(F.concat(lead, F.substring(decimals, F.lit(1), shift), F.lit("."), F.substring(decimals, shift + 1, F.length(decimals)))))
    plain = F.when(number.contains("E"), F.concat(sign, expanded)).otherwise(F.regexp_replace(number, r"\.0+$", ""))
    return F.when(plain == "-0", "0").otherwise(plain)


def plain_numbers(json: Column) -> Column:
    """JSON text without white space, with equal numbers written alike; strings stay as they are."""
    def outside(piece: Column) -> Column:
        tokens = F.regexp_extract_all(piece, F.lit("[-+.0-9E]+|[^-+.0-9E]+"), F.lit(0))
        return F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(r"E|\.0$"), _plain_number(t)).otherwise(t)), "")

    marked = F.replace(F.replace(json, F.lit("\\\\"), F.lit(_BACKSLASH)), F.lit('\\"'), F.lit(_QUOTE))
    pieces = F.transform(F.split(marked, '"', -1), lambda piece, i: F.when(i % 2 == 0, outside(piece)).otherwise(piece))
    plain = F.replace(F.replace(F.array_join(pieces, '"'), F.lit(_QUOTE), F.lit('\\"')), F.lit(_BACKSLASH), F.lit("\\\\"))
    return F.when(json.rlike(r"[0-9]E-?[0-9]|[0-9]\.0([^0-9]|$)"), plain).otherwise(json)


def canonical_json(value: Column) -> Column:
    """The same JSON value with sorted keys, no white space and plain numbers; null if it is not valid JSON."""
    return plain_numbers(F.to_json(F.try_parse_json(value)))


def chat_messages(calls: DataFrame, results: DataFrame, tools: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """One row per message: ``conv_id``, ``ready``, ``step``, ``turn``, ``call_id``, ``role``, ``message``, ``problems``.

    ``calls``: conv_id, call_id, parent_id (the call whose result it uses, or
    null), turn, name, arguments (JSON). ``results``: conv_id, call_id, turn,
    content. ``tools``: name, parameter, type, required; one row per parameter.
    ``others``: conv_id, turn, role, content of messages that are neither, such
    as system prompts and opening questions.

    Sorted by ready, step, turn and call_id, a conversation is in topological
    order, and in order of its turns wherever that allows it. ``ready`` is the
    latest turn among a message and all it builds on. A call has an even step,
    twice the length of its chain of parents, and its result the step after.
    Other messages depend on no call and have step -1, each row one message
    without a call id. ``problems`` lists what is wrong: ``unknown tool``,
    ``invalid json``, ``missing``, ``unexpected`` or ``mistyped`` arguments,
    ``no result``, ``no call``, ``unknown parent``, ``cyclic parents``.
    A call or result sent again counts once, the one of the earliest turn.
    Results without a call have step null. Rows with a null conversation or
    call id cannot be linked and are kept with the problem ``no id``. Other columns are ignored.
    """
    keys = ["conv_id", "call_id"]
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    call_fields, result_fields = ["turn", "parent_id", "name", "arguments"], ["turn", "content"]
    linkable = _earliest(calls.where(named), keys, call_fields)
    answers = _earliest(results.where(named), keys, result_fields)

    answered = linkable.join(answers.select(*keys, F.col("turn").alias("answer_turn")), keys, "left")
    chained = linkable.join(chain_lengths(answered.select(*keys, "parent_id", F.greatest("turn", "answer_turn").alias("done"))), keys)
    chained = chained.withColumn("ready", F.greatest("ready", "turn"))
    loose = calls.where(~named).select(*keys, *call_fields, F.lit(None).cast("int").alias("depth"), F.col("turn").alias("ready"),
                                       F.array(F.lit("no id")).alias("chain_problems"))
    links = answers.select(*keys, F.lit(True).alias("answered"))
    all_calls = (chained.join(links, keys, "left").withColumn(
        "chain_problems", F.when(F.col("answered").isNull(), F.array_append("chain_problems", F.lit("no result")))
        .otherwise(F.col("chain_problems"))).drop("answered").unionByName(loose))
    all_calls = all_calls.withColumn("arguments", F.coalesce(canonical_json(F.col("arguments")), "arguments"))
    sent = _validated(all_calls, tools).select(
        "conv_id", "ready", (2 * F.col("depth")).alias("step"), "turn", "call_id", F.lit("assistant").alias("role"),
        plain_numbers(F.to_json(F.struct(
            F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.struct(F.col("arguments").alias("raw")))).alias("arguments"),
            F.col("call_id").alias("id"), "name", F.lit("assistant").alias("role")))).alias("message"),
        F.concat("chain_problems", "argument_problems").alias("problems"))

    returned = (answers.join(chained.select(*keys, "depth", "ready", F.lit(True).alias("called")), keys, "left")
                .withColumn("ready", F.greatest("ready", "turn"))
                .withColumn("problems", F.when(F.col("called").isNull(), F.array(F.lit("no call")))
                            .otherwise(F.expr("cast(array() as array<string>)"))).drop("called")
                .unionByName(results.where(~named).select(*keys, *result_fields, F.lit(None).cast("int").alias("depth"),
                                                          F.col("turn").alias("ready"), F.array(F.lit("no id")).alias("problems"))))
    received = returned.select(
        "conv_id", "ready", (2 * F.col("depth") + 1).alias("step"), "turn", "call_id", F.lit("tool").alias("role"),
        F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool").alias("role"))).alias("message"), "problems")
    messages = sent.unionByName(received)
    if others is None:
        return messages
    return messages.unionByName(others.select(
        "conv_id", F.col("turn").alias("ready"), F.lit(-1).alias("step"), "turn", F.lit(None).cast("string").alias("call_id"), "role",
        F.to_json(F.struct("content", "role")).alias("message"), F.expr("cast(array() as array<string>)").alias("problems")))


def _earliest(rows: DataFrame, keys: list[str], fields: list[str]) -> DataFrame:
    """One row per key: that of the earliest turn, ties going to the smallest values."""
    return rows.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("row")).select(*keys, "row.*")


def chain_lengths(calls: DataFrame) -> DataFrame:
    """For each call the number of calls it builds on (``depth``), the latest ``done`` of them (``ready``) and ``chain_problems``.

    Pointer doubling: each pass joins every call to the call its pointer has
    reached and takes over that one's pointer, so a chain of n calls needs
    log2(n) passes. Calls that still have a pointer then are in or behind a cycle; their depth is null.
    """
    known = calls.select("conv_id", F.col("call_id").alias("parent_id"), F.col("done").alias("ready"), F.lit(True).alias("known"))
    none = F.expr("cast(array() as array<string>)")
    missing = F.col("parent_id").isNotNull() & F.col("known").isNull()
    state = calls.join(known, ["conv_id", "parent_id"], "left").select(
        "conv_id", "call_id", F.when(~missing, F.col("parent_id")).alias("pointer"),
        F.when(F.col("parent_id").isNotNull() & ~missing, 1).otherwise(0).alias("depth"), "ready",
        F.when(missing, F.array(F.lit("unknown parent"))).otherwise(none).alias("chain_problems")).checkpoint()
    total, reach = state.count(), 1
    while reach < 2 * total and not state.where("pointer is not null").isEmpty():
        ahead = state.select("conv_id", F.col("call_id").alias("pointer"), F.col("pointer").alias("next"),
                             F.col("depth").alias("more"), F.col("ready").alias("later"))
        state = state.join(ahead, ["conv_id", "pointer"], "left").select(
            "conv_id", "call_id", F.col("next").alias("pointer"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.greatest("ready", "later").alias("ready"), "chain_problems").checkpoint()
        reach *= 2
    cyclic = F.col("pointer").isNotNull()
    return state.select("conv_id", "call_id", F.when(~cyclic, F.col("depth")).alias("depth"), "ready",
                        F.when(cyclic, F.array_append("chain_problems", F.lit("cyclic parents")))
                        .otherwise(F.col("chain_problems")).alias("chain_problems"))


def _validated(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Calls with ``argument_problems``, from each tool's parameters."""
    parameters = tools.where("name is not null and parameter is not null").groupBy("name", "parameter").agg(
        F.max(F.struct("type", "required")).alias("rule"))
    specs = parameters.groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("parameter", "rule"))).alias("spec"))
    given = F.from_json("arguments", "map<string, variant>")
    calls = calls.join(specs, "name", "left").withColumn(
        "given", F.when(F.schema_of_variant(F.try_parse_json("arguments")).startswith("OBJECT"), given))

    def is_mistyped(key: Column) -> Column:
        kind = F.schema_of_variant(F.element_at("given", key))
        rule = F.element_at("spec", key)["type"]
        fits = F.lit(False)
        for name, pattern in JSON_TYPES.items():
            fits |= (rule == name) & kind.rlike(pattern)
        return rule.isNotNull() & ~fits

    def problem(keys: Column, text: str) -> Column:
        return F.transform(F.array_sort(keys), lambda key: F.concat(F.lit(text + " "), key))

    names, known = F.map_keys("given"), F.map_keys("spec")
    missing = F.filter(F.array_except(known, names), lambda key: F.element_at("spec", key)["required"])
    return calls.withColumn("argument_problems", F.when(F.col("spec").isNull(), F.array(F.lit("unknown tool")))
                            .when(F.col("given").isNull(), F.array(F.lit("invalid json")))
                            .otherwise(F.concat(problem(missing, "missing"), problem(F.array_except(names, known), "unexpected"),
                                                problem(F.filter(F.array_intersect(names, known), is_mistyped), "mistyped")))
                            ).drop("spec", "given")
