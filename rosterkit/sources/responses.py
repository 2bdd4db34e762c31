"""Landed API responses: body classification, record unnesting and schema-drift checks.

A body is parsed once, where it is read, with Spark's JSON functions only: ``parsed_body``
gives its kind and its records as JSON text.  A record object's own keys (repeats included)
come from ``json_object_keys`` on that text, so a repeated key inside one record never spoils
the rest of the body.  Bodies are large, so none is ever shuffled: landed copies of a response
are dropped after its facts or records are taken from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.schema import DECLARED_ADDRESS_KEYS, DECLARED_RECORD_KEYS

OK = "ok"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
NO_DATA = "no_data"
_KIND_CODES = {OK: 0, NOT_JSON: 1, NOT_OBJECT: 2, NO_DATA: 3}

_IN_QUOTES = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
# A quoted string between brackets or commas, so an element of some array; or a huge exponent.
_INEXACT = rf'[\[,]\s*+"{_IN_QUOTES}"\s*+[,\]]|[0-9][eE]\+?[0-9]{{3,}}+\s*+[,\]}}]'
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _complete_values(body: Column, schema: str) -> Column:
    """The body as an array of its JSON values, NULL if any text is no JSON.

    Spark's JSON functions stop after the first complete value.  Inside brackets, text after
    it makes the array invalid, or longer than one.
    """
    return F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{schema}>", _STRICT)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _elements(body: Column, key: str = "data") -> Column:
    """The texts of the array under ``key`` of a body that is one complete JSON object."""
    return _once(_complete_values(body, f"struct<`{key}`:array<string>>"),
                 lambda values: F.when(F.size(values) == 1, F.get(values, F.lit(0)).getField(key)))


def _exact_elements(body: Column) -> Column:
    """``_elements`` of a valid body with the JSON type of every element kept.

    ``from_json`` takes the quotes off an element that is a string, so that its text may look
    like an object, and writes a number beyond the range of doubles as a quoted word.  Here,
    all strings of the body get a mark first, which tells them from both and then goes.
    """
    marked = F.regexp_replace(body, f'"({_IN_QUOTES})"', '"~$1"')

    def restored(text: Column) -> Column:
        numbers = F.regexp_replace(text, '"(-?)Infinity"', "$11e999")
        as_json = F.to_json(F.array(F.substr(text, F.lit(2))))
        return (F.when(text.startswith("~"), F.substr(as_json, F.lit(2), F.length(as_json) - 2))
                .otherwise(F.regexp_replace(numbers, f'"~({_IN_QUOTES})"', '"$1"')))

    return F.transform(_elements(marked, "~data"), restored)


def parsed_body(body="body", exact: bool = True) -> Column:
    """``kind`` and ``data`` of a body.

    ``data`` has the elements of its data array as JSON texts, and is NULL unless the body is
    one complete JSON object with an array under data.  ``kind`` is 'ok' then, else why it
    yields no records.  Only the few bodies with unusual elements are parsed a second time;
    where the texts don't matter, ``exact=False`` saves the search for them.
    """
    b = F.col(body) if isinstance(body, str) else body

    def described(data: Column) -> Column:
        is_json = F.coalesce(F.size(_complete_values(b, "string")) == 1, F.lit(False))
        kind = (F.when(data.isNotNull(), F.lit(OK))
                .when(~is_json, F.lit(NOT_JSON))
                .when(F.json_object_keys(b).isNotNull(), F.lit(NO_DATA)).otherwise(F.lit(NOT_OBJECT)))
        texts = F.when(data.isNotNull() & b.rlike(_INEXACT), _exact_elements(b)).otherwise(data) if exact else data
        return F.struct(kind.alias("kind"), texts.alias("data"))

    return _once(_elements(b), described)


def _kind_code(kind: Column) -> Column:
    expr = None
    for name, code in _KIND_CODES.items():
        expr = (F.when(kind == name, code) if expr is None else expr.when(kind == name, code))
    return expr


def _kind_name(code: Column) -> Column:
    expr = None
    for name, value in _KIND_CODES.items():
        expr = (F.when(code == value, F.lit(name)) if expr is None
                else expr.when(code == value, F.lit(name)))
    return expr


def response_outcomes(responses: DataFrame) -> DataFrame:
    """One row per distinct response_id with its status, body kind and records received.

    Bodies are parsed where they are read; copies of a response are identical, so only
    the small outcome rows are shuffled to collapse them.
    """
    facts = _once(parsed_body("body", exact=False), lambda body: F.struct(
        _kind_code(body.getField("kind")).alias("kind"), F.size(body.getField("data")).alias("received")))
    small = responses.withColumn("_facts", F.when(F.col("status_code") == 200, facts)).select(
        "response_id", "run_id", "chunk_no", "attempt", "requested_quantity", "status_code",
        "fetched_at", F.col("_facts.kind").alias("_kind"), F.col("_facts.received").alias("received"))
    collapsed = small.groupBy("response_id").agg(
        *[F.first(c).alias(c) for c in small.columns if c != "response_id"])
    return collapsed.select(
        "response_id", "run_id", "chunk_no", "attempt", "requested_quantity", "status_code",
        "fetched_at", _kind_name(F.col("_kind")).alias("body_kind"), "received",
        F.coalesce(F.col("_kind") == 0, F.lit(False)).alias("succeeded"))


def landed_elements(responses: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """One row per element of the data array of each distinct successful response.

    Columns: response_id, run_id, chunk_no, fetched_at, reason (NULL), position, record.  A body
    that yields no records gives one row: the reason, position 0 and the body itself as the
    record.  The rows are spread over a fixed number of partitions (the session's shuffle
    partitions unless given), so that checking records, the expensive part, isn't left to a few
    tasks because the bodies are few but large.
    """
    n = num_partitions or int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parsed = responses.filter(F.col("status_code") == 200).select(
        "response_id", "run_id", "chunk_no", "fetched_at", "body", parsed_body("body").alias("_parsed"))
    elements = parsed.select(
        "response_id", "run_id", "chunk_no", "fetched_at",
        F.when(F.col("_parsed.kind") != OK, F.col("_parsed.kind")).alias("reason"),
        F.posexplode(F.coalesce("_parsed.data", F.array("body"))).alias("position", "record"))
    distinct = elements.repartition(n, "response_id", "position").dropDuplicates(["response_id", "position"])
    return distinct.withColumn("record", F.when(  # a JSON null has no text yet
        F.col("reason").isNull(), F.coalesce("record", F.lit("null"))).otherwise(F.col("record")))


def envelope_records(responses: DataFrame) -> DataFrame:
    """``landed_elements`` without the bodies that yield no records."""
    return landed_elements(responses).filter(F.col("reason").isNull()).drop("reason")


def json_envelope_unnest(responses: DataFrame) -> DataFrame:
    return envelope_records(responses).select(
        "response_id", "run_id", "chunk_no", F.col("position").cast("int").alias("position"),
        "record")


def malformed_responses(responses: DataFrame) -> DataFrame:
    """Successful-status responses whose body yields no data array, with the reason."""
    out = response_outcomes(responses)
    return (out.filter((F.col("status_code") == 200) & (F.col("body_kind") != OK))
            .select("response_id", "run_id", "chunk_no", F.col("body_kind").alias("reason")))


def quarantined_bodies(responses: DataFrame) -> DataFrame:
    """The bodies behind ``malformed_responses``, one copy each, for the quarantine table."""
    return bodies_without_records(landed_elements(responses))


def bodies_without_records(elements: DataFrame) -> DataFrame:
    """The quarantine table's rows among ``landed_elements``."""
    return elements.filter(F.col("reason").isNotNull()).select(
        "response_id", "run_id", "chunk_no", "fetched_at", "reason", F.col("record").alias("body"))


def short_responses(responses: DataFrame) -> DataFrame:
    out = response_outcomes(responses)
    return (out.filter(F.col("succeeded") & (F.col("received") < F.col("requested_quantity")))
            .select("response_id", "run_id", "chunk_no", "requested_quantity", "received"))


def _object_keys(text: Column) -> Column:
    return F.json_object_keys(text)


def undeclared_key_inventory(responses: DataFrame) -> DataFrame:
    """Keys beyond the declared ones, per level, with record and response counts."""
    recs = envelope_records(responses).select(
        "response_id", "position", _object_keys(F.col("record")).alias("_keys"),
        F.get_json_object("record", "$.address").alias("_addr_text"))
    declared = F.array(*[F.lit(k) for k in DECLARED_RECORD_KEYS])
    declared_addr = F.array(*[F.lit(k) for k in DECLARED_ADDRESS_KEYS])
    top = recs.filter(F.col("_keys").isNotNull()).select(
        "response_id", "position", F.lit("record").alias("level"),
        F.explode(F.array_except(F.array_distinct("_keys"), declared)).alias("key_name"))
    addr_keys = F.when(F.array_contains("_keys", "address"),
                       _object_keys(F.col("_addr_text")))
    nested = recs.filter(F.col("_keys").isNotNull()).select(
        "response_id", "position", F.lit("address").alias("level"),
        F.explode(F.array_except(F.array_distinct(addr_keys), declared_addr)).alias("key_name"))
    both = top.unionByName(nested)
    return (both.groupBy("level", "key_name")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("response_id").alias("responses")))


def repeated_key(keys: Column) -> Column:
    """The first key, in text order, that occurs more than once; NULL if none."""
    return F.get(F.filter(keys, lambda k: F.size(F.filter(keys, lambda j: j == k)) > 1), 0)


def duplicate_key_records(responses: DataFrame) -> DataFrame:
    recs = envelope_records(responses).select(
        "response_id", F.col("position").cast("int").alias("position"),
        _object_keys(F.col("record")).alias("_keys"))
    with_dup = recs.filter(F.size("_keys") != F.size(F.array_distinct("_keys")))
    return with_dup.select("response_id", "position",
                           repeated_key(F.col("_keys")).alias("key_name"))
