"""Framed Avro records decoded and encoded with built-in SQL expressions.

A frame is byte 0 = 0x00, bytes 1-4 the big-endian id of the writer schema
in the registry, then the Avro binary body of one record.  The body is read
field by field in the writer schema's order: ints and longs are zig-zag
varints, strings and bytes a varint length and the bytes, a union a varint
branch index and then the branch.

Decoding is one ``aggregate`` over a short array of steps built from the
writer schema, three per field: pick the type (reading a union's branch
index), read a varint, and take the value.  The loop state carries the byte
position, so the expression has the same size whatever the schema length,
and everything runs in the JVM with no Python in the path.

Supported types: null, boolean, int, long, string, bytes, unions of those,
and the ``date`` logical type on int.  The steps of each schema are rows of a
table that frames are joined with, so the expression doesn't grow with the
registry; a schema of other types has no steps.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 5

_INT_MAX = 2 ** 31 - 1

# Type codes used in the decoding steps.
_CODES = {"null": 0, "boolean": 1, "int": 2, "long": 3, "string": 4, "bytes": 5}

_STEP_PICK, _STEP_VARINT, _STEP_TAKE = 0, 1, 2

_VAL_TYPE = "struct<isnull:boolean,l:bigint,s:binary>"
_VI_TYPE = "struct<v:bigint,n:int,done:boolean,ok:boolean>"


def frame_schema_id(value: Column) -> Column:
    """Bytes 1-4 as a big-endian int, when the frame has 5 bytes and byte 0 is 0x00."""
    raw = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    signed = F.when(raw > F.lit(_INT_MAX), raw - F.lit(2 ** 32)).otherwise(raw).cast("int")
    framed = ((F.octet_length(value) >= HEADER_BYTES)
              & (F.substring(value, 1, 1) == F.unhex(F.lit("00"))))
    return F.when(framed, signed)


def _type_code(typ) -> tuple[int, str | None]:
    if isinstance(typ, dict):
        logical = typ.get("logicalType")
        code, _ = _type_code(typ["type"])
        if logical == "date" and typ["type"] == "int":
            return code, "date"
        if logical is not None:
            raise NotImplementedError(f"Avro logical type {logical}")
        return code, None
    if isinstance(typ, str) and typ in _CODES:
        return _CODES[typ], None
    raise NotImplementedError(f"Avro type {typ}")


def field_plan(schema_text: str) -> list[dict]:
    """Per field of a record schema: its name, branch type codes and logical type."""
    schema = json.loads(schema_text)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise NotImplementedError("Avro writer schemas must be records")
    plan = []
    for fld in schema["fields"]:
        typ = fld["type"]
        if isinstance(typ, list):
            branches = [_type_code(t) for t in typ]
            union = True
        else:
            branches = [_type_code(typ)]
            union = False
        plan.append({"name": fld["name"], "union": union,
                     "codes": [c for c, _ in branches],
                     "logical": next((lg for _, lg in branches if lg), None)})
    return plan


#: The steps of a schema, and by field name its place, type code and logical type.
READING_TYPE = ("struct<steps:array<struct<step:int,union:boolean,codes:array<int>>>,"
                "fields:map<string,struct<place:int,code:int,logical:string>>>")


def reading_plan(schema_text: str | None) -> tuple | None:
    """How to read records of a schema; null if it has types that aren't supported."""
    try:
        plan = field_plan(schema_text or "null")
    except (NotImplementedError, ValueError, KeyError):
        return None
    steps = []
    for f in plan:
        steps += [(_STEP_PICK, f["union"], f["codes"]), (_STEP_VARINT, False, [0]),
                  (_STEP_TAKE, False, [0])]
    return steps, {f["name"]: (i, max(f["codes"]), f["logical"]) for i, f in enumerate(plan)}


def _byte(v: str, pos: str) -> str:
    return (f"IF(({pos}) <= octet_length({v}), "
            f"cast(conv(hex(substring({v}, {pos}, 1)), 16, 10) as int), NULL)")


def _varint(v: str, pos: str) -> str:
    b = _byte(v, f"({pos}) + k")
    return (
        "aggregate(sequence(0, 9), named_struct('v', cast(0 as bigint), 'n', 0, "
        "'done', false, 'ok', true), (x, k) -> IF(x.done OR NOT x.ok, x, named_struct("
        f"'v', x.v | shiftleft(cast(coalesce({b}, 0) & 127 as bigint), 7 * k), "
        f"'n', x.n + 1, 'done', coalesce({b} < 128, false), 'ok', ({b}) IS NOT NULL)))")


def _state(pos: str, ok: str, t: str, vi: str, vals: str) -> str:
    return (f"named_struct('pos', cast({pos} as int), 'ok', {ok}, 't', cast({t} as int), "
            f"'vi', cast({vi} as {_VI_TYPE}), 'vals', {vals})")


def _zz(vi: str) -> str:
    return f"(shiftrightunsigned({vi}.v, 1) ^ (-({vi}.v & 1)))"


def _decode_loop_sql(v: str, steps: str) -> str:
    vi_ok = "(s.vi.done AND s.vi.ok)"
    read_vi = _varint(v, "s.pos")
    zz = _zz("s.vi")
    # Step 0: the value's type; for a union, read its branch index first.
    union_vi = f"({read_vi})"
    branch = f"try_element_at(o.codes, cast({_zz(union_vi)} as int) + 1)"
    pick = _state(
        f"IF(o.union, s.pos + {union_vi}.n, s.pos)",
        f"s.ok AND (NOT o.union OR coalesce({union_vi}.done AND {union_vi}.ok "
        f"AND {branch} IS NOT NULL, false))",
        f"IF(o.union, {branch}, o.codes[0])", "s.vi", "s.vals")
    # Step 1: the varint of ints, longs and lengths.
    varint = _state("s.pos", "s.ok", "s.t",
                    f"IF(s.t IN (2, 3, 4, 5), {read_vi}, s.vi)", "s.vals")
    # Step 2: the value, and the position after it.
    length = (f"CASE s.t WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 2 THEN s.vi.n WHEN 3 THEN s.vi.n "
              f"ELSE s.vi.n + cast({zz} as int) END")
    take_ok = (f"CASE s.t WHEN 0 THEN true "
               f"WHEN 1 THEN coalesce({_byte(v, 's.pos')} IN (0, 1), false) "
               f"WHEN 2 THEN {vi_ok} WHEN 3 THEN {vi_ok} "
               f"ELSE {vi_ok} AND {zz} >= 0 AND {zz} <= {_INT_MAX} "
               f"AND s.pos + s.vi.n + {zz} - 1 <= octet_length({v}) END")
    value = (f"named_struct('isnull', s.t = 0, "
             f"'l', CASE s.t WHEN 1 THEN cast({_byte(v, 's.pos')} as bigint) "
             f"WHEN 2 THEN {zz} WHEN 3 THEN {zz} END, "
             f"'s', CASE WHEN s.t IN (4, 5) THEN "
             f"substring({v}, s.pos + s.vi.n, cast({zz} as int)) END)")
    take = _state(f"IF({take_ok}, s.pos + {length}, s.pos)", f"s.ok AND {take_ok}", "s.t",
                  "s.vi", f"concat(s.vals, array(cast({value} as {_VAL_TYPE})))")
    init = _state(str(HEADER_BYTES + 1), "true", "0",
                  "named_struct('v', cast(0 as bigint), 'n', 0, 'done', false, 'ok', true)",
                  f"cast(array() as array<{_VAL_TYPE}>)")
    body = (f"IF(NOT s.ok, s, CASE o.step WHEN {_STEP_PICK} THEN {pick} "
            f"WHEN {_STEP_VARINT} THEN {varint} ELSE {take} END)")
    return f"aggregate({steps}, {init}, (s, o) -> {body})"


def decode_loop(value_col: str, steps_col: str) -> Column:
    """The decoding loop over the frame in ``value_col`` by the steps in ``steps_col``."""
    return F.expr(_decode_loop_sql(value_col, steps_col))


def decoded_fields(state: Column, value: Column, places: Column,
                   fields: dict[str, tuple[str, str]]) -> dict[str, Column]:
    """Output columns and ``ok`` from the decoding loop's final state.

    ``fields`` gives each output's field name in the record and its type, one of
    string, int, bigint and date.  A field that the schema lacks is null.
    """
    ok = state["ok"] & (state["pos"] == F.octet_length(value) + 1)
    outputs: dict[str, Column] = {}
    for name, (source, kind) in fields.items():
        place = F.try_element_at(places, F.lit(source))
        slot = F.get(state["vals"], place["place"])
        text, number = slot["s"].cast("string"), slot["l"]
        typed = {"string": F.coalesce(text, number.cast("string")),
                 "date": F.date_add(F.lit("1970-01-01").cast("date"), number.cast("int")),
                 }.get(kind, number.cast(kind))
        outputs[name] = F.when(~slot["isnull"], typed)
        valid = (F.when(place["code"] == _CODES["string"], F.is_valid_utf8(text))
                 .when(place["code"] == _CODES["int"], number.between(-(2 ** 31), _INT_MAX)))
        ok = ok & F.coalesce(slot["isnull"] | valid, F.lit(True))
    return {"ok": F.when(state.isNotNull(), F.coalesce(ok, F.lit(False))), **outputs}


def person_branches(schema_text: str | None) -> tuple[int, int] | None:
    """In a person schema, the union places of a missing and of a given birth date.

    None if the fields are not exactly name, age and birthDate of the person's types.
    """
    try:
        plan = field_plan(schema_text or "null")
    except (NotImplementedError, ValueError, KeyError):
        return None
    shape = [(f["name"], f["union"], sorted(f["codes"]), f["logical"]) for f in plan]
    if shape != [("name", False, [_CODES["string"]], None), ("age", False, [_CODES["int"]], None),
                 ("birthDate", True, [_CODES["null"], _CODES["int"]], "date")]:
        return None
    codes = plan[2]["codes"]
    return codes.index(_CODES["null"]), codes.index(_CODES["int"])


def _varint_hex(number: Column) -> Column:
    """An int as a zig-zag varint, in hexadecimal."""
    long = number.cast("long")
    folded = F.shiftleft(long, 1).bitwiseXOR(F.shiftright(long, 63))
    parts = []
    for place in range(5):
        rest = F.shiftright(folded, 7 * place)
        byte = rest.bitwiseAND(F.lit(127)) + F.when(rest > 127, 128).otherwise(0)
        used = F.lit(True) if place == 0 else rest > 0
        parts.append(F.when(used, F.lpad(F.hex(byte), 2, "0")).otherwise(""))
    return F.concat(*parts)


def person_frame(schema_id: int, branches: tuple[int, int], name: Column, age: Column,
                 birth_date: Column) -> Column:
    """A person as a framed Avro record; a missing age is 0."""
    text = name.cast("binary")
    missing, given = (_varint_hex(F.lit(b)) for b in branches)
    days = F.date_diff(birth_date, F.lit("1970-01-01").cast("date"))
    head = F.lit("00" + schema_id.to_bytes(4, "big", signed=True).hex())
    return F.unhex(F.concat(
        head, _varint_hex(F.octet_length(text)), F.hex(text),
        _varint_hex(F.coalesce(age, F.lit(0))),
        F.when(birth_date.isNull(), missing).otherwise(F.concat(given, _varint_hex(days)))))
