"""Framed Avro decoding compared with a plain Python reader of the same frames."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from keyedstreams.plans import avro
from tests.helpers import at, person_json, write_topic


def _varint(buf: bytes, pos: int) -> tuple[int, int]:
    shift = value = 0
    for i in range(10):
        if pos + i >= len(buf):
            raise ValueError("truncated")
        b = buf[pos + i]
        value |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            return (value >> 1) ^ -(value & 1), pos + i + 1
    raise ValueError("varint too long")


def _read(buf: bytes, pos: int, typ):
    if isinstance(typ, list):
        idx, pos = _varint(buf, pos)
        if not 0 <= idx < len(typ):
            raise ValueError("branch")
        return _read(buf, pos, typ[idx])
    if isinstance(typ, dict):
        value, pos = _read(buf, pos, typ["type"])
        if typ.get("logicalType") == "date":
            value = dt.date(1970, 1, 1) + dt.timedelta(days=value)
        return value, pos
    if typ == "null":
        return None, pos
    if typ == "int":
        value, pos = _varint(buf, pos)
        if not -2 ** 31 <= value < 2 ** 31:
            raise ValueError("int range")
        return value, pos
    if typ == "string":
        n, pos = _varint(buf, pos)
        if n < 0 or pos + n > len(buf):
            raise ValueError("string length")
        return buf[pos:pos + n].decode("utf-8"), pos + n
    raise ValueError(typ)


def python_reader(value: bytes | None, schemas: dict[int, dict]):
    if value is None:
        return None, "null", None, None, None
    if len(value) < 5 or value[0] != 0:
        return None, "malformed", None, None, None
    sid = int.from_bytes(value[1:5], "big", signed=True)
    if sid not in schemas:
        return sid, "unknown_schema", None, None, None
    try:
        pos, rec = 5, {}
        for f in schemas[sid]["fields"]:
            rec[f["name"]], pos = _read(value, pos, f["type"])
        if pos != len(value):
            raise ValueError("trailing bytes")
    except (ValueError, UnicodeDecodeError):
        return sid, "malformed", None, None, None
    return sid, "ok", rec.get("name"), rec.get("age"), rec.get("birthDate")


def test_matches_python_reader(spark, sf01):
    registry = pq.read_table(os.path.join(sf01, "schema_registry.parquet")).to_pylist()
    schemas = {r["schema_id"]: json.loads(r["schema_text"]) for r in registry}
    rows = pq.read_table(os.path.join(sf01, "avro_topic.parquet")).to_pylist()
    expected = {}
    for r in rows:
        expected[(r["partition"], r["offset"])] = python_reader(r["value"], schemas)
    got = {(r.partition, r.offset): (r.schema_id, r.status, r.name, r.age, r.birth_date)
           for r in avro.avro_topic_decode(spark, sf01).collect()}
    assert got == expected
    statuses = {v[1] for v in got.values()}
    assert {"ok", "null", "malformed", "unknown_schema"} <= statuses


def test_topic_export_is_read_back_by_its_schema(spark, scratch):
    person = {"name": "PersonRecord", "type": "record", "fields": [
        {"name": "name", "type": "string"}, {"name": "age", "type": "int"},
        {"name": "birthDate", "type": ["null", {"type": "int", "logicalType": "date"}]}]}
    swapped = person | {"fields": [*person["fields"][:2], {
        "name": "birthDate", "type": [{"type": "int", "logicalType": "date"}, "null"]}]}
    older = person | {"fields": person["fields"][:2]}
    rows = [("k", person_json("Zoë", 40, "2001-02-03T00:00:00Z"), 0, 0, at(0)),
            (None, person_json("", -7, "1950-01-01T00:00:00Z"), 0, 1, at(1)),
            ("k", person_json("x" * 300, 2 ** 31 - 1), 0, 2, at(2)),
            ("k", person_json(None, 1), 0, 3, at(3)), ("k", b"{", 0, 4, at(4))]
    for number, newest in enumerate((person, swapped)):
        folder = f"{scratch}/{number}"
        write_topic(spark, folder, "person_topic", rows)
        spark.createDataFrame(
            [(7, avro.PERSON_SUBJECT, 1, json.dumps(person)),
             (300, avro.PERSON_SUBJECT, 2, json.dumps(newest)),
             (301, avro.PERSON_SUBJECT, 3, json.dumps(older)), (302, "other", 9, json.dumps(person))],
            "schema_id int, subject string, version int, schema_text string").write.parquet(
            f"{folder}/schema_registry.parquet")
        out = avro.person_avro_topic_export(spark, folder, out_dir=f"{folder}/out")
        frames = {r["offset"]: bytes(r["value"]) for r in out.collect()}
        assert sorted(frames) == [0, 1, 2]
        assert all(f[:5] == b"\0" + (300).to_bytes(4, "big") for f in frames.values())
        found = [[], [], []]
        for offset, frame in frames.items():
            pos = 5
            for field in newest["fields"]:
                value, pos = _read(frame, pos, field["type"])
                found[offset].append(value)
            assert pos == len(frame)
        assert found == [["Zoë", 40, dt.date(2001, 2, 3)], ["", -7, dt.date(1950, 1, 1)],
                         ["x" * 300, 2 ** 31 - 1, None]]
        assert spark.read.parquet(f"{folder}/out/rejected").count() == 1
        assert spark.read.parquet(f"{folder}/out/quarantine").count() == 1
